"""The arithmetic that a task does for the neural price model, on standardised values.

All weights lie in one vector: the hidden layer's, its biases, the output layer's, its bias.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# The usual constants of Adam (Kingma and Ba).
_MOMENTUM_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def initial_state(n_inputs: int, n_hidden: int, seed: int) -> np.ndarray:
    """Three rows: Glorot-uniform weights, and Adam's two running means of their gradients."""
    random = np.random.default_rng(seed)
    hidden = random.uniform(-1, 1, (n_inputs + 1) * n_hidden) * np.sqrt(
        6 / (n_inputs + n_hidden)
    )
    output = random.uniform(-1, 1, n_hidden + 1) * np.sqrt(6 / (n_hidden + 1))
    weights = np.concatenate([hidden, output])
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def _unpack_weights(
    weights: np.ndarray, n_inputs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    rows = weights[:-1].reshape(n_inputs + 2, -1)
    return rows[:n_inputs], rows[n_inputs], rows[n_inputs + 1], weights[-1]


def forward(weights: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
    """The network's output for columns of inputs.

    A matrix product may round a row differently depending on where it stands in the batch. Going
    unit by unit gives equal inputs exactly equal outputs.
    """
    hidden, hidden_bias, output, output_bias = _unpack_weights(weights, len(inputs))
    result = np.full(len(inputs[0]), output_bias)
    for unit, bias, weight in zip(hidden.T, hidden_bias, output, strict=True):
        drive = sum(
            (column * factor for column, factor in zip(inputs, unit, strict=True)), bias
        )
        result += weight * np.maximum(drive, 0)
    return result


def iter_batches(chunks: Iterable[np.ndarray], n_rows: int) -> Iterator[np.ndarray]:
    """The rows of all chunks, ``n_rows`` at a time wherever the chunks end, and then the rest."""
    rest = ()
    for chunk in chunks:
        rows = np.concatenate([rest, chunk]) if len(rest) else chunk
        *full, rest = np.split(rows, range(n_rows, len(rows) + 1, n_rows))
        yield from full
    if len(rest):
        yield rest


def gradient(
    weights: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, float]:
    """The gradient of half the mean squared error of some rows, and their summed squared error."""
    hidden, hidden_bias, output, output_bias = _unpack_weights(weights, x.shape[1])
    active = np.maximum(x @ hidden + hidden_bias, 0)
    error = active @ output + output_bias - y
    scaled_inputs = np.vstack([x.T * error, error])
    hidden_gradient = (scaled_inputs @ np.sign(active)) * output
    parts = [hidden_gradient.ravel(), error @ active, [error.sum()]]
    return np.concatenate(parts) / len(y), float(error @ error)


def adam_step(state: np.ndarray, slope: np.ndarray, step_no: int, rate: float) -> None:
    """Move ``state``, in place, against the gradient ``slope``. Steps are numbered from 1."""
    weights, momentum, square = state
    momentum += (1 - _MOMENTUM_DECAY) * (slope - momentum)
    square += (1 - _SQUARE_DECAY) * (slope * slope - square)
    size = rate * np.sqrt(1 - _SQUARE_DECAY**step_no) / (1 - _MOMENTUM_DECAY**step_no)
    weights -= size * momentum / (np.sqrt(square) + _EPSILON)

"""Extract the main text of web pages using gradient-boosted trees over their DOM nodes.

The model predicts the log odds that each block element and text run contains content, from its
subtree density, attribute tokens, depth and siblings (:mod:`tickloom.llm.dom_features`). Each page
is then decoded jointly to find the most likely labelling in which nothing is kept inside a dropped
element and every kept element retains some text. Extraction takes one pass, with no shuffle.

The trees are trained on a bounded sample of the crawl. A sampled page becomes a training example
if it is manually labelled, or if its only ``<article>`` has a headline. The sampled text also fills
synthetic layouts (:mod:`tickloom.llm.layouts`), which cover pages with uninformative markup.

Edge cases: null or empty HTML and pages without content produce an empty string. Pages are parsed
in full regardless of length or depth. Every row is processed, including duplicates, and empty
input produces empty output. A node is dropped when keeping and dropping it are equally likely. An
existing ``text`` column is replaced, and all other columns are preserved.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.columns import compute_once
from tickloom.llm.batches import map_texts, iter_slices
from tickloom.llm.boosting import Tree, fit_boosted_trees, predict_log_odds
from tickloom.llm.dom import parse
from tickloom.llm.dom_features import Forest
from tickloom.llm.fitting import SampleLimits, sample_labelled_docs
from tickloom.llm.layouts import generate_synthetic_page

SAMPLE_LIMITS = SampleLimits(texts_per_label=300, total_bytes=1 << 20)
N_SYNTHETIC_PAGES = 1_000
N_TREES, TREE_DEPTH = 100, 6

# Filler for the synthetic pages, in case the sampled pages have no words.
_FILLER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split()


def extract_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's ``html``.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Blocks are joined with newlines in document order. A ``<br>`` also ends a block.
    """
    text = map_texts(pages, partial(_extract_main_texts, trees), "string", "html")
    return pages.withColumn("text", compute_once(text))


def fit_extractor(
    pages: DataFrame,
    limits: SampleLimits = SAMPLE_LIMITS,
    n_synthetic_pages: int = N_SYNTHETIC_PAGES,
) -> list[Tree]:
    """Train on synthetic pages and on rows of ``page_id`` and ``html`` sampled within ``limits``.

    To label a layout manually, set ``data-extract="keep"`` or ``data-extract="drop"`` on elements.
    """
    docs = pages.select(col("page_id").alias("doc_id"), col("html").alias("text"))
    dummy_labels = docs.select("doc_id", lit(1).alias("wanted"))
    return _fit_trees(
        sample_labelled_docs(docs, dummy_labels, "wanted", limits).texts,
        n_synthetic_pages,
    )


def _fit_trees(sampled_htmls: pa.Array, n_synthetic_pages: int) -> list[Tree]:
    forests = list(_parse_forests(sampled_htmls))
    words = [
        word
        for forest in forests
        for node in forest.nodes
        for word in node.text.split()
    ]
    words = [word for word in words if len(word) <= 30] + _FILLER_WORDS
    synthetic_htmls = [
        generate_synthetic_page(words, seed) for seed in range(n_synthetic_pages)
    ]
    forests += _parse_forests(pa.array(synthetic_htmls, pa.string()))
    features, labels = zip(*map(_build_training_examples, forests), strict=True)
    return fit_boosted_trees(
        np.hstack(features), np.concatenate(labels), N_TREES, TREE_DEPTH
    )


def _parse_forests(htmls: pa.Array) -> Iterator[Forest]:
    return (
        Forest([parse(html) for html in batch.to_pylist()])
        for batch in iter_slices(htmls)
    )


def _build_training_examples(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return node features and content labels for pages labelled manually or by their markup."""
    annotations = np.array([node.label or "" for node in forest.nodes], object)
    has_manual_labels = (
        forest.within(np.isin(annotations, ["keep", "drop"]))[forest.root] > 0
    )
    is_article = forest.is_a["article"] & ~forest.fenced
    is_headlined_article = is_article & (forest.within(forest.is_a["headline"]) > 0)
    has_markup_labels = (
        (forest.within(is_article) == 1) & (forest.within(is_headlined_article) == 1)
    )[forest.root]
    is_content = np.where(
        has_manual_labels,
        annotations == "keep",
        (forest.above(is_article) > 0) & ~forest.fenced,
    )
    has_content = forest.within(is_content & forest.is_a["text"]) > 0
    is_labelled = has_manual_labels | has_markup_labels
    return forest.features().compress(is_labelled, axis=1), has_content[is_labelled]


def _extract_main_texts(trees: list[Tree], htmls: pa.Array) -> pa.Array:
    forest = Forest([parse(html) for html in htmls.to_pylist()])
    # A single-child wrapper is kept or dropped with its child; zero its score to avoid double counting.
    keep_mask = decode_hierarchy(
        predict_log_odds(trees, forest.features()) * ~forest.is_shell, forest.parent
    )
    blocks = [[] for _ in range(len(htmls))]
    for node_index in np.flatnonzero(keep_mask & forest.is_a["text"]):
        blocks[forest.page[node_index]].append(forest.nodes[node_index].text)
    return pa.array(map("\n".join, blocks), pa.string())


def decode_hierarchy(scores: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes to keep, maximizing the total score under the tree constraints.

    Keeping a node requires keeping its parent and, unless it is a leaf, at least one child.
    Parents must precede their children, and a root is its own parent.
    """
    gains, parents = scores.tolist(), parents.tolist()
    best_child = [None] * len(gains)
    for node in reversed(range(len(gains))):
        if best_child[node] is not None:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] is None or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    keep_mask = []
    for node, parent in enumerate(parents):
        is_candidate = gains[node] > 0 or best_child[parent] == node
        keep_mask.append(is_candidate and (parent == node or keep_mask[parent]))
    return np.array(keep_mask, bool)

"""Format chat logs as training text using only built-in Spark functions.

A service that logs the full history with every request stores each conversation many times: its
first turn, its first three turns, and so on. A rolling hash over the turns identifies every prefix
of every conversation. An anti-join then keeps the conversations whose full hash does not match a
proper prefix of another, and only those are rendered.

Deduplication runs on hashes alone, and both sides of the anti-join are unique on the join key, so
a common greeting or a conversation with millions of copies does not create a hot key. The text is
shuffled once. Every step works on *parts* of ``turns_per_part`` turn numbers, so a very long
conversation is spread across tasks and produces multiple rows.

Edge cases: rows with a null ``conv_id`` are dropped. A null ``turn`` defaults to -1, a null
``role`` to "unknown", and a null ``text`` to the empty string. Duplicate rows count once. Distinct
rows with the same turn number are all kept, ordered by role and then by text hash. Matching
depends only on the order of the turn numbers, not their values. Other columns are ignored, and
empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.frames import materialize, text_or_empty

TURNS_PER_PART = 1024
_PART_KEYS = ["conv_id", "block"]
# Two independent 64-bit hashes form a 128-bit hash.
_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn, and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render conversations from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Prefixes of longer conversations are dropped, and among exact duplicates the smallest
    ``conv_id`` is kept. Returns one row per part: ``conv_id``, ``part`` (zero-based), the
    conversation's ``n_turns`` and ``n_copies``, the part's ``text``, and its ``loss_spans``: the
    code point ranges ``[start, end)`` of the trained roles' turns, from the start of the text to
    the end of the closing delimiter.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    messages = _normalize_turns(turns, turns_per_part)
    maximal_parts = _select_maximal_parts(
        materialize(_compute_prefix_hashes(messages.drop("text")), "chat-prefixes")
    )
    parts = messages.groupBy(*_PART_KEYS).agg(
        sort_array(collect_set(struct("turn", "role", "digest", "text"))).alias(
            "messages"
        )
    )
    return parts.join(maximal_parts.hint("shuffle_hash"), _PART_KEYS).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        _render_messages(col("messages"), template).alias("text"),
        _compute_loss_spans(col("messages"), template).alias("loss_spans"),
    )


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn = coalesce(col("turn").cast("long"), lit(-1))
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = text_or_empty()
    digest = struct(*(xxhash64(lit(h), text).alias(h) for h in _HASH_COLUMNS))
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        call_function("div", turn, lit(turns_per_part)).alias("block"),
        turn.alias("turn"),
        role.alias("role"),
        digest.alias("digest"),
        text.alias("text"),
    )


def _compute_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Compute each turn's position and the hash of its conversation up to and including it.

    The prefix hash is a cumulative XOR of the hashes of each turn's position and content, so each
    part can be hashed independently and then combined with the XOR of the preceding parts.
    """
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "digest")
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_preceding(agg_expr: Column) -> Column:
        return coalesce(agg_expr.over(preceding_window), lit(0))

    messages = materialize(messages.distinct(), "chat-digests")
    part_sizes = messages.groupBy(*_PART_KEYS).count()
    offsets = part_sizes.select(
        *_PART_KEYS,
        (row_number().over(conv_window) - 1).alias("part"),
        aggregate_preceding(F.sum("count")).alias("turns_before"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    turn_hashes = (
        messages.join(offsets, _PART_KEYS)
        .withColumn("position", col("turns_before") + row_number().over(part_window))
        .withColumns(
            {h: xxhash64(col("digest")[h], "position", "role") for h in _HASH_COLUMNS}
        )
    )
    part_hashes = turn_hashes.groupBy(*_PART_KEYS).agg(
        *(bit_xor(h).alias(h) for h in _HASH_COLUMNS)
    )
    preceding_hashes = part_hashes.select(
        *_PART_KEYS,
        *(aggregate_preceding(bit_xor(h)).alias(f"{h}_before") for h in _HASH_COLUMNS),
    )
    return turn_hashes.join(preceding_hashes, _PART_KEYS).select(
        *_PART_KEYS,
        "part",
        "position",
        "n_turns",
        *(
            bit_xor(h).over(part_window).bitwiseXOR(col(f"{h}_before")).alias(h)
            for h in _HASH_COLUMNS
        ),
    )


def _select_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return the parts of one conversation per full hash, excluding proper prefixes of others."""
    full_hashes = (
        prefixes.filter("position = n_turns")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = (
        prefixes.filter("position < n_turns").select(*_HASH_COLUMNS).distinct()
    )
    maximal = full_hashes.join(proper_prefixes, _HASH_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )
    return (
        prefixes.select(*_PART_KEYS, "part", "n_turns")
        .distinct()
        .join(maximal, "conv_id")
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render(message: Column) -> Column:
        header = concat(
            lit(template.before_role), message["role"], lit(template.after_role)
        )
        return concat(header, message["text"], lit(template.after_text))

    return array_join(transform(messages, render), "")


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        header_length = length(message["role"]) + len(
            template.before_role + template.after_role
        )
        start = acc["end"] + header_length
        end = start + length(message["text"]) + len(template.after_text)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        is_trained_role = message["role"].isin(list(template.trained_roles))
        spans = when(is_trained_role, extended_spans).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans)["spans"]

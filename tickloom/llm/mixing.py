"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a target size in words and first contributes as many full epochs as fit. To fill
the remainder, each document gets an exponential sampling key divided by its quality, and documents
are selected in key order until their cumulative size reaches the remainder. This is weighted
sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is sorted in two levels. Keys are range-bucketed, bucket sizes are summed in order, and
only the cutoff bucket, where the budget runs out, is sorted by document. At either level, a task
handles at most about the square root of a source's row count, and no text is shuffled.

Edge cases: a null source is treated as a separate source. A null or empty text has size 0. A null,
NaN or non-positive quality is clamped to the minimum. Duplicate rows each count, get the same key,
and are selected or skipped together, as are any other ties. Empty input gives empty output. Extra
columns are never overwritten, whatever their names.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.frames import unique_column_name, materialize, text_or_empty
from tickloom.operators.joins import with_join_hint
from tickloom.operators.ordered import number_rows
from tickloom.sources.tables import create_literal_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOWEST_QUALITY, HIGHEST_QUALITY = 1e-12, 1e12


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources.

    Attributes:
        weights: A mapping from source to weight, where omitted sources get weight 0, or a list of
            weights assigned round-robin to the sources in code point order, nulls last.
        budget: The size of the mix, as a multiple of the total size of all documents.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed among the other sources by weight.
        seed: The sampling seed. The same seed gives the same mix regardless of partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3.0, 1.0, 2.0)
    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            n >= 0 for n in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def lexical_diversity() -> Column:
    """Return the default quality score: the type-token ratio, adjusted for text length.

    By Heaps' law, the vocabulary of ordinary prose grows sublinearly with its length.
    """
    return F.size(array_distinct(_words())) / F.pow(F.size(_words()) + 1, 0.85)


def plan_mix(
    docs: DataFrame,
    config: Recipe,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many times each (``doc_id``, ``source``, ``text``) row appears in the mix.

    ``size`` defaults to the word count; pass a token count to mix by tokens. ``quality``
    defaults to :func:`lexical_diversity`. Returns ``doc_id``, ``size``, the ``source_size`` and
    ``target`` of its source, ``taken`` (size times copies), ``source`` and ``copies``. Each
    source's sampled size differs from its target by at most half the size of one document.
    """
    keyed_docs = _assign_sampling_keys(docs, config, size, quality)
    with_quotas = _join_quotas(keyed_docs, _compute_quotas(keyed_docs, config), "quota")
    copies = _num_copies(col("quota"), col("key"))
    return with_quotas.select(
        "doc_id",
        "size",
        "quota.source_size",
        "quota.target",
        (col("size") * copies).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    config: Recipe,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Build the mix, emitting each row of ``docs`` as many times as :func:`plan_mix` specifies."""
    quota_col = unique_column_name(docs, "quota")
    copy_col = unique_column_name(docs, "copy")
    with_quotas = _join_quotas(
        docs,
        _compute_quotas(_assign_sampling_keys(docs, config, size, quality), config),
        quota_col,
    )
    copies = _num_copies(col(quota_col), _sampling_key(config.seed, quality))
    return with_quotas.withColumn(copy_col, explode(array_repeat(lit(0), copies))).drop(
        quota_col, copy_col
    )


def _sampling_key(seed: int, quality: Column | None) -> Column:
    """Return an exponential variate derived from the row's hash, divided by the row's quality."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    weight = (lexical_diversity() if quality is None else quality).cast("double")
    weight = greatest(nanvl(weight, lit(0.0)), lit(LOWEST_QUALITY))
    return -log((bits + 0.5) / 2.0**52) / least(weight, lit(HIGHEST_QUALITY))


def _assign_sampling_keys(
    docs: DataFrame, config: Recipe, size: Column | None, quality: Column | None
) -> DataFrame:
    size = F.size(_words()) if size is None else size
    keyed_docs = docs.select(
        "doc_id",
        "source",
        greatest(size, lit(0)).cast("long").alias("size"),
        _sampling_key(config.seed, quality).alias("key"),
    )
    return materialize(keyed_docs, "mix-keys")


def _num_copies(quota: Column, key: Column) -> Column:
    return (quota["epochs"] + when(key <= quota["last_key"], 1).otherwise(0)).cast(
        "int"
    )


def _join_quotas(df: DataFrame, quotas: DataFrame, output_col: str) -> DataFrame:
    """Null-safe join ``quotas`` on ``source``, adding the matching row as struct ``output_col``."""
    lookup = with_join_hint(
        quotas.select(struct("*").alias(output_col)), quotas.count()
    )
    return df.join(lookup, col("source").eqNullSafe(col(output_col)["source"]))


def _compute_quotas(keyed_docs: DataFrame, config: Recipe) -> DataFrame:
    """Compute each source's size, target, full epochs and the cutoff key of its partial epoch."""
    sources = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    targets = _with_targets(
        materialize(_with_weights(sources, config), "mix-sources"), config
    )
    remainder = col("quota.target") - col("quota.epochs") * col("quota.source_size")
    # The density of log(key) is at most 1/e, regardless of the quality distribution.
    bucket = floor(log("key") * sqrt(col("quota.n_docs") / 25))
    bucketed_docs = _join_quotas(keyed_docs, targets, "quota").select(
        "source", "size", "key", bucket.alias("band"), remainder.alias("rest")
    )
    cutoff_buckets = _compute_remaining_budget(bucketed_docs, "band").filter(
        "0 < rest AND rest <= size"
    )
    cutoff_docs = (
        _join_quotas(bucketed_docs, materialize(cutoff_buckets, "mix-bands"), "last")
        .filter("band = last.band")
        .select("source", "size", "key", "last.rest", "last.key_before")
    )
    # Select a document if more than half of it fits, so the total lands closest to the target.
    within_budget = _compute_remaining_budget(cutoff_docs, "key").filter(
        "size / 2 < rest"
    )
    selected_keys = within_budget.select("source", "key").union(
        cutoff_docs.select("source", "key_before")
    )
    quotas = (
        targets.unionByName(selected_keys, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *(F.max(name).alias(name) for name in ("source_size", "target", "epochs")),
            F.max("key").alias("last_key"),
        )
    )
    return materialize(quotas, "mix-quotas")


def _compute_remaining_budget(df: DataFrame, group_col: str) -> DataFrame:
    """Per source and ``group_col``, return the size, budget left before it and previous max key."""
    window = Window.partitionBy("source").orderBy(group_col)
    groups = df.groupBy("source", group_col).agg(
        F.sum("size").alias("size"),
        F.max("rest").alias("rest"),
        F.max("key").alias("last_key"),
    )
    return groups.withColumns(
        {
            "rest": col("rest") - (F.sum("size").over(window) - col("size")),
            "key_before": lag("last_key").over(window),
        }
    )


def _with_weights(sources: DataFrame, config: Recipe) -> DataFrame:
    if isinstance(config.weights, Mapping):
        rows = [(name, float(weight)) for name, weight in config.weights.items()]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "name string, weight double"
        )
        join_condition = col("source").eqNullSafe(col("name"))
        return (
            sources.join(broadcast(weights_df), join_condition, "left")
            .drop("name")
            .fillna({"weight": 0.0})
        )
    weight_array = array(*(lit(float(weight)) for weight in config.weights))
    numbered = number_rows(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    )
    weight_index = ((col("row_no") - 1) % len(config.weights)).cast("int")
    return numbered.select(*sources.columns, weight_array[weight_index].alias("weight"))


def _with_targets(sources: DataFrame, config: Recipe) -> DataFrame:
    """Allocate targets by water-filling: scale up weights until uncapped sources use the budget."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(config.max_epochs)
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (scale * weight < cap)
        total_size, capped_size, uncapped_weight, n_uncapped = sources.agg(
            F.sum(size),
            F.sum(when((weight > 0) & ~is_uncapped, size).otherwise(0)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            break
        scale = max(
            scale,
            (config.budget * total_size - config.max_epochs * capped_size)
            / uncapped_weight,
        )
        prev_n_uncapped = n_uncapped
    target = least(cap, scale * weight)
    return sources.withColumns(
        {"target": target, "epochs": floor(target / greatest(size, lit(1)))}
    )

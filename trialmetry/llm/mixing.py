"""Upsamples and downsamples documents so that each source reaches its target share of the mix.

A source's sampling rate is its target divided by its size. Each document is emitted ``floor(rate)``
times, plus once if its id hash is below the rate's fractional part, so sampling is deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trialmetry.llm.frames import skew_safe_join, stored, text_or_empty


@dataclass(frozen=True)
class MixtureSettings:
    """Source weights and sampling settings for a data mixture.

    ``weights`` maps sources to weights. The ``None`` key is the null source, and unlisted sources
    have weight 0. If it is a sequence, weights are assigned round-robin to the sources, sorted by
    code point with nulls last. The target size is ``budget`` times the corpus word count, and each
    source's sampling rate is capped at ``max_rate``.

    A few long documents can push a small source far from its target, so each source tries
    ``n_seeds`` seeds starting at ``seed`` and uses the one that comes closest. With a single seed,
    a document's random draw does not depend on the other documents.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_rate: float = 3.0
    seed: int = 0
    n_seeds: int = 16

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(*values, self.budget, self.max_rate) < 0
            or self.n_seeds < 1
        ):
            raise ValueError(
                "A mixture needs weights and a seed, and no negative setting."
            )


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add each source's global sort index as ``place``, without moving all rows to one partition."""
    order = asc_nulls_last("source")
    partitioned = sources.repartitionByRange(order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = stored(partitioned, "source-ranges")
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    # Safe to broadcast: there is only one offset per shuffle partition.
    offsets = broadcast(
        partitioned.groupBy("range").count().select("range", offset.alias("offset"))
    )
    local_idx = row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    return partitioned.join(offsets, "range").withColumn(
        "place", col("offset") + local_idx
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        sources = _with_source_index(sources)
        weight_idx = (col("place") % len(weights)).cast("int")
        weight = get(lit([float(w) for w in weights]), weight_idx)
    return sources.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    weight = col("weight")
    size = col("source_size")
    cap = size * float(mixture.max_rate)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        rebalanced = (
            (total_size * mixture.budget - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if rebalanced <= words_per_weight:
            break
        words_per_weight = rebalanced
    rate = least(
        try_divide(weight * words_per_weight, size), lit(float(mixture.max_rate))
    )
    return sources.withColumns(
        {
            "target": least(weight * words_per_weight, cap),
            "rate": when(size > 0, rate).otherwise(0.0),
        }
    )


def _sample_copy_count(seed: Column) -> Column:
    base_copies = floor("rate")
    uniform = shiftrightunsigned(xxhash64(seed.cast("long"), "doc_id"), 11) / float(
        2**53
    )
    return base_copies + (uniform < col("rate") - base_copies).cast("long")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source's columns. Wrapping the join key in a struct makes it null-safe."""
    join_key = struct("source")
    lookup = sources.withColumn("key", join_key).drop("source")
    return skew_safe_join(
        df.withColumn("key", join_key), lookup, "key", spread_by="doc_id"
    ).drop("key")


def compute_source_rates(
    sizes: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Compute each source's size, weight, target, rate and seed from (doc_id, source, size) rows."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        stored(_with_weights(totals, mixture.weights), "sources"), mixture
    )

    def compute_seed_error(seed: int) -> Column:
        sampled_size = F.sum(col("size") * _sample_copy_count(lit(seed)))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    best_trial = array_min(
        array(*(compute_seed_error(mixture.seed + n) for n in range(mixture.n_seeds)))
    )
    rates = (
        _join_sources(sizes, sources)
        .groupBy(*sources.columns)
        .agg(best_trial.seed.alias("seed"))
    )
    return stored(rates, "source-rates")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    return stored(
        docs.select("doc_id", "source", word_count().alias("size")), "document-sizes"
    )


def plan_mix(
    docs: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return each row's doc_id, source, size and ``n_copies``, along with its source's statistics.

    Null is treated as a separate source. A source with no words gets a target of 0 and is not sampled.
    Duplicate rows are all counted, and rows with the same id (including null) share a random draw.
    """
    sizes = _compute_document_sizes(docs)
    with_rates = _join_sources(sizes, compute_source_rates(sizes, mixture))
    return with_rates.withColumn("n_copies", _sample_copy_count(col("seed")))


def mix(docs: DataFrame, mixture: MixtureSettings = MixtureSettings()) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix``, adding a 1-based ``copy_number`` to each row.

    An existing ``copy_number`` column is overwritten. The texts are not shuffled unless there are
    too many sources to broadcast.
    """
    rates = compute_source_rates(_compute_document_sizes(docs), mixture).select(
        "source", "rate", "seed"
    )
    with_rates = _join_sources(
        docs.select("doc_id", "source", struct("*").alias("row")), rates
    )
    sampled = with_rates.withColumn("n_copies", _sample_copy_count(col("seed"))).filter(
        col("n_copies") > 0
    )
    copies = sampled.select(
        "row", explode(sequence(lit(1), "n_copies")).alias("number")
    )
    numbered_row = col("row").withField("copy_number", col("number"))
    return copies.select(numbered_row.alias("row")).select("row.*")

"""Frequent itemset and sequential pattern mining over activity usage and adoption order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from trialmetry.operators.joins import skew_join
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import create_local_dataframe

# PrefixSpan runs distributed iterations until a projected database has at most this many items.
MAX_ITEMS_PER_TASK = 1_000_000


def _min_support_count(n_rows: int, min_orgs: int, min_share: float) -> int:
    return max(min_orgs, math.ceil(Fraction(str(min_share)) * n_rows), 1)


def _min_support(n_rows: int, min_count: int) -> float | None:
    """Return a support that MLlib rounds up to exactly ``min_count``; ``None`` if too few rows."""
    return (min_count - 0.5) / n_rows if min_count <= n_rows else None


def mine_frequent_itemsets(
    usage: DataFrame, min_orgs: int = 5, min_share: float = 0.05
) -> DataFrame:
    """Find frequent activity sets and the conversion rate of the organisations that use each one.

    Each basket includes its outcome as an item. At least half the baskets containing a frequent
    itemset share an outcome, so mining at half the minimum support counts that outcome, and the
    other follows by subtraction. This avoids joining itemsets back to the baskets.
    """
    usage = checkpoint_to_shared_folder(
        usage.select(ORG_ID_COL, ACTIVITY_COL, "converted", "counts_org")
    )
    n_orgs = usage.filter("counts_org").count()
    min_count = _min_support_count(n_orgs, min_orgs, min_share)
    frequent_items = (
        usage.groupBy(ACTIVITY_COL)
        .count()
        .filter(col("count") >= min_count)
        .select(ACTIVITY_COL)
    )
    # Prefix activity names so that they cannot collide with the two outcome items.
    items = collect_list(concat(lit(":"), ACTIVITY_COL))
    basket = array_append(items, col("converted").cast("string")).alias("basket")
    frequent_usage = skew_join(
        usage, checkpoint_to_shared_folder(frequent_items), ACTIVITY_COL
    )
    baskets = checkpoint_to_shared_folder(
        frequent_usage.groupBy(ORG_ID_COL, "converted").agg(basket).select("basket")
    )

    min_support = _min_support(baskets.count(), math.ceil(min_count / 2))
    if min_support is None:
        itemsets = create_local_dataframe(
            usage.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        itemsets = (
            FPGrowth(itemsCol="basket", minSupport=min_support)
            .fit(baskets)
            .freqItemsets
        )
    activities = sort_array(F.filter("items", lambda item: item.startswith(":")))

    def max_freq_if(condition: Column) -> Column:
        return F.max(when(condition, col("freq")))

    support_count = max_freq_if(size("items") == size(activities))
    n_not_converted = max_freq_if(array_contains("items", "false"))
    n_converted = coalesce(
        max_freq_if(array_contains("items", "true")), support_count - n_not_converted
    )
    names = transform("set", lambda item: substr(item, lit(2)))
    return (
        itemsets.groupBy(activities.alias("set"))
        .agg(
            support_count.alias("n_orgs"),
            (n_converted / support_count).alias("conv_rate"),
        )
        .filter(col("n_orgs") >= min_count)
        .select(
            array_join(names, "|").alias("activities"),
            size("set").alias("set_size"),
            "n_orgs",
            "conv_rate",
        )
    )


def mine_frequent_sequences(
    paths: DataFrame, min_orgs: int = 5, min_share: float = 0.02
) -> DataFrame:
    """Find frequent subsequences of two or more activities, with gaps allowed.

    ``paths`` is the output of ``build_adoption_paths``.
    """
    steps = transform("path", lambda activity: array(activity))
    sequences = checkpoint_to_shared_folder(paths.select(steps.alias("sequence")))
    n_paths, max_length = sequences.agg(count("*"), F.max(size("sequence"))).first()
    min_support = _min_support(
        n_paths, _min_support_count(n_paths, min_orgs, min_share)
    )
    if min_support is None:
        patterns = create_local_dataframe(
            paths.sparkSession, [], "sequence array<array<string>>, freq bigint"
        )
    else:
        prefix_span = PrefixSpan(
            minSupport=min_support,
            maxPatternLength=max_length,
            maxLocalProjDBSize=MAX_ITEMS_PER_TASK,
        )
        patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.filter(size("sequence") >= 2).select(
        array_join(flatten("sequence"), "|").alias("activities"),
        size("sequence").alias("path_length"),
        col("freq").alias("n_orgs"),
        (col("freq") / n_paths).alias("support"),
    )

"""Window computations that stay parallel on skewed keys.

A standard window sorts each key in a single task. These operators split a key's rows into buckets
along the sort order, process them in parallel, and pass only summaries between buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    first,
    floor,
    lag,
    lead,
    lit,
    log1p,
    struct,
)

from trialmetry.functions.times import DAY, HOUR, time_bucket


def choose_time_bucket_width(df: DataFrame) -> timedelta:
    """Return a width that splits a 30-day trial into several buckets per shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(HOUR, 30 * DAY / (8 * n_partitions))


def with_lag(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    carry: Sequence[str] = (),
    bucket_width: timedelta | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``time_col`` and the ``carry`` columns lagged per key.

    Rows are ordered by ``time_col``, which must not be null, and then by the ``carry`` columns.
    Only the first and last row of each bucket enter the cross-bucket window.
    """
    lag_values = struct(time_col, *carry)
    bucket_window = Window.partitionBy(*key_cols, "_block").orderBy(time_col, *carry)
    lagged_df = df.withColumn(
        "_block", time_bucket(time_col, bucket_width or choose_time_bucket_width(df))
    ).withColumns(
        {
            "previous": lag(lag_values).over(bucket_window),
            "_closes_block": lead(time_col).over(bucket_window).isNull(),
        }
    )
    is_first_in_bucket = col("previous").isNull()
    key_window = Window.partitionBy(*key_cols).orderBy("_block", "_closes_block")
    first_rows_df = (
        lagged_df.filter(is_first_in_bucket | col("_closes_block"))
        .withColumn("_carried", lag(lag_values).over(key_window))
        .filter(is_first_in_bucket)
        .select(*df.columns, col("_carried").alias("previous"))
    )
    return (
        lagged_df.filter(~is_first_in_bucket)
        .select(*first_rows_df.columns)
        .unionByName(first_rows_df)
    )


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add per-key aggregates: ``running_NAME`` (including the current row) and ``overall_NAME``.

    ``aggregations`` maps column names to ``F.sum``, ``F.min`` or ``F.max``. Rows are ordered by
    ``bucket`` and then by ``order_cols``. Each bucket starts with a seed row that aggregates all
    preceding buckets.
    """
    bucketed_df = df.withColumn("_block", bucket)
    key_window = Window.partitionBy(*key_cols).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seeds_df = (
        bucketed_df.groupBy(*key_cols, "_block")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .select(
            *key_cols,
            "_block",
            lit(True).alias("_seed"),
            *(
                agg_func(name).over(preceding_window).alias(name)
                for name, agg_func in aggregations.items()
            ),
            *(
                agg_func(name).over(unbounded_window).alias(f"overall_{name}")
                for name, agg_func in aggregations.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(*key_cols, "_block")
        .orderBy(desc_nulls_last("_seed"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_cols = {}
    for name, agg_func in aggregations.items():
        agg_cols[f"running_{name}"] = agg_func(name).over(running_window)
        agg_cols[f"overall_{name}"] = first(f"overall_{name}").over(running_window)
    return (
        bucketed_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(agg_cols)
        .filter(col("_seed").isNull())
        .select(*df.columns, *agg_cols)
    )


def exact_median(
    frequencies_df: DataFrame, key_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from a frequency table of distinct non-negative values.

    Spark's ``median`` holds all distinct values of a key in one task, which suits small integers
    but not durations. This function ranks values in log-scale buckets, each about 0.1% wide.
    """
    bucket = floor(log1p(value_col) * 1000)
    ranked_df = with_running_aggregates(
        frequencies_df, [key_col], bucket, [value_col], {count_col: F.sum}
    )
    running_count = col(f"running_{count_col}")
    total_count = col(f"overall_{count_col}")
    contains_midpoint = (2 * running_count >= total_count) & (
        2 * (running_count - col(count_col)) <= total_count
    )
    return (
        ranked_df.filter(contains_midpoint)
        .groupBy(key_col)
        .agg(avg(value_col).alias("median"))
    )

"""Histograms of integer measures such as days or event counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, posexplode, when


def _fill_missing_bins(
    binned_df: DataFrame, group_cols: Sequence[str], first_bin: int, last_bin: int
) -> DataFrame:
    """Return ``bin``, ``n`` and ``n_total`` for each observed group, zero-filling empty bins."""
    bins = range(first_bin, last_bin + 1)
    bin_counts = array(
        *(F.sum(when(col("bin") == b, col("count")).otherwise(0)) for b in bins)
    )
    return (
        binned_df.groupBy(*group_cols)
        .agg(bin_counts.alias("counts"), F.sum("count").alias("n_total"))
        .select(*group_cols, "n_total", posexplode("counts").alias("bin", "n"))
        .withColumn("bin", col("bin") + first_bin)
    )


def equal_width_histogram(
    df: DataFrame, value: Column, n_bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``bin``, ``lo``, ``hi``, ``n`` and ``density`` over each group's range of ``value``.

    The last bin includes the maximum, and a zero-width range is padded by 0.5 on each side.
    Rows are pre-aggregated by distinct value, so ``value`` should derive from an integer.
    """
    group_window = Window.partitionBy(*group_cols)
    min_value = F.min("value").over(group_window)
    max_value = F.max("value").over(group_window)
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    start = col("start")
    bin_width = col("span") / n_bins
    bin_index = col("bin")
    # Round first so floating-point error cannot push a value on a bin edge into the previous bin.
    unclamped_bin = floor(F.round((col("value") - start) / bin_width, 9))
    binned_df = (
        df.groupBy(*group_cols, value.cast("double").alias("value"))
        .count()
        .withColumns(
            {"start": min_value - padding, "span": max_value - min_value + 2 * padding}
        )
        .withColumn("bin", least(unclamped_bin, lit(n_bins - 1)))
    )
    return _fill_missing_bins(
        binned_df, [*group_cols, "start", "span"], 0, n_bins - 1
    ).select(
        *group_cols,
        "bin",
        (start + bin_index * col("span") / n_bins).alias("lo"),
        (start + (bin_index + 1) * col("span") / n_bins).alias("hi"),
        "n",
        (col("n") / (col("n_total") * bin_width)).alias("density"),
    )


def unit_histogram(
    df: DataFrame,
    value: Column,
    first_edge: int,
    last_edge: int,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute ``bin``, ``n`` and ``density`` with a bin edge at each integer in the given range.

    The last bin includes ``last_edge``. Out-of-range values are excluded from counts and totals.
    """
    binned_df = df.filter(value.between(first_edge, last_edge)).select(
        *group_cols,
        least(value, lit(last_edge - 1)).alias("bin"),
        lit(1).alias("count"),
    )
    return _fill_missing_bins(binned_df, group_cols, first_edge, last_edge - 1).select(
        *group_cols, "bin", "n", (col("n") / col("n_total")).alias("density")
    )

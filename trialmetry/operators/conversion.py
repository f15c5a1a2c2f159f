"""Conversion rates and time-to-convert metrics.

Time to convert is measured in whole days, so exact quantiles need only one counter per day.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    greatest,
    lit,
    median,
    percentile,
    product,
    stddev_samp,
    try_divide,
    when,
)

from trialmetry.functions.reports import explode_rows, report_total
from trialmetry.functions.stats import TwoByTwo
from trialmetry.functions.times import (
    days_between,
    timestamp_literal,
    month_label,
    whole_days_between,
)
from trialmetry.operators.histograms import equal_width_histogram

MILESTONE_DAYS = (1, 3, 7, 14, 21, 30)


def conversion_table_by_flag(flag: Column) -> TwoByTwo:
    """Build a contingency table of ``flag`` against conversion, as aggregates over profiles."""
    converted = col("converted")
    return TwoByTwo.against_rest(
        count_if(flag), count_if(flag & converted), F.count("*"), count_if(converted)
    )


def headline_kpis(profiles: DataFrame) -> DataFrame:
    """Return one row: conversion, activation, conversion by activation, median days to convert."""
    n_total = F.count("*")
    n_converted = count_if("converted")
    activation_table = conversion_table_by_flag(col("trial_activated"))
    days_to_convert = when(col("converted"), col("days_to_convert"))
    return profiles.agg(
        n_total.alias("n_total"),
        n_converted.alias("n_converted"),
        (n_total - n_converted).alias("n_not_converted"),
        activation_table.overall_rate.alias("conv_rate"),
        activation_table.size.alias("n_activated"),
        activation_table.share.alias("activation_rate"),
        activation_table.rate.alias("conv_if_activated"),
        activation_table.other_rate.alias("conv_if_not_activated"),
        median(days_to_convert).alias("median_days_to_convert"),
    )


def _conversion_by(profiles: DataFrame, segment_col: str) -> DataFrame:
    """Compute conversion per segment.

    There are few segments, so they are sorted in a single partition to avoid another shuffle.
    """
    return (
        profiles.dropna(subset=segment_col)
        .groupBy(segment_col)
        .agg(F.count("*").alias("n_orgs"), count_if("converted").alias("n_converted"))
        .withColumn("conv_rate", col("n_converted") / col("n_orgs"))
        .coalesce(1)
        .orderBy(segment_col)
    )


def cohort_conversion(profiles: DataFrame) -> DataFrame:
    """Compute conversion by trial start month."""
    cohorts = profiles.withColumn("trial_start_month", month_label("trial_start"))
    return _conversion_by(cohorts, "trial_start_month").withColumnRenamed(
        "n_converted", "n_conv"
    )


def tier_conversion(profiles: DataFrame) -> DataFrame:
    """Compute conversion by engagement tier."""
    return _conversion_by(profiles, "engagement_tier")


def filter_converters(profiles: DataFrame) -> DataFrame:
    """Keep converted organisations with a non-null ``days_to_convert``."""
    return profiles.filter(col("converted") & col("days_to_convert").isNotNull())


def time_to_convert_stats(profiles: DataFrame) -> DataFrame:
    """Summarise days to convert in one row: mean, standard deviation, range and exact quartiles."""
    days = col("days_to_convert")
    quartiles = percentile(days, [0.25, 0.5, 0.75])
    return filter_converters(profiles).agg(
        F.count("*").alias("n_converters"),
        avg(days).alias("mean_days"),
        quartiles[1].alias("median_days"),
        stddev_samp(days).alias("std_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        quartiles[0].alias("p25_days"),
        quartiles[2].alias("p75_days"),
    )


def conversion_milestones(
    profiles: DataFrame, days: Sequence[int] = MILESTONE_DAYS
) -> DataFrame:
    """Return the cumulative count and share of converters at the end of each milestone day."""
    cumulative_counts = {day: count_if(col("days_to_convert") <= day) for day in days}
    return filter_converters(profiles).agg(
        explode_rows(
            {
                "within_days": day,
                "n_converted": count,
                "share_of_converters": try_divide(count, F.count("*")),
            }
            for day, count in cumulative_counts.items()
        )
    )


def time_to_convert_histogram(profiles: DataFrame, bins: int = 30) -> DataFrame:
    """Count converters in equal-width bins of days to convert."""
    histogram = equal_width_histogram(
        filter_converters(profiles), col("days_to_convert"), bins
    )
    return histogram.select("bin", "lo", "hi", col("n").alias("n_converters"))


def conversions_by_deadline_offset(profiles: DataFrame) -> DataFrame:
    """Count converters by trial length (rounded to days) and whole days since the trial ended.

    If the deadline drives conversion, trials of every length peak around day 0. If time spent
    with the product drives it, longer trials peak earlier.
    """
    cumulative_window = Window.partitionBy("trial_days").orderBy("days_past_end")
    n_converters = col("n_converters")
    n_total = report_total("n_converters", "trial_days")
    return (
        filter_converters(profiles)
        .dropna(subset="trial_end")
        .groupBy(
            F.round(days_between("trial_start", "trial_end"))
            .cast("int")
            .alias("trial_days"),
            whole_days_between("trial_end", "converted_at").alias("days_past_end"),
        )
        .agg(F.count("*").alias("n_converters"))
        .withColumn("share", n_converters / n_total)
        .withColumn(
            "cumulative_share", F.sum(n_converters).over(cumulative_window) / n_total
        )
    )


def estimate_survival_curve(profiles: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of conversion by trial day, as of ``cutoff``.

    Trials that had not converted by the cutoff are right-censored, so recent sign-ups do not bias
    the curve downwards. Converters without a conversion timestamp are excluded.
    """
    cutoff_ts = timestamp_literal(cutoff)
    converted = col("converted")
    is_observed = converted & (col("converted_at") < cutoff_ts)
    exit_ts = when(is_observed, col("converted_at")).otherwise(cutoff_ts)
    exits = (
        profiles.filter(col("trial_start") < cutoff_ts)
        .filter(~converted | col("converted_at").isNotNull())
        .groupBy(
            greatest(whole_days_between("trial_start", exit_ts), lit(0)).alias(
                "trial_day"
            )
        )
        .agg(
            count_if(is_observed).alias("n_converted"),
            count_if(~is_observed).alias("n_censored"),
        )
    )
    n_exits = col("n_converted") + col("n_censored")
    survival_prob = product(1 - col("n_converted") / col("n_at_risk"))
    return exits.select(
        "trial_day",
        F.sum(n_exits).over(Window.orderBy(desc("trial_day"))).alias("n_at_risk"),
        "n_converted",
        "n_censored",
    ).withColumn(
        "cumulative_conversion", 1 - survival_prob.over(Window.orderBy("trial_day"))
    )

"""Organisation engagement metrics, over the trial and per activity.

Exact quantiles are computed on event counts only. A log of n events has fewer than sqrt(2n)
distinct counts, so the aggregation state stays small regardless of the number of organisations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log1p,
    median,
    percentile,
    when,
    zeroifnull,
)

from trialmetry.functions.reports import explode_rows, report_rank, report_total
from trialmetry.operators.histograms import equal_width_histogram, unit_histogram
from trialmetry.schemas import ACTIVITY_COL

SNAPSHOT_DAYS = (0, 1, 3, 7, 14, 21, 28, 30)


def compute_daily_engagement(daily_usage: DataFrame) -> DataFrame:
    """Compute events per organisation by conversion outcome and trial day.

    The denominator includes organisations that were inactive that day. ``daily_usage`` is the
    output of ``organisations.aggregate_daily_usage``.
    """
    events_per_org = col("event_count") / report_total("n_orgs", "converted")
    return (
        daily_usage.groupBy("converted", "trial_day")
        .agg(
            F.sum("event_count").alias("event_count"),
            count_if("counts_org").alias("n_orgs"),
        )
        .select(
            "converted",
            "trial_day",
            "event_count",
            events_per_org.alias("events_per_org"),
        )
        .dropna(subset="trial_day")
        .orderBy("converted", "trial_day")
    )


def compute_engagement_snapshot(
    daily_engagement: DataFrame, days: Sequence[int] = SNAPSHOT_DAYS
) -> DataFrame:
    """Pivot ``compute_daily_engagement`` output by outcome for ``days``, filling gaps with zero."""

    def get_events_per_org(day: int, converted: bool) -> Column:
        is_match = (col("trial_day") == day) & (col("converted") == converted)
        return zeroifnull(F.max(when(is_match, col("events_per_org"))))

    return daily_engagement.agg(
        explode_rows(
            {
                "trial_day": day,
                "converted_events_per_org": get_events_per_org(day, True),
                "not_converted_events_per_org": get_events_per_org(day, False),
            }
            for day in days
        )
    )


def engagement_depth(usage: DataFrame, min_orgs: int = 5) -> DataFrame:
    """Summarise events per adopter for activities used by at least ``min_orgs`` organisations."""
    quantiles = percentile("event_count", [0.5, 0.9])
    return (
        usage.dropna(subset=ACTIVITY_COL)
        .groupBy(ACTIVITY_COL)
        .agg(
            count("*").alias("n_orgs_using"),
            quantiles[0].alias("median_events"),
            avg("event_count").alias("mean_events"),
            quantiles[1].alias("p90_events"),
        )
        .filter(col("n_orgs_using") >= min_orgs)
        .withColumn("depth_rank", report_rank("median_events", ACTIVITY_COL))
    )


def summarize_event_volume(profiles: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum and median events per organisation."""
    return profiles.agg(
        count("*").alias("n_orgs"),
        F.min("total_events").alias("min_events"),
        F.max("total_events").alias("max_events"),
        median("total_events").alias("median_events"),
    )


def event_volume_histogram(profiles: DataFrame, bins: int = 40) -> DataFrame:
    """Compute the density of ``ln(1 + events)`` per outcome, binned over that outcome's range."""
    histogram = equal_width_histogram(
        profiles, log1p("total_events"), bins, ["converted"]
    )
    return histogram.withColumnRenamed("n", "n_orgs")


def activity_breadth_histogram(profiles: DataFrame, last_edge: int = 21) -> DataFrame:
    """Compute the distribution of distinct activities per organisation for each outcome."""
    histogram = unit_histogram(
        profiles, col("unique_acts"), 1, last_edge, ["converted"]
    )
    return histogram.withColumnRenamed("n", "n_orgs")

"""Anomaly detection for broken event tracking, which would silently corrupt goal metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL

BASELINE_WEEKS = 4


def detect_tracking_anomalies(
    raw: DataFrame, end_date: date, max_deviation: float = 4
) -> DataFrame:
    """Compare each activity's daily organisation count with its baseline, before ``end_date``.

    The baseline is the median for the same weekday over the previous four weeks, counting days
    without events as 0. ``deviation`` is in Poisson standard deviations, and ``alert`` is set when
    its magnitude exceeds ``max_deviation``. Each daily count is exploded to the dates whose
    baseline uses it, so an activity with no events still gets rows without a calendar join.
    """
    day = col("event_ts").cast("date")
    weeks_ago = col("weeks_ago")
    lagged_counts = (
        raw.dropna(subset=[ORG_ID_COL, ACTIVITY_COL])
        .filter(day < end_date)
        .groupBy(ACTIVITY_COL, day.alias("day"))
        .agg(count_distinct(ORG_ID_COL).alias("reach"))
        .withColumn("weeks_ago", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .withColumn("calendar_date", date_add("day", 7 * weeks_ago))
        .filter(col("calendar_date") < end_date)
    )
    actual, *prior_counts = (
        zeroifnull(F.max(when(weeks_ago == weeks, col("reach"))))
        for weeks in range(BASELINE_WEEKS + 1)
    )
    expected = (sum(prior_counts) - least(*prior_counts) - greatest(*prior_counts)) / 2
    deviation = (actual - expected) / greatest(sqrt(expected), lit(1.0))
    alert = when(deviation < -max_deviation, "drop").when(
        deviation > max_deviation, "spike"
    )
    metrics = {
        "n_orgs": actual,
        "expected_orgs": expected,
        "deviation": deviation,
        "alert": alert,
    }
    return (
        lagged_counts.groupBy(ACTIVITY_COL, "calendar_date")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter((col("n_orgs") > 0) | (col("expected_orgs") > 0))
    )

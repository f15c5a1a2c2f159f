"""Organisation usage in a lookback window before conversion.

A range join would pair each conversion with all of the organisation's recent events. Instead, both
are unioned into one timeline, and running totals are read at the boundaries of each window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, least, lit, when, zeroifnull

from trialmetry.functions.reports import explode_rows
from trialmetry.functions.times import interval_literal, time_bucket
from trialmetry.operators.ordered import (
    choose_time_bucket_width,
    with_running_aggregates,
)
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL


def _build_activity_deltas(events_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit +1 when an activity enters the lookback window and -1 when it leaves.

    Events within one ``lookback``-wide bucket form a continuous interval. Each interval is
    truncated at the start of the next, so an activity is never double-counted.
    """
    intervals_df = (
        events_df.dropna(subset=ACTIVITY_COL)
        .groupBy(ORG_ID_COL, ACTIVITY_COL, time_bucket("event_ts", lookback))
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    next_start = lead("first_ts").over(
        Window.partitionBy(ORG_ID_COL, ACTIVITY_COL).orderBy("first_ts")
    )
    deltas = [{"at": col("first_ts"), "recent": 1}, {"at": col("until"), "recent": -1}]
    interval_end = least(col("last_ts") + interval_literal(lookback), next_start)
    return intervals_df.withColumn("until", interval_end).select(
        ORG_ID_COL, explode_rows(deltas)
    )


def usage_before_conversion(
    conversions_df: DataFrame, events_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the event count, distinct activity count and last event time per distinct conversion.

    The window is ``[converted_at - lookback, converted_at)``. ``events_df`` must be deduplicated
    and have non-null timestamps.
    """
    converted_at = col("converted_at")
    boundaries = [
        {"at": converted_at - interval_literal(lookback), "side": -1},
        {"at": converted_at, "side": 1},
    ]
    event_deltas_df = events_df.select(
        ORG_ID_COL, col("event_ts").alias("at"), "event_ts", lit(1).alias("events")
    )
    timeline_df = (
        conversions_df.select(ORG_ID_COL, converted_at, explode_rows(boundaries))
        .unionByName(event_deltas_df, allowMissingColumns=True)
        .unionByName(
            _build_activity_deltas(events_df, lookback), allowMissingColumns=True
        )
        .withColumn("is_usage", col("side").isNull())
    )
    aggregations = {"events": F.sum, "recent": F.sum, "event_ts": F.max}
    # Boundary rows sort first on timestamp ties, so their totals cover only strictly earlier usage.
    boundary_totals_df = with_running_aggregates(
        timeline_df,
        [ORG_ID_COL],
        time_bucket("at", choose_time_bucket_width(events_df)),
        ["at", "is_usage"],
        aggregations,
    ).filter(~col("is_usage"))

    def get_value_at_conversion(col_name: str) -> Column:
        return F.max(when(col("side") == 1, col(col_name)))

    n_events = zeroifnull(F.sum(col("side") * col("running_events")))
    return boundary_totals_df.groupBy(ORG_ID_COL, converted_at).agg(
        n_events.alias("n_events"),
        zeroifnull(get_value_at_conversion("running_recent")).alias("n_activities"),
        when(n_events > 0, get_value_at_conversion("running_event_ts")).alias(
            "last_event_ts"
        ),
    )

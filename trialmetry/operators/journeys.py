"""Product journey analysis: entry points, sessions, activity transitions and adoption paths."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    struct,
    when,
)

from trialmetry.functions import times
from trialmetry.functions.reports import report_total
from trialmetry.operators.ordered import with_lag
from trialmetry.operators.organisations import (
    has_converted,
    resolve_attribute,
    resolve_attributes,
)
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL


def find_entry_points(events_df: DataFrame) -> DataFrame:
    """Return each organisation's first activity and the hours from sign-up to that activity."""
    first_uses_df = events_df.groupBy(ORG_ID_COL, ACTIVITY_COL).agg(
        F.min("event_ts").alias("event_ts"), *resolve_attributes()
    )
    is_valid = col(ACTIVITY_COL).isNotNull() & col("event_ts").isNotNull()
    first_event = F.min(when(is_valid, struct("event_ts", ACTIVITY_COL)))
    return (
        first_uses_df.groupBy(ORG_ID_COL)
        .agg(
            first_event[ACTIVITY_COL].alias("entry_activity"),
            first_event["event_ts"].alias("entry_ts"),
            times.hours_between(
                resolve_attribute("trial_start"), first_event["event_ts"]
            ).alias("hours_to_entry"),
            has_converted(resolve_attribute("converted")).alias("converted"),
        )
        .dropna(subset="entry_ts")
    )


def sessionize(
    events_df: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each organisation's timestamped events into sessions when inactivity exceeds ``gap``.

    Events in the same ``gap``-wide time bucket always share a session, so they are pre-aggregated.
    The per-organisation sort then scales with the time range rather than the event count.
    """
    buckets_df = (
        events_df.dropna(subset="event_ts")
        .groupBy(ORG_ID_COL, ACTIVITY_COL, times.time_bucket("event_ts", gap))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("n_events"),
        )
    )
    org_window = Window.partitionBy(ORG_ID_COL).orderBy("first_ts", ACTIVITY_COL)
    previous_end_ts = F.max("last_ts").over(
        org_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = times.micros_between(
        previous_end_ts, "first_ts"
    ) <= times.to_micros(gap)
    running_window = org_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        buckets_df.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(running_window))
        .groupBy(ORG_ID_COL, "session_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            count_distinct(ACTIVITY_COL).alias("n_activities"),
        )
    )


def compute_transitions(events_df: DataFrame) -> DataFrame:
    """Compute the count, probability and mean gap of activity transitions within organisations."""
    valid_events_df = events_df.select(ORG_ID_COL, ACTIVITY_COL, "event_ts").dropna()
    gap_seconds = times.micros_between("previous.event_ts", "event_ts") / 1e6
    n_transitions = col("n_transitions")
    return (
        with_lag(valid_events_df, [ORG_ID_COL], "event_ts", carry=[ACTIVITY_COL])
        .dropna(subset="previous")
        .groupBy(
            col(f"previous.{ACTIVITY_COL}").alias("from_activity"),
            col(ACTIVITY_COL).alias("to_activity"),
        )
        .agg(
            count("*").alias("n_transitions"),
            count_distinct(ORG_ID_COL).alias("n_orgs"),
            avg(gap_seconds).alias("mean_gap_seconds"),
        )
        .select(
            "from_activity",
            "to_activity",
            n_transitions,
            "n_orgs",
            (n_transitions / report_total(n_transitions, "from_activity")).alias(
                "probability"
            ),
            "mean_gap_seconds",
        )
    )


def build_adoption_paths(usage_df: DataFrame) -> DataFrame:
    """Return each organisation's outcome and its ``path`` of activities ordered by first use."""
    first_uses = sort_array(collect_list(struct("first_event_ts", ACTIVITY_COL)))
    return (
        usage_df.dropna(subset=[ACTIVITY_COL, "first_event_ts"])
        .groupBy(ORG_ID_COL, "converted")
        .agg(first_uses[ACTIVITY_COL].alias("path"))
    )

"""Per-organisation reports for customer success: health checks, nudges, digests and rankings."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    nullif,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from trialmetry.config import GOALS, Goals
from trialmetry.functions import times
from trialmetry.functions.goals import (
    count_activity_events,
    first_unmet_goal_value,
    is_goal_met,
    count_goals_met,
)
from trialmetry.functions.reports import explode_rows, report_total
from trialmetry.operators.cleaning import clean_org_events
from trialmetry.operators.ordered import choose_time_bucket_width
from trialmetry.operators.organisations import resolve_attribute, resolve_attributes
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL


@dataclass(frozen=True)
class Nudge:
    """A message scheduled after the trial starts, skipped if ``unless_activity`` occurs first."""

    name: str
    after: timedelta
    unless_activity: str | None = None


NUDGES = (
    Nudge(
        "time_tracking_prompt",
        timedelta(days=3),
        unless_activity="PunchClock.PunchedIn",
    ),
    Nudge("trial_ending_email", timedelta(days=20)),
)


def compute_trial_health(
    raw_df: DataFrame,
    as_of: datetime,
    goals: Goals = GOALS,
    inactivity_threshold: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compute health metrics for unconverted trials running at ``as_of``, from earlier events only.

    Any row whose trial has ended or converted excludes its organisation. Such rows dominate a long
    log, so their event timestamps are nulled to let them deduplicate before the shuffle.
    """
    as_of_ts = times.timestamp_literal(as_of)
    is_trial_over = least("trial_end", "converted_at") <= as_of_ts
    events_df = clean_org_events(
        raw_df.withColumn(
            "event_ts", when(is_trial_over, None).otherwise(col("event_ts"))
        )
    )
    is_past_event = col("event_ts") < as_of_ts
    orgs_df = events_df.groupBy(ORG_ID_COL).agg(
        *resolve_attributes(),
        F.max(when(is_past_event, col("event_ts"))).alias("last_event_ts"),
        *(
            count_activity_events(goal.activity, is_past_event).alias(goal.counter)
            for goal in goals
        ),
    )
    remaining_counts = [goal.min_events - col(goal.counter) for goal in goals]
    flags = [count <= 0 for count in remaining_counts]
    is_recently_active = col("last_event_ts") >= times.timestamp_literal(
        as_of - inactivity_threshold
    )
    return (
        orgs_df.filter((col("trial_start") <= as_of_ts) & (col("trial_end") > as_of_ts))
        .filter(_unconverted_at(as_of_ts))
        .select(
            ORG_ID_COL,
            times.whole_days_between(as_of_ts, "trial_end").alias("days_left"),
            count_goals_met(flags).alias("goals_completed"),
            first_unmet_goal_value(flags, [goal.number for goal in goals]).alias(
                "next_goal"
            ),
            first_unmet_goal_value(flags, remaining_counts)
            .cast("int")
            .alias("events_missing"),
            "last_event_ts",
            coalesce(~is_recently_active, lit(True)).alias("quiet"),
        )
    )


def _unconverted_at(timestamp: Column) -> Column:
    return coalesce(col("converted_at") > timestamp, lit(True))


def _with_resolved_dates(events_df: DataFrame) -> DataFrame:
    """Set each event's ``trial_start`` and ``converted_at`` to its organisation's earliest values.

    The join key is salted with the event's time bucket, so a large organisation is spread over
    many tasks, and its dates are replicated only to the buckets in which it has events.
    """
    date_cols = ("trial_start", "converted_at")
    bucket = times.time_bucket("event_ts", choose_time_bucket_width(events_df))
    salted_df = events_df.withColumn("block", zeroifnull(bucket))
    bucket_dates_df = (
        salted_df.groupBy(ORG_ID_COL, "block")
        .agg(*(resolve_attribute(name).alias(name) for name in date_cols))
        .withColumns(
            {
                name: resolve_attribute(name).over(Window.partitionBy(ORG_ID_COL))
                for name in date_cols
            }
        )
    )
    return salted_df.drop(*date_cols).join(bucket_dates_df, [ORG_ID_COL, "block"])


def find_due_nudges(
    events_df: DataFrame, nudges: Sequence[Nudge] = NUDGES, goals: Goals = GOALS
) -> DataFrame:
    """Return one row per organisation and due nudge, with event and goal counts at the due time."""

    def build_nudge_row(nudge: Nudge) -> dict[str, object]:
        due_at = col("trial_start") + times.interval_literal(nudge.after)
        is_before_due = col("event_ts") < due_at
        should_send = _unconverted_at(due_at)
        if nudge.unless_activity is not None:
            should_send &= (
                count_activity_events(nudge.unless_activity, is_before_due) == 0
            )
        return {
            "nudge": nudge.name,
            "due_at": due_at,
            "events_so_far": count_if(is_before_due),
            "goals_so_far": count_goals_met(
                [is_goal_met(goal, is_before_due) for goal in goals]
            ),
            "wanted": should_send,
        }

    return (
        _with_resolved_dates(events_df)
        .dropna(subset="trial_start")
        .groupBy(ORG_ID_COL, "trial_start", "converted_at")
        .agg(explode_rows(map(build_nudge_row, nudges)))
        .filter("wanted")
        .drop("trial_start", "converted_at", "wanted")
    )


def build_weekly_digest(events_df: DataFrame) -> DataFrame:
    """Summarise usage per organisation for all four trial weeks, flagging newly inactive weeks."""
    weekday_bit = F.pow(2, col("day") % 7).cast("int")
    weekly_activity_df = (
        events_df.withColumn("day", times.trial_day())
        .groupBy(ORG_ID_COL, times.trial_week("day").alias("week"), ACTIVITY_COL)
        .agg(F.count("*").alias("n"), bit_or(weekday_bit).alias("weekdays"))
    )
    activity_sort_key = when(
        col(ACTIVITY_COL).isNotNull(), struct(-col("n"), ACTIVITY_COL)
    )

    def restrict_to_week(week: int, value: Column) -> Column:
        return when(col("week") == week, value)

    def count_events(week: int) -> Column:
        return zeroifnull(F.sum(restrict_to_week(week, col("n"))))

    return weekly_activity_df.groupBy(ORG_ID_COL).agg(
        explode_rows(
            {
                "trial_week": week,
                "n_events": count_events(week),
                "n_active_days": zeroifnull(
                    bit_count(bit_or(restrict_to_week(week, col("weekdays"))))
                ),
                "top_activity": F.min(restrict_to_week(week, activity_sort_key))[
                    ACTIVITY_COL
                ],
                "events_change": when(
                    lit(week > 1), count_events(week) - count_events(week - 1)
                ),
                "went_quiet": (count_events(week) == 0) & (count_events(week - 1) > 0),
            }
            for week in times.TRIAL_WEEKS
        )
    )


def rank_by_engagement(profiles_df: DataFrame) -> DataFrame:
    """Rank organisations by event count, overall and within their monthly cohort.

    Ranks are computed once per distinct event count and joined back, which avoids a global sort of
    organisations. A log of n events has fewer than sqrt(2n) distinct counts.
    """
    total_events = col("total_events")
    cohort = coalesce(times.month_label("trial_start"), lit(""))
    orgs_df = profiles_df.select(ORG_ID_COL, cohort.alias("cohort"), total_events)
    rank_window = Window.orderBy(total_events.desc())
    preceding_window = rank_window.rangeBetween(Window.unboundedPreceding, -1)
    cohort_running_count = F.sum("count").over(
        Window.partitionBy("cohort").orderBy(total_events)
    )
    n_events = total_events * col("count")
    ranks_df = (
        orgs_df.groupBy("cohort", total_events)
        .count()
        .withColumns(
            {
                "overall_rank": zeroifnull(F.sum("count").over(preceding_window)) + 1,
                "cohort_percentile": cohort_running_count
                / report_total("count", "cohort"),
                "cumulative_event_share": try_divide(
                    F.sum(n_events).over(rank_window), report_total(n_events)
                ),
            }
        )
    )
    return orgs_df.join(ranks_df, ["cohort", "total_events"]).select(
        ORG_ID_COL,
        nullif("cohort", lit("")).alias("trial_start_month"),
        total_events,
        "overall_rank",
        "cohort_percentile",
        "cumulative_event_share",
    )

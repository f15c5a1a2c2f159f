"""Goal completion times and funnel timing. Events with null timestamps do not count to goals."""

from datetime import datetime, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from trialmetry.config import GOALS, Goal, Goals
from trialmetry.functions import times
from trialmetry.functions.reports import explode_rows, report_total
from trialmetry.operators.ordered import choose_time_bucket_width, exact_median
from trialmetry.operators.organisations import (
    LAST_TRIAL_DAY,
    resolve_attribute,
    resolve_attributes,
)
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder


def _filter_goal_events(events: DataFrame, goals: Goals) -> DataFrame:
    """Return timestamped events matching a goal, tagged with its ``goal_no`` and ``min_events``."""
    goal_rows = explode_rows(
        {
            "goal_no": goal.number,
            "goal_activity": goal.activity,
            "min_events": goal.min_events,
        }
        for goal in goals
    )
    return (
        events.filter(col(ACTIVITY_COL).isin([goal.activity for goal in goals]))
        .filter(col("event_ts").isNotNull())
        .select(ORG_ID_COL, ACTIVITY_COL, "event_ts", goal_rows)
        .filter(col(ACTIVITY_COL) == col("goal_activity"))
        .drop(ACTIVITY_COL, "goal_activity")
    )


def compute_goal_completion_times(events: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Compute ``reached_at`` per organisation and goal: when its event count hit ``min_events``.

    The constant rank limit lets each task drop all later events before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy(ORG_ID_COL, "goal_no").orderBy("event_ts")
    )
    return (
        _filter_goal_events(events, goals)
        .withColumn("rank", rank)
        .filter(col("rank") <= max(goal.min_events for goal in goals))
        .filter(col("rank") == col("min_events"))
        .select(ORG_ID_COL, "goal_no", col("event_ts").alias("reached_at"))
    )


def _get_trial_starts(events: DataFrame) -> DataFrame:
    return events.groupBy(ORG_ID_COL).agg(
        resolve_attribute("trial_start").alias("trial_start")
    )


def time_to_goal(events: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Return the completion time, days since trial start and order of each organisation's goals."""
    org_window = Window.partitionBy(ORG_ID_COL).orderBy("reached_at", "goal_no")
    return (
        compute_goal_completion_times(events, goals)
        .join(_get_trial_starts(events), ORG_ID_COL)
        .select(
            ORG_ID_COL,
            "goal_no",
            "reached_at",
            times.days_between("trial_start", "reached_at").alias("days_to_goal"),
            row_number().over(org_window).alias("reach_order"),
        )
    )


def activation_curve(
    events: DataFrame, goals: Goals = GOALS, last_day: int = LAST_TRIAL_DAY
) -> DataFrame:
    """Compute cumulative activation (all goals completed) by monthly cohort and trial day."""
    activations = (
        compute_goal_completion_times(events, goals)
        .groupBy(ORG_ID_COL)
        .agg(when(count("*") == len(goals), F.max("reached_at")).alias("activated_at"))
    )
    orgs = (
        _get_trial_starts(events)
        .dropna(subset="trial_start")
        .join(activations, ORG_ID_COL, "left")
        .select(
            times.month_label("trial_start").alias("trial_start_month"),
            times.trial_day(times.days_between("trial_start", "activated_at")).alias(
                "day"
            ),
        )
    )
    daily_counts = orgs.groupBy("trial_start_month").agg(
        explode_rows(
            {
                "trial_day": day,
                "n_orgs": count("*"),
                "n_new": count_if(col("day") == day),
            }
            for day in range(last_day + 1)
        )
    )
    cohort_window = Window.partitionBy("trial_start_month").orderBy("trial_day")
    return daily_counts.withColumn(
        "n_activated", F.sum("n_new").over(cohort_window)
    ).withColumn("activation_rate", col("n_activated") / col("n_orgs"))


def _build_stage_intervals(
    events: DataFrame, as_of: datetime, goals: Goals
) -> DataFrame:
    """Return the ``entered`` and ``left`` dates for each trial and ``funnel_stage``."""
    reached_date = col("reached_at").cast("date")
    goal_dates = (
        compute_goal_completion_times(events, goals)
        .groupBy(ORG_ID_COL)
        .agg(
            *(
                F.min(when(_matches_goal(goal), reached_date)).alias(goal.flag)
                for goal in goals
            )
        )
    )
    end_date = least("trial_end", "converted_at", times.timestamp_literal(as_of)).cast(
        "date"
    )
    trials = (
        events.groupBy(ORG_ID_COL)
        .agg(*resolve_attributes())
        .dropna(subset=["trial_start", "trial_end"])
        .select(
            ORG_ID_COL,
            col("trial_start").cast("date").alias("opened"),
            end_date.alias("closed"),
        )
    )
    boundaries = [
        col("opened"),
        *(coalesce(goal.flag, "closed") for goal in goals),
        col("closed"),
    ]
    intervals = explode_rows(
        {"funnel_stage": stage, "entered": start, "left": least(end, "closed")}
        for stage, (start, end) in enumerate(pairwise(accumulate(boundaries, greatest)))
    )
    return (
        trials.join(goal_dates, ORG_ID_COL, "left")
        .select(intervals)
        .filter(col("entered") < col("left"))
    )


def compute_funnel_history(
    events: DataFrame, as_of: datetime, goals: Goals = GOALS
) -> DataFrame:
    """Compute end-of-day counts of open trials by funnel stage for each date before ``as_of``.

    A trial contributes +1 on entering a stage and -1 on leaving it. A running sum by date then
    gives the daily counts without generating a row per trial and day.
    """
    snapshot_date = col("snapshot_date")
    deltas = explode_rows(
        {"snapshot_date": col(name), "change": change}
        for name, change in (("entered", 1), ("left", -1))
    )
    stage_window = Window.partitionBy("funnel_stage").orderBy(snapshot_date)
    forward_fill_dates = explode(sequence(snapshot_date, date_sub("next_move", 1)))
    return (
        _build_stage_intervals(events, as_of, goals)
        .select("funnel_stage", deltas)
        .groupBy("funnel_stage", snapshot_date)
        .agg(F.sum("change").alias("change"))
        .withColumn("n_orgs", F.sum("change").over(stage_window))
        .withColumn("next_move", lead(snapshot_date).over(stage_window))
        .filter(col("n_orgs") > 0)
        .select(forward_fill_dates.alias("snapshot_date"), "funnel_stage", "n_orgs")
        .withColumn("share", col("n_orgs") / report_total("n_orgs", "snapshot_date"))
    )


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    """Return a cumulative window ordered by event time.

    Later goals sort first on ties, so simultaneous events never count as following an earlier goal.
    """
    window = Window.partitionBy(*partition_cols).orderBy("event_ts", desc("goal_no"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _matches_goal(goal: Goal) -> Column:
    return col("goal_no") == goal.number


def _with_running_counts(
    goal_events: DataFrame, goals: Goals, window: WindowSpec
) -> DataFrame:
    """Add ``seen``, an array of running event counts in goal order."""
    running_counts = (count_if(_matches_goal(goal)).over(window) for goal in goals)
    return goal_events.withColumn("seen", array(*running_counts))


def _count_since_last_marker(
    is_marker: Column, running_count: Column, window: WindowSpec
) -> Column:
    """Return the increase in ``running_count`` since the last marker row, or null if none yet."""
    return running_count - F.max(when(is_marker, running_count)).over(window)


def _prune_funnel_events(
    goal_events: DataFrame, goals: Goals, width: timedelta
) -> DataFrame:
    """Prune each time bucket independently to the events that could affect stage completion.

    A goal requiring k events depends only on the first k after the previous stage was completed.
    That completion is either before the bucket or at an event retained for the previous goal.
    """
    bucket_window = _cumulative_window(ORG_ID_COL, "block")
    bucketed = goal_events.withColumn("block", times.time_bucket("event_ts", width))
    counts = col("seen")
    is_candidate = col("kept")
    flagged = _with_running_counts(bucketed, goals, bucket_window).withColumn(
        "kept", _matches_goal(goals[0]) & (counts[0] <= goals[0].min_events)
    )
    for index, (prev_goal, goal) in enumerate(pairwise(goals), 1):
        n_since_prev = _count_since_last_marker(
            is_candidate & _matches_goal(prev_goal), counts[index], bucket_window
        )
        within_limit = coalesce(n_since_prev, counts[index]) <= goal.min_events
        flagged = flagged.withColumn(
            "kept", is_candidate | _matches_goal(goal) & within_limit
        )
    return flagged.filter("kept").select(*goal_events.columns)


def compute_stage_completion_times(
    events: DataFrame, goals: Goals = GOALS, width: timedelta | None = None
) -> DataFrame:
    """Compute each organisation's completion time and duration per stage of the strict funnel.

    A stage counts only events strictly after the previous stage was completed.
    ``micros_taken`` is null for the first stage.
    """
    org_window = _cumulative_window(ORG_ID_COL)
    goal_events = _prune_funnel_events(
        _filter_goal_events(events, goals),
        goals,
        width or choose_time_bucket_width(events),
    )
    counts, passed = col("seen"), col("passed")
    goal_events = _with_running_counts(goal_events, goals, org_window).withColumn(
        "passed", _matches_goal(goals[0]) & (counts[0] == goals[0].min_events)
    )
    for index, (prev_goal, goal) in enumerate(pairwise(goals), 1):
        n_since_prev = _count_since_last_marker(
            passed & _matches_goal(prev_goal), counts[index], org_window
        )
        goal_events = goal_events.withColumn(
            "passed", passed | _matches_goal(goal) & (n_since_prev == goal.min_events)
        )
    prev_passed_at = lag("event_ts").over(
        Window.partitionBy(ORG_ID_COL).orderBy("event_ts")
    )
    return goal_events.filter("passed").select(
        ORG_ID_COL,
        col("goal_no").alias("stage"),
        col("event_ts").alias("passed_at"),
        times.micros_between(prev_passed_at, "event_ts").alias("micros_taken"),
    )


def time_ordered_funnel(events: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Compute the organisation count and exact median duration in hours per strict funnel stage."""
    sign_ups = events.select(ORG_ID_COL).distinct().withColumn("stage", lit(0))
    completions = compute_stage_completion_times(events, goals).unionByName(
        sign_ups, allowMissingColumns=True
    )
    durations = checkpoint_to_shared_folder(
        completions.groupBy("stage", "micros_taken").count()
    )
    medians = exact_median(durations.dropna(), "stage", "micros_taken", "count")
    stage_counts = durations.agg(
        explode_rows(
            {
                "stage": k,
                "n_orgs": zeroifnull(F.sum(when(col("stage") == k, col("count")))),
            }
            for k in (0, *(goal.number for goal in goals))
        )
    )
    median_hours = (col("median") / times.to_micros(times.HOUR)).alias("median_hours")
    return stage_counts.join(medians, "stage", "left").select(
        "stage", "n_orgs", median_hours
    )

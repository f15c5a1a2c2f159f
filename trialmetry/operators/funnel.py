"""Goal completion and the activation funnel. Results do not depend on event order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, try_divide, zeroifnull

from trialmetry.config import GOALS, Goals
from trialmetry.functions.goals import (
    all_goals_met,
    first_unmet_goal_value,
    flag_columns,
    funnel_stage,
    is_goal_met,
    count_goals_met,
)
from trialmetry.functions.reports import explode_rows, report_total
from trialmetry.functions.stats import percent
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL


def compute_goal_completion(profiles: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Count the organisations that met each goal, with a final row for those that met all goals."""
    counts = {f"G{goal.number} {goal.title}": count_if(goal.flag) for goal in goals}
    counts[f"All {len(goals)}"] = count_if("trial_activated")
    return profiles.agg(
        explode_rows(
            {
                "goal": label,
                "n_orgs": count,
                "completion_rate": try_divide(count, F.count("*")),
            }
            for label, count in counts.items()
        )
    )


def goals_completed_breakdown(profiles: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Count organisations by number of goals met and compare their conversion with the baseline."""
    n_orgs = col("n_orgs")
    n_converted = col("n_converted")
    baseline = report_total(n_converted) / report_total(n_orgs)
    return (
        profiles.groupBy(
            count_goals_met(flag_columns(goals)).alias("goals_completed_n")
        )
        .agg(F.count("*").alias("n_orgs"), count_if("converted").alias("n_converted"))
        .select(
            "goals_completed_n",
            n_orgs,
            (n_orgs / report_total(n_orgs)).alias("share_of_orgs"),
            n_converted,
            (n_orgs - n_converted).alias("n_not_converted"),
            (n_converted / n_orgs).alias("conv_rate"),
            (n_converted / n_orgs < baseline).alias("below_baseline"),
        )
        .orderBy("goals_completed_n")
    )


def sequential_funnel(profiles: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Count organisations that met goals 1 to k per stage k, with drop-off from the prior stage."""
    stage = funnel_stage(flag_columns(goals))
    stage_counts = [count_if(stage >= k) for k in range(len(goals) + 1)]
    return profiles.agg(
        explode_rows(
            {
                "stage": k,
                "label": goals[k - 1].requirement if k else "Signed up",
                "n_orgs": count,
                "pct_of_start": percent(count, stage_counts[0]),
                "n_dropped": prev_count - count,
                "drop_pct": zeroifnull(percent(prev_count - count, prev_count)),
            }
            for k, (prev_count, count) in enumerate(
                zip([stage_counts[0], *stage_counts], stage_counts)
            )
        )
    )


def bottleneck_distribution(profiles: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Count organisations by their first unmet goal."""
    titles = [f"{goal.number} {goal.title}" for goal in goals]
    bottleneck = first_unmet_goal_value(flag_columns(goals), titles, "Fully Activated")
    return (
        profiles.groupBy(bottleneck.alias("first_bottleneck"))
        .agg(F.count("*").alias("n_orgs"))
        .withColumn("pct", percent(col("n_orgs"), report_total("n_orgs")))
        .orderBy(desc("n_orgs"), "first_bottleneck")
    )


def in_window_activation(
    events: DataFrame, goals: Goals = GOALS, window_days: Sequence[int] = (14, 7)
) -> DataFrame:
    """Compute goal completion overall, within the trial and within its first ``window_days``."""
    windows = {"n_any_time": None, "n_within_trial": col("event_within_trial")}
    windows |= {
        f"n_first_{n}_days": col("days_into_trial").between(0, n) for n in window_days
    }
    goal_events = events.filter(
        col(ACTIVITY_COL).isin([goal.activity for goal in goals])
    )
    flags = goal_events.groupBy(ORG_ID_COL).agg(
        *(
            is_goal_met(goal, event_filter).alias(f"{window}_{goal.number}")
            for window, event_filter in windows.items()
            for goal in goals
        )
    )

    def count_orgs_meeting(required_goals: Goals, window: str) -> Column:
        return count_if(
            all_goals_met([col(f"{window}_{goal.number}") for goal in required_goals])
        )

    goals_by_label = {f"G{goal.number}": [goal] for goal in goals} | {
        f"All {len(goals)}": goals
    }
    return flags.agg(
        explode_rows(
            {"goal": label}
            | {window: count_orgs_meeting(required_goals, window) for window in windows}
            for label, required_goals in goals_by_label.items()
        )
    )

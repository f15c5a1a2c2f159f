"""Warehouse layers: staging, organisation-by-activity counts, and the goals and activation marts.

Unlike the analyses, the marts keep an unknown outcome as null, measure time to convert in
fractional days, and include events with a null activity in an organisation's total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    lit,
    struct,
    when,
)

from trialmetry.config import EXTRA_COUNTERS, GOALS, MART_TIERS, Goals, ModuleRules
from trialmetry.functions import labels
from trialmetry.functions.goals import (
    all_goals_met,
    first_unmet_goal_value,
    flag_columns,
    funnel_stage,
    count_goals_met,
)
from trialmetry.functions.modules import first_module_sql
from trialmetry.functions.stats import percent
from trialmetry.functions.times import month_label, month_start
from trialmetry.operators.cleaning import drop_null_orgs
from trialmetry.operators.organisations import resolve_attribute, resolve_attributes
from trialmetry.schemas import ACTIVITY_COL, ATTRIBUTE_COLUMNS, ORG_ID_COL

# Defined as a SQL string because the staging view stores it in the catalog.
_DAYS_TO_CONVERT = (
    "CASE WHEN converted THEN "
    "CAST(CAST(converted_at - trial_start AS DECIMAL(18, 6)) * 1000000 AS BIGINT) / 86400e6 "
    "END AS days_to_convert"
)


def staging_columns(rules: ModuleRules) -> list[str]:
    """Return the SQL select expressions that transform cleaned events into staged events."""
    return ["*", _DAYS_TO_CONVERT, f"{first_module_sql(rules)} AS module_name"]


def staging_events(clean: DataFrame, rules: ModuleRules) -> DataFrame:
    """Add each event's ``days_to_convert`` and product ``module_name``."""
    return clean.selectExpr(*staging_columns(rules))


def aggregate_activity_totals(
    staged_df: DataFrame, early_day_cutoffs: Sequence[int] = (7, 14)
) -> DataFrame:
    """Aggregate total usage, early usage and event attributes per organisation and activity.

    The result is sufficient to build the goals mart.
    """
    days_into_trial = col("days_into_trial")
    return (
        drop_null_orgs(staged_df)
        .groupBy(ORG_ID_COL, ACTIVITY_COL, "module_name")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            *(
                count_if(days_into_trial.between(0, n)).alias(f"events_first_{n}_days")
                for n in early_day_cutoffs
            ),
            count_if("event_within_trial").alias("events_within_trial"),
            *resolve_attributes(),
        )
    )


def org_activity_counts(
    staged_df: DataFrame, early_day_cutoffs: Sequence[int] = (7, 14)
) -> DataFrame:
    """Return ``aggregate_activity_totals`` with organisation-level attributes on every row.

    Attributes are resolved over the aggregated rows, so the events are scanned only once.
    """
    attributes = {
        name: resolve_attribute(name).over(Window.partitionBy(ORG_ID_COL))
        for name in ATTRIBUTE_COLUMNS
    }
    counts_df = aggregate_activity_totals(staged_df, early_day_cutoffs).withColumns(
        attributes
    )
    return counts_df.selectExpr("*", _DAYS_TO_CONVERT)


def _sum_for_activity(activity: str, counted: str) -> Column:
    return F.sum(when(col(ACTIVITY_COL) == activity, col(counted)).otherwise(0))


def goals_mart(
    counts: DataFrame,
    goals: Goals = GOALS,
    extra_counters: Mapping[str, str] = EXTRA_COUNTERS,
    counted: str = "event_count",
) -> DataFrame:
    """Build the goals mart, with one row of usage counters and goal flags per organisation.

    Counters sum the column named by ``counted``. For example, pass ``events_within_trial`` to
    require that goals are met during the trial.
    """
    counters = {goal.counter: goal.activity for goal in goals} | dict(extra_counters)
    totals_df = counts.groupBy(ORG_ID_COL).agg(
        *resolve_attributes(),
        *(
            _sum_for_activity(activity, counted).alias(name)
            for name, activity in counters.items()
        ),
        F.count(ACTIVITY_COL).alias("unique_activities_used"),
        F.sum("event_count").alias("total_events"),
    )
    flags = [col(goal.counter) >= goal.min_events for goal in goals]
    return totals_df.select(
        ORG_ID_COL,
        "trial_start",
        "trial_end",
        "converted",
        "converted_at",
        expr(_DAYS_TO_CONVERT),
        *counters,
        "unique_activities_used",
        "total_events",
        *(flag.alias(goal.flag) for goal, flag in zip(goals, flags)),
        count_goals_met(flags).alias("goals_completed_count"),
    )


def with_account_state(goals_mart_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Overwrite goals mart attributes from matching rows in ``states_df``, including nulls."""
    state_structs_df = states_df.select(
        ORG_ID_COL, struct(*ATTRIBUTE_COLUMNS).alias("state")
    )
    current_state = coalesce("state", struct(*ATTRIBUTE_COLUMNS))
    updated_df = goals_mart_df.join(state_structs_df, ORG_ID_COL, "left").withColumns(
        {name: current_state[name] for name in ATTRIBUTE_COLUMNS}
    )
    return updated_df.withColumn("days_to_convert", expr(_DAYS_TO_CONVERT)).drop(
        "state"
    )


def activation_mart(goals_mart_df: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Derive the activation status, first unmet goal, tier and segment of each goals mart row."""
    flags = flag_columns(goals)
    activated = all_goals_met(flags)
    segment = labels.activation_segment(activated, col("converted"))
    first_incomplete_goal = first_unmet_goal_value(
        flags, [goal.requirement for goal in goals], "None — Fully Activated"
    )
    tier = labels.engagement_tier(col("unique_activities_used"), MART_TIERS)
    return goals_mart_df.select(
        ORG_ID_COL,
        "trial_start",
        "trial_end",
        month_start("trial_start").cast("timestamp_ntz").alias("trial_cohort_month"),
        "converted",
        "converted_at",
        "days_to_convert",
        activated.alias("trial_activated"),
        labels.activation_status(activated).alias("activation_status"),
        segment.alias("activation_conversion_segment"),
        *flags,
        "goals_completed_count",
        funnel_stage(flags).alias("sequential_funnel_stage"),
        first_incomplete_goal.alias("first_incomplete_goal"),
        tier.alias("engagement_tier"),
        "unique_activities_used",
        "total_events",
    )


def with_build_time(mart_df: DataFrame) -> DataFrame:
    """Add the same ``created_at`` timestamp to every row."""
    return mart_df.withColumn("created_at", current_timestamp())


def build_reconciliation_report(
    activation_df: DataFrame, goals: Goals = GOALS
) -> DataFrame:
    """Return a single row of summary metrics for validating a mart build."""
    activated = col("trial_activated")
    converted = col("converted")
    n_orgs = F.count("*")
    segment_counts = {
        "n_activated_converted": count_if(activated & converted),
        "n_activated_only": count_if(activated & ~converted),
        "n_converted_only": count_if(~activated & converted),
    }
    return activation_df.agg(
        n_orgs.alias("n_orgs"),
        *(count_if(goal.flag).alias(f"n_goal_{goal.number}") for goal in goals),
        count_if(activated).alias("n_activated"),
        F.round(percent(count_if(activated), n_orgs), 1).alias("activation_pct"),
        F.round(percent(count_if(converted), F.count(converted)), 1).alias(
            "conversion_pct"
        ),
        *(count.alias(name) for name, count in segment_counts.items()),
        (n_orgs - sum(segment_counts.values())).alias("n_neither"),
    )


def build_segment_cube(activation_df: DataFrame) -> DataFrame:
    """Aggregate organisations, events and conversions by cohort, tier and funnel stage.

    Subtotals are labelled ``ALL``.
    """
    dimensions = {
        "cohort": coalesce(month_label("trial_start"), lit("unknown")),
        "engagement_tier": col("engagement_tier"),
        "funnel_stage": col("sequential_funnel_stage").cast("string"),
    }
    return (
        activation_df.withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.count("*").alias("n_orgs"),
            count_if("converted").alias("n_converted"),
            F.sum("total_events").alias("n_events"),
        )
        .fillna("ALL", list(dimensions))
        .withColumn("conv_rate", col("n_converted") / col("n_orgs"))
    )

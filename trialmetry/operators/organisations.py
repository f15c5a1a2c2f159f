"""Per-organisation DataFrames used as input to most analyses.

Each uses one partial aggregation of the events, reducing an organisation of any size to a few rows
before any join or sort. Catalyst prunes the columns that an analysis does not read.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
)

from trialmetry.config import ANALYSIS_TIERS, GOALS, Goals
from trialmetry.functions.goals import all_goals_met, flag_columns, is_goal_met
from trialmetry.functions.labels import engagement_tier
from trialmetry.functions.reports import report_total
from trialmetry.functions.stats import TwoByTwo
from trialmetry.functions.times import (
    days_between,
    timestamp_literal,
    trial_day,
    whole_days_between,
)
from trialmetry.operators.cleaning import clean_org_events
from trialmetry.schemas import ACTIVITY_COL, ATTRIBUTE_COLUMNS, ORG_ID_COL

LAST_TRIAL_DAY = 30
# Many organisations convert after their trial ends, so follow-up lasts twice the trial length.
FOLLOW_UP_DAYS = 60


def resolve_attribute(attribute: str) -> Column:
    """Return an aggregate that resolves conflicts, preferring true or the earliest timestamp."""
    return F.max(attribute) if attribute == "converted" else F.min(attribute)


def resolve_attributes() -> list[Column]:
    """Return aggregates for all four attributes, aliased by name; null if every value is null."""
    return [resolve_attribute(name).alias(name) for name in ATTRIBUTE_COLUMNS]


def has_converted(flag: Column | str = "converted") -> Column:
    """Return the conversion flag used by the analyses, treating null as not converted."""
    return coalesce(flag, lit(False))


def observed_for(days: int, as_of: datetime) -> Column:
    """Return whether a trial started at least ``days`` before ``as_of``; null without a start."""
    return days_between("trial_start", timestamp_literal(as_of)) >= days


def converted_within(days: int) -> Column:
    """Return whether the organisation converted within ``days`` of the trial start.

    Conversions with a missing timestamp count as within the period.
    """
    is_after_cutoff = days_between("trial_start", "converted_at") > days
    return has_converted() & ~coalesce(is_after_cutoff, lit(False))


def profile_columns(goals: Goals) -> list[Column | str]:
    """Return profile columns derived from an organisation's attributes, totals and goal flags."""
    flags = flag_columns(goals)
    return [
        ORG_ID_COL,
        has_converted().alias("converted"),
        "trial_start",
        "trial_end",
        "converted_at",
        "total_events",
        "unique_acts",
        "first_event_ts",
        "last_event_ts",
        whole_days_between("trial_start", "converted_at").alias("days_to_convert"),
        whole_days_between("first_event_ts", "last_event_ts").alias(
            "trial_active_days"
        ),
        engagement_tier(col("unique_acts"), ANALYSIS_TIERS).alias("engagement_tier"),
        *flags,
        all_goals_met(flags).alias("trial_activated"),
    ]


def build_org_profiles(events_df: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Build one row per organisation with its outcome, dates, usage counts, tier and goal flags.

    Event and distinct activity counts exclude null activities; durations are in whole days.
    """
    totals_df = events_df.groupBy(ORG_ID_COL).agg(
        *resolve_attributes(),
        count(ACTIVITY_COL).alias("total_events"),
        count_distinct(ACTIVITY_COL).alias("unique_acts"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        *(is_goal_met(goal).alias(goal.flag) for goal in goals),
    )
    return totals_df.select(*profile_columns(goals))


def build_goal_profiles(raw_df: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Return the outcome, dates and goal flags of ``build_org_profiles`` with far less shuffling.

    Timestamps are only needed to distinguish events for goals that require more than one. They
    are nulled on all other rows, which deduplicate to a few per organisation before the shuffle.
    """
    needs_timestamp = col(ACTIVITY_COL).isin(
        [goal.activity for goal in goals if goal.min_events > 1]
    )
    events_df = clean_org_events(
        raw_df.withColumn("event_ts", when(needs_timestamp, col("event_ts")))
    )
    return build_org_profiles(events_df, goals).select(
        ORG_ID_COL,
        *ATTRIBUTE_COLUMNS,
        "days_to_convert",
        *flag_columns(goals),
        "trial_activated",
    )


def _aggregate_usage_by(events_df: DataFrame, group_col: str) -> DataFrame:
    counts_df = events_df.groupBy(ORG_ID_COL, group_col).agg(
        count("*").alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
        resolve_attribute("converted").alias("converted"),
    )
    org_window = Window.partitionBy(ORG_ID_COL).orderBy(group_col)
    unbounded_window = org_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "converted": has_converted(
                resolve_attribute("converted").over(unbounded_window)
            ),
            "counts_org": row_number().over(org_window) == 1,
        }
    )


def aggregate_activity_usage(events_df: DataFrame) -> DataFrame:
    """Compute ``event_count`` and ``first_event_ts`` per organisation and activity, including null.

    ``converted`` is the organisation's outcome. ``counts_org`` is true on exactly one row per
    organisation, so reports can compute the population size and group counts in the same pass.
    """
    return _aggregate_usage_by(events_df, ACTIVITY_COL)


def aggregate_daily_usage(
    events_df: DataFrame, last_day: int = LAST_TRIAL_DAY
) -> DataFrame:
    """Aggregate usage like ``aggregate_activity_usage``, but per ``trial_day``.

    Unknown days and days after ``last_day`` are grouped under a null ``trial_day``.
    """
    day = trial_day()
    return _aggregate_usage_by(
        events_df.withColumn("trial_day", when(day <= last_day, day)), "trial_day"
    )


def aggregate_audiences(
    usage_df: DataFrame, group_col: str = ACTIVITY_COL, *extra_aggs: Column
) -> DataFrame:
    """Count organisations and converters per non-null ``group_col``, with population totals.

    ``extra_aggs`` run in the same pass. Use ``audience_conversion_table`` to read the result.
    """
    converted = col("converted")
    is_first_org_row = col("counts_org")
    group_counts_df = usage_df.groupBy(group_col).agg(
        count("*").alias("n_users"),
        count_if(converted).alias("n_users_converted"),
        count_if(is_first_org_row).alias("n_all"),
        count_if(is_first_org_row & converted).alias("n_all_converted"),
        *extra_aggs,
    )
    population_totals = {
        name: report_total(name) for name in ("n_all", "n_all_converted")
    }
    return group_counts_df.withColumns(population_totals).filter(
        col(group_col).isNotNull()
    )


def audience_conversion_table() -> TwoByTwo:
    """Build a 2x2 conversion table of an ``aggregate_audiences`` group vs. other organisations."""
    count_cols = ("n_users", "n_users_converted", "n_all", "n_all_converted")
    return TwoByTwo.against_rest(*map(col, count_cols))

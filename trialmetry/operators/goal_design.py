"""Evaluate candidate goals and compare activation definitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from trialmetry.config import GoalRule
from trialmetry.functions.goals import (
    all_goals_met,
    count_activity_events,
    first_unmet_goal_value,
    funnel_stage,
    count_goals_met,
)
from trialmetry.functions.reports import explode_rows
from trialmetry.functions.stats import TwoByTwo, to_decimal
from trialmetry.operators.conversion import conversion_table_by_flag
from trialmetry.operators.feature_matrix import get_activity_count
from trialmetry.operators.organisations import (
    aggregate_audiences,
    has_converted,
    resolve_attribute,
)
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import create_local_dataframe

# A goal is realistic (neither trivial nor unattainable) if its completion rate is in this range.
MIN_COMPLETION, MAX_COMPLETION = 0.05, 0.6


def _count_achievers(thresholds: Sequence[int]) -> Column:
    """Count the organisations that reach each threshold, and how many of them converted."""
    event_count = col("event_count")
    converted = col("converted")
    threshold_counts = (
        struct(
            lit(threshold).alias("min_events"),
            count_if(event_count >= threshold).alias("n_achieved"),
            count_if((event_count >= threshold) & converted).alias("n_converted"),
        )
        for threshold in thresholds
    )
    return array(*threshold_counts)


def sweep_thresholds(
    usage_df: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Compute completion and conversion rates for each candidate (activity, threshold) goal."""
    count_cols = ("n_achieved", "n_converted", "n_all", "n_all_converted")
    conversion_table = TwoByTwo.against_rest(*map(col, count_cols))
    return (
        aggregate_audiences(
            usage_df, ACTIVITY_COL, _count_achievers(thresholds).alias("levels")
        )
        .select("*", inline("levels"))
        .select(
            ACTIVITY_COL,
            "min_events",
            "n_achieved",
            conversion_table.share.alias("completion_rate"),
            conversion_table.rate.alias("conv_achieved"),
            conversion_table.other_rate.alias("conv_not"),
            conversion_table.share.between(MIN_COMPLETION, MAX_COMPLETION).alias(
                "realistic"
            ),
        )
    )


def _is_rule_met(rule: GoalRule) -> Column:
    has_deadline = rule.within_days is not None
    within_deadline = (
        col("days_into_trial").between(0, rule.within_days) if has_deadline else None
    )
    return count_activity_events(rule.activity, within_deadline) >= rule.min_events


def compute_goal_set_progress(
    events_df: DataFrame, goal_sets: Mapping[str, Sequence[GoalRule]]
) -> DataFrame:
    """Compute each organisation's progress against every goal set in a single aggregation."""
    if not goal_sets:
        schema = (
            "goal_set string, organization_id string, n_goals int, goals_completed int, "
            "funnel_stage int, blocking_activity string, activated boolean, converted boolean"
        )
        return create_local_dataframe(events_df.sparkSession, [], schema)
    unique_rules = dict.fromkeys(
        rule for goal_set in goal_sets.values() for rule in goal_set
    )
    flag_names = {rule: f"met_{index}" for index, rule in enumerate(unique_rules)}

    def build_progress_row(
        name: str, goal_set: Sequence[GoalRule]
    ) -> dict[str, object]:
        flags = [col(flag_names[rule]) for rule in goal_set]
        return {
            "goal_set": name,
            ORG_ID_COL: col(ORG_ID_COL),
            "n_goals": len(goal_set),
            "goals_completed": count_goals_met(flags),
            "funnel_stage": funnel_stage(flags),
            "blocking_activity": first_unmet_goal_value(
                flags, [rule.activity for rule in goal_set]
            ),
            "activated": all_goals_met(flags),
            "converted": has_converted(),
        }

    rule_flags_df = events_df.groupBy(ORG_ID_COL).agg(
        resolve_attribute("converted").alias("converted"),
        *(_is_rule_met(rule).alias(name) for rule, name in flag_names.items()),
    )
    return rule_flags_df.select(
        explode_rows(build_progress_row(*entry) for entry in goal_sets.items())
    )


def compare_definitions(progress_df: DataFrame) -> DataFrame:
    """Measure how well each goal set from ``compute_goal_set_progress`` predicts conversion."""
    conversion_table = conversion_table_by_flag(col("activated"))
    recall = try_divide(conversion_table.successes, count_if("converted"))
    return progress_df.groupBy("goal_set", "n_goals").agg(
        conversion_table.size.alias("n_activated"),
        conversion_table.share.alias("activation_rate"),
        conversion_table.rate.alias("conv_if_activated"),
        conversion_table.other_rate.alias("conv_if_not_activated"),
        recall.alias("share_of_converters"),
        conversion_table.p_value.alias("p_value"),
    )


def select_goals_greedily(
    count_maps_df: DataFrame,
    n_goals: int = 5,
    thresholds: Sequence[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Choose goals by greedy forward selection from the output of ``build_count_maps``.

    Each step adds the realistic goal that maximises activated converters in excess of what the
    overall conversion rate predicts, using one aggregation over the organisations still activated.
    """
    activated_df = checkpoint_to_shared_folder(
        count_maps_df.select("converted", "counts")
    )
    n_all, n_all_converted = activated_df.agg(count("*"), count_if("converted")).first()
    completion_rate = col("n_achieved") / n_all
    excess_conversion_score = (
        to_decimal(col("n_converted")) * n_all
        - to_decimal(col("n_achieved")) * n_all_converted
    )

    def find_candidates(orgs_df: DataFrame) -> DataFrame:
        usage_df = orgs_df.select(
            "converted", explode("counts").alias(ACTIVITY_COL, "event_count")
        )
        threshold_counts_df = usage_df.groupBy(ACTIVITY_COL).agg(
            inline(_count_achievers(thresholds))
        )
        return threshold_counts_df.filter(completion_rate >= MIN_COMPLETION)

    realistic_df = checkpoint_to_shared_folder(
        find_candidates(activated_df).filter(completion_rate <= MAX_COMPLETION)
    )
    selected_goals, candidates_df = [], realistic_df
    while len(selected_goals) < n_goals:
        best_candidate = candidates_df.orderBy(
            excess_conversion_score.desc(), ACTIVITY_COL, "min_events"
        ).first()
        if best_candidate is None:
            break
        activity, min_events, n_achieved, n_converted = best_candidate
        selected_goals.append(
            (
                len(selected_goals) + 1,
                activity,
                min_events,
                n_achieved,
                n_converted / n_achieved,
            )
        )
        activated_df = activated_df.filter(get_activity_count(activity) >= min_events)
        realistic_df = realistic_df.filter(col(ACTIVITY_COL) != activity)
        candidates_df = find_candidates(activated_df).join(
            realistic_df, [ACTIVITY_COL, "min_events"], "left_semi"
        )
    schema = "round_no int, activity_name string, min_events int, n_activated bigint, conv_rate double"
    return create_local_dataframe(count_maps_df.sparkSession, selected_goals, schema)

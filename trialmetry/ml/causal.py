"""Estimates the effect of meeting a goal on conversion, adjusting for self-selection.

Achievers are compared with similar organisations using overlap weights (Li, Morgan and Zaslavsky,
"Balancing Covariates via Propensity Score Weighting", 2018). The estimate is causal only if there
is no unmeasured confounding; an A/B test is still needed to confirm it.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from trialmetry.config import GOALS, Goal, Goals
from trialmetry.functions.times import EPOCH, days_between, timestamp_literal
from trialmetry.ml.logistic import fit_logistic, predict_probability
from trialmetry.ml.traits import get_first_signup_traits, one_hot_encode_traits
from trialmetry.operators.conversion import conversion_table_by_flag
from trialmetry.operators.feature_matrix import build_count_maps, get_activity_count
from trialmetry.operators.organisations import (
    FOLLOW_UP_DAYS,
    converted_within,
    observed_for,
)
from trialmetry.schemas import ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.threads import run_in_parallel

# Minimal regularisation to keep the propensity coefficients finite under perfect separation.
PROPENSITY_PENALTY = 1e-4
# The trial day by which an organisation must meet a goal to count as treated.
LANDMARK_DAYS = 14


def _is_goal_achieved(goal: Goal) -> Column:
    return get_activity_count(goal.activity) >= goal.min_events


def _log_other_event_count(goal: Goal) -> Column:
    return log1p(col("total_events") - get_activity_count(goal.activity))


def _build_covariates(goal: Goal, goals: Goals, traits: Iterable[Column]) -> Column:
    """Build the covariate array from other usage, other goals, trial start and signup traits."""
    n_other_activities = col("unique_acts") - (
        get_activity_count(goal.activity) > 0
    ).cast("int")
    start_in_months = days_between(timestamp_literal(EPOCH), "trial_start") / 30
    other_goal_flags = (
        _is_goal_achieved(other).cast("double")
        for other in goals
        if other.activity != goal.activity
    )
    return array(
        _log_other_event_count(goal),
        log1p(n_other_activities),
        start_in_months,
        *other_goal_flags,
        *traits
    )


def _compare_weighted_outcomes(
    orgs: DataFrame, goal: Goal, propensity: Column
) -> DataFrame:
    treated = col("treated")
    weight = col("weight")
    outcome = col("converted").cast("double")
    weighted_orgs = orgs.withColumns(
        {"treated": _is_goal_achieved(goal), "propensity": propensity}
    ).withColumn("weight", F.abs(treated.cast("double") - col("propensity")))

    def sum_if(in_group: Column, value: Column) -> Column:
        return F.sum(when(in_group, value))

    def weighted_mean(
        in_group: Column, value: Column, weights: Column = weight
    ) -> Column:
        return try_divide(sum_if(in_group, weights * value), sum_if(in_group, weights))

    def mean_difference(value: Column, weights: Column = weight) -> Column:
        return weighted_mean(treated, value, weights) - weighted_mean(
            ~treated, value, weights
        )

    def rate_variance(in_group: Column) -> Column:
        rate = weighted_mean(in_group, outcome)
        pos_sq_weight = sum_if(in_group, weight**2 * outcome)
        neg_sq_weight = sum_if(in_group, weight**2 * (1 - outcome))
        return try_divide(
            pos_sq_weight * (1 - rate) ** 2 + neg_sq_weight * rate**2,
            sum_if(in_group, weight) ** 2,
        )

    conversion_table = conversion_table_by_flag(treated)
    std_error = sqrt(rate_variance(treated) + rate_variance(~treated))
    return weighted_orgs.agg(
        lit(goal.number).alias("goal_no"),
        conversion_table.size.alias("n_achievers"),
        conversion_table.other_size.alias("n_others"),
        (conversion_table.rate - conversion_table.other_rate).alias("raw_diff"),
        mean_difference(outcome).alias("effect"),
        std_error.alias("std_error"),
        (mean_difference(outcome) - 1.96 * std_error).alias("ci_low"),
        (mean_difference(outcome) + 1.96 * std_error).alias("ci_high"),
        mean_difference(_log_other_event_count(goal), weights=lit(1.0)).alias(
            "usage_gap_before"
        ),
        mean_difference(_log_other_event_count(goal)).alias("usage_gap_after"),
    )


def estimate_goal_effects(
    events: DataFrame,
    signups: DataFrame,
    as_of: datetime,
    goals: Goals = GOALS,
    landmark_days: int = LANDMARK_DAYS,
    follow_up_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Estimate the raw and adjusted effect on later conversion of meeting each goal by the landmark.

    To avoid reverse causation, only events up to the landmark count and organisations that had
    converted by then are excluded. ``usage_gap_before`` and ``usage_gap_after`` report covariate
    balance: the groups' difference in mean log count of other events, before and after weighting.

    Every trial has the same conversion window of ``follow_up_days`` from its start. Trials with
    incomplete follow-up at ``as_of``, when the log ends, are excluded and counted in ``n_unobserved``.
    """
    signup_traits = get_first_signup_traits(signups)
    encoded_traits = one_hot_encode_traits(signup_traits).values()
    converted_early = days_between("trial_start", "converted_at") <= landmark_days
    landmark_cohort = checkpoint_to_shared_folder(
        build_count_maps(events, col("days_into_trial").between(0, landmark_days))
        .filter(col("trial_start").isNotNull() & ~coalesce(converted_early, lit(False)))
        .withColumn("converted", converted_within(follow_up_days))
        .join(signup_traits, ORG_ID_COL, "left")
    )
    observed_orgs = landmark_cohort.filter(observed_for(follow_up_days, as_of))
    achiever_count_exprs = (count_if(_is_goal_achieved(goal)) for goal in goals)
    n_orgs, *n_achievers = observed_orgs.agg(
        F.count("*"), *achiever_count_exprs
    ).first()
    estimable_goals = {
        goal for goal, count in zip(goals, n_achievers) if 0 < count < n_orgs
    }

    def estimate_effect(goal: Goal) -> DataFrame:
        propensity = lit(0.5)
        if goal in estimable_goals:
            covariates = _build_covariates(goal, goals, encoded_traits)
            features = array_to_vector(covariates)
            model = fit_logistic(
                observed_orgs, _is_goal_achieved(goal), features, PROPENSITY_PENALTY
            )
            propensity = predict_probability(*model, covariates)
        return _compare_weighted_outcomes(observed_orgs, goal, propensity)

    effects = run_in_parallel(
        events.sparkSession, *(partial(estimate_effect, goal) for goal in goals)
    )
    n_unobserved = lit(landmark_cohort.count() - n_orgs).cast("long")
    return reduce(DataFrame.union, effects).withColumn("n_unobserved", n_unobserved)

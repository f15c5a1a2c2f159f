"""Power analysis, assignment audits and readouts for onboarding A/B tests."""

from collections.abc import Sequence
from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    median,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from trialmetry.config import GOALS, Goals
from trialmetry.functions.reports import explode_rows
from trialmetry.functions.stats import SIGNIFICANCE_LEVEL, TwoByTwo, chi_squared_tail
from trialmetry.functions.times import week_start
from trialmetry.operators.organisations import (
    FOLLOW_UP_DAYS,
    converted_within,
    observed_for,
)
from trialmetry.schemas import ORG_ID_COL

CONTROL_ARM = "control"
# Below this p-value, an arm imbalance is treated as a sample ratio mismatch (SRM), not chance.
SRM_ALPHA = 0.001
# Conventional weak-instrument threshold: the first-stage F statistic an arm must exceed for a
# goal's effect estimate to be reliable.
MIN_INSTRUMENT_STRENGTH = 10


def _deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Return one row per organisation and experiment; ``arm`` is null if assignments conflict."""
    return (
        assignments.dropna(subset=[ORG_ID_COL, "experiment", "arm"])
        .groupBy(ORG_ID_COL, "experiment")
        .agg(when(F.min("arm") == F.max("arm"), F.min("arm")).alias("arm"))
    )


def get_experiment_members(assignments: DataFrame) -> DataFrame:
    """Return one row per organisation and experiment, excluding those exposed to multiple arms."""
    return _deduplicate_assignments(assignments).dropna(subset="arm")


def audit_assignments(assignments: DataFrame, arms: DataFrame) -> DataFrame:
    """Count organisations in multiple arms and test for sample ratio mismatch, per experiment.

    A mismatch means assignment was not random, so a readout may only reflect selection bias.
    Members in an unplanned or disabled arm also count as a mismatch. An experiment with no
    planned weight in ``arms`` is assumed to have an equal split.
    """
    has_arm = col("arm").isNotNull()
    weight = col("weight")
    arm_size = when(has_arm & (col("n") > 0), col("n"))
    has_plan = F.max("planned").over(Window.partitionBy("experiment")) > 0
    planned_weight = when(has_plan, zeroifnull("planned")).otherwise(
        has_arm.cast("int")
    )
    n_members = zeroifnull(F.sum(arm_size))
    dof = count_if(weight > 0) - 1
    chi_squared = F.sum(try_divide(arm_size**2, weight)) * F.sum(weight) / F.sum(
        arm_size
    ) - F.sum(arm_size)
    p_value = chi_squared_tail(when(dof > 0, F.abs(F.round(chi_squared, 9))), dof)
    return (
        _deduplicate_assignments(assignments)
        .unionByName(
            arms.select("experiment", "arm", "planned_weight"), allowMissingColumns=True
        )
        .groupBy("experiment", "arm")
        .agg(count(ORG_ID_COL).alias("n"), F.sum("planned_weight").alias("planned"))
        .withColumn("weight", planned_weight)
        .groupBy("experiment")
        .agg(
            count(arm_size).alias("n_arms"),
            n_members.alias("n_members"),
            (F.sum("n") - n_members).alias("n_in_several_arms"),
            F.min(arm_size).alias("smallest_arm"),
            F.max(arm_size).alias("largest_arm"),
            when(bool_or((arm_size > 0) & (weight <= 0)), 0.0)
            .otherwise(p_value)
            .alias("p_value"),
        )
        .filter(col("n_members") + col("n_in_several_arms") > 0)
        .withColumn("ratio_mismatch", coalesce(col("p_value") < SRM_ALPHA, lit(False)))
    )


def _get_outcome_columns(goals: Goals) -> dict[str, str]:
    """Map each experiment outcome to the profile flag column that records it."""
    outcomes = {f"goal_{goal.number}": goal.flag for goal in goals}
    return outcomes | {"activated": "trial_activated", "converted": "converted"}


def _control_value(value_col: str, partition_col: str) -> Column:
    """Return the control arm's ``value_col`` for the same experiment and ``partition_col``."""
    window = Window.partitionBy("experiment", partition_col)
    return F.max(when(col("arm") == CONTROL_ARM, col(value_col))).over(window)


def build_experiment_readout(
    assignments: DataFrame, profiles: DataFrame, goals: Goals = GOALS
) -> DataFrame:
    """Compute each arm's goal, activation and conversion rates and test them against control.

    Members with no events stay in the denominator and count as failures for every outcome.
    """
    arm_counts = (
        get_experiment_members(assignments)
        .join(profiles, ORG_ID_COL, "left")
        .groupBy("experiment", "arm")
        .agg(
            explode_rows(
                {"outcome": name, "n_orgs": count("*"), "n_success": count_if(flag)}
                for name, flag in _get_outcome_columns(goals).items()
            )
        )
    )
    table = TwoByTwo(
        *map(col, ("n_orgs", "n_success", "control_orgs", "control_success"))
    )
    is_comparable = (col("arm") != CONTROL_ARM) & table.other_size.isNotNull()
    control_cols = {
        "control_orgs": _control_value("n_orgs", "outcome"),
        "control_success": _control_value("n_success", "outcome"),
    }
    return arm_counts.withColumns(control_cols).select(
        *arm_counts.columns,
        table.rate.alias("success_rate"),
        when(is_comparable, table.rate - table.other_rate).alias("rate_diff"),
        when(is_comparable, table.p_value).alias("p_value"),
    )


def _tally(goal_met: Column) -> Column:
    """Aggregate an arm's members into a struct of counts: total, met the goal, converted, both."""
    converted = col("converted")
    return struct(
        count("*").alias("n"),
        count_if(goal_met).alias("met"),
        count_if(converted).alias("converted"),
        count_if(goal_met & converted).alias("both"),
    )


def _variance_of_mean(
    arm: Column, goal_weight: Column | int, conversion_weight: int
) -> Column:
    """Return the sampling variance of an arm's mean score, a weighted sum of the two flags."""
    mean = (arm.met * goal_weight + arm.converted * conversion_weight) / arm.n
    cells = (
        (arm.both, goal_weight + conversion_weight),
        (arm.met - arm.both, goal_weight),
        (arm.converted - arm.both, conversion_weight),
        (arm.n - arm.met - arm.converted + arm.both, 0),
    )
    return sum(size * (score - mean) ** 2 for size, score in cells) / arm.n**2


def validate_goals(
    assignments: DataFrame, profiles: DataFrame, goals: Goals = GOALS
) -> DataFrame:
    """Estimate the conversions gained per additional goal completion, by treatment arm and goal.

    The Wald estimate divides the difference from control in conversion rate by the difference in
    goal completion rate. Assignment is random, so it is not confounded by self-selection.
    ``effect`` is causal if the arm is a strong instrument (``moves_goal``) and affects conversion
    only through that goal (the exclusion restriction).
    """
    arm_counts = (
        get_experiment_members(assignments)
        .join(profiles, ORG_ID_COL, "left")
        .groupBy("experiment", "arm")
        .agg(
            explode_rows(
                {"goal_no": goal.number, "own": _tally(col(goal.flag))}
                for goal in goals
            )
        )
        .withColumn("control", _control_value("own", "goal_no"))
    )
    treatment = col("own")
    control = col("control")
    goal_diff = col("goal_diff")
    effect = col("effect")

    def compute_rate_diff(field: str) -> Column:
        return treatment[field] / treatment.n - control[field] / control.n

    def compute_variance(goal_weight: Column | int, conversion_weight: int) -> Column:
        return sum(
            _variance_of_mean(arm, goal_weight, conversion_weight)
            for arm in (treatment, control)
        )

    return (
        arm_counts.filter((col("arm") != CONTROL_ARM) & control.isNotNull())
        .withColumns(
            {
                "goal_diff": compute_rate_diff("met"),
                "conv_diff": compute_rate_diff("converted"),
            }
        )
        .withColumn("effect", try_divide("conv_diff", goal_diff))
        .withColumn(
            "std_error",
            try_divide(sqrt(compute_variance(-effect, 1)), F.abs(goal_diff)),
        )
        .withColumn(
            "moves_goal",
            goal_diff**2 > MIN_INSTRUMENT_STRENGTH * compute_variance(1, 0),
        )
        .drop("own", "control")
    )


def run_power_analysis(
    profiles: DataFrame,
    as_of: datetime,
    goals: Goals = GOALS,
    lifts: Sequence[float] = (0.1, 0.25, 0.5),
    power: float = 0.8,
    follow_up_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Estimate the sample size and duration of a two-arm test, per outcome and relative lift.

    Duration assumes every sign-up is enrolled, at the median weekly volume. Both estimates are
    null if the baseline rate is zero or the target rate exceeds 1. The baseline uses trials
    observed for ``follow_up_days`` by ``as_of``, and counts conversions within that period.
    """
    outcomes = _get_outcome_columns(goals)
    mature_trials = profiles.filter(observed_for(follow_up_days, as_of))
    mature_trials = mature_trials.withColumn(
        "converted", converted_within(follow_up_days)
    )
    weekly_counts = mature_trials.groupBy(week_start("trial_start").alias("week")).agg(
        count("*").alias("n"),
        *(count_if(flag).alias(name) for name, flag in outcomes.items()),
    )
    scenarios = weekly_counts.agg(
        explode_rows(
            {
                "outcome": name,
                "relative_lift": float(lift),
                "baseline_rate": F.sum(name) / F.sum("n"),
                "weekly_sign_ups": median(when(col("week").isNotNull(), col("n"))),
            }
            for name in outcomes
            for lift in lifts
        )
    )
    z = NormalDist().inv_cdf(1 - SIGNIFICANCE_LEVEL / 2) + NormalDist().inv_cdf(power)
    baseline = col("baseline_rate")
    target = baseline * (1 + col("relative_lift"))
    sample_size = try_divide(
        z**2 * (baseline * (1 - baseline) + target * (1 - target)),
        (target - baseline) ** 2,
    )
    return scenarios.withColumn(
        "orgs_per_arm", when(target <= 1, ceil(sample_size))
    ).withColumn("weeks_needed", ceil(2 * col("orgs_per_arm") / col("weekly_sign_ups")))

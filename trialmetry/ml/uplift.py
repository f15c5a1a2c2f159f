"""Uplift modelling: estimate an onboarding nudge's effect on each organisation from A/B tests.

A ridge regression is fitted per arm and outcome, and uplift is the treatment prediction minus the
control prediction. Ridge regression only needs sums of products, so one aggregation fits them all.

Features are limited to what was known before an experiment's first nudge: sign-up traits, trial
length and pre-treatment usage. Later usage is excluded because the nudge may have affected it.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    create_map,
    expr,
    flatten,
    lit,
    log,
    log1p,
    pmod,
    transform,
    when,
    zeroifnull,
)

from trialmetry.config import GOALS, Goals
from trialmetry.functions.goals import all_goals_met, is_goal_met
from trialmetry.functions.times import days_between
from trialmetry.ml.logistic import dot
from trialmetry.ml.traits import get_first_signup_traits, one_hot_encode_traits
from trialmetry.operators.experiments import CONTROL_ARM, get_experiment_members
from trialmetry.operators.organisations import resolve_attribute
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import (
    collect_bounded,
    collection_literal,
    create_local_dataframe,
)

OUTCOMES = ("activated", "converted")
NUM_FOLDS = 5
MAX_ARMS = 2_000
# Shrinks coefficients as if this many additional organisations had shown no effect.
RIDGE_PENALTY = 25.0


def _get_first_nudge_days(arms: DataFrame) -> dict[str, int]:
    """Return the trial day of each experiment's first nudge, conservatively treating null as 0."""
    treatment_arms = arms.filter(
        (col("arm") != CONTROL_ARM) & (col("planned_weight") > 0)
    )
    nudge_days = treatment_arms.groupBy("experiment").agg(
        F.min(zeroifnull("nudge_day"))
    )
    return dict(collect_bounded(nudge_days, MAX_ARMS, "planned experiments"))


def _build_org_features(
    events: DataFrame, goals: Goals, nudge_days: set[int]
) -> DataFrame:
    """Build each organisation's outcomes, trial length and pre-treatment usage.

    ``usage`` maps each nudge day to the log counts of events and distinct activities before it.
    """
    days = sorted(day for day in nudge_days if day > 0)
    activity_counts = events.groupBy(ORG_ID_COL, ACTIVITY_COL).agg(
        *(
            count_if(col("days_into_trial") < day).alias(f"before_{day}")
            for day in days
        ),
        count("*"),
    )
    entries = [lit(0), array(lit(0.0), lit(0.0))]
    for day in days:
        n_events = col(f"before_{day}")
        entries += [
            lit(day),
            array(log1p(F.sum(n_events)), log1p(count_if(n_events > 0))),
        ]
    usage = (
        activity_counts.dropna()
        .groupBy(ORG_ID_COL)
        .agg(create_map(*entries).alias("usage"))
    )
    trial_length = days_between(
        resolve_attribute("trial_start"), resolve_attribute("trial_end")
    )
    outcomes = events.groupBy(ORG_ID_COL).agg(
        log(trial_length / 30).alias("length"),
        all_goals_met([is_goal_met(goal) for goal in goals])
        .cast("double")
        .alias("activated"),
        resolve_attribute("converted").cast("double").alias("converted"),
    )
    return outcomes.join(usage, ORG_ID_COL, "left")


def _compute_moments(
    members: DataFrame, n_cols: int
) -> dict[tuple[str, str], np.ndarray]:
    """Compute the Gram matrix of features and outcomes for each experiment, arm and fold."""
    values = members.withColumn("values", concat("features", array(*OUTCOMES)))
    products = flatten(
        transform("values", lambda a: transform("values", lambda b: a * b))
    )
    by_fold = values.groupBy("experiment", "arm", "fold")
    sums = by_fold.agg(Summarizer.sum(array_to_vector(products)))
    moments = defaultdict(lambda: np.zeros((NUM_FOLDS, n_cols, n_cols)))
    for experiment, arm, fold, total in collect_bounded(
        sums, MAX_ARMS * NUM_FOLDS, "folds of arms"
    ):
        moments[experiment, arm][fold] = total.toArray().reshape(n_cols, n_cols)
    return dict(moments)


def _fit_out_of_fold_weights(
    moments: np.ndarray, fold: int
) -> list[list[float] | None]:
    """Fit ridge weights per outcome, holding out ``fold``; each is ``None`` if no rows remain."""
    n_features = moments.shape[1] - len(OUTCOMES)
    sums = np.delete(moments, fold, axis=0).sum(axis=0)[:n_features]
    if sums[0, 0] == 0:
        return [None] * len(OUTCOMES)
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (n_features - 1))
    return np.linalg.solve(
        sums[:, :n_features] + penalty, sums[:, n_features:]
    ).T.tolist()


def _predict_clipped(weights_col: str) -> Column:
    prediction = dot(col(weights_col), col("features"))
    return when(prediction < 0, 0.0).when(prediction > 1, 1.0).otherwise(prediction)


@dataclass(frozen=True)
class UpliftModel:
    """Holds the experiment members and their features, the feature names, and per-arm moments."""

    members: DataFrame
    names: list[str]
    moments: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(
        cls,
        assignments: DataFrame,
        arms: DataFrame,
        signups: DataFrame,
        events: DataFrame,
        goals: Goals = GOALS,
    ) -> "UpliftModel":
        """Build the member features and compute each arm's moments.

        Experiments missing from ``arms`` are assumed to nudge at sign-up, so usage is ignored.
        """
        nudge_days = _get_first_nudge_days(arms)
        traits = get_first_signup_traits(signups)
        nudge_day = collection_literal(nudge_days, "map<string, int>")[
            col("experiment")
        ]
        usage = col("usage")[nudge_day]
        features = {
            "volume": usage[0],
            "breadth": usage[1],
            "trial_length": col("length"),
        }
        features |= one_hot_encode_traits(traits)
        members = checkpoint_to_shared_folder(
            get_experiment_members(assignments)
            .join(
                _build_org_features(events, goals, set(nudge_days.values())),
                ORG_ID_COL,
                "left",
            )
            .join(traits, ORG_ID_COL, "left")
            .select(
                ORG_ID_COL,
                "experiment",
                "arm",
                pmod(F.hash(ORG_ID_COL), NUM_FOLDS).alias("fold"),
                array(lit(1.0), *map(zeroifnull, features.values())).alias("features"),
                *(zeroifnull(outcome).alias(outcome) for outcome in OUTCOMES),
            )
        )
        return cls(
            members,
            list(features),
            _compute_moments(members, 1 + len(features) + len(OUTCOMES)),
        )

    def _comparisons(self) -> list[tuple[str, str, np.ndarray, np.ndarray]]:
        return [
            (experiment, arm, self.moments[experiment, CONTROL_ARM], treated)
            for (experiment, arm), treated in self.moments.items()
            if arm != CONTROL_ARM and (experiment, CONTROL_ARM) in self.moments
        ]

    def balance(self) -> DataFrame:
        """Return covariate balance per arm and feature: treatment mean, control mean and ``z``.

        Assignment is random, so a large difference indicates post-treatment leakage in the feature.
        """

        def compute_mean_and_sampling_variance(
            moments: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            sums = moments.sum(axis=0)
            n, mean = sums[0, 0], sums[0] / sums[0, 0]
            return mean[1:], (np.maximum(sums.diagonal() / n - mean**2, 0) / n)[1:]

        rows = [
            (experiment, arm, *stats)
            for experiment, arm, control, treated in self._comparisons()
            for stats in zip(
                self.names,
                *compute_mean_and_sampling_variance(control),
                *compute_mean_and_sampling_variance(treated),
            )
        ]
        schema = (
            "experiment string, arm string, feature string, "
            "control_mean double, control_noise double, treated_mean double, treated_noise double"
        )
        z = expr(
            "try_divide(treated_mean - control_mean, sqrt(control_noise + treated_noise))"
        )
        stats_df = create_local_dataframe(self.members.sparkSession, rows, schema)
        return stats_df.withColumn("z", z).drop("control_noise", "treated_noise")

    def scores(self) -> DataFrame:
        """Predict control and treated probabilities per member, treatment ``arm`` and ``outcome``.

        Predictions are out of fold, so they can be validated without leakage by ranking on
        ``uplift`` and comparing the arms that members were actually assigned to.
        """
        models = (
            (experiment, fold, arm, *model)
            for experiment, arm, *arm_moments in self._comparisons()
            for fold in range(NUM_FOLDS)
            for model in zip(
                OUTCOMES,
                *(_fit_out_of_fold_weights(moments, fold) for moments in arm_moments),
            )
        )
        schema = (
            "experiment string, fold int, arm string, outcome string, "
            "control_weights array<double>, treated_weights array<double>"
        )
        weights_df = broadcast(
            create_local_dataframe(self.members.sparkSession, models, schema)
        )
        return (
            self.members.withColumnRenamed("arm", "assigned_arm")
            .join(weights_df, ["experiment", "fold"])
            .select(
                "experiment",
                "arm",
                "outcome",
                ORG_ID_COL,
                "assigned_arm",
                _predict_clipped("control_weights").alias("control_rate"),
                _predict_clipped("treated_weights").alias("treated_rate"),
            )
            .withColumn("uplift", col("treated_rate") - col("control_rate"))
        )

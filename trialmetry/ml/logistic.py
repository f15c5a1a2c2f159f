"""Logistic regression models of conversion: adjusted odds ratios and first-week scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    log1p,
    struct,
    zip_with,
)

from trialmetry.functions.times import timestamp_literal
from trialmetry.ml.examples import (
    Examples,
    choose_num_partitions,
    to_sparse_vector,
    with_sparse_entries,
)
from trialmetry.operators.feature_matrix import build_count_maps
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import create_local_dataframe
from trialmetry.sources.outputs import read_table, write_table

# L2 regularisation strength. The objective is mean log loss + RIDGE_PENALTY / 2 * sum(weights**2).
RIDGE_PENALTY = 0.01
FIRST_WEEK_DAYS = 7


def fit_logistic(
    df: DataFrame,
    label: Column,
    features: Column,
    penalty: float = RIDGE_PENALTY,
    tolerance: float = 1e-4,
) -> tuple[float, list[float]]:
    """Fit a ridge logistic regression on unscaled features and return its intercept and weights."""
    input_cols = {"label": label.cast("double"), "features": features}
    training = df.withColumns(input_cols).select(*input_cols)
    training = training.repartition(choose_num_partitions(df.count(), min_rows=20_000))
    model = LogisticRegression(
        family="binomial",
        regParam=penalty,
        standardization=False,
        tol=tolerance,
        maxIter=1_000,
    ).fit(training)
    return model.intercept, model.coefficients.toArray().tolist()


def array_sum(values: Column) -> Column:
    """Sum an array of doubles in element order."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(weights: Column, features: Column) -> Column:
    """Return the dot product of two arrays."""
    return array_sum(zip_with(weights, features, lambda weight, value: weight * value))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def predict_probability(
    intercept: float, weights: Sequence[float], features: Column
) -> Column:
    """Return a logistic model's predicted probability for an array of features."""
    return _sigmoid(intercept + dot(lit(list(weights)), features))


def compute_odds_ratios(examples: Examples) -> DataFrame:
    """Compute the adjusted odds ratio of conversion for each activity's ``ln(1 + count)``."""
    rows = []
    if examples.learnable:
        orgs = examples.featured()
        _, weights = fit_logistic(
            orgs, col("converted"), col("features"), tolerance=1e-12
        )
        rows = zip(examples.users, examples.users.values(), map(math.exp, weights))
    schema = "activity_name string, n_orgs_using bigint, odds_ratio double"
    return create_local_dataframe(examples.rows.sparkSession, rows, schema)


def in_first_week() -> Column:
    """Return whether a clean event has an activity and falls on days 0 to 7 of its row's trial."""
    return col(ACTIVITY_COL).isNotNull() & col("days_into_trial").between(
        0, FIRST_WEEK_DAYS
    )


@dataclass(frozen=True)
class FirstWeekModel:
    """Predicts conversion from log-transformed first-week event counts, total and per activity.

    ``weights[0]`` applies to the total count. ``intercept`` is ``None`` without training data.
    """

    activities: list[str]
    weights: list[float]
    intercept: float | None

    _SCHEMA = "activities array<string>, weights array<double>, intercept double"

    @classmethod
    def train(cls, first_week_maps: DataFrame, before: datetime) -> "FirstWeekModel":
        """Train on the organisations whose trial started before the given timestamp."""
        examples = Examples.of(
            first_week_maps.filter(col("trial_start") < timestamp_literal(before))
        )
        if not examples.learnable:
            return cls([], [0.0], _log_odds(examples.n_converted, examples.n_orgs))
        volume_idx = len(examples.users)
        volume = struct(
            lit(volume_idx).alias("position"), log1p("total_events").alias("value")
        )
        features = to_sparse_vector(volume_idx + 1, array_append("cells", volume))
        intercept, weights = fit_logistic(
            examples.featured(), col("converted"), features
        )
        return cls(
            examples.activities, [weights[volume_idx], *weights[:volume_idx]], intercept
        )

    def with_score(self, count_maps: DataFrame) -> DataFrame:
        """Add ``score``, the conversion probability given ``counts`` and ``total_events``."""
        weight_rows = zip(self.activities, self.weights[1:])
        weights = create_local_dataframe(
            count_maps.sparkSession,
            weight_rows,
            f"{ACTIVITY_COL} string, weight double",
        )
        terms = with_sparse_entries(count_maps, weights, col("weight") * log1p("n"))
        weighted_sum = self.weights[0] * log1p("total_events") + array_sum(col("cells"))
        return terms.withColumn("score", _sigmoid(weighted_sum + self.intercept)).drop(
            "cells"
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Overwrite the model stored at ``path`` and return it as a single-row DataFrame."""
        model_df = create_local_dataframe(
            spark, [(self.activities, self.weights, self.intercept)], self._SCHEMA
        )
        return write_table(model_df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FirstWeekModel":
        """Load the model most recently saved to ``path``."""
        return cls(*read_table(spark, path).first())


def _log_odds(successes: int, trials: int) -> float | None:
    if trials == 0:
        return None
    if successes in (0, trials):
        return math.inf if successes else -math.inf
    return math.log(successes / (trials - successes))


def _train_and_score_trials(events: DataFrame, cutoff: datetime) -> DataFrame:
    count_maps = checkpoint_to_shared_folder(build_count_maps(events, in_first_week()))
    recent_trials = count_maps.filter(col("trial_start") >= timestamp_literal(cutoff))
    return FirstWeekModel.train(count_maps, before=cutoff).with_score(recent_trials)


def score_early_trials(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Score the trials that started at or after ``cutoff``, training only on earlier trials."""
    volume = col("total_events").alias("first_week_events")
    return _train_and_score_trials(events, cutoff).select(ORG_ID_COL, volume, "score")


def backtest_calibration(
    events: DataFrame, cutoff: datetime, as_of: datetime, n_bins: int = 10
) -> DataFrame:
    """Backtest ``score_early_trials`` by comparing predicted and actual conversion per score bin.

    Only trials that ended by ``as_of`` are included, since ongoing trials may still convert.
    """
    score_bin = least(floor(col("score") * n_bins), lit(n_bins - 1))
    n_converted = count_if("converted")
    return (
        _train_and_score_trials(events, cutoff)
        .filter(
            (col("trial_end") <= timestamp_literal(as_of)) & col("score").isNotNull()
        )
        .groupBy((score_bin / n_bins).alias("min_score"))
        .agg(
            count("*").alias("n_orgs"),
            n_converted.alias("n_converted"),
            avg("score").alias("mean_score"),
            (n_converted / count("*")).alias("conv_rate"),
        )
        .orderBy("min_score")
    )

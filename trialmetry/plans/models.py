"""Models for conversion prediction, usage patterns and nudge uplift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmetry.jobs.conversion_report import cross_validate
from trialmetry.ml import causal, forest, logistic, recommendations, segments
from trialmetry.ml.examples import Examples
from trialmetry.ml.forest import ForestSettings
from trialmetry.ml.uplift import UpliftModel
from trialmetry.operators.feature_matrix import build_count_maps
from trialmetry.plans.inputs import (
    EXPORTED_AT,
    TRAINING_SPLIT,
    load_clustered_events,
    load_early_events,
    load_events,
    resolve_output_folder,
)
from trialmetry.sources.outputs import write_table
from trialmetry.sources.tables import Tables


def _load_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.of(build_count_maps(load_clustered_events(spark, data_dir)))


def _load_first_week_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_early_events(spark, data_dir, logistic.FIRST_WEEK_DAYS)


def logistic_conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each activity's odds ratio for conversion, controlling for the other activities."""
    return logistic.compute_odds_ratios(_load_examples(spark, data_dir))


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank activities by feature importance in a random forest that predicts conversion."""
    return forest.compute_feature_importance(_load_examples(spark, data_dir), settings)


def forest_cross_validated_auc(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute out-of-fold conversion scores and five-fold AUC from activity counts."""
    events = load_clustered_events(spark, data_dir)
    return cross_validate(events, resolve_output_folder(spark, target), settings)


def early_conversion_scores(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_SPLIT
) -> DataFrame:
    """Predict each recent trial's conversion probability from first-week events only."""
    return logistic.score_early_trials(_load_first_week_events(spark, data_dir), split)


def early_score_calibration(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_SPLIT,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Backtest first-week score calibration against the actual conversion of finished trials."""
    return logistic.backtest_calibration(
        _load_first_week_events(spark, data_dir), split, as_of
    )


def org_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organisations into four usage segments by activity mix."""
    return segments.cluster_by_usage(_load_examples(spark, data_dir))


def next_activity_recommendations(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_SPLIT
) -> DataFrame:
    """Recommend three unused features for each recent trial after its first week."""
    return recommendations.recommend_next_activities(
        load_events(spark, data_dir), split
    )


def activation_causal_effect(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Estimate the effect of meeting each goal on conversion among comparable finished trials."""
    events = load_early_events(spark, data_dir, causal.LANDMARK_DAYS)
    return causal.estimate_goal_effects(
        events, Tables(spark, data_dir).signup_traits(), as_of
    )


def nudge_uplift_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each tested nudge's activation and conversion uplift per organisation.

    Also writes ``feature_balance`` under ``target`` to show pre-treatment balance across arms.
    """
    tables = Tables(spark, data_dir)
    model = UpliftModel.fit(
        tables.experiment_assignments(),
        tables.experiment_arms(),
        tables.signup_traits(),
        load_events(spark, data_dir),
    )
    write_table(
        model.balance(), f"{resolve_output_folder(spark, target)}/feature_balance"
    )
    return model.scores()

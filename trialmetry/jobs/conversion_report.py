"""Conversion analysis job: four independent methods relate product usage to conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, stddev_pop, when

from trialmetry.config import ANALYSIS_TIERS
from trialmetry.functions.labels import engagement_tier
from trialmetry.jobs.reporting import write_report
from trialmetry.ml import forest
from trialmetry.ml.examples import Examples
from trialmetry.operators import significance
from trialmetry.operators.conversion import tier_conversion
from trialmetry.operators.feature_matrix import build_count_maps, count_maps_to_usage
from trialmetry.schemas import ACTIVITY_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.outputs import write_table
from trialmetry.threads import run_in_parallel


def _auc_summary_aggregates(settings: forest.ForestSettings) -> dict[str, Column]:
    """Build AUC mean and standard deviation aggregates, both null unless every fold has an AUC."""
    all_folds_scored = count("fold_auc") == settings.folds
    agg_exprs = {"mean_auc": avg("fold_auc"), "std_auc": stddev_pop("fold_auc")}
    return {
        name: when(all_folds_scored, expr).alias(name)
        for name, expr in agg_exprs.items()
    }


def cross_validate(
    events: DataFrame,
    target: str,
    settings: forest.ForestSettings = forest.ForestSettings(),
) -> DataFrame:
    """Report the random forest's mean AUC across folds, and return the out-of-fold scores."""
    scores = forest.score_out_of_fold(Examples.of(build_count_maps(events)), settings)
    aucs = checkpoint_to_shared_folder(forest.compute_fold_aucs(scores))
    write_report(
        aucs.agg(*_auc_summary_aggregates(settings).values()),
        target,
        "cross_validation",
    )
    broadcast_aucs = broadcast(aucs)
    return scores.join(broadcast_aucs, "fold", "left").select(
        *scores.columns, "fold_auc"
    )


def publish_conversion_report(
    events: DataFrame,
    target: str,
    settings: forest.ForestSettings = forest.ForestSettings(),
) -> DataFrame:
    """Overwrite each method's output tables in ``target``, and return a single-row summary.

    The event log is read once; all methods reuse its per-organisation counts.
    """
    examples = Examples.of(build_count_maps(events))
    tier = engagement_tier(col("unique_acts"), ANALYSIS_TIERS)
    usage = count_maps_to_usage(examples.rows)
    profiles = examples.rows.withColumn("engagement_tier", tier)
    chi_squared_tests = significance.activity_chi_squared(usage)
    lifts = significance.activity_lift(usage)

    def publish(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{target}/{name}")

    def compute_out_of_fold_aucs() -> DataFrame:
        return forest.compute_fold_aucs(forest.score_out_of_fold(examples, settings))

    correlation, chi_squared, tiers, importance, aucs = run_in_parallel(
        events.sparkSession,
        lambda: publish("correlation", significance.activity_correlation(usage)),
        lambda: publish("chi_squared", chi_squared_tests.join(lifts, ACTIVITY_COL)),
        lambda: publish("tiers", tier_conversion(profiles)),
        lambda: publish(
            "importance", forest.compute_feature_importance(examples, settings)
        ),
        lambda: publish("fold_auc", compute_out_of_fold_aucs()),
    )
    summary_metrics = {
        "n_orgs": (profiles, count("*")),
        "n_activities": (correlation, count("*")),
        "n_significant_correlations": (correlation, count_if("significant")),
        "top_correlated_activity": (
            correlation,
            significance.best_activity("correlation"),
        ),
        "n_chi_tested": (chi_squared, count("*")),
        "n_significant_chi": (chi_squared, count_if("significant")),
        "best_lift_activity": (chi_squared, significance.best_activity("lift")),
        "min_tier_rate": (tiers, F.min("conv_rate")),
        "max_tier_rate": (tiers, F.max("conv_rate")),
        "top_forest_activity": (importance, significance.best_activity("importance")),
        **{
            name: (aucs, expr)
            for name, expr in _auc_summary_aggregates(settings).items()
        },
    }
    summary = events.sparkSession.range(1, numPartitions=1).select(
        *(
            df.agg(expr).scalar().alias(name)
            for name, (df, expr) in summary_metrics.items()
        )
    )
    return write_table(summary, f"{target}/summary")

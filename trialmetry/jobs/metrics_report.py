"""Job that computes the nine product metrics from the two CSV exports as one long-format table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, zeroifnull

from trialmetry.config import GOALS, Goals, ModuleRules
from trialmetry.jobs.ingest import CLEAN_EXPORT, MATRIX_EXPORT
from trialmetry.jobs.reporting import write_report
from trialmetry.operators import adoption, conversion, engagement, funnel, retention
from trialmetry.operators.cleaning import drop_null_orgs
from trialmetry.operators.feature_matrix import drop_count_columns, matrix_to_usage
from trialmetry.operators.organisations import aggregate_daily_usage
from trialmetry.sources import exports
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.outputs import write_table

# Maps each metric to its key columns and value column.
_METRIC_COLUMNS = {
    "cohort_conversion": (["trial_start_month"], "conv_rate"),
    "goal_completion": (["goal"], "completion_rate"),
    "module_adoption": (["module_name"], "adoption"),
    "conversion_milestones": (["within_days"], "share_of_converters"),
    "daily_engagement": (["converted", "trial_day"], "events_per_org"),
    "sequential_funnel": (["stage"], "pct_of_start"),
    "engagement_depth": (["activity_name"], "median_events"),
    "weekly_retention": (["converted", "trial_week"], "retention_rate"),
    "bottleneck_distribution": (["first_bottleneck"], "pct"),
}


def _to_long_format(metric: str, df: DataFrame) -> DataFrame:
    key_cols, value_col = _METRIC_COLUMNS[metric]
    return df.select(
        lit(metric).alias("metric"),
        concat_ws(":", *(col(name).cast("string") for name in key_cols)).alias("item"),
        col(value_col).alias("metric_value"),
    )


def compute_product_metrics(
    matrix: DataFrame, daily_usage: DataFrame, rules: ModuleRules, goals: Goals = GOALS
) -> DataFrame:
    """Compute ``(metric, item, metric_value)`` rows from the feature matrix and daily usage."""
    profiles = drop_count_columns(matrix)
    usage = matrix_to_usage(matrix)
    metric_tables = {
        "cohort_conversion": conversion.cohort_conversion(profiles),
        "goal_completion": funnel.compute_goal_completion(profiles, goals),
        "module_adoption": adoption.module_adoption(usage, rules),
        "conversion_milestones": conversion.conversion_milestones(profiles),
        "daily_engagement": engagement.compute_daily_engagement(daily_usage),
        "sequential_funnel": funnel.sequential_funnel(profiles, goals),
        "engagement_depth": engagement.engagement_depth(usage),
        "weekly_retention": retention.weekly_retention(daily_usage),
        "bottleneck_distribution": funnel.bottleneck_distribution(profiles, goals),
    }
    return reduce(
        DataFrame.union, (_to_long_format(*entry) for entry in metric_tables.items())
    )


def publish_product_metrics(
    spark: SparkSession,
    exports_dir: str,
    target: str,
    rules: ModuleRules,
    goals: Goals = GOALS,
) -> DataFrame:
    """Read both exports in ``exports_dir``, once each, and replace ``target/product_metrics``."""
    matrix = checkpoint_to_shared_folder(
        exports.read_feature_matrix(spark, f"{exports_dir}/{MATRIX_EXPORT}")
    )
    clean_events = exports.read_clean_events(spark, f"{exports_dir}/{CLEAN_EXPORT}")
    daily_usage = checkpoint_to_shared_folder(aggregate_daily_usage(clean_events))
    input_counts = daily_usage.agg(
        zeroifnull(F.sum("event_count")).alias("n_events"),
        lit(matrix.count()).alias("n_orgs"),
    )
    write_report(input_counts, target, "exports_loaded")
    metrics = compute_product_metrics(matrix, drop_null_orgs(daily_usage), rules, goals)
    return write_table(metrics, f"{target}/product_metrics")

"""End-to-end reports on conversion drivers and product metrics."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.jobs.conversion_report import publish_conversion_report
from trialmetry.jobs.ingest import export_clean_events, export_feature_matrix
from trialmetry.jobs.metrics_report import publish_product_metrics
from trialmetry.ml.forest import ForestSettings
from trialmetry.operators.cleaning import drop_null_orgs, cluster_events_by_org
from trialmetry.operators.feature_matrix import MAX_WIDTH
from trialmetry.plans import adoption, conversion, engagement, funnel
from trialmetry.plans.inputs import load_clustered_events, resolve_output_folder
from trialmetry.sources.folders import new_scratch_path
from trialmetry.sources.outputs import write_table
from trialmetry.sources.tables import Tables
from trialmetry.threads import run_in_parallel


def conversion_driver_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Summarise conversion drivers using correlation, chi-squared, random forest and usage tier."""
    events = load_clustered_events(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    return publish_conversion_report(events, output_dir, settings)


def product_metrics_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_width: int = MAX_WIDTH,
) -> DataFrame:
    """Write both CSV exports and publish nine product metrics from them in long format."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    events = cluster_events_by_org(tables.trial_events())
    clean_events = write_table(events, new_scratch_path(spark, "clean-events"))
    run_in_parallel(
        spark,
        lambda: export_clean_events(clean_events, output_dir),
        lambda: export_feature_matrix(
            drop_null_orgs(clean_events), output_dir, max_width=max_width
        ),
    )
    return publish_product_metrics(
        spark, output_dir, output_dir, tables.module_maps()["metrics"]
    )


PRODUCT_METRICS_REPORT_SQL = f"""
SELECT 'cohort_conversion' AS metric, trial_start_month AS item, conv_rate AS metric_value
FROM ({conversion.COHORT_CONVERSION_SQL})
UNION ALL SELECT 'goal_completion', goal, completion_rate
FROM ({funnel.GOAL_COMPLETION_SQL})
UNION ALL SELECT 'module_adoption', module_name, adoption
FROM ({adoption.MODULE_ADOPTION_SQL})
UNION ALL SELECT 'conversion_milestones', within_days::VARCHAR, share_of_converters
FROM ({conversion.CONVERSION_MILESTONES_SQL})
UNION ALL SELECT 'daily_engagement', converted || ':' || trial_day, events_per_org
FROM ({engagement.DAILY_ENGAGEMENT_SQL})
UNION ALL SELECT 'sequential_funnel', stage::VARCHAR, pct_of_start
FROM ({funnel.SEQUENTIAL_FUNNEL_SQL})
UNION ALL SELECT 'engagement_depth', activity_name, median_events
FROM ({engagement.ENGAGEMENT_DEPTH_SQL})
UNION ALL SELECT 'weekly_retention', converted || ':' || trial_week, retention_rate
FROM ({engagement.WEEKLY_RETENTION_SQL})
UNION ALL SELECT 'bottleneck_distribution', first_bottleneck, pct
FROM ({funnel.BOTTLENECK_DISTRIBUTION_SQL})"""

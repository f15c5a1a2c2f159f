"""Sketch-based approximate metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.jobs.audiences import publish_daily_audiences
from trialmetry.operators import sketches
from trialmetry.plans.inputs import load_events, resolve_output_folder
from trialmetry.sources.tables import Tables


def approx_active_orgs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate active organisations per module by day, week and month from daily sketches."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    daily_sketches = publish_daily_audiences(
        tables.trial_events(), tables.module_maps()["staging"], output_dir
    )
    return sketches.active_orgs_by_period(daily_sketches)


def approx_activity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of activities."""
    return sketches.estimate_activity_overlap(Tables(spark, data_dir).trial_events())


def approx_event_timing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of time since trial start for each activity."""
    return sketches.event_timing_quantiles(load_events(spark, data_dir))


def approx_heavy_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter organisations whose monthly raw event volume skews averages."""
    return sketches.find_heavy_hitter_orgs(Tables(spark, data_dir).trial_events())

"""Shared input DataFrames and directory helpers for the named queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators.cleaning import (
    drop_null_orgs,
    cluster_events_by_org,
    clean_early_events,
    clean_org_events,
    with_trial_context,
)
from trialmetry.operators.organisations import (
    aggregate_activity_usage,
    build_goal_profiles,
    build_org_profiles,
)
from trialmetry.sources.folders import new_scratch_path
from trialmetry.sources.outputs import write_once
from trialmetry.sources.raw_csv import compute_folder_fingerprint, restore_exports
from trialmetry.sources.tables import Tables

# Export time of the event log, which is also the cutover to the live feeds.
EXPORTED_AT = datetime(2024, 5, 1)
# Models train on trials that started before this cutoff, as those have had time to convert.
TRAINING_SPLIT = datetime(2024, 3, 1)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean events with a non-null organisation ID."""
    return clean_org_events(Tables(spark, data_dir).trial_events())


def load_clustered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean events clustered by organisation, for jobs that count every event."""
    return cluster_events_by_org(drop_null_orgs(Tables(spark, data_dir).trial_events()))


def load_early_events(spark: SparkSession, data_dir: str, days: float) -> DataFrame:
    """Load clean events, masking activity and timestamp after the first ``days`` of each trial."""
    return clean_early_events(Tables(spark, data_dir).trial_events(), days)


def load_events_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load organisation events without deduplication, for queries that only check existence."""
    return with_trial_context(drop_null_orgs(Tables(spark, data_dir).trial_events()))


def load_goal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each organisation's conversion outcome and goal flags."""
    return build_goal_profiles(Tables(spark, data_dir).trial_events())


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one profile row per organisation."""
    return build_org_profiles(load_events(spark, data_dir))


def load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usage aggregated by organisation and activity."""
    return aggregate_activity_usage(load_events(spark, data_dir))


def restore_csv_exports(
    spark: SparkSession, data_dir: str, own_headers: bool = False
) -> str:
    """Restore the archived CSV exports to a new scratch directory and return its path."""
    csv_dir = new_scratch_path(spark, "csv-exports")
    restore_exports(Tables(spark, data_dir).export_lines(), csv_dir, own_headers)
    return csv_dir


def restore_csv_exports_cached(spark: SparkSession, data_dir: str, target: str) -> str:
    """Restore the CSV exports under ``target``, reusing them if the archive is unchanged."""
    fingerprint = compute_folder_fingerprint(spark, f"{data_dir}/export_lines.parquet")
    restore = partial(restore_exports, Tables(spark, data_dir).export_lines())
    return write_once(spark, f"{target}/csv_exports/{fingerprint}", restore)


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if set, otherwise a new scratch path."""
    return target or new_scratch_path(spark, "output")

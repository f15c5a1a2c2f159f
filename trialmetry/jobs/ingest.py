"""Jobs that turn raw CSV exports into typed rows, clean events and the feature matrix."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from trialmetry.config import GOALS, Goals
from trialmetry.jobs.reporting import write_report, write_reports
from trialmetry.operators import quality
from trialmetry.operators.cleaning import with_trial_context
from trialmetry.operators.feature_matrix import (
    MAX_WIDTH,
    collect_activity_catalogue,
    build_count_maps,
    build_feature_matrix,
)
from trialmetry.schemas import EVENT_COLUMNS
from trialmetry.sources import exports, raw_csv
from trialmetry.sources.folders import checkpoint_to_shared_folder, new_scratch_path
from trialmetry.sources.outputs import write_table
from trialmetry.threads import run_in_parallel

CLEAN_EXPORT = "clean_events"
MATRIX_EXPORT = "feature_matrix"


def validate_headers(lines: DataFrame, target: str) -> DataFrame:
    """Each file's layout. Those without a usable header are listed in ``target/refused_files``."""
    layouts = checkpoint_to_shared_folder(raw_csv.get_header_layouts(lines))
    file_name = raw_csv.extract_export_name(col("path")).alias("file_name")
    rejected_files = layouts.filter(~col("usable")).select(file_name).distinct()
    rejected_files = write_table(rejected_files, f"{target}/refused_files")
    write_report(
        rejected_files.agg(count("*").alias("n_files")), target, "refused_files"
    )
    return layouts


def _ingest_files(
    spark: SparkSession,
    input_dir: str,
    target: str,
    by_header: bool,
    write_events: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse the files once, pass valid rows to ``write_events`` and quarantine the rest."""
    lines = raw_csv.read_lines(spark, input_dir)
    with raw_csv.parsed(
        lines, validate_headers(lines, target) if by_header else None
    ) as parsed:
        written_events, _ = run_in_parallel(
            spark,
            lambda: write_events(parsed.filter("accepted")),
            lambda: write_table(raw_csv.rejected_lines(parsed), f"{target}/quarantine"),
        )
    return written_events


def ingest_csv(
    spark: SparkSession, input_dir: str, target: str, by_header: bool = False
) -> DataFrame:
    """Write valid rows to ``target/raw_events`` and malformed lines to ``target/quarantine``.

    Use ``by_header`` for exports from other tools: columns are mapped by each file's header, ISO
    and date-only timestamps are also accepted, and each row includes its source ``file_name``.
    """
    lineage_cols = (
        [raw_csv.extract_export_name(col("path")).alias("file_name")]
        if by_header
        else []
    )

    def write_raw_events(events: DataFrame) -> DataFrame:
        return write_table(
            events.select(*lineage_cols, *EVENT_COLUMNS), f"{target}/raw_events"
        )

    return _ingest_files(spark, input_dir, target, by_header, write_raw_events)


def export_clean_events(
    clean_events: DataFrame, target: str, gzip: bool = True
) -> DataFrame:
    """Export clean events as CSV, then read the export back and return it.

    Without ``gzip``, the files are about nine times the size of the event log in Parquet.
    """
    export_dir = f"{target}/{CLEAN_EXPORT}"
    exports.write_export(clean_events, export_dir, gzip)
    return exports.read_clean_events(clean_events.sparkSession, export_dir)


def clean_csv(
    spark: SparkSession, input_dir: str, target: str, by_header: bool = False
) -> DataFrame:
    """Run the cleaning job: parse, audit, drop exact duplicates, add trial context and export."""

    def write_clean_events(events: DataFrame) -> DataFrame:
        deduplicated = with_trial_context(quality.with_duplicate_counts(events))
        return write_table(deduplicated, new_scratch_path(spark, "clean-events"))

    clean_events = _ingest_files(
        spark, input_dir, target, by_header, write_clean_events
    )
    quality_reports = clean_events.agg(
        struct(*quality.raw_quality_metrics()).alias("nulls_and_duplicates"),
        struct(*quality.consistency_metrics()).alias("conversion_consistency"),
        struct(*quality.trial_window_metrics()).alias("out_of_window"),
    )
    exported_events, _ = run_in_parallel(
        spark,
        lambda: export_clean_events(clean_events.drop("copies"), target),
        lambda: write_reports(quality_reports, target),
    )
    return exported_events


def export_feature_matrix(
    events: DataFrame, target: str, goals: Goals = GOALS, max_width: int = MAX_WIDTH
) -> DataFrame:
    """Export the wide feature matrix as CSV, then read the export back and return it.

    Raises ``ValueError`` above ``max_width`` activities, as few CSV tools can open files that wide.
    """
    count_maps = checkpoint_to_shared_folder(build_count_maps(events))
    activities = list(collect_activity_catalogue(count_maps))
    if len(activities) > max_width:
        raise ValueError(f"Raise max_width to export {len(activities):,} activities.")
    export_dir = f"{target}/{MATRIX_EXPORT}"
    exports.write_export(
        build_feature_matrix(count_maps, activities, goals), export_dir
    )
    return exports.read_feature_matrix(events.sparkSession, export_dir)

"""Streaming ingestion of CSV exports and cleaning of the live event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from trialmetry import schemas
from trialmetry.operators.cleaning import with_trial_context
from trialmetry.sources import raw_csv
from trialmetry.sources.batch_tables import AppendTable
from trialmetry.streaming import feeds
from trialmetry.streaming.feeds import AVAILABLE_NOW, Trigger

_MANIFEST_SCHEMA = (
    "path string, n_accepted bigint, n_rejected bigint, n_null_event_ts bigint, "
    "first_event_ts timestamp_ntz, last_event_ts timestamp_ntz"
)


def landed_events_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of typed events parsed from well-formed lines."""
    return AppendTable(spark, f"{target}/raw_events", schemas.EVENTS_SCHEMA)


def quarantine_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of malformed lines and their export names."""
    return AppendTable(
        spark, f"{target}/quarantine", "file_name string, line_text string"
    )


def _manifest_table(spark: SparkSession, target: str) -> AppendTable:
    return AppendTable(spark, f"{target}/manifest", _MANIFEST_SCHEMA)


def start_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int = 1_000,
) -> list[StreamingQuery]:
    """Ingest new files from ``input_dir``, quarantine malformed lines, and maintain a manifest."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("accepted")
        event_ts = col("event_ts")
        with raw_csv.parsed(batch_df) as parsed_lines:
            file_stats = parsed_lines.groupBy("path").agg(
                count_if(is_accepted).alias("n_accepted"),
                count_if(~is_accepted).alias("n_rejected"),
                count_if(is_accepted & event_ts.isNull()).alias("n_null_event_ts"),
                F.min(event_ts).alias("first_event_ts"),
                F.max(event_ts).alias("last_event_ts"),
            )
            landed_events_table(spark, target).commit(
                raw_csv.accepted_events(parsed_lines), batch_id
            )
            quarantine_table(spark, target).commit(
                raw_csv.rejected_lines(parsed_lines), batch_id
            )
            _manifest_table(spark, target).commit(file_stats, batch_id)

    lines = raw_csv.stream_lines(spark, input_dir, files_per_batch)
    return [feeds.start_stream(lines, target, "csv_ingest", trigger, process_batch)]


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per ingested export, with its line counts and event time range."""
    return (
        _manifest_table(spark, target)
        .read()
        .groupBy(raw_csv.extract_export_name(col("path")).alias("file_name"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_accepted", "n_rejected", "n_null_event_ts")
            ),
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
    )


def _clean_events_table(spark: SparkSession, target: str) -> AppendTable:
    return AppendTable(spark, f"{target}/clean_events", schemas.CLEAN_EVENTS_SCHEMA)


def start_cleaning(
    deliveries: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append deduplicated on-time events with trial context, and quarantine mistimed deliveries."""
    events = feeds.deduplicate_with_watermark(
        feeds.select_on_time_events(deliveries), "event_ts"
    ).drop("clock")
    clean_events = with_trial_context(events)
    append_batch = _clean_events_table(events.sparkSession, target).commit
    mistimed = deliveries.filter(~feeds.is_on_time())
    return [
        feeds.start_watermarked_stream(
            clean_events, deliveries, target, "clean_events", trigger, append_batch
        ),
        feeds.start_stream(mistimed, target, "mistimed_deliveries", trigger),
    ]


def read_clean_events(spark: SparkSession, target: str) -> DataFrame:
    """Read the clean events appended so far."""
    return _clean_events_table(spark, target).read()


def read_mistimed_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """Read deliveries that arrived too late, before their event time, or with a null event time."""
    return spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{target}/mistimed_deliveries"
    )

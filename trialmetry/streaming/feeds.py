"""Shared streaming helpers for late data handling, deduplication and query startup."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trialmetry.config import MAX_DELAY
from trialmetry.functions.times import epoch_micros, to_micros, micros_between
from trialmetry.schemas import DELIVERIES_SCHEMA, EVENT_COLUMNS
from trialmetry.session import cached, temporary_settings
from trialmetry.sources.batch_tables import AppendTable
from trialmetry.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, make_folder

log = logging.getLogger("trialmetry")

# Arguments of ``DataStreamWriter.trigger``; ``{"processingTime": "1 minute"}`` keeps a job running.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}
BatchHandler = Callable[[DataFrame, int], None]

# Evicting expired deduplication state emits no rows, so it can wait for the next batch with data.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
# State outgrows the heap on a large feed, so use RocksDB unless the session overrides it.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config at startup, so only one may start at a time.
_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``folder`` regardless of age, creating the folder if missing.

    A backlog is processed oldest first, in batches of ``batch_bytes``.
    """
    make_folder(spark, folder)
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit)
        .parquet(folder)
    )


def is_on_time() -> Column:
    """Check that a delivery arrived between its event time and ``MAX_DELAY`` later, inclusive."""
    delay = micros_between("event_ts", "received_at")
    return coalesce(delay.between(0, to_micros(MAX_DELAY)), lit(False))


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch before a streaming ``dropDuplicates``.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every row, so an event that a
    client resends in a loop would otherwise skew a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def select_on_time_events(deliveries: DataFrame) -> DataFrame:
    """Select the event columns of on-time deliveries, deduplicated only within Arrow batches."""
    return deduplicate_arrow_batches(
        deliveries.filter(is_on_time()).select(*EVENT_COLUMNS)
    )


def deduplicate_with_watermark(
    df: DataFrame, time_col: str, slack: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Deduplicate rows, adding a watermarked ``clock`` column derived from ``time_col``.

    In arrival order, no on-time event lags an earlier one by more than ``MAX_DELAY``. A watermark
    delay of ``MAX_DELAY + slack`` therefore bounds the state without dropping such events. Start
    the query with ``start_watermarked_stream``, which records out-of-order deliveries.
    """
    delay = f"{to_micros(MAX_DELAY + slack)} microseconds"
    timestamped_df = df.withColumn("clock", timestamp_micros(epoch_micros(time_col)))
    return timestamped_df.withWatermark("clock", delay).dropDuplicates()


def start_stream(
    df: DataFrame,
    target: str,
    name: str,
    trigger: Trigger,
    on_batch: BatchHandler | None = None,
    mode: str = "update",
    settings: Mapping[str, str] = _DISABLE_NO_DATA_BATCHES_CONF,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` in output ``mode``, or appends to ``target/name``."""
    spark = df.sparkSession
    writer = df.writeStream.option("checkpointLocation", f"{target}/checkpoints/{name}")
    if on_batch:
        writer = writer.outputMode(mode).foreachBatch(on_batch)
    else:
        writer = writer.format("parquet").option("path", f"{target}/{name}")
    with _QUERY_START_LOCK:
        state_store_conf = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        with temporary_settings(spark, {**state_store_conf, **settings}):
            return writer.trigger(**trigger).start()


def out_of_order_table(spark: SparkSession, target: str, name: str) -> AppendTable:
    """Return the table of on-time deliveries that reached query ``name`` too far out of order.

    They may be missing from its output. Backfilling the same feed into a new target includes them.
    """
    return AppendTable(spark, f"{target}/out_of_order/{name}", DELIVERIES_SCHEMA)


def start_watermarked_stream(
    df: DataFrame,
    deliveries: DataFrame,
    target: str,
    name: str,
    trigger: Trigger,
    on_batch: BatchHandler,
    mode: str = "update",
    settings: Mapping[str, str] = _DISABLE_NO_DATA_BATCHES_CONF,
) -> StreamingQuery:
    """Call ``start_stream`` for a watermarked ``df`` derived from ``deliveries``.

    Watermarks drop late rows silently. To detect this, the deliveries are unioned into the same
    micro-batches as ``df``. Any that may have been dropped are written to ``out_of_order_table``
    with a warning before the batch commits.
    """
    late_table = out_of_order_table(df.sparkSession, target, name)
    event_micros = epoch_micros("delivery.event_ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_max_micros = lit(late_table.note(batch_id - 1).get("newest")).cast("long")
        is_late = event_micros < prev_max_micros - to_micros(MAX_DELAY)
        with cached(batch_df):
            max_micros, n_late = batch_df.agg(
                greatest(F.max(event_micros), prev_max_micros), count_if(is_late)
            ).first()
            if n_late:
                log.warning(
                    "%s set %d deliveries aside in %s", name, n_late, late_table.folder
                )
            late_table.commit(
                batch_df.filter(is_late).select("delivery.*"),
                batch_id,
                {"newest": max_micros},
            )
            on_batch(batch_df.dropna(subset="row").select("row.*"), batch_id)

    audit_rows = deliveries.filter(is_on_time()).select(struct("*").alias("delivery"))
    combined = df.select(struct("*").alias("row")).unionByName(
        audit_rows, allowMissingColumns=True
    )
    return start_stream(combined, target, name, trigger, process_batch, mode, settings)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()

"""Streaming alerts for inactive organisations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from trialmetry.config import MAX_DELAY
from trialmetry.functions.times import epoch_micros, to_micros
from trialmetry.operators.cleaning import drop_null_orgs
from trialmetry.schemas import ORG_ID_COL
from trialmetry.sources.batch_tables import AppendTable
from trialmetry.streaming import feeds
from trialmetry.streaming.feeds import AVAILABLE_NOW, Trigger

_ALERTS_SCHEMA = "organization_id string, quiet_since timestamp_ntz, spell_start timestamp_ntz, n_moments bigint"
_SESSION_WINDOW_CONF = {
    # Merge sessions before the shuffle, so a high-volume organisation shuffles only a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Close sessions as soon as the watermark advances, without waiting for more data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def _alerts_table(spark: SparkSession, target: str) -> AppendTable:
    return AppendTable(spark, f"{target}/dormancy_alerts", _ALERTS_SCHEMA)


def start_dormancy_alerts(
    deliveries: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    silence: timedelta = timedelta(days=7),
) -> list[StreamingQuery]:
    """Append one alert for each session followed by an inactivity gap longer than ``silence``.

    A session window closes once the watermark has advanced far enough that no on-time delivery
    could extend it, even if the organisation never sends another event.
    """
    # Watermarks have millisecond precision. Scale event time so that each microsecond maps to a
    # millisecond, which keeps boundary comparisons exact.
    scaled_event_time = timestamp_millis(epoch_micros("event_ts"))
    deliveries = drop_null_orgs(deliveries)
    sessions = (
        feeds.deduplicate_arrow_batches(
            deliveries.filter(feeds.is_on_time()).select(ORG_ID_COL, "event_ts")
        )
        .withColumn("clock", scaled_event_time)
        .withWatermark("clock", f"{to_micros(MAX_DELAY) + 1} milliseconds")
        .dropDuplicates()
        .groupBy(
            ORG_ID_COL, session_window("clock", f"{to_micros(silence)} milliseconds")
        )
        .agg(
            F.max("event_ts").alias("quiet_since"),
            F.min("event_ts").alias("spell_start"),
            count("*").alias("n_moments"),
        )
        .drop("session_window")
    )
    append_batch = _alerts_table(deliveries.sparkSession, target).commit
    query = feeds.start_watermarked_stream(
        sessions,
        deliveries,
        target,
        "dormancy_alerts",
        trigger,
        append_batch,
        "append",
        _SESSION_WINDOW_CONF,
    )
    return [query]


def read_dormancy_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read all alerts raised so far."""
    return _alerts_table(spark, target).read()

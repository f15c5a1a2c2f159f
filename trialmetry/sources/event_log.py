"""Deduplicated event log, bucketed so that merging a load never shuffles the stored events."""

import hashlib
import secrets
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from trialmetry.functions.quoting import quote_literal
from trialmetry.functions.times import month_label
from trialmetry.operators.changes import prefilter_by_keys
from trialmetry.schemas import EVENT_COLUMNS, EVENTS_SCHEMA
from trialmetry.session import temporary_settings
from trialmetry.sources.folders import (
    resolve_absolute_path,
    list_completed_subfolders,
    mark_complete,
)
from trialmetry.sources.local import MAX_PERIODS, collect_bounded


def _event_month(timestamp_col: str) -> Column:
    return coalesce(month_label(timestamp_col), lit("unknown")).alias("event_month")


class EventLog:
    """A table partitioned by event month and bucketed by the full event struct.

    A load scans only the partitions for its own months. Duplicate events hash to the same bucket,
    so only the incoming data is shuffled to find new rows, and large organisations cause no skew.
    ``buckets`` applies only when the log is created, and defaults to the session's number of
    shuffle partitions. Each row records the load that inserted it in ``load_week``.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        existing_layouts = list_completed_subfolders(spark, folder)
        if existing_layouts:
            buckets = int(existing_layouts[0].removesuffix("-buckets"))
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        location = resolve_absolute_path(spark, f"{folder}/{buckets}-buckets")
        mark_complete(spark, location)
        self._spark, self._buckets = spark, buckets
        self._table = f"event_log_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} "
            f"(event struct<{EVENTS_SCHEMA}>, load_week date, event_month string) USING parquet "
            f"PARTITIONED BY (event_month) CLUSTERED BY (event) INTO {buckets} BUCKETS "
            f"LOCATION {quote_literal(location)}"
        )
        if existing_layouts:
            spark.catalog.recoverPartitions(self._table)

    def read(self, months_of: DataFrame | None = None) -> DataFrame:
        """Read the event columns and ``load_week``, optionally only for months in ``months_of``."""
        return self._stored(months_of).select("event.*", "load_week")

    def missing(self, raw_df: DataFrame) -> DataFrame:
        """Return the distinct events in ``raw_df`` not yet in the log, as an ``event`` struct."""
        incoming_df = raw_df.select(struct(*EVENT_COLUMNS).alias("event"))
        if self._stored().isEmpty():
            return incoming_df.distinct()
        existing_df = prefilter_by_keys(self._stored(raw_df), incoming_df, ["event"])
        return incoming_df.distinct().join(existing_df, "event", "left_anti")

    def merge(self, raw_df: DataFrame, load_week: date | None = None) -> None:
        """Insert events not yet in the log. An interrupted merge is safe to retry."""
        new_events_df = self.missing(raw_df).repartition(self._buckets, "event")
        new_events_df = new_events_df.select(
            "event", lit(load_week).cast("date"), _event_month("event.event_ts")
        )
        # Use a unique attempt ID so the commit does not pick up files left by a killed merge.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        with temporary_settings(self._spark, attempt_conf):
            new_events_df.write.insertInto(self._table)

    def _stored(self, months_of: DataFrame | None = None) -> DataFrame:
        log_df = self._spark.table(self._table)
        if months_of is None:
            return log_df
        months_df = months_of.select(_event_month("event_ts")).distinct()
        months = [
            month for (month,) in collect_bounded(months_df, MAX_PERIODS, "months")
        ]
        return log_df.filter(col("event_month").isin(months))

"""Streaming aggregation of hourly usage per product module."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, struct
from pyspark.sql.streaming import StreamingQuery

from trialmetry.config import ModuleRules
from trialmetry.functions.modules import first_module
from trialmetry.functions.times import HOUR, hour_start
from trialmetry.operators.cleaning import drop_null_orgs
from trialmetry.schemas import EVENT_COLUMNS, ORG_ID_COL
from trialmetry.sources.batch_tables import UpsertTable
from trialmetry.streaming import feeds
from trialmetry.streaming.feeds import AVAILABLE_NOW, Trigger


def _table(spark: SparkSession, target: str) -> UpsertTable:
    schema = (
        "hour_start timestamp_ntz, module_name string, n_events bigint, n_orgs bigint"
    )
    return UpsertTable(
        spark, f"{target}/hourly_usage", schema, key=["hour_start", "module_name"]
    )


def start_hourly_usage(
    deliveries: DataFrame,
    rules: ModuleRules,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start upserting counts of distinct on-time events and organisations per hour and module.

    Structured Streaming does not support distinct aggregations, so each input row is exploded into
    an event row and an organisation marker row with a null event. After a single deduplication,
    both metrics are plain counts.
    """
    deliveries = drop_null_orgs(deliveries)
    exploded_df = feeds.select_on_time_events(deliveries).select(
        hour_start("event_ts").alias("hour_start"),
        first_module(rules).alias("module_name"),
        ORG_ID_COL,
        explode(array(struct(*EVENT_COLUMNS[1:]), lit(None))).alias("event"),
    )
    is_org_row = col("event").isNull()
    usage_df = (
        feeds.deduplicate_with_watermark(exploded_df, "hour_start", slack=2 * HOUR)
        .groupBy("clock", "hour_start", "module_name")
        .agg(
            count_if(~is_org_row).alias("n_events"),
            count_if(is_org_row).alias("n_orgs"),
        )
        .drop("clock")
    )
    upsert = _table(deliveries.sparkSession, target).commit
    return [
        feeds.start_watermarked_stream(
            usage_df, deliveries, target, "hourly_usage", trigger, upsert
        )
    ]


def read_hourly_usage(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest usage metrics per hour and module, including hours that are still open."""
    return _table(spark, target).read()

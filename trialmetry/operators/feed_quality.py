"""Data quality checks for the live feed: late arrivals and consistency with the account system."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, struct

from trialmetry.config import MAX_DELAY
from trialmetry.functions.times import HOUR, to_micros, micros_between, time_bucket
from trialmetry.operators.ordered import (
    choose_time_bucket_width,
    with_running_aggregates,
)
from trialmetry.schemas import ATTRIBUTE_COLUMNS, ORG_ID_COL


def lateness_report(
    deliveries: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Count deliveries by delay per arrival date, with the share that the live jobs accept."""
    delay = col("delay")
    n_on_time = count_if(delay.between(0, to_micros(max_delay)))
    return (
        deliveries.withColumn("delay", micros_between("event_ts", "received_at"))
        .groupBy(col("received_at").cast("date").alias("received_on"))
        .agg(
            count("*").alias("n_deliveries"),
            count_if(delay.between(0, to_micros(HOUR))).alias("n_within_hour"),
            n_on_time.alias("n_on_time"),
            count_if(delay > to_micros(max_delay)).alias("n_late"),
            count_if(delay < 0).alias("n_early"),
            count_if(delay.isNull()).alias("n_untimed"),
            (n_on_time / count("*")).alias("on_time_share"),
        )
    )


def with_account_state(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Add an ``account`` struct with the organisation's latest update as of each event.

    This as-of join unions events and updates into one timeline and forward-fills the latest update
    across time buckets, so each event matches at most one update. Events without a timestamp are
    dropped.
    """
    state = struct("updated_at", "update_id", *ATTRIBUTE_COLUMNS).alias("state")
    states = updates.dropna(subset=[ORG_ID_COL, "updated_at"]).select(
        ORG_ID_COL, col("updated_at").alias("event_ts"), state
    )
    timeline = (
        events.dropna(subset="event_ts")
        .unionByName(states.distinct(), allowMissingColumns=True)
        .withColumn("is_event", col("state").isNull())
    )
    bucket = time_bucket("event_ts", choose_time_bucket_width(events))
    return (
        with_running_aggregates(
            timeline, [ORG_ID_COL], bucket, ["event_ts", "is_event"], {"state": F.max}
        )
        .filter("is_event")
        .select(*events.columns, col("running_state").alias("account"))
    )


def compute_attribute_drift(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Count events per date whose trial attributes differ from the account state at event time."""
    has_account = col("account").isNotNull()
    mismatch_counts = (
        count_if(has_account & ~equal_null(name, f"account.{name}")).alias(
            f"n_other_{name}"
        )
        for name in ATTRIBUTE_COLUMNS
    )
    return (
        with_account_state(events, updates)
        .groupBy(col("event_ts").cast("date").alias("event_date"))
        .agg(
            count("*").alias("n_events"),
            count_if(has_account).alias("n_compared"),
            *mismatch_counts,
        )
    )

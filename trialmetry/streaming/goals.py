"""Streaming goal progress, with a notice emitted when an organisation activates.

Events count no matter how late they arrive, so a watermark cannot bound the deduplication state.
Instead, each organisation's ``evidence`` column stores only the first k distinct events for each
goal that requires k events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from trialmetry import schemas
from trialmetry.config import GOALS, Goals
from trialmetry.functions.goals import (
    all_goals_met,
    funnel_stage,
    is_goal_met,
    count_goals_met,
)
from trialmetry.operators.changes import select_goal_deciding_events, prefilter_by_keys
from trialmetry.operators.cleaning import drop_null_orgs
from trialmetry.schemas import ACTIVITY_COL, EVENT_COLUMNS, ORG_ID_COL
from trialmetry.sources.batch_tables import (
    AppendTable,
    PartitionedTable,
    hash_partition,
)
from trialmetry.streaming.feeds import AVAILABLE_NOW, Trigger, start_stream

_PROGRESS_SCHEMA = (
    "organization_id string, goals_completed int, funnel_stage int, activated_at timestamp_ntz, "
    "last_received_at timestamp_ntz, activated_in_batch bigint, "
    f"evidence array<struct<{schemas.EVENTS_SCHEMA}, received_at timestamp_ntz>>"
)


def _progress_table(spark: SparkSession, target: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{target}/goal_progress",
        _PROGRESS_SCHEMA,
        hash_partition(ORG_ID_COL),
        key=[ORG_ID_COL],
    )


def _notices_table(spark: SparkSession, target: str) -> AppendTable:
    schema = "organization_id string, activated_at timestamp_ntz"
    return AppendTable(spark, f"{target}/activation_notices", schema)


def _update_progress(
    stored: DataFrame, deliveries: DataFrame, batch_id: int, goals: Goals
) -> DataFrame:
    """Return updated progress rows for the organisations with deliveries in this batch."""
    affected_orgs = (
        deliveries.groupBy(ORG_ID_COL)
        .agg(F.max("received_at").alias("latest"))
        .join(stored, ORG_ID_COL, "left")
        .withColumn("last_received_at", greatest("latest", "last_received_at"))
    )
    candidate_events = affected_orgs.select(inline("evidence")).unionByName(
        deliveries.select(*EVENT_COLUMNS, "received_at")
    )
    state_and_events = affected_orgs.select(
        ORG_ID_COL, "last_received_at", "activated_in_batch"
    ).unionByName(
        select_goal_deciding_events(candidate_events, goals, "received_at"),
        allowMissingColumns=True,
    )
    goal_flags = [is_goal_met(goal) for goal in goals]
    event_struct = when(
        col(ACTIVITY_COL).isNotNull(), struct(*EVENT_COLUMNS, "received_at")
    )
    activation_batch_id = coalesce(
        F.max("activated_in_batch"), when(all_goals_met(goal_flags), batch_id)
    )
    return state_and_events.groupBy(ORG_ID_COL).agg(
        count_goals_met(goal_flags).alias("goals_completed"),
        funnel_stage(goal_flags).alias("funnel_stage"),
        when(all_goals_met(goal_flags), F.max("received_at")).alias("activated_at"),
        F.max("last_received_at").alias("last_received_at"),
        activation_batch_id.alias("activated_in_batch"),
        collect_list(event_struct).alias("evidence"),
    )


def start_goal_progress(
    deliveries: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    goals: Goals = GOALS,
) -> list[StreamingQuery]:
    """Upsert each organisation's progress per batch, and append one notice per activation."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_table = _progress_table(batch_df.sparkSession, target)
        stored = prefilter_by_keys(
            progress_table.read_for(batch_df, batch_id - 1), batch_df, [ORG_ID_COL]
        )
        progress_table.commit(
            _update_progress(stored, batch_df, batch_id, goals), batch_id
        )
        activated = progress_table.added_in(batch_id).filter(
            col("activated_in_batch") == batch_id
        )
        _notices_table(batch_df.sparkSession, target).commit(
            activated.select(ORG_ID_COL, "activated_at"), batch_id
        )

    return [
        start_stream(
            drop_null_orgs(deliveries), target, "goal_progress", trigger, process_batch
        )
    ]


def read_goal_progress(spark: SparkSession, target: str) -> DataFrame:
    """Read every organisation's current goal progress."""
    return _progress_table(spark, target).read().drop("activated_in_batch", "evidence")


def read_activation_notices(spark: SparkSession, target: str) -> DataFrame:
    """Read the activation notices, one per activated organisation."""
    return _notices_table(spark, target).read()

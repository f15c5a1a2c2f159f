"""Jobs that update stored tables incrementally from the feeds instead of rebuilding them.

Each job is idempotent: it can be interrupted and rerun at any point, and reapplying a feed changes
nothing. Concurrent writers to the same table are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    equal_null,
    inline,
    lit,
    struct,
    when,
)

from trialmetry import schemas
from trialmetry.config import GOALS, Goals
from trialmetry.functions.goals import funnel_stage, is_goal_met
from trialmetry.functions.times import month_label, week_start
from trialmetry.operators.changes import (
    select_goal_deciding_events,
    get_latest_updates,
    prefilter_by_keys,
)
from trialmetry.operators.cleaning import drop_null_orgs
from trialmetry.operators.organisations import (
    has_converted,
    resolve_attribute,
    resolve_attributes,
)
from trialmetry.schemas import (
    ACTIVITY_COL,
    ATTRIBUTE_COLUMNS,
    EVENT_COLUMNS,
    ORG_ID_COL,
)
from trialmetry.sources.batch_tables import BATCH, AppendTable, UpsertTable
from trialmetry.sources.event_log import EventLog
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import (
    MAX_PERIODS,
    collect_bounded,
    create_local_dataframe,
)


def merge_weekly_loads(
    history: DataFrame, deliveries: DataFrame, target: str, buckets: int | None = None
) -> DataFrame:
    """Merge deliveries into the clean event log week by week, and return the load audit table.

    The log is initialised from deduplicated ``history``. A load is skipped if the audit table shows
    it as completed with the same delivery count. Each load reads only the months its events fall in.
    """
    spark = history.sparkSession
    event_log = EventLog(spark, f"{target}/event_log", buckets)
    schema = (
        "load_week date, n_delivered bigint, n_inserted bigint, n_rows_after bigint"
    )
    audit_table = UpsertTable(spark, f"{target}/loads", schema, key=["load_week"])
    if not audit_table.batches():
        event_log.merge(history, load_week=None)
        n_rows = event_log.read().count()
        audit_table.commit(
            create_local_dataframe(spark, [(None, None, n_rows, n_rows)], schema), 0
        )
    audit_rows = audit_table.read().select("load_week", "n_inserted")
    inserted_by_week = dict(collect_bounded(audit_rows, MAX_PERIODS, "weekly loads"))

    loads = deliveries.withColumn("load_week", week_start("received_at"))
    delivery_counts = loads.groupBy("load_week").agg(count("*").alias("n_delivered"))
    pending_loads = delivery_counts.join(
        audit_table.read(), delivery_counts.columns, "left_anti"
    )
    for week, n_delivered in sorted(
        collect_bounded(pending_loads, MAX_PERIODS, "weekly loads")
    ):
        week_filter = col("load_week") == week
        event_log.merge(loads.filter(week_filter), week)
        inserted_by_week[week] = (
            event_log.read(months_of=loads.filter(week_filter))
            .filter(week_filter)
            .count()
        )
        audit_row = (
            week,
            n_delivered,
            inserted_by_week[week],
            sum(inserted_by_week.values()),
        )
        audit_table.commit(
            create_local_dataframe(spark, [audit_row], schema), audit_table.next_batch()
        )
    return audit_table.read().dropna(subset="load_week")


class ActivityCounts:
    """Persisted event counts and first and last timestamps per organisation and activity.

    Counted events are stored in a companion ``EventLog``, so redelivered events can be
    deduplicated without shuffling the history.
    """

    _SCHEMA = (
        "organization_id string, activity_name string, event_count bigint, "
        "first_event_ts timestamp_ntz, last_event_ts timestamp_ntz, added_events bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._log = EventLog(spark, f"{path}/event_log")
        self._accepted = AppendTable(
            spark, f"{path}/accepted_events", schemas.EVENTS_SCHEMA
        )
        self._counts = UpsertTable(
            spark, f"{path}/counts", self._SCHEMA, key=[ORG_ID_COL, ACTIVITY_COL]
        )

    def start(self, history: DataFrame) -> None:
        """Initialise the counts from ``history``, unless they already exist."""
        if not self._counts.holds(0):
            self._log.merge(drop_null_orgs(history))
            counts = self._tally(self._log.read())
            self._counts.commit(
                counts.withColumn("added_events", lit(0).cast("long")), 0
            )

    def upsert(self, feed: DataFrame) -> None:
        """Add the feed's new events to the counts, writing only the rows that change."""
        self._count_accepted()
        new_events = self._log.missing(drop_null_orgs(feed)).select("event.*")
        self._accepted.commit(new_events, self._counts.next_batch())
        self._count_accepted()

    def read(self) -> DataFrame:
        """Return the counts with each row's ``merge_action`` relative to the initial load."""
        added_events = col("added_events")
        action = (
            when(added_events == 0, "unchanged")
            .when(added_events == col("event_count"), "inserted")
            .otherwise("updated")
        )
        return self._counts.read().withColumn("merge_action", action)

    def _count_accepted(self) -> None:
        """Merge the pending batch of accepted events, if any, into the event log and counts."""
        batch_id = self._counts.next_batch()
        if not self._accepted.holds(batch_id):
            return
        events = self._accepted.scan([batch_id])
        self._log.merge(events)
        existing_counts = prefilter_by_keys(
            self._counts.read(), events, [ORG_ID_COL, ACTIVITY_COL]
        )
        batch_counts = self._tally(events).withColumns(
            {"added_events": col("event_count"), "changed": lit(True)}
        )
        merged_counts = (
            batch_counts.unionByName(existing_counts, allowMissingColumns=True)
            .groupBy(ORG_ID_COL, ACTIVITY_COL)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.min("first_event_ts").alias("first_event_ts"),
                F.max("last_event_ts").alias("last_event_ts"),
                F.sum("added_events").alias("added_events"),
                F.max("changed").alias("changed"),
            )
        )
        self._counts.commit(merged_counts.filter("changed").drop("changed"), batch_id)

    @staticmethod
    def _tally(events: DataFrame) -> DataFrame:
        return events.groupBy(ORG_ID_COL, ACTIVITY_COL).agg(
            count("*").alias("event_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )


class OrganisationTable:
    """Persisted trial attributes per organisation. The latest update takes precedence."""

    _SCHEMA = (
        f"organization_id string, {schemas.ATTRIBUTE_FIELDS}, "
        "updated_at timestamp_ntz, update_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, key=[ORG_ID_COL])

    def start(self, history: DataFrame) -> None:
        """Initialise the attributes from the event log, unless the table already exists."""
        self._table.commit(
            drop_null_orgs(history).groupBy(ORG_ID_COL).agg(*resolve_attributes()), 0
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert each organisation's latest update, unless the stored row is at least as recent."""
        version = struct("updated_at", "update_id")
        stored_versions = self._table.read().select(ORG_ID_COL, version.alias("stored"))
        newer_updates = (
            get_latest_updates(updates)
            .join(stored_versions, ORG_ID_COL, "left")
            .filter(col("stored.updated_at").isNull() | (version > col("stored")))
        )
        self._table.commit(newer_updates.drop("stored"), self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the table with each row's ``merge_action`` relative to the initial load."""
        attributes = struct(*ATTRIBUTE_COLUMNS)
        initial = self._table.read(as_of=0).select(
            ORG_ID_COL, attributes.alias("initial")
        )
        action = (
            when(col("initial").isNull(), "inserted")
            .when(col("initial") == attributes, "unchanged")
            .otherwise("updated")
        )
        current = self._table.read().join(initial, ORG_ID_COL, "left")
        return current.select(
            ORG_ID_COL, *ATTRIBUTE_COLUMNS, "updated_at", action.alias("merge_action")
        )


class ActivationStatus:
    """Persisted funnel stage and conversion flag per organisation, partitioned by trial start month.

    A refresh writes new versions of the affected partitions, then atomically points the small
    ``months`` table at them. This also clears a partition with no organisations left. Each row
    stores the few events that determine goal completion, so a refresh needs only the feed.
    """

    _SCHEMA = (
        "organization_id string, stage int, converted boolean, trial_start timestamp_ntz, "
        f"evidence array<struct<{schemas.EVENTS_SCHEMA}>>, month string"
    )
    _MONTHS = "month string, current_batch bigint"

    def __init__(self, spark: SparkSession, path: str, goals: Goals = GOALS):
        self._spark, self._goals = spark, goals
        self._rows = AppendTable(
            spark, f"{path}/status", self._SCHEMA, partition_by=["month"]
        )
        self._months = UpsertTable(spark, f"{path}/months", self._MONTHS, key=["month"])

    def start(self, history: DataFrame) -> None:
        """Initialise the status of every organisation in ``history``, unless it already exists."""
        self._rows.commit(self._status(drop_null_orgs(history)), 0)
        month_batches = self._rows.scan([0]).select(
            "month", col(BATCH).alias("current_batch")
        )
        self._months.commit(month_batches.distinct(), 0)

    def refresh(self, feed: DataFrame) -> None:
        """Recompute the organisations in ``feed`` from its events and their stored state."""
        feed = drop_null_orgs(feed).select(*EVENT_COLUMNS)
        affected_orgs = checkpoint_to_shared_folder(feed.select(ORG_ID_COL).distinct())
        stored_status = self._stored()
        old_status = checkpoint_to_shared_folder(
            prefilter_by_keys(stored_status, affected_orgs, [ORG_ID_COL]).join(
                affected_orgs, ORG_ID_COL, "left_semi"
            )
        )
        events = feed.unionByName(old_status.select(inline("evidence"))).unionByName(
            old_status.select(ORG_ID_COL, "converted", "trial_start"),
            allowMissingColumns=True,
        )
        new_status = checkpoint_to_shared_folder(self._status(events))
        affected_months = old_status.unionByName(new_status).select("month")
        months = [
            row.month
            for row in collect_bounded(
                affected_months.distinct(), MAX_PERIODS, "months"
            )
        ]
        unchanged_status = stored_status.filter(col("month").isin(months)).join(
            affected_orgs, ORG_ID_COL, "left_anti"
        )
        batch_id = self._rows.next_batch()
        self._rows.commit(unchanged_status.unionByName(new_status), batch_id)
        month_batches = create_local_dataframe(
            self._spark, [(month, batch_id) for month in months], self._MONTHS
        )
        self._months.commit(month_batches.coalesce(1), self._months.next_batch())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current status, or its snapshot at refresh ``as_of`` (0 is the initial load)."""
        return self._stored(as_of).select(ORG_ID_COL, "stage", "converted", "month")

    def _stored(self, as_of: int | None = None) -> DataFrame:
        month_batches = collect_bounded(self._months.read(as_of), MAX_PERIODS, "months")
        active_partitions = [f"{month}/{batch_id}" for month, batch_id in month_batches]
        rows = self._rows.scan(sorted({batch_id for _, batch_id in month_batches}))
        return rows.filter(concat_ws("/", "month", BATCH).isin(active_partitions)).drop(
            BATCH
        )

    def moves(self, since: int = 0) -> DataFrame:
        """Return organisations added, or with a changed stage or outcome, after refresh ``since``."""
        columns = (ORG_ID_COL, "stage", "converted")
        old_status = (
            self.read(since)
            .select(*columns)
            .toDF(ORG_ID_COL, "old_stage", "old_converted")
        )
        new_status = (
            self.read().select(*columns).toDF(ORG_ID_COL, "new_stage", "new_converted")
        )
        same_stage = equal_null("old_stage", "new_stage")
        newly_activated = (col("new_stage") == len(self._goals)) & ~same_stage
        return (
            new_status.join(old_status, ORG_ID_COL, "left")
            .filter(~(same_stage & equal_null("old_converted", "new_converted")))
            .select(
                ORG_ID_COL, "old_stage", "new_stage", "old_converted", "new_converted"
            )
            .withColumn("newly_activated", newly_activated)
        )

    def _status(self, events: DataFrame) -> DataFrame:
        attributes = events.groupBy(ORG_ID_COL).agg(*resolve_attributes())
        events_and_attributes = select_goal_deciding_events(
            events, self._goals
        ).unionByName(attributes, allowMissingColumns=True)
        event_struct = when(col(ACTIVITY_COL).isNotNull(), struct(*EVENT_COLUMNS))
        return events_and_attributes.groupBy(ORG_ID_COL).agg(
            funnel_stage([is_goal_met(goal) for goal in self._goals]).alias("stage"),
            has_converted(resolve_attribute("converted")).alias("converted"),
            resolve_attribute("trial_start").alias("trial_start"),
            collect_list(event_struct).alias("evidence"),
            coalesce(
                month_label(resolve_attribute("trial_start")), lit("unknown")
            ).alias("month"),
        )

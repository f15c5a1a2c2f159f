"""Incremental updates to stored tables from the event and trial update feeds."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.jobs import incremental
from trialmetry.operators.changes import status_history
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import resolve_output_folder
from trialmetry.sources.outputs import write_table
from trialmetry.sources.tables import Tables

# Deduplicated union of the event log and the feed, with each event's first delivery week.
_MERGED = f"""merged AS (
    SELECT {sql.EVENT_COLUMNS}, bool_or(received_at IS NULL) AS is_old,
           date_trunc('week', min(received_at))::DATE AS first_week
    FROM (FROM trial_events UNION ALL BY NAME FROM event_deliveries) GROUP BY ALL)"""


def merge_event_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge weekly feed batches into the stored clean event log and return per-load counts."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    return incremental.merge_weekly_loads(
        tables.trial_events(), tables.event_deliveries(), output_dir
    )


MERGE_EVENT_DELIVERIES_SQL = f"""
WITH {_MERGED},
loads AS (
    SELECT date_trunc('week', received_at)::DATE AS load_week, count(*) AS n_delivered
    FROM event_deliveries GROUP BY ALL)
SELECT *, (SELECT count(*) FROM merged WHERE NOT is_old AND first_week = load_week) AS n_inserted,
       (SELECT count(*) FROM merged WHERE is_old OR first_week <= load_week) AS n_rows_after
FROM loads"""


def upsert_activity_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert activity counts from the feed without double-counting redelivered events."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    counts_table = incremental.ActivityCounts(spark, f"{output_dir}/activity_counts")
    counts_table.start(tables.trial_events())
    counts_table.upsert(tables.event_deliveries())
    return counts_table.read()


UPSERT_ACTIVITY_COUNTS_SQL = f"""
WITH {_MERGED}
SELECT organization_id, activity_name, count(*) AS event_count, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, count(*) FILTER (NOT is_old) AS added_events,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted' WHEN bool_and(is_old) THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM merged WHERE organization_id IS NOT NULL GROUP BY ALL"""


def merge_trial_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert conversions, extensions, reversals and sign-ups into the organisation table."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    org_table = incremental.OrganisationTable(spark, f"{output_dir}/organisations")
    org_table.start(tables.trial_events())
    org_table.merge(tables.trial_updates())
    return org_table.read()


MERGE_TRIAL_UPDATES_SQL = """
WITH stored AS (
    SELECT organization_id,
           {converted: max(converted), converted_at: min(converted_at),
            trial_start: min(trial_start), trial_end: min(trial_end)} AS old_state
    FROM trial_events WHERE organization_id IS NOT NULL GROUP BY organization_id),
winners AS (
    SELECT organization_id, updated_at,
           struct_pack(converted, converted_at, trial_start, trial_end) AS new_state
    FROM trial_updates WHERE organization_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT organization_id, unnest(coalesce(new_state, old_state)), updated_at,
       CASE WHEN old_state IS NULL THEN 'inserted'
            WHEN coalesce(new_state, old_state) IS DISTINCT FROM old_state THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM stored FULL JOIN winners USING (organization_id)"""


def trial_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each organisation's status history as SCD Type 2 rows for point-in-time reporting."""
    history = status_history(Tables(spark, data_dir).trial_updates())
    return write_table(
        history, f"{resolve_output_folder(spark, target)}/status_history"
    )


TRIAL_STATUS_HISTORY_SQL = """
WITH states AS (
    SELECT *, row(converted, converted_at, trial_start, trial_end) AS state FROM trial_updates
    WHERE organization_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization_id, updated_at ORDER BY update_id DESC) = 1),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY organization_id ORDER BY updated_at))
SELECT organization_id, row_number() OVER w AS version_no, converted, converted_at, trial_start,
       trial_end, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY organization_id ORDER BY updated_at)"""


def refresh_activation_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the affected months of the activation mart and return the changed organisations."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    status_table = incremental.ActivationStatus(
        spark, f"{output_dir}/activation_status"
    )
    status_table.start(tables.trial_events())
    status_table.refresh(tables.event_deliveries())
    return status_table.moves()


REFRESH_ACTIVATION_MART_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_MERGED},
refreshed AS ({sql.org_profiles_sql("merged")})
SELECT organization_id, orgs.stage AS old_stage, refreshed.stage AS new_stage,
       orgs.converted AS old_converted, refreshed.converted AS new_converted,
       new_stage = 5 AND coalesce(old_stage, 0) < 5 AS newly_activated
FROM refreshed LEFT JOIN orgs USING (organization_id)
WHERE old_stage IS DISTINCT FROM new_stage OR old_converted IS DISTINCT FROM new_converted"""

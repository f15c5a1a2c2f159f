"""CSV ingestion, event cleaning and feature matrix export."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.jobs import ingest
from trialmetry.operators.feature_matrix import (
    MAX_WIDTH,
    unpivot_matrix,
    drop_count_columns,
)
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import (
    restore_csv_exports,
    load_events,
    resolve_output_folder,
)


def ingest_event_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the CSV exports into a typed table and quarantine malformed lines."""
    return ingest.ingest_csv(
        spark,
        restore_csv_exports(spark, data_dir),
        resolve_output_folder(spark, target),
    )


INGEST_EVENT_CSV_SQL = (
    f"WITH {sql.CSV_LINES_CTES} SELECT {sql.EVENT_COLUMNS} FROM csv_rows"
)


def ingest_csv_by_header(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest CSV exports by header name, rejecting files with missing columns."""
    csv_dir = restore_csv_exports(spark, data_dir, own_headers=True)
    return ingest.ingest_csv(
        spark, csv_dir, resolve_output_folder(spark, target), by_header=True
    )


_FIELD = '("(?:[^"]|"")*"|[^",]*),'

INGEST_CSV_BY_HEADER_SQL = f"""
WITH lines AS (
    SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS text
    FROM export_lines WHERE line_text <> ''),
records AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(text, '{_FIELD}', 1)] AS fields
    FROM lines WHERE regexp_full_match(text, '({_FIELD})*')),
headers AS (
    SELECT file_name, [if(lower(f) = 'event_ts', 'timestamp', lower(f)) FOR f IN fields] AS names,
           [list_position(names, name)
            FOR name IN string_split(replace('{sql.EVENT_COLUMNS}', 'event_ts', 'timestamp'), ', ')
            IF len([n FOR n IN names IF n = name]) = 1] AS places
    FROM records WHERE line_no = 1),
picked AS (
    SELECT file_name, list_select(fields, places) AS f FROM records JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(places) = 7 AND len(fields) = len(names))
SELECT file_name, f[1] AS organization_id, f[2] AS activity_name,
       {sql.parse_timestamp_sql("f[3]", iso=True)} AS event_ts,
       CASE lower(f[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS converted,
       {sql.parse_timestamp_sql("f[5]", iso=True)} AS converted_at,
       {sql.parse_timestamp_sql("f[6]", iso=True)} AS trial_start,
       {sql.parse_timestamp_sql("f[7]", iso=True)} AS trial_end
FROM picked"""


def clean_event_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse, audit and deduplicate the CSV exports, and export the clean events."""
    return ingest.clean_csv(
        spark,
        restore_csv_exports(spark, data_dir),
        resolve_output_folder(spark, target),
    )


CLEAN_EVENT_EXPORT_SQL = f"WITH {sql.CSV_LINES_CTES} {sql.clean_events_sql('csv_rows')}"


def org_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_width: int = MAX_WIDTH,
) -> DataFrame:
    """Export the wide feature matrix and return it without the activity count columns."""
    events = load_events(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    return drop_count_columns(
        ingest.export_feature_matrix(events, output_dir, max_width=max_width)
    )


ORG_FEATURE_MATRIX_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT organization_id, converted, trial_start, trial_end, converted_at,
       volume AS total_events, breadth AS unique_acts,
       first_ts AS first_event_ts, last_ts AS last_event_ts, days AS days_to_convert,
       floor({sql.days("first_ts", "last_ts")})::INT AS trial_active_days,
       tier AS engagement_tier, g1 AS goal_1_core_scheduling, g2 AS goal_2_schedule_visibility,
       g3 AS goal_3_time_tracking, g4 AS goal_4_payroll_approval, g5 AS goal_5_team_comms,
       activated AS trial_activated
FROM orgs"""


def feature_matrix_reload(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_width: int = MAX_WIDTH,
) -> DataFrame:
    """Export the feature matrix, read it back, and return its activity counts in long form."""
    events = load_events(spark, data_dir)
    output_dir = resolve_output_folder(spark, target)
    return unpivot_matrix(
        ingest.export_feature_matrix(events, output_dir, max_width=max_width)
    )


FEATURE_MATRIX_RELOAD_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
cells AS (
    SELECT organization_id,
           unnest((SELECT list(DISTINCT activity_name) FROM usage)) AS activity_name
    FROM orgs)
SELECT organization_id, activity_name, coalesce(n, 0) AS event_count
FROM cells LEFT JOIN usage USING (organization_id, activity_name)"""

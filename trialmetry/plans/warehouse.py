"""Query plans for the warehouse layers and their summary metrics."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trialmetry.config import ModuleRules
from trialmetry.jobs import layers
from trialmetry.jobs.ingest import export_clean_events
from trialmetry.operators import marts
from trialmetry.operators.changes import get_latest_updates
from trialmetry.operators.cleaning import clean_events, cluster_events_by_org
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import restore_csv_exports_cached, resolve_output_folder
from trialmetry.schemas import EVENT_COLUMNS, ORG_ID_COL
from trialmetry.sources.tables import Tables
from trialmetry.sources.warehouse import Warehouse, read_published


def _resolve_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Return the target warehouse, or one with isolated preview schemas if no target is given."""
    schema_prefix = "" if target else f"preview_{uuid.uuid4().hex[:12]}_"
    return Warehouse(spark, resolve_output_folder(spark, target), schema_prefix)


def _build_staging_events(tables: Tables, rules: ModuleRules = ()) -> DataFrame:
    return marts.staging_events(clean_events(tables.trial_events()), rules)


def _build_goals_mart(tables: Tables) -> DataFrame:
    return marts.goals_mart(
        marts.aggregate_activity_totals(_build_staging_events(tables))
    )


def staging_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the clean CSV into the landing table and publish the staging view over it."""
    tables = Tables(spark, data_dir)
    warehouse = _resolve_warehouse(spark, target)
    exported_events = export_clean_events(
        cluster_events_by_org(tables.trial_events()), warehouse.root
    )
    return layers.publish_staging(
        warehouse, exported_events, tables.module_maps()["staging"]
    )


STAGING_EVENTS_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT *,
       CASE WHEN converted THEN {sql.days("trial_start", "converted_at")} END AS days_to_convert,
       coalesce({sql.first_matching_module_sql("staging", "activity_name")}, 'Other') AS module_name
FROM clean"""


def org_activity_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish event counts per organisation and activity, the base table for the marts."""
    tables = Tables(spark, data_dir)
    staging_df = _build_staging_events(tables, tables.module_maps()["staging"])
    return layers.publish_counts(_resolve_warehouse(spark, target), staging_df)


ORG_ACTIVITY_COUNTS_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
counts AS (
    SELECT organization_id, activity_name, count(*) AS event_count,
           min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
           count(*) FILTER (days_into_trial BETWEEN 0 AND 7) AS events_first_7_days,
           count(*) FILTER (days_into_trial BETWEEN 0 AND 14) AS events_first_14_days,
           count(*) FILTER (event_within_trial) AS events_within_trial
    FROM log GROUP BY ALL)
SELECT organization_id, activity_name,
       coalesce({sql.first_matching_module_sql("staging", "activity_name")}, 'Other') AS module_name,
       counts.* EXCLUDE (organization_id, activity_name),
       flag AS converted, converted_at, trial_start, trial_end,
       CASE WHEN flag THEN {sql.days("trial_start", "converted_at")} END AS days_to_convert
FROM counts JOIN orgs USING (organization_id)"""


def goals_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each organisation's usage counts and completed trial goals."""
    warehouse = _resolve_warehouse(spark, target)
    staging_df = _build_staging_events(Tables(spark, data_dir))
    layers.report_unattributed(warehouse, staging_df)
    return layers.publish_goals(
        warehouse, marts.aggregate_activity_totals(staging_df)
    ).drop("created_at")


GOALS_MART_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
counters AS (
    SELECT organization_id,
        count(*) FILTER (activity_name = 'Scheduling.Shift.Created') AS shifts_created,
        count(*) FILTER (activity_name = 'Mobile.Schedule.Loaded') AS schedule_views,
        count(*) FILTER (activity_name = 'PunchClock.PunchedIn') AS punch_ins,
        count(*) FILTER (activity_name = 'Scheduling.Shift.Approved') AS shifts_approved,
        count(*) FILTER (activity_name = 'Communication.Message.Created') AS messages_sent,
        count(*) FILTER (activity_name = 'PunchClock.PunchedOut') AS punch_outs,
        count(*) FILTER (activity_name = 'Timesheets.BulkApprove.Confirmed')
            AS timesheets_approved,
        count(*) FILTER (activity_name = 'Integration.Xero.PayrollExport.Synced')
            AS payroll_exports,
        count(*) FILTER (activity_name = 'Absence.Request.Created') AS absence_requests,
        count(*) FILTER (activity_name = 'Scheduling.Template.ApplyModal.Applied')
            AS templates_applied,
        count(*) FILTER (activity_name = 'Scheduling.Shift.AssignmentChanged')
            AS shift_assignments_changed
    FROM log GROUP BY ALL)
SELECT organization_id, trial_start, trial_end, flag AS converted, converted_at,
       CASE WHEN flag THEN {sql.days("trial_start", "converted_at")} END AS days_to_convert,
       counters.* EXCLUDE (organization_id),
       breadth AS unique_activities_used, n_events AS total_events,
       g1 AS goal_1_core_scheduling, g2 AS goal_2_schedule_visibility, g3 AS goal_3_time_tracking,
       g4 AS goal_4_payroll_approval, g5 AS goal_5_team_comms, n_goals AS goals_completed_count
FROM orgs JOIN counters USING (organization_id)"""


def activation_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each organisation's activation status, funnel stage, engagement tier and segment."""
    goals_df = _build_goals_mart(Tables(spark, data_dir))
    return layers.publish_activation(_resolve_warehouse(spark, target), goals_df).drop(
        "created_at"
    )


ACTIVATION_MART_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT organization_id, trial_start, trial_end,
       date_trunc('month', trial_start)::TIMESTAMP AS trial_cohort_month,
       flag AS converted, converted_at,
       CASE WHEN flag THEN {sql.days("trial_start", "converted_at")} END AS days_to_convert,
       activated AS trial_activated,
       if(activated, 'Activated', 'Not Activated') AS activation_status,
       CASE WHEN activated AND flag THEN 'Activated & Converted'
            WHEN activated AND NOT flag THEN 'Activated, Not Converted'
            WHEN flag THEN 'Converted without Activation'
            ELSE 'Not Activated, Not Converted' END AS activation_conversion_segment,
       g1 AS goal_1_core_scheduling, g2 AS goal_2_schedule_visibility, g3 AS goal_3_time_tracking,
       g4 AS goal_4_payroll_approval, g5 AS goal_5_team_comms,
       n_goals AS goals_completed_count, stage AS sequential_funnel_stage,
       ['Goal 1: Core Scheduling (≥3 shifts)', 'Goal 2: Schedule Visibility (≥3 views)',
        'Goal 3: Time Tracking (≥1 punch-in)', 'Goal 4: Payroll Approval (≥1 shift)',
        'Goal 5: Team Comms (≥1 message)', 'None — Fully Activated'
       ][stage + 1] AS first_incomplete_goal,
       mart_tier AS engagement_tier, breadth AS unique_activities_used, n_events AS total_events
FROM orgs"""


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build every layer from the raw CSV exports and return summary counts per layer."""
    rules = Tables(spark, data_dir).module_maps()["staging"]
    warehouse = _resolve_warehouse(spark, target)
    csv_files = restore_csv_exports_cached(spark, data_dir, warehouse.root)
    return layers.build_warehouse(
        spark, csv_files, warehouse.root, rules, schema_prefix=warehouse.schema_prefix
    )


BUILD_WAREHOUSE_SQL = f"""
WITH {sql.CSV_LINES_CTES},
landing AS ({sql.clean_events_sql("csv_rows")}),
counts AS (
    SELECT organization_id, activity_name, count(*) AS n
    FROM landing WHERE organization_id IS NOT NULL GROUP BY ALL),
orgs AS ({sql.org_profiles_sql("landing")})
SELECT unnest(['landing', 'staging']) AS layer, count(*) AS n_rows,
       count(DISTINCT organization_id) AS n_orgs, count(DISTINCT activity_name) AS n_activities,
       count(*) AS n_events, NULL::BIGINT AS n_activated
FROM landing
UNION ALL
SELECT 'counts', count(*), count(DISTINCT organization_id), count(DISTINCT activity_name),
       coalesce(sum(n), 0)::BIGINT, NULL
FROM counts
UNION ALL
SELECT unnest(['goals', 'activation']), count(*), count(*), NULL,
       coalesce(sum(n_events), 0)::BIGINT, count(*) FILTER (activated)
FROM orgs"""


def republish_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish both marts, rebuild them with the feeds, and return the latest published build.

    The rebuild includes all delivered events, even late arrivals, and takes each organisation's
    attributes from its latest account update. The result is read using only the target's manifest.
    """
    tables = Tables(spark, data_dir)
    initial_warehouse = _resolve_warehouse(spark, target)
    layers.publish_marts(initial_warehouse, _build_goals_mart(tables))

    events_df = clean_events(
        tables.trial_events().union(tables.event_deliveries()[EVENT_COLUMNS])
    )
    rebuilt_goals_df = marts.goals_mart(
        marts.aggregate_activity_totals(marts.staging_events(events_df, ()))
    )
    updated_goals_df = marts.with_account_state(
        rebuilt_goals_df, get_latest_updates(tables.trial_updates())
    )
    layers.publish_marts(
        Warehouse(spark, initial_warehouse.root, initial_warehouse.schema_prefix),
        updated_goals_df,
    )

    goals_df, activation_df = read_published(
        spark, initial_warehouse.root, layers.GOALS_MART, layers.ACTIVATION_MART
    )
    count_cols = ("shifts_created", "total_events", "goals_completed_count")
    trial_cols = (
        "trial_start",
        "trial_end",
        "converted",
        "converted_at",
        "days_to_convert",
    )
    activation_cols = (
        "sequential_funnel_stage",
        "trial_activated",
        "activation_conversion_segment",
    )
    joined_df = activation_df.drop(*count_cols).join(
        goals_df.select(ORG_ID_COL, *count_cols), ORG_ID_COL
    )
    return joined_df.select(ORG_ID_COL, *trial_cols, *count_cols, *activation_cols)


REPUBLISH_MARTS_SQL = f"""
WITH merged AS (FROM trial_events UNION SELECT {sql.EVENT_COLUMNS} FROM event_deliveries),
orgs AS ({sql.org_profiles_sql("merged")}),
winners AS (
    FROM trial_updates WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization_id ORDER BY updated_at DESC, update_id DESC) = 1),
states AS (
    SELECT organization_id, trial_start, trial_end, converted, converted_at FROM winners
    UNION ALL
    SELECT organization_id, trial_start, trial_end, flag, converted_at
    FROM orgs ANTI JOIN winners USING (organization_id))
SELECT s.*,
       CASE WHEN s.converted THEN {sql.days("s.trial_start", "s.converted_at")} END
           AS days_to_convert,
       (SELECT count(*) FROM merged m WHERE m.organization_id = s.organization_id
           AND activity_name = 'Scheduling.Shift.Created') AS shifts_created,
       n_events AS total_events, n_goals AS goals_completed_count,
       stage AS sequential_funnel_stage, activated AS trial_activated,
       CASE WHEN activated AND s.converted THEN 'Activated & Converted'
            WHEN activated AND NOT s.converted THEN 'Activated, Not Converted'
            WHEN s.converted THEN 'Converted without Activation'
            ELSE 'Not Activated, Not Converted' END AS activation_conversion_segment
FROM states s JOIN orgs USING (organization_id)"""


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation metrics for the marts: goal counts, percentages and segment sizes."""
    return marts.build_reconciliation_report(
        marts.activation_mart(_build_goals_mart(Tables(spark, data_dir)))
    )


MART_RECONCILIATION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT count(*) AS n_orgs,
       count(*) FILTER (g1) AS n_goal_1, count(*) FILTER (g2) AS n_goal_2,
       count(*) FILTER (g3) AS n_goal_3, count(*) FILTER (g4) AS n_goal_4,
       count(*) FILTER (g5) AS n_goal_5, count(*) FILTER (activated) AS n_activated,
       ((2000 * n_activated + n_orgs) // nullif(2 * n_orgs, 0)) / 10 AS activation_pct,
       ((2000 * count(*) FILTER (flag) + count(flag)) // nullif(2 * count(flag), 0)) / 10
           AS conversion_pct,
       count(*) FILTER (activated AND flag) AS n_activated_converted,
       count(*) FILTER (activated AND NOT flag) AS n_activated_only,
       count(*) FILTER (NOT activated AND flag) AS n_converted_only,
       count(*) FILTER (flag IS NULL OR NOT (activated OR flag)) AS n_neither
FROM orgs"""


def activation_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube by cohort, engagement tier and funnel stage, with all subtotals."""
    return marts.build_segment_cube(
        marts.activation_mart(_build_goals_mart(Tables(spark, data_dir)))
    )


ACTIVATION_SEGMENT_CUBE_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
dims AS (SELECT *, coalesce(strftime(trial_start, '%Y-%m'), 'unknown') AS month FROM orgs)
SELECT coalesce(month, 'ALL') AS cohort, coalesce(mart_tier, 'ALL') AS engagement_tier,
       coalesce(stage::VARCHAR, 'ALL') AS funnel_stage, count(*) AS n_orgs,
       count(*) FILTER (converted) AS n_converted, sum(dims.n_events)::BIGINT AS n_events,
       avg(converted::INT) AS conv_rate
FROM dims GROUP BY CUBE (month, mart_tier, stage) HAVING count(*) > 0"""

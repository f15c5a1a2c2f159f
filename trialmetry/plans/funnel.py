"""Goal completion, activation funnel and funnel timing queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators import funnel, timing
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import EXPORTED_AT, load_events, load_goal_profiles


def goal_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organisations that met each individual goal and those that met all five."""
    return funnel.compute_goal_completion(load_goal_profiles(spark, data_dir))


GOAL_COMPLETION_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
labels AS (
    SELECT goal_no, 'G' || goal_no || ' ' || title AS goal FROM goals UNION ALL SELECT 6, 'All 5'),
met AS (
    SELECT unnest(range(1, 7)) AS goal_no, unnest([g1, g2, g3, g4, g5, activated]) AS met FROM orgs)
SELECT goal, count(*) FILTER (met.met) AS n_orgs, avg(met.met::INT) AS completion_rate
FROM labels LEFT JOIN met USING (goal_no) GROUP BY goal"""


def goals_completed_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group organisations by number of goals met and compare conversion with the baseline."""
    return funnel.goals_completed_breakdown(load_goal_profiles(spark, data_dir))


GOALS_COMPLETED_BREAKDOWN_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT n_goals AS goals_completed_n, count(*) AS n_orgs,
       count(*) / (SELECT count(*) FROM orgs) AS share_of_orgs,
       count(*) FILTER (converted) AS n_converted,
       count(*) FILTER (NOT converted) AS n_not_converted, n_converted / n_orgs AS conv_rate,
       conv_rate < (SELECT count(*) FILTER (converted) / count(*) FROM orgs) AS below_baseline
FROM orgs GROUP BY n_goals"""


def sequential_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations reaching each funnel stage, with drop-off from the previous stage."""
    return funnel.sequential_funnel(load_goal_profiles(spark, data_dir)).drop("label")


SEQUENTIAL_FUNNEL_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
sizes AS (
    SELECT k::INT AS stage, (SELECT count(*) FROM orgs WHERE orgs.stage >= k) AS n_orgs,
           (SELECT count(*) FROM orgs WHERE orgs.stage >= k - 1) AS n_before
    FROM range(6) AS stages(k))
SELECT stage, n_orgs, 100 * n_orgs / (SELECT nullif(count(*), 0) FROM orgs) AS pct_of_start,
       n_before - n_orgs AS n_dropped, if(n_before = 0, 0, 100 * n_dropped / n_before) AS drop_pct
FROM sizes"""


def bottleneck_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations by their first unmet goal."""
    return funnel.bottleneck_distribution(load_goal_profiles(spark, data_dir))


BOTTLENECK_DISTRIBUTION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT coalesce(goal_no || ' ' || title, 'Fully Activated') AS first_bottleneck,
       count(*) AS n_orgs, 100 * count(*) / (SELECT count(*) FROM orgs) AS pct
FROM orgs LEFT JOIN goals ON goal_no = stage + 1 GROUP BY first_bottleneck"""


def in_window_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare goal completion overall, within the trial, and in its first 14 and 7 days."""
    return funnel.in_window_activation(load_events(spark, data_dir))


IN_WINDOW_ACTIVATION_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
single AS (
    SELECT organization_id, 'G' || goal_no AS goal, count(*) >= k AS ever,
           count(*) FILTER (event_within_trial) >= k AS in_trial,
           count(*) FILTER (days_into_trial BETWEEN 0 AND 14) >= k AS in_14,
           count(*) FILTER (days_into_trial BETWEEN 0 AND 7) >= k AS in_7
    FROM log JOIN goals USING (activity_name) GROUP BY organization_id, goal_no, k),
met AS (
    FROM single
    UNION ALL
    SELECT organization_id, 'All 5', count_if(ever) = 5, count_if(in_trial) = 5,
           count_if(in_14) = 5, count_if(in_7) = 5
    FROM single GROUP BY organization_id)
SELECT goal, count(*) FILTER (ever) AS n_any_time, count(*) FILTER (in_trial) AS n_within_trial,
       count(*) FILTER (in_14) AS n_first_14_days, count(*) FILTER (in_7) AS n_first_7_days
FROM unnest(['G1', 'G2', 'G3', 'G4', 'G5', 'All 5']) AS labels(goal)
LEFT JOIN met USING (goal) GROUP BY goal"""

_REACHED = """reached AS (
    SELECT organization_id, goal_no, list(event_ts ORDER BY event_ts)[k] AS reached_at
    FROM log JOIN goals USING (activity_name) WHERE event_ts IS NOT NULL
    GROUP BY organization_id, goal_no, k HAVING count(*) >= k)"""


def time_to_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and order in which each organisation reached each goal."""
    return timing.time_to_goal(load_events(spark, data_dir))


TIME_TO_GOAL_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_REACHED}
SELECT organization_id, goal_no, reached_at,
       {sql.days("trial_start", "reached_at")} AS days_to_goal,
       row_number() OVER (PARTITION BY organization_id ORDER BY reached_at, goal_no)::INT
           AS reach_order
FROM reached JOIN orgs USING (organization_id)"""


def activation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative activations by trial day for each monthly cohort."""
    return timing.activation_curve(load_events(spark, data_dir))


ACTIVATION_CURVE_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_REACHED},
activations AS (
    SELECT organization_id, max(reached_at) AS done_at
    FROM reached GROUP BY ALL HAVING count(*) = 5),
grid AS (
    SELECT strftime(trial_start, '%Y-%m') AS trial_start_month, unnest(range(31))::INT AS trial_day,
           if(done_at < trial_start, 0, floor({sql.days("trial_start", "done_at")})) AS done_day
    FROM orgs LEFT JOIN activations USING (organization_id) WHERE trial_start IS NOT NULL)
SELECT trial_start_month, trial_day, count(*) AS n_orgs,
       count(*) FILTER (done_day = trial_day) AS n_new,
       count(*) FILTER (done_day <= trial_day) AS n_activated,
       n_activated / n_orgs AS activation_rate
FROM grid GROUP BY trial_start_month, trial_day"""


def daily_funnel_history(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Build daily funnel snapshots of ongoing trials to track onboarding over time."""
    return timing.compute_funnel_history(load_events(spark, data_dir), as_of)


DAILY_FUNNEL_HISTORY_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_REACHED},
running AS (
    SELECT organization_id,
           unnest(range(trial_start::DATE, least(trial_end, converted_at, '2024-05-01')::DATE,
                        INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM orgs WHERE trial_end IS NOT NULL),
standing AS (
    SELECT organization_id, snapshot_date,
           list(if(reached_at::DATE <= snapshot_date, goal_no, 0)) AS met
    FROM running LEFT JOIN reached USING (organization_id) GROUP BY ALL)
SELECT snapshot_date,
       list_min([g - 1 FOR g IN [1, 2, 3, 4, 5, 6] IF NOT list_contains(met, g)]) AS funnel_stage,
       count(*) AS n_orgs, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
FROM standing GROUP BY snapshot_date, funnel_stage"""


def time_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel of goals completed in strict order, with median time per step."""
    return timing.time_ordered_funnel(load_events(spark, data_dir))


TIME_ORDERED_FUNNEL_SQL = f"""
WITH RECURSIVE {sql.EVENT_LOG_CTES},
moments AS (
    SELECT organization_id, goal_no, k, list(event_ts ORDER BY event_ts) AS times
    FROM log JOIN goals USING (activity_name) WHERE event_ts IS NOT NULL GROUP BY ALL),
passes(organization_id, stage, before_at, passed_at) AS (
    SELECT organization_id, 0, NULL::TIMESTAMP, '-infinity'::TIMESTAMP FROM orgs
    UNION ALL
    SELECT p.organization_id, m.goal_no, if(p.stage > 0, p.passed_at, NULL),
           [t FOR t IN m.times IF t > p.passed_at][m.k]
    FROM passes p
    JOIN moments m ON m.organization_id = p.organization_id AND m.goal_no = p.stage + 1
    WHERE p.passed_at IS NOT NULL)
SELECT stage::INT AS stage, count(passed_at) AS n_orgs,
       median(24 * {sql.days("before_at", "passed_at")}) AS median_hours
FROM range(6) AS stages(stage) LEFT JOIN passes USING (stage) GROUP BY ALL"""

"""Per-organisation outreach lists for customer success."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmetry.functions.times import DAY
from trialmetry.operators import outreach
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import load_early_events, load_events, load_profiles
from trialmetry.sources.tables import Tables


def running_trial_health(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 4, 20)
) -> DataFrame:
    """Return progress, next goal, days left and inactivity for trials running at ``as_of``."""
    return outreach.compute_trial_health(Tables(spark, data_dir).trial_events(), as_of)


RUNNING_TRIAL_HEALTH_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
past AS (FROM log WHERE event_ts < TIMESTAMP '2024-04-20'),
running AS (
    SELECT organization_id, trial_end, unnest([1, 2, 3, 4, 5]) AS goal_no FROM orgs
    WHERE trial_start <= TIMESTAMP '2024-04-20' AND trial_end > TIMESTAMP '2024-04-20'
      AND (converted_at IS NULL OR converted_at > TIMESTAMP '2024-04-20')),
gaps AS (
    SELECT organization_id, running.trial_end, goal_no, k - count(event_ts) AS missing
    FROM running JOIN goals USING (goal_no) LEFT JOIN past USING (organization_id, activity_name)
    GROUP BY organization_id, running.trial_end, goal_no, k),
latest AS (SELECT organization_id, max(event_ts) AS last_event_ts FROM past GROUP BY ALL)
SELECT organization_id,
       floor({sql.days("TIMESTAMP '2024-04-20'", "trial_end")})::INT AS days_left,
       count(*) FILTER (missing <= 0)::INT AS goals_completed,
       min(goal_no) FILTER (missing > 0) AS next_goal,
       arg_min(missing, goal_no) FILTER (missing > 0)::INT AS events_missing,
       last_event_ts, coalesce(last_event_ts < TIMESTAMP '2024-04-13', true) AS quiet
FROM gaps LEFT JOIN latest USING (organization_id)
GROUP BY organization_id, trial_end, last_event_ts"""


def onboarding_nudges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List organisations due the day-3 prompt or day-20 email, with usage up to the due time."""
    max_delay = max(nudge.after for nudge in outreach.NUDGES)
    return outreach.find_due_nudges(load_early_events(spark, data_dir, max_delay / DAY))


ONBOARDING_NUDGES_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
due AS (
    SELECT organization_id, converted_at,
           unnest(['time_tracking_prompt', 'trial_ending_email']) AS nudge,
           trial_start + to_days(unnest([3, 20])) AS due_at
    FROM orgs WHERE trial_start IS NOT NULL),
so_far AS (
    SELECT due.organization_id, nudge, due_at, activity_name, count(event_ts) AS n
    FROM due LEFT JOIN log ON log.organization_id = due.organization_id AND event_ts < due_at
    WHERE due.converted_at IS NULL OR due.converted_at > due_at GROUP BY ALL)
SELECT organization_id, nudge, due_at, sum(n)::BIGINT AS events_so_far,
       count(*) FILTER (n >= k)::INT AS goals_so_far
FROM so_far LEFT JOIN goals USING (activity_name) GROUP BY organization_id, nudge, due_at
HAVING nudge = 'trial_ending_email'
    OR count(*) FILTER (activity_name = 'PunchClock.PunchedIn') = 0"""


def weekly_usage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise usage per organisation and trial week, flagging weeks when activity stopped."""
    return outreach.build_weekly_digest(load_events(spark, data_dir))


WEEKLY_USAGE_DIGEST_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
weeks AS (
    SELECT organization_id, trial_week, count(trial_day) AS n_events,
           count(DISTINCT trial_day)::INT AS n_active_days
    FROM (SELECT organization_id, unnest([1, 2, 3, 4]) AS trial_week FROM orgs)
    LEFT JOIN log USING (organization_id, trial_week) GROUP BY ALL),
favourites AS (
    SELECT organization_id, trial_week, activity_name AS top_activity
    FROM log WHERE activity_name IS NOT NULL GROUP BY organization_id, trial_week, activity_name
    QUALIFY row_number() OVER (
        PARTITION BY organization_id, trial_week ORDER BY count(*) DESC, activity_name) = 1)
SELECT *, n_events - lag(n_events) OVER w AS events_change,
       n_events = 0 AND lag(n_events, 1, 0) OVER w > 0 AS went_quiet
FROM weeks LEFT JOIN favourites USING (organization_id, trial_week)
WINDOW w AS (PARTITION BY organization_id ORDER BY trial_week)"""


def org_engagement_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations by event volume, with cohort percentile and cumulative event share."""
    return outreach.rank_by_engagement(load_profiles(spark, data_dir))


ORG_ENGAGEMENT_RANK_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT organization_id, strftime(trial_start, '%Y-%m') AS trial_start_month, volume AS total_events,
       rank() OVER (ORDER BY volume DESC) AS overall_rank,
       cume_dist() OVER (PARTITION BY trial_start_month ORDER BY volume) AS cohort_percentile,
       sum(volume) OVER (ORDER BY volume DESC) / nullif(sum(volume) OVER (), 0)
           AS cumulative_event_share
FROM orgs"""

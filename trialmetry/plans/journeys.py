"""Product journey queries: entry points, sessions, transitions, patterns and attribution."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.ml import attribution, patterns
from trialmetry.operators import journeys
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import load_events, load_usage


def org_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's first activity and the hours from sign-up to that event."""
    return journeys.find_entry_points(load_events(spark, data_dir))


ORG_FIRST_EVENT_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT organization_id, activity_name AS entry_activity, event_ts AS entry_ts,
       24 * {sql.days("orgs.trial_start", "event_ts")} AS hours_to_entry, orgs.converted
FROM log JOIN orgs USING (organization_id) WHERE activity_name IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY organization_id ORDER BY event_ts, activity_name) = 1"""


def org_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each organisation's events to measure engagement at the session level."""
    return journeys.sessionize(load_events(spark, data_dir))


ORG_SESSIONS_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM log WHERE event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY organization_id ORDER BY event_ts)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY organization_id ORDER BY event_ts)
        AS session_no
    FROM marked)
SELECT organization_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS n_events, count(DISTINCT activity_name) AS n_activities
FROM numbered GROUP BY ALL"""


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts, probabilities and mean time between consecutive activities."""
    return journeys.compute_transitions(load_events(spark, data_dir))


ACTIVITY_TRANSITIONS_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
steps AS (
    SELECT organization_id, lag(activity_name) OVER w AS from_activity,
           activity_name AS to_activity, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS gap
    FROM log WHERE activity_name IS NOT NULL AND event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY organization_id ORDER BY event_ts, activity_name))
SELECT from_activity, to_activity, count(*) AS n_transitions,
       count(DISTINCT organization_id) AS n_orgs,
       count(*) / sum(count(*)) OVER (PARTITION BY from_activity) AS probability,
       avg(gap) / 1e6 AS mean_gap_seconds
FROM steps WHERE from_activity IS NOT NULL GROUP BY from_activity, to_activity"""


def frequent_activity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent activity itemsets and compute the conversion rate of each."""
    return patterns.mine_frequent_itemsets(load_usage(spark, data_dir))


FREQUENT_ACTIVITY_SETS_SQL = f"""
WITH RECURSIVE {sql.EVENT_LOG_CTES},
held(organization_id, converted, names) AS (
    SELECT organization_id, converted, []::VARCHAR[] FROM orgs
    UNION ALL
    SELECT organization_id, held.converted, list_append(names, activity_name)
    FROM held JOIN usage USING (organization_id) WHERE coalesce(activity_name > names[-1], true)
    QUALIFY 20 * count(*) OVER (PARTITION BY names, activity_name)
        >= (SELECT greatest(count(*), 100) FROM orgs))
SELECT array_to_string(names, '|') AS activities, len(names)::INT AS set_size, count(*) AS n_orgs,
       avg(converted::INT) AS conv_rate
FROM held WHERE len(names) > 0 GROUP BY names"""


def frequent_adoption_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent feature adoption sequences."""
    return patterns.mine_frequent_sequences(
        journeys.build_adoption_paths(load_usage(spark, data_dir))
    )


FREQUENT_ADOPTION_PATHS_SQL = f"""
WITH RECURSIVE {sql.EVENT_LOG_CTES},
steps AS (
    SELECT organization_id, activity_name,
           row_number() OVER (PARTITION BY organization_id ORDER BY min(event_ts), activity_name)
               AS step
    FROM log WHERE activity_name IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY organization_id, activity_name),
followed(organization_id, last_step, names) AS (
    SELECT organization_id, 0::BIGINT, []::VARCHAR[] FROM steps WHERE step = 1
    UNION ALL
    SELECT organization_id, step, list_append(names, activity_name)
    FROM followed JOIN steps USING (organization_id) WHERE step > last_step
    QUALIFY 50 * count(*) OVER (PARTITION BY names, activity_name)
        >= (SELECT greatest(count(*), 250) FROM steps WHERE step = 1))
SELECT array_to_string(names, '|') AS activities, len(names)::INT AS path_length,
       count(*) AS n_orgs, count(*) / (SELECT count(*) FROM steps WHERE step = 1) AS support
FROM followed WHERE len(names) >= 2 GROUP BY names"""


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each activity's removal effect on conversion from the adoption paths."""
    return attribution.compute_removal_effects(
        journeys.build_adoption_paths(load_usage(spark, data_dir))
    )

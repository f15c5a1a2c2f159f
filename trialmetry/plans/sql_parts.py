"""Common table expressions and formulas shared by the queries' SQL statements."""

EVENT_COLUMNS = "organization_id, activity_name, event_ts, converted, converted_at, trial_start, trial_end"


def days(start: str, end: str) -> str:
    """Build SQL for the fractional days from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def clean_events_sql(source: str) -> str:
    """Build SQL that deduplicates the events in ``source`` and adds trial window columns."""
    return f"""
    SELECT *,
           {days("trial_start", "event_ts")} AS days_into_trial,
           floor({days("trial_start", "trial_end")})::INT AS trial_length_days,
           coalesce(days_into_trial BETWEEN 0 AND trial_length_days, false) AS event_within_trial
    FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM {source})"""


def org_profiles_sql(events: str) -> str:
    """Build SQL that aggregates ``events`` per organisation. The input must be deduplicated."""
    return f"""
    SELECT *,
           floor({days("trial_start", "converted_at")})::INT AS days,
           g1::INT + g2::INT + g3::INT + g4::INT + g5::INT AS n_goals,
           CASE WHEN NOT g1 THEN 0 WHEN NOT g2 THEN 1 WHEN NOT g3 THEN 2
                WHEN NOT g4 THEN 3 WHEN NOT g5 THEN 4 ELSE 5 END AS stage,
           stage = 5 AS activated,
           CASE WHEN breadth = 1 THEN 'Minimal (1)'
                WHEN breadth BETWEEN 2 AND 3 THEN 'Low (2-3)'
                WHEN breadth BETWEEN 4 AND 6 THEN 'Medium (4-6)'
                WHEN breadth BETWEEN 7 AND 100 THEN 'High (7+)' END AS tier,
           CASE WHEN breadth = 1 THEN 'Minimal' WHEN breadth BETWEEN 2 AND 3 THEN 'Low'
                WHEN breadth BETWEEN 4 AND 6 THEN 'Medium' ELSE 'High' END AS mart_tier
    FROM (
        SELECT organization_id,
               max(e.converted) AS flag, coalesce(max(e.converted), false) AS converted,
               min(converted_at) AS converted_at, min(trial_start) AS trial_start,
               min(trial_end) AS trial_end, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
               count(*) AS n_events, count(activity_name) AS volume,
               count(DISTINCT activity_name) AS breadth,
               count(*) FILTER (activity_name = 'Scheduling.Shift.Created') >= 3 AS g1,
               count(*) FILTER (activity_name = 'Mobile.Schedule.Loaded') >= 3 AS g2,
               count(*) FILTER (activity_name = 'PunchClock.PunchedIn') >= 1 AS g3,
               count(*) FILTER (activity_name = 'Scheduling.Shift.Approved') >= 1 AS g4,
               count(*) FILTER (activity_name = 'Communication.Message.Created') >= 1 AS g5
        FROM {events} e WHERE organization_id IS NOT NULL GROUP BY organization_id)"""


def module_rule_match_sql(activity: str) -> str:
    """Build a SQL predicate that matches ``activity`` against the current ``module_rules`` row."""
    return f"""CASE match_kind WHEN 'exact' THEN {activity} = match_text
                               WHEN 'prefix' THEN starts_with({activity}, match_text)
                               WHEN 'contains' THEN contains({activity}, match_text) END"""


def first_matching_module_sql(rule_set: str, activity: str) -> str:
    """Build SQL for the module of the first ``rule_set`` rule matching ``activity``, or null."""
    return f"""(SELECT arg_min(module_name, rule_id) FROM module_rules
                WHERE rule_set = '{rule_set}' AND {module_rule_match_sql(activity)})"""


def chi2_tail_sql(dof: str = "1") -> str:
    """Build SQL for the upper-tail p-value of column ``chi2`` using the incomplete gamma series."""
    exponent = f"(k + ({dof}) / 2)"
    return f"""CASE WHEN chi2 > 0 THEN greatest(0, 1 - list_sum(
        [exp({exponent} * ln(chi2 / 2) - chi2 / 2 - lgamma({exponent} + 1))
         FOR k IN range(ceil(chi2)::BIGINT + 200)])) ELSE 1 END"""


# Yates-corrected chi-squared statistic for columns a, b, c and d; null if a marginal total is zero.
YATES_CHI2_SQL = """(a + b + c + d) * pow(greatest(abs(a * d - b * c) - (a + b + c + d) / 2, 0), 2)
           / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0)"""

GOALS_CTE = """goals(goal_no, activity_name, k, title) AS (VALUES
    (1, 'Scheduling.Shift.Created', 3, 'Core Scheduling'),
    (2, 'Mobile.Schedule.Loaded', 3, 'Schedule Visibility'),
    (3, 'PunchClock.PunchedIn', 1, 'Time Tracking'),
    (4, 'Scheduling.Shift.Approved', 1, 'Payroll Approval'),
    (5, 'Communication.Message.Created', 1, 'Team Comms'))"""

# The event log at event, organisation and (organisation, activity) grain.
EVENT_LOG_CTES = f"""{GOALS_CTE},
clean AS ({clean_events_sql("trial_events")}),
log AS (
    SELECT *,
           CASE WHEN days_into_trial < 0 THEN 0 ELSE floor(days_into_trial)::INT END AS trial_day,
           trial_day // 7 + 1 AS trial_week
    FROM clean WHERE organization_id IS NOT NULL),
orgs AS ({org_profiles_sql("log")}),
usage AS (
    SELECT organization_id, activity_name, orgs.converted, count(*) AS n
    FROM log JOIN orgs USING (organization_id) WHERE activity_name IS NOT NULL GROUP BY ALL)"""

ON_TIME_CTE = """on_time AS (
    SELECT * FROM event_deliveries
    WHERE received_at BETWEEN event_ts AND event_ts + INTERVAL 72 HOUR)"""


def parse_timestamp_sql(field: str, iso: bool = False) -> str:
    """Build SQL that parses ``field`` as a timestamp, returning null if it is invalid.

    With ``iso``, a ``T`` separator or a date-only value is also accepted.
    """
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    pattern = r"\d{4}-\d\d-\d\d" + (
        f"([ T]{time_pattern})?" if iso else f" {time_pattern}"
    )
    return f"""CASE WHEN regexp_full_match({field}, '{pattern}') AND {field} >= '0001'
                    THEN try_cast({field} AS TIMESTAMP) END"""


_CSV_RECORD_PATTERN = "(?s)^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7) + "$"
_CSV_FIELDS_SQL = ", ".join(
    f"regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', {n})" for n in range(1, 8)
)

# Archived CSV lines, excluding headers and empty lines, with both raw and typed fields.
CSV_LINES_CTES = f"""csv_fields AS (
    SELECT file_name, regexp_matches(line_text, '{_CSV_RECORD_PATTERN}') AS accepted,
           [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN [{_CSV_FIELDS_SQL}]] AS fields
    FROM export_lines WHERE line_no <> 1 AND line_text <> ''),
csv_lines AS (
    SELECT *, fields[1] AS organization_id, fields[2] AS activity_name,
           {parse_timestamp_sql("fields[3]")} AS event_ts,
           CASE lower(fields[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS converted,
           {parse_timestamp_sql("fields[5]")} AS converted_at,
           {parse_timestamp_sql("fields[6]")} AS trial_start,
           {parse_timestamp_sql("fields[7]")} AS trial_end
    FROM csv_fields),
csv_rows AS (SELECT * FROM csv_lines WHERE accepted)"""

"""Column names and explicit input schemas. Readers never use schema inference."""

ORG_ID_COL = "organization_id"
ACTIVITY_COL = "activity_name"

# Organisation attributes from the account system, denormalised onto every event in the log.
ATTRIBUTE_COLUMNS = ("converted", "converted_at", "trial_start", "trial_end")

EVENT_TYPES = {
    "organization_id": "string",
    "activity_name": "string",
    "event_ts": "timestamp_ntz",
    "converted": "boolean",
    "converted_at": "timestamp_ntz",
    "trial_start": "timestamp_ntz",
    "trial_end": "timestamp_ntz",
}
EVENT_COLUMNS = tuple(EVENT_TYPES)

EVENTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_TYPES.items()
)
ATTRIBUTE_FIELDS = ", ".join(
    f"{name} {EVENT_TYPES[name]}" for name in ATTRIBUTE_COLUMNS
)

CLEAN_EVENTS_SCHEMA = f"{EVENTS_SCHEMA}, days_into_trial double, trial_length_days int, event_within_trial boolean"
DELIVERIES_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {EVENTS_SCHEMA}"
UPDATES_SCHEMA = f"update_id bigint, organization_id string, updated_at timestamp_ntz, {ATTRIBUTE_FIELDS}"
ASSIGNMENTS_SCHEMA = (
    "organization_id string, experiment string, arm string, assigned_at timestamp_ntz"
)
EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
GOAL_RULES_SCHEMA = "goal_id bigint, goal_set string, activity_name string, min_events int, within_days int"
MODULE_RULES_SCHEMA = "rule_id bigint, rule_set string, match_kind string, match_text string, module_name string"
ARMS_SCHEMA = (
    "arm_id bigint, experiment string, arm string, planned_weight int, nudge_day int"
)

# Self-reported organisation traits from the sign-up form.
TRAIT_COLUMNS = ("size_band", "industry", "channel", "device")
SIGNUPS_SCHEMA = (
    "signup_id bigint, organization_id string, submitted_at timestamp_ntz, "
    + ", ".join(f"{trait} string" for trait in TRAIT_COLUMNS)
)

"""Builders for small test input tables. All organisations and events are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trialmetry import schemas
from trialmetry.config import GOALS, METRICS_MODULES, STAGING_MODULES
from trialmetry.sources.local import create_local_dataframe
from trialmetry.sources.raw_csv import HEADER

G1, G2, G3, G4, G5 = (goal.activity for goal in GOALS)
ALL_GOALS = [G1, G1, G1, G2, G2, G2, G3, G4, G5]
START = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)

_SCHEMAS = {
    "trial_events": schemas.EVENTS_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "event_deliveries": schemas.DELIVERIES_SCHEMA,
    "trial_updates": schemas.UPDATES_SCHEMA,
    "experiment_assignments": schemas.ASSIGNMENTS_SCHEMA,
    "experiment_arms": schemas.ARMS_SCHEMA,
    "signup_traits": schemas.SIGNUPS_SCHEMA,
    "goal_rules": schemas.GOAL_RULES_SCHEMA,
    "module_rules": schemas.MODULE_RULES_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(output_dir, **tables) -> str:
    """Write each input table as Parquet from a list of tuples. Omitted tables are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in _SCHEMAS.items():
        columns = [field.split() for field in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def make_events_df(spark, rows) -> DataFrame:
    """Create a raw events DataFrame from a list of tuples."""
    return create_local_dataframe(spark, rows, schemas.EVENTS_SCHEMA)


def after(start: datetime, days: float | None) -> datetime | None:
    return None if days is None else start + timedelta(days=days)


def make_trial_events(
    org_id, activity_days, start=START, converts=None, length=30
) -> list[tuple]:
    """Build one trial's event rows from each activity's day offsets relative to ``start``."""
    attributes = (
        converts is not None,
        after(start, converts),
        start,
        after(start, length),
    )
    return [
        (org_id, activity, after(start, day), *attributes)
        for activity, days in activity_days.items()
        for day in days
    ]


def make_sample_trials() -> list[tuple]:
    """Build event rows for seven trials, small enough to verify every metric by hand."""
    base_activities = {G1: [0, 1, 2], G2: [0, 1, 2]}
    extra_activities = {
        "Absence.Request.Created": [5],
        "Revenue.Budgets.Created": [6],
        "Break.Activate.Started": [27.5],
    }
    return [
        *make_trial_events(
            "a",
            {G1: [0, 0, 1, 2], G2: [7, 7.5, 14], G3: [14.5], G4: [21], G5: [30]},
            converts=30.5,
        ),
        *make_trial_events(
            "b",
            {G5: [0], G4: [1], G3: [2], G2: [3, 4, 5], G1: [6, 30.5, 31]},
            datetime(2024, 1, 31, 18),
        ),
        *make_trial_events(
            "c", {G1: [0, 0, 0, 1]}, datetime(2024, 2, 1), converts=14.75
        ),
        *make_trial_events("d", {G1: [-0.5, 0, 1], G3: [8]}, datetime(2024, 2, 29)),
        *make_trial_events(
            "e",
            base_activities | {"Account.Settings.Opened": [28]},
            datetime(2024, 3, 1),
        ),
        *make_trial_events(
            "f", base_activities | {G3: [3], G5: [4]}, datetime(2024, 3, 1), converts=1
        ),
        *make_trial_events(
            "g",
            base_activities | {G3: [3], G4: [4]} | extra_activities,
            datetime(2024, 3, 15),
        ),
    ]


def module_rules(*extra_rules: tuple) -> list[tuple]:
    """Return the default module mappings followed by ``extra_rules`` as numbered rows."""
    mappings = {"staging": STAGING_MODULES, "metrics": METRICS_MODULES}
    rules = [
        (name, r.kind, r.text, r.module)
        for name, rules in mappings.items()
        for r in rules
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate([*rules, *extra_rules], 1)]


def csv_line(event: tuple, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(event)
    return buffer.getvalue()


# Synthetic names that cover edge cases in quoting, case folding and sort order.
EDGE_CASE_NAMES = [
    "",
    " ",
    "converted",
    "scheduling.shift.created",
    "Mobile.Schedule.Loaded ",
    'Report."Hours, weekly".Opened',
    "back`tick.and\\slash'${spark.master}%_",
    "two\nlines",
    "#hash",
    "7:engagement_tier",
    "engagement_tier",
    "null",
    "Übergabe.～",
    "Übergabe.\U0001f600",
]

# Synthetic CSV lines that are deliberately malformed.
EDGE_CASE_LINES = [
    "",
    "   ",
    HEADER,
    ",,,,,,",
    '"","","","","","",""',
    "o;a;2024-01-01 00:00:00;True;;;",
    "o,cut",
    "o,a,,,,,,extra",
    'o,"unclosed,,,,,',
    'o,stray"quote,,,,,',
    'o,"closed"early,,,,,',
    'o, "spaced",,,,,',
    "\ufeffo,a,,,,,",
    "o,lone\rreturn,,,,,",
    'o\r,"and a quote",,,,,',
    "o,a,,,,,\ro,b,,,,,",
    "o,a,,,,,2024-01-01 00:00:00\r",
    '#o,"""",2024-02-30 00:00:00,yes,2024-01-01 24:00:00,2024-01-01 00:00:60,2024-1-1 00:00:00',
    " o ,a\\,2024-03-10 02:30:00.000001,tRuE,2024-01-01T00:00:00,2024-01-01,0000-01-01 00:00:00",
    "o,a,2024-01-01 00:00:00.1234567, True,2024-01-01 00:00:00., 2024-01-01 00:00:00,NaT",
    "o,a,1500-03-01 00:00:00,FALSE,9999-12-31 23:59:59.999999,1969-12-31 23:59:59.5,1710931267",
]

BOUNDARY_DAYS = (-0.5, 0, 0, 1, 3, 7, 7.5, 14, 20, 27, 28, 30, 31)


class _DirtyDataGenerator:
    """Generates random rows with nulls, duplicates, ties, conflicts and boundary values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.orgs = ["", " org1", "ORG1", 'o"r,g', *(f"org{n}" for n in range(56))]

    def sometimes_null(self, value, null_rate: float = 0.04):
        return None if self.random.random() < null_rate else value

    def near(self, timestamp: datetime, *offsets: timedelta) -> datetime:
        return (
            timestamp
            + self.random.choice(offsets)
            + self.random.choice([0, 0, 0, 1, -1]) * TICK
        )

    def days(self, timestamp: datetime, *day_offsets: float) -> datetime:
        return self.near(timestamp, *(timedelta(days=day) for day in day_offsets))

    def attributes(self, earliest_start: datetime, span_days: int) -> tuple:
        start = earliest_start + timedelta(
            hours=12 * self.random.randrange(2 * span_days)
        )
        converts = self.random.random() < 0.4
        converted_at = (
            self.days(start, -0.5, 1, 3, 7, 14.75, 20, 30, 41) if converts else None
        )
        converted_flag = (
            converts
            if self.random.random() < 0.9
            else self.random.choice([None, not converts])
        )
        return converted_flag, converted_at, start, self.days(start, 14, 30, 30, 30, 45)

    def events(self, earliest_start: datetime, span_days: int) -> list[tuple]:
        rows = []
        for org_index, org_id in enumerate([*self.orgs, None]):
            attributes = self.attributes(earliest_start, span_days)
            activity_names = (
                [None]
                if org_index == 9
                else ALL_GOALS * 2 + self.random.sample(EDGE_CASE_NAMES, 2)
            )
            event_ts = attributes[2]
            for _ in range(
                600 if org_index == 4 else self.random.choice([1, 2, 5, 12, 30, 60])
            ):
                if self.random.random() < 0.4:
                    event_ts = self.days(attributes[2], *BOUNDARY_DAYS)
                else:
                    event_ts = self.near(
                        event_ts,
                        *(timedelta(seconds=s) for s in (0, 1, 70, 1800, 9000)),
                    )
                row = [
                    org_id,
                    self.random.choice(activity_names),
                    event_ts,
                    *attributes,
                ]
                if self.random.random() < 0.03:
                    row[3:] = self.attributes(earliest_start, span_days)
                if org_index == 10:
                    row[5] = None
                rows += [tuple(map(self.sometimes_null, row))] * self.random.choice(
                    [1, 1, 2, 3]
                )
        self.random.shuffle(rows)
        return rows

    def export_lines(self, events: list[tuple]) -> list[tuple]:
        quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        lines = [csv_line(event, self.random.choice(quoting)) for event in events]
        lines = [line for line in lines if "\n" not in line]
        files = {
            "plain.csv": [HEADER, *lines[::2]],
            "_über 100%+*~/=.csv": [
                "not,the,usual,header,of,this,log",
                *EDGE_CASE_LINES,
                *lines[1::2],
            ],
            "": ["", "only a broken line"],
            "empty.csv": [HEADER, ""],
            "marked.csv": [
                "\ufeff" + HEADER.lower(),
                "\ufefffirst,a,,,,,",
                *EDGE_CASE_LINES,
            ],
        }
        return [
            (name, n, line)
            for name, file_lines in files.items()
            for n, line in enumerate(file_lines, 1)
        ]

    def deliveries(self, events: list[tuple]) -> list[tuple]:
        min_arrival = datetime(2024, 4, 30)
        max_arrival = datetime(2024, 5, 26)
        arrivals = (
            self.days(event[2] or min_arrival, 0, 0, 0.1, 1, 3, 3, 9)
            for event in events
        )
        return [
            (delivery_id, min(max(arrival, min_arrival), max_arrival), *event)
            for delivery_id, (arrival, event) in enumerate(zip(arrivals, events))
        ]

    def updates(self, events: list[tuple]) -> list[tuple]:
        rows = []
        for update_id, event in enumerate(self.random.sample(events, 300)):
            org_id = self.random.choice([event[0]] * 9 + ["no events"])
            offsets = (
                timedelta(minutes=minutes)
                for minutes in (0, 1, 2, 5, 60, 3_000, 20_000)
            )
            updated_at = self.sometimes_null(self.near(datetime(2024, 5, 2), *offsets))
            rows += [(update_id, org_id, updated_at, *event[3:])] * self.random.choice(
                [1, 1, 2]
            )
        return rows

    def assignments(self) -> list[tuple]:
        arms_by_experiment = {
            "prompt": ["control", "early", "late"],
            "no control": ["a", "b"],
            "": ["control"],
        }
        return [
            tuple(
                map(
                    self.sometimes_null,
                    (org_id, experiment, self.random.choice(arms), START),
                )
            )
            for org_id in [*self.orgs, "no events"]
            for experiment, arms in arms_by_experiment.items()
            for _ in range(self.random.choice([1, 1, 1, 2]))
        ]


def make_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate dirty data for all input tables, skewed so one organisation has a third of the events."""
    generator = _DirtyDataGenerator(seed)
    historical_events = generator.events(datetime(2024, 1, 20), 105)
    recent_events = generator.events(datetime(2024, 4, 29), 8)
    return {
        "trial_events": historical_events,
        "export_lines": generator.export_lines(historical_events),
        "event_deliveries": generator.deliveries(
            recent_events + historical_events[:200]
        ),
        "trial_updates": generator.updates(recent_events + historical_events[:500]),
        "experiment_assignments": generator.assignments(),
        "experiment_arms": [
            (1, "prompt", "control", 2, None),
            (2, "prompt", "early", 1, 3),
            (3, "prompt", "late", 1, 5),
            (4, "prompt", "unused", 1, 9),
            (5, "no control", "a", 1, None),
            (6, "no control", "b", 0, 0),
            (7, "never run", "control", 1, None),
        ],
        "signup_traits": [
            (
                signup_id,
                org_id,
                None,
                generator.random.choice(["1-9", "250+", None]),
                'a "b", ü',
                "",
                None,
            )
            for signup_id, org_id in enumerate(
                [*generator.orgs[5:], *generator.orgs[:20], None]
            )
        ],
        "goal_rules": [
            (7, "twice", G1, 1, 0),
            (2, "twice", G1, 5, None),
            (5, "twice", G3, 1, 7),
            (3, "odd", EDGE_CASE_NAMES[6], 0, -1),
            (4, "odd", "Never.Used", 1, None),
            (1, "", G2, 3, 14),
        ],
        "module_rules": module_rules(
            ("staging", "exact", EDGE_CASE_NAMES[6], "It's ${odd}\\"),
            ("staging", "regex", ".*", "Never"),
            ("metrics", "contains", "%_", "Wild"),
            ("metrics", "contains", "Created", "Ünique"),
            ("listed", "prefix", "Über", "First"),
            ("listed", "contains", ".", "Second"),
        ),
    }


def make_mostly_null_tables() -> dict[str, list[tuple]]:
    """Build non-empty tables whose values are mostly null."""
    events = [
        ("a", *[None] * 6),
        (None,) * 7,
        ("b", None, None, True, None, START, None),
    ]
    return {
        "trial_events": events,
        "export_lines": [("a.csv", 1, HEADER)],
        "event_deliveries": [
            (delivery_id, START, *event) for delivery_id, event in enumerate(events)
        ],
        "trial_updates": [(1, *[None] * 6), (2, "a", START, *[None] * 4)],
        "experiment_assignments": [(None,) * 4, ("a", "test", "control", None)],
    }

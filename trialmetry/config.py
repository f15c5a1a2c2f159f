"""Business definitions: goals, usage counters, engagement tiers and module maps.

Operators take these as arguments, so another product only has to supply its own values.
"""

import re
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path


@dataclass(frozen=True)
class Goal:
    """A trial goal that requires at least ``min_events`` distinct events of ``activity``.

    ``flag`` and ``counter`` are its column names in the marts. ``title`` is its report label, and
    ``requirement`` is the activation mart's label for organisations that drop off at this goal.
    """

    number: int
    activity: str
    min_events: int
    flag: str
    counter: str
    title: str
    requirement: str


@dataclass(frozen=True)
class GoalRule:
    """A goal in a candidate activation definition, with an optional deadline in days."""

    activity: str
    min_events: int
    within_days: int | None = None


@dataclass(frozen=True)
class ModuleRule:
    """A rule that maps an activity to ``module`` if its name matches ``text``.

    ``kind`` is ``exact``, ``prefix`` or ``contains``; any other kind matches nothing.
    """

    kind: str
    text: str
    module: str


@dataclass(frozen=True)
class Tiers:
    """Tier labels for inclusive ranges of distinct activity counts, with an optional default."""

    bands: tuple[tuple[int, int, str], ...]
    otherwise: str | None = None


Goals = Sequence[Goal]
ModuleRules = Sequence[ModuleRule]

# The five goals that make up activation, in funnel order.
GOALS = (
    Goal(
        number=1,
        activity="Scheduling.Shift.Created",
        min_events=3,
        flag="goal_1_core_scheduling",
        counter="shifts_created",
        title="Core Scheduling",
        requirement="Goal 1: Core Scheduling (≥3 shifts)",
    ),
    Goal(
        number=2,
        activity="Mobile.Schedule.Loaded",
        min_events=3,
        flag="goal_2_schedule_visibility",
        counter="schedule_views",
        title="Schedule Visibility",
        requirement="Goal 2: Schedule Visibility (≥3 views)",
    ),
    Goal(
        number=3,
        activity="PunchClock.PunchedIn",
        min_events=1,
        flag="goal_3_time_tracking",
        counter="punch_ins",
        title="Time Tracking",
        requirement="Goal 3: Time Tracking (≥1 punch-in)",
    ),
    Goal(
        number=4,
        activity="Scheduling.Shift.Approved",
        min_events=1,
        flag="goal_4_payroll_approval",
        counter="shifts_approved",
        title="Payroll Approval",
        requirement="Goal 4: Payroll Approval (≥1 shift)",
    ),
    Goal(
        number=5,
        activity="Communication.Message.Created",
        min_events=1,
        flag="goal_5_team_comms",
        counter="messages_sent",
        title="Team Comms",
        requirement="Goal 5: Team Comms (≥1 message)",
    ),
)

# Additional activity count columns in the goals mart that are not tied to a goal.
EXTRA_COUNTERS = {
    "punch_outs": "PunchClock.PunchedOut",
    "timesheets_approved": "Timesheets.BulkApprove.Confirmed",
    "payroll_exports": "Integration.Xero.PayrollExport.Synced",
    "absence_requests": "Absence.Request.Created",
    "templates_applied": "Scheduling.Template.ApplyModal.Applied",
    "shift_assignments_changed": "Scheduling.Shift.AssignmentChanged",
}

# Allowed lateness: the maximum delivery delay that streaming jobs still treat as on time.
MAX_DELAY = timedelta(hours=72)

# Engagement tiers for the activation mart and the analyses, respectively.
MART_TIERS = Tiers(
    ((1, 1, "Minimal"), (2, 3, "Low"), (4, 6, "Medium")), otherwise="High"
)
ANALYSIS_TIERS = Tiers(
    (
        (1, 1, "Minimal (1)"),
        (2, 3, "Low (2-3)"),
        (4, 6, "Medium (4-6)"),
        (7, 100, "High (7+)"),
    )
)

# Default module map for the staging layer, in order of precedence. Used if no rules table is given.
STAGING_MODULES = (
    ModuleRule("prefix", "Scheduling.", "Scheduling"),
    ModuleRule("exact", "Mobile.Schedule.Loaded", "Scheduling"),
    ModuleRule("exact", "Shift.View.Opened", "Scheduling"),
    ModuleRule("exact", "ShiftDetails.View.Opened", "Scheduling"),
    ModuleRule("prefix", "PunchClock.", "Time & Attendance"),
    ModuleRule("prefix", "Break.Activate.", "Time & Attendance"),
    ModuleRule("prefix", "Absence.", "Absence Management"),
    ModuleRule("exact", "Timesheets.BulkApprove.Confirmed", "Payroll & Finance"),
    ModuleRule("exact", "Integration.Xero.PayrollExport.Synced", "Payroll & Finance"),
    ModuleRule("exact", "Revenue.Budgets.Created", "Payroll & Finance"),
    ModuleRule("prefix", "Communication.", "Communication"),
)
OTHER_MODULE = "Other"

# Module map for product metrics. An activity belongs to every module that it matches.
METRICS_MODULES = (
    ModuleRule("contains", "Scheduling", "Scheduling"),
    ModuleRule("exact", "Mobile.Schedule.Loaded", "Scheduling"),
    ModuleRule("exact", "Shift.View.Opened", "Scheduling"),
    ModuleRule("exact", "ShiftDetails.View.Opened", "Scheduling"),
    ModuleRule("contains", "Punch", "Time&Attendance"),
    ModuleRule("contains", "Break", "Time&Attendance"),
    ModuleRule("contains", "Absence", "Absence Mgmt"),
    ModuleRule("contains", "Xero", "Payroll&Finance"),
    ModuleRule("contains", "Budgets", "Payroll&Finance"),
    ModuleRule("contains", "Timesheets", "Payroll&Finance"),
    ModuleRule("contains", "Communication", "Communication"),
)


def _make_goal(number: int, title: str, activity: str, min_events: int = 1) -> Goal:
    if min_events < 1:
        raise ValueError(f"The goal {title} must need at least one event.")
    flag_col = "_".join([f"goal_{number}", *re.findall("[a-z0-9]+", title.lower())])
    requirement = f"Goal {number}: {title} (≥{min_events})"
    return Goal(
        number, activity, min_events, flag_col, f"{flag_col}_events", title, requirement
    )


def read_goals(file: str) -> Goals:
    """Read goals from the ``[[goal]]`` tables of a TOML file, in funnel order.

    Each table requires a ``title``, used to derive its column names, and an ``activity``.
    ``min_events`` is optional and defaults to 1.
    """
    goal_configs = tomllib.loads(Path(file).read_text(encoding="utf-8")).get("goal")
    if not goal_configs:
        raise ValueError(f"{file} defines no goal.")
    return tuple(
        _make_goal(number, **config) for number, config in enumerate(goal_configs, 1)
    )

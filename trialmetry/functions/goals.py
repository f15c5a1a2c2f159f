"""Goal completion expressions. ``flags`` holds one boolean column per goal, in funnel order."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from trialmetry.config import Goal, Goals
from trialmetry.schemas import ACTIVITY_COL

Flags = Sequence[Column]


def flag_columns(goals: Goals) -> list[Column]:
    """Return the flag columns for a DataFrame that already has one per goal."""
    return [col(goal.flag) for goal in goals]


def count_activity_events(activity: str, condition: Column | None = None) -> Column:
    """Return an aggregate counting an activity's events, optionally filtered by ``condition``."""
    matches_activity = col(ACTIVITY_COL) == activity
    return count_if(
        matches_activity if condition is None else matches_activity & condition
    )


def is_goal_met(goal: Goal, condition: Column | None = None) -> Column:
    """Return an aggregate that is true if events matching ``condition`` (if set) meet the goal."""
    return count_activity_events(goal.activity, condition) >= goal.min_events


def all_goals_met(flags: Flags) -> Column:
    """Return whether every goal is met, which is the definition of activation."""
    return reduce(and_, flags)


def count_goals_met(flags: Flags) -> Column:
    """Count the goals met, regardless of order."""
    return reduce(add, (flag.cast("int") for flag in flags))


def first_unmet_goal_value(flags: Flags, values: Sequence, default=None) -> Column:
    """Return the value for the first unmet goal, or ``default`` if all goals are met."""
    cases = (when(~flag, value) for flag, value in zip(flags, values, strict=True))
    return coalesce(*cases, lit(default))


def funnel_stage(flags: Flags) -> Column:
    """Return the number of goals met before the first unmet goal."""
    return first_unmet_goal_value(flags, range(len(flags)), len(flags))

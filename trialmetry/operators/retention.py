"""Organisation retention by trial week and by calendar date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    date_add,
    lead,
    least,
    zeroifnull,
)

from trialmetry.functions.reports import explode_rows
from trialmetry.functions.times import TRIAL_WEEKS, trial_day, trial_week, week_start
from trialmetry.operators.organisations import resolve_attribute
from trialmetry.schemas import ORG_ID_COL


def _active_weeks_bitmask(day: Column | str) -> Column:
    """Aggregate trial days into a ``weeks`` bitmask where bit w is set if week w has events."""
    return zeroifnull(bit_or(F.pow(2, trial_week(day)).cast("int"))).alias("weeks")


def _is_active_in_weeks(*weeks: int) -> Column:
    return col("weeks").bitwiseAND(sum(2**week for week in weeks)) != 0


def weekly_retention(daily_usage: DataFrame) -> DataFrame:
    """Compute the share of organisations active in each trial week, by conversion outcome.

    ``daily_usage`` comes from ``organisations.aggregate_daily_usage``. Each week is measured
    independently, so retention can increase from one week to the next.
    """
    orgs = daily_usage.groupBy(ORG_ID_COL, "converted").agg(
        _active_weeks_bitmask("trial_day")
    )
    return orgs.groupBy("converted").agg(
        explode_rows(
            {
                "trial_week": week,
                "n_active": count_if(_is_active_in_weeks(week)),
                "n_orgs": count("*"),
                "retention_rate": count_if(_is_active_in_weeks(week)) / count("*"),
            }
            for week in TRIAL_WEEKS
        )
    )


def cohort_retention_matrix(events: DataFrame) -> DataFrame:
    """Compute retention by sign-up week and trial week, with lapsed and reactivated counts."""
    orgs = events.groupBy(ORG_ID_COL).agg(
        week_start(resolve_attribute("trial_start")).alias("cohort_week"),
        _active_weeks_bitmask(trial_day()),
    )

    def build_week_metrics(week: int) -> dict[str, object]:
        is_active = _is_active_in_weeks(week)
        was_active = _is_active_in_weeks(week - 1)
        return {
            "trial_week": week,
            "n_orgs": count("*"),
            "n_active": count_if(is_active),
            "retention_rate": count_if(is_active) / count("*"),
            "n_lapsed": count_if(was_active & ~is_active),
            "n_returned": count_if(
                is_active & ~was_active & _is_active_in_weeks(*range(week))
            ),
        }

    cohorts = orgs.dropna(subset="cohort_week").groupBy("cohort_week")
    return cohorts.agg(explode_rows(map(build_week_metrics, TRIAL_WEEKS)))


def rolling_active_orgs(
    events: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute exact daily and rolling distinct organisation counts for each observed date.

    Each active date opens an interval that ends after the window length or at the organisation's
    next active date, whichever is first. These intervals never overlap, so a running sum of +1/-1
    deltas gives the distinct count without exploding each organisation into every window.
    """
    window_days = (1, *window_days)
    event_date = col("event_date")
    active_dates = (
        events.dropna(subset="event_ts")
        .select(ORG_ID_COL, col("event_ts").cast("date").alias("event_date"))
        .distinct()
        .withColumn(
            "next_date",
            lead(event_date).over(Window.partitionBy(ORG_ID_COL).orderBy(event_date)),
        )
    )
    start_delta = {"event_date": event_date} | {
        f"change_{days}": 1 for days in window_days
    }
    end_deltas = (
        {"event_date": least(date_add(event_date, expiry_days), "next_date")}
        | {f"change_{days}": -int(days == expiry_days) for days in window_days}
        for expiry_days in window_days
    )
    daily_deltas = (
        active_dates.select(explode_rows([start_delta, *end_deltas]))
        .groupBy(event_date)
        .agg(*(F.sum(f"change_{days}").alias(f"change_{days}") for days in window_days))
    )
    date_window = Window.orderBy(event_date)
    active_counts = (
        F.sum(f"change_{days}").over(date_window).alias(f"active_{days}d")
        for days in window_days
    )
    return (
        daily_deltas.select(event_date, *active_counts)
        .filter(col("active_1d") > 0)
        .withColumn("stickiness", col("active_1d") / col(f"active_{max(window_days)}d"))
    )

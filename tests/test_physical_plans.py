"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import least, lit, nullif

from tests.compare import assert_rows_equal
from trialmetry.operators import changes
from trialmetry.operators.joins import skew_join
from trialmetry.plans.catalogue import QUERIES
from trialmetry.session import temporary_settings
from trialmetry.sources.event_log import EventLog
from trialmetry.sources.local import create_local_dataframe
from trialmetry.sources.tables import Tables

ANALYSIS_MODULES = (
    "adoption",
    "conversion",
    "engagement",
    "funnel",
    "outreach",
    "quality",
    "significance",
)
ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(ANALYSIS_MODULES)
]


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with temporary_settings(spark, settings):
        yield get_plan


@pytest.fixture
def plan_of(spark, messy_dir, explain):
    return lambda name: explain(QUERIES[name](spark, messy_dir))


@pytest.mark.parametrize(
    "name", [*ANALYSIS_QUERIES, "configured_goal_progress", "approx_activity_overlap"]
)
def test_plan_has_no_cross_join_broadcast_or_python_udf(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|InArrow", plan_of(name))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("cohort_conversion", 2),
        ("cohort_retention_matrix", 2),
        ("org_first_event", 2),
        ("configured_goal_progress", 2),
        ("running_trial_health", 2),
        ("weekly_retention", 3),
        ("sequential_funnel", 3),
        ("org_sessions", 3),
        ("mart_reconciliation", 4),
        ("activity_adoption", 4),
    ],
)
def test_plan_has_single_scan_no_joins_and_expected_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Exchange")) == (
        1,
        0,
        shuffles,
    )


def test_marts_use_no_window_functions(plan_of):
    assert "Window" not in plan_of("mart_reconciliation")


def test_adoption_skips_deduplication_and_prunes_columns(plan_of):
    plan = plan_of("activity_chi_squared")
    assert (
        "struct<organization_id:string,activity_name:string,converted:boolean>" in plan
    )
    assert "PushedFilters: [IsNotNull(organization_id)]" in plan


def test_time_to_goal_filters_and_limits_events_before_shuffle(plan_of):
    plan = plan_of("time_to_goal")
    assert (
        re.search(r"WindowGroupLimit .* 3, Partial", plan)
        and "In(activity_name" in plan
    )


@pytest.mark.parametrize("limit", [0, changes.MAX_BROADCAST_HASHES])
def test_incremental_load_prunes_partitions_and_avoids_shuffling_log(
    spark, messy_dir, target, explain, monkeypatch, limit
):
    monkeypatch.setattr(changes, "MAX_BROADCAST_HASHES", limit)
    tables = Tables(spark, messy_dir)
    event_log = EventLog(spark, target)
    event_log.merge(tables.trial_events(), None)
    plan = explain(
        event_log.missing(tables.event_deliveries().filter("month(event_ts) = 5"))
    )
    assert (
        "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(event") == 1
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_month#\d+ = 2024-05", plan)
    assert ("Broadcast" in plan) == bool(limit)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes, method", [(1_000, "Broadcast"), (10, "_salt")])
def test_skew_join_broadcasts_small_lookup_and_salts_otherwise(
    spark, explain, how, max_bytes, method
):
    skewed_df = spark.range(500).withColumn("key", nullif(least("id", lit(3)), lit(0)))
    lookup_df = create_local_dataframe(
        spark, [(3, "a"), (3, "b"), (1, "c"), (None, "d")], "key long, v string"
    )
    joined_df = skew_join(skewed_df, lookup_df, "key", how, max_bytes)
    assert set(re.findall("Broadcast|_salt", explain(joined_df))) == {method}
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))

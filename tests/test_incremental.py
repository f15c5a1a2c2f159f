"""Tests that incremental tables stay correct after failures, replays and out-of-order input."""

import shutil
from datetime import datetime
from pathlib import Path

from tests.compare import assert_matches_sql, assert_rows_equal, fetch_rows
from tests.failures import stop_at_commit
from tests.samples import G1, G2, G3, START, after, make_events_df, make_trial_events
from trialmetry import schemas
from trialmetry.jobs.incremental import (
    ActivationStatus,
    ActivityCounts,
    OrganisationTable,
)
from trialmetry.operators import changes
from trialmetry.plans import incremental as plans
from trialmetry.plans.sql_parts import EVENT_COLUMNS
from trialmetry.sources.batch_tables import (
    PartitionedTable,
    UpsertTable,
    hash_partition,
)
from trialmetry.sources.event_log import EventLog
from trialmetry.sources.local import create_local_dataframe
from trialmetry.sources.tables import Tables


def test_upserts_are_idempotent_across_snapshots(spark, target):
    table = UpsertTable(spark, target, "k string, v int", key=["k"], snapshot_every=2)
    expected_states = [{}]
    for batch_id, key in enumerate(["a", None, "a", "b", None, "c"]):
        for value in (batch_id, -1):
            table.commit(
                create_local_dataframe(spark, [(key, value)], table.schema), batch_id
            )
        expected_states.append(expected_states[-1] | {key: batch_id})
    for batch_id, state in enumerate(expected_states, -1):
        assert_rows_equal(table.read(as_of=batch_id), state.items())
    assert table.scan([5]).count() == 1


def test_uncommitted_batch_is_not_visible(spark, target):
    table = UpsertTable(spark, f"{target}/odd [name]", "k string", key=["k"])
    with stop_at_commit("batch=0"):
        table.commit(create_local_dataframe(spark, [("lost",)], table.schema), 0)
    assert_rows_equal(table.read(), [])
    table.commit(create_local_dataframe(spark, [("kept",)], table.schema), 0)
    assert_rows_equal(table.read(), [("kept",)])


def test_weekly_loads_resume_and_replay(spark, messy_dir, target):
    with stop_at_commit("loads/batch=2"):
        plans.merge_event_deliveries(spark, messy_dir, target)
    for _ in range(2):
        load_audit_df = plans.merge_event_deliveries(spark, messy_dir, target)
        assert_matches_sql(load_audit_df, messy_dir, plans.MERGE_EVENT_DELIVERIES_SQL)
    union_sql = f"FROM trial_events UNION SELECT {EVENT_COLUMNS} FROM event_deliveries"
    stored_df = (
        EventLog(spark, f"{target}/event_log", buckets=3).read().drop("load_week")
    )
    assert_rows_equal(stored_df, fetch_rows(messy_dir, union_sql))


def test_event_log_ignores_orphaned_files_from_interrupted_merge(spark, tmp_path):
    batch_df = make_events_df(spark, make_trial_events("a", {G1: [0, 1, 2]}))
    EventLog(spark, str(tmp_path / "finished"), buckets=2).merge(batch_df, None)
    # Simulate the files left when a merge's tasks finish but the process dies before the job commits.
    orphaned_task_dir = tmp_path / "killed/2-buckets/_temporary/0/task_0001_m_000000"
    shutil.copytree(tmp_path / "finished/2-buckets", orphaned_task_dir)

    event_log = EventLog(spark, str(tmp_path / "killed"), buckets=2)
    event_log.merge(batch_df, None)
    assert_rows_equal(event_log.read().drop("load_week"), batch_df)


def test_counts_are_correct_after_failed_commit_and_overlapping_batches(
    spark, messy_dir, target
):
    tables = Tables(spark, messy_dir)
    deliveries_df = tables.event_deliveries()
    counts = ActivityCounts(spark, target)
    counts.start(tables.trial_events())
    with stop_at_commit("counts/batch=1"):
        counts.upsert(deliveries_df.filter("delivery_id < 1000"))
    counts.upsert(deliveries_df.filter("delivery_id >= 500"))
    assert_matches_sql(counts.read(), messy_dir, plans.UPSERT_ACTIVITY_COUNTS_SQL)
    counts.upsert(deliveries_df)
    assert_matches_sql(counts.read(), messy_dir, plans.UPSERT_ACTIVITY_COUNTS_SQL)


def test_older_update_does_not_overwrite_newer_update(spark, target):
    def make_updates_df(*versions):
        rows = [
            (update_id, "a", after(START, day), converted, None, None, None)
            for update_id, day, converted in versions
        ]
        return create_local_dataframe(spark, rows, schemas.UPDATES_SCHEMA)

    table = OrganisationTable(spark, target)
    table.start(make_events_df(spark, make_trial_events("a", {G1: [0]})))
    table.merge(make_updates_df((5, 2, True)))
    table.merge(make_updates_df((9, 1, False), (4, 2, False)))
    assert_rows_equal(
        table.read(), [("a", True, None, None, None, after(START, 2), "updated")]
    )


def test_refresh_rewrites_only_affected_partitions_and_clears_stale_partition(
    spark, target
):
    unchanged_events = make_trial_events("still", {G1: [0, 1, 2]}, datetime(2024, 1, 5))
    history_df = make_events_df(
        spark,
        unchanged_events
        + make_trial_events("mover", {G1: [0, 1]}, datetime(2024, 3, 5)),
    )
    batch_df = make_events_df(
        spark,
        make_trial_events(
            "mover", {G1: [0], G2: [1]}, datetime(2024, 2, 5), converts=3
        ),
    )
    status = ActivationStatus(spark, target)
    status.start(history_df)
    with stop_at_commit("months/batch=1"):
        status.refresh(batch_df)
    assert_rows_equal(status.moves(), [])

    for _ in range(2):
        status.refresh(batch_df)
        assert_rows_equal(
            status.read(),
            [("still", 1, False, "2024-01"), ("mover", 1, True, "2024-02")],
        )
        assert_rows_equal(status.moves(), [("mover", 0, 1, False, True, False)])
    assert len(list(Path(target).rglob("month=2024-01"))) == 1


def test_incremental_refreshes_match_full_rebuild(spark, tmp_path):
    history = make_trial_events("a", {G1: [0, 1]}) + make_trial_events("b", {G1: [0]})
    first_batch = make_trial_events("a", {G1: [2], G2: [0, 1, 2]}) + make_trial_events(
        "b", {G1: [0, 1]}
    )
    second_batch = make_trial_events("a", {G3: [3]}, converts=4) + make_trial_events(
        "b", {G1: [1]}
    )
    status, rebuilt_status = (
        ActivationStatus(spark, str(tmp_path / name)) for name in "xy"
    )
    status.start(make_events_df(spark, history))
    for batch, expected_stage in (
        (first_batch, 2),
        (second_batch, 3),
        (first_batch, 3),
    ):
        status.refresh(make_events_df(spark, batch))
        assert_rows_equal(
            status.read().select("organization_id", "stage"),
            [("a", expected_stage), ("b", 0)],
        )
    rebuilt_status.start(make_events_df(spark, history + first_batch + second_batch))
    assert_rows_equal(status.read(), rebuilt_status.read())


def test_prefilter_broadcasts_keys_unless_distinct_count_exceeds_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_BROADCAST_HASHES", 3)
    history_df = spark.range(10)
    low_cardinality_df = spark.range(99).selectExpr("id % 3 AS id")
    assert_rows_equal(
        changes.prefilter_by_keys(history_df, low_cardinality_df, ["id"]),
        spark.range(3),
    )
    assert changes.prefilter_by_keys(history_df, spark.range(4), ["id"]) is history_df


def test_partitioned_table_compaction_bounds_files_read(spark, target):
    schema, file_counts = "k string, v int", []
    table = PartitionedTable(
        spark, f"{target}/odd [name]", schema, hash_partition("k"), ["k"], max_pieces=3
    )
    table.commit(
        create_local_dataframe(spark, [(key, 0) for key in "abcdef"], schema), 0
    )
    for batch_id in range(1, 10):
        update_df = create_local_dataframe(spark, [("a", batch_id)], schema)
        file_counts.append(len(table.read_for(update_df, batch_id - 1).inputFiles()))
        table.commit(update_df, batch_id)
        assert_rows_equal(table.added_in(batch_id).drop("part"), update_df)
    assert file_counts == [1, 2, 3] * 3
    assert_rows_equal(table.read(), [("a", 9), *((key, 0) for key in "bcdef")])

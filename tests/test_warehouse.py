"""Tests for safe table publishing and resumable warehouse builds."""

import json
import os
import shutil
import uuid
from pathlib import Path
from unittest import mock

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    START,
    csv_line,
    module_rules,
    make_sample_trials,
    write_tables,
)
from trialmetry.jobs import layers
from trialmetry.operators import marts
from trialmetry.operators.quality import KeyViolation
from trialmetry.plans.catalogue import QUERIES
from trialmetry.plans.inputs import restore_csv_exports_cached
from trialmetry.sources.folders import get_shared_folder
from trialmetry.sources.local import collect_bounded, create_local_dataframe
from trialmetry.sources.raw_csv import HEADER
from trialmetry.sources.warehouse import Warehouse, read_published


@pytest.fixture
def prefix():
    return f"test_{uuid.uuid4().hex}_"


@pytest.fixture
def publish(spark, target, prefix):
    def publish_new_build(rows, schema="id string"):
        df = create_local_dataframe(spark, rows, schema)
        return Warehouse(spark, target, prefix).publish("marts.t", df, key="id")

    return publish_new_build


@pytest.mark.parametrize("bad_rows", [[("x",), ("x",)], [("x",), (None,)]])
def test_key_violation_leaves_published_table_unchanged(
    spark, publish, prefix, bad_rows
):
    publish([("good",)])
    with pytest.raises(KeyViolation):
        publish(bad_rows)
    assert_rows_equal(spark.table(f"{prefix}marts.t"), [("good",)])


def test_new_build_replaces_table_without_affecting_existing_readers(
    spark, publish, prefix
):
    original_df = publish([("old",)])
    publish([("new",)])
    assert_rows_equal(spark.table(f"{prefix}marts.t"), [("new",)])
    publish([("wider", 1)], "id string, n int")
    assert_rows_equal(spark.table(f"{prefix}marts.t"), [("wider", 1)])
    assert_rows_equal(original_df, [("old",)])


def test_publish_supports_relative_root_with_special_characters(spark, target, prefix):
    root = os.path.relpath(f"{target}/it's 100%20 odd")
    for value in ("created", "moved"):
        df = create_local_dataframe(spark, [(value,)], "id string")
        assert_rows_equal(Warehouse(spark, root, prefix).publish("marts.t", df), df)


def test_publish_does_not_overwrite_managed_table(spark, publish, prefix):
    spark.sql(f"CREATE SCHEMA {prefix}marts")
    spark.range(1).write.saveAsTable(f"{prefix}marts.t")
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        publish([("x",)])
    assert_rows_equal(spark.table(f"{prefix}marts.t"), [(0,)])


def test_interrupted_build_resumes_and_new_input_triggers_rebuild(
    spark, tmp_path, target, prefix
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join([HEADER, "broken", *map(csv_line, make_sample_trials())])
    )

    def build():
        return layers.build_warehouse(
            spark, str(input_dir), target, schema_prefix=prefix
        )

    with mock.patch.object(layers, "publish_marts", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            build()
    staging_files = set(Path(target, "staging").rglob("*.parquet"))
    assert staging_files and not spark.catalog.databaseExists(f"{prefix}marts")

    expected_counts = [
        ("landing", 50, 7, 9, 50, None),
        ("staging", 50, 7, 9, 50, None),
        ("counts", 27, 7, 9, 50, None),
        ("goals", 7, 7, None, 50, 2),
        ("activation", 7, 7, None, 50, 2),
    ]
    assert_rows_equal(build(), expected_counts)
    assert set(Path(target, "staging").rglob("*.parquet")) == staging_files
    assert_rows_equal(spark.table(prefix + layers.QUARANTINE), [("a.csv", "broken")])
    for mart in (layers.GOALS_MART, layers.ACTIVATION_MART):
        assert (
            spark.table(prefix + mart).select("created_at").dropna().distinct().count()
            == 1
        )

    (input_dir / "b.csv").write_text(f"{HEADER}\nnewcomer,,,,,,")
    assert {row.n_orgs for row in build().collect()} == {8}


def test_read_published_finds_latest_validated_marts_without_catalog(
    spark, tmp_path, target
):
    update = (1, "b", START, True, None, None, None)
    tables_dir = write_tables(
        tmp_path / "tables", trial_events=make_sample_trials(), trial_updates=[update]
    )
    QUERIES["republish_marts"](spark, tables_dir, target)
    mart_names = (layers.GOALS_MART, layers.ACTIVATION_MART)
    goals_df, activation_df = read_published(spark, target, *mart_names)
    with mock.patch.object(
        marts, "activation_mart", return_value=activation_df.union(activation_df)
    ):
        with pytest.raises(KeyViolation):
            layers.publish_marts(Warehouse(spark, target), goals_df.filter("converted"))

    copied_root = shutil.copytree(target, str(tmp_path / "copy [1]"))
    published_marts = read_published(spark, copied_root, *mart_names)
    timestamps = {row.created_at for mart in published_marts for row in mart.collect()}
    assert len(timestamps) == 1 and [mart.count() for mart in published_marts] == [7, 7]
    updated = (
        published_marts[1]
        .filter("trial_start IS NULL")
        .select("organization_id", "converted")
    )
    assert_rows_equal(updated, [("b", True)])
    with pytest.raises(FileNotFoundError):
        read_published(spark, target, layers.COUNTS)


@pytest.mark.parametrize(
    "query, name, figures",
    [
        ("org_activity_counts", "org_activity_counts", [27, 14, 7, 9]),
        ("goals_mart", "events_without_organisation", [1]),
        (
            "activation_mart",
            "activation",
            [7, 6, 5, 5, 3, 3, 2, 28.6, 42.9, 1, 1, 2, 3],
        ),
        ("product_metrics_report", "exports_loaded", [51, 7]),
    ],
)
def test_jobs_report_expected_metrics(spark, tmp_path, target, query, name, figures):
    events = [*make_sample_trials(), *[(None,) * 7] * 2]
    tables_dir = write_tables(
        tmp_path / "tables", trial_events=events, module_rules=module_rules()
    )
    QUERIES[query](spark, tables_dir, target)
    assert (
        list(json.loads(Path(target, f"reports/{name}.json").read_text()).values())
        == figures
    )


def test_restored_exports_are_cached_until_archive_changes(spark, tmp_path, target):
    lines = [("a.csv", line_number, "org,,,,,,") for line_number in (2, 3)]
    tables_dir = write_tables(tmp_path / "tables", export_lines=lines[:1])
    cached_dir = restore_csv_exports_cached(spark, tables_dir, target)
    assert restore_csv_exports_cached(spark, tables_dir, target) == cached_dir
    write_tables(tables_dir, export_lines=lines)
    restored = spark.read.text(
        restore_csv_exports_cached(spark, tables_dir, target)
    ).select("value")
    assert_rows_equal(restored, [(HEADER,), ("org,,,,,,",), ("org,,,,,,",)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")

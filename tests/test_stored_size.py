"""Tests that clean events are stored clustered and compressed, without losing rows."""

import gzip
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.compare import assert_rows_equal
from trialmetry.operators.cleaning import clean_events, cluster_events_by_org
from trialmetry.plans.catalogue import QUERIES
from trialmetry.schemas import ORG_ID_COL
from trialmetry.session import temporary_settings
from trialmetry.sources.exports import read_clean_events
from trialmetry.sources.tables import Tables


@pytest.fixture
def raw(spark, messy_dir):
    return Tables(spark, messy_dir).trial_events()


def assert_orgs_contiguous(org_ids: list) -> None:
    assert len(list(groupby(org_ids))) == len(set(org_ids)) > 1


@pytest.mark.parametrize("max_org_rows", [0, 10, 10**6])
def test_clustered_events_match_clean_events(raw, max_org_rows):
    assert_rows_equal(
        cluster_events_by_org(raw.union(raw), max_org_rows), clean_events(raw)
    )


def test_clustering_makes_org_rows_contiguous(raw):
    assert_orgs_contiguous(
        [row[ORG_ID_COL] for row in cluster_events_by_org(raw.repartition(5)).collect()]
    )


def test_clustering_spreads_skewed_org_across_partitions(spark, raw):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        events = cluster_events_by_org(
            raw.withColumn(ORG_ID_COL, lit("one")), max_org_rows=100
        )
        partition_sizes = [
            n for _, n in events.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_metrics_job_exports_gzipped_events_clustered_by_org(
    spark, raw, messy_dir, target
):
    QUERIES["product_metrics_report"](spark, messy_dir, target)
    contents = [
        file.read_bytes() for file in Path(target, "clean_events").rglob("part-*")
    ]
    assert contents and all(
        gzip.decompress(data).startswith(b"organization_id,") for data in contents
    )
    exported = read_clean_events(spark, f"{target}/clean_events").collect()
    assert_rows_equal(exported, clean_events(raw))
    assert_orgs_contiguous([row[ORG_ID_COL] for row in exported])


def test_landing_table_is_clustered_by_org(spark, messy_dir, target):
    QUERIES["staging_events"](spark, messy_dir, target)
    files = Path(target, "staging").rglob("part-*.parquet")
    assert_orgs_contiguous(
        [org for file in files for org in pq.read_table(file)[ORG_ID_COL].to_pylist()]
    )
    assert {file.suffix for file in Path(target, "clean_events").rglob("part-*")} == {
        ".gz"
    }

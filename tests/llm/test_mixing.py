"""Tests for target sizes and resampling in the source mix."""

import math
import re
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpus import make_documents_df
from trialmetry.llm import queries
from trialmetry.llm.mixing import MixtureSettings, mix, plan_mix
from trialmetry.session import temporary_settings


def compute_reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_sample_approximates_targets_and_is_deterministic(spark, sample_dir):
    doc_rows = fetch_rows(sample_dir, "SELECT doc_id, source, text FROM documents")
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, _, text in doc_rows
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source, _ in doc_rows:
        source_sizes[source] += word_counts[doc_id]
    targets = compute_reference_targets(source_sizes)
    rows = queries.source_mix(spark, sample_dir).collect()
    expected = [
        (doc_id, word_counts[doc_id], source_sizes[source], targets[source])
        for doc_id, source, _ in doc_rows
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for row in rows:
        sampling_rate = row.target / row.source_size
        assert row.taken in (
            math.floor(sampling_rate) * row["size"],
            math.ceil(sampling_rate) * row["size"],
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
    assert_rows_equal(queries.source_mix(spark, sample_dir), rows)


def test_many_sources_are_ordered_across_partitions(spark, large_tables):
    sources = [None, "", "Z", "a", "～", "\U0001f600", *(f"s{n}" for n in range(60))]
    source_sizes = {source: 1 + (7 * n) % 40 for n, source in enumerate(sources)} | {
        "a": 2_000
    }
    rows = [
        (doc_id, "word", None, source)
        for doc_id, source in enumerate(Counter(source_sizes).elements())
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan_df = plan_mix(make_documents_df(spark, rows))
    assert_rows_equal(
        plan_df.select("source", "target").distinct(),
        compute_reference_targets(source_sizes).items(),
    )


def test_single_seed_uses_fractional_rate_as_sampling_probability(spark):
    docs = make_documents_df(spark, [(n, "w", None, "ab"[n % 2]) for n in range(8_000)])
    settings = MixtureSettings({"a": 2.3, "b": 0.4}, budget=1.35, n_seeds=1)
    mixed_df = mix(docs, settings)
    assert mixed_df.columns == [*docs.columns, "copy_number"]
    copy_counts = {
        row[:2]: row[2]
        for row in mixed_df.groupBy("source", "copy_number").count().collect()
    }
    expected = {("a", 1): 4_000, ("a", 2): 4_000, ("a", 3): 1_200, ("b", 1): 1_600}
    assert copy_counts == pytest.approx(expected, abs=100)
    assert_rows_equal(mix(docs.repartition(3), settings), mixed_df)


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "empty"),
        (2, " \n", None, "empty"),
        (3, "x", None, "unnamed"),
    ]
    rows += [(4, "a\xa0b\x0bc", None, None)] * 2 + [
        (None, "w " * 500_000, None, "long")
    ]
    settings = MixtureSettings({"empty": 1, None: 1, "long": 1}, budget=10)
    plan_df = plan_mix(make_documents_df(spark, rows), settings).select(
        "doc_id", "size", "target", "n_copies"
    )
    unsampled_rows = [(1, 0, 0.0, 0), (2, 0, 0.0, 0), (3, 1, 0.0, 0)]
    assert_rows_equal(
        plan_df, [*unsampled_rows, *[(4, 2, 12.0, 3)] * 2, (None, 500_000, 1.5e6, 3)]
    )


def test_empty_input_and_invalid_settings(spark):
    assert_rows_equal(mix(make_documents_df(spark, [])), [])
    with pytest.raises(ValueError):
        MixtureSettings({"a": -1})

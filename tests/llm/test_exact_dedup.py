"""Tests for exact deduplication and its extendible hash index."""

from collections import Counter

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_text
from trialmetry.llm import exact_dedup, queries
from trialmetry.llm.exact_dedup import (
    build_index,
    exact_duplicate_groups,
    drop_exact_duplicates,
)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), sample_dir, queries.EXACT_DEDUP_SQL
    )


@pytest.mark.parametrize(
    "key_bits, bucket_bytes", [(2, 10**6), (2, 2_000), (60, 2_000)]
)
def test_hash_collisions_and_bucket_overflow_do_not_change_groups(
    spark, key_bits, bucket_bytes
):
    texts = [generate_text(0 if n % 3 == 0 else n % 70, 5) for n in range(300)]
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(texts)
    index = build_index(make_documents_df(spark, texts), None, bucket_bytes, key_bits)
    expected = [
        (doc_id, max_ids[text], group_sizes[text], doc_id == max_ids[text])
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(exact_duplicate_groups(index).drop("digest"), expected)
    assert index.entries.filter("link > 1").isEmpty() == (key_bits == 60)


def test_only_overfull_buckets_split_and_hot_key_uses_overflow_pages(spark, target):
    texts = [f"{n:04d}" for n in range(400)] + ["same"] * 200
    index = build_index(
        make_documents_df(spark, texts), target, 10 * (4 + exact_dedup.ENTRY_BYTES)
    )
    directory = {
        row.slot: row for row in spark.read.parquet(f"{target}/directory").collect()
    }
    entries = spark.read.parquet(f"{target}/buckets").collect()

    def get_key_prefix(entry, bits: int) -> int:
        return entry.key >> (exact_dedup.KEY_BITS - bits)

    assert sorted(directory) == list(range(2**index.depth))
    assert len({row.local_depth for row in directory.values()}) > 1
    assert all(
        entry.bucket == directory[get_key_prefix(entry, index.depth)].bucket
        for entry in entries
    )
    primary_entries = [entry for entry in entries if entry.page == 0]
    assert (
        len(primary_entries) == 400
        and max(Counter(e.bucket for e in primary_entries).values()) <= 10
    )
    for slot, local_depth, _ in directory.values():
        parent_prefix = slot >> (index.depth - local_depth + 1)
        was_overfull = (
            sum(
                get_key_prefix(entry, local_depth - 1) == parent_prefix
                for entry in primary_entries
            )
            > 10
        )
        assert was_overfull or local_depth == 6
    assert len({entry.page for entry in entries}) > 15


def test_edge_case_rows(spark):
    long_text = "Long " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Éa"),
        (4, "ÉA"),
        (5, "éa"),
        (6, "éa "),
        (7, "a"),
        (7, "a"),
    ]
    rows += [
        (7, "b"),
        (None, "b"),
        (None, "c"),
        (8, long_text),
        (9, long_text.upper()),
        (10, long_text + "."),
    ]
    docs = make_documents_df(spark, rows)
    expected = [
        *[(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True)],
        *[(5, 5, 1, True), (6, 6, 1, True), (7, 7, 2, True), (7, 7, 2, False)],
        *[(7, 7, 2, True), (None, 7, 2, False), (None, None, 1, True)],
        *[(8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True)],
    ]
    assert_rows_equal(
        exact_duplicate_groups(build_index(docs)).drop("digest"), expected
    )
    retained_rows = [
        row for row, expected_row in zip(rows, expected) if expected_row[-1]
    ]
    assert_rows_equal(
        drop_exact_duplicates(docs), make_documents_df(spark, retained_rows)
    )


def test_empty_input(spark):
    assert_rows_equal(
        exact_duplicate_groups(build_index(make_documents_df(spark, []))), []
    )

"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpus import make_documents_df, generate_text
from trialmetry.llm import queries
from trialmetry.llm.substring_dedup import remove_repeated_passages
from trialmetry.llm.suffixes import (
    find_excerpts,
    longest_previous_factors,
    suffix_array,
)


def brute_force_dedup(rows: list[tuple], length: int, keep_first: bool) -> list[tuple]:
    """Compute the expected output of ``remove_repeated_passages`` for rows sorted by ID."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def get_windows(text: bytes) -> list[bytes]:
        return [
            text[offset : offset + length] for offset in range(len(text) - length + 1)
        ]

    window_counts = Counter(w for _, text in encoded_rows for w in get_windows(text))
    seen = set()
    result = []
    for doc_id, text in encoded_rows:
        removal_mask = bytearray(len(text))
        for offset, window in enumerate(get_windows(text)):
            if window in seen if keep_first else window_counts[window] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append((doc_id, len(text), spans, retained_bytes))
    return result


two_symbol_bytes_strategy = st.text("a\0", max_size=30).map(str.encode)


@settings(deadline=None)
@given(st.lists(two_symbol_bytes_strategy, min_size=1, max_size=5), st.integers(1, 26))
def test_excerpts_cover_all_windows_and_equal_windows_share_anchor(texts, length):
    anchors, covered = {}, []
    for row, start, end, anchor_offset, anchor in zip(*find_excerpts(texts, length)):
        for offset in range(start, end):
            covered.append((row, offset))
            anchor_key = anchor, anchor_offset - offset
            assert (
                anchors.setdefault(texts[row][offset : offset + length], anchor_key)
                == anchor_key
            )
    assert covered == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=3, max_size=12).map(str.encode), min_size=1, max_size=6
    )
)
def test_longest_previous_factors_match_brute_force(excerpts):
    suffixes = [text[offset:] for text in excerpts for offset in range(len(text) - 2)]
    suffix_order, lcp = suffix_array(excerpts, 3)
    assert [suffixes[n] for n in suffix_order] == sorted(suffixes)
    for n, (factor_length, source_index) in enumerate(
        zip(*longest_previous_factors(suffix_order, lcp, 3))
    ):
        match_lengths = [
            len(commonprefix([suffixes[n], previous_suffix]))
            for previous_suffix in suffixes[:n]
        ]
        assert factor_length == max(
            (length for length in match_lengths if length >= 3), default=0
        )
        assert (
            match_lengths[source_index] == factor_length
            if factor_length
            else source_index == -1
        )


def test_sample_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    rows = brute_force_dedup(
        fetch_rows(sf_dir, "SELECT doc_id, text FROM documents"), 200, keep_first=False
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in rows
    ]
    assert_rows_equal(queries.substring_dedup(spark, sf_dir), expected)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_oversized_buckets_preserves_matches(spark, large_tables, keep_first):
    rng = random.Random(1)
    passage = generate_text(1)[:30]

    def generate_noise() -> str:
        return "".join(rng.choices("aé", k=rng.randrange(40)))

    rows = [
        (doc_id, generate_noise() + passage[: rng.randrange(10, 31)] + generate_noise())
        for doc_id in range(300)
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), 25, keep_first, max_bucket=4
    )
    assert_rows_equal(deduped_df, brute_force_dedup(rows, 25, keep_first))


@pytest.mark.parametrize("keep_first", [True, False])
def test_boundaries_overlaps_and_edge_case_rows(spark, keep_first):
    passage = generate_text(2)[:200]
    split_text = generate_text(3)[:300]
    long_text = generate_text(4, 40_000)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        passage,
        f"<{passage}>",
        f"[{passage[:199]}]",
        passage * 2,
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "é" * 5_000,
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        long_text,
        long_text[32_700:33_100] + "|" + long_text[-200:],
        generate_text(5) + "|" + generate_text(5),
    ]
    rows = [(None, generate_text(6)), *enumerate([*texts, generate_text(6)])]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), keep_first=keep_first
    )
    assert_rows_equal(deduped_df, brute_force_dedup(rows, 200, keep_first))


def test_duplicate_rows_count_as_repeated_passages(spark):
    duplicate_text = generate_text(7)
    unique_text = generate_text(8)
    docs = make_documents_df(
        spark, [(1, duplicate_text), (1, duplicate_text), (1, unique_text)]
    )
    for keep_first, expected_text in ((True, duplicate_text), (False, "")):
        deduped_df = remove_repeated_passages(docs, keep_first=keep_first).select(
            "kept_bytes"
        )
        assert_rows_equal(
            deduped_df,
            [
                (expected_text.encode(),),
                (expected_text.encode(),),
                (unique_text.encode(),),
            ],
        )


def test_empty_input(spark):
    assert_rows_equal(remove_repeated_passages(make_documents_df(spark, [])), [])

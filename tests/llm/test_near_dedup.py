"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpus import make_documents_df, replace_words, generate_text
from trialmetry.llm import near_dedup, queries
from trialmetry.llm.components import connected_components
from trialmetry.llm.minhash import Banding
from trialmetry.llm.near_dedup import near_duplicate_groups
from trialmetry.sources.local import create_local_dataframe


def brute_force_groups(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        starts = range(max(len(words) - shingle_words + 1, 1))
        shingle_sets[doc_id] = {
            words[start : start + shingle_words] for start in starts
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (member_id, len(shingle_sets[member_id]), min(group), member_id == min(group))
        for member_id, group in groups.items()
    ]


@pytest.mark.parametrize("size", [5, 50, 2_000])
def test_minhash_match_rate_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    banding = Banding()
    match_rates = []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        (_, full_signature), (_, subset_signature) = banding.signatures(
            map(np.sort, [hashes, hashes[size // 5 :]])
        )
        assert set(full_signature) <= set(hashes)
        match_rates.append((full_signature == subset_signature).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)


def test_sample_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    rows = fetch_rows(sf_dir, "SELECT doc_id, text FROM documents")
    assert_rows_equal(queries.near_dedup(spark, sf_dir), brute_force_groups(rows, 2))


def test_threshold_transitive_matches_and_edge_case_rows(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 100_000)
    overlapping_texts = [
        " ".join(words[start : start + 60]) for start in (20, 0, 15, 5, 25, 10)
    ]
    texts = [
        None,
        "",
        " \n",
        " \n",
        "one",
        "ONE",
        "É b",
        "é b",
        *overlapping_texts,
        long_text,
        replace_words(long_text, 7),
    ]
    texts += [
        generate_text(3, 14),
        generate_text(3, 12),
        generate_text(4, 23),
        generate_text(4, 19),
    ]
    rows = list(enumerate(texts))
    docs = make_documents_df(spark, [*rows, rows[5], (None, "one")])
    expected = [*brute_force_groups(rows, 5), (5, 1, 4, False), (None, 1, None, True)]
    assert_rows_equal(near_duplicate_groups(docs), expected)


def test_finds_duplicates_dissimilar_to_bucket_centre(spark, monkeypatch):
    """With a single MinHash bin, the texts share only the LSH bucket of their common passage."""
    monkeypatch.setattr(near_dedup, "CENTRE_GROWTH", 2)
    passage = generate_text(5, 1_000)
    texts = [f"{passage} {generate_text(n % 4, 170)} end{n}" for n in range(7)] + [
        generate_text(9)
    ]
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), banding=Banding(bands=1, rows=1)
    )
    assert_rows_equal(groups_df, brute_force_groups(rows, 5))


def test_comparison_count_is_bounded_for_large_groups_and_common_passages(
    spark, large_tables, monkeypatch
):
    comparison_counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(candidates_df, *args):
        comparison_counts.append(candidates_df.selectExpr("explode(centres)").count())
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    near_duplicates = [
        replace_words(generate_text(6, 300), n, mark=f"v{n}") for n in range(200)
    ]
    shared_passage_texts = [
        f"{generate_text(7, 40)} {generate_text(100 + n, 15)}" for n in range(200)
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, near_duplicates + shared_passage_texts)
    ).select("component_id")
    assert_rows_equal(groups_df, zip([0] * 200 + list(range(200, 400))))
    assert sum(comparison_counts) < 10 * 400


def test_connected_components_with_shuffled_paths_and_incremental_edges(spark):
    nodes = random.Random(2).sample(range(1, 41), 40)
    first_path, second_path = nodes[:25], nodes[25:]
    edges_df = create_local_dataframe(
        spark, [*pairwise(first_path), *pairwise(second_path)], "a long, b long"
    )
    labels_df = connected_components(edges_df)
    assert_rows_equal(
        labels_df,
        [
            (node, min(path))
            for path in (first_path, second_path)
            for node in path
            if node > min(path)
        ],
    )
    bridge_df = create_local_dataframe(
        spark, [(first_path[3], second_path[3])], "a long, b long"
    )
    assert_rows_equal(
        connected_components(bridge_df, labels_df), [(node, 1) for node in range(2, 41)]
    )


def test_empty_input(spark):
    assert_rows_equal(near_duplicate_groups(make_documents_df(spark, [])), [])

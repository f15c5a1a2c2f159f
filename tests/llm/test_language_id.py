"""Tests for language identification against a reference implementation and held-out documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpus import make_documents_df
from trialmetry.llm import queries
from trialmetry.llm.language_id import fit_language_model, identify_languages


def features(word: str, level: int) -> list[str]:
    if level < 2:
        return list(word) if level else [word]
    return [
        f" {word} "[start : start + level] for start in range(len(word) + 3 - level)
    ]


def compute_reference_scores(training_texts: dict[str, str], text: str) -> np.ndarray:
    def score_word(word: str) -> np.ndarray:
        for level in (0, 5, 4, 3, 2, 1):
            counts = [
                Counter(
                    f
                    for training_word in sample.split()
                    for f in features(training_word, level)
                )
                for sample in training_texts.values()
            ]
            unseen_prob = min(min(c.values()) / c.total() for c in counts) / 2
            if known_features := [
                f for f in features(word, level) if any(f in c for c in counts)
            ]:
                log_probs = [
                    [math.log(c[f] / c.total() or unseen_prob) for c in counts]
                    for f in known_features
                ]
                return np.mean(log_probs, axis=0)
        return np.zeros(len(training_texts))

    likelihoods = np.exp(np.mean([score_word(word) for word in text.split()], axis=0))
    return likelihoods / likelihoods.sum()


def test_backoff_matches_reference_implementation(spark):
    rng = random.Random(1)

    def generate_words(alphabet: str, n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n_words)
        )

    training_texts = {
        "aa": generate_words("abcd", 90),
        "bb": generate_words("cdéf", 70),
        "cc": generate_words("afжз", 50),
    }
    model = fit_language_model(
        make_documents_df(
            spark, [(0, text, lang) for lang, text in training_texts.items()]
        )
    )
    texts = [generate_words("abcdéfжзq", 4) for _ in range(40)]
    for doc_id, language, score in identify_languages(
        make_documents_df(spark, texts), model
    ).collect():
        expected = compute_reference_scores(training_texts, texts[doc_id])
        assert score == pytest.approx(expected.max(), rel=1e-5)
        assert language == list(training_texts)[expected.argmax()]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(fetch_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.language_id(spark, sample_dir).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in true_labels
    ]
    assert_rows_equal([row[:2] for row in rows], expected_split)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_edge_case_rows_and_model_size_limit(spark):
    training_rows = [
        (1, "the the cat", "en"),
        (2, "der der hut", "de"),
        (3, None, "fr"),
        (4, "x", None),
    ]
    model = fit_language_model(
        make_documents_df(spark, training_rows), max_order=1, max_entries=4
    )
    assert (
        model.languages == ["de", "en"]
        and sum(len(level[0]) for level in model.levels) <= 4
    )
    rows = [(1, None), (2, ""), (3, "12 $ ?"), (4, "漢"), (5, "THE"), (5, "THE")]
    rows += [(None, "der " * 200_000 + "the " * 300_000)]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert_rows_equal(
        predictions[:4],
        [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "de", 0.5)],
    )
    assert [row[:2] for row in predictions[4:]] == [(5, "en"), (5, "en"), (None, "en")]


def test_empty_input(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert_rows_equal(
        identify_languages(make_documents_df(spark, ["words"]), model),
        [(0, "und", 0.0)],
    )
    assert_rows_equal(identify_languages(make_documents_df(spark, []), model), [])

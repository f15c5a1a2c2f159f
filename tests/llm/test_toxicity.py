"""Tests for ordinal toxicity grading. The toxic terms are synthetic nonsense words."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from trialmetry.llm.ordinal import SparseRows, fit_ordinal
from trialmetry.llm.queries import read_table
from trialmetry.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from trialmetry.sources.local import create_local_dataframe

TOXIC_TEXT_BY_GRADE = {0: "", 1: "zib", 2: "zib grolk", 5: "zib grolk snarfwit"}


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = list(enumerate([0, 0, 0, 1, 2, 5] * 40))
    docs_df = make_documents_df(
        spark,
        [f"{generate_text(n, 20)} {TOXIC_TEXT_BY_GRADE[grade]}" for n, grade in grades]
        + [None],
    )
    return fit_toxicity(
        docs_df,
        make_labels_df(spark, [*grades, (3, 0), (0, None), (None, 5), (240, 0)]),
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.poisson(0.4, (20_000, 4))
    weights = [2.0, 1.0, 0.5, 0.0]
    thresholds = [1.0, 2.5, 4.5]
    grades = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    fitted_params = fit_ordinal(SparseRows(*x.nonzero(), x[x > 0]), grades, 4, l1=0.0)
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_predicts_each_grade_with_increasing_thresholds(spark, model):
    assert list(model.grades) == list(TOXIC_TEXT_BY_GRADE) and all(
        np.diff(model.thresholds) > 0
    )
    texts = [
        f"{generate_text(900 + grade)} {words.upper()}!"
        for grade, words in TOXIC_TEXT_BY_GRADE.items()
    ]
    scores = sorted(score_toxicity(make_documents_df(spark, texts), model).collect())
    assert [row.grade for row in scores] == list(TOXIC_TEXT_BY_GRADE)
    assert [row.expected_severity for row in scores] == pytest.approx(
        list(TOXIC_TEXT_BY_GRADE), abs=0.2
    )
    assert [row.toxic for row in scores] == [False, True, True, True]


def test_learns_toxic_terms_when_long_clean_texts_share_their_stem(spark):
    clean_texts = [generate_text(n, 20) for n in range(60)] + [
        f"{generate_text(n, 5_000)} grolkery" for n in range(12)
    ]
    toxic_texts = [
        f"{generate_text(n, 20)} " + " ".join(f"grolk{n}{suffix}" for suffix in "aeiou")
        for n in "bcd"
    ]
    grades = enumerate([0] * len(clean_texts) + [1] * len(toxic_texts))
    fitted_model = fit_toxicity(
        make_documents_df(spark, clean_texts + toxic_texts),
        make_labels_df(spark, grades),
    )
    unseen_texts = [
        "grolkxa grolkxe grolkxi grolkxo grolkxu",
        "grolkery",
        generate_text(99, 5_000),
    ]
    scores_df = score_toxicity(make_documents_df(spark, unseen_texts), fitted_model)
    assert_rows_equal(
        scores_df.select("doc_id", "toxic"), [(0, True), (1, False), (2, False)]
    )


def test_word_repeated_in_single_toxic_text_is_not_flagged(spark):
    texts = [generate_text(n, 20) for n in range(60)] + ["teapot " * 500]
    fitted_model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, enumerate([0] * 60 + [1])),
    )
    assert (
        not score_toxicity(make_documents_df(spark, ["teapot " * 400]), fitted_model)
        .first()
        .toxic
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 200_000)),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
    ]
    toxic_rows = [(4, "zib"), (None, "zib"), (5, generate_text(1, 200_000) + " zib")]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    expected = [
        (doc_id, (doc_id, text) in toxic_rows)
        for doc_id, text in clean_rows + toxic_rows
    ]
    assert_rows_equal(
        score_toxicity(docs_df, model).select("doc_id", "toxic"), expected
    )
    assert_rows_equal(drop_toxic(docs_df, model), make_documents_df(spark, clean_rows))
    assert_rows_equal(score_toxicity(make_documents_df(spark, []), model), [])


@pytest.mark.parametrize(
    "grades, severity", [([], 0), ([0, 0], 0), ([2, 2], 2), ([0, 0, 0, 1], 0.25)]
)
def test_scores_are_constant_without_training_signal(spark, grades, severity):
    docs_df = make_documents_df(spark, [generate_text(n) for n in range(4)])
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, enumerate(grades)))
    ).collect()
    assert [row.expected_severity for row in scores] == pytest.approx(
        [severity] * 4, abs=0.01
    )


def test_recall_and_false_positive_rate_on_sample_holdout(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    is_holdout = col("doc_id") % 5 == 0
    fitted_model = fit_toxicity(
        docs_df,
        labels_df.filter(~is_holdout),
        training=TrainingSettings(max_examples=3_000),
    )
    assert list(fitted_model.grades) == [0, 1, 2, 3]
    holdout_df = labels_df.filter(is_holdout).select(
        "doc_id", col("toxic").alias("label")
    )
    scores_by_label = (
        score_toxicity(docs_df, fitted_model)
        .join(holdout_df, "doc_id")
        .groupBy("label")
    )
    flag_rates = dict(scores_by_label.agg(avg(col("toxic").cast("int"))).collect())
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01

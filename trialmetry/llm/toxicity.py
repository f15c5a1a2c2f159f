"""Toxicity scoring using ordinal regression on hashed words and word stems.

Spark counts features in a labelled sample and selects those associated with toxicity. The model is
fitted on that sparse, size-limited sample and then scores every text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    log,
    octet_length,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trialmetry.llm.frames import stored, text_or_empty
from trialmetry.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from trialmetry.llm.tokens import chunk_texts, tokenize

STEM_LENGTHS = (4, 5, 6)
# G-test critical value at a significance level of 0.001.
MIN_G_STATISTIC = 10.83
# Minimum ratio of a feature's frequency in toxic versus clean text. In a large sample, common words
# would pass the G-test alone, just because toxic texts differ slightly in language or topic.
MIN_LIFT = 4
# Minimum document frequency. A single text is not enough evidence, however often it repeats a word.
MIN_TEXTS = 2


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training a toxicity model.

    At most ``max_examples`` labelled documents are sampled by id hash. The top-ranked features are
    kept, up to ``max_features`` features and ``max_cells`` non-zero matrix entries, which limits
    the data collected to the driver. The ``l1`` penalty prunes uninformative features.

    For binary labels, toxic examples are split into ``derived_grades`` grades of roughly equal size
    by their abuse score from an initial fit. Set it to 1 to keep the binary labels.
    """

    max_examples: int = 50_000
    max_features: int = 8_192
    max_cells: int = 4_000_000
    l1: float = 0.5
    derived_grades: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with one weight per feature hash and thresholds between consecutive grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's expected severity, median grade and probability of a grade above 0."""
        scores = _vectorize(texts, self.features).times(self.weights, len(texts))
        exceedance_probs = exceedance_probabilities(scores[:, None], self.thresholds)
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0, axis=1)
        columns = {
            "expected_severity": grade_probs @ self.grades,
            "grade": self.grades[(exceedance_probs >= 0.5).sum(axis=1)],
            "p_toxic": grade_probs @ (self.grades > 0),
        }
        return pa.record_batch(columns).to_struct_array()


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for words and their prefixes, which match inflected forms."""
    words = tokenize(texts).words()
    rows, hashes = [words.row], [words.hashes()]
    for length in STEM_LENGTHS:
        words = words.take(words.end - words.start > length)
        rows.append(words.row)
        hashes.append(~words.hashes(length))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _vectorize(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Encode texts as a sparse matrix of ``log2(1 + count)`` per feature, sorted by row."""
    vocabulary = pd.Index(features)
    n_columns = max(len(features), 1)
    flat_indices = [np.zeros(0, np.int64)]
    for chunk_start, chunk in chunk_texts(texts):
        row, hashes = _extract_features(chunk)
        column = vocabulary.get_indexer(hashes)
        flat_indices.append(((row + chunk_start) * n_columns + column)[column >= 0])
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return SparseRows(
        unique_indices // n_columns, unique_indices % n_columns, np.log2(1 + counts)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per feature: document frequency, total and toxic-text occurrences."""
    for batch in batches:
        is_toxic = batch["grade"].to_numpy() > 0
        for chunk_start, chunk in chunk_texts(batch["text"]):
            row, hashes = _extract_features(chunk)
            column, features = pd.factorize(hashes)
            distinct_per_text = pd.unique(column * len(chunk) + row) // len(chunk)
            index_arrays = (
                distinct_per_text,
                column,
                column[is_toxic[row + chunk_start]],
            )
            counts = (
                np.bincount(indices, minlength=len(features))
                for indices in index_arrays
            )
            yield pa.record_batch(
                [features, *counts], ["feature", "n_texts", "n", "n_toxic"]
            )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them so each counts once, with its highest grade."""
    grades_by_doc = labels.where(col(grade_col) >= 0).groupBy("doc_id")
    grades_by_doc = grades_by_doc.agg(F.max(grade_col).cast("long").alias("grade"))
    matched_df = grades_by_doc.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    labelled_df = texts_df.join(
        broadcast(stored(sampled_labels_df, "toxicity-labels")), "doc_id"
    )
    return stored(
        labelled_df.groupBy("text").agg(F.max("grade").alias("grade")),
        "toxicity-sample",
    )


def _select_toxic_features(
    sample_df: DataFrame, training: TrainingSettings
) -> np.ndarray:
    """Select features significantly more frequent in toxic text, by descending G-test statistic.

    Frequencies are per byte, so a chance occurrence in a long clean text barely penalises a
    feature, while every occurrence in a short toxic text counts in its favour.
    """
    text_bytes = octet_length("text")
    byte_totals = sample_df.agg(
        F.sum(text_bytes), F.sum(when(col("grade") > 0, text_bytes))
    ).first()
    total_bytes, toxic_bytes = (n_bytes or 0 for n_bytes in byte_totals)
    if not 0 < toxic_bytes < total_bytes:
        return np.zeros(0, np.int64)
    partial_df = sample_df.mapInArrow(
        _count_features, "feature long, n_texts long, n long, n_toxic long"
    )
    counts_df = partial_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in partial_df.columns[1:])
    )

    def log_likelihood_ratio(n_toxic: Column, n: Column) -> Column:
        classes = (n_toxic, toxic_bytes / total_bytes), (
            n - n_toxic,
            1 - toxic_bytes / total_bytes,
        )
        return sum(
            zeroifnull(observed * log(try_divide(observed, n * p)))
            for observed, p in classes
        )

    n, n_toxic = col("n"), col("n_toxic")
    g_statistic = 2 * (
        log_likelihood_ratio(n_toxic, n)
        + log_likelihood_ratio(toxic_bytes - n_toxic, total_bytes - n)
    )
    has_min_lift = n_toxic / toxic_bytes >= MIN_LIFT * (n - n_toxic) / (
        total_bytes - toxic_bytes
    )
    significant_df = counts_df.where(
        has_min_lift & (g_statistic >= MIN_G_STATISTIC) & (col("n_texts") >= MIN_TEXTS)
    )
    top_features = (
        significant_df.orderBy(g_statistic.desc(), "feature")
        .limit(training.max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy()[
        np.cumsum(top_features["n_texts"].to_numpy()) <= training.max_cells
    ]


def _collect_sparse_features(
    sample_df: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    @arrow_udf("array<struct<column: long, value: double>>")
    def encode(texts: pa.Array) -> pa.Array:
        matrix = _vectorize(texts, features)
        entries = pa.StructArray.from_arrays(matrix[1:], ["column", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(matrix.row, range(len(texts) + 1)), entries
        )

    encoded_df = sample_df.select(
        xxhash64("text").alias("order"), "grade", encode("text").alias("x")
    )
    table = encoded_df.toArrow().sort_by("order")
    vectors = table["x"].combine_chunks()
    columns = pc.list_parent_indices(vectors), *vectors.flatten().flatten()
    return (
        SparseRows(*(column.to_numpy() for column in columns)),
        table["grade"].to_numpy(),
    )


def _bucketize_abuse_scores(
    scores: np.ndarray, is_toxic: np.ndarray, n_grades: int
) -> np.ndarray:
    """Assign grade 0 to clean examples and grade toxic ones by abuse score quantile."""
    bin_edges = np.quantile(scores[is_toxic], np.arange(1, n_grades) / n_grades)
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    training: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents. In ``grade_col``, 0 is clean and higher is worse.

    Null and negative grades are ignored. If an id or text has several grades, the highest is used.
    With only one distinct grade, the model always predicts it; with none, it always predicts clean.
    """
    sample_df = _sample_training_texts(docs, labels, grade_col, training.max_examples)
    features = _select_toxic_features(sample_df, training)
    matrix, observed_grades = _collect_sparse_features(sample_df, features)
    grades, ranks = np.unique(observed_grades, return_inverse=True)
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int64)
        return ToxicityModel(features[:0], np.zeros(0), np.zeros(0), constant_grade)

    weights, thresholds = fit_ordinal(matrix, ranks, len(features), training.l1)
    if grades.tolist() == [0, 1] and training.derived_grades > 1:
        matrix = SparseRows(*(field[weights[matrix.column] > 0] for field in matrix))
        refined_grades = _bucketize_abuse_scores(
            matrix.times(weights, len(ranks)),
            observed_grades > 0,
            training.derived_grades,
        )
        grades, ranks = np.unique(refined_grades, return_inverse=True)
        weights, thresholds = fit_ordinal(matrix, ranks, len(features), training.l1)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], thresholds, grades
    )


def _predict_toxicity(model: ToxicityModel) -> Column:
    @arrow_udf("expected_severity double, grade long, p_toxic double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict("text")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, median ``grade``, ``p_toxic`` and ``toxic`` per row.

    A text is toxic if its probability of a grade above 0 exceeds ``cutoff``. Null or empty texts
    get the lowest possible score. Each row is scored independently on its full text, regardless
    of its id.
    """
    scored_df = docs.select("doc_id", _predict_toxicity(model).alias("score")).select(
        "doc_id", "score.*"
    )
    return scored_df.withColumn("toxic", col("p_toxic") > cutoff)


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5) -> DataFrame:
    """Drop rows that ``score_toxicity`` flags as toxic, keeping all columns. Requires no shuffle."""
    return docs.where(_predict_toxicity(model).p_toxic <= cutoff)

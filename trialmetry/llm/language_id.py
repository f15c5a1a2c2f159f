"""Word-level language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word found in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, at the highest order that has a
match. Each text is assigned the language with the highest mean word score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
)

from trialmetry.llm.frames import stored
from trialmetry.llm.tokens import (
    Tokens,
    chunk_texts,
    code_points,
    expand_counts,
    hash_spans,
    tokenize,
)
from trialmetry.sources.local import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# Whole words are level 0 of the model, and n-grams are level n.
WORD_LEVEL = 0
# Each task aggregates and flushes its counts once it has buffered this many rows.
_MAX_BUFFERED_ROWS = 400_000
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and per-level arrays of feature hash, language index and gain.

    The arrays are sorted by hash. Gain is the log frequency minus the unseen-feature baseline.
    """

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _pad_words(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-padded words and the offsets of those spaces."""
    lengths = words.end - words.start
    space_offsets = np.append(0, np.cumsum(lengths + 1))
    word_idx, char_idx = expand_counts(lengths)
    codes = np.full(space_offsets[-1] + 1, _SPACE, np.uint32)
    codes[space_offsets[word_idx] + 1 + char_idx] = words.codes[
        words.start[word_idx] + char_idx
    ]
    return codes, space_offsets


def _extract_features(
    codes: np.ndarray, left_spaces: np.ndarray, right_spaces: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash at ``level``, for words between the given spaces."""
    if level == WORD_LEVEL:
        return np.arange(len(left_spaces)), hash_spans(
            codes, left_spaces + 1, right_spaces
        ).view(np.int64)
    # Exclude the padding from unigrams, since a space alone carries no signal.
    first, last = (
        (left_spaces + 1, right_spaces - 1)
        if level == 1
        else (left_spaces, right_spaces)
    )
    word_idx, offset = expand_counts(np.maximum(last - first + 2 - level, 0))
    start = first[word_idx] + offset
    return word_idx, hash_spans(codes, start, start + level).view(np.int64)


def _distinct_words(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's row index and word id, followed by the padded distinct words."""
    words = tokenize(texts).words()
    word_ids, unique_hashes = pd.factorize(words.hashes())
    representative_idx = np.empty(len(unique_hashes), np.intp)
    representative_idx[word_ids] = np.arange(len(word_ids))
    return words.row, word_ids, *_pad_words(words.take(representative_idx))


def _sum_by_key(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the last column grouped by the other columns, using a bounded buffer."""

    def aggregate_buffer(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        *key_cols, count_col = column_names = buffer[0].column_names
        groups = pa.concat_tables(buffer).group_by(key_cols, use_threads=False)
        return (
            groups.aggregate([(count_col, "sum")])
            .rename_columns(column_names)
            .to_batches()
        )

    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        if (n_rows := n_rows + len(table)) >= _MAX_BUFFERED_ROWS:
            yield from aggregate_buffer(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield from aggregate_buffer(buffer)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for _, texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                _, word_ids, codes, _ = _distinct_words(texts)
                words = pa.array(
                    codes.tobytes().decode("utf-32-le").split(), pa.string()
                )
                languages = pa.repeat(language, len(words))
                yield pa.table(
                    {"lang": languages, "word": words, "n": np.bincount(word_ids)}
                )


def _count_features(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.Table]:
    for batch in batches:
        codes = code_points(" ".join(["", *batch["word"].to_pylist(), ""]))
        space_offsets = np.flatnonzero(codes == _SPACE)
        for level in range(max_order + 1):
            word_idx, hashes = _extract_features(
                codes, space_offsets[:-1], space_offsets[1:], level
            )
            language_ids = batch["language"].take(word_idx)
            counts = batch["n"].take(word_idx)
            levels = np.full(len(word_idx), level)
            yield pa.table(
                {
                    "language": language_ids,
                    "level": levels,
                    "feature": hashes,
                    "n": counts,
                }
            )


def _select_top_features(counts: DataFrame, max_features: int) -> DataFrame:
    """Return up to ``max_features`` features per language and level, with their log ``frequency``.

    The cutoff is derived from a histogram of the counts, which avoids sorting the vocabulary.
    """
    window = Window.partitionBy("language", "level")
    histogram = counts.groupBy("language", "level", "n").count()
    histogram = histogram.withColumns(
        {
            "as_common": F.sum("count").over(window.orderBy(desc("n"))),
            "total": F.sum(col("count") * col("n")).over(window),
        }
    )
    within_limit = histogram.where(col("as_common") <= max_features)
    cutoffs = within_limit.groupBy("language", "level", "total").agg(
        F.min("n").alias("least")
    )
    # Safe to broadcast: there is only one cutoff per language and level.
    features = counts.join(
        broadcast(stored(cutoffs, "cut-offs")), ["language", "level"]
    )
    log_freq = log(col("n") / col("total")).alias("frequency")
    features = features.where(col("n") >= col("least"))
    return features.select("level", "feature", "language", log_freq)


def fit_language_model(
    docs: DataFrame, max_order: int = 5, max_entries: int = 1_000_000
) -> LanguageModel:
    """Fit a model on the words and n-grams (up to ``max_order`` characters) of rows with a ``lang``.

    The model keeps at most ``max_entries`` of the most frequent features, split evenly across
    languages and levels. Input rows are not deduplicated.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", "text")
    word_counts = labelled.mapInArrow(
        lambda batches: _sum_by_key(_count_words(batches)),
        "lang string, word string, n long",
    )
    word_counts = stored(
        word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts"
    )
    language_rows = collect_bounded(
        word_counts.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in language_rows)
    if not languages:
        return LanguageModel([], [])

    language_id = (array_position(lit(languages), col("lang")) - 1).cast("short")
    count_features = partial(_count_features, max_order=max_order)
    counts = word_counts.select(language_id.alias("language"), "word", "n").mapInArrow(
        lambda batches: _sum_by_key(count_features(batches)),
        "language short, level long, feature long, n long",
    )
    counts = counts.groupBy("language", "level", "feature").agg(F.sum("n").alias("n"))
    max_features = max_entries // (len(languages) * (max_order + 1))
    top_features = _select_top_features(
        stored(counts, "feature-counts"), max_features
    ).toArrow()
    top_features = top_features.sort_by(
        [("feature", "ascending"), ("language", "ascending")]
    )
    feature_levels, hashes, language_ids, log_freqs = (
        column.to_numpy() for column in top_features.columns
    )

    def build_level(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Smoothing: a feature unseen in a language gets half the frequency of the rarest one retained.
        unseen_log_freq = log_freqs[mask].min(initial=0) - np.log(2)
        return (
            hashes[mask],
            language_ids[mask],
            (log_freqs[mask] - unseen_log_freq).astype(np.float32),
        )

    return LanguageModel(
        languages, [build_level(feature_levels == n) for n in range(max_order + 1)]
    )


def _score_words(
    codes: np.ndarray, space_offsets: np.ndarray, levels: list, n_languages: int
) -> np.ndarray:
    """Return per-language scores for each padded word, from the first backoff level with a match."""
    scores = np.zeros((len(space_offsets) - 1, n_languages))
    unscored = np.arange(len(scores))
    for level in (WORD_LEVEL, *range(len(levels) - 1, 0, -1)):
        vocab_hashes, language_ids, gains = levels[level]
        word_idx, hashes = _extract_features(
            codes, space_offsets[unscored], space_offsets[unscored + 1], level
        )
        first_match = np.searchsorted(vocab_hashes, hashes)
        n_entries = np.searchsorted(vocab_hashes, hashes, "right") - first_match
        feature_idx, offset = expand_counts(n_entries)
        entry_idx = first_match[feature_idx] + offset
        flat_idx = word_idx[feature_idx] * n_languages + language_ids[entry_idx]
        sums = np.bincount(
            flat_idx, gains[entry_idx], len(unscored) * n_languages
        ).reshape(-1, n_languages)
        n_matched = np.bincount(word_idx[n_entries > 0], minlength=len(unscored))
        scores[unscored] = sums / np.maximum(n_matched, 1)[:, None]
        unscored = unscored[n_matched == 0]
    return scores


def _predict(texts: pa.Array, languages: list[str], levels: list) -> pa.Array:
    predicted_ids = np.full(len(texts), len(languages))
    confidence = np.zeros(len(texts))
    for chunk_start, chunk in chunk_texts(texts) if languages else ():
        row_idx, word_ids, codes, space_offsets = _distinct_words(chunk)
        scores = _score_words(codes, space_offsets, levels, len(languages))
        n_words = np.bincount(row_idx, minlength=len(chunk))
        nonempty_rows = np.flatnonzero(n_words)
        sums = np.stack(
            [np.bincount(row_idx, column[word_ids], len(chunk)) for column in scores.T],
            axis=1,
        )
        means = sums[nonempty_rows] / n_words[nonempty_rows, None]
        predicted_ids[chunk_start + nonempty_rows] = means.argmax(axis=1)
        exp_scores = np.exp(means - means.max(axis=1, keepdims=True))
        confidence[chunk_start + nonempty_rows] = 1 / exp_scores.sum(axis=1)
    predicted_labels = pa.array([*languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [predicted_labels, confidence], ["lang_pred", "score"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score is the predicted language's softmax probability over the mean word scores, from 0 to 1.
    Ties go to the first language by name. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages.
    """
    languages = model.languages
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(model.levels)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, languages, broadcast_levels.value)

    return docs.select("doc_id", predict("text").alias("guess")).select(
        "doc_id", "guess.*"
    )

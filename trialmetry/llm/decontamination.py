"""Detects benchmark items in a corpus, even when their numbers, names and units have changed.

Items and documents are normalized to templates (see ``templates``) and joined on token window
hashes. The windows of one item that match at one offset in a document form an occurrence. It counts
only if its slot bindings are consistent: repeated values stay equal, and distinct names distinct.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from trialmetry.llm.frames import (
    document_key,
    skew_safe_join,
    unique_column_name,
    stored,
)
from trialmetry.llm.templates import NAME, TYPE_MASK, WINDOW_SCHEMA, window_rows

# Caps the broadcast Bloom filter at 32 MB. A larger benchmark only raises the false positive rate.
MAX_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding that a document contains a benchmark item.

    A window spans ``window`` tokens, or the whole item if it is shorter, and needs ``min_words``
    non-slot tokens; an item with fewer is too generic to indicate contamination. Consistent windows
    must cover ``min_tokens`` of the item's tokens or a ``min_coverage`` fraction, whichever is less.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8


def _build_windows(
    df: DataFrame, row_id: Column, lengths: list[int], wanted
) -> DataFrame:
    texts = df.select(row_id.alias("id"), "text")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {WINDOW_SCHEMA}"
    return texts.mapInArrow(
        partial(window_rows, lengths=lengths, wanted=wanted), schema
    )


def _build_benchmark_windows(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    def is_longest_window(
        length: int, _: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_tokens, settings.window) == length

    items = benchmark.select("item_id", "text").distinct()
    item_key = struct("item_id", F.hash("text").alias("variant"))
    windows = _build_windows(
        items, item_key, list(range(1, settings.window + 1)), is_longest_window
    )
    n_words = size(F.filter("fillers", lambda filler: filler == 0))
    return stored(windows.filter(n_words >= settings.min_words), "benchmark-windows")


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a filter of 64-bit words. A hash's high bits pick a word; its low bits set two bits."""
    index_bits = min((4 * n_windows + 1).bit_length(), MAX_FILTER_BITS)
    mask = expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int((window >> 6) & 63))"
    )
    index = shiftrightunsigned("window", 64 - index_bits).alias("index")
    nonzero_words = windows.groupBy(index).agg(bit_or(mask).alias("bits")).toArrow()
    words = np.zeros(2**index_bits, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _find_candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return document windows that pass the benchmark's Bloom filter, applied before any shuffle."""
    n_windows, lengths = item_windows.agg(
        count("*"), collect_set(size("fillers"))
    ).first()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )

    def might_contain(_: int, hashes: np.ndarray, __: np.ndarray) -> np.ndarray:
        words = broadcast_filter.value
        word = words[(hashes >> (65 - len(words).bit_length())).view(np.int64)]
        return (word >> (hashes & 63)) & (word >> ((hashes >> 6) & 63)) & 1

    return stored(
        _build_windows(docs, document_key(), lengths, might_contain), "suspect-windows"
    )


def _find_occurrences(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Group window matches by document, item and offset, collecting covered tokens and bindings."""
    original = struct("id", "view", "n_tokens", "position", "fillers").alias("original")
    matches = skew_safe_join(
        candidates, item_windows.select("window", original), "window", spread_by="id"
    )
    filler_pairs = zip_with(
        "original.fillers",
        "fillers",
        lambda item_filler, doc_filler: struct(
            item_filler.alias("was"), doc_filler.alias("now")
        ),
    )
    tokens = matches.select(
        col("id").alias("doc"),
        col("original.id").alias("item"),
        "original.view",
        "original.n_tokens",
        "original.position",
        (col("position") - col("original.position")).alias("shift"),
        posexplode(filler_pairs).alias("offset", "slot"),
    )
    return tokens.groupBy("doc", "item", "view", "n_tokens", "shift").agg(
        collect_set(col("position") + col("offset")).alias("covered"),
        collect_set(when(col("slot.was") != 0, col("slot"))).alias("bindings"),
    )


def _bindings_are_consistent(bindings: Column) -> Column:
    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_bindings = F.filter(
        bindings, lambda slot: slot.was.bitwiseAND(TYPE_MASK) == NAME
    )
    return all_distinct(bindings.was) & all_distinct(name_bindings.now)


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    item_windows = _build_benchmark_windows(benchmark, settings)
    occurrences = _find_occurrences(
        _find_candidate_windows(docs, item_windows), item_windows
    ).filter(_bindings_are_consistent(col("bindings")))
    changed = exists("bindings", lambda slot: slot.was != slot.now).alias("changed")
    coverage_by_view = (
        occurrences.select(
            "doc", "item", "view", "n_tokens", changed, explode("covered").alias("at")
        )
        .groupBy("doc", "item", "view", "n_tokens")
        .agg(
            size(collect_set("at")).alias("n_covered"),
            F.min("changed").alias("changed"),
        )
        .withColumn("coverage", col("n_covered") / col("n_tokens"))
    )
    meets_min_tokens = col("n_covered") >= settings.min_tokens
    matches = coverage_by_view.filter(
        meets_min_tokens | (col("coverage") >= settings.min_coverage)
    )
    best_match = F.max(struct("coverage", (~col("changed")).alias("verbatim"))).alias(
        "best"
    )
    return (
        matches.groupBy("doc", "item.item_id")
        .agg(best_match)
        .select("doc", "item_id", "best.*")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``verbatim`` for each document-item match.

    ``benchmark`` has the columns item_id and text. Matching ignores case and punctuation.
    ``coverage`` is the fraction of item tokens matched; ``verbatim`` is true if no slot changed.
    """
    return _match_benchmark_items(docs, benchmark, settings).select(
        "doc.doc_id", "item_id", "coverage", "verbatim"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage match for each row.

    The match is reported as ``item_id``, ``coverage`` and ``verbatim``; ties go to the smallest id.
    Null or empty document and item texts never match. Duplicate items count once. Each row is
    evaluated on its own text, even if ids are null or duplicated.
    """
    sort_key = struct(
        (-col("coverage")).alias("rank"), "item_id", "coverage", "verbatim"
    )
    matches_by_doc = _match_benchmark_items(docs, benchmark, settings).groupBy("doc")
    matches_by_doc = matches_by_doc.agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    doc_keys = docs.select(document_key().alias("doc"))
    return doc_keys.join(matches_by_doc, "doc", "left").select(
        "doc.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        "best.verbatim",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    join_key = unique_column_name("leaked")
    contaminated_keys = _match_benchmark_items(docs, benchmark, settings).select(
        col("doc").alias(join_key)
    )
    return docs.join(
        stored(contaminated_keys, "leaked-documents"),
        document_key() == col(join_key),
        "anti",
    )

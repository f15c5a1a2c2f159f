"""Exact substring deduplication using a sharded suffix array.

Sorting every suffix of a corpus would shuffle it many times over. Instead:

1. Group windows by anchor (see ``suffixes``). A window whose anchor occurs once in the corpus is
   unique, so its bytes are never sorted.
2. Shuffle the remaining windows as excerpts, sharded by anchor so that duplicates are co-located.
   Identical excerpts would tie in suffix order, so they are deduplicated to their first occurrence
   before the shuffle. Buckets with too many distinct excerpts are split on longer shared substrings.
3. Build the suffix array and longest-previous-factor (LPF) array for each shard. A window whose
   LPF is at least the window length duplicates an earlier one.

Hashes are used only for partitioning. Every removal is based on a byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from trialmetry.llm.frames import (
    document_key,
    skew_safe_join,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)
from trialmetry.llm.suffixes import (
    MAX_LENGTH,
    count_anchor_offsets,
    find_excerpts,
    longest_previous_factors,
    suffix_array,
)
from trialmetry.llm.tokens import chunk_texts, expand_counts

SHARD_EXCERPTS = 512


def _generate_anchor_rows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_start, texts in chunk_texts(batch["content"]):
            excerpts = find_excerpts(texts, length)
            doc_id, variant = batch["doc"].take(excerpts.row + chunk_start).flatten()
            yield pa.record_batch(
                [doc_id, variant, excerpts.start, excerpts.end, excerpts.anchor_hash],
                ["doc_id", "variant", "start", "end", "anchor"],
            )


def _merged(runs_df: DataFrame) -> DataFrame:
    """Merge adjacent window runs into sorted starts and ends per document. Runs must be disjoint."""
    starts = collect_list("start")
    ends = collect_list("end")
    return runs_df.groupBy("doc").agg(
        sort_array(array_except(starts, ends)).alias("starts"),
        sort_array(array_except(ends, starts)).alias("ends"),
    )


def _find_unique_runs(texts_df: DataFrame, length: int) -> DataFrame:
    """Find runs of windows with a unique anchor. Frequent anchors are aggregated map-side."""
    id_type = texts_df.schema["doc"].dataType["doc_id"].dataType.simpleString()
    anchors_df = texts_df.mapInArrow(
        partial(_generate_anchor_rows, length=length),
        f"doc_id {id_type}, variant int, start long, end long, anchor long",
    )
    location_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "variant", "start", "end")
    )
    unique_df = (
        anchors_df.groupBy("anchor")
        .agg(count("*").alias("n"), *location_aggs)
        .filter(col("n") == 1)
    )
    runs_df = unique_df.select(struct("doc_id", "variant").alias("doc"), "start", "end")
    # A document's runs are spread across all tasks here, so partial aggregation would not help.
    return _merged(runs_df.repartition("doc"))


def _generate_excerpt_rows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts outside each text's unique runs, deduplicated within each text."""
    for batch in batches:
        for chunk_start, texts in chunk_texts(batch["content"]):
            runs, docs = find_excerpts(texts, length), batch.slice(
                chunk_start, len(texts)
            )
            row_offsets = pc.list_parent_indices(docs["starts"]).to_numpy() << 32
            n_started, n_ended = (
                np.searchsorted(
                    row_offsets + docs[bound].flatten().to_numpy(),
                    (runs.row << 32) + runs.start,
                    "right",
                )
                for bound in ("starts", "ends")
            )
            distinct = {}
            for row, start, end, anchor_pos, anchor_hash in np.stack(runs, axis=1)[
                n_started == n_ended
            ]:
                excerpt = texts[row][start : end + length - 1]
                distinct.setdefault(
                    (row, excerpt), [start, anchor_pos - start, anchor_hash, 0]
                )[-1] += 1
            if distinct:
                rows, excerpts = zip(*distinct)
                numeric_columns = np.array(list(distinct.values())).T
                yield pa.record_batch(
                    [
                        docs["doc"].take(np.array(rows)),
                        pa.array(excerpts),
                        *numeric_columns,
                    ],
                    ["doc", "excerpt", "start", "lead", "bucket", "n_copies"],
                )


def _find_candidate_excerpts(
    texts_df: DataFrame, unique_df: DataFrame, length: int
) -> DataFrame:
    """Find excerpts that may be duplicated. ``lead`` is the anchor offset in the first window."""
    n_windows = (F.length("content") - length + 1).cast("long")
    is_fully_unique = (get("starts", 0) == 0) & (get("ends", 0) == n_windows)
    candidates_df = texts_df.filter(n_windows > 0).join(unique_df, "doc", "left")
    return candidates_df.filter(~coalesce(is_fully_unique, lit(False))).mapInArrow(
        partial(_generate_excerpt_rows, length=length),
        f"doc {texts_df.schema['doc'].dataType.simpleString()}, excerpt binary, "
        "start long, lead long, bucket long, n_copies long",
    )


def _deduplicate_excerpts(excerpts_df: DataFrame) -> DataFrame:
    deduped_df = excerpts_df.groupBy("bucket", "lead", "excerpt").agg(
        F.min(struct("doc", "start")).alias("first"),
        F.sum("n_copies").alias("n_copies"),
    )
    return stored(
        deduped_df.select("bucket", "lead", "excerpt", "first.*", "n_copies"),
        "excerpts",
    )


def _split_into_bands(excerpts_df: DataFrame, length: int, width: int) -> DataFrame:
    """Split excerpts into bands of ``width`` anchor offsets, keyed by their common substring."""
    lead, band = col("lead"), col("band")
    last_lead = lead - (F.length("excerpt") - length)
    bands = sequence(floor(last_lead / width), floor(lead / width))
    max_lead = least(lead, (band + 1) * width - 1)
    min_lead = greatest(last_lead, band * width)
    common_substring = substring("excerpt", lead - band * width + 1, length - width + 1)
    return excerpts_df.withColumn("band", explode(bands)).select(
        xxhash64(band, common_substring).alias("bucket"),
        max_lead.alias("lead"),
        substring("excerpt", lead - max_lead + 1, max_lead - min_lead + length).alias(
            "excerpt"
        ),
        "doc",
        (col("start") + lead - max_lead).alias("start"),
        "n_copies",
    )


def _split_oversized_buckets(
    excerpts_df: DataFrame, length: int, max_bucket: int
) -> DataFrame:
    """Deduplicate excerpts and split buckets until none has more than ``max_bucket`` excerpts.

    Two splits always suffice: the second produces single windows, which are then deduplicated.
    """
    completed_dfs = []
    pending_df = _deduplicate_excerpts(excerpts_df)
    for width in (math.isqrt(count_anchor_offsets(length)), 1):
        oversized_df = (
            pending_df.groupBy("bucket").count().filter(col("count") > max_bucket)
        )
        oversized_df = stored(oversized_df, "crowded-buckets")
        if oversized_df.isEmpty():
            break
        joined_df = skew_safe_join(
            pending_df,
            oversized_df,
            "bucket",
            "excerpt",
            "left",
            key_counts=oversized_df,
        )
        completed_dfs.append(joined_df.filter(col("count").isNull()).drop("count"))
        pending_df = _deduplicate_excerpts(
            _split_into_bands(joined_df.filter(col("count").isNotNull()), length, width)
        )
    return reduce(DataFrame.unionByName, completed_dfs, pending_df)


def _find_retained_runs(shard: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Find a shard's runs of unique windows, including first occurrences if ``keep_first``."""
    sort_keys = [(name, "ascending") for name in ("doc.doc_id", "doc.variant", "start")]
    shard = shard.take(
        pc.sort_indices(shard.flatten(), sort_keys, null_placement="at_start")
    )
    excerpt_idx, offset = expand_counts(
        pc.binary_length(shard["excerpt"]).to_numpy() - length + 1
    )
    keep_mask = (
        np.full(len(excerpt_idx), True)
        if keep_first
        else (shard["n_copies"].to_numpy() == 1)[excerpt_idx]
    )

    _, bucket_idx, bucket_sizes = np.unique(
        shard["bucket"], return_inverse=True, return_counts=True
    )
    shares_bucket = bucket_sizes[bucket_idx] > 1
    if shares_bucket.any():
        window_idx = np.flatnonzero(shares_bucket[excerpt_idx])
        suffix_order, lcp = suffix_array(
            shard["excerpt"].filter(shares_bucket).to_pylist(), length
        )
        lpf, match_pos = longest_previous_factors(suffix_order, lcp, length)
        keep_mask[window_idx[lpf >= length]] = False
        if not keep_first:
            keep_mask[window_idx[match_pos[lpf >= length]]] = False

    continues_run = np.append(False, keep_mask[:-1]) & keep_mask & (offset > 0)
    is_run_start = keep_mask & ~continues_run
    is_run_end = keep_mask & ~np.append(continues_run[1:], False)
    positions = shard["start"].to_numpy()[excerpt_idx] + offset
    docs = shard["doc"].take(excerpt_idx[is_run_start])
    return pa.table(
        {
            "doc": docs,
            "start": positions[is_run_start],
            "end": positions[is_run_end] + 1,
        }
    )


def _find_retained_runs_by_shard(
    excerpts_df: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    def process_shard(shard: pa.Table) -> pa.Table:
        return _find_retained_runs(shard, length, keep_first)

    min_shards = 8 * get_shuffle_partitions(excerpts_df.sparkSession)
    n_shards = max(math.ceil(excerpts_df.count() / SHARD_EXCERPTS), min_shards)
    shards = excerpts_df.withColumn("shard", pmod("bucket", lit(n_shards))).groupBy(
        "shard"
    )
    doc_type = excerpts_df.schema["doc"].dataType.simpleString()
    return shards.applyInArrow(process_shard, f"doc {doc_type}, start long, end long")


def _removed_spans(length: int) -> Column:
    """Return the maximal byte spans covered by windows outside the ``starts``/``ends`` runs."""
    n_bytes = F.length("content").cast("long")
    zero = lit(0).cast("long")

    def to_retained_span(start: Column, end: Column) -> Column:
        return struct(
            when(start == 0, zero).otherwise(start + length - 1).alias("start"),
            when(end == n_bytes - length + 1, n_bytes).otherwise(end).alias("end"),
        )

    empty_array = array().cast("array<long>")
    retained_spans = zip_with(
        coalesce("starts", empty_array), coalesce("ends", empty_array), to_retained_span
    )
    retained_spans = F.filter(retained_spans, lambda span: span.start < span.end)
    gaps = zip_with(
        array_prepend(retained_spans.end, zero),
        array_append(retained_spans.start, n_bytes),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap.end - gap.start >= length)


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(content: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[bound] for span in doc_spans for bound in ("start", "end")),
            len(content),
        ]
        return b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    pairs = zip(contents, spans.to_pylist())
    return pa.array(
        (strip_spans(text.as_py() or b"", doc_spans) for text, doc_spans in pairs),
        pa.binary(),
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, keep_first: bool = True, max_bucket: int = 1024
) -> DataFrame:
    """Remove repeated substrings from each document's UTF-8 text.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and ``kept_bytes`` for each row.

    A byte is removed if it lies in a ``length``-byte substring that also occurs earlier, in the
    same text or in one with a smaller id. If ``keep_first`` is false, the first occurrence is
    removed too. Substrings are matched against the original input and never cross text boundaries.
    Spans are maximal, zero-based, end-exclusive byte ranges. They can split a multi-byte character,
    so decode ``kept_bytes`` with ``make_valid_utf8``. ``max_bucket`` limits memory use per task
    and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Null ids sort
    first. Rows with the same id and text are duplicates, but neither counts as the later occurrence.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"The length must be between 1 and {MAX_LENGTH} bytes.")
    content = text_or_empty().cast("binary")
    texts_df = docs.select(document_key().alias("doc"), content.alias("content"))
    unique_df = stored(_find_unique_runs(texts_df, length), "unique-windows")
    excerpts_df = _split_oversized_buckets(
        _find_candidate_excerpts(texts_df, unique_df, length), length, max_bucket
    )

    unique_runs_df = unique_df.select(
        "doc", inline(arrays_zip("starts", "ends")).alias("start", "end")
    )
    runs_df = unique_runs_df.unionByName(
        _find_retained_runs_by_shard(excerpts_df, length, keep_first)
    )
    annotated_df = texts_df.join(
        stored(_merged(runs_df), "surviving-windows"), "doc", "left"
    )
    annotated_df = annotated_df.select(
        "doc.doc_id", "content", _removed_spans(length).alias("spans")
    )

    # Only send texts with spans to remove to the Python UDF.
    has_spans = size("spans") > 0
    deduped_content = arrow_udf(_remove_spans, "binary")(
        when(has_spans, col("content")), "spans"
    )
    return annotated_df.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        when(has_spans, deduped_content).otherwise(col("content")).alias("kept_bytes"),
    )

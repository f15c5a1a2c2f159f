"""Clusters near-duplicates with MinHash LSH, using star-graph rather than all-pairs comparisons.

Each member of a bucket is compared with the bucket's centre, so a cluster of a million duplicates
costs about a million comparisons. Every edge is verified against the full shingle sets.

Members can be similar to each other but not to their centre. To avoid missing those edges, buckets
that still span multiple components are resolved exactly. Their members are re-bucketed by their
rarest shingles, of which similar sets must share one (prefix and positional filtering, Xiao et al.,
2008). This prunes documents that only share a passage, and further star passes resolve the rest.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from trialmetry.llm.bloom import BloomFilter
from trialmetry.llm.components import connected_components, with_root
from trialmetry.llm.frames import skew_safe_join, unique_column_name, stored
from trialmetry.llm.minhash import Banding, to_arrow_lists, shingle_sets

# Each pass multiplies the number of centres per unresolved bucket by this factor, up to MAX_CENTRES.
# Within that limit, Spark selects each bucket's top centres before the shuffle.
CENTRE_GROWTH = 128
MAX_CENTRES = 1000


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check in integer arithmetic if sets sharing ``overlap`` elements meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (denominator + numerator)
        >= (size_a.cast("long") + size_b) * numerator
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest id as ``centre``."""
    valid_sketches = sketches.filter(col("doc_id").isNotNull())
    entries = valid_sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("count")
    )
    buckets = stored(buckets.filter(col("count") > 1), "shared-buckets")
    # Most documents are in singleton buckets; the Bloom filter avoids shuffling them again.
    entries = BloomFilter.of(buckets, "bucket").possible_hits(entries)
    members = skew_safe_join(
        entries, buckets.drop("count"), "bucket", "doc_id", key_counts=buckets
    )
    return stored(members, "bucket-members")


def _group_centres_by_member(pairs: DataFrame) -> DataFrame:
    """Collect the set of ``centres`` for each document. A centre's own set includes itself."""
    return pairs.groupBy("doc_id").agg(collect_set("centre").alias("centres"))


def _confirmed(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges to ``centres`` that meet the Jaccard threshold; ``same`` flags identical sets."""
    centres = sets.filter(array_contains("centres", col("doc_id")))
    centres = centres.select(
        col("doc_id").alias("centre"), col("shingles").alias("others")
    )
    members = sets.select("doc_id", explode("centres").alias("centre"), "shingles")
    pairs = skew_safe_join(
        members.filter(col("doc_id") != col("centre")), centres, "centre", "doc_id"
    )
    overlap = F.size(array_intersect("shingles", "others"))
    edges = pairs.filter(
        _meets_jaccard_threshold(
            overlap, F.size("shingles"), F.size("others"), threshold
        )
    )
    is_identical = col("shingles") == col("others")
    return stored(edges.select("doc_id", "centre", is_identical.alias("same")), "links")


def _spans_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket ``agg_exprs``."""
    members = with_root(members, labels, "doc_id", "component", spread_by="bucket")
    buckets = (
        members.groupBy("bucket")
        .agg(_spans_multiple_components(), *agg_exprs)
        .filter("mixed")
        .drop("mixed")
    )
    return skew_safe_join(
        members, stored(buckets, "unsettled-buckets"), "bucket", spread_by="doc_id"
    )


def _build_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket documents by each shingle that could be the rarest they share with another component.

    ``overlap`` is an upper bound on the intersection size: that shingle plus all more frequent ones.
    """
    with_size = sets.withColumn("size", F.size("shingles"))
    shingles = with_size.select(
        "doc_id", "component", "size", explode("shingles").alias("bucket")
    )
    shared_shingles = (
        shingles.groupBy("bucket")
        .agg(_spans_multiple_components(), count("*").alias("count"))
        .filter("mixed")
    )
    shared_shingles = stored(shared_shingles.drop("mixed"), "foreign-shingles")
    postings = skew_safe_join(
        shingles,
        shared_shingles,
        "bucket",
        spread_by="doc_id",
        key_counts=shared_shingles,
    )
    overlap = F.rank().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    )
    ranked = postings.select("bucket", "doc_id", "size", overlap.alias("overlap"))
    in_prefix = _meets_jaccard_threshold(
        col("overlap"), col("size"), col("overlap"), threshold
    )
    return stored(ranked.filter(in_prefix), "prefix-buckets")


def _prune_candidates(
    members: DataFrame, labels: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members that could still connect two components, flagging those ``outside`` the main one."""
    size, overlap = col("size"), col("overlap")
    # The smaller set of a matching pair must have enough overlap to match a set of its own size.
    has_candidate = F.max(
        _meets_jaccard_threshold(overlap, size, size, threshold)
    ).alias("promising")
    # A majority component's hash is the bucket's median, which a small quantile sketch can find.
    component_hash = shiftright(xxhash64("component"), 12)
    median_hash = percentile_approx(component_hash, 0.5, 20).alias("main")
    df = _find_unresolved_members(
        members, labels, F.min(size).alias("least_size"), has_candidate, median_hash
    )
    df = df.filter(
        col("promising")
        & _meets_jaccard_threshold(overlap, size, col("least_size"), threshold)
    )
    df = df.withColumn("outside", component_hash != col("main"))
    return stored(df.drop("least_size", "promising", "main"), "hopeful-members")


def _select_next_centres(members: DataFrame, n_centres: int) -> DataFrame:
    """Select up to ``n_centres`` members of each bucket as centres.

    A single centre is the most representative member, which merges a cluster at one comparison per
    variant. Multiple centres come from outside the main component, where every new edge has an endpoint.
    """
    if n_centres > 1:
        members = members.filter("outside")
    overlap_ratio = col("overlap") / col("size")
    rank = row_number().over(
        Window.partitionBy("bucket").orderBy(overlap_ratio.desc(), "doc_id")
    )
    top_members = members.withColumn("turn", rank).filter(col("turn") <= n_centres)
    centre = struct("doc_id", "component", "size", "overlap")
    return stored(top_members.select("bucket", centre.alias("hub")), "centres")


def _merge_components(
    members: DataFrame, sets: DataFrame, labels: DataFrame, threshold: Fraction
) -> DataFrame:
    """Update ``labels`` with additional star passes until no bucket can merge two components."""
    unresolved_docs = (
        _find_unresolved_members(members, labels)
        .select("doc_id", "component")
        .distinct()
    )
    unresolved_docs = stored(unresolved_docs, "unsettled-documents")
    if unresolved_docs.isEmpty():
        return labels
    sets = stored(
        sets.drop("centres").join(unresolved_docs, "doc_id"), "unsettled-sets"
    )
    members = _build_prefix_buckets(sets, threshold)
    n_centres = 1
    centre = col("hub")
    while (
        not (members := _prune_candidates(members, labels, threshold))
        .filter("outside")
        .isEmpty()
    ):
        centres = _select_next_centres(members, n_centres)
        n_centres = min(n_centres * CENTRE_GROWTH, MAX_CENTRES)
        pairs = skew_safe_join(members, centres, "bucket", spread_by="doc_id").filter(
            (col("component") != centre.component)
            & _meets_jaccard_threshold(
                least("overlap", centre.overlap), col("size"), centre["size"], threshold
            )
        )
        endpoints = explode(array("doc_id", centre.doc_id)).alias("doc_id")
        centres_by_doc = _group_centres_by_member(
            pairs.select(endpoints, centre.doc_id.alias("centre"))
        )
        edges = _confirmed(
            stored(sets.join(centres_by_doc, "doc_id"), "stars"), threshold
        )
        labels = connected_components(edges.select("doc_id", "centre"), labels)
        members = members.join(
            centres.select("bucket", "hub.doc_id"), ["bucket", "doc_id"], "anti"
        )
    return labels


def _sketch_and_label(
    docs: DataFrame, shingle_words: int, threshold: float, banding: Banding
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch and the component labels of the duplicates to drop."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must be in (0, 1].")
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)

    @arrow_udf("n_shingles long, buckets array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return banding.sketch(texts, shingle_words)

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_arrow_lists(list(shingle_sets(texts, shingle_words)))

    texts = docs.select("doc_id", "text")
    sketches = texts.select("doc_id", sketch("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    sketches = stored(sketches, "sketches")
    members = _find_candidate_buckets(sketches)
    candidates = texts.join(_group_centres_by_member(members), "doc_id")
    sets = stored(
        candidates.withColumn("shingles", compute_shingles("text")).drop("text"),
        "shingle-sets",
    )

    edges = _confirmed(sets, threshold_fraction)
    labels = connected_components(edges.select("doc_id", "centre"))
    non_centres = members.filter(col("doc_id") != col("centre")).drop("centre")
    # Skip documents with the same shingle set as one with a smaller id, since they add no new edges.
    distinct_members = non_centres.join(
        edges.filter("same").select("doc_id"), "doc_id", "anti"
    )
    return sketches, _merge_components(
        distinct_members, sets, labels, threshold_fraction
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace with A-Z lowercased. Two documents are connected if the Jaccard
    similarity of their shingle sets (``shingle_words`` words per shingle) is at least ``threshold``.
    Each component is identified by its smallest id, which is the document kept. Lower thresholds
    need a ``banding`` with fewer rows.

    A text shorter than ``shingle_words`` is a single shingle. Rows with no words, a null text or a
    null id never match and are always kept. Rows with the same id belong to the same component.
    """
    sketches, labels = _sketch_and_label(docs, shingle_words, threshold, banding)
    return sketches.join(labels, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all input columns."""
    _, labels = _sketch_and_label(docs, shingle_words, threshold, banding)
    duplicate_id_col = unique_column_name("copy")
    duplicates = labels.select(col("node").alias(duplicate_id_col))
    return docs.join(duplicates, col("doc_id") == col(duplicate_id_col), "anti")

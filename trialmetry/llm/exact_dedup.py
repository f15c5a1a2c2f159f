"""Exact text deduplication in pure Spark SQL, using an extendible hash index on shared storage.

A text's key is a prefix of its SHA-256 digest. The directory maps the first ``depth`` bits of a
key to a bucket, and doubles until no bucket exceeds its capacity. Each task owns a range of buckets,
and therefore of keys, and resolves hash collisions by chaining texts after a bytewise comparison.

Splitting a bucket cannot separate duplicates, so a key that exceeds the capacity on its own is
spread over overflow pages with their own tasks. One representative per page is then compared.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    count,
    dense_rank,
    desc,
    explode,
    first,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftright,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from trialmetry.llm.frames import (
    ascii_lower,
    document_key,
    get_shuffle_partitions,
    unique_column_name,
    stored,
    checkpoint_to_parquet,
    text_or_empty,
)
from trialmetry.sources.folders import new_scratch_path

KEY_BITS = 60
# Caps both broadcast tables, the directory and the overflow keys, at 2**22 rows.
MAX_DEPTH = 22
PARTITION_BYTES = 128 * 2**20
# Fixed overhead per entry, so that empty texts also count toward bucket capacity.
ENTRY_BYTES = 128


@dataclass(frozen=True)
class HashIndex:
    """A materialized extendible hash index.

    ``directory`` has ``2 ** depth`` rows of slot, local_depth and bucket. ``entries`` has one row per
    document: its bucket, page, key, collision chain position (link) and duplicate group on that page.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    content = ascii_lower(text_or_empty()).cast("binary")
    df = docs.select(document_key().alias("doc"), content.alias("content"))
    df = df.withColumn("digest", sha2("content", 256))
    key = conv(substring("digest", 1, KEY_BITS // 4), 16, 10).cast("long")
    return df.withColumn("key", key.bitwiseAND(-1 << (KEY_BITS - key_bits)))


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth).alias("slot")


def _grow_directory(
    key_sizes: DataFrame, capacity: int, depth: int
) -> tuple[int, DataFrame]:
    """Double a directory of ``depth`` bits, splitting only oversized buckets, until all fit."""
    directory = key_sizes.sparkSession.range(2**depth)
    directory = directory.select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while depth < MAX_DEPTH:
        slot_sizes = key_sizes.groupBy(_directory_slot(depth)).agg(
            F.sum("load").alias("load")
        )
        oversized_slots = stored(
            slot_sizes.filter(col("load") > capacity), "overfull-buckets"
        )
        if oversized_slots.isEmpty():
            break
        directory = directory.join(broadcast(oversized_slots), "slot", "left").select(
            explode(array(2 * col("slot"), 2 * col("slot") + 1)).alias("slot"),
            (col("local_depth") + col("load").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    # Adjacent slots share an unsplit bucket, which takes the first slot as its id.
    slots_per_bucket = F.pow(lit(2), depth - col("local_depth")).cast("long")
    return depth, directory.withColumn(
        "bucket", col("slot") - col("slot") % slots_per_bucket
    )


def _resolve_hash_collisions(partitioned_df: DataFrame) -> DataFrame:
    """Within each partition, number the distinct texts per key and rank their duplicates."""
    chain_window = Window.partitionBy("owner", "page", "key").orderBy("content")
    overflow_content = when(col("page") > 0, col("content"))
    chained_df = partitioned_df.withColumn(
        "link", dense_rank().over(chain_window)
    ).withColumn("content", overflow_content)

    duplicate_window = Window.partitionBy("owner", "page", "key", "link").orderBy(
        desc("doc")
    )
    unbounded_window = duplicate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = chained_df.withColumns(
        {
            "head": first("doc").over(unbounded_window),
            "n_on_page": count("*").over(unbounded_window),
            "is_head": row_number().over(duplicate_window) == 1,
        }
    )
    return ranked_df.withColumn("content", when(col("is_head"), col("content"))).drop(
        "owner"
    )


def build_index(
    docs: DataFrame,
    output_dir: str | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Index all texts into a new ``output_dir``, by default a scratch path on shared storage.

    ``bucket_bytes`` is the bucket capacity, by default a quarter of the average partition size.
    Fewer ``key_bits`` give longer collision chains. Neither affects which texts are duplicates.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "hash-index")
    keyed_df = _with_hash_key(docs, key_bits)
    entry_size = octet_length("content").cast("long") + ENTRY_BYTES
    key_sizes = stored(
        keyed_df.groupBy("key").agg(F.sum(entry_size).alias("load")), "key-loads"
    )
    (total_bytes,) = key_sizes.agg(coalesce(F.sum("load"), lit(1))).first()
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / PARTITION_BYTES)
    )
    capacity = max(
        bucket_bytes or math.ceil(total_bytes / n_partitions / 4),
        math.ceil(total_bytes / 2**MAX_DEPTH),
    )

    fits_in_bucket = col("load") <= capacity
    min_depth = max(0, math.ceil(math.log2(total_bytes / capacity)))
    depth, directory = _grow_directory(
        key_sizes.filter(fits_in_bucket), capacity, min_depth
    )
    directory = checkpoint_to_parquet(directory, f"{output_dir}/directory")
    overflow_keys = key_sizes.filter(~fits_in_bucket).select(
        "key", ceil(col("load") / capacity).alias("pages")
    )

    page = zeroifnull(1 + pmod(xxhash64("doc"), col("pages")))
    partition_id = (
        shiftright(col("bucket") * n_partitions, depth) + col("page")
    ) % n_partitions
    assigned_df = (
        keyed_df.withColumn("slot", _directory_slot(depth))
        .join(broadcast(directory), "slot", "left")
        .join(broadcast(overflow_keys), "key", "left")
        .select("bucket", page.alias("page"), "key", "doc", "digest", "content")
        .withColumn("owner", partition_id.cast("int"))
    )
    entries = _resolve_hash_collisions(
        assigned_df.repartitionById(n_partitions, "owner")
    )
    return HashIndex(
        depth, directory, checkpoint_to_parquet(entries, f"{output_dir}/buckets")
    )


def _resolve_canonical_docs(index: HashIndex) -> DataFrame:
    """Annotate each entry with the canonical document for its text, across all pages of its key."""
    entries, page = index.entries, col("page")
    content_window = Window.partitionBy("key", "content")
    representatives = entries.filter((page > 0) & col("is_head")).select(
        "key",
        "page",
        "link",
        F.max("head").over(content_window).alias("keeper"),
        F.sum("n_on_page").over(content_window).alias("group_size"),
    )
    overflow_entries = entries.filter(page > 0).join(
        representatives, ["key", "page", "link"]
    )
    bucket_entries = entries.filter(page == 0).withColumns(
        {"keeper": col("head"), "group_size": col("n_on_page")}
    )
    is_canonical = col("is_head") & (col("doc") == col("keeper"))
    return bucket_entries.unionByName(overflow_entries).withColumn("kept", is_canonical)


def exact_duplicate_groups(index: HashIndex) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per indexed row.

    Texts are compared bytewise after ASCII lowercasing; null equals empty. The row with the largest
    id is kept, and null ids sort lowest. Identical rows all count toward the group, and one is kept.
    """
    return _resolve_canonical_docs(index).select(
        "doc.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per text, as chosen by ``exact_duplicate_groups``, preserving all columns."""
    join_key = unique_column_name("doc")
    canonical_keys = (
        _resolve_canonical_docs(build_index(docs))
        .filter("kept")
        .select(col("doc").alias(join_key))
    )
    canonical_docs = docs.withColumn(join_key, document_key()).join(
        canonical_keys, join_key, "left_semi"
    )
    return canonical_docs.dropDuplicates([join_key]).drop(join_key)

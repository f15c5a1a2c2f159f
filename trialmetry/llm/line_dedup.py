"""Removes lines duplicated across documents, such as menus, licences and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
)

from trialmetry.llm.frames import (
    BLANKS,
    ascii_lower,
    document_key,
    skew_safe_join,
    stored,
    text_or_empty,
)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each normalized line that meets ``min_length``."""
    lines = docs.select(document_key().alias("doc"), _split_lines().alias("lines"))
    lines = lines.select("doc", posexplode("lines").alias("position", "line"))
    trimmed = btrim("line", lit(BLANKS))
    return lines.filter(length(trimmed) >= min_length).select(
        "doc", "position", unhex(md5(ascii_lower(trimmed))).alias("line_hash")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents, returning ``doc_id``, ``text``, ``n_lines``, ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_length`` characters that appears in at least ``min_documents`` documents is removed from
    all of them, except the one with the smallest id if ``keep_first`` is set. Duplicate detection
    uses only hashes and positions; the texts are shuffled once, for reassembly.

    A null or empty text counts as one empty line. Lines repeated only within a document are kept.
    Rows with the same id and text count as one document and get the same result. Null ids sort first.
    """
    lines = stored(_hash_lines(docs, min_length), "lines")
    duplicate_lines = (
        lines.groupBy("line_hash", "doc")
        .count()
        .groupBy("line_hash")
        .agg(
            count("*").alias("n_documents"),
            F.min("doc").alias("first_doc"),
            F.sum("count").alias("count"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    duplicate_lines = stored(duplicate_lines, "recurring-lines")
    first_docs = duplicate_lines.select("line_hash", "first_doc")
    lines_to_drop = skew_safe_join(
        lines, first_docs, "line_hash", spread_by="doc", key_counts=duplicate_lines
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(col("doc") != col("first_doc"))
    dropped_positions = lines_to_drop.groupBy("doc").agg(
        collect_list("position").alias("dropped")
    )

    annotated_docs = (
        docs.select(document_key().alias("doc"), "text")
        .join(dropped_positions, "doc", "left")
        .select(
            "doc.doc_id",
            _split_lines().alias("lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped"),
        )
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return annotated_docs.select(
        "doc_id",
        array_join(
            transform(kept_positions, lambda pos: get("lines", pos)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )

"""Queries that run the corpus operators on a directory of tables, with reference SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from trialmetry.llm.decontamination import contamination_report
from trialmetry.llm.exact_dedup import build_index, exact_duplicate_groups
from trialmetry.llm.html_extraction import extract_main_text
from trialmetry.llm.language_id import fit_language_model, identify_languages
from trialmetry.llm.line_dedup import drop_repeated_lines
from trialmetry.llm.mixing import plan_mix
from trialmetry.llm.near_dedup import near_duplicate_groups
from trialmetry.llm.substring_dedup import remove_repeated_passages
from trialmetry.llm.toxicity import fit_toxicity, score_toxicity
from trialmetry.llm.url_filter import classify_urls, create_rules_df

# Crawl policy rules as (verdict, host, path prefix). A host also matches its subdomains.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document and return line counts and a hash of what remains."""
    deduped_df = drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, {_lower_sql(r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')")} AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents, then score and classify every document."""
    docs_df = read_table(spark, sf_dir, "documents")
    return score_toxicity(
        docs_df, fit_toxicity(docs_df, read_table(spark, sf_dir, "labels"))
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return contamination_report(read_table(spark, sf_dir, "documents"), benchmark_df)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampled word count per document, cycling through source weights 5, 2 and 1."""
    plan_df = plan_mix(read_table(spark, sf_dir, "documents"))
    sampled_words = (col("size") * col("n_copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    texts_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their word bigrams."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=2
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the crawl policy."""
    classified_df = classify_urls(
        read_table(spark, sf_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return classified_df.drop("canonical_url")


URL_FILTER_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        {_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path,
    arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
    coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest id and the size of each document's exact-duplicate group."""
    groups_df = exact_duplicate_groups(
        build_index(read_table(spark, sf_dir, "documents"))
    )
    return groups_df.withColumnRenamed("digest", "text_sha256")


EXACT_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_lower_sql("coalesce(text, '')")} AS content FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY content)
"""


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and summarise each document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), keep_first=False
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )

"""Extracts the main text of web pages using wrappers inferred from each host's pages.

Pages are grouped by host into cohorts of bounded size, so a large host is spread over many tasks.
Each cohort's pages are aligned into one wrapper (see ``wrappers``), and text is extracted from its
article slots (see ``article``). Wrapper inference uses every page, with no sampling.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from trialmetry.llm.article import extract_article_texts
from trialmetry.llm.frames import skew_safe_join, stored, text_or_empty
from trialmetry.llm.markup import parse_html
from trialmetry.llm.url_filter import extract_host
from trialmetry.llm.wrappers import Term, infer_wrapper, format_wrapper

COHORT_PAGES = 64
COHORT_BYTES = 8 * 2**20


def _group_into_cohorts(pages: DataFrame, cohort_pages: int) -> GroupedData:
    """Hash-partition each host into cohorts of about ``cohort_pages`` pages, fewer for large pages."""
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    page_key = struct("page_id", "url").alias("page")
    host_pages = pages.select(extract_host().alias("host"), page_key, html)
    required_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / COHORT_BYTES
    )
    host_stats = host_pages.groupBy("host").agg(
        count("*").alias("count"), ceil(required_cohorts).alias("n_cohorts")
    )
    large_hosts = stored(host_stats.filter(col("n_cohorts") > 1), "large-hosts")
    joined_df = skew_safe_join(
        host_pages,
        large_hosts.drop("count"),
        "host",
        "page",
        "left",
        key_counts=large_hosts,
    )
    cohort_id = zeroifnull(
        pmod(xxhash64("page", octet_length("html")), col("n_cohorts"))
    )
    return joined_df.select(
        "host", cohort_id.alias("cohort"), "page.*", "html"
    ).groupBy("host", "cohort")


def _infer_cohort_wrapper(cohort: pa.Table) -> tuple[pa.Table, list[Term]]:
    """Sort the cohort for deterministic results and return it with its inferred wrapper."""
    cohort = cohort.sort_by(
        [(name, "ascending") for name in ("page_id", "url", "html")]
    )
    return cohort, infer_wrapper(
        [parse_html(html) for html in cohort["html"].to_pylist()]
    )


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each page, one line per text block.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages whose URL is null or has no host are grouped together as one host. Extraction for a
    single-page host relies on page structure alone. Duplicate rows each produce an output row.
    """

    def extract_cohort_text(cohort: pa.Table) -> pa.Table:
        cohort, terms = _infer_cohort_wrapper(cohort)
        texts = pa.array(extract_article_texts(terms), pa.string())
        return cohort.select(["page_id", "url"]).append_column("text", texts)

    id_type = pages.select("page_id").dtypes[0][1]
    schema = f"page_id {id_type}, url string, text string"
    return _group_into_cohorts(pages, cohort_pages).applyInArrow(
        extract_cohort_text, schema
    )


def infer_site_wrappers(
    pages: DataFrame, cohort_pages: int = COHORT_PAGES
) -> DataFrame:
    """Return the ``extract_main_text`` wrappers: ``host``, ``cohort``, ``n_pages``, ``pattern``."""

    def describe_wrapper(cohort: pa.Table) -> pa.Table:
        group_key = cohort.select(["host", "cohort"]).slice(0, 1)
        summary = group_key.append_column("n_pages", pa.array([len(cohort)]))
        return summary.append_column(
            "pattern", pa.array([format_wrapper(_infer_cohort_wrapper(cohort)[1])])
        )

    schema = "host string, cohort long, n_pages long, pattern string"
    return _group_into_cohorts(pages, cohort_pages).applyInArrow(
        describe_wrapper, schema
    )

"""Classifies URLs against allowlists and blocklists of any size, using only Spark SQL.

Each URL is expanded into every canonical lookup key it could match. A blocked Bloom filter built
from the lists drops nearly all non-matching keys during the scan. The remaining candidates go
through an exact hash join, which removes the false positives.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trialmetry.llm.bloom import BloomFilter
from trialmetry.llm.frames import ascii_lower, skew_safe_join, stored, text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


def _part(url_col: str, group_index: int) -> Column:
    return regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, group_index)


def extract_host(url_col: str = "url") -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return ascii_lower(_part(url_col, 1))


def canonical_url(url_col: str = "url") -> Column:
    """Normalise a URL so that equivalent URLs compare equal.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the query parameters. The result is empty if the URL is null or lacks ``://``.
    """
    host = regexp_replace(extract_host(url_col), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(regexp_replace(_part(url_col, 2), "/+", "/"), "/$", "")
    query_params = F.filter(
        split(_part(url_col, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat_ws("?", concat(host, path), query)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def _page_lookup_key() -> Column:
    # Hosts cannot contain "?", so this prefix keeps page keys from colliding with rule keys.
    return concat(lit("?"), canonical_url())


def _build_rule_lookup(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Combine the rules and blocked URLs into a normalised, deduplicated lookup table."""
    host = ascii_lower(col("host"))
    path = text_or_empty("path")
    is_valid = col("verdict").isin("allow", "block") & col("host").rlike("^[^/?#]+$")
    rule_lookup = rules.filter(is_valid & ((path == "") | path.startswith("/"))).select(
        concat(host, path).alias("entry"),
        (col("verdict") == "block").alias("blocks"),
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    )
    if blocked_urls is not None:
        blocked_pages = blocked_urls.filter(extract_host() != "")
        blocked_pages = blocked_pages.select(
            _page_lookup_key().alias("entry"), lit(True).alias("blocks")
        )
        rule_lookup = rule_lookup.unionByName(blocked_pages, allowMissingColumns=True)
    return rule_lookup.groupBy("entry", "n_labels", "path_length").agg(
        F.max("blocks").alias("blocks")
    )


def _candidate_rule_keys(rule_lookup: DataFrame) -> Column:
    """Build join keys from a URL's domain suffixes and path prefixes, at lengths the rules use."""
    distinct_sizes = rule_lookup.agg(
        collect_set("n_labels"), collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in distinct_sizes
    )
    host, path = col("host"), col("path")
    domains = transform(
        label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    prefix_lengths = F.filter(path_lengths, lambda n: n <= length(path))

    def append_path_prefixes(domain: Column) -> Column:
        return transform(prefix_lengths, lambda n: concat(domain, left(path, n)))

    return flatten(transform(array_distinct(domains), append_path_prefixes))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_entry: float = 16,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``canonical_url``.

    ``rules`` has the columns verdict (allow or block), host and path. A rule matches its host and
    all subdomains if its path is a prefix of the URL's. The longest match takes precedence, and
    block wins a tie. If no rule matches, a page is blocked if its canonical URL equals that of a
    ``url`` in ``blocked_urls``, and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. A null rule path
    is treated as empty; rules without a host or a known verdict are ignored. Each row is classified
    by its own URL, even if page IDs are null or duplicated.
    """
    rule_lookup = stored(_build_rule_lookup(rules, blocked_urls), "url-lists")
    parsed_urls = pages.select(
        struct("page_id", "url").alias("page"),
        "url",
        extract_host().alias("host"),
        _part("url", 2).alias("path"),
    )
    lookup_keys = array_append(_candidate_rule_keys(rule_lookup), _page_lookup_key())
    probes = parsed_urls.select("page", explode(lookup_keys).alias("entry"))
    candidates = BloomFilter.of(rule_lookup, "entry", bits_per_entry).possible_hits(
        probes
    )
    matches = skew_safe_join(
        candidates, rule_lookup, "entry", spread_by="page", hashed=True
    )

    rule = when(col("n_labels").isNotNull(), col("entry"))
    precedence = struct(length(rule).alias("length"), "blocks", rule.alias("rule"))
    best_matches = matches.groupBy("page").agg(F.max(precedence).alias("best"))
    return parsed_urls.join(best_matches, "page", "left").select(
        "page.page_id",
        "host",
        "path",
        "best.rule",
        when(col("best.blocks"), "block").otherwise("allow").alias("verdict"),
        canonical_url().alias("canonical_url"),
    )

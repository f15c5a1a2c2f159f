"""Tests for the shared join and tokenisation helpers."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import least, lit, nullif, spark_partition_id

from tests.compare import assert_rows_equal
from trialmetry.llm.frames import skew_safe_join
from trialmetry.llm.tokens import hash_spans, tokenize
from trialmetry.session import temporary_settings
from trialmetry.sources.local import create_local_dataframe


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_distributes_hot_key_across_partitions(spark, large_tables, how):
    skewed_df = spark.range(4_000).withColumn(
        "key", nullif(least("id", lit(3)), lit(0))
    )
    lookup_df = create_local_dataframe(
        spark, [(3, "a"), (3, "b"), (1, "c"), (None, "d")], "key long, v string"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(skewed_df, lookup_df, "key", "id", how)
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@given(
    st.lists(
        st.binary(min_size=1, max_size=20) | st.sampled_from([b"a", b"a\0"]), min_size=1
    )
)
def test_span_hashes_match_iff_spans_are_equal(spans):
    offsets = np.cumsum([0, *map(len, spans)])
    hashes = hash_spans(
        np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
    )
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


def get_token_strings(texts: list[str]) -> list[tuple[int, str]]:
    tokens = tokenize([text.encode() for text in texts])
    spans = zip(tokens.row, tokens.start, tokens.end)
    return [
        (row, "".join(map(chr, tokens.codes[start:end]))) for row, start, end in spans
    ]


@given(st.lists(st.text("aBÉ 12.,-\n", max_size=12), min_size=1, max_size=4))
def test_tokenize_matches_reference_regex(texts):
    pattern = r"[abé]+|\d+(?:[.,]\d+)*"
    expected = [
        (n, t)
        for n, text in enumerate(texts)
        for t in re.findall(pattern, text.lower())
    ]
    assert get_token_strings(texts) == expected


def test_tokenize_handles_symbols_ideographs_and_accents():
    tokens = [
        token for _, token in get_token_strings(["$1,000.50% 漢字 हिन्दी Café ́ 5kg"])
    ]
    assert tokens == ["$", "1,000.50", "%", "漢", "字", "हिन्दी", "café", "5", "kg"]

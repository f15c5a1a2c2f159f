"""Tests for line-level deduplication across documents."""

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_documents_df
from trialmetry.llm import queries
from trialmetry.llm.line_dedup import drop_repeated_lines

FOOTER = "All rights reserved"


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir), sample_dir, queries.LINE_DEDUP_SQL
    )


def test_normalisation_min_length_and_edge_case_rows(spark, large_tables):
    first_text = f"{FOOTER}\nnine char\nÉcole normale\n{FOOTER}\nünï ten ch"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, f" \t{FOOTER.upper()}\r\nnine char\nécole normale\n\nünï ten ch\n"),
        (3, FOOTER),
        (3, f"another text of the same id\n{FOOTER}"),
        (4, "said twice over\nsaid twice over"),
        (5, f"\xa0{FOOTER}"),
        (6, None),
        (7, ""),
        (8, "shared with no id"),
        (None, "shared with no id"),
    ]
    expected = [
        *[(1, first_text, 5, 0)] * 2,
        (2, "nine char\nécole normale\n\n", 6, 2),
        (3, "", 1, 1),
        (3, "another text of the same id", 2, 1),
        (4, "said twice over\nsaid twice over", 2, 0),
        (5, f"\xa0{FOOTER}", 1, 0),
        (6, "", 1, 0),
        (7, "", 1, 0),
        (8, "", 1, 1),
        (None, "shared with no id", 1, 0),
    ]
    assert_rows_equal(drop_repeated_lines(make_documents_df(spark, rows)), expected)


def test_higher_threshold_with_keep_first_disabled(spark):
    docs = make_documents_df(spark, ["a\nb", "a\nb\nb", "c\na"])
    deduped_df = drop_repeated_lines(
        docs, min_documents=3, min_length=1, keep_first=False
    )
    assert_rows_equal(deduped_df.select("text"), [("b",), ("b\nb",), ("c",)])


def test_preserves_line_order_in_long_document(spark):
    lines = [f"this is line {n}" for n in range(100_000)]
    docs = make_documents_df(spark, ["\n".join(lines[::2]), "\n".join(lines)])
    deduped_df = drop_repeated_lines(docs).filter("doc_id = 1")
    assert_rows_equal(deduped_df, [(1, "\n".join(lines[1::2]), 100_000, 50_000)])


def test_empty_input(spark):
    assert_rows_equal(drop_repeated_lines(make_documents_df(spark, [])), [])

"""Tests for benchmark contamination detection. All questions are synthetic."""

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from trialmetry.llm import queries
from trialmetry.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from trialmetry.sources.local import create_local_dataframe

TEMPLATE = (
    "{0} buys {2} {4} of flour and gives {1} exactly {3} {5} for baking. "
    "How much flour does {6} still have after {7} leaves?"
)
QUESTION = TEMPLATE.format("Tom", "Mary", 12, 5, "kg", "kg", "Tom", "Mary")


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id long, text string")
    )


def test_sample_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    sql = """SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text)))
        FROM documents d"""
    report_df = queries.decontamination(spark, sample_dir)
    assert_rows_equal(
        report_df.select("doc_id", "contaminated"), fetch_rows(sample_dir, sql)
    )


def test_template_variants_match_only_with_consistent_substitutions(
    spark, large_tables
):
    substitutions = [
        (
            "Ana Lúcia",
            "Bo",
            "1,250.5",
            "twenty-five",
            "pounds",
            "lb",
            "Ana Lúcia",
            "Bo",
        ),
        ("Ana", "Bo", 7, 7, "g", "g", "Ana", "Bo"),
        ("Ana", "Bo", 7, 3, "g", "g", "Cy", "Bo"),
        ("Ana", "Ana", 7, 3, "g", "g", "Ana", "Ana"),
        ("Ana", "Bo", 7, 3, "g", "miles", "Ana", "Bo"),
        (7, 3, "Ana", "Bo", "g", "g", 7, 3),
    ]
    texts = [
        f"{generate_text(1)}. {TEMPLATE.format(*values)} {generate_text(2)}"
        for values in substitutions
    ]
    texts += [
        QUESTION,
        QUESTION.upper().replace(" ", " | "),
        QUESTION.lower(),
        generate_text(3),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(5, QUESTION)])
    )
    variants = ((0, 1), False)
    verbatim = ((6, 7, 8), True)
    assert_rows_equal(
        leaks_df,
        [
            (doc_id, 5, 1.0, is_verbatim)
            for ids, is_verbatim in (variants, verbatim)
            for doc_id in ids
        ],
    )


def test_partial_matches_edited_text_and_short_items(spark):
    words = generate_text(4, 40).split()
    short_item = "name the longest river here"
    texts = [
        " ".join(part)
        for part in (words[5:18], words[5:17], [*words[:20], "x", *words[20:]])
    ]
    texts += [
        f"so {short_item} now",
        "name the longest river",
        "what is 3 plus 4",
        "what is 1 plus 2",
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(words)), (2, short_item), (3, "What is 1 plus 2")]
    )
    leaks_df = find_leaks(make_documents_df(spark, texts), benchmark_df).drop(
        "verbatim"
    )
    assert_rows_equal(
        leaks_df, [(0, 1, 13 / 40), (2, 1, 1.0), (3, 2, 1.0), (6, 3, 1.0)]
    )


def test_edge_case_rows(spark):
    prefix, suffix = QUESTION.split(" for ")
    contaminated_rows = [
        (1, QUESTION),
        (1, QUESTION),
        (None, f"{generate_text(5, 200_000)}\n{QUESTION}"),
    ]
    clean_rows = [
        (1, generate_text(6)),
        (2, None),
        (3, ""),
        (4, prefix[9:]),
        (5, f"for {suffix}"),
        (None, ""),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(8, QUESTION), (8, QUESTION), (7, QUESTION), (9, None), (None, "")]
    )
    docs = make_documents_df(spark, contaminated_rows + clean_rows)
    expected = [(doc_id, True, 2, 7, 1.0, True) for doc_id, _ in contaminated_rows]
    expected += [(doc_id, False, 0, None, 0.0, None) for doc_id, _ in clean_rows]
    assert_rows_equal(contamination_report(docs, benchmark_df), expected)
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df), make_documents_df(spark, clean_rows)
    )


def test_empty_documents_or_benchmark(spark):
    assert_rows_equal(
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
        ),
        [],
    )
    assert_rows_equal(
        find_leaks(make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [])),
        [],
    )

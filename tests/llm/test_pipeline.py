"""Tests for the pipeline on a corpus with known bad rows. The toxic term is a made-up word."""

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, replace_words, generate_text
from trialmetry.sources.local import create_local_dataframe

ITEM = generate_text("item", 25)
ORIGINAL = generate_text("original", 300)
CLEAN_ROWS = [(n, generate_text(n), "en", f"source{n % 3}") for n in range(60)]
EDGE_CASE_ROWS = [
    (60, None),
    (None, generate_text("no id")),
    (61, generate_text("long", 50_000), None, "source0"),
]
# Rows that each filter must remove, in stage order.
BAD_ROWS_BY_STAGE = {
    "toxicity": [
        (n, f"{generate_text(n)} zib zib", "en", "source1") for n in range(100, 120)
    ],
    "exact_dedup": [(-1, generate_text(5).upper()), (-2, ""), CLEAN_ROWS[7]],
    "near_dedup": [
        (201, replace_words(ORIGINAL, 50)),
        (202, replace_words(ORIGINAL, 9, 200)),
    ],
    "decontamination": [(300, f"{generate_text(300)} {ITEM} {generate_text(301)}")],
}
EXPECTED_RETAINED_ROWS = [*CLEAN_ROWS, *EDGE_CASE_ROWS, (200, ORIGINAL)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    label_rows = [
        (doc_id, int(doc_id >= 100)) for doc_id in [*range(40), *range(100, 115)]
    ]
    tables = {
        "documents": make_documents_df(
            spark, sum(BAD_ROWS_BY_STAGE.values(), EXPECTED_RETAINED_ROWS)
        ),
        "labels": create_local_dataframe(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(1, ITEM)], "item_id long, text string"
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{path}/{table_name}.parquet")
    return str(path)


@pytest.mark.parametrize("place", range(len(BAD_ROWS_BY_STAGE)))
def test_each_filter_removes_only_its_bad_rows(spark, folder, place):
    stage_name, stage = corpus_pipeline.STAGES[place]
    expected_rows = sum(
        list(BAD_ROWS_BY_STAGE.values())[place + 1 :], EXPECTED_RETAINED_ROWS
    )
    docs = make_documents_df(spark, expected_rows + BAD_ROWS_BY_STAGE[stage_name])
    filtered_df = stage(spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df, make_documents_df(spark, expected_rows))


def test_pipeline_mixes_only_retained_rows(spark, folder):
    expected_df = corpus_pipeline.mix_sources(
        spark, make_documents_df(spark, EXPECTED_RETAINED_ROWS), folder
    )
    assert_rows_equal(corpus_pipeline.run(spark, folder), expected_df)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input(spark, folder, name, stage):
    assert_rows_equal(stage(spark, make_documents_df(spark, []), folder), [])

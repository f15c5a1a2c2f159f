"""Turns raw documents into a training mix: filter, deduplicate, decontaminate and reweigh.

``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.
Each stage processes the full output of the previous stage. The filter stages preserve all columns,
treat null text as an empty string, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trialmetry.llm.decontamination import drop_contaminated
from trialmetry.llm.exact_dedup import drop_exact_duplicates
from trialmetry.llm.frames import stored
from trialmetry.llm.mixing import mix
from trialmetry.llm.near_dedup import drop_near_duplicates
from trialmetry.llm.queries import read_table
from trialmetry.llm.toxicity import drop_toxic, fit_toxicity
from trialmetry.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    labels_df = read_table(spark, sf_dir, "labels")
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels_df)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest ID even if rows are repeated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, even if its numbers, names or units differ."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights, adding a ``copy_number`` column."""
    return mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="the folder of tables")
    parser.add_argument(
        "--save", required=True, help="a new folder for the mix, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()

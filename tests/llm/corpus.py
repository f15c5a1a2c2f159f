"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trialmetry.sources.local import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc key count size row kept content bucket page host rate score position _salt".split()


def generate_text(seed, n_words: int = 60) -> str:
    """Generate random lowercase words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklnprstv" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace each word at the given positions with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle name collisions and dotted names."""
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "dotted.name"] if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def make_documents_df(spark, rows) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs 0, 1, ...) or tuples (null-padded)."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return with_conflicting_columns(
        create_local_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA)
    )


def pages(spark, rows) -> DataFrame:
    """Build a pages DataFrame from ``(page_id, url, html)`` rows."""
    return with_conflicting_columns(create_local_dataframe(spark, rows, PAGES_SCHEMA))

"""Features from sign-up traits, which are recorded before the trial and so cannot leak from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from trialmetry.schemas import ORG_ID_COL, TRAIT_COLUMNS

# Answers below this frequency are not encoded, which caps each trait at 25 features.
MIN_ANSWER_SHARE = 0.04


def get_first_signup_traits(signups: DataFrame) -> DataFrame:
    """Return the traits from each organisation's first sign-up."""
    first_traits = min_by(struct(*TRAIT_COLUMNS), "signup_id").alias("first")
    return (
        signups.dropna(subset=ORG_ID_COL)
        .groupBy(ORG_ID_COL)
        .agg(first_traits)
        .select(ORG_ID_COL, "first.*")
    )


def one_hot_encode_traits(traits: DataFrame) -> dict[str, Column]:
    """One-hot encode frequent answers from ``get_first_signup_traits`` as ``trait=answer``."""
    by_answer = (
        traits.unpivot(ORG_ID_COL, TRAIT_COLUMNS, "trait", "answer")
        .dropna()
        .groupBy("trait", "answer")
    )
    frequent_answers = by_answer.count().filter(
        col("count") >= MIN_ANSWER_SHARE * traits.count()
    )
    return {
        f"{trait}={answer}": col(trait).eqNullSafe(answer).cast("double")
        for trait, answer, _ in sorted(frequent_answers.collect())
    }

"""Next-activity recommendations based on adoption rates in earlier trials."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_keys,
    map_values,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from trialmetry.functions.times import timestamp_literal
from trialmetry.ml.logistic import in_first_week
from trialmetry.operators.joins import skew_join
from trialmetry.operators.organisations import resolve_attribute
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import collection_literal

# Pseudo-count of organisations used to smooth small-sample rates towards the prior.
PRIOR_WEIGHT = 20
# Number of most-adopted activities whose rates are conditioned on first-week usage. The rest have
# too little data for that and are ranked by their prior rate.
PERSONALISED = 128


def _aggregate_adoptions(events: DataFrame) -> DataFrame:
    """Collect each organisation's first-week activities (``early``) and all others (``later``)."""
    is_early = col("early")
    return (
        events.groupBy(ORG_ID_COL, ACTIVITY_COL)
        .agg(
            resolve_attribute("trial_start").alias("trial_start"),
            F.max(in_first_week()).alias("early"),
        )
        .fillna({"early": False})
        .groupBy(ORG_ID_COL)
        .agg(
            resolve_attribute("trial_start").alias("trial_start"),
            collect_list(when(is_early, col(ACTIVITY_COL))).alias("early"),
            collect_list(when(~is_early, col(ACTIVITY_COL))).alias("later"),
        )
    )


def _compute_prior_rates(training: DataFrame, limit: int) -> list[tuple[str, float]]:
    """Return the top ``limit`` activities by later adoption rate among first-week non-users."""
    adoptions = posexplode(concat("early", "later")).alias("position", ACTIVITY_COL)
    n_later = count_if(col("position") >= col("n_early"))
    n_eligible = training.count() - count("*") + n_later
    rates = (
        training.select(size("early").alias("n_early"), "early", "later")
        .select("n_early", adoptions)
        .groupBy(ACTIVITY_COL)
        .agg(((n_later + 0.5) / (n_eligible + 1)).alias("rate"))
    )
    return rates.orderBy(desc("rate"), ACTIVITY_COL).take(limit)


def _compute_conditional_rates(
    training: DataFrame, names: Column, priors: Column
) -> DataFrame:
    """Compute smoothed adoption ``rates`` given each first-week activity, in ``names`` order."""

    def multi_hot_encode(column: str) -> Column:
        flags = transform(
            names, lambda name: array_contains(column, name).cast("double")
        )
        return array_to_vector(flags).alias(f"has_{column}")

    def count_adopters(column: str) -> Column:
        return vector_to_array(Summarizer.sum(col(f"has_{column}"))).alias(
            f"n_{column}"
        )

    def smooth_rate(prior: Column, position: Column) -> Column:
        n_eligible = col("n_orgs") - col("n_early")[position]
        return (col("n_later")[position] + PRIOR_WEIGHT * prior) / (
            n_eligible + PRIOR_WEIGHT
        )

    return (
        training.select("early", multi_hot_encode("early"), multi_hot_encode("later"))
        .withColumn("given", explode("early"))
        .groupBy("given")
        .agg(
            count("*").alias("n_orgs"), count_adopters("early"), count_adopters("later")
        )
        .select("given", transform(priors, smooth_rate).alias("rates"))
    )


def _build_candidates(names: Column, scores: Column) -> Column:
    def to_candidate(name: Column, score: Column) -> Column:
        return struct((-score).alias("cost"), name.alias(ACTIVITY_COL))

    return zip_with(names, scores, to_candidate)


def recommend_next_activities(
    events: DataFrame, cutoff: datetime, k: int = 3
) -> DataFrame:
    """Recommend the top ``k`` unused activities for each trial that started at or after ``cutoff``.

    An activity's score is its conditional adoption rate after week one in earlier trials, averaged
    over the target's first-week activities. The target's later activity is ignored.
    """
    orgs = checkpoint_to_shared_folder(_aggregate_adoptions(events))
    training = orgs.filter(col("trial_start") < timestamp_literal(cutoff))
    targets = orgs.filter(col("trial_start") >= timestamp_literal(cutoff)).select(
        ORG_ID_COL, "early"
    )
    # Fetch enough rare activities to cover any target's top k after excluding those it has used.
    (n_rare,) = targets.agg(k + zeroifnull(F.max(size("early")))).first()
    ranked_priors = _compute_prior_rates(training, PERSONALISED + n_rare)
    common_priors, rare_priors = (
        collection_literal(dict(subset), "map<string, double>")
        for subset in (ranked_priors[:PERSONALISED], ranked_priors[PERSONALISED:])
    )
    names = map_keys(common_priors)
    priors = map_values(common_priors)

    early_activities = targets.filter(lit(bool(ranked_priors))).select(
        ORG_ID_COL, explode("early").alias("given")
    )
    conditional_rates = checkpoint_to_shared_folder(
        _compute_conditional_rates(training, names, priors)
    )
    mean_rates = Summarizer.mean(array_to_vector(coalesce("rates", priors)))
    scored = (
        skew_join(early_activities, conditional_rates, "given", "left")
        .groupBy(ORG_ID_COL)
        .agg(vector_to_array(mean_rates).alias("scores"))
        .join(targets, ORG_ID_COL)
    )
    candidates = _build_candidates(names, col("scores"))
    top_rare = F.slice(map_keys(rare_priors), 1, k + size("early"))
    unused_rare = F.slice(array_except(top_rare, "early"), 1, k)
    unused_candidates = concat(
        F.filter(
            candidates,
            lambda candidate: ~array_contains("early", candidate[ACTIVITY_COL]),
        ),
        _build_candidates(
            unused_rare, transform(unused_rare, lambda name: rare_priors[name])
        ),
    )
    return scored.select(
        ORG_ID_COL, posexplode(F.slice(sort_array(unused_candidates), 1, k))
    ).select(
        ORG_ID_COL,
        (col("pos") + 1).alias("rec_rank"),
        col("col")[ACTIVITY_COL].alias(ACTIVITY_COL),
        (-col("col.cost")).alias("score"),
    )

"""Activity and module adoption by organisation, with the associated conversion rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from trialmetry.config import ModuleRules
from trialmetry.functions.labels import short_label
from trialmetry.functions.modules import all_modules, first_module
from trialmetry.functions.reports import report_rank
from trialmetry.functions.stats import lift
from trialmetry.operators.organisations import (
    aggregate_audiences,
    audience_conversion_table,
)
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL


def activity_adoption(usage: DataFrame) -> DataFrame:
    """Rank activities by the share of all organisations that used them at least once."""
    audience = audience_conversion_table()
    return aggregate_audiences(usage).select(
        ACTIVITY_COL,
        short_label(col(ACTIVITY_COL)).alias("short_label"),
        audience.size.alias("n_orgs"),
        audience.share.alias("adoption"),
        report_rank("n_users", ACTIVITY_COL).alias("adoption_rank"),
    )


def conversion_by_activity(usage: DataFrame, min_orgs: int = 10) -> DataFrame:
    """Compare conversion with the baseline for each activity with at least ``min_orgs`` users."""
    audience = audience_conversion_table()
    return (
        aggregate_audiences(usage)
        .filter(audience.size >= min_orgs)
        .select(
            ACTIVITY_COL,
            audience.size.alias("n_orgs_using"),
            audience.rate.alias("conv_rate"),
            audience.overall_rate.alias("baseline_rate"),
            (audience.rate > audience.overall_rate).alias("above_baseline"),
        )
        .orderBy(desc("conv_rate"), ACTIVITY_COL)
    )


def module_adoption(usage: DataFrame, rules: ModuleRules) -> DataFrame:
    """Compute adoption, conversion and lift per module.

    An activity counts towards every module it matches.
    """
    exploded_usage = usage.select(
        "*", posexplode_outer(all_modules(rules)).alias("position", "module_name")
    )
    counts_org = col("counts_org") & (zeroifnull("position") == 0)
    module_usage = exploded_usage.groupBy(ORG_ID_COL, "module_name", "converted").agg(
        F.max(counts_org).alias("counts_org")
    )
    audience = audience_conversion_table()
    non_user_rate = zeroifnull(audience.other_rate)
    modules = aggregate_audiences(module_usage, "module_name").orderBy(
        audience.size.desc(), "module_name"
    )
    return modules.select(
        "module_name",
        audience.size.alias("n_orgs_using"),
        audience.share.alias("adoption"),
        audience.rate.alias("conv_used"),
        non_user_rate.alias("conv_not_used"),
        lift(audience.rate, non_user_rate).alias("lift"),
    )


def compare_module_maps(
    usage: DataFrame,
    staging_rules: ModuleRules,
    listed_rules: ModuleRules,
    metrics_rules: ModuleRules,
) -> DataFrame:
    """Return each activity's usage and module under three mappings to expose gaps and overlaps."""
    metrics_modules = all_modules(metrics_rules)
    return (
        usage.dropna(subset=ACTIVITY_COL)
        .groupBy(ACTIVITY_COL)
        .agg(F.sum("event_count").alias("n_events"), count("*").alias("n_orgs"))
        .withColumns(
            {
                "staging_module": first_module(staging_rules),
                "listed_module": first_module(listed_rules, otherwise=None),
                "metrics_modules": when(
                    size(metrics_modules) > 0, array_join(metrics_modules, "|")
                ),
            }
        )
    )

"""Jobs that publish the warehouse layers, individually or as a full build."""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from trialmetry import __version__
from trialmetry.config import GOALS, STAGING_MODULES, Goals, ModuleRules
from trialmetry.functions.goals import all_goals_met, flag_columns
from trialmetry.jobs.reporting import write_report
from trialmetry.operators import marts
from trialmetry.operators.cleaning import cluster_events_by_org
from trialmetry.operators.quality import profile_table
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources import raw_csv
from trialmetry.sources.outputs import write_table
from trialmetry.sources.warehouse import Warehouse

QUARANTINE = "staging.rejected_lines"
LANDING = "staging.landed_events"
STAGING = "staging.events"
COUNTS = "staging.org_activity_counts"
GOALS_MART = "marts.trial_goals"
ACTIVATION_MART = "marts.trial_activation"


def publish_staging(
    warehouse: Warehouse, clean: DataFrame, rules: ModuleRules
) -> DataFrame:
    """Replace the landing table and the staging view over it, and return the view's rows."""
    warehouse.publish(LANDING, clean)
    columns = ", ".join(marts.staging_columns(rules))
    query = f"SELECT {columns} FROM {warehouse.catalog_name(LANDING)}"
    return warehouse.publish_view(STAGING, query)


def publish_counts(warehouse: Warehouse, staged_events: DataFrame) -> DataFrame:
    """Replace the table of counts per organisation and activity, and report its size."""
    counts = warehouse.publish(COUNTS, marts.org_activity_counts(staged_events))
    write_report(profile_table(counts), warehouse.root, "org_activity_counts")
    return counts


def report_unattributed(warehouse: Warehouse, clean: DataFrame) -> None:
    """Report how many events the marts exclude because their organisation ID is null."""
    null_org_count = clean.filter(col(ORG_ID_COL).isNull()).agg(
        count("*").alias("n_events")
    )
    write_report(null_org_count, warehouse.root, "events_without_organisation")


def publish_goals(
    warehouse: Warehouse, counts: DataFrame, goals: Goals = GOALS
) -> DataFrame:
    """Replace the goals mart, provided its key is unique and non-null."""
    trial_goals = marts.with_build_time(marts.goals_mart(counts, goals))
    return warehouse.publish(GOALS_MART, trial_goals, key=ORG_ID_COL)


def publish_activation(
    warehouse: Warehouse, trial_goals: DataFrame, goals: Goals = GOALS
) -> DataFrame:
    """Replace the activation mart and report its totals, provided its key is unique and non-null."""
    trial_activation = marts.with_build_time(marts.activation_mart(trial_goals, goals))
    published = warehouse.publish(ACTIVATION_MART, trial_activation, key=ORG_ID_COL)
    write_report(
        marts.build_reconciliation_report(published, goals),
        warehouse.root,
        "activation",
    )
    return published


def publish_marts(
    warehouse: Warehouse, trial_goals: DataFrame, goals: Goals = GOALS
) -> tuple[DataFrame, DataFrame]:
    """Replace both marts atomically with one build time, if their keys are unique and non-null."""
    goals_build = warehouse.build(
        GOALS_MART, marts.with_build_time(trial_goals), key=ORG_ID_COL
    )
    built_at = goals_build.rows.agg(F.max("created_at")).scalar()
    trial_activation = marts.activation_mart(goals_build.rows, goals).withColumn(
        "created_at", built_at
    )
    activation_build = warehouse.build(
        ACTIVATION_MART, trial_activation, key=ORG_ID_COL
    )
    warehouse.release({GOALS_MART: goals_build, ACTIVATION_MART: activation_build})
    write_report(
        marts.build_reconciliation_report(activation_build.rows, goals),
        warehouse.root,
        "activation",
    )
    return goals_build.rows, activation_build.rows


def _load_landing_table(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Parse the files once into the quarantine and landing tables, unless already built."""
    if (landed_events := warehouse.finished(LANDING)) is not None:
        return landed_events
    with raw_csv.parsed(raw_csv.read_lines(warehouse.spark, input_dir)) as lines:
        warehouse.build(QUARANTINE, raw_csv.rejected_lines(lines))
        return warehouse.build(
            LANDING, cluster_events_by_org(raw_csv.accepted_events(lines))
        ).rows


def _summarise_layer(
    layer: str, rows: DataFrame, n_events: Column, goals: Goals
) -> DataFrame:
    null_long = lit(None).cast("long")
    if ACTIVITY_COL in rows.columns:
        rows = rows.groupBy(ORG_ID_COL, ACTIVITY_COL).agg(
            count("*").alias("n_rows"), F.sum(n_events).alias("n_events")
        )
        n_activities = count_distinct(ACTIVITY_COL)
        n_activated = null_long
    else:
        rows = rows.withColumns({"n_rows": lit(1), "n_events": n_events})
        n_activities = null_long
        n_activated = count_if(all_goals_met(flag_columns(goals)))
    return rows.agg(
        lit(layer).alias("layer"),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        count_distinct(ORG_ID_COL).alias("n_orgs"),
        n_activities.alias("n_activities"),
        zeroifnull(F.sum("n_events")).alias("n_events"),
        n_activated.alias("n_activated"),
    )


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    target: str,
    rules: ModuleRules = STAGING_MODULES,
    goals: Goals = GOALS,
    schema_prefix: str = "",
) -> DataFrame:
    """Build all five layers from a directory of raw CSV files, and return the size of each.

    The build ID is a hash of the input fingerprint, rules, goals and package version. A rerun
    therefore resumes after the last completed layer, while changed input starts a new build.
    """
    inputs = (
        raw_csv.compute_folder_fingerprint(spark, input_dir),
        list(rules),
        list(goals),
        __version__,
    )
    build_id = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    warehouse = Warehouse(spark, target, schema_prefix, build_id)

    staged_events = publish_staging(
        warehouse, _load_landing_table(warehouse, input_dir), rules
    )
    warehouse.publish(QUARANTINE, warehouse.finished(QUARANTINE))
    counts = publish_counts(warehouse, staged_events)
    report_unattributed(warehouse, staged_events)
    trial_goals, trial_activation = publish_marts(
        warehouse, marts.goals_mart(counts, goals), goals
    )

    layers = (
        ("landing", spark.table(warehouse.catalog_name(LANDING)), lit(1)),
        ("staging", staged_events, lit(1)),
        ("counts", counts, col("event_count")),
        ("goals", trial_goals, col("total_events")),
        ("activation", trial_activation, col("total_events")),
    )
    layer_sizes = reduce(
        DataFrame.union, (_summarise_layer(*layer, goals) for layer in layers)
    )
    return write_table(layer_sizes, f"{target}/layer_sizes")

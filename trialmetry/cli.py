"""Command-line interface for named queries, batch jobs over CSV files, and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmetry.config import (
    GOALS,
    METRICS_MODULES,
    STAGING_MODULES,
    ModuleRules,
    read_goals,
)
from trialmetry.jobs import conversion_report, ingest, layers, metrics_report
from trialmetry.ml.forest import ForestSettings
from trialmetry.ml.logistic import FirstWeekModel, in_first_week
from trialmetry.operators.cleaning import drop_null_orgs
from trialmetry.operators.feature_matrix import MAX_WIDTH, build_count_maps
from trialmetry.plans.catalogue import QUERIES
from trialmetry.session import build_session
from trialmetry.sources.exports import read_clean_events
from trialmetry.sources.tables import Tables
from trialmetry.streaming.feeds import AVAILABLE_NOW
from trialmetry.streaming.inbox import LIVE_JOBS, LiveSettings, run_live_job

_QUERY_OPTIONS = ("target", "as_of", "split", "max_width")


def _get_query_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _load_module_map(
    spark: SparkSession, rules_dir: str | None, name: str, default: ModuleRules
):
    return Tables(spark, rules_dir).module_maps()[name] if rules_dir else default


def _read_exported_events(spark: SparkSession, export_dir: str) -> DataFrame:
    return drop_null_orgs(
        read_clean_events(spark, f"{export_dir}/{ingest.CLEAN_EXPORT}")
    )


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of Parquet tables."""
    return QUERIES[args.query](spark, args.input, **_get_query_options(args))


def _cmd_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a directory of raw CSV files, and export the clean events and the feature matrix."""
    clean_df = ingest.clean_csv(spark, args.input, args.target, args.by_header)
    max_width = args.max_width or MAX_WIDTH
    ingest.export_feature_matrix(
        drop_null_orgs(clean_df), args.target, args.goals, max_width
    )
    return clean_df


def _cmd_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build all warehouse layers from a directory of raw CSV files."""
    rules = _load_module_map(spark, args.rules, "staging", STAGING_MODULES)
    return layers.build_warehouse(spark, args.input, args.target, rules, args.goals)


def _cmd_metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the nine product metrics from the clean command's exports."""
    rules = _load_module_map(spark, args.rules, "metrics", METRICS_MODULES)
    return metrics_report.publish_product_metrics(
        spark, args.input, args.target, rules, args.goals
    )


def _cmd_analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the conversion analysis from the clean command's exports."""
    events = _read_exported_events(spark, args.input)
    forest_settings = ForestSettings(
        args.trees, args.max_depth, min_leaf_share=args.min_leaf_share
    )
    return conversion_report.publish_conversion_report(
        events, args.target, forest_settings
    )


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a first-week model on the clean command's exports and save it to TARGET/model."""
    first_week_counts = build_count_maps(
        _read_exported_events(spark, args.input), in_first_week()
    )
    return FirstWeekModel.train(first_week_counts, args.before).save(
        spark, f"{args.target}/model"
    )


def _cmd_live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over an input directory, resuming from its checkpoint."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    rules = _load_module_map(spark, args.rules, "staging", STAGING_MODULES)
    settings = LiveSettings(trigger, args.goals, rules, args.model, args.trials_from)
    return run_live_job(spark, args.job, args.input, args.target, settings)


_DATETIME_ARG = {"type": datetime.fromisoformat, "metavar": "DATE"}
_OPTIONS = {
    "query": {"choices": QUERIES, "metavar": "QUERY"},
    "job": {"choices": LIVE_JOBS},
    "--as-of": {**_DATETIME_ARG, "help": "the report's moment"},
    "--split": {
        **_DATETIME_ARG,
        "help": "learn from trials started before this and score the others",
    },
    "--before": {
        **_DATETIME_ARG,
        "required": True,
        "help": "learn from trials started before this",
    },
    "--goals": {
        "type": read_goals,
        "default": GOALS,
        "help": "a TOML file of other goals",
    },
    "--rules": {"help": "a folder that holds module_rules.parquet"},
    "--trees": {
        "type": int,
        "default": ForestSettings.trees,
        "help": "the size of the forest",
    },
    "--max-depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "at most 30",
    },
    "--min-leaf-share": {
        "type": float,
        "default": ForestSettings.min_leaf_share,
        "help": "the least share of the organisations in a leaf",
    },
    "--by-header": {
        "action": "store_true",
        "help": "pick columns by name, and read ISO times",
    },
    "--max-width": {
        "type": int,
        "help": "the most activity columns of the feature matrix",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; else catch up once"
    },
    "--model": {
        "help": "the folder of the model to score with; TARGET/model by default"
    },
    "--trials-from": {
        **_DATETIME_ARG,
        "default": datetime.min,
        "help": "score no earlier trials",
    },
}
# Maps each subcommand to its handler and the arguments it takes in addition to the common ones.
_COMMANDS = {
    "run": (_cmd_run, ["query", "--as-of", "--split", "--max-width"]),
    "clean": (_cmd_clean, ["--goals", "--by-header", "--max-width"]),
    "warehouse": (_cmd_warehouse, ["--goals", "--rules"]),
    "metrics": (_cmd_metrics, ["--goals", "--rules"]),
    "analyse": (_cmd_analyse, ["--trees", "--max-depth", "--min-leaf-share"]),
    "train": (_cmd_train, ["--before"]),
    "live": (
        _cmd_live,
        ["job", "--every", "--goals", "--rules", "--model", "--trials-from"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialmetry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument(
            "--target", required=name != "run", help="the folder to publish to"
        )
        subparser.add_argument(
            "--save", help="a new folder in which to keep the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<31}{query.__doc__.splitlines()[0]}")
        return
    if args.command == "run":
        query_params = inspect.signature(QUERIES[args.query]).parameters
        for option in _get_query_options(args).keys() - query_params:
            parser.error(f"{args.query} takes no --{option.replace('_', '-')}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("trialmetry").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.action(spark, args)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=40)

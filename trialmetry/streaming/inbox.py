"""Run streaming jobs by name over an inbox, the landing directory that collectors write to.

The inbox has ``event_deliveries`` and ``trial_updates`` subfolders for Parquet files, and
``exports`` for raw CSV files. Files must be added atomically. Deliveries should land in arrival
order; watermarked jobs record those that are days out of order in ``feeds.out_of_order_table``.
"""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialmetry import schemas
from trialmetry.config import GOALS, STAGING_MODULES, Goals, ModuleRules
from trialmetry.sources.folders import make_folder
from trialmetry.streaming import conversions, dormancy, goals, ingest, usage
from trialmetry.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    await_queries,
    read_parquet_stream,
)

# Maps each job name to the function that reads its result from the target folder.
LIVE_JOBS = {
    "csv_ingest": ingest.read_manifest,
    "clean_events": ingest.read_clean_events,
    "goal_progress": goals.read_goal_progress,
    "hourly_usage": usage.read_hourly_usage,
    "dormancy_alerts": dormancy.read_dormancy_alerts,
    "conversion_context": conversions.read_conversion_context,
    "conversion_scores": conversions.read_conversion_scores,
}


@dataclass(frozen=True)
class LiveSettings:
    """Trigger and configuration for the streaming jobs.

    Only scoring needs ``model_dir`` and ``trials_from``. A backlog of Parquet files is processed
    in batches of ``batch_bytes``.
    """

    trigger: Trigger = field(default_factory=lambda: AVAILABLE_NOW)
    goals: Goals = GOALS
    rules: ModuleRules = STAGING_MODULES
    model_dir: str | None = None
    trials_from: datetime = datetime.min
    batch_bytes: int = 16 * 2**30


def _start_job(
    spark: SparkSession, job: str, inbox: str, target: str, settings: LiveSettings
) -> list[StreamingQuery]:
    trigger = settings.trigger
    if job == "csv_ingest":
        make_folder(spark, f"{inbox}/exports")
        return ingest.start_csv_ingest(spark, f"{inbox}/exports", target, trigger)
    deliveries = read_parquet_stream(
        spark,
        f"{inbox}/event_deliveries",
        schemas.DELIVERIES_SCHEMA,
        settings.batch_bytes,
    )
    match job:
        case "clean_events":
            return ingest.start_cleaning(deliveries, target, trigger)
        case "goal_progress":
            return goals.start_goal_progress(
                deliveries, target, trigger, settings.goals
            )
        case "hourly_usage":
            return usage.start_hourly_usage(deliveries, settings.rules, target, trigger)
        case "dormancy_alerts":
            return dormancy.start_dormancy_alerts(deliveries, target, trigger)
        case "conversion_context":
            updates = read_parquet_stream(
                spark,
                f"{inbox}/trial_updates",
                schemas.UPDATES_SCHEMA,
                settings.batch_bytes,
            )
            return conversions.start_conversion_context(
                updates, deliveries, target, trigger
            )
        case "conversion_scores":
            model_dir = settings.model_dir or f"{target}/model"
            return conversions.start_conversion_scores(
                deliveries, model_dir, settings.trials_from, target, trigger
            )
    raise ValueError(
        f"There is no live job {job}; the jobs are {', '.join(LIVE_JOBS)}."
    )


def run_live_job(
    spark: SparkSession,
    job: str,
    inbox: str,
    target: str,
    settings: LiveSettings = LiveSettings(),
) -> DataFrame:
    """Run a job from its last checkpoint, and return its output once its queries terminate."""
    await_queries(_start_job(spark, job, inbox, target, settings))
    return LIVE_JOBS[job](spark, target)

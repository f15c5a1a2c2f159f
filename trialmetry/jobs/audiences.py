"""Job that writes the daily sketches dashboards use to count active organisations."""

from pyspark.sql import DataFrame

from trialmetry.config import ModuleRules
from trialmetry.operators.sketches import build_daily_audience_sketches
from trialmetry.session import temporary_settings
from trialmetry.sources.outputs import write_table

# By default, a task falls back to sort-based aggregation at 128 groups. 4096 sketches take 64 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def publish_daily_audiences(
    raw_events: DataFrame, rules: ModuleRules, target: str
) -> DataFrame:
    """Overwrite ``target/daily_audiences`` with one sketch per module and day, and return them."""
    with temporary_settings(raw_events.sparkSession, _SKETCH_AGGREGATION_CONF):
        return write_table(
            build_daily_audience_sketches(raw_events, rules),
            f"{target}/daily_audiences",
        )

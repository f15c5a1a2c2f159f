"""SparkSession helpers for the CLI and tests. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Deduplication quickly overflows the small first-level hash map, so probing it is pure overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The analyses share their initial stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("trialmetry")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    # Spark's default of 200 shuffle partitions mostly adds overhead on a single machine.
    if sc.master.startswith("local") and not sc.getConf().contains(
        _SHUFFLE_PARTITIONS_KEY
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Streams started in the block retain the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the block exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

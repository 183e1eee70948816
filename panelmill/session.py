"""Spark session configuration for the library. Every function also works with a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default Spark uses one listing task per file, reads only 32 small files per task and splits none below 4 MiB.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "512k",
}
# A cached result would otherwise keep all its shuffle partitions, and a small load would write a file for each.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
# Lets a task write up to 12 monthly partitions without sorting its rows first.
WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "12"}
# Only the V2 Parquet data source can compute COUNT, MIN and MAX from file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
SESSION_DEFAULTS = {
    **SMALL_FILE_SETTINGS,
    **CACHE_SETTINGS,
    **WRITER_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A monthly run compiles more than the default of 100 plan fragments, and the next month reuses all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one set by ``spark-submit`` is used.

    ``settings``, and those passed to ``spark-submit``, take precedence over :data:`SESSION_DEFAULTS`.
    """
    builder = SparkSession.builder.appName("panelmill").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_missing_settings(spark, SESSION_DEFAULTS)
    return spark


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set, and unset them on exit."""
    applied_keys = apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``settings``. Jobs sharing ``spark`` are unaffected."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` that are not already set for the rest of the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys

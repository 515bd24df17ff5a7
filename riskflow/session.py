"""Spark session creation and configuration. Library functions work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Plans with 25 columns are slow to build and compile, so enlarge the codegen cache and disable call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "riskflow") -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


@contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within a ``with`` block and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_file_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for reading small chunk files, preserving any values already set.

    By default, Spark launches one listing task per file and packs only 32 files into a scan task,
    however small they are. This produces a correspondingly large number of small output files.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "16k",
    }
    return override_conf(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )

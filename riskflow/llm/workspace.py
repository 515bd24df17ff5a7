"""Intermediate tables in the cluster's shared scratch directory.

Materializing a step's output truncates the lineage, so losing an executor recomputes at most one step. It also
leaves plain scans on both sides of the next join, which lets Spark split skewed join keys across tasks.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from riskflow.session import override_conf
from riskflow.storage.scratch import materialize, materialized

_STEP_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a step's table is written, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(ExitStack):
    """Context manager for temporary tables that are deleted on exit."""

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        with override_conf(df.sparkSession, _STEP_SPARK_CONF):
            return self.enter_context(materialized(df, purpose))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table that must outlive the workspace because a returned DataFrame reads from it."""
    with override_conf(df.sparkSession, _STEP_SPARK_CONF):
        return materialize(df, purpose)

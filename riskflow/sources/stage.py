"""Readers for the stage, which holds CSV files to be loaded into the warehouse.

A stage is just a path: either a directory that is read recursively or, if it ends in ``.parquet``, a table of
the files' lines. Access is granted to the cluster, so this library never handles credentials.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from riskflow.sources.listing import MAX_FILES_PER_TRIGGER
from riskflow.sources.numbering import with_line_position
from riskflow.sources.tables import TABLE_SCHEMAS

GROUP_BYTES_PER_CORE = 1 << 30


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of staged lines with ``file_path``, ``line_no`` (1-based) and ``line_text``."""
    return spark.read.schema(TABLE_SCHEMAS["stage_lines"]).parquet(path)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read staged files as ``line_text`` with positions but no line numbers. Lines are split on LF only."""
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return with_line_position(text_df).withColumnRenamed("value", "line_text")


def group_files(
    listing_df: DataFrame, max_files: int = MAX_FILES_PER_TRIGGER
) -> Iterator[list[Row]]:
    """Split a file listing, in path order, into groups that are small enough to retry."""
    max_bytes = (
        GROUP_BYTES_PER_CORE * listing_df.sparkSession.sparkContext.defaultParallelism
    )
    group, group_bytes = [], 0
    for file in listing_df.orderBy("file_path").toLocalIterator():
        group.append(file)
        group_bytes += file.length
        if len(group) == max_files or group_bytes >= max_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group

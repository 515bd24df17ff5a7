"""Recursive file listings that let jobs process files in bounded batches."""

import re

from pyspark.sql import DataFrame, SparkSession

from riskflow.session import small_file_conf
from riskflow.sources.tables import stream_options

MAX_FILES_PER_TRIGGER = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_COLUMNS = ("_metadata.file_path", "path", "length")


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List each file's ``file_path`` (as reported by scans), ``path`` (used to open it) and ``length``.

    File contents are not read. Zero-byte files are omitted.
    """
    return (
        spark.read.format("binaryFile")
        .load(directory, recursiveFileLookup=True)
        .select(*_LISTING_COLUMNS)
    )


def stream_file_listing(
    spark: SparkSession, directory: str, max_files: int | None = None
) -> DataFrame:
    """Stream the file listing, oldest first, capping each micro-batch at ``max_files`` or ``MAX_FILES_PER_TRIGGER``."""
    options = stream_options(spark, max_files or MAX_FILES_PER_TRIGGER)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    with small_file_conf(spark):
        return reader.load(directory, recursiveFileLookup=True, **options).select(
            *_LISTING_COLUMNS
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

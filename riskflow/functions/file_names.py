"""Column expressions for building and parsing chunk file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

# The file for chunk N is named credit_chunk_N.csv.
CHUNK_PREFIX = "credit_chunk_"
CHUNK_SUFFIX = ".csv"
CHUNK_NAME = CHUNK_PREFIX + "{}" + CHUNK_SUFFIX
CHUNK_GLOB = CHUNK_NAME.format("*")

_NUMBERED_CHUNK_PATTERN = (
    rf"\A\Q{CHUNK_PREFIX}\E(0|[1-9][0-9]{{0,8}})\Q{CHUNK_SUFFIX}\E\z"
)


def file_name(path_col: str = "file_path") -> Column:
    """Return the basename of a path (the part after the last slash)."""
    return substring_index(path_col, "/", -1)


def parent_path(path_col: str = "file_path") -> Column:
    """Return the parent directory of a path, or an empty string if the path has no slash."""
    return left(col(path_col), length(path_col) - length(file_name(path_col)) - 1)


def matches_chunk_glob(path_col: str = "file_path") -> Column:
    """Check whether a file matches the dashboard's chunk glob. Retries like ``credit_chunk_3_retry.csv`` match."""
    name = file_name(path_col)
    return name.startswith(CHUNK_PREFIX) & name.endswith(CHUNK_SUFFIX)


def parse_chunk_number(path_col: str = "file_path") -> Column:
    """Extract the chunk number, or null if the name does not exactly match the :func:`chunk_file_name` format."""
    return nullif(
        regexp_extract(file_name(path_col), _NUMBERED_CHUNK_PATTERN, 1), lit("")
    ).cast("bigint")


def chunk_file_name(chunk_number: Column) -> Column:
    """Build the file name for a chunk number."""
    return concat(lit(CHUNK_PREFIX), chunk_number.cast("string"), lit(CHUNK_SUFFIX))

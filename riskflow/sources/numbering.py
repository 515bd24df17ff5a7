"""Assign line numbers to text and CSV scans without sorting the lines or reading each file in a single task.

A task reads each input split sequentially, so consecutive IDs give a line's position within its split,
and the running total of split line counts gives each split's last line number. Split boundaries depend on
the number of executors available at the time. A scan is therefore read only once, and any rows derived
from it are materialized with their positions before line numbers are assigned.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from riskflow.operators.ordering import with_running_sums, bucket_by_sampled_range
from riskflow.storage.scratch import materialized

POSITION_COLUMNS = ("_split_start", "_id")

_SPLIT_KEYS = ["file_path", "_split_start"]


def with_line_position(scan: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``POSITION_COLUMNS`` to each line of a plain file scan."""
    metadata_exprs = (
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS _split_start",
    )
    return scan.selectExpr(*metadata_exprs, "monotonically_increasing_id() AS _id", "*")


@contextmanager
def open_split_offsets(stored: DataFrame, per_file: bool = True) -> Iterator[DataFrame]:
    """Yield one offset row per split, for use with :func:`with_line_numbers`.

    ``stored`` must contain one materialized row per line, with its position. Numbering starts at 1 in
    each file or, if ``per_file`` is false, continues across all files in path order.
    """
    line_counts_df = stored.groupBy(_SPLIT_KEYS).agg(
        F.max("_id").alias("last_id"), count("*").alias("lines")
    )
    with materialized(line_counts_df, "splits") as splits_df:
        sort_key = struct(*_SPLIT_KEYS)
        running_totals_df = with_running_sums(
            bucket_by_sampled_range(splits_df, sort_key),
            ["file_path"] if per_file else [],
            sort_key,
            ["lines"],
        )
        with materialized(
            running_totals_df.selectExpr(
                *_SPLIT_KEYS, "lines_so_far - last_id AS _offset"
            ),
            "offsets",
        ) as offsets_df:
            yield offsets_df


def with_line_numbers(df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to any subset of the materialized rows."""
    return (
        df.join(offsets_df, _SPLIT_KEYS)
        .withColumn("line_no", col("_id") + col("_offset"))
        .drop("_offset")
    )


def first_position_per_split(df: DataFrame) -> DataFrame:
    """Return the position of the first row of ``df`` in each split."""
    return df.groupBy(_SPLIT_KEYS).agg(F.min("_id").alias("_id"))


@contextmanager
def open_numbered_lines(scan: DataFrame, per_file: bool = True) -> Iterator[DataFrame]:
    """Yield the full scan with ``file_path`` and ``line_no`` prepended, valid only inside the ``with`` block."""
    with materialized(
        with_line_position(scan), "numbering"
    ) as lines_df, open_split_offsets(lines_df, per_file) as offsets_df:
        yield with_line_numbers(lines_df, offsets_df).select(
            "file_path", "line_no", *scan.columns
        )

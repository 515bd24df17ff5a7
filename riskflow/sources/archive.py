"""Restore an archived feed to CSV files so that the monitor can replay historical data.

The archive stores reports as rows with their ``file_path`` and ``line_no``. Those paths may contain any
character, so each restored file is named by a hash of its path. File sizes can be heavily skewed, so a
large file is written in parts by multiple tasks: the first part goes to the watched directory and the rest
to a hidden directory next to that part.
"""

import hashlib
import uuid

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, xxhash64

from riskflow.functions.file_names import file_name, parent_path
from riskflow.schema import ACCOUNT_COLUMNS
from riskflow.storage.filesystem import Location
from riskflow.storage.scratch import materialize

LINES_PER_PART = 50_000

# Enough subdirectories that Spark lists them in a distributed job rather than on the driver.
_NUM_SUBDIRS = 64
_EXTRA_PARTS_SUFFIX = ".pieces"


def restore_feed(
    reports_df: DataFrame,
    output_dir: str,
    listing_df: DataFrame | None = None,
    lines_per_piece: int = LINES_PER_PART,
) -> DataFrame:
    """Write the reports back to CSV files and return the part manifest used by :func:`list_archived_parts`.

    Paths found only in ``listing_df`` become header-only files. If the rows have a ``subfolder`` column,
    it determines each file's subdirectory. Files are written under a hidden temporary name and then
    renamed, so readers never see partial files and task retries are idempotent.
    """
    target = Location(reports_df.sparkSession, output_dir)
    target.make_folder()
    uri = target.arrow_uri

    def write_part(key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        path, subfolder, part_number = (scalar.as_py() for scalar in key)
        name = f"{hashlib.sha224(path.encode()).hexdigest()}.csv"
        part_path = (
            f"{_EXTRA_PARTS_SUFFIX}/{part_number}-{name}" if part_number else name
        )

        filesystem, root = fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        final_path = f"{root}/{subfolder}/{part_path}"
        with filesystem.open_output_stream(temp_path) as stream:
            csv.write_csv(
                lines.filter(lines["line_no"].is_valid())
                .sort_by("line_no")
                .select(ACCOUNT_COLUMNS),
                stream,
            )
        filesystem.create_dir(final_path.rpartition("/")[0])
        filesystem.move(temp_path, final_path)
        return pa.table(
            {"file_name": [name], "piece": [part_path], "archived_path": [path]}
        )

    def select_with_subfolder(df: DataFrame, *columns: str) -> DataFrame:
        hash_bucket = pmod(xxhash64("file_path"), lit(_NUM_SUBDIRS)).alias("subfolder")
        return df.select(
            "file_path",
            "subfolder" if "subfolder" in df.columns else hash_bucket,
            *columns,
        )

    # A placeholder row with a null line_no ensures that a file's first part is written.
    multipart_files_df = select_with_subfolder(
        reports_df.filter(~col("line_no").between(0, lines_per_piece - 1))
    ).distinct()
    placeholders_df = (
        multipart_files_df
        if listing_df is None
        else multipart_files_df.union(select_with_subfolder(listing_df))
    )
    lines_df = select_with_subfolder(
        reports_df, "line_no", *ACCOUNT_COLUMNS
    ).unionByName(placeholders_df, allowMissingColumns=True)
    grouped_by_part = lines_df.groupBy(
        "file_path",
        "subfolder",
        expr(f"coalesce(line_no DIV {lines_per_piece:d}, 0) AS number"),
    )
    manifest_df = grouped_by_part.applyInArrow(
        write_part, "file_name string, piece string, archived_path string"
    )
    return materialize(manifest_df, "restored")


def list_archived_parts(restored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Expand a listing of restored files to all their parts, with the archived path in ``reported_as``."""
    parts_df = arrived.withColumn("file_name", file_name()).join(restored, "file_name")
    part_path_cols = (
        concat_ws("/", parent_path(column), "piece").alias(column)
        for column in ("file_path", "path")
    )
    return parts_df.select(*part_path_cols, col("archived_path").alias("reported_as"))

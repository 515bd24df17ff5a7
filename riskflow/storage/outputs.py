"""Writers for job outputs: Parquet tables and numbered CSV files."""

import re
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from riskflow.storage.filesystem import Location

# Quote fields only where needed, escape quotes by doubling them, and preserve whitespace.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Staging directory prefix. Spark readers ignore directories whose name starts with a dot.
_PENDING = ".pending"


def validate_paths_disjoint(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the output would overwrite the input, or be read as input by the next run."""
    source_location = Location(spark, source)
    output_location = Location(spark, output)
    if source_location.contains(output_location) or output_location.contains(
        source_location
    ):
        raise ValueError(f"the output {output} overlaps the input {source}")


def create_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a path that does not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting any previous run's output, and read it back."""
    _check_safe_to_overwrite(
        Location(df.sparkSession, path), r"part-\d+-[\w.-]+\.parquet"
    )
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_csv_files(
    df: DataFrame,
    path: str,
    name_pattern: str,
    files: int,
    files_per_run: int,
    rows_per_file: int,
) -> None:
    """Write ``files`` numbered CSV files with headers, overwriting any previous job's output.

    ``df`` contains the data columns and a zero-based ``run`` column. Each run must be sorted within a single
    partition and produces ``files_per_run`` files. ``name_pattern`` has a ``{}`` placeholder for the file number.

    Spark does not support custom output file names, but it numbers the files within a run. They are committed
    to a hidden staging directory and then moved by tasks, so a stream watching ``path`` never sees partial files.
    """
    spark = df.sparkSession
    target = Location(spark, path)
    _check_safe_to_overwrite(
        target, r"\d+".join(map(re.escape, name_pattern.split("{}")))
    )
    writer = (
        df.withColumnRenamed("run", _PENDING)
        .write.mode("overwrite")
        .partitionBy(_PENDING)
    )
    writer.options(
        **CSV_WRITE_OPTIONS,
        maxRecordsPerFile=rows_per_file,
        partitionOverwriteMode="static",
    ).csv(path)
    uri = target.arrow_uri

    def move_staged_files(run_starts: Iterable[Row]) -> None:
        """Move staged files to their final paths. Idempotent: a retried task skips files already moved."""
        filesystem, root = fs.FileSystem.from_uri(uri)
        for (start,) in run_starts:
            staging_dir = f"{root}/{_PENDING}={start // files_per_run}"
            file_numbers = range(start, min(start + files_per_run, files))
            final_paths = [
                f"{root}/{name_pattern.format(number)}" for number in file_numbers
            ]
            for entry in filesystem.get_file_info(
                fs.FileSelector(staging_dir, allow_not_found=True)
            ):
                if part_match := re.fullmatch(r"part-.*\.c(\d+)\.csv", entry.base_name):
                    filesystem.move(entry.path, final_paths[int(part_match.group(1))])
            if missing_paths := [
                info.path
                for info in filesystem.get_file_info(final_paths)
                if not info.is_file
            ]:
                raise FileNotFoundError(
                    f"{missing_paths[0]} was not written; is the folder shared by all executors?"
                )
            if filesystem.get_file_info(staging_dir).type == fs.FileType.Directory:
                filesystem.delete_dir(staging_dir)

    spark.range(0, files, files_per_run).foreachPartition(move_staged_files)


def _check_safe_to_overwrite(location: Location, file_pattern: str) -> None:
    """Raise unless the directory is empty or contains only Spark output matching this job's file pattern."""
    allowed_pattern = re.compile(
        rf"\.?(?:{file_pattern}|_SUCCESS)(?:\.crc)?|_temporary|{re.escape(_PENDING)}=\d+"
    )
    names = location.names()
    if names and not (
        {"_SUCCESS", "_temporary"} & set(names)
        and all(map(allowed_pattern.fullmatch, names))
    ):
        raise FileExistsError(
            f"{location.path} holds more than the output of an earlier run; choose another location"
        )

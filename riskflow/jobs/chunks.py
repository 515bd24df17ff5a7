"""Jobs that split an export into chunk files and compact them back into a single table."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.file_names import CHUNK_NAME
from riskflow.operators.chunking import (
    CHUNK_SIZE,
    partition_by_chunk_range,
    plan_chunks,
    compute_chunks_per_task,
)
from riskflow.session import small_file_conf
from riskflow.sources.chunks import read_chunks
from riskflow.sources.export import open_numbered_export
from riskflow.storage.outputs import (
    validate_paths_disjoint,
    overwrite_csv_files,
    overwrite_parquet,
)
from riskflow.storage.scratch import materialize


def write_chunks(
    spark: SparkSession,
    source: str,
    output: str,
    chunk_size: int = CHUNK_SIZE,
    multiline: bool = False,
) -> DataFrame:
    """Split the export into numbered CSV files, preserving row order and field values.

    Overwrites the files from any previous run. Returns one row per file.
    """
    validate_paths_disjoint(spark, source, output)
    with open_numbered_export(spark, source, multiline) as export:
        chunks_df = materialize(plan_chunks(export, chunk_size), "chunks")
        num_chunks = chunks_df.count()
        chunks_per_task = compute_chunks_per_task(
            num_chunks, chunk_size, spark.sparkContext.defaultParallelism
        )
        df = partition_by_chunk_range(
            export, chunks_df, num_chunks, chunks_per_task
        ).drop("row_no")
        overwrite_csv_files(
            df,
            output,
            CHUNK_NAME,
            files=num_chunks,
            files_per_run=chunks_per_task,
            rows_per_file=chunk_size,
        )
    return chunks_df


def compact_chunks(
    spark: SparkSession, input_dir: str, output: str, multiline: bool = False
) -> DataFrame:
    """Compact all chunk files under ``input_dir`` into a single Parquet table and return it."""
    validate_paths_disjoint(spark, input_dir, output)
    with small_file_conf(spark):
        return overwrite_parquet(
            read_chunks(spark, input_dir, multiline=multiline), output
        )

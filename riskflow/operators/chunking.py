"""Split an ordered table into numbered, fixed-size chunks, shuffling the wide rows only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from riskflow.functions.file_names import chunk_file_name
from riskflow.operators.ordering import (
    MAX_SLICES,
    BUCKET_COL,
    with_running_sums,
    bucket_by_boundaries,
    bucket_by_sampled_range,
)

CHUNK_SIZE = 1000
ROWS_PER_TASK = 1_000_000


def plan_chunks(df: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return one row per chunk with its number, file name, row count and ``row_no`` range.

    ``row_no`` must be unique and may have gaps. No other column is read.
    """
    if chunk_size < 1:
        raise ValueError("a chunk holds at least one row")
    row_numbers_df = df.select("row_no", lit(1).alias("rows"))
    sort_key = col("row_no")
    return (
        with_running_sums(
            bucket_by_sampled_range(row_numbers_df, sort_key), [], sort_key, ["rows"]
        )
        .withColumn("chunk_no", expr(f"(rows_so_far - 1) DIV {chunk_size:d}"))
        .groupBy("chunk_no")
        .agg(
            chunk_file_name(col("chunk_no")).alias("file_name"),
            count("*").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )


def compute_chunks_per_task(chunk_count: int, chunk_size: int, cores: int) -> int:
    """Return how many chunks each task writes: few enough to use all cores, without exceeding ``MAX_SLICES`` buckets."""
    return (
        max(
            min(chunk_count // cores, ROWS_PER_TASK // chunk_size),
            chunk_count // MAX_SLICES,
        )
        + 1
    )


def partition_by_chunk_range(
    df: DataFrame, chunk_plan_df: DataFrame, chunk_count: int, chunks_per_task: int
) -> DataFrame:
    """Repartition so each task gets one range (``run``) of consecutive chunks, sorted by ``row_no``.

    Ranges are numbered from 0 and aligned to the chunk boundaries in ``chunk_plan_df``, so splitting
    a partition by the chunk size reproduces the planned chunks exactly.
    """
    boundaries_df = chunk_plan_df.groupBy(
        expr(f"chunk_no DIV {chunks_per_task:d}").alias("run")
    ).agg(F.min("first_row_no"))
    bucketed_df = bucket_by_boundaries(
        df, col("row_no"), boundaries_df.filter("run > 0").drop("run")
    ).withColumnRenamed(BUCKET_COL, "run")
    return bucketed_df.repartitionById(
        chunk_count // chunks_per_task + 1, "run"
    ).sortWithinPartitions("run", "row_no")

"""Readers for the Parquet tables in a data directory, each a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.schema import ACCOUNT_SCHEMA, ACCOUNT_TEXT_SCHEMA
from riskflow.storage.filesystem import Location

TABLE_SCHEMAS = {
    "card_accounts": ACCOUNT_SCHEMA,
    "card_export": f"row_no bigint, {ACCOUNT_TEXT_SCHEMA}",
    "stage_lines": "file_path string, line_no bigint, line_text string",
    "card_feed": f"{ACCOUNT_SCHEMA}, file_path string, line_no bigint, arrived_at timestamp_ntz",
    "feed_files": "file_path string, arrived_at timestamp_ntz",
    "payment_corrections": "correction_id bigint, version_no bigint, id bigint, pay_amt1 int",
    "table_commits": "version_no bigint, committed_at timestamp_ntz",
    "holdout_scores": "id bigint, model_name string, actual_label int, probability double",
}

BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's Parquet files, including those added later."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # A file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**stream_options(spark))
        .parquet(path)
    )


def stream_options(
    spark: SparkSession, max_files: int | None = None
) -> dict[str, int | str]:
    """Return file stream options that split a backlog into micro-batches small enough for the cluster to retry.

    They also raise ``maxFileAge``, whose default skips files more than a week older than the newest file.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return rate_limit | {"maxFileAge": "36500d"}

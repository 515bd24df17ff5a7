"""Streaming metrics, updated incrementally as reports arrive.

Each function takes a stream of reports (the account columns, ``file_path`` and ``arrived_at``) and an
output directory. Dashboard metrics are computed with the same functions as in the batch job.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, window

from riskflow.functions.file_names import matches_chunk_glob
from riskflow.operators import activity, charts
from riskflow.schema import ACCOUNT_COLUMNS, LIMIT_COL
from riskflow.sql_text import to_ddl
from riskflow.storage.live_table import LiveTable
from riskflow.storage.scratch import materialized
from riskflow.streaming.job import StreamJob, maintain_aggregate, upsert_rows


def summary_cards(reports: DataFrame, output: str) -> StreamJob:
    """Maintain the dashboard's three summary metrics."""
    return maintain_aggregate(
        reports.filter(matches_chunk_glob()), charts.summary_cards, output
    )


def education_default_share(reports: DataFrame, output: str) -> StreamJob:
    """Maintain the dashboard's share of defaults by education level."""
    return maintain_aggregate(
        reports.filter(matches_chunk_glob()), charts.default_share_by, output
    )


def status_profile(reports: DataFrame, output: str) -> StreamJob:
    """Maintain the dashboard's average payment status by month."""
    return maintain_aggregate(
        reports.filter(matches_chunk_glob()), charts.average_status_by_month, output
    )


def limit_histogram(
    reports: DataFrame,
    output: str,
    low: int = 0,
    high: int = 1_000_000,
    bins: int = charts.HISTOGRAM_BINS,
) -> StreamJob:
    """Maintain the dashboard's credit limit histogram. Bounds are fixed because a stream's range is unknown."""
    count_by_bin = partial(
        charts.count_by_bin, column=LIMIT_COL, low=low, high=high, bins=bins
    )
    return maintain_aggregate(
        reports.filter(matches_chunk_glob()), count_by_bin, output
    )


def interval_statistics(reports: DataFrame, output: str, seconds: int = 5) -> StreamJob:
    """Maintain the monitor's statistics per tumbling window of arrival time. Late files are never dropped."""
    windowed_df = reports.withColumn(
        "interval_start", window("arrived_at", f"{seconds} seconds")["start"]
    )
    return upsert_rows(
        activity.compute_row_totals(windowed_df, ["interval_start"]),
        "interval_start",
        partial(activity.aggregate_totals, key="interval_start"),
        partial(activity.statistics, key="interval_start"),
        output,
    )


def missing_values(reports: DataFrame, output: str) -> StreamJob:
    """Report null counts per file for the columns that contain nulls. Counts are stored as one row per file."""
    count_columns = (*ACCOUNT_COLUMNS, "total_records")
    null_flags_df = reports.selectExpr(
        "file_path",
        *(f"CAST({name} IS NULL AS bigint) AS {name}" for name in ACCOUNT_COLUMNS),
        "1L AS total_records",
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("file_path")
            .sum(*count_columns)
            .toDF("file_path", *count_columns)
        )

    def unpivot_counts(counts_df: DataFrame) -> DataFrame:
        unpivoted_df = counts_df.unpivot(
            ["file_path", "total_records"],
            list(ACCOUNT_COLUMNS),
            "column_name",
            "missing_count",
        )
        return unpivoted_df.filter("missing_count > 0").select(
            "file_path", "column_name", "missing_count", "total_records"
        )

    return upsert_rows(null_flags_df, "file_path", sum_counts, unpivot_counts, output)


def running_bill_average(reports: DataFrame, output: str) -> StreamJob:
    """Maintain the running average of the latest bill amount across files, in arrival order.

    A late file changes the average for every subsequent file. The table stores each file's totals alongside
    its metrics, so a batch only rewrites rows from its earliest affected arrival time onward. When files are
    processed in order, a batch writes only the rows for its own files.
    """
    spark = reports.sparkSession
    metric_types = {"records_so_far": "bigint", "running_avg_bill_amt1": "double"}
    row_totals_df = activity.compute_row_totals(reports, ["file_path", "arrived_at"])
    column_types = dict(row_totals_df.dtypes) | metric_types

    def aggregate_by_file(df: DataFrame) -> DataFrame:
        return activity.aggregate_totals(
            df, "file_path", F.min("arrived_at").alias("arrived_at")
        )

    def get_latest_per_file(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("file_path")
            .agg(max_by(struct("*"), "batch_id").alias("row"))
            .select("row.*")
        )

    table = LiveTable(
        spark,
        f"{output}/table",
        f"{to_ddl(column_types)}, batch_id bigint",
        "file_path",
        get_latest_per_file,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        existing_df = table.read().select(*row_totals_df.columns)
        with materialized(aggregate_by_file(batch_df), "arrivals") as incoming_df:
            affected_df = incoming_df.unionByName(
                existing_df.join(incoming_df, "file_path", "left_semi")
            )
            cutoff = lit(
                affected_df.agg(F.min("arrived_at").cast("string")).first()[0]
            ).cast("timestamp_ntz")
            # Files before the cutoff are aggregated into one row with a null path, which seeds the running totals.
            masked_columns = {
                name: when(col("arrived_at") >= cutoff, col(name))
                for name in ("file_path", "arrived_at")
            }
            with materialized(
                aggregate_by_file(
                    existing_df.withColumns(masked_columns).unionByName(incoming_df)
                ),
                "later-files",
            ) as file_totals_df:
                updated_df = activity.with_running_bill_average(file_totals_df).filter(
                    "file_path IS NOT NULL"
                )
                table.upsert(
                    updated_df.select(
                        *column_types, lit(batch_id).cast("bigint").alias("batch_id")
                    ),
                    batch_id,
                )

    writer = row_totals_df.writeStream.foreachBatch(upsert_batch)
    return StreamJob(
        spark, writer, output, lambda: table.read().select("file_path", *metric_types)
    )

"""Feed audit checks: missing and late chunks, duplicate ids and high payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from riskflow.functions.bands import limit_category
from riskflow.functions.file_names import parse_chunk_number, parent_path
from riskflow.operators.activity import HIGH_PAYMENT_THRESHOLD, is_high_payment
from riskflow.operators.ordering import BUCKET_COL, with_running_minima
from riskflow.schema import (
    ACCOUNT_COLUMNS,
    CATEGORY_COL,
    ID_COL,
    LABEL_COL,
    NEWEST_PAYMENT,
)


def build_delivery_report(files: DataFrame) -> DataFrame:
    """Count chunk files, other files, missing chunks and late chunks per folder.

    A chunk is late if a higher-numbered chunk arrived before it. This is checked against the running
    minimum arrival time in descending chunk order. Two paths can resolve to the same folder and chunk
    number; ties are ordered by latest arrival first, so that neither marks the other as late.
    """
    parsed = files.select(
        parent_path().alias("folder"),
        parse_chunk_number().alias("chunk_no"),
        "arrived_at",
    )
    chunk_desc_key = -col("chunk_no")
    # Chunk numbers are below 2**30, giving at most 2**15 buckets of 2**15 numbers each.
    bucketed = parsed.filter("chunk_no IS NOT NULL").withColumn(
        BUCKET_COL, shiftright(chunk_desc_key, 15)
    )
    arrival_desc_key = expr("TIMESTAMP_NTZ '1970-01-01' - arrived_at")
    chunks = with_running_minima(
        bucketed, ["folder"], struct(chunk_desc_key, arrival_desc_key), ["arrived_at"]
    )
    all_files = chunks.unionByName(
        parsed.filter("chunk_no IS NULL"), allowMissingColumns=True
    )
    return all_files.groupBy("folder").agg(
        count("chunk_no").alias("chunk_files"),
        count_if(col("chunk_no").isNull()).alias("other_files"),
        F.max("chunk_no").alias("highest_chunk"),
        coalesce(F.max("chunk_no") + 1 - count_distinct("chunk_no"), lit(0)).alias(
            "missing_chunks"
        ),
        count_if(col("arrived_at") > col("arrived_at_so_far")).alias("late_chunks"),
    )


def find_duplicate_ids(reports: DataFrame) -> DataFrame:
    """Return the ids with multiple reports and flag those whose reports conflict.

    To avoid skew, both distinct counts first group by the id and the counted columns. This spreads a
    hot key across tasks, leaving only partial counts to merge in a single task. Both results are then
    partitioned by id, so the join needs no further shuffle.
    """
    reports_with_id = reports.filter(col(ID_COL).isNotNull())
    duplicate_counts = (
        reports_with_id.groupBy(*ACCOUNT_COLUMNS)
        .count()
        .groupBy(ID_COL)
        .agg(F.sum("count").alias("report_count"), count("*").alias("distinct_reports"))
        .filter("report_count > 1")
    )
    file_counts = reports_with_id.groupBy(ID_COL).agg(
        count_distinct("file_path").alias("file_count")
    )
    return duplicate_counts.join(file_counts.hint("merge"), ID_COL).withColumn(
        "has_conflict", col("distinct_reports") > 1
    )


def high_payments_by_category(
    reports: DataFrame, threshold: int = HIGH_PAYMENT_THRESHOLD
) -> DataFrame:
    """Summarize high-payment anomalies per credit-limit category: count, accounts, defaults and amount."""
    is_anomaly = is_high_payment(threshold)
    return reports.groupBy(limit_category().alias(CATEGORY_COL)).agg(
        count("*").alias("total_records"),
        count_if(is_anomaly).alias("anomaly_count"),
        count_distinct(when(is_anomaly, col(ID_COL))).alias("anomaly_accounts"),
        count_if(is_anomaly & (col(LABEL_COL) == 1)).alias("anomaly_defaults"),
        F.sum(when(is_anomaly, col(NEWEST_PAYMENT)).otherwise(0)).alias(
            "anomaly_payment_sum"
        ),
    )

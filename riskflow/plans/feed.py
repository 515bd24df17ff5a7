"""Queries that write and compact chunk files and audit feed deliveries."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.bands import limit_category
from riskflow.jobs import chunks
from riskflow.operators import feed_audit, sketches
from riskflow.plans import shared_sql as sql
from riskflow.plans.inputs import feed_files
from riskflow.schema import CATEGORY_COL, LIMIT_COL, NEWEST_BILL, NEWEST_PAYMENT
from riskflow.sources.tables import read_table, table_path
from riskflow.storage.scratch import create_scratch_folder


def write_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into CSV files of 1,000 rows and return a file manifest."""
    return chunks.write_chunks(
        spark,
        table_path(data_dir, "card_export"),
        create_scratch_folder(spark, "chunks").path,
    )


WRITE_CHUNK_FILES_SQL = """
SELECT chunk_no, 'credit_chunk_' || chunk_no || '.csv' AS file_name, count(*) AS row_count,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (SELECT row_no, (row_number() OVER (ORDER BY row_no) - 1) // 1000 AS chunk_no FROM card_export)
GROUP BY chunk_no
"""


def read_chunk_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all files matching the chunk glob into one Parquet table and return its rows."""
    with feed_files(spark, data_dir) as feed_dir:
        return chunks.compact_chunks(
            spark, feed_dir, create_scratch_folder(spark, "accounts").path
        )


READ_CHUNK_FOLDERS_SQL = f"SELECT {sql.ACCOUNT_PROJECTION} FROM ({sql.CHUNK_REPORTS})"


def chunk_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing chunks, out-of-order chunks and non-chunk files per delivery folder."""
    return feed_audit.build_delivery_report(read_table(spark, data_dir, "feed_files"))


CHUNK_DELIVERY_CHECK_SQL = r"""
WITH files AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, arrived_at,
           TRY_CAST(regexp_extract(file_path, '(?:^|/)credit_chunk_(0|[1-9][0-9]{0,8})\.csv$', 1) AS BIGINT) AS n
    FROM feed_files)
SELECT folder, count(n) AS chunk_files, count(*) - count(n) AS other_files, max(n) AS highest_chunk,
       coalesce(max(n) + 1 - count(DISTINCT n), 0) AS missing_chunks, count(*) FILTER (late) AS late_chunks
FROM (SELECT *, EXISTS (FROM files AS higher WHERE higher.folder = files.folder AND higher.n > files.n
                        AND higher.arrived_at < files.arrived_at) AS late
      FROM files)
GROUP BY folder
"""


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, distinguishing exact duplicates from conflicting records."""
    return feed_audit.find_duplicate_ids(read_table(spark, data_dir, "card_feed"))


REPEATED_ID_REPORT_SQL = f"""
SELECT id, count(*) AS report_count, count(DISTINCT ({sql.ACCOUNT_PROJECTION})) AS distinct_reports,
       count(DISTINCT file_path) AS file_count, distinct_reports > 1 AS has_conflict
FROM card_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def high_payments_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monitor's high-payment alerts by credit-limit category."""
    return feed_audit.high_payments_by_category(
        read_table(spark, data_dir, "card_feed")
    )


HIGH_PAYMENTS_BY_BAND_SQL = f"""
SELECT {sql.LIMIT_CATEGORY} AS credit_limit_category, count(*) AS total_records,
       count(*) FILTER (pay_amt1 > 50000) AS anomaly_count,
       count(DISTINCT id) FILTER (pay_amt1 > 50000) AS anomaly_accounts,
       count(*) FILTER (pay_amt1 > 50000 AND default_payment_next_month = 1) AS anomaly_defaults,
       CAST(coalesce(sum(pay_amt1) FILTER (pay_amt1 > 50000), 0) AS BIGINT) AS anomaly_payment_sum
FROM card_feed GROUP BY ALL
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate limit, bill and payment percentiles to help choose histogram bounds and the anomaly threshold."""
    return sketches.estimate_percentiles(
        read_table(spark, data_dir, "card_feed"),
        [LIMIT_COL, NEWEST_BILL, NEWEST_PAYMENT],
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct customer count, per credit-limit category and overall."""
    feed_df = read_table(spark, data_dir, "card_feed").withColumn(
        CATEGORY_COL, limit_category()
    )
    return sketches.estimate_distinct_customers(feed_df, CATEGORY_COL)

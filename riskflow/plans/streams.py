"""Queries that run a streaming job over the whole feed and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from riskflow.jobs import monitoring
from riskflow.operators import activity
from riskflow.plans import shared_sql as sql
from riskflow.schema import FEATURE_COLUMNS, NEWEST_PAYMENT, STATUS_COLUMNS
from riskflow.sources.archive import list_archived_parts, restore_feed
from riskflow.sources.tables import read_table, stream_table, table_path
from riskflow.storage.scratch import create_scratch_folder, temporary_folder
from riskflow.streaming import figures, records
from riskflow.streaming.monitor import Monitor


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's statistics for each CSV file in the feed, including header-only files."""
    feed_df, files_df = (
        read_table(spark, data_dir, name) for name in ("card_feed", "feed_files")
    )
    with temporary_folder(spark, "inbox") as input_dir:
        list_parts = partial(
            list_archived_parts, restore_feed(feed_df, input_dir, files_df)
        )
        monitor = monitoring.monitor_folder(
            spark,
            input_dir,
            _create_output_dir(spark),
            trigger_seconds=None,
            pieces=list_parts,
        )
    return monitor.statistics()


STREAM_MONITOR_SQL = f"""
SELECT file_path, count(line_no) AS total_records, {sql.ACTIVITY_AGGREGATES}
FROM card_feed FULL JOIN (SELECT file_path FROM feed_files) USING (file_path) GROUP BY ALL
"""


def stream_monitor_by_batch(
    spark: SparkSession, data_dir: str, batches: int = 30
) -> DataFrame:
    """Replay the feed in arrival order with a fixed file count per micro-batch and return per-batch statistics."""
    feed_df, files_df = (
        read_table(spark, data_dir, name) for name in ("card_feed", "feed_files")
    )
    return monitoring.replay_feed(
        feed_df, files_df, _create_output_dir(spark), batches
    ).batch_statistics()


STREAM_MONITOR_BY_BATCH_SQL = f"""
WITH files AS (
    SELECT file_path,
           (row_number() OVER (ORDER BY min(arrived_at), file_path) - 1) // ((count(*) OVER () + 29) // 30) AS batch_id
    FROM (SELECT file_path, arrived_at FROM card_feed UNION ALL FROM feed_files) GROUP BY file_path)
SELECT batch_id, count(DISTINCT file_path) AS file_count, count(line_no) AS total_records, {sql.ACTIVITY_AGGREGATES},
       CAST(coalesce(sum(pay_amt1) FILTER (pay_amt1 > 50000), 0) AS BIGINT) AS anomaly_payment_sum
FROM files LEFT JOIN card_feed USING (file_path) GROUP BY batch_id
"""


def stream_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's stored statistics and anomaly totals per file after a simulated restart.

    The monitor starts with about half of the files available and stops after processing one. The rest
    arrive while it is down. A second run with the same output directory processes the entire backlog,
    and a third run is a no-op.
    """
    feed_df = read_table(spark, data_dir, "card_feed")
    output_dir = _create_output_dir(spark)
    is_initial_file = xxhash64("file_path") < 0

    with temporary_folder(spark, "inbox") as input_dir:
        initial_files = restore_feed(feed_df.filter(is_initial_file), input_dir)
        Monitor(
            spark,
            input_dir,
            output_dir,
            max_files=1,
            pieces=partial(list_archived_parts, initial_files),
        ).job.step()
        list_parts = partial(
            list_archived_parts,
            initial_files.union(
                restore_feed(feed_df.filter(~is_initial_file), input_dir)
            ),
        )
        for _ in range(2):
            monitor = monitoring.monitor_folder(
                spark, input_dir, output_dir, trigger_seconds=None, pieces=list_parts
            )

    agg_exprs = count("*").alias("stored_anomalies"), F.sum(NEWEST_PAYMENT).alias(
        "anomaly_payment_sum"
    )
    anomalies = monitor.anomalies().groupBy("file_path").agg(*agg_exprs)
    statistics = monitor.statistics().drop("anomaly_count")
    return statistics.join(anomalies, "file_path", "left").fillna(
        0, ["stored_anomalies", "anomaly_payment_sum"]
    )


STREAM_MONITOR_RESTART_SQL = """
SELECT file_path, count(*) AS total_records, avg(bill_amt1) AS avg_bill_amt1,
       count(*) FILTER (default_payment_next_month = 1) AS default_count,
       count(*) FILTER (pay_amt1 > 50000) AS stored_anomalies,
       CAST(coalesce(sum(pay_amt1) FILTER (pay_amt1 > 50000), 0) AS BIGINT) AS anomaly_payment_sum
FROM card_feed GROUP BY file_path
"""


def chunk_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into 1,000-row chunks and return the monitor's statistics for each."""
    return monitoring.chunk_and_monitor(
        spark, table_path(data_dir, "card_export"), _create_output_dir(spark)
    )


CHUNK_AND_MONITOR_SQL = f"""
SELECT chunk_no, count(*) AS total_records, {sql.ACTIVITY_AGGREGATES}
FROM (SELECT *, (row_number() OVER (ORDER BY row_no) - 1) // 1000 AS chunk_no FROM ({sql.TYPED_EXPORT}))
GROUP BY chunk_no
"""


def stream_payment_anomalies(
    spark: SparkSession, data_dir: str, threshold: int = activity.HIGH_PAYMENT_THRESHOLD
) -> DataFrame:
    """Emit an alert for each record with a payment above the threshold."""
    return records.payment_alerts(
        *_prepare_feed_and_output(spark, data_dir), threshold
    ).drain()


STREAM_PAYMENT_ANOMALIES_SQL = """
SELECT file_path, line_no, id, pay_amt1, limit_bal FROM card_feed WHERE pay_amt1 > 50000
"""


def stream_trigger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's statistics over five-second tumbling windows of arrival time."""
    return figures.interval_statistics(
        *_prepare_feed_and_output(spark, data_dir)
    ).drain()


STREAM_TRIGGER_STATS_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS interval_start, count(*) AS total_records, {sql.ACTIVITY_AGGREGATES}
FROM card_feed GROUP BY ALL
"""


def stream_running_bill_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative average of the latest month's bill after each file, in arrival order."""
    return figures.running_bill_average(
        *_prepare_feed_and_output(spark, data_dir)
    ).drain()


STREAM_RUNNING_BILL_AVERAGE_SQL = """
SELECT file_path, CAST(sum(count(*)) OVER so_far AS BIGINT) AS records_so_far,
       sum(sum(bill_amt1)) OVER so_far / sum(count(bill_amt1)) OVER so_far AS running_avg_bill_amt1
FROM card_feed GROUP BY file_path WINDOW so_far AS (ORDER BY min(arrived_at), file_path)
"""


def stream_summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the dashboard's summary metrics from the chunk files."""
    return figures.summary_cards(*_prepare_feed_and_output(spark, data_dir)).drain()


STREAM_SUMMARY_CARDS_SQL = f"""
SELECT count(*) AS total_customers, avg(limit_bal) AS avg_credit_limit,
       100 * avg(default_payment_next_month) AS default_rate
FROM ({sql.CHUNK_REPORTS})
"""


def stream_education_default_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the default rate (as a fraction) per education level from the chunk files."""
    return figures.education_default_share(
        *_prepare_feed_and_output(spark, data_dir)
    ).drain()


STREAM_EDUCATION_DEFAULT_SHARE_SQL = f"""
SELECT education, count(default_payment_next_month) AS labelled_records,
       avg(default_payment_next_month) AS default_share
FROM ({sql.CHUNK_REPORTS}) WHERE education IS NOT NULL GROUP BY education
"""


def stream_payment_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the average payment status per month from the chunk files."""
    return (
        figures.status_profile(*_prepare_feed_and_output(spark, data_dir))
        .drain()
        .drop("month_no")
    )


STREAM_PAYMENT_STATUS_PROFILE_SQL = sql.render_per_column(
    lambda name: f"""
    SELECT '{name}' AS status_column, count({name}) AS value_count, avg({name}) AS avg_status
    FROM ({sql.CHUNK_REPORTS})""",
    STATUS_COLUMNS,
    " UNION ALL ",
)


def stream_limit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute a credit-limit histogram (50 bins, 0 to 1,000,000) from the chunk files."""
    return figures.limit_histogram(*_prepare_feed_and_output(spark, data_dir)).drain()


STREAM_LIMIT_HISTOGRAM_SQL = f"""
SELECT CASE WHEN limit_bal < 0 THEN -1 WHEN limit_bal = 1000000 THEN 49 WHEN limit_bal > 1000000 THEN 50
            ELSE limit_bal // 20000 END AS bin_no,
       count(*) AS account_count
FROM ({sql.CHUNK_REPORTS}) WHERE limit_bal IS NOT NULL GROUP BY ALL
"""


def stream_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in each incoming file, omitting columns with no nulls."""
    return figures.missing_values(*_prepare_feed_and_output(spark, data_dir)).drain()


STREAM_MISSING_VALUES_SQL = sql.render_per_column(
    lambda name: f"""
    SELECT file_path, '{name}' AS column_name, count(*) - count({name}) AS missing_count, count(*) AS total_records
    FROM card_feed GROUP BY file_path HAVING missing_count > 0""",
    joined_by=" UNION ALL ",
)


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the feed with the stored accounts' means, deduplicate, and add derived features."""
    accounts = read_table(spark, data_dir, "card_accounts")
    return records.cleaned_reports(
        *_prepare_feed_and_output(spark, data_dir), accounts
    ).drain()


STREAM_PREPROCESS_SQL = f"""
SELECT {sql.PREPROCESSED_PROJECTION} FROM (SELECT DISTINCT * FROM ({sql.filled("card_feed", "card_accounts", FEATURE_COLUMNS)}))
"""


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each account, so that duplicates do not inflate customer counts."""
    return records.latest_reports(*_prepare_feed_and_output(spark, data_dir)).drain()


STREAM_UPSERT_ACCOUNTS_SQL = f"""
SELECT {sql.ACCOUNT_PROJECTION}, arrived_at, count(*) OVER (PARTITION BY id) AS report_count
FROM card_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
"""


def stream_score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's default probability using a model trained on the stored accounts."""
    accounts = read_table(spark, data_dir, "card_accounts")
    return records.scored_reports(
        *_prepare_feed_and_output(spark, data_dir), accounts
    ).drain()


def _prepare_feed_and_output(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    return stream_table(spark, data_dir, "card_feed"), _create_output_dir(spark)


def _create_output_dir(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path

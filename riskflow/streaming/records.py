"""Record-level streaming jobs: alerts, cleaned reports, the latest report per account, and scores.

Each function takes a stream of reports (the account columns, ``file_path``, ``line_no`` and
``arrived_at``) and an output directory.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct

from riskflow.model import logistic
from riskflow.model.dataset import has_features, is_usable
from riskflow.operators.activity import (
    ANOMALY_COLUMNS,
    HIGH_PAYMENT_THRESHOLD,
    is_high_payment,
)
from riskflow.operators.cleaning import fill_nulls
from riskflow.operators.features import to_preprocessed_schema
from riskflow.operators.profiling import compute_column_totals
from riskflow.schema import ACCOUNT_COLUMNS, FEATURE_COLUMNS, ID_COL, LABEL_COL
from riskflow.storage.filesystem import Location
from riskflow.streaming.arrivals import Stream
from riskflow.streaming.job import (
    StreamJob,
    append_batch,
    append_rows,
    read_appended,
    upsert_rows,
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def payment_alerts(
    reports: Stream, output: str, threshold: int = HIGH_PAYMENT_THRESHOLD
) -> StreamJob:
    """Emit an alert for each report whose latest payment exceeds the threshold."""

    def filter_high_payments(df: DataFrame) -> DataFrame:
        return df.filter(is_high_payment(threshold)).select(
            "file_path", "line_no", *ANOMALY_COLUMNS
        )

    return append_rows(reports.transform(filter_high_payments), output)


def cleaned_reports(reports: DataFrame, output: str, accounts: DataFrame) -> StreamJob:
    """Impute null features with the column means of ``accounts``, then deduplicate the reports.

    The means are computed on the first run and saved in ``output``. If they changed, duplicate reports
    could be imputed differently and no longer match.

    Duplicates can arrive arbitrarily far apart, so every distinct row is kept in state, in RocksDB rather
    than on the heap. A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task.
    An aggregation combines them before the shuffle, and a row is new if its minimum and maximum batch
    timestamps are equal.
    """
    spark = reports.sparkSession
    table_path = f"{output}/table"
    means_file = Location(spark, output) / "means.json"
    if not means_file.exists():
        means_file.create_text(
            json.dumps(compute_column_totals(accounts, FEATURE_COLUMNS).truncated_means)
        )

    imputed_df = fill_nulls(
        reports.select(*ACCOUNT_COLUMNS), json.loads(means_file.read_text())
    )
    grouped = imputed_df.withColumn("batch_time", current_timestamp()).groupBy(
        *ACCOUNT_COLUMNS
    )
    flagged_df = grouped.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    cleaned_df = to_preprocessed_schema(flagged_df.filter("is_new").drop("is_new"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, table_path, batch_id)

    writer = cleaned_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(
        spark,
        writer,
        output,
        lambda: read_appended(spark, table_path, cleaned_df.schema),
        _ROCKSDB_STATE_SETTINGS,
    )


def latest_reports(reports: Stream, output: str) -> StreamJob:
    """Maintain the latest report and the report count for each account ID.

    Reports are ordered by arrival time, file path and line number, not by processing time. Using an
    aggregation instead of a window lets each task reduce a hot key to one row before the shuffle.
    """

    def key_by_id(df: DataFrame) -> DataFrame:
        report_struct = struct(
            "arrived_at", "file_path", "line_no", *FEATURE_COLUMNS, LABEL_COL
        )
        valid_df = df.filter(col(ID_COL).isNotNull())
        return valid_df.select(
            ID_COL,
            report_struct.alias("report"),
            lit(1).cast("bigint").alias("report_count"),
        )

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        return df.groupBy(ID_COL).agg(
            F.max("report").alias("report"), F.sum("report_count").alias("report_count")
        )

    def flatten_report(df: DataFrame) -> DataFrame:
        return df.select(ID_COL, "report.*", "report_count").select(
            *ACCOUNT_COLUMNS, "arrived_at", "report_count"
        )

    return upsert_rows(
        reports.transform(key_by_id), ID_COL, aggregate_by_id, flatten_report, output
    )


def scored_reports(reports: Stream, output: str, accounts: DataFrame) -> StreamJob:
    """Score each report's probability of default. The score is null if any feature is missing.

    The model is trained on ``accounts`` on the first run and saved in ``output``, so all scores
    in the table come from the same model.
    """
    model_file = Location(reports.sparkSession, output) / "model.json"
    if not model_file.exists():
        logistic.fit(accounts.filter(is_usable())).save(model_file)
    model = logistic.DefaultModel.load(model_file)

    def compute_scores(df: DataFrame) -> DataFrame:
        is_scored = has_features().alias("is_scored")
        return model.score(df).select(
            "file_path", "line_no", ID_COL, is_scored, "probability", "prediction"
        )

    return append_rows(reports.transform(compute_scores), output)

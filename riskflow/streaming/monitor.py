"""Monitor a directory, computing statistics and flagging unusually high payments for each new CSV file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from riskflow.literals import create_literal_df
from riskflow.operators import activity
from riskflow.reporting import log
from riskflow.schema import ACCOUNT_TYPES, LABEL_COL, NEWEST_BILL, NEWEST_PAYMENT
from riskflow.session import small_file_conf
from riskflow.sources.chunks import read_reports
from riskflow.sources.listing import escape_glob, stream_file_listing
from riskflow.sql_text import to_ddl
from riskflow.storage.live_table import Transform
from riskflow.streaming.job import StreamJob, append_batch, read_appended

_TOTALS_TYPES = dict.fromkeys(activity.TOTAL_COLUMNS, "bigint")
_ANOMALY_TYPES = {name: ACCOUNT_TYPES[name] for name in activity.ANOMALY_COLUMNS}


def to_whole_file_splits(arrived: DataFrame) -> DataFrame:
    """Treat each file as a single split, reported under its own path."""
    return arrived.withColumn("reported_as", col("file_path"))


class Monitor:
    """Watches ``folder`` and appends to the ``statistics`` and ``anomalies`` tables in ``output``.

    The stream source is the file listing, limited to ``max_files`` per trigger. Each micro-batch reads exactly
    the listed files, so ``statistics`` has one row per file, including header-only files.

    If a listed file represents multiple splits, ``pieces`` expands the listing to those splits and adds a
    ``reported_as`` column with the path to report them under.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str,
        threshold: int = activity.HIGH_PAYMENT_THRESHOLD,
        max_files: int | None = None,
        multiline: bool = False,
        pieces: Transform = to_whole_file_splits,
    ):
        self._spark = spark
        self._threshold = threshold
        self._multiline = multiline
        self._pieces = pieces
        self._statistics = f"{output}/statistics"
        self._anomalies = f"{output}/anomalies"
        writer = stream_file_listing(spark, folder, max_files).writeStream.foreachBatch(
            self._store
        )
        self.job = StreamJob(spark, writer, output, self.statistics)

    def statistics(self) -> DataFrame:
        """Return the record count, average latest bill, defaults and anomalies per file."""
        return activity.statistics(
            self._read(self._statistics, _TOTALS_TYPES), "file_path"
        )

    def batch_statistics(self) -> DataFrame:
        """Return the :meth:`statistics` metrics per micro-batch, plus the file count and sum of anomalous payments."""
        combined_df = self._read(self._statistics, _TOTALS_TYPES).unionByName(
            self.anomalies(), allowMissingColumns=True
        )
        file_count = count("total_records").alias("file_count")
        payment_sum = coalesce(F.sum(NEWEST_PAYMENT), lit(0)).alias(
            "anomaly_payment_sum"
        )
        totals_df = activity.aggregate_totals(
            combined_df, "batch_id", file_count, payment_sum
        )
        return totals_df.select(
            "batch_id", "file_count", *activity.output_columns(), "anomaly_payment_sum"
        )

    def anomalies(self) -> DataFrame:
        """Return the file path, account ID, payment, credit limit and batch ID of each anomaly."""
        return self._read(self._anomalies, _ANOMALY_TYPES)

    def _read(self, table: str, column_types: dict[str, str]) -> DataFrame:
        return read_appended(
            self._spark,
            table,
            StructType.fromDDL(
                f"file_path string, {to_ddl(column_types)}, batch_id bigint"
            ),
        )

    def _store(self, arrived: DataFrame, batch_id: int) -> None:
        spark = self._spark
        splits = (
            self._pieces(arrived).select("path", "file_path", "reported_as").collect()
        )
        path_lookup_df = create_literal_df(
            spark,
            [split[1:] for split in splits],
            "file_path string, reported_as string",
        )
        paths = [escape_glob(split.path) for split in splits]
        columns = [*_ANOMALY_TYPES, NEWEST_BILL, LABEL_COL]
        with small_file_conf(spark):
            reports = read_reports(
                spark, paths, columns, multiline=self._multiline
            ).join(path_lookup_df, "file_path")

        reported_path = col("reported_as").alias("file_path")
        row_totals_df = activity.compute_row_totals(
            reports, [reported_path, *_ANOMALY_TYPES], self._threshold
        ).persist()
        try:
            all_files_df = row_totals_df.unionByName(
                path_lookup_df.select(reported_path), allowMissingColumns=True
            )
            totals_df = activity.aggregate_totals(all_files_df, "file_path")
            append_batch(
                totals_df.withColumn("avg_bill_amt1", activity.mean_bill()),
                self._statistics,
                batch_id,
            )
            append_batch(
                row_totals_df.filter("anomaly_count = 1").select(
                    "file_path", *_ANOMALY_TYPES
                ),
                self._anomalies,
                batch_id,
            )
            if log.isEnabledFor(logging.INFO):
                summary_df = activity.aggregate_totals(
                    totals_df.withColumn("batch_id", lit(batch_id)), "batch_id"
                )
                log.info(
                    "Stored %s", activity.statistics(summary_df, "batch_id").first()
                )
        finally:
            row_totals_df.unpersist()

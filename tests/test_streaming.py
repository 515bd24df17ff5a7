"""Test that streaming results match batch results regardless of micro-batch boundaries or failures."""

import os
import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, substring_index

from riskflow.plans import streams
from riskflow.schema import LABEL_COL
from riskflow.sources.tables import read_table, stream_table, table_path
from riskflow.streaming import figures, monitor, records
from riskflow.streaming.monitor import Monitor
from tests.compare import assert_matches_sql, assert_rows
from tests.failures import InjectedFailure, failing_commit, uncommit_last_batch
from tests.tables import NOON, account, write_csv, write_table
from tests.traffic import track_row_metrics


class IncrementalFeed:
    """A data directory that receives the feed in three random parts, each mixing source files and arrival times."""

    def __init__(self, data_dir, folder):
        self.rows = pq.read_table(table_path(data_dir, "card_feed")).to_pylist()
        random.Random(5).shuffle(self.rows)
        self.folder = folder
        self.output = folder / "output"
        (folder / "card_feed.parquet").mkdir()

    def deliver(self, part):
        write_table(
            self.folder / "card_feed.parquet" / f"{part}.parquet",
            "card_feed",
            self.rows[part::3],
        )

    def job(self, spark, build, *args):
        return build(
            stream_table(spark, str(self.folder), "card_feed"), str(self.output), *args
        )


@pytest.mark.parametrize(
    ("build", "statement"),
    [
        (figures.summary_cards, streams.STREAM_SUMMARY_CARDS_SQL),
        (figures.education_default_share, streams.STREAM_EDUCATION_DEFAULT_SHARE_SQL),
        (figures.status_profile, streams.STREAM_PAYMENT_STATUS_PROFILE_SQL),
        (figures.limit_histogram, streams.STREAM_LIMIT_HISTOGRAM_SQL),
        (figures.interval_statistics, streams.STREAM_TRIGGER_STATS_SQL),
        (figures.missing_values, streams.STREAM_MISSING_VALUES_SQL),
        (figures.running_bill_average, streams.STREAM_RUNNING_BILL_AVERAGE_SQL),
        (records.payment_alerts, streams.STREAM_PAYMENT_ANOMALIES_SQL),
        (records.latest_reports, streams.STREAM_UPSERT_ACCOUNTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_after_restarts_and_replay(
    spark, tmp_path, awkward_data, build, statement
):
    feed = IncrementalFeed(awkward_data, tmp_path)
    initial_dtypes = feed.job(spark, build).drain().dtypes
    for part in range(3):
        feed.deliver(part)
        result_df = feed.job(spark, build).drain()
        if part == 1:
            uncommit_last_batch(feed.output)
    assert result_df.dtypes == initial_dtypes
    assert_matches_sql(result_df.drop("month_no"), awkward_data, statement)


def test_running_average_recovers_from_failure_before_commit(
    spark, tmp_path, awkward_data
):
    feed = IncrementalFeed(awkward_data, tmp_path)
    feed.deliver(0)
    feed.job(spark, figures.running_bill_average).drain()
    feed.deliver(1)
    with failing_commit(), pytest.raises(StreamingQueryException):
        feed.job(spark, figures.running_bill_average).drain()
    feed.deliver(2)
    result_df = feed.job(spark, figures.running_bill_average).drain()
    assert_matches_sql(result_df, awkward_data, streams.STREAM_RUNNING_BILL_AVERAGE_SQL)


def test_cleaning_persists_seen_rows_and_imputation_means_across_restarts(
    spark, tmp_path, awkward_data
):
    feed = IncrementalFeed(awkward_data, tmp_path)
    accounts_df = read_table(spark, awkward_data, "card_accounts")
    for part in range(3):
        feed.deliver(part)
        result_df = feed.job(
            spark,
            records.cleaned_reports,
            accounts_df.limit(1) if part else accounts_df,
        ).drain()
        if part == 1:
            uncommit_last_batch(feed.output)
    assert_matches_sql(result_df, awkward_data, streams.STREAM_PREPROCESS_SQL)


def test_scoring_reuses_model_across_restarts(spark, tmp_path, small_data):
    feed = IncrementalFeed(small_data, tmp_path)
    accounts_df = read_table(spark, small_data, "card_accounts")
    flipped_labels_df = accounts_df.withColumn(LABEL_COL, 1 - col(LABEL_COL))
    for part in range(3):
        feed.deliver(part)
        result_df = feed.job(
            spark, records.scored_reports, flipped_labels_df if part else accounts_df
        ).drain()
        if part == 1:
            uncommit_last_batch(feed.output)
    assert_rows(result_df, streams.stream_score_accounts(spark, small_data).collect())


@pytest.mark.parametrize(
    "build", [figures.running_bill_average, records.latest_reports]
)
def test_small_batches_after_large_batch_write_and_shuffle_few_rows(
    spark, tmp_path, awkward_data, build
):
    feed = IncrementalFeed(awkward_data, tmp_path)

    def ingest_batch(ids):
        rows = [
            {
                "id": n,
                "file_path": str(n),
                "line_no": 2,
                "arrived_at": NOON + timedelta(0, n),
            }
            for n in ids
        ]
        write_table(
            tmp_path / "card_feed.parquet" / f"{ids[0]}.parquet", "card_feed", rows
        )
        return feed.job(spark, build).drain()

    ingest_batch(range(20_000))
    with track_row_metrics(spark) as metrics:
        for account_id in range(20_000, 20_004):
            result_df = ingest_batch([account_id])
        assert len(result_df.collect()) == 20_004
    assert 0 < metrics["written"] < 50 and metrics["shuffled"] < 200


@pytest.fixture
def inbox(tmp_path):
    reports = [
        account(id=1, bill_amt1=10, pay_amt1=50_000),
        account(id=2, bill_amt1="21.0", pay_amt1=50_001),
    ]
    write_csv(
        tmp_path / "inbox" / "a.csv",
        [*reports, account(bill_amt1=None, **{LABEL_COL: 1})],
    )
    write_csv(tmp_path / "inbox" / "late" / "header_only.csv", [])
    return tmp_path / "inbox"


def with_file_basenames(df):
    return df.withColumn("file_path", substring_index("file_path", "/", -1))


EXPECTED_STATISTICS = [("a.csv", 3, 15.5, 1, 1), ("header_only.csv", 0, None, 0, 0)]


def test_monitor_writes_exactly_once_after_failure_between_table_writes(
    spark, tmp_path, inbox
):
    append_batch = monitor.append_batch

    def fail_on_anomalies(df, table, batch_id):
        if table.endswith("anomalies"):
            raise InjectedFailure("made-up crash")
        append_batch(df, table, batch_id)

    output_dir = tmp_path / "output"
    with patch.object(monitor, "append_batch", fail_on_anomalies), pytest.raises(
        StreamingQueryException
    ):
        Monitor(spark, str(inbox), str(output_dir)).job.drain()
    Monitor(spark, str(inbox), str(output_dir)).job.drain()
    uncommit_last_batch(output_dir)
    restarted_monitor = Monitor(spark, str(inbox), str(output_dir))
    assert_rows(with_file_basenames(restarted_monitor.job.drain()), EXPECTED_STATISTICS)
    assert_rows(restarted_monitor.batch_statistics(), [(0, 2, 3, 15.5, 1, 1, 50_001)])
    assert_rows(
        with_file_basenames(restarted_monitor.anomalies()),
        [("a.csv", 2, 50_001, 10_000, 0)],
    )


def test_step_processes_one_batch_and_restart_without_new_input_is_noop(
    spark, tmp_path, inbox
):
    def create_job():
        return Monitor(spark, str(inbox), str(tmp_path / "output"), max_files=1).job

    assert create_job().step().count() == 1
    for _ in range(2):
        assert_rows(with_file_basenames(create_job().drain()), EXPECTED_STATISTICS)
        assert len(list((tmp_path / "output" / "statistics").glob("batch_id=*"))) == 2
    assert_rows(with_file_basenames(create_job().step()), EXPECTED_STATISTICS)


def test_running_monitor_writes_one_correct_row_per_new_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    query = Monitor(spark, str(tmp_path / "inbox"), str(tmp_path / "output")).job.start(
        0.1
    )
    try:
        for file_index in range(300):
            write_csv(tmp_path / "inbox" / f"{file_index}.csv", [account()])
            time.sleep(0.015)
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    stats_df = spark.read.parquet(str(tmp_path / "output" / "statistics"))
    assert_rows(stats_df.select("total_records"), [(1,)] * 300)


def test_monitor_writes_one_row_per_multipart_archived_file(spark, awkward_data):
    stats_df = spark.read.parquet(
        *streams.stream_monitor(spark, awkward_data).inputFiles()
    )
    columns = (
        "file_path",
        "total_records",
        "avg_bill_amt1",
        "default_count",
        "anomaly_count",
    )
    assert_matches_sql(
        stats_df.select(*columns), awkward_data, streams.STREAM_MONITOR_SQL
    )


def test_monitor_maps_columns_by_header_name(spark, tmp_path, inbox):
    write_csv(inbox / "{short}*.csv", ["70000,8"], "PAY_AMT1,BILL_AMT1")
    stats_df = Monitor(spark, str(inbox), str(tmp_path / "output")).job.drain()
    assert_rows(
        with_file_basenames(stats_df),
        [*EXPECTED_STATISTICS, ("%7Bshort%7D*.csv", 1, 8, 0, 1)],
    )


def test_monitor_reads_file_with_old_modification_time(spark, tmp_path, inbox):
    def run_monitor():
        return Monitor(spark, str(inbox), str(tmp_path / "output")).job.drain()

    run_monitor()
    os.utime(write_csv(inbox / "old.csv", [account()]), (86_400, 86_400))
    assert_rows(
        with_file_basenames(run_monitor()),
        [*EXPECTED_STATISTICS, ("old.csv", 1, 1, 0, 0)],
    )


def test_monitor_processes_new_files_and_stops_on_request(spark, tmp_path, inbox):
    file_monitor = Monitor(spark, str(inbox), str(tmp_path / "output"), threshold=0)
    stop_event = threading.Event()

    def wait_for_files(count):
        deadline = time.monotonic() + 120
        while file_monitor.statistics().filter("total_records > 0").count() < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(file_monitor.job.run_until, stop_event, 0.2)
        try:
            wait_for_files(1)
            write_csv(inbox / "b.csv", [account()])
            wait_for_files(2)
        finally:
            stop_event.set()
        assert future.result(timeout=120).count() == 3
    assert file_monitor.anomalies().count() == 4
    assert not spark.streams.active

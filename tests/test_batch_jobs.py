"""Integration tests for the batch jobs on real files, covering output, overwrite behaviour and reporting."""

import csv
import logging
import os

import pytest

from riskflow.jobs import chunks, dashboard, monitoring, preprocess
from riskflow.literals import create_literal_df
from riskflow.operators.cleaning import fill_with_means
from riskflow.schema import ACCOUNT_COLUMNS
from riskflow.sources.tables import read_table, table_path
from tests.compare import assert_rows
from tests.tables import HEADER, LONG_MAX, account, write_csv


def list_visible_files(directory):
    return sorted(name for name in os.listdir(directory) if name[0] not in "._")


def test_preprocess_imputes_before_deduplicating_and_logs_summary(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "riskflow")
    source = write_csv(
        tmp_path / "export.csv",
        [account(age=age) for age in (20, "20.0", 51, 30, "NA")],
    )
    for _ in range(2):
        preprocess.preprocess(spark, source, str(tmp_path / "clean"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "clean")).select("age"), [(20,), (51,), (30,)]
    )
    expected_logs = (
        "Export, columns: id bigint",
        "age: 1",
        "sex: none",
        "Preprocessed table, first rows",
        "3 of 5 rows",
    )
    assert [message for message in expected_logs if message not in caplog.text] == []


def test_imputed_means_are_exact_and_truncated_toward_zero(spark):
    rows = [(LONG_MAX, -1, None), (LONG_MAX - 3, 0, None), (None, None, None)]
    imputed_df = fill_with_means(
        create_literal_df(spark, rows, "huge bigint, small int, void int"),
        ["huge", "small", "void"],
    )
    assert_rows(imputed_df, [*rows[:2], (LONG_MAX - 2, 0, None)])


@pytest.mark.parametrize(("chunk_size", "files"), [(170, 13), (700, 3), (5000, 1)])
def test_chunk_files_preserve_export_order_and_values(
    spark, tmp_path, awkward_data, chunk_size, files
):
    output_dir = tmp_path / "my chunks"
    manifest_df = chunks.write_chunks(
        spark, table_path(awkward_data, "card_export"), str(output_dir), chunk_size
    )
    file_names = [row.file_name for row in manifest_df.orderBy("chunk_no").collect()]
    assert (
        list_visible_files(output_dir) == sorted(file_names)
        and len(file_names) == files
    )
    assert not [path for path in output_dir.iterdir() if path.is_dir()]

    written_rows = []
    for name in file_names:
        with open(output_dir / name, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert tuple(header) == ACCOUNT_COLUMNS
        written_rows += rows
    export_rows = (
        read_table(spark, awkward_data, "card_export")
        .orderBy("row_no")
        .drop("row_no")
        .collect()
    )
    assert written_rows == [[field or "" for field in row] for row in export_rows]


def test_rechunking_removes_stale_chunks(spark, tmp_path):
    source = write_csv(
        tmp_path / "export.csv", [account(id=account_id) for account_id in range(10)]
    )
    for chunk_size in (2, 6):
        chunks.write_chunks(spark, source, str(tmp_path / "chunks"), chunk_size)
    assert list_visible_files(tmp_path / "chunks") == [
        "credit_chunk_0.csv",
        "credit_chunk_1.csv",
    ]
    compacted_df = chunks.compact_chunks(
        spark, str(tmp_path / "chunks"), str(tmp_path / "table")
    )
    assert_rows(compacted_df.select("id"), [(account_id,) for account_id in range(10)])


def test_chunk_rename_tasks_are_idempotent(spark, tmp_path, monkeypatch):
    dataframe_class = type(spark.range(1))
    foreach_partition = dataframe_class.foreachPartition
    monkeypatch.setattr(
        dataframe_class,
        "foreachPartition",
        lambda df, func: [foreach_partition(df, func) for _ in range(2)],
    )
    chunks.write_chunks(
        spark,
        write_csv(tmp_path / "export.csv", [account()] * 3),
        str(tmp_path / "chunks"),
        2,
    )
    assert list_visible_files(tmp_path / "chunks") == [
        "credit_chunk_0.csv",
        "credit_chunk_1.csv",
    ]


def test_monitoring_excludes_stats_from_previous_export(spark, tmp_path):
    for row_count, expected in ((3, [(0, 2), (1, 1)]), (1, [(0, 1)])):
        source = write_csv(tmp_path / "export.csv", [account()] * row_count)
        stats_df = monitoring.chunk_and_monitor(
            spark, source, str(tmp_path / "runs"), chunk_size=2
        )
        assert_rows(stats_df.select("chunk_no", "total_records"), expected)
    with pytest.raises(FileNotFoundError, match="no account export"):
        monitoring.chunk_and_monitor(
            spark, str(tmp_path / "absent.csv"), str(tmp_path / "runs")
        )


def test_dashboard_refresh_ingests_new_chunks(spark, tmp_path):
    for chunk_no in range(2):
        write_csv(
            tmp_path / "inbox" / f"credit_chunk_{chunk_no}.csv",
            [account(default_payment_next_month=chunk_no)],
        )
        panels_df = dashboard.refresh_dashboard(
            spark, str(tmp_path / "inbox"), str(tmp_path / "panels")
        )
    cards_df = panels_df.filter("panel = 'cards'").drop("panel")
    assert_rows(
        cards_df,
        [("total_customers", 2), ("avg_credit_limit", 10_000), ("default_rate", 50)],
    )
    history_df = (
        spark.read.parquet(str(tmp_path / "panels"))
        .filter("item = 'total_customers'")
        .orderBy("refreshed_at")
    )
    assert [row.figure for row in history_df.collect()] == [1, 2]


def test_swapped_columns_do_not_corrupt_dashboard_metrics(spark, tmp_path):
    write_csv(
        tmp_path / "inbox" / "credit_chunk_0.csv", [account(limit_bal=100_000, age=30)]
    )
    swapped_header = (
        HEADER.replace("LIMIT_BAL", "*")
        .replace(",AGE,", ",LIMIT_BAL,")
        .replace("*", "AGE")
    )
    write_csv(
        tmp_path / "inbox" / "credit_chunk_1.csv",
        [account(limit_bal=30, age=100_000)],
        swapped_header,
    )
    panels_df = dashboard.refresh_dashboard(
        spark, str(tmp_path / "inbox"), str(tmp_path / "panels")
    )
    assert panels_df.filter("item = 'avg_credit_limit'").first().figure == 100_000


def test_rechunking_refuses_to_overwrite_files_from_other_producers(spark, tmp_path):
    source = write_csv(tmp_path / "export.csv", [account()])
    chunks.write_chunks(spark, source, str(tmp_path / "inbox"))
    external_path = write_csv(
        tmp_path / "inbox" / "office_7" / "credit_chunk_0.csv", [account()]
    )
    with pytest.raises(FileExistsError):
        chunks.write_chunks(spark, source, str(tmp_path / "inbox"))
    assert os.path.exists(external_path)

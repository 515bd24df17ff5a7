"""Tests for loading staged CSV files from disk and querying the resulting tables with SQL."""

import gzip
import logging
import os
import uuid

import pytest

from riskflow.jobs.loading import CsvFormat
from riskflow.jobs.payments import get_payment_history
from riskflow.jobs.warehouse import Warehouse, run_warehouse
from riskflow.plans.warehouse import warehouse_build_clean
from riskflow.session import override_conf
from riskflow.storage.versioned import VersionedTable, utc_now
from tests.compare import assert_rows
from tests.failures import InjectedFailure, failing_commit
from tests.tables import HEADER, account, to_csv_line, write_csv


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def stage(tmp_path):
    # The last two rows are intentionally malformed.
    rows = [
        account(id=1, pay_amt1=15),
        account(id=1, pay_amt1=15),
        account(id=2, age="NA"),
        "3,4",
    ]
    write_csv(tmp_path / "stage" / "a.csv", rows)
    return tmp_path / "stage"


def test_warehouse_job_is_idempotent_and_tables_are_queryable(
    spark, tmp_path, stage, namespace, caplog
):
    caplog.set_level(logging.INFO, "riskflow")
    for _ in range(2):
        metrics_df = run_warehouse(
            spark, str(stage), str(tmp_path / "ware house"), namespace
        )
        totals_df = metrics_df.filter(
            "metric IN ('row_count', 'pay_amt1_before', 'pay_amt1_after')"
        ).drop("item")
        assert_rows(
            totals_df,
            [("row_count", 2), ("pay_amt1_before", 30), ("pay_amt1_after", 34)],
        )
    assert_rows(
        spark.sql(f"SELECT id, pay_amt1 FROM {namespace}.accounts_raw"), [(1, 15)] * 2
    )
    assert_rows(
        spark.sql(
            f"SELECT credit_limit_category, pay_amt1 FROM {namespace}.accounts_clean"
        ),
        [("Low", 17)] * 2,
    )
    assert_rows(
        spark.sql(
            f"SELECT line_no, reason, bad_column FROM {namespace}.accounts_quarantine"
        ),
        [(4, "bad_value", "age"), (5, "field_count", None)],
    )
    assert (
        "Raw table, first rows" in caplog.text
        and "Clean table, first rows" in caplog.text
    )


def test_each_file_is_loaded_exactly_once_across_failures_and_retries(
    spark, tmp_path, stage, namespace
):
    def load():
        loader = Warehouse(spark, str(tmp_path / "warehouse"), namespace).raw
        return loader, loader.load(str(stage))

    loader, _ = load()
    (stage / "copy.csv").write_bytes((stage / "a.csv").read_bytes())
    write_csv(stage / "empty.csv", [])
    with failing_commit(), pytest.raises(InjectedFailure):
        load()
    assert loader.accounts().count() == 2

    assert [load()[1] for _ in range(2)] == [2, 0]
    expected_stats = {
        "a.csv": (2, 2, 4),
        "copy.csv": (2, 2, 4),
        "empty.csv": (0, 0, None),
    }
    assert_rows(
        loader.report(),
        [(f"file:{stage}/{name}", *stats) for name, stats in expected_stats.items()],
    )


def test_loaded_files_are_not_reopened(spark, tmp_path, namespace):
    def write_staged_file(name, content, mtime):
        (stage / name).write_bytes(content)
        os.utime(stage / name, (mtime, mtime))

    stage = tmp_path / "the stage"
    loader = Warehouse(spark, str(tmp_path / "warehouse"), namespace).raw
    stage.mkdir()
    csv_bytes = f"{HEADER}\n{to_csv_line(account())}\n".encode()
    write_staged_file("first.csv.gz", gzip.compress(csv_bytes), mtime=2000)
    assert loader.load(str(stage)) == 1
    write_staged_file("backdated.csv", csv_bytes, mtime=1000)
    assert loader.load(str(stage)) == 1

    # Intentionally corrupted: opening this file would fail the load.
    write_staged_file("first.csv.gz", b"no longer gzip", mtime=2000)
    write_staged_file("newest.csv", csv_bytes, mtime=3000)
    assert [loader.load(str(stage)) for _ in range(2)] == [1, 0]
    assert loader.accounts().count() == 3


def test_registers_stored_tables_in_new_namespace(spark, tmp_path, stage, namespace):
    run_warehouse(spark, str(stage), str(tmp_path / "warehouse"), namespace)
    Warehouse(spark, str(tmp_path / "warehouse"), f"{namespace}_new").register_tables()
    for table in ("accounts_raw", "accounts_quarantine", "accounts_clean"):
        assert_rows(
            spark.table(f"{namespace}_new.{table}"),
            spark.table(f"{namespace}.{table}").collect(),
        )


def test_loads_csv_with_custom_separator(spark, tmp_path, namespace):
    write_csv(
        tmp_path / "stage" / "a.csv",
        [to_csv_line(account()).replace(",", ";")],
        HEADER.replace(",", ";"),
    )
    loader = Warehouse(spark, str(tmp_path / "warehouse"), namespace).raw
    loader.load(str(tmp_path / "stage"), layout=CsvFormat(separator=";"))
    assert_rows(loader.accounts(), [account().values()])
    assert_rows(loader.rejects(), [])


@pytest.mark.parametrize("name", ["absent", "absent.parquet"])
def test_missing_stage_error_includes_path(spark, tmp_path, namespace, name):
    with pytest.raises(FileNotFoundError, match=name):
        Warehouse(spark, str(tmp_path / "warehouse"), namespace).raw.load(
            str(tmp_path / name)
        )


@pytest.mark.parametrize("skip", [0, 2])
def test_skips_headers_by_position_and_preserves_reject_line_numbers_across_splits(
    spark, tmp_path, skip
):
    lines = [
        to_csv_line(account(id=line_no)) if line_no != 150 else "broken\ron purpose"
        for line_no in range(1, 201)
    ]
    write_csv(tmp_path / "stage" / "a [*].csv", lines[1:], header=lines[0])
    loader = Warehouse(spark, str(tmp_path / "warehouse"), f"skip_{skip}").raw
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        loader.load(str(tmp_path / "stage"), layout=CsvFormat(skip_header=skip))
    assert_rows(
        loader.accounts().select("id"),
        [(line_no,) for line_no in range(skip + 1, 201) if line_no != 150],
    )
    assert_rows(
        loader.rejects().select("line_no", "line_text"), [(150, "broken\ron purpose")]
    )


def test_interrupted_load_preserves_committed_batches(spark, tmp_path, namespace):
    for account_id in range(3):
        write_csv(tmp_path / "stage" / f"{account_id}.csv", [account(id=account_id)])
    loader = Warehouse(spark, str(tmp_path / "warehouse"), namespace).raw
    with failing_commit(after=1), pytest.raises(InjectedFailure):
        loader.load(str(tmp_path / "stage"), max_files=2)
    assert_rows(spark.sql(f"SELECT id FROM {namespace}.accounts_raw"), [(0,), (1,)])
    assert loader.load(str(tmp_path / "stage"), max_files=2) == 1
    assert_rows(loader.accounts().select("id"), [(0,), (1,), (2,)])


def test_rebuild_overwrites_clean_table(spark, blank_data, awkward_data):
    warehouse_build_clean(spark, awkward_data)
    databases = spark.sql("SHOW DATABASES").collect()
    rebuilt_df = warehouse_build_clean(spark, blank_data)
    assert spark.sql("SHOW DATABASES").collect() == databases
    assert_rows(spark.table("card_risk_clean.accounts_clean"), rebuilt_df.collect())


def test_sql_reflects_commits_from_any_writer(spark, tmp_path, stage, namespace):
    def assert_payments(expected, table_name=f"{namespace}.accounts_clean"):
        assert_rows(spark.sql(f"SELECT pay_amt1 FROM {table_name}"), [(expected,)] * 2)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), namespace)
    warehouse.append_delivery(str(stage))
    table = VersionedTable(spark, str(tmp_path / "warehouse" / "clean"))
    warehouse.raise_payments()
    assert_payments(17)
    correction_df = spark.sql(
        "SELECT 1 AS id, 99 AS pay_amt1, 'a' AS tag, 0 AS priority"
    )
    table.merge(correction_df, "id", ["pay_amt1"], {"a": utc_now()})
    assert_rows(spark.table(f"{namespace}.accounts_clean"), table.read().collect())
    corrected_at = utc_now()
    table.restore(table.versions()[0])
    assert_payments(15)
    for _ in range(2):
        warehouse.raise_payments()
        assert_payments(17)
    assert_payments(99, warehouse.name_earlier_state(corrected_at))


def test_incremental_load_preserves_updates_and_recovers_from_failure(
    spark, tmp_path, stage, namespace
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), namespace)
    warehouse.append_delivery(str(stage))
    warehouse.raise_payments()
    write_csv(stage / "later.csv", [], header=to_csv_line(account(id=5, pay_amt1=100)))
    with failing_commit(after=1), pytest.raises(InjectedFailure):
        warehouse.append_delivery(str(stage), CsvFormat(skip_header=0))
    for _ in range(2):
        warehouse.append_delivery(str(stage), CsvFormat(skip_header=0))
    assert_rows(
        spark.sql(f"SELECT id, pay_amt1 FROM {namespace}.accounts_clean"),
        [(1, 17), (1, 17), (5, 100)],
    )
    history_df = get_payment_history(warehouse.clean).select(
        "operation", "total_pay_amt1"
    )
    assert_rows(history_df, [("create", 30), ("update", 34), ("append", 134)])

    warehouse.raw.load(str(stage), replace=True, layout=CsvFormat(skip_header=0))
    assert_rows(
        warehouse.append_delivery(str(stage)).select("id", "pay_amt1"),
        [(1, 15), (1, 15), (5, 100)],
    )

"""End-to-end tests that chain CLI commands into typical user workflows."""

import os
import random
import signal
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskflow import cli
from riskflow.reporting import log
from riskflow.schema import LABEL_COL
from riskflow.storage.versioned import utc_now
from tests.compare import assert_rows
from tests.tables import account, write_csv, write_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    original_level = log.level
    yield run_command
    log.setLevel(original_level)


@pytest.fixture
def export(tmp_path):
    rng = random.Random(6)
    payment_delays = [rng.randrange(4) for _ in range(199)]
    rows = [
        account(
            id=account_id,
            pay_0=delay,
            pay_amt1=10,
            **{LABEL_COL: int(rng.random() < delay / 3.5)},
        )
        for account_id, delay in enumerate(payment_delays)
    ]
    return write_csv(
        tmp_path / "export.csv", [*rows, account(id=199, age="NA", pay_amt1=60_000)]
    )


def test_preprocess_train_and_score_commands(spark, run, tmp_path, export):
    for name, options, expected_count in (
        ("filled", [], 200),
        ("complete", ["--strict"], 199),
    ):
        run("preprocess", export, tmp_path / name, *options)
        assert spark.read.parquet(str(tmp_path / name)).count() == expected_count
    assert "|199|1|" in run("train", export, "--output", tmp_path / "model")
    with pytest.raises(FileExistsError):
        run("train", export, "--output", tmp_path / "model")
    assert (
        dict(spark.read.parquet(str(tmp_path / "model" / "coefficients")).collect())[
            "pay_0"
        ]
        > 0.5
    )
    predictions_df = spark.read.parquet(str(tmp_path / "model" / "predictions")).drop(
        "label", "side"
    )
    assert 20 < predictions_df.count() < 60

    assert "|199|NULL|NULL|" in run(
        "score", export, tmp_path / "model", tmp_path / "scores", "--rows", 200
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "scores")).join(
            predictions_df, "id", "left_semi"
        ),
        predictions_df.collect(),
    )


def test_chunk_stream_and_dashboard_commands(run, tmp_path, export):
    inbox = tmp_path / "inbox"
    assert "|1|credit_chunk_1.csv|80|121|200|" in run(
        "chunk", export, inbox, "--chunk-size", 120
    )
    assert "|80|1.0|" in run("monitor", inbox, tmp_path / "monitor", "--once")
    assert "|total_customers|200.0|" in run("dashboard", inbox, tmp_path / "panels")
    for mode, expected_output in (
        ("--read", "|0|NULL|"),
        ("--once", "|200|10000.0|"),
        ("--read", "|200|10000.0|"),
    ):
        assert expected_output in run(
            "stream", inbox, tmp_path / "cards", "--table", "cards", mode
        )
    assert "|81|199|60000|" in run(
        "stream", inbox, tmp_path / "alerts", "--table", "alerts", "--once"
    )

    scoring_args = (
        "stream",
        inbox,
        tmp_path / "scores",
        "--table",
        "scores",
        "--once",
        "--rows",
        200,
    )
    with pytest.raises(SystemExit, match="needs --accounts"):
        run(*scoring_args)
    run("gather", inbox, tmp_path / "accounts")
    assert "|199|false|NULL|NULL|" in run(
        *scoring_args, "--accounts", tmp_path / "accounts"
    )


def test_warehouse_corrections_and_time_travel(spark, run, tmp_path, export):
    staging_dir = tmp_path / "stage"
    warehouse_dir = tmp_path / "warehouse"
    run("stage", export, staging_dir / "monday")
    assert "|bad_value|age|" in run("validate", staging_dir, tmp_path / "quarantine")
    assert "|199|1|201|" in run(
        "load", staging_dir, warehouse_dir, "--namespace", "commands"
    )
    assert "|pay_amt1_after|all|2189.0|" in run(
        "warehouse", staging_dir, warehouse_dir, "--namespace", "commands"
    )

    before_correction = utc_now()
    correction = {
        "correction_id": 1,
        "version_no": 77,
        "id": 0,
        "pay_amt1": 111,
        "committed_at": utc_now(),
    }
    for name in ("payment_corrections", "table_commits"):
        write_table(tmp_path / name, name, [correction])
    run(
        "correct",
        warehouse_dir / "clean",
        tmp_path / "payment_corrections",
        tmp_path / "table_commits",
    )
    assert "|merge|77|1|2289|" in run("history", warehouse_dir / "clean")
    run(
        "as-of",
        warehouse_dir / "clean",
        "--moment",
        before_correction,
        "--offset-seconds",
        0.001,
        "--output",
        tmp_path / "then",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "then")).select("pay_amt1").distinct(),
        [(11,)],
    )
    run(
        "restore",
        warehouse_dir / "clean",
        "--moment",
        before_correction,
        "--offset-seconds",
        0.001,
    )
    assert "|restore|NULL|1|2189|" in run("history", warehouse_dir / "clean")

    run("raise", warehouse_dir / "clean", "--factor", "2")
    assert_rows(
        spark.sql("SELECT sum(pay_amt1) FROM commands.accounts_clean"), [(4378,)]
    )
    statement = "SELECT sum(pay_amt1) FROM commands.accounts_clean_earlier"
    assert "|2189|" in run(
        "sql",
        warehouse_dir,
        statement,
        "--namespace",
        "commands",
        "--moment",
        before_correction,
    )


def test_monitor_shuts_down_gracefully_on_sigterm(spark, run, tmp_path):
    def send_sigterm_after_startup():
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "monitor" / "statistics").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    write_csv(tmp_path / "inbox" / "a.csv", [account(pay_amt1=60_000)])
    original_handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        with ThreadPoolExecutor(1) as pool:
            pool.submit(send_sigterm_after_startup)
            assert "|0|1|1|1.0|0|1|60000|" in run(
                "monitor", tmp_path / "inbox", tmp_path / "monitor", "--by-batch"
            )
    finally:
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)
    assert not spark.streams.active


def test_query_command_runs_named_query(run, blank_data):
    assert "|3|7.0|NULL|" in run("query", "dashboard.summary_cards", blank_data)

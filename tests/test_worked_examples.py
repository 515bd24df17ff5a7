"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import timedelta

import pytest

from riskflow.plans import (
    evaluation,
    feed,
    models,
    portfolio,
    streams,
    versions,
    warehouse,
)
from riskflow.schema import ACCOUNT_COLUMNS, LABEL_COL, STATUS_COLUMNS
from tests.compare import assert_rows
from tests.tables import HEADER, INT_MAX, NOON, account, write_data_folder


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_data_folder(tmp_path, tables), *args
    )


def files(**minutes):
    return [
        {"file_path": path, "arrived_at": NOON + timedelta(minutes=offset)}
        for path, offset in minutes.items()
    ]


def lines(**contents):
    rows = (
        (path, line_no, text)
        for path in contents
        for line_no, text in enumerate(contents[path], start=1)
    )
    return [dict(zip(("file_path", "line_no", "line_text"), row)) for row in rows]


SCORES = [
    {"model_name": "m", "actual_label": label, "probability": probability}
    for label, probability in (
        (1, 0.9),
        (0, 0.9),
        (1, 0.5),
        (0, 0.1),
        (0, 0.15),
        (2, 0.3),
        (1, 35.0),
    )
]


def test_chunk_delivery_check(ask):
    arrivals = {"credit_chunk_0.csv": 0, "/credit_chunk_0.csv": 5, "d/notes.txt": 0}
    arrivals |= {
        "d/credit_chunk_0.csv": 9,
        "d/credit_chunk_2.csv": 1,
        "d/credit_chunk_4.csv": 1,
    }
    report_df = ask(feed.chunk_delivery_check, feed_files=files(**arrivals))
    assert_rows(report_df, [("", 2, 0, 0, 0, 0), ("d", 3, 1, 4, 2, 1)])


def test_header_check(ask):
    reordered_header = HEADER.replace("SEX,EDUCATION", "EDUCATION,SEX")
    report_df = ask(
        warehouse.csv_header_check,
        stage_lines=lines(a=[HEADER], b=[reordered_header], c=["id,age,branch"]),
    )
    assert_rows(
        report_df,
        [
            ("a", 25, 0, 0, "ok"),
            ("b", 25, 0, 0, "reordered"),
            ("c", 3, 23, 1, "mismatch"),
        ],
    )


def test_duplicate_files(ask):
    staged_lines = lines(
        b=["h", "1", "2"],
        a=["h", "1", "2"],
        reordered=["h", "2", "1"],
        shorter=["h", "1"],
    )
    assert_rows(
        ask(warehouse.duplicate_stage_files, stage_lines=staged_lines), [("b", "a", 3)]
    )


def test_export_round_trip(ask):
    ages = ("30", " 4.5", None, "NA", "12,500")
    rows = [
        dict.fromkeys(ACCOUNT_COLUMNS, "1") | {"age": age, "row_no": row_no}
        for row_no, age in enumerate(ages)
    ]
    outcomes_df = ask(warehouse.stage_and_load_export, card_export=rows)
    assert_rows(
        outcomes_df,
        [("loaded", None, 3), ("bad_value", "age", 1), ("field_count", None, 1)],
    )


def test_duplicate_ids(ask):
    rows = (
        (1, 30, "a"),
        (1, 30, "b"),
        (2, 30, "a"),
        (2, None, "a"),
        (3, 30, "a"),
        (None, 1, "a"),
        (None, 1, "b"),
    )
    reports = [
        account(id=account_id, age=age, file_path=path)
        for account_id, age, path in rows
    ]
    assert_rows(
        ask(feed.repeated_id_report, card_feed=reports),
        [(1, 2, 1, 2, False), (2, 2, 2, 1, True)],
    )


def test_threshold_sweep(ask):
    sweep_df = ask(evaluation.threshold_sweep, holdout_scores=SCORES).filter(
        "threshold_percent IN (9, 10, 50, 90)"
    )
    expected = [
        (9, 2, 3, 0, 0, 0.4),
        (10, 2, 2, 1, 0, 0.6),
        (50, 1, 1, 2, 1, 0.6),
        (90, 0, 0, 3, 2, 0.6),
    ]
    assert_rows(sweep_df.drop("model_name"), expected)


def test_roc_curve(ask):
    expected = [
        (0.9, 1, 1, 0.5, 1 / 3),
        (0.5, 2, 1, 1, 1 / 3),
        (0.15, 2, 2, 1, 2 / 3),
        (0.1, 2, 3, 1, 1),
    ]
    assert_rows(
        ask(evaluation.roc_curve, holdout_scores=SCORES).drop("model_name"), expected
    )


def test_calibration(ask):
    bins_df = ask(evaluation.score_calibration, holdout_scores=SCORES).drop(
        "model_name"
    )
    assert_rows(bins_df, [(1, 2, 0.125, 0), (5, 1, 0.5, 1), (9, 2, 0.9, 0.5)])


def test_feature_auc(ask):
    accounts = [
        account(age=age, **{LABEL_COL: label})
        for age, label in ((20, 0), (30, 0), (30, 1), (40, 1), (None, 1))
    ]
    auc_df = ask(evaluation.feature_auc, card_accounts=accounts).filter(
        "feature_name IN ('age', 'sex')"
    )
    assert_rows(
        auc_df.select("feature_name", "auc_roc"), [("age", 3.5 / 4), ("sex", 0.5)]
    )


def test_roll_rates(ask):
    rates_df = ask(
        portfolio.status_roll_rates,
        card_accounts=[dict(zip(STATUS_COLUMNS, (2, 1, 0, 0, None, 5)))],
    )
    assert_rows(rates_df, [(0, 0, 1, 0.5), (0, 1, 1, 0.5), (1, 2, 1, 1)])


def test_correlations_handle_large_constant_and_null_values(ask):
    values = (
        (1, INT_MAX, 0),
        (2, INT_MAX - 2, 1),
        (3, INT_MAX - 1, 7),
        (None, 0, None),
    )
    accounts = [
        account(age=age, bill_amt1=bill, sex=INT_MAX, **{LABEL_COL: label})
        for age, bill, label in values
    ]
    actual = {
        row[:2]: row[2:]
        for row in ask(models.feature_correlations, card_accounts=accounts).collect()
    }
    assert len(actual) == 276
    assert [
        actual["age", "bill_amt1"],
        actual["sex", "age"],
        actual["age", LABEL_COL],
    ] == [(3, -0.5), (3, None), (2, 1)]


def test_update_job_compounds_payment_increase_over_two_runs(ask):
    accounts = [
        account(pay_amt1=15),
        account(pay_amt1=4),
        account(pay_amt1=None, limit_bal=None),
    ]
    expected_low = [(0, "Low", 2, 0, 19), (1, "Low", 2, 1, 21), (2, "Low", 2, 1, 23)]
    expected_high = [(version, "High", 1, 0, None) for version in range(3)]
    assert_rows(
        ask(versions.warehouse_update_job, card_accounts=accounts),
        expected_low + expected_high,
    )


def test_files_are_batched_in_arrival_order(ask):
    arrivals = files(z=0, empty=1, a=2)
    reports = [
        account(**arrivals[0], line_no=2, pay_amt1=60_000),
        account(**arrivals[2], line_no=2, bill_amt1=None),
    ]
    batches_df = ask(
        streams.stream_monitor_by_batch, 2, card_feed=reports, feed_files=arrivals[1:]
    )
    assert_rows(batches_df, [(0, 2, 1, 1, 0, 1, 60_000), (1, 1, 1, None, 0, 0, 0)])

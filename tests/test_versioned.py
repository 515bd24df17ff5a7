"""Tests for versioned table updates, merges and time travel, including failure recovery."""

from datetime import timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from riskflow.jobs import payments
from riskflow.literals import create_literal_df
from riskflow.plans.versions import VERSION_CHANGES_SQL
from riskflow.sources.tables import read_table
from riskflow.storage.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_rows
from tests.failures import InjectedFailure, failing_commit
from tests.tables import NOON

ROWS = [(1, 15, 30), (1, 15, 30), (1, 100, 31), (2, None, 40), (None, 10, 50)]
UPDATED_ROWS = [(1, 17, 30), (1, 17, 30), (1, 110, 31), (2, None, 40), (None, 11, 50)]


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def changes(spark, column, *rows):
    return create_literal_df(
        spark, rows, f"tag string, priority int, id int, {column} int"
    )


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create(
        create_literal_df(spark, ROWS, "id bigint, pay_amt1 int, age int"), NOON
    )
    return table


def test_time_travel_selects_latest_commit_at_or_before_timestamp(table):
    table.update({"age": col("age") + 1}, "birthday", col("id") == 2, at(10))
    assert_rows(table.read(table.as_of(at(10))), [*ROWS[:3], (2, None, 41), ROWS[4]])
    assert_rows(table.read(table.as_of(at(19.999999), offset_seconds=10)), ROWS)
    assert (
        table.as_of(at(3600).replace(tzinfo=timezone(timedelta(hours=1)))).number == 0
    )
    with pytest.raises(LookupError, match="did not exist"):
        table.as_of(at(-1))


def test_payment_increase_is_atomic_and_idempotent_on_retry(spark, tmp_path, table):
    with failing_commit(), pytest.raises(InjectedFailure):
        payments.raise_payments(table)
    assert_rows(table.read(), ROWS)
    for _ in range(2):
        payments.raise_payments(VersionedTable(spark, str(tmp_path)))
    assert_rows(table.read(), UPDATED_ROWS)
    assert [version.operation for version in table.versions()] == ["create", "update"]


def test_concurrent_payment_increase_is_not_applied_twice(
    spark, tmp_path, table, monkeypatch
):
    list_versions = table.versions

    def list_versions_with_concurrent_commit():
        versions = list_versions()
        payments.raise_payments(VersionedTable(spark, str(tmp_path)))
        return versions

    monkeypatch.setattr(table, "versions", list_versions_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        payments.raise_payments(table)
    assert_rows(table.read(), UPDATED_ROWS)


def test_diff_matches_rows_with_duplicate_ids_one_to_one(table):
    payments.raise_payments(table)
    diff_df = table.diff(*table.versions(), "pay_amt1", ["id"])
    assert_rows(diff_df, [(1, 15, 17), (1, 15, 17), (1, 100, 110), (None, 10, 11)])


def test_invalid_commits_are_rejected(spark, table):
    with pytest.raises(ValueError, match="dated before"):
        table.update({"age": lit(0)}, "early", committed_at=at(-1))
    with pytest.raises(ValueError, match="dated before"):
        table.merge(changes(spark, "age"), "id", ["age"], {"a": at(2), "b": at(1)})
    with pytest.raises(ValueError, match="no column height"):
        table.update({"height": lit(0)}, "unknown")
    assert len(table.versions()) == 1


def test_recreating_table_resets_history(spark, table):
    payments.raise_payments(table)
    table.create(create_literal_df(spark, [(9, 10)], "id bigint, pay_amt1 int"))
    payments.raise_payments(table)
    assert_rows(table.read(), [(9, 11)])
    assert len(table.versions()) == 2


def test_all_versions_are_readable_after_merges_updates_and_compaction(spark, table):
    changes_df = changes(
        spark,
        "pay_amt1",
        ("a", 2, 1, 15),
        ("a", 1, 1, 99),
        ("a", 3, None, 0),
        ("b", 1, 1, None),
    )
    table.merge(changes_df, "id", ["pay_amt1"], {"a": at(1), "b": at(2)})
    table.merge(
        changes(spark, "pay_amt1", ("c", 1, 1, 20), ("c", 1, 7, 1)),
        "id",
        ["pay_amt1"],
        {"c": at(3)},
    )
    table.merge(changes(spark, "age", ("d", 1, 2, 44)), "id", ["age"], {"d": at(4)})
    table.update({"pay_amt1": col("pay_amt1") * 2}, "e", col("id").isNull(), at(5))
    table.merge(
        changes(spark, "pay_amt1", ("f", 1, 2, 5)), "id", ["pay_amt1"], {"f": at(6)}
    )
    table.compact()

    states = [
        [row.pay_amt1 for row in table.read(version).orderBy("age").collect()]
        for version in table.versions()
    ]
    assert states == [
        [15, 15, 100, None, 10],
        [15, 15, 15, None, 10],
        [None, None, None, None, 10],
        [20, 20, 20, None, 10],
        [20, 20, 20, None, 10],
        [20, 20, 20, None, 20],
        [20, 20, 20, 5, 20],
        [20, 20, 20, 5, 20],
    ]
    assert_rows(table.changes("age", ["id"]), [(4, 2, 40, 44)])
    assert_rows(
        payments.get_payment_history(table).select(
            "version", "changed_rows", "total_pay_amt1"
        ),
        [
            (
                version,
                sum(old != new for old, new in zip(states[max(version - 1, 0)], state)),
                sum(filter(None, state)),
            )
            for version, state in enumerate(states)
        ],
    )


def test_restores_any_version_without_copying_snapshot(spark, tmp_path, table):
    table.merge(
        changes(spark, "pay_amt1", ("a", 1, 2, 4)), "id", ["pay_amt1"], {"a": at(1)}
    )
    initial_version, merged_version = table.versions()
    for _ in range(2):
        table.restore(initial_version)
    assert_rows(table.read(), ROWS)
    assert len(list(tmp_path.glob("snapshot-*"))) == 1
    table.restore(merged_version)
    assert_rows(
        table.changes("pay_amt1", ["id"]),
        [(1, 2, None, 4), (2, 2, 4, None), (4, 2, None, 4)],
    )

    table.create(table.read())
    with pytest.raises(ValueError, match="not part of this table's history"):
        table.restore(initial_version)


def test_corrections_resume_after_failure_without_duplicate_commits(
    spark, tmp_path, awkward_data
):
    accounts_df, corrections_df, commits_df = (
        read_table(spark, awkward_data, name)
        for name in ("card_accounts", "payment_corrections", "table_commits")
    )
    table = VersionedTable(spark, str(tmp_path))
    table.create(accounts_df, NOON)
    with failing_commit(after=3), pytest.raises(InjectedFailure):
        payments.apply_corrections(table, corrections_df, commits_df)
    assert [version.tag for version in table.versions()] == [None, "1", "4", "5"]

    for _ in range(2):
        payments.apply_corrections(
            VersionedTable(spark, str(tmp_path)), corrections_df, commits_df
        )
    assert [version.tag for version in table.versions()] == [
        None,
        "1",
        "4",
        "5",
        "2",
        "6",
        "7",
        "8",
    ]
    changes_df = payments.get_payment_changes(table).withColumn(
        "tag", col("tag").cast("bigint")
    )
    renamed_df = changes_df.toDF(
        "version_no", "id", "pay_amt1_before", "pay_amt1_after"
    )
    assert_matches_sql(renamed_df, awkward_data, VERSION_CHANGES_SQL)

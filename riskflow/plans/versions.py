"""Queries for payment updates and time travel on a versioned accounts table."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskflow.jobs import payments
from riskflow.jobs.warehouse import CLEAN_TABLE, Warehouse
from riskflow.plans import shared_sql as sql
from riskflow.schema import CATEGORY_COL, ID_COL, NEWEST_PAYMENT, PAYMENT_COLUMNS
from riskflow.sources.tables import read_table
from riskflow.storage.scratch import create_scratch_folder
from riskflow.storage.versioned import VersionedTable, utc_now

# Snapshot of every account row at each version, with its payment in that version and the previous one.
_VERSION_SNAPSHOT_CTES = """
versions AS (
    SELECT *, row_number() OVER (ORDER BY committed_at, version_no) AS step
    FROM table_commits WHERE committed_at IS NOT NULL),
winners AS (
    SELECT id, step, version_no, pay_amt1 FROM payment_corrections JOIN versions USING (version_no)
    QUALIFY row_number() OVER (PARTITION BY id, step ORDER BY correction_id DESC) = 1),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS account_row FROM card_accounts),
grid AS (SELECT *, unnest(range((SELECT count(*) + 1 FROM versions))) AS step FROM numbered),
states AS (
    SELECT *, lag(pay_amt1) OVER (PARTITION BY account_row ORDER BY step) AS earlier
    FROM (SELECT grid.* REPLACE (if(winners.step IS NULL, grid.pay_amt1, winners.pay_amt1) AS pay_amt1),
                 winners.version_no AS last_version_no
          FROM grid ASOF LEFT JOIN winners ON grid.id = winners.id AND grid.step >= winners.step))
"""


def raise_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit a 10% increase to each account's latest payment and return the updated accounts."""
    return _create_table_with_payment_raise(spark, data_dir).read()


RAISE_PAYMENTS_SQL = (
    f"SELECT * REPLACE ({sql.RAISED_PAYMENT} AS pay_amt1) FROM card_accounts"
)


def read_before_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the payment increase, then read the accounts as of a timestamp before the update."""
    table = _create_versioned_table(read_table(spark, data_dir, "card_accounts"))
    before_update_ts = utc_now()
    payments.raise_payments(table)
    return table.read(table.as_of(before_update_ts))


READ_BEFORE_UPDATE_SQL = "SELECT * FROM card_accounts"


def update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two table versions and return the rows changed by the payment increase."""
    table = _create_table_with_payment_raise(spark, data_dir)
    return table.diff(*table.versions(), NEWEST_PAYMENT, keep=[ID_COL]).selectExpr(
        ID_COL,
        "CAST(before AS bigint) AS pay_amt1_before",
        "after AS pay_amt1_after",
        "after - before AS pay_change",
    )


UPDATE_DIFF_SQL = f"""
SELECT id, CAST(pay_amt1 AS BIGINT) AS pay_amt1_before, {sql.RAISED_PAYMENT} AS pay_amt1_after,
       pay_amt1_after - pay_amt1_before AS pay_change
FROM card_accounts WHERE pay_change <> 0
"""


def update_spot_check(
    spark: SparkSession, data_dir: str, highest_id: int = 5
) -> DataFrame:
    """Return payments for IDs up to ``highest_id`` before and after a table-wide increase, for manual review."""
    table = _create_table_with_payment_raise(spark, data_dir)
    before_df, current_df = (
        table.read(version).select(
            lit(state).alias("table_state"), ID_COL, col(NEWEST_PAYMENT).cast("bigint")
        )
        for state, version in zip(("before", "current"), table.versions())
    )
    return before_df.unionByName(current_df).filter(col(ID_COL) <= highest_id)


UPDATE_SPOT_CHECK_SQL = f"""
SELECT 'before' AS table_state, id, CAST(pay_amt1 AS BIGINT) AS pay_amt1 FROM card_accounts WHERE id <= 5
UNION ALL SELECT 'current', id, {sql.RAISED_PAYMENT} FROM card_accounts WHERE id <= 5
"""


def undo_payment_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the payment increase, restore the initial version and return the table history."""
    table = _create_table_with_payment_raise(spark, data_dir)
    table.restore(table.versions()[0])
    return payments.get_payment_history(table).select(
        "version", "operation", "changed_rows", "total_pay_amt1"
    )


UNDO_PAYMENT_RAISE_SQL = f"""
SELECT unnest([0, 1, 2]) AS version, unnest(['create', 'update', 'restore']) AS operation,
       unnest([0, changed, changed]) AS changed_rows, CAST(unnest([plain, raised, plain]) AS BIGINT) AS total_pay_amt1
FROM (SELECT count(*) FILTER (abs(CAST(pay_amt1 AS BIGINT)) >= 5) AS changed,
             sum(pay_amt1) AS plain, sum({sql.RAISED_PAYMENT}) AS raised
      FROM card_accounts)
"""


def merge_payment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all committed corrections and return each account with the version of its latest correction."""
    return _create_table_with_corrections(spark, data_dir).read()


MERGE_PAYMENT_CORRECTIONS_SQL = f"""
WITH {_VERSION_SNAPSHOT_CTES} SELECT {sql.ACCOUNT_PROJECTION}, last_version_no FROM states WHERE step = (SELECT count(*) FROM versions)
"""


def read_as_of_offset(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    offset_seconds: float = 10,
) -> DataFrame:
    """Read the corrected payments as of ``offset_seconds`` before ``now``, which defaults to the latest commit time."""
    table = _create_table_with_corrections(spark, data_dir)
    latest_version = table.current()
    version = (
        table.as_of(now or latest_version.committed_at, offset_seconds)
        if latest_version.tag
        else latest_version
    )
    return table.read(version).select(
        ID_COL,
        NEWEST_PAYMENT,
        lit(version.tag).cast("bigint").alias("as_of_version_no"),
    )


READ_AS_OF_OFFSET_SQL = f"""
WITH {_VERSION_SNAPSHOT_CTES}
SELECT id, pay_amt1, version_no AS as_of_version_no FROM states LEFT JOIN versions USING (step)
WHERE step = (SELECT count(*) FROM versions
              WHERE committed_at <= (SELECT max(committed_at) FROM versions) - INTERVAL 10 SECOND)
"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, changed row count and resulting payment total for each correction commit."""
    merges = payments.get_payment_history(
        _create_table_with_corrections(spark, data_dir)
    ).filter("operation = 'merge'")
    return merges.selectExpr(
        "CAST(tag AS bigint) AS version_no",
        "committed_at",
        "changed_rows",
        "total_pay_amt1",
    )


VERSION_HISTORY_SQL = f"""
WITH {_VERSION_SNAPSHOT_CTES}
SELECT version_no, committed_at, count(*) FILTER (pay_amt1 IS DISTINCT FROM earlier) AS changed_rows,
       CAST(sum(pay_amt1) AS BIGINT) AS total_pay_amt1
FROM versions LEFT JOIN states USING (step) GROUP BY ALL
"""


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of corrections: every payment change between consecutive versions."""
    return payments.get_payment_changes(
        _create_table_with_corrections(spark, data_dir)
    ).selectExpr(
        "CAST(tag AS bigint) AS version_no",
        ID_COL,
        "before AS pay_amt1_before",
        "after AS pay_amt1_after",
    )


VERSION_CHANGES_SQL = f"""
WITH {_VERSION_SNAPSHOT_CTES}
SELECT version_no, id, earlier AS pay_amt1_before, pay_amt1 AS pay_amt1_after
FROM states JOIN versions USING (step) WHERE pay_amt1 IS DISTINCT FROM earlier
"""


def warehouse_update_job(
    spark: SparkSession,
    data_dir: str,
    factor: Decimal = payments.RAISE_FACTOR,
    namespace: str = "card_risk_update",
) -> DataFrame:
    """Run two separate payment increases and summarize each version of the clean table by credit-limit category."""
    warehouse_dir = create_scratch_folder(spark, "warehouse").path
    Warehouse(spark, warehouse_dir, namespace).build_clean(
        read_table(spark, data_dir, "card_accounts")
    )
    for _ in range(2):
        Warehouse(spark, warehouse_dir, namespace).raise_payments(
            tag=None, factor=factor
        )
    totals = payments.summarize_payments_by_version(
        Warehouse(spark, warehouse_dir, namespace).clean, CATEGORY_COL
    )
    return totals.selectExpr(
        "CAST(version AS bigint) AS version_no", "* EXCEPT (version)"
    )


WAREHOUSE_UPDATE_JOB_SQL = f"""
WITH RECURSIVE states AS (
    SELECT CAST(0 AS BIGINT) AS version_no, limit_bal, CAST(pay_amt1 AS BIGINT) AS pay_amt1, false AS changed
    FROM card_accounts
    UNION ALL
    SELECT version_no + 1, limit_bal, {sql.RAISED_PAYMENT}, {sql.RAISED_PAYMENT} <> pay_amt1
    FROM states WHERE version_no < 2)
SELECT version_no, {sql.LIMIT_CATEGORY} AS credit_limit_category, count(*) AS account_count,
       count(*) FILTER (changed) AS changed_rows, CAST(sum(pay_amt1) AS BIGINT) AS total_pay_amt1
FROM states GROUP BY ALL
"""


def sql_time_travel(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    offset_seconds: float = 10,
    namespace: str = "card_risk_history",
) -> DataFrame:
    """Sum corrected payments by credit-limit category in SQL, for the current clean table and an earlier snapshot.

    The snapshot is as of ``offset_seconds`` before ``now``, which defaults to the latest commit time.
    """
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse").path, namespace
    )
    warehouse.build_clean(
        read_table(spark, data_dir, "card_accounts"), committed_at=datetime.min
    )
    corrections, commits = (
        read_table(spark, data_dir, name)
        for name in ("payment_corrections", "table_commits")
    )
    payments.apply_corrections(warehouse.clean, corrections, commits)
    latest_version = warehouse.clean.current()
    snapshot_name = warehouse.name_earlier_state(
        now or (latest_version.committed_at if latest_version.tag else None),
        offset_seconds,
    )
    return spark.sql(f"""
        SELECT table_state, {CATEGORY_COL}, count(*) AS account_count, sum({NEWEST_PAYMENT}) AS total_pay_amt1,
               sum(0L + {" + ".join(PAYMENT_COLUMNS)}) AS total_payments
        FROM (SELECT 'current' AS table_state, * FROM {warehouse.namespace.full_name(CLEAN_TABLE)}
              UNION ALL SELECT 'earlier', * FROM {snapshot_name})
        GROUP BY ALL
    """)


SQL_TIME_TRAVEL_SQL = f"""
WITH {_VERSION_SNAPSHOT_CTES},
wanted AS (
    SELECT 'current' AS table_state, count(*) AS step FROM versions
    UNION ALL SELECT 'earlier', count(*) FROM versions
    WHERE committed_at <= (SELECT max(committed_at) FROM versions) - INTERVAL 10 SECOND)
SELECT table_state, {sql.LIMIT_CATEGORY} AS credit_limit_category, count(*) AS account_count,
       CAST(sum(pay_amt1) AS BIGINT) AS total_pay_amt1, CAST(sum({sql.PAYMENT_TOTAL}) AS BIGINT) AS total_payments
FROM wanted JOIN states USING (step) GROUP BY ALL
"""


def _create_versioned_table(
    accounts: DataFrame, committed_at: datetime | None = None
) -> VersionedTable:
    table = VersionedTable(
        accounts.sparkSession,
        create_scratch_folder(accounts.sparkSession, "accounts").path,
    )
    table.create(accounts, committed_at)
    return table


def _create_table_with_payment_raise(
    spark: SparkSession, data_dir: str
) -> VersionedTable:
    table = _create_versioned_table(read_table(spark, data_dir, "card_accounts"))
    payments.raise_payments(table)
    return table


def _create_table_with_corrections(
    spark: SparkSession, data_dir: str
) -> VersionedTable:
    """Create a versioned accounts table and apply the payment corrections.

    Correction commits keep their original timestamps, so the initial version is backdated to precede them.
    """
    accounts = read_table(spark, data_dir, "card_accounts")
    table = _create_versioned_table(
        accounts.withColumn(payments.LAST_CORRECTION_VERSION, lit(None).cast("bigint")),
        datetime.min,
    )
    corrections, commits = (
        read_table(spark, data_dir, name)
        for name in ("payment_corrections", "table_commits")
    )
    payments.apply_corrections(table, corrections, commits)
    return table

"""Updates to the latest payment in a versioned account table: bulk increases and corrections by id."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, shiftright, when

from riskflow.functions.arithmetic import scale_amount
from riskflow.operators.ordering import BUCKET_COL, with_running_sums
from riskflow.schema import ID_COL, NEWEST_PAYMENT
from riskflow.storage.scratch import materialize
from riskflow.storage.versioned import Version, VersionedTable

RAISE_FACTOR = Decimal("1.10")
LAST_CORRECTION_VERSION = "last_version_no"


def raise_payments(
    table: VersionedTable, factor: Decimal = RAISE_FACTOR, tag: str | None = "raise"
) -> Version:
    """Multiply each account's latest payment by ``factor``.

    Idempotent per ``tag`` unless that update is rolled back. Without a tag, every call applies the increase.
    """
    return table.update({NEWEST_PAYMENT: scale_amount(NEWEST_PAYMENT, factor)}, tag)


def apply_corrections(
    table: VersionedTable, corrections: DataFrame, commits: DataFrame
) -> None:
    """Merge corrections into the table, creating one version per completed commit not yet applied.

    ``commits`` lists the versions to create (``version_no``, ``committed_at``) and is collected to the
    driver. ``corrections`` can be any size; the highest ``correction_id`` per id and commit is applied.
    If the table has a ``last_version_no`` column, it records the last commit that referenced the account.
    """
    completed_commits = (
        commits.filter("committed_at IS NOT NULL")
        .select("committed_at", "version_no")
        .collect()
    )
    changes = corrections.select(
        ID_COL,
        NEWEST_PAYMENT,
        col("version_no").alias(LAST_CORRECTION_VERSION),
        col("version_no").cast("string").alias("tag"),
        col("correction_id").alias("priority"),
    )
    update_columns = [
        name
        for name in (NEWEST_PAYMENT, LAST_CORRECTION_VERSION)
        if name in table.current().types
    ]
    table.merge(
        changes,
        ID_COL,
        update_columns,
        {
            str(version_no): committed_at
            for committed_at, version_no in sorted(completed_commits)
        },
    )


def get_payment_changes(table: VersionedTable) -> DataFrame:
    """Return the audit trail: ``tag``, ``id``, ``before`` and ``after`` for every payment change."""
    changes = table.changes(NEWEST_PAYMENT, keep=[ID_COL])
    return changes.join(table.history(), "version").select(
        "tag", ID_COL, "before", "after"
    )


def summarize_payments_by_version(table: VersionedTable, key: str) -> DataFrame:
    """Return the account count, changed payment count and payment total per version and ``key``."""
    snapshots = (
        table.read(version).select(
            lit(version.number).alias("version"),
            key,
            NEWEST_PAYMENT,
            lit(1).alias("held"),
        )
        for version in table.versions()
    )
    changes = table.changes(NEWEST_PAYMENT, keep=[key]).select(
        "version", key, lit(1).alias("changed")
    )
    combined_df = reduce(DataFrame.unionByName, snapshots).unionByName(
        changes, allowMissingColumns=True
    )
    return combined_df.groupBy("version", key).agg(
        count("held").alias("account_count"),
        count("changed").alias("changed_rows"),
        F.sum(NEWEST_PAYMENT).alias("total_pay_amt1"),
    )


def get_payment_history(table: VersionedTable) -> DataFrame:
    """Return the version history with each version's changed payment count and payment total.

    Only the first version is summed in full. Later totals are computed incrementally from the changes.
    """
    first_version = table.versions()[0]
    baseline = table.read(first_version).select(
        lit(first_version.number).alias("version"), col(NEWEST_PAYMENT).alias("after")
    )
    changes = table.changes(NEWEST_PAYMENT).withColumn("changed", lit(1))
    deltas = (
        changes.unionByName(baseline, allowMissingColumns=True)
        .groupBy("version")
        .agg(
            count("changed").alias("changed_rows"),
            expr("coalesce(sum(after), 0) - coalesce(sum(before), 0)").alias(
                "added_amount"
            ),
            (count("after") - count("before")).alias("added_values"),
        )
    )
    history = table.history()
    versions = materialize(history.join(deltas, "version", "left"), "history")
    bucketed_df = versions.withColumn(BUCKET_COL, shiftright("version", 16))
    return with_running_sums(
        bucketed_df, [], col("version"), ["added_amount", "added_values"]
    ).select(
        *history.columns,
        coalesce("changed_rows", lit(0)).alias("changed_rows"),
        when(col("added_values_so_far") > 0, col("added_amount_so_far")).alias(
            "total_pay_amt1"
        ),
    )

"""Warehouse with a raw table loaded from a stage and a versioned clean table, both queryable with SQL."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, lit, when

from riskflow.functions.arithmetic import rounded_percent, row_sum
from riskflow.jobs.loading import CsvFormat, RawLoader
from riskflow.jobs.payments import RAISE_FACTOR, raise_payments
from riskflow.operators.features import to_clean_schema
from riskflow.operators.figures import (
    unpivot_metrics,
    rows_to_metrics,
    ensure_total_row,
    union_metrics,
)
from riskflow.operators.insights import TREND_MONTHS
from riskflow.reporting import log_table
from riskflow.schema import (
    BILL_COLUMNS,
    CATEGORY_COL,
    LABEL_COL,
    NEWEST_PAYMENT,
    PAYMENT_COLUMNS,
    CLEAN_COLUMN_NAMES,
)
from riskflow.storage.catalog import Namespace
from riskflow.storage.scratch import materialize
from riskflow.storage.versioned import VersionedTable, utc_now

DEFAULT_NAMESPACE = "card_risk"
CLEAN_TABLE = "accounts_clean"
SNAPSHOT_VIEW = "accounts_clean_earlier"


class Warehouse:
    """The tables of one namespace, stored under ``location``. The namespace is created if it does not exist."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = DEFAULT_NAMESPACE
    ):
        self.namespace = Namespace(spark, namespace, location)
        self.raw = RawLoader(self.namespace)
        self.clean = VersionedTable(
            spark, f"{location}/clean", (namespace, CLEAN_TABLE)
        )

    def build_clean(
        self, accounts: DataFrame | None = None, committed_at: datetime | None = None
    ) -> DataFrame:
        """Create or replace the clean table from ``accounts`` (default: the raw table) and return it."""
        load_ids = self.raw.load_ids()
        clean_df = to_clean_schema(
            self.raw.accounts(load_ids) if accounts is None else accounts
        )
        return self.clean.read(
            self.clean.create(
                clean_df, committed_at, tag=load_ids[-1] if load_ids else None
            )
        )

    def append_delivery(
        self, stage: str, csv_format: CsvFormat = CsvFormat()
    ) -> DataFrame:
        """Load new files from the stage, append their accounts to the clean table, and return the table.

        Each version is tagged with the last load it includes. This preserves payment increases and corrections
        on existing rows, and lets the next run recover from an interruption between the load and the append.
        The clean table is rebuilt if it does not exist or was built from loads that have since been replaced.
        """
        self.raw.load(stage, layout=csv_format)
        load_ids = self.raw.load_ids()
        committed_tags = self.clean.tags()
        if not self.clean.versions() or committed_tags.keys() & self.raw.replaced_ids():
            return self.build_clean()
        processed_count = max(
            (
                index + 1
                for index, load_id in enumerate(load_ids)
                if load_id in committed_tags
            ),
            default=0,
        )
        if pending_ids := load_ids[processed_count:]:
            self.clean.append(
                to_clean_schema(self.raw.accounts(pending_ids)), tag=pending_ids[-1]
            )
        return self.clean.read()

    def raise_payments(
        self, tag: str | None = "raise", factor: Decimal = RAISE_FACTOR
    ) -> DataFrame:
        """Multiply the latest payments in the clean table by ``factor``. Idempotent per ``tag``."""
        raise_payments(self.clean, factor, tag)
        return self.clean.read()

    def name_earlier_state(
        self,
        timestamp: datetime | None = None,
        offset_seconds: float = 0,
        view: str = SNAPSHOT_VIEW,
    ) -> str:
        """Create a view of the clean table as of ``offset_seconds`` before ``timestamp`` and return its full name."""
        self.namespace.set_view(
            view, self.clean.select_sql(self.clean.as_of(timestamp, offset_seconds))
        )
        return self.namespace.full_name(view)

    def register_tables(self) -> None:
        """Register the existing tables in a new catalog."""
        self.raw.register_tables()
        if self.clean.versions():
            self.clean.publish()


def run_warehouse(
    spark: SparkSession, stage: str, location: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Rebuild the warehouse from the stage, apply the payment increase, and return the portfolio metrics.

    All metrics except ``pay_amt1_after`` come from the clean table's snapshot before the increase,
    read with time travel after the increase is committed.
    """
    warehouse = Warehouse(spark, location, namespace)
    warehouse.raw.load(stage, replace=True)
    log_table("Raw table", warehouse.raw.accounts())
    log_table("Clean table", warehouse.build_clean())
    snapshot_time = utc_now()
    after_df = warehouse.raise_payments()
    return _compute_portfolio_metrics(
        warehouse.clean.read(warehouse.clean.as_of(snapshot_time)), after_df
    )


def _compute_portfolio_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute metrics overall, by education and by credit-limit category, scanning ``before_df`` only once."""
    overall_aggs = {
        "row_count": count("*"),
        "pay_amt1_before": F.sum(NEWEST_PAYMENT),
        **{name: avg(column) for name, column in TREND_MONTHS.items()},
        "total_payments": F.sum(row_sum(PAYMENT_COLUMNS)),
        "total_defaults": F.sum(CLEAN_COLUMN_NAMES[LABEL_COL]),
    }
    grouping_level = when(grouping("education") == 0, "education").when(
        grouping(CATEGORY_COL) == 0, "category"
    )
    extra_aggs = {
        "avg_total_bill": avg(row_sum(BILL_COLUMNS)),
        "level": grouping_level.otherwise("all"),
    }
    grouped = before_df.groupingSets(
        [[], ["education"], [CATEGORY_COL]], "education", CATEGORY_COL
    )
    aggregated_df = materialize(
        grouped.agg(
            *(expr.alias(name) for name, expr in (overall_aggs | extra_aggs).items())
        ),
        "figures",
    )

    totals = (
        ensure_total_row(
            aggregated_df.filter("level = 'all'").select(*overall_aggs)
        ).fillna(0, ["row_count"]),
        after_df.agg(F.sum(NEWEST_PAYMENT).alias("pay_amt1_after")),
    )
    rates = aggregated_df.withColumn(
        "default_rate", rounded_percent(col("total_defaults"), col("row_count"))
    )
    return union_metrics(
        "metric",
        *(
            unpivot_metrics(total_df, "topic").withColumn("item", lit("all"))
            for total_df in totals
        ),
        rows_to_metrics(
            rates.filter("level = 'education'"),
            "default_rate",
            ["education"],
            "default_rate",
        ),
        rows_to_metrics(
            aggregated_df.filter("level = 'category'"),
            "avg_total_bill",
            [CATEGORY_COL],
            "avg_total_bill",
        ),
    )

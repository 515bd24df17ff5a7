"""Dashboard metrics as a single long-format table (``panel``, ``item``, ``figure``) for BI tools."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, grouping, lit, struct, when

from riskflow.operators import charts
from riskflow.operators.cleaning import with_pushdown_barrier, drop_incomplete
from riskflow.operators.figures import (
    unpivot_metrics,
    rows_to_metrics,
    ensure_total_row,
    union_metrics,
)
from riskflow.schema import LABEL_COL, LIMIT_COL, STATUS_COLUMNS
from riskflow.session import small_file_conf
from riskflow.sources.chunks import read_chunks
from riskflow.storage.outputs import validate_paths_disjoint, create_parquet
from riskflow.storage.scratch import materialized


def refresh_dashboard(
    spark: SparkSession, input_dir: str, output: str, multiline: bool = False
) -> DataFrame:
    """Compute, write and return all dashboard panels for the chunk files under ``input_dir``.

    Each refresh appends a ``refreshed_at=<UTC time>`` partition to the ``output`` table, so it never
    removes data that concurrent readers are using.

    The files are scanned once, parsing only the ten displayed columns. All panels derive from a single
    aggregation, so they stay consistent even while new files arrive.
    """
    validate_paths_disjoint(spark, input_dir, output)
    with small_file_conf(spark):
        with materialized(
            _aggregate_metrics(read_chunks(spark, input_dir, multiline=multiline)),
            "dashboard",
        ) as agg_df:
            return create_parquet(
                _build_panels(agg_df),
                f"{output}/refreshed_at={datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
            )


def _aggregate_metrics(accounts_df: DataFrame) -> DataFrame:
    """Aggregate metrics over grouping sets labeled by ``level``: overall, per education and per scatter point."""
    group_cols = ("education", *charts.SCATTER_COLUMNS)
    level = (
        when(grouping("education") == 0, "education")
        .when(grouping(LIMIT_COL) == 0, "point")
        .otherwise("all")
    )
    projected_df = with_pushdown_barrier(
        accounts_df.select(*group_cols, *STATUS_COLUMNS)
    )
    return projected_df.groupingSets(
        [[], ["education"], list(charts.SCATTER_COLUMNS)], *group_cols
    ).agg(
        level.alias("level"),
        struct(*charts.summary_card_aggregates()).alias("cards"),
        avg(LABEL_COL).alias("default_share"),
        *(avg(name).alias(name) for name in STATUS_COLUMNS),
    )


def _build_panels(agg_df: DataFrame) -> DataFrame:
    """Build the summary cards and the data for the four charts."""
    totals_df = agg_df.filter("level = 'all'")
    cards_df = ensure_total_row(totals_df.select("cards.*")).fillna(
        0, ["total_customers"]
    )
    scatter_df = agg_df.filter("level = 'point'").select(
        *charts.SCATTER_COLUMNS, "cards.total_customers"
    )
    nonempty_bins_df = charts.histogram(scatter_df, weight="total_customers").filter(
        "account_count > 0"
    )
    default_rates_df = agg_df.filter("level = 'education' AND education IS NOT NULL")
    return union_metrics(
        "panel",
        unpivot_metrics(cards_df, "item").withColumn("topic", lit("cards")),
        rows_to_metrics(nonempty_bins_df, "credit_dist", ["bin_no"], "account_count"),
        rows_to_metrics(
            drop_incomplete(scatter_df),
            "age_credit",
            charts.SCATTER_COLUMNS,
            "total_customers",
        ),
        rows_to_metrics(
            default_rates_df, "edu_default", ["education"], "default_share"
        ),
        unpivot_metrics(
            ensure_total_row(totals_df.select(*STATUS_COLUMNS)), "item"
        ).withColumn("topic", lit("pay_status")),
    )

"""Reshape results into one long-format metrics table with ``topic``, ``item`` and ``figure`` columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit


def rows_to_metrics(
    df: DataFrame, topic: str, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Convert each row of ``df`` to a metric whose ``item`` is the row's slash-separated key values."""
    item = concat_ws(
        "/", *(coalesce(col(key).cast("string"), lit("null")) for key in keys)
    )
    return df.select(
        lit(topic).alias("topic"),
        item.alias("item"),
        col(value_col).cast("double").alias("figure"),
    )


def ensure_total_row(grand_total: DataFrame) -> DataFrame:
    """Return the grouping sets' grand total, or a row of nulls if Spark omitted it because the input was empty."""
    return grand_total.agg(*(F.max(name).alias(name) for name in grand_total.columns))


def unpivot_metrics(df: DataFrame, name_col: str) -> DataFrame:
    """Unpivot a single-row ``df`` into one metric per column, with the column name in ``name_col``."""
    numeric_df = df.select(*(col(name).cast("double") for name in df.columns))
    return numeric_df.unpivot([], df.columns, name_col, "figure")


def union_metrics(topic_alias: str, *metric_dfs: DataFrame) -> DataFrame:
    """Union the metrics tables and rename the ``topic`` column to ``topic_alias``."""
    return reduce(DataFrame.unionByName, metric_dfs).select(
        col("topic").alias(topic_alias), "item", "figure"
    )

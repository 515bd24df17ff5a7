"""Approximate summaries of large datasets: percentiles, distinct counts and samples."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from riskflow.functions.draws import DEFAULT_SEED, uniform_hash
from riskflow.literals import create_literal_df
from riskflow.operators.profiling import aggregate_per_column
from riskflow.schema import ID_COL
from riskflow.sql_text import quoted
from riskflow.storage.scratch import materialize

PERCENT_LEVELS = (1, 25, 50, 75, 95, 99)
MAX_PARTIAL_AGGREGATES = 10_000

_OVERSAMPLING_FACTOR = 3


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the number of partitions, since a single task must merge all their partial aggregates."""
    return df.coalesce(MAX_PARTIAL_AGGREGATES)


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[int] = PERCENT_LEVELS,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles per column. Each is an input value whose rank is within ``rank_error`` of the level."""
    percents = ", ".join(f"{level:d}" for level in levels)
    fractions = ", ".join(f"{level / 100}D" for level in levels)

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "value_count": f"count({quoted(name)})",
            "found": f"percentile_approx({quoted(name)}, array({fractions}), {math.ceil(1 / rank_error)})",
        }

    return (
        aggregate_per_column(limit_partitions(df), columns, build_aggregates)
        .selectExpr("*", f"posexplode(array({percents})) AS (place, percent_level)")
        .selectExpr(
            "column_name",
            "percent_level",
            "value_count",
            "found[place] AS quantile_value",
        )
    )


def estimate_distinct_customers(
    reports: DataFrame, segment_col: str, key: str = ID_COL, log2_entries: int = 14
) -> DataFrame:
    """Return the exact row count and approximate distinct id count per segment and overall (``All``).

    A theta sketch keeps the smallest hashes of the ids. It is exact up to ``2 ** log2_entries`` ids, has a
    standard error of 0.8% beyond that at the default size, and is unaffected by duplicates or row order.
    The overall estimate merges the per-segment sketches, avoiding a second scan.
    """
    sketches = (
        limit_partitions(reports)
        .groupBy(segment_col)
        .agg(
            count("*").alias("records"),
            theta_sketch_agg(key, log2_entries).alias("sketch"),
        )
    )
    placeholder_row = create_literal_df(
        reports.sparkSession, [("All", 0)], "segment string, records bigint"
    )
    return (
        sketches.select(
            explode(array(segment_col, lit("All"))).alias("segment"),
            "records",
            "sketch",
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("segment")
        .agg(
            F.sum("records").alias("total_records"),
            theta_sketch_estimate(theta_union_agg("sketch", log2_entries)).alias(
                "approx_customers"
            ),
        )
    )


def uniform_sample(
    df: DataFrame, key: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows (or all, if there are fewer) by taking the lowest hashes of the unique ``key``.

    A hash threshold limits the final sort to about three times ``size`` rows, regardless of the number of tasks.
    """
    hashed = df.withColumn("_draw", uniform_hash(key, seed))
    threshold = _OVERSAMPLING_FACTOR * size / max(df.count(), 1)
    while (
        candidates := materialize(hashed.filter(col("_draw") < threshold), "sample")
    ).count() < size and threshold < 1:
        threshold *= _OVERSAMPLING_FACTOR
    return candidates.orderBy("_draw", *key).limit(size).drop("_draw")

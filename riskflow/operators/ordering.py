"""Running sums and minima that scale to groups of any size.

A standard window processes each group in a single task, which fails when a group is a whole table
or a third of it. Here the sort key is split into range *buckets*, with each row's bucket id stored in
``BUCKET_COL``. One window runs within each bucket, and a second window over a single summary row per
bucket propagates the result across buckets.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

BUCKET_COL = "_slice"
ROWS_PER_BUCKET = 50_000
MIN_SLICES, MAX_SLICES = 200, 50_000

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def bucket_by_sampled_range(df: DataFrame, order: Column) -> DataFrame:
    """Assign rows to similarly sized range buckets by sampling ``order``. ``df`` should be materialized.

    The sample only affects load balancing. The sampled boundaries become literals in the query plan,
    so bucket assignment is deterministic across tasks, including retries.
    """
    sort_keys = df.select(order)
    row_count = sort_keys.count()
    num_buckets = min(max(row_count // ROWS_PER_BUCKET, MIN_SLICES), MAX_SLICES)
    return bucket_by_boundaries(
        df, order, sort_keys.sample(min(num_buckets / max(row_count, 1), 1.0), seed=0)
    )


def bucket_by_boundaries(
    df: DataFrame, order: Column, boundaries_df: DataFrame
) -> DataFrame:
    """Set each row's bucket id to the number of distinct boundaries less than or equal to ``order``.

    ``boundaries_df`` must have one column. Its values are embedded in the query plan, so callers should
    limit them to about ``MAX_SLICES``. The lookup is a binary search unrolled into one projection per
    tree level, because Spark can generate code for that but not for a loop over an array.
    """
    sorted_json = to_json(sort_array(collect_set("start")), _LOSSLESS_JSON_OPTIONS)
    bounds = json.loads(boundaries_df.toDF("start").agg(sorted_json).first()[0])
    bounds_type = ArrayType(boundaries_df.schema[0].dataType)
    node = col(BUCKET_COL)

    bucketed = df.withColumn(BUCKET_COL, lit(0))
    for height in reversed(range(len(bounds).bit_length())):
        level = from_json(
            lit(json.dumps(bounds[2**height - 1 :: 2 ** (height + 1)])),
            bounds_type,
            _LOSSLESS_JSON_OPTIONS,
        )
        bucketed = bucketed.withColumn(
            BUCKET_COL, node * 2 + when(get(level, node) <= order, 1).otherwise(0)
        )
    return bucketed


def with_running_sums(
    sliced: DataFrame, by: Sequence[str], order: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and the group total ``<column>_overall``.

    ``order`` must be unique within each ``by`` group, and ``BUCKET_COL`` must be non-decreasing in ``order``.
    """
    return _with_running_aggregate(sliced, by, order, columns, F.sum, _null_safe_add)


def with_running_minima(
    sliced: DataFrame, by: Sequence[str], order: Column, columns: Sequence[str]
) -> DataFrame:
    """Add running and overall minima. See :func:`with_running_sums` for output columns and requirements."""
    return _with_running_aggregate(sliced, by, order, columns, F.min, least)


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


def _with_running_aggregate(
    sliced: DataFrame,
    by: Sequence[str],
    order: Column,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # A single struct key makes the join null-safe and lets the window and the join share one shuffle.
    keyed = sliced.withColumn("_key", struct(*by, BUCKET_COL))
    bucket_window = (
        Window.partitionBy("_key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_window = Window.partitionBy(
        col("_key").withField(BUCKET_COL, lit(0))
    ).orderBy(col("_key")[BUCKET_COL])
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    bucket_aggregates = keyed.groupBy("_key").agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    across_buckets = bucket_aggregates.select(
        "_key",
        *(
            aggregate(name).over(preceding_buckets).alias(f"_{name}_before")
            for name in columns
        ),
        *(
            aggregate(name).over(all_buckets).alias(f"{name}_overall")
            for name in columns
        ),
    )
    within_bucket = keyed.withColumns(
        {f"_{name}_within": aggregate(name).over(bucket_window) for name in columns}
    )
    return within_bucket.join(across_buckets.hint("merge"), "_key").select(
        *sliced.drop(BUCKET_COL).columns,
        *(
            combine(col(f"_{name}_before"), col(f"_{name}_within")).alias(
                f"{name}_so_far"
            )
            for name in columns
        ),
        *(f"{name}_overall" for name in columns),
    )

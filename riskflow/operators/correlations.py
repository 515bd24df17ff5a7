"""Pairwise Pearson correlations of 32-bit columns, each computed over the rows where both are non-null."""

import math
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskflow.literals import create_literal_df

_MOMENTS = ("rows", "sum", "squares", "products")
_RESULT_SCHEMA = (
    "column_a string, column_b string, pair_rows bigint, correlation double"
)
# Sums of products of two 16-bit halves stay exact in double precision for this many rows.
_MAX_EXACT_SUM_ROWS = 1 << 20


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair. The correlation is null if either column is constant over the pair's rows.

    Exact integer sums are computed in one pass, so the result is independent of row order, and large
    values cause neither overflow nor rounding errors that would mask zero variance.
    """
    schema = f"cell int, {', '.join(f'{name} decimal(38,0)' for name in _MOMENTS)}"

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """For each matrix cell ``(a, b)``, compute the moments of column ``a`` over rows where ``b`` is non-null."""

        def exact_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left @ right.T).astype(np.int64).astype(object).ravel()

        totals = np.zeros((len(_MOMENTS), len(columns) ** 2), object)
        for batch in (
            full_batch[start : start + _MAX_EXACT_SUM_ROWS]
            for full_batch in batches
            for start in range(0, len(full_batch), _MAX_EXACT_SUM_ROWS)
        ):
            valid_mask = np.array(
                [
                    column.is_valid().to_numpy(zero_copy_only=False)
                    for column in batch.columns
                ],
                float,
            )
            values = np.array(
                [column.fill_null(0).to_numpy() for column in batch.columns]
            )
            high = (values >> 16).astype(float)
            low = (values & 0xFFFF).astype(float)
            totals += [
                exact_dot(valid_mask, valid_mask),
                (exact_dot(high, valid_mask) << 16) + exact_dot(low, valid_mask),
                (exact_dot(high * high, valid_mask) << 32)
                + (exact_dot(high * low, valid_mask) << 17)
                + exact_dot(low * low, valid_mask),
                (exact_dot(high, high) << 32)
                + (exact_dot(high, low) + exact_dot(low, high) << 16)
                + exact_dot(low, low),
            ]
        sums = [
            pa.array(map(Decimal, moment), pa.decimal128(38, 0)) for moment in totals
        ]
        yield pa.record_batch(
            [pa.array(range(totals.shape[1]), pa.int32()), *sums], ["cell", *_MOMENTS]
        )

    moments_df = (
        df.select(*columns)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("cell")
        .sum(*_MOMENTS)
    )
    moments_by_cell = {
        divmod(cell, len(columns)): [int(value) for value in moments]
        for cell, *moments in moments_df.collect()
    }
    result_rows = [
        (
            columns[a],
            columns[b],
            *_pearson(
                *(
                    moments_by_cell.get(cell, [0] * len(_MOMENTS))
                    for cell in ((a, b), (b, a))
                )
            ),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_literal_df(df.sparkSession, result_rows, _RESULT_SCHEMA)


def _pearson(
    moments_a: Sequence[int], moments_b: Sequence[int]
) -> tuple[int, float | None]:
    (count, sum_a, sum_squares_a, sum_products), (_, sum_b, sum_squares_b, _) = (
        moments_a,
        moments_b,
    )
    covariance = count * sum_products - sum_a * sum_b
    variance_product = (count * sum_squares_a - sum_a**2) * (
        count * sum_squares_b - sum_b**2
    )
    return count, (
        math.copysign(math.sqrt(covariance**2 / variance_product), covariance)
        if variance_product
        else None
    )

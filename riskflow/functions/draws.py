"""Deterministic pseudo-random numbers derived from row values, independent of partitioning and read order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskflow.sql_text import quoted

DEFAULT_SEED = 42


def uniform_hash(columns: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash the column values and seed to a deterministic, uniformly distributed number in [0, 1).

    Spark's hash skips nulls, so each column is hashed together with its null flag. Otherwise
    ``(1, null)`` and ``(null, 1)`` would always collide.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns
    )
    return expr(
        f"shiftrightunsigned(xxhash64({seed:d}L, {hash_inputs}), 11) / {2**53}D"
    )

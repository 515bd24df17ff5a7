"""Training data filters, train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)

from riskflow.functions.draws import DEFAULT_SEED, uniform_hash
from riskflow.schema import FEATURE_COLUMNS, LABEL_COL
from riskflow.sql_text import quoted

TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"
COPIES_COL = "copies"


def has_features(feature_cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in feature_cols))


def has_label(label: str = LABEL_COL) -> Column:
    return col(label).isin(0, 1)


def is_usable() -> Column:
    """Return a predicate matching accounts with no null features and a label of 0 or 1."""
    return has_features() & has_label()


def feature_array(feature_cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Assemble the unscaled features, in order, into an array of doubles."""
    return expr(f"CAST(array({', '.join(map(quoted, feature_cols))}) AS array<double>)")


def side_of(
    key: Sequence[str], test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Assign ``train`` or ``test`` by hashing only the key and seed, so equal keys get the same split."""
    return when(uniform_hash(key, seed) < test_fraction, TEST).otherwise(TRAIN)


def train_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split rows that have no key. Returns the distinct rows per ``side``, with their counts in ``copies``.

    ``randomSplit`` depends on partitioning, and hashing the row would put all its duplicates in one
    split, skewing the ratio when a row is very frequent. Instead, identical rows are counted and the
    count is divided between the splits, with a hash of the row deciding whether to round up or down.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_all"))
    split_counts_df = counts_df.withColumn(
        "_test", ceil(col("_all") * test_fraction - uniform_hash(df.columns, seed))
    )
    unpivot_expr = expr(
        f"stack(2, '{TRAIN}', _all - _test, '{TEST}', _test) AS (side, {COPIES_COL})"
    )
    return split_counts_df.select(*df.columns, unpivot_expr).filter(col(COPIES_COL) > 0)


def assign_folds(df: DataFrame, num_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split rows into ``num_folds`` equal folds, counting duplicates as in :func:`train_test_split`.

    A row's copies are assigned round-robin, starting from a hash-derived ``fold_no``.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_all"))
    fold_offsets_df = counts_df.withColumn(
        "_turn", explode(sequence(lit(0), least("_all", lit(num_folds)) - 1))
    )
    fold = (
        floor(uniform_hash(df.columns, seed) * num_folds) + col("_turn")
    ) % num_folds
    copies = expr(f"(_all - _turn - 1) DIV {num_folds:d} + 1")
    return fold_offsets_df.select(
        *df.columns, fold.cast("int").alias("fold_no"), copies.alias(COPIES_COL)
    )


def replicate_rows(df: DataFrame, block: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times. Large counts are first split into blocks and repartitioned to avoid skew."""
    copies = col(COPIES_COL)
    blocks_df = (
        df.filter(copies > block)
        .withColumn("_start", explode(sequence(lit(0), copies - 1, lit(block))))
        .withColumn(COPIES_COL, least(copies - col("_start"), lit(block)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_start")
        .drop("_start")
    )
    bounded_df = df.filter(copies <= block).unionByName(blocks_df)
    return bounded_df.withColumn(COPIES_COL, explode(sequence(lit(1), copies))).drop(
        COPIES_COL
    )

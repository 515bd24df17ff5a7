"""Distributed ROC curves and AUC for multiple models at once.

AUC is the fraction of (default, non-default) pairs that are concordant, meaning the default has the
higher score, with ties counting half. Pairs are never materialized: a running sum gives the number
of negatives ranked below each positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    try_divide,
)

from riskflow.model.dataset import has_label
from riskflow.operators.ordering import (
    BUCKET_COL,
    with_running_sums,
    bucket_by_sampled_range,
)
from riskflow.operators.sketches import limit_partitions
from riskflow.schema import FEATURE_COLUMNS, LABEL_COL
from riskflow.sql_text import string_literal, quoted
from riskflow.storage.scratch import materialize

CURVE_POINTS = 1000


def curve(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    score_col: str = "probability",
) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    negated_score = -col(score_col)
    counts_df = materialize(
        _count_labels_by_score(scores_df, group_cols, label, score_col), "score-counts"
    )
    cumulative_df = with_running_sums(
        bucket_by_sampled_range(counts_df, negated_score),
        group_cols,
        negated_score,
        ["positives", "negatives"],
    )
    return cumulative_df.select(
        *group_cols,
        col(score_col).alias("threshold"),
        col("positives_so_far").alias("true_positives"),
        col("negatives_so_far").alias("false_positives"),
        try_divide("positives_so_far", "positives_overall").alias("true_positive_rate"),
        try_divide("negatives_so_far", "negatives_overall").alias(
            "false_positive_rate"
        ),
    )


def compute_exact_auc(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    score_col: str = "probability",
    weight: str | None = None,
) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc_roc`` per group. AUC is null unless both classes are present."""
    counts_df = materialize(
        _count_labels_by_score(scores_df, group_cols, label, score_col, weight),
        "score-counts",
    )
    return _auc_from_pair_counts(
        _count_concordant_pairs(
            bucket_by_sampled_range(counts_df, col(score_col)), group_cols, score_col
        ),
        group_cols,
    )


def compute_approx_auc(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    score_col: str = "probability",
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Approximate :func:`compute_exact_auc` to within about ``3 / points``, in one pass without shuffling input rows.

    Each class is represented by ``points // 2`` evenly spaced score quantiles, and AUC is computed from
    the two sets. The minority class therefore gets the same resolution as the majority class.
    """
    points_per_class = max(points // 2, 1)
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / points_per_class}D" for i in range(points_per_class)
    )

    def class_quantiles(class_label: int) -> Column:
        class_score_sql = (
            f"if({quoted(label)} = {class_label}, {quoted(score_col)}, NULL)"
        )
        return expr(
            f"percentile_approx({class_score_sql}, array({percentiles_sql}), {4 * points_per_class})"
        )

    sketches_df = (
        limit_partitions(scores_df)
        .groupBy(*group_cols)
        .agg(
            count_if(col(label) == 1).alias("all_positives"),
            count_if(col(label) == 0).alias("all_negatives"),
            array(class_quantiles(0), class_quantiles(1)).alias("by_label"),
        )
    )
    key_cols = [*group_cols, "all_positives", "all_negatives"]
    quantiles_df = sketches_df.select(
        *key_cols, posexplode("by_label").alias(label, score_col)
    ).withColumn(score_col, explode(score_col))
    pair_counts_df = _merge_blocks(
        _with_tied_pairs(
            _count_labels_by_score(quantiles_df, key_cols, label, score_col)
        ),
        key_cols,
        score_col,
    )
    return _auc_from_pair_counts(pair_counts_df, key_cols).selectExpr(
        *group_cols,
        "all_positives AS positives",
        "all_negatives AS negatives",
        "auc_roc",
    )


def compute_feature_auc(
    accounts: DataFrame,
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
    label: str = LABEL_COL,
) -> DataFrame:
    """Compute the exact univariate AUC of each 32-bit feature, using its raw value as the score."""
    group_cols = ["feature_name"]
    unpivoted_df = accounts.filter(has_label(label)).unpivot(
        label, list(feature_cols), "feature_name", "value"
    )
    counts_df = _count_labels_by_score(
        unpivoted_df.filter("value IS NOT NULL"), group_cols, label, "value"
    )
    zero_counts_df = accounts.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(string_literal, feature_cols))})) AS feature_name, "
        "0 AS value, 0L AS positives, 0L AS negatives"
    )
    # Bucketing by the upper 16 bits gives at most 2**16 buckets of 2**16 values, without sampling.
    bucketed_df = counts_df.unionByName(zero_counts_df).withColumn(
        BUCKET_COL, shiftright("value", 16)
    )
    return _auc_from_pair_counts(
        _count_concordant_pairs(bucketed_df, group_cols, "value"), group_cols
    )


def _count_labels_by_score(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    score_col: str,
    weight: str | None = None,
) -> DataFrame:
    row_weight = col(weight) if weight else lit(1)
    return scores_df.groupBy(*group_cols, score_col).agg(
        F.sum(col(label) * row_weight).alias("positives"),
        F.sum((1 - col(label)) * row_weight).alias("negatives"),
    )


def _count_concordant_pairs(
    bucketed_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Aggregate pair counts per bucket and then per group, so no task sorts a whole group."""
    bucket_totals_df = _merge_blocks(
        _with_tied_pairs(bucketed_df), [*group_cols, BUCKET_COL], score_col
    )
    return _merge_blocks(bucket_totals_df, group_cols, BUCKET_COL)


def _with_tied_pairs(counts_df: DataFrame) -> DataFrame:
    # Use doubles because pair counts can overflow 64-bit integers.
    return counts_df.withColumn("wins", col("positives") / 2 * col("negatives"))


def _merge_blocks(
    blocks_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's ordered blocks into one, adding the pairs of positives with negatives in preceding blocks."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = blocks_df.withColumn(
        "_beaten",
        coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast("double"),
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(col("wins") + col("positives") * col("_beaten")).alias("wins"),
    )


def _auc_from_pair_counts(
    pair_counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    total_pairs = col("positives").cast("double") * col("negatives")
    return pair_counts_df.select(
        *group_cols,
        "positives",
        "negatives",
        try_divide("wins", total_pairs).alias("auc_roc"),
    )

"""Accuracy, precision, recall and F1, all derived from a confusion matrix computed in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from riskflow.functions.arithmetic import ratio_or_zero
from riskflow.model.dataset import has_label

# Confusion matrix columns keyed by (label, prediction); 1 means the account defaults.
CONFUSION_COLUMNS = {
    (1, 1): "true_positives",
    (0, 1): "false_positives",
    (0, 0): "true_negatives",
    (1, 0): "false_negatives",
}


def filter_valid_scores(scores_df: DataFrame, label: str) -> DataFrame:
    """Keep rows that can be evaluated: a label of 0 or 1 and a ``probability`` in [0, 1]."""
    return scores_df.filter(has_label(label) & col("probability").between(0, 1))


def compute_confusion_matrix(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    prediction: Column,
    weight: str | None = None,
) -> DataFrame:
    """Return confusion matrix counts per group, optionally weighted by the ``weight`` column."""
    return df.groupBy(*group_cols).agg(
        *_confusion_aggregates(label, prediction, weight)
    )


def compute_confusion_by_rule(
    df: DataFrame, label: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Compute a confusion matrix per ``rule_name`` in one pass. A rule predicts 1 where its condition is true."""
    rule_structs = (
        struct(
            lit(name).alias("rule_name"),
            *_confusion_aggregates(label, when(condition, 1).otherwise(0)),
        )
        for name, condition in rules.items()
    )
    counts_df = df.agg(count("*").alias("rows"), array(*rule_structs).alias("rules"))
    return counts_df.filter("rows > 0").select(inline("rules"))


def compute_class_metrics(confusion_df: DataFrame) -> DataFrame:
    """Derive per-class counts and metrics from a confusion matrix, returning two rows per group."""
    class_structs = (
        struct(
            lit(class_label).alias("class_label"),
            *(
                expr.alias(name)
                for name, expr in _class_metric_exprs(class_label).items()
            ),
        )
        for class_label in (0, 1)
    )
    return confusion_df.select(
        *_get_group_columns(confusion_df), inline(array(*class_structs))
    )


def compute_weighted_metrics(confusion_df: DataFrame) -> DataFrame:
    """Derive accuracy and support-weighted precision, recall and F1 from a confusion matrix."""
    negative = _class_metric_exprs(0)
    positive = _class_metric_exprs(1)
    total_rows = negative["actual_rows"] + positive["actual_rows"]

    def weighted_average(metric: str) -> Column:
        return try_divide(
            negative["actual_rows"] * negative[metric]
            + positive["actual_rows"] * positive[metric],
            total_rows,
        )

    return confusion_df.select(
        *_get_group_columns(confusion_df),
        total_rows.alias("scored_rows"),
        try_divide(
            negative["correct_rows"] + positive["correct_rows"], total_rows
        ).alias("accuracy"),
        *(
            weighted_average(f"class_{name}").alias(f"weighted_{name}")
            for name in ("precision", "recall", "f1")
        ),
    )


def compute_confusion_by_threshold(
    scores_df: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute the confusion matrix and accuracy at every ``threshold_percent`` from 1 to 99.

    Instead of being compared with 99 thresholds, each row is bucketed once by the highest threshold
    it exceeds. The sweep is then a running sum over at most 100 buckets per group.
    """
    probability = col("probability")
    nearest_percent = rint(probability * 100)
    bucket = greatest(
        when(probability > nearest_percent / 100, nearest_percent).otherwise(
            nearest_percent - 1
        ),
        lit(0),
    )
    counts_df = scores_df.groupBy(
        *group_cols, bucket.cast("int").alias("exceeded")
    ).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    counts_by_bucket = map_from_entries(
        collect_list(struct("exceeded", struct("positives", "negatives")))
    )
    thresholds_df = (
        counts_df.groupBy(*group_cols)
        .agg(counts_by_bucket.alias("counts"))
        .withColumn("threshold_percent", explode(sequence(lit(0), lit(99))))
        .select(
            *group_cols,
            "threshold_percent",
            inline(array(try_element_at("counts", "threshold_percent"))),
        )
        .fillna(0, ["positives", "negatives"])
    )
    threshold_window = Window.partitionBy(*group_cols).orderBy("threshold_percent")
    above_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_or_below_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_df = thresholds_df.select(
        *group_cols,
        "threshold_percent",
        F.sum("positives").over(above_window).alias("true_positives"),
        F.sum("negatives").over(above_window).alias("false_positives"),
        F.sum("negatives").over(at_or_below_window).alias("true_negatives"),
        F.sum("positives").over(at_or_below_window).alias("false_negatives"),
    )
    accuracy = F.expr(
        f"(true_positives + true_negatives) / ({' + '.join(CONFUSION_COLUMNS.values())})"
    )
    return confusion_df.filter("threshold_percent > 0").withColumn("accuracy", accuracy)


def compute_calibration(
    scores_df: DataFrame, group_cols: Sequence[str], label: str, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed default rates in equal-width probability bins."""
    bin_index = least(floor(col("probability") * num_bins), lit(num_bins - 1)).cast(
        "int"
    )
    return scores_df.groupBy(*group_cols, bin_index.alias("band_no")).agg(
        count("*").alias("scored_rows"),
        avg("probability").alias("predicted_rate"),
        avg(label).alias("actual_rate"),
    )


def _confusion_aggregates(
    label: str, prediction: Column, weight: str | None = None
) -> list[Column]:
    cell_index = col(label) * 2 + prediction
    row_weight = col(weight) if weight else lit(1)
    return [
        F.sum(
            when(cell_index == actual * 2 + predicted, row_weight).otherwise(0)
        ).alias(name)
        for (actual, predicted), name in CONFUSION_COLUMNS.items()
    ]


def _class_metric_exprs(class_label: int) -> dict[str, Column]:
    correct = col(CONFUSION_COLUMNS[class_label, class_label])
    actual = correct + col(CONFUSION_COLUMNS[class_label, 1 - class_label])
    predicted = correct + col(CONFUSION_COLUMNS[1 - class_label, class_label])
    return {
        "actual_rows": actual,
        "predicted_rows": predicted,
        "correct_rows": correct,
        "class_precision": ratio_or_zero(correct, predicted),
        "class_recall": ratio_or_zero(correct, actual),
        "class_f1": ratio_or_zero(2 * correct, predicted + actual),
    }


def _get_group_columns(confusion_df: DataFrame) -> list[str]:
    return [
        name for name in confusion_df.columns if name not in CONFUSION_COLUMNS.values()
    ]

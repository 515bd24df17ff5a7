"""Queries that evaluate scoring models, baseline rules and individual features against actual labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskflow.model import metrics, roc
from riskflow.model.dataset import has_label
from riskflow.model.logistic import predicted_label
from riskflow.plans import shared_sql as sql
from riskflow.schema import FEATURE_COLUMNS, LABEL_COL, NEWEST_STATUS
from riskflow.sources.tables import read_table

_MODEL_KEYS = ["model_name"]
_ACTUAL_LABEL_COL = "actual_label"

_SCORES_CTE = """
scores AS (
    SELECT model_name AS name, actual_label AS label, probability AS score, CAST(probability > 0.5 AS INTEGER) AS guess
    FROM holdout_scores WHERE actual_label IN (0, 1) AND probability BETWEEN 0 AND 1)
"""
# Compute AUC from the sum of the positive rows' mid-ranks (Mann-Whitney U).
_AUC_CTE = """
areas AS (
    SELECT name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc_roc
    FROM (SELECT *, rank() OVER (PARTITION BY name ORDER BY score)
                    + (count(*) OVER (PARTITION BY name, score) - 1) / 2 AS mid_rank
          FROM scores)
    GROUP BY name)
"""
_CLASS_METRICS_CTE = """
classes AS (
    SELECT name, class_label, count(*) FILTER (label = class_label) AS actual_rows,
           count(*) FILTER (guess = class_label) AS predicted_rows,
           count(*) FILTER (label = class_label AND guess = class_label) AS correct_rows,
           coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS class_precision,
           coalesce(correct_rows / nullif(actual_rows, 0), 0) AS class_recall,
           coalesce(2 * correct_rows / nullif(predicted_rows + actual_rows, 0), 0) AS class_f1
    FROM (SELECT *, unnest([0, 1]) AS class_label FROM scores) GROUP BY name, class_label)
"""
_WEIGHTED_METRICS_SQL = """CAST(sum(actual_rows) AS BIGINT) AS scored_rows, sum(correct_rows) / scored_rows AS accuracy,
    sum(class_precision * actual_rows) / scored_rows AS weighted_precision,
    sum(class_recall * actual_rows) / scored_rows AS weighted_recall,
    sum(class_f1 * actual_rows) / scored_rows AS weighted_f1"""


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return roc.compute_exact_auc(
        _read_valid_scores(spark, data_dir), _MODEL_KEYS, _ACTUAL_LABEL_COL
    )


ROC_AUC_EXACT_SQL = f"WITH {_SCORES_CTE}, {_AUC_CTE} SELECT name AS model_name, * EXCLUDE name FROM areas"


def roc_auc_approx(
    spark: SparkSession, data_dir: str, points: int = roc.CURVE_POINTS
) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass, downsampling the curve to about ``points`` points."""
    return roc.compute_approx_auc(
        _read_valid_scores(spark, data_dir),
        _MODEL_KEYS,
        _ACTUAL_LABEL_COL,
        points=points,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model, with one point per distinct score."""
    return roc.curve(
        _read_valid_scores(spark, data_dir), _MODEL_KEYS, _ACTUAL_LABEL_COL
    )


ROC_CURVE_SQL = f"""
WITH {_SCORES_CTE}
SELECT DISTINCT name AS model_name, score AS threshold,
       count(*) FILTER (label = 1) OVER from_top AS true_positives,
       count(*) FILTER (label = 0) OVER from_top AS false_positives,
       true_positives / nullif(count(*) FILTER (label = 1) OVER model, 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (label = 0) OVER model, 0) AS false_positive_rate
FROM scores WINDOW model AS (PARTITION BY name), from_top AS (PARTITION BY name ORDER BY score DESC)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and weighted precision, recall and F1 at a threshold of 0.5."""
    return metrics.compute_weighted_metrics(_compute_model_confusion(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""
WITH {_SCORES_CTE}, {_CLASS_METRICS_CTE} SELECT name AS model_name, {_WEIGHTED_METRICS_SQL} FROM classes GROUP BY name
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 to expose models that miss defaults, the minority class."""
    return metrics.compute_class_metrics(_compute_model_confusion(spark, data_dir))


PER_CLASS_METRICS_SQL = f"WITH {_SCORES_CTE}, {_CLASS_METRICS_CTE} SELECT name AS model_name, * EXCLUDE name FROM classes"


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and accuracy at thresholds from 0.01 to 0.99."""
    return metrics.compute_confusion_by_threshold(
        _read_valid_scores(spark, data_dir), _MODEL_KEYS, _ACTUAL_LABEL_COL
    )


THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORES_CTE},
tried AS (SELECT *, score > CAST(percent_no AS DOUBLE) / 100 AS above
          FROM (SELECT *, unnest(range(1, 100)) AS percent_no FROM scores))
SELECT name AS model_name, CAST(percent_no AS INTEGER) AS threshold_percent,
       count(*) FILTER (above AND label = 1) AS true_positives,
       count(*) FILTER (above AND label = 0) AS false_positives,
       count(*) FILTER (NOT above AND label = 0) AS true_negatives,
       count(*) FILTER (NOT above AND label = 1) AS false_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM tried GROUP BY name, percent_no
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's probability calibration, which ranking metrics do not capture."""
    return metrics.compute_calibration(
        _read_valid_scores(spark, data_dir), _MODEL_KEYS, _ACTUAL_LABEL_COL
    )


SCORE_CALIBRATION_SQL = f"""
WITH {_SCORES_CTE}
SELECT name AS model_name, CAST(least(floor(score * 10), 9) AS INTEGER) AS band_no, count(*) AS scored_rows,
       avg(score) AS predicted_rate, avg(label) AS actual_rate
FROM scores GROUP BY ALL
"""


def baseline_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two baselines a model must beat: never predict default, or predict it when two or more months late."""
    labelled_accounts = read_table(spark, data_dir, "card_accounts").filter(has_label())
    rules = {"never": lit(False), "two_months_late": col(NEWEST_STATUS) >= 2}
    return metrics.compute_weighted_metrics(
        metrics.compute_confusion_by_rule(labelled_accounts, LABEL_COL, rules)
    )


BASELINE_RULE_METRICS_SQL = f"""
WITH labelled AS (SELECT default_payment_next_month AS label, pay_0 FROM card_accounts WHERE label IN (0, 1)),
scores AS (SELECT 'never' AS name, label, 0 AS guess FROM labelled
           UNION ALL SELECT 'two_months_late', label, if(pay_0 >= 2, 1, 0) FROM labelled),
{_CLASS_METRICS_CTE}
SELECT name AS rule_name, {_WEIGHTED_METRICS_SQL} FROM classes GROUP BY name
"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC; below 0.5 means lower values indicate higher default risk."""
    return roc.compute_feature_auc(read_table(spark, data_dir, "card_accounts"))


_FEATURE_SCORES_SQL = sql.render_per_column(
    lambda name: f"""
    SELECT '{name}' AS name, default_payment_next_month AS label, {name} AS score
    FROM card_accounts WHERE label IN (0, 1) AND score IS NOT NULL""",
    FEATURE_COLUMNS,
    " UNION ALL ",
)
FEATURE_AUC_SQL = f"""
WITH scores AS ({_FEATURE_SCORES_SQL}), {_AUC_CTE}
SELECT name AS feature_name, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc_roc
FROM (SELECT unnest({list(FEATURE_COLUMNS)}) AS name) LEFT JOIN areas USING (name)
"""


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(
        read_table(spark, data_dir, "holdout_scores"), _ACTUAL_LABEL_COL
    )


def _compute_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_matrix(
        _read_valid_scores(spark, data_dir),
        _MODEL_KEYS,
        _ACTUAL_LABEL_COL,
        predicted_label(),
    )

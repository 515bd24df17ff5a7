"""Queries for feature preparation, training and scoring of the credit default model."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskflow.jobs import training
from riskflow.model import logistic
from riskflow.model.dataset import has_label, is_usable, side_of
from riskflow.operators.correlations import compute_correlations
from riskflow.plans import shared_sql as sql
from riskflow.plans.inputs import temporary_csv_export
from riskflow.schema import FEATURE_COLUMNS, ID_COL, LABEL_COL
from riskflow.sources.tables import read_table, table_path


def default_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the export's complete rows and return five test-set metrics."""
    with temporary_csv_export(spark, data_dir) as export_dir:
        return training.train_on_complete_cases(spark, export_dir, multiline=True)


def preprocess_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export, impute missing values, then train and return the five test-set metrics."""
    with temporary_csv_export(spark, data_dir) as export_dir:
        return training.train_on_imputed(spark, export_dir, multiline=True)


def default_model_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate on the usable accounts, returning five metrics per fold to show sensitivity to the split."""
    return training.cross_validate(spark, table_path(data_dir, "card_accounts"), folds)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label to identify redundant features."""
    accounts = _read_accounts(spark, data_dir).withColumn(
        LABEL_COL, when(has_label(), col(LABEL_COL))
    )
    return compute_correlations(accounts, [*FEATURE_COLUMNS, LABEL_COL])


FEATURE_CORRELATIONS_SQL = f"""
WITH accounts AS (SELECT * REPLACE (if({LABEL_COL} IN (0, 1), {LABEL_COL}, NULL) AS {LABEL_COL}) FROM card_accounts)
SELECT unnest([{
    ", ".join(
        f"struct_pack(column_a := '{a}', column_b := '{b}', pair_rows := CAST(regr_count({a}, {b}) AS BIGINT), "
        f"correlation := nullif(corr({a}, {b}), 'NaN'))"
        for a, b in combinations([*FEATURE_COLUMNS, LABEL_COL], 2)
    )
}], recursive := true) FROM accounts
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model input: a label and 23 ordered features per usable account."""
    return training.prepare_model_input(_read_accounts(spark, data_dir))


ASSEMBLE_FEATURES_SQL = f"""
SELECT id, default_payment_next_month AS label, CAST([{", ".join(FEATURE_COLUMNS)}] AS DOUBLE[]) AS features
FROM card_accounts
WHERE default_payment_next_month IN (0, 1) AND {sql.render_per_column(lambda name: f"{name} IS NOT NULL", FEATURE_COLUMNS, " AND ")}
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to an 80/20 train/test split by ID, so that no account appears in both sets."""
    return _read_accounts(spark, data_dir).select(
        ID_COL, col(LABEL_COL).alias("label"), side_of([ID_COL]).alias("side")
    )


def default_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all usable accounts and return its coefficients."""
    return logistic.fit(_read_accounts(spark, data_dir).filter(is_usable())).terms(
        spark
    )


def default_model_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss history for up to 100 iterations, to check whether the usual ten are enough to converge."""
    return logistic.fit(
        _read_accounts(spark, data_dir).filter(is_usable()), max_iterations=100
    ).loss_history(spark)


def default_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment, default probability and prediction for each usable account."""
    return training.predict_all(_read_accounts(spark, data_dir))


def default_model_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates by education level."""
    return training.compute_calibration(_read_accounts(spark, data_dir), "education")


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts")

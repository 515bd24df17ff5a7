"""Train the default prediction model on 80% of the accounts and evaluate it on the rest."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from riskflow.literals import create_literal_df
from riskflow.model import logistic, metrics, roc
from riskflow.model.dataset import (
    COPIES_COL,
    TEST,
    TRAIN,
    assign_folds,
    replicate_rows,
    feature_array,
    has_label,
    is_usable,
    side_of,
    train_test_split,
)
from riskflow.operators.cleaning import deduplicate, fill_nulls, parse_integer_columns
from riskflow.operators.profiling import compute_column_totals, count_missing_values
from riskflow.reporting import log, log_missing_counts, log_table
from riskflow.schema import ACCOUNT_COLUMNS, FEATURE_COLUMNS, ID_COL, LABEL_COL
from riskflow.sources.export import read_export
from riskflow.sources.tables import is_parquet_path
from riskflow.sql_text import to_ddl
from riskflow.storage.filesystem import Location
from riskflow.storage.outputs import validate_paths_disjoint, create_parquet
from riskflow.storage.scratch import materialize, materialized

METRICS = (
    "auc_roc",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)


def train_on_complete_cases(
    spark: SparkSession, source: str, output: str | None = None, multiline: bool = False
) -> DataFrame:
    """Train on the export's complete, labelled rows and return one row of counts and metrics.

    If ``output`` is set, write the model ``coefficients`` and test set ``predictions`` under that path.
    """
    _check_output(spark, source, output)
    with materialized(
        train_test_split(parse_integer_columns(read_export(spark, source, multiline))),
        "split",
    ) as split_df:
        return _train_and_report(
            split_df.filter(is_usable()), _count_usable_rows(split_df), output
        )


def train_on_imputed(
    spark: SparkSession, source: str, output: str | None = None, multiline: bool = False
) -> DataFrame:
    """Like :func:`train_on_complete_cases`, but deduplicate all labelled rows and impute missing features.

    Imputation uses the training set means to avoid data leakage from the test set.
    """
    _check_output(spark, source, output)
    deduplicated_df = deduplicate(
        parse_integer_columns(read_export(spark, source, multiline)).filter(has_label())
    )
    with materialized(
        deduplicated_df.withColumn("side", side_of(ACCOUNT_COLUMNS)), "split"
    ) as split_df:
        train_stats, test_stats = (
            compute_column_totals(
                split_df.filter(col("side") == split), FEATURE_COLUMNS
            )
            for split in (TRAIN, TEST)
        )
        counts = {
            "model_rows": train_stats.rows + test_stats.rows,
            "filled_cells": sum(train_stats.missing.values())
            + sum(test_stats.missing.values()),
            "test_rows": test_stats.rows,
        }
        imputed_df = fill_nulls(
            split_df, dict.fromkeys(FEATURE_COLUMNS, 0) | train_stats.truncated_means
        )
        return _train_and_report(
            imputed_df.withColumn(COPIES_COL, lit(1)), counts, output
        )


def cross_validate(
    spark: SparkSession, source: str, folds: int = 5, multiline: bool = False
) -> DataFrame:
    """Run k-fold cross-validation on the usable accounts and return one row of counts and metrics per fold.

    ``source`` is a CSV export or, if it ends in ``.parquet``, a typed table. Each fold is scored by a model
    trained on the other folds. Its metrics are null unless its test and training sets each contain both classes.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    accounts = (
        spark.read.parquet(source)
        if is_parquet_path(source)
        else parse_integer_columns(read_export(spark, source, multiline))
    )
    fold_col = col("fold_no")
    with materialized(
        assign_folds(accounts.select(*ACCOUNT_COLUMNS).filter(is_usable()), folds),
        "folds",
    ) as folds_df:
        models = [
            logistic.fit(folds_df.filter(fold_col != fold_no), weight=COPIES_COL)
            for fold_no in range(folds)
        ]
        probability = coalesce(
            *(
                when(fold_col == fold_no, model.probability())
                for fold_no, model in enumerate(models)
            )
        )
        fold_metrics = _compute_metrics(
            folds_df.withColumn("probability", probability), "fold_no"
        )
        counts_df = folds_df.groupBy(fold_col).agg(
            struct(F.sum(COPIES_COL), F.sum(col(COPIES_COL) * col(LABEL_COL)))
        )
        counts = dict.fromkeys(range(folds), (0, 0)) | dict(counts_df.collect())

    total_count = sum(size for size, _ in counts.values())
    report_rows = [
        (fold_no, total_count - size, size, default_count, *fold_metrics[fold_no])
        for fold_no, (size, default_count) in counts.items()
    ]
    counts_ddl = (
        "fold_no int, train_rows bigint, test_rows bigint, test_defaults bigint"
    )
    return create_literal_df(
        spark, report_rows, f"{counts_ddl}, {to_ddl(dict.fromkeys(METRICS, 'double'))}"
    )


def score_export(
    spark: SparkSession, source: str, model: str, output: str, multiline: bool = False
) -> DataFrame:
    """Score every row of an export with the trained model saved at the ``model`` path.

    Rows with a missing feature get null scores. Returns the Parquet table written to ``output``.
    """
    validate_paths_disjoint(spark, source, output)
    predictor = logistic.DefaultModel.from_terms(
        spark.read.parquet(f"{model}/coefficients")
    )
    scored_df = predictor.score(
        parse_integer_columns(read_export(spark, source, multiline))
    )
    return create_parquet(scored_df.select(ID_COL, "probability", "prediction"), output)


def prepare_model_input(accounts: DataFrame) -> DataFrame:
    """Return the ``id``, ``label`` and ``features`` of each usable account and log the number skipped."""
    total_count, usable_count = accounts.agg(count("*"), count_if(is_usable())).first()
    log.info(
        "Skipped %d of %d accounts for a missing feature or label",
        total_count - usable_count,
        total_count,
    )
    return accounts.filter(is_usable()).select(
        ID_COL, col(LABEL_COL).alias("label"), feature_array().alias("features")
    )


def predict_all(accounts: DataFrame) -> DataFrame:
    """Split the usable accounts, fit on the training set, and score both the training and test sets."""
    split_df = materialize(train_test_split(accounts.filter(is_usable())), "split")
    return _select_predictions(
        logistic.fit(split_df.filter(col("side") == TRAIN), weight=COPIES_COL).score(
            split_df
        )
    )


def compute_calibration(accounts: DataFrame, key: str) -> DataFrame:
    """Train on all usable accounts and compare predicted and actual default rates, grouped by ``key``."""
    usable_df = accounts.filter(is_usable())
    return (
        logistic.fit(usable_df)
        .score(usable_df)
        .groupBy(key)
        .agg(
            count("*").alias("account_count"),
            avg(LABEL_COL).alias("actual_rate"),
            avg("probability").alias("predicted_rate"),
        )
    )


def _check_output(spark: SparkSession, source: str, output: str | None) -> None:
    """Fail fast, before training, if ``output`` overlaps ``source`` or is not empty."""
    if output:
        validate_paths_disjoint(spark, source, output)
        if Location(spark, output).names():
            raise FileExistsError(
                f"{output} is not empty; give each model a folder of its own"
            )


def _count_usable_rows(rows: DataFrame) -> dict[str, int]:
    """Count usable, skipped and test rows, and log per-column missing value counts from the same pass."""
    subsets_df = rows.withColumn(
        "part", when(is_usable(), col("side")).otherwise("skipped")
    )
    row_counts, missing_counts = Counter(), Counter()
    for subset, col_name, missing_count, row_count in count_missing_values(
        subsets_df, ACCOUNT_COLUMNS, ["part"], COPIES_COL
    ).collect():
        row_counts[subset] = row_count
        missing_counts[col_name] += missing_count
    log_missing_counts("Export", missing_counts)
    return {
        "usable_rows": row_counts[TRAIN] + row_counts[TEST],
        "skipped_rows": row_counts["skipped"],
        "test_rows": row_counts[TEST],
    }


def _train_and_report(
    rows: DataFrame, counts: Mapping[str, int], output: str | None
) -> DataFrame:
    spark = rows.sparkSession
    model = logistic.fit(rows.filter(col("side") == TRAIN), weight=COPIES_COL)
    scored_test_df = model.score(rows.filter(col("side") == TEST))
    log_table(
        "Predictions",
        scored_test_df.select(
            feature_array().alias("features"), LABEL_COL, "prediction", "probability"
        ),
    )
    if output:
        create_parquet(model.terms(spark), f"{output}/coefficients")
        create_parquet(_select_predictions(scored_test_df), f"{output}/predictions")
    schema = to_ddl(dict.fromkeys(counts, "bigint") | dict.fromkeys(METRICS, "double"))
    return create_literal_df(
        spark,
        [(*counts.values(), *_compute_metrics(scored_test_df, "side")[TEST])],
        schema,
    )


def _compute_metrics(
    scored_df: DataFrame, group_col: str
) -> Mapping[object, Sequence[float | None]]:
    """Compute ``METRICS`` per ``group_col`` value; they are null unless the group was scored and has both classes."""
    with materialized(
        scored_df.select(group_col, LABEL_COL, "probability", COPIES_COL), "scores"
    ) as materialized_df:
        valid_df = metrics.filter_valid_scores(materialized_df, LABEL_COL)
        auc_df = roc.compute_exact_auc(
            valid_df, [group_col], LABEL_COL, weight=COPIES_COL
        ).filter("auc_roc IS NOT NULL")
        weighted_metrics_df = metrics.compute_weighted_metrics(
            metrics.compute_confusion_matrix(
                valid_df, [group_col], LABEL_COL, logistic.predicted_label(), COPIES_COL
            )
        )
        metric_rows = (
            auc_df.join(weighted_metrics_df, group_col)
            .select(group_col, struct(*METRICS))
            .collect()
        )
    return defaultdict(lambda: [None] * len(METRICS), metric_rows)


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return replicate_rows(
        scored_df.select(
            ID_COL,
            col(LABEL_COL).alias("label"),
            "side",
            "probability",
            "prediction",
            COPIES_COL,
        )
    )

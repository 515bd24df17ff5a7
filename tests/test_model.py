"""Tests for the model against a NumPy maximum-likelihood fit, and for its metrics against Spark ML."""

import logging
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, when

from riskflow.jobs import training
from riskflow.literals import create_literal_df
from riskflow.model import dataset, metrics, roc
from riskflow.model.logistic import predicted_label
from riskflow.plans import evaluation, models, shared_sql, streams
from riskflow.schema import ACCOUNT_COLUMNS, FEATURE_COLUMNS, LABEL_COL
from riskflow.sources.tables import read_table
from tests.compare import assert_rows, connect
from tests.tables import NOON, account, write_csv, write_data_folder


def query_to_pandas(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table().to_pandas()


def filter_trainable_rows(accounts):
    return accounts[accounts[LABEL_COL].isin([0, 1])].dropna(
        subset=list(FEATURE_COLUMNS)
    )


def build_design_matrix(accounts):
    return np.column_stack(
        [np.ones(len(accounts)), accounts[list(FEATURE_COLUMNS)].to_numpy(float)]
    )


def predict_probabilities(accounts, weights):
    return np.exp(-np.logaddexp(0, -build_design_matrix(accounts) @ weights))


def log_loss(accounts, weights):
    logits = build_design_matrix(accounts) @ weights
    return np.mean(
        np.logaddexp(0, logits) - accounts[LABEL_COL].to_numpy(float) * logits
    )


def fit_reference_model(accounts):
    """Fit a logistic regression using Newton's method with step halving, iterating well past convergence."""
    x = build_design_matrix(accounts)
    y = accounts[LABEL_COL].to_numpy(float)
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = predict_probabilities(accounts, weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x
        scale = np.sqrt(np.diag(hessian)) + 1e-300
        step = (
            np.linalg.lstsq(
                hessian / scale / scale[:, None], x.T @ (p - y) / scale, rcond=1e-14
            )[0]
            / scale
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)),
            key=lambda w: log_loss(accounts, w),
        )
    return weights


def compute_pairwise_auc(labels, scores):
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def compute_reference_metrics(accounts):
    labels = accounts[LABEL_COL].to_numpy()
    scores = predict_probabilities(accounts, fit_reference_model(accounts))
    correct, support, predicted = (
        np.array([np.sum(mask & (values == label)) for label in (0, 1)])
        for mask, values in (
            (labels == (scores > 0.5), labels),
            (True, labels),
            (True, scores > 0.5),
        )
    )
    per_class = (
        correct / predicted,
        correct / support,
        2 * correct / (support + predicted),
    )
    weighted = (np.average(values, weights=support) for values in per_class)
    return [
        compute_pairwise_auc(labels, scores),
        correct.sum() / len(labels),
        *weighted,
    ]


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory, medium_data):
    """Realistic but skewed accounts, where duplicates of one row make up a third of the table."""
    with connect(medium_data) as connection:
        rows = (
            connection.sql("SELECT * FROM card_accounts").to_arrow_table().to_pylist()
        )
    rows += [account(id=None, age=30, pay_0=0, bill_amt1=9000)] * (len(rows) // 2)
    export_rows = [
        {name: None if value is None else str(value) for name, value in row.items()}
        | {"row_no": row_no}
        for row_no, row in enumerate(rows)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("hot"),
        {"card_accounts": rows, "card_export": export_rows},
    )


@pytest.fixture(params=["small_data", "hot_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_loss_after_ten_iterations_is_close_to_reference(spark, data_dir):
    accounts = filter_trainable_rows(query_to_pandas(data_dir, "FROM card_accounts"))
    coefs = dict(models.default_model_fit(spark, data_dir).collect())
    weights = np.array([coefs[name] for name in ("intercept", *FEATURE_COLUMNS)])
    assert (
        log_loss(accounts, weights)
        <= log_loss(accounts, fit_reference_model(accounts)) + 0.005
    )


def test_loss_decreases_from_baseline_to_reference(spark, data_dir):
    accounts = filter_trainable_rows(query_to_pandas(data_dir, "FROM card_accounts"))
    iterations, losses = zip(
        *models.default_model_convergence(spark, data_dir).collect()
    )
    rate = accounts[LABEL_COL].mean()
    min_loss = log_loss(accounts, fit_reference_model(accounts))
    assert iterations == tuple(range(len(losses))) and len(losses) <= 101
    assert losses[0] == pytest.approx(
        -rate * math.log(rate) - (1 - rate) * math.log(1 - rate), rel=1e-10
    )
    assert list(losses) == sorted(losses, reverse=True)
    assert min_loss - 1e-9 <= losses[-1] <= min_loss + 0.002


def test_predicted_rates_by_education_match_reference(spark, data_dir):
    accounts = filter_trainable_rows(query_to_pandas(data_dir, "FROM card_accounts"))
    groups = accounts.assign(
        best=predict_probabilities(accounts, fit_reference_model(accounts))
    ).groupby("education")
    rates = models.default_model_by_education(spark, data_dir).collect()
    assert len(rates) == groups.ngroups
    for education, count, actual, predicted in rates:
        group = groups.get_group(education)
        assert (count, actual) == (len(group), pytest.approx(group[LABEL_COL].mean()))
        assert predicted == pytest.approx(
            group.best.mean(), abs=0.01 + 0.5 / math.sqrt(count)
        )


def test_every_usable_account_gets_a_prediction(spark, data_dir):
    accounts = filter_trainable_rows(query_to_pandas(data_dir, "FROM card_accounts"))
    preds = pd.DataFrame(
        [
            row.asDict()
            for row in models.default_model_predictions(spark, data_dir).collect()
        ]
    )
    assert Counter(zip(preds.id.fillna(-1), preds.label)) == Counter(
        zip(accounts.id.fillna(-1), accounts[LABEL_COL])
    )
    assert abs((preds.side == "test").sum() - len(preds) / 5) <= 2 * math.sqrt(
        len(preds)
    )
    assert (preds.prediction == (preds.probability > 0.5)).all()

    split_df = dataset.train_test_split(
        read_table(spark, data_dir, "card_accounts").where(dataset.is_usable())
    )
    train_set = (
        dataset.replicate_rows(split_df.where("side = 'train'")).toArrow().to_pandas()
    )
    train_preds = preds[preds.side == "train"]
    loss = -np.log(
        np.where(
            train_preds.label == 1, train_preds.probability, 1 - train_preds.probability
        )
    ).mean()
    assert len(train_set) == len(train_preds)
    assert (
        0 <= loss - log_loss(train_set, fit_reference_model(train_set)) + 1e-9 <= 0.005
    )


def test_holdout_metrics_on_complete_rows_match_reference(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "riskflow")
    export = query_to_pandas(data_dir, shared_sql.TYPED_EXPORT)
    accounts = filter_trainable_rows(export)
    n_used, n_skipped, n_test, *actual_metrics = models.default_model_report(
        spark, data_dir
    ).first()
    assert (n_used, n_skipped) == (len(accounts), len(export) - len(accounts))
    assert abs(n_test - n_used / 5) <= 2 * math.sqrt(n_used)
    assert actual_metrics == pytest.approx(
        compute_reference_metrics(accounts), abs=0.01 + 3 / math.sqrt(n_test)
    )
    assert (
        f"  age: {export.age.isna().sum()}\n" in caplog.text
        and "Predictions, first rows" in caplog.text
    )


def test_holdout_metrics_on_imputed_rows_match_reference(spark, data_dir):
    export = query_to_pandas(data_dir, shared_sql.TYPED_EXPORT)[list(ACCOUNT_COLUMNS)]
    accounts = export[export[LABEL_COL].isin([0, 1])].drop_duplicates()
    n_used, n_imputed, n_test, *actual_metrics = models.preprocess_and_train(
        spark, data_dir
    ).first()
    assert (n_used, n_imputed) == (
        len(accounts),
        accounts[list(FEATURE_COLUMNS)].isna().sum().sum(),
    )
    assert abs(n_test - n_used / 5) <= 2 * math.sqrt(n_used)
    expected = compute_reference_metrics(accounts.fillna(np.trunc(accounts.mean())))
    assert actual_metrics == pytest.approx(expected, abs=0.01 + 3 / math.sqrt(n_test))


def test_streaming_scores_use_fitted_coefficients(spark, small_data):
    coefs = dict(models.default_model_fit(spark, small_data).collect())
    feed = query_to_pandas(small_data, "FROM card_feed")
    is_complete = feed[list(FEATURE_COLUMNS)].notna().all(axis=1)
    probs = predict_probabilities(
        feed.fillna(0),
        np.array([coefs[name] for name in ("intercept", *FEATURE_COLUMNS)]),
    )
    expected = [
        (
            path,
            line_no,
            is_scored,
            *((float(p), int(p > 0.5)) if is_scored else (None, None)),
        )
        for path, line_no, is_scored, p in zip(
            feed.file_path, feed.line_no, is_complete, probs
        )
    ]
    assert not is_complete.all()
    assert_rows(streams.stream_score_accounts(spark, small_data).drop("id"), expected)


@pytest.mark.parametrize(
    "labels",
    [[], [0, 0, 2, None], [1, 1, 1]],
    ids=["no rows", "no default", "only defaults"],
)
def test_no_model_is_fitted_without_both_classes(spark, tmp_path, labels):
    rows = [
        account(id=i, age=i, **{LABEL_COL: label}) for i, label in enumerate(labels * 5)
    ]
    export_rows = [
        {name: str(value) for name, value in row.items()} | {"row_no": row["id"]}
        for row in rows
    ]
    feed_row = account(file_path="a.csv", line_no=2, arrived_at=NOON)
    folder = write_data_folder(
        tmp_path,
        {"card_accounts": rows, "card_export": export_rows, "card_feed": [feed_row]},
    )
    count = sum(row[LABEL_COL] in (0, 1) for row in rows)

    assert_rows(models.default_model_fit(spark, folder), [])
    assert_rows(models.default_model_convergence(spark, folder), [])
    assert_rows(
        models.default_model_predictions(spark, folder).drop("id", "label", "side"),
        [(None, None)] * count,
    )
    assert_rows(
        models.default_model_by_education(spark, folder).select("predicted_rate"),
        [(None,)] * bool(count),
    )
    assert_rows(
        streams.stream_score_accounts(spark, folder),
        [("a.csv", 2, 1, True, None, None)],
    )
    for query in (models.default_model_report, models.preprocess_and_train):
        result = query(spark, folder).first()
        assert (result[0], *result[3:]) == (count, *[None] * len(training.METRICS))


def test_split_assignment_depends_only_on_id(spark, medium_data):
    assignments = models.train_test_split(spark, medium_data).collect()
    split_by_id = {row.id: row.side for row in assignments}
    assert len(assignments) == read_table(spark, medium_data, "card_accounts").count()
    assert all(split_by_id[row.id] == row.side for row in assignments)
    id_only_assignments = (
        spark.range(1, 200, 1, 7).select("id", dataset.side_of(["id"])).collect()
    )
    assert all(
        split_by_id.get(account_id, split) == split
        for account_id, split in id_only_assignments
    )

    ids = sorted(split_by_id.keys() - {None})
    for subset in (
        ids,
        ids[: len(ids) // 2],
        {row.id for row in assignments if row.label == 1},
    ):
        n_test = sum(split_by_id[account_id] == "test" for account_id in subset)
        assert abs(n_test - len(subset) / 5) <= 2 * math.sqrt(len(subset))


def test_row_split_ignores_partitioning_and_splits_duplicates_proportionally(spark):
    df = spark.range(9000).selectExpr("if(id < 3000, NULL, id) AS value")
    split_df = dataset.train_test_split(df.repartition(3))
    assert_rows(dataset.train_test_split(df.repartition(7)), split_df.collect())
    assert_rows(
        split_df.where("value IS NULL"), [(None, "train", 2400), (None, "test", 600)]
    )
    assert_rows(dataset.replicate_rows(split_df, block=250).drop("side"), df.collect())


def test_metrics_match_spark_ml_evaluators(spark, medium_data):
    scores = metrics.filter_valid_scores(
        read_table(spark, medium_data, "holdout_scores"), "actual_label"
    )
    eval_df = scores.select(
        col("actual_label").cast("double").alias("label"),
        col("probability").alias("rawPrediction"),
        predicted_label().cast("double").alias("prediction"),
    )
    auc = roc.compute_exact_auc(scores, [], "actual_label").first().auc_roc
    assert auc == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(eval_df), rel=1e-12
    )
    _, *actual = metrics.compute_weighted_metrics(
        metrics.compute_confusion_matrix(scores, [], "actual_label", predicted_label())
    ).first()
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(eval_df)
        for name in metric_names
    ]
    assert actual == pytest.approx(expected)


def test_exact_auc_handles_pair_counts_beyond_int64(spark):
    scale = 10**12
    rows = [(1, 0.9, 3 * scale), (1, 0.5, scale), (0, 0.5, scale), (0, 0.1, scale)]
    scores = create_literal_df(
        spark, rows, "label int, probability double, copies bigint"
    )
    assert_rows(
        roc.compute_exact_auc(scores, [], "label", weight="copies"),
        [(4 * scale, 2 * scale, 7.5 / 8)],
    )


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data", "empty_data"])
def test_approx_auc_is_close_to_pairwise_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = query_to_pandas(
        data_dir,
        "FROM holdout_scores WHERE actual_label IN (0, 1) AND probability BETWEEN 0 AND 1",
    )
    auc_rows = evaluation.roc_auc_approx(spark, data_dir).collect()
    assert Counter(row.model_name for row in auc_rows) == Counter(
        set(scores.model_name)
    )
    for model_name, positives, negatives, auc in auc_rows:
        model_scores = scores[[name == model_name for name in scores.model_name]]
        labels = model_scores.actual_label.to_numpy()
        assert (positives, negatives) == (labels.sum(), len(labels) - labels.sum())
        if positives and negatives:
            assert auc == pytest.approx(
                compute_pairwise_auc(labels, model_scores.probability.to_numpy()),
                abs=0.003,
            )
        else:
            assert auc is None


def test_approx_auc_handles_class_imbalance_in_narrow_score_range(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(40_000) < 0.001).astype(int)
    probs = 0.3 + 1e-9 * (rng.normal(size=len(labels)) + labels)
    scores = create_literal_df(
        spark, zip(labels.tolist(), probs.tolist()), "label int, probability double"
    ).repartition(6)
    auc = roc.compute_approx_auc(scores, [], "label").first().auc_roc
    assert auc == pytest.approx(compute_pairwise_auc(labels, probs), abs=0.003)


def test_cross_validation_fold_metrics_are_close_to_reference(spark, medium_data):
    accounts = filter_trainable_rows(query_to_pandas(medium_data, "FROM card_accounts"))
    folds = models.default_model_cross_validation(spark, medium_data).collect()
    expected = compute_reference_metrics(accounts)
    assert [fold.fold_no for fold in folds] == list(range(5))
    assert np.sum([fold[2:4] for fold in folds], axis=0).tolist() == [
        len(accounts),
        accounts[LABEL_COL].sum(),
    ]
    for fold in folds:
        assert fold.train_rows == len(accounts) - fold.test_rows
        assert abs(fold.test_rows - len(accounts) / 5) <= 2 * math.sqrt(len(accounts))
        assert fold[4:] == pytest.approx(
            expected, abs=0.01 + 4 / math.sqrt(fold.test_rows)
        )


def test_duplicates_are_distributed_evenly_and_single_class_folds_have_null_metrics(
    spark, tmp_path, empty_data
):
    folder = write_data_folder(tmp_path, {"card_accounts": [account()] * 11})
    folds = models.default_model_cross_validation(spark, folder, folds=2).drop(
        "fold_no"
    )
    assert_rows(folds, [(5, 6, 0, *[None] * 5), (6, 5, 0, *[None] * 5)])
    assert_rows(
        models.default_model_cross_validation(spark, empty_data),
        [(n, 0, 0, 0, *[None] * 5) for n in range(5)],
    )


def test_holdout_rows_do_not_leak_into_imputation_or_training(
    spark, tmp_path, monkeypatch
):
    def fit_coefficients(test_age):
        rows = [
            account(
                id=n,
                age=None if n % 7 == 0 else 20 + n % 9,
                **{LABEL_COL: int(n % 9 > n % 5)},
            )
            for n in range(90)
        ]
        rows += [
            account(id=100 + n, age=test_age, **{LABEL_COL: n % 2}) for n in range(20)
        ]
        training.train_on_imputed(
            spark,
            write_csv(tmp_path / f"{test_age}.csv", rows),
            str(tmp_path / str(test_age)),
        )
        return dict(
            spark.read.parquet(str(tmp_path / str(test_age) / "coefficients")).collect()
        )

    split_by_id = when(col("id") < 100, dataset.TRAIN).otherwise(dataset.TEST)
    monkeypatch.setattr(training, "side_of", lambda key: split_by_id)
    assert fit_coefficients(30) == pytest.approx(fit_coefficients(9000))

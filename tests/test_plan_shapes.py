"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from riskflow.functions.draws import uniform_hash
from riskflow.jobs.dashboard import refresh_dashboard
from riskflow.jobs.warehouse import Warehouse
from riskflow.operators import sketches, staged_lines
from riskflow.plans import cleaning, dashboard, evaluation, feed, portfolio, versions
from riskflow.schema import ACCOUNT_TYPES
from riskflow.session import override_conf
from riskflow.sources.export import write_export
from riskflow.sources.tables import read_table
from riskflow.storage.scratch import materialize
from riskflow.storage.versioned import VersionedTable
from tests.compare import assert_rows
from tests.tables import NOON
from tests.traffic import track_row_metrics

# Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows count as skew.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df):
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    with override_conf(df.sparkSession, full_plan_conf):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (portfolio.bill_trend, 3),
        (portfolio.default_rate_by_education, 2),
        (portfolio.default_rate_by_segment, 6),
        (portfolio.avg_bill_by_limit_band, 7),
        (dashboard.payment_status_profile, 6),
        (cleaning.missing_value_report, 25),
        (cleaning.column_means, 25),
        (feed.high_payments_by_band, 4),
        (feed.approx_distinct_customers, 2),
        (evaluation.roc_auc_approx, 3),
        (evaluation.threshold_sweep, 3),
        (evaluation.baseline_rule_metrics, 2),
        (evaluation.feature_auc, 24),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_single_column_pruned_scan_and_no_python_udfs(
    spark, small_data, query, columns
):
    plan = get_executed_plan(query(spark, small_data))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)] == [
        columns
    ]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [evaluation.roc_auc_exact, evaluation.roc_curve])
def test_roc_queries_scan_scores_once(spark, tmp_path, query):
    scores = spark.range(50_000).selectExpr(
        "'m' model_name", "int(id % 2) actual_label", "id % 7 / 7D probability"
    )
    scores.write.parquet(str(tmp_path / "holdout_scores.parquet"))
    with track_row_metrics(spark) as row_metrics:
        query(spark, str(tmp_path)).collect()
    assert 50_000 <= row_metrics["read"] < 51_000


def make_synthetic_accounts(spark, count):
    return spark.range(count).selectExpr(
        "id", *(f"id % 3 AS {name}" for name in list(ACCOUNT_TYPES)[1:])
    )


def test_dashboard_scans_files_twice_and_shuffles_only_aggregates(spark, tmp_path):
    write_export(
        make_synthetic_accounts(spark, 20_000),
        str(tmp_path / "inbox"),
        name="credit_chunk_",
    )
    with track_row_metrics(spark) as row_metrics:
        refresh_dashboard(spark, str(tmp_path / "inbox"), str(tmp_path / "panels"))
    assert 40_000 <= row_metrics["read"] < 41_000 and row_metrics["shuffled"] < 500


def test_load_writes_valid_lines_once_without_shuffling_them(spark, tmp_path):
    write_export(make_synthetic_accounts(spark, 20_000), str(tmp_path / "stage"))
    loader = Warehouse(spark, str(tmp_path / "warehouse"), "plain_load").raw
    with override_conf(spark, LARGE_DATA_SETTINGS), track_row_metrics(
        spark
    ) as row_metrics:
        loader.load(str(tmp_path / "stage"))
    assert 20_000 <= row_metrics["written"] < 20_500 and row_metrics["shuffled"] < 500
    assert_rows(loader.outcomes(), [("loaded", None, 20_000)])


def test_loaded_file_filter_uses_skew_join_when_broadcast_is_disabled(spark, tmp_path):
    path_expr = "if(rand(1) < 0.5, 0, floor(rand(2) * 40)) || '.csv' AS file_path"
    lines = materialize(
        spark.range(0, 60_000, 1, 8).selectExpr(
            path_expr, "id AS line_no", "'' AS line_text"
        ),
        "test",
    )
    loader = Warehouse(spark, str(tmp_path), "skewed_load").raw
    loader.load_lines(lines.filter("file_path = '1.csv'"))
    with override_conf(spark, LARGE_DATA_SETTINGS):
        total_df = loader.not_loaded(lines).agg(F.sum("line_no"))
        total_df.collect()
        assert "skew=true" in get_executed_plan(total_df)


def test_sample_selects_lowest_hashes_and_materializes_few_rows(spark):
    df = spark.range(0, 100_000, 1, 16)
    with track_row_metrics(spark) as row_metrics:
        sample_df = sketches.uniform_sample(df, ["id"], 100)
    assert 100 <= row_metrics["written"] < 400
    assert_rows(sample_df, df.orderBy(uniform_hash(["id"])).take(100))


def test_filters_are_pushed_down_to_scans(spark, small_data):
    assert (
        get_executed_plan(versions.update_spot_check(spark, small_data)).count(
            "LessThanOrEqual(id,5)"
        )
        == 2
    )
    assert (
        get_executed_plan(cleaning.drop_incomplete_rows(spark, small_data)).count(
            "IsNotNull("
        )
        == 25
    )


def test_filtering_validated_lines_does_not_reparse_them(spark, small_data):
    validated_df = staged_lines.validate_by_position(
        read_table(spark, small_data, "stage_lines")
    )
    plan = get_executed_plan(validated_df.filter("reason IS NOT NULL"))
    assert plan.count("substring_index(") == len(set(ACCOUNT_TYPES.values()))
    assert "Exchange" not in plan


def test_corrections_use_skew_join_when_broadcast_is_disabled(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create(
        spark.range(0, 90_000, 1, 8).selectExpr(
            "if(rand(1) < 0.5, 7, id) AS id", "hash(id) AS paid"
        ),
        NOON,
    )
    corrections = spark.range(500).selectExpr(
        "id", "0 AS paid", "'a' AS tag", "1 AS priority"
    )
    table.merge(corrections, "id", ["paid"], {"a": NOON})
    with override_conf(spark, LARGE_DATA_SETTINGS):
        for df in (table.read(), table.changes("paid")):
            total_df = df.agg(F.sum(F.hash(*df.columns)))
            total_df.collect()
            assert "skew=true" in get_executed_plan(total_df)


def test_header_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    lines = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id < 40, id, if(rand(1) < 0.5, 0, floor(rand(2) * 40))) || '.csv' AS file_path",
        "if(id < 40, 1, id) AS line_no",
        "if(id < 40, 'id', CAST(hash(id) AS string)) AS line_text",
    )
    with override_conf(spark, LARGE_DATA_SETTINGS):
        count_df = staged_lines.parse_by_header(materialize(lines, "test")).agg(
            F.count("id")
        )
        assert count_df.collect()[0][0] == 59_960
        assert "skew=true" in get_executed_plan(count_df)

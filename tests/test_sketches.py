"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from riskflow.operators import sketches
from riskflow.plans import dashboard, feed, shared_sql
from tests.compare import assert_matches_sql, assert_rows, connect


@pytest.fixture(params=["medium_data", "awkward_data", "blank_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    quantiles = feed.approx_amount_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 18
    for name, percentile, count, value in quantiles:
        values = [
            row[0]
            for row in fetch_rows(
                data_dir,
                f"SELECT {name} FROM card_feed WHERE {name} NOTNULL ORDER BY 1",
            )
        ]
        assert count == len(values)
        assert value in values if values else value is None
        assert bisect_left(values, value) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.001) * count - 1


def test_distinct_count_is_exact_at_low_cardinality(spark, data_dir):
    statement = f"""
        SELECT coalesce(category, 'All') AS segment, count(*) AS total_records, count(DISTINCT id) AS approx_customers
        FROM (SELECT id, {shared_sql.LIMIT_CATEGORY} AS category FROM card_feed) GROUP BY ROLLUP (category)
    """
    assert_matches_sql(
        feed.approx_distinct_customers(spark, data_dir), data_dir, statement
    )


def test_high_cardinality_estimate_is_unaffected_by_duplicates(spark):
    reports = spark.range(0, 300_000, 1, 1).withColumn(
        "kind", when(col("id") < 100_000, "a").otherwise("b")
    )
    baseline = sketches.estimate_distinct_customers(reports, "kind").drop(
        "total_records"
    )
    assert dict(baseline.collect()) == pytest.approx(
        {"a": 100_000, "b": 200_000, "All": 300_000}, rel=0.03
    )
    with_duplicates = sketches.estimate_distinct_customers(
        reports.union(reports).repartition(5), "kind"
    ).drop("total_records")
    assert_rows(with_duplicates, baseline.collect())


def test_sample_has_distinct_rows_and_matches_population_distribution(spark, data_dir):
    columns = "age, limit_bal, default_payment_next_month"
    eligible = fetch_rows(
        data_dir,
        f"FROM (SELECT file_path, line_no, {columns} FROM card_feed) WHERE COLUMNS(*) NOTNULL",
    )
    sample = [
        tuple(row) for row in dashboard.age_limit_sample(spark, data_dir).collect()
    ]
    assert len(sample) == len(set(sample) & set(eligible)) == min(1000, len(eligible))
    for col_index in (2, 3, 4):
        sampled, population = (
            sorted(row[col_index] for row in rows) for rows in (sample, eligible)
        )
        for x in set(population):
            assert (
                abs(
                    bisect_right(sampled, x) / len(sampled)
                    - bisect_right(population, x) / len(population)
                )
                <= 0.08
            )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    baseline = sketches.uniform_sample(spark.range(5000), ["id"], 50).collect()
    assert_rows(
        sketches.uniform_sample(spark.range(5000).repartition(3), ["id"], 50), baseline
    )
    assert set(
        sketches.uniform_sample(spark.range(5000), ["id"], 50, seed=1).collect()
    ) != set(baseline)

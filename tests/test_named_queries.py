"""Tests that each named query with a reference SQL statement matches DuckDB's result for that statement."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from riskflow.plans import (
    cleaning,
    dashboard,
    evaluation,
    feed,
    models,
    portfolio,
    streams,
    versions,
    warehouse,
)
from tests.compare import assert_matches_sql, connect

CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (
        cleaning,
        portfolio,
        dashboard,
        feed,
        warehouse,
        versions,
        streams,
        models,
        evaluation,
    )
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(
    spark, query, statement, small_data, awkward_data, blank_data, empty_data
):
    """Check the four datasets concurrently to save time and verify that queries can share a SparkSession."""

    def check_dataset(data_dir):
        query_kwargs = (
            {"namespace": f"test_{uuid.uuid4().hex}"}
            if "namespace" in signature(query).parameters
            else {}
        )
        try:
            assert_matches_sql(
                query(spark, data_dir, **query_kwargs), data_dir, statement
            )
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(check_dataset, (small_data, awkward_data, blank_data, empty_data))
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (portfolio.default_rate_by_education, portfolio.DEFAULT_RATE_BY_EDUCATION_SQL),
        (portfolio.avg_bill_by_limit_band, portfolio.AVG_BILL_BY_LIMIT_BAND_SQL),
        (dashboard.education_default_share, dashboard.EDUCATION_DEFAULT_SHARE_SQL),
    ],
    ids=["rates", "bills", "shares"],
)
def test_sort_order_matches_reference_sql(spark, medium_data, query, statement):
    with connect(medium_data) as connection:
        expected = [row[0] for row in connection.sql(statement).fetchall()]
    assert [row[0] for row in query(spark, medium_data).collect()] == expected

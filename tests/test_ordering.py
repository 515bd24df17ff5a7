"""Tests for running aggregates and chunk assignment against plain Python implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from riskflow.literals import create_literal_df
from riskflow.operators import chunking, ordering
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("operator", "fold"),
    [(ordering.with_running_sums, sum), (ordering.with_running_minima, min)],
)
def test_running_aggregates_match_reference_with_skew_and_nulls(spark, operator, fold):
    rng = random.Random(2)
    groups = ["hot"] * 5 + [None, "a", "b"]
    rows = [
        (rng.choice(groups), i, rng.choice([None, rng.randrange(-99, 99) - i]))
        for i in range(3000)
    ]
    df = create_literal_df(
        spark, rows, "team string, place int, amount int"
    ).repartition(5)

    def combine(acc, amount):
        non_null = [value for value in (acc, amount) if value is not None]
        return fold(non_null) if non_null else None

    expected = []
    for team in set(groups):
        group_rows = [row for row in rows if row[0] == team]
        results = list(accumulate((row[2] for row in group_rows), combine))
        expected += [
            (*row, result, results[-1]) for row, result in zip(group_rows, results)
        ]

    sort_key = col("place")
    assert_rows(
        operator(
            ordering.bucket_by_sampled_range(df, sort_key),
            ["team"],
            sort_key,
            ["amount"],
        ),
        expected,
    )


def test_buckets_stay_small_when_leading_sort_key_is_skewed(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 20000, 0, id) AS moment", "CAST(id AS string) AS name"
    )
    bucketed_df = ordering.bucket_by_sampled_range(df, struct("moment", "name"))
    assert (
        bucketed_df.groupBy(ordering.BUCKET_COL).count().agg(F.max("count")).first()[0]
        < 1500
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 9])
def test_binary_search_counts_boundaries_at_or_below_value(spark, count):
    expected = [
        (value, sum(boundary <= value for boundary in range(0, 2 * count, 2)))
        for value in range(-1, 20)
    ]
    assert_rows(
        ordering.bucket_by_boundaries(
            spark.range(-1, 20), col("id"), spark.range(0, 2 * count, 2)
        ),
        expected,
    )


def test_plan_executes_with_max_bucket_count(spark):
    df = spark.range(3 * ordering.MAX_SLICES).withColumn("one", lit(1))
    sort_key = col("id")
    bucketed_df = ordering.bucket_by_boundaries(
        df, sort_key, spark.range(0, 3 * ordering.MAX_SLICES, 3)
    )
    running_sums_df = ordering.with_running_sums(bucketed_df, [], sort_key, ["one"])
    assert (
        running_sums_df.filter("one_so_far = id + 1").count() == 3 * ordering.MAX_SLICES
    )


@pytest.mark.parametrize(
    ("chunk_size", "per_run"), [(1, 125), (7, 4), (100, 1), (1000, 1)]
)
def test_each_partition_holds_one_sorted_range_of_whole_chunks(
    spark, chunk_size, per_run
):
    row_numbers = sorted(random.Random(3).sample(range(2**60, 2**60 + 5000), 500))
    df = create_literal_df(
        spark, [(row_no,) for row_no in row_numbers], "row_no bigint"
    ).repartition(3)
    chunks = chunking.plan_chunks(df, chunk_size)
    partitioned_df = chunking.partition_by_chunk_range(
        df, chunks, chunks.count(), per_run
    )
    range_ids = [i // (chunk_size * per_run) for i in range(len(row_numbers))]
    assert partitioned_df.withColumn("task", spark_partition_id()).collect() == list(
        zip(row_numbers, range_ids, range_ids)
    )


def test_chunks_per_task_uses_all_cores_and_caps_task_count():
    assert chunking.compute_chunks_per_task(70, 1000, cores=8) == 9
    assert chunking.compute_chunks_per_task(10**6, 1000, cores=8) == 1001
    assert (
        10**9 / chunking.compute_chunks_per_task(10**9, 1000, cores=8000)
        <= ordering.MAX_SLICES
    )

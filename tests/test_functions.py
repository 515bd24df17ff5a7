"""Edge-case tests for column expressions."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from riskflow.functions import arithmetic, bands, file_names, text
from riskflow.functions.draws import uniform_hash
from riskflow.literals import create_literal_df
from riskflow.session import override_conf
from tests.tables import DIRTY_FIELDS, FIELDS_THAT_NEED_QUOTES, INT_MAX, INT_MIN


def evaluate(spark, expression, values, sql_type):
    df = create_literal_df(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.coalesce(1).select(expression).collect()]


def parse_integer_part(field, bits):
    stripped = (field or "").strip(text.WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", stripped):
        return None
    value = int(Decimal(stripped))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("sql_type", "bits"), [("int", 32), ("bigint", 64)])
def test_parse_integer_matches_python_reference(spark, ansi, sql_type, bits):
    # The fields are synthetic and intentionally malformed.
    rng = random.Random(1)
    fuzzed_fields = [
        "".join(
            rng.choices("0123456789" * 2 + "..+- \t\n\re,\x00\x1c", k=rng.randrange(13))
        )
        for _ in range(4000)
    ]
    fields = [None, *DIRTY_FIELDS, *FIELDS_THAT_NEED_QUOTES, *fuzzed_fields]
    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, text.parse_integer("x", sql_type), fields, "string")
    assert parsed == [parse_integer_part(field, bits) for field in fields]


@pytest.mark.parametrize("separator", [",", "|", ".", "\t", "::"])
def test_fields_are_split_counted_and_stripped(spark, separator):
    lines = [
        separator.join(fields)
        for fields in ([""], ["", ""], ["1", "2", ""], [' "a" ', 'b"c', "\r"])
    ]
    expected = [[""], ["", ""], ["1", "2", ""], ["a", 'b"c', ""]]
    assert (
        evaluate(spark, text.split_fields("x", ' \r"', separator), lines, "string")
        == expected
    )
    assert evaluate(spark, text.field_count("x", separator), lines, "string") == [
        1,
        2,
        3,
        3,
    ]


def test_limit_category_upper_bounds_are_inclusive(spark):
    limits = [-5, 0, 1, 50_000, 50_001, 200_000, 200_001, None]
    positive_limit_labels = ["Low", "Low", "Medium", "Medium", "High"]
    assert evaluate(spark, bands.limit_category("x"), limits, "int") == [
        "Low",
        "Low",
        *positive_limit_labels,
        "High",
    ]
    assert evaluate(spark, bands.strict_limit_category("x"), limits, "int") == [
        None,
        None,
        *positive_limit_labels,
        None,
    ]


def test_bucketize_rejects_unsorted_edges(spark):
    with pytest.raises(ValueError, match="ascending edges"):
        bands.bucketize("x", [2, 1], ["a", "b", "c"])


def test_equal_width_bins_are_exact_across_full_integer_range(spark):
    span = INT_MAX - INT_MIN
    values = [
        INT_MIN + span * edge // 50 + offset
        for edge in range(1, 50)
        for offset in (-1, 0, 1)
    ]
    expected = [50 * (value - INT_MIN) // span for value in values]
    assert (
        evaluate(spark, bands.equal_width_bin("x", INT_MIN, INT_MAX, 50), values, "int")
        == expected
    )
    assert evaluate(
        spark, bands.equal_width_bin("x", 0, 10, 5), [-1, 0, 10, 11, None], "int"
    ) == [-1, 0, 4, 5, None]


def test_scaled_amounts_round_half_away_from_zero(spark):
    amounts = [4, 5, 15, -15, 105, None, INT_MAX]
    scaled = evaluate(
        spark, arithmetic.scale_amount("x", Decimal("1.10")), amounts, "int"
    )
    assert scaled == [4, 6, 17, -17, 116, None, 2_362_232_012]


def test_percentages_round_half_away_from_zero(spark):
    percent = arithmetic.rounded_percent(col("x"), lit(20_000).cast("bigint"))
    assert evaluate(spark, percent, [201, -201, 1, 0, None], "bigint") == [
        1.01,
        -1.01,
        0.01,
        0.0,
        None,
    ]


def test_row_sums_do_not_overflow(spark):
    assert evaluate(spark, arithmetic.row_sum(["x"] * 6), [INT_MAX, None], "int") == [
        6 * INT_MAX,
        None,
    ]
    assert evaluate(spark, arithmetic.row_mean(["x"] * 6), [INT_MIN], "int") == [
        INT_MIN
    ]


def test_chunk_number_is_parsed_only_from_canonical_file_names(spark):
    paths = [
        "a/credit_chunk_0.csv",
        "credit_chunk_12.csv",
        "a/credit_chunk_01.csv",
        "credit_chunk_1.csv\n",
        "a/b/",
    ]
    assert evaluate(spark, file_names.parse_chunk_number("x"), paths, "string") == [
        0,
        12,
        None,
        None,
        None,
    ]
    assert evaluate(spark, file_names.matches_chunk_glob("x"), paths, "string") == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert evaluate(spark, file_names.parent_path("x"), paths, "string") == [
        "a",
        "",
        "a",
        "",
        "a/b",
    ]


def test_uniform_hash_depends_on_seed_and_null_positions(spark):
    df = create_literal_df(spark, [(1, None), (None, 1), (1, None)], "a int, b int")
    first, swapped, duplicate = df.select(
        uniform_hash(["a", "b"]), uniform_hash(["a", "b"], seed=-1)
    ).collect()
    assert first == duplicate
    assert len({*first, *swapped}) == 4

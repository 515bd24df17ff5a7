"""Parse staged CSV lines into account records, by field position or by each file's header.

The input has ``file_path``, ``line_no`` and ``line_text``. Lines are processed independently and never
collected per file, so one very large file parallelizes as well as many small ones.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from riskflow.functions.text import (
    BYTE_ORDER_MARK,
    QUOTE,
    WHITESPACE,
    field_count,
    has_only_short_integers,
    parse_header,
    parse_integer_sql,
    split_fields,
)
from riskflow.operators.cleaning import with_pushdown_barrier
from riskflow.schema import ACCOUNT_TYPES
from riskflow.sql_text import string_literal, quoted
from riskflow.storage.scratch import materialize

HEADER_LINE = 1

_TRIM_CHARS = WHITESPACE + QUOTE


def is_header(header_lines: int = 1) -> Column:
    """Return a predicate matching the first ``header_lines`` lines of a file, regardless of content."""
    return col("line_no").between(HEADER_LINE, header_lines)


def validate_by_position(
    lines: DataFrame, types: Mapping[str, str] = ACCOUNT_TYPES, separator: str = ","
) -> DataFrame:
    """Parse fields by position and return every line with its typed columns and validation result.

    ``reason`` is null for a valid line, ``field_count`` for one with too few or too many fields, and
    ``bad_value`` for one with a non-empty field that cannot be parsed as its column's type. In that
    case, ``bad_column`` names the first invalid column.
    """
    invalid_flags = zip_with(
        "_fields", "_values", lambda field, value: (field != "") & value.isNull()
    )
    first_invalid = get(
        _column_names_array(types),
        (array_position(invalid_flags, True) - 1).cast("int"),
    )
    validated = (
        _parse_fields(lines, _TRIM_CHARS, separator, _cast_by_position_sql(types))
        .withColumn("field_count", size("_fields"))
        .withColumn(
            "bad_column",
            when(~col("_spotless") & (col("field_count") == len(types)), first_invalid),
        )
        .drop("_spotless", "_fields")
    )
    casts = (
        f"CAST(get(_values, {index}) AS {types[name]}) AS {quoted(name)}"
        for index, name in enumerate(types)
    )
    reason = when(col("field_count") != len(types), "field_count").when(
        isnotnull("bad_column"), "bad_value"
    )
    return (
        with_pushdown_barrier(validated)
        .selectExpr("* EXCEPT (_values)", *casts)
        .withColumn("reason", reason)
    )


def validate_headers(
    lines: DataFrame, types: Mapping[str, str] = ACCOUNT_TYPES, separator: str = ","
) -> DataFrame:
    """Classify each file's header as ``ok``, ``reordered`` or ``mismatch``, and count missing and unknown columns."""
    headers = _parse_header_names(lines, separator).hint("merge")
    files = lines.select("file_path").distinct().join(headers, "file_path", "left")
    actual = coalesce("names", array().cast("array<string>"))
    expected = _column_names_array(types)
    status = when(actual == expected, "ok").when(
        sort_array(actual) == sort_array(expected), "reordered"
    )
    return files.select(
        "file_path",
        size(actual).alias("name_count"),
        size(array_except(expected, actual)).alias("missing_columns"),
        size(F.filter(actual, lambda name: ~array_contains(expected, name))).alias(
            "unknown_names"
        ),
        status.otherwise("mismatch").alias("header_status"),
    )


def parse_by_header(
    lines: DataFrame, types: Mapping[str, str] = ACCOUNT_TYPES, separator: str = ","
) -> DataFrame:
    """Parse lines into typed rows, mapping fields to columns using each file's header.

    Columns missing from a header are null, and duplicate names resolve to the first occurrence. Lines
    whose field count differs from their header's are dropped, as are files with no recognized columns.

    The header layouts are materialized first, one small row per file. With their size known, Spark
    broadcasts them if they are small enough, and otherwise splits a very large file's skewed join partition.
    """
    positions = transform(
        _column_names_array(types),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    headers = with_pushdown_barrier(_parse_header_names(lines, separator)).filter(
        arrays_overlap("names", _column_names_array(types))
    )
    layouts = headers.select(
        "file_path", size("names").alias("width"), positions.alias("places")
    )
    valid_lines = (
        lines.filter(col("line_no") != HEADER_LINE)
        .join(materialize(layouts, "layouts"), "file_path")
        .filter(field_count("line_text", separator) == col("width"))
    )
    parsed = _parse_fields(
        valid_lines,
        _TRIM_CHARS + BYTE_ORDER_MARK,
        separator,
        parse_integer_sql("field", "bigint"),
    )
    casts = (
        f"try_cast(get(_values, places[{index}]) AS {types[name]}) {quoted(name)}"
        for index, name in enumerate(types)
    )
    return parsed.selectExpr("file_path", "line_no", *casts)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate a file whose path sorts earlier. Loading them would double-count their rows.

    A file's fingerprint is the sum of 120 bits of each numbered line's SHA-256. The sum is order-independent
    and supports partial aggregation, so the lines are neither sorted nor shuffled.
    """
    digests = lines.select(
        "file_path", sha2(concat_ws(":", "line_no", "line_text"), 256).alias("digest")
    )
    hash_sums = (
        expr(f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28,0)))")
        for start in (1, 16)
    )
    fingerprints = digests.groupBy("file_path").agg(
        count("*").alias("line_count"), struct(*hash_sums).alias("content")
    )
    files = materialize(fingerprints, "fingerprints")
    originals = files.groupBy("content").agg(
        F.min("file_path").alias("copy_of"), count("*").alias("files")
    )
    return (
        files.join(materialize(originals.filter("files > 1"), "originals"), "content")
        .filter("file_path <> copy_of")
        .select("file_path", "copy_of", "line_count")
    )


def _parse_fields(
    lines: DataFrame, trim_chars: str, separator: str, parse_sql: str
) -> DataFrame:
    """Add the ``_fields`` and ``_values`` arrays. ``parse_sql`` parses one ``field`` at index ``place``.

    Most lines contain only short integers. A single regex match flags these as ``_spotless`` so they can
    take the fast path of a direct array cast. Only the remaining lines are parsed field by field.
    """
    use_fast_path = col("_spotless")
    fields = when(use_fast_path, split_fields("line_text", separator=separator))
    values = when(use_fast_path, col("_fields").cast("array<bigint>"))
    return (
        lines.withColumn("_spotless", has_only_short_integers("line_text", separator))
        .withColumn(
            "_fields",
            fields.otherwise(split_fields("line_text", trim_chars, separator)),
        )
        .withColumn(
            "_values",
            values.otherwise(
                expr(f"transform(_fields, (field, place) -> {parse_sql})")
            ),
        )
    )


def _cast_by_position_sql(types: Mapping[str, str]) -> str:
    """Build a SQL expression that parses ``field`` as the type of the column at index ``place``."""
    positions = defaultdict(list)
    for index, sql_type in enumerate(types.values()):
        positions[sql_type].append(str(index))
    cases = (
        f"WHEN place IN ({', '.join(positions[dtype])}) THEN {parse_integer_sql('field', dtype)}"
        for dtype in positions
    )
    return f"CASE {' '.join(cases)} END"


def _parse_header_names(lines: DataFrame, separator: str) -> DataFrame:
    names = parse_header("line_text", separator)
    return lines.filter(col("line_no") == HEADER_LINE).select(
        "file_path", names.alias("names")
    )


def _column_names_array(types: Mapping[str, str]) -> Column:
    return expr(f"array({', '.join(map(string_literal, types))})")

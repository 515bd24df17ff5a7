"""Readers for directories of chunk files: CSV files with a header listing the 25 account columns.

Fields are read as strings and cast afterwards. Spark's CSV parser would return null for ``120000.0``,
which is how many tools write an integer in a column with missing values. Header names are
case-insensitive and may use spaces instead of underscores.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    format_string,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    when,
)

from riskflow.functions.file_names import CHUNK_GLOB
from riskflow.functions.text import parse_header, parse_integer_sql
from riskflow.operators.cleaning import parse_integer_columns
from riskflow.schema import ACCOUNT_COLUMNS, ACCOUNT_TEXT_SCHEMA, ACCOUNT_TYPES, ID_COL
from riskflow.sources.numbering import open_numbered_lines
from riskflow.sources.tables import stream_options
from riskflow.sql_text import to_ddl, string_literal
from riskflow.storage.scratch import materialize

_CSV_OPTIONS = {"escape": '"', "recursiveFileLookup": True}
_FILE_PATH_EXPR = "_metadata.file_path AS file_path"
_ARRIVED_AT_EXPR = "convert_timezone('UTC', CAST(_metadata.file_modification_time AS timestamp_ntz)) AS arrived_at"
_EXPECTED_COLUMNS_EXPR = f"array({', '.join(map(string_literal, ACCOUNT_COLUMNS))})"
_STARTS_WITH_NUMBER = r'\A[\s",+-]*+\d'


def read_chunks(
    spark: SparkSession, folder: str, pattern: str = CHUNK_GLOB, multiline: bool = False
) -> DataFrame:
    """Recursively read accounts from files in ``folder`` whose names match ``pattern``. See :func:`read_reports`."""
    return read_reports(spark, folder, ACCOUNT_COLUMNS, pattern, multiline).drop(
        "file_path"
    )


def read_reports(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str],
    pattern: str = "*",
    multiline: bool = False,
) -> DataFrame:
    """Read each report's ``file_path`` and typed ``columns``, resolving columns by its file's header.

    Columns missing from a header are null. If all headers match the schema order, as is typical, files are
    read by position without a join. Files are listed eagerly, so later arrivals are not included.
    """

    def scan_csv(num_fields: int) -> DataFrame:
        reader = spark.read.schema(
            to_ddl({f"field_{position}": "string" for position in range(num_fields)})
        ).options(**_CSV_OPTIONS)
        return reader.csv(
            paths, header=True, multiLine=multiline, pathGlobFilter=pattern
        ).selectExpr(_FILE_PATH_EXPR, "*")

    fields_df = scan_csv(len(ACCOUNT_COLUMNS))
    headers_df = _extract_headers(
        spark.read.text(paths, recursiveFileLookup=True, pathGlobFilter=pattern)
    )
    field_exprs = {name: f"field_{ACCOUNT_COLUMNS.index(name)}" for name in columns}
    if not headers_df.filter(f"names <> {_EXPECTED_COLUMNS_EXPR}").isEmpty():
        position_exprs = (
            f"CAST(array_position(names, {string_literal(name)}) - 1 AS int) AS {name}"
            for name in columns
        )
        layouts_df = materialize(
            headers_df.selectExpr("file_path", "size(names) AS width", *position_exprs),
            "layouts",
        )
        fields_df = scan_csv(layouts_df.agg(F.max("width")).first()[0])
        fields_array = array(*fields_df.columns[1:]).alias("fields")
        fields_df = fields_df.select("file_path", fields_array).join(
            layouts_df, "file_path"
        )
        field_exprs = {name: f"get(fields, {name})" for name in columns}
    cast_exprs = (
        f"{parse_integer_sql(expr, ACCOUNT_TYPES[name])} AS {name}"
        for name, expr in field_exprs.items()
    )
    return fields_df.selectExpr("file_path", *cast_exprs)


@contextmanager
def open_numbered_reports(spark: SparkSession, paths: list[str]) -> Iterator[DataFrame]:
    """Yield the reports in ``paths`` as in :func:`stream_chunks`, plus ``line_no``, for use in a ``with`` block.

    The header is line 1. Files are read and numbered per input split, so they can be of any size.
    """
    with open_numbered_lines(
        spark.read.text(paths).selectExpr("value", _ARRIVED_AT_EXPR)
    ) as lines_df:
        fields = inline(array(from_csv("value", ACCOUNT_TEXT_SCHEMA, {"escape": '"'})))
        parsed_df = lines_df.filter("trim(value) <> ''").select(
            fields, "file_path", "line_no", "arrived_at"
        )
        yield parse_integer_columns(parsed_df.filter(_is_data_row()))


def stream_chunks(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Stream reports from all incoming files, with ``file_path`` and ``arrived_at`` (UTC).

    A stream processes each line independently of its file's header, so fields are mapped by position. A header
    that does not match the schema order fails the stream, naming the file, before any of its batch is committed.
    """
    reader = spark.readStream.schema(ACCOUNT_TEXT_SCHEMA).options(
        **_CSV_OPTIONS, **stream_options(spark, max_files)
    )
    return parse_integer_columns(
        reader.csv(folder, multiLine=multiline)
        .selectExpr("*", _FILE_PATH_EXPR, _ARRIVED_AT_EXPR)
        .filter(_is_data_row())
    )


def _extract_headers(text_df: DataFrame) -> DataFrame:
    """Return each file's header ``names``. Numeric lines cannot be headers, so a task aggregates them into one row."""
    lines_df = text_df.filter(
        "_metadata.file_block_start = 0 AND trim(value) <> ''"
    ).select(
        F.expr(_FILE_PATH_EXPR),
        when(col("value").rlike(_STARTS_WITH_NUMBER), "")
        .otherwise(col("value"))
        .alias("line"),
        monotonically_increasing_id().alias("place"),
    )
    deduplicated_df = lines_df.groupBy("file_path", "line").agg(
        F.min("place").alias("place")
    )
    first_lines_df = deduplicated_df.groupBy("file_path").agg(
        min_by("line", "place").alias("line")
    )
    return first_lines_df.select("file_path", parse_header("line").alias("names"))


def _is_data_row() -> Column:
    """Build a predicate on the string fields that drops headers in schema order and raises on any other header."""
    names = parse_header(
        concat_ws(",", *(coalesce(name, lit("")) for name in ACCOUNT_COLUMNS))
    )
    header_error = raise_error(
        format_string("the header of %s is not in table order", "file_path")
    )
    return (
        when(col(ID_COL).rlike(_STARTS_WITH_NUMBER), True)
        .when(names == F.expr(_EXPECTED_COLUMNS_EXPR), False)
        .when(
            size(array_intersect(names, F.expr(_EXPECTED_COLUMNS_EXPR))) > 1,
            header_error,
        )
        .otherwise(True)
    )

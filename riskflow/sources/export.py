"""Read and write the account export: CSV with a header, as one large file or a directory of part files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.text import BYTE_ORDER_MARK, WHITESPACE
from riskflow.schema import ACCOUNT_COLUMNS
from riskflow.sources.numbering import open_numbered_lines
from riskflow.sources.tables import is_parquet_path
from riskflow.sql_text import quoted
from riskflow.storage.filesystem import Location
from riskflow.storage.outputs import CSV_WRITE_OPTIONS

ROWS_PER_PART = 1_000_000


def read_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the 25 account columns as strings, matching header names regardless of case and order.

    Part files with inconsistent headers fail the job instead of misaligning columns. Set ``multiline`` if quoted
    fields may contain line breaks; Spark then reads each file in a single task, so supply many part files.
    """
    Location(spark, path).require("account export")
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=multiline
    )
    headers = {
        _normalize_column_name(header): header for header in reversed(raw_df.columns)
    }
    if missing := [name for name in ACCOUNT_COLUMNS if name not in headers]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    return raw_df.selectExpr(
        *(f"{quoted(headers[name])} AS {name}" for name in ACCOUNT_COLUMNS)
    )


@contextmanager
def open_numbered_export(
    spark: SparkSession, path: str, multiline: bool = False
) -> Iterator[DataFrame]:
    """Yield the export with its row order in ``row_no``. A ``.parquet`` export already has this column."""
    Location(spark, path).require("account export")
    if is_parquet_path(path):
        yield spark.read.parquet(path).select("row_no", *ACCOUNT_COLUMNS)
    else:
        with open_numbered_lines(
            read_export(spark, path, multiline), per_file=False
        ) as lines_df:
            yield lines_df.selectExpr("line_no AS row_no", *ACCOUNT_COLUMNS)


def write_export(
    accounts_df: DataFrame,
    path: str,
    rows_per_part: int = ROWS_PER_PART,
    name: str = "part",
) -> None:
    """Write the 25 account columns to a new directory, such as a stage, as CSV part files prefixed with ``name``."""
    writer = accounts_df.select(*ACCOUNT_COLUMNS).write.options(
        **CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_part
    )
    writer.option("mapreduce.output.basename", name).csv(path)


def _normalize_column_name(header: str) -> str:
    return header.strip(WHITESPACE + BYTE_ORDER_MARK).lower().replace(" ", "_")

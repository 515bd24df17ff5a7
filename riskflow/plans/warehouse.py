"""Queries that validate staged files, load them, and build the warehouse.

Each run writes its tables to a new directory and registers them in a fixed ``namespace``, replacing the previous run's.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskflow.jobs.loading import validate_stage
from riskflow.jobs.warehouse import Warehouse, run_warehouse
from riskflow.operators import staged_lines
from riskflow.plans import shared_sql as sql
from riskflow.plans.inputs import temporary_csv_export
from riskflow.schema import ACCOUNT_COLUMNS, ACCOUNT_TYPES
from riskflow.sources.tables import read_table, table_path
from riskflow.storage.scratch import create_scratch_folder

_TRIM_CHARS_SQL = """' "' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"""
_COLUMN_POSITIONS = {
    name: position for position, name in enumerate(ACCOUNT_COLUMNS, start=1)
}
_EXPECTED_COLUMNS_SQL = str(list(ACCOUNT_COLUMNS))
_PARSE_ERROR_CASES_SQL = " ".join(
    f"WHEN fields[{position}] <> '' AND {name} IS NULL THEN '{name}'"
    for name, position in _COLUMN_POSITIONS.items()
)

_VALIDATED_LINES_CTES = f"""
split AS (
    SELECT *, [trim(field, {_TRIM_CHARS_SQL}) FOR field IN string_split(line_text, ',')] AS fields
    FROM stage_lines WHERE line_no <> 1),
typed AS (
    SELECT *, {sql.render_per_column(lambda name: f"{sql.as_integer(f'fields[{_COLUMN_POSITIONS[name]}]', ACCOUNT_TYPES[name])} AS {name}")}
    FROM split),
checked AS MATERIALIZED (
    SELECT *,
           CASE WHEN len(fields) <> 25 THEN NULL {_PARSE_ERROR_CASES_SQL} END AS bad_column,
           len(fields) = 25 AND bad_column IS NULL AS loads
    FROM typed)
"""
_HEADER_CTES = f"""
split AS (
    SELECT *, [trim(field, {_TRIM_CHARS_SQL} || chr(65279)) FOR field IN string_split(line_text, ',')] AS fields
    FROM stage_lines),
headers AS (
    SELECT file_path,
           [translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_') FOR field IN fields] AS names
    FROM split WHERE line_no = 1)
"""


def warehouse_script(
    spark: SparkSession, data_dir: str, namespace: str = "card_risk_script"
) -> DataFrame:
    """Load the stage and return portfolio metrics, including the payment total before and after an increase."""
    return run_warehouse(
        spark,
        table_path(data_dir, "stage_lines"),
        _create_warehouse_dir(spark),
        namespace,
    )


WAREHOUSE_SCRIPT_SQL = f"""
WITH {_VALIDATED_LINES_CTES},
raw AS (SELECT * FROM checked WHERE loads),
overall AS (
    SELECT count(*) AS row_count, avg(bill_amt1) AS avg_bill_sept, avg(bill_amt2) AS avg_bill_aug,
           avg(bill_amt3) AS avg_bill_july, sum({sql.PAYMENT_TOTAL}) AS total_payments,
           sum(default_payment_next_month) AS total_defaults, sum(pay_amt1) AS pay_amt1_before,
           sum({sql.RAISED_PAYMENT}) AS pay_amt1_after
    FROM raw)
SELECT metric, 'all' AS item, figure
FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM overall) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'default_rate', coalesce(CAST(education AS VARCHAR), 'null'), {sql.DEFAULT_RATE} FROM raw GROUP BY education
UNION ALL
SELECT 'avg_total_bill', {sql.LIMIT_CATEGORY} AS category, avg({sql.BILL_TOTAL}) FROM raw GROUP BY category
"""


def warehouse_load_raw(
    spark: SparkSession, data_dir: str, namespace: str = "card_risk_raw"
) -> DataFrame:
    """Load the staged files by column position and return the raw table, excluding invalid lines."""
    loader = Warehouse(spark, _create_warehouse_dir(spark), namespace).raw
    loader.load(table_path(data_dir, "stage_lines"), replace=True)
    return loader.accounts()


WAREHOUSE_LOAD_RAW_SQL = f"WITH {_VALIDATED_LINES_CTES} SELECT {sql.ACCOUNT_PROJECTION} FROM checked WHERE loads"


def warehouse_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: each rejected staged line with its rejection reason."""
    return validate_stage(
        spark,
        table_path(data_dir, "stage_lines"),
        create_scratch_folder(spark, "quarantine").path,
    )


WAREHOUSE_LOAD_REJECTS_SQL = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT file_path, line_no, line_text, CAST(len(fields) AS INTEGER) AS field_count,
       if(len(fields) <> 25, 'field_count', 'bad_value') AS reason, bad_column
FROM checked WHERE NOT loads
"""


def warehouse_load_resume(
    spark: SparkSession, data_dir: str, namespace: str = "card_risk_resume"
) -> DataFrame:
    """Simulate resuming an interrupted load and return the per-file load report.

    The first load omits the last file. Two more loads receive the whole stage, each using a new loader
    that relies only on persisted state, so the second loads the remaining file and the third is a no-op.
    """
    lines_df = _read_stage_lines(spark, data_dir)
    warehouse_dir = _create_warehouse_dir(spark)
    last_file = lines_df.agg(F.max("file_path")).first()[0]
    for input_df in (lines_df.filter(col("file_path") < last_file), lines_df, lines_df):
        loader = Warehouse(spark, warehouse_dir, namespace).raw
        loader.load_lines(input_df)
    return loader.report()


WAREHOUSE_LOAD_RESUME_SQL = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT file_path, count(*) FILTER (loads) AS loaded_rows, count(*) FILTER (NOT loads) AS rejected_lines,
       min(line_no) FILTER (NOT loads) AS first_rejected_line
FROM stage_lines LEFT JOIN checked USING (file_path, line_no) GROUP BY file_path
"""


def warehouse_build_clean(
    spark: SparkSession, data_dir: str, namespace: str = "card_risk_clean"
) -> DataFrame:
    """Build the warehouse's clean table: accounts with readable column names and a credit limit category."""
    return Warehouse(spark, _create_warehouse_dir(spark), namespace).build_clean(
        read_table(spark, data_dir, "card_accounts")
    )


WAREHOUSE_BUILD_CLEAN_SQL = f"SELECT {sql.CLEAN_PROJECTION} FROM card_accounts"


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged file headers against the account columns to find files a positional load would misread."""
    return staged_lines.validate_headers(_read_stage_lines(spark, data_dir))


CSV_HEADER_CHECK_SQL = f"""
WITH {_HEADER_CTES}
SELECT file_path, CAST(len(names) AS INTEGER) AS name_count,
       CAST(len([name FOR name IN {_EXPECTED_COLUMNS_SQL} IF NOT list_contains(names, name)]) AS INTEGER) AS missing_columns,
       CAST(len([name FOR name IN names IF NOT list_contains({_EXPECTED_COLUMNS_SQL}, name)]) AS INTEGER) AS unknown_names,
       CASE WHEN names = {_EXPECTED_COLUMNS_SQL} THEN 'ok' WHEN list_sort(names) = list_sort({_EXPECTED_COLUMNS_SQL}) THEN 'reordered'
            ELSE 'mismatch' END AS header_status
FROM (SELECT file_path, coalesce(names, []) AS names
      FROM (SELECT DISTINCT file_path FROM stage_lines) LEFT JOIN headers USING (file_path))
"""


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged lines into typed account records, mapping fields to columns by each file's header."""
    return staged_lines.parse_by_header(_read_stage_lines(spark, data_dir))


READ_CSV_BY_HEADER_SQL = f"""
WITH {_HEADER_CTES},
bound AS (
    SELECT file_path, line_no, {sql.render_per_column(lambda name: f"fields[list_position(names, '{name}')] AS {name}")}
    FROM split JOIN headers USING (file_path)
    WHERE line_no <> 1 AND len(fields) = len(names) AND list_has_any(names, {_EXPECTED_COLUMNS_SQL}))
SELECT file_path, line_no, {sql.render_per_column(lambda name: f"{sql.as_integer(name, ACCOUNT_TYPES[name])} AS {name}")} FROM bound
"""


def duplicate_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files that are line-for-line duplicates of a file at another path."""
    return staged_lines.find_duplicate_files(_read_stage_lines(spark, data_dir))


DUPLICATE_STAGE_FILES_SQL = """
SELECT file_path, min(file_path) OVER (PARTITION BY content) AS copy_of, len(content) AS line_count
FROM (SELECT file_path, list((line_no, line_text) ORDER BY line_no) AS content FROM stage_lines GROUP BY file_path)
QUALIFY file_path <> copy_of
"""


def stage_and_load_export(
    spark: SparkSession, data_dir: str, namespace: str = "card_risk_export"
) -> DataFrame:
    """Stage the export as CSV files, load it, and count its lines by outcome and invalid column."""
    loader = Warehouse(spark, _create_warehouse_dir(spark), namespace).raw
    with temporary_csv_export(spark, data_dir) as stage_path:
        loader.load(stage_path)
    return loader.outcomes()


STAGE_AND_LOAD_EXPORT_SQL = f"""
WITH stage_lines AS (
    SELECT 2 AS line_no, unnest(string_split(record, chr(10))) AS line_text
    FROM (SELECT concat_ws(',', {sql.render_per_column(lambda name: f"coalesce({name}, '')")}) AS record FROM card_export)),
{_VALIDATED_LINES_CTES}
SELECT CASE WHEN loads THEN 'loaded' WHEN len(fields) <> 25 THEN 'field_count' ELSE 'bad_value' END AS outcome,
       bad_column, count(*) AS line_count
FROM checked GROUP BY ALL
"""


def _read_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_lines")


def _create_warehouse_dir(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "warehouse").path

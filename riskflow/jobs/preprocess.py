"""Convert the raw CSV export to a typed, deduplicated table with no missing values.

There are two cleaning profiles: *fill* keeps every account and imputes nulls with column means,
while *strict* keeps only complete accounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskflow.operators.cleaning import (
    with_pushdown_barrier,
    drop_incomplete,
    deduplicate,
    fill_nulls,
    fill_with_means,
    parse_integer_columns,
)
from riskflow.operators.features import (
    to_clean_schema,
    to_preprocessed_schema,
    to_strict_schema,
)
from riskflow.operators.insights import summarize_by_category
from riskflow.operators.profiling import compute_column_totals
from riskflow.reporting import log, log_missing_counts, log_table
from riskflow.schema import ACCOUNT_COLUMNS, LABEL_COL, CLEAN_COLUMN_NAMES
from riskflow.sources.export import read_export
from riskflow.storage.outputs import (
    validate_paths_disjoint,
    create_parquet,
    overwrite_parquet,
)
from riskflow.storage.scratch import materialize, materialized


def preprocess(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> DataFrame:
    """Clean the export with the fill profile, write it to ``output`` as Parquet, and return the table.

    Means are computed before deduplication, and the id and label are imputed too. The means require a
    separate pass, so the CSV is parsed once into a compact scratch table that both passes read.
    """
    validate_paths_disjoint(spark, source, output)
    with materialized(
        parse_integer_columns(read_export(spark, source, multiline)), "typed"
    ) as typed_df:
        log_table("Export", typed_df)
        totals = compute_column_totals(typed_df, ACCOUNT_COLUMNS)
        log_missing_counts("Export", totals.missing)
        clean_df = overwrite_parquet(
            to_preprocessed_schema(
                deduplicate(fill_nulls(typed_df, totals.truncated_means))
            ),
            output,
        )
    log_table("Preprocessed table", clean_df)
    log.info("Wrote %d of %d rows to %s", clean_df.count(), totals.rows, output)
    return clean_df


def preprocess_strict(
    spark: SparkSession, source: str, output: str | None = None, multiline: bool = False
) -> DataFrame:
    """Clean the export with the strict profile. If ``output`` is set, write the result to that new directory."""
    clean_df = _apply_strict_profile(
        with_pushdown_barrier(
            parse_integer_columns(read_export(spark, source, multiline))
        )
    )
    if output is None:
        return clean_df
    validate_paths_disjoint(spark, source, output)
    return create_parquet(clean_df, output)


def compare_profiles(raw_df: DataFrame) -> DataFrame:
    """Apply each ``profile`` to the export's string columns and summarize by credit-limit category."""
    typed_df = materialize(
        parse_integer_columns(raw_df.select(*ACCOUNT_COLUMNS)), "typed"
    )
    imputed_df = to_clean_schema(
        deduplicate(fill_with_means(typed_df, ACCOUNT_COLUMNS))
    )
    fill_summary = summarize_by_category(
        imputed_df, CLEAN_COLUMN_NAMES[LABEL_COL]
    ).select(lit("fill").alias("profile"), "*")
    strict_summary = summarize_by_category(_apply_strict_profile(typed_df)).select(
        lit("strict").alias("profile"), "*"
    )
    return fill_summary.unionByName(strict_summary)


def _apply_strict_profile(typed_df: DataFrame) -> DataFrame:
    return to_strict_schema(deduplicate(drop_incomplete(typed_df)))

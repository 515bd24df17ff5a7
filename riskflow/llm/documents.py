"""Document keys and helpers for joining results back to documents while preserving their other columns."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

KEY_COLUMNS = ("rank", "fingerprint")
KEY_SCHEMA = "rank bigint, fingerprint bigint"
NULL_ID_RANK = 2**63 - 1


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def key() -> dict[str, Column]:
    """Return the composite key that identifies and orders documents, even with null or duplicate ids."""
    return {
        "rank": coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_RANK)),
        "fingerprint": xxhash64(text()),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the key and text columns."""
    return docs.select(*alias_columns(key()), text().alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than per element of an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = _make_temp_column_name()
    with_struct = docs.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_result: Callable[[Column], Column],
    on: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join ``findings`` and add the fields of ``build_result(finding)``; the finding is null if unmatched.

    ``on`` maps the unique key columns of ``findings`` to expressions on ``docs``. It defaults to the document key.
    """
    keyed_docs, join_keys = _with_join_keys(docs, on or key())
    finding_col = _make_temp_column_name()
    join_conditions = [
        col(temp_name) == col(finding_col)[name]
        for name, temp_name in join_keys.items()
    ]
    joined = keyed_docs.join(
        findings.select(struct("*").alias(finding_col)), join_conditions, "left"
    )
    return with_struct_fields(joined, build_result(col(finding_col))).drop(
        finding_col, *join_keys.values()
    )


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return rows whose key is not in ``excluded_keys``. With ``distinct``, also deduplicate by key."""
    keyed_docs, join_keys = _with_join_keys(docs, key())
    temp_names = list(join_keys.values())
    if distinct:
        keyed_docs = keyed_docs.dropDuplicates(temp_names)
    return keyed_docs.join(
        excluded_keys.select(*join_keys).toDF(*temp_names), temp_names, "left_anti"
    ).drop(*temp_names)


def _with_join_keys(
    docs: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, str]]:
    temp_names = {name: _make_temp_column_name() for name in keys}
    return (
        docs.withColumns({temp_names[name]: value for name, value in keys.items()}),
        temp_names,
    )


def _make_temp_column_name() -> str:
    return f"_{uuid.uuid4().int}"

"""Format identifiers, literals and schemas for use in Spark SQL."""

from collections.abc import Mapping


def quoted(name: str) -> str:
    """Quote and escape a column, table or namespace identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and SQL types."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )

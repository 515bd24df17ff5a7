"""Parsing of numbers, fields and column names from dirty CSV text.

The expressions are built as SQL strings. They are applied to 25 columns at a time, and one JVM
call per column builds the query plan many times faster than one call per operator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    replace,
    rlike,
    split,
    transform,
    translate,
    when,
)

from riskflow.sql_text import quoted

WHITESPACE = " \t\n\x0b\f\r"
QUOTE = '"'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_DECIMAL_PATTERN = r"\A\s*+[+-]?\d++\.?\d*+\s*+\z"
_BARE_FRACTION_PATTERN = r"\A\s*+[+-]?\.\d++\s*+\z"
_SHORT_INTEGER_PATTERN = r"-?\d{1,9}+"
_BLANK_PATTERN = r"\A\s*+\z"


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that parses the string expression ``expr`` using the rules of :func:`parse_integer`."""
    return (
        f"CASE WHEN {expr} RLIKE r'{_DECIMAL_PATTERN}' "
        f"THEN try_cast(substring_index({expr}, '.', 1) AS {sql_type}) "
        f"WHEN {expr} RLIKE r'{_BARE_FRACTION_PATTERN}' THEN 0 END"
    )


def parse_integer(column: str, sql_type: str = "int") -> Column:
    """Parse the integer part of a plain decimal string such as ``' -3.75'``, ``'5.'`` or ``'+007'``.

    Returns null for anything else: exponents, thousands separators, non-ASCII digits or whitespace,
    and values that overflow the type. The fraction is truncated before casting, so long inputs never
    lose precision, and the result does not depend on ``spark.sql.ansi.enabled``.
    """
    return F.expr(parse_integer_sql(quoted(column), sql_type))


def is_blank_sql(expr: str) -> str:
    """Build a SQL predicate that is true if the string expression is null, empty or only ASCII whitespace.

    Whitespace sorts before ``!``, so that comparison short-circuits the regex match for nearly all fields.
    """
    return f"({expr} IS NULL OR ({expr} < '!' AND {expr} RLIKE r'{_BLANK_PATTERN}'))"


def split_fields(
    column: str | Column, trim_chars: str = "", separator: str = ","
) -> Column:
    """Split a line on every separator and strip ``trim_chars`` from both ends of each field.

    Most lines contain none of these characters and skip the per-field trim.
    """
    fields = split(column, _escape_regex(separator))
    if not trim_chars:
        return fields
    trimmed_fields = transform(fields, lambda field: btrim(field, lit(trim_chars)))
    return when(
        rlike(column, lit(f"[{_escape_regex(trim_chars)}]")), trimmed_fields
    ).otherwise(fields)


def parse_header(column: str | Column, separator: str = ",") -> Column:
    """Parse a header line into an array of normalized column names."""
    return transform(
        split_fields(column, WHITESPACE + QUOTE + BYTE_ORDER_MARK, separator),
        column_name,
    )


def has_only_short_integers(column: str, separator: str = ",") -> Column:
    """Check whether every field in a line is a plain integer of up to nine digits, safe to cast to a 32-bit int."""
    return col(column).rlike(
        rf"\A{_SHORT_INTEGER_PATTERN}(?:{_escape_regex(separator)}{_SHORT_INTEGER_PATTERN})*+\z"
    )


def field_count(column: str, separator: str = ",") -> Column:
    """Count the fields that :func:`split_fields` would return, without splitting the line."""
    separator_char_count = length(column) - length(replace(column, lit(separator)))
    return (separator_char_count / len(separator)).cast("int") + 1


def column_name(header_field: Column) -> Column:
    """Normalize a header field by lowercasing ASCII letters and replacing spaces with underscores."""
    return translate(
        header_field, "ABCDEFGHIJKLMNOPQRSTUVWXYZ ", "abcdefghijklmnopqrstuvwxyz_"
    )


def _escape_regex(characters: str) -> str:
    return "".join("\\" + c if c in r"\^$.|?*+()[]{}-&" else c for c in characters)

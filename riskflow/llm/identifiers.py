"""Detect email addresses, IP addresses, card numbers and phone numbers using only built-in Spark expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from riskflow.llm.documents import let


class IdentifierType(NamedTuple):
    """Detection rule for one identifier type. Matches of ``pattern`` that fail the ``valid`` check are dropped."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return when(
        length(extract_digits(value)).between(16, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear-time and
# prevent stack overflows on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    IdentifierType(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    IdentifierType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    IdentifierType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
# Every identifier contains one of: an at sign, a digit after a plus, three dot-separated numbers, or 16 digits.
_PREFILTER_PATTERN = r"[@0-9](?:(?<=@)|(?<=\+.)|\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){15})"


def may_contain_identifiers(text: Column) -> Column:
    """Apply a cheap single-pass prefilter that is false for most texts where :func:`identifiers` finds nothing."""
    return text.rlike(_PREFILTER_PATTERN)


def identifiers(text: Column) -> Column:
    """Return the valid matches, ordered by identifier type, as :func:`matches` structs with a ``kind`` field."""

    def find_valid_matches(identifier_type: IdentifierType) -> Column:
        valid_matches = F.filter(
            matches(text, identifier_type.pattern),
            lambda match: identifier_type.valid(match["value"]),
        )
        return transform(
            valid_matches,
            lambda match: match.withField("kind", lit(identifier_type.name)),
        )

    return concat(*map(find_valid_matches, IDENTIFIER_TYPES))


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has a ``value``, plus ``start`` and exclusive ``end`` offsets in code points.
    """

    def attach_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            value = get(values, index)
            span = (end - length(value)).alias("start"), end.alias("end")
            return struct(value.alias("value"), *span)

        offset_deltas = transform(
            values, lambda value, index: length(get(gaps, index)) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda left, right: left + right), build_match
        )

    matched_parts = regexp_extract_all(text, lit(pattern), 0)
    unmatched_parts = when(text != "", split(text, pattern))
    return let(
        F.array(matched_parts, unmatched_parts),
        lambda parts: attach_offsets(parts[0], parts[1]),
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes over the array."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, index: combine(x, coalesce(get(acc, index - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(steps, array.cast("array<int>"), apply_step)

    return let(numbers, scan)

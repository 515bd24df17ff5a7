"""Heuristic quality rules applied as a short-circuit cascade, using only built-in Spark expressions.

Evaluation stops at the first rule that rejects a document. To minimise cost, rules are ordered greedily by
rejection rate per unit of runtime, both of which are estimated on a sample. Rule order never affects
which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskflow.llm.documents import let, alias_columns, text, with_struct_fields
from riskflow.llm.workspace import Workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_TIMING_RUNS = 2
_MIN_SECONDS = 0.005


class CascadeStep(NamedTuple):
    """A rule in the cascade, with its runtime on the sample and its rejection rate among rows that reach it."""

    name: str
    rejects: Column
    seconds: float
    rejection_rate: float


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns, splitting words on ASCII whitespace. All are 0 for null text.

    ``word_chars`` counts the code points in words and ``n_symbols`` the matches of ``SYMBOL_PATTERN``.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by any trigram that occurs more than once.
    """
    return with_struct_fields(
        docs,
        let(
            _extract_words(),
            lambda words: struct(*alias_columns(_build_metric_columns(words))),
        ),
    )


def build_standard_rules(measured: bool = False) -> dict[str, Column]:
    """Return rejection conditions keyed by rule name, suitable for any whitespace-delimited language.

    By default, each rule computes its metrics lazily from the text. With ``measured``, the rules read the
    columns added by :func:`with_quality_metrics` instead.
    """
    metrics = {
        name: col(name) if measured else column
        for name, column in _build_metric_columns(_extract_words()).items()
    }
    n_chars = length(text())
    return {
        "too_short": metrics["n_words"] < 50,
        "repeated_phrases": 2 * metrics["n_repeat_words"] > metrics["n_words"],
        "repeated_lines": 2 * metrics["n_dup_lines"] > _count_matches("\n") + 1,
        "odd_word_length": ~try_divide(
            metrics["word_chars"], metrics["n_words"]
        ).between(2, 15),
        "many_symbols": 10 * metrics["n_symbols"] > metrics["n_words"],
        "mostly_capitals": 3 * _count_matches(r"\p{Lu}") > n_chars,
        "mostly_digits": 3 * _count_matches("[0-9]") > n_chars,
    }


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 1000
) -> list[CascadeStep]:
    """Order the rules by rejections per second on a sample of about ``sample_rows`` rows.

    A rule's rejection rate only counts rows that pass all earlier rules. Rules that reject no additional
    rows (every rule, if the table is empty) are ordered by ascending cost.
    """
    return order_rules(sample_documents(docs, sample_rows), rules)


def sample_documents(docs: DataFrame, sample_rows: int = 1000) -> DataFrame:
    return docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[CascadeStep]:
    """Order the rules as in :func:`plan_cascade`, using a caller-provided sample."""
    conditions = {name: coalesce(rule, lit(False)) for name, rule in rules.items()}
    with Workspace() as workspace:
        sample = workspace.store(sample.hint("rebalance"), "rule-sample")
        scan_seconds = _time_condition(sample, octet_length(text()) < 0)
        costs = {
            name: max(_time_condition(sample, rule) - scan_seconds, _MIN_SECONDS)
            for name, rule in conditions.items()
        }
        outcome_counts = (
            sample.groupBy(struct(*alias_columns(conditions))).count().collect()
        )

    steps = []
    while conditions:
        n_remaining = max(sum(n_rows for _, n_rows in outcome_counts), 1)
        rates = {
            name: sum(n_rows for rejected, n_rows in outcome_counts if rejected[name])
            / n_remaining
            for name in conditions
        }
        best_rule = max(
            rates, key=lambda name: (rates[name] / costs[name], -costs[name])
        )
        steps.append(
            CascadeStep(
                best_rule, conditions.pop(best_rule), costs[best_rule], rates[best_rule]
            )
        )
        outcome_counts = [
            (rejected, n_rows)
            for rejected, n_rows in outcome_counts
            if not rejected[best_rule]
        ]
    return steps


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule that rejects the row. Later rules are not evaluated.

    A null condition does not reject the row. The standard rules treat null or empty text as too short.
    """
    rejected_by = when(lit(False), lit(None).cast("string"))
    for step in steps:
        rejected_by = rejected_by.when(step.rejects, step.name)
    result = let(
        rejected_by,
        lambda name: struct(name.isNull().alias("kept"), name.alias("rejected_by")),
    )
    return with_struct_fields(docs, result)


def _count_matches(pattern: str) -> Column:
    return regexp_count(text(), lit(pattern)).cast("bigint")


def _extract_words() -> Column:
    return regexp_extract_all(text(), lit(WORD_PATTERN), 0)


def _build_metric_columns(words: Column) -> dict[str, Column]:
    non_blank_lines = F.filter(
        split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = (
        size(words),
        length(concat_ws("", words)),
        _count_matches(SYMBOL_PATTERN),
        let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))),
        let(words, _count_repeated_trigram_words),
    )
    return {name: count.cast("bigint") for name, count in zip(QUALITY_METRICS, counts)}


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Each trigram is packed into an integer, with its hash in the high bits and its position in the low bits.
    Only trigrams with matching hashes are then compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos), get(words, pos + 1), get(words, pos + 2)]

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("triple"), pos.alias("place")
        )

    positions = sequence(lit(0), size(words) - 3)
    packed_trigrams = transform(
        positions, lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32) + pos
    )
    candidates = transform(
        _find_duplicates_by_key(packed_trigrams, lambda packed: shiftright(packed, 32)),
        unpack_trigram,
    )
    duplicate_starts = _find_duplicates_by_key(
        candidates, lambda candidate: candidate["triple"]
    )["place"]
    covered_positions = flatten(
        transform(duplicate_starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``, in near-linear time. Items must sort in key order."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_adjacent_duplicates)


def _time_condition(sample: DataFrame, condition: Column) -> float:
    """Return the fastest of several runs over the sample, in seconds. The first run includes compilation."""
    durations = []
    for _ in range(_TIMING_RUNS):
        start_time = time.perf_counter()
        sample.select(condition.alias("rejects")).write.format("noop").mode(
            "append"
        ).save()
        durations.append(time.perf_counter() - start_time)
    return min(durations)

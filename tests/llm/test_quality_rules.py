"""Tests for text quality metrics against a Python reference, and for rule cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, col, length, lit, repeat, sha2

from riskflow.llm.quality_rules import (
    QUALITY_METRICS,
    CascadeStep,
    apply_cascade,
    plan_cascade,
    build_standard_rules,
    with_quality_metrics,
)
from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    generate_prose,
    verify_and_collect_results,
    words,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_quality_metrics(text):
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return [
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_quality_metrics_match_reference(spark):
    rng = random.Random(10)
    fragments = ["a", "A", "é𝒳", "#", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(100)]
    rows = [
        *enumerate(
            [*texts, "a a a", "a a a a", "a b c a b c d", generate_prose(rng, 100_000)]
        ),
        *generate_edge_case_documents(rng),
    ]
    for row in verify_and_collect_results(
        with_quality_metrics(documents(spark, rows, ["n_words"])), rows
    ):
        assert [row[name] for name in QUALITY_METRICS] == compute_quality_metrics(
            row.text or ""
        )


def test_each_standard_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(11)
    cases = {
        None: generate_prose(rng, 200),
        "too_short": generate_prose(rng, 49),
        "repeated_phrases": "buy it now " * 30,
        "repeated_lines": " ".join(words(rng, 90)) + "\nmenu" * 9,
        "odd_word_length": " ".join(word * 9 for word in words(rng, 60)),
        "many_symbols": " | ".join(words(rng, 60)),
        "mostly_capitals": generate_prose(rng, 90).upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1060))),
    }
    rows = [*enumerate(cases.values()), (8, None), (8, None)]
    docs_df = documents(spark, rows, ["kept"])
    result_df = apply_cascade(docs_df, plan_cascade(docs_df, build_standard_rules()))
    expected = [(name is None, name) for name in (*cases, "too_short", "too_short")]
    assert [
        (row.kept, row.rejected_by)
        for row in verify_and_collect_results(result_df, rows)
    ] == expected
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost(spark):
    docs_df = spark.range(400).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    slow_predicate = length(sha2(repeat("text", 100_000), 512)) > 0
    rules = {
        "slow": slow_predicate & (col("doc_id") < 300),
        "never": lit(None),
        "cheap": col("doc_id") < 200,
    }
    steps = plan_cascade(docs_df, rules)
    assert [(step.name, step.rejection_rate) for step in steps] == [
        ("cheap", 0.5),
        ("slow", 0.5),
        ("never", 0),
    ]


def test_cascade_short_circuits_for_rejected_rows(spark):
    rows = [(0, "a"), (1, "b")]
    fails_on_first_row = assert_true(col("doc_id") > 0).isNotNull()
    steps = [
        CascadeStep("first", col("doc_id") == 0, 0, 0),
        CascadeStep("second", fails_on_first_row, 0, 0),
    ]
    assert [
        row.kept
        for row in verify_and_collect_results(
            apply_cascade(documents(spark, rows), steps), rows
        )
    ] == [False, True]


def test_cascade_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        apply_cascade(
            docs_df, plan_cascade(docs_df, {"short": length("text") < 5})
        ).collect()
        == []
    )

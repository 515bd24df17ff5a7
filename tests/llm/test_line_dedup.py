"""Tests for line and passage deduplication, checked against a sequential set-based reference implementation."""

import random
import re
from itertools import groupby

import pytest

from riskflow.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    generate_prose,
    verify_and_collect_results,
    mask_to_spans,
    words,
)


def mark_duplicate_units(text, delimiter_pattern, seen):
    """Yield ``(span, word_count, is_duplicate)`` for each unit that contains words, updating ``seen``."""
    for match in re.finditer(f"(?s).*?{delimiter_pattern}", f"{text}\n"):
        if tokens := tuple(
            re.findall(rb"[a-z0-9\x80-\xff]+", match.group().encode().lower())
        ):
            yield range(*match.span()), len(tokens), tokens in seen
            seen.add(tokens)


def find_duplicate_spans(text, window_size, seen):
    """Return the character spans of consecutive words covered by duplicate windows, updating ``seen``."""
    matches = list(re.finditer(r"[A-Za-z0-9\x80-\U0010ffff]+", text))
    duplicate_positions = set()
    tokens = [match.group().encode().lower() for match in matches]
    for start in range(len(tokens) - window_size + 1):
        if (window := tuple(tokens[start : start + window_size])) in seen:
            duplicate_positions.update(range(start, start + window_size))
        seen.add(window)
    token_spans = mask_to_spans(
        [pos in duplicate_positions for pos in range(len(tokens))]
    )
    return [
        range(matches[start].start(), matches[end - 1].end())
        for start, end in token_spans
    ]


def test_removes_duplicate_lines_and_passages_keeping_first(spark):
    rng = random.Random(5)
    footer = "Réad our terms, and conditions here"
    passage = generate_prose(rng, 70).replace("\n", " ")
    texts = [
        f"{generate_prose(rng, 60)}\n{line}\nThe end."
        for line in (footer, footer.title(), f" {footer}!\r")
    ]
    texts += [
        f"{generate_prose(rng, 30)} and {passage} or {generate_prose(rng, 30)}"
        for _ in range(3)
    ]
    texts += [
        texts[0],
        "say it once and again\n" * 3,
        f"{generate_prose(rng, 30_000)}\n{footer}",
        generate_prose(rng, 200),
    ]
    rows = [*enumerate(texts), *generate_edge_case_documents(rng)]
    results = verify_and_collect_results(
        remove_repeated_lines(documents(spark, rows, ["kept_text"])), rows
    )

    seen_lines = set()
    seen_clauses = set()
    seen_windows = set()
    removed_positions = {}
    for row in results:
        text = row.text or ""
        if (row.doc_id, text) not in removed_positions:
            duplicate_spans = [
                span
                for span, n_words, is_duplicate in mark_duplicate_units(
                    text, "\n", seen_lines
                )
                if is_duplicate and n_words >= 5
            ]
            for is_duplicate, group in groupby(
                mark_duplicate_units(text, r"(\n|[.,;:!?][ \t])", seen_clauses),
                lambda unit: unit[2],
            ):
                spans, word_counts, _ = zip(*group)
                duplicate_spans += (
                    spans if is_duplicate and sum(word_counts) >= 20 else ()
                )
            removed_positions[row.doc_id, text] = set().union(
                *duplicate_spans, *find_duplicate_spans(text, 20, seen_windows)
            )
        removed_mask = [
            pos in removed_positions[row.doc_id, text] for pos in range(len(text))
        ]
        assert (row.removed_spans, row.n_removed_chars) == (
            mask_to_spans(removed_mask),
            sum(removed_mask),
        )
        assert row.kept_text == "".join(
            char for char, is_removed in zip(text, removed_mask) if not is_removed
        )

    results_by_id = {row.doc_id: row for row in results}
    assert [results_by_id[doc_id].n_removed_chars for doc_id in (0, 1, 3, 9)] == [
        0,
        len(footer) + 1,
        0,
        0,
    ]
    assert (
        results_by_id[4].n_passage_words > 40
        and results_by_id[7].kept_text == "say it once and again\n"
    )


def test_removes_entire_duplicate_passage_regardless_of_punctuation(spark):
    tokens = words(random.Random(6), 54)
    punctuated_passage = ", ".join(
        " ".join(tokens[start : start + 18]) for start in (0, 18, 36)
    )
    variants = [
        punctuated_passage,
        punctuated_passage,
        " ".join(tokens),
        "\n".join(tokens),
        " ".join(tokens[7:27]),
    ]
    rows = [
        (n, f"left{n} {variant} right{n}")
        for n, variant in enumerate([*variants, " ".join(tokens[7:26])])
    ]
    first_row, *duplicate_rows, too_short_row = verify_and_collect_results(
        remove_repeated_lines(documents(spark, rows)), rows
    )
    assert [row.kept_text for row in duplicate_rows] == [
        f"left{n}  right{n}" for n in range(1, 5)
    ]
    assert [row.n_passage_words for row in duplicate_rows] == [54, 54, 54, 20]
    assert (first_row.kept_text, too_short_row.kept_text) == (
        first_row.text,
        too_short_row.text,
    )


@pytest.mark.parametrize("width", [1, 9])
def test_removes_overlapping_duplicates_with_small_vocabulary(spark, width):
    rng, seen = random.Random(7), set()
    rows = [
        (n, " ".join([*rng.choices(["ka", "lé"], k=rng.randrange(40)), f"end{n}"]))
        for n in range(60)
    ]
    for row in verify_and_collect_results(
        remove_repeated_lines(documents(spark, rows), passage_words=width), rows
    ):
        assert row.removed_spans == [
            (span.start, span.stop)
            for span in find_duplicate_spans(row.text, width, seen)
        ]


def test_deduplicates_by_paragraph(spark):
    rows = [
        (1, "one two\nthree\n\nfour"),
        (2, "five\r\n\r\nOne\ntwo three\n\none two\nsix"),
    ]
    results = verify_and_collect_results(
        remove_repeated_lines(documents(spark, rows), "paragraph", min_words=2), rows
    )
    assert [row.kept_text for row in results] == [
        rows[0][1],
        "five\r\n\r\none two\nsix",
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
    assert remove_repeated_lines(documents(spark, [(1, None)])).first().kept_text == ""

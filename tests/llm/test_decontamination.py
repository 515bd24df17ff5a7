"""Tests for phrase and proximity search, checked against a brute-force sliding window scan."""

import random
import re

from riskflow.literals import create_literal_df
from riskflow.llm.decontamination import find_contamination, search_index
from riskflow.llm.positional_index import write_index
from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    generate_prose,
    verify_and_collect_results,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokens(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected(text, items, window_size, slop=0):
    doc_tokens = tokens(text)
    matched_positions = set()
    matched_ids = set()
    positions_by_word = {}
    for pos, word in enumerate(doc_tokens):
        positions_by_word.setdefault(word, set()).update(range(pos - slop, pos + 1))
    for item_id, item_tokens in (
        (item_id, tokens(item_text)) for item_id, item_text in items
    ):
        for phrase in (
            item_tokens[pos : pos + window_size]
            for pos in range(
                max(len(item_tokens) - window_size + 1, min(len(item_tokens), 1))
            )
        ):
            for start in positions_by_word.get(phrase[0], ()):
                if all(
                    start + pos in positions_by_word.get(word, ())
                    for pos, word in enumerate(phrase)
                ):
                    matched_positions.update(
                        range(
                            max(start, 0),
                            min(start + len(phrase) + slop, len(doc_tokens)),
                        )
                    )
                    matched_ids.add(item_id)
    return len(doc_tokens), len(matched_positions), sorted(matched_ids - {None})


def test_matches_full_windows_and_short_items_and_handles_edge_cases(spark):
    rng = random.Random(3)
    words_a, words_b = words(rng, 30), words(rng, 12)
    items = [
        (10, " ".join(words_a)),
        (9, " ".join(words_a[15:] + words_b)),
        (2, "Two_words"),
        (2, "Two_words"),
    ]
    items += [(3, None), (4, " ... "), (None, "no id here"), (5, "la " * 11)]
    texts = [
        f"{generate_prose(rng, 20)} {', '.join(words_a).replace('ka', 'KA')}! {generate_prose(rng, 20)}",
        " ".join(words_a[3:12]),
        " ".join(words_a[3:13] + ["gap"] + words_b),
        "TWO-words two words, no id here two",
        "words",
        "la " * 9,
        "la " * 25,
        f"{generate_prose(rng, 40_000)} {' '.join(words_b)}",
    ]
    rows = [*enumerate(texts), *generate_edge_case_documents(rng), (3, texts[3])]
    results = verify_and_collect_results(
        find_contamination(
            documents(spark, rows, ["n_hit"]),
            create_literal_df(spark, items, ITEMS_SCHEMA),
        ),
        rows,
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in results] == [
        expected(row.text, items, 10) for row in results
    ]
    assert {row.doc_id: row.matches for row in results}[2] == [(0, 10, 10), (11, 23, 9)]


def test_proximity_search_across_multiple_item_blocks(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(25))) for _ in range(60)]
    items = [
        (item_id, " ".join(rng.choices("abcdefg", k=rng.randint(3, 7))))
        for item_id in range(8)
    ]
    index = write_index(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    results = search_index(
        index,
        create_literal_df(spark, items, ITEMS_SCHEMA),
        window=4,
        slop=1,
        item_bytes=30,
    ).collect()
    assert {row["rank"]: (row.n_words, row.n_hit, row.item_ids) for row in results} == {
        doc_id: expected(text, items, 4, slop=1) for doc_id, text in enumerate(texts)
    }


def test_handles_empty_corpus_or_empty_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_literal_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    rows = [(1, "a b"), (2, None)]
    results = verify_and_collect_results(
        find_contamination(
            documents(spark, rows), create_literal_df(spark, [], ITEMS_SCHEMA)
        ),
        rows,
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in results] == [
        (2, 0, []),
        (0, 0, []),
    ]

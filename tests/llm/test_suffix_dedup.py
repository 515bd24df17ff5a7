"""Tests for byte-level deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from riskflow.llm.suffix_dedup import remove_repeated_bytes
from riskflow.session import override_conf
from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    compute_duplicate_byte_masks,
    generate_prose,
    verify_and_collect_results,
    mask_to_spans,
)


def check(spark, rows, min_length, keep_first, **options):
    result_df = remove_repeated_bytes(
        documents(spark, rows, ["kept"]), min_length, keep_first, **options
    )
    results = verify_and_collect_results(result_df, rows)
    window_counts, first_occurrences = Counter(), {}
    for row in results:
        raw = (row.text or "").encode()
        for offset in range(len(raw) - min_length + 1):
            window_counts[raw[offset : offset + min_length]] += 1
            first_occurrences.setdefault(
                raw[offset : offset + min_length], (offset, row.doc_id, hash(raw))
            )

    for row in results:
        raw = (row.text or "").encode()
        removed_mask = bytearray(len(raw))
        for offset in range(len(raw) - min_length + 1):
            window = raw[offset : offset + min_length]
            if (
                first_occurrences[window] != (offset, row.doc_id, hash(raw))
                if keep_first
                else window_counts[window] > 1
            ):
                removed_mask[offset : offset + min_length] = b"\1" * min_length
        assert row.removed_spans == mask_to_spans(removed_mask)
        assert row.kept == bytes(
            byte for byte, is_removed in zip(raw, removed_mask) if not is_removed
        )
        assert (row.n_bytes, row.n_removed) == (len(raw), sum(removed_mask))
    return results


def test_handles_min_length_boundary_duplicate_documents_and_long_text(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 200) for _ in range(5)]
    texts += [
        texts[0],
        texts[1].replace("ka ", "ko ", 1),
        "a" * 401,
        "b" * 400,
        "xy " * 900,
    ]
    for size in (399, 400, 401, 900):
        passage = "".join(rng.choices("abcdefgh ", k=size))
        texts += [
            f"{generate_prose(rng, 40)}{delimiter}{passage}{delimiter}{generate_prose(rng, 9)}"
            for delimiter in "<>"
        ]
    texts += [
        texts[2][:300],
        texts[2][300:600],
        generate_prose(rng, 25_000) + texts[3] + generate_prose(rng, 500),
    ]
    results = check(
        spark,
        [*enumerate(texts), *generate_edge_case_documents(rng)],
        400,
        keep_first=False,
    )
    removed_counts = {row.doc_id: row.n_removed for row in results}
    assert [removed_counts[doc_id] for doc_id in (7, 8, 10, 12, 14, 18)] == [
        401,
        0,
        0,
        400,
        401,
        0,
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "bucket_pieces"),
    [(13, True, 1024), (13, False, 3), (14, True, 2)],
)
def test_removes_dense_duplicates_with_and_without_bucket_splitting(
    spark, length, keep_first, bucket_pieces
):
    rng = random.Random(length + bucket_pieces)
    rows = [
        (rng.randrange(60), "".join(rng.choices("a\0", k=rng.randrange(120))))
        for _ in range(50)
    ]
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        check(
            spark,
            rows + generate_edge_case_documents(rng),
            length,
            keep_first,
            bucket_pieces=bucket_pieces,
        )


@pytest.mark.parametrize(
    ("size", "keep_first", "bucket_pieces"),
    [(9, True, 3), (9, False, 1024), (1, True, 1024)],
)
def test_removes_duplicate_passages_regardless_of_byte_length_and_whitespace(
    spark, size, keep_first, bucket_pieces
):
    rng = random.Random(size + bucket_pieces)
    fragments = [
        word + separator for word in ("a", "é" * 20) for separator in (" ", "\n", " \t")
    ]
    rows = [
        (rng.randrange(60), "".join(rng.choices(fragments, k=rng.randrange(30))))
        for _ in range(50)
    ]
    results = check(
        spark,
        rows + generate_edge_case_documents(rng),
        150,
        keep_first,
        bucket_pieces=bucket_pieces,
        passage_words=size,
    )
    texts = [(row.doc_id, (row.text or "").encode()) for row in results]
    for row, (_, raw), passage_mask in zip(
        results, texts, compute_duplicate_byte_masks(texts, size, keep_first)
    ):
        assert (row.n_passage_bytes, row.passage_spans) == (
            sum(passage_mask),
            mask_to_spans(passage_mask),
        )
        removed_offsets = {
            offset
            for start, end in row.removed_spans + row.passage_spans
            for offset in range(start, end)
        }
        assert row.kept_without_passages == bytes(
            byte for offset, byte in enumerate(raw) if offset not in removed_offsets
        )


def test_null_and_blank_texts_have_no_duplicate_passages(spark):
    results = check(
        spark, [(1, None), (2, " \n")], 400, keep_first=False, passage_words=51
    )
    assert [(row.passage_spans, row.kept_without_passages) for row in results] == [
        ([], b""),
        ([], b" \n"),
    ]


def test_handles_empty_input(spark):
    assert check(spark, [], 400, keep_first=True) == []

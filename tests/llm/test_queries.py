"""Tests for the named corpus queries against SQL, brute-force references, held-out labels and hand-derived digests."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from riskflow.llm import queries
from riskflow.sources.tables import table_path
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    create_data_folder,
    compute_duplicate_byte_masks,
    mask_to_spans,
)


def read_column_by_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    }


def digest(data):
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ngram_jaccard_join, queries.NGRAM_JACCARD_JOIN_SQL),
        (queries.benchmark_decontamination, queries.BENCHMARK_DECONTAMINATION_SQL),
    ],
    ids=["join", "decontamination"],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement):
    assert_matches_sql(query(spark, medium_data), medium_data, statement)


def test_suffix_array_dedup_matches_brute_force_on_multi_block_corpus(
    spark, medium_data
):
    def hash_windows(raw):
        return [hash(raw[offset : offset + 400]) for offset in range(len(raw) - 399)]

    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(medium_data, "documents", "text").items()
    }
    hash_counts = Counter(
        window_hash for raw in texts.values() for window_hash in hash_windows(raw)
    )
    expected = []
    for (doc_id, raw), passage_mask in zip(
        texts.items(),
        compute_duplicate_byte_masks(list(texts.items()), 51, keep_first=False),
    ):
        removed_mask = bytearray(len(raw))
        for start, end in mask_to_spans(
            [hash_counts[window_hash] > 1 for window_hash in hash_windows(raw)]
        ):
            removed_mask[start : end + 399] = b"\1" * (end + 399 - start)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(raw, removed_mask) if not is_removed
        )
        kept_without_passages = bytes(
            byte
            for byte, *removal_flags in zip(raw, removed_mask, passage_mask)
            if not any(removal_flags)
        )
        passage_stats = (
            sum(passage_mask),
            len(mask_to_spans(passage_mask)),
            digest(kept_without_passages),
        )
        expected.append(
            (
                doc_id,
                len(raw),
                sum(removed_mask),
                len(mask_to_spans(removed_mask)),
                digest(kept_bytes),
                *passage_stats,
            )
        )
    assert_rows(queries.suffix_array_dedup(spark, medium_data), expected)


def test_detects_duplicate_passage_over_50_words_but_under_400_bytes(spark, tmp_path):
    over_threshold, at_threshold = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in [("é", 51), ("b", 50)]
    )
    texts = [
        f"one {over_threshold} two",
        f"three {over_threshold}",
        f"four {at_threshold} five",
        f"six {at_threshold}",
    ]
    data_dir = create_data_folder(
        spark,
        tmp_path,
        documents=[(n, text, *[None] * 5) for n, text in enumerate(texts)],
    )
    passage_stats = [
        (len(over_threshold.encode()), 1, digest(remaining))
        for remaining in (b"one  two", b"three ")
    ]
    passage_stats += [(0, 0, digest(text.encode())) for text in texts[2:]]
    expected = [
        (n, len(raw), 0, 0, digest(raw), *passage_stats[n])
        for n, raw in enumerate(map(str.encode, texts))
    ]
    assert_rows(queries.suffix_array_dedup(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "table", "truth", "fold", "folds", "accuracy"),
    [
        (queries.quality_classifier, "labels", "quality", 0, 5, 0.97),
        (queries.toxicity, "labels", "toxic", 2, 4, 0.94),
        (queries.language_id, "documents", "lang", 2, 4, 0.98),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy(
    spark, medium_data, query, table, truth, fold, folds, accuracy
):
    labels = read_column_by_id(medium_data, table, truth)
    predictions = (
        query(spark, medium_data).withColumnRenamed("lang_pred", "predicted").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) >= accuracy


@pytest.mark.parametrize(
    ("query", "text", "expected", "for_null"),
    [
        (
            queries.benchmark_decontamination,
            "a b c",
            (3, 2, 2, digest(b"10,9"), True),
            (0, 0, 0, digest(b""), False),
        ),
        (
            queries.pii_sanitisation,
            "é 10.0.0.1 a@b.c",  # Synthetic PII.
            (1, 1, 0, 0, digest(b"email:11:16,ip:2:10"), "email:11:16,ip:2:10"),
            (0, 0, 0, 0, digest(b""), ""),
        ),
        (
            queries.byte_bpe,
            " the",
            (1, digest(bytes([6, 1, 0, 0])), digest(b" the")),
            (0, digest(b""), digest(b"")),
        ),
        (
            queries.quality_rule_cascade,
            "a # c\na # c",
            (6, 6, 2, 1, 6, True, False),
            (0, 0, 0, 0, 0, True, False),
        ),
        (
            queries.substring_dedup,
            "a b c d é\nA b c d é",
            (9, 0, 1, "10:19", "a b c d é\n"),
            (0, 0, 0, "", ""),
        ),
    ],
    ids=["decontamination", "identifiers", "tokens", "rules", "lines"],
)
def test_query_returns_expected_counts_and_digests(
    spark, tmp_path, query, text, expected, for_null
):
    rows = [(1, text, *[None] * 5), (2, *[None] * 6)]
    data_dir = create_data_folder(
        spark, tmp_path, documents=rows, benchmark=[(9, "A b"), (10, "b")]
    )
    assert_rows(query(spark, data_dir), [(1, *expected), (2, *for_null)])

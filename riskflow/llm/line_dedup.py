"""Deduplicate lines and passages by hashing normalised text units and keeping the first occurrence of each digest.

Whole lines (or paragraphs) catch boilerplate. A passage pasted into the middle of a line leaves that line
unique, so punctuation-delimited clauses are hashed as a second, finer-grained kind of unit.
Sliding word windows are the third kind: they match a passage from its first word to its last, regardless of
punctuation. There is one window per word, so windows with a unique anchor are pruned before the shuffle.

Only digests are grouped, using partial aggregation, and only the first occurrence of each is joined
back. A line that appears in every document therefore shuffles one row per task.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, flatten, sort_array, struct

from riskflow.llm.arrays import (
    to_struct_array,
    changes,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_true_runs,
)
from riskflow.llm.blocks import (
    ALPHANUMERIC,
    SPANS_TYPE,
    TextBlock,
    make_byte_class,
    flat_map_blocks,
    hash_spans,
    mix64,
    make_block_udf,
)
from riskflow.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    text,
    join_findings,
)
from riskflow.llm.word_windows import compute_window_digests, winnow
from riskflow.llm.workspace import Workspace, keep

_CLAUSE_ENDS = make_byte_class(b".,;:!?")
_BLANKS = make_byte_class(b" \t")
_NUM_UNIT_KINDS = 4
_WHOLE, _CLAUSE, _WINDOW, _ANCHOR = range(_NUM_UNIT_KINDS)
_ANCHOR_SCHEMA = f"{KEY_SCHEMA}, place int, anchor bigint"
_DIGEST_SCHEMA = f"{KEY_SCHEMA}, place int, digest_high bigint, digest_low bigint"
_RESULT_SCHEMA = f"n_removed_chars bigint, n_passage_words bigint, removed_spans {SPANS_TYPE}, kept_text string"


class _TextUnits(NamedTuple):
    """Units of one kind that contain at least one word, with their byte ranges, word offsets and per-text offsets."""

    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray
    text_bounds: np.ndarray


def remove_repeated_lines(
    docs: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_words: int = 5,
    passage_words: int = 20,
) -> DataFrame:
    """Remove all but the first occurrence of duplicate text, within each document and across the corpus.

    A line, or a paragraph delimited by empty lines, is removed with its line feed if it has at least ``min_words``
    words and occurred earlier. Any run of ``passage_words`` or more words that also starts at an earlier position
    is removed from its first word to its last, across punctuation and line breaks. Consecutive clauses that each
    occurred earlier are also removed if they total at least that many words; shorter repeats arise by chance.
    Units are compared by their alphanumeric words, with A-Z lower-cased.

    Adds ``kept_text``, ``removed_spans`` (code point offsets into the original text), ``n_removed_chars`` and
    ``n_passage_words``, the number of words in such runs. Null text is kept as an empty string. Rows with
    the same id and text tie for first occurrence, so they all keep the same text.
    """
    if unit not in ("line", "paragraph"):
        raise ValueError(f"unknown unit {unit!r}")
    if passage_words < 1:
        raise ValueError("passage_words must be positive")
    texts = select_keyed_texts(docs)
    with Workspace() as workspace:
        unique_anchors = workspace.store(
            _find_unique_anchors(
                flat_map_blocks(
                    texts, partial(_extract_anchors, passage_words), _ANCHOR_SCHEMA
                )
            ),
            "lone-anchors",
        )
        # Anchor lists grow with the corpus, so never broadcast them. Materialising the join frees its shuffle data for the next one.
        texts_with_anchors = workspace.store(
            texts.join(unique_anchors.hint("merge"), list(KEY_COLUMNS), "left"),
            "anchored-texts",
        )
        windows = flat_map_blocks(
            texts_with_anchors,
            partial(_hash_candidate_windows, passage_words),
            _DIGEST_SCHEMA,
        )
        first_windows = workspace.store(
            _find_first_occurrences(windows), "first-windows"
        )
        first_units = workspace.store(
            _find_first_occurrences(
                flat_map_blocks(texts, partial(_hash_units, unit), _DIGEST_SCHEMA)
            ),
            "first-units",
        )
        per_document = (
            first_units.union(first_windows)
            .union(unique_anchors)
            .repartition(*KEY_COLUMNS)
            .groupBy(*KEY_COLUMNS)
        )
        first_occurrences = keep(
            per_document.agg(flatten(collect_list("places")).alias("places")),
            "first-occurrences",
        )
    dedup_udf = make_block_udf(
        partial(_remove_duplicate_spans, unit, min_words, passage_words), _RESULT_SCHEMA
    )
    return join_findings(
        docs, first_occurrences, lambda finding: dedup_udf(text(), finding["places"])
    )


def _find_first_occurrences(digests: DataFrame) -> DataFrame:
    earliest = digests.groupBy("digest_high", "digest_low").agg(
        F.min(struct(*KEY_COLUMNS, "place")).alias("first")
    )
    return _collect_positions(earliest.select("first.*"))


def _find_unique_anchors(anchors: DataFrame) -> DataFrame:
    """Return the positions of anchors selected exactly once in the corpus."""
    position_aggs = (F.min(name).alias(name) for name in (*KEY_COLUMNS, "place"))
    return _collect_positions(
        anchors.groupBy("anchor")
        .agg(count("*").alias("picked"), *position_aggs)
        .filter("picked = 1")
    )


def _collect_positions(rows: DataFrame) -> DataFrame:
    per_document = (
        rows.select(*KEY_COLUMNS, "place")
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
    )
    return per_document.agg(sort_array(collect_list("place")).alias("places"))


def _split_units(
    unit: str, block: TextBlock, word_starts: np.ndarray
) -> list[_TextUnits]:
    """Split the block into lines or paragraphs, and separately into clauses."""
    line_ends = block.data == ord("\n")
    whole_unit_ends = line_ends.copy()
    if unit == "paragraph":
        whole_unit_ends &= np.roll(line_ends, 1) | (
            np.roll(block.data == ord("\r"), 1) & np.roll(line_ends, 2)
        )
        whole_unit_ends[block.ends] = True

    units_by_kind = []
    for end_mask in (
        whole_unit_ends,
        line_ends | (block.mask(_BLANKS) & np.roll(block.mask(_CLAUSE_ENDS), 1)),
    ):
        byte_bounds = np.append(0, np.flatnonzero(end_mask) + 1)
        word_bounds = np.searchsorted(word_starts, byte_bounds)
        non_empty = np.flatnonzero(np.diff(word_bounds))
        starts = byte_bounds[non_empty]
        text_bounds = np.searchsorted(starts, block.bounds)
        units_by_kind.append(
            _TextUnits(
                starts,
                byte_bounds[non_empty + 1],
                np.append(word_bounds[non_empty], len(word_starts)),
                text_bounds,
            )
        )
    return units_by_kind


def _hash_units(unit: str, block: TextBlock, rows: pa.RecordBatch) -> Iterator[Mapping]:
    """Yield each unit's 128-bit digest and its ``place``, which encodes its index within the text and its kind."""
    words = block.words(ALPHANUMERIC)
    hashes = hash_spans(block.raw.lower(), words.starts, words.ends)
    for kind, units in enumerate(_split_units(unit, block, words.starts)):
        index_in_unit = (
            np.arange(len(hashes))
            - units.word_bounds[offsets_to_row_indices(units.word_bounds)]
        )
        positional_hashes, text_indices = mix64(
            hashes + (index_in_unit * _NUM_UNIT_KINDS + kind).astype(np.uint64)
        ), offsets_to_row_indices(units.text_bounds)
        yield {name: rows[name].take(text_indices) for name in KEY_COLUMNS} | {
            "place": (np.arange(len(text_indices)) - units.text_bounds[text_indices])
            * _NUM_UNIT_KINDS
            + kind,
            "digest_high": row_sums(
                positional_hashes, units.word_bounds, np.uint64
            ).view(np.int64),
            "digest_low": row_sums(
                mix64(positional_hashes), units.word_bounds, np.uint64
            ).view(np.int64),
        }


def _extract_anchors(
    width: int, block: TextBlock, rows: pa.RecordBatch
) -> Iterator[Mapping]:
    words = block.words(ALPHANUMERIC)
    windows = winnow(
        hash_spans(block.raw.lower(), words.starts, words.ends), words.bounds, width
    )
    is_new_anchor = changes(windows.anchors)
    yield _build_position_columns(
        windows.anchors[is_new_anchor], _ANCHOR, words.bounds, rows
    ) | {"anchor": windows.anchor_hashes[is_new_anchor]}


def _hash_candidate_windows(
    width: int, block: TextBlock, rows: pa.RecordBatch
) -> Iterator[Mapping]:
    words = block.words(ALPHANUMERIC)
    hashes = hash_spans(block.raw.lower(), words.starts, words.ends)
    starts = _find_candidate_windows(hashes, words.bounds, width, rows["places"])
    high, low = compute_window_digests(hashes, starts, width)
    yield _build_position_columns(starts, _WINDOW, words.bounds, rows) | {
        "digest_high": high,
        "digest_low": low,
    }


def _find_candidate_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int, positions: pa.ListArray
) -> np.ndarray:
    """Return the starting word index of each window whose anchor is not unique in the corpus."""
    windows = winnow(hashes, bounds, width)
    return windows.starts[
        _mark_unlisted_units(bounds, _ANCHOR, positions)[windows.anchors]
    ]


def _build_position_columns(
    word_indices: np.ndarray, kind: int, bounds: np.ndarray, rows: pa.RecordBatch
) -> dict:
    text_indices = np.searchsorted(bounds, word_indices, "right") - 1
    return {name: rows[name].take(text_indices) for name in KEY_COLUMNS} | {
        "place": (word_indices - bounds[text_indices]) * _NUM_UNIT_KINDS + kind
    }


def _remove_duplicate_spans(
    unit: str,
    min_words: int,
    passage_words: int,
    block: TextBlock,
    firsts: pa.ListArray,
) -> pa.Array:
    words = block.words(ALPHANUMERIC)
    whole_units, clauses = _split_units(unit, block, words.starts)
    is_duplicate_unit = _mark_unlisted_units(
        whole_units.text_bounds, _WHOLE, firsts
    ) & (np.diff(whole_units.word_bounds) >= min_words)

    is_duplicate_clause = _mark_unlisted_units(clauses.text_bounds, _CLAUSE, firsts)
    clause_lengths = np.diff(clauses.word_bounds)
    run_ids = np.cumsum(
        changes(is_duplicate_clause)
        | changes(offsets_to_row_indices(clauses.text_bounds))
    )
    in_passage = is_duplicate_clause & (
        np.bincount(run_ids, clause_lengths)[run_ids] >= passage_words
    )

    hashes = hash_spans(block.raw.lower(), words.starts, words.ends)
    starts = _find_candidate_windows(hashes, words.bounds, passage_words, firsts)
    starts = starts[_mark_unlisted_units(words.bounds, _WINDOW, firsts)[starts]]
    covered = np.zeros(len(hashes), bool)
    for offset in range(passage_words):
        covered[starts + offset] = True
    is_run_start = changes(covered) | changes(offsets_to_row_indices(words.bounds))
    span_starts = words.starts[covered & is_run_start]
    span_ends = words.ends[covered & np.roll(is_run_start, -1)]

    removed = np.zeros(len(block.data), bool)
    removed[concat_ranges(span_starts, span_ends - span_starts)] = True
    for units, to_remove in ((whole_units, is_duplicate_unit), (clauses, in_passage)):
        removed[
            concat_ranges(
                units.starts[to_remove], (units.ends - units.starts)[to_remove]
            )
        ] = True
    removed[block.ends] = False
    return to_struct_array(
        n_removed_chars=row_sums(
            removed & (block.data >> 6 != 0b10), block.bounds, np.int64
        ),
        n_passage_words=row_sums(
            covered | np.repeat(in_passage, clause_lengths), words.bounds, np.int64
        ),
        removed_spans=block.character_spans(*find_true_runs(removed)),
        kept_text=block.without(removed).view(pa.string()),
    )


def _mark_unlisted_units(
    bounds: np.ndarray, kind: int, positions: pa.ListArray
) -> np.ndarray:
    """Flag units of ``kind`` missing from their text's ``positions``. Windows and anchors are indexed by first word."""
    unit_indices, kinds = np.divmod(positions.flatten().to_numpy(), _NUM_UNIT_KINDS)
    missing = np.ones(bounds[-1], bool)
    missing[
        (bounds[positions.value_parent_indices().to_numpy()] + unit_indices)[
            kinds == kind
        ]
    ] = False
    return missing

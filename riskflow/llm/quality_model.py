"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

Features capture the shape and repetitiveness of each line and of the lines before and after it.
There are no lexical features, so a model transfers to languages it was not trained on.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskflow.llm.arrays import (
    to_struct_array,
    counts_to_offsets,
    changes,
    offsets_to_row_indices,
    row_sums,
)
from riskflow.llm.blocks import (
    NOT_SPACE,
    SPANS_TYPE,
    TextBlock,
    make_byte_class,
    hash_spans,
    mix64,
    make_block_udf,
)
from riskflow.llm.chain import LinearChainCRF, DenseFeatures, fit_crf
from riskflow.llm.documents import text, with_struct_fields
from riskflow.llm.labelled import iter_labelled_blocks, labelled_sample

_PROSE_MARKS, _EMPHATIC_MARKS = ".,;:'\"()-", "!?"
_SYMBOLS = "".join(
    sorted(set(string.punctuation) - set(_PROSE_MARKS + _EMPHATIC_MARKS))
)
_CHARACTER_CLASSES = [
    make_byte_class(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_MARKS,
        _EMPHATIC_MARKS,
        _SYMBOLS,
    )
]
_PENALTY, _SCORE_PENALTY = 0.1, 0.01
_MEAN_RUN_LINES = 3


class _LineFeatures(NamedTuple):
    """The non-blank lines of a block, with their byte ranges, per-text offsets and features."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF and a logistic calibration curve from a document's good-text ratio to its probability of a good label."""

    chain: LinearChainCRF
    curve: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 6000,
        max_bytes: int = 20 << 20,
    ) -> Self:
        """Fit on at most ``max_rows`` documents and ``max_bytes`` of text; ``label`` is 1 for good and 0 for bad.

        With no labelled texts, the model predicts a probability of 0.5 for every line and document.
        """
        blocks = [
            (
                _extract_line_features(TextBlock(pa.array([], pa.string()))),
                np.zeros(0, bool),
            )
        ]
        sample = labelled_sample(docs, labels, max_rows, max_bytes)
        blocks += [
            (_extract_line_features(block), is_good)
            for block, is_good in iter_labelled_blocks(sample)
        ]
        chain = _fit_line_crf(blocks)
        good_ratios = np.concatenate(
            [
                _compute_good_text_ratio(lines, _predict_line_quality(chain, lines))
                for lines, _ in blocks
            ]
        )
        is_good = np.concatenate([is_good for _, is_good in blocks])
        return cls(
            chain,
            fit_crf(
                DenseFeatures(good_ratios[:, None]),
                is_good,
                np.arange(len(is_good) + 1),
                _SCORE_PENALTY,
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``good_share``, the calibrated ``score`` derived from it, and ``bad_lines``.

        ``good_share`` is the mean probability that a line is good, weighted by line length. ``bad_lines`` lists the
        code point spans of lines where that probability is below 0.5. Null, empty or blank text scores 0.
        """
        return with_struct_fields(docs, self.judge(text()))

    def judge(self, text_col: Column) -> Column:
        """Return the outputs of :meth:`score` as a single struct column."""
        result_schema = f"score double, good_share double, bad_lines {SPANS_TYPE}"
        return make_block_udf(
            partial(_score_block, self.chain, self.curve), result_schema
        )(text_col)


def _fit_line_crf(blocks: Sequence[tuple[_LineFeatures, np.ndarray]]) -> LinearChainCRF:
    """Fit the line-level CRF, giving each line the label of its document.

    The training data is augmented with the same lines shuffled in short runs, so the CRF sees transitions between
    good and bad text and learns to use each line's features instead of just copying its neighbours' labels.
    """
    features, labels, lengths = [], [], []
    for lines, is_good in blocks:
        for order in (
            np.arange(len(lines.starts)),
            _shuffle_in_runs(len(lines.starts)),
        ):
            features.append(
                _add_neighbour_features(lines.features[order], lines.bounds)
            )
            labels.append(is_good[offsets_to_row_indices(lines.bounds)][order])
            lengths.append(np.diff(lines.bounds))
    bounds = counts_to_offsets(np.concatenate(lengths))
    return fit_crf(
        DenseFeatures(np.vstack(features)), np.concatenate(labels), bounds, _PENALTY
    )


def _predict_line_quality(chain: LinearChainCRF, lines: _LineFeatures) -> np.ndarray:
    return chain.marginals(
        DenseFeatures(_add_neighbour_features(lines.features, lines.bounds)),
        lines.bounds,
    )


def _compute_good_text_ratio(
    lines: _LineFeatures, good_probs: np.ndarray
) -> np.ndarray:
    lengths = lines.ends - lines.starts
    return row_sums(good_probs * lengths, lines.bounds) / np.maximum(
        row_sums(lengths, lines.bounds), 1
    )


def _score_block(
    chain: LinearChainCRF, curve: LinearChainCRF, block: TextBlock
) -> pa.Array:
    lines = _extract_line_features(block)
    good_probs = _predict_line_quality(chain, lines)
    good_ratios = _compute_good_text_ratio(lines, good_probs)
    is_bad = good_probs < 0.5
    return to_struct_array(
        score=curve.marginals(
            DenseFeatures(good_ratios[:, None]), np.arange(len(block) + 1)
        )
        * (np.diff(lines.bounds) > 0),
        good_share=good_ratios,
        bad_lines=block.character_spans(lines.starts[is_bad], lines.ends[is_bad]),
    )


def _extract_line_features(block: TextBlock) -> _LineFeatures:
    words = block.words(NOT_SPACE)
    byte_bounds = np.append(0, np.flatnonzero(block.data == ord("\n")) + 1)
    word_bounds = np.searchsorted(words.starts, byte_bounds)
    non_empty = np.flatnonzero(np.diff(word_bounds))
    starts = byte_bounds[non_empty]
    ends = byte_bounds[non_empty + 1] - 1
    word_counts = np.diff(word_bounds)[non_empty]
    text_indices = block.text_at(starts)

    def average_per_word(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return row_sums(values, bounds, np.int64)[non_empty] / word_counts

    hashes = hash_spans(block.raw, words.starts, words.ends)
    line_hashes = row_sums(hashes, word_bounds, np.uint64)[non_empty]
    bigram_hashes = (
        mix64(
            np.where(
                changes(offsets_to_row_indices(words.bounds)), 0, np.roll(hashes, 1)
            )
        )
        + hashes
    )
    features = np.column_stack(
        [
            *(
                np.log1p(average_per_word(block.mask(char_class), byte_bounds))
                for char_class in _CHARACTER_CLASSES
            ),
            np.log(word_counts) / 4,
            1 / word_counts,
            np.log(average_per_word(words.ends - words.starts, word_bounds) / 5),
            average_per_word(words.ends - words.starts <= 3, word_bounds),
            average_per_word(
                ~(changes(hashes) | changes(offsets_to_row_indices(word_bounds))),
                word_bounds,
            ),
            average_per_word(
                _is_duplicate_in_group(hashes, offsets_to_row_indices(word_bounds)),
                word_bounds,
            ),
            average_per_word(
                _is_duplicate_in_group(
                    bigram_hashes, offsets_to_row_indices(words.bounds)
                ),
                word_bounds,
            ),
            _is_duplicate_in_group(line_hashes, text_indices),
        ]
    ).astype(np.float32)
    return _LineFeatures(starts, ends, np.searchsorted(starts, block.bounds), features)


def _add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate each line's features, their squares, and the features of the previous and next lines."""
    is_first_line = changes(offsets_to_row_indices(bounds))[:, None]
    return np.hstack(
        [
            features,
            features**2,
            np.roll(features, 1, axis=0) * ~is_first_line,
            np.roll(features * ~is_first_line, -1, axis=0),
        ]
    )


def _shuffle_in_runs(n_lines: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(n_lines) < 1 / _MEAN_RUN_LINES)
    return np.argsort(rng.random(n_lines + 1)[run_ids], kind="stable")


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their group."""
    keys = hashes + group_ids.astype(np.uint64)
    order = np.argsort(keys)
    is_duplicate = np.empty(len(keys), bool)
    is_run_start = changes(keys[order])
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate

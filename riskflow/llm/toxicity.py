"""Toxic span tagging and document scoring with a token-level linear-chain conditional random field (CRF).

The CRF needs token labels, but usually only document labels exist. Tokens are therefore weakly labelled using
*cues*: a small set of words and prefixes that best cover the toxic documents and are rare in clean ones.
A token is labelled toxic if it matches a cue in a toxic document; every other token is labelled clean.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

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
    ALPHANUMERIC,
    SPANS_TYPE,
    TextBlock,
    WordOffsets,
    hash_spans,
    mix64,
    make_block_udf,
)
from riskflow.llm.chain import LinearChainCRF, DenseFeatures, IndicatorFeatures, fit_crf
from riskflow.llm.documents import text, with_struct_fields
from riskflow.llm.labelled import iter_labelled_blocks, labelled_sample

_PREFIX_BYTES = (4, 6)
# Each feature type (word, prefixes, previous word, next word) has its own feature-hashing table.
_TABLE_BITS = 18
_NUM_FEATURE_SLOTS = (len(_PREFIX_BYTES) + 3) << _TABLE_BITS

_MIN_CUE_EVIDENCE = 3
_MIN_CUE_PRECISION = 0.6
_MIN_CUE_GAIN = 0.5
_STRETCH_TOKENS = 16
_PASSAGE_TOKENS = 100
_L2_PENALTY = 0.3
# The calibration curve is fitted on texts the CRF has memorised. Its slopes are regularised so that a single
# word does not flag an unseen text as toxic; its intercept is left almost unregularised.
_SLOPE_PENALTY, _LEVEL_PENALTY = 1.0, 0.01


@dataclass(frozen=True)
class SpanTagger:
    """Token-level CRF tagger. ``slots`` holds the hashed feature indices that have trained weights."""

    slots: np.ndarray
    chain: LinearChainCRF

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[TextBlock, np.ndarray]], clean_tokens: int | None
    ) -> Self:
        """Fit on text blocks paired with a boolean label per alphanumeric word (true if toxic).

        Most tokens are clean and redundant, so training keeps every segment containing a word labelled toxic
        anywhere and evenly downsamples the rest to at most about ``clean_tokens`` tokens. ``None`` keeps them all.
        """
        toxic_hashes = np.concatenate(
            [_extract_cues(block)[1][0][is_toxic] for block, is_toxic in examples]
        )
        stride = (
            1
            if clean_tokens is None
            else sum(len(is_toxic) for _, is_toxic in examples) // clean_tokens + 1
        )
        features, labels, lengths = [], [], []
        for block, is_toxic in examples:
            words, cues = _extract_cues(block)
            segment_ids = np.cumsum(
                changes(offsets_to_row_indices(words.bounds))
                | (np.arange(len(is_toxic)) % _STRETCH_TOKENS == 0)
            )
            sample_mask = np.isin(
                segment_ids, segment_ids[_isin(cues[0], toxic_hashes)]
            ) | (segment_ids % stride == 0)
            features.append(_hash_features(words, cues)[:, sample_mask])
            labels.append(is_toxic[sample_mask])
            lengths.append(np.bincount(segment_ids[sample_mask]))
        slots, feature_indices = np.unique(np.hstack(features), return_inverse=True)
        train_features = IndicatorFeatures(feature_indices, len(slots))
        offsets = counts_to_offsets(np.concatenate(lengths))
        return cls(
            slots.astype(np.int32),
            fit_crf(train_features, np.concatenate(labels), offsets, _L2_PENALTY),
        )

    def tag(self, block: TextBlock) -> tuple[WordOffsets, np.ndarray]:
        """Return the block's token offsets and each token's marginal probability of being toxic."""
        words, cues = _extract_cues(block)
        weights = np.zeros(_NUM_FEATURE_SLOTS, np.float32)
        weights[self.slots] = self.chain.weights
        features = IndicatorFeatures(_hash_features(words, cues), _NUM_FEATURE_SLOTS)
        return words, self.chain._replace(weights=weights).marginals(
            features, words.bounds
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and a logistic calibration curve mapping its marginals to a document toxicity probability."""

    tagger: SpanTagger
    curve: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 8000,
        max_bytes: int = 20 << 20,
        clean_tokens: int | None = 150_000,
    ) -> Self:
        """Fit on at most ``max_rows`` documents and ``max_bytes`` of text; ``label`` is 1 for toxic and 0 for clean.

        Within that sample, the CRF trains on every segment with a toxic word, plus at most about ``clean_tokens``
        other tokens. ``None`` disables this downsampling, at the cost of memory and time.

        The training set always includes a clean sentence and an empty text, so a model fitted without toxic
        documents, or without any labels, flags nothing as toxic.
        """
        if clean_tokens is not None and clean_tokens < 1:
            raise ValueError("clean_tokens must be positive")
        blocks = [
            (TextBlock(pa.array(["", "This is a plain sentence."])), np.zeros(2, bool))
        ]
        blocks += iter_labelled_blocks(
            labelled_sample(docs, labels, max_rows, max_bytes)
        )
        cues = _select_cues(blocks)
        tagger = SpanTagger.fit(
            [
                (block, _label_tokens(block, is_toxic, cues))
                for block, is_toxic in blocks
            ],
            clean_tokens,
        )

        doc_features = DenseFeatures(
            np.vstack([_summarize_marginals(*tagger.tag(block)) for block, _ in blocks])
        )
        doc_labels = np.concatenate([is_toxic for _, is_toxic in blocks])
        return cls(
            tagger,
            fit_crf(
                doc_features,
                doc_labels,
                np.arange(len(doc_labels) + 1),
                _SLOPE_PENALTY,
                _LEVEL_PENALTY,
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``toxic_spans``, the code-point spans of consecutive tokens with a marginal above 0.5.

        Null texts and texts without words score 0.
        """
        return with_struct_fields(docs, self.judge(text()))

    def judge(self, text_col: Column) -> Column:
        """Return the outputs of :meth:`score` as a single struct column."""
        return make_block_udf(
            partial(_score_block, self.tagger, self.curve),
            f"score double, toxic_spans {SPANS_TYPE}",
        )(text_col)


def _score_block(
    tagger: SpanTagger, curve: LinearChainCRF, block: TextBlock
) -> pa.Array:
    words, marginals = tagger.tag(block)
    scores = curve.marginals(
        DenseFeatures(_summarize_marginals(words, marginals)), np.arange(len(block) + 1)
    )
    is_toxic = marginals > 0.5
    is_run_start = changes(is_toxic) | changes(offsets_to_row_indices(words.bounds))
    spans = block.character_spans(
        words.starts[is_toxic & is_run_start],
        words.ends[is_toxic & np.roll(is_run_start, -1)],
    )
    return to_struct_array(
        score=scores * (np.diff(words.bounds) > 0), toxic_spans=spans
    )


def _extract_cues(block: TextBlock) -> tuple[WordOffsets, np.ndarray]:
    """Return token offsets and a hash matrix with one row for whole words and one per prefix length."""
    words = block.words(ALPHANUMERIC)
    lowercased = block.raw.lower()
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + length) for length in _PREFIX_BYTES),
    ]
    return words, np.stack(
        [
            hash_spans(lowercased, words.starts, end) + np.uint64(cue_type)
            for cue_type, end in enumerate(ends)
        ]
    )


def _hash_features(words: WordOffsets, cues: np.ndarray) -> np.ndarray:
    token_slots = (cues >> 64 - _TABLE_BITS).view(np.int64)
    is_doc_start = changes(offsets_to_row_indices(words.bounds))
    slots = np.vstack(
        [
            token_slots,
            np.roll(token_slots[0], 1) * ~is_doc_start,
            np.roll(token_slots[0] * ~is_doc_start, -1),
        ]
    )
    return slots + (np.arange(len(slots))[:, None] << _TABLE_BITS)


def _summarize_marginals(words: WordOffsets, marginals: np.ndarray) -> np.ndarray:
    """Return log-scaled toxicity features per document: total, density and maximum over a sliding window.

    Marginals are squared so that small probabilities do not accumulate over thousands of clean tokens.
    """
    mass = marginals**2
    doc_indices = offsets_to_row_indices(words.bounds)
    total_mass = row_sums(mass, words.bounds)
    prefix_sums = np.append(0, np.cumsum(mass.round(6)))
    window_ends = np.minimum(
        np.arange(len(mass)) + _PASSAGE_TOKENS, words.bounds[doc_indices + 1]
    )
    max_window_mass = np.zeros(len(total_mass))
    np.maximum.at(
        max_window_mass, doc_indices, prefix_sums[window_ends] - prefix_sums[:-1]
    )
    density = total_mass * _PASSAGE_TOKENS / (np.diff(words.bounds) + _PASSAGE_TOKENS)
    return np.log1p(np.column_stack([total_mass, density, max_window_mass.round(6)]))


def _isin(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    sorted_targets = np.append(np.unique(targets), np.uint64(2**64 - 1))
    return sorted_targets[np.searchsorted(sorted_targets, hashes)] == hashes


def _label_tokens(
    block: TextBlock, doc_labels: np.ndarray, selected_cues: np.ndarray
) -> np.ndarray:
    words, cues = _extract_cues(block)
    return doc_labels[offsets_to_row_indices(words.bounds)] & _isin(
        cues, selected_cues
    ).any(axis=0)


def _select_cues(blocks: Sequence[tuple[TextBlock, np.ndarray]]) -> np.ndarray:
    """Select high-precision cues by greedy set cover of the toxic documents.

    Each selected cue downweights the documents containing it, so a word that appears in a few toxic
    documents by chance has little gain once they are covered.
    """
    doc_indices, cues, evidence, precision = _find_high_precision_cues(blocks)
    unique_cues, cue_indices = np.unique(cues, return_inverse=True)
    doc_weights = np.ones(doc_indices.max(initial=0) + 1)
    cue_scores = evidence * precision
    selected = []
    while (
        gains := np.bincount(cue_indices, doc_weights[doc_indices] * cue_scores, 1)
    ).max() >= _MIN_CUE_GAIN:
        selected.append(gains.argmax())
        cue_mask = cue_indices == selected[-1]
        doc_weights[doc_indices[cue_mask]] /= 2 ** evidence[cue_mask]
        cue_scores[cue_mask] = 0
    return unique_cues[np.array(selected, np.int64)]


def _find_high_precision_cues(
    blocks: Sequence[tuple[TextBlock, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Find the (toxic document, cue) pairs whose cue meets the evidence and precision thresholds.

    Returns parallel arrays of document indices, cue hashes, evidence weights and precisions.
    """
    toxic_occurrences = []
    clean_totals = []
    doc_offset = 0
    for block, is_toxic in blocks:
        row_indices, cues, evidence = _compute_cue_weights(block)
        toxic_mask = is_toxic[row_indices]
        toxic_occurrences.append(
            (
                doc_offset + row_indices[toxic_mask],
                cues[toxic_mask],
                evidence[toxic_mask],
            )
        )
        clean_cues, cue_indices = np.unique(cues[~toxic_mask], return_inverse=True)
        clean_totals.append(
            (
                clean_cues,
                np.bincount(cue_indices, evidence[~toxic_mask]).astype(np.float32),
            )
        )
        doc_offset += len(block)

    doc_indices, cues, evidence = map(np.concatenate, zip(*toxic_occurrences))
    unique_cues, cue_indices = np.unique(cues, return_inverse=True)
    toxic_support = np.bincount(cue_indices, evidence)
    clean_support = np.zeros(len(unique_cues))
    for clean_cues, clean_evidence in clean_totals:
        _, toxic_indices, clean_indices = np.intersect1d(
            unique_cues, clean_cues, assume_unique=True, return_indices=True
        )
        clean_support[toxic_indices] += clean_evidence[clean_indices]
    precision = toxic_support / (toxic_support + clean_support + 1)
    is_candidate = (
        (toxic_support >= _MIN_CUE_EVIDENCE) & (precision >= _MIN_CUE_PRECISION)
    )[cue_indices]
    return (
        doc_indices[is_candidate],
        cues[is_candidate],
        evidence[is_candidate],
        precision[cue_indices[is_candidate]],
    )


def _compute_cue_weights(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (document, cue) pair with its evidence weight, ``log2(1 + term frequency)``.

    Abusive text tends to be repetitive, so this finds cues even for a language with one or two toxic examples.
    """
    words, cues = _extract_cues(block)
    doc_indices = np.tile(offsets_to_row_indices(words.bounds), len(cues))
    cues = cues.ravel()
    _, first_indices, counts = np.unique(
        cues ^ mix64(doc_indices.astype(np.uint64)),
        return_index=True,
        return_counts=True,
    )
    return doc_indices[first_indices], cues[first_indices], np.log2(1 + counts)

"""Document-partitioned positional inverted index with phrase search.

The index is a Parquet table with one row per *segment*: a few megabytes of documents, their terms, and each
term's positions in ascending order. Segments are searched independently, so postings are never shuffled,
and the segment size bounds the posting list of even the most frequent term.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskflow.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    offsets_to_row_indices,
    pack_strings,
    concat_ranges,
    slice_by_size,
)
from riskflow.llm.blocks import ALPHANUMERIC, TextBlock, flat_map_blocks
from riskflow.llm.documents import KEY_COLUMNS, select_keyed_texts

_SEGMENT_SCHEMA = (
    "documents array<struct<rank: bigint, fingerprint: bigint, n_words: bigint>>, "
    "terms array<binary>, frequencies array<int>, positions binary"
)
_SEGMENT_BYTES = 4 << 20
# Each row is several megabytes, so the Parquet writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SEPARATORS = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])
_CANDIDATE_BATCH_SIZE = 1 << 20


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write an index of all words in ``docs`` to a new directory. Words are alphanumeric runs, with A-Z lower-cased."""
    segments = flat_map_blocks(
        select_keyed_texts(docs), _build_inverted_index, _SEGMENT_SCHEMA, _SEGMENT_BYTES
    )
    segments.write.options(**_WRITE_OPTIONS).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def extract_terms(block: TextBlock) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the block's distinct terms, the term id of each word, and the word offsets of each text."""
    words = block.words(ALPHANUMERIC)
    word_bytes = np.frombuffer(block.raw.lower().translate(None, _SEPARATORS), np.uint8)
    encoded = pack_strings(
        word_bytes, counts_to_offsets(words.ends - words.starts)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.bounds


class PhraseMatches(NamedTuple):
    """The phrase index of each match, and the positions of its first and last words within the segment."""

    phrases: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


class Segment:
    """One row of the index. Word positions are relative to the segment and do not reset between documents."""

    def __init__(self, rows: pa.RecordBatch, row_index: int):
        self.documents = rows["documents"][row_index].values
        self._terms = rows["terms"][row_index].values
        self.bounds = counts_to_offsets(self.documents.field("n_words").to_numpy())
        # Append an empty posting list as a sentinel for terms missing from the segment.
        self._frequencies = np.append(
            rows["frequencies"][row_index].values.to_numpy(), 0
        )
        self._lists = counts_to_offsets(self._frequencies)
        self._positions = np.frombuffer(rows["positions"][row_index].as_buffer(), "<u4")
        self._postings = np.append(
            offsets_to_row_indices(self._lists) << 32 | self._positions,
            np.iinfo(np.int64).max,
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def term_numbers(self, terms: pa.BinaryArray) -> np.ndarray:
        return (
            pc.index_in(terms, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
            .astype(np.int64)
        )

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[PhraseMatches]:
        """Yield all matches of equal-length phrases, given as rows of term ids.

        A phrase matches at ``start`` if every word ``i`` occurs at ``start + i``, or up to ``slop`` words
        later, within a single document. Candidate starts come from the rarest term's postings and are
        filtered by the remaining terms in ascending order of frequency.
        """
        offsets = np.argsort(self._frequencies[phrases], axis=1)
        term_ids = np.take_along_axis(phrases, offsets, axis=1)
        candidate_counts = self._frequencies[term_ids[:, 0]]
        for batch in slice_by_size(candidate_counts, _CANDIDATE_BATCH_SIZE):
            phrase_indices = np.repeat(
                np.arange(batch.start, batch.stop), candidate_counts[batch]
            )
            anchors = self._positions[
                concat_ranges(self._lists[term_ids[batch, 0]], candidate_counts[batch])
            ].astype(np.int64)
            for shift in range(slop + 1):
                yield self._intersect(
                    term_ids, offsets, phrase_indices, anchors, shift, slop
                )

    def _intersect(
        self,
        term_ids: np.ndarray,
        offsets: np.ndarray,
        phrase_indices: np.ndarray,
        anchors: np.ndarray,
        shift: int,
        slop: int,
    ) -> PhraseMatches:
        doc_indices = self.document_at(anchors)
        starts = anchors - offsets[phrase_indices, 0] - shift
        for step in range(1, term_ids.shape[1]):
            expected_positions = starts + offsets[phrase_indices, step]
            term_keys = term_ids[phrase_indices, step] << 32
            low = np.maximum(expected_positions, self.bounds[doc_indices])
            high = np.minimum(
                expected_positions + slop, self.bounds[doc_indices + 1] - 1
            )
            is_match = (
                self._postings[np.searchsorted(self._postings, term_keys + low)]
                <= term_keys + high
            )
            phrase_indices = phrase_indices[is_match]
            doc_indices = doc_indices[is_match]
            starts = starts[is_match]
        last_positions = (
            np.minimum(starts + term_ids.shape[1] + slop, self.bounds[doc_indices + 1])
            - 1
        )
        return PhraseMatches(
            phrase_indices, np.maximum(starts, self.bounds[doc_indices]), last_positions
        )


def _build_inverted_index(block: TextBlock, rows: pa.RecordBatch) -> Iterator[Mapping]:
    terms, term_ids, bounds = extract_terms(block)
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    array_columns = {
        "documents": to_struct_array(
            **{name: rows[name] for name in KEY_COLUMNS}, n_words=np.diff(bounds)
        ),
        "terms": terms,
        "frequencies": np.bincount(term_ids),
    }
    segment_row = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in array_columns.items()
    }
    yield segment_row | {"positions": [postings.astype("<u4").tobytes()]}

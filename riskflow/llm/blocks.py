"""Batch a task's texts into blocks of a few megabytes, each a contiguous byte buffer for NumPy processing.

Task memory therefore scales with the block size or the longest text, whichever is larger.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    pack_strings,
    row_sums,
    slice_by_size,
    find_true_runs,
    unpack_strings,
)

BLOCK_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def make_byte_class(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` lookup table that maps the given bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


NOT_SPACE = make_byte_class(byte for byte in range(256) if not bytes([byte]).isspace())
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = make_byte_class(
    byte for byte in range(256) if byte > 127 or bytes([byte]).isalnum()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


class WordOffsets(NamedTuple):
    """Byte offsets of a block's words. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """Concatenated UTF-8 texts. Each is newline-terminated, so no word or line spans two texts."""

    def __init__(self, texts: pa.Array):
        data, self.bounds = unpack_strings(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
            )
        )
        self.raw: bytes = data.to_pybytes()
        self.data = np.frombuffer(self.raw, np.uint8)
        self.starts, self.ends = self.bounds[:-1], self.bounds[1:] - 1

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> Iterator[str]:
        for start, end in zip(self.starts.tolist(), self.ends.tolist()):
            yield self.raw[start:end].decode(errors="replace")

    def mask(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``byte_class`` (see :func:`make_byte_class`)."""
        return np.frombuffer(self.raw.translate(byte_class), bool)

    def words(self, byte_class: bytes) -> WordOffsets:
        """Return the offsets of the maximal runs of bytes in ``byte_class`` (see :func:`make_byte_class`)."""
        starts, ends = find_true_runs(self.mask(byte_class))
        return WordOffsets(starts, ends, np.searchsorted(starts, self.bounds))

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def byte_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted block-level spans into one list per text, as byte offsets relative to that text."""
        return _group_spans_by_text(starts, ends, self.bounds)

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Like :meth:`byte_spans`, but return code point offsets."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        return _group_spans_by_text(
            *(
                offsets - np.searchsorted(continuations, offsets)
                for offsets in (starts, ends, self.bounds)
            )
        )

    def without(self, drop_mask: np.ndarray) -> pa.BinaryArray:
        """Return each text with the bytes selected by ``drop_mask`` removed."""
        keep_mask = ~drop_mask
        keep_mask[self.ends] = False
        return pack_strings(
            self.data[keep_mask],
            counts_to_offsets(row_sums(keep_mask, self.bounds, np.int64)),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's bytes. Short spans, the common case, are read eight bytes at a time."""
    uint64_view = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64)
    )
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        active_spans = np.flatnonzero(lengths > offset)
        chunks = (
            uint64_view[starts[active_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active_spans] - offset, 8)]
        )
        hashes[active_spans] = mix64(hashes[active_spans] ^ chunks)
    for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(raw[starts[span] : ends[span]])
    return hashes


def slice_into_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, block_bytes
    )


def make_block_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func(block, *columns)`` as an Arrow UDF. ``func`` must return one ``return_type`` value per text."""

    def apply(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        block_slices = slice_into_blocks(texts, block_bytes)
        return pa.concat_arrays(
            [
                func(
                    TextBlock(texts[block_slice]),
                    *(column[block_slice] for column in columns)
                )
                for block_slice in block_slices
            ]
        )

    return arrow_udf(apply, return_type)


def flat_map_blocks(
    df: DataFrame,
    func: Callable[[TextBlock, pa.RecordBatch], Iterable[Mapping]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over each block of ``text`` and its source rows. ``func`` yields name-to-column mappings."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[Mapping]:
        for batch in batches:
            for block_slice in slice_into_blocks(batch["text"], block_bytes):
                yield from func(
                    TextBlock(batch["text"][block_slice]), batch[block_slice]
                )

    return map_batches(df, apply, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields name-to-column mappings, casting the columns to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def _group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    text_starts = text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
    return to_list_array(
        to_struct_array(start=starts - text_starts, end=ends - text_starts),
        np.searchsorted(starts, text_offsets),
    )

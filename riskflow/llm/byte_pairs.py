"""Byte-level BPE encoding and decoding with a given vocabulary.

Each task deduplicates the words in a multi-megabyte block of text, applies the merges once per distinct word,
and maps the result back to every occurrence. No shuffle is required.
"""

import base64
import os
from collections.abc import Sequence
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskflow.llm.arrays import to_struct_array, pack_strings, unpack_strings
from riskflow.llm.blocks import TextBlock, make_byte_class, make_block_udf
from riskflow.llm.documents import text, with_struct_fields
from riskflow.llm.merge_replay import MergeTable, encode_words

# GPT-2 style pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

_REPLAY_BYTES = 8 << 20
_VISIBLE_ASCII = make_byte_class(range(0x21, 0x7F))


class BytePairCodec:
    """A BPE encoder and decoder.

    ``tokens[i]`` has id ``i``, and lower ids are merged first. The vocabulary must include all 256 bytes.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self._vocabulary = pa.array(tokens, pa.binary()), tuple(MergeTable.of(tokens))

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Self:
        """Load a vocabulary with one Base64 token and its rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as vocabulary_file:
            tokens = {
                int(rank): base64.b64decode(token)
                for token, rank in map(bytes.split, vocabulary_file)
            }
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Add ``n_tokens`` and ``token_ids``, with the ids packed as ``ID_TYPE`` for ``numpy.frombuffer``.

        There are no special tokens, and null or empty text produces no tokens. With ``round_trip``, the ids
        are also decoded in the same pass (see :meth:`decode`). Letter and digit classification depends on
        the Unicode version of the ``regex`` package.
        """
        encode_block = partial(_encode, self._broadcast(docs), round_trip)
        return_type = (
            "n_tokens bigint, token_ids binary" + ", decoded binary" * round_trip
        )
        return with_struct_fields(
            docs, make_block_udf(encode_block, return_type, _REPLAY_BYTES)(text())
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, empty for nulls. Out-of-range ids raise an error."""
        vocabulary = self._broadcast(encoded_df)

        @arrow_udf("binary")
        def decode(token_ids: pa.Array) -> pa.Array:
            return _decode(
                vocabulary.value[0], token_ids.cast(pa.binary()).fill_null(b"")
            )

        return encoded_df.withColumn("decoded", decode("token_ids"))

    def _broadcast(self, df: DataFrame) -> Broadcast:
        return df.sparkSession.sparkContext.broadcast(self._vocabulary)


def _encode(vocabulary: Broadcast, round_trip: bool, block: TextBlock) -> pa.Array:
    tokens, merge_table = vocabulary.value
    chunks, chunk_offsets = _split_into_chunks(block)
    words, word_offsets = _pretokenize(chunks.dictionary)
    ids, id_offsets = encode_words(
        TextBlock(words.dictionary), MergeTable(*merge_table)
    )

    ids_per_word = pack_strings(ids.astype(ID_TYPE), id_offsets * ID_TYPE.itemsize)
    token_ids = _concat_by_index(
        _concat_by_index(ids_per_word, words.indices, word_offsets),
        chunks.indices,
        chunk_offsets,
    )
    decoded = {"decoded": _decode(tokens, token_ids)} if round_trip else {}
    return to_struct_array(
        n_tokens=np.diff(unpack_strings(token_ids)[1]) // ID_TYPE.itemsize,
        token_ids=token_ids,
        **decoded
    )


def _split_into_chunks(block: TextBlock) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, where ``SPLIT_PATTERN`` always splits too.

    The regex is slow, so chunks are dictionary-encoded to run it only once per distinct chunk.
    """
    spaces = np.flatnonzero(block.data == ord(" "))
    is_visible = block.mask(_VISIBLE_ASCII)
    split_offsets = np.sort(
        np.append(spaces[is_visible[spaces - 1] | is_visible[spaces + 1]], block.bounds)
    )
    chunks = pack_strings(
        np.delete(block.data, block.ends),
        split_offsets - np.searchsorted(block.ends, split_offsets),
    )
    return chunks.dictionary_encode(), np.searchsorted(split_offsets, block.bounds)


def _pretokenize(chunks: pa.BinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    split_words = regex.compile(SPLIT_PATTERN).findall
    words = []
    offsets = [0]
    for chunk in TextBlock(chunks).strings():
        words += split_words(chunk)
        offsets.append(len(words))
    return pa.array(words, pa.string()).dictionary_encode(), np.array(offsets)


def _decode(tokens: pa.BinaryArray, token_ids: pa.BinaryArray) -> pa.BinaryArray:
    data, offsets = unpack_strings(token_ids)
    return _concat_by_index(
        tokens, pa.array(np.frombuffer(data, ID_TYPE)), offsets // ID_TYPE.itemsize
    )


def _concat_by_index(
    strings: pa.BinaryArray, indices: pa.Array, row_offsets: np.ndarray
) -> pa.BinaryArray:
    """For each row of ``indices``, concatenate the strings at those indices."""
    data, byte_offsets = unpack_strings(strings.take(indices))
    return pack_strings(data, byte_offsets[row_offsets])

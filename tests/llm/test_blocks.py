"""Tests for block slicing, word tokenization and span hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm.blocks import NOT_SPACE, TextBlock, slice_into_blocks, hash_spans

TEXTS = st.lists(
    st.none() | st.text("ab é\n\x0b\x00\x1c𝒳", max_size=90), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    block = TextBlock(pa.array(["before", *texts], pa.string())[1:])
    word_spans = block.words(NOT_SPACE)
    tokens = [
        block.raw[start:end] for start, end in zip(word_spans.starts, word_spans.ends)
    ]
    tokens_per_text = [
        tokens[start:end]
        for start, end in zip(word_spans.bounds, word_spans.bounds[1:])
    ]
    assert tokens_per_text == [(text or "").encode().split() for text in texts]
    hashes = hash_spans(block.raw, word_spans.starts, word_spans.ends).tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_single_byte_difference_changes_span_hash():
    spans = [
        bytes(pos) + b"\1" + bytes(length - pos)
        for length in range(40)
        for pos in range(length + 1)
    ]
    block = TextBlock(pa.array(spans + [bytes(length) for length in range(40)]))
    assert len(np.unique(hash_spans(block.raw, block.starts, block.ends))) == len(block)


def test_oversized_text_gets_separate_block():
    texts = pa.array(["ab", None, "x" * 50, "c", "d"])
    assert list(slice_into_blocks(texts, 10)) == [slice(0, 2), slice(2, 3), slice(3, 5)]

"""Tests for byte-level BPE, checked against tiktoken, naive pairwise merging and round-trip decoding."""

import os
import random
import unicodedata
from base64 import b64decode
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from riskflow.literals import create_literal_df
from riskflow.llm.blocks import TextBlock
from riskflow.llm.byte_pairs import ID_TYPE, SPLIT_PATTERN, BytePairCodec
from riskflow.llm.merge_replay import MergeTable, encode_words
from riskflow.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    generate_prose,
    verify_and_collect_results,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(VOCABULARY_FILE)


def test_token_ids_match_tiktoken_and_round_trip(spark, codec):
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb"
    ) as vocab_file:
        ranks = {
            b64decode(token): int(rank) for token, rank in map(bytes.split, vocab_file)
        }
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(9)
    fragments = [
        "the",
        " ",
        "  ",
        "\n",
        "'s",
        "'LL",
        "aa",
        "日本",
        *"0=-.é🙂\x1c\x85\xa0\0",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    texts += [
        "<|endoftext|>",
        "a" * 20_001,
        "the" * 5000,
        " " * 3000 + "x",
        "=-" * 4000,
        generate_prose(rng, 100_000),
    ]
    assigned_chars = (
        char
        for char in map(chr, range(0x110000))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    )
    texts.append("'s".join(assigned_chars))
    rows = [*enumerate(texts), *generate_edge_case_documents(rng)]

    encoded_df = codec.encode(documents(spark, rows, ["n_tokens"]), round_trip=True)
    for row in verify_and_collect_results(
        codec.decode(encoded_df.withColumnRenamed("decoded", "in_same_pass")), rows
    ):
        token_ids = np.frombuffer(row.token_ids, ID_TYPE)
        assert np.array_equal(
            token_ids, reference_tokenizer.encode_ordinary(row.text or "")
        ), row.doc_id
        assert (
            row.n_tokens == len(token_ids)
            and row.decoded == row.in_same_pass == (row.text or "").encode()
        )


def test_handles_empty_and_all_null_input(spark, codec):
    assert codec.encode(documents(spark, [])).collect() == []
    assert codec.encode(documents(spark, [(1, None)]), round_trip=True).first()[
        -3:
    ] == (0, b"", b"")
    assert (
        codec.decode(create_literal_df(spark, [(None,)], "token_ids binary"))
        .first()
        .decoded
        == b""
    )


@pytest.mark.parametrize("seed", range(30))
def test_merge_replay_matches_naive_bpe_with_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}

    def naive_encode(word):
        parts = [bytes([byte]) for byte in word]
        while candidates := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            rank, pos = min(candidates)
            parts[pos : pos + 2] = [tokens[rank]]
        return [ranks[part] for part in parts]

    input_words = [bytes(rng.choices(b"aab", k=rng.randint(1, 30))) for _ in range(100)]
    token_ids, offsets = encode_words(
        TextBlock(pa.array(input_words)), MergeTable.of(tokens)
    )
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(naive_encode, input_words)
    )

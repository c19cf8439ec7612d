"""Test the BPE transducer against tiktoken, and streaming decoding against Python's UTF-8 decoder."""

import base64
import os
import random
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from depotlens.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
    decode_stream,
)
from depotlens.llm.transducer import Transducer
from depotlens.operators.frames import literal_frame
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, documents

SINGLE_BYTE_RANKS = {bytes((byte,)): byte for byte in range(256)}
EDGE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"


def read_ranks(name: str = "byte_bpe_50k") -> dict[bytes, int]:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / f"{name}.tiktoken")
        .read_text()
        .splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_edge_case_texts() -> list[str]:
    generator = TextGenerator(1)
    alphabet = [
        *"abe tH'sll  \n\r\t-=.0123éß日本語📦́  \x85\x1c\0",
        "'ve",
        "    ",
        "ing",
    ]
    texts = [
        "".join(generator.choices(alphabet, k=generator.randrange(60)))
        for _ in range(400)
    ]
    runs = [
        unit * n
        for unit in ("-", " ", "ab", "=-", "0", "\n", "ÃÂ")
        for n in (2, 63, 64, 65, 301)
    ]
    return [
        *texts,
        *runs,
        *EDGE_CASE_TEXTS[1:],
        generator.prose(3000),
        generator.prose(3000, "de"),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_and_round_trip(name):
    ranks = read_ranks(name)
    texts = make_edge_case_texts()
    codec = Codec(ranks)
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))
    assert codec.decode(token_ids[3:], tokens_per_chunk=1).to_pylist() == texts[3:]


def test_pretokenization_matches_tiktoken_across_assigned_unicode_planes():
    # A letter, digit or punctuation mark merges with the next byte unless they are split, so the IDs show every split.
    merges = [bytes((first, second)) for first in b"a1!" for second in range(256)]
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(merges, 256)}
    characters = map(
        chr,
        [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000), 0x10FFFF],
    )
    texts = [
        "".join(f"a{char}\n1{char}\n!{char}\n" for char in block)
        for block in batched(characters, 64)
    ]
    assert Codec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabularies_match_tiktoken_even_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(200)]
    assert Codec(ranks, ".+").encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks, ".+"), texts)
    )


def test_lookahead_does_not_grow_with_input_length():
    transducer = Transducer(read_ranks())
    lookaheads = []
    for n in (1_000, 20_000):
        transducer.encode(pa.array([b"-" * n, b"a" * n, b"the" * n]))
        lookaheads.append(transducer.longest_lookahead)
    assert lookaheads[0] == lookaheads[1] < 200


def test_state_cache_eviction_does_not_change_output():
    ranks = read_ranks()
    pieces = pa.array([word.encode() for word in TextGenerator(2).words(300)])
    small_cache_transducer = Transducer(ranks, most_arcs=10)
    assert (
        small_cache_transducer.encode(pieces)
        == small_cache_transducer.encode(pieces)
        == Transducer(ranks).encode(pieces)
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES), max_size=4)))
def test_decode_stream_matches_one_shot_decode_for_arbitrary_chunks(chunks):
    chunks = list(map(bytes, chunks))
    assert "".join(decode_stream(chunks)) == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_each_character_once_complete():
    assert list(decode_stream([b"a\xf0", b"\x9f\x93", b"\xa6", b"\xc3"])) == [
        "a",
        "",
        "📦",
        "",
        "�",
    ]


def test_documents_round_trip_despite_column_name_collisions(spark):
    vocabulary = Vocabulary.load(spark)
    reference_encoder = make_tiktoken_encoder(read_ranks())
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"token_ids": lit("old"), "both": lit("own")}
    )
    for result_df in (
        decode(encode(docs_df, vocabulary), vocabulary),
        encode_and_decode(docs_df, vocabulary),
    ):
        rows = result_df.select("token_ids", "decoded", "both").collect()
        assert rows == [
            (reference_encoder(text or ""), text or "", "own")
            for text in EDGE_CASE_TEXTS * 2
        ]


def test_decode_handles_null_and_unknown_token_ids(spark):
    tokens_df = literal_frame(
        spark, zip([None, [], [97, None, -1, 999, 0xC3]]), "token_ids array<long>"
    )
    decoded_df = decode(tokens_df, Vocabulary.from_ranks(spark, SINGLE_BYTE_RANKS))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "a" + "�" * 4]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks(spark, {b"a": 0})

"""Test token counts against the tokenizers library, and the prefix scan against a sequential automaton run."""

import json
import os
import random
import tracemalloc
from itertools import batched, product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from depotlens.llm import queries, state_scan, token_counts, token_machines
from depotlens.llm.token_counts import (
    CompiledTokenizer,
    BatchTokenCounter,
    count_tokens,
    read_tokenizer_definition,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.llm.test_byte_bpe import make_edge_case_texts


def read_file(name: str = "byte_bpe_50k") -> dict:
    return json.loads((Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json").read_text())


def reference_token_counts(
    texts: list[str | None], definition: dict | None = None, match_special: bool = True
) -> list[int]:
    tokenizer = Tokenizer.from_str(json.dumps(definition or read_file()))
    tokenizer.encode_special_tokens = not match_special
    return list(
        map(
            len,
            tokenizer.encode_batch_fast(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


def make_tokenizer_definition(merges: list[list[str]]) -> dict:
    """Build a synthetic tokenizer definition from the single-byte tokens and the given merges."""
    definition = read_file()
    vocabulary = [
        *(token for token in definition["model"]["vocab"] if len(token) == 1),
        *map("".join, merges),
    ]
    definition["model"] |= {
        "vocab": {token: rank for rank, token in enumerate(vocabulary)},
        "merges": merges,
    }
    return definition | {"added_tokens": []}


@pytest.fixture(scope="module")
def machines():
    return BatchTokenCounter(**read_tokenizer_definition(read_file()))


class PermutationAutomaton:
    """An automaton whose symbols permute its states, so a chunk's exit state always depends on its entry state."""

    def __init__(self, rng: np.random.Generator):
        self.targets = np.array([rng.permutation(5) for _ in range(3)])
        self.outputs = rng.integers(9, size=(3, 5))

    def advance(self, states, symbols):
        return self.targets[symbols, states], self.outputs[symbols, states]

    def entry_states(self, symbols, boundaries):
        return np.ones((len(boundaries), 5)).nonzero()

    def tidy(self, state):
        return state


@pytest.mark.parametrize("n_chunks", [1, 2, 16, 37])
def test_prefix_scan_matches_sequential_run(monkeypatch, n_chunks):
    monkeypatch.setattr(state_scan, "CHUNKS_PER_SCAN", 16)
    rng = np.random.default_rng(n_chunks)
    automaton = PermutationAutomaton(rng)
    chunks = rng.integers(3, size=(n_chunks, 4))
    trace = [(0, 0)]
    for symbol in chunks.ravel():
        state, output = automaton.advance(trace[-1][0], symbol)
        trace.append((state, trace[-1][1] + output))
    states, totals = zip(*trace[::4], strict=True)
    assert [tuple(actual) for actual in state_scan.prefix_scan(automaton, chunks)] == [
        states[:-1],
        totals,
    ]


@pytest.mark.parametrize("chunk_symbols", [7, 64, 1000])
def test_counts_match_library_regardless_of_chunk_boundaries(machines, chunk_symbols):
    texts = [
        text for text in make_edge_case_texts() if len(text) < 1_000 * chunk_symbols
    ]
    assert machines.count(
        pa.array(texts), chunk_symbols=chunk_symbols
    ).tolist() == reference_token_counts(texts)


def test_pretokenization_matches_library_for_all_short_character_class_sequences(
    machines,
):
    texts = [
        "".join(parts)
        for parts in product(
            ["'", "s", "r", "e", "l", "the", "7", "!", " ", "\n"], repeat=5
        )
    ]
    assert machines.count(
        pa.array(texts), chunk_symbols=2
    ).tolist() == reference_token_counts(texts)


def test_code_point_classification_matches_library(machines):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f"{char}'s" for char in batch) for batch in batched(chars, 64)]
    assert machines.count(pa.array(texts)).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize("seed", range(6))
def test_counts_match_library_with_long_lookahead_merges_and_small_caches(
    monkeypatch, seed
):
    monkeypatch.setattr(token_machines, "MOST_TRANSITIONS", 50)
    monkeypatch.setattr(token_machines, "RECENT_BITS", 5)
    monkeypatch.setattr(state_scan, "CHUNKS_PER_SCAN", 50)
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 9:
            merges.append(pair)
            tokens.append("".join(pair))
    definition = make_tokenizer_definition(merges)
    texts = ["".join(rng.choices(tokens, k=n)) for n in range(40)] + [
        "b" + "a" * 999,
        "ab" * 500,
    ]
    counts = BatchTokenCounter(**read_tokenizer_definition(definition)).count(
        pa.array(texts), chunk_symbols=seed + 1
    )
    assert counts.tolist() == reference_token_counts(texts, definition)


def test_incomplete_contraction_at_end_of_text_splits_into_two_tokens():
    definition = make_tokenizer_definition(
        [["'", "r"], ["'r", "e"], ["'", "l"], ["'l", "l"]]
    )
    texts = ["'r", "e", "we'l", "we'll", "'r ", "", "'re'r"]
    counts = (
        BatchTokenCounter(**read_tokenizer_definition(definition))
        .count(pa.array(texts))
        .tolist()
    )
    assert counts == reference_token_counts(texts, definition) == [2, 1, 4, 3, 3, 0, 3]


@pytest.mark.parametrize("window_bytes", [1, 5, 16])
def test_counts_match_library_regardless_of_window_boundaries(
    machines, monkeypatch, window_bytes
):
    monkeypatch.setattr(token_counts, "WINDOW_BYTES", window_bytes)
    rng = random.Random(window_bytes)
    parts = [
        "we",
        "'re",
        "'ll",
        "'",
        "r",
        " ",
        "  ",
        "\n",
        "42",
        "?!",
        "é",
        "日本",
        "😀",
        "\u3000",
        "<|endoftext|>",
    ]
    texts = [
        "",
        *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(60)),
        "=" * 99,
        "",
        "",
    ]
    assert machines.count(
        pa.array(texts), chunk_symbols=4
    ).tolist() == reference_token_counts(texts)


def test_peak_memory_does_not_grow_with_text_length(machines, monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW_BYTES", 50_000)
    text = pa.array(["They're here. " * 200_000])
    tracemalloc.start()
    try:
        counts = machines.count(text).tolist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts == [4 * 200_000 + 1] and peak_bytes < text.nbytes


@pytest.mark.parametrize("match_special", [True, False])
def test_count_tokens_handles_edge_cases_and_preserves_columns(spark, match_special):
    special_token_texts = [
        "<|endoftext|>",
        "a  <|endoftext|><|endoftext|>'s <|endoftext",
        "<|endoftext|>\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_token_texts,
        "a" + "=" * 300_000,
        "long text, " * 150_000,
    ] * 2
    docs = documents(spark, texts).withColumns({"n_tokens": lit("old"), "held": lit(1)})
    tokenizer = CompiledTokenizer.load(spark)
    result_df = count_tokens(docs, tokenizer, match_special=match_special)
    assert result_df.columns == docs.columns
    assert [
        row.n_tokens for row in result_df.drop("text").orderBy("doc_id").collect()
    ] == reference_token_counts(texts, match_special=match_special)
    assert count_tokens(docs.limit(0), tokenizer).collect() == []
    assert count_tokens(documents(spark, [None]), tokenizer).collect() == [(0, None, 0)]


def test_report_matches_library_on_realistic_corpus(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    counts = reference_token_counts(docs.text.tolist())
    sizes = [len(text.encode()) for text in docs.text]
    expected = zip(
        docs.doc_id, sizes, counts, [count > 1024 for count in counts], strict=True
    )
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="other than plain BPE, a normalizer"):
        read_tokenizer_definition(read_file("word_bpe_49k"))

"""Encode documents to byte-level BPE token ids and decode them back to text. Neither operation shuffles."""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from depotlens.llm.batches import (
    SLICE_BYTES,
    get_binary_buffers,
    map_texts,
    split_by_size,
)
from depotlens.llm.columns import restore_columns, stash_columns, text_or_empty
from depotlens.llm.transducer import Transducer, Utf8StreamDecoder
from depotlens.sources import files

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default vocabulary. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers that the regex module recognizes but Unicode 16.0 does not. Pre-tokenization follows Unicode 16.0
# to match tiktoken, so these code points are treated as unassigned.
AFTER_UNICODE_16 = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 "
    "16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 "
    "1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 "
    "1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
NEWER_CHARACTERS = (
    "["
    + regex.sub(r"(\w+) ?", lambda match: chr(int(match[1], 16)), AFTER_UNICODE_16)
    + "]"
)
_NONCHARACTER = "\uffff"
# The vocabulary is broadcast, so its size is capped.
MAX_TOKENS = 2**20
TOKENS_PER_CHUNK = 512


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast token ranks, which also serve as token ids, and their pre-tokenization pattern."""

    shared: Broadcast

    @classmethod
    def from_ranks(
        cls,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Validate the token ranks and broadcast them."""
        if any(bytes((byte,)) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < MAX_TOKENS for rank in ranks.values()
        ):
            raise ValueError(
                f"ranks must differ and lie between 0 and {MAX_TOKENS - 1}"
            )
        return cls(
            spark.sparkContext.broadcast({"ranks": dict(ranks), "pattern": pattern})
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line, by default from the local TOKENIZER_DIR directory."""
        path = path or files.child_path(
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", DEFAULT_RANKS_FILE
        )
        content = files.read_text(spark, path)
        if content is None:
            raise FileNotFoundError(path)
        lines = filter(None, map(str.split, content.splitlines()))
        return cls.from_ranks(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    Every row is encoded in full, including duplicates. Null or empty text yields no ids, and no string is treated as
    a special token. Merges of equal rank are applied leftmost first.
    """
    broadcast_vocab = vocabulary.shared
    token_ids = map_texts(
        text_or_empty("text"),
        lambda texts: _get_codec(broadcast_vocab).encode(texts),
        "array<int>",
    )
    return docs.withColumn("token_ids", token_ids)


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    tokens_per_chunk: int = TOKENS_PER_CHUNK,
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, streaming each row's tokens in chunks.

    A null or empty array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    broadcast_vocab = vocabulary.shared

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in split_by_size(
                batch.value_lengths().to_numpy(), SLICE_BYTES
            ):
                yield _get_codec(broadcast_vocab).decode(
                    batch[start:stop], tokens_per_chunk
                )

    return encoded_df.withColumn("decoded", decode_udf(coalesce("token_ids", array())))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in one UDF to audit a vocabulary. The ids stay in the worker between the two steps."""
    broadcast_vocab = vocabulary.shared

    def round_trip(texts: pa.Array) -> pa.StructArray:
        token_ids = _get_codec(broadcast_vocab).encode(texts)
        decoded = _get_codec(broadcast_vocab).decode(token_ids, TOKENS_PER_CHUNK)
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    result = map_texts(
        text_or_empty("text"),
        round_trip,
        "struct<token_ids: array<int>, decoded: string>",
    )
    return restore_columns(
        stash_columns(docs, both=result).select("*", "both.*"), "token_ids", "decoded"
    )


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Incrementally decode chunks of token bytes, yielding text as soon as it is unambiguous."""
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.close()


class Codec:
    """Encodes and decodes batches within one process."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._transducer = Transducer(ranks)
        self._pattern = regex.compile(pattern)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        # The trailing null is the sentinel for unknown ids.
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each distinct piece once. A piece in the vocabulary maps to its own id, regardless of the merges."""
        has_newer_chars = pc.match_substring_regex(texts, NEWER_CHARACTERS).to_pylist()
        pieces = pa.array(
            list(map(self._split, texts.to_pylist(), has_newer_chars)),
            pa.list_(pa.string()),
        )
        distinct_pieces = pieces.values.cast(pa.binary()).dictionary_encode()
        exact_match_ids = pc.index_in(distinct_pieces.dictionary, self._tokens)
        singletons = pa.ListArray.from_arrays(
            np.arange(len(exact_match_ids) + 1), exact_match_ids
        )
        encoded = pc.if_else(
            exact_match_ids.is_valid(),
            singletons,
            self._transducer.encode(distinct_pieces.dictionary),
        )
        ids_by_piece = encoded.take(distinct_pieces.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(pieces.offsets), ids_by_piece.values
        )

    def decode(self, rows: pa.ListArray, tokens_per_chunk: int) -> pa.Array:
        """Decode each row's token bytes with a separate streaming decoder."""
        unknown_id = len(self._tokens) - 1
        ids = rows.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, offsets = get_binary_buffers(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        data, texts = data.tobytes(), []
        for row_start, row_stop in pairwise(
            [0, *np.cumsum(rows.value_lengths().to_numpy()).tolist()]
        ):
            chunk_offsets = [
                *offsets[row_start:row_stop:tokens_per_chunk].tolist(),
                offsets[row_stop],
            ]
            texts.append(
                "".join(
                    decode_stream(
                        data[start:stop] for start, stop in pairwise(chunk_offsets)
                    )
                )
            )
        return pa.array(texts, pa.string())

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._pattern.findall(text)
        masked = regex.sub(NEWER_CHARACTERS, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _get_codec(broadcast_vocab: Broadcast) -> Codec:
    """Return the worker's codec, cached in the broadcast value so later tasks reuse the states already built."""
    cache = broadcast_vocab.value
    if "codec" not in cache:
        cache["codec"] = Codec(cache["ranks"], cache["pattern"])
    return cache["codec"]

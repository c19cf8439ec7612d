"""Count document tokens for budgets and length limits, without materializing tokens or shuffling.

The tokenizer is compiled into transducers whose transitions emit counts. Each task splits its texts into short chunks,
builds their state maps and composes them with a prefix scan, so one long text parallelizes as well as many short ones.
"""

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from depotlens.llm.batches import (
    SLICE_BYTES,
    get_binary_buffers,
    map_texts,
    segment_sums,
)
from depotlens.llm.columns import text_or_empty
from depotlens.llm.state_scan import Chunks
from depotlens.llm.token_machines import (
    CLASSES,
    END,
    END_OF_TEXT,
    LAST_OF_PIECE,
    STARTS_BEFORE,
    STARTS_HERE,
    BpeTokenCounter,
    PreTokenizer,
    character_classes,
)
from depotlens.sources import files

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_SYMBOLS = 64
# Bytes of text processed at a time. The window only grows to fit a longer piece (one word or one run of punctuation).
WINDOW_BYTES = 2 * SLICE_BYTES
# Limit the number of merges because they are broadcast.
MOST_MERGES = 2**20
# Tokenizer files map these bytes to the same code points, and all other bytes to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))


@dataclass(frozen=True)
class CompiledTokenizer:
    """A byte-level BPE tokenizer's merges, special tokens and character classes, broadcast to the executors."""

    shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "CompiledTokenizer":
        """Load a ``tokenizers`` JSON file, by default from the local directory set in TOKENIZER_DIR."""
        path = path or files.child_path(
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}",
            DEFAULT_TOKENIZER_FILE,
        )
        content = files.read_text(spark, path)
        if content is None:
            raise FileNotFoundError(path)
        return cls(
            spark.sparkContext.broadcast(
                {"definition": read_tokenizer_definition(json.loads(content))}
            )
        )


def count_tokens(
    docs: DataFrame, tokenizer: CompiledTokenizer, *, match_special: bool = True
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, replacing any existing column of that name.

    No BOS or EOS tokens are added. A special token string counts as one token, or as ordinary text if
    ``match_special`` is false. Merges of equal rank are applied leftmost first. Null or empty text has zero tokens.
    Texts are never truncated, duplicate rows each get a count, and empty input returns no rows.
    """
    tokenizer_broadcast = tokenizer.shared

    def count_batch(texts: pa.Array) -> pa.Array:
        # Cache the counter in the worker's broadcast value so later tasks reuse the compiled transitions.
        worker_cache = tokenizer_broadcast.value
        if "machines" not in worker_cache:
            worker_cache["machines"] = BatchTokenCounter(**worker_cache["definition"])
        return pa.array(worker_cache["machines"].count(texts, match_special))

    return docs.withColumn(
        "n_tokens", map_texts(text_or_empty("text"), count_batch, "long")
    )


def read_tokenizer_definition(config: dict) -> dict:
    """Parse a tokenizer config into ``BatchTokenCounter`` arguments, rejecting settings that would change the counts."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than plain BPE": model.get("type") != "BPE"
        or any(map(model.get, unsupported_options)),
        "a normalizer": config.get("normalizer"),
        "splitting other than byte-level": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a space put before each text": pre_tokenizer.get("add_prefix_space"),
        "special tokens that depend on their neighbours": any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        "bytes without a token": not all(
            chr(code) in model["vocab"] for code in [*_PRINTABLE, *_UNPRINTABLE]
        ),
        f"more than {MOST_MERGES} merges": len(model.get("merges", ())) > MOST_MERGES,
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"cannot compile a tokenizer with {', '.join(errors)}")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(_UNPRINTABLE).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return {
        "merges": merges,
        "specials": [token["content"] for token in added_tokens],
        "classes": character_classes(),
    }


class BatchTokenCounter:
    """Counts tokens for batches of texts within a single process."""

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        specials: list[str],
        classes: np.ndarray,
    ) -> None:
        self._splitter = PreTokenizer()
        self._counter = BpeTokenCounter(
            {pair: rank for rank, pair in enumerate(merges)}
        )
        self._special = "|".join(
            map(re.escape, sorted(specials, key=len, reverse=True))
        )
        self._classes = classes

    def count(
        self,
        texts: pa.Array,
        match_special: bool = True,
        chunk_symbols: int = CHUNK_SYMBOLS,
    ) -> np.ndarray:
        """Return the number of tokens in each text. Chunk size does not affect the result."""
        if not (match_special and self._special):
            return self._count_ordinary(texts, chunk_symbols)
        parts = pc.split_pattern_regex(texts, self._special)
        return (
            segment_sums(
                self._count_ordinary(parts.values, chunk_symbols) + 1,
                parts.offsets.to_numpy(),
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array, width: int) -> np.ndarray:
        """Count tokens in windows aligned to piece boundaries, where both transducers can restart from state 0."""
        data, offsets = get_binary_buffers(texts)
        counts = np.zeros(len(texts), np.int64)
        start = 0
        window_size = WINDOW_BYTES
        while start < len(data):
            stop = min(start + window_size, len(data))
            while stop < len(data) and not _starts_character(data[stop]):
                stop += 1
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, stop)
            window = data[start:stop]
            window_offsets = offsets[first : last + 1].clip(start, stop) - start
            piece_ends = self._piece_ends(window, window_offsets, width)
            # Defer the last two pieces: later bytes may extend the last one or merge both into a contraction.
            piece_ends = piece_ends if stop == len(data) else piece_ends[:-2]
            if not len(piece_ends):
                window_size *= 2
                continue
            symbols = window[: piece_ends[-1]].astype(np.uint16)
            symbols[piece_ends - 1] += LAST_OF_PIECE
            chunks = Chunks.cut(
                symbols, window_offsets.clip(max=len(symbols)), width, END_OF_TEXT
            )
            counts[first:last] += chunks.totals(self._counter)
            start = start + len(symbols)
            window_size = WINDOW_BYTES
        return counts

    def _piece_ends(
        self, data: np.ndarray, offsets: np.ndarray, width: int
    ) -> np.ndarray:
        """Pre-tokenize the texts and return the exclusive end byte offset of each piece."""
        char_offsets = np.flatnonzero(_starts_character(data))
        classes = self._classes[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        chunks = Chunks.cut(
            classes, np.searchsorted(char_offsets, offsets), width, CLASSES.index(END)
        )
        flags, next_flags = chunks.outputs(self._splitter)
        starts_piece = (flags & STARTS_HERE) | (next_flags & STARTS_BEFORE)
        return np.append(char_offsets[starts_piece > 0][1:], len(data))


def _starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80

"""URL allow/block filtering by host and path, using longest-match lookup in a broadcast trie."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, regexp_extract

from depotlens.llm.batches import map_texts
from depotlens.llm.columns import (
    ascii_lower,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from depotlens.operators.frames import materialize

ALLOW, BLOCK = "allow", "block"
# Approximate limit on total rule characters per broadcast trie. Larger rule lists are chunked, with one pass per chunk.
CHARACTERS_PER_TRIE = 2 * 1024**2

# The trie is nested dicts keyed by host labels (top-level domain first), then path segments. These sentinel keys mark
# a host's path subtree and the rules ending at a node. The slash prevents collisions with any label or segment.
_PATHS, _ENDS = "/paths", "/ends"
# Match schema, with fields in order of precedence.
_MATCH = pa.struct(
    {
        "length": pa.int32(),
        "host": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_MATCH_TYPE = "struct<length: int, host: int, verdict: string, rule: string>"


class UrlRule(NamedTuple):
    """A rule matching URLs by host (including subdomains) and path prefix. An empty host matches every host."""

    verdict: str
    host: str
    path: str = ""


def evaluate_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each ``url``, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule takes
    precedence, with ties broken by longer host, then block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    matched = stash_columns(
        pages, host=ascii_lower(host), path=path, match=lit(None).cast(_MATCH_TYPE)
    )
    for i, chunk in enumerate(_chunk_rules(rules)):
        match = _lookup_in_trie(
            pages.sparkSession.sparkContext.broadcast(build_trie(chunk))
        )
        matched = (materialize(matched) if i else matched).withColumn(
            "match", greatest("match", match)
        )
    verdict = coalesce("match.verdict", lit(_validate_verdict(default)))
    evaluated = matched.withColumns({"rule": col("match.rule"), "verdict": verdict})
    return restore_columns(evaluated, "host", "path", "rule", "verdict")


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Index rules by reversed host labels and complete path segments. The final segment is stored as a prefix."""
    trie = {}
    for verdict, host, path in rules:
        host = host.encode().lower().decode()
        if "/" in host or path[:1] not in ("", "/"):
            raise ValueError(f"{host!r} and {path!r} are not a host and a path")
        *segments, prefix = path.split("/")
        node = trie
        for key in (
            *reversed(host.split(".") if host else []),
            _PATHS,
            *segments,
            _ENDS,
            len(prefix),
        ):
            node = node.setdefault(key, {})
        entry = (len(host + path), len(host), _validate_verdict(verdict), host + path)
        node[prefix] = max(entry, node.get(prefix, entry))
    return trie


def longest_match(trie: dict, address: str) -> tuple[int, int, str, str] | None:
    """Return the best match for a host + path string as (rule length, host length, verdict, rule), or None."""
    host, *segments = address.split("/")
    matches = (
        by_prefix[segment[:length]]
        for host_node in _walk_trie(trie, reversed(host.split(".")))
        if _PATHS in host_node
        for path_node, segment in zip(
            _walk_trie(host_node[_PATHS], ["", *segments]), ["", *segments]
        )
        for length, by_prefix in path_node.get(_ENDS, {}).items()
        if segment[:length] in by_prefix
    )
    return max(matches, default=None)


def _chunk_rules(rules: Iterable[UrlRule]) -> Iterator[list[UrlRule]]:
    chunk, n_characters = [], 0
    for rule in rules:
        if n_characters >= CHARACTERS_PER_TRIE:
            yield chunk
            chunk, n_characters = [], 0
        chunk.append(rule)
        n_characters += sum(map(len, rule))
    yield chunk


def _lookup_in_trie(trie: Broadcast) -> Column:
    def match_batch(addresses: pa.Array) -> pa.StructArray:
        return pa.array(
            [longest_match(trie.value, address) for address in addresses.to_pylist()],
            _MATCH,
        )

    return map_texts(concat("host", "path"), match_batch, _MATCH_TYPE)


def _walk_trie(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    yield node
    for key in keys:
        if key not in node:
            return
        yield (node := node[key])


def _validate_verdict(verdict: str) -> str:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
    return verdict

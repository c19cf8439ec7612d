"""Test periodic run detection against a brute-force search of every start and period. All texts are synthetic."""

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from depotlens.llm import periodic_runs
from depotlens.llm.periodic_runs import find_runs, scan_lags, find_candidate_segments
from depotlens.llm.queries import read_documents, run_report
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, documents


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    word_ids = pd.factorize(pd.Series([repr(word) for word in words], dtype=object))[0]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, stop in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= max(min_words, 2 * period)
        ].tolist():
            periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_report(words: list[str]) -> tuple:
    runs = expected_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    collapsed_words = [
        word for i, word in enumerate(words) if i not in dropped_positions
    ]
    texts = [
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(collapsed_words),
    ]
    metrics = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    return (
        len(runs),
        *metrics,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def scan_runs(word_ids: list[int], min_words: int) -> list[tuple]:
    word_ids = np.unique(np.array(word_ids, np.int64), return_inverse=True)[1]
    segments = find_candidate_segments(
        word_ids, np.array([0, len(word_ids)]), min_words
    )
    return list(map(tuple, scan_lags(word_ids, segments, min_words).tolist()))


def fibonacci_words(n: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < n:
        previous, current = current, current + previous
    return current[:n]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 6), max_size=7), st.integers(1, 4)),
        max_size=8,
    ),
    st.integers(2, 12),
)
def test_every_run_is_found_once_with_its_smallest_period(parts, min_words):
    word_ids = [word for pattern, n_repeats in parts for word in pattern * n_repeats]
    assert scan_runs(word_ids, min_words) == expected_runs(word_ids, min_words)


def test_segments_are_split_until_no_singleton_words_remain():
    word_ids = np.array([9, 1, 2, 1, 2, 8, 7, 9, 8, 3, 3, 3, 4, 4])
    assert find_candidate_segments(word_ids, np.array([0, 12, 14]), 3).tolist() == [
        [1, 5],
        [9, 12],
    ]


def test_splitting_converges_when_each_split_creates_a_new_singleton():
    chain = [word for i in range(2, 50_000) for word in (i + 1, i)]
    word_ids = np.array(chain + [0, 1] * 6)
    assert find_candidate_segments(
        word_ids, np.array([0, len(word_ids)]), 12
    ).tolist() == [[len(chain), len(word_ids)]]


def test_finds_long_runs_regardless_of_period(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PROBES_PER_STEP", 50_000)
    assert scan_runs([0] * 100_000, 12) == [(0, 100_000, 1)]
    assert scan_runs([-1, *range(70_000), *range(70_000), 0, -2], 12) == [
        (1, 140_001, 70_000)
    ]


def test_collapsing_preserves_first_period_and_whitespace(spark):
    text = "Title\n\n" + "go on  now\n" * 4 + "go home.\n"
    docs = documents(spark, [text, "no " * 11, None]).withColumns(
        {"runs": lit(0), "found": lit("own")}
    )
    assert [row[2:] for row in find_runs(docs).collect()] == [
        ("own", [(1, 13, 3)], "Title\n\ngo on  now home.\n"),
        ("own", [], "no " * 11),
        ("own", [], ""),
    ]
    assert find_runs(docs, min_words=11).collect()[1].collapsed == "no "
    assert run_report(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two words"):
        find_runs(docs, min_words=1)


def test_report_matches_plain_python_on_edge_cases(spark):
    generator = TextGenerator(1)
    thue_morse = ["ab"[number.bit_count() % 2] for number in range(2_500)]
    nested = ("x " * 12 + "y ") * 3
    tied = "a b " * 6 + "stop " + "c " * 12
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(fibonacci_words(900)),
        "\t".join(thue_morse),
        nested,
        tied,
        "Ab ab " * 20,
    ]
    texts += [
        f"{generator.prose(50)} {(generator.prose(n) + chr(11)) * k}"
        for n in (1, 5, 6, 400)
        for k in (1, 2, 13)
    ]
    actual = run_report(documents(spark, texts * 2)).orderBy("doc_id").collect()
    assert [row[1:] for row in actual] == [
        expected_report(tokenize_on_whitespace(text)) for text in texts
    ] * 2


def test_report_matches_plain_python_on_realistic_corpus(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    expected = [
        (doc.doc_id, *expected_report(tokenize_on_whitespace(doc.text)))
        for doc in docs.collect()
    ]
    assert sorted(run_report(docs).collect()) == sorted(expected) and any(
        row[1] for row in expected
    )

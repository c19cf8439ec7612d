"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from depotlens.llm import bloom
from depotlens.llm.batches import ALPHANUMERIC, Words
from depotlens.llm.decontamination import Winnowing, drop_contaminated, find_overlap
from depotlens.operators.frames import literal_frame
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, documents

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_report(doc_id: int, text: str | None, items: list[str | None]) -> tuple:
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(len(item_words), 10)
        windows = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in windows:
                matched_positions.update(range(i, i + width))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    ("gram_words", "filter_cells"), [(6, 2**22), (2, 1), (10, 2**22)]
)
def test_finds_all_shared_windows_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, gram_words, filter_cells
):
    monkeypatch.setattr(bloom, "MOST_CELLS", filter_cells)
    generator = TextGenerator(1)
    items = [generator.prose(n) for n in (9, 10, 11, 30, 60)] + [
        " ".join(generator.choices("ab", k=40))
    ]
    texts = (
        EDGE_CASE_TEXTS
        + items
        + [" ".join(generator.choices("ab", k=200)) for _ in range(5)]
    )
    for _ in range(80):
        words = generator.choice(items).split()
        start = generator.randrange(len(words) - 8)
        passage = "--".join(words[start : start + generator.randint(8, 25)]).upper()
        texts.append(
            f"{generator.prose(generator.randrange(20))} {passage} {generator.prose(generator.randrange(20))}"
        )
    texts += [" ".join(texts[-30:]), texts[-1]]
    items += [None, "...", "One", "two, words", "again " * 12, items[3], "ÉA İ"]
    benchmark_df = literal_frame(spark, enumerate(items), ITEMS_SCHEMA)
    overlap = find_overlap(
        documents(spark, texts), benchmark_df, Winnowing(10, gram_words)
    )
    expected = [
        expected_report(doc_id, text, items) for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, overlap.report().collect())) == expected


def test_winnowing_has_expected_fingerprint_density_and_max_gap():
    words = Words.split(pa.array([TextGenerator(2).prose(20_000)]), ALPHANUMERIC)
    positions, _ = Winnowing(window_words=10, gram_words=6).select(words)
    assert (
        len(positions) / 20_000 == pytest.approx(2 / 6, abs=0.01)
        and max(positions[1:] - positions[:-1]) <= 5
    )


def test_spans_are_maximal_with_null_and_duplicate_ids(spark):
    item = " ".join(f"w{i}" for i in range(30))
    text = f"x y {item} z {item[:40]}"
    docs_df = literal_frame(
        spark, [(None, text), (1, text), (1, "clean")], "doc_id long, text string"
    )
    overlap = find_overlap(
        docs_df, literal_frame(spark, [(None, item)] * 2, ITEMS_SCHEMA)
    )
    assert set(collect_sorted_rows(overlap.spans())) == {
        (doc_id, None, *span) for doc_id in (None, 1) for span in ((2, 32), (33, 45))
    }
    assert sorted(row.n_hit for row in overlap.report().collect()) == [0, 42, 42]


@pytest.mark.usefixtures("as_if_large")
def test_drop_contaminated_preserves_clean_rows_despite_column_name_collisions(spark):
    docs_df = documents(
        spark, ["a leaked answer", None, "", "clean", "clean"]
    ).withColumn("text_key", lit(1))
    clean_df = drop_contaminated(
        docs_df, literal_frame(spark, [(0, "Leaked answer!")], ITEMS_SCHEMA)
    )
    assert sorted(clean_df.collect()) == docs_df.collect()[1:]
    assert (
        drop_contaminated(docs_df, literal_frame(spark, [], ITEMS_SCHEMA)).count() == 5
    )

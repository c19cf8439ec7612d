"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, size

from depotlens.llm import near_duplicates
from depotlens.llm.batches import get_binary_buffers
from depotlens.llm.components import connected_components
from depotlens.llm.minhash import MinHash
from depotlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from depotlens.llm.tiles import deal_tiles
from depotlens.operators.frames import literal_frame
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, documents


def expected_groups(texts: list[str | None], shingle_size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if root == high else root for root in component_ids]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(component_ids)
    ]


def collect_duplicate_groups(spark, texts, method, **options) -> list[tuple]:
    return sorted(
        row[:4]
        for row in near_duplicate_groups(
            documents(spark, texts), method, **options
        ).collect()
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_with_small_blocks(spark):
    generator = TextGenerator(1)
    base = generator.prose(150)
    passage = generator.prose(70)
    texts = [generator.edited(base, generator.randint(1, 6)) for _ in range(120)] + [
        base.upper()
    ] * 60
    texts += [
        f"{passage} {generator.prose(generator.randint(2, 30))}" for _ in range(40)
    ]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 300, 10)]
    texts += [
        make_numbered_words(900, 983),
        make_numbered_words(900, 1003),
        make_numbered_words(2000, 2082),
        make_numbered_words(2000, 2103),
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.shuffle(texts)
    assert collect_duplicate_groups(
        spark, texts, MinHash(shingle_words=4), block_size=4
    ) == expected_groups(texts, 4)


@pytest.mark.parametrize("sweeps", [[(True, None)], [(True, 1), (True, None)]])
def test_final_pass_finds_all_edges_missed_by_earlier_passes(
    spark, monkeypatch, sweeps
):
    monkeypatch.setattr(
        near_duplicates,
        "_SWEEPS",
        [near_duplicates._ComparisonPass(*pass_args) for pass_args in sweeps],
    )
    generator = TextGenerator(2)
    texts = [
        generator.edited(make_numbered_words(0, 200), generator.randint(1, 4))
        for _ in range(60)
    ]
    texts += [
        make_numbered_words(start + shift, start + shift + 200)
        for start in range(1000, 1200, 20)
        for shift in (0, 1)
    ]
    assert collect_duplicate_groups(
        spark, texts, MinHash(), block_size=1
    ) == expected_groups(texts, 5)


def test_templated_pages_are_grouped_correctly_at_linear_cost(spark, monkeypatch):
    def deal_tiles_spy(*args):
        tiles = deal_tiles(*args)
        member_counts[-1] += tiles.agg(F.sum(size("members"))).first()[0] or 0
        return tiles

    monkeypatch.setattr(near_duplicates, "deal_tiles", deal_tiles_spy)
    member_counts = []
    template = make_numbered_words(0, 104)
    for n_pages in (80, 320):
        # Each page has a near-duplicate, so it has no unique shingles. The last two match on the template alone.
        pages = [
            f"{template} {make_numbered_words(1000 * page, 1000 * page + 16)}"
            for page in range(1, n_pages)
        ]
        texts = [*pages, *[f"{page} again" for page in pages]]
        texts += [
            f"{template} {make_numbered_words(-100 * page, -100 * page + 11)}"
            for page in (1, 2)
        ]
        member_counts.append(0)
        groups = collect_duplicate_groups(spark, texts, MinHash(), block_size=1)
        assert (
            groups == expected_groups(texts, 5)
            and sum(group[-1] for group in groups) == n_pages
        )
    assert member_counts[1] < 5 * member_counts[0]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    minhash = MinHash(shingle_words=1)
    texts = [
        make_numbered_words(100 * pair + shift, 100 * pair + shift + 45)
        for pair in range(500)
        for shift in (0, 5, 25)
    ]
    signatures = get_binary_buffers(minhash.sketch(pa.array(texts)).field("signature"))[
        0
    ].reshape(len(texts), -1)
    base_ids = np.arange(0, len(texts), 3)
    similar_pairs, dissimilar_pairs = (
        np.column_stack([base_ids, base_ids + offset]) for offset in (1, 2)
    )
    pairs, matches = minhash.surviving(signatures, similar_pairs)
    assert len(pairs) == 500 and matches.mean() / minhash.n_values == pytest.approx(
        0.8, abs=0.01
    )
    assert matches.std() == pytest.approx(
        (minhash.n_values * 0.8 * 0.2) ** 0.5, rel=0.15
    )
    assert len(minhash.surviving(signatures, dissimilar_pairs)[0]) == 0
    batch, min_matches = minhash.pruning_bounds[1]
    assert (
        (signatures[base_ids] == signatures[base_ids + 2])[:, : batch.stop].sum(axis=1)
        < min_matches
    ).mean() > 0.9


def test_higher_miss_probability_prunes_earlier():
    strict, loose = (
        MinHash(miss_probability=probability).pruning_bounds
        for probability in (1e-9, 1e-2)
    )
    assert all(
        low < high < 0.8 * batch.stop
        for (batch, low), (_, high) in zip(strict, loose, strict=True)
    )


def test_deduplication_keeps_one_row_per_group_and_all_ungrouped_rows(spark):
    text = make_numbered_words(0, 100)
    other_text = make_numbered_words(500, 600)
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (5, other_text),
        (None, text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs = literal_frame(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(
        {
            name: create_map(lit(1), lit(name))
            for name in ("kept", "repeat", "text_hash")
        }
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(repr(row[:2]) for row in deduplicated_df.collect()) == sorted(
        map(repr, [rows[0], *rows[3:]])
    )


def test_supports_string_ids(spark):
    rows = [
        ("b", make_numbered_words(0, 100)),
        ("a", make_numbered_words(0, 101)),
        ("c", "other"),
    ]
    assert (
        sorted(
            drop_near_duplicates(
                literal_frame(spark, rows, "doc_id string, text string")
            ).collect()
        )
        == rows[1:]
    )


def test_connected_components_are_merged_across_tasks(spark):
    nodes = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(nodes, nodes[1:], strict=False),
        *[(100, leaf) for leaf in range(101, 120)],
        (200, 200),
    ]
    roots = connected_components(
        literal_frame(spark, sorted(edges) * 2, "a long, b long"), links_per_task=5
    )
    assert dict(roots.collect()) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 120), 100
    )

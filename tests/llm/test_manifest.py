"""Test manifests, Merkle proofs and proof verification against in-memory hashlib trees. All rows are synthetic."""

import hashlib
from collections import Counter
from dataclasses import replace
from itertools import batched, groupby

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    greatest,
    lit,
    overlay,
    regexp_replace,
    sha2,
    spark_partition_id,
    transform,
)

from depotlens.llm.hash_trees import Forest, fold
from depotlens.llm.manifest import (
    Manifest,
    ManifestLayout,
    build_manifest,
    matches_root,
    find_missing_rows,
    replace_rows,
    verify_rows,
)
from depotlens.llm.queries import copy_audit
from depotlens.llm.ranks import with_rank
from depotlens.llm.sha_states import INITIAL_STATE, resume_hashing
from depotlens.operators.frames import literal_frame
from depotlens.session import temporary_settings
from tests.llm.made_up import EDGE_CASE_TEXTS

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each input node's proof path, as (left, right) sibling hashes per level."""
    paths = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fan_out))
        for position, path in enumerate(paths):
            group_index, slot = divmod(position // fan_out ** len(path), fan_out)
            path.append(
                (
                    "".join(sibling_groups[group_index][:slot]),
                    "".join(sibling_groups[group_index][slot + 1 :]),
                )
            )
        nodes = [digest(*siblings) for siblings in sibling_groups]
    return nodes[0], paths


def expected_audit(
    rows: list[tuple], copy_row=lambda row: row, fan_out: int = 8
) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_merkle_tree(list(map(leaf, group)), fan_out) for group in groups]
    (root, upper_paths), audit_rows = (
        build_merkle_tree([subroot for subroot, _ in trees], fan_out),
        [],
    )
    for group, (subroot, paths), upper_path in zip(
        groups, trees, upper_paths, strict=True
    ):
        for row, path in zip(group, paths, strict=True):
            computed_hash = leaf(copy_row(row))
            for left, right in path + upper_path:
                computed_hash = digest(left, computed_hash, right)
            proof_digest = digest(*map("".join, path + upper_path))
            audit_rows.append(
                (
                    row[0],
                    leaf(row),
                    subroot,
                    root,
                    proof_digest,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return audit_rows


def test_resuming_from_midstate_matches_full_message_digest():
    blocks = np.random.default_rng(0).integers(256, size=(15, 64), dtype=np.uint8)
    counts = np.arange(6)
    offsets = np.cumsum(counts) - counts
    digests, midstates = resume_hashing(
        np.tile(INITIAL_STATE, (6, 1)), 0, blocks, offsets, counts
    )
    expected = [
        hashlib.sha256(blocks[offset : offset + n].tobytes()).hexdigest()
        for n, offset in enumerate(offsets)
    ]
    assert [hex_digest.tobytes().decode() for hex_digest in digests] == expected
    slots = np.arange(5)
    assert {
        hex_digest.tobytes().decode()
        for hex_digest in resume_hashing(
            midstates[10:], slots, blocks, 10 + slots, 5 - slots
        )[0]
    } == {expected[-1]}


@pytest.mark.usefixtures("as_if_large")
def test_audit_matches_in_memory_merkle_trees(spark):
    group_sizes = {
        "en": 65,
        None: 9,
        "": 8,
        "-": 1,
        "é": 64,
        "Ａ": 2,
        "😀": 1,
        "z": 7,
        "Z": 17,
        "de": 1,
    }
    languages = [
        language for language, size in group_sizes.items() for _ in range(size)
    ]
    rows = [
        (
            97 * i % 211 - 20,
            [None, "", "web"][i % 3],
            language,
            i or None,
            EDGE_CASE_TEXTS[i % 13],
        )
        for i, language in enumerate(languages)
    ]

    def copy_with_changes(row: tuple) -> tuple:
        return (*row[:4], "changed") if row[0] % 4 == 0 else row

    original_df = literal_frame(spark, rows, DOCS_SCHEMA).withColumns(
        {name: lit(0) for name in ("leaf", "tree", "key")}
    )
    actual = copy_audit(
        original_df.repartition(5),
        literal_frame(spark, map(copy_with_changes, rows), DOCS_SCHEMA),
    ).collect()
    assert sorted(actual) == sorted(expected_audit(rows, copy_with_changes))


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    rows = [(1, None, None, None, None)]
    docs_df = literal_frame(spark, rows, DOCS_SCHEMA)
    assert copy_audit(docs_df, docs_df).collect() == [
        (1, *[digest("1:1----")] * 3, digest(), digest("1:1----"), True)
    ]
    empty_manifest = build_manifest(docs_df.limit(0))
    assert (
        empty_manifest.root is None
        and verify_rows(docs_df.limit(0), empty_manifest).collect() == []
    )
    assert verify_rows(docs_df, empty_manifest).collect() == [(1, *[None] * 5, False)]
    assert replace_rows(docs_df.limit(0), empty_manifest).root is None


def test_saved_manifest_detects_changed_added_and_missing_rows_with_duplicate_and_null_keys(
    spark, tmp_path
):
    rows = [(7, "s", "en", 1, "same")] * 20 + [
        (7, "s", "de", 1, "other"),
        (None, "s", "en", 1, "a"),
    ]
    rows += [(doc_id, "s", "en", 1, "text") for doc_id in range(5)]
    build_manifest(
        literal_frame(spark, rows, DOCS_SCHEMA), ManifestLayout(fan_out=3)
    ).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    assert manifest.root == expected_audit(rows, fan_out=3)[0][3]

    changed = (4, "s", "fr", 1, "text")
    added = (99, "s", "en", 1, "text")
    copy_df = literal_frame(spark, [*rows[2:-1], changed, added], DOCS_SCHEMA)
    actual = Counter(
        (row.doc_id, row.leaf, row.verified)
        for row in verify_rows(copy_df, manifest).collect()
    )
    unchanged = [(row[0], leaf(row), True) for row in rows[2:-1]]
    assert actual == Counter(
        [*unchanged, (4, leaf(rows[-1]), False), (99, None, False)]
    )
    assert sorted(find_missing_rows(copy_df, manifest).collect()) == [
        (4, leaf(rows[-1]), 1),
        (7, leaf(rows[0]), 2),
    ]
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))


def test_root_check_detects_row_deleted_from_both_copy_and_manifest(spark):
    def manifest_with_leaves(leaves_df) -> Manifest:
        return replace(manifest, groups=replace(manifest.groups, leaves=leaves_df))

    docs_df = literal_frame(
        spark, [(key, "s", None, 1, "text") for key in (None, 1, 1, 2)], DOCS_SCHEMA
    )
    manifest = build_manifest(docs_df)
    leaves_df = manifest.groups.leaves
    root = manifest.root
    tampered_manifest = manifest_with_leaves(leaves_df.where("key IS DISTINCT FROM 2"))
    assert find_missing_rows(
        docs_df.where("doc_id IS DISTINCT FROM 2"), tampered_manifest
    ).isEmpty()
    assert matches_root(manifest, root) and not matches_root(tampered_manifest, root)
    assert matches_root(manifest_with_leaves(leaves_df.limit(0)), None)
    # Deliberately corrupted leaves.
    for name, value in (("tree", None), ("digest", None), ("digest", "short")):
        assert not matches_root(
            manifest_with_leaves(
                leaves_df.union(leaves_df.withColumn(name, lit(value)))
            ),
            root,
        )


def test_fold_uses_midstates_and_ignores_left_sibling_hashes(spark):
    docs_df = literal_frame(
        spark, [(f"id{i}", "all") for i in range(20)], "`the.id` string, part string"
    )
    verified_df = verify_rows(
        docs_df,
        build_manifest(docs_df, ManifestLayout(["the.id", "part"], "the.id", "part")),
    )
    zeroed_left = transform(
        "proof",
        lambda step: step.withField("left", regexp_replace(step["left"], ".", "0")),
    )
    zeroed_midstate = transform(
        "proof", lambda step: step.withField("midstate", lit(bytes(32)))
    )
    root_checks = [
        fold(col("leaf"), proof) == col("root")
        for proof in (zeroed_left, zeroed_midstate)
    ]
    assert verified_df.select(*root_checks).collect() == [(True, False)] * 20


@pytest.mark.usefixtures("as_if_large")
def test_replace_rows_matches_root_and_proofs_of_full_rebuild(spark):
    languages = ["en"] * 20 + [None] * 4 + ["de", "fr", "fr", ""]
    rows = [
        (i or None, "s", language, 1, "text") for i, language in enumerate(languages)
    ]
    old_manifest = build_manifest(
        literal_frame(spark, rows, DOCS_SCHEMA), ManifestLayout(fan_out=3)
    )
    new_texts = {
        0: "a",
        4: None,
        5: "",
        11: "text",
        19: "long " * 200_000,
        23: "b",
        24: "c",
    }
    updated_rows = [(*row[:4], new_texts.get(i, row[4])) for i, row in enumerate(rows)]
    updates_df = literal_frame(
        spark, [updated_rows[i] for i in [*new_texts, 4, 4]], DOCS_SCHEMA
    )
    new_manifest = replace_rows(
        updates_df.withColumns(
            {name: lit(0) for name in ("name", "digest", "position")}
        ),
        old_manifest,
    )

    siblings = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    result_df = verify_rows(
        literal_frame(spark, updated_rows, DOCS_SCHEMA), new_manifest
    ).withColumn("proof", sha2(siblings, 256))
    assert Counter(result_df.collect()) == Counter(
        expected_audit(updated_rows, fan_out=3)
    )
    assert (
        new_manifest.root
        != old_manifest.root
        == old_manifest.crown.tops().first().digest
    )


def test_replace_rows_requires_one_to_one_match_with_existing_leaves(spark):
    rows = [
        (1, "s", "en", 1, "a"),
        (2, "s", "en", 1, "b"),
        (2, "s", "en", 1, "c"),
        (3, "s", "en", 1, "d"),
    ]
    manifest = build_manifest(literal_frame(spark, rows, DOCS_SCHEMA))
    moved = (1, "s", "de", 1, "a")
    added = (9, "s", "en", 1, "a")
    conflicting = (3, "s", "en", 1, "e")
    with pytest.raises(ValueError, match="4 keys, such as 1,"):
        replace_rows(
            literal_frame(
                spark,
                [rows[0], moved, added, rows[1], rows[3], conflicting],
                DOCS_SCHEMA,
            ),
            manifest,
        )
    assert (
        replace_rows(literal_frame(spark, [], DOCS_SCHEMA), manifest).root
        == manifest.root
    )


def test_replacing_leaf_does_not_rehash_left_siblings(spark):
    digests = [digest(str(i)) for i in range(5)]
    node_schema = "tree string, position long, width long, digest string"
    forest = Forest.grow(
        literal_frame(
            spark,
            [("t", i, 5, leaf_hash) for i, leaf_hash in enumerate(digests)],
            node_schema,
        ),
        8,
    )
    zeroed_parents_df = forest.parents.withColumn(
        "children", overlay("children", lit("0" * 128), 1)
    )
    updated_forest = Forest(forest.leaves, zeroed_parents_df, 1, 8).with_replaced(
        literal_frame(spark, [("t", 2, 5, digest())], node_schema)
    )
    assert updated_forest.tops().collect() == [
        ("t", digest(*digests[:2], digest(), *digests[3:]))
    ]


def test_ranking_spreads_skewed_group_of_tied_rows_across_partitions(spark):
    skewed_df = spark.range(3_000).select(
        (col("id") % 10 == 0).alias("rare"), greatest("id", lit(2_000)).alias("n")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_pdf = (
            with_rank(skewed_df, "rare", ["n"])
            .withColumn("task", spark_partition_id())
            .where("NOT rare")
            .toPandas()
        )
    assert sorted(ranked_pdf["rank"]) == list(range(2_700)) and set(
        ranked_pdf.group_size
    ) == {2_700}
    assert (
        ranked_pdf.sort_values("rank").n.is_monotonic_increasing
        and ranked_pdf[ranked_pdf.n == 2_000].task.nunique() > 1
    )

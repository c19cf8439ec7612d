"""A Merkle manifest of a dataset: one digest that commits to every row, and a short inclusion proof for each.

The rows of each group, such as a language, are the leaves of one tree, whose root is the group's *subroot*. The
subroots are the leaves of a top-level tree, which gives the manifest's *root*. With a trusted root, any copy or subset
of the dataset can be verified row by row. Texts are hashed map-side, so only digests are shuffled, and no task has to
hold an entire group.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from depotlens.llm.hash_trees import Forest, fold
from depotlens.llm.ranks import with_rank
from depotlens.operators.frames import (
    column,
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from depotlens.operators.joins import join_lookup
from depotlens.sources import files
from depotlens.sources.scratch import scratch_scope

_METADATA_FILE = "manifest.json"
_FORESTS = ("groups", "crown")
_TABLES = ("leaves", "parents")


@dataclass(frozen=True)
class ManifestLayout:
    """The ordered ``fields`` hashed into each leaf, including the ``group`` column and the leaves' sort ``key``."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fan_out: int = 8

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not {self.key, self.group} <= set(self.fields):
            raise ValueError(
                "a parent needs room for two children, and the fields must include the key and the group"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``<UTF-8 length>:<text>``, or as ``-`` if null."""
        return sha2(concat(*map(_length_prefix_field, self.fields)), 256)

    def nodes(self, df: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``digest`` and ``tree`` name. Tree names preserve the groups' sort order."""
        tree = coalesce(concat(lit(":"), column(self.group).cast("string")), lit("-"))
        return df.select(
            tree.alias("tree"),
            column(self.key).alias("key"),
            self.leaf().alias("digest"),
        )


@dataclass(frozen=True)
class Manifest:
    """Per-group trees (``groups``), the tree over their subroots (``crown``), and its ``root`` (None if empty)."""

    layout: ManifestLayout
    groups: Forest
    crown: Forest
    root: str | None

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. Metadata is written last, so a partial write cannot be loaded."""
        forests = {name: getattr(self, name) for name in _FORESTS}
        for name, forest in forests.items():
            for table in _TABLES:
                getattr(forest, table).write.parquet(
                    files.child_path(folder, f"{name}_{table}")
                )
        heights = {name: forest.height for name, forest in forests.items()}
        metadata = json.dumps(
            {"root": self.root, "layout": asdict(self.layout), "heights": heights}
        )
        files.write_text(
            self.groups.leaves.sparkSession,
            files.child_path(folder, _METADATA_FILE),
            metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        text = files.read_text(spark, files.child_path(folder, _METADATA_FILE))
        if text is None:
            raise FileNotFoundError(f"{folder} holds no complete manifest")
        metadata = json.loads(text)
        layout = ManifestLayout(**metadata["layout"])

        def load_forest(name: str) -> Forest:
            tables = [
                spark.read.parquet(files.child_path(folder, f"{name}_{table}"))
                for table in _TABLES
            ]
            return Forest(*tables, metadata["heights"][name], layout.fan_out)

        return cls(layout, *map(load_forest, _FORESTS), metadata["root"])


def build_manifest(
    df: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash every row in full and build the Merkle trees. Groups are sorted bytewise as strings, nulls first.

    Null keys sort first within a group. Ties on the key are broken by digest, and each duplicate row gets its own
    leaf, so the root is independent of row order and partitioning. Null and empty fields hash differently, and
    columns not in ``layout.fields`` are ignored.
    """
    return _build_from_leaves(layout.nodes(df), layout)


def replace_rows(df: DataFrame, manifest: Manifest) -> Manifest:
    """Return an incrementally updated manifest, given only the new versions of corrected or redacted rows.

    The result equals ``build_manifest`` on the full updated dataset, but no other text is read and only the ancestors
    of changed leaves are rehashed. The input manifest is not modified. Each row replaces the leaf with the same group
    and key, using null-safe equality. Identical rows are deduplicated, and empty input is a no-op.

    Raises ``ValueError`` if a (group, key) pair does not match exactly one leaf or has conflicting input rows. Adding,
    removing or moving a row shifts the subsequent leaves and requires a full rebuild.
    """
    layout = manifest.layout
    join_key = concat(_length_prefix_field("tree"), _length_prefix_field("key")).alias(
        "name"
    )
    digest_bounds = F.min("digest").alias("digest"), F.max("digest").alias("other")
    input_leaves = materialize(
        layout.nodes(df).groupBy(join_key, "tree", "key").agg(*digest_bounds)
    )
    recorded_leaves = join_lookup(
        manifest.groups.leaves.select(join_key, "position"),
        input_leaves.select("name"),
        "name",
    )
    leaf_positions = recorded_leaves.groupBy("name").agg(
        when(count("*") == 1, F.min("position")).alias("position")
    )
    is_invalid = col("position").isNull() | (col("digest") != col("other"))
    sample_invalid_key = F.min(when(is_invalid, col("key").cast("string")))
    updates, invalid_metrics = materialize_with_metrics(
        input_leaves.join(leaf_positions, "name", "left"),
        n=count_if(is_invalid),
        key=sample_invalid_key,
    )
    if invalid_metrics["n"]:
        raise ValueError(
            f"{invalid_metrics['n']} keys, such as {invalid_metrics['key']}, do not pair one row with one recorded leaf"
        )

    groups = manifest.groups.with_replaced(updates)
    changed_subroots = manifest.crown.leaves.join(
        groups.tops().toDF("key", "new"), "key"
    ).filter("new != digest")
    top_tree = manifest.crown.with_replaced(
        materialize(changed_subroots.withColumn("digest", col("new")))
    )
    root_row = top_tree.tops().first()
    return Manifest(layout, groups, top_tree, root_row and root_row.digest)


def verify_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against the manifest's root using the inclusion proof for its key.

    Returns the key, the recorded ``leaf``, ``subroot``, ``root`` and ``proof``, the recomputed ``folded_root``, and a
    ``verified`` flag. If several leaves share a key, the first with a matching digest is used, or else the first leaf.
    Keys absent from the manifest are unverified and get nulls. Every row gets a result, including duplicates. The input
    may be any subset of the dataset, even an empty one; use ``find_missing_rows`` to detect omitted rows.
    """
    layout = manifest.layout
    leaves = manifest.groups.leaves
    row_digests = df.select(column(layout.key).alias("key"), layout.leaf().alias("own"))
    row_digests = materialize(
        row_digests.withColumn("name", _length_prefix_field("key"))
    )
    first_leaf = F.min(struct("tree", "position", "digest"))
    matched = row_digests
    for join_key, key_expr in (
        ("own", col("digest")),
        ("name", _length_prefix_field("key")),
    ):
        leaf_positions = leaves.groupBy(key_expr.alias(join_key)).agg(
            first_leaf.alias(f"by_{join_key}")
        )
        matched = join_lookup(
            matched, leaf_positions, join_key, "left", census=row_digests
        )
    matched = matched.select(
        "key", "own", coalesce("by_own", "by_name").alias("place")
    ).select("key", "own", "place.*")

    subroots = manifest.crown.with_proofs(manifest.crown.leaves).select(
        "key", "digest", "proof"
    )
    matched = join_lookup(
        matched,
        materialize(subroots.toDF("tree", "subroot", "upper")),
        "tree",
        "left",
        census=leaves,
    )
    proof = concat("proof", "upper")
    root = lit(manifest.root).cast("string")
    recomputed = manifest.groups.with_proofs(matched).select(
        col("key").alias(layout.key),
        col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        proof.alias("proof"),
        fold(col("own"), proof).alias("folded_root"),
    )
    return recomputed.withColumn(
        "verified", coalesce(col("folded_root") == col("root"), lit(False))
    )


def find_missing_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the key, ``leaf`` and ``n_missing`` for each row that occurs fewer times in ``df`` than in the manifest.

    This trusts the manifest's leaves. If the manifest came with the copy being checked, call ``matches_root`` first.
    """
    layout = manifest.layout
    recorded_leaves = manifest.groups.leaves.select("key", "digest", lit(1))
    signed_counts = recorded_leaves.union(
        df.select(column(layout.key), layout.leaf(), lit(-1))
    ).toDF("key", "leaf", "times")
    net_counts = signed_counts.groupBy(col("key").alias(layout.key), "leaf").agg(
        F.sum("times").alias("n_missing")
    )
    return net_counts.filter(col("n_missing") > 0)


def matches_root(manifest: Manifest, trusted_root: str | None) -> bool:
    """Check that a manifest lists exactly the leaves that an independently obtained root commits to. No text is read.

    If a row is removed from both a copy and its manifest, the remaining rows still verify and none appears missing.
    To detect this, the trees are rebuilt from the leaf digests alone, ignoring the stored positions, parents and root.
    Duplicate leaves each count, and an empty manifest matches only a root of None.
    """
    leaves = manifest.groups.leaves.select("tree", "key", "digest")
    is_valid = (
        col("tree").isNotNull()
        & col("digest").isNotNull()
        & col("digest").rlike(r"\A[0-9a-f]{64}\z")
    )
    with scratch_scope(leaves.sparkSession):
        return (
            leaves.filter(~is_valid).isEmpty()
            and _build_from_leaves(leaves, manifest.layout).root == trusted_root
        )


def _build_from_leaves(row_nodes: DataFrame, layout: ManifestLayout) -> Manifest:
    def build_forest(nodes: DataFrame) -> Forest:
        column_renames = {"rank": "position", "group_size": "width"}
        leaves = materialize_result(
            nodes.sparkSession, lambda: with_rank(nodes, "tree", ["key", "digest"])
        )
        return Forest.grow(leaves.withColumnsRenamed(column_renames), layout.fan_out)

    groups = build_forest(row_nodes)
    top_tree = build_forest(
        groups.tops().select(lit("").alias("tree"), col("tree").alias("key"), "digest")
    )
    root_row = top_tree.tops().first()
    return Manifest(layout, groups, top_tree, root_row and root_row.digest)


def _length_prefix_field(name: str) -> Column:
    text = column(name).cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))

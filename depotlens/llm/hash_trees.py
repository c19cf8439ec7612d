"""SHA-256 Merkle forests stored as DataFrames and built level by level, with inclusion proofs for their leaves.

A parent's digest is the hash of its children's concatenated hex digests. Each child therefore fills exactly one
SHA-256 block, and the parent stores the midstate (intermediate hash state) before each child's slot. Proof verification
resumes from that midstate with the child's digest and its right siblings, so left siblings are never rehashed.
Leaf updates work the same way, resuming from the first changed slot of each ancestor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    left,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from depotlens.llm.batches import get_binary_buffers
from depotlens.llm.sha_states import (
    BLOCK_BYTES,
    INITIAL_STATE,
    STATE_BYTES,
    compress_blocks,
    deserialize_states,
    resume_hashing,
    serialize_states,
)
from depotlens.operators.frames import materialize, union_all

_PROPAGATED_COLUMNS = ("children", "midstates", "proof")
_NODE_HASH_TYPE = "struct<digest: string, midstates: binary>"


@dataclass(frozen=True)
class Forest:
    """A set of Merkle trees. Each node has a ``tree``, a ``position`` in a level of ``width`` nodes, and a ``digest``.

    Leaves may have extra columns. Parents also have a 1-based ``level``, the concatenated digests of their
    ``children``, and the concatenated ``midstates`` preceding each child.
    """

    leaves: DataFrame
    parents: DataFrame
    height: int
    fan_out: int

    @classmethod
    def grow(cls, leaves: DataFrame, fan_out: int) -> "Forest":
        """Build each tree bottom-up, grouping up to ``fan_out`` consecutive nodes per parent until one node remains."""
        max_width = leaves.agg(F.max("width")).first()[0] or 0
        levels = [leaves]
        while fan_out ** (len(levels) - 1) < max_width:
            levels.append(
                materialize(_build_parents(levels[-1], fan_out)).withColumn(
                    "level", lit(len(levels))
                )
            )
        empty_parents = _build_parents(leaves.limit(0), fan_out).withColumn(
            "level", lit(0)
        )
        return cls(
            leaves, union_all(levels[1:] or [empty_parents]), len(levels) - 1, fan_out
        )

    def tops(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``. The root of a single-leaf tree is that leaf."""
        return union_all(
            nodes.filter("width = 1").select("tree", "digest")
            for nodes in (self.leaves, self.parents)
        )

    def with_proofs(self, leaf_positions: DataFrame) -> DataFrame:
        """Add the inclusion ``proof`` for the leaf at each row's ``tree`` and ``position``.

        A proof has one step per ancestor, ordered from leaf to root. Each step holds the ``left`` and ``right``
        siblings and the ``midstate`` after the left siblings. Proofs are propagated from parents to children, so
        leaf proofs are built in the final join and never shuffled.
        """
        parent_proofs = self.parents.filter(col("level") == self.height).withColumn(
            "proof", array()
        )
        for level in range(self.height - 1, 0, -1):
            parent_proofs = self._below(
                self.parents.filter(col("level") == level), parent_proofs
            )
        return self._below(leaf_positions, parent_proofs)

    def with_replaced(self, updates: DataFrame) -> "Forest":
        """Return a new forest with an updated ``digest`` for the leaf at each given ``tree`` and ``position``.

        ``updates`` must have at most one row per leaf. Only the ancestors of updated leaves are rehashed, once each
        regardless of how many of their descendants changed.
        """
        replacements = updates.select("tree", "position", col("digest").alias("_new"))
        leaves = self.leaves.join(replacements, ["tree", "position"], "left")
        leaves = leaves.withColumn("digest", coalesce("_new", "digest")).select(
            *self.leaves.columns
        )
        levels = [self.parents.limit(0)]
        for level in range(1, self.height + 1):
            updates = materialize(
                _update_parents(
                    self.parents.filter(col("level") == level), updates, self.fan_out
                )
            )
            levels.append(updates)
        updated_parents = union_all(levels)
        parents = updated_parents.unionByName(
            self.parents.join(
                updated_parents, ["tree", "level", "position"], "left_anti"
            )
        )
        return Forest(
            materialize(leaves), materialize(parents), self.height, self.fan_out
        )

    def _below(self, nodes: DataFrame, parent_proofs: DataFrame) -> DataFrame:
        parents = parent_proofs.select(
            "tree",
            col("position").alias("_parent"),
            struct(*_PROPAGATED_COLUMNS).alias("_above"),
        )
        slot = (col("position") % self.fan_out).cast("int")
        children, midstates, parent_proof = (
            col("_above")[name] for name in _PROPAGATED_COLUMNS
        )
        step = struct(
            left(children, BLOCK_BYTES * slot).alias("left"),
            substr(children, BLOCK_BYTES * (slot + 1) + 1).alias("right"),
            substring(midstates, STATE_BYTES * slot + 1, STATE_BYTES).alias("midstate"),
        )
        return (
            nodes.withColumn("_parent", _parent_position(self.fan_out))
            .join(parents, ["tree", "_parent"], "left")
            .select(
                *nodes.columns,
                coalesce(concat(array(step), parent_proof), array()).alias("proof"),
            )
        )


def fold(digest: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and an inclusion proof. Return null if the proof is null."""
    steps = coalesce(proof, array())
    slots = transform(
        steps, lambda step: (octet_length(step["left"]) / BLOCK_BYTES).cast("int")
    )
    root = arrow_udf(_compute_proof_roots, "string")(
        digest, slots, steps["midstate"], steps["right"]
    )
    return when(proof.isNotNull(), root)


def _parent_position(fan_out: int) -> Column:
    return expr(f"position div {fan_out}")


def _build_parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    width = expr(f"(width + {fan_out - 1}) div {fan_out}").alias("width")
    children = array_join(
        sort_array(collect_list(struct("position", "digest")))["digest"], ""
    )
    siblings = nodes.filter("width > 1").groupBy(
        "tree", _parent_position(fan_out).alias("position"), width
    )
    parents = siblings.agg(children.alias("children"))
    node_hash = arrow_udf(_hash_children, _NODE_HASH_TYPE)("children")
    return parents.withColumn("sealed", node_hash).select(*parents.columns, "sealed.*")


def _update_parents(parents: DataFrame, updates: DataFrame, fan_out: int) -> DataFrame:
    """Return the parents of updated nodes, each rehashed from the midstate before its first updated child."""
    digests_by_slot = map_from_entries(
        collect_list(struct((col("position") % fan_out).cast("int"), "digest"))
    )
    updates_by_parent = updates.groupBy(
        "tree", _parent_position(fan_out).alias("_parent")
    ).agg(digests_by_slot.alias("_new"))
    affected_parents = parents.join(
        updates_by_parent.withColumnRenamed("_parent", "position"), ["tree", "position"]
    )

    def get_child_digest(slot: Column) -> Column:
        return coalesce(
            try_element_at("_new", slot),
            substring("children", BLOCK_BYTES * slot + 1, BLOCK_BYTES),
        )

    first_changed_slot = array_min(map_keys("_new"))
    last_slot = (octet_length("children") / BLOCK_BYTES).cast("int") - 1
    affected_parents = affected_parents.withColumn(
        "_rest",
        array_join(
            transform(sequence(first_changed_slot, last_slot), get_child_digest), ""
        ),
    )
    midstate = substring("midstates", STATE_BYTES * first_changed_slot + 1, STATE_BYTES)
    rehashed = affected_parents.withColumn(
        "_sealed",
        arrow_udf(_rehash_children, _NODE_HASH_TYPE)(
            "_rest", first_changed_slot, midstate
        ),
    )
    updated_columns = {
        "children": concat(left("children", BLOCK_BYTES * first_changed_slot), "_rest"),
        "midstates": concat(
            substring("midstates", 1, STATE_BYTES * first_changed_slot),
            "_sealed.midstates",
        ),
        "digest": col("_sealed.digest"),
    }
    return rehashed.withColumns(updated_columns).select(*parents.columns)


def _hash_children(children: pa.Array) -> pa.Array:
    return _hash_from_states(children, np.tile(INITIAL_STATE, (len(children), 1)), 0)


def _rehash_children(
    children: pa.Array, slots: pa.Array, midstates: pa.Array
) -> pa.Array:
    return _hash_from_states(
        children, deserialize_states(get_binary_buffers(midstates)[0]), slots.to_numpy()
    )


def _hash_from_states(
    children: pa.Array, states: np.ndarray, n_hashed_blocks: np.ndarray | int
) -> pa.Array:
    blocks, offsets = _digests_to_blocks(children)
    digests, midstates = resume_hashing(
        states, n_hashed_blocks, blocks, offsets[:-1], np.diff(offsets)
    )
    fields = [
        _texts(digests),
        _to_binary_array(serialize_states(midstates), STATE_BYTES * offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["digest", "midstates"])


def _compute_proof_roots(
    leaves: pa.Array, slots: pa.Array, midstates: pa.Array, rights: pa.Array
) -> pa.Array:
    digests = _digests_to_blocks(leaves)[0].copy()
    heights = slots.value_lengths().to_numpy()
    slots = slots.flatten().to_numpy()
    states = deserialize_states(get_binary_buffers(midstates.flatten())[0])
    (siblings, offsets), proof_starts = (
        _digests_to_blocks(rights.flatten()),
        np.cumsum(heights) - heights,
    )
    for level in range(heights.max(initial=0)):
        rows = np.flatnonzero(heights > level)
        steps = proof_starts[rows] + level
        updated_states = compress_blocks(states[steps], digests[rows])
        digests[rows] = resume_hashing(
            updated_states,
            slots[steps] + 1,
            siblings,
            offsets[steps],
            np.diff(offsets)[steps],
        )[0]
    return _texts(digests)


def _digests_to_blocks(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split strings of concatenated digests into one block per digest. Return the blocks and each string's offsets."""
    data, offsets = get_binary_buffers(digests)
    return data.reshape(-1, BLOCK_BYTES), offsets // BLOCK_BYTES


def _texts(blocks: np.ndarray) -> pa.Array:
    return _to_binary_array(
        blocks.tobytes(), BLOCK_BYTES * np.arange(len(blocks) + 1)
    ).cast(pa.string())


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

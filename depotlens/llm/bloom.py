"""Size-bounded Bloom filters that prefilter rows to reduce the shuffle in an exact join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Cap each filter at 32 MB. Exceeding its capacity only raises the false positive rate.
MOST_CELLS = 2**22
# Offsets within a hash of the four 6-bit bit indices and of the block index.
BIT_SHIFTS, CELL_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter broadcast to executors. Each hash sets four bits in one 64-bit block of ``cells``."""

    cells: Broadcast

    @classmethod
    def of(cls, hashes_df: DataFrame, bits_per_hash: int) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of 64-bit hashes. The input is scanned twice."""
        blocks = np.zeros(
            min(hashes_df.count() * bits_per_hash // 64 + 1, MOST_CELLS), np.int64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        block_index = pmod(shiftright("hash", CELL_SHIFT), lit(len(blocks)))
        block_masks = (
            hashes_df.toDF("hash")
            .groupBy(block_index)
            .agg(bit_or(expr(bitmask_sql)))
            .toArrow()
        )
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(hashes_df.sparkSession.sparkContext.broadcast(blocks))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        signed_hashes = hashes.view(np.int64)
        blocks = self.cells.value
        block = blocks[(signed_hashes >> CELL_SHIFT) % len(blocks)]
        return np.all(
            [block >> (signed_hashes >> shift & 63) & 1 for shift in BIT_SHIFTS], axis=0
        )


def bloom_might_contain(lookup_df: DataFrame, *join_keys: str) -> Column:
    """Check whether a row's join keys might be in ``lookup_df``. Only rows that pass need an exact join."""
    bloom = BloomFilter.of(lookup_df.select(xxhash64(*join_keys)), bits_per_hash=32)

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.may_hold(hashes.to_numpy()))

    return might_contain(xxhash64(*join_keys))

"""A blocked counting Bloom filter, stored as a DataFrame so that it scales with the corpus.

Each hash maps to one block of 64 counters and a few counters within it. Counters saturate at two,
so a block is stored as two bitmasks: the counters incremented at least `once` and at least
`twice`. If any of an inserted hash's counters is below two, it was inserted exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from wardbook.llm.arrays import find_run_starts
from wardbook.llm.frames import end_phase

# These settings give a false positive rate of about 0.5% for hashes that occur only once.
COUNTERS_PER_HASH = 16
_NUM_PROBES = 4


@dataclass(frozen=True)
class CountingBloom:
    """A counting Bloom filter for detecting duplicate hashes.

    `blocks` is the total number of blocks. `counters` holds the `block` index and `twice` bitmask
    of each block with a saturated counter.
    """

    blocks: int
    counters: DataFrame

    @classmethod
    def of(
        cls, hashed: DataFrame, counters_per_hash: float = COUNTERS_PER_HASH
    ) -> "CountingBloom":
        """Build a filter from the 64-bit `hash` column.

        Each task pre-aggregates its own rows, and the partial sketches are merged by block. A hash
        therefore contributes at most one shuffle row per task, however often it occurs.
        """
        num_blocks = int(hashed.count() * counters_per_hash) // 64 + 1

        def merge_sketches(sketches: DataFrame) -> DataFrame:
            return sketches.sortWithinPartitions("block").mapInArrow(
                _merge_block_counters, sketches.schema
            )

        row_sketches = hashed.select(
            _block_index(num_blocks), _probe_mask(), lit(0).cast("long")
        )
        merged = merge_sketches(
            merge_sketches(row_sketches.toDF("block", "once", "twice")).repartition(
                "block"
            )
        )
        return cls(num_blocks, end_phase(merged.where(col("twice") != 0).drop("once")))

    def possible_repeats(self, hashed: DataFrame) -> DataFrame:
        """Return all rows whose `hash` was inserted more than once, plus a few false positives."""
        block = self.counters["block"]
        twice = self.counters["twice"]
        all_saturated = (_block_index(self.blocks) == block) & (
            twice.bitwiseAND(_probe_mask()) == _probe_mask()
        )
        return hashed.join(self.counters, all_saturated, "semi")


def _block_index(num_blocks: int) -> Column:
    return shiftrightunsigned("hash", 6 * _NUM_PROBES) % num_blocks


def _probe_mask() -> Column:
    """Return the bitmask of the counters that a hash maps to within its block."""
    positions = (
        shiftright("hash", 6 * n).bitwiseAND(63).cast("int") for n in range(_NUM_PROBES)
    )
    masks = (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _merge_block_counters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge counters into one row per block. The input must be sorted by block."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        block_ids, once, twice = (column.to_numpy() for column in rows.columns)
        run_starts = find_run_starts(block_ids)
        counts = np.unpackbits(once.view(np.uint8)) + np.unpackbits(
            twice.view(np.uint8)
        )
        sums = np.add.reduceat(counts.reshape(-1, 64), run_starts, dtype=np.int32)
        bitmasks = (
            np.packbits(sums >= min_count).view(np.int64) for min_count in (1, 2)
        )
        merged = pa.record_batch([block_ids[run_starts], *bitmasks], schema=rows.schema)
        yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover

"""Assign rows to shards by consistent hashing, and write the shards.

The lookup table uses Maglev hashing (Eisenbud et al., 2016). Each shard derives a permutation of the slots of a
prime-sized table from its name alone, and the shards take turns claiming their most preferred free slot. Each
shard gets its proportional share to within one slot, and adding or removing a shard reassigns few of the other
shards' rows.
"""

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.llm.text import column
from foldspar.operators.materialize import create_small_dataframe
from foldspar.sources.workspace import Workspace

DEFAULT_SLOTS = 65_537

# These limits cap the size of the broadcast table, regardless of data volume.
MAX_SLOTS = 1 << 21
MAX_NAME_LENGTH = 64


def _slot_preferences(shard: str, n_slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The slot count is prime, so any stride visits each once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to a shard name."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shards: Iterable[str] | Mapping[str, float], n_slots: int = DEFAULT_SLOTS
    ) -> "ShardTable":
        """Build the table from shard names or a mapping of names to weights. Input order does not matter.

        A shard with twice the weight claims slots twice as often. With at least 100 slots per shard, shard
        sizes are balanced to within about one percent.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not 2 <= n_slots <= MAX_SLOTS or any(
            n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
        ):
            raise ValueError(
                f"the number of slots must be a prime of at most {MAX_SLOTS}"
            )
        if not 0 < len(weights) <= n_slots or min(weights.values()) <= 0:
            raise ValueError(
                "give at least one shard and at most one for each slot, all of positive weight"
            )
        if not all(0 < len(shard) <= MAX_NAME_LENGTH for shard in weights):
            raise ValueError(
                f"a shard's name must have 1 to {MAX_NAME_LENGTH} characters"
            )

        preferences = {shard: _slot_preferences(shard, n_slots) for shard in weights}
        heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
        owners: dict[int, str] = {}
        while len(owners) < n_slots:
            _, shard, turn = heap[0]
            owners[next(slot for slot in preferences[shard] if slot not in owners)] = (
                shard
            )
            heapq.heapreplace(heap, ((turn + 1) / weights[shard], shard, turn + 1))
        return cls(tuple(owners[slot] for slot in range(n_slots)))

    def moved_share(self, other: "ShardTable") -> float:
        """Return the fraction of the key space that another table of the same size assigns to a different shard."""
        return sum(
            old != new for old, new in zip(self.owners, other.owners, strict=True)
        ) / len(self.owners)

    def place(self, rows: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` by hashing the key and broadcast joining the lookup table.

        Keys are hashed as strings, so 7 maps to the same shard in any integer type. Rows with equal keys share
        a shard, as do all rows with a null key. No rows are dropped.
        """
        slot_lookup = create_small_dataframe(
            rows.sparkSession, list(enumerate(self.owners)), "slot int, shard string"
        )
        slot = F.pmod(
            F.xxhash64(column(key).cast("string")), F.lit(len(self.owners))
        ).cast("int")
        with_slot = rows.withColumn("slot", slot).drop("shard")
        return with_slot.join(F.broadcast(slot_lookup), "slot", "left").select(
            *map(column, with_slot.columns), "shard"
        )


def write_shards(
    rows: DataFrame, table: ShardTable, workspace: Workspace, key: str = "doc_id"
) -> DataFrame:
    """Write the rows to ``shards``, partitioned by shard, and return them as read back from storage.

    Large shards are written by multiple tasks. ``manifest`` lists each non-empty shard with its row count and
    an order-independent checksum of its keys. ``slots`` stores the lookup table.
    """
    shards = workspace.write(
        "shards", table.place(rows, key).hint("rebalance", "shard"), ["shard"]
    )
    checksum = F.sum(F.xxhash64(column(key).cast("string")).cast("decimal(38,0)"))
    workspace.write(
        "manifest",
        shards.groupBy("shard").agg(
            F.count("*").alias("n_rows"), checksum.alias("checksum")
        ),
    )
    workspace.write_facts("slots", owners=table.owners)
    return shards

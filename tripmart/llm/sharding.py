"""Split documents into size-balanced shards using a fixed set of virtual slots.

A record always hashes to the same slot. Only the small slot-to-shard map changes, so rebalancing
moves whole slots and minimises data movement. Only each slot's row count and byte size are
collected to the driver.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.columns import collection_literal, unique_column_name
from tripmart.sources import filesystem

# Each slot is sorted by a single task. For a larger corpus, use about one slot per gigabyte.
SLOT_COUNT = 8192

RECORD_OVERHEAD_BYTES = 16


class SlotLoad(NamedTuple):
    """Row count and byte size of a virtual slot."""

    rows: int = 0
    size: int = 0


@dataclass(frozen=True)
class ShardMap:
    """Versioned mapping from virtual slots to shards."""

    version: int
    shard_count: int
    shards: tuple[int, ...]


def slot_loads(docs: DataFrame, slot_count: int = SLOT_COUNT) -> list[SlotLoad]:
    """Return the row count and byte size of every virtual slot."""
    totals = docs.groupBy(_virtual_slot(slot_count)).agg(
        F.count("*"), F.sum(_record_size())
    )
    load_by_slot = {slot: SlotLoad(rows, size) for slot, rows, size in totals.collect()}
    return [load_by_slot.get(slot, SlotLoad()) for slot in range(slot_count)]


def balance(
    loads: Sequence[SlotLoad], shard_count: int, current_map: ShardMap | None = None
) -> ShardMap:
    """Build the first or next version of a shard map, balancing shards by byte size.

    A slot moves only if its shard is removed or the move narrows the gap between the largest and
    smallest shards. Those two end up differing by at most the size of one slot.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard")
    if current_map and len(current_map.shards) != len(loads):
        raise ValueError("The number of virtual slots of a map cannot change")
    # An empty slot counts as one byte, so that empty slots are spread over the shards too.
    slot_sizes = [max(load.size, 1) for load in loads]
    shard_slots: list[set[int]] = [set() for _ in range(shard_count)]
    for slot, shard in enumerate(current_map.shards if current_map else ()):
        if shard < shard_count:
            shard_slots[shard].add(slot)
    _place_unassigned_slots(shard_slots, slot_sizes)
    _rebalance_slots(shard_slots, slot_sizes)
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    version = current_map.version + 1 if current_map else 1
    return ShardMap(
        version,
        shard_count,
        tuple(shard_by_slot[slot] for slot in range(len(slot_sizes))),
    )


def assign_shards(
    docs: DataFrame, shard_map: ShardMap, loads: Sequence[SlotLoad] | None = None
) -> DataFrame:
    """Add each document's `size`, `virtual_slot`, `shard` and `position` within that shard.

    Positions are contiguous from 0. Passing `loads` saves a scan, but they must have been computed
    from exactly these rows. Null text counts as zero bytes, and a null id is hashed like any other.
    Rows with the same id and text share a slot and get consecutive positions. Empty input returns
    no rows.
    """
    slot_count = len(shard_map.shards)
    shard_row_counts = [0] * shard_map.shard_count
    slot_offsets = []
    for shard, load in zip(
        shard_map.shards, loads or slot_loads(docs, slot_count), strict=True
    ):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += load.rows

    hash_column = unique_column_name(docs, "record_hash")
    slot = F.col("virtual_slot")
    rank = F.row_number().over(Window.partitionBy(slot).orderBy("doc_id", hash_column))
    record_columns = {
        "size": _record_size(),
        "virtual_slot": _virtual_slot(slot_count),
        hash_column: _record_hash(),
    }
    shard_columns = {
        "shard": collection_literal(shard_map.shards, "array<int>")[slot],
        "position": collection_literal(slot_offsets, "array<bigint>")[slot] + rank - 1,
    }
    return docs.withColumns(record_columns).withColumns(shard_columns).drop(hash_column)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def save_map(spark: SparkSession, map_dir: str, shard_map: ShardMap) -> None:
    """Save a new shard map version. A committed version is never overwritten."""
    if shard_map.version in _versions(spark, map_dir):
        raise ValueError(f"Version {shard_map.version} is already in {map_dir}")
    entries = spark.range(1, numPartitions=1).select(
        F.posexplode(collection_literal(shard_map.shards, "array<int>")).alias(
            "virtual_slot", "shard"
        ),
        F.lit(shard_map.shard_count).alias("shard_count"),
    )
    entries.write.mode("append").parquet(f"{map_dir}/version={shard_map.version}")


def load_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load a shard map version. Defaults to the latest, or None if no version is committed."""
    version = version or max(_versions(spark, map_dir), default=None)
    if version is None:
        return None
    entries = sorted(set(spark.read.parquet(f"{map_dir}/version={version}").collect()))
    return ShardMap(
        version, entries[0].shard_count, tuple(entry.shard for entry in entries)
    )


def shard_documents(docs: DataFrame, shard_count: int, map_dir: str) -> DataFrame:
    """Rebalance the latest shard map for `docs`, save it, and apply it with `assign_shards`."""
    spark = docs.sparkSession
    current_map = load_map(spark, map_dir)
    loads = slot_loads(docs, len(current_map.shards) if current_map else SLOT_COUNT)
    shard_map = balance(loads, shard_count, current_map)
    save_map(spark, map_dir, shard_map)
    return assign_shards(docs, shard_map, loads)


def _record_size() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def _record_hash() -> Column:
    """Hash id and text together, so that a frequent value of either does not skew one slot."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _virtual_slot(slot_count: int) -> Column:
    return F.pmod(_record_hash(), F.lit(slot_count)).cast("int")


def _versions(spark: SparkSession, map_dir: str) -> list[int]:
    markers = filesystem.glob_paths(spark, f"{map_dir}/version=*/_SUCCESS")
    return [int(re.search(r"version=(\d+)/_SUCCESS$", marker)[1]) for marker in markers]


def _place_unassigned_slots(
    shard_slots: list[set[int]], slot_sizes: Sequence[int]
) -> None:
    """Greedily assign each unassigned slot to the smallest shard, largest slots first."""
    shard_heap = [
        (sum(slot_sizes[slot] for slot in slots), index)
        for index, slots in enumerate(shard_slots)
    ]
    heapq.heapify(shard_heap)
    unassigned = set(range(len(slot_sizes))).difference(*shard_slots)
    for slot in sorted(unassigned, key=lambda slot: (-slot_sizes[slot], slot)):
        shard_size, shard = shard_heap[0]
        shard_slots[shard].add(slot)
        heapq.heapreplace(shard_heap, (shard_size + slot_sizes[slot], shard))


def _rebalance_slots(shard_slots: list[set[int]], slot_sizes: Sequence[int]) -> None:
    """Move slots from larger shards to the smallest until no move narrows their size gap."""
    shard_sizes = [sum(slot_sizes[slot] for slot in slots) for slots in shard_slots]
    while True:
        shards_by_size = sorted(range(len(shard_slots)), key=shard_sizes.__getitem__)
        target = shards_by_size[0]
        for source in reversed(shards_by_size):
            gap = shard_sizes[source] - shard_sizes[target]
            if movable := [
                slot for slot in shard_slots[source] if slot_sizes[slot] < gap
            ]:
                break
        else:
            return
        slot = min(movable, key=lambda slot: (abs(2 * slot_sizes[slot] - gap), slot))
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        shard_sizes[source] -= slot_sizes[slot]
        shard_sizes[target] += slot_sizes[slot]

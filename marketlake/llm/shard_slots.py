"""Dealing documents to shards through fixed virtual slots.

A document's text decides its slot, one of some thousands, for good. A slot map says which shard
holds each slot. Only the bytes of each slot are ever summed up to balance the shards, and
rebalancing edits the map: few slots move, and documents are not dealt anew. Every edit is stored
as a new version.

Equal texts share a slot and so a shard. Only a slot that weighs more than half a shard, such as one
with a text that makes up a third of the corpus, is dealt in parts to several shards, by document id.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import number_rows, write_once
from marketlake.sources.parquet import path_exists

SLOTS = 4096
PARTS_OF_A_SHARD = 64

#: For each slot the shards that hold its parts; almost all slots have one part.
SlotMap = dict[int, list[int]]


def edit_slots(slot_bytes: dict[int, int], shards: int, current: SlotMap | None = None, slots: int = SLOTS,
               tolerance: float = 0.01) -> SlotMap:
    """The slot map for ``shards`` shards, changed from ``current`` only as far as balance needs it.

    Slots that have no shard yet, or one that no longer exists, go to the lightest shards, the heaviest
    slot first. Then slots move from the heaviest shard to the lightest, each at most half the
    difference between them, until the two differ by less than ``tolerance`` of a fair share or no
    slot is small enough. Without bytes all slots are dealt evenly.
    """
    fair = sum(slot_bytes.values()) / shards
    held: SlotMap = {}
    for slot in range(slots):
        size, held[slot] = slot_bytes.get(slot, 0), list((current or {}).get(slot, [-1]))
        if size > fair / 2 and len(held[slot]) == 1:
            held[slot] *= math.ceil(size / fair * PARTS_OF_A_SHARD)
    weight = {slot: slot_bytes.get(slot, 0) / len(parts) for slot, parts in held.items()}
    load, members = [0.0] * shards, [set() for _ in range(shards)]

    def place(slot: int, part: int, shard: int) -> None:
        held[slot][part] = shard
        load[shard] += weight[slot]
        members[shard].add((slot, part))

    homeless = []
    for slot, parts in held.items():
        for part, shard in enumerate(parts):
            if 0 <= shard < shards:
                place(slot, part, shard)
            else:
                homeless.append((-weight[slot], slot, part))
    lightest = [(load[s], len(members[s]), s) for s in range(shards)]
    heapq.heapify(lightest)
    for _, slot, part in sorted(homeless):
        shard = lightest[0][2]
        place(slot, part, shard)
        heapq.heapreplace(lightest, (load[shard], len(members[shard]), shard))
    while True:
        heavy, light = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[heavy] - load[light]
        fitting = [(weight[slot], slot, part) for slot, part in members[heavy] if 0 < weight[slot] <= gap / 2]
        if gap <= tolerance * fair or not fitting:
            return held
        size, slot, part = max(fitting)
        members[heavy].remove((slot, part))
        load[heavy] -= size
        place(slot, part, light)


def _versions(spark: SparkSession, folder: str) -> list[int]:
    if not path_exists(spark, folder):
        return []
    return sorted(r[0] for r in spark.read.parquet(folder).select("version").distinct().collect())


def read_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame | None:
    """(slot, shards) of one stored version, by default the newest; None if none is stored."""
    stored = _versions(spark, folder)
    if not stored:
        return None
    wanted = stored[-1] if version is None else version
    return spark.read.parquet(folder).where(F.col("version") == wanted).select("slot", "shards")


def store_slot_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Store ``slot_map`` as the next version under ``folder``, unless it equals the newest."""
    newest = read_slot_map(spark, folder)
    if newest is None or {r.slot: r.shards for r in newest.collect()} != slot_map:
        version = (_versions(spark, folder) or [0])[-1] + 1
        rows = spark.createDataFrame(list(slot_map.items()), "slot int, shards array<int>").coalesce(1)
        rows.write.parquet(f"{folder}/version={version}")


def shard_documents(docs: DataFrame, shards: int, map_folder: str, id_column: str = "doc_id", text_column: str = "text",
                    slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, slot, shard, position) of every row, by the slot map under ``map_folder``.

    The stored map is first edited for the sizes at hand and for ``shards``, or made if there is none. ``size`` is the
    text's UTF-8 bytes plus 1, so that empty texts weigh something too; a null text counts as empty.
    ``position`` counts the rows of a shard from 0. Repeated rows each have a place; rows without an id
    are dealt like others. An empty table gives an empty table and an evenly dealt map.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    sized = write_once(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("slot")), "slotted-documents")
    # one number for each of a fixed set of slots
    slot_bytes = {r.slot: r.n for r in sized.groupBy("slot").agg(F.sum("size").alias("n")).collect()}
    newest = read_slot_map(spark, map_folder)
    current = {r.slot: r.shards for r in newest.collect()} if newest is not None else None
    store_slot_map(spark, edit_slots(slot_bytes, shards, current, slots), map_folder)
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.size("shards")).cast("int")
    placed = sized.join(F.broadcast(read_slot_map(spark, map_folder)), "slot").select(
        "doc_id", "size", "text_crc32", "slot", F.get("shards", part).alias("shard"))
    return number_rows(placed, "shard", ["slot", "doc_id", "text_crc32", "size"], "sharded-documents").drop("in_group")

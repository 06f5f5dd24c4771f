"""Balanced shards by a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring.  A document belongs to the next
node clockwise from the hash of its text, so equal texts share a shard.  No
shard takes more than its bound: what overflows continues clockwise to the next
node whose shard has room.  Rows of one text part only where they reach from one
shard into the next and are too many to go to either side.
The ring has a fixed number of slots, so the loads that decide the overflow are
a bounded table however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import reliable_checkpoint

SHARDS, VIRTUAL_NODES = 8, 128
#: Slots of the ring, and cells into which a slot is divided where its load is split.
SLOTS, CELLS = 32_768, 8_192
#: A shard's bound above the mean load.
SLACK = 0.001
#: Rows of a shard are numbered in so many independent parts.
NUMBERED_PARTS = 1_024


def ring_nodes(spark, shards: int = SHARDS) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node, clockwise."""
    nodes = spark.range(shards * VIRTUAL_NODES).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(SLOTS)).cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard")
    )
    return sorted((r.slot, r.shard) for r in nodes.collect())


class Ring:
    """Places loads clockwise, no shard beyond its bound."""

    def __init__(self, nodes: list[tuple[int, int]], bound: float):
        self.nodes = nodes
        self.room = dict.fromkeys((shard for _, shard in nodes), bound)

    def place(self, slot: int, load: float) -> list[tuple[float, int]]:
        """(end, shard): parts of the load, by where each ends within it."""
        at, placed, parts = bisect_left(self.nodes, (slot, -1)), 0, []
        for step in range(len(self.nodes)):
            shard = self.nodes[(at + step) % len(self.nodes)][1]
            if self.room[shard] <= 0:
                continue
            take = min(load - placed, self.room[shard])
            self.room[shard] -= take
            placed += take
            parts.append((placed, shard))
            if placed >= load:
                break
        return parts or [(load, self.nodes[at % len(self.nodes)][1])]


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Put every document into a shard of nearly equal size in bytes.

    Returns one row per input row: doc_id, size (UTF-8 bytes plus 1), text_crc32,
    shard, home_shard (without bounds) and slot, the row's number within its
    shard from 0.  A null text counts as empty.  Null and repeated ids are kept
    and numbered like others; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = reliable_checkpoint(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(SLOTS)).cast("int").alias("ring_slot"),
            F.pmod(F.xxhash64(F.lit("cell"), text), F.lit(CELLS)).cast("int").alias("cell"),
            # Differs between equal rows; stored, so it stays the same.
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(CELLS)).cast("int").alias("row_cell"),
        )
    )
    nodes = ring_nodes(spark, shards)
    loads = {r.ring_slot: r.load for r in rows.groupBy("ring_slot").agg(F.sum("size").alias("load")).collect()}
    mean = sum(loads.values()) / shards
    ring = Ring(nodes, mean * (1 + SLACK))
    whole, split = [], []
    for slot in sorted(loads):
        home = nodes[bisect_left(nodes, (slot, -1)) % len(nodes)][1]
        parts = ring.place(slot, loads[slot])
        if len(parts) == 1:
            whole.append((slot, home, parts[0][1]))
        else:
            begins = [0, *(end for end, _ in parts)]
            split += [(slot, home, float(begin), float(end), shard) for begin, (end, shard) in zip(begins, parts, strict=False)]

    # At most one split per shard: its bound is reached once.  A split slot is divided by texts, in cells.
    whole_slots = spark.createDataFrame(whole, "ring_slot int, home_shard int, shard int")
    split_slots = F.broadcast(spark.createDataFrame(split, "ring_slot int, home_shard int, begin double, end double, shard int"))
    in_split = rows.join(F.broadcast(split_slots.select("ring_slot").distinct()), "ring_slot")
    cells = in_split.groupBy("ring_slot", "cell").agg(F.sum("size").alias("load"))
    until = F.sum("load").over(Window.partitionBy("ring_slot").orderBy("cell"))
    middle = (F.col("from") + F.col("to")) / 2
    holds_middle = (middle >= F.col("begin")) & (middle < F.col("end"))
    cells = cells.select("ring_slot", "cell", (until - F.col("load")).alias("from"), until.alias("to")).join(split_slots, "ring_slot").where(holds_middle)
    cells = reliable_checkpoint(cells.withColumn("beyond", F.greatest(F.col("begin") - F.col("from"), F.col("to") - F.col("end"))))
    fits = F.col("beyond") <= mean * SLACK / 2
    whole_cells = cells.where(fits).select("ring_slot", "cell", "home_shard", "shard")
    # The few cells that reach too far into the next shard are divided by rows.
    heavy = in_split.join(F.broadcast(cells.where(~fits).select("ring_slot", "cell", "from")), ["ring_slot", "cell"])
    parts = heavy.groupBy("ring_slot", "cell", "from", "row_cell").agg(F.sum("size").alias("load"))
    until = F.col("from") + F.sum("load").over(Window.partitionBy("ring_slot", "cell").orderBy("row_cell"))
    parts = parts.select("ring_slot", "cell", "row_cell", (until - F.col("load")).alias("from"), until.alias("to")).join(split_slots, "ring_slot")
    row_cells = parts.where(holds_middle).select("ring_slot", "cell", "row_cell", "home_shard", "shard")
    placed = (
        rows.join(F.broadcast(whole_slots), "ring_slot")
        .unionByName(rows.join(F.broadcast(whole_cells), ["ring_slot", "cell"]))
        .unionByName(rows.join(F.broadcast(row_cells), ["ring_slot", "cell", "row_cell"]))
    )
    return _numbered(placed).select("doc_id", "size", "text_crc32", "shard", "home_shard", "slot")


def _numbered(placed: DataFrame) -> DataFrame:
    """Number each shard's rows from 0 without gaps, in independent parts of the shard."""
    placed = placed.withColumn("part", F.col("row_cell") % NUMBERED_PARTS)
    counts = placed.groupBy("shard", "part").count()
    before = (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    numbered = placed.withColumn("within", within).join(F.broadcast(counts.select("shard", "part", before)), ["shard", "part"])
    return numbered.withColumn("slot", (F.col("before") + F.col("within")).cast("long"))

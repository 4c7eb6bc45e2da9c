"""Sharding documents so that equal texts stay together and shards are equally large.

Best-fit decreasing: groups are taken from the largest to the smallest, and each enters the
shard with the least room that still holds it. That is sequential work, so it runs on a
bounded list: groups that matter for balance stand for themselves, and all smaller ones are
first gathered into a fixed number of buckets by hash.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeweave.llm.storage import stored

SHARDS = 8
UNITS_PER_SHARD = 512  #: buckets of small groups per shard; a group as large as a quarter shard's unit stands alone
ROWS_PER_BLOCK = 50_000  #: rows that one task numbers


@dataclass
class _Bin:
    key: tuple[int, int]
    left: _Bin | None = None
    right: _Bin | None = None
    weight: float = field(default_factory=random.Random(7).random)


class RoomTree:
    """Open bins by free room, in a search tree that random weights keep balanced."""

    def __init__(self):
        self.root: _Bin | None = None

    def _split(self, node: _Bin | None, key: tuple) -> tuple[_Bin | None, _Bin | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, rest = self._split(node.right, key)
            return node, rest
        rest, node.left = self._split(node.left, key)
        return rest, node

    def _join(self, low: _Bin | None, high: _Bin | None) -> _Bin | None:
        if low is None or high is None:
            return low or high
        if low.weight > high.weight:
            low.right = self._join(low.right, high)
            return low
        high.left = self._join(low, high.left)
        return high

    def put(self, room: int, number: int) -> None:
        low, high = self._split(self.root, (room, number))
        self.root = self._join(self._join(low, _Bin((room, number))), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        found = high
        while found and found.left:
            found = found.left
        if found:
            _, high = self._split(high, (found.key[0], found.key[1] + 1))
        self.root = self._join(low, high)
        return found.key if found else None


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; a new bin opens only when no open one has room."""
    tree, bins, placed = RoomTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            raise ValueError(f"an item of {sizes[i]} exceeds the capacity {capacity}")
        room, number = tree.take_tightest(sizes[i]) or (capacity, bins)
        bins = max(bins, number + 1)
        placed[i] = number
        tree.put(room - sizes[i], number)
    return placed


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """Best-fit decreasing with the smallest capacity, to a thousandth, that needs no more
    than ``shards`` bins."""
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // shards))
    step, tries = max(1, low // 1000), 0
    while max(placed := best_fit_decreasing(sizes, low + tries * step)) >= shards:
        tries += 1
    return placed


def assign_shards(documents: DataFrame, text: str = "text", key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes and one more), ``text_crc32``, ``shard`` and ``slot``
    (from 0 without gaps) of every row; shards have nearly equal sizes.

    Rows with equal texts share a shard, except that a group larger than a shard is cut into
    parts. A NULL text counts as empty. Keys may repeat or be NULL; other columns are ignored.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = stored(
        documents.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + 1).cast("bigint").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("content"),
        )
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    units = shards * UNITS_PER_SHARD
    part_bytes = max(1, total // (shards * 8))
    large = (
        rows.groupBy("content")
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") * units >= 4 * total)
        .select("content", F.when(F.col("bytes") * shards > total, F.ceil(F.col("bytes") / part_bytes)).otherwise(1).alias("parts"))
    )
    # At most units / 4 groups can be that large, so this side is small whatever the input.
    spread = F.pmod(F.xxhash64("key", "content"), "parts")
    rows = rows.join(F.broadcast(large), "content", "left").withColumn(
        "unit", F.when(F.col("parts").isNull(), F.pmod("content", F.lit(units))).otherwise(F.xxhash64("content", spread))
    )
    sizes = rows.groupBy("unit").agg(F.sum("size").alias("bytes")).orderBy("unit").collect()
    placed = fill_shards([r["bytes"] for r in sizes], shards)
    plan = documents.sparkSession.createDataFrame([(r["unit"], s) for r, s in zip(sizes, placed)], "unit bigint, shard int")
    rows = rows.join(F.broadcast(plan), "unit")

    blocks = max(1, count // (shards * ROWS_PER_BLOCK))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit("slot")), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "content"))
    return (
        rows.withColumn("number", number)
        .join(offsets, ["shard", "block"])
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in eight shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))

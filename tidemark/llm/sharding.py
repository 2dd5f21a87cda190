"""Balanced shards by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

#: Parts of the total that a group must exceed to be scheduled alone, per shard. There are fewer
#: such groups than this, so the schedule has a fixed greatest length at any input size.
GRAIN = 4096
#: Bundles of smaller groups, per shard.
BUNDLES = 1024
#: Blocks in which the rows of a shard are numbered.
BLOCKS = 4096


def balanced_shards(docs: DataFrame, shards: int = 8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Put all rows into shards of nearly equal bytes; rows with equal texts stay together.

    A row's size is the UTF-8 length of its text plus 1, a group is all rows of
    one text. Groups larger than 1 / (4096 * shards) of all bytes are scheduled
    one by one; the others are first bundled by their hash. Sorted by size, each
    goes to the least-loaded shard. Nulls form one group, apart from empty texts.

    Returns ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    row's number in its shard, gapless from 0, in the same order on every run.
    """
    rows = materialize(
        docs.select(
            F.col(key).alias("key"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
            F.xxhash64(text, F.length(text)).alias("group"),
        )
    )
    unit = F.pmod("group", F.lit(BUNDLES * shards))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") * (GRAIN * shards) > total
    large = groups.where(alone).collect()
    bundles = groups.where(~alone).groupBy(unit.alias("unit")).agg(F.sum("size").alias("size")).collect()

    placed = _schedule([(row["size"], 0, row["group"]) for row in large] + [(row["size"], 1, row["unit"]) for row in bundles], shards)
    spark = docs.sparkSession
    large_shards = spark.createDataFrame([(u, s) for kind, u, s in placed if kind == 0], "group long, own_shard int")
    bundle_shards = spark.createDataFrame([(u, s) for kind, u, s in placed if kind == 1], "unit long, bundle_shard int")
    dealt = (
        rows.withColumn("unit", unit)
        .join(F.broadcast(large_shards), "group", "left")
        .join(F.broadcast(bundle_shards), "unit", "left")
        .select("key", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
        .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(BLOCKS)).cast("int"))
    )
    # Number rows block by block, so that no task holds a whole shard.
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    starts = starts.select(
        "shard", "block", (F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "size", "text_crc32"))
    return dealt.join(starts, ["shard", "block"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("start") + place - 1).alias("slot")
    )


def _schedule(units: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Give units of (size, kind, name), largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size, kind, name in sorted(units, key=lambda unit: (-unit[0], unit[1:])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((kind, name, shard))
    return placed

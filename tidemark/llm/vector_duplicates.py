"""Near-duplicate embeddings by a pivot-permutation index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import materialize
from tidemark.llm.vectors import matrix, usable

#: Vectors of one list that are compared with as many others at a time.
BLOCK = 2000
#: Bounds of the number of reference points, which otherwise grows with the root of the number of vectors.
PIVOTS = (64, 4096)


def near_duplicate_vectors(
    vectors: DataFrame,
    embedding: str = "embedding",
    key: str = "vec_id",
    min_cosine: float = 0.95,
    nearest: int = 16,
    min_shared: int = 2,
) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    Reference points are drawn from the vectors, none close to another, so that
    a dense group cannot fill its members' places with ever different ones. Each
    vector is described by its ``nearest`` reference points in order and listed
    under each of them; two vectors are candidates if they share at least
    ``min_shared`` lists, and link if their cosine, in double precision, passes.
    If the lists are so long that they save no comparisons, all vectors are
    compared with all. Long lists are compared block by block. Links are
    counted, never listed.

    Returns one row per input row: ``key``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest key reachable by links, itself
    included) and ``kept`` (it is that smallest). Equal vectors are compared
    once and count each. Vectors that are null, zero, or hold null or non-finite
    components link with nothing; shorter vectors count as padded with zeros.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.withColumn("signature", F.when(usable("vector"), F.xxhash64("vector", F.size("vector"))))
    distinct = materialize(
        rows.where("signature is not null").groupBy("signature").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    )
    size, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    found = _compare(distinct, size, width or 0, min_cosine, nearest, min_shared) if size else None
    members = rows.select("key", "signature")
    if found is None:
        links = members.withColumns({"copies": F.lit(1), "others": F.lit(0), "component": F.col("signature")})
    else:
        components = connected_components(found.select(F.col("signature").alias("a"), F.col("neighbour").alias("b")))
        counted = found.groupBy("signature").agg(F.sum("links").alias("others"))
        links = (
            members.join(distinct.select("signature", "copies"), "signature", "left")
            .join(counted, "signature", "left")
            .join(components.withColumnRenamed("node", "signature"), "signature", "left")
            .withColumn("component", F.coalesce("component", "signature"))
        )
    smallest = links.where("component is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    return links.join(smallest, "component", "left").select(
        F.col("key").alias(key),
        (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("smallest", "key").alias("component_id"),
        (F.coalesce("smallest", "key") == F.col("key")).alias("kept"),
    )


def _compare(distinct: DataFrame, size: int, width: int, min_cosine: float, nearest: int, min_shared: int) -> DataFrame:
    """Links of every vector, counted per list, and a neighbour in each that keeps linked vectors connected."""
    count = min(max(4 * math.isqrt(size), PIVOTS[0]), PIVOTS[1])
    draw = F.pmod(F.xxhash64("signature"), F.lit(1_000_000)) / 1_000_000
    drawn = distinct.where(draw < count / size).select("vector").toArrow().column("vector")
    drawn = drawn if len(drawn) else distinct.select("vector").limit(count).toArrow().column("vector")
    pivots = matrix(drawn, width)
    pivots = _apart(pivots / np.linalg.norm(pivots, axis=1, keepdims=True), min_cosine)
    pivots = distinct.sparkSession.sparkContext.broadcast(pivots)
    nearest = min(nearest, len(pivots.value))
    min_shared = min(min_shared, nearest)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = -(matrix(batch.column("vector"), width) @ pivots.value.T)
            order = np.argpartition(near, nearest - 1, axis=1)[:, :nearest]
            order = np.take_along_axis(order, np.argsort(np.take_along_axis(near, order, 1), axis=1), 1)
            described = pa.FixedSizeListArray.from_arrays(pa.array(order.ravel().astype(np.int32)), nearest).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, described], [*batch.schema.names, "pivots"])

    described = materialize(
        distinct.mapInArrow(describe, "signature long, vector array<double>, copies long, pivots array<int>")
    )
    listed = described.withColumn("pivot", F.explode("pivots"))
    lengths = listed.groupBy("pivot").agg(F.count("*").cast("double").alias("length"))
    if lengths.agg(F.sum(F.col("length") * F.col("length"))).first()[0] >= size**2:
        min_shared = 1
        listed = described.withColumns({"pivots": F.array(F.lit(0)), "pivot": F.lit(0)})
    blocks = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("signature", F.lit(1)), F.col("blocks")).cast("int")
    dealt = (
        listed.join(F.broadcast(blocks), "pivot")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )

    def link(table: pa.Table) -> pa.Table:
        pivot, low = table.column("pivot")[0].as_py(), table.column("low")[0].as_py()
        table = table.combine_chunks()
        signature, copies = table.column("signature").to_numpy(), table.column("copies").to_numpy()
        unit = matrix(table.column("vector"), width)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = np.stack(table.column("pivots").to_numpy())
        left = np.flatnonzero(table.column("own").to_numpy() == low)
        right = np.setdiff1d(np.arange(len(table)), left) if table.column("high")[0].as_py() != low else left
        a, b = np.nonzero(unit[left] @ unit[right].T >= min_cosine)
        a, b = left[a], right[b]
        if right is left:
            a, b = a[a < b], b[a < b]
        shared, first = np.zeros(len(a), np.int8), np.full(len(a), np.iinfo(np.int32).max)
        for mine in near.T:
            for other in near.T:
                same = mine[a] == other[b]
                shared += same
                first = np.where(same, np.minimum(first, mine[a]), first)
        counted = (shared >= min_shared) & (first == pivot)  # a pair counts in the first list that it shares
        a, b = a[counted], b[counted]
        links = np.bincount(a, copies[b], len(table)) + np.bincount(b, copies[a], len(table))
        label, before = np.arange(len(table)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
        linked = links > 0
        return pa.table(
            {"signature": signature[linked], "neighbour": signature[label[linked]], "links": links[linked].astype(np.int64)}
        )

    return materialize(
        dealt.select("pivot", "low", "high", "own", "signature", "copies", "vector", "pivots")
        .groupBy("pivot", "low", "high")
        .applyInArrow(link, "signature long, neighbour long, links long")
    )


def _apart(pivots: np.ndarray, min_cosine: float) -> np.ndarray:
    """Reference points without those within twice the angle of a link from one before them."""
    limit = math.cos(min(2 * math.acos(min(max(min_cosine, -1.0), 1.0)), math.pi))
    near = pivots @ pivots.T > limit
    kept = np.ones(len(pivots), bool)
    for place in range(len(pivots)):
        if kept[place]:
            kept[place + 1 :] &= ~near[place, place + 1 :]
    return pivots[kept]

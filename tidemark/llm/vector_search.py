"""Approximate search for the largest inner products by multiprobe p-stable hashing."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.vectors import matrix, usable

#: Vectors of a bucket that one task ranks at once.
BLOCK = 16384
#: Queries whose matches among all vectors give the bucket width and the expected distance, at most about.
PROBES = 200


@dataclass(frozen=True)
class _Hashing:
    """Random directions and shifts per table, the bucket width, and the distance of a typical match."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    distance: float
    longest: float

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Place of every row along every direction, in bucket widths: row, table, direction."""
        return np.einsum("nd,tmd->ntm", rows, self.directions) / self.width + self.shifts

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Vectors of length 1 at most, lifted onto the unit sphere by one more component.

        There, the nearest to a query is the one with the largest inner product.
        """
        rows = rows / self.longest
        return np.column_stack([rows, np.sqrt(np.maximum(0, 1 - (rows**2).sum(1)))])


def largest_products(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    embedding: str = "embedding",
    key: str = "vec_id",
    tables: int = 2,
    hashes: int = 2,
    success: float = 0.97,
) -> DataFrame:
    """For every query, the ``count`` vectors found with the largest inner product.

    Every table files the vectors by ``hashes`` random projections cut into
    buckets. A query visits buckets in the order of the estimated chance that a
    match lies there, until all tables together reach ``success``. The
    candidates of all tables are ranked by their exact inner product. A query
    that meets too few candidates visits all buckets.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, nearest first,
    ties to the smaller key; fewer rows if there are fewer other vectors. A
    vector is no match for its own key. Vectors that are null, zero, or hold
    null or non-finite components, and rows without a key, take no part.
    """
    vectors, queries = (
        rows.select(F.col(key).alias("key"), F.col(embedding).cast("array<double>").alias("vector"))
        .where(usable("vector"))
        .where("key is not null")
        for rows in (vectors, queries)
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size, width, longest = vectors.agg(F.countDistinct("key"), F.max(F.size("vector")), F.max(length)).first()
    asked, widest = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, widest or 1)
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    probes = queries.where(draw < PROBES / max(asked, 1))
    hashing = _fit(vectors, probes, width, longest or 1.0, count, tables, hashes)
    # Of equal vectors, only the smallest keys can be among the results.
    twins = Window.partitionBy("vector").orderBy("key")
    vectors = vectors.withColumn("twin", F.row_number().over(twins)).where(F.col("twin") <= count + 1).drop("twin")
    found = _search(vectors, queries, hashing, width, count, 1 - (1 - success) ** (1 / tables))
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(count, size - 1))
    short = queries.join(enough.withColumnRenamed("query_id", "key"), "key", "left_anti")
    if not short.isEmpty():
        rest = _search(vectors, short, hashing, width, count, math.inf)
        found = found.join(rest.select("query_id").distinct(), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", F.col("key").alias(key), "score")


def _fit(vectors: DataFrame, probes: DataFrame, width: int, longest: float, count: int, tables: int, hashes: int) -> _Hashing:
    random = np.random.default_rng(11)
    hashing = _Hashing(random.standard_normal((tables, hashes, width + 1)), random.random((tables, hashes)), 1.0, 1.0, longest)
    last = _last_products(vectors, probes, width, count) / longest
    if len(last) == 0:
        return hashing
    # A match is as far as the last of the results is for most queries, not only for those in dense groups.
    distance = math.sqrt(max(2 - 2 * np.quantile(last, 0.1), 1e-4))
    return _Hashing(hashing.directions, hashing.shifts, 1.25 * distance, distance, longest)


def _last_products(vectors: DataFrame, probes: DataFrame, width: int, count: int) -> np.ndarray:
    """Product of the direction of every probe with the last of its ``count`` best matches among all vectors."""
    asked = probes.select("key", "vector").toArrow()
    if not len(asked):
        return np.zeros(0)
    wanted = matrix(asked.column("vector"), width)
    wanted /= np.linalg.norm(wanted, axis=1, keepdims=True)
    shared = vectors.sparkSession.sparkContext.broadcast((asked.column("key").to_numpy(), wanted))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = shared.value
        most = np.full((len(ids), count), -np.inf)
        for batch in batches:
            products = wanted @ matrix(batch.column("vector"), width).T
            products[ids[:, None] == batch.column("key").to_numpy()] = -np.inf
            most = np.partition(np.column_stack([most, products]), -count, axis=1)[:, -count:]
        probe, place = np.nonzero(most > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(most[probe, place])], ["probe", "product"])

    order = Window.partitionBy("probe").orderBy(F.desc("product"))
    ranked = vectors.select("key", "vector").mapInArrow(best, "probe long, product double").withColumn("rank", F.row_number().over(order))
    last = ranked.where(F.col("rank") <= count).groupBy("probe").agg(F.min("product").alias("product"))
    return last.toArrow().column("product").to_numpy()


def _search(vectors: DataFrame, queries: DataFrame, hashing: _Hashing, width: int, count: int, success: float) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(hashing)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(shared.value.places(shared.value.lifted(matrix(batch.column("vector"), width)))).astype(np.int64)
            for table in range(cells.shape[1]):
                yield _filed(batch, np.arange(len(batch)), table, cells[:, table])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            rows = np.column_stack([rows / np.linalg.norm(rows, axis=1, keepdims=True), np.zeros(len(rows))])
            for table, places in enumerate(shared.value.places(rows).swapaxes(0, 1)):
                row, cells = _visited(places, shared.value, table, success)
                yield _filed(batch, row, table, cells)

    filed = "table int, bucket string, key long, vector array<double>"
    index = materialize(vectors.mapInArrow(file, filed))
    blocks = index.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    index = index.join(blocks, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    probes = queries.mapInArrow(visit, filed).join(blocks, ["table", "bucket"])
    probes = probes.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def rank(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        names = {"query_id": pa.int64(), "key": pa.int64(), "score": pa.float64()}
        if not len(candidates) or not len(asked):
            return pa.table({name: pa.array([], kind) for name, kind in names.items()})
        keys, ids = candidates.column("key").to_numpy(), asked.column("key").to_numpy()
        rows, wanted = matrix(candidates.column("vector"), width), matrix(asked.column("vector"), width)
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], rows[order]
        found = []
        for first in range(0, len(ids), 256):
            some = ids[first : first + 256]
            scores = wanted[first : first + 256] @ rows.T
            scores[some[:, None] == keys[None, :]] = -np.inf
            most = min(count, len(keys))
            limit = -np.partition(-scores, most - 1, axis=1)[:, most - 1 : most]
            query, match = np.nonzero((scores >= limit - 1e-9 * np.abs(limit)) & (scores > -np.inf))
            exact = (wanted[first + query] * rows[match]).sum(1)  # summed alike for equal vectors, so that they tie
            best = np.lexsort((keys[match], -exact, query))
            query, match, exact = query[best], match[best], exact[best]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < count
            found.append((some[query[kept]], keys[match[kept]], exact[kept]))
        return pa.table({name: np.concatenate(values) for name, values in zip(names, zip(*found, strict=True), strict=True)})

    group = ["table", "bucket", "block"]
    found = (
        index.select(*group, "key", "vector")
        .groupBy(*group)
        .cogroup(probes.select(*group, "key", "vector").groupBy(*group))
        .applyInArrow(rank, "query_id long, key long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    merged = found.groupBy("query_id", "key").agg(F.max("score").alias("score"))
    return materialize(merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def _filed(batch: pa.RecordBatch, rows: np.ndarray, table: int, cells: np.ndarray) -> pa.RecordBatch:
    """Rows of a batch with the table and the bucket that each goes to."""
    taken = batch.take(pa.array(rows))
    buckets = pa.array([",".join(map(str, cell)) for cell in cells.tolist()], pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(rows), table, np.int32)), buckets, taken.column("key"), taken.column("vector")],
        ["table", "bucket", "key", "vector"],
    )


def _visited(places: np.ndarray, hashing: _Hashing, table: int, success: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that the queries visit in a table: query row and bucket cells.

    Along a direction, a match lies a normally distributed step from the query.
    The chances of a cell's places along all directions multiply; buckets are
    visited from the likeliest on until their chances add up to ``success``.
    """
    reach = np.ceil(np.linalg.norm(hashing.directions[table], axis=1) / hashing.width).astype(int) + 1
    spread = hashing.distance / hashing.width * math.sqrt(2)
    cells, chances = np.zeros((1, 0), np.int64), np.ones((len(places), 1))
    for place, most in zip(places.T, reach, strict=True):
        edges = np.arange(-most, most + 2)
        below = np.vectorize(math.erf)((edges - place[:, None]) / spread)
        chances = (chances[:, :, None] * np.diff(below)[:, None, :] / 2).reshape(len(places), -1)
        cells = np.array([(*cell, edge) for cell, edge in itertools.product(map(tuple, cells), edges[:-1])])
    order = np.argsort(-chances, axis=1, kind="stable")
    sorted_chances = np.take_along_axis(chances, order, 1)
    row, turn = np.nonzero(np.cumsum(sorted_chances, axis=1) - sorted_chances < success)
    return row, cells[order[row, turn]]

"""Exact join of texts whose word shingle sets have a Jaccard similarity above a threshold.

The global order of shingles is cut into fragments by their hash. Each fragment
sees its part of every set, so it knows which of its shingles several sets
share. A set links with another only if enough of its shingles are shared, and
two linked sets meet in one of their rarest shared shingles; for the pairs that
remain, every fragment's partial overlap is counted separately and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import chunks, shingle_hashes
from tidemark.llm.storage import materialize

#: Shingles that one fragment takes on average; bounds the memory of its task.
FRAGMENT_SHINGLES = 2_000_000
#: Least number of fragments, so that small inputs are spread over the executors too.
FRAGMENTS = 32


def similar_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group rows whose texts are linked by a chain of similar texts.

    Two texts link when their sets of distinct ``width``-word shingles (words
    split at ASCII white space, A-Z read as a-z) satisfy
    ``100 * intersection >= percent * union``. Returns one row per input row:
    ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by
    links, the row itself included.

    Texts with equal sets form one class and are compared once. A null or empty
    text has no shingles, links with nothing and is its own component. Keys may
    repeat; a row without a key takes the component of its text, null if no
    row of it has a key.
    """
    sets = materialize(_shingle_sets(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), width))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(FRAGMENTS, -(-total // FRAGMENT_SHINGLES))
    segments = materialize(_shared_segments(docs.select(F.col(text).alias("text")), width, fragments))
    links = _links(segments, percent)

    components = connected_components(links)
    member = sets.join(components.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "signature"))
    )
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return member.join(smallest, "component", "left").select(
        F.col("doc_id").alias(key),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _signatures(text: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and order-free 64-bit signature of every text's shingle set."""
    sizes = np.bincount(text, minlength=rows)
    signatures = np.zeros(rows, np.uint64)
    if len(text):
        present = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[present]
        signatures[present] = np.add.reduceat(hashes * (hashes | np.uint64(1)), starts)
    return sizes, signatures.view(np.int64)


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Key, set size and set signature of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column("text")):
                rows = len(offsets) - 1
                sizes, signatures = _signatures(*shingle_hashes(data, offsets, width), rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, rows), pa.array(sizes), pa.array(signatures)],
                    ["doc_id", "n_shingles", "signature"],
                )

    key_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(measure, f"doc_id {key_type}, n_shingles long, signature long")


def _shared_segments(docs: DataFrame, width: int, fragments: int) -> DataFrame:
    """Per set and fragment, the shingles that at least two different sets have.

    A shingle is written as one number that sorts by the count of sets it is
    in, then by its hash, the same in every set. A task sends each set on once,
    so few of a large group of copies meet in one fragment.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for _, data, offsets in chunks(batch.column("text")):
                text, hashes = shingle_hashes(data, offsets, width)
                sizes, signatures = _signatures(text, hashes, len(offsets) - 1)
                fresh = np.zeros(len(sizes), bool)
                for place in np.flatnonzero(sizes):
                    signature = int(signatures[place])
                    fresh[place] = signature not in sent
                    sent.add(signature)
                text, hashes = text[fresh[text]], hashes[fresh[text]]
                if len(text) == 0:
                    continue
                fragment = ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(fragment, kind="stable")
                text, hashes, fragment = text[order], hashes[order], fragment[order]
                numbers, starts = np.unique(fragment, return_index=True)
                rows = []
                for number, start, end in zip(numbers, starts, [*starts[1:], len(text)], strict=True):
                    present, counts = np.unique(text[start:end], return_counts=True)
                    rows.append(
                        (int(number), signatures[present].tobytes(), sizes[present].tobytes(), counts.tobytes(), hashes[start:end].tobytes())
                    )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*rows, strict=True)],
                    ["fragment", "signatures", "sizes", "counts", "hashes"],
                )

    def shared(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        signatures, sizes, counts = (joined(name, np.int64) for name in ("signatures", "sizes", "counts"))
        starts = np.cumsum(counts) - counts
        _, first = np.unique(signatures, return_index=True)  # equal sets have equal segments here: keep one
        keep = np.zeros(len(signatures), bool)
        keep[first] = True
        hashes = joined("hashes", np.uint64)[np.repeat(keep, counts)]
        frequency = np.empty(len(hashes), np.int32)
        for residue in range(8):  # an eighth at a time, to need less memory
            chosen = (hashes & np.uint64(7)) == residue
            _, place, found = np.unique(hashes[chosen], return_inverse=True, return_counts=True)
            frequency[chosen] = found[place]
        common = frequency > 1
        ranked = (np.minimum(frequency[common], 32767).astype(np.int64) << 48) | (hashes[common] >> np.uint64(16)).astype(np.int64)
        owner = np.repeat(np.flatnonzero(keep).astype(np.int32), counts[keep])[common]
        present, lengths = np.unique(owner, return_counts=True)
        return pa.table(
            {
                "fragment": pa.repeat(table.column("fragment")[0], len(present)) if len(table) else pa.array([], pa.int64()),
                "signature": signatures[present],
                "n_shingles": sizes[present],
                "shingles": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ranked)
                ),
            }
        )

    pieces = docs.mapInArrow(cut, "fragment long, signatures binary, sizes binary, counts binary, hashes binary")
    return pieces.groupBy("fragment").applyInArrow(
        shared, "fragment long, signature long, n_shingles long, shingles array<long>"
    )


def _links(segments: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same sets as all pairs above the threshold do."""
    shared = segments.groupBy("signature", "n_shingles").agg(F.sum(F.size("shingles")).alias("n_shared"))
    able = shared.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    parts = materialize(segments.join(able, ["signature", "n_shingles"]))

    # Unshared shingles come first in the order, so places count from their number on.
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    prefix = (
        parts.groupBy("signature", "n_shingles", "n_shared")
        .agg(F.sort_array(F.flatten(F.collect_list("shingles"))).alias("shingles"))
        .select(
            "signature",
            "n_shingles",
            "n_shared",
            F.posexplode(F.slice("shingles", F.lit(1), (F.col("n_shared") - needed + 1).cast("int"))).alias("place", "shingle"),
        )
        .withColumn("left", F.col("n_shared") - F.col("place"))
    )
    prefix = materialize(prefix.drop("place"))

    # First compare all sets that meet in a shingle with the one that shares most of itself.
    leaders = prefix.groupBy("shingle").agg(
        F.max_by(F.struct("signature", "n_shingles", "left"), F.struct(F.col("n_shared") / F.col("n_shingles"), "signature")).alias("leader")
    )
    met = prefix.join(leaders, "shingle")
    met = met.where(F.col("leader.signature") != F.col("signature")).where(
        _can_link("n_shingles", "left", "leader.n_shingles", "leader.left", percent)
    )
    first = materialize(_verified(met.select(F.col("leader.signature").alias("a"), F.col("signature").alias("b")), parts, percent))

    # Then compare all pairs that this has not connected yet.
    known = connected_components(first)
    labelled = prefix.join(known.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "component", F.coalesce("component", "signature")
    )
    columns = ["signature", "n_shingles", "left", "component"]
    other = labelled.select("shingle", *(F.col(name).alias(f"other_{name}") for name in columns))
    rest = labelled.join(
        other,
        (labelled["shingle"] == other["shingle"])
        & (F.col("signature") < F.col("other_signature"))
        & (F.col("component") != F.col("other_component"))
        & _can_link("n_shingles", "left", "other_n_shingles", "other_left", percent),
    ).select(F.col("signature").alias("a"), F.col("other_signature").alias("b"))
    return first.unionAll(_verified(rest, parts, percent))


def _can_link(size: str, left: str, other_size: str, other_left: str, percent: int) -> Column:
    """Whether what is left from the first common shingle on can hold the overlap that a link needs."""
    return F.least(left, other_left) * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent


def _verified(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose partial overlaps, counted per fragment and summed, reach the threshold."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = parts.select(F.col("signature").alias("a"), "fragment", F.col("n_shingles").alias("size_a"), F.col("shingles").alias("part_a"))
    right = parts.select(F.col("signature").alias("b"), "fragment", F.col("n_shingles").alias("size_b"), F.col("shingles").alias("part_b"))
    overlap = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("overlap"))
    )
    return overlap.where(F.col("overlap") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent).select("a", "b")

"""How the sources of each language differ in their use of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import WHITE_SPACE, chunks
from tidemark.llm.storage import materialize

#: A term: letters A-Z, read as a-z, and all signs beyond ASCII.
TERM = r"[^\x00-\x60\x7B-\x7F]+"
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Text bytes and documents that are counted together; documents have 16-bit places.
BLOCK_BYTES, BLOCK_DOCUMENTS = 16_000_000, 2**15
#: Terms whose shares are compared in one go.
SLICE_TERMS = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE, _IS_LETTER = np.zeros(256, bool), np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_COUNTS = "lang string, chunk string, block long, documents array<smallint>, occurrences map<string,int>"


def source_divergence(docs: DataFrame, text: str = "text", min_documents: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """Compare the word shares of the sources within each language (columns ``lang`` and ``source``).

    A language keeps the terms that occur in at least ``min_documents`` of its
    documents. With n terms kept and N their occurrences in a group of documents,
    a term that occurs there c times has the share 1 + floor(10^9 (c + s) / (N + s n)),
    where s is ``smoothing``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    for the part ``pair`` every other source of the language with the sum of the
    differences of all shares, and for the part ``term`` the ``top`` terms that
    the source uses more than its language does, with the difference. Ranks
    start at 1, at the largest value; ties go by item. Nulls count as empty
    texts and names. A source without kept terms still takes part.
    """
    own = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(alias) for name, alias in ((text, "text"), ("lang", "lang"), ("source", "source"))))
    counts = materialize(term_counts(own, min_documents))
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = materialize(
        own.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
    )
    shares = counts.withColumn("lang_count", F.sum("count").over(Window.partitionBy("lang", "term"))).join(sources, ["lang", "source"])
    shares = shares.withColumns({"share": _share("count", "total", smoothing), "lang_share": _share("lang_count", "lang_total", smoothing)})
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (
        shares.where("share > lang_share")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )
    absent = sources.withColumn("count", F.lit(0)).withColumn("share", F.when(F.col("terms") > 0, _share("count", "total", smoothing)).otherwise(0))
    pairs = _distances(shares, absent).withColumn("rank", F.row_number().over(best))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(typical)


def _share(count: str, total: str, smoothing: int) -> Column:
    return F.expr(f"1 + (cast({UNIT} as decimal(10)) * ({count} + {smoothing})) div ({total} + {smoothing} * terms)")


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences of every kept term per ``lang`` and ``source``: ``lang``, ``source``, ``term``, ``count``.

    Texts are counted as chunks between white space, without the signs around
    them. Every different chunk of the whole corpus is split into its terms once,
    and hands them to its counts; a chunk of letters alone is its own term.
    Documents in which a term occurs in several chunks count once.
    """
    counts = materialize(docs.select("text", "lang", "source").mapInArrow(_count_chunks, _COUNTS))
    is_term = F.col("chunk").rlike(f"^{TERM}$")
    terms = counts.where(~is_term).select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    rows = counts.where(is_term).withColumnRenamed("chunk", "term").unionByName(counts.where(~is_term).join(terms, "chunk").drop("chunk"))

    # The documents of all chunks of a term are at least as many as those of the term.
    of_term = Window.partitionBy("lang", "term")
    likely = rows.withColumn("most", F.sum(F.size("documents")).over(of_term)).where(F.col("most") >= min_documents)
    blocks = likely.groupBy("lang", "term", "block").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("documents")))).alias("documents"), F.collect_list("occurrences").alias("occurrences")
    )
    kept = blocks.withColumn("all_documents", F.sum("documents").over(of_term)).where(F.col("all_documents") >= min_documents)
    by_source = kept.select("lang", "term", F.explode("occurrences").alias("occurrences")).select("lang", "term", F.explode("occurrences").alias("source", "count"))
    return by_source.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            rows = batch.slice(first, BLOCK_DOCUMENTS)
            for start, data, offsets in chunks(rows.column("text"), BLOCK_BYTES):
                own = rows.slice(start, len(offsets) - 1)
                counted = block_counts(data, offsets, own.column("lang"), own.column("source"), block)
                block += 1
                yield from (counted.slice(row, 50_000) for row in range(0, counted.num_rows, 50_000))


def block_counts(data: np.ndarray, offsets: np.ndarray, lang: pa.Array, source: pa.Array, block: int) -> pa.RecordBatch:
    """Documents and occurrences by source of every language's chunks in a run of texts, given as bytes and offsets."""
    first, last = _chunk_bounds(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[first] += 1
    inside[last + 1] -= 1
    letters = _LOWER[data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]]
    bounds = np.concatenate([[0], np.cumsum(last + 1 - first)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    langs, sources = lang.dictionary_encode(), source.dictionary_encode()

    # Number the documents source by source, so that sorting by number also sorts by source.
    size, source_codes = len(offsets) - 1, _codes(sources)
    order = np.argsort(source_codes, kind="stable")
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    document = np.repeat(np.arange(size), np.diff(np.searchsorted(first, offsets)))
    entry = (_codes(langs)[document] * len(words.dictionary) + _codes(words)) * size + place[document]
    entry, times = np.unique(entry, return_counts=True)
    chunk, place = np.divmod(entry, max(1, size))
    by_source = source_codes[order][place]

    new_chunk = np.diff(chunk, prepend=-1) != 0
    new_source = np.flatnonzero(new_chunk | (np.diff(by_source, prepend=-1) != 0))
    rows = np.flatnonzero(new_chunk)
    occurrences = np.add.reduceat(times, new_source) if len(times) else times
    row_lang, row_word = np.divmod(chunk[rows], max(1, len(words.dictionary)))
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(pa.array(row_lang)),
            words.dictionary.take(pa.array(row_word)),
            pa.array(np.full(len(rows), block)),
            pa.ListArray.from_arrays(_bounds(rows, len(entry)), pa.array(place.astype(np.int16))),
            pa.MapArray.from_arrays(
                _bounds(np.searchsorted(new_source, rows), len(new_source)),
                sources.dictionary.take(pa.array(by_source[new_source])),
                pa.array(occurrences.astype(np.int32)),
            ),
        ],
        ["lang", "chunk", "block", "documents", "occurrences"],
    )


def _chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last letter of every chunk that has one; white space and text ends part chunks."""
    breaks = _IS_SPACE[data]
    breaks[offsets[1:-1][offsets[1:-1] < len(data)]] = True
    letters = np.flatnonzero(_IS_LETTER[data])
    is_first = np.diff(np.cumsum(breaks, dtype=np.int32)[letters], prepend=-1) != 0
    return letters[is_first], letters[np.append(is_first[1:], True)[: len(letters)]]


def _codes(values: pa.DictionaryArray) -> np.ndarray:
    return values.indices.to_numpy().astype(np.int64)


def _bounds(starts: np.ndarray, end: int) -> pa.Array:
    return pa.array(np.append(starts, end).astype(np.int32))


def _distances(shares: DataFrame, absent: DataFrame) -> DataFrame:
    """Sum of share differences for every ordered pair of sources in a language.

    ``shares`` has the terms that a source uses, ``absent`` the share of all others.
    Terms are compared in slices, so that no task holds all terms of a language.
    """
    slices = F.greatest(F.lit(1), F.ceil(F.col("terms") / SLICE_TERMS)).cast("int")
    rows = shares.select("lang", F.pmod(F.hash("term"), slices).alias("slice"), "source", "term", "share").unionByName(
        absent.select("lang", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), "source", F.lit(None).cast("string").alias("term"), "share")
    )
    parts = rows.groupBy("lang", "slice").applyInArrow(slice_distances, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def slice_distances(rows: pa.Table) -> pa.Table:
    """Differences between all sources, summed over the terms of one slice; rows without a term hold the share of absent ones."""
    sources, terms = (rows.column(name).combine_chunks().dictionary_encode() for name in ("source", "term"))
    source, share = _codes(sources), rows.column("share").to_numpy()
    absent = terms.indices.is_null().to_numpy(zero_copy_only=False)
    usual = np.zeros(len(sources.dictionary), np.int64)
    usual[source[absent]] = share[absent]
    table = np.repeat(usual[:, None], len(terms.dictionary), axis=1)
    table[source[~absent], terms.indices.filter(pa.array(~absent)).to_numpy()] = share[~absent]
    sums = np.stack([np.abs(table - own).sum(axis=1) for own in table])
    one, other = np.nonzero(~np.eye(len(usual), dtype=bool))
    lang = pa.repeat(rows.column("lang")[0], len(one))
    return pa.table({"lang": lang, "source": sources.dictionary.take(pa.array(one)), "item": sources.dictionary.take(pa.array(other)), "value": sums[one, other]})

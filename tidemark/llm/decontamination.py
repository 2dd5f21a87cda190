"""Benchmark passages in training texts: where they stand, and texts without them."""

from __future__ import annotations

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

#: What separates words once A-Z are lower case: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word of a text as it stands, with the separators behind it, and those before the first word.
PIECE = r"(?:^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)?[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
#: Most bytes of benchmark windows that are broadcast at once; more of them take several scans.
BROADCAST_BYTES = 64_000_000


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", width: int = 10
) -> DataFrame:
    """Find the words of every text that belong to ``width`` consecutive words of a benchmark item.

    Both tables have their texts in the column ``text``. Words are compared
    without punctuation and without the case of A-Z. An item of fewer words
    counts as one run; one without words has none. Returns a row for every row of
    ``docs``: ``key``, ``n_words``, ``hit_words`` (places of the words, from 0,
    in no order) and ``items`` (ids as strings, sorted, each once). Null and empty
    texts have no words; an item without an id is found but not listed.
    """
    found = _passages(docs, benchmark, key, text, item, width)
    repeated = found.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
    return repeated.select(F.col("key").alias(key), F.col("n_words").cast("long"), "hit_words", "items")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", width: int = 10, most_share: float = 0.5
) -> DataFrame:
    """Cut benchmark passages out of texts, and drop texts of which they are more than ``most_share``.

    A removed word takes the separators behind it along. Rows without a passage
    stay as they are, nulls included; the columns are those of ``docs``.
    """
    found = _passages(docs, benchmark, key, text, item, width).where(F.size("hit_words") > 0)
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("row_key"), F.col(text).alias("text"), _text_hash(text).alias("row_hash"))
    same = F.col("row_hash").eqNullSafe(F.col("text_hash")) & F.col("row_key").eqNullSafe(F.col("key"))
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_words") - 1), "hit_words")
    cleaned = F.array_join(F.transform(kept, lambda place: F.get("pieces", place)), "")
    pieces = F.when(F.col("hit_words").isNotNull(), F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)))
    return (
        rows.join(found, same, "left")
        .where(F.coalesce(F.size("hit_words") <= most_share * F.col("n_words"), F.lit(True)) | F.col("hit_words").isNull())
        .withColumn("pieces", pieces)
        .withColumn("text", F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(cleaned))
        .select(*(F.col("text" if name == text else f"row.`{name}`").alias(name) for name in docs.columns))
    )


def _text_hash(text: str) -> Column:
    return F.xxhash64(text, F.length(text))


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _window(width: int) -> list[Column]:
    """The words of a window from ``start`` on; null beyond its ``length``."""
    return [F.when(F.col("length") > place, F.get("words", F.col("start") + place)) for place in range(width)]


def _item_windows(benchmark: DataFrame, text: str, item: str, width: int) -> DataFrame:
    """Every distinct window of the benchmark, with its hash and the items that hold it."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), _words(text).alias("words")).where(F.size("words") > 0)
    starts = words.withColumn("length", F.least(F.size("words"), F.lit(width)))
    starts = starts.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
    windows = starts.select("item", "length", F.xxhash64(*_window(width)).alias("hash"), F.concat_ws(" ", *_window(width)).alias("window"))
    return windows.groupBy("hash", "length", "window").agg(F.collect_set("item").alias("items"))


def _passages(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, width: int) -> DataFrame:
    """Hit words and items of every different pair of key and text, and the number of its rows."""
    windows = materialize(_item_windows(benchmark, text, item, width))
    size = F.sum(F.octet_length("window") + 24 * F.size("items") + 64)
    held = windows.agg(size.alias("bytes"), F.sort_array(F.collect_set("length")).alias("lengths")).first()
    scans = ceil((held["bytes"] or 1) / BROADCAST_BYTES)
    texts = docs.select(F.col(key).alias("key"), _text_hash(text).alias("text_hash"), _words(text).alias("words"))
    hits = reduce(
        DataFrame.unionAll,
        (_scan(texts, windows.where(F.pmod("hash", F.lit(scans)) == scan), held["lengths"] or [width], width, scan) for scan in range(scans)),
    )
    places = F.flatten(F.transform("windows", lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1)))
    return (
        hits.groupBy("key", "text_hash", "n_words")
        .agg(F.sum("rows").alias("rows"), F.collect_set("window").alias("windows"), F.collect_set("items").alias("items"))
        .select("key", "text_hash", "n_words", "rows", F.array_distinct(places).alias("hit_words"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )


def _scan(texts: DataFrame, windows: DataFrame, lengths: list[int], width: int, scan: int) -> DataFrame:
    """One row per text (in the first scan only) and one per window of it that the benchmark has.

    The row of a text starts at -1. Windows are looked up by hash; their words
    are compared only where hashes agree.
    """
    starts = texts.select("*", F.size("words").alias("n_words"), F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("start"))
    if len(lengths) > 1:
        starts = starts.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    else:
        starts = starts.withColumn("length", F.lit(lengths[0]))
    own_row = (F.col("start") == -1) & (F.col("length") == lengths[0]) & F.lit(scan == 0)
    starts = starts.where(own_row | (F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
    known = F.broadcast(windows.select("hash", F.col("length").alias("known_length"), "window", "items"))
    found = starts.join(known, F.xxhash64(*_window(width)) == F.col("hash"), "left")
    same = (F.col("length") == F.col("known_length")) & (F.concat_ws(" ", *_window(width)) == F.col("window"))
    return found.where((F.col("start") == -1) | same).select(
        "key",
        "text_hash",
        "n_words",
        (F.col("start") == -1).cast("int").alias("rows"),
        F.when(F.col("start") >= 0, F.struct("start", "length")).alias("window"),
        F.when(F.col("start") >= 0, F.col("items")).alias("items"),
    )

"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import from_files, materialize, row_key

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of every source's shuffled order; running sums go slice by slice, so a source never meets in one task.
SLICES = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Words that every source should give to a mix.

    ``sizes`` has one row per source: ``source`` and ``source_size``. The
    sources, by code point and null last, take the weights in turn and share
    ``budget_share`` of all words in proportion. No target exceeds
    ``max_repeats`` times the source's size; what is cut off goes to the others
    by weight until none is above. Adds ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    places = F.array(*(F.lit(float(weight)) for weight in weights))
    weighted = sizes.withColumn(
        "weight", F.get(places, (F.row_number().over(order) - 1) % len(weights))
    ).withColumn("most", F.col("source_size") * float(max_repeats))
    # Sources fill up in the order of most / weight. The level that the others share grows with
    # each source that fills up and would shrink afterwards, so it is the greatest of all.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * budget_share
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levels.withColumn("target", F.least("most", F.col("level") * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Plan how often each document goes into a mix with the given source weights.

    Every source sends its documents in a fixed shuffled order, again and again
    if its target exceeds its size. A document's virtual finish time is the
    number of words its source has sent by its end, divided by the source's
    target. Served in this order, all sources advance in proportion to their
    targets, and as the targets add up to the total budget, the budget runs out
    at virtual time 1. A document on that line is taken if at least half of it
    lies before.

    Returns one row per input row: ``key``, ``size`` (words; null text: 0),
    ``source`` and ``source_size``, ``target``, ``finish_times`` (one per time
    the document is taken) and ``taken`` (words taken, repeats counted). Rows
    without words are taken as often as the words around them. Equal rows count
    each for itself. The shuffle depends only on ``seed``, key and size. The other
    options are those of :func:`source_targets`, and the columns ``source`` and ``text``.
    """
    names = ("source", "size", "source_size", "target", "finish_times", "taken")
    return _plan(docs, key, **options).select(F.col("key").alias(key), *names)


def _plan(
    docs: DataFrame,
    key: str,
    own: Column | None = None,
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = (3, 1, 2),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """The plan of :func:`mix_sources` by ``key``, with the column ``own`` to find each row again if it is given."""
    kept = [] if own is None else ["own"]
    docs = materialize(
        docs.select(
            F.col(key).alias("key"),
            *([] if own is None else [own.alias("own")]),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("shuffle", F.xxhash64(F.lit(seed), "key", "size"))
        .withColumn("slice", F.pmod("shuffle", F.lit(SLICES)).cast("int"))
    )
    slices = docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    slices = slices.withColumn(
        "before", F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    )
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_repeats)
    def same_source(other: str) -> Column:
        return F.col("s.source").eqNullSafe(F.col(f"{other}.source"))

    slices = slices.alias("s").join(targets.alias("t"), same_source("t")).select("s.*", "source_size", "target")

    in_slice = Window.partitionBy("s.source", "s.slice").orderBy("shuffle", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = (
        docs.alias("s")
        .join(slices.alias("p"), same_source("p") & (F.col("s.slice") == F.col("p.slice")))
        .select("key", *kept, "s.source", "size", "source_size", "target", (F.col("before") + F.sum("size").over(in_slice)).alias("sent"))
    )
    turns = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: turn * F.col("source_size") + F.col("sent"))
    taken = F.filter(turns, lambda end: end - F.col("size") / 2 <= F.col("target"))
    finish_times = F.transform(taken, lambda end: _ratio(end, F.col("target")))
    return sent.withColumn("finish_times", finish_times).withColumn("taken", F.size("finish_times") * F.col("size"))


def _ratio(words: Column, target: Column) -> Column:
    return F.when(target > 0, words / target).otherwise(F.lit(0.0))


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the documents, repeats included, sorted by virtual finish time.

    Takes the options of :func:`mix_sources` and keeps the columns of ``docs``.
    Every row follows its own plan, whatever its key.
    """
    docs = from_files(docs)
    plan = _plan(docs, key, row_key(), **options).select("own", F.explode("finish_times").alias("time"))
    return (
        docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("own"))
        .join(plan, "own")
        .select("row", "time")
        .repartitionByRange("time")
        .sortWithinPartitions("time")
        .select("row.*")
    )

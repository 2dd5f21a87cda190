"""Similarity operators against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.components import connected_components
from tidemark.llm.similarity_join import similar_groups
from tidemark.llm.vector_duplicates import near_duplicate_vectors
from tidemark.llm.vector_search import largest_products


def _components(count: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, i) for i in range(50, 60)] + [(70, 70), (None, 3)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 0) | dict.fromkeys(range(51, 61), 50)


def test_similar_texts_match_brute_force(spark):
    random.seed(5)
    base = [[random.choice("abcdefghijklmnop") * random.randint(1, 3) for _ in range(60)] for _ in range(6)]
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for words in base:
        for changes in (0, 0, 1, 1, 2, 4, 8):
            copy = list(words)
            for place in random.sample(range(60), changes):
                copy[place] = "changed" + str(random.randint(0, 9))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similar_groups(rows, width=3, percent=80).orderBy("doc_id").collect()
    assert [row["component_id"] for row in found] == _components(len(texts), links)
    assert [row["n_shingles"] for row in found] == [len(own) for own in sets]
    assert similar_groups(rows.limit(0)).count() == 0


def _vectors() -> list[tuple[int, list[float] | None]]:
    random_numbers = np.random.default_rng(3)
    rows = random_numbers.standard_normal((400, 16))
    rows[300:340] = rows[0] + 0.1 * random_numbers.standard_normal((40, 16))
    rows[340:360] = rows[1]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None, *[1.0] * 15], []]
    return [*((i, row.tolist()) for i, row in enumerate(rows)), *((400 + i, row) for i, row in enumerate(odd))]


def _table(spark: SparkSession, numbers: np.ndarray) -> DataFrame:
    embedding = pa.FixedSizeListArray.from_arrays(pa.array(numbers.ravel()), numbers.shape[1]).cast(pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": np.arange(len(numbers)), "embedding": embedding}))


def test_near_duplicate_vectors_match_brute_force(spark):
    vectors = _vectors()
    unit = np.array([row for _, row in vectors[:400]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.95) & ~np.eye(400, dtype=bool)
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(rows).orderBy("vec_id").collect()
    assert [row["n_links"] for row in found] == [*close.sum(1).tolist(), 0, 0, 0, 0, 0]
    assert [row["component_id"] for row in found] == _components(405, list(zip(*np.nonzero(close), strict=True)))
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [1000, 4000])
def test_links_within_a_dense_group_are_all_found(spark, dense):
    random_numbers = np.random.default_rng(4)
    numbers = random_numbers.standard_normal((12_000, 32))
    numbers[:dense] = numbers[0] + 0.15 * random_numbers.standard_normal((dense, 32))
    found = near_duplicate_vectors(_table(spark, numbers)).orderBy("vec_id").toPandas()
    unit = numbers / np.linalg.norm(numbers, axis=1, keepdims=True)
    assert found.n_links.tolist() == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()


def test_search_finds_the_largest_products(spark):
    vectors = _vectors()
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = largest_products(rows, rows.where("vec_id % 20 = 0"), count=10).toPandas()
    numbers = np.array([row for _, row in vectors[:400]])
    hits = 0
    for query in range(0, 400, 20):
        scores = (numbers * numbers[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len({*best} & {*own.vec_id})
    assert hits >= 0.9 * 200
    few = largest_products(rows.where("vec_id < 4"), rows.where("vec_id = 0"), count=10)
    assert few.count() == 3
    assert largest_products(rows.limit(0), rows, count=3).count() == 0


def test_search_finds_neighbours_among_many_vectors(spark):
    random_numbers = np.random.default_rng(8)
    numbers = random_numbers.standard_normal((200_000, 16))
    numbers /= np.linalg.norm(numbers, axis=1, keepdims=True)
    rows = _table(spark, numbers)
    found = largest_products(rows, rows.where("vec_id % 1000 = 0"), count=20).toPandas()
    hits = 0
    for query in range(0, len(numbers), 1000):
        scores = numbers @ numbers[query]
        scores[query] = -np.inf
        hits += len({*np.argpartition(-scores, 20)[:20]} & {*found[found.query_id == query].vec_id})
    assert hits >= 0.9 * 20 * 200

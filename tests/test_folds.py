"""Time-ordered folds and splits computed as columns of each row."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import folds


def indexed_rows(spark, n, series=1):
    df = spark.createDataFrame([(series, 100 + i) for i in range(n)], "series_id long, date_id long")
    return folds.with_fold_context(df)


def test_walk_forward_from_the_end(spark):
    rows = indexed_rows(spark, 8990).withColumn("fold", folds.walk_forward_fold(1500, 120))
    table = folds.fold_table(rows).orderBy("fold").collect()
    assert len(table) == 62
    assert table[0].test_start == 100 + 8870
    assert table[-1].test_start == 100 + 1550
    assert table[-1].train_end == 100 + 1549
    assert all(r.train_start == 100 for r in table)


def test_walk_forward_folds_from_the_start_end_with_a_shorter_one(spark):
    rows = indexed_rows(spark, 100).withColumn("fold", folds.walk_forward_fold(30, 20, anchor="start"))
    sizes = [(r["fold"], r["count"]) for r in rows.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [(None, 30), (0, 20), (1, 20), (2, 20), (3, 10)]


def test_expanding_folds_cover_the_last_blocks(spark):
    rows = indexed_rows(spark, 100).withColumn("fold", folds.expanding_fold(5))
    table = folds.fold_table(rows).orderBy("fold").collect()
    m = 100 // 6
    assert [r.test_start - 100 for r in table] == [100 - (5 - j) * m for j in range(5)]
    assert all(r.test_end - r.test_start + 1 == m for r in table)


def test_contiguous_blocks_put_extra_rows_first(spark):
    rows = indexed_rows(spark, 12).withColumn("block", folds.contiguous_block(5))
    sizes = [r["count"] for r in rows.groupBy("block").count().orderBy("block").collect()]
    assert sizes == [3, 3, 2, 2, 2]


def test_random_holdout_size_and_stability(spark):
    df = spark.createDataFrame([(s, d) for s in (1, 2) for d in range(250)], "series_id long, date_id long")
    a = folds.random_holdout(df, 0.01, seed=9)
    b = folds.random_holdout(df.repartition(5), 0.01, seed=9)
    counts = {r.series_id: r["count"] for r in a.where("holdout").groupBy("series_id").count().collect()}
    assert counts == {1: 3, 2: 3}
    key = ["series_id", "date_id"]
    assert sorted(a.where("holdout").select(*key).collect()) == sorted(b.where("holdout").select(*key).collect())
    assert a.where(F.col("holdout").isNull()).count() == 0

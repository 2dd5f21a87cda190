"""The corpus pipeline stage by stage on small made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import mixing


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    story = "a long enough calm story about rivers hills and small towns that nobody minds reading twice"
    rows = [
        (1, story, "en", "a", 9),
        (2, story + " today", "en", "a", 9),
        (3, "write to someone@mail.example.com soon", "en", "b", 9),
        (4, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["drop toxic documents"](spark, docs, folder)
    assert clean.count() == 4
    single = stages["drop near copies"](spark, clean, folder)
    assert {row["doc_id"] for row in single.collect()} == {1, 3, 4}
    redacted = stages["redact personal data"](spark, single, folder)
    assert "write to [EMAIL] soon" in {row["text"] for row in redacted.collect()}
    mixed = stages["mix sources"](spark, redacted, folder)
    assert mixed.columns == docs.columns
    assert stages["tokenize"](spark, mixed, folder).where("doc_id = 3 and n_tokens > 0").count() > 0


def test_near_copies_are_told_by_text_not_by_id(spark):
    river, market = "the river runs slowly past the old mill", "every morning the market opens before the sun"
    texts = [(7, river), (7, market), (None, "nobody has numbered this quiet little text yet"), (None, river), (8, market), (None, None)]
    rows = [(key, text, 1) for key, text in texts]
    single = dict(corpus_pipeline.STAGES)["drop near copies"](spark, spark.createDataFrame(rows, "doc_id long, text string, row long"), "")
    assert single.columns == ["doc_id", "text", "row"]
    assert sorted(map(str, single.select("doc_id", "text").toPandas().text)) == sorted(map(str, [river, market, texts[2][1], None]))


def test_empty_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    assert docs.count() == 0


def test_columns_named_like_scores_and_keys_stay(spark, data_root):
    rows = [(1, "a calm text about rivers and hills", 7, 8, 9, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, toxicity long, own long, time long").withColumns(
        {"source": F.lit("a"), "lang": F.lit("en"), "n_chars": F.lit(34).cast("long")})
    expected = docs.collect()
    for _, stage in corpus_pipeline.STAGES[:-2]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.collect() == expected


def test_rows_without_ids_are_mixed_one_by_one(spark):
    rows = [(None, "w " * (1 + n % 7), "a" if n % 3 else "b") for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = F.sum(F.regexp_count("text", F.lit(r"\S+")))
    mixed = {row["source"]: row["n"] for row in mixing.mixed_documents(docs).groupBy("source").agg(size.alias("n")).collect()}
    targets = mixing.mix_sources(docs).groupBy("source").agg(F.first("target").alias("target")).collect()
    assert all(abs(mixed[row["source"]] - row["target"]) <= 7 for row in targets)

"""Prepare a corpus for training: clean, deduplicate, redact, mix and tokenize its documents.

Each stage takes the session, the documents that the stage before kept, and the
data folder. ``run`` writes every stage's result as Parquet and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, mixing, private_data, queries, similarity_join, toxicity
from tidemark.llm.storage import from_files, materialize, read_table, row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is below 0.3; texts without words are clean."""
    names = docs.columns
    numbered = docs.toDF(*(str(place) for place in range(len(names))))  # apart from what the operator adds
    scored = toxicity.score_toxicity(numbered, queries.toxicity_model(spark, sf_dir), text=str(names.index("text")))
    return scored.where("toxicity < 0.3").select(numbered.columns).toDF(*names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar texts.

    Texts are similar if their sets of five-word shingles are at least 80%
    alike. Ids may repeat or be null; a row without an id stays only if its
    group has none.
    """
    docs = from_files(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("own"))
    groups = similarity_join.similar_groups(docs.select("text", place.alias("place")), key="place", width=5, percent=80)
    first = groups.where("place = component_id").select("place.own")
    return docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("own")).join(first, "own", "left_semi").select("row.*")


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark such as [EMAIL] in the place of personal data; n_chars follows the new text."""
    redacted = private_data.redact(docs, private_data.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources reach the mix's target weights."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, in its order."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), ranks)
    return encoded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("redact personal data", redact_private_data),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

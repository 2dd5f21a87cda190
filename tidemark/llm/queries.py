"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    decontamination,
    infilling,
    language,
    mixing,
    private_data,
    secret_scan,
    sharding,
    similarity_join,
    source_divergence,
    toxicity,
    vector_duplicates,
    vector_search,
)
from tidemark.llm.storage import read_table

#: Rank file inside the tokenizer folder.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


#: Labelled documents that the toxicity model learns from, at most about.
TOXICITY_EXAMPLES = 8000


def _held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fixed quarter, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models of the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score")
    )


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.95)


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding by id, the 20 others with the largest inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.largest_products(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ","
    )


def _kind_counts(spans: str, kinds: Iterable[str]) -> list[Column]:
    return [F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]


def find_private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per fixed format, and all spans by kind and place."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = private_data.find_private_data(docs, private_data.train(docs))
    order = F.array(*(F.lit(kind) for kind in private_data.FORMATS))
    every = F.transform(
        F.concat("private_spans", "learned_spans"),
        lambda span: F.struct(F.array_position(order, span["kind"]).alias("order"), span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind")),
    )
    return found.select(
        "doc_id",
        *_kind_counts("private_spans", private_data.FORMATS),
        F.sha2(_joined(F.col("private_spans")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.array_sort(every)).alias("spans"),
    )


def find_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per fixed format, and all spans by place."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    order = F.array(*(F.lit(kind) for kind in secret_scan.FORMATS))
    every = F.transform(
        F.concat("secrets", "guessed_secrets"),
        lambda span: F.struct(span["start"].alias("start"), F.array_position(order, span["kind"]).alias("order"), span["end"].alias("end"), span["kind"].alias("kind")),
    )
    return found.select(
        "doc_id",
        *_kind_counts("secrets", secret_scan.FORMATS),
        F.sha2(_joined(F.col("secrets")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.array_sort(every)).alias("spans"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Toxicity model of the folder's labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where("toxic is not null").where(~_held_out()).select("doc_id", "toxic")
    sample = toxicity.bounded_sample(labels, "doc_id", TOXICITY_EXAMPLES)
    return toxicity.train(read_table(spark, folder, "documents").join(F.broadcast(sample), "doc_id"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and the number of its toxic sentences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        F.size("toxic_sentences").alias("n_toxic_sentences"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes in which equal texts stay together."""
    rows = sharding.balanced_shards(read_table(spark, folder, "documents"), shards=8)
    return rows.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded.select("doc_id", "token_ids"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by three-word shingle sets that are at least 90% alike."""
    return similarity_join.similar_groups(read_table(spark, folder, "documents"), width=3, percent=90)


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weights 3, 1, 2, ... and half as many words again takes from each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def _sha256(text: str | Column) -> Column:
    return F.sha2((F.col(text) if isinstance(text, str) else text).cast("binary"), 256)


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for infilling: form, lengths, and digests of the new text and of the text restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return infilling.fill_in_middle(docs).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        F.col("fim_form").alias("form"),
        "prefix_chars",
        "middle_chars",
        _sha256("fim_text").alias("output_sha256"),
        _sha256(infilling.restored()).alias("restored_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word runs of the benchmark, and the items that they come from."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def audit_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words typical of each source."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))

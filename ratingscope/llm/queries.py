"""The operators applied to whole tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import (byte_bpe, fertility, language_model, license_scan, packing, personal_data, quality,
                             shingle_join, token_files, top_products, vector_links)
from ratingscope.llm.common import crc_bucket, table
from ratingscope.session import scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A public tokenizer's file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_files_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids and check what reading returns."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), vocabulary=50257, end_id=2)
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), end_id=0)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return license_scan.scan_licenses(table(spark, sf_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with a multilingual byte-level vocabulary and decode them again."""
    return byte_bpe.encode_and_decode(table(spark, sf_dir, "documents"),
                                      tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def nearest_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_products.top_products(table(spark, sf_dir, "embeddings"), "vec_id", "embedding",
                                     F.col("id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.95 or more."""
    return vector_links.link_vectors(table(spark, sf_dir, "embeddings"))


def quality_labels(spark: SparkSession, sf_dir: str, docs: DataFrame) -> DataFrame:
    """Texts to learn quality from: two thirds of the labelled documents, chosen by their id."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality").dropDuplicates(["doc_id"])
    return (docs.select("doc_id", "text").where(crc_bucket("doc_id", 3) != 1).join(labels, "doc_id")
            .select(F.col("doc_id").alias("key"), "text", "quality"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_labels(spark, sf_dir, docs))
    return scored.select("doc_id", F.coalesce(crc_bucket("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data, and terms that disclose it, in all documents."""
    return personal_data.span_report(personal_data.scan_personal_data(table(spark, sf_dir, "documents")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all documents that share nine tenths of their three-word shingles."""
    return shingle_join.link_documents(table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of all documents by a model learned from four fifths of them."""
    held_out = F.coalesce(crc_bucket("doc_id", 5) == 1, F.lit(False))
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return language_model.score_texts(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fertility_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules on all documents, by their words and by the tokens two vocabularies make of them."""
    return fertility.judge_texts(table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                 tokenizer_file("byte_bpe_50k.tiktoken"))

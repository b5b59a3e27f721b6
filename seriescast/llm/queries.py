"""The text operators applied to whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.license_scan import scan_licenses
from seriescast.llm.line_dedup import drop_repeated_lines
from seriescast.llm.ngram_join import similar_texts
from seriescast.llm.packing import pack_texts
from seriescast.llm.piece_codec import encode_and_decode
from seriescast.llm.quality_model import score_quality
from seriescast.llm.quality_rules import quality_rules
from seriescast.llm.sharding import shard_rows
from seriescast.llm.token_counts import token_counts
from seriescast.llm.topk_search import top_products


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, to verify a tokenized corpus."""
    documents = _table(spark, folder, "documents")
    return encode_and_decode(documents, _tokenizer("piece_bpe_32k.model"), keep_ids=False)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document, or the document itself, already has."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_texts(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), length=2048)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in every document: how many, where the first and last begin, and their labels."""
    found = scan_licenses(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the fixed limits and lie near the bulk of their language and source."""
    return quality_rules(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """Every document with its training shard, stable when shards are added or removed."""
    return shard_rows(_table(spark, folder, "documents"), [f"shard-{i:05d}" for i in range(shards)])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: 90 percent of three-word runs in common."""
    return similar_texts(_table(spark, folder, "documents"), size=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, scale=64)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learnt from the labels of three quarters of the ids."""

    def held_out():
        return F.crc32(F.col("doc_id").cast("string")) % 4 == 2

    scores = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")

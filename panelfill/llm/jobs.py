"""Corpus jobs over whole tables: each takes a session and the folder of the tables.

They call the operators of this package with production parameters and return one row per document,
piece or neighbour with the figures that a later step or an audit needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.llm import exact_dedup, language, mixing, packing, phrases, quality, scoring, sharding, simhash, suffix_dedup, topk
from panelfill.sources.tables import read_table

SHARDS = 16


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; NULL ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    return (exact_dedup.find_copies(_documents(spark, base_dir))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents of three folds in four."""
    docs = _documents(spark, base_dir).withColumn("held_out", _fold(4) == 2)
    model = language.train(docs.where("not held_out").select("text", "lang"))
    return (docs.select("doc_id", "held_out", language.detect(docs, "text", model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score", "found.languages", "found.proportions"))


def shuffled_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into equally many rows per shard."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _documents(spark, base_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                              F.crc32(text).alias("text_crc32"))
    return (sharding.shard_rows(rows, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def word_count(text: str) -> Column:
    """Words between white space; NULL has none."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mixture of all sources at their target weights takes of each document."""
    docs = _documents(spark, base_dir).select("doc_id", "source", word_count("text").alias("size"))
    return (mixing.words_taken(*mixing.mix(docs))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return (simhash.near_groups(_documents(spark, base_dir), shingle_words=4, bits=4)
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack(_documents(spark, base_dir), os.path.join(folder, "word_bpe_49k.json"), with_ids=False).drop("ids")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine folds in ten."""
    return (scoring.score_texts(_documents(spark, base_dir), _fold(10) != 0)
            .select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the table."""
    return (suffix_dedup.remove_repeats(_documents(spark, base_dir), length=100)
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return topk.nearest(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the good ones of four folds in five."""
    good = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    return (quality.score_quality(_documents(spark, base_dir), good, _fold(5) != 0)
            .select("doc_id", (~F.col("trained")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def frequent_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_documents(spark, base_dir))

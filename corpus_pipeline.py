"""Prepares a document table for training a language model, stage by stage.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` has the columns of the documents table, and
returns a DataFrame. All but the last return the same columns. ``run`` writes each stage's result to the
shared folder and reads it back as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.llm import exact_dedup, language, mixing, packing, simhash
from panelfill.llm.common import free_name, stored
from panelfill.llm.jobs import word_count
from panelfill.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: those without text or without a letter.

    If no language could be learned, as in a table without labels, all documents with a letter stay.
    """
    model = language.train(docs.select("text", "lang"))
    if not model.names:
        return docs.where(language.has_letter("text"))
    name = free_name(docs, "found_language")
    found = docs.withColumn(name, language.detect(docs, "text", model))
    return found.where(F.col(f"{name}.lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    kept_id = free_name(docs, "kept_id")
    kept = (simhash.near_groups(docs, shingle_words=4, bits=4).groupBy("component_id").agg(F.min("id").alias(kept_id))
            .select(kept_id))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source comes near its target share of all words.

    A document stays as often as the mixture takes it whole, to the nearest number. Where that would leave nothing
    of a source that the mixture takes words from, the document it takes most of stays once.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    shares = stored(mixing.words_taken(*mixing.mix(sized)).where("taken > 0").groupBy("source", "doc_id")
                    .agg((F.sum("taken") / F.sum("size")).alias("share")).withColumn("times", F.round("share").cast("int")), "shares")
    lost = (shares.groupBy("source").agg(F.max("times").alias("times"), F.max(F.struct("share", "doc_id")).alias("most"))
            .where("times = 0").select("most.doc_id", F.lit(1).alias("times")))
    taken_id, times, number = (free_name(docs, n) for n in ("taken_id", "times", "copy_number"))
    taken = (shares.where("times > 0").select("doc_id", "times").unionByName(lost)
             .select(F.col("doc_id").alias(taken_id), F.col("times").alias(times)))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(taken_id)))
            .withColumn(number, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences; one row per piece, with its token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, base_dir)

"""The preparation pipeline on made-up rows: each stage's decisions take effect."""

from __future__ import annotations

import os

import pytest
from corpus import SCHEMA, rows
from pyspark.sql import functions as F


def test_stages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.createDataFrame(rows(), SCHEMA)
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(f"{tmp_path}/{name}")
        result = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert result.columns == docs.columns
            docs = result
            sizes.append(result.count())
    # Four rows have no letter; copies go next; each source keeps at least one document.
    assert sizes[0] == len(rows()) - 4 and sizes[1] < sizes[0] and sizes[2] <= sizes[1]
    assert {r.doc_id for r in result.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_documents_without_labels_stay(spark, tmp_path):
    import corpus_pipeline

    docs = spark.createDataFrame(rows(), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == len(rows()) - 4


def test_columns_may_have_the_names_that_stages_use(spark, tmp_path):
    import corpus_pipeline

    names = ("found_language", "copies", "kept_id", "kept_digest", "times", "taken_id", "copy_number", "share", "taken")
    docs = spark.createDataFrame(rows(30), SCHEMA)
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.where(" or ".join(f"{n} != concat('{n}', doc_id)" for n in names)).count() == 0 and docs.count()


def test_no_source_is_lost_in_the_mixture(spark, tmp_path):
    """Made up: one source is a single long document of which the mixture takes less than half."""
    import corpus_pipeline

    made = [(i, "some words of a text " * 4, "en", "a") for i in range(20)] + [(50, "long " * 1_000, "en", "b"), (60, "few words", "en", None), (61, "", "en", "c")]
    docs = spark.createDataFrame([(i, t, la, s, 0, "", "", "") for i, t, la, s in made], SCHEMA)
    kept = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert {r.source for r in kept.collect()} == {"a", "b", None}

"""The stages from raw documents to training sequences. All texts, insults included, are made up for the test."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tabsmith.llm.mixing import mix_sources
from tabsmith.llm.packing import pack
from tabsmith.llm.simhash import keep_one_per_group
from tabsmith.llm.toxicity import score_toxicity, train_toxicity

CLASHES = "copy string, mix_limits string, text_hash_ string, n string"


def test_stages_keep_every_column(spark):
    big = 1152921504606846977
    rows = [(big, "a b c d", "s", "w", "x", "y", "z"), (None, "e f g h i", None, "w", "x", "y", "z"), (5, None, "s", "w", "x", "y", "z")]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {CLASHES}")
    assert sorted(keep_one_per_group(docs).collect(), key=str) == sorted(docs.collect(), key=str)
    mixed = mix_sources(docs, size=20, name="k")
    assert mixed.columns == [*docs.columns, "k"] and {tuple(r)[3:7] for r in mixed.collect()} == {("w", "x", "y", "z")}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert {r.doc_id for r in pack(docs, path).collect()} == {big, None, 5}


@pytest.mark.parametrize("insult", ["zut", "zutuqo", "qx"])
def test_short_insults_are_learned_whatever_else_is_labelled(spark, insult):
    words = "the river runs past old mills and green hills where people walk all day long with friends".split()
    text = lambda i: " ".join(words[(i * k + k * k) % len(words)] for k in range(1, 25)) + f" place{i}."
    texts = [(i, text(i) + (f" You {words[i % 13]} {insult} {words[i % 11]}. " if i % 4 == 0 else " ") + text(i + 1)) for i in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    absent = spark.range(10_000, 60_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("toxic"))
    model = train_toxicity(docs, labels.union(absent), most=500)
    rows = score_toxicity(docs.filter("doc_id >= 600"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in rows) / len(rows) > 0.97


def test_whole_pipeline(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").filter("toxic = 1 or quality = 0").collect()
    assert 0 < len(ids) and len(ids & {r.doc_id for r in labels}) < 0.1 * len(labels)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").isEmpty()

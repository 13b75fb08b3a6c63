"""The operators of this package over a folder of tables, with the settings they run with in production.

Each takes (spark, data_dir); the folder holds ``documents``, ``labels``, ``embeddings`` and
``pages`` as Parquet. Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm.inner_products import top_inner_products
from tabsmith.llm.languages import predict_languages, train_languages
from tabsmith.llm.mixing import mix_sources
from tabsmith.llm.packing import pack
from tabsmith.llm.phrases import collocations
from tabsmith.llm.quality import score_quality, train_quality
from tabsmith.llm.simhash import near_duplicate_groups
from tabsmith.llm.token_counts import count_tokens
from tabsmith.llm.toxicity import score_toxicity, train_toxicity
from tabsmith.llm.url_rules import judge_urls, rule_table
from tabsmith.llm.vector_links import link_vectors
from tabsmith.llm.warc import read_archives, write_archives
from tabsmith.session import checkpoint_root

#: Most differing fingerprint bits of near-duplicates, and words in a shingle.
MAX_BITS, SHINGLE = 2, 3
#: Tokens of a training sequence, and those over which a document is long.
SEQUENCE, LONG = 1024, 2048

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document's label is kept for measuring: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), MAX_BITS, SHINGLE)
    return groups.select("doc_id", "fingerprint", "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to find those too long to train on whole."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), LONG)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and report each record.

    Size and digest of a response are those of the payload as read.
    """
    path = f"{checkpoint_root(spark)}/archives-{uuid4().hex}"
    write_archives(_table(spark, data_dir, "pages"), path)
    stored = lambda text: {"size": F.octet_length(text).cast("long"), "digest": F.sha1(text.cast("binary"))}
    records, full = read_archives(spark, path, stored), F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(full, F.col("size")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents")
    model = train_quality(docs, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = score_quality(docs, model).select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents")
    model = train_toxicity(docs, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rule decides about each page's url, and how."""
    judged = judge_urls(_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases that occur at least 100 times."""
    return collocations(_table(spark, data_dir, "documents"), least=100, most=2000)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = predict_languages(docs, train_languages(docs.filter(~apart)), score="score")
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")

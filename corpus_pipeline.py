"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir), works on all documents that the one before kept and
returns them with their columns; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tabsmith.llm.mixing import mix_sources
from tabsmith.llm.packing import pack
from tabsmith.llm.quality import score_quality, train_quality
from tabsmith.llm.queries import MAX_BITS, SEQUENCE, SHINGLE, held_out, tokenizer_file
from tabsmith.llm.simhash import keep_one_per_group
from tabsmith.llm.toxicity import score_toxicity, train_toxicity
from tabsmith.session import checkpoint_root

#: Columns for a stage's scores and copy numbers while it works; no document table has them.
SCORE, COPY = "corpus_pipeline_score", "corpus_pipeline_copy"


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic.

    Null and empty texts are harmless; repeated rows share their score and stay or go together.
    """
    scored = score_toxicity(docs, train_toxicity(docs, _labels(spark, data_dir)), SCORE)
    return scored.filter(f"{SCORE} < 0.5").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are at least as likely good as poor; a tie stays.

    Null and empty texts are scored like any other; repeated rows stay or go together.
    """
    scored = score_quality(docs, train_quality(docs, _labels(spark, data_dir)), SCORE)
    return scored.filter(f"{SCORE} >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Null and empty texts are one group. Of repeated rows one stays.
    """
    return keep_one_per_group(docs, MAX_BITS, SHINGLE)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out to raise small sources, in random order.

    Documents without source are a source of their own; their texts may be null or empty.
    """
    return mix_sources(docs, name=COPY).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their tokens and their places in training sequences.

    A null or empty text is its end token alone; each repeated row is packed.
    """
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder and read again."""
    out = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

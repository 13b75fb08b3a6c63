"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.components import connected_components
from tabsmith.session import checkpoint_root

#: Shingles whose bits are unpacked at once, so that one very long text needs little memory.
SHINGLES_AT_ONCE = 1 << 16

#: Fingerprints under one table address up to which they are compared with each other directly.
CROWD = 64


def simhash(text: bytes | None, width: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    A-Z count as lower case, words are runs without ASCII white space, and every
    occurrence of a shingle votes. A text shorter than a shingle is one shingle; a
    text without words, or a null one, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=">u8", count=n)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """SimHash column (long) of a text column, over shingles of ``width`` words."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(x, width) for x in batch], dtype="int64")

    return hashed(text.cast("binary"))


def near_duplicate_groups(docs: DataFrame, max_bits: int = 2, width: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes (doc_id, text) and any other columns. Returns one row per input row: doc_id,
    fingerprint (16 hex digits), component_id (the smallest doc_id in the group), group_key
    (the smallest fingerprint in the group, long) and text_hash (XXH64 of the text, long).
    Null and empty texts share fingerprint zero and group like any other. A group without any
    doc_id has a null component_id.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), width).alias("print"))
    marked = marked.checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = connected_components(close_fingerprints(prints.select("print"), max_bits))
    joined = prints.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(smallest, "component").select("print", "component_id", F.col("component").alias("group_key"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return marked.join(groups, "print").select("doc_id", digits, "component_id", "group_key", "text_hash")


def keep_one_per_group(docs: DataFrame, max_bits: int = 2, width: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the smallest doc_id stays.

    Rows repeated exactly, or with one doc_id and several texts of one group, leave one row.
    """
    groups = near_duplicate_groups(docs, max_bits, width)
    chosen = groups.groupBy("group_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("one")).select("one.*")
    key = docs.doc_id.eqNullSafe(chosen.doc_id) & (F.xxhash64(docs.text) == chosen.text_hash)
    # longer than any other name
    text_hash = "_".join([*docs.columns, "hash"])
    kept = docs.join(chosen, key, "left_semi").withColumn(text_hash, F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", text_hash]).drop(text_hash)


def close_fingerprints(prints: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links (low, high) between distinct fingerprints that differ in 1 to ``max_bits`` bits.

    Multi-index hashing with two 32-bit segments. Two fingerprints within ``max_bits`` are
    within half of that in some segment, so each fingerprint looks up the small Hamming ball
    around each of its segments in that segment's table and the complete distance of every
    match is verified. An address that more than ``crowd`` fingerprints share would yield all
    their pairs; whoever meets one there is linked by ``_crowded_links`` instead, which
    gives enough links to connect every close pair but not each pair itself.

    Spark takes the lookups for as small as the fingerprints that they are made of, and would
    send them all through the driver to every task; so these joins ask for a merge join.
    """
    whole, rest = divmod(max_bits, 2)
    radii = [whole, whole if rest else whole - 1]
    value = F.col(prints.columns[0])
    segments = [F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))]

    def address(slot: int) -> Callable[[Column], Column]:
        return lambda segment: F.struct(F.lit(slot).alias("slot"), segment.alias("segment"))

    balls = [
        F.transform(_ball(segment, 32, radius), address(slot))
        for slot, (segment, radius) in enumerate(zip(segments, radii, strict=True))
        if radius >= 0
    ]
    table = prints.select(value.alias("high"), F.inline(F.array(*[address(i)(x) for i, x in enumerate(segments)])))
    lookups = prints.select(value.alias("low"), F.inline(F.concat(*balls))).hint("merge")
    hits = lookups.join(table.groupBy("slot", "segment").agg(F.count("*").alias("n")), ["slot", "segment"]).checkpoint()
    direct = (
        hits.filter(F.col("n") <= crowd)
        .join(table.hint("merge"), ["slot", "segment"])
        .filter((F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits))
        .select("low", "high")
    )
    crowded = hits.filter(F.col("n") > crowd).select("low").distinct()
    return direct.unionByName(_crowded_links(crowded, max_bits)).distinct()


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect every pair within ``max_bits`` without listing the pairs.

    Close fingerprints have a common point that is at most half the distance from one and the
    rest from the other. At each point the smallest fingerprint within the half is linked with
    all that reach the point; a Hamming ball is finite, so no point gathers more than that many.
    """
    near = max_bits // 2
    points = prints.select("low", F.explode(_ball(F.col("low"), 64, max_bits - near)).alias("point"))
    inner = F.bit_count(F.col("low").bitwiseXOR(F.col("point"))) <= near
    met = points.groupBy("point").agg(F.min(F.when(inner, F.col("low"))).alias("hub"), F.collect_set("low").alias("others"))
    pairs = met.filter("hub is not null and size(others) > 1").select("hub", F.explode("others").alias("other"))
    return pairs.filter("hub != other").select(F.least("hub", "other").alias("low"), F.greatest("hub", "other").alias("high"))


def _ball(value: Column, bits: int, radius: int) -> Column:
    """Array of all values that differ from ``value`` in at most ``radius`` of its low ``bits``."""
    masks = [sum(1 << b for b in flipped) for r in range(radius + 1) for flipped in combinations(range(bits), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.lit(signed).cast("array<long>"), lambda mask: value.bitwiseXOR(mask))

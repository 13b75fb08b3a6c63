"""Mixing document sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most sources whose rates are sent to every task; with more, documents are joined by source.
BROADCAST_SOURCES = 50_000


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, power: float = 0.5, seed: int = 17, name: str = "copy"
) -> DataFrame:
    """Repeat or leave out documents so that each source gets its target share, in random order.

    ``weights`` maps a source to its share of the mix (any scale; sources left out get none);
    without it a source with n documents weighs n ** ``power``, which raises small sources. The
    mix has about ``size`` times as many documents as the input. A document of a source with
    rate r appears k times with the Poisson probability of k at mean r, decided by inverting
    that distribution at a hash of ``seed``, doc_id and text, so a rerun gives the same mix and
    exactly repeated rows share their count.

    Takes doc_id, text, source and any other columns and returns them with a column ``name``, 1 to k,
    which replaces one that has the name already. A null source is a source of its own, which ``weights`` cannot name. No rows give no rows.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    rates = _rates(docs, weights, size, power)
    if len(rates.head(BROADCAST_SOURCES + 1)) <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    chance = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    repeats = F.size(F.filter(rates.mix_limits, lambda limit: limit <= chance))
    copies = docs.join(rates, docs.source.eqNullSafe(rates.mix_source)).select(
        *(docs[f"`{c}`"] for c in docs.columns if c != name), F.explode(F.sequence(F.lit(0), repeats)).alias(name)
    )
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "text", name)
    return copies.filter(F.col(name) > 0).repartition(order).sortWithinPartitions(order)


def _rates(docs: DataFrame, weights: dict[str, float] | None, size: float, power: float) -> DataFrame:
    """(mix_source, mix_limits): for each source the chances that a document appears 0, at most 1, 2, ... times."""
    counts = docs.groupBy(F.col("source").alias("mix_source")).agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(power))
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None)
        weight = F.coalesce(F.try_element_at(named, "mix_source") if weights else named, F.lit(0.0)).cast("double")
    counts = counts.withColumn("weight", weight)
    total = counts.agg(F.sum("n").alias("docs"), F.sum("weight").alias("weights")).first()
    scale = size * total["docs"] / total["weights"] if total["weights"] else 0.0
    rated = counts.select("mix_source", (F.col("weight") / F.col("n") * scale).alias("rate"))
    return rated.select("mix_source", _poisson_limits(F.col("rate")).alias("mix_limits"))


def _poisson_limits(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where they reach 1 in double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    none = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("sums"))

    def longer(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.coalesce(F.ln(rate / k), F.lit(float("-inf")))
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(so_far["sums"], F.array(total)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), none, longer, lambda done: done["sums"])

"""Connected components of a link table that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.session import checkpoint_root, checkpoint_round


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one orderable type; their order, repeats and self-links do
    not matter, and a link with a null end is ignored. Returns (node, component), one row for
    each node with a link to another node; an empty table gives none.

    Alternates the large-star and small-star steps: each node points its larger neighbours,
    then its smaller ones, at its smallest neighbour, until every component is a star. That
    takes a number of rounds logarithmic in the component size. Each round is checkpointed to
    the shared folder, so lineage stays short and a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = checkpoint_round(
        links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = checkpoint_round(_small_star(_large_star(stars)))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        stars.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    centre = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("low"))
    return both.filter("other > node").join(centre, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    centre = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(centre, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(centre.withColumnRenamed("least", "low")).distinct()

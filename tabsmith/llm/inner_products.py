"""Exact search for the largest inner products, over vectors grouped by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.vector_links import matrix, usable

#: Queries that a task holds, candidates that it is sent (about), and candidates in one length group.
QUERIES, CANDIDATES, GROUP = 1024, 20_000, 2048
#: Least cosine that a candidate needs for which single coordinates rule out more than length does.
COORDINATES_FROM = 0.6


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best candidates of each query by the inner product of their integer vectors.

    Takes (vec_id, embedding); a component x counts as floor(``scale`` x). Rows where
    ``is_query`` holds are queries, and every row is a candidate for all but its own vec_id.
    Returns query_id, rank (from 1), vec_id and score, ties going to the smaller vec_id, and
    fewer rows where there are fewer candidates. Vectors that are null, empty or not finite, and rows
    without a vec_id, take no part; vectors of different lengths are not compared, and exactly
    repeated rows count once.

    Queries are cut into blocks and candidates into slices, and each pair of these meets in one
    task, so neither has to fit in memory. A slice arrives by descending length in groups. The
    query's k-th best score so far gives the cosine that a group's members need at least: above 1
    the group is skipped, a high one rules out members by single coordinates, a low one by their
    length, and the products of the rest are computed.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("v")).distinct()
    size = rows.agg(F.count("*").alias("all"), F.count_if(is_query).alias("queries")).first()
    blocks, slices = -(-size["queries"] // QUERIES) or 1, -(-size["all"] // CANDIDATES) or 1
    spread = F.xxhash64("vec_id", "v")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    one = lambda n: F.pmod(spread, F.lit(n).cast("long"))
    queries = rows.filter(is_query).select(
        "vec_id", "v", one(blocks).alias("block"), every(slices).alias("slice"), F.lit(-1.0).alias("place")
    )
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    candidates = rows.select(
        "vec_id", "v", every(blocks).alias("block"), one(slices).alias("slice"), (1 / (1 + length)).alias("place")
    )
    key = ["size", "block", "slice"]
    dealt = queries.unionByName(candidates).withColumn("size", F.size("v")).withColumn("task", F.xxhash64(*key))
    dealt = dealt.repartition("task").sortWithinPartitions("task", "place", "vec_id").select("task", "place", "vec_id", "v")
    found = dealt.mapInArrow(lambda batches: _searched(batches, k), "query_id long, query_row long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Run every task's search over rows sorted by task, queries first and then candidates by descending length."""
    task, search = None, None
    for batch in batches:
        keys, is_query = batch["task"].to_numpy(), batch["place"].to_numpy() < 0
        cuts = np.flatnonzero((np.diff(keys) != 0) | np.diff(is_query)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            for at in range(start, end, GROUP):
                part = batch.slice(at, min(GROUP, end - at))
                if keys[at] != task:
                    if search:
                        yield search.result()
                    task, search = keys[at], _Search(k)
                (search.add if is_query[at] else search.look)(part["vec_id"].to_numpy(), matrix(part["v"]))
    if search:
        yield search.result()


class _Search:
    """The best candidates so far of a block of queries."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.ids, self.vectors = np.zeros(0, dtype=np.int64), np.zeros((0, 0))
        self.best: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.vectors = np.vstack([self.vectors, vectors]) if self.vectors.size else vectors
        self.best += [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(ids)
        self.lengths = np.linalg.norm(self.vectors, axis=1)

    def look(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Go through a group of candidates of similar length, the longest first."""
        lengths = np.linalg.norm(vectors, axis=1)
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        for i, own in enumerate(self.ids):
            scores, names = self.best[i]
            least = scores[-1] if len(scores) == self.k else -np.inf
            reach = self.lengths[i] * lengths[0]
            cosine = least / reach - 1e-9 if reach and least > 0 else -1.0
            if cosine > 1:
                continue
            if cosine >= COORDINATES_FROM:
                at = np.flatnonzero(_feasible(unit, self.vectors[i] / self.lengths[i], cosine))
            else:
                at = np.arange(np.searchsorted(-lengths, -least / self.lengths[i] + 1e-6, "right") if cosine > 0 else len(ids))
            product = (vectors[at] if len(at) < len(ids) else vectors) @ self.vectors[i]
            hit = (product >= least) & (ids[at] != own)
            if hit.any():
                scores = np.concatenate([scores, product[hit].astype(np.int64)])
                names = np.concatenate([names, ids[at][hit]])
                order = np.lexsort((names, -scores))[: self.k]
                self.best[i] = scores[order], names[order]

    def result(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.best]
        row = np.array([hash(v.tobytes()) for v in self.vectors], dtype=np.int64)
        columns = [np.repeat(self.ids, sizes), np.repeat(row, sizes)]
        columns += [np.concatenate([b[i] for b in self.best] or [self.ids]) for i in (1, 0)]
        return pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=["query_id", "query_row", "vec_id", "score"])


def _feasible(unit: np.ndarray, query: np.ndarray, cosine: float, coordinates: int = 3) -> np.ndarray:
    """Unit vectors whose coordinates, where the query's are largest, allow the cosine."""
    fits = np.ones(len(unit), dtype=bool)
    for f in np.argsort(-np.abs(query))[:coordinates]:
        slack = np.sqrt(max((1 - cosine**2) * (1 - query[f] ** 2), 0)) + 1e-9
        low = -1.0 if query[f] <= -cosine else query[f] * cosine - slack
        high = 1.0 if query[f] >= cosine else query[f] * cosine + slack
        fits &= (unit[:, f] >= low) & (unit[:, f] <= high)
    return fits

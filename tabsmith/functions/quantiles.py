"""Exact quantiles by linear interpolation, without sorting any column in one task.

A quantile at position q * (c - 1) needs the order statistics at the two
neighbouring ranks. Sketches, merged across tasks, give a value a little below
and one a little above each wanted quantile; these cut each column into a few
ranges. The range sizes tell which range holds every wanted order statistic,
and only the values of those ranges are counted and ordered, by all tasks
together. Should a sketch be off, another range holds the statistic and the
result stays exact. What reaches the driver is bounded by the number of
columns and wanted quantiles: one count per range and one value per wanted rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.ordering import bucket_of, with_running_sums

#: Share of a column's values by which the ranges reach beyond a wanted quantile, and the sketches' accuracy.
MARGIN, ACCURACY = 0.003, 1000


def exact_quantiles(df: DataFrame, cols: list[tuple[str, Column]], probs: dict[str, float]) -> DataFrame:
    """One row per column: ``column`` and one DOUBLE per entry of ``probs``.

    ``cols`` pairs an output name with a DOUBLE expression; NULL values are
    left out. A column without values gets NULLs.
    """
    spark = df.sparkSession
    schema = "column string, " + ", ".join(f"`{k}` double" for k in probs)
    if not cols:
        return spark.createDataFrame([], schema)
    wide = df.select(*[e.alias(f"_v{i}") for i, (_, e) in enumerate(cols)])
    marks = sorted({min(1.0, max(0.0, p + d)) for p in probs.values() for d in (-MARGIN, MARGIN)})
    found = wide.agg(*[F.percentile_approx(c, marks, ACCURACY).alias(c) for c in wide.columns]).first()
    bucketed = wide.select("*", *[bucket_of(F.col(c), sorted(set(found[c] or []))).alias(f"_b{i}") for i, c in enumerate(wide.columns)])
    long = bucketed.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column"),
                        F.col(f"_v{i}").alias("x"),
                        F.col(f"_b{i}").alias("b"),
                    )
                    for i, (name, _) in enumerate(cols)
                ]
            )
        ).alias("e")
    ).select("e.*").where(F.col("x").isNotNull())

    sizes: dict[str, list[tuple[int, int]]] = {}
    for r in long.groupBy("column", "b").count().collect():
        sizes.setdefault(r["column"], []).append((int(r["b"]), int(r["count"])))

    # wanted (column, bucket, 1-based rank within bucket) for every order statistic
    wanted: dict[tuple[str, int], int] = {}
    plan: dict[str, dict[str, tuple]] = {}
    for name, _ in cols:
        per = sorted(sizes.get(name, []))
        total = sum(k for _, k in per)
        plan[name] = {}
        if total == 0:
            continue
        starts, run = [], 0
        for b, k in per:
            starts.append((b, run, k))
            run += k

        def locate(rank0: int):
            for b, start, k in starts:
                if start <= rank0 < start + k:
                    return b, rank0 - start + 1
            raise AssertionError("rank outside the table")

        for key, qv in probs.items():
            pos = qv * (total - 1)
            lo = int(math.floor(pos))
            hi = min(lo + 1, total - 1) if pos > lo else lo
            plan[name][key] = (locate(lo), locate(hi), pos - lo)
            for loc in (locate(lo), locate(hi)):
                wanted[(name, loc[0], loc[1])] = 1

    values: dict[tuple[str, int, int], float] = {}
    if wanted:
        need = spark.createDataFrame([(c, b, r) for (c, b, r) in wanted], "column string, b int, rn long")
        need_b = need.select("column", "b").distinct()
        counted = (
            long.join(F.broadcast(need_b), ["column", "b"], "left_semi")
            .groupBy("column", "b", "x")
            .agg(F.count(F.lit(1)).alias("k"))
        )
        cum = with_running_sums(counted, ["column", "b"], ["x"], {"k": "_after"})
        hit = (
            cum.join(F.broadcast(need), ["column", "b"])
            .where((F.col("rn") > F.col("_after") - F.col("k")) & (F.col("rn") <= F.col("_after")))
            .select("column", "b", "rn", "x")
        )
        for r in hit.collect():
            values[(r["column"], int(r["b"]), int(r["rn"]))] = float(r["x"])

    rows = []
    for name, _ in cols:
        out = [name]
        for key in probs:
            if key not in plan[name]:
                out.append(None)
                continue
            (lb, lr), (hb, hr), frac = plan[name][key]
            lo_v, hi_v = values[(name, lb, lr)], values[(name, hb, hr)]
            out.append(lo_v if frac == 0 or lo_v == hi_v else lo_v + frac * (hi_v - lo_v))
        rows.append(tuple(out))
    return spark.createDataFrame(rows, schema)

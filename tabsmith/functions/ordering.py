"""Order-dependent helpers that never funnel a whole table into one task.

Spark has no row order, so operators that need one take an explicit key.
A window without ``partitionBy`` would move every row into a single task;
instead rows are cut into key-range buckets from approximate quantiles of
the key, numbered within each bucket by a window, and shifted by the
running total of the bucket sizes, a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.session import checkpoint_root


def bucket_of(col: Column, bounds: list[float]) -> Column:
    """Index of the key range holding ``col``: the number of bounds <= col.

    Built as a balanced tree of comparisons, so each row costs log2(len)
    comparisons and the expression stays inside generated code.
    """

    def build(lo: int, hi: int) -> Column:
        # bounds[lo:hi] decide between buckets lo .. hi
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def with_buckets(df: DataFrame, specs: list[tuple[str, list[float], str]]) -> DataFrame:
    """Add, for each (input, bounds, output), the number of bounds <= input as an int column.

    The bucket is found by a binary search in the JVM (MLlib's Bucketizer),
    so long bound lists cost log2(len) per row without growing the
    generated code. NULL inputs give NULL; NaN counts as above every bound.
    """
    from pyspark.ml.feature import Bucketizer

    if not specs:
        return df
    tmp = [f"__bk{i}" for i in range(len(specs))]
    splits = [[float("-inf")] + [b for b in bounds if b not in (float("inf"), float("-inf"))] + [float("inf")]
              for _, bounds, _ in specs]
    staged = df.select("*", *[F.col(c).cast("double").alias(t) for (c, _, _), t in zip(specs, tmp)])
    bk = Bucketizer(splitsArray=splits, inputCols=tmp, outputCols=[f"{t}_o" for t in tmp], handleInvalid="keep")
    out = bk.transform(staged)
    for (c, bounds, name), t, sp in zip(specs, tmp, splits):
        last = len(sp) - 2
        # handleInvalid="keep" puts NULL and NaN in an extra bucket past the last one
        out = out.withColumn(
            name, F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.least(F.col(f"{t}_o"), F.lit(float(last)))).cast("int")
        )
    return out.drop(*tmp, *[f"{t}_o" for t in tmp])


def range_bounds(df: DataFrame, key: str, n_buckets: int) -> list[float]:
    """Sorted distinct approximate quantiles of a numeric key (a bounded list)."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.approxQuantile(key, probs, 1.0 / (4 * n_buckets))
    return sorted(set(float(v) for v in qs if v is not None))


def default_buckets(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2, 2 * n)


def with_position(
    df: DataFrame, key: str, tiebreak: list[str] = (), name: str = "pos", n_buckets: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row in (key, *tiebreak) order.

    ``key`` must be numeric and non-null. Rows sharing a key value fall in the
    same bucket, so ties are ordered by ``tiebreak`` inside one window.
    """
    nb = n_buckets or default_buckets(df)
    bounds = range_bounds(df, key, nb)
    b = with_buckets(df, [(key, bounds, "_bucket")])
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # one row per bucket: the window below sees at most len(bounds)+1 rows
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    w = Window.partitionBy("_bucket").orderBy(F.col(key), *[F.col(t) for t in tiebreak])
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_off") + F.row_number().over(w)).cast("bigint"))
        .drop("_bucket", "_off")
    )


def with_sorted_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a total order over any columns.

    The rows are range-partitioned and sorted by ``order`` (the sort runs in
    parallel over all tasks); each sorted partition then counts its rows, and
    the running total over partitions (one row per partition) gives every
    partition its starting offset. The sorted rows are checkpointed first:
    sizes and numbers must come from the same partitions, and a sort planned
    twice, for other columns, may cut its ranges elsewhere.
    """
    checkpoint_root(df.sparkSession)
    s = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint()
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        s.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def with_group_position(df: DataFrame, group: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order``.

    The same numbering as ``row_number()`` over ``partitionBy(group)``, but a
    group holding a third of the rows is sorted by all tasks together: rows
    are numbered in one global sort by (group, order) and each group's first
    number, one row per group, is subtracted.
    """
    g = [F.col(c) for c in group]
    ranked = with_sorted_position(df, g + list(order), "_gp")
    first = ranked.groupBy(*group).agg(F.min("_gp").alias("_gfirst"))
    return ranked.join(first, group).withColumn(name, (F.col("_gp") - F.col("_gfirst") + 1).cast("bigint")).drop(
        "_gp", "_gfirst"
    )


def with_running_sums(df: DataFrame, group: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add running totals of columns within each group, in ``order``; ``sums`` maps inputs to outputs.

    The rows must differ in (group, order) and have no null group. They are cut into key
    ranges, so a group holding most rows is summed by many tasks; each range then adds what its
    group's earlier ranges hold, a table with about one row per range and group. The ranges are
    checkpointed, as another run of the same plan may cut them elsewhere.
    """
    checkpoint_root(df.sparkSession)
    cut = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy("_range", *group).agg(*(F.sum(c).alias(f"_{c}") for c in sums))
    earlier = totals.select("_range", *group, *(F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in sums))
    summed = cut.select("*", *(F.sum(c).over(within).alias(out) for c, out in sums.items())).join(earlier, ["_range", *group])
    return summed.select(*df.columns, *((F.col(out) + F.col(f"_{c}")).alias(out) for c, out in sums.items()))

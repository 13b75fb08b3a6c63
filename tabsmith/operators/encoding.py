"""Target encoding: text values replaced by the mean target of the other folds' rows that share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions import columns as C
from tabsmith.operators.models import TaskSpec, fold_of, one_per_id
from tabsmith.session import shuffle_tasks


def _long(rows: DataFrame, columns: list[str], *keys: str) -> DataFrame:
    """One row for each row and text column, with the column's value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in columns])
    return rows.select(*keys, F.explode(pairs).alias("_pair")).select(*keys, "_pair.*")


def target_encoding(train: DataFrame, test: DataFrame, spec: TaskSpec, smoothing: float = 10.0,
                    columns: list[str] | None = None) -> DataFrame:
    """Smoothed mean target of every text value, from rows that may tell it.

    A training row is encoded by the other folds' rows, so its own target never reaches it; a new
    row by all training rows. With ``n_same`` rows of that base sharing the value, ``s`` the sum of
    their targets and ``m`` the base's mean, the code is ``(s + smoothing * m) / (n_same + smoothing)``;
    an unknown value gets ``m``. It is NULL only if the base is empty.

    Returns ``split`` (train or test), id, ``column``, ``n_same`` and ``encoded``. Rows with the same
    id count once, NULL is a value of its own, and rows without target are encoded but tell nothing.
    Values are counted before they are joined, one row for each value with a count per fold, so a
    value that a third of the rows share is combined within each task.
    """
    id_column, folds = spec.id_column, range(spec.folds)
    skip = {id_column, spec.target, *spec.ignored}
    columns = columns or [f.name for f in train.schema.fields if C.is_string(f.dataType) and f.name not in skip]
    if id_column not in test.columns:
        raise ValueError(f"the test table lacks the id column {id_column!r}")
    tasks = shuffle_tasks(train.sparkSession)
    known = one_per_id(train.select(id_column, *columns, F.col(spec.target).cast("double").alias("_y")), id_column, tasks).withColumn(
        "_fold", fold_of(id_column, spec.folds, spec.seed))
    new = one_per_id(test.select(id_column, *columns), id_column, tasks)

    def sums(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        own = lambda fold, value: F.coalesce(F.sum(F.when(F.col("_fold") == fold, value)), F.lit(0))
        return rows.where("_y is not null").groupBy(*keys).agg(
            F.array(*[own(f, F.lit(1)) for f in folds]).alias(f"{prefix}_n"),
            F.array(*[own(f, F.col("_y")) for f in folds]).alias(f"{prefix}_s"))

    def others(values: str, fold: Column) -> Column:
        """Sum over the folds but one; over all if there is none to leave out."""
        kept = F.filter(values, lambda _, i: fold.isNull() | (i != fold))
        return F.aggregate(kept, F.lit(0).cast("double"), lambda total, v: total + v)

    rows = _long(known, columns, id_column, "_fold").withColumn("split", F.lit("train")).unionByName(
        _long(new, columns, id_column).withColumns({"split": F.lit("test"), "_fold": F.lit(None).cast("bigint")}))
    seen = sums(_long(known, columns, "_fold", "_y"), ["column", "value"], "same").withColumnsRenamed({"column": "_c", "value": "_v"})
    # one row with two numbers for each fold
    base = sums(known, [], "all")
    matched = rows.join(seen, (F.col("column") == F.col("_c")) & F.col("value").eqNullSafe(F.col("_v")), "left").join(F.broadcast(base))
    none = F.array(*[F.lit(0) for _ in folds])
    counted = matched.withColumns({
        "_n": others(F.coalesce("same_n", none), F.col("_fold")), "_s": others(F.coalesce("same_s", none.cast("array<double>")), F.col("_fold")),
        "_m": F.try_divide(others("all_s", F.col("_fold")), others("all_n", F.col("_fold")))})
    code = (F.col("_s") + smoothing * F.col("_m")) / (F.col("_n") + smoothing)
    return counted.select("split", id_column, "column", F.col("_n").cast("bigint").alias("n_same"), code.alias("encoded"))


TARGET_ENCODING_SQL = """
WITH known AS (SELECT DISTINCT ON (id) *, ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT % 5 AS fold FROM loan_train),
told AS (SELECT id, fold, loan_paid_back::DOUBLE AS y, "column", v FROM known UNPIVOT INCLUDE NULLS (v FOR "column" IN
         (gender, marital_status, education_level, employment_status, loan_purpose, grade_subgrade))),
asked AS (SELECT 'train' AS split, id, fold, "column", v FROM told
          UNION ALL
          SELECT 'test', id, NULL, "column", v FROM (SELECT DISTINCT ON (id) * FROM loan_test) UNPIVOT INCLUDE NULLS (v FOR "column" IN
          (gender, marital_status, education_level, employment_status, loan_purpose, grade_subgrade))),
same AS (SELECT "column", v, fold, count(*) AS n, sum(y) AS s FROM told GROUP BY ALL),
whole AS (SELECT f.fold, avg(k.loan_paid_back) AS m FROM (SELECT unnest([0, 1, 2, 3, 4, NULL]) AS fold) f
          JOIN known k ON k.fold IS DISTINCT FROM f.fold GROUP BY f.fold),
keys AS (SELECT DISTINCT fold, "column", v FROM asked),
counted AS (SELECT k.fold, k."column", k.v, coalesce(sum(s.n), 0) AS n, coalesce(sum(s.s), 0) AS s
            FROM keys k LEFT JOIN same s ON s."column" = k."column" AND s.v IS NOT DISTINCT FROM k.v AND s.fold IS DISTINCT FROM k.fold
            GROUP BY ALL)
SELECT a.split, a.id, a."column", c.n::BIGINT AS n_same, (c.s + 10 * w.m) / (c.n + 10) AS encoded
FROM asked a JOIN counted c ON a.fold IS NOT DISTINCT FROM c.fold AND a."column" = c."column" AND a.v IS NOT DISTINCT FROM c.v
JOIN whole w ON w.fold IS NOT DISTINCT FROM a.fold
"""

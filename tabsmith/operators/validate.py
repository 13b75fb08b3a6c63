"""Prediction-table assembly and validation against a sample submission.

Each check returns rows of (check, passed, violations) instead of stopping
at the first failure; ``raise_on_failure`` gives the strict behaviour. The
sample fixes column names, types and, when an order is asked for, row order.
Id comparisons are joins on per-id counts, never collected lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions import columns as C
from tabsmith.functions.ordering import with_position, with_sorted_position
from tabsmith.operators.metrics import dedupe_predictions
from tabsmith.sources.files import stored_order

CHECK_SCHEMA = "check string, passed boolean, violations bigint"


def submission_from_run(pred: DataFrame, run_id: str, sample: DataFrame) -> DataFrame:
    """A run's rows as (id, prediction) under the sample's first two column names."""
    id_name, target = sample.columns[0], sample.columns[1]
    rows = dedupe_predictions(pred.where(F.col("run_id") == run_id))
    return rows.select(F.col("row_id").alias(id_name), F.col("prediction").alias(target))


def target_kind(dt: T.DataType) -> str:
    """int (booleans too), float or text, from the sample's target type."""
    if C.is_integer(dt) or C.is_boolean(dt):
        return "int"
    if C.is_numeric(dt):
        return "float"
    return "text"


def integer_like(x: Column, atol: float = 1e-8, rtol: float = 1e-5) -> Column:
    """Non-NULL, finite and within atol + rtol * |round(x)| of round(x)."""
    r = F.bround(x, 0)
    ok = x.isNotNull() & ~F.isnan(x) & ~x.isin(float("inf"), float("-inf"))
    return ok & (F.abs(x - r) <= F.lit(atol) + F.lit(rtol) * F.abs(r))


def value_ok(c: Column, kind: str, dt: T.DataType) -> Column:
    if kind == "int":
        x = c.cast("double") if not C.is_string(dt) else c.try_cast("double")
        return F.coalesce(integer_like(x), F.lit(False))
    if kind == "float":
        if C.is_string(dt):
            x = c.try_cast("double")
        else:
            x = c.cast("double")
        return F.coalesce(x.isNotNull() & ~F.isnan(x), F.lit(False))
    return F.lit(C.is_string(dt))


def check_value_types(sub: DataFrame, sample: DataFrame) -> DataFrame:
    target = sample.columns[1]
    kind = target_kind(sample.schema[target].dataType)
    col = sub.columns[1]
    ok = value_ok(F.col(col), kind, sub.schema[col].dataType)
    return sub.agg(F.count(F.when(~ok, F.lit(1))).alias("v")).select(
        F.lit("value_types").alias("check"), (F.col("v") == 0).alias("passed"), F.col("v").cast("bigint").alias("violations")
    )


def _two_sided(sub: DataFrame, sample: DataFrame, agg) -> DataFrame:
    """One row holding ``agg`` over the submission (a) and over the sample (b)."""
    both = sub.select(F.lit("a").alias("_side"), F.col(sub.columns[1]).alias("_v"), F.col(sub.columns[0]).alias("_id"))
    both = both.unionByName(
        sample.select(F.lit("b").alias("_side"), F.col(sample.columns[1]).cast(sub.schema[sub.columns[1]].dataType).alias("_v"),
                      F.col(sample.columns[0]).cast(sub.schema[sub.columns[0]].dataType).alias("_id"))
    )
    per = both.groupBy("_side").agg(agg.alias("_x"))
    return per.agg(
        F.coalesce(F.max(F.when(F.col("_side") == "a", F.col("_x"))), F.lit(0)).alias("a"),
        F.coalesce(F.max(F.when(F.col("_side") == "b", F.col("_x"))), F.lit(0)).alias("b"),
    )


def check_signal(sub: DataFrame, sample: DataFrame, max_sample_levels: int = 10) -> DataFrame:
    """Fails when the sample has few target values and the predictions at most one."""
    c = _two_sided(sub, sample, F.count_distinct("_v"))
    bad = (F.col("b") <= max_sample_levels) & (F.col("a") <= 1)
    return c.select(
        F.lit("signal").alias("check"), (~bad).alias("passed"), F.when(bad, 1).otherwise(0).cast("bigint").alias("violations")
    )


def check_shape(sub: DataFrame, sample: DataFrame) -> DataFrame:
    names_differ = 0 if list(sub.columns) == list(sample.columns) else 1
    c = _two_sided(sub, sample, F.count(F.lit(1)))
    v = F.abs(F.col("a") - F.col("b")) + F.lit(names_differ)
    return c.select(F.lit("shape").alias("check"), (v == 0).alias("passed"), v.cast("bigint").alias("violations"))


def check_ids(sub: DataFrame, sample: DataFrame) -> DataFrame:
    """Ids equal as multisets: unmatched rows of either side."""
    a = sub.groupBy(F.col(sub.columns[0]).alias("_id")).agg(F.count(F.lit(1)).alias("a"))
    b = sample.groupBy(F.col(sample.columns[0]).alias("_id")).agg(F.count(F.lit(1)).alias("b"))
    j = a.join(b, "_id", "full_outer")
    v = F.abs(F.coalesce(F.col("a"), F.lit(0)) - F.coalesce(F.col("b"), F.lit(0)))
    return j.agg(F.coalesce(F.sum(v), F.lit(0)).alias("v")).select(
        F.lit("ids").alias("check"), (F.col("v") == 0).alias("passed"), F.col("v").cast("bigint").alias("violations")
    )


def check_lines(written: DataFrame, sample: DataFrame) -> DataFrame:
    """Lines of a written file (``line``, id, value) whose id isn't that of the sample's row stored at the same place."""
    places = with_sorted_position(sample.select(F.col(sample.columns[0]).alias("_b"), *[
        c.alias(name) for c, name in zip(stored_order(sample), ("_file", "_row"))]), [F.col("_file"), F.col("_row")], "line")
    j = written.select("line", F.col(written.columns[1]).alias("_a")).join(places, "line", "full_outer")
    v = F.count_if(~F.col("_a").eqNullSafe(F.col("_b"))).cast("bigint")
    return j.agg(v.alias("violations")).select(F.lit("lines").alias("check"), (F.col("violations") == 0).alias("passed"), "violations")


def validate_submission(sub: DataFrame, sample: DataFrame) -> DataFrame:
    """All checks, one row each."""
    return (
        check_value_types(sub, sample)
        .unionByName(check_signal(sub, sample))
        .unionByName(check_shape(sub, sample))
        .unionByName(check_ids(sub, sample))
    )


def raise_on_failure(checks: DataFrame) -> DataFrame:
    """Strict mode: raise at the first failed check (the check table has four rows)."""
    order = ["value_types", "signal", "shape", "ids"]
    rows = {r["check"]: r for r in checks.collect()}
    for name in order + [k for k in rows if k not in order]:
        r = rows.get(name)
        if r is not None and not r["passed"]:
            raise ValueError(f"submission check '{name}' failed with {r['violations']} violations")
    return checks


def check_ids_ordered(sub: DataFrame, sample: DataFrame) -> DataFrame:
    """Positions where the submission's ids (in id order) differ from the sample's."""
    a = with_position(sub.select(F.col(sub.columns[0]).alias("_a")), "_a", name="pos")
    b = with_position(sample.select(F.col(sample.columns[0]).alias("_b")), "_b", name="pos")
    j = b.join(a, "pos", "full_outer")
    return j.where(F.col("_a").isNull() | F.col("_b").isNull() | (F.col("_a") != F.col("_b"))).select(
        "pos", F.col("_b").alias("sample_id"), F.col("_a").alias("submission_id")
    )


def check_integer_predictions(pred: DataFrame) -> DataFrame:
    """Per test run: rows whose prediction is not a whole number within tolerance."""
    d = dedupe_predictions(pred.where(F.col("split") == "test"))
    ok = F.coalesce(integer_like(F.col("prediction")), F.lit(False))
    g = d.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~ok, F.lit(1))).alias("violations"))
    return g.select(
        "run_id", F.col("n").cast("bigint").alias("n"), F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


CHECK_INTEGER_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM predictions WHERE split = 'test'),
c AS (SELECT run_id, prediction IS NOT NULL AND NOT isnan(prediction) AND NOT isinf(prediction)
             AND abs(prediction - round_even(prediction, 0)) <= 1e-8 + 1e-5 * abs(round_even(prediction, 0)) AS ok FROM d)
SELECT run_id, count(*)::BIGINT AS n, count(*) FILTER (WHERE NOT coalesce(ok, false))::BIGINT AS violations,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) = 0 AS passed
FROM c GROUP BY run_id
"""

CHECK_IDS_ORDERED_SQL = """
WITH s AS (SELECT DISTINCT row_id FROM predictions WHERE run_id = 'run-final-blend-l2'),
a AS (SELECT row_number() OVER (ORDER BY row_id) AS pos, row_id AS a FROM s),
b AS (SELECT row_number() OVER (ORDER BY id) AS pos, id AS b FROM loan_sample)
SELECT coalesce(b.pos, a.pos)::BIGINT AS pos, b.b AS sample_id, a.a AS submission_id
FROM b FULL OUTER JOIN a ON a.pos = b.pos
WHERE a.a IS NULL OR b.b IS NULL OR a.a <> b.b
"""

SUBMISSION_CHECK_SQL = """
WITH s AS (SELECT row_id AS id, any_value(prediction) AS loan_paid_back FROM predictions
           WHERE run_id = 'run-final-blend-l2' GROUP BY row_id),
sid AS (SELECT id, count(*) AS a FROM s GROUP BY id),
pid AS (SELECT id, count(*) AS b FROM loan_sample GROUP BY id)
SELECT 'value_types' AS "check",
       count(*) FILTER (WHERE loan_paid_back IS NULL OR isnan(loan_paid_back)) = 0 AS passed,
       count(*) FILTER (WHERE loan_paid_back IS NULL OR isnan(loan_paid_back))::BIGINT AS violations FROM s
UNION ALL
SELECT 'signal', NOT ((SELECT count(DISTINCT loan_paid_back) FROM loan_sample) <= 10
                      AND (SELECT count(DISTINCT loan_paid_back) FROM s) <= 1),
       CASE WHEN (SELECT count(DISTINCT loan_paid_back) FROM loan_sample) <= 10
                 AND (SELECT count(DISTINCT loan_paid_back) FROM s) <= 1 THEN 1 ELSE 0 END::BIGINT
UNION ALL
SELECT 'shape', (SELECT count(*) FROM s) = (SELECT count(*) FROM loan_sample),
       abs((SELECT count(*) FROM s) - (SELECT count(*) FROM loan_sample))::BIGINT
UNION ALL
SELECT 'ids', coalesce(sum(abs(coalesce(a, 0) - coalesce(b, 0))), 0) = 0,
       coalesce(sum(abs(coalesce(a, 0) - coalesce(b, 0))), 0)::BIGINT
FROM sid FULL OUTER JOIN pid USING (id)
"""

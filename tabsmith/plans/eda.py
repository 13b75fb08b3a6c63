"""The exploration stage: profile a competition's train and test tables and its target.

``eda_profile_job`` returns the per-column profile of both splits.
``run_eda`` is the stage as a job: it records the stage's start and end in
a stage-event table, writes the full and trimmed profile documents per
split and the target summary, and leaves everything under one output folder.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import profile as P
from tabsmith.sources import documents
from tabsmith.sources.tables import load

TRAIN, TEST, TARGET, ID = "loan_train", "loan_test", "loan_paid_back", "id"


def profile_splits(train: DataFrame, test: DataFrame, target: str | None) -> DataFrame:
    """One row per split and column; the train target row carries the inferred problem type."""
    parts = []
    for split, df in (("train", train), ("test", test)):
        parts.append(P.column_profile(df).withColumn("split", F.lit(split)))
    prof = parts[0].unionByName(parts[1])
    if target is not None and target in train.columns:
        pt = P.infer_problem_type(train, target).select(
            F.lit("train").alias("split"), F.lit(target).alias("column"), "problem_type"
        )
        prof = prof.join(pt, ["split", "column"], "left")
    else:
        prof = prof.withColumn("problem_type", F.lit(None).cast("string"))
    return prof.select(
        "split", "column", "n", "count", "n_missing", "p_missing", "n_distinct", "is_unique",
        "mean", "min", "max", "problem_type",
    )


def target_column(spark: SparkSession, data_dir: str, project: str) -> str:
    """The competition's target column, from the catalog (a single row)."""
    row = load(spark, data_dir, "competitions").where(F.col("project") == project).select("target_column").first()
    return row["target_column"] if row else TARGET


def eda_profile_job(spark: SparkSession, data_dir: str, project: str = "loan-repayment-s5") -> DataFrame:
    target = target_column(spark, data_dir, project)
    return profile_splits(load(spark, data_dir, TRAIN), load(spark, data_dir, TEST), target)


def run_eda(
    spark: SparkSession, data_dir: str, out_dir: str, experiment_id: str,
    project: str = "loan-repayment-s5", now=None,
) -> DataFrame:
    """Run the stage and persist it; returns the stage events it wrote.

    Output folders under ``out_dir``: ``profile/split=<split>`` (full
    documents), ``profile_trimmed/split=<split>``, ``target_summary`` and
    ``stage_events``. A failure is recorded with its error and re-raised.
    """
    clock = now or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    events = [documents.stage_event(experiment_id, project, "eda", "start", clock(), os.getpid())]
    documents.append_stage_events(spark, out_dir, events[-1:])
    try:
        target = target_column(spark, data_dir, project)
        train, test = load(spark, data_dir, TRAIN), load(spark, data_dir, TEST)
        with ThreadPoolExecutor(2) as jobs:
            written = [jobs.submit(documents.write_profile, df, f"{out_dir}/profile/split={split}", f"{out_dir}/profile_trimmed/split={split}")
                       for split, df in (("train", train), ("test", test))]
            if target in train.columns:
                P.target_summary(train, target, ID).write.mode("overwrite").json(f"{out_dir}/target_summary")
            for profile in written:
                profile.result()
        events.append(documents.stage_event(experiment_id, project, "eda", "complete", clock(), os.getpid()))
    except Exception as exc:
        events.append(documents.stage_event(experiment_id, project, "eda", "fail", clock(), os.getpid(), str(exc)))
        documents.append_stage_events(spark, out_dir, events[-1:])
        raise
    documents.append_stage_events(spark, out_dir, events[-1:])
    return spark.createDataFrame(events, documents.STAGE_EVENT_SCHEMA)


# Reference SQL (DuckDB): the profile of both loan tables, NaN as missing, the target's problem type on its row.
EDA_PROFILE_SQL = """
WITH tr AS (SELECT * REPLACE (
    nullif(annual_income, 'NaN'::DOUBLE) + 0.0 AS annual_income,
    nullif(debt_to_income_ratio, 'NaN'::DOUBLE) + 0.0 AS debt_to_income_ratio,
    nullif(loan_amount, 'NaN'::DOUBLE) + 0.0 AS loan_amount,
    nullif(interest_rate, 'NaN'::DOUBLE) + 0.0 AS interest_rate) FROM loan_train),
te AS (SELECT * REPLACE (
    nullif(annual_income, 'NaN'::DOUBLE) + 0.0 AS annual_income,
    nullif(debt_to_income_ratio, 'NaN'::DOUBLE) + 0.0 AS debt_to_income_ratio,
    nullif(loan_amount, 'NaN'::DOUBLE) + 0.0 AS loan_amount,
    nullif(interest_rate, 'NaN'::DOUBLE) + 0.0 AS interest_rate) FROM loan_test),
u AS (SELECT 'train' AS split, "column", v FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM tr) ON COLUMNS(*) INTO NAME "column" VALUE v)
      UNION ALL
      SELECT 'test', "column", v FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM te) ON COLUMNS(*) INTO NAME "column" VALUE v)),
d AS (SELECT split, "column", count(DISTINCT v) AS nd, count(*) AS cnt FROM u GROUP BY ALL),
x AS (SELECT 'train' AS split, "column", x FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (gender, marital_status,
          education_level, employment_status, loan_purpose, grade_subgrade))::DOUBLE FROM tr)
          ON COLUMNS(*) INTO NAME "column" VALUE x)
      UNION ALL
      SELECT 'test', "column", x FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (gender, marital_status,
          education_level, employment_status, loan_purpose, grade_subgrade))::DOUBLE FROM te)
          ON COLUMNS(*) INTO NAME "column" VALUE x)),
s AS (SELECT split, "column", avg(x) AS mean, min(x) AS min, max(x) AS max FROM x GROUP BY ALL),
names AS (SELECT 'train' AS split, column_name AS "column" FROM (DESCRIBE loan_train)
          UNION ALL SELECT 'test', column_name FROM (DESCRIBE loan_test)),
n AS (SELECT 'train' AS split, count(*) AS n FROM loan_train UNION ALL SELECT 'test', count(*) FROM loan_test),
pt AS (SELECT 'train' AS split, 'loan_paid_back' AS "column",
              CASE WHEN k <= 2 THEN 'binary' WHEN k <= 20 THEN 'multiclass'
                   WHEN k / c < 0.05 AND k <= 50 THEN 'multiclass' ELSE 'regression' END AS problem_type
       FROM (SELECT count(DISTINCT loan_paid_back) AS k, count(loan_paid_back) AS c FROM loan_train))
SELECT names.split, names."column", n.n::BIGINT AS n, coalesce(d.cnt, 0)::BIGINT AS count,
       (n.n - coalesce(d.cnt, 0))::BIGINT AS n_missing, (n.n - coalesce(d.cnt, 0)) / n.n AS p_missing,
       coalesce(d.nd, 0)::BIGINT AS n_distinct, coalesce(d.nd, 0) = coalesce(d.cnt, 0) AS is_unique,
       s.mean, s.min, s.max, pt.problem_type
FROM names JOIN n USING (split) LEFT JOIN d USING (split, "column") LEFT JOIN s USING (split, "column")
LEFT JOIN pt USING (split, "column")
"""

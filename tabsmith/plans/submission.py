"""Assembly and validation of a prediction file against the competition's sample."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import ledger as L
from tabsmith.operators import validate as V
from tabsmith.session import checkpoint_root
from tabsmith.sources.files import read_submission, write_submission
from tabsmith.sources.tables import load

FINAL_RUN, PROJECT = "run-final-blend-l2", "loan-repayment-s5"


def _submission(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sample = load(spark, data_dir, "loan_sample")
    return V.submission_from_run(load(spark, data_dir, "predictions"), FINAL_RUN, sample), sample


def submission_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sub, sample = _submission(spark, data_dir)
    return V.validate_submission(sub, sample)


def check_ids_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    sub, sample = _submission(spark, data_dir)
    return V.check_ids_ordered(sub, sample)


def check_integer_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.check_integer_predictions(load(spark, data_dir, "predictions"))


def blend_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean of all test runs as a submission file and read it back, line by line."""
    out = f"{checkpoint_root(spark)}/submissions-{uuid4().hex}"
    path = run_blend_submission(spark, data_dir, out, dt.datetime.now())["submission"]
    return read_submission(spark, path, "id bigint, loan_paid_back double")


def run_blend_submission(spark: SparkSession, data_dir: str, out_dir: str, at: dt.datetime, prefix: str = "blend",
                         metric: float | None = None, validate: Callable[[DataFrame, DataFrame], None] | None = None) -> dict:
    """Average the loan project's test runs into a file under ``out_dir`` and register it in a copy of the ledger there.

    The file has the sample's rows in their stored order; an id that no run predicts keeps the
    sample's own value. It is read back and compared with the sample line by line. ``validate``, the
    project's own check, gets the file's rows and the sample and raises an error to refuse the file.
    """
    sample, ledger = load(spark, data_dir, "loan_sample"), load(spark, data_dir, "ledger")
    runs = load(spark, data_dir, "predictions").where(
        (F.col("project") == PROJECT) & (F.col("split") == "test") & (F.abs("prediction") < float("inf"))).dropDuplicates()
    means = runs.groupBy(F.col("row_id").alias("id")).agg(F.avg("prediction").alias("_mean"))
    blend = sample.join(means, "id", "left").select("id", F.coalesce("_mean", "loan_paid_back").alias("loan_paid_back"))
    path = write_submission(blend, out_dir, prefix, at, metric, sample)
    written = read_submission(spark, path, "id bigint, loan_paid_back double")
    V.raise_on_failure(V.check_lines(written, sample))
    if validate:
        validate(written, sample)
    entry = L.submission_entry(ledger, PROJECT, path.rsplit("/", 1)[1], prefix, at, metric)
    ledger.unionByName(entry).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    return {"submission": path, "ledger": f"{out_dir}/ledger"}


def run_submission_check(spark: SparkSession, data_dir: str, out_dir: str, at, strict: bool = True,
                         prefix: str = "submission", metric: float | None = None) -> tuple[str, DataFrame]:
    """Write the final run's submission in the sample's row order and validate it.

    Returns the written path and the check rows; with ``strict`` the first
    failed check raises, as the submission must not be sent.
    """
    sub, sample = _submission(spark, data_dir)
    path = write_submission(sub, out_dir, prefix, at, metric, sample)
    written = read_submission(spark, path, "id bigint, loan_paid_back double")
    checks = V.validate_submission(sub, sample)
    if strict:
        V.raise_on_failure(checks.unionByName(V.check_lines(written, sample)))
    return path, checks

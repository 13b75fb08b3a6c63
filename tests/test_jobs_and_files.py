"""Persisting jobs and file round trips: reruns, empty inputs, quotes, nulls and marks."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tabsmith.operators import ledger as ledger_operators
from tabsmith.operators import profile as P
from tabsmith.operators import validate as V
from tabsmith.plans import eda, evaluation, ledger, pages, submission
from tabsmith.sources.tables import SCHEMAS, load


def test_ledger_export_round_trip(spark, sf001, scratch):
    paths = ledger.run_ledger_export(spark, sf001, scratch)
    src = load(spark, sf001, "ledger")
    text = "".join(open(os.path.join(paths["json"], p), encoding="utf-8").read()
                   for p in sorted(os.listdir(paths["json"])) if p.startswith("part-"))
    items = json.loads(text)
    assert [(d["project"], d["id"]) for d in items] == [(r["project"], r["id"]) for r in src.orderBy("project", "id").collect()]
    back = spark.read.schema(SCHEMAS["ledger"]).option("header", True).option("escape", '"').option(
        "multiLine", True).csv(paths["csv"])
    assert rows_of(back.collect()) == rows_of(src.collect())


def test_prediction_ingest_rerun_adds_nothing(spark, sf001, scratch):
    first = evaluation.run_prediction_ingest(spark, sf001, scratch).count()
    again = evaluation.run_prediction_ingest(spark, sf001, scratch).count()
    pred = load(spark, sf001, "predictions")
    assert first == again == evaluation.prediction_ingest_job(spark, sf001).count()
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.count() + first == pred.dropDuplicates().count()
    assert q.where(F.col("reason").isNull()).count() == 0


def test_score_ingest_rerun_is_stable(spark, sf001, scratch):
    a = ledger.run_score_ingest(spark, sf001, scratch).collect()
    b = ledger.run_score_ingest(spark, sf001, scratch).collect()
    assert rows_of(a) == rows_of(b) and len(a) == ledger.score_ingest_job(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/position").count() >= 0


def test_submission_check_writes_and_strict_raises(spark, sf001, scratch):
    at = dt.datetime(2025, 8, 1, 9, 30, 0)
    path, checks = submission.run_submission_check(spark, sf001, scratch, at, strict=False, metric=0.9)
    assert os.path.basename(path) == "submission-20250801093000-metric_0.90000.csv"
    got = {r["check"]: r["violations"] for r in checks.collect()}
    assert got == {r["check"]: r["violations"] for r in submission.submission_check_job(spark, sf001).collect()}
    if any(got.values()):
        with pytest.raises(ValueError):
            submission.run_submission_check(spark, sf001, f"{scratch}/strict", at)
    sample = load(spark, sf001, "loan_sample")
    # a made-up broken submission: one id dropped, one prediction blank
    bad = sample.where(F.col("id") != sample.first()["id"]).withColumn(
        "loan_paid_back", F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("loan_paid_back")))
    with pytest.raises(ValueError):
        V.raise_on_failure(V.validate_submission(bad, sample))


def test_eda_stage_writes_profiles_and_events(spark, sf0001, scratch):
    ev = eda.run_eda(spark, sf0001, scratch, "exp-eda")
    assert [r["action"] for r in ev.collect()] == ["start", "complete"]
    cols = spark.read.json(f"{scratch}/profile/split=train/columns")
    assert cols.count() == len(load(spark, sf0001, "loan_train").columns)
    train = load(spark, sf0001, "loan_train")
    rows = lambda name, split="train", form="profile": spark.read.json(f"{scratch}/{form}/split={split}/{name}")
    for name, table in (("histogram", P.histogram), ("words", P.word_counts), ("alerts", P.profile_alerts)):
        expected = table(train)
        assert rows_of(rows(name).select(expected.columns).collect()) == rows_of(expected.collect())
    quartiles = P.quantiles(train).select("column", "p25", "p75", "mad")
    assert rows_of(cols.join(quartiles, quartiles.columns).select(quartiles.columns).collect()) == rows_of(quartiles.collect())
    assert rows("words", "test", "profile_trimmed").count() == P.trim_vocabulary(P.word_counts(load(spark, sf0001, "loan_test"))).count()
    assert not os.path.exists(f"{scratch}/profile_trimmed/split=test/histogram")
    assert spark.read.json(f"{scratch}/target_summary").count() >= 2


def test_detect_task_explicit_values_win(spark, sf001, scratch):
    explicit = spark.createDataFrame([("loan-repayment-s5", "roc_auc")], "project string, metric string")
    spec = pages.run_detect_task(spark, sf001, scratch, explicit)
    assert spec.where("project = 'loan-repayment-s5'").first()["metric"] == "roc_auc"
    assert spark.read.json(f"{scratch}/task_spec").count() == load(spark, sf001, "competitions").count()


def test_append_submissions_stores_ledger_with_new_entries(spark, sf001, scratch):
    first = ledger.run_append_submissions(spark, sf001, scratch).count()
    new = ledger.append_submissions(spark, sf001)
    src = load(spark, sf001, "ledger")
    assert first == src.count() + new.count()
    again = ledger.run_append_submissions(spark, sf001, scratch)
    assert again.count() == first
    assert again.groupBy("project", "id").count().where("count > 1").count() == 0


def test_submissions_are_listed_by_any_column_up_to_a_limit(spark):
    rows = [("a", 1, 0.5), ("a", 2, None), ("a", 3, 0.9), ("b", 1, 0.7)]
    made = spark.createDataFrame(rows, "project string, id long, public_score double")
    for name in ("filename", "model_name", "git_hash", "experiment_id", "notes"):
        made = made.withColumn(name, F.lit("x"))
    made = made.withColumns({"local_cv_score": F.lit(0.1), "private_score": F.lit(0.1)})
    listed = lambda **how: [(r.project, r.id) for r in ledger_operators.list_submissions(made, **how).collect()]
    assert listed() == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    assert listed(sort_by="public_score") == [("a", 3), ("a", 1), ("a", 2), ("b", 1)]
    assert listed(sort_by="public_score", limit=1) == [("a", 3), ("b", 1)]

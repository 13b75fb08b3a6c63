"""Stacking, boosting for several classes, target encoding, and training that ends on time."""

from __future__ import annotations

import datetime as dt
import math
import time

import pytest
from pyspark.ml import PipelineModel
from tabsmith.operators.encoding import target_encoding
from tabsmith.plans import training
from tabsmith.sources.tables import load


def _log_loss(rows, column):
    return -sum(math.log(max(r[column] if r["label"] else 1 - r[column], 1e-15)) for r in rows) / len(rows)


def test_stacking_job_leaves_models_board_and_predictions(spark, odd_dir, scratch):
    res = training.run_stacking(spark, odd_dir, scratch, "exp-1", dt.datetime(2025, 7, 1), preset="medium")
    assert {row["model"] for row in res["leaderboard"]} == {"logistic", "forest", "mean", "stack"}
    found = spark.read.option("header", True).option("inferSchema", True).csv(res["submission"])
    assert found.columns == ["id", "loan_paid_back"] and found.count() == load(spark, odd_dir, "loan_test").select("id").distinct().count()
    for path in ("base/forest/0", "stack/0", "stack/whole"):
        PipelineModel.load(f"{res['model']}/{path}")
    assert spark.read.parquet(f"{scratch}/stage_events").where("action = 'complete'").count() == 1


def test_boosted_trees_tell_several_classes(spark, sf001):
    rows = training.boosted_multiclass_model(spark, sf001).collect()
    truth = {r.id: r.condition for r in load(spark, sf001, "pump_train").select("id", "condition").dropna().distinct().collect()}
    assert len({(r.split, r.id) for r in rows}) == len(rows)
    assert all(abs(sum(r.probabilities.values()) - 1) < 1e-6 and r.probabilities[r.condition] == max(r.probabilities.values()) for r in rows)
    known = [r.probabilities[truth[r.id]] for r in rows if r.split == "oof" and r.id in truth]
    assert -sum(math.log(max(p, 1e-15)) for p in known) / len(known) <= 0.60

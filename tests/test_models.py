"""Models: the quality bars, held-out discipline and the persisted model stage."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from threading import Lock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tabsmith.operators import blend as B
from tabsmith.plans import training
from tabsmith.sources.tables import load

SPEC = training.LOAN_SPEC


@pytest.fixture(scope="module")
def loans(spark, sf001):
    return load(spark, sf001, "loan_train"), load(spark, sf001, "loan_test")


def test_model_stage_job(spark, sf001, scratch):
    out = f"{scratch}/model"
    res = training.run_model_training(spark, sf001, out, "exp-1", dt.datetime(2025, 7, 1, 12, 0, 0))
    assert res["leaderboard"][0]["score_val"] >= 0.70
    sub = spark.read.option("header", True).option("inferSchema", True).csv(res["submission"])
    test = load(spark, sf001, "loan_test")
    assert sub.columns == ["id", "loan_paid_back"] and sub.count() == test.count()
    assert sub.where(F.col("loan_paid_back").isNull() | F.isnan("loan_paid_back")).count() == 0
    assert sub.select("loan_paid_back").distinct().count() > 1
    ids = [r["id"] for r in sub.select("id").collect()]
    assert ids == sorted(ids)
    assert os.path.basename(res["submission"]).startswith(res["leaderboard"][0]["model"] + "-20250701120000-metric_")
    PipelineModel.load(res["model"])
    events = spark.read.parquet(f"{out}/stage_events").orderBy("action").collect()
    assert [e["action"] for e in events] == ["complete", "start"]


def test_blend_never_worse_than_the_plain_mean(spark, sf001):
    b = B.greedy_blend(load(spark, sf001, "predictions"), rounds=4)
    per = b.groupBy("project").agg(F.first("blend_rmse").alias("b"), F.first("average_rmse").alias("a"),
                                   F.sum("weight").alias("w")).collect()
    for r in per:
        assert r["b"] <= r["a"] + 1e-12
        assert r["w"] == 0 or abs(r["w"] - 1) < 1e-9


def test_blend_is_no_worse_than_the_mean_or_any_single_run(spark, sf001):
    pred = spark.read.parquet(f"{sf001}/predictions.parquet")
    blended = B.blend_rows(pred).toPandas()
    assert not blended.duplicated(["project", "row_id"]).any()
    oof = pred.filter("split = 'oof' and abs(prediction) < double('inf') and abs(label) < double('inf')").dropDuplicates().toPandas()
    assert len(blended) == len(oof[["project", "row_id"]].drop_duplicates())
    rmse = lambda frame, column: ((frame[column] - frame["label"]) ** 2).mean() ** 0.5
    for project, rows in blended.groupby("project"):
        reached = rmse(rows, "blend") - 1e-9
        assert reached <= rmse(rows, "mean_prediction")
        for _, run in oof[oof.project == project].groupby("run_id"):
            one = rows.merge(run[["row_id", "prediction"]], on="row_id", how="left")
            one["prediction"] = one["prediction"].fillna(one["mean_prediction"])
            assert reached <= rmse(one, "prediction")


def test_conditions_come_back_as_text_with_good_probabilities(spark, sf001, scratch):
    res = training.run_pump_training(spark, sf001, scratch, "exp-2", dt.datetime(2025, 7, 1), time_budget=0)
    assert [r["model"] for r in res["leaderboard"]] == ["forest"]  # the budget stops the second family
    train, test = load(spark, sf001, "pump_train"), load(spark, sf001, "pump_test")
    rows = spark.read.parquet(f"{scratch}/predictions").toPandas()
    assert set(rows[rows.split == "oof"].id) == {r.id for r in train.select("id").distinct().collect()}
    assert set(rows[rows.split == "test"].id) == {r.id for r in test.select("id").collect()}
    assert not rows.duplicated(["split", "id"]).any()
    truth = {r.id: r.condition for r in train.select("id", "condition").dropna().distinct().collect()}
    loss = []
    for row in rows.itertuples():
        found = dict(row.probabilities)
        assert set(found) == set(truth.values()) and abs(sum(found.values()) - 1) < 1e-6
        assert found[row.condition] == max(found.values())
        if row.split == "oof" and row.id in truth:
            loss.append(-math.log(max(found[truth[row.id]], 1e-15)))
    assert sum(loss) / len(loss) <= 0.60
    assert abs(sum(loss) / len(loss) + res["leaderboard"][0]["score_val"]) < 1e-9
    PipelineModel.load(f"{res['model']}/forest/0")
    end = spark.read.parquet(f"{scratch}/stage_events").where("action = 'complete'").first()
    assert end.submission_file == f"submissions/{os.path.basename(res['submission'])}"


def test_blended_flow_is_no_worse_than_any_member(spark, sf001):
    rows = training.regression_ensemble_job(spark, sf001).toPandas()
    truth = load(spark, sf001, "pump_train").select("id", "flow_rate").dropDuplicates(["id"]).toPandas()
    assert np.isfinite(rows.prediction).all()
    held = rows[rows.split == "oof"].merge(truth, on="id")
    held = held[np.isfinite(held.flow_rate)]
    rmse = lambda found: float(np.sqrt(((found - held.flow_rate) ** 2).mean()))
    assert rmse(held.prediction) <= held.flow_rate.std() / 2
    for member in dict(held.members.iloc[0]):
        assert rmse(held.prediction) <= rmse(held.members.map(lambda m: dict(m)[member])) + 1e-9


class _Watched:
    """A learner that knows how many of its fits ran side by side."""

    def __init__(self):
        self.lock, self.running, self.most = Lock(), 0, 0

    def copy(self, extra):
        return self

    def fit(self, rows):
        with self.lock:
            self.running += 1
            self.most = max(self.most, self.running)
        time.sleep(0.3)
        model = LogisticRegression(maxIter=1).fit(rows)
        with self.lock:
            self.running -= 1
        return model

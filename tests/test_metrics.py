"""Run metrics on made-up scores, compared with plain counting of pairs."""

from __future__ import annotations

import random

import pytest

from tabsmith.operators import metrics as M


def plain_auc(rows):
    pos, neg = [s for s, y in rows if y == 1], [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


@pytest.fixture
def many_ranges(spark):
    """Keeps small ranges apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_auc_by_run_and_fold_over_many_score_ranges(spark, many_ranges):
    draw = random.Random(3)
    # "big" holds most rows; "flat" repeats one score; "one" has a single label; a few rows have no fold
    rows = [("big", draw.choice([0, 1, 2, None]), round(draw.random(), 2), float(draw.random() < 0.4)) for _ in range(3000)]
    rows += [("flat", i % 2, 0.5, float(i % 3 == 0)) for i in range(60)] + [("one", 0, i / 9, 1.0) for i in range(9)]
    pred = spark.createDataFrame([(i, "p", "m", "oof", *r) for i, r in enumerate(rows)],
                                 "row_id long, project string, model_name string, split string, run_id string, fold long, prediction double, label double")
    scores = M.RunScores(pred)
    assert scores._ranges.select("_range").distinct().count() > 1
    runs = {r["run_id"]: r for r in scores.by_run().collect()}
    assert runs["big"]["folds"] == 3 and runs["big"]["n"] == 3000
    for run in ("big", "flat", "one"):
        expected = plain_auc([(s, y) for name, _, s, y in rows if name == run])
        assert runs[run]["roc_auc"] == (expected if expected is None else pytest.approx(expected, abs=1e-12))
    folds = {(r["run_id"], r["fold"]): r["roc_auc"] for r in scores.by_fold().collect()}
    assert len(folds) == 6
    for fold in range(3):
        expected = plain_auc([(s, y) for name, f, s, y in rows if (name, f) == ("big", fold)])
        assert folds["big", fold] == pytest.approx(expected, abs=1e-12)
    by_key = {r["run_id"]: r["roc_auc"] for r in M.roc_auc_by(pred, ["run_id"]).collect()}
    assert by_key == {run: r["roc_auc"] for run, r in runs.items()}


def test_metrics_of_no_predictions(spark):
    none = spark.createDataFrame([], "row_id long, project string, model_name string, split string, run_id string, fold long, prediction double, label double")
    assert M.run_metrics(none).isEmpty() and M.model_leaderboard(none).isEmpty() and M.fold_scores(none).isEmpty()

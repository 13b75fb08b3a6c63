"""Submission files: the sample's stored row order, line by line."""

from __future__ import annotations

import csv
import datetime as dt

import pyarrow.parquet as pq
import pytest
from tabsmith.plans import submission
from tabsmith.sources.tables import load

AT = dt.datetime(2025, 8, 1, 9, 30)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_blend_file_follows_the_sample(spark, data_root, scratch, folder):
    res = submission.run_blend_submission(spark, f"{data_root}/{folder}", scratch, AT, metric=0.5)
    sample = pq.read_table(f"{data_root}/{folder}/loan_sample.parquet").to_pylist()
    runs = {}
    seen = set()
    for row in pq.read_table(f"{data_root}/{folder}/predictions.parquet").to_pylist():
        key = tuple(repr(v) for v in row.values())
        p = row["prediction"]
        if row["project"] == submission.PROJECT and row["split"] == "test" and p is not None and abs(p) < float("inf") and key not in seen:
            seen.add(key)
            runs.setdefault(row["row_id"], []).append(p)
    with open(res["submission"]) as file:
        header, *lines = csv.reader(file)
    assert res["submission"].endswith("blend-20250801093000-metric_0.50000.csv") and header == ["id", "loan_paid_back"]
    assert [int(i) for i, _ in lines] == [row["id"] for row in sample]
    mean = lambda row: sum(runs[row["id"]]) / len(runs[row["id"]]) if row["id"] in runs else row["loan_paid_back"]
    assert [float(v) for _, v in lines] == pytest.approx([mean(row) for row in sample])
    ledger = spark.read.parquet(res["ledger"]).where(f"project = '{submission.PROJECT}'")
    newest = ledger.orderBy("id", ascending=False).first()
    assert newest.filename == res["submission"].rsplit("/", 1)[1] and newest.local_cv_score == 0.5

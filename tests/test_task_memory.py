"""What single tasks hold does not grow with the table. Small inputs are made up for the test."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tabsmith.operators import profile as P
from tabsmith.operators.stored_profile import part_profiles


def plan(df) -> str:
    """The steps from the last to the first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_predictions_are_dropped_after_the_shuffle(spark):
    from tabsmith.operators.ingest import PREDICTION_COLUMNS, split_usable

    rows = spark.range(20).select(*[(F.col("id") % 10).cast("double").alias(c) for c in PREDICTION_COLUMNS]).withColumn("split", F.lit("x"))
    clean, _ = split_usable(rows)
    assert "Aggregate" not in plan(clean).split("Exchange")[-1]
    assert clean.count() == 10


def test_profiles_group_rows_not_values(spark):
    rows = spark.range(1000).selectExpr("concat('p', id % 50) AS project", "id", "id / 2 AS x", "'t' AS text")
    profiles = part_profiles(rows, "project")
    steps = plan(profiles)
    assert steps.index("Generate") < steps.index("Aggregate") and "Generate" not in steps[steps.index("Aggregate"):]
    assert profiles.count() == 150


def test_rows_with_one_first_key_are_sorted_by_many_tasks(spark):
    rows = spark.range(4000).selectExpr("1 AS day", "id", "id * 2 AS up", "-id AS down", "nullif(id % 2, 0) AS same", "id % 3 AS mixed")
    found = {r["column"]: r["code"] for r in P.monotonicity(rows, ["day", "id"], 8).collect()}
    assert found == {"day": 1, "id": 2, "up": 2, "down": -2, "same": 1, "mixed": 0}
    assert "_k1#" in plan(P.monotonicity(rows, ["day", "id"], 8)).split("rangepartitioning(")[1].split(")")[0]

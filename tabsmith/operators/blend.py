"""Weighted blends of held-out prediction runs, by greedy forward selection.

Per project, runs are added one at a time, with replacement, choosing the
run whose addition lowers the squared error of the blend the most (Caruana
et al., 2004); a run's weight is the number of times it was picked. Runs of
a project need not cover the same rows: a row's blended value is the
weighted mean of the picked runs that predicted it, else the plain mean of
all runs that predicted it. Squared error is a sum over rows, so the effect
of adding a run is a sum over that run's rows only: a round is one window
over the runs' predictions of each row and one partially aggregated
``groupBy`` by run. Only the picks (one per project and round) reach the
driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.operators.metrics import held_out


def _rows(pred: DataFrame) -> DataFrame:
    """Usable held-out rows, with one label for each (project, row) should runs disagree.

    The window leaves the rows of a (project, row) in one task, which the rounds rely on.
    """
    usable = held_out(pred).where((F.abs("prediction") < float("inf")) & (F.abs("label") < float("inf")))
    label = F.max("label").over(Window.partitionBy("project", "row_id")).alias("label")
    return usable.select("project", "row_id", "run_id", "model_name", label, F.col("prediction").alias("p"))


def _with_state(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Each held-out row with its row's plain mean and the weighted sums of the picked runs.

    The sums are windows over the predictions of one row, so a round needs
    a single shuffle by (project, row) whatever the size of a project.
    """
    # at most one row per project and round: a bounded broadcast
    j = rows.join(F.broadcast(weights), ["project", "run_id"], "left").fillna(0.0, ["w"])
    w = Window.partitionBy("project", "row_id")
    j = j.select(
        "*",
        F.avg("p").over(w).alias("base"),
        F.sum(F.col("w") * F.col("p")).over(w).alias("s"),
        F.sum("w").over(w).alias("ws"),
    )
    return j.withColumn("cur", F.when(F.col("ws") > 0, F.col("s") / F.col("ws")).otherwise(F.col("base")))


def _pick_runs(rows: DataFrame, rounds: int) -> DataFrame:
    """(project, run_id, w): how often each run was picked; runs never picked are left out."""
    spark = rows.sparkSession
    picked: dict[tuple[str, str], float] = {}
    schema = "project string, run_id string, w double"
    for _ in range(rounds):
        weights = spark.createDataFrame([(k[0], k[1], v) for k, v in picked.items()], schema)
        st = _with_state(rows, weights)
        new = (F.col("s") + F.col("p")) / (F.col("ws") + 1)
        gain = st.groupBy("project", "run_id").agg(
            F.sum(F.pow(new - F.col("label"), 2) - F.pow(F.col("cur") - F.col("label"), 2)).alias("delta")
        )
        # the best candidate per project: one row per project reaches the driver
        best = gain.where(F.col("delta") < 0).groupBy("project").agg(
            F.min_by("run_id", F.struct("delta", "run_id")).alias("run_id")
        ).collect()
        if not best:
            break
        for r in best:
            picked[(r["project"], r["run_id"])] = picked.get((r["project"], r["run_id"]), 0.0) + 1.0
    return spark.createDataFrame([(k[0], k[1], v) for k, v in picked.items()], schema)


def blend_rows(pred: DataFrame, rounds: int = 8) -> DataFrame:
    """The blended held-out prediction of every scored row, next to the plain mean of its runs.

    A row that no picked run predicts takes the plain mean.
    """
    rows = _rows(pred).persist(StorageLevel.MEMORY_AND_DISK)
    return _with_state(rows, _pick_runs(rows, rounds)).groupBy("project", "row_id").agg(
        F.first("label").alias("label"),
        F.size(F.collect_set("run_id")).cast("bigint").alias("n_runs"),
        F.first("base").alias("mean_prediction"),
        F.first("cur").alias("blend"),
    )


def greedy_blend(pred: DataFrame, rounds: int = 8) -> DataFrame:
    """Blend weights per project and run, with the blend's and the plain mean's RMSE."""
    rows = _rows(pred).persist(StorageLevel.MEMORY_AND_DISK)
    weights = _pick_runs(rows, rounds)
    # one row per (project, row): the blended value and the plain mean
    final = _with_state(rows, weights).groupBy("project", "row_id").agg(
        F.first("label").alias("label"), F.first("cur").alias("cur"), F.first("base").alias("base")
    )
    quality = final.groupBy("project").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("cur") - F.col("label"), 2))).alias("blend_rmse"),
        F.sqrt(F.avg(F.pow(F.col("base") - F.col("label"), 2))).alias("average_rmse"),
    )
    runs = rows.groupBy("project", "run_id").agg(F.first("model_name").alias("model_name"))
    totals = weights.groupBy("project").agg(F.sum("w").alias("_tw"))
    return (
        runs.join(weights, ["project", "run_id"], "left")
        .join(totals, "project", "left")
        .join(quality, "project")
        .select(
            "project", "run_id", "model_name",
            F.coalesce(F.col("w"), F.lit(0.0)).cast("bigint").alias("picks"),
            F.coalesce(F.col("w") / F.col("_tw"), F.lit(0.0)).alias("weight"),
            "n_rows", "blend_rmse", "average_rmse",
        )
    )

"""Cleaning of delivered prediction rows: one copy of re-deliveries, unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.session import shuffle_tasks

PREDICTION_COLUMNS = ["run_id", "project", "model_name", "split", "fold", "row_id", "label", "prediction", "scored_at"]


def unusable_reason(
    prediction: Column = F.col("prediction"), split: Column = F.col("split"),
    label: Column = F.col("label"), fold: Column = F.col("fold"),
) -> Column:
    """Why a row cannot be used, or NULL: the first failing rule wins."""
    return (
        F.when(prediction.isNull(), F.lit("prediction is null"))
        .when(F.isnan(prediction), F.lit("prediction is nan"))
        .when((split == "oof") & label.isNull(), F.lit("held-out row without label"))
        .when((split == "oof") & fold.isNull(), F.lit("held-out row without fold"))
        .when((split == "test") & label.isNotNull(), F.lit("test row with label"))
    )


def split_usable(pred: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) after keeping exact copies once.

    Copies are found by a hash shuffle on all columns; rows of a run holding
    a third of the table spread over tasks by their other columns. The shuffle
    comes first: as few rows are copies, a task that looked for them in its
    part of the files would keep nearly all of that part in memory.
    """
    d = pred.select(*PREDICTION_COLUMNS).repartition(shuffle_tasks(pred.sparkSession), *PREDICTION_COLUMNS).dropDuplicates()
    tagged = d.withColumn("reason", unusable_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine

"""Profile documents and stage-event records as written by the stage jobs.

A profile is written as a folder of small tables rather than one nested
document, so that no part of it is gathered into a single row: ``columns``
(one row per column with every statistic), ``histogram`` (at most 50 bins
per numeric column) and ``words`` (the vocabulary of each text column). The
trimmed form drops the heavy parts the same way the full report is trimmed:
histograms go, and a vocabulary of more than 50 words is emptied.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import profile as P
from tabsmith.session import checkpoint_root

STAGE_EVENT_SCHEMA = (
    "event_id bigint, experiment_id string, project string, module string, action string, at timestamp, "
    "pid bigint, error string, submission_file string"
)


def stage_event(
    experiment_id: str, project: str, module: str, action: str, at: dt.datetime, pid: int,
    error: str | None = None, submission_file: str | None = None,
) -> tuple:
    """One stage-event row with an id of its own, whatever else happens at that time."""
    event_id = uuid.uuid4().int >> 65
    return (event_id, experiment_id, project, module, action, at, int(pid), error, submission_file)


def append_stage_events(spark: SparkSession, out_dir: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, STAGE_EVENT_SCHEMA).write.mode("append").parquet(f"{out_dir}/stage_events")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as JSON and read back, so that whatever follows from it starts there."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_profile(df: DataFrame, path: str, trimmed_path: str, word_limit: int = 50) -> None:
    """Write the full profile of a table under ``path`` and the trimmed one under ``trimmed_path``.

    The table is read for distinct values, moments, quantiles, histograms and words, each at the same time
    as the others; alerts, the histogram's edges and the trimmed profile follow from stored figures.
    """
    checkpoint_root(df.sparkSession)
    with ThreadPoolExecutor(5) as jobs:
        start = lambda table: jobs.submit(lambda: table(df).checkpoint())
        types, moments, special, quantiles = map(start, (P.typed_cardinality, P.moments, P.special_counts, P.quantiles))
        words = jobs.submit(lambda: _stored(P.word_counts(df), f"{path}/words"))
        edges = moments.result().where("count > 0").select("column", F.col("min").alias("lo"), F.col("max").alias("hi"))
        bins = jobs.submit(lambda: P.histogram_between(df, edges).write.mode("overwrite").json(f"{path}/histogram"))
        figures = types.result()
        for part in (moments.result().drop("count"), quantiles.result(), special.result()):
            figures = figures.join(part, "column", "left")
        columns = _stored(figures.withColumn("n_missing", F.col("n") - F.col("count")), f"{path}/columns")
        alerts = _stored(P.alerts_of(columns), f"{path}/alerts")
        for name, table in (("columns", columns), ("alerts", alerts), ("words", P.trim_vocabulary(words.result(), word_limit))):
            table.write.mode("overwrite").json(f"{trimmed_path}/{name}")
        bins.result()


def read_profile_columns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(f"{path}/columns").orderBy(F.col("column"))

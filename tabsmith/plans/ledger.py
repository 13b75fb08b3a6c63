"""Queries over the submission ledger, score feeds, leaderboards and run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import ledger as L
from tabsmith.sources.tables import load

USER = "ann"


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ledger")


def flag_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flag_best(_ledger(spark, data_dir))


def top_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.top_submissions(_ledger(spark, data_dir))


def list_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.list_submissions(_ledger(spark, data_dir))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ledger_summary(_ledger(spark, data_dir))


def best_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.best_agreement(_ledger(spark, data_dir))


def update_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.update_scores(_ledger(spark, data_dir), load(spark, data_dir, "score_feed"))


def append_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.append_submissions(_ledger(spark, data_dir), load(spark, data_dir, "predictions"))


def score_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.score_ingest(_ledger(spark, data_dir), load(spark, data_dir, "score_feed"))


def leaderboard_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.leaderboard_position(load(spark, data_dir, "board_rows"), USER)


def user_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's place on every leaderboard snapshot, by whole name and by part of a name."""
    return L.user_positions(load(spark, data_dir, "board_rows"))


def latest_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_experiments(load(spark, data_dir, "experiment_runs"))


def ledger_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger in (project, id) order, as it is exported."""
    return _ledger(spark, data_dir).orderBy("project", "id")


def run_score_ingest(spark: SparkSession, data_dir: str, out_dir: str, user: str = USER) -> DataFrame:
    """Merge the feed into the ledger and write it per project, with the user's latest position.

    The merged ledger is written to ``out_dir/ledger`` partitioned by
    project, replacing only the projects it holds; a rerun writes the same
    rows. The user's position on each project's latest snapshot goes to
    ``out_dir/position``.
    """
    from pyspark.sql import functions as F

    merged = score_ingest_job(spark, data_dir)
    (
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("project").parquet(f"{out_dir}/ledger")
    )
    board = load(spark, data_dir, "board_rows")
    latest = board.groupBy("project").agg(F.max_by("snapshot_id", F.struct("taken_at", "snapshot_id")).alias("snapshot_id"))
    L.leaderboard_position(board.join(latest, ["project", "snapshot_id"], "left_semi"), user).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/position")
    return spark.read.parquet(f"{out_dir}/ledger")


def run_ledger_export(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    from tabsmith.sources.files import export_ledger

    return export_ledger(_ledger(spark, data_dir), out_dir)


def run_append_submissions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Append one entry per test prediction run to the ledger and store it per project.

    The stored ledger is written to a new folder, never over the one read;
    the entries are numbered from the ledger as read, so a rerun writes
    the same rows.
    """
    from tabsmith.sources.tables import LEDGER_COLUMNS

    led = _ledger(spark, data_dir)
    new = L.new_entries_from_runs(led, load(spark, data_dir, "predictions"))
    merged = led.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS))
    (
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("project").parquet(f"{out_dir}/ledger")
    )
    return spark.read.parquet(f"{out_dir}/ledger")


# Reference SQL (DuckDB): the exported rows, in export order.
LEDGER_EXPORT_SQL = "SELECT * FROM ledger ORDER BY project, id"

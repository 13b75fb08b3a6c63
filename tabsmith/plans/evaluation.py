"""Scoring of stored prediction runs: per-run metrics, fold scores, leaderboards, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.operators import decisions as D
from tabsmith.operators import extract as X
from tabsmith.operators import metrics as M
from tabsmith.sources.tables import load


def _pred(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "predictions")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_pred(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_roc_auc(_pred(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rmse(_pred(spark, data_dir))


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mae(_pred(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(_pred(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_loss(_pred(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.brier_score(_pred(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.precision_recall_f1(_pred(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.prediction_summary(_pred(spark, data_dir))


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fold_scores(_pred(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_leaderboard(_pred(spark, data_dir))


def cv_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cv_scoring(_pred(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.confusion_matrix(_pred(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.best_f1_threshold(_pred(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.calibration_report(_pred(spark, data_dir))


def project_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project scored with the metric its own description names."""
    tasks = X.detect_task(load(spark, data_dir, "competitions"))
    return M.project_metric_report(_pred(spark, data_dir), tasks)


def prediction_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean prediction table: copies once, unusable rows left out."""
    from tabsmith.operators.ingest import split_usable

    clean, _ = split_usable(_pred(spark, data_dir))
    return clean


def run_prediction_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the clean predictions partitioned by project and the quarantined rows with reasons.

    Both writes replace only the projects present in this delivery, so a
    rerun after a stop leaves every row once. Rows are gathered by project before,
    so that a project has few files.
    """
    from tabsmith.operators.ingest import split_usable

    clean, quarantine = split_usable(_pred(spark, data_dir))
    for df, name in ((clean, "clean"), (quarantine, "quarantine")):
        (
            df.hint("rebalance", "project").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("project").parquet(f"{out_dir}/{name}")
        )
    return spark.read.parquet(f"{out_dir}/clean")


# Reference SQL (DuckDB): exact copies once, unusable rows left out.
PREDICTION_INGEST_SQL = """
SELECT DISTINCT * FROM predictions
WHERE prediction IS NOT NULL AND NOT isnan(prediction)
  AND NOT (split = 'oof' AND (label IS NULL OR fold IS NULL))
  AND NOT (split = 'test' AND label IS NOT NULL)
"""


def _project_metric_sql() -> str:
    from tabsmith.operators.metrics import _CLEAN_SQL
    from tabsmith.plans.pages import DETECT_TASK_SQL

    return _CLEAN_SQL + """,
t AS (SELECT * FROM (""" + DETECT_TASK_SQL + """)),
k AS (SELECT run_id, any_value(project) AS project, bool_and(label IN (0, 1)) AS b01, bool_and(label = floor(label)) AS whole,
             count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn,
             sqrt(avg((label - prediction) ^ 2)) AS rmse, avg(abs(label - prediction)) AS mae,
             avg(CASE WHEN (prediction >= 0.5) = (label = 1) THEN 1 ELSE 0 END) AS acc01,
             avg(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS accm,
             avg(CASE WHEN label = 1 THEN -ln(least(greatest(prediction, 1e-15), 1 - 1e-15))
                      ELSE -ln(1 - least(greatest(prediction, 1e-15), 1 - 1e-15)) END) AS ll,
             avg((label - prediction) ^ 2) AS brier,
             count(*) FILTER (WHERE prediction >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE prediction >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE prediction < 0.5 AND label = 1) AS fn
      FROM o GROUP BY run_id),
rk AS (SELECT o.run_id, label, rank() OVER (PARTITION BY o.run_id ORDER BY prediction)
              + (count(*) OVER (PARTITION BY o.run_id, prediction) - 1) / 2.0 AS ar
       FROM o JOIN k USING (run_id) WHERE k.b01 AND k.np > 0 AND k.nn > 0),
a AS (SELECT run_id, (sum(ar) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
                     / (sum(label) * (count(*) - sum(label))) AS auc FROM rk GROUP BY run_id),
s AS (SELECT k.*, a.auc,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec FROM k LEFT JOIN a USING (run_id)),
j AS (SELECT s.project, s.run_id, t.metric,
             t.metric NOT IN ('root_mean_squared_error', 'mean_absolute_error', 'log_loss', 'brier') AS hib,
             CASE t.metric
                  WHEN 'roc_auc' THEN auc
                  WHEN 'root_mean_squared_error' THEN rmse
                  WHEN 'mean_absolute_error' THEN mae
                  WHEN 'accuracy' THEN CASE WHEN b01 THEN acc01 WHEN whole THEN accm END
                  WHEN 'log_loss' THEN CASE WHEN b01 THEN ll END
                  WHEN 'brier' THEN CASE WHEN b01 THEN brier END
                  WHEN 'precision' THEN CASE WHEN b01 THEN prec END
                  WHEN 'recall' THEN CASE WHEN b01 THEN rec END
                  WHEN 'f1' THEN CASE WHEN b01 THEN CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END END
             END::DOUBLE AS score
      FROM s JOIN t USING (project))
SELECT project, any_value(metric) AS metric, any_value(hib) AS higher_is_better, count(*)::BIGINT AS n_runs,
       count(score)::BIGINT AS n_scored,
       arg_min(run_id, (CASE WHEN hib THEN -score ELSE score END, run_id)) FILTER (WHERE score IS NOT NULL) AS best_run,
       arg_min(score, (CASE WHEN hib THEN -score ELSE score END, run_id)) FILTER (WHERE score IS NOT NULL) AS best_score
FROM j GROUP BY project
"""


# Reference SQL (DuckDB): each project's runs scored with the metric its description names.
PROJECT_METRIC_REPORT_SQL = _project_metric_sql()

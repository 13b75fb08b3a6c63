"""Evaluation metrics of prediction runs, grouped by run (and optionally fold).

All metrics read the same cleaned held-out rows: split 'oof', one copy of
re-delivered rows, no NULL or NaN predictions. Per-run sums come from one
partially aggregated ``groupBy``, so a run holding a third of all rows is
combined map-side. ROC AUC needs an order of the scores within each run;
the scores are cut into ranges so that no run is sorted in one task. Reports
of several metrics take them all, by run and by fold, from one such pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.session import checkpoint_root

EPS = 1e-15


def dedupe_predictions(pred: DataFrame) -> DataFrame:
    """One copy of rows delivered more than once (equal in every column).

    Rows that share (run_id, row_id) but differ elsewhere are both kept.
    """
    return pred.dropDuplicates()


def held_out(pred: DataFrame) -> DataFrame:
    """Cleaned held-out rows: split 'oof', copies once, a usable prediction and a label."""
    return dedupe_predictions(pred.where(F.col("split") == "oof")).where(
        F.col("prediction").isNotNull() & ~F.isnan("prediction") & F.col("label").isNotNull() & ~F.isnan("label")
    )


def _is01(c: Column) -> Column:
    return c.isin(0.0, 1.0)


def run_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: counts and error sums from which every metric follows."""
    y, p = F.col("label"), F.col("prediction")
    pclip = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    pos_pred = p >= 0.5
    return rows.groupBy(*keys).agg(
        F.first("project").alias("project"),
        F.first("model_name").alias("model_name"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(y == 1.0, F.lit(1))).alias("n_pos"),
        F.count(F.when(y == 0.0, F.lit(1))).alias("n_neg"),
        F.bool_and(_is01(y)).alias("all01"),
        F.bool_and(y == F.floor(y)).alias("whole"),
        F.sum(F.pow(y - p, 2)).alias("sse"),
        F.sum(F.abs(y - p)).alias("sae"),
        F.sum(F.when(pos_pred == (y == 1.0), 1).otherwise(0)).alias("hits01"),
        F.sum(F.when(p == y, 1).otherwise(0)).alias("hits_multi"),
        F.sum(F.when(y == 1.0, -F.log(pclip)).otherwise(-F.log(1 - pclip))).alias("ll_sum"),
        F.count(F.when(pos_pred & (y == 1.0), F.lit(1))).alias("tp"),
        F.count(F.when(pos_pred & (y == 0.0), F.lit(1))).alias("fp"),
        F.count(F.when(~pos_pred & (y == 1.0), F.lit(1))).alias("fn"),
    )


def _binary(s: DataFrame) -> Column:
    return F.coalesce(F.col("all01"), F.lit(False))


def _bucket(score: Column, bounds: Column, n_buckets: int) -> Column:
    """How many of the sorted ``bounds`` are at most ``score``: first among every 32nd, then between two of those."""
    step = 32
    coarse = F.size(F.filter(F.transform(F.sequence(F.lit(step), F.lit(max(n_buckets - 1, step)), F.lit(step)),
                                         lambda i: F.get(bounds, i - 1)), lambda q: q <= score))
    return coarse * step + F.size(F.filter(F.slice(bounds, coarse * step + 1, step), lambda q: q <= score))


def _score_ranges(scores: DataFrame, levels: list[list[str]], sums: list[Column] = ()) -> DataFrame:
    """Sums over each range of scores, for groups within groups: a few rows from which every AUC follows.

    ``scores`` has one row or more for each group and score ``s``, with its counts ``n_pos`` and ``n_neg``;
    each list of ``levels`` adds columns to the one before. The rows are cut into ranges of (first level,
    score), so a group holding most rows is ordered by many tasks. For level i, ``_up{i}`` counts the pairs
    within the range whose negative scores at most as high as the positive, ``_down{i}`` those whose
    positive scores at most as high as the negative. The result is checkpointed: its ranges are read more
    than once, and another run of the plan may cut them elsewhere.
    """
    checkpoint_root(scores.sparkSession)
    cut = scores.repartitionByRange(*levels[0], "s").withColumn("_range", F.spark_partition_id())
    pairs = []
    for i, keys in enumerate(levels):
        # ordered without a frame: rows of equal score are counted for each other
        so_far = Window.partitionBy("_range", *keys).orderBy("s")
        cut = cut.withColumns({f"_up{i}": F.col("n_pos").cast("double") * F.sum("n_neg").over(so_far),
                               f"_down{i}": F.col("n_neg").cast("double") * F.sum("n_pos").over(so_far)})
        pairs += [F.sum(f"_up{i}").alias(f"_up{i}"), F.sum(f"_down{i}").alias(f"_down{i}")]
    return cut.groupBy("_range", *levels[-1]).agg(
        *sums, *pairs, F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")).checkpoint()


def _merge_ranges(ranges: DataFrame, level: int, keys: list[str], sums: list[Column] = ()) -> DataFrame:
    """One row for each group of a level: ``sums``, label counts and ``roc_auc`` (NULL unless both labels occur).

    Pairs of equal score are in both counts, so half the difference of the two, added to half of all pairs,
    counts them half.
    """
    earlier = Window.partitionBy(*keys).orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    up = F.col(f"_up{level}") + F.col("n_pos").cast("double") * F.col("_neg_before")
    down = F.col(f"_down{level}") + F.col("n_neg").cast("double") * F.col("_pos_before")
    merged = ranges.withColumns({"_neg_before": before("n_neg"), "_pos_before": before("n_pos")}).groupBy(*keys).agg(
        *sums, F.sum(up - down).alias("_lead"), F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
    all_pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return merged.withColumn("roc_auc", F.when(all_pairs > 0, (F.col("_lead") + all_pairs) / (2 * all_pairs))).drop("_lead")


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("label") == 1.0).alias("n_pos"), F.count_if(F.col("label") == 0.0).alias("n_neg")]


def roc_auc_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """ROC AUC per group over rows whose label is 0 or 1, ties counting half; NULL unless both labels occur."""
    scores = rows.where(_is01(F.col("label"))).groupBy(*keys, F.col("prediction").alias("s")).agg(*_label_counts())
    return _merge_ranges(_score_ranges(scores, [keys]), 0, keys).select(*keys, "roc_auc")


def binned_auc_by(rows: DataFrame, keys: list[str], n_buckets: int) -> DataFrame:
    """ROC AUC per group from up to ``n_buckets`` score ranges; pairs inside one range count half.

    Scores are cut at the group's own quantiles, so however they are spread no range holds many distinct scores.
    """
    r = rows.where(_is01(F.col("label"))).select(*keys, "label", F.col("prediction").alias("s"))
    shares = [i / n_buckets for i in range(1, n_buckets)]
    bounds = r.groupBy(*keys).agg(F.percentile_approx("s", shares, 10 * n_buckets).alias("_q"))
    bins = r.join(bounds, keys).groupBy(*keys, _bucket(F.col("s"), F.col("_q"), n_buckets).alias("_b")).agg(*_label_counts())
    # one row per bucket: negatives in earlier buckets
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("n_neg").over(earlier), F.lit(0)) + 0.5 * F.col("n_neg")
    sums = bins.withColumn("_won", F.col("n_pos") * lower).groupBy(*keys).agg(
        F.sum("_won").alias("_won"), F.sum("n_pos").alias("_p"), F.sum("n_neg").alias("_n"))
    return sums.select(*keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_won") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


_ADDED = ["n", "sse", "sae", "hits01", "hits_multi", "ll_sum", "tp", "fp", "fn"]


def _merged_sums() -> list[Column]:
    return [F.first("project").alias("project"), F.first("model_name").alias("model_name"), F.bool_and("all01").alias("all01"),
            F.bool_and("whole").alias("whole"), *(F.sum(c).alias(c) for c in _ADDED)]


class RunScores:
    """Every held-out run's error sums and ROC AUC, by run and by fold, from one pass over the predictions."""

    def __init__(self, pred: DataFrame):
        y, s = F.col("label"), F.col("prediction")
        scores = held_out(pred).groupBy("run_id", "fold", "project", "model_name", s.alias("s")).agg(
            *_label_counts(), F.count("*").alias("n"), F.bool_and(y == F.floor(y)).alias("whole"),
            F.sum(F.pow(y - s, 2)).alias("sse"), F.sum(F.abs(y - s)).alias("sae"), F.count_if(y == s).alias("hits_multi"))
        high, pos, neg = F.col("s") >= 0.5, F.col("n_pos"), F.col("n") - F.col("n_pos")
        clipped = F.least(F.greatest("s", F.lit(EPS)), F.lit(1 - EPS))
        scores = scores.withColumns({
            "all01": F.col("n") == F.col("n_pos") + F.col("n_neg"), "hits01": F.when(high, pos).otherwise(neg),
            "ll_sum": -pos * F.log(clipped) - neg * F.log(1 - clipped), "tp": F.when(high, pos).otherwise(0),
            "fp": F.when(high, F.col("n_neg")).otherwise(0), "fn": F.when(high, 0).otherwise(pos)})
        self._ranges = _score_ranges(scores, [["run_id"], ["run_id", "fold"]], _merged_sums())

    def by_run(self) -> DataFrame:
        """One row per run, with its number of ``folds``."""
        return _merge_ranges(self._ranges, 0, ["run_id"], [*_merged_sums(), F.count_distinct("fold").alias("folds")])

    def by_fold(self) -> DataFrame:
        """One row per run and fold; rows without a fold belong to none."""
        return _merge_ranges(self._ranges.where(F.col("fold").isNotNull()), 1, ["run_id", "fold"], _merged_sums())


def _scored(pred: DataFrame, keys: list[str] = ("run_id",)) -> DataFrame:
    return run_sums(held_out(pred), list(keys))


def roc_auc(pred: DataFrame) -> DataFrame:
    """AUC of each binary run with both labels present."""
    s = RunScores(pred).by_run().where(_binary(None) & F.col("roc_auc").isNotNull())
    return s.select("run_id", F.col("n").cast("bigint").alias("n"), F.col("n_pos").cast("bigint").alias("n_pos"), "roc_auc")


def approx_roc_auc(pred: DataFrame, n_buckets: int = 1024) -> DataFrame:
    """AUC from binned scores: one row per (run, bucket) is all that is sorted."""
    rows = held_out(pred)
    s = run_sums(rows, ["run_id"]).where(_binary(None) & (F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    auc = binned_auc_by(rows, ["run_id"], n_buckets)
    return s.join(auc, "run_id").select("run_id", F.col("n").cast("bigint").alias("n"), "roc_auc")


def rmse(pred: DataFrame) -> DataFrame:
    s = _scored(pred)
    return s.select("run_id", F.col("n").cast("bigint").alias("n"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def mae(pred: DataFrame) -> DataFrame:
    s = _scored(pred)
    return s.select("run_id", F.col("n").cast("bigint").alias("n"), (F.col("sae") / F.col("n")).alias("mae"))


def _accuracy_expr() -> Column:
    return (
        F.when(_binary(None), F.col("hits01") / F.col("n"))
        .when(F.coalesce(F.col("whole"), F.lit(False)), F.col("hits_multi") / F.col("n"))
    )


def accuracy(pred: DataFrame) -> DataFrame:
    """Binary runs: class 1 when prediction >= 0.5; multiclass runs: the prediction itself."""
    s = _scored(pred)
    return s.select("run_id", F.col("n").cast("bigint").alias("n"), _accuracy_expr().alias("accuracy")).where(
        F.col("accuracy").isNotNull()
    )


def log_loss(pred: DataFrame) -> DataFrame:
    s = _scored(pred).where(_binary(None))
    return s.select("run_id", F.col("n").cast("bigint").alias("n"), (F.col("ll_sum") / F.col("n")).alias("log_loss"))


def brier_score(pred: DataFrame) -> DataFrame:
    s = _scored(pred).where(_binary(None))
    return s.select("run_id", F.col("n").cast("bigint").alias("n"), (F.col("sse") / F.col("n")).alias("brier"))


def _prf() -> list[Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    return [prec.alias("precision"), rec.alias("recall"), f1.alias("f1")]


def precision_recall_f1(pred: DataFrame) -> DataFrame:
    s = _scored(pred).where(_binary(None))
    return s.select(
        "run_id", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        F.col("fn").cast("bigint").alias("fn"), *_prf()
    )


def run_metrics(pred: DataFrame) -> DataFrame:
    """Every metric per held-out run, NULL where it does not apply."""
    return _metrics_of(RunScores(pred).by_run())


def _metrics_of(s: DataFrame) -> DataFrame:
    binary = _binary(None)
    prec, rec, f1 = _prf()
    return s.select(
        "run_id", "project", "model_name",
        F.col("n").cast("bigint").alias("n"),
        F.col("folds").cast("bigint").alias("folds"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.when(binary, F.col("roc_auc")).alias("roc_auc"),
        _accuracy_expr().alias("accuracy"),
        F.when(binary, F.col("ll_sum") / F.col("n")).alias("log_loss"),
        F.when(binary, F.col("sse") / F.col("n")).alias("brier"),
        F.when(binary, prec).alias("precision"),
        F.when(binary, rec).alias("recall"),
        F.when(binary, f1).alias("f1"),
    )


def cv_scoring(pred: DataFrame) -> DataFrame:
    """Score every held-out run and rank runs by RMSE within each project."""
    m = run_metrics(pred)
    # one row per run: the window holds a project's runs, not its rows
    w = Window.partitionBy("project").orderBy(F.col("rmse").asc_nulls_last(), F.col("run_id"))
    return m.select(
        "run_id", "project", "model_name", "n", "folds", "rmse", "mae", "roc_auc",
        F.row_number().over(w).cast("bigint").alias("rank_in_project"),
    )


def fold_scores(pred: DataFrame) -> DataFrame:
    """RMSE and AUC of every run within each fold; rows without a fold belong to none."""
    return _fold_metrics(RunScores(pred).by_fold())


def _fold_metrics(s: DataFrame) -> DataFrame:
    return s.select(
        "run_id", "fold", F.col("n").cast("bigint").alias("n"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.when(_binary(None), F.col("roc_auc")).alias("roc_auc"),
    )


def model_leaderboard(pred: DataFrame, n: int = 10) -> DataFrame:
    """Top runs per project by held-out score (AUC, else -RMSE), with the spread over folds."""
    scores = RunScores(pred)
    m = _metrics_of(scores.by_run())
    f = _fold_metrics(scores.by_fold())
    run_kind = m.select("run_id", "project", "model_name", "n", F.col("roc_auc").isNotNull().alias("_auc"),
                        F.coalesce(F.col("roc_auc"), -F.col("rmse")).alias("score_val"))
    fs = f.join(run_kind.select("run_id", "_auc"), "run_id").select(
        "run_id", F.when(F.col("_auc"), F.col("roc_auc")).otherwise(-F.col("rmse")).alias("_fs")
    )
    spread = fs.groupBy("run_id").agg(
        F.count("_fs").alias("_k"), F.stddev_samp("_fs").alias("_sd")
    )
    j = run_kind.join(spread, "run_id", "left")
    w = Window.partitionBy("project").orderBy(F.col("score_val").desc_nulls_last(), F.col("run_id"))
    return (
        j.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= n)
        .select(
            "project", "rank", "run_id", "model_name", "score_val",
            F.when(F.col("_k") >= 2, F.col("_sd")).alias("cv_std"), "n",
        )
    )


def prediction_summary(pred: DataFrame) -> DataFrame:
    """Count, missing count, min, max and mean of each run's predictions."""
    d = dedupe_predictions(pred)
    p = F.col("prediction")
    ok = p.isNotNull() & ~F.isnan(p)
    return d.groupBy("run_id").agg(
        F.first("project").alias("project"),
        F.first("split").alias("split"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.when(~ok | p.isNull(), F.lit(1))).cast("bigint").alias("n_missing"),
        F.min(F.when(ok, p)).alias("min"),
        F.max(F.when(ok, p)).alias("max"),
        F.avg(F.when(ok, p)).alias("mean"),
    )


METRIC_COLUMNS = {
    "roc_auc": "roc_auc",
    "root_mean_squared_error": "rmse",
    "mean_absolute_error": "mae",
    "accuracy": "accuracy",
    "log_loss": "log_loss",
    "f1": "f1",
    "precision": "precision",
    "recall": "recall",
    "brier": "brier",
}
LOWER_IS_BETTER = ("root_mean_squared_error", "mean_absolute_error", "log_loss", "brier")


def project_metric_report(pred: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each project's own metric over its held-out runs, with the best run.

    ``tasks`` has one row per project with its ``metric``.
    """
    m = run_metrics(pred)
    pick = F.lit(None).cast("double")
    for name, col in METRIC_COLUMNS.items():
        pick = F.when(F.col("metric") == name, F.col(col)).otherwise(pick)
    hib = ~F.col("metric").isin(*LOWER_IS_BETTER)
    j = m.join(tasks.select("project", "metric"), "project").select(
        "project", "run_id", "metric", hib.alias("higher_is_better"), pick.alias("score")
    )
    g = j.groupBy("project").agg(
        F.first("metric").alias("metric"),
        F.first("higher_is_better").alias("higher_is_better"),
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count("score").cast("bigint").alias("n_scored"),
        # best score first, then the smallest run id among equal scores
        F.min_by(F.struct("run_id", "score"), F.when(F.col("score").isNotNull(), F.struct(
            F.when(F.col("higher_is_better"), -F.col("score")).otherwise(F.col("score")).alias("s"),
            F.col("run_id").alias("r"),
        ))).alias("_best"),
    )
    return g.select(
        "project", "metric", "higher_is_better", "n_runs", "n_scored",
        F.col("_best.run_id").alias("best_run"), F.col("_best.score").alias("best_score"),
    )


_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM predictions),
o AS (SELECT * FROM d WHERE split = 'oof' AND prediction IS NOT NULL AND NOT isnan(prediction)
      AND label IS NOT NULL AND NOT isnan(label))
"""

ROC_AUC_SQL = _CLEAN_SQL + """,
b AS (SELECT run_id FROM o GROUP BY run_id
      HAVING bool_and(label IN (0, 1)) AND count(*) FILTER (WHERE label = 1) > 0
         AND count(*) FILTER (WHERE label = 0) > 0),
r AS (SELECT o.run_id, label,
             rank() OVER (PARTITION BY o.run_id ORDER BY prediction)
             + (count(*) OVER (PARTITION BY o.run_id, prediction) - 1) / 2.0 AS ar
      FROM o JOIN b USING (run_id))
SELECT run_id, count(*)::BIGINT AS n, count(*) FILTER (WHERE label = 1)::BIGINT AS n_pos,
       (sum(ar) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
         / (sum(label) * (count(*) - sum(label))) AS roc_auc
FROM r GROUP BY run_id
"""

RMSE_SQL = _CLEAN_SQL + """
SELECT run_id, count(*)::BIGINT AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse FROM o GROUP BY run_id
"""

MAE_SQL = _CLEAN_SQL + """
SELECT run_id, count(*)::BIGINT AS n, avg(abs(label - prediction)) AS mae FROM o GROUP BY run_id
"""

ACCURACY_SQL = _CLEAN_SQL + """,
k AS (SELECT run_id, bool_and(label IN (0, 1)) AS b, bool_and(label = floor(label)) AS w FROM o GROUP BY run_id)
SELECT run_id, count(*)::BIGINT AS n,
       avg(CASE WHEN b THEN (CASE WHEN (prediction >= 0.5) = (label = 1) THEN 1 ELSE 0 END)
                ELSE (CASE WHEN prediction = label THEN 1 ELSE 0 END) END) AS accuracy
FROM o JOIN k USING (run_id) WHERE b OR w GROUP BY run_id
"""

LOG_LOSS_SQL = _CLEAN_SQL + """,
k AS (SELECT run_id FROM o GROUP BY run_id HAVING bool_and(label IN (0, 1)))
SELECT run_id, count(*)::BIGINT AS n,
       avg(CASE WHEN label = 1 THEN -ln(least(greatest(prediction, 1e-15), 1 - 1e-15))
                ELSE -ln(1 - least(greatest(prediction, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM o JOIN k USING (run_id) GROUP BY run_id
"""

BRIER_SQL = _CLEAN_SQL + """,
k AS (SELECT run_id FROM o GROUP BY run_id HAVING bool_and(label IN (0, 1)))
SELECT run_id, count(*)::BIGINT AS n, avg((label - prediction) ^ 2) AS brier
FROM o JOIN k USING (run_id) GROUP BY run_id
"""

PRECISION_RECALL_F1_SQL = _CLEAN_SQL + """,
k AS (SELECT run_id FROM o GROUP BY run_id HAVING bool_and(label IN (0, 1))),
c AS (SELECT run_id,
        count(*) FILTER (WHERE prediction >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE prediction >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE prediction < 0.5 AND label = 1) AS fn
      FROM o JOIN k USING (run_id) GROUP BY run_id),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
               CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT run_id, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, precision::DOUBLE AS precision,
       recall::DOUBLE AS recall,
       (CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END)::DOUBLE AS f1
FROM p
"""

PREDICTION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, any_value(project) AS project, any_value(split) AS split, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction))::BIGINT AS n_missing,
       min(prediction) FILTER (WHERE NOT isnan(prediction)) AS min,
       max(prediction) FILTER (WHERE NOT isnan(prediction)) AS max,
       avg(prediction) FILTER (WHERE NOT isnan(prediction)) AS mean
FROM d GROUP BY run_id
"""

FOLD_SCORES_SQL = _CLEAN_SQL + """,
r AS (SELECT run_id, fold, label,
             rank() OVER (PARTITION BY run_id, fold ORDER BY prediction)
             + (count(*) OVER (PARTITION BY run_id, fold, prediction) - 1) / 2.0 AS ar,
             (label - prediction) ^ 2 AS se
      FROM o WHERE fold IS NOT NULL)
SELECT run_id, fold, count(*)::BIGINT AS n, sqrt(avg(se)) AS rmse,
       CASE WHEN bool_and(label IN (0, 1)) AND sum(label) > 0 AND sum(label) < count(*)
            THEN (sum(ar) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
                 / (sum(label) * (count(*) - sum(label))) END AS roc_auc
FROM r GROUP BY run_id, fold
"""

CV_SCORING_SQL = _CLEAN_SQL + """,
r AS (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY prediction)
             + (count(*) OVER (PARTITION BY run_id, prediction) - 1) / 2.0 AS ar FROM o),
s AS (SELECT run_id, any_value(project) AS project, any_value(model_name) AS model_name,
             count(*)::BIGINT AS n, count(DISTINCT fold)::BIGINT AS folds,
             sqrt(avg((label - prediction) ^ 2)) AS rmse, avg(abs(label - prediction)) AS mae,
             CASE WHEN bool_and(label IN (0, 1)) AND sum(label) > 0 AND sum(label) < count(*)
                  THEN (sum(ar) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
                       / (sum(label) * (count(*) - sum(label))) END AS roc_auc
      FROM r GROUP BY run_id)
SELECT *, row_number() OVER (PARTITION BY project ORDER BY rmse, run_id)::BIGINT AS rank_in_project FROM s
"""

MODEL_LEADERBOARD_SQL = _CLEAN_SQL + """,
r AS (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY prediction)
             + (count(*) OVER (PARTITION BY run_id, prediction) - 1) / 2.0 AS ar,
             rank() OVER (PARTITION BY run_id, fold ORDER BY prediction)
             + (count(*) OVER (PARTITION BY run_id, fold, prediction) - 1) / 2.0 AS far FROM o),
s AS (SELECT run_id, any_value(project) AS project, any_value(model_name) AS model_name, count(*)::BIGINT AS n,
             CASE WHEN bool_and(label IN (0, 1)) AND sum(label) > 0 AND sum(label) < count(*)
                  THEN (sum(ar) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
                       / (sum(label) * (count(*) - sum(label))) END AS auc,
             -sqrt(avg((label - prediction) ^ 2)) AS neg_rmse
      FROM r GROUP BY run_id),
f AS (SELECT run_id, fold,
             CASE WHEN bool_and(label IN (0, 1)) AND sum(label) > 0 AND sum(label) < count(*)
                  THEN (sum(far) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
                       / (sum(label) * (count(*) - sum(label))) END AS auc,
             -sqrt(avg((label - prediction) ^ 2)) AS neg_rmse
      FROM r WHERE fold IS NOT NULL GROUP BY run_id, fold),
fs AS (SELECT f.run_id, CASE WHEN s.auc IS NOT NULL THEN f.auc ELSE f.neg_rmse END AS v
       FROM f JOIN s USING (run_id)),
sd AS (SELECT run_id, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS cv_std FROM fs GROUP BY run_id),
k AS (SELECT s.project, s.run_id, s.model_name, coalesce(s.auc, s.neg_rmse) AS score_val, sd.cv_std, s.n,
             row_number() OVER (PARTITION BY s.project ORDER BY coalesce(s.auc, s.neg_rmse) DESC, s.run_id) AS rk
      FROM s JOIN sd USING (run_id))
SELECT project, rk::BIGINT AS rank, run_id, model_name, score_val, cv_std, n FROM k WHERE rk <= 10
"""

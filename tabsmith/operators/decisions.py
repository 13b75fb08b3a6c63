"""How held-out probabilities hold up as decisions: confusion, the best threshold for labels, calibration.

All three read the cleaned held-out rows of ``metrics.held_out``. Counts are combined within tasks first,
and scores are ordered in ranges by all tasks, so a run may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.ordering import bucket_of, with_running_sums
from tabsmith.operators.metrics import _CLEAN_SQL, held_out


def _binary() -> Column:
    return F.bool_and(F.col("label").isin(0.0, 1.0))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """How often each run predicts each class for each true class, and the share of the true class that is.

    Runs with labels 0 and 1 predict 1 from 0.5 on; runs with other whole labels predict the class itself.
    Runs whose labels are not whole numbers give no row.
    """
    rows = held_out(pred)
    kinds = rows.groupBy("run_id").agg(_binary().alias("binary"), F.bool_and(F.col("label") == F.floor("label")).alias("whole"))
    predicted = F.when(F.col("binary"), (F.col("prediction") >= 0.5).cast("double")).otherwise(F.col("prediction"))
    cells = rows.join(kinds.where("whole"), "run_id").groupBy("run_id", "label", predicted.alias("predicted")).agg(F.count("*").alias("n"))
    labels = cells.groupBy("run_id", "label").agg(F.sum("n").alias("of"))
    return cells.join(labels, ["run_id", "label"]).select("run_id", "label", "predicted", "n", (F.col("n") / F.col("of")).alias("share"))


def best_f1_threshold(pred: DataFrame) -> DataFrame:
    """The prediction from which on each binary run should say 1 for the best F1, and F1 there and at 0.5.

    Equal F1 goes to the higher threshold. Runs without a label 1 give no row.
    """
    pos = F.count_if(F.col("label") == 1.0)
    scores = held_out(pred).where(F.col("run_id").isNotNull()).groupBy("run_id", F.col("prediction").alias("s")).agg(
        pos.alias("pos"), F.count("*").alias("all"), F.count_if(~F.col("label").isin(0.0, 1.0)).alias("other"))
    high_first = scores.withColumn("down", -F.col("s"))
    at = with_running_sums(high_first, ["run_id"], ["down"], {"pos": "tp", "all": "said"})
    runs = at.groupBy("run_id").agg(
        F.sum("pos").alias("positives"), F.sum("all").alias("n"), F.sum("other").alias("others"),
        F.sum(F.when(F.col("s") >= 0.5, F.col("pos")).otherwise(0)).alias("half_tp"),
        F.sum(F.when(F.col("s") >= 0.5, F.col("all")).otherwise(0)).alias("half_said")).where("others = 0 AND positives > 0")
    # F1 = 2 tp / (said + positives); 25 decimals tell any two such fractions of up to 10^12 rows apart
    exact = F.col("tp").cast("decimal(24,12)") / (F.col("said") + F.col("positives")).cast("decimal(12,0)")
    best = at.join(runs, "run_id").groupBy("run_id", "n", "positives", "half_tp", "half_said").agg(
        F.max_by(F.struct("s", "tp", "said"), F.struct(exact.alias("f1"), "s")).alias("best"))
    f1 = lambda tp, said: 2.0 * F.col(tp) / (F.col(said) + F.col("positives"))
    return best.select("run_id", "n", F.col("best.s").alias("threshold"), f1("best.tp", "best.said").alias("f1"),
                       f1("half_tp", "half_said").alias("f1_at_half"))


def calibration_report(pred: DataFrame) -> DataFrame:
    """Mean prediction and share of label 1 in ten equal bins of each binary run, with the run's mean gap.

    Predictions outside 0 to 1 are left out; ``calibration_error`` weighs each bin's gap by its rows.
    """
    p = F.col("prediction")
    tenth = F.when(p.between(0.0, 1.0), bucket_of(p, [b / 10 for b in range(1, 10)]).cast("long"))
    bins = held_out(pred).groupBy("run_id", tenth.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("prediction").alias("mean_prediction"), F.avg("label").alias("positive_share"), _binary().alias("binary"))
    # at most eleven rows for each run
    run = Window.partitionBy("run_id")
    known = bins.withColumn("binary", F.bool_and("binary").over(run)).where(F.col("binary") & F.col("bin").isNotNull())
    gap = F.abs(F.col("positive_share") - F.col("mean_prediction")) * F.col("n")
    return known.select("run_id", "bin", "n", "mean_prediction", "positive_share",
                        (F.sum(gap).over(run) / F.sum("n").over(run)).alias("calibration_error"))


# Reference SQL (DuckDB)
CONFUSION_MATRIX_SQL = _CLEAN_SQL + """,
k AS (SELECT run_id, bool_and(label IN (0, 1)) AS b FROM o GROUP BY run_id HAVING bool_and(label = floor(label))),
c AS (SELECT run_id, label, CASE WHEN b THEN (prediction >= 0.5)::INT::DOUBLE ELSE prediction END AS predicted, count(*) AS n
      FROM o JOIN k USING (run_id) GROUP BY ALL)
SELECT run_id, label, predicted, n, n / sum(n) OVER (PARTITION BY run_id, label) AS share FROM c
"""

BEST_F1_THRESHOLD_SQL = _CLEAN_SQL + """,
k AS (SELECT run_id, count(*) AS n, sum(label) AS p,
             2 * count(*) FILTER (WHERE prediction >= 0.5 AND label = 1) / (count(*) FILTER (WHERE prediction >= 0.5) + sum(label)) AS half
      FROM o GROUP BY run_id HAVING bool_and(label IN (0, 1)) AND sum(label) > 0),
t AS (SELECT DISTINCT run_id, prediction AS t, sum(label) OVER w AS tp, count(*) OVER w AS said
      FROM o WINDOW w AS (PARTITION BY run_id ORDER BY prediction DESC)),
f AS (SELECT run_id, n, t, 2 * tp / (said + p) AS f1, half FROM t JOIN k USING (run_id))
SELECT run_id, n, t AS threshold, f1, half AS f1_at_half FROM f
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, t DESC) = 1
"""

CALIBRATION_REPORT_SQL = _CLEAN_SQL + """,
k AS (SELECT run_id FROM o GROUP BY run_id HAVING bool_and(label IN (0, 1))),
b AS (SELECT run_id, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda e: e <= prediction)) AS bin,
             count(*) AS n, avg(prediction) AS mean_prediction, avg(label) AS positive_share
      FROM o JOIN k USING (run_id) WHERE prediction BETWEEN 0 AND 1 GROUP BY ALL)
SELECT *, sum(n * abs(positive_share - mean_prediction)) OVER w / sum(n) OVER w AS calibration_error FROM b WINDOW w AS (PARTITION BY run_id)
"""

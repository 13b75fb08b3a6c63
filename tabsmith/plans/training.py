"""Model training on the competition's train table: folds, features, models, blends."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators import blend as B
from tabsmith.operators import encoding
from tabsmith.operators import fold_models as FM
from tabsmith.operators import models as MD
from tabsmith.operators import profile
from tabsmith.operators import stacking as ST
from tabsmith.operators import validate as V
from tabsmith.sources import documents
from tabsmith.sources.files import read_submission, write_submission
from tabsmith.sources.tables import load

LOAN_SPEC = MD.TaskSpec(target="loan_paid_back", id_column="id", problem_type="binary", metric="roc_auc")
FAMILIES = ("logistic", "forest")
PUMP_CONDITION = MD.TaskSpec(target="condition", problem_type="multiclass", metric="log_loss", ignored=("flow_rate",))
PUMP_FLOW = MD.TaskSpec(target="flow_rate", problem_type="regression", metric="rmse", ignored=("condition",))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.assign_folds(load(spark, data_dir, "loan_train"), "id", LOAN_SPEC.folds, LOAN_SPEC.seed)


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.fit_features(MD.labelled(load(spark, data_dir, "loan_train"), LOAN_SPEC), LOAN_SPEC)


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load(spark, data_dir, "loan_train"), load(spark, data_dir, "loan_test")
    return MD.boosted_probabilities(train, test, LOAN_SPEC)


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load(spark, data_dir, "loan_train"), load(spark, data_dir, "loan_test")
    return MD.classify(train, test, LOAN_SPEC)


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the model families, refit the best and score every test id."""
    train, test = load(spark, data_dir, "loan_train"), load(spark, data_dir, "loan_test")
    model, _, _ = MD.fit_auto(train, LOAN_SPEC, FAMILIES)
    return MD.predict_proba(model, test, LOAN_SPEC, LOAN_SPEC.target)


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.greedy_blend(load(spark, data_dir, "predictions"))


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.blend_rows(load(spark, data_dir, "predictions"))


def multiclass_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The condition of every pump with the probability of each condition, by the best family."""
    fitted = FM.fit_folds(load(spark, data_dir, "pump_train"), PUMP_CONDITION)
    return FM.class_predictions(fitted, load(spark, data_dir, "pump_test"), FM.log_loss_board(fitted)[0]["model"])


def regression_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow rate of every pump by several models and by their blend."""
    fitted = FM.fit_folds(load(spark, data_dir, "pump_train"), PUMP_FLOW)
    return FM.blended_predictions(fitted, load(spark, data_dir, "pump_test"), FM.blend_board(fitted)[1])


#: Tables and targets of the automatic training job, with the columns that tell another target.
AUTO_TASKS = [("loan", "loan_paid_back", ()), ("pump", "condition", ("flow_rate",)), ("pump", "flow_rate", ("condition",))]
METRICS = {"binary": "roc_auc", "multiclass": "accuracy", "regression": "mean_absolute_error"}
#: Few, strong rounds: several classes take a model each.
BOOSTED = {"boosted": {"maxIter": 12, "stepSize": 0.3}}


def _train_auto(train: DataFrame, target: str, ignored: tuple, preset: str, settings: dict[str, dict] | None,
                time_budget: float | None) -> FM.FoldModels:
    """Fit a preset's families for the kind of task that the target's values call for."""
    kind = profile.infer_problem_type(train, target).first()["problem_type"]
    spec = MD.TaskSpec(target, problem_type=kind, metric=METRICS[kind], ignored=ignored)
    return FM.fit_folds(train, spec, preset, settings, MD.BUDGETS[preset] if time_budget is None else time_budget)


def auto_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model families ranked by held-out score for repayment of loans, condition and flow rate of pumps."""
    boards = []
    for table, target, ignored in AUTO_TASKS:
        fitted = _train_auto(load(spark, data_dir, f"{table}_train"), target, ignored, "medium", None, None)
        boards += [(target, fitted.spec.problem_type, fitted.spec.metric, *row.values()) for row in FM.score_board(fitted)]
    return spark.createDataFrame(boards, "target string, problem_type string, metric string, model string, status string, "
                                         "score_val double, rank bigint")


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value of the loan tables as its smoothed repayment rate in the other folds."""
    return encoding.target_encoding(load(spark, data_dir, "loan_train"), load(spark, data_dir, "loan_test"), LOAN_SPEC)


def boosted_multiclass_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The condition of every pump with the probability of each condition, by boosted trees."""
    fitted = FM.fit_folds(load(spark, data_dir, "pump_train"), PUMP_CONDITION, settings=BOOSTED)
    return FM.class_predictions(fitted, load(spark, data_dir, "pump_test"), "boosted")


def stacking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each loan is paid back, by several models and by one that learned to weigh them."""
    stack = ST.fit_stack(FM.fit_folds(load(spark, data_dir, "loan_train"), LOAN_SPEC, "medium"))
    return ST.stacked_predictions(stack, load(spark, data_dir, "loan_test"))


@contextmanager
def _model_stage(spark: SparkSession, out_dir: str, experiment_id: str, project: str, at: dt.datetime) -> Iterator[dict]:
    """Record the model stage's start, and its end with the submission file or the error.

    The block puts the path of its submission file under ``submission``.
    """
    began, result = time.monotonic(), {}

    def record(action: str, **details) -> None:
        now = at + dt.timedelta(seconds=time.monotonic() - began) if action != "start" else at
        documents.append_stage_events(spark, out_dir, [
            documents.stage_event(experiment_id, project, "model", action, now, os.getpid(), **details)])

    record("start")
    try:
        yield result
    except Exception as exc:
        record("fail", error=str(exc))
        raise
    record("complete", submission_file=f"submissions/{os.path.basename(result['submission'])}")


def run_model_training(spark: SparkSession, data_dir: str, out_dir: str, experiment_id: str, at) -> dict:
    """The model stage as a job, leaving its outputs under ``out_dir``.

    Records the stage start, writes the fold assignment, cross-validates the
    model families on training folds only, writes the held-out leaderboard,
    saves the refitted best model, writes the prediction file in the sample's
    row order, reads it back and validates it against the sample line by line,
    and records the stage end
    (with the error if any step fails).
    """
    with _model_stage(spark, out_dir, experiment_id, "loan-repayment-s5", at) as result:
        train, test = load(spark, data_dir, "loan_train"), load(spark, data_dir, "loan_test")
        sample = load(spark, data_dir, "loan_sample")
        MD.assign_folds(train, LOAN_SPEC.id_column, LOAN_SPEC.folds, LOAN_SPEC.seed).write.mode("overwrite").parquet(
            f"{out_dir}/folds"
        )
        model, board, _ = MD.fit_auto(train, LOAN_SPEC, FAMILIES)
        spark.createDataFrame(board).write.mode("overwrite").json(f"{out_dir}/leaderboard")
        model.write().overwrite().save(f"{out_dir}/model")
        sub = MD.predict_proba(model, test, LOAN_SPEC, LOAN_SPEC.target)
        path = write_submission(sub, out_dir, board[0]["model"], at, board[0]["score_val"], sample)
        written = read_submission(spark, path, "id bigint, loan_paid_back double")
        V.raise_on_failure(V.validate_submission(written.drop("line"), sample).unionByName(V.check_lines(written, sample)))
        result |= {"leaderboard": board, "submission": path, "model": f"{out_dir}/model"}
    return result


BOARD_SCHEMA = "rank bigint, model string, score_val double, cv_std double, fit_time double, weight double"


def run_pump_training(spark: SparkSession, data_dir: str, out_dir: str, experiment_id: str, at: dt.datetime,
                      spec: MD.TaskSpec = PUMP_CONDITION, preset: str = "best", settings: dict[str, dict] | None = None,
                      time_budget: float | None = None) -> dict:
    """Train on the pump table and leave models, leaderboard, predictions and stage events under ``out_dir``.

    ``spec`` says what to learn: ``PUMP_CONDITION`` writes each test pump's condition by the best
    family, ``PUMP_FLOW`` its flow rate by the blend of all. ``settings`` (family to parameters)
    replaces the preset's families; no fit starts after ``time_budget`` seconds, the first family's apart.
    """
    with _model_stage(spark, out_dir, experiment_id, "pumps", at) as result:
        test = load(spark, data_dir, "pump_test")
        fitted = FM.fit_folds(load(spark, data_dir, "pump_train"), spec, preset, settings, time_budget)
        if fitted.classes:
            board = FM.log_loss_board(fitted)
            rows = FM.class_predictions(fitted, test, board[0]["model"])
            value = F.col(spec.target)
        else:
            board, weights = FM.blend_board(fitted)
            rows = FM.blended_predictions(fitted, test, weights)
            value = F.col("prediction").alias(spec.target)
        spark.createDataFrame(board, BOARD_SCHEMA).write.mode("overwrite").json(f"{out_dir}/leaderboard")
        fitted.save(f"{out_dir}/model")
        rows.write.mode("overwrite").parquet(f"{out_dir}/predictions")
        sub = spark.read.parquet(f"{out_dir}/predictions").where("split = 'test'").select(
            spec.id_column, value)
        path = write_submission(sub, out_dir, board[0]["model"], at, board[0]["score_val"])
        result |= {"leaderboard": board, "submission": path, "model": f"{out_dir}/model"}
    return result


def run_auto_training(spark: SparkSession, data_dir: str, out_dir: str, at: dt.datetime, preset: str = "medium",
                      settings: dict[str, dict] | None = None, time_budget: float | None = None) -> dict[str, list[dict]]:
    """Train for all targets; leave each one's leaderboard, best model and test predictions under ``out_dir/<target>``.

    ``settings`` (family to parameters) and ``time_budget`` (seconds for each target) stand in for
    the preset's. Fits that run when the budget is spent are ended. A test table without the id
    column is an error.
    """
    boards = {}
    for table, target, ignored in AUTO_TASKS:
        test, path = load(spark, data_dir, f"{table}_test"), f"{out_dir}/{target}"
        fitted = _train_auto(load(spark, data_dir, f"{table}_train"), target, ignored, preset, settings, time_budget)
        boards[target] = FM.score_board(fitted)
        best, columns = boards[target][0], "model string, status string, score_val double, rank bigint"
        spark.createDataFrame(boards[target], columns).write.mode("overwrite").json(f"{path}/leaderboard")
        fitted.save(f"{path}/model", [best["model"]])
        found = fitted.score_new(test, [best["model"]])
        value = F.col(best["model"])
        if fitted.spec.problem_type == "binary":
            value = value[1]
        elif fitted.classes:
            value = F.get(F.array(*[F.lit(c) for c in fitted.classes]), F.array_position(value, F.array_max(value)).cast("int") - 1)
        write_submission(found.select(fitted.spec.id_column, value.alias(target)), path, best["model"], at, best["score_val"])
    return boards


def run_stacking(spark: SparkSession, data_dir: str, out_dir: str, experiment_id: str, at: dt.datetime, preset: str = "medium",
                 settings: dict[str, dict] | None = None, time_budget: float | None = None) -> dict:
    """Stack models of loan repayment; leave both levels' models, the leaderboard, test predictions and stage events."""
    with _model_stage(spark, out_dir, experiment_id, "loan-repayment-s5", at) as result:
        stack = ST.fit_stack(FM.fit_folds(load(spark, data_dir, "loan_train"), LOAN_SPEC, preset, settings, time_budget))
        board = ST.stack_board(stack)
        spark.createDataFrame(board, "rank bigint, model string, log_loss double, roc_auc double").write.mode("overwrite").json(
            f"{out_dir}/leaderboard")
        stack.save(f"{out_dir}/model")
        sample = load(spark, data_dir, "loan_sample")
        found = stack.score_new(load(spark, data_dir, "loan_test")).select("id", F.col("prediction").alias(LOAN_SPEC.target))
        score = next(row["roc_auc"] for row in board if row["model"] == "stack")
        path = write_submission(found, out_dir, "stack", at, score, sample)
        result |= {"leaderboard": board, "submission": path, "model": f"{out_dir}/model"}
    return result

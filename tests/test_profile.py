"""Profile operators against brute-force pandas computations and known values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabsmith.operators import profile as P
from tabsmith.sources.tables import load


@pytest.fixture(scope="module")
def train(spark, sf001):
    return load(spark, sf001, "loan_train")


@pytest.fixture(scope="module")
def train_pd(train):
    return train.toPandas()


def _missing(s: pd.Series) -> pd.Series:
    return s.isna()


def test_cardinality_matches_pandas(train, train_pd):
    got = {r["column"]: r for r in P.cardinality(train).collect()}
    for c in train_pd.columns:
        s = train_pd[c][~_missing(train_pd[c])]
        vc = s.value_counts()
        r = got[c]
        assert r["n"] == len(train_pd) and r["count"] == len(s)
        assert r["n_distinct"] == len(vc) and r["n_unique"] == int((vc == 1).sum())
        assert r["is_unique"] == (len(vc) == len(s))


def test_missing_counts_only_columns_with_missing(train, train_pd):
    got = {r["column"]: r["n_missing"] for r in P.missing_counts(train).collect()}
    want = {c: int(_missing(train_pd[c]).sum()) for c in train_pd.columns if _missing(train_pd[c]).sum() > 0}
    assert got == want


def test_describe_numeric_quartiles_match_numpy(train, train_pd):
    got = {r["column"]: r for r in P.describe_numeric(train).collect()}
    for c in ["annual_income", "debt_to_income_ratio", "credit_score", "loan_amount", "interest_rate", "id"]:
        x = train_pd[c].dropna().astype(float).to_numpy()
        r = got[c]
        assert r["count"] == len(x)
        for k, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert math.isclose(r[k], float(np.quantile(x, q)), rel_tol=1e-12, abs_tol=1e-9), (c, k)


def test_moments_and_quantiles_of_1_to_891(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 892)], "x bigint")
    m = P.moments(df).first()
    assert m["mean"] == 446 and m["variance"] == 66231
    assert math.isclose(m["std"], 257.3538420152301, rel_tol=1e-12)
    assert abs(m["skewness"]) < 1e-12 and math.isclose(m["kurtosis"], -1.2, rel_tol=1e-9)
    q = P.quantiles(df).first()
    assert (q["p05"], q["p25"], q["p50"], q["p75"], q["p95"], q["mad"]) == (45.5, 223.5, 446, 668.5, 846.5, 223)
    mono = P.monotonicity(df.withColumn("k", df["x"]), ["k"]).first()
    assert mono["code"] == 2


def test_imbalance_and_top_value_of_booleans(spark):
    df = spark.range(259289 + 258465).selectExpr("id >= 259289 AS flag")
    im = P.imbalance(df).first()
    assert math.isclose(im["imbalance"], 1.8270575379286669e-06, rel_tol=1e-6)
    top = P.top_value(df).first()
    assert (top["top"], top["freq"]) == ("false", 259289)


def test_text_lengths_median_and_mean(spark):
    counts = {3: 128, 2: 24, 4: 24, 7: 12, 11: 6, 1: 4, 5: 4, 15: 2}
    rows = [("a" * k,) for k, n in counts.items() for _ in range(n)]
    r = P.text_lengths(spark.createDataFrame(rows, "t string")).first()
    assert math.isclose(r["mean_length"], 3.588235294117647) and r["median_length"] == 3


def test_odd_rows_nan_null_and_constant_columns(spark):
    # made-up rows: NaN, NULL, infinity, a constant column and an all-NULL column
    rows = [(1.0, 5, None), (float("nan"), 5, None), (float("inf"), 5, None), (None, 5, None), (-0.0, 5, None)]
    df = spark.createDataFrame(rows, "x double, c bigint, e string")
    card = {r["column"]: r for r in P.cardinality(df).collect()}
    assert card["x"]["count"] == 3 and card["x"]["n_distinct"] == 3
    assert card["e"]["count"] == 0 and card["e"]["p_distinct"] is None
    sp = {r["column"]: r for r in P.special_counts(df).collect()}
    assert sp["x"]["n_zeros"] == 1 and sp["x"]["n_infinite"] == 1
    keyed = df.withColumn("k", F.monotonically_increasing_id())
    mono = {r["column"]: r["code"] for r in P.monotonicity(keyed, ["k"]).collect()}
    assert mono["c"] == 1
    hist = P.histogram(df.select("c")).collect()
    assert [(r["bin"], r["freq"]) for r in hist] == [(1, 5)]


def test_first_values_positions(train, train_pd):
    got = P.first_values(train, "id").collect()
    ordered = train_pd.sort_values("id", kind="stable").reset_index(drop=True)
    for c in ["gender", "credit_score"]:
        s = ordered[c]
        want = [i + 1 for i in s.index[~s.isna()][:5]]
        assert sorted(r["pos"] for r in got if r["column"] == c) == want


def test_value_counts_ranks(train, train_pd):
    vc = P.value_counts(train).where("column = 'grade_subgrade'").collect()
    counts = train_pd["grade_subgrade"].value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    best = [r for r in vc if r["rank"] == 1][0]
    assert (best["value"], best["freq"]) == top
    assert len(vc) == len(counts)


def test_approx_distinct_within_five_percent(spark, sf001):
    pred = load(spark, sf001, "predictions")
    exact = {c: pred.where(pred[c].isNotNull()).select(c).distinct().count() for c in ["run_id", "row_id"]}
    got = {r["column"]: r["approx_distinct"] for r in P.approx_distinct(pred).collect()}
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    for name in ("predictions", "loan_train"):
        df = load(spark, sf001, name)
        pdf = df.toPandas()
        got = {r["column"]: r for r in P.approx_quantiles(df).collect()}
        for c, r in got.items():
            x = np.sort(pdf[c].dropna().astype(float).to_numpy())
            assert r["count"] == len(x)
            for key, q in (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
                v = r[key]
                assert v in set(x)
                lo, hi = np.searchsorted(x, v, "left") + 1, np.searchsorted(x, v, "right")
                target = q * len(x)
                assert lo - 0.01 * len(x) <= target <= hi + 0.01 * len(x), (name, c, key)


def test_approx_roc_auc_within_two_thousandths(spark, sf001):
    from tabsmith.operators import metrics as M

    pred = load(spark, sf001, "predictions")
    exact = {r["run_id"]: r["roc_auc"] for r in M.roc_auc(pred).collect()}
    approx = {r["run_id"]: r["roc_auc"] for r in M.approx_roc_auc(pred).collect()}
    assert exact.keys() == approx.keys()
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 0.002

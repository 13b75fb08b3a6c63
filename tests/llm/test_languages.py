"""Language identification by held-out accuracy and on odd texts. The odd texts are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from tabsmith.llm import languages
from tabsmith.llm.languages import PLACES, calibrate, count_runs, fit_languages, predict_languages, train_languages

ODD = [None, "", " \n", "12 %% !", "é", "漢字かな", "x" * 600_000, "der und die " * 40_000, "the", "the"]


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_languages(docs.filter(~held), most=200)
    rows = predict_languages(docs.filter(held), model).select("lang", "lang_pred", "lang_score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 < r.lang_score <= 1 for r in rows)
    odd = spark.createDataFrame([(i, t, "clash", 5) for i, t in enumerate(ODD)], "doc_id long, text string, lang_pred string, chance long")
    found = {r.doc_id: r for r in predict_languages(odd, model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4 and found[8][2:] == found[9][2:]
    assert found[7].lang_pred == "de" and all(r.lang_pred in model.languages for r in list(found.values())[4:] if r.doc_id > 3)
    assert found[0].chance == 5 and all(0 <= r.lang_score <= 1 for r in found.values())


def test_no_labels_and_one_language(spark):
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    for docs in (odd, odd.limit(0)):
        rows = predict_languages(odd, train_languages(docs)).collect()
        assert {(r.lang_pred, r.lang_score) for r in rows} == {("und", 0.0)}
    one = predict_languages(odd, train_languages(odd.withColumn("lang", F.lit("la")))).collect()
    assert {r.lang_pred for r in one} == {"und", "la"}


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Ça va? Ünïcode 漢字 tëxt, " * 20
    whole = count_runs(text)
    assert whole.sum() == 3 * len(text) - 3
    monkeypatch.setattr(languages, "SLICE", 7)
    assert (count_runs(text) == whole).all()


def test_penalties_leave_few_weights_and_chances_are_calibrated():
    random = np.random.default_rng(1)
    names = [str(i % 2) for i in range(600)]
    counts = [random.poisson(0.02, PLACES) for _ in names]
    for i, own in enumerate(counts):
        # one text in five carries the mark of the other class
        own[(i % 2) ^ (random.random() < 0.2)] += 40
    model = fit_languages(counts, names, np.ones(PLACES))
    assert (model.weights != 0).mean() < 0.2 and abs(model.weights[:, :2]).min() > abs(model.weights[:, 2:-1]).max()
    scores = np.array([[2.0, 0.0]] * 1000) * 5
    truth = (np.arange(1000) % 5 == 0).astype(int)
    sure = 1 / (1 + np.exp(-10 / calibrate(scores, truth)))
    assert abs(sure - 0.8) < 0.01

"""Language of whole texts by sparse multinomial logistic regression on weighted character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places that runs of one to three characters are hashed to.
PLACES, LONGEST = 1 << 13, 3
#: Characters that the numpy code works on at once.
SLICE = 1 << 18

_LOW = [chr(i) for i in range(0x250)]
_SYMBOLS = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in _LOW], dtype=np.uint32)


def count_runs(text: str) -> np.ndarray:
    """How often the runs of one to three characters of each place occur; all signs but letters are alike."""
    counts = np.zeros(PLACES, dtype=np.int64)
    for at in range(0, len(text), SLICE):
        part = text[at : at + SLICE + LONGEST - 1]
        points = np.frombuffer(part.encode("utf-32-le"), dtype=np.uint32)
        low = points < len(_SYMBOLS)
        symbols = np.where(low, _SYMBOLS[np.where(low, points, 0)], points)
        code = np.zeros(len(symbols), dtype=np.uint32)
        for size in range(1, LONGEST + 1):
            begins = min(len(symbols) - size + 1, SLICE)
            if begins > 0:
                code = (code[:begins] + symbols[size - 1 : size - 1 + begins] + np.uint32(size)) * np.uint32(0x9E3779B1)
                counts += np.bincount(code >> np.uint32(19), minlength=PLACES)
                code ^= code >> np.uint32(15)
    return counts


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel(NamedTuple):
    """Languages, the weight of each place in a text, its weight for each language, and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def features(self, counts: np.ndarray) -> np.ndarray:
        """Weighted shares of the places, of length one, and a constant."""
        values = np.log1p(counts) * self.rarity
        return np.append(values / max(np.linalg.norm(values), 1e-9), 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its chance; ``und`` and 0 if there is no letter or no known language."""
        if not self.languages or not has_letter(text):
            return "und", 0.0
        chances = _chances(self.weights @ self.features(count_runs(text)) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _chances(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


class Leader(NamedTuple):
    """Follow-the-regularised-leader: gradient sums from which each step derives sparse weights anew.

    ``lasso`` and ``ridge`` are the two penalties of the elastic net.
    """

    sums: np.ndarray
    squares: np.ndarray
    rate: float = 0.5
    lasso: float = 0.6
    ridge: float = 0.01

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[:, at]
        pull = (1 + np.sqrt(self.squares[:, at])) / self.rate + self.ridge
        return -np.sign(sums) * np.maximum(np.abs(sums) - self.lasso, 0) / pull

    def learn(self, features: np.ndarray, language: int) -> None:
        at = np.flatnonzero(features)
        values, weights = features[at], self.weights(at)
        error = _chances(weights @ values)
        error[language] -= 1
        slope = error[:, None] * values
        before = self.squares[:, at]
        after = before + slope**2
        self.sums[:, at] += slope - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[:, at] = after


def calibrate(scores: np.ndarray, truth: np.ndarray, steps: int = 50) -> float:
    """The temperature, between 1/20 and 20, at which the true languages of held-out texts are likeliest.

    One more text of no telling language is assumed, or else texts that are all told rightly would
    make every later guess certain.
    """
    sharpness, doubt = 1.0, 1 / (len(truth) + 1)
    aim = (1 - doubt) * scores[np.arange(len(truth)), truth] + doubt * scores.mean(axis=1) if len(truth) else scores
    for _ in range(steps if len(truth) else 0):
        chances = _chances(scores * sharpness)
        mean = (chances * scores).sum(axis=1)
        slope = (mean - aim).sum()
        curve = (chances * (scores - mean[:, None]) ** 2).sum()
        sharpness = float(np.clip(sharpness - np.clip(slope / (curve + 1e-9), -1, 1), 0.05, 20))
    return 1 / sharpness


def fit_languages(counts: list[np.ndarray], names: list[str], rarity: np.ndarray, rounds: int = 4, seed: int = 7) -> LanguageModel:
    """Train on texts' counts and languages; every fifth text is held out to set the temperature."""
    languages = sorted(set(names))
    truth = np.array([languages.index(name) for name in names], dtype=int)
    leader = Leader(*(np.zeros((len(languages), PLACES + 1)) for _ in range(2)))
    model = LanguageModel(languages, rarity, leader.sums, 1.0)
    order = np.random.default_rng(seed).permutation(len(names))
    held = order[::5]
    used = np.setdiff1d(order, held) if len(order) > 4 else order
    features = [model.features(c) for c in counts]
    for step in range(rounds):
        for i in np.random.default_rng((seed, step)).permutation(used):
            leader.learn(features[i], truth[i])
    weights = leader.weights()
    scores = np.array([weights @ features[i] for i in held]).reshape(len(held), len(languages))
    return model._replace(weights=weights, temperature=calibrate(scores, truth[held]))


def train_languages(docs: DataFrame, most: int = 1000) -> LanguageModel:
    """Learn to tell languages from documents with ``doc_id``, ``text`` and ``lang``; without either of the last two they are left out.

    How rare each place is, is counted over all documents. The regression is fitted on at most
    ``most`` documents of each language, those with the smallest id hashes; only their counts
    come to the driver.
    """
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(PLACES, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                seen += count_runs(text) > 0
        yield pd.DataFrame({"place": np.arange(PLACES + 1), "texts": np.append(seen, texts)})

    totals = known.select("text").mapInPandas(spread, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts"))
    found = np.zeros(PLACES + 1)
    for place, texts in totals.collect():
        found[place] = texts
    rarity = np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1

    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= most)

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                counts = count_runs(text)
                at = np.flatnonzero(counts).astype(np.uint16)
                yield pd.DataFrame({"lang": [lang], "at": [at.tobytes()], "counts": [counts[at].astype(np.float32).tobytes()]})

    # bounded by ``most`` for each language
    sample = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("text", "lang")
    rows = sample.mapInPandas(sparse, "lang string, at binary, counts binary").toPandas().sort_values(["lang", "at", "counts"])
    counts = [np.zeros(PLACES, dtype=np.float32) for _ in range(len(rows))]
    for own, at, values in zip(counts, rows["at"], rows["counts"], strict=True):
        own[np.frombuffer(at, dtype=np.uint16)] = np.frombuffer(values, dtype=np.float32)
    return fit_languages(counts, rows["lang"].tolist(), rarity)


def predict_languages(docs: DataFrame, model: LanguageModel, name: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its chance (0 to 1).

    Texts that are null or have no letter get ``und`` and 0, as do all if the model knows no
    language. Columns that have the names already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, chance double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "chance"])

    found = predict("text")
    return docs.withColumns({name: found["lang"], score: found["chance"]})

"""Text quality by co-training a content view and a metadata view of each page."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple
from unicodedata import category
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.texts import slices

CONTENT = 14
#: Hashed one-hot places for the source and the language, and the powers of the text's size.
METADATA = 32 + 16 + 2
#: Pseudo-labels that one view gives the other at once, for each class.
EXCHANGED = 200

#: Which characters are punctuation or symbols, in any script; Unicode has none from 0x20000 on.
_SYMBOLS = np.array([category(chr(point))[0] in "PS" for point in range(0x20000)] + [False])


def _count_symbols(words: list[str]) -> np.ndarray:
    """Runs of one symbol at least twice in a row, words of symbols only, and all symbols."""
    if not words:
        return np.zeros(3)
    points = np.frombuffer(" ".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbol, space = _SYMBOLS[np.minimum(points, len(_SYMBOLS) - 1)], points == ord(" ")
    again = np.append(False, (points[1:] == points[:-1]) & symbol[1:])
    runs = np.count_nonzero(again[1:] & ~again[:-1])
    mixed = np.cumsum(space)[~symbol & ~space]
    alone = len(words) - (np.count_nonzero(np.diff(mixed)) + 1 if len(mixed) else 0)
    return np.array([runs, alone, np.count_nonzero(symbol)])


def content_features(text: str | None) -> np.ndarray:
    """Shares of a whole text's words that are repeated, shouted, short or laced with symbols, whichever these are."""
    words = repeats = shouted = plain = letters = 0
    symbols = np.zeros(3)
    distinct: set[int] = set()
    for part in slices(text or ""):
        cut = part.split()
        words += len(cut)
        repeats += sum(map(eq, cut, cut[1:]))
        shouted += sum(map(str.isupper, cut))
        plain += sum(map(str.isalpha, cut))
        symbols += _count_symbols([word for word in cut if not word.isalnum()])
        letters += sum(map(len, cut))
        distinct.update(map(hash, cut))
    n = max(words, 1)
    shares = np.array([repeats, shouted, *symbols, n - plain, len(distinct)]) / n
    return np.concatenate([shares, np.sqrt(np.minimum(shares[:5], 1)), [letters / n / 10, np.log1p(words) / 10]])


def metadata_features(source: str | None, lang: str | None, size: int) -> np.ndarray:
    """Where a page is from, its language and its size, never its words."""
    out = np.zeros(METADATA)
    out[crc32((source or "").encode()) % 32] = out[32 + crc32((lang or "").encode()) % 16] = 1
    out[-2:] = np.log1p(size) / 10, (np.log1p(size) / 10) ** 2
    return out


class View(NamedTuple):
    """A logistic classifier over standardized features, then its calibration line."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    line: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log odds of good quality."""
        raw = np.clip(_with_one((x - self.middle) / self.spread) @ self.weights, -15, 15)
        return self.line[0] * raw + self.line[1]


class QualityModel(NamedTuple):
    """Both views, and the weights of their log odds in the joint one."""

    content: View
    metadata: View
    joint: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Chance of good quality."""
        odds = np.stack([self.content.log_odds(content), self.metadata.log_odds(metadata)], axis=1)
        return _sigmoid(_with_one(odds) @ self.joint)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, start: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards ``start``."""
    start = np.zeros(x.shape[1]) if start is None else start
    w = start.copy()
    for _ in range(40):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - y) + ridge * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w = w - step * min(1, 3 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def _fit_view(x: np.ndarray, y: np.ndarray, held_x: np.ndarray, held_y: np.ndarray) -> View:
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    view = View(middle, spread, _logistic(_with_one((x - middle) / spread), y), np.array([1.0, 0.0]))
    return view._replace(line=_logistic(_with_one(view.log_odds(held_x)[:, None]), held_y, start=view.line))


def co_train(
    content: np.ndarray, metadata: np.ndarray, good: np.ndarray, rounds: int = 4, confident: float = 0.97
) -> QualityModel:
    """Fit both views; ``good`` is 1, 0 or, for rows without a label, -1.

    In each round either view labels the unlabelled rows of which it is at least ``confident``,
    the surest first, and the other view learns from them. A third of the labelled rows is kept
    out of the fits and serves to calibrate the views and to weigh them against each other.
    """
    views, known = (content, metadata), np.flatnonzero(good >= 0)
    held, own = known[::3], np.setdiff1d(known, known[::3])
    if len(held) < 2 or len(own) < 2:
        held = own = known
    free = np.flatnonzero(good < 0)
    given = [np.full(len(good), -1), np.full(len(good), -1)]
    y = np.maximum(good, 0).astype(float)

    def fit(side: int) -> View:
        more = np.flatnonzero(given[side] >= 0)
        rows, target = np.concatenate([own, more]), np.concatenate([y[own], given[side][more]])
        return _fit_view(views[side][rows], target, views[side][held], y[held])

    pair = [fit(0), fit(1)]
    for _ in range(rounds if len(free) else 0):
        for side in (0, 1):
            chance = _sigmoid(pair[side].log_odds(views[side][free]))
            order = np.argsort(chance, kind="stable")
            for label, sure in ((0, order[:EXCHANGED]), (1, order[::-1][:EXCHANGED])):
                sure = sure[np.abs(chance[sure] - (1 - label)) >= confident]
                given[1 - side][free[sure]] = label
            free = free[given[1 - side][free] < 0]
        pair = [fit(0), fit(1)]
    odds = np.stack([view.log_odds(x[held]) for view, x in zip(pair, views, strict=True)], axis=1)
    return QualityModel(*pair, _logistic(_with_one(odds), y[held], start=np.array([1.0, 0.0, 0.0])))


def _features(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    content = np.array([content_features(t) for t in frame["text"]]).reshape(-1, CONTENT)
    size = frame["text"].str.len().fillna(0).astype(int)
    rows = zip(frame["source"], frame["lang"], size, strict=True)
    return content, np.array([metadata_features(*row) for row in rows]).reshape(-1, METADATA)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 6000) -> QualityModel:
    """Fit on up to ``most`` labelled and as many unlabelled documents, those with the smallest id hashes.

    ``labels`` holds (doc_id, quality); null labels count as none. Features are computed in the
    tasks and only those of the sample come to the driver. Without labels every document scores 0.5.
    """
    marked = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = docs.select("doc_id").filter("doc_id is not null").distinct()
    with_label = ids.join(marked, "doc_id").orderBy(*order).limit(most)
    without = ids.join(marked, "doc_id", "left_anti").orderBy(*order).limit(most).withColumn("good", F.lit(-1))
    chosen = F.broadcast(with_label.unionByName(without))
    rows = docs.select("doc_id", "text", "source", "lang").join(chosen, "doc_id")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content, metadata = _features(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["good"], "x": list(np.hstack([content, metadata]))})

    frame = rows.mapInPandas(measured, "doc_id long, good int, x array<double>").toPandas()
    frame = frame.sort_values("doc_id", kind="stable")
    x, good = np.array(frame["x"].tolist()).reshape(-1, CONTENT + METADATA), frame["good"].to_numpy(dtype=int)
    if not (good >= 0).any():
        flat = [View(np.zeros(n), np.ones(n), np.zeros(n + 1), np.zeros(2)) for n in (CONTENT, METADATA)]
        return QualityModel(*flat, np.zeros(3))
    return co_train(x[:, :CONTENT], x[:, CONTENT:], good)


def score_quality(docs: DataFrame, model: QualityModel, name: str = "quality") -> DataFrame:
    """``docs`` with a column ``name``, the chance (0 to 1) that the whole document is good.

    Takes text, source, lang and any other columns; nulls count as empty.
    A column that has the name already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, source, lang in batches:
            frame = pd.DataFrame({"text": text, "source": source, "lang": lang})
            yield pd.Series(shared.value.score(*_features(frame)))

    return docs.withColumn(name, quality("text", "source", "lang"))

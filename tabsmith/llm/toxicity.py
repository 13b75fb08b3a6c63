"""Toxicity scores of whole texts by a subsequence string-kernel support vector machine."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.texts import sliced_groups

#: Symbols: 0 starts a word, 1-26 are a-z, other letters share the rest.
SYMBOLS = 64
#: Gap-weighted subsequences of three letters within five places: the places of the last two, and the decay.
DECAY = 0.7
SUBSEQUENCES = [(a, b, DECAY ** (b - 2)) for b in (2, 3, 4) for a in range(1, b)]

_POINTS = np.arange(0x250)
_LETTERS = np.array([(ord(c) - 96 if "a" <= c <= "z" else 27 + i % 37) if (c := chr(i)).isalpha() else -1 for i in _POINTS])
_SPACES = np.array([chr(i).isspace() for i in _POINTS])


class Words(NamedTuple):
    """Words of some texts as one array of symbols; each word begins at ``starts`` with symbol 0."""

    symbols: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


def cut_words(texts: Iterable[str]) -> Words:
    """Letters of each word in lower case; anything inserted between them is dropped.

    Single letters that stand apart, as in ``i d i o t``, make one word.
    """
    joined = [f" {t.lower()}" for t in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    known = np.minimum(points, len(_POINTS) - 1)
    symbols = np.where(points < len(_POINTS), _LETTERS[known], 27 + points % 37)
    space = _SPACES[known] & (points < len(_POINTS))
    number = np.repeat(np.arange(len(joined)), [len(t) for t in joined])
    symbols[space] = 0
    keep = symbols >= 0
    symbols, number = symbols[keep], number[keep]
    starts = np.flatnonzero(symbols == 0)
    sizes = np.diff(starts, append=len(symbols)) - 1
    starts, sizes = starts[sizes > 0], sizes[sizes > 0]
    text = number[starts]
    single = sizes == 1
    join = np.zeros(len(starts), dtype=bool)
    join[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    keep = symbols > 0
    keep[starts[~join]] = True
    place = np.cumsum(keep) - 1
    return Words(symbols[keep], place[starts[~join]], text[~join])


def _subsequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """By gap pattern: the places where a subsequence within one word begins, its code and its decay."""
    symbols, n = words.symbols.astype(np.int32), len(words.symbols)
    ends = np.repeat(np.append(words.starts[1:], n), np.diff(words.starts, append=n))
    for a, b, decay in SUBSEQUENCES:
        inside = np.flatnonzero(np.arange(b, n) < ends[: max(n - b, 0)])
        yield inside, (symbols[inside] * SYMBOLS + symbols[inside + a]) * SYMBOLS + symbols[inside + b], decay


def _norms(words: Words) -> np.ndarray:
    sizes = np.diff(words.starts, append=len(words.symbols))
    return np.sqrt(np.maximum(sum(decay**2 * np.maximum(sizes - b, 0) for _, b, decay in SUBSEQUENCES), DECAY))


def sum_subsequences(words: Words, table: np.ndarray) -> np.ndarray:
    """For each word the sum over its subsequences of their decay times their entry in ``table``, normalized."""
    if not len(words.starts):
        return np.zeros(0)
    total = np.zeros(len(words.symbols))
    for inside, code, decay in _subsequences(words):
        total[inside] += decay * table[code]
    return np.add.reduceat(total, words.starts) / _norms(words)


def _spectra(words: Words, codes: np.ndarray) -> np.ndarray:
    """Normalized weights of the given subsequence codes in each word, one row for a word."""
    out = np.zeros((len(words.starts), len(codes)), dtype=np.float32)
    owner = np.repeat(np.arange(len(words.starts)), np.diff(words.starts, append=len(words.symbols)))
    for inside, code, decay in _subsequences(words):
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        found = codes[at] == code
        np.add.at(out, (owner[inside[found]], at[found]), decay)
    return out / _norms(words)[:, None]


class ToxicityModel(NamedTuple):
    """Weight of each subsequence in a word's decision, and the logistic line over a text's evidence."""

    table: np.ndarray
    bias: float
    line: np.ndarray

    def evidence(self, texts: Iterable[str | None], count: int) -> np.ndarray:
        """For each text the decision of its most toxic word (-2 without words), the log of 1 + its toxic words, and 1."""
        most, hits = np.full(count, -2.0), np.zeros(count)
        for group in sliced_groups(texts):
            words = cut_words([part for _, part in group])
            owner = np.array([number for number, _ in group])[words.texts]
            decision = sum_subsequences(words, self.table) + self.bias
            np.maximum.at(most, owner, np.maximum(decision, -2))
            hits += np.bincount(owner[decision > 0], minlength=count)
        return np.stack([np.minimum(most, 2), np.log1p(hits), np.ones(count)], axis=1)

    def probability(self, texts: Iterable[str | None], count: int) -> np.ndarray:
        """Chance that each whole text is toxic."""
        return 1 / (1 + np.exp(-self.evidence(texts, count) @ self.line))


class Corpus(NamedTuple):
    """Words of labelled sentences: distinct ones, each occurrence's number (-1 between sentences) and text label."""

    words: list[str]
    numbers: np.ndarray
    labels: np.ndarray

    @classmethod
    def read(cls, texts: list[str], toxic: np.ndarray) -> Corpus:
        known: dict[str, int] = {}
        numbers, labels = array("i", [-1]), array("b", [0])
        for text, label in zip(texts, toxic, strict=True):
            for sentence in text.lower().replace(".", "\n").split("\n"):
                letters = ("".join(filter(str.isalpha, word)) for word in sentence.split())
                numbers.extend([known.setdefault(word, len(known)) for word in letters if word])
                numbers.append(-1)
            labels.extend([int(label)] * (len(numbers) - len(labels)))
        return cls(list(known), np.array(numbers, dtype=np.int64), np.array(labels))


def suspicious_words(corpus: Corpus, least: int = 4, share: float = 0.97) -> np.ndarray:
    """Which words are, or begin in a way, that toxic texts' sentences show far more often than others'.

    A sentence's label is its text's, and most sentences of a toxic text are harmless; what sets
    the harmful ones apart is a word that clean texts lack. A beginning counts once for each
    pair of words around it, so copies of a text add nothing.
    """
    numbers, found = corpus.numbers, np.zeros(len(corpus.words), dtype=bool)
    at = np.flatnonzero(numbers >= 0)
    around, label = (numbers[at - 1] + 1 << 31) + numbers[at + 1] + 1, corpus.labels[at]
    odds = (1 + (label == 0).sum()) / (1 + (label == 1).sum())
    # beginnings of several lengths, and whole words that are shorter
    cuts = [lambda w, size=size: w[:size] if len(w) >= size else None for size in range(4, 9)]
    for cut in [*cuts, lambda w: w if len(w) < 4 else None]:
        known: dict[str, int] = {}
        beginning = np.array([-1 if (part := cut(w)) is None else known.setdefault(part, len(known)) for w in corpus.words], dtype=int)
        counts = []
        for side in (0, 1):
            rows = (label == side) & (beginning[numbers[at]] >= 0)
            own = beginning[numbers[at[rows]]]
            once = np.unique(own * 0x9E3779B97F4A7C1 ^ around[rows], return_index=True)[1]
            counts.append(np.bincount(own[once], minlength=len(known) + 1))
        no, yes = counts
        telling = (yes >= least) & (odds * yes >= share * (odds * yes + no))
        found |= telling[beginning] & (beginning >= 0)
    return found


def fit_toxicity(texts: list[str], toxic: np.ndarray, landmarks: int = 400, rounds: int = 4, seed: int = 5) -> ToxicityModel:
    """Train on texts marked toxic (1) or not (0).

    Sentences are cut from the texts and each is represented by its most suspicious word. The
    kernel of two words is the normalized sum over shared letter subsequences, gaps decaying.
    Nyström features on landmark words of both classes feed a linear support vector machine,
    which is then folded into one weight for each subsequence, so that scoring a word costs the
    same for any number of landmarks. After each round the worst mistakes on clean
    sentences join the training words.
    """
    random = np.random.default_rng(seed)
    corpus = Corpus.read(texts, toxic)
    suspect = suspicious_words(corpus)
    seen = [np.bincount(corpus.numbers[(corpus.numbers >= 0) & (corpus.labels == y)], minlength=len(suspect)) for y in (0, 1)]
    suspects = [corpus.words[i] for i in np.flatnonzero(suspect & (seen[1] > 0))]
    bad = [w for w, n in zip(suspects, seen[1][suspect & (seen[1] > 0)], strict=True) for _ in range(n)]
    clean = [corpus.words[i] for i in np.flatnonzero(~suspect & (seen[0] > 0))]
    if not bad or not clean:
        share = np.mean(toxic) if len(texts) else 0.0
        return ToxicityModel(np.zeros(SYMBOLS**3), -1.0, np.array([0, 0, np.log((share + 1e-3) / (1 - share + 1e-3))]))
    pick = lambda words, n: [words[i] for i in random.permutation(len(words))[:n]]
    chosen, against = pick(bad, 4000), pick(clean, 4000)
    for _ in range(rounds):
        marks = cut_words(pick(suspects, landmarks // 2) + pick(against, landmarks // 2))
        codes = np.unique(np.concatenate([code for _, code, _ in _subsequences(marks)]))
        basis, examples = _spectra(marks, codes), chosen + against
        kernel = np.vstack([_spectra(cut_words(examples[i : i + 500]), codes) @ basis.T for i in range(0, len(examples), 500)])
        values, vectors = np.linalg.eigh(basis @ basis.T)
        root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        sign = np.where(np.arange(len(examples)) < len(chosen), 1.0, -1.0)
        weights, bias = _support_vectors(kernel @ root, sign)
        table = np.zeros(SYMBOLS**3, dtype=np.float32)
        table[codes] = (root @ weights) @ basis
        scores = [sum_subsequences(cut_words(clean[i : i + 20_000]), table) for i in range(0, len(clean), 20_000)]
        worst = np.argsort(-np.concatenate(scores), kind="stable")[:2000]
        against = sorted({*against, *(clean[i] for i in worst)})
    model = ToxicityModel(table, bias, np.zeros(3))
    return model._replace(line=_calibrate(model.evidence(texts, len(texts)), np.asarray(toxic, dtype=float)))


def _support_vectors(x: np.ndarray, sign: np.ndarray, cost: float = 100.0, steps: int = 30) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, both classes weighing the same, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weigh = np.where(sign > 0, len(sign) / (2 * (sign > 0).sum()), len(sign) / (2 * (sign < 0).sum())) * cost
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    active = np.ones(len(x), dtype=bool)
    for _ in range(steps):
        a = x[active] * weigh[active, None]
        w = np.linalg.solve(ridge + a.T @ x[active], a.T @ sign[active])
        now = sign * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w[:-1], float(w[-1])


def _calibrate(evidence: np.ndarray, label: np.ndarray, pull: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic line through the evidence, by Newton's method with a weak pull to zero."""
    line = np.zeros(evidence.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-evidence @ line))
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + pull * np.eye(len(line))
        line -= np.clip(np.linalg.solve(curve, evidence.T @ (p - label) + pull * line), -2, 2)
    return line


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 5000) -> ToxicityModel:
    """Fit on labelled documents; of more than ``most``, those with the smallest id hashes.

    Only that sample is brought to the driver. Null texts and labels are left out, as are labels of
    documents that ``docs`` lacks.
    """
    present = docs.filter("text is not null").select("doc_id")
    marked = labels.join(present, "doc_id", "left_semi").filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    frame = rows.distinct().toPandas().sort_values(["text", "toxic"])
    return fit_toxicity(frame["text"].tolist(), frame["toxic"].to_numpy(dtype=int))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name``, the chance (0 to 1) that the whole text is toxic.

    Null texts count as empty. A column that has the name already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.probability(batch, len(batch)))

    return docs.withColumn(name, toxicity("text"))

"""Grouping spelling variants: words one edit apart, found by search schemes on a bidirectional FM-index."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.ordering import with_sorted_position
from tabsmith.session import checkpoint_root, checkpoint_round

#: Letters of words: A-Z and the letters of Latin-1, whose block also holds the signs for times and division.
LETTERS = "A-Za-zÀ-ÿ"
#: Words of one index, and words looked up at once.
INDEXED, BATCH = 1 << 13, 1 << 12
#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000
#: Sorts after every word.
LAST = "\U0010ffff"


class Found(NamedTuple):
    """Patterns found: the first rank of each among the sorted texts, forwards and backwards, and how often it occurs."""

    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray

    def take(self, rows: np.ndarray) -> Found:
        return Found(*(column[rows] for column in self))


def _lesser_before(symbols: np.ndarray, kinds: int) -> np.ndarray:
    """For each rank and symbol: how many lesser symbols precede the rotations of lower rank."""
    size, reach = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        key = rank * (size + 1) + np.roll(rank, -reach)
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank = np.empty(size, dtype=np.int64)
        rank[order] = new
        reach *= 2
        if new[-1] == size - 1 or reach >= 2 * size:
            break
    before = symbols[order - 1]
    table = np.zeros((size + 1, kinds + 1), dtype=np.int32)
    np.cumsum(before[:, None] < np.arange(kinds + 1), axis=0, out=table[1:])
    return table


class WordIndex:
    """Bidirectional FM-index of distinct words with a delimiter between them.

    A pattern grows by a symbol on either side; its ranks among the sorted rotations of the text
    and of the reversed text are kept in step. The delimiter sorts first, so that a whole word's
    rank is its place among the sorted words.
    """

    def __init__(self, words: list[str]) -> None:
        self.words = np.array(sorted(words), dtype=object)
        points = np.frombuffer("".join(f"\0{w}" for w in self.words).encode("utf-32-le"), dtype=np.uint32)
        self.letters, symbols = np.unique(points, return_inverse=True)
        kinds = len(self.letters)
        self.tables = _lesser_before(symbols, kinds), _lesser_before(symbols[::-1], kinds)
        self.first = self.tables[0][-1]

    def symbols(self, words: list[str]) -> np.ndarray:
        """Words of one length as rows of symbols; letters that the index lacks are -1."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at, -1)

    def everything(self, count: int) -> Found:
        """The empty pattern, ``count`` times."""
        none = np.zeros(count, dtype=np.int64)
        return Found(none, none, none + len(self.tables[0]) - 1)

    def grow(self, found: Found, symbol: np.ndarray | int, right: bool) -> Found:
        """Each pattern with its symbol added at the right or the left end."""
        table, known = self.tables[right], np.maximum(symbol, 0)
        here, there = (found.backward, found.forward) if right else (found.forward, found.backward)
        low, high = table[here, known], table[here + found.size, known]
        before, until = table[here, known + 1] - low, table[here + found.size, known + 1] - high
        here, there = self.first[known] + before, there + high - low
        size = np.where(np.asarray(symbol) < 0, 0, until - before)
        return Found(there, here, size) if right else Found(here, there, size)

    def other_symbols(self, found: Found, symbol: np.ndarray, right: bool) -> tuple[np.ndarray, np.ndarray]:
        """Letters other than ``symbol`` that follow the patterns: the pattern's row and the letter, for each."""
        table, here = self.tables[right], found.backward if right else found.forward
        counts = np.diff(table[here + found.size], axis=1) - np.diff(table[here], axis=1)
        counts[:, 0] = 0
        counts[np.flatnonzero(symbol >= 0), symbol[symbol >= 0]] = 0
        return np.nonzero(counts)

    def near(self, words: list[str], right: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indexed words that differ from words of one length by a letter replaced or dropped in one half.

        The half that comes first, from the left if ``right`` and else from the right, is matched
        exactly. Then the pattern is extended across the other half, with one error at any place.
        Returns the row of each word, the place of the indexed word and whether a letter was
        dropped. Of equal neighbouring letters only the first is dropped, so each result comes once.
        """
        symbols = self.symbols(words)
        length = symbols.shape[1]
        half, places = length // 2, list(range(length))
        exact_half, open_half = (places[:half], places[half:]) if right else (places[half:][::-1], places[:half][::-1])
        rows, exact = np.arange(len(words)), self.grow(self.everything(len(words)), 0, right)
        for place in exact_half:
            exact = self.grow(exact, symbols[rows, place], right)
            alive = np.flatnonzero(exact.size)
            rows, exact = rows[alive], exact.take(alive)
        wrong = [(rows[:0], exact.take(rows[:0]), rows[:0])]
        for place in open_half:
            after = []
            for owner, found, dropped in wrong:
                found = self.grow(found, symbols[owner, place], right)
                alive = np.flatnonzero(found.size)
                after.append((owner[alive], found.take(alive), dropped[alive]))
            at, letter = self.other_symbols(exact, symbols[rows, place], right)
            after.append((rows[at], self.grow(exact.take(at), letter, right), np.zeros_like(at)))
            run = symbols[rows, place] != symbols[rows, place - 1] if place else np.ones(len(rows), dtype=bool)
            run |= symbols[rows, place] < 0
            at = np.flatnonzero(run)
            after.append((rows[at], exact.take(at), np.ones_like(at)))
            owner, dropped = (np.concatenate([a[i] for a in after]) for i in (0, 2))
            wrong = [(owner, Found(*map(np.concatenate, zip(*(a[1] for a in after), strict=True))), dropped)]
            exact = self.grow(exact, symbols[rows, place], right)
            alive = np.flatnonzero(exact.size)
            rows, exact = rows[alive], exact.take(alive)
        owner, found, dropped = wrong[0]
        found = self.grow(found, 0, right)
        whole = np.flatnonzero(found.size)
        return owner[whole], found.forward[whole], dropped[whole].astype(bool)


def count_words(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts; words are runs of letters, A-Z in lower case."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.record_batch({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return rows

        for batch in batches:
            for text in batch.column("text"):
                # bytes in lower case change only A-Z
                seen.update(runs((text.as_py() or "").encode().lower().decode()))
                if len(seen) >= COUNTED:
                    yield counted()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _placed(words: DataFrame, right: bool) -> DataFrame:
    """Rows for the indexes: (side, part, asks, word, n), each word once as an entry and once for each part it asks.

    Words are sorted by length and letters, from the left or from the right, and cut into parts of
    ``INDEXED``. Words that share a half lie together, so a word asks only the parts that its own
    exact half can lie in, among the words of its length and of one letter less.
    """
    spelled = F.col("word") if right else F.reverse("word")
    placed = with_sorted_position(words, [F.length("word"), spelled])
    firsts = placed.filter(F.col("pos") % INDEXED == 1 % INDEXED).select("pos", F.length("word"), spelled).collect()
    bounds = [(length, word) for _, length, word in sorted(firsts)]

    def parts(word: str) -> set[int]:
        half = word[: len(word) // 2] if right else word[len(word) // 2 :][::-1]
        asked = set()
        for length in (len(word) - 1, len(word)):
            low, high = bisect_right(bounds, (length, half)) - 1, bisect_left(bounds, (length, half + LAST))
            asked.update(range(max(low, 0), high))
        return asked

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [((pos - 1) // INDEXED, False, word, n) for word, n, pos in batch.itertuples(index=False)]
            rows += [(part, True, word, n) for word, n, _ in batch.itertuples(index=False) for part in parts(word)]
            yield pd.DataFrame(rows, columns=["part", "asks", "word", "n"]).assign(right=right)

    return placed.select("word", "n", "pos").mapInPandas(spread, "part long, asks boolean, word string, n long, right boolean")


def _best(word: np.ndarray, near: np.ndarray, near_n: np.ndarray) -> pd.DataFrame:
    """For each word how many near words it has, and the most frequent of them, the first one if equal."""
    pairs = pd.DataFrame({"word": word, "near": near, "near_n": near_n.astype("int64")})
    pairs = pairs.sort_values(["near_n", "near"], ascending=[False, True], kind="stable")
    groups = pairs.groupby("word", sort=False)
    return groups.first().assign(n_near=groups.size()).reset_index()


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Build the index of each part from its entries, which come first, and look up the words that ask it."""
    entries: list[pd.DataFrame] = []
    index = counts = None
    for batch in batches:
        for (right, _, asks), rows in batch.groupby(["right", "part", "asks"], sort=True):
            if not asks:
                if index is not None:
                    entries, index = [], None
                entries.append(rows)
                continue
            if index is None:
                known = pd.concat(entries).sort_values("word")
                index, counts = WordIndex(known["word"].tolist()), known["n"].to_numpy()
            for _, same in rows.groupby(rows["word"].str.len()):
                for at in range(0, len(same), BATCH):
                    words, n = same["word"].to_numpy()[at : at + BATCH], same["n"].to_numpy()[at : at + BATCH]
                    owner, place, dropped = index.near(words.tolist(), bool(right))
                    if len(owner):
                        yield _best(words[owner], index.words[place], counts[place])
                    if dropped.any():
                        yield _best(index.words[place[dropped]], words[owner[dropped]], n[owner[dropped]])


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the last word that the forms lead to, by pointer jumping."""
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        moved = checkpoint_round(moved)
        roots = moved.drop("further")
        if moved.filter("further is not null").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Words of all texts with their likely standard spelling.

    Takes documents with a column ``text`` and returns, for each word of at least ``least_length``
    letters that occurs at least ``least_count`` times:

    - ``word`` and ``n``, how often it occurs
    - ``n_near``: how many other such words are one inserted, dropped or replaced letter away
    - ``form`` and ``form_n``: the most frequent near word, the first in code-point order if
      several are, if it occurs at least ``ratio`` times as often as the word; else null
    - ``root``: the last word that forms lead to, the word itself without a form

    Null and empty texts have no words, repeated rows count each time, other columns are ignored.
    The vocabulary is indexed in parts of bounded size, and each word searches only the parts that
    can hold a match, so neither the vocabulary nor a frequent beginning has to fit one task.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, least_length).filter(F.col("n") >= least_count).checkpoint()
    rows = _placed(words, True).unionByName(_placed(words, False))
    tasks = 2 * (words.count() // INDEXED + 1)
    sorted_rows = rows.repartition(tasks, "right", "part").sortWithinPartitions("right", "part", "asks")
    found = sorted_rows.mapInPandas(_search, "word string, near string, near_n long, n_near long")
    best = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    wins = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(wins, F.col("best.near")).alias("form"),
        F.when(wins, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(forms.checkpoint()).select("word", "form", "root", "n", "n_near", "form_n")

"""Phrases whose words occur together far more often than apart, from phrase counts kept in weighted automata."""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.session import checkpoint_root

#: Most words of a phrase.
LONGEST = 5
#: Bytes of text that the numpy code works on at once.
WINDOW = 1 << 20
#: Hashes that a task counts before it passes them on.
COUNTED = 1 << 21
#: Bits of the filter that holds the hashes of frequent words and pairs: 16 MB, whatever the input.
FILTER_BITS = 1 << 27
#: Phrases of one range, about, and the rows from whose phrases the ranges are taken.
RANGE, SAMPLED = 1 << 16, 50_000

Phrase = tuple[str, ...]


class Counts:
    """An acyclic automaton over words that maps phrases to their counts.

    Each state has a count to add where a phrase may end (or None) and its arcs: word, weight and
    next state. A phrase's count is the sum of the weights on its way. Weights lie as near to the
    start as they can, so that equal endings share their states.
    """

    def __init__(self, states: list[tuple], start: int, base: int) -> None:
        self.states, self.start, self.base = states, start, base

    @classmethod
    def build(cls, counted: Iterable[tuple[Phrase, int]]) -> Counts:
        """From distinct phrases in sorted order, by completing each state once no further phrase can reach it."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        path: list[list] = [[None, []]]
        last: Phrase = ()

        def complete() -> tuple[int, int]:
            end, arcs = path.pop()
            weight = min([w for _, w, _ in arcs] + ([] if end is None else [end]), default=0)
            state = (None if end is None else end - weight, tuple((word, w - weight, to) for word, w, to in arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            return weight, known[state]

        def shorten(size: int) -> None:
            for word in last[size:][::-1]:
                weight, state = complete()
                path[-1][1].append((word, weight, state))

        for phrase, count in counted:
            shared = 0
            while shared < min(len(last), len(phrase)) and last[shared] == phrase[shared]:
                shared += 1
            shorten(shared)
            path.extend([None, []] for _ in phrase[shared:])
            path[-1][0], last = count, phrase
        shorten(0)
        base, start = complete()
        return cls(states, start, base)

    def write(self) -> bytes:
        return json.dumps([self.states, self.start, self.base], ensure_ascii=False, separators=(",", ":")).encode()

    @classmethod
    def read(cls, data: bytes) -> Counts:
        return cls(*json.loads(data))

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases in sorted order with their counts."""
        stack = [((), self.base, self.start)]
        while stack:
            phrase, weight, state = stack.pop()
            end, arcs = self.states[state]
            if end is not None:
                yield phrase, weight + end
            stack.extend(((*phrase, word), weight + w, to) for word, w, to in reversed(arcs))

    def compose(self, other: Counts) -> Iterator[tuple[Phrase, int]]:
        """Phrases of both in sorted order, with the counts of ``other``."""
        stack = [((), other.base, self.start, other.start)]
        while stack:
            phrase, weight, mine, theirs = stack.pop()
            (asked, own), (end, arcs) = self.states[mine], other.states[theirs]
            if asked is not None and end is not None:
                yield phrase, weight + end
            for word, _, to in reversed(own):
                at = bisect_left(arcs, word, key=itemgetter(0))
                if at < len(arcs) and arcs[at][0] == word:
                    stack.append(((*phrase, word), weight + arcs[at][1], to, arcs[at][2]))


def unite(parts: Iterable[Iterable[tuple[Phrase, int]]]) -> Iterator[tuple[Phrase, int]]:
    """Phrases of several sorted counts in sorted order, with the sums of their counts."""
    for phrase, same in groupby(merge(*parts), key=lambda counted: counted[0]):
        yield phrase, sum(count for _, count in same)


_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[*b" \t"]] = 1
_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_SPLIT, _BLANKS = re.compile(rb"[ \t.,;:!?\n\x0b\x0c\r]"), re.compile("[ \t]+")
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(WINDOW * 2, _STEP, dtype=np.uint64))
_INVERSE = np.cumprod(np.full(WINDOW * 2, pow(_STEP, -1, 1 << 64), dtype=np.uint64))


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


class Words(NamedTuple):
    """Words of a window of text: their places, whether the next one follows in the same piece, and their hashes."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    followed: np.ndarray
    hashes: np.ndarray
    repeated: int

    @classmethod
    def read(cls, data: bytes, language: int, repeated: int) -> Words:
        """``repeated`` words at the beginning were counted with the window before."""
        points = np.frombuffer(data, dtype=np.uint8)
        kinds = _KINDS[points]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        if len(points) <= len(_POWERS):
            powers, inverse = _POWERS, _INVERSE
        else:
            powers, inverse = (np.cumprod(np.full(len(points), x[0], dtype=np.uint64)) for x in (_POWERS, _INVERSE))
        sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum(_CODES[points] * powers[: len(points)], out=sums[1:])
        hashes = _mix((sums[ends] - sums[starts]) * inverse[starts] + np.uint64(language))
        return cls(data, starts, ends, np.diff(pieces, append=-1) == 0, hashes, repeated)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the phrases of ``size`` words that weren't counted yet, and the phrases' hashes."""
        count = max(len(self.starts) - size + 1, 0)
        inside, hashes = np.ones(count, dtype=bool), self.hashes[:count]
        inside[: max(self.repeated - size + 1, 0)] = False
        for i in range(1, size):
            inside &= self.followed[i - 1 : count + i - 1]
            hashes = _mix(hashes * np.uint64(3) + self.hashes[i : count + i])
        first = np.flatnonzero(inside)
        return first, hashes[first]

    def text(self, first: int, size: int) -> str:
        """The phrase's words with a space between them."""
        return _BLANKS.sub(" ", self.data[self.starts[first] : self.ends[first + size - 1]].decode())


def _joined(texts: Iterable[str]) -> Iterator[bytes]:
    """Texts in lower case, short ones together, as pieces never cross a line end."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= WINDOW // 2:
            yield "\n".join(held).encode().lower()
            held, size = [], 0
    yield "\n".join(held).encode().lower()


def _windows(batch: pd.DataFrame) -> Iterator[tuple[str, Words]]:
    """Words of all texts by language, A-Z in lower case; long texts are cut between words."""
    for lang, texts in batch.groupby("lang", sort=False)["text"]:
        language = int(pd.util.hash_array(np.array([lang], dtype=object))[0])
        for data in _joined(texts):
            at = end = repeated = 0
            while end < len(data):
                cut = _SPLIT.search(data, max(at + WINDOW, end + 1))
                end = cut.start() if cut else len(data)
                words = Words.read(data[at:end], language, repeated)
                yield lang, words
                repeated = min(LONGEST - 1, len(words.starts))
                at = at + int(words.starts[-repeated]) if repeated else end


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the filter for each hash."""
    keys = keys.view(np.uint64)
    return tuple((keys >> np.uint64(shift)) % np.uint64(FILTER_BITS) for shift in (0, 32))


def _knows(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.logical_and(*(known[s >> np.uint64(3)] >> (s & np.uint64(7)).astype(np.uint8) & 1 for s in _slots(keys)))


def _likely(words: Words, known: np.ndarray | None, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By size: first words and hashes of the phrases whose pairs of words the filter knows, of all without a filter."""
    pairs = np.ones(len(words.starts), dtype=bool)
    if known is not None:
        # also those counted before, which longer phrases begin with
        first, hashes = words._replace(repeated=0).phrases(2)
        pairs[:] = False
        pairs[first] = _knows(known, hashes)
    for size in sizes:
        first, hashes = words.phrases(size)
        if size > 1:
            keep = np.logical_and.reduce([pairs[first + i] for i in range(size - 1)])
            first, hashes = first[keep], hashes[keep]
        yield size, first, hashes


def _frequent(texts: DataFrame, least: int, sizes: tuple[int, ...], known: np.ndarray | None = None) -> np.ndarray:
    """Filter that knows the phrases of these sizes with at least ``least`` occurrences, and few others.

    Of longer phrases only those are counted whose pairs of words are ``known``; the filter keeps
    what that one knows. Hashes are counted exactly by all tasks, and only bits of the filter come
    to the driver.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def counted() -> pd.DataFrame:
            keys, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pd.DataFrame({"key": keys.view(np.int64), "n": counts})

        for batch in batches:
            for _, words in _windows(batch):
                held += [hashes for _, _, hashes in _likely(words, shared.value, sizes)]
                if sum(map(len, held)) >= COUNTED:
                    yield counted()
        yield counted()

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = np.concatenate(_slots(batch["key"].to_numpy()))
            yield pd.DataFrame({"byte": (slots >> np.uint64(3)).astype(np.int64), "bits": 1 << (slots & np.uint64(7)).astype(np.int64)})

    counts = texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = counts.filter(F.col("n") >= least).select("key").mapInPandas(bits, "byte long, bits long")
    rows = found.groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas()
    result = np.zeros(FILTER_BITS // 8, dtype=np.uint8) if known is None else known.copy()
    result[rows["byte"]] |= rows["bits"].to_numpy(dtype=np.uint8)
    return result


def _count_phrases(words: Words, known: np.ndarray, counts: dict[int, list]) -> None:
    """Add the known phrases of a window to ``counts``, by hash: the phrase and its count. 0 counts all words."""
    counts.setdefault(0, ["", 0])[1] += max(len(words.starts) - words.repeated, 0)
    for size, first, hashes in _likely(words, known, range(1, LONGEST + 1)):
        keep = _knows(known, hashes)
        keys, at, n = np.unique(hashes[keep], return_index=True, return_counts=True)
        for key, i, count in zip(keys.tolist(), first[keep][at].tolist(), n.tolist(), strict=True):
            if key in counts:
                counts[key][1] += count
            else:
                counts[key] = [words.text(i, size), count]


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, list[Phrase]]:
    """Automata with all phrases of up to five words that occur at least ``least`` times, by ranges of phrases.

    A phrase begins with its language; the language alone counts all its words. Returns rows of
    (range, counts) and the first phrase of each range but the first.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    longer = tuple(range(3, LONGEST + 1))
    known = docs.sparkSession.sparkContext.broadcast(_frequent(texts, least, longer, _frequent(texts, least, (1, 2))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, dict] = {}
        for batch in batches:
            for lang, words in _windows(batch):
                _count_phrases(words, known.value, counts.setdefault(lang, {}))
        counted = sorted(((lang, *phrase.split(" ")) if phrase else (lang,), n) for lang, own in counts.items() for phrase, n in own.values())
        for at in range(0, len(counted), RANGE):
            part = counted[at : at + RANGE]
            middle = [list(p) for p, _ in part[:: RANGE // 16]]
            yield pd.DataFrame({"counts": [Counts.build(part).write()], "size": [len(part)], "phrases": [middle]})

    shards = texts.mapInPandas(count, "counts binary, size long, phrases array<array<string>>").checkpoint()
    size = shards.agg(F.sum("size")).first()[0] or 0
    sample = shards.orderBy(F.xxhash64("phrases")).limit(SAMPLED // 16).select(F.explode("phrases")).collect()
    ordered, ranges = sorted(tuple(row[0]) for row in sample), size // RANGE + 1
    bounds = sorted({ordered[i * len(ordered) // ranges] for i in range(1, ranges)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["counts"]:
                for number, part in groupby(Counts.read(data), key=lambda counted: bisect_right(bounds, counted[0])):
                    yield pd.DataFrame({"range": [number], "counts": [Counts.build(part).write()]})

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        sums = unite(Counts.read(data) for data in parts["counts"])
        kept = Counts.build((phrase, n) for phrase, n in sums if n >= least or len(phrase) == 1)
        return pd.DataFrame({"range": parts["range"][:1], "counts": [kept.write()]})

    schema = "range long, counts binary"
    pieces = shards.select("counts").mapInPandas(cut, schema).repartition(len(bounds) + 1, "range")
    return pieces.groupBy("range").applyInPandas(total, schema).checkpoint(), bounds


def _cuts(counts: Counts) -> Iterator[tuple]:
    """Each phrase of two or more words with its count, and the parts whose counts its score needs."""
    for phrase, a in counts:
        for k in range(1, len(phrase) - 1 if len(phrase) > 2 else 0):
            yield list(phrase), a, k, list(phrase[: k + 1]), [phrase[0], *phrase[k + 1 :]]


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The phrases of two to five words of each language whose words attract each other most.

    Takes documents with ``text`` and ``lang``. Texts, A-Z in lower case, are cut into pieces at
    punctuation and line ends, and pieces into words at blanks. Phrases with fewer than ``least``
    occurrences, overlapping ones included, are left out. A phrase is scored at the cut between
    two of its words that scores lowest, the first of equals: floor(1000 * a * n / (l * r)), where
    a, l and r count the phrase and its two parts and n all words of the language. A phrase that
    only occurs inside a longer one is left out.

    Returns the ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``. Ties go to the more frequent phrase, then to the first one.

    Null and empty texts have no words; texts without language count as ``und``; repeated rows
    count each time; other columns are ignored. All counts are exact: a filter of fixed size
    spares the tasks most phrases that can't be frequent, and never drops another one.
    """
    totals, bounds = count_phrases(docs, least)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["counts"]:
                yield pd.DataFrame(_cuts(Counts.read(data)), columns=["words", "a", "k", "left", "right"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(range=[bisect_right(bounds, tuple(part)) for part in batch["part"]])

    def look_up(asked: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        wanted = Counts.build((part, 1) for part in sorted(map(tuple, asked["part"])))
        found = [(list(part), n) for data in counts["counts"] for part, n in wanted.compose(Counts.read(data))]
        return pd.DataFrame(found, columns=["part", "f"])

    text = "array<string>"
    cuts = totals.mapInPandas(cut, f"words {text}, a long, k int, left {text}, right {text}").checkpoint()
    parts = F.explode(F.array("left", "right", F.slice("words", 1, 1)))
    asked = cuts.select(parts.alias("part")).distinct().mapInPandas(place, f"part {text}, range long")
    found = asked.groupBy("range").cogroup(totals.groupBy("range")).applyInPandas(look_up, f"part {text}, f long").checkpoint()
    counted = lambda part, name: found.select(F.col("part").alias(part), F.col("f").alias(name))
    counts = cuts.join(counted("left", "l"), "left").join(counted("right", "r"), "right").checkpoint()

    # a phrase that never occurs alone is as frequent as one with a word more at either end
    ends = {"left": (F.col("k") == F.size("words") - 2) & (F.col("a") == F.col("l")), "right": (F.col("k") == 1) & (F.col("a") == F.col("r"))}
    inside = [counts.filter(condition).select(F.col(part).alias("words")) for part, condition in ends.items()]
    apart = counts.join(inside[0].union(inside[1]).distinct(), "words", "left_anti").withColumn("lang", F.col("words")[0])
    languages = found.filter(F.size("part") == 1).select(F.col("part")[0].alias("lang"), F.col("f").alias("n"))
    big = "cast({} as decimal(19, 0))".format
    score = F.expr(f"cast(1000 * {big('a')} * {big('n')} as decimal(38, 0)) div ({big('l')} * {big('r')})")
    scored = apart.join(languages, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    phrases = lowest.select("lang", F.array_join(F.expr("slice(words, 2, size(words))"), " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Token counts of whole texts by byte-pair merges on ragged numpy arrays."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabsmith.llm.texts import sliced_groups

NO_PAIR = np.iinfo(np.int64).max

#: Pre-tokens merged at once: their arrays then fit a core's cache.
BATCH = 10_000

#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class MergeCounter:
    """Counts the symbols that a byte-pair vocabulary leaves of each word.

    Takes the JSON of a tokenizer whose pre-tokenizer drops white space, so that the count of
    a text is the sum over its space-separated words. The file's own normalizer and
    pre-tokenizer cut a word into pre-tokens; the merges are done here.
    """

    def __init__(self, spec: str) -> None:
        model, tokenizer = json.loads(spec), Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = [re.escape(t["content"]) for t in model["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        ending = model["model"].get("end_of_word_suffix") or ""
        letters = [c for c in vocab if len(c) == 1]
        self.inner, self.last = (np.full(max(map(ord, letters)) + 1, -1, dtype=np.int64) for _ in range(2))
        for c in letters:
            self.inner[ord(c)], self.last[ord(c)] = vocab[c], vocab[c + ending]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right, made = (np.array([vocab[x] for x in side]) for side in (*zip(*pairs, strict=True), map("".join, pairs)))
        order = np.argsort(key := left << 32 | right)
        self.keys, self.ranks, self.made = key[order], order, made
        born = np.full(len(vocab) + 1, -1)
        np.maximum.at(born, made, np.arange(len(made)))
        #: Whether a merge never makes way for an earlier one, so that all places of a pair can merge at once.
        self.ordered = bool((np.maximum(born[left], born[right]) < np.arange(len(made))).all())
        self.known: dict[str, int] = {}

    def count_texts(self, texts: pd.Series) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        totals = np.zeros(len(texts), dtype=np.int64)
        for group in sliced_groups(texts):
            cut = [(number, part.replace("\n", " ").split(" ")) for number, part in group]
            self._learn(set().union(*(words for _, words in cut)))
            for number, words in cut:
                totals[number] += sum(map(self.known.__getitem__, words))
        return totals

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        owners, pieces, counts = [], [], np.zeros(len(new), dtype=np.int64)
        for i, word in enumerate(new):
            for k, part in enumerate(self.special.split(word) if self.special else [word]):
                if k % 2:
                    counts[i] += 1
                elif part:
                    cut = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))
                    pieces += [piece for piece, _ in cut]
                    owners += [i] * len(cut)
        for at in range(0, len(pieces), BATCH):
            np.add.at(counts, owners[at : at + BATCH], self.count_symbols(pieces[at : at + BATCH]))
        self.known.update(zip(new, counts.tolist(), strict=True))

    def count_symbols(self, pieces: list[str]) -> np.ndarray:
        """Symbols left of each pre-token when no pair of neighbours can merge any more.

        All pre-tokens lie in one flat array. In each round every pre-token merges the places of
        its own lowest-rank pair, from left to right; those without a pair are done and leave.
        """
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        owner, ends = np.repeat(np.arange(len(pieces)), sizes), np.cumsum(sizes) - 1
        symbols = self.inner[codes]
        symbols[ends] = self.last[codes[ends]]
        counts = np.zeros(len(pieces), dtype=np.int64)
        ranks = self._rank(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_PAIR
            if done.any():
                counts[owner[starts[done]]] = lengths[done]
                stay = np.repeat(~done, lengths)
                symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
                lowest, lengths = lowest[~done], lengths[~done]
                if not len(symbols):
                    break
            merged = self._places(ranks == np.repeat(lowest, lengths), owner)
            symbols[merged] = self.made[ranks[merged]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[merged + 1] = False
            changed = np.cumsum(keep)[merged] - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            touched = np.zeros(len(symbols), dtype=bool)
            touched[changed] = touched[np.maximum(changed - 1, 0)] = True
            changed = np.flatnonzero(touched)
            ranks[changed] = self._rank(symbols, owner, changed)
        return counts

    def _places(self, hit: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Places to merge at: of overlapping ones (as in ``aaa``) every other, from the left."""
        at = np.flatnonzero(hit)
        if not self.ordered:
            return at[np.diff(owner[at], prepend=-1) != 0]
        first = np.diff(at, prepend=-2) != 1
        run = np.flatnonzero(first)[np.cumsum(first) - 1]
        return at[(np.arange(len(at)) - run) % 2 == 0]

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each given place, ``NO_PAIR`` where none can merge."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        pair = (self.keys[found] == key) & (owner[at] == owner[after]) & (after > at)
        return np.where(pair, self.ranks[found], NO_PAIR)


@lru_cache(maxsize=2)
def merge_counter(spec: str) -> MergeCounter:
    """One counter, with the words it remembers, for each tokenizer in a Python worker."""
    return MergeCounter(spec)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is over ``limit`` tokens.

    ``tokenizer`` is the path of a tokenizer JSON on the driver; its text goes to the tasks.
    Adds n_bytes, n_tokens and over_limit to (doc_id, text), one row per input row. Strings of
    special tokens count as those tokens. Null and empty texts have no bytes and no tokens.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = merge_counter(spec.value)
        for batch in batches:
            yield pd.Series(counter.count_texts(batch))

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)

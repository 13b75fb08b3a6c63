"""Packing tokenized documents into fixed-length training sequences of balanced cost."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens that a task packs together: a few thousand documents, a few MB.
POOL = 2_000_000

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    A byte-level tokenizer without a normalizer starts a new pre-token wherever white space
    follows another character, and after a line break before a character; so where words stand
    one space or line break apart, a text's ids are those of its words in turn, and each
    distinct word is encoded once. Any other text, or tokenizer, is encoded whole.
    """

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        own = self.tokenizer.pre_tokenizer
        self.by_word = self.tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in repr(own)
        vocabulary = self.tokenizer.get_vocab()
        # the byte-level signs for a space and a line break; either begins a token wherever it stands alone
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[at for token, at in vocabulary.items() if token[:1] in ("Ġ", "Ċ")]] = True
        self.known: dict[str, bytes] = {}
        self.line_break = len(self._encode(["\n"])[0])

    def __call__(self, text: str) -> bytes:
        if not self.by_word or not text or " ".join(text.split()) != text.replace("\n", " "):
            return self._encode([text])[0]
        words = f"\n{text}".replace("\n", " \n")[1:].split(" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := {w for w in words if w not in self.known}:
            self.known.update(zip(new, self._encode_words([w if w[0] == "\n" else f" {w}" for w in new]), strict=True))
        return b"".join(map(self.known.__getitem__, words))[self.line_break :]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, each with its space or line break in front, as one text, and cut the ids at those."""
        joined = self._encode(["".join(words)])[0]
        cuts = [*(4 * np.flatnonzero(self.opens[np.frombuffer(joined, dtype="<u4")])).tolist(), len(joined)]
        if len(cuts) != len(words) + 1:
            return self._encode(words)
        return [joined[start:end] for start, end in pairwise(cuts)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder, with the words it remembers, for each tokenizer in a Python worker.

    Spark runs a task on every core already; the tokenizer's own threads would only wait for each other.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(spec)


class Piece(NamedTuple):
    """Part of a document: its id, place and length there, its tokens' bytes, the document's length."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens, and the rest."""
        return (
            self._replace(length=length, ids=self.ids[: 4 * length]),
            self._replace(start=self.start + length, length=self.length - length, ids=self.ids[4 * length :]),
        )


def balance(pieces: list[Piece], capacity: int, linear: float, quadratic: float) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill as many sequences as the pieces' tokens allow; returns them and what is left over.

    The cost of a piece is ``linear`` x length + ``quadratic`` x length squared, as for layers
    that mix all tokens of a document. In descending order each piece goes to the sequence of
    lowest cost that has room for it. Pieces that fit nowhere whole are cut to fill what
    room there is, again lowest cost first. Less than ``capacity`` tokens remain.
    """
    full, tails = [], []
    for piece in pieces:
        while piece.length > capacity:
            head, piece = piece.cut(capacity)
            full.append([head])
        tails.append(piece)
    tails.sort(key=lambda p: -p.length)
    n = sum(p.length for p in tails) // capacity
    sequences: list[list[Piece]] = [[] for _ in range(n)]
    cost, room, homeless = np.zeros(n), np.full(n, capacity), []

    def put(piece: Piece, at: int) -> None:
        sequences[at].append(piece)
        room[at] -= piece.length
        cost[at] += linear * piece.length + quadratic * piece.length**2

    for piece in tails:
        fits = np.where(room >= piece.length, cost, np.inf)
        if n and np.isfinite(fits[at := int(fits.argmin())]):
            put(piece, at)
        else:
            homeless.append(piece)
    for at in np.argsort(cost, kind="stable"):
        while room[at]:
            piece = homeless.pop()
            if piece.length > room[at]:
                piece, rest = piece.cut(int(room[at]))
                homeless.append(rest)
            put(piece, int(at))
    return full + sequences, homeless


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Sequences for the last few tokens, each as long as a power of two, so that none needs padding."""
    left, out = sum(p.length for p in pieces), []
    pieces = pieces[::-1]
    while left:
        size = 1 << left.bit_length() - 1
        left -= size
        out.append([])
        while size:
            piece = pieces.pop()
            if piece.length > size:
                piece, rest = piece.cut(size)
                pieces.append(rest)
            out[-1].append(piece)
            size -= piece.length
    return out


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, linear: float = 1.0, quadratic: float = 1 / 1024
) -> DataFrame:
    """Pack whole documents into sequences of ``capacity`` tokens with balanced attention cost.

    ``tokenizer`` is the path of a tokenizer JSON on the driver; its text goes to the tasks.
    Takes (doc_id, text); each text is encoded without added special tokens and followed by
    ``end_id``. Returns one row per piece of a document: doc_id, start and length in tokens,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and the offset there. A null
    or empty text is its end token alone; rows are packed one by one, repeated or not.

    Every task packs its own rows, a pool of some million tokens at a time, so nothing is
    shuffled. Sequences are full except a task's last few, which are powers of two long. A
    repeated task gives the same sequences as long as it reads its rows in the same order, as
    it does from files.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, sequence = encoder(spec.value), TaskContext.get().partitionId() << 33
        pool: list[Piece] = []
        held = 0

        def rows(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for piece in pieces:
                    out.append((*piece, sequence, offset))
                    offset += piece.length
                sequence += 1
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            # nulls beside them would turn large ids into doubles
            return pd.DataFrame(out, columns=names).assign(doc_id=pd.array([row[0] for row in out], dtype="Int64"))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                pool.append(Piece(None if doc_id is None else int(doc_id), 0, len(ids) // 4, ids, len(ids) // 4))
                held += len(ids) // 4
                if held >= POOL:
                    sequences, pool = balance(pool, capacity, linear, quadratic)
                    held = sum(p.length for p in pool)
                    yield rows(sequences)
        sequences, pool = balance(pool, capacity, linear, quadratic)
        yield rows(sequences + powers_of_two(pool))

    return docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(packed, PIECES)

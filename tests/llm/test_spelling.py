"""Spelling variants against a plain comparison of all words. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from tabsmith.llm import spelling
from tabsmith.llm.spelling import WordIndex, group_spellings


def _near(a: str, b: str) -> bool:
    """Exactly one inserted, dropped or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(texts, least_length, least_count, ratio):
    seen = Counter()
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        seen.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", low) if len(w) >= least_length)
    words = {w: n for w, n in seen.items() if n >= least_count}
    near = {w: [v for v in words if _near(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("indexed", [7, 1 << 13])
def test_groups_equal_a_plain_comparison(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    r = random.Random(5)
    words = {"".join(r.choice("abÉé÷") for _ in range(r.randint(4, 7))) for _ in range(150)}
    texts = [" ".join(r.choices(sorted(words), k=60)) for _ in range(40)]
    texts += [None, "", " \n", "漢字 12 don't", "aaaaaaa, AAAAAA; aaaaa-" * 9, "b" * 3000 + " " + "b" * 3001, "ab" * 1500, *texts[:5]]
    rows = [(t, i, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, n long, word string")
    for ratio in (1.5, 3):
        got = [tuple(row) for row in group_spellings(docs, least_length=4, least_count=2, ratio=ratio).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(texts, 4, 2, ratio)


def test_no_documents_have_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_spellings(empty).collect() == []


def test_index_keeps_both_directions_in_step():
    index = WordIndex(["banana", "bandana", "ananas"])
    letter = {c: i for i, c in enumerate(map(chr, index.letters))}
    found = index.everything(1)
    for symbol, right in (("a", True), ("n", True), ("n", False), ("a", True)):
        found = index.grow(found, letter[symbol], right)
    text = "\0ananas\0banana\0bandana"
    around = lambda t: sorted(t[i:] + t[:i] for i in range(len(t)))
    for ranks, t, pattern in ((found.forward, text, "nana"), (found.backward, text[::-1], "anan")):
        places = [i for i, rotation in enumerate(around(t)) if rotation.startswith(pattern)]
        assert places == list(range(ranks[0], ranks[0] + found.size[0]))

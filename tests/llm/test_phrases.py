"""Phrase counts and collocations against plain versions. All texts are made up for the test."""

import random
import re
from collections import Counter

import pandas as pd
import pytest

from tabsmith.llm import phrases
from tabsmith.llm.phrases import FILTER_BITS, Counts, collocations, unite

SPLIT, WORD = "[.,;:!?\n-\r]", "[^ \t]+"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _counts(rows):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(SPLIT, _lower(text)):
            words = re.findall(WORD, piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts


def _plain(rows, least, most):
    result = set()
    for lang, counts in _counts(rows).items():
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q in known for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and known[q] >= counts[q[i:j]]}
        scored = []
        for p, a in known.items():
            cuts = [(1000 * a * counts[()] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:most], 1):
            result.add((lang, rank, text.decode(), -a, left, right, counts[()], -score))
    return result


def _random_text(r, size):
    return "".join(r.choice(["New", "new", "york", "é", "the", "a\x01b", "日本", "x"]) + r.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for _ in range(size))


@pytest.mark.parametrize("most", [5, 2000])
def test_collocations_equal_a_plain_count(spark, most):
    r = random.Random(4)
    texts = [_random_text(r, r.randint(0, 60)) for _ in range(60)] + [None, "", " \t", "...", "long " * 3000, "y" * 9000]
    rows = [(r.choice(["en", "fr", None]), t, "clash", 1) for t in texts] * 2
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string, n long")
    got = [tuple(row) for row in collocations(docs, 8, most).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain([row[:2] for row in rows], 8, most)
    assert collocations(docs.limit(0)).collect() == []


def test_long_texts_are_counted_across_windows(monkeypatch):
    r = random.Random(8)
    texts = [_random_text(r, 400), "w" * 500 + " a b", "", _random_text(r, 3)]
    monkeypatch.setattr(phrases, "WINDOW", 40)
    known = phrases.np.full(FILTER_BITS // 8, 255, dtype="uint8")
    counts = {}
    for _, words in phrases._windows(pd.DataFrame({"lang": "en", "text": texts})):
        phrases._count_phrases(words, known, counts)
    assert dict(counts.values()) == +Counter({" ".join(p): n for p, n in _counts(("en", t) for t in texts)["en"].items()})


def test_automata_keep_add_and_look_up_counts():
    r = random.Random(2)
    shards = [Counter(tuple(r.choices("abcd", k=r.randint(1, 5))) for _ in range(n)) for n in (300, 80, 1, 0)]
    automata = [Counts.read(Counts.build(sorted(s.items())).write()) for s in shards]
    assert [list(a) for a in automata] == [sorted(s.items()) for s in shards]
    assert len(automata[0].states) < len({p[:i] for p in shards[0] for i in range(6)})
    total = sum(shards, Counter())
    assert list(unite(automata)) == sorted(total.items())
    asked = Counts.build((p, 1) for p in sorted({*list(total)[::3], ("z",), ("a", "z")}))
    found = list(asked.compose(Counts.build(unite(automata))))
    assert found == [(p, total[p]) for p in sorted(list(total)[::3])]

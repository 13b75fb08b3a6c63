"""Operators on documents, against plain versions of the same rules. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabsmith.llm.mixing import mix_sources
from tabsmith.llm.packing import Encoder, pack
from tabsmith.llm.quality import content_features, score_quality, train_quality
from tabsmith.llm.simhash import close_fingerprints, keep_one_per_group, near_duplicate_groups, simhash
from tabsmith.llm.token_counts import count_tokens
from tabsmith.llm.toxicity import score_toxicity, train_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copy string, toxicity string"
ODD = [None, "", " \n\t ", "one", "a a a a a", "é" * 50, "x" * 5000, "tab\there  two\n\nlines ", "<|endoftext|> 'll 12٣ 漢字", "word " * 30_000]


def documents(spark, texts):
    rows = [(i, t, None if i % 3 else "en", f"s{i % 4}" if i % 5 else None, None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_simhash_counts_every_shingle():
    text = "The cat sat the cat sat on a Mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode(), 3) % (1 << 64) == bits
    assert simhash(b"A b", 3) % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash(None, 3) == simhash(b" \n", 3) == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
@pytest.mark.parametrize("crowd", [0, 64])
def test_close_fingerprints_connect_what_all_pairs_connect(spark, bits, crowd):
    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(12)]
    prints = {b ^ sum(1 << r.randrange(64) for _ in range(r.randrange(4))) for b in base for _ in range(8)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in (q % (1 << 64) for q in prints))
    far = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    found = [(x.low, x.high) for x in close_fingerprints(frame, bits, crowd).collect()]
    wanted = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if far(a, b) <= bits]
    assert all(far(a, b) <= bits for a, b in found)
    assert _groups(prints, found) == _groups(prints, wanted)


def test_lookups_of_fingerprints_are_not_broadcast(spark):
    prints = spark.range(20_000).select(F.xxhash64("id").alias("print")).repartition(4, "print")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        assert close_fingerprints(prints, 2).count() == 0
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def _groups(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_with_odd_rows(spark):
    docs = documents(spark, [*ODD, "one", None])
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == groups[11] == 0 and groups[10] == groups[3] == 3 and len(groups) == 12
    assert {r.doc_id for r in keep_one_per_group(docs.union(docs)).collect()} == set(groups.values())
    assert keep_one_per_group(docs.limit(0)).columns == docs.columns


def test_token_counts_are_those_of_the_tokenizer(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in count_tokens(documents(spark, ODD), path, 100).collect():
        text = ODD[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)


def test_packed_pieces_rebuild_every_document(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack(documents(spark, ODD), path, 64).collect()
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for number in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset)
        size = sum(r.length for r in own)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert size <= 64 and size & (size - 1) == 0


def test_encoder_gives_the_ids_of_its_tokenizer():
    path = tokenizer("byte_bpe_50k.json")
    library, random_parts = Tokenizer.from_file(path), random.Random(3)
    encode = Encoder(library.to_str())
    parts = ["foo", "don't", "Ġ", "Ċx", "12", "日本", "!!", "<|endoftext|>", "<|", "😀", "\n", "\t", "\x1c", "  "]
    for i in range(5000):
        text = "".join(random_parts.choice(parts) + random_parts.choice(["", " ", " ", "\n"]) for _ in range(i % 12))
        text = " ".join(text.split()) if i % 2 else text
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_mix_reaches_the_target_shares(spark):
    docs = documents(spark, [f"text {i}" for i in range(8000)])
    mixed = mix_sources(docs, {"s0": 3.0, "s1": 1.0})
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(n) == {"s0", "s1"} and abs(n["s0"] - 6000) < 400 and abs(n["s1"] - 2000) < 250
    assert mixed.exceptAll(mix_sources(docs.repartition(7), {"s0": 3.0, "s1": 1.0})).isEmpty()
    assert None in {r.source for r in mix_sources(docs).select("source").distinct().collect()}
    assert mix_sources(docs.limit(0)).count() == mix_sources(docs, {}).count() == 0


@pytest.mark.parametrize("target", ["toxic", "quality"])
def test_scores_on_held_out_documents(spark, sf001, target):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    if target == "toxic":
        train, score, name = train_toxicity, score_toxicity, "toxicity"
    else:
        train, score, name = train_quality, score_quality, "quality"
    model = train(docs, labels.filter(~held))
    rows = score(docs, model).join(labels.filter(held).select("doc_id", F.col(target).alias("truth")), "doc_id").select(name, "truth").collect()
    assert sum((r[0] >= 0.5) == bool(r[1]) for r in rows) / len(rows) > 0.93
    odd = score(documents(spark, ODD).drop("toxicity"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r[name] <= 1 for r in odd)
    assert all(0 <= r[name] <= 1 for r in score(docs, train(docs, labels.limit(0))).limit(5).collect())


@pytest.mark.parametrize("mark", ["=", "~", "@", "•", "。", "🙂"])
def test_quality_features_see_every_symbol(mark):
    # junk made up for the test
    junk = "Buy*** now*** * * cheap ** pills*, and more. " * 20
    assert content_features(junk.replace("*", mark)).tolist() == content_features(junk).tolist()
    runs, alone, symbols = content_features(junk)[2:5] * len(junk.split())
    assert (round(runs), round(alone), round(symbols)) == (60, 60, 260)

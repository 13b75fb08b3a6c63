"""Operators on pages, urls and vectors, against plain versions. All rows are made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tabsmith.llm.components import connected_components
from tabsmith.llm.inner_products import top_inner_products
from tabsmith.llm.url_rules import judge_urls, rule_table
from tabsmith.llm.vector_links import link_vectors
from tabsmith.llm.warc import VERSION, read_archives, write_archives

RULES = [("allow", "org", "/"), ("block", "a.org", "/es/"), ("block", "a.org", "/en/1"), ("block", "com", "/de/")]


def test_urls_get_the_longest_fitting_rule(spark):
    urls = {
        1: ("http://WWW.A.org/es/x?q#f", "www.a.org", "/es/x", "a.org/es/"), 2: ("http://ba.org/es/", "ba.org", "/es/", "org/"),
        3: ("x://a.org", "a.org", "", None), 4: (None, "", "", None), 5: ("a.org/es/", "", "", None),
        6: ("http://b.com/de/1", "b.com", "/de/1", "com/de/"), 7: ("http://a.org/en/12", "a.org", "/en/12", "a.org/en/1"), 8: ("", "", "", None),
    }
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: (r.url, r.host, r.path, r.rule) for r in judge_urls(pages, rule_table(spark, RULES)).collect()}
    assert got == urls
    assert judge_urls(pages, rule_table(spark, [])).filter("verdict = 'allow'").count() == len(urls)


def test_archives_give_back_every_payload(spark, tmp_path):
    fake = f"{VERSION}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = {1: "x" * 1500, 2: "x" * 1500, 3: None, 4: "", 5: "é" * 700 + fake + VERSION + "t\r\n\r\n" + VERSION, 6: fake * 3, 7: "s", 8: "s", 9: VERSION}
    pages = spark.createDataFrame([(i, "http://u/\r\nX: y" if i % 2 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        write_archives(pages.coalesce(2), str(tmp_path / "a"))
        got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got.keys() == html.keys()
    assert [i for i, r in got.items() if r.record_type == "revisit"] == [1] and got[1].refers_to == 2
    for i, text in html.items():
        body = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert i == 1 or got[i].payload == (text or "")


def digits_of_size(df):
    """Bits of the number of bytes that Spark expects of a table; the planner holds many such numbers."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()


def test_expected_sizes_do_not_grow_with_the_rounds_of_a_loop(spark, tmp_path):
    pages = spark.range(300).selectExpr("id AS page_id", "'http://a.example/' || id AS url", "string(id) AS html")
    write_archives(pages.coalesce(1), str(tmp_path / "a"))
    records = read_archives(spark, str(tmp_path / "a"))
    assert records.count() == 300 and digits_of_size(records) < 2000
    chain = connected_components(spark.range(300).selectExpr("id AS a", "id + 1 AS b"))
    assert {r.component for r in chain.collect()} == {0} and digits_of_size(chain) < 2000


def test_archives_are_whole_when_cores_change_before_the_last_read(spark, tmp_path):
    pages = spark.range(3000).selectExpr("id AS page_id", "'http://a.example/' || id AS url", "repeat(sha1(string(id)), 5) AS html")
    write_archives(pages.coalesce(2), str(tmp_path / "a"))
    cores = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        spark.conf.set(cores, 12)
        records = read_archives(spark, str(tmp_path / "a"))
        spark.conf.set(cores, 5)
        got = {(r.page_id, r.payload) for r in records.collect()}
    finally:
        spark.conf.unset(cores)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == {(r.page_id, r.html) for r in pages.collect()}


def vectors(spark):
    r = np.random.default_rng(2)
    base = r.normal(size=(30, 8))
    rows = [(i, (base[i % 30] + r.normal(size=8) * 0.1 * (i % 4)).tolist(), i % 3) for i in range(240)]
    rows += [(240, None, 1), (241, [0.0] * 8, 1), (242, [float("nan")] * 8, 1), (243, [1.0] * 8, None), (244, [1.0], 1), (245, rows[0][1], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_links_are_those_of_all_pairs(spark):
    rows, frame = vectors(spark)
    got = {r.vec_id: r for r in link_vectors(frame, 0.93).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), y) for i, v, y in rows if v and len(v) == 8 and np.isfinite(v).all() and any(v) and y is not None]
    links = {i: {j for j, w, z in good if j != i and z == y and v @ w >= 0.93} for i, v, y in good}
    root = {i: i for i, _, _ in rows}
    for _ in rows:
        for i, others in links.items():
            root[i] = min([root[i], *(root[j] for j in others)])
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (len(links.get(i, ())), c, c == i) for i, c in root.items()}
    assert link_vectors(frame.limit(0)).count() == 0


def test_best_products_are_those_of_all_pairs(spark):
    rows, frame = vectors(spark)
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in top_inner_products(frame, F.col("vec_id") % 20 == 0, 5).collect()]
    good = {i: np.floor(64 * np.array(v)) for i, v, _ in rows if v and len(v) == 8 and np.isfinite(v).all()}
    wanted = []
    for i in (i for i in good if i % 20 == 0):
        best = sorted((-int(good[i] @ v), j) for j, v in good.items() if j != i)[:5]
        wanted += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(got) == sorted(wanted)
    assert top_inner_products(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0

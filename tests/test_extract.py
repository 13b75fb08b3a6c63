"""Extraction operators on small made-up pages, replies and descriptions."""

from __future__ import annotations

import json
import time

from tabsmith.operators import extract as X


def test_parse_scores_labels_and_fallbacks(spark):
    # made-up submission records
    rows = [(1, 1, "submission-3.csv Public Score: 0.812 Private 0.80"), (1, 2, "local 0.93"),
            (1, 3, "submission-7.csv"), (1, 4, "submission-8.csv private: 0.5 and 12")]
    df = spark.createDataFrame(rows, "page_id bigint, pos bigint, record string")
    got = {r["pos"]: r for r in X.parse_page_scores(df).collect()}
    assert (got[1]["public_score"], got[1]["private_score"], got[1]["score_source"]) == (0.812, 0.80, "label")
    assert (got[2]["public_score"], got[2]["local_score"], got[2]["score_source"]) == (0.93, 0.93, "last_decimal")
    assert (got[3]["public_score"], got[3]["score_source"]) == (-7.0, "last_integer")
    assert got[4]["public_score"] == 0.5 and got[4]["score_source"] == "last_decimal"


def test_split_page_records_across_lines(spark):
    text = "header\nSubmission-1.csv  score 0.5\nline two\nsubmission-22.CSV 0.7 "
    df = spark.createDataFrame([(5, text)], "page_id bigint, body_text string")
    got = [(r["pos"], r["record"]) for r in X.split_page_records(df).orderBy("pos").collect()]
    assert got == [(1, "Submission-1.csv  score 0.5\nline two"), (2, "submission-22.CSV 0.7")]


def test_extract_json_depth_fences_and_size(spark):
    big = json.dumps({"items": [{"k": i} for i in range(20000)]})
    rows = [(1, '{"a":{"b":{"c":1}}}'), (2, 'ok {"a":{"b":1}} bye'), (3, '```json\n{"problem_type": "binary", "metric": "auc"}\n```'),
            (4, "no json here"), (5, big), (6, "{not json}")]
    df = spark.createDataFrame(rows, "reply_id bigint, response string")
    got = {r["reply_id"]: r for r in X.extract_json(df).collect()}
    assert got[1]["object"] == '{"b":{"c":1}}'
    assert got[2]["object"] == '{"a":{"b":1}}'
    assert (got[3]["problem_type"], got[3]["metric"]) == ("binary", "auc")
    assert got[4]["object"] is None and got[6]["object"] is None
    assert got[5]["object"] == big


def test_detect_task_descriptions(spark):
    # made-up descriptions with the traits of stored detections
    rows = [("a", "Submissions are scored on the  Root Mean Squared Error. The target lies between 0 and 1."),
            ("b", "Predict a 0 or 1 value for each passenger. Evaluation: ACCURACY."),
            ("c", "A multiclass problem scored by log loss, with accuracy reported too.")]
    df = spark.createDataFrame(rows, "project string, description string")
    got = {r["project"]: r for r in X.detect_task(df).collect()}
    assert (got["a"]["problem_type"], got["a"]["metric"], got["a"]["needs_probability"]) == (
        "regression", "root_mean_squared_error", False)
    assert (got["b"]["problem_type"], got["b"]["metric"]) == ("binary", "accuracy")
    assert (got["c"]["problem_type"], got["c"]["metric"], got["c"]["higher_is_better"]) == ("multiclass", "log_loss", False)


def test_html_rows_and_evaluation_section(spark):
    html = ("<html><head><style>td{}</style></head><body><table><thead><tr><th>h</th></tr></thead><tbody>"
            "<tr><td> a &amp; b </td><td>0.5</td></tr><tr><td> </td></tr><tr><td>c<td>d</tr></tbody></table>"
            "<section><h2>Evaluation</h2><p>Scored  by AUC.</p></section></body></html>")
    df = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    rows = [(r["pos"], r["text"]) for r in X.html_table_rows(df).orderBy("pos").collect()]
    assert rows == [(1, "a & b 0.5"), (2, "c d")]
    sec = X.evaluation_section(df).first()["section_text"]
    assert sec == "Evaluation Scored by AUC."


def test_tree_rows_and_entries(spark):
    tree = {"role": "table", "name": "", "children": [
        {"role": "row", "name": "1", "children": [{"role": "cell", "name": "team a"}, {"role": "cell", "name": "0.9"}]},
        {"role": "listitem", "name": "submission-4.csv", "children": []},
    ]}
    df = spark.createDataFrame([(1, json.dumps(tree)), (2, "not json")], "page_id bigint, tree string")
    assert [r["text"] for r in X.tree_rows(df).collect()] == ["1 team a 0.9"]
    ent = {(r["kind"], r["pos"]): (r["text"], r["role"]) for r in X.tree_entries(df).collect()}
    assert ent[("leaderboard", 1)] == ("team a 0.9", None)
    assert ent[("submission", 1)] == ("submission-4.csv", "listitem")


def test_unclosed_rows_come_out_separately_and_deep_pages_are_read():
    from tabsmith.operators.extract import evaluation_text, row_texts, tbody_rows

    assert tbody_rows("<table><tbody><tr><td>a<td>1<tr><td>b<td>2</table>", 10) == ["a 1", "b 2"]
    assert evaluation_text("<section><h2>Evaluation</h2>" + "<li>x" * 10_000) .startswith("Evaluation x")
    assert evaluation_text("<div>" * 10_000 + "text") == ""
    assert row_texts('{"children": [' * 50_000 + "]}" * 50_000, 10) == []


def test_deeply_nested_pages_take_linear_time():
    deep = 10_000
    nested = "<div> x" * deep + "<div>Evaluation by <b>AU</b>C</div>" + "</div>" * deep
    tables = "<table><tr><td>" * deep + "<table><tbody><tr><td>a</td><td> b </td></tr></table>"
    start = time.perf_counter()
    assert X.evaluation_text(nested) == "Evaluation by AUC"
    assert X.tbody_rows(tables, 10) == ["a b"]
    assert time.perf_counter() - start < 2


def test_section_text_by_heading_sibling_and_start():
    assert X.evaluation_text("<section><h2> Evaluation </h2><p>By  AUC.<br>Daily</p></section>") == "Evaluation By AUC. Daily"
    assert X.evaluation_text("<div><h2>Evaluation</h2>loose<p>one</p><p> </p><p>two</p><h3>Next</h3><p>no</p></div>") == "one\n\ntwo"
    assert X.evaluation_text("<div>First<article> evaluation: MAE</article></div>") == "evaluation: MAE"
    assert X.evaluation_text("<p>Evaluation</p>") == "" == X.evaluation_text("")


def test_picked_record_names_the_latest_file_or_comes_first(spark):
    # made-up pages: rows in the HTML, only in the tree, only in the text, and none at all
    html = "<table><tbody><tr><td>old.csv</td><td>0.1</td></tr><tr><td>new.csv</td><td>0.9</td></tr></tbody></table>"
    tree = json.dumps({"role": "row", "name": "", "children": [{"role": "cell", "name": "other.csv 0.4"}]})
    text = "submission-1.csv 0.5"
    pages = spark.createDataFrame([(1, "a", html, tree, text), (2, "a", None, tree, text), (3, "a", "", None, text), (4, "a", None, None, ""),
                                   (5, "unknown", html, tree, text)], "page_id long, project string, html string, tree string, body_text string")
    ledger = spark.createDataFrame([("a", 1, "old.csv"), ("a", 2, "new.csv")], "project string, id long, filename string")
    got = {r["page_id"]: (r["source"], r["pos"], r["match_type"], r["public_score"]) for r in X.pick_page_record(pages, ledger).collect()}
    assert got == {1: ("html_table_rows", 2, "filename", 0.9), 2: ("tree_rows", 1, "first", 0.4), 3: ("split_page_records", 1, "first", 0.5)}

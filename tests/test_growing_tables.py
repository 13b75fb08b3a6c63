"""Stored profiles, places of many users, tree nodes and kinds of characters. Small inputs are made up for the test."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabsmith.operators.extract import number_nodes, parse_nested, tree_nodes
from tabsmith.operators.ledger import user_positions
from tabsmith.operators.profile import character_rollup
from tabsmith.operators.stored_profile import read_profiles, store_profiles
from tabsmith.plans import profiling
from tabsmith.sources.tables import load


def test_stored_profiles_merge_to_the_whole_tables(spark, odd_dir, scratch):
    rows = load(spark, odd_dir, "predictions")
    frame = rows.toPandas()
    names = sorted(frame.project.unique())
    early = rows.where(F.col("project") < names[len(names) // 2])
    store_profiles(early.limit(5), "project", f"{scratch}/store")
    store_profiles(early, "project", f"{scratch}/store")
    merged = profiling.run_incremental_profile(rows.where(F.col("project") >= names[len(names) // 2]), f"{scratch}/store", f"{scratch}/document")
    found = {(r.project, r.column): r for r in merged.collect()}
    assert len(found) == 8 * (len(names) + 1) and spark.read.json(f"{scratch}/document").count() == len(found)
    for (project, column), r in found.items():
        values = frame[column] if project is None else frame[frame.project == project][column]
        known = values.dropna()
        assert (r.n, r.n_missing) == (len(values), len(values) - len(known))
        assert abs(r.n_distinct - known.nunique()) <= 0.05 * known.nunique()
        if column in ("fold", "row_id", "label", "prediction") and len(known):
            assert (r.min, r.max) == (known.min(), known.max()) and r.mean == pytest.approx(known.mean())
            assert (known < r.median).mean() <= 0.51 and (known > r.median).mean() <= 0.51 and (known == r.median).any()
        else:
            assert (r.min, r.max, r.mean, r.median) == (None,) * 4
    # no rows replace no profile; merged quantiles may differ within their error
    exact = lambda: set(read_profiles(spark, f"{scratch}/store", "project").drop("median", "mean").collect())
    before = exact()
    store_profiles(early.limit(0), "project", f"{scratch}/store")
    assert exact() == before


def test_part_of_a_name_finds_a_user_only_as_partial(spark):
    rows = [("s1", 1, "A", "Joanna, x_y"), ("s1", 2, "B", " ANN ,ann"), ("s1", 3, "C", "xay,, "), ("s2", 1, "D", "anna_k"), ("s2", 2, "E", "zoe")]
    board = spark.createDataFrame(rows, "snapshot_id string, Rank bigint, TeamName string, TeamMemberUserNames string")
    found = {(r.user, r.snapshot_id): (r.total, r.rank, r.percentile, r.team_name, r.partial_rank) for r in user_positions(board).collect()}
    assert found["ann", "s1"] == (3, 2, pytest.approx(200 / 3), "B", 1) and found["ann", "s2"] == (2, None, None, None, 1)
    assert found["x_y", "s1"][1] == found["x_y", "s1"][4] == 1 and ("x_y", "s2") not in found and ("", "s1") not in found
    assert user_positions(board.limit(0)).collect() == []


def _plain_nodes(tree):
    """The same numbers by recursion."""
    nodes, done = [], 0

    def visit(node, parent, depth):
        nonlocal done
        own = [len(nodes) + 1, None, parent, depth, node.get("role"), node.get("name")]
        nodes.append(own)
        for child in node.get("children") or []:
            if isinstance(child, dict):
                visit(child, own[0], depth + 1)
        done += 1
        own[1] = done

    visit(tree, None, 0)
    return nodes


def test_tree_nodes_are_numbered_both_ways(spark, sf001):
    pages = load(spark, sf001, "comp_pages")
    found = {}
    for r in tree_nodes(pages).collect():
        found.setdefault(r.page_id, []).append(list(r)[1:])
    trees = {r.page_id: json.loads(r.tree) for r in pages.where("tree is not null").collect()}
    assert {page: sorted(nodes) for page, nodes in found.items()} == {page: _plain_nodes(tree) for page, tree in trees.items()}


def test_odd_and_very_deep_trees():
    for bad in (None, "", "[]", "3", "{", '{"role": }', "null"):
        assert number_nodes(bad) == []
    assert number_nodes('{"role": "", "children": [null, 3, {"name": "é"}, []]}') == [[1, 2, None, 0, "", None], [2, 1, 1, 1, None, "é"]]
    deep = '{"role": "row", "children": [' * 50_000 + "]}" * 50_000
    nodes = number_nodes(deep)
    assert len(nodes) == 50_000 and nodes[-1] == [50_000, 1, 49_999, 49_999, "row", None] and nodes[0][1] == 50_000
    assert number_nodes(deep[:-1]) == number_nodes(deep + "]") == []


@pytest.mark.parametrize("text", ['{"a": [1, -2.5e3, "x\\"],{", true, null, {}], "b": {"c": []}, "a": "\\u00e9"}', "[]", ' "x" ', '{"a" : [ [ ] , [ 0 ] ] }'])
def test_nested_values_parse_as_json_does(text):
    assert parse_nested(text) == json.loads(text)
    for bad in (text + ",", text + "]", "[" + text, text[:-1], "[" + text + ",]", '{"a" ' + text + "}"):
        try:
            json.loads(bad)
        except ValueError:
            with pytest.raises(ValueError):
                parse_nested(bad)


def test_characters_by_category_script_and_block(spark):
    texts = ["Añb b", "漢字 ж!", None, "", "\nĀ’😀", "Añb b"]
    rows = character_rollup(spark.createDataFrame([(t, 1) for t in texts], "t string, n int")).collect()
    by = {(r.kind, r["class"]): (r.n_chars, r.n_distinct) for r in rows}
    letters = Counter("".join(t or "" for t in texts))
    categories = Counter()
    for c, n in letters.items():
        categories[unicodedata.category(c)] += n
    assert {k[1]: v[0] for k, v in by.items() if k[0] == "category"} == categories
    assert by["script", "Han"] == (2, 2) and by["script", "Cyrillic"] == (1, 1)
    blocks = {"Basic Latin": 11, "Latin-1 Supplement": 2, "CJK Unified Ideographs": 2, "Cyrillic": 1, "Latin Extended-A": 1,
              "General Punctuation": 1, "Emoticons": 1}
    assert {k[1]: v[0] for k, v in by.items() if k[0] == "block"} == blocks
    for place in (0, 1):
        assert len({sum(v[place] for k, v in by.items() if k[0] == kind) for kind in ("category", "script", "block")}) == 1

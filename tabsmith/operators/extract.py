"""Text, HTML, JSON and accessibility-tree extraction over tables of stored pages.

Regex work stays in JVM functions (``regexp_extract_all``, ``regexp_instr``,
``try_parse_json``). HTML and tree documents need a parser, so one Arrow
batch of documents at a time goes through a small Python helper that walks a
single document; Spark spreads the documents over all tasks, and everything
after the walk (numbering, limits, joins, score parsing) is DataFrame work.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions import ship_by_value
from tabsmith.functions.ordering import with_group_position

ship_by_value(__name__)

WS = r"(?U)\s+"


def normalize_ws(c: Column) -> Column:
    """Runs of white space to one space, ends trimmed."""
    return F.regexp_replace(F.regexp_replace(c, WS, " "), r"^ | $", "")


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# ---------------------------------------------------------------- records in visible text

MARKER = r"submission-[0-9]+\.csv"


def split_page_records(pages: DataFrame, text_col: str = "body_text", max_rows: int = 10) -> DataFrame:
    """Cut text into records starting at each submission file name; keep the first ``max_rows``."""
    recs = F.regexp_extract_all(F.col(text_col), F.lit(rf"(?is){MARKER}.*?(?={MARKER}|\z)"), 0)
    return (
        pages.select("page_id", F.posexplode(recs).alias("_i", "_r"))
        .where(F.col("_i") < max_rows)
        .select("page_id", (F.col("_i") + 1).cast("bigint").alias("pos"), strip_ws(F.col("_r")).alias("record"))
    )


NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"


def _label_number(text: Column, label: str, optional_word: str | None = None) -> Column:
    word = rf"(?:{optional_word}[\s:]*)?" if optional_word else ""
    m = F.regexp_extract(text, rf"(?i){label}[\s:]*{word}{NUMBER}", 1)
    return F.when(m != "", m.cast("double"))


def parse_scores(text: Column) -> list[Column]:
    """public, private, local scores and where the public score came from."""
    pub = _label_number(text, "public", "score")
    priv = _label_number(text, "private", "score")
    loc = _label_number(text, "local")
    decimals = F.regexp_extract_all(text, F.lit(r"-?[0-9]+\.[0-9]+"), 0)
    integers = F.regexp_extract_all(text, F.lit(r"-?[0-9]+"), 0)
    last_dec = F.try_element_at(decimals, F.lit(-1)).cast("double")
    last_int = F.try_element_at(integers, F.lit(-1)).cast("double")
    public = F.coalesce(pub, last_dec, F.when(priv.isNull(), last_int))
    source = (
        F.when(pub.isNotNull(), "label")
        .when(last_dec.isNotNull(), "last_decimal")
        .when(priv.isNull() & last_int.isNotNull(), "last_integer")
    )
    return [public.alias("public_score"), priv.alias("private_score"), loc.alias("local_score"),
            source.alias("score_source")]


def parse_page_scores(records: DataFrame, text_col: str = "record") -> DataFrame:
    """Scores read from each record's text."""
    return records.select("page_id", "pos", *parse_scores(F.col(text_col)))


# ---------------------------------------------------------------- HTML

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_SKIP = {"script", "style", "template", "noscript", "head", "title"}
_BLOCK = {
    "p", "div", "section", "article", "header", "footer", "main", "nav", "aside", "ul", "ol", "li", "table",
    "thead", "tbody", "tfoot", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "br", "hr", "pre",
    "blockquote", "dl", "dt", "dd", "form", "fieldset", "figure", "figcaption", "caption", "body", "html",
}
#: Open elements that a start tag ends, and those beyond which it ends nothing.
_ENDS = {
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "li": (("li",), ("ul", "ol")),
    "p": (("p",), ("div", "section", "article", "td", "th", "li", "table")),
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Node:
    __slots__ = ("tag", "parent", "children", "in_tbody")

    def __init__(self, tag, parent):
        self.tag, self.parent, self.children = tag, parent, []
        self.in_tbody = parent is not None and (parent.in_tbody or parent.tag == "tbody")


class _TreeBuilder(HTMLParser):
    """A forgiving element tree.

    Void tags close themselves, stray end tags are ignored, and cells, rows, list items and
    paragraphs end where the next one begins.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        ended, around = _ENDS.get(tag, ((), ()))
        n = self.cur
        while ended and n.parent is not None and n.tag not in around:
            if n.tag in ended:
                self.cur = n.parent
            n = n.parent
        node = _Node(tag, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def _parse(doc: str) -> _Node:
    b = _TreeBuilder()
    b.feed(doc or "")
    b.close()
    return b.root


def _norm(s: str) -> str:
    return " ".join(s.split())


def node_text(node) -> str:
    """The text an element shows, white space as one space."""
    out: list = []
    left = list(reversed(node.children))
    while left:
        ch = left.pop()
        if isinstance(ch, str):
            out.append(ch)
        elif ch.tag not in _SKIP:
            around = [" "] if ch.tag in _BLOCK else []
            left += [*around, *reversed(ch.children), *around]
    return _norm("".join(out))


def _text_spans(root: _Node) -> tuple[str, dict[_Node, tuple[int, int]]]:
    """The shown text of a document, white space as one space, and where each element's part of it lies.

    Elements come in document order. One walk serves all of them, however deeply they are nested.
    """
    text, size, gap, spans = [], 0, False, {}
    left = [(root, False)]
    while left:
        node, ended = left.pop()
        if isinstance(node, str):
            words = _norm(node)
            gap = gap or node[:1].isspace()
            if words:
                words = f" {words}" if gap and size else words
                text.append(words)
                size += len(words)
                gap = node[-1].isspace()
        elif ended:
            spans[node] = (spans[node][0], size)
            gap = gap or node.tag in _BLOCK
        elif node.tag not in _SKIP:
            gap = gap or node.tag in _BLOCK
            spans[node] = (size, size)
            left.append((node, True))
            left.extend((child, False) for child in reversed(node.children))
    return "".join(text), spans


def tbody_rows(doc: str, max_rows: int) -> list[str]:
    """Texts of tr elements inside a tbody, empty ones skipped, first ``max_rows``."""
    text, spans = _text_spans(_parse(doc))
    rows: list[str] = []
    for el in spans:
        if el.tag != "tr" or not el.in_tbody:
            continue
        cells = [text[slice(*spans[c])].strip() for c in el.children if not isinstance(c, str) and c.tag in ("td", "th")]
        row = " ".join(c for c in cells if c)
        if row:
            rows.append(row)
            if len(rows) >= max_rows:
                break
    return rows


def _section_around(node: _Node) -> _Node | None:
    while node is not None and node.tag != "section":
        node = node.parent
    return node


def _until_next_heading(heading: _Node) -> list[str]:
    """Texts of the elements that follow a heading beside it."""
    beside = heading.parent.children
    texts = []
    for el in beside[beside.index(heading) + 1:]:
        if isinstance(el, str):
            continue
        if el.tag in _HEADINGS:
            break
        texts.append(node_text(el))
    return [t for t in texts if t]


def evaluation_text(doc: str, heading: str = "evaluation") -> str:
    """Text of the section under the heading named ``heading``; '' when there is none."""
    text, spans = _text_spans(_parse(doc))
    text_of = lambda el: text[slice(*spans[el])].strip()
    found = next((el for el in spans if el.tag in _HEADINGS and text_of(el).lower() == heading), None)
    if found is not None:
        section = _section_around(found.parent)
        under = (text_of(section) if section is not None else "") or "\n\n".join(_until_next_heading(found))
        if under:
            return under
    for el, (start, end) in spans.items():
        # at most one space comes before an element's own text
        if el.tag in ("section", "article", "div") and text[start:min(end, start + len(heading) + 1)].lstrip().lower().startswith(heading):
            return text_of(el)
    return ""


def html_table_rows(pages: DataFrame, html_col: str = "html", max_rows: int = 10) -> DataFrame:
    """Text of each table-body row of stored HTML, first ``max_rows`` per page."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def rows_of(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: tbody_rows(d, max_rows) if isinstance(d, str) else [])

    return pages.select("page_id", F.posexplode(rows_of(F.col(html_col))).alias("_i", "text")).select(
        "page_id", (F.col("_i") + 1).cast("bigint").alias("pos"), "text"
    )


def evaluation_section(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The evaluation section text of every page ('' when it has none)."""

    @F.pandas_udf(T.StringType())
    def section_of(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: evaluation_text(d) if isinstance(d, str) else "")

    return pages.select("page_id", section_of(F.col(html_col)).alias("section_text"))


# ---------------------------------------------------------------- accessibility trees


def _load_tree(doc):
    if not isinstance(doc, str):
        return None
    try:
        node = json.loads(doc)
    except (ValueError, RecursionError):
        return None
    return node if isinstance(node, dict) else None


def _preorder(node):
    stack = [node]
    while stack:
        n = stack.pop()
        if not isinstance(n, dict):
            continue
        yield n
        kids = n.get("children") or []
        if isinstance(kids, list):
            stack.extend(reversed(kids))


def _name(n) -> str:
    v = n.get("name")
    return str(v) if v not in (None, "") else ""


def row_texts(doc: str, max_rows: int) -> list[str]:
    """Pre-order: each node with role 'row' yields the names of its subtree joined by spaces."""
    tree = _load_tree(doc)
    out: list[str] = []
    if tree is None:
        return out
    for n in _preorder(tree):
        if n.get("role") != "row":
            continue
        names = [_name(m) for m in _preorder(n)]
        text = " ".join(x for x in names if x)
        if text:
            out.append(text)
            if len(out) >= max_rows:
                break
    return out


def tree_items(doc: str, limit: int) -> list[tuple]:
    """(kind, text, role) entries: leaderboard rows (first ``limit``) and submission nodes."""
    tree = _load_tree(doc)
    out: list[tuple] = []
    if tree is None:
        return out
    n_board = 0
    for n in _preorder(tree):
        role = str(n.get("role") or "")
        name = _name(n)
        lrole = role.lower()
        if ("row" in lrole or "listitem" in lrole) and re.search(r"[0-9]", name) and n_board < limit:
            kids = [k for k in (n.get("children") or []) if isinstance(k, dict)]
            text = " ".join(x for x in (_name(k) for k in kids) if x)
            if text:
                out.append(("leaderboard", text, None))
                n_board += 1
        low = name.lower()
        if "submission" in low or ".csv" in low:
            out.append(("submission", name, role))
    return out


def tree_rows(pages: DataFrame, tree_col: str = "tree", max_rows: int = 10) -> DataFrame:
    """Row texts from accessibility-tree snapshots, first ``max_rows`` per page."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def rows_of(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: row_texts(d, max_rows))

    return pages.select("page_id", F.posexplode(rows_of(F.col(tree_col))).alias("_i", "text")).select(
        "page_id", (F.col("_i") + 1).cast("bigint").alias("pos"), "text"
    )


def tree_entries(pages: DataFrame, tree_col: str = "tree", limit: int = 20) -> DataFrame:
    """Leaderboard entries and submission nodes of accessibility-tree snapshots."""
    item = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType()),
                         T.StructField("role", T.StringType())])

    @F.pandas_udf(T.ArrayType(item))
    def items_of(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: [{"kind": k, "text": t, "role": r} for k, t, r in tree_items(d, limit)])

    e = pages.select("page_id", F.posexplode(items_of(F.col(tree_col))).alias("_i", "_e"))
    w = Window.partitionBy("page_id", "_e.kind").orderBy("_i")
    return e.select(
        "page_id", F.col("_e.kind").alias("kind"), F.row_number().over(w).cast("bigint").alias("pos"),
        F.col("_e.text").alias("text"), F.col("_e.role").alias("role"),
    )


def pick_page_record(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per page: the record naming the project's latest ledger file, else the first record."""
    wanted = ledger.groupBy("project").agg(F.max_by("filename", "id").alias("wanted"))
    p = pages.join(wanted, "project")
    recs = (
        html_table_rows(p).withColumn("_prio", F.lit(1)).withColumn("source", F.lit("html_table_rows"))
        .unionByName(tree_rows(p).withColumn("_prio", F.lit(2)).withColumn("source", F.lit("tree_rows")))
        .unionByName(
            split_page_records(p).withColumnRenamed("record", "text")
            .withColumn("_prio", F.lit(3)).withColumn("source", F.lit("split_page_records"))
        )
    )
    hit = F.col("text").contains(F.col("wanted"))
    # the first source that has records for the page, there the first record naming the file, else the first
    chosen = recs.join(p.select("page_id", "wanted"), "page_id").groupBy("page_id").agg(
        F.min_by(F.struct("wanted", "source", "pos", "text", hit.alias("hit")),
                 F.struct("_prio", (~hit).alias("other"), "pos")).alias("c"))
    scores = parse_scores(F.col("c.text"))
    return chosen.select(
        "page_id", "c.wanted", "c.source", "c.pos",
        F.when(F.col("c.hit"), "filename").otherwise("first").alias("match_type"),
        F.col("c.text").alias("text"), scores[0], scores[1],
    )


# ---------------------------------------------------------------- JSON in model replies

FENCE_OPEN = r"(?s)^\s*```(?:json)?"
FENCE_CLOSE = r"```\s*$"
# a brace-balanced object at most two levels deep; possessive quantifiers keep the
# Java matcher from backtracking (and from deep recursion on very long replies)
TWO_LEVEL_OBJECT = r"\{(?:[^{}]++|\{[^{}]*+\})*+\}"


def extract_json(df: DataFrame, col: str = "response", key: str = "reply_id") -> DataFrame:
    """The leftmost two-level JSON object of each text, NULL when none is valid."""
    text = F.col(col)
    fenced = F.regexp_like(text, F.lit(FENCE_OPEN)) & F.regexp_like(text, F.lit(FENCE_CLOSE))
    body = F.when(fenced, F.regexp_replace(F.regexp_replace(text, FENCE_OPEN, ""), FENCE_CLOSE, "")).otherwise(text)
    m = F.regexp_extract(body, TWO_LEVEL_OBJECT, 0)
    v = F.try_parse_json(F.when(m != "", m))
    out = df.select(key, m.alias("_m"), v.alias("_v"))

    def string_field(name: str) -> Column:
        f = F.try_variant_get(F.col("_v"), f"$.{name}", "variant")
        return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(F.col("_v"), f"$.{name}", "string"))

    return out.select(
        key, F.when(F.col("_v").isNotNull(), F.col("_m")).alias("object"),
        string_field("problem_type").alias("problem_type"), string_field("metric").alias("metric"),
    )


# ---------------------------------------------------------------- task detection

# phrases naming each evaluation metric, in the order they are listed
METRIC_PHRASES = [
    ("roc_auc", ["auc", "roc", "area under curve"]),
    ("root_mean_squared_error", ["rmse", "root mean squared error"]),
    ("mean_absolute_error", ["mae", "mean absolute error"]),
    ("accuracy", ["accuracy"]),
    ("log_loss", ["log loss", "logarithmic loss"]),
    ("f1", ["f1 score", "f1"]),
    ("precision", ["precision"]),
    ("recall", ["recall"]),
]
# phrases that mark a multiclass task, then a binary one
MULTICLASS_PHRASES = ["multiclass", "multi-class", "3 or more categories"]
BINARY_PHRASES = ["probabilit", "0 or 1", "true or false", "binary", "positive class"]
# the metric assumed when a description names none
DEFAULT_METRIC = {"binary": "roc_auc", "multiclass": "accuracy", "regression": "mean_absolute_error"}
PROBABILITY_METRICS = ["roc_auc", "log_loss"]


def _phrase_regex(p: str, whole_word_end: bool = True) -> str:
    body = re.escape(p).replace(r"\ ", " ")
    return rf"\b{body}\b" if whole_word_end else rf"\b{body}"


def _first_pos(text: Column, phrases: list[str], prefix: set = frozenset()) -> Column:
    hits = [F.regexp_instr(text, F.lit(_phrase_regex(p, p not in prefix))) for p in phrases]
    found = [F.when(h > 0, h) for h in hits]
    return F.least(*found) if len(found) > 1 else found[0]


def detect_task(df: DataFrame, col: str = "description", key: str = "project") -> DataFrame:
    """Metric, problem type, probability flag and direction from a free-text description."""
    text = F.lower(F.regexp_replace(F.col(col), WS, " "))
    positions = [(m, _first_pos(text, phrases)) for m, phrases in METRIC_PHRASES]
    best = F.array_min(F.array(*[
        F.when(pos.isNotNull(), F.struct(pos.alias("p"), F.lit(i).alias("i"), F.lit(m).alias("m")))
        for i, (m, pos) in enumerate(positions)
    ]))
    multi = _first_pos(text, MULTICLASS_PHRASES).isNotNull()
    binary = _first_pos(text, BINARY_PHRASES, prefix={"probabilit"}).isNotNull()
    ptype = F.when(multi, "multiclass").when(binary, "binary").otherwise("regression")
    out = df.select(key, ptype.alias("problem_type"), best["m"].alias("_m"))
    dflt = F.create_map(*[x for k, v in DEFAULT_METRIC.items() for x in (F.lit(k), F.lit(v))])
    metric = F.coalesce(F.col("_m"), dflt[F.col("problem_type")])
    return out.select(
        key, "problem_type", metric.alias("metric"),
        metric.isin(*PROBABILITY_METRICS).alias("needs_probability"),
        (~(metric.contains("error") | metric.contains("loss"))).alias("higher_is_better"),
    )


def apply_overrides(detected: DataFrame, explicit: DataFrame | None, key: str = "project") -> DataFrame:
    """Explicit values of an existing task spec win over detected ones, column by column."""
    if explicit is None:
        return detected
    cols = [c for c in detected.columns if c != key]
    e = explicit.select(key, *[F.col(c).alias(f"_x_{c}") for c in cols if c in explicit.columns])
    j = detected.join(e, key, "left")
    return j.select(key, *[
        (F.coalesce(F.col(f"_x_{c}"), F.col(c)) if c in explicit.columns else F.col(c)).alias(c) for c in cols
    ])


# ---------------------------------------------------------------- fingerprints


def fingerprint(c: Column, missing: str = "NO_FILE") -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 bytes; ``missing`` for NULL."""
    return F.coalesce(F.substring(F.md5(c), 1, 8), F.lit(missing))


def content_fingerprint(pages: DataFrame) -> DataFrame:
    """Content hashes per page, and whether the html changed since the previous fetch.

    The previous fetch of the same (project, kind) is found by numbering pages
    in fetch order and joining each page to its predecessor's number, which
    spreads a busy project over all tasks instead of one window partition.
    """
    h = pages.select(
        "page_id", "project", "kind", "fetched_at",
        F.substring(F.md5(F.col("html")), 1, 8).alias("html_hash"),
        fingerprint(F.col("tree")).alias("tree_hash"),
    )
    n = with_group_position(h, ["project", "kind"], [F.col("fetched_at"), F.col("page_id")], "_k")
    prev = n.select("project", "kind", (F.col("_k") + 1).alias("_k"), F.col("html_hash").alias("_prev"))
    return n.join(prev, ["project", "kind", "_k"], "left").select(
        "page_id", "html_hash", "tree_hash",
        F.when(F.col("_prev").isNotNull(), F.col("html_hash") != F.col("_prev")).alias("changed"),
    )


CONTENT_FINGERPRINT_SQL = """
WITH h AS (SELECT page_id, project, kind, fetched_at, substr(md5(html), 1, 8) AS html_hash,
                  coalesce(substr(md5(tree), 1, 8), 'NO_FILE') AS tree_hash FROM comp_pages)
SELECT page_id, html_hash, tree_hash,
       html_hash <> lag(html_hash) OVER (PARTITION BY project, kind ORDER BY fetched_at, page_id) AS changed
FROM h
"""


_TOKEN = re.compile(r'''\s*(?:(?P<key>"(?:[^"\\]|\\.)*")\s*:|(?P<value>"(?:[^"\\]|\\.)*"|[^\s{}\[\],:"]+)|(?P<sign>[{}\[\],]))\s*''')


def parse_nested(text: str):
    """The value of a JSON text nested to any depth; a ValueError if it isn't valid."""
    top: list = []
    stack, state, key, at = [top], "first", None, 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        if token is None:
            raise ValueError(f"unexpected sign at {at}")
        at, holder = token.end(), stack[-1]
        keyed, sign = isinstance(holder, dict), token["sign"]
        if token["key"] is not None and keyed and state in ("first", "key"):
            key, state = json.loads(token["key"]), "value"
        elif sign == "," and state == "next" and len(stack) > 1:
            state = "key" if keyed else "value"
        elif sign in ("}", "]") and state in ("first", "next") and len(stack) > 1 and keyed == (sign == "}"):
            stack.pop()
            state = "next"
        elif (token["value"] is not None or sign in ("{", "[")) and (state == "value" or state == "first" and not keyed):
            value = json.loads(token["value"]) if sign is None else {} if sign == "{" else []
            if keyed:
                holder[key] = value
            else:
                holder.append(value)
            if sign is None:
                state = "next"
            else:
                stack.append(value)
                state = "first"
        else:
            raise ValueError(f"unexpected {token[0].strip()!r} before {at}")
    if len(stack) > 1 or not top:
        raise ValueError("the text ends too early")
    return top[0]


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def number_nodes(doc: str | None) -> list[list]:
    """Nodes of a tree as [pre, post, parent, depth, role, name], by ``pre``; none without a valid tree."""
    try:
        tree = json.loads(doc or "")
    except RecursionError:
        try:
            tree = parse_nested(doc)
        except ValueError:
            return []
    except ValueError:
        return []
    nodes, done, stack = [], 0, [(tree, None, 0)] if isinstance(tree, dict) else []
    while stack:
        node, parent, depth = stack.pop()
        if node is None:
            done += 1
            nodes[parent - 1][1] = done
            continue
        nodes.append([len(nodes) + 1, 0, parent, depth, _text(node.get("role")), _text(node.get("name"))])
        children, own = node.get("children"), len(nodes)
        # the node is done after its children
        stack.append((None, own, depth))
        if isinstance(children, list):
            stack.extend((child, own, depth + 1) for child in reversed(children) if isinstance(child, dict))
    return nodes


def tree_nodes(pages: DataFrame, tree_col: str = "tree") -> DataFrame:
    """All nodes of stored accessibility trees, numbered so that a subtree is a range.

    ``pre`` numbers a page's nodes with each before its children, ``post`` with each after them, both
    from 1. Node a lies above node b exactly when ``a.pre < b.pre and a.post > b.post``. Trees may be
    nested to any depth; a tree that is NULL, not valid JSON or not an object has no nodes.
    """
    names = ["page_id", "pre", "post", "parent", "depth", "role", "name"]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, doc in batch.itertuples(index=False):
                rows += [(page_id, *node) for node in number_nodes(doc)]
                if len(rows) > 100_000:
                    yield pd.DataFrame(rows, columns=names).astype({"parent": "Int64"})
                    rows = []
            yield pd.DataFrame(rows, columns=names).astype({"parent": "Int64"})

    return pages.select("page_id", tree_col).mapInPandas(
        number, "page_id bigint, pre bigint, post bigint, parent bigint, depth bigint, role string, name string")

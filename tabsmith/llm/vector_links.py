"""Near-duplicate vectors by an exact range join over pivot cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.components import connected_components
from tabsmith.session import checkpoint_root

#: Vectors of a cell that one task compares with all of the cell's vectors.
BLOCK = 4096
#: Vectors compared with a block at once.
BATCH = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, as doubles."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def link_vectors(vectors: DataFrame, cosine: float = 0.93, pivots: int = 4) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine`` and group what is linked.

    Takes (vec_id, embedding, label). Returns one row per input row: vec_id, n_links (other rows
    linked with it directly), component_id (the smallest vec_id reachable) and kept (whether
    that is its own). Vectors that are null, zero or not finite, or without a label, link with
    nothing, nor do vectors of different lengths. Equal vectors are compared once and counted
    as often as they occur.

    On unit vectors a least cosine is a greatest distance r. Each vector lives in the cell of
    its nearest pivot; by the triangle inequality, only vectors whose distance to a pivot exceeds
    that to their own by at most 2r can be within r of that cell's, and those visit it.
    Cells are joined one by one, a large one in blocks. A task reports the number of links of its
    vectors, and links enough to connect all it found; never every pair.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label")
    good = rows.filter(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    distinct = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = distinct.filter("first is not null").withColumn("size", F.size("embedding")).checkpoint()
    found = _join_cells(_place(distinct, float(np.sqrt(2 - 2 * cosine)), pivots), cosine).checkpoint()
    counts = found.filter("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found.filter("other is not null").select("node", "other"))
    joined = (
        distinct.select("label", "embedding", F.col("first").alias("node"))
        .join(counts, "node", "left")
        .join(component, "node", "left")
        .select("label", "embedding", "links", F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(joined, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _place(distinct: DataFrame, reach: float, pivots: int) -> DataFrame:
    """(label, size, cell, home, first, copies, vector): unit vectors in their own cell and in those that they visit."""
    chosen = distinct.select("embedding", "size").orderBy(F.xxhash64("embedding")).limit(pivots).collect()
    points: dict[int, np.ndarray] = {}
    for size in {row["size"] for row in chosen}:
        at = np.array([row["embedding"] for row in chosen if row["size"] == size], dtype=np.float64)
        points[size] = at / np.linalg.norm(at, axis=1, keepdims=True)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
                unit = matrix(part["embedding"])
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                at = points.get(int(size), unit[:0])
                away = np.sqrt(np.maximum(2 - 2 * unit @ at.T, 0)) if len(at) else np.zeros((len(unit), 1))
                row, cell = np.nonzero(away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-9)
                own = away.argmin(axis=1)[row] == cell
                for i in range(0, len(row), BATCH):
                    r, c = row[i : i + BATCH], cell[i : i + BATCH]
                    columns = [part[name].take(pa.array(r)).combine_chunks() for name in ("label", "size", "first", "copies")]
                    vector = pa.array(list(unit[r]), type=pa.list_(pa.float64()))
                    more = [pa.array(c.astype(np.int32)), pa.array(own[i : i + BATCH]), vector]
                    names = ["label", "size", "first", "copies", "cell", "home", "vector"]
                    yield pa.RecordBatch.from_arrays([*columns, *more], names=names)

    kinds = dict(distinct.dtypes)
    schema = f"label {kinds['label']}, size int, first {kinds['first']}, copies long, cell int, home boolean, vector array<double>"
    return distinct.select("label", "size", "first", "copies", "embedding").mapInArrow(placed, schema)


def _join_cells(placed: DataFrame, cosine: float) -> DataFrame:
    """(node, other, links): link counts, with no other, of each cell's own vectors, and links that connect them."""
    cell = ["label", "size", "cell"]
    placed = placed.checkpoint()
    blocks = placed.filter("home").groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.struct(F.pmod(F.xxhash64("first"), "blocks").cast("int").alias("block"), F.lit(0).alias("visits"))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.lit(1).alias("visits")))
    dealt = placed.join(blocks, cell).select(
        *cell, "first", "copies", "vector", F.inline(F.when(F.col("home"), F.concat(F.array(own), every)).otherwise(every))
    )
    group = F.xxhash64(*cell, "block")
    sorted_rows = dealt.withColumn("task", group).repartition("task", *cell, "block").sortWithinPartitions("task", *cell, "block", "visits")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = None, None
        for batch in batches:
            keys, visits = batch["task"].to_numpy(), batch["visits"].to_numpy()
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(visits) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                for at in range(start, end, BATCH):
                    part = batch.slice(at, min(BATCH, end - at))
                    if keys[at] != task:
                        if block:
                            yield block.counted()
                        task, block = keys[at], _Block()
                    if visits[at]:
                        yield block.compare(part, cosine)
                    else:
                        block.add(part)
        if block:
            yield block.counted()

    return sorted_rows.select("task", "visits", "first", "copies", "vector").mapInArrow(joined, "node long, other long, links long")


class _Block:
    """Some of a cell's own vectors, held while the cell's vectors pass by."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.ids, self.vectors, self.links = np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0, dtype=np.int64)

    def add(self, rows: pa.RecordBatch) -> None:
        self.parts.append((rows["first"].to_numpy(), matrix(rows["vector"])))

    def compare(self, rows: pa.RecordBatch, cosine: float) -> pa.RecordBatch:
        if self.parts:
            self.ids, self.vectors = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            self.parts, self.links = [], np.zeros(len(self.ids), dtype=np.int64)
        ids, copies = rows["first"].to_numpy(), rows["copies"].to_numpy()
        close = self.vectors @ matrix(rows["vector"]).T >= cosine
        self.links += close @ copies
        close &= self.ids[:, None] != ids
        own, other = self._connect(close)
        return _found(self.ids[own], ids[other], None)

    def _connect(self, close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the links in ``close``, few enough to connect what all of them connect."""
        root = np.concatenate([np.arange(len(self.ids)), len(self.ids) + np.arange(close.shape[1])])
        rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        close, kept = close[np.ix_(rows, columns)], []
        while close.size and close.any():
            first = close.argmax(axis=0)
            some = np.flatnonzero(close[first, np.arange(len(columns))])
            for row, column in zip(rows[first[some]], columns[some], strict=True):
                a, b = _find(root, row), _find(root, len(self.ids) + column)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    kept.append((row, column))
            while (root[root] != root).any():
                root = root[root]
            close &= root[rows][:, None] != root[len(self.ids) + columns]
        pairs = np.array(kept, dtype=np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]

    def counted(self) -> pa.RecordBatch:
        return _found(self.ids, None, self.links)


def _find(root: np.ndarray, node: int) -> int:
    while root[node] != node:
        node = root[node]
    return int(node)


def _found(node: np.ndarray, other: np.ndarray | None, links: np.ndarray | None) -> pa.RecordBatch:
    columns = [pa.nulls(len(node), pa.int64()) if x is None else pa.array(x, type=pa.int64()) for x in (node, other, links)]
    return pa.RecordBatch.from_arrays(columns, names=["node", "other", "links"])

"""Short codes for embedding vectors: every vector is cut into parts, and each part is coded by its nearest entry.

The entries of a part's codebook are fitted by Lloyd's rounds in whole numbers, so the result is exact and the same on
any cluster.  Each block of vectors gets one tree per part, built once and written, and each round builds
a small tree over the entries.  A pair of nodes, one of either tree, is dropped when no point of the one can have its
nearest entry in the other.  A node of points with one entry left joins it whole, with its stored sum; only points
in leaves with several entries left are compared one by one.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import keep
from molar.llm.vectors import add_up, finite, matrix, totals

#: Vectors that share a set of trees, and points in a leaf.
BLOCK, LEAF = 8192, 24
#: Largest component, after scaling, whose squared distances surely fit 64 bits.
LARGEST = 1 << 28


class Tree:
    """A balanced tree over points: each level halves its nodes across their widest side.

    Points stand in leaf order.  Level ``l`` has ``2 ** l`` nodes, each with its box and its points' sum.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.depth = max(0, (len(points) // leaf).bit_length() - 1)
        for level in range(self.depth):
            cuts = self.cuts(level)
            for low, high in zip(cuts[:-1], cuts[1:]):
                rows = points[self.order[low:high]]
                side = rows[:, np.argmax(rows.max(0) - rows.min(0))]
                middle = np.searchsorted(self.cuts(level + 1), low, "right")
                self.order[low:high] = self.order[low:high][np.argpartition(side, self.cuts(level + 1)[middle] - low)]
        self.points = points[self.order]
        starts = [self.cuts(level)[:-1] for level in range(self.depth + 1)]
        self.low, self.high, self.sum = ([f.reduceat(self.points, s, axis=0) for s in starts]
                                         for f in (np.minimum, np.maximum, np.add))

    def cuts(self, level: int) -> np.ndarray:
        """Where the level's nodes begin and, last, where they end."""
        return np.arange((1 << level) + 1) * len(self.order) >> level


def nearest(points: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each point, in leaf order, and every entry's sum and number of points; ties to the first."""
    padded = entries[np.minimum(np.arange(1 << (len(entries) - 1).bit_length()), len(entries) - 1)]
    book = Tree(padded, 1)  # one entry a leaf; copies of the last one never win
    chosen = np.zeros(len(points.points), dtype=np.int64)
    sums, counts = np.zeros_like(padded), np.zeros(len(padded), dtype=np.int64)
    node = group = np.zeros(1, dtype=np.int64)  # pairs still open
    for step in range(max(points.depth, book.depth) + 1):
        level, deep = min(step, points.depth), min(step, book.depth)
        if 0 < step <= points.depth:
            node, group = np.concatenate([2 * node, 2 * node + 1]), np.tile(group, 2)
        if 0 < step <= book.depth:
            node, group = np.tile(node, 2), np.concatenate([2 * group, 2 * group + 1])
        low, high, cuts = points.low[level], points.high[level], points.cuts(level)
        best = (((low + high) // 2)[:, None] - padded) ** 2
        best = best.sum(2).argmin(1)
        # How much farther than the group's nearest entry the node's best one can be, at the worst corner of its box.
        worst = np.maximum(*((corner[node] - padded[best[node]]) ** 2 - np.maximum(np.maximum(
            book.low[deep][group] - corner[node], corner[node] - book.high[deep][group]), 0) ** 2
            for corner in (low, high))).sum(1)
        first = np.minimum.reduceat(book.order, book.cuts(deep)[:-1])
        stay = (worst > 0) | (worst == 0) & (first[group] <= best[node])
        node, group = node[stay], group[stay]
        if deep == book.depth:
            sure = np.bincount(node, minlength=len(low)) == 1
            for at in np.flatnonzero(sure):
                chosen[cuts[at]:cuts[at + 1]] = best[at]
            np.add.at(sums, best[sure], points.sum[level][sure])
            np.add.at(counts, best[sure], np.diff(cuts)[sure])
            node, group = node[~sure[node]], group[~sure[node]]
    if len(node):
        open_to = np.zeros((len(low), len(padded)), dtype=bool)
        open_to[node, book.order[group]] = True
        leaf = np.repeat(np.arange(len(low)), np.diff(cuts))
        least = np.full(len(chosen), np.iinfo(np.int64).max)
        for entry in range(len(entries)):
            rows = np.flatnonzero(open_to[leaf, entry])
            far = ((points.points[rows] - entries[entry]) ** 2).sum(1)
            closer = far < least[rows]
            least[rows[closer]], chosen[rows[closer]] = far[closer], entry
        rows = np.flatnonzero(open_to.any(1)[leaf])
        np.add.at(sums, chosen[rows], points.points[rows])
        np.add.at(counts, chosen[rows], 1)
    return chosen, sums[:len(entries)], counts[:len(entries)]


def _trees(parts: int):
    """Task that turns vectors into blocks: their ids and labels as lists and the trees of their parts as one value."""
    def task(batches):
        kept, size = [], 0

        def block():
            rows = pa.Table.from_batches(kept).combine_chunks().to_batches()[0]
            points = matrix(rows["vector"])
            if (2 * int(np.abs(points).max())) ** 2 * points.shape[1] >= 1 << 63:
                raise ValueError("vector components are too large for exact distances")
            trees = pickle.dumps([Tree(part, LEAF) for part in np.split(points, parts, axis=1)])
            lists = [pa.ListArray.from_arrays([0, len(rows[name])], rows[name]) for name in ("vec_id", "label")]
            return pa.RecordBatch.from_arrays([*lists, pa.array([trees])], ["vec_id", "label", "trees"])

        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                kept.append(batch.slice(low, BLOCK))
                size += kept[-1].num_rows
                if size >= BLOCK:
                    yield block()
                    kept, size = [], 0
        if size:
            yield block()
    return task


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Every vector's code and its error: ``vec_id, label, code, error, codebooks``.

    ``vectors`` has ``vec_id, embedding, label``.  A component ``x`` counts as ``floor(scale * x)``.  The codebooks start
    as the parts of the vectors with the smallest ids (fewer than ``entries`` if there are no more); each round moves an
    entry to the floored mean of its parts and leaves unused entries where they are.  ``code`` has two hex digits a
    part, ``error`` is the squared distance to the coded vector and ``codebooks`` is the fitted
    ``parts x entries x width`` table.

    Null vectors and those with a null or non-finite component are left out; an empty table gives no rows.  Equal
    vectors get equal codes.  All vectors must be equally long, in a multiple of ``parts``.
    """
    kept = vectors.where(finite("embedding")).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    first = [row.vector for row in kept.orderBy("vec_id", "vector").limit(entries).collect()]
    name, label = (kept.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    schema = f"vec_id {name}, label {label}, code string, error long"
    if not first:
        return kept.sparkSession.createDataFrame([], schema + ", codebooks array<array<array<long>>>")
    blocks = keep(kept.mapInArrow(_trees(parts), f"vec_id array<{name}>, label array<{label}>, trees binary"), "trees")
    books = np.array(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = add_up(blocks.select("trees").mapInArrow(_sums(books), "place int, total long"), books.size + books[..., 0].size)
        counts = np.array(sums[books.size:]).reshape(books.shape[:2] + (1,))
        books = np.where(counts > 0, np.array(sums[:books.size]).reshape(books.shape) // np.maximum(counts, 1), books)
    table = F.from_json(F.lit(str(books.tolist())), "array<array<array<long>>>")
    return blocks.mapInArrow(_codes(books), schema).withColumn("codebooks", table)


def _sums(books: np.ndarray):
    """Task that adds up, for each entry, the parts nearest to it and then their number."""
    def task(batches):
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    _, added, number = nearest(tree, books[part])
                    sums[part] += added
                    counts[part] += number
        yield totals([*sums.ravel().tolist(), *counts.ravel().tolist()], pa.int64())
    return task


def _codes(books: np.ndarray):
    """Task that returns the code and error of every vector of its blocks."""
    def task(batches):
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                codes, errors = np.empty((len(ids), len(books)), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    chosen = nearest(tree, books[part])[0]
                    codes[tree.order, part] = chosen
                    errors[tree.order] += ((tree.points - books[part][chosen]) ** 2).sum(1)
                texts = [row.tobytes().hex() for row in codes]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(texts), pa.array(errors)],
                                                 ["vec_id", "label", "code", "error"])
    return task

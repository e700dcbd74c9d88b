"""Exact similarity join of documents under the Jaccard distance of their word shingles.

The distance is a metric, so documents are grouped around pivot documents and only those near a
region's border are copied to its neighbour.  Most documents of a corpus are at distance one from
each other, where no pivot separates them; two exact steps therefore come first:

1. A document that has more shingles to itself than a partner could lack is linked with nothing.
2. Two linked documents share one of their first few shingles in hash order.  The smallest holder
   of each such shingle is a pivot, and its region takes all holders.

A region too large for one task is split around new pivots drawn from it.  A document within
``BALL`` of its nearest pivot belongs to that pivot's cell; by the triangle inequality its partners
lie within ``BALL`` plus the join's radius of that pivot, so documents that close are copied there.
Documents outside every ball form a region of their own, split again.  What pivots cannot
split (thousands of near copies within the radius of each other) is compared in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.llm.common import components, keep, map_text
from molar.llm.words import mix, windows, words

#: Documents that one task compares with each other, and their shingles for each of those documents.  A region with
#: longer texts counts as one with more documents.
REGION, LENGTH = 2048, 1024
#: Radius of a pivot's cell, pivots drawn from a region, and times that regions are split around pivots.
BALL, PIVOTS, LEVELS = 0.45, 8, 3


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; empty without words."""
    found = np.sort(windows(words((text or "").encode()).hashes, size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def similarity_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of ``size``-word shingles (A-Z lower-cased, words between white
    space; a shorter text is one shingle) have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the smallest ``doc_id`` reachable by links.  Null or wordless texts have no
    shingles and link with nothing.  Repeated rows stay; other columns of ``docs`` are not read.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def summaries(rows):
        for doc_id, text in rows:
            shingles = shingle_set(text, size)
            quarter = shingles[:np.searchsorted(shingles, np.uint64(1 << 62))]
            yield doc_id, set_id(shingles), len(shingles), quarter.view(np.int64)

    sets = keep(map_text(docs, summaries, f"doc_id {kind}, set_id long, n long, quarter array<long>"), "sets")
    classes = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    own = (sets.select("set_id", F.explode("quarter").alias("shingle"))
           .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
           .where("set_id = other").groupBy("set_id").agg(F.count("*").alias("own")))
    near = (classes.join(own, "set_id", "left")
            .where(F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - percent)).select("doc_id"))
    links = _links(docs.join(near, "doc_id", "left_semi"), size, percent)
    roots = components(docs.sparkSession, links)
    joined = classes.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    named = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    members = joined.join(named, "root").select("set_id", "component_id")
    return (sets.select("doc_id", "set_id", F.col("n").alias("n_shingles")).join(members, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def _links(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between shingle sets that join all sets of a class."""

    def full(rows):
        for _, text in rows:
            shingles = shingle_set(text, size)
            if len(shingles):
                yield set_id(shingles), len(shingles), shingles.view(np.int64)

    sets = keep(map_text(docs, full, "set_id long, n long, shingles array<long>").dropDuplicates(["set_id"]), "near")
    holders = _first_shingles(sets, percent)
    pivots = (holders.groupBy("shingle").agg(F.min(F.struct("n", "set_id")).alias("pivot"), F.count("*").alias("held"))
              .where("held > 1").select("shingle", F.col("pivot.set_id").alias("region")))
    regions = keep(holders.join(pivots, "shingle").select("set_id", "n", F.col("region").cast("string")).distinct(), "regions")
    sets = sets.drop("n")
    links = []
    for level in range(LEVELS + 1):
        sizes = regions.groupBy("region").agg(F.count("*").alias("held"), F.greatest(
            F.count("*"), F.ceil(F.sum("n") / LENGTH)).alias("load")).where("held > 1")
        small = regions.join(sizes.where(F.col("load") <= REGION), "region").join(sets, "set_id")
        links.append(keep(_compare(small, percent), "links"))
        large = sizes.where(F.col("load") > REGION)
        if large.isEmpty():
            break
        large = regions.join(large, "region").join(sets, "set_id")
        dealt = keep(_split(large, percent, level), "cells")
        # Where cells overlap so much that splitting copies most documents, the region is compared in blocks.
        apart = F.lit(level < LEVELS) & (F.sum(F.size("cells")) <= 2 * F.count("*"))
        apart = dealt.groupBy("region").agg(apart.alias("apart"))
        tight = dealt.join(apart.where("not apart"), "region").join(sets, "set_id")
        links.append(keep(_compare(_blocks(tight), percent), "links"))
        regions = keep(dealt.join(apart.where("apart"), "region").select("set_id", "n", F.explode("cells").alias("region")), "regions")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles ``set_id, n, shingle`` of which linked sets share at least one.

    Those are a set's first ones in an order that holds for all sets: hashes in the lowest quarter by how many
    sets hold them, then the others by hash.  Rare shingles first keep unrelated documents apart.
    """
    length = F.expr(f"cast(n - ceil(n * {percent} / 100) + 1 as int)")
    low = F.filter("shingles", lambda h: (h >= 0) & (h < 1 << 62))
    lowest = sets.select("set_id", "n", F.explode(low).alias("shingle"))
    held = lowest.groupBy("shingle").agg(F.count("*").alias("held"))
    ranked = lowest.join(held, "shingle").groupBy("set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("held", "shingle"))).alias("ranked"))
    first = ranked.select("set_id", "n", F.explode(F.slice("ranked", 1, length)).alias("f")).where("f.held > 1")
    rest = F.slice("shingles", F.size(low) + 1, F.greatest(length - F.size(low), F.lit(0)))
    return first.select("set_id", "n", "f.shingle").union(sets.select("set_id", "n", F.explode(rest)))


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each region: every document with the first one of its class there."""

    def region(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        root = linked(table["shingles"].combine_chunks(), percent)
        tied = root != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[root[tied]]})

    return rows.select("region", "set_id", "shingles").groupBy("region").applyInArrow(region, "a long, b long")


def linked(sets: pa.ListArray, percent: int) -> np.ndarray:
    """For each set the index of the first set that it reaches by links."""
    sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
    sizes = sets.value_lengths().to_numpy()
    count, owner = len(sizes), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    values = sets.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    del order
    fresh = np.append(True, values[1:] != values[:-1])[:len(values)]
    shared = ~(fresh & np.append(fresh[1:], True)[:len(values)])
    column, owner = np.cumsum(fresh[shared], dtype=np.int32) - 1, owner[shared]
    del values
    common = np.zeros((count, count), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        some = slice(*np.searchsorted(column, (low, low + 1024)))
        held = np.zeros((count, 1024), dtype=np.float32)
        held[owner[some], column[some] - low] = 1
        common += held @ held.T
    near = np.empty((count, count), dtype=bool)
    for low in range(0, count, 128):
        both = common[low:low + 128].astype(np.float64)  # exact for texts of any length
        near[low:low + 128] = (100 + percent) * both >= percent * (sizes[low:low + 128, None] + sizes)
    del common
    root, seen = np.arange(count), np.zeros(count, dtype=bool)
    for start in range(count):
        reach = np.array([] if seen[start] else [start], dtype=np.int64)
        while len(reach):
            seen[reach], root[reach] = True, start
            reach = np.flatnonzero(near[reach].any(0) & ~seen)
    return root


def _split(rows: DataFrame, percent: int, level: int) -> DataFrame:
    """Each document's ``cells`` around pivots drawn from its ``region`` by hash."""
    radius = 1 - percent / 100 + 1e-9
    pivots = (rows.where(F.pmod(F.xxhash64("set_id", F.lit(level)), F.col("held")) < PIVOTS)
              .groupBy("region").agg(F.slice(F.collect_list("shingles"), 1, 4 * PIVOTS).alias("pivots")))

    def cells(batch):
        for identity, n, region, load, shingles, drawn in batch:
            own = np.array(shingles)
            shared = np.array([np.intersect1d(own, p, assume_unique=True).size for p in drawn or ()])
            distance = 1 - shared / (len(own) + np.array([len(p) for p in drawn or ()]) - shared)
            nearest = distance.min(initial=1.0)
            reach = BALL + radius if nearest > BALL else min(BALL, nearest + radius) + radius
            found = [f"{region}.{j}" for j in np.flatnonzero(distance <= reach)]
            yield identity, n, region, load, [*found, *[f"{region}.-"] * int(nearest > BALL)]

    return map_text(rows.join(pivots, "region", "left").select("set_id", "n", "region", "load", "shingles", "pivots"), cells,
                    "set_id long, n long, region string, load long, cells array<string>")


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal a region into blocks and pair every two of them, so that any two documents meet in one task."""
    blocks = F.ceil(F.col("load") * 2 / REGION).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return rows.withColumn("own", own).withColumn("other", other).withColumn(
        "region", F.concat_ws(":", "region", F.least("own", "other"), F.greatest("own", "other")))

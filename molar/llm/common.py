"""Helpers the text operators share: Arrow tasks, written intermediate tables and components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molar.session import keep


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new file of a few MB in the shared folder, whatever store that is in."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def give_back() -> None:
    """Return freed memory to the machine, since idle workers wait beside those of the next stage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def blocks(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Runs of rows whose last values, texts or None, have about ``size`` characters together; the last may be empty."""
    block, held = [], 0
    for row in rows:
        block.append(row)
        held += 256 + len(row[-1] or "")
        if held >= size:
            yield block
            block, held = [], 0
    yield block


def map_text(df: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             rows: int = 4096) -> DataFrame:
    """Run ``each`` over a partition's rows as tuples and collect its tuples under ``schema``.

    ``each`` gets one lazy iterator per partition, so state such as a cache lives as long as the task.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def task(batches):
        def source():
            for batch in batches:
                for low in range(0, batch.num_rows, 256):  # Python objects for a few rows at a time
                    yield from zip(*(column.to_pylist() for column in batch.slice(low, 256).columns))

        def table(kept):
            columns = zip(*kept)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        kept, size = [], 0
        for row in each(source()):
            kept.append(row)
            size += 1 + sum(len(v) for v in row if hasattr(v, "__len__")) // 1024
            if size >= rows:
                yield table(kept)
                kept, size = [], 0
        if kept:
            yield table(kept)
        del kept
        give_back()

    return df.mapInArrow(task, schema)


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of ``edges (a, b)``: one row ``(node, root)`` per node, root its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours to it.  Each needs one aggregation and one join, a few
    rounds suffice even for long chains, and each round is a written table.
    """
    edges = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = keep(small.select("a", F.col("low").alias("b"))
                     .union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                     .distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

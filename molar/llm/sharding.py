"""Uniform shuffle of a table into shards whose row counts differ by at most one.

Rows lie in blocks (by a hash of their id).  How many rows each block sends to each shard is drawn exactly as
a uniform permutation of all rows would deal them: a multivariate hypergeometric row of the
communication matrix for each block.  A random order within the block decides which rows go where, and
a second random order within the shard gives every row its slot.  Only the matrix passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks for each shuffle partition.
BLOCKS = 2


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good ones among ``draws`` of ``good + bad``, also beyond NumPy's limit of a billion."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, draws)) if draws else 0
    low, high = max(0, draws - bad), min(draws, good)
    mean = draws * good / (good + bad)
    spread = 12 * math.sqrt(mean * bad / (good + bad) + 1) + 12
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=float)
    # Logarithms of the ratios of neighbouring probabilities, summed from the first value on.
    ratios = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weights = np.concatenate([[0.0], np.cumsum(ratios)])
    weights = np.exp(weights - weights.max())
    return int(k[min(np.searchsorted(np.cumsum(weights), rng.random() * weights.sum()), len(k) - 1)])


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; the columns' sums differ by at most one."""
    rng, total = np.random.default_rng(seed), sum(sizes)
    left = [total // shards + (j < total % shards) for j in range(shards)]
    out = np.zeros((len(sizes), shards), dtype=np.int64)
    for i, size in enumerate(sizes):
        rest = sum(left)
        for j in range(shards):
            rest -= left[j]
            out[i, j] = hypergeometric(rng, left[j], rest, size)
            size -= out[i, j]
            left[j] -= out[i, j]
    return out


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``df`` with columns ``shard`` (from 0) and ``slot`` (a random place in the shard, gapless from 0).

    The result depends on the keys, ``shards``, ``seed`` and ``spark.sql.shuffle.partitions`` alone.  Rows that
    repeat a key, or have none, are dealt like others.  Earlier columns of those names are replaced.
    """
    spark = df.sparkSession
    blocks = BLOCKS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.drop("shard", "slot")
    rest = [F.col(f"`{c}`") for c in df.columns]

    def draw(step: int):
        return F.xxhash64(F.col(key), F.lit(seed), F.lit(step))

    # Copies of a key spread over blocks by their other columns.
    tagged = df.withColumn("__block", F.pmod(F.xxhash64(F.lit(seed), F.lit(0), *rest), F.lit(blocks)).cast("int"))
    counts = dict(tagged.groupBy("__block").count().collect())
    matrix = communication_matrix([counts.get(i, 0) for i in range(blocks)], shards, seed)
    rows = [(i, [int(x) for x in np.cumsum(row)]) for i, row in enumerate(matrix)]
    plan = F.broadcast(spark.createDataFrame(rows, "__of int, __ends array<long>"))
    first = Window.partitionBy("__block").orderBy(draw(1), *rest)
    dealt = (tagged.withColumn("__place", F.row_number().over(first)).join(plan, F.col("__block") == F.col("__of"))
             .withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__place")))))
    # Each shard's rows fall into random parts, so that no task orders a whole shard.
    parts = max(1, blocks // shards + 1)
    dealt = dealt.withColumn("__part", F.pmod(draw(2), F.lit(parts)).cast("int")).drop("__place", "__of", "__ends")
    held = dealt.groupBy("shard", "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(held.select(F.col("shard").alias("__shard"), F.col("__part").alias("__in"),
                                     F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    second = Window.partitionBy("shard", "__part").orderBy(draw(3), *rest)
    placed = dealt.withColumn("__place", F.row_number().over(second) - 1)
    return placed.join(starts, F.col("shard").eqNullSafe(F.col("__shard")) & F.col("__part").eqNullSafe(F.col("__in"))).select(
        *rest, "shard", (F.col("__start") + F.col("__place")).alias("slot"))

"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """The vector is there and holds neither nulls nor infinite or undefined numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(whole, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(parts: DataFrame, size: int) -> list:
    """Totals of ``place, total`` rows over all tasks, for the places 0 to ``size - 1``."""
    sums = dict(map(tuple, parts.groupBy("place").agg(F.sum("total")).collect()))
    return [sums.get(i, 0) for i in range(size)]


def totals(values: Sequence, kind: pa.DataType) -> pa.RecordBatch:
    """One task's part of :func:`add_up`."""
    return pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, kind)], ["place", "total"])

"""Dense surrogate keys (1..n without gaps) that scale past one task.

A ``row_number()`` over an unpartitioned window sends every row to one task.  Instead Spark sorts the rows into
ranges, one for each task, and the sorted rows are written once with their range and their place in it.  The ranges'
row counts then give each range its first number.  As ranges and places are read back and never derived again, they
agree whatever Spark prunes or recomputes later.  The table of first numbers has one row per range, so
broadcasting it is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molar.session import keep


def with_dense_id(df: DataFrame, name: str, order: Sequence[Column] | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Number the rows 1..n in column ``name``, first in the result, followed by ``columns`` (by default all).

    ``order`` lists the columns to sort by, ascending with nulls last; rows equal under it take
    consecutive numbers in either order.  Without it, rows are ordered by all their columns.
    """
    order = list(order or [F.col(f"`{c}`") for c in df.columns])
    columns = [F.col(f"`{c}`") for c in columns or df.columns]
    # The last sort column lets a large group of equal rows fill more than one range.
    ranked = df.withColumn("__tie", F.rand(1)).orderBy(*[c.asc_nulls_last() for c in order], "__tie")
    placed = keep(ranked.select(F.spark_partition_id().alias("__range"), F.monotonically_increasing_id().alias("__place"),
                                *columns), name)
    # The place starts anew in every range, above the range's own bits.
    place = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.groupBy(F.col("__range").alias("__of")).agg(F.count("*").alias("__n"))
              .select("__of", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    return placed.join(F.broadcast(firsts), F.col("__range") == F.col("__of")).select(
        (F.col("__before") + place + 1).cast("bigint").alias(name), *columns)

"""Fixed ranges of a sort order, for work that passes over the same ranges more than once.

``repartitionByRange`` samples new bounds whenever Spark plans it again, so two passes may cut the
rows differently.  Here the split points are drawn once and stand in the plan as literals: a
row's range then follows from the row alone, in every pass and after a lost executor.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges for each shuffle partition, and rows sampled for each range.
RANGES, SAMPLE = 2, 16


def range_number(df: DataFrame, order: Sequence[Column]) -> Column:
    """Number of the row's range, from 0, when sorted by ``order``: ascending, nulls last.

    Reads a bounded sample (in proportion to ``spark.sql.shuffle.partitions``) to choose the split
    points.  They only set how even the ranges are, never a row's place in the order.  Rows are compared by the first
    columns of the order alone if no value of these fills much more than a range.
    """
    count = RANGES * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = [c for column in order for c in (column.isNull(), column)]
    named = df.select(*[c.alias(f"k{i}") for i, c in enumerate(fields)])
    names = named.columns
    # Drawn in every task by chance, so that no task gets more than the sample, whatever the number of rows.
    share = count * SAMPLE / max(1, df.count())
    sample = sorted(named.where(F.rand(1) < share).collect(), key=lambda row: [(v is not None, v) for v in row])
    for used in range(2, len(names) + 1, 2):
        if max(Counter(row[:used] for row in sample).values(), default=0) <= 2 * SAMPLE:
            break
    fields, names = fields[:used], names[:used]
    points = list(dict.fromkeys(row[:used] for row in sample[SAMPLE::SAMPLE]))
    if not points:
        return F.lit(0)
    key = F.struct(*[c.alias(n) for n, c in zip(names, fields)])
    wide = math.isqrt(len(points)) + 1

    def literal(rows):  # of plain values only, so that Spark makes the list once and not for every row
        return F.array(*[F.struct(*[F.lit(v).cast(field.dataType).alias(n) for v, n, field in zip(row, names, named.schema)])
                         for row in rows])

    def below(candidates):
        return F.size(F.filter(candidates, lambda p: p <= key))

    coarse = below(literal(points[wide - 1::wide])) if len(points) >= wide else F.lit(0)
    return coarse * wide + below(F.slice(literal(points), coarse * wide + 1, F.lit(wide)))

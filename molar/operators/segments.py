"""Patients scored by how recently, how often and for how much they were invoiced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.functions.exprs import TOTAL, pad_id
from molar.operators.stats import values_at_ranks

#: Measures that earn points, and whether a high value is good (1) or bad (-1).
SCORED = {"recencia": -1, "frecuencia": 1, "gasto": 1}
POINTS = 5


def patient_segments(invoices: DataFrame, cutoff: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """Days since the last invoice, number of invoice days and money spent per patient, each with 1 to 5 points.

    A value earns one point, and one more for every whole fifth of all patients who do strictly worse, so equal values
    earn equal points.  These steps lie at four ranks of each measure.  The ranks are found from counts of value
    ranges, so patients are never sorted in one place.
    """
    # Summed per day first, a patient with very many rows is one short list of days.
    daily = (invoices.where((F.col("fecha_factura") <= F.lit(cutoff)) & F.col("id_paciente").isNotNull())
             .groupBy("id_paciente", "fecha_factura").agg(F.sum("importe").alias("importe")))
    patients = daily.groupBy(pad_id("id_paciente").alias("id_paciente")).agg(
        F.datediff(F.lit(cutoff), F.max("fecha_factura")).alias("recencia"), F.count(F.lit(1)).alias("frecuencia"),
        F.coalesce(F.sum("importe"), F.lit(0)).cast(TOTAL).alias("gasto"))
    goodness = {name: F.col(name).cast("double") * sign for name, sign in SCORED.items()}
    pairs = F.inline(F.array(*[F.struct(F.lit(name).alias("columna"), v.alias("v")) for name, v in goodness.items()]))
    counts = patients.select(pairs).groupBy("columna", "v").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        ends = {r.columna: r for r in counts.groupBy("columna").agg(
            F.min("v").alias("a"), F.max("v").alias("b"), F.sum("n").alias("n")).collect()}
        # At least ``k`` fifths do worse than a value above the one at this rank.
        ranks = {(name, -(-k * r.n // POINTS) - 1) for name, r in ends.items() for k in range(1, POINTS)}
        steps = values_at_ranks(counts, ranks, {name: (r.a, r.b) for name, r in ends.items()})
    finally:
        counts.unpersist()

    def points(name):
        n = ends[name].n if name in ends else 0
        reached = [F.when(goodness[name] > steps[name, -(-k * n // POINTS) - 1], 1).otherwise(0)
                   for k in range(1, POINTS) if n]
        return sum(reached, F.lit(1)).cast("int").alias(f"puntos_{name}")

    return patients.select("*", *map(points, SCORED))

"""How much of the variation in invoice amounts age, treatment, payment method and staff explain together."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each model adds to the one before it.
ADDED = ("edad", "tratamiento", "metodo_pago", "profesional")


def revenue_drivers(lines: DataFrame, ages: DataFrame, staff: DataFrame, median: float | None) -> DataFrame:
    """Fit of four linear models of the amount, each with one more variable: ``modelo, anadida, n, r2, rmse``.

    The first has a constant and a slope for the patient's age, ``median`` where it is unknown; the others add an effect for
    every treatment, payment method and staff member, NULL being one of each.  Rows without an amount or age are left
    out.  Equal rows are summed first, and least squares needs only sums per pair of effects, so what reaches
    the driver grows with the lists of treatments, methods and staff, not with the invoices.
    """
    y = F.col("ingreso").cast("double")
    sums = [F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"), F.min("a").alias("a"), F.max("b").alias("b")]
    per_patient = (lines.where("ingreso is not null")
                   .groupBy("paciente", "staff_key", F.col("tratamiento_limpio").alias("tratamiento"),
                            F.lower(F.trim("metodo_pago")).alias("metodo_pago"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q"), F.min(y).alias("a"),
                        F.max(y).alias("b")))
    cells = (per_patient.join(ages.select(F.col("nombre_paciente").alias("paciente"), "edad"), "paciente", "left")
             .join(staff.select("staff_key", F.col("staff_key").alias("profesional")), "staff_key", "left")
             .withColumn("edad", F.coalesce(F.col("edad").cast("double"), F.lit(median).cast("double")))
             .where("edad is not null").groupBy(*ADDED).agg(*sums).persist())
    try:
        whole = cells.agg(*sums, F.sum(F.col("n") * F.col("edad")).alias("edad")).first()
        pairs = _pairs(cells, whole).collect() if whole.n else []
    finally:
        cells.unpersist()
    rows = [(k, name, whole.n or 0, *fit) for (k, name), fit in zip(enumerate(ADDED, 1), _fits(pairs, whole))]
    return lines.sparkSession.createDataFrame(rows, "modelo int, anadida string, n bigint, r2 double, rmse double")


def _pairs(cells: DataFrame, whole) -> DataFrame:
    """Sums of products for every pair of effects ``i, j`` that occur together, and of ``i`` with the amount.

    Age and amount are taken from their means, so that no model needs a constant of its own.
    """
    effects = F.array(*[F.struct(F.lit(k).alias("k"), (F.lit("") if k == 1 else F.col(name)).alias("level"),
                                 (F.col(name) - whole.edad / whole.n if k == 1 else F.lit(1.0)).alias("x"))
                        for k, name in enumerate(ADDED, 1)])
    both = (cells.select("n", (F.col("s") - F.col("n") * (whole.s / whole.n)).alias("y"), effects.alias("e"))
            .select("n", "y", "e", F.explode("e").alias("i")).select("n", "y", "i", F.explode("e").alias("j")))
    return both.groupBy("i.k", "i.level", F.col("j.k").alias("k2"), F.col("j.level").alias("level2")).agg(
        F.sum(F.col("n") * F.col("i.x") * F.col("j.x")).alias("product"), F.sum(F.col("i.x") * F.col("y")).alias("amount"))


def _fits(pairs: list, whole) -> list[tuple[float | None, float | None]]:
    """``r2, rmse`` of each model."""
    if not whole.n:
        return [(None, None)] * len(ADDED)
    if whole.a == whole.b:
        return [(None, 0.0)] * len(ADDED)
    place = {e: i for i, e in enumerate(sorted({(p.k, p.level) for p in pairs}, key=lambda e: (e[0], e[1] is None, e[1])))}
    products, amounts = np.zeros((len(place), len(place))), np.zeros(len(place))
    for p in pairs:
        products[place[p.k, p.level], place[p.k2, p.level2]] = p.product
        if (p.k, p.level) == (p.k2, p.level2):
            amounts[place[p.k, p.level]] = p.amount
    # Brought to one scale, rare values weigh as much as common ones when telling which effects depend on each other.
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1))
    products, amounts = products / np.outer(scale, scale), amounts / scale
    total = whole.q - whole.s * whole.s / whole.n
    out, error = [], total
    for k in range(1, len(ADDED) + 1):
        used = sum(e[0] <= k for e in place)
        effects = np.linalg.pinv(products[:used, :used], rcond=1e-10, hermitian=True) @ amounts[:used]
        error = min(error, max(0.0, total - float(effects @ amounts[:used])))
        out.append((1 - error / total, math.sqrt(error / whole.n)))
    return out

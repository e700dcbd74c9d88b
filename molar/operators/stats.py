"""Descriptive statistics, density estimates and the age-revenue regression.

Everything is a distributed aggregate; only scalars (counts, extremes, a
bandwidth, two model coefficients) reach the driver, where they become
literals of the next plan.  Exact quartiles come from a search over counts of value
ranges, so no task holds all distinct values.  The kernel density sums each task's values into a 500-point grid
with NumPy, so no value-by-grid pairs are ever materialised as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.functions.exprs import col

TYPE_NAMES = {"long": "bigint", "integer": "int"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its type, non-NULL count and the row count, in column order."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(fields)])
    entries = ", ".join(
        f"{i}, '{f.name}', '{TYPE_NAMES.get(f.dataType.typeName(), f.dataType.simpleString())}', c{i}"
        for i, f in enumerate(fields))
    return (agg.selectExpr("__rows", f"stack({len(fields)}, {entries}) as (pos, columna, tipo, no_nulos)")
            .orderBy("pos")
            .select("columna", "tipo", F.col("no_nulos").cast("bigint"), F.col("__rows").cast("bigint").alias("filas")))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the lowest ``key`` (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


#: Ranges into which each pass of the rank search cuts an open range.
RANGES = 1024


def values_at_ranks(counts: DataFrame, ranks: set[tuple[str, int]], ends: dict[str, tuple[float, float]]) -> dict:
    """The values at 0-based ``(column, rank)`` places in sorted order, from ``counts`` of ``columna, v, n``.

    ``ends`` holds each column's smallest and largest value.  Every pass counts the values in equal ranges and keeps,
    for each rank, the range that holds it, shrunk to the values in it, until one value is left.  So only
    counts of ranges meet in one place, however many distinct values there are.
    """
    state = {(column, rank): (*ends[column], rank) for column, rank in ranks}
    while left := {(column, low, high) for (column, _), (low, high, _) in state.items() if low < high}:
        ranges = counts.sparkSession.createDataFrame(sorted(left), "columna string, low double, high double")
        place = F.least(F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES), F.lit(RANGES - 1))
        found = (counts.join(F.broadcast(ranges), "columna").where("v between low and high")
                 .groupBy("columna", "low", "high", place.alias("place"))
                 .agg(F.min("v").alias("a"), F.max("v").alias("b"), F.sum("n").alias("n")).collect())
        parts: dict[tuple, list] = {}
        for row in sorted(found, key=lambda r: r.place):
            parts.setdefault((row.columna, row.low, row.high), []).append(row)
        for (column, rank), (low, high, within) in state.items():
            for row in parts.get((column, low, high), []):
                if within < row.n:
                    state[column, rank] = (row.a, row.b, within)
                    break
                within -= row.n
    return {key: low for key, (low, _, _) in state.items()}


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """Count, mean, sample deviation and variance, extremes and exact interpolated quartiles.

    ``df`` is read once: all columns' distinct values are counted together, and everything follows from the counts.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), col(c).cast("double").alias("v")) for c in columns]))
    counts = (df.select(pairs.alias("p")).where("p.v is not null").groupBy("p.columna", "p.v")
              .agg(F.count(F.lit(1)).alias("n")).persist())
    v, n = F.col("v"), F.col("n")
    try:
        totals = {r.columna: r for r in counts.groupBy("columna").agg(
            F.sum("n").alias("n"), F.sum(v * n).alias("suma"), F.min("v").alias("a"), F.max("v").alias("b")).collect()}
        means = {c: r.suma / r.n for c, r in totals.items()}
        mean = F.coalesce(*[F.when(F.col("columna") == c, F.lit(m)) for c, m in means.items()], F.lit(0.0))
        squares = dict(map(tuple, counts.groupBy("columna").agg(F.sum(n * (v - mean) * (v - mean))).collect()))
        quarters = {(c, q): q * (r.n - 1) / 4 for c, r in totals.items() for q in (1, 2, 3)}
        ranks = {(c, f(at)) for (c, _), at in quarters.items() for f in (math.floor, math.ceil)}
        values = values_at_ranks(counts, ranks, {c: (r.a, r.b) for c, r in totals.items()})
    finally:
        counts.unpersist()
    rows = []
    for c in columns:
        if c not in totals:
            rows.append((c, 0, *[None] * 8))
            continue
        r = totals[c]
        variance = squares[c] / (r.n - 1) if r.n > 1 else None
        points = []
        for q in (1, 2, 3):
            at = quarters[c, q]
            low, high = values[c, math.floor(at)], values[c, math.ceil(at)]
            points.append(low + (high - low) * (at - math.floor(at)))
        rows.append((c, r.n, means[c], variance if variance is None else math.sqrt(variance), variance, r.a, *points, r.b))
    return df.sparkSession.createDataFrame(
        rows, "columna string, n bigint, media double, desviacion double, varianza double, minimo double, "
              "p25 double, p50 double, p75 double, maximo double")


def _value_stats(values: DataFrame, column: str) -> dict:
    v = F.col(column).cast("double")
    row = values.where(v.isNotNull()).agg(
        F.count(v).alias("n"), F.min(v).alias("a"), F.max(v).alias("b"),
        F.stddev_samp(v).alias("s")).first()
    return row.asDict()


def density_histogram(values: DataFrame, column: str = "ingreso", bins: int = 50) -> DataFrame:
    """Equal-width histogram with densities; the maximum falls in the last bin.

    No rows when there are fewer than two distinct values.
    """
    spark = values.sparkSession
    st = _value_stats(values, column)
    n, a, b = st["n"], st["a"], st["b"]
    schema = "bin int, desde double, hasta double, cuenta bigint, densidad double"
    if not n or a is None or a == b:
        return spark.createDataFrame([], schema)
    w = (b - a) / bins
    v = F.col(column).cast("double")
    k = F.least(F.floor((v - F.lit(a)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
    counts = values.where(v.isNotNull()).groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("cuenta"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.lit(a) + (F.col("bin") - 1) * F.lit(w)).alias("desde"),
                    (F.lit(a) + F.col("bin") * F.lit(w)).alias("hasta"),
                    F.coalesce("cuenta", F.lit(0)).cast("bigint").alias("cuenta"),
                    (F.coalesce("cuenta", F.lit(0)) / F.lit(n * w)).cast("double").alias("densidad"))
            .orderBy("bin"))


def _kde_partials(grid: np.ndarray, h: float):
    def run(batches):
        acc = np.zeros(len(grid))
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype="float64")
            c = pdf["c"].to_numpy(dtype="float64")
            for i in range(0, len(v), 2048):
                z = (grid[None, :] - v[i:i + 2048, None]) / h
                acc += (c[i:i + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"punto": np.arange(len(grid), dtype="int32"), "suma": acc})
    return run


def kernel_density(values: DataFrame, column: str = "ingreso", points: int = 500,
                   resolution: float | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid from minimum to maximum (Scott's bandwidth).

    Values are first counted by distinct value; with ``resolution`` they are
    rounded to that multiple first (an approximation that shrinks the work).
    The bandwidth always comes from the unrounded values.
    """
    spark = values.sparkSession
    schema = "punto int, x double, densidad double"
    v = F.col(column).cast("double")
    st = values.where(v.isNotNull()).agg(
        F.count(v).alias("n"), F.min(v).alias("a"), F.max(v).alias("b"),
        F.stddev_samp(v).alias("s")).first()
    n, a, b, s = st["n"], st["a"], st["b"], st["s"]
    if not n or a is None or a == b:
        return spark.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    grid = a + np.arange(points, dtype="float64") * (b - a) / (points - 1)
    key = v if resolution is None else F.round(v / F.lit(resolution)) * F.lit(resolution)
    counts = values.where(v.isNotNull()).groupBy(key.alias("v")).agg(F.count(F.lit(1)).cast("double").alias("c"))
    partials = counts.mapInPandas(_kde_partials(grid, h), "punto int, suma double")
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    xs = spark.createDataFrame(pd.DataFrame({"punto": np.arange(points, dtype="int32"), "x": grid}))
    dens = partials.groupBy("punto").agg((F.sum("suma") * F.lit(norm)).alias("densidad"))
    return xs.join(dens, "punto", "left").select(
        F.col("punto").cast("int").alias("punto"), "x", F.coalesce("densidad", F.lit(0.0)).alias("densidad")).orderBy("punto")


# ---------------------------------------------------------------- regression

def median_age(lines: DataFrame, patients: DataFrame) -> float | None:
    """Median of the patients' ages over all invoice lines, so that a patient weighs by the number of lines.

    Lines are counted per patient and then per age, so neither the fact nor its keys are needed.
    """
    per_patient = lines.groupBy("paciente").agg(F.count(F.lit(1)).alias("n"))
    per_age = (per_patient.join(patients, F.col("paciente") == F.col("nombre_paciente")).where("edad is not null")
               .groupBy("edad").agg(F.sum("n").alias("n")))
    return per_age.agg(F.percentile(F.col("edad").cast("double"), F.lit(0.5), F.col("n"))).first()[0]


def age_revenue_features(fact: DataFrame, dim_patient: DataFrame, median: float | None) -> DataFrame:
    """Each invoice fact row's amount with the patient's age; missing ages get ``median`` (see :func:`median_age`)."""
    ages = dim_patient.select("id_paciente_sk", "edad")
    joined = fact.select("id_fact", "id_paciente_sk", "ingreso").join(ages, "id_paciente_sk", "left")
    edad = F.col("edad").cast("double")
    if median is not None:
        edad = F.coalesce(edad, F.lit(float(median)))
    return (joined.select("id_fact", edad.alias("edad"), F.col("ingreso").cast("double").alias("ingreso"))
            .where(F.col("ingreso").isNotNull() & F.col("edad").isNotNull()))


TEST_SHARE = 0.2
SPLIT_SEED = 42


def train_test_split(features: DataFrame, key: str = "id_fact", test: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded hash split: test when the first 8 hex digits of md5('seed:key') < test * 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return features.withColumn("conjunto", F.when(bucket < F.lit(test * 2 ** 32), "test").otherwise("train"))


def fit_linear(train: DataFrame, x: str = "edad", y: str = "ingreso") -> DataFrame:
    """Least-squares slope and intercept (NULL when there are no rows or x is constant)."""
    return train.agg(F.regr_slope(F.col(y), F.col(x)).alias("pendiente"),
                     F.regr_intercept(F.col(y), F.col(x)).alias("intercepto"),
                     F.count(F.lit(1)).alias("filas"))


def predict_linear(test: DataFrame, model: dict, x: str = "edad", y: str = "ingreso") -> DataFrame:
    """Actual and predicted amount per held-out row; ``model`` holds the two coefficients."""
    slope, intercept = model.get("pendiente"), model.get("intercepto")
    if slope is None or intercept is None:
        pred = F.lit(None).cast("double")
    else:
        pred = F.lit(float(intercept)) + F.lit(float(slope)) * F.col(x)
    return test.select("id_fact", F.col(x).alias("edad"), F.col(y).alias("real"), pred.alias("prediccion"))


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Held-out R², MAE, MSE and RMSE; R² is about the test mean and may be negative."""
    e = F.col("real") - F.col("prediccion")
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop("real") * F.count("real")
    out = predictions.agg(n.alias("n"), sse.alias("sse"), sst.alias("sst"),
                          F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))
    return out.select("n", F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
                      "mae", "mse", F.sqrt("mse").alias("rmse"))

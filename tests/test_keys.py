"""Dense keys stay exactly 1..n in order once Spark samples the rows to cut them into ranges."""
import pytest
from pyspark.sql import functions as F

from molar.operators.dimensions import merge_appointments
from molar.operators.keys import with_dense_id
from molar.operators.ranges import range_number


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_many_keys_are_dense_and_ordered(spark, reuse):
    rows = 300_000
    names = spark.range(rows).select(F.lpad(F.col("id").cast("string"), 7, "0").alias("name"), F.rand(3).alias("other"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keys = with_dense_id(names.repartition(5, "other"), "key", order=[F.col("name")])
        wrong = keys.where(F.col("key") != F.col("name").cast("bigint") + 1).count()
        assert (keys.select("key").distinct().count(), wrong) == (rows, 0)
        assert with_dense_id(names, "key").agg(F.countDistinct("key"), F.max("key")).first() == (rows, rows)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_nulls_repeats_and_empty_tables(spark):
    rows = spark.createDataFrame([("b", 1), (None, 2), ("a", None), ("a", None), (None, None)], "x string, y int")
    got = sorted(map(tuple, with_dense_id(rows, "key").collect()))
    assert got == [(1, "a", None), (2, "a", None), (3, "b", 1), (4, None, 2), (5, None, None)]
    assert with_dense_id(rows.limit(0), "key").collect() == []


def test_split_points_cost_nothing_per_row(spark):
    """The work for a row must not grow with the number of ranges."""
    rows = spark.range(100_000).select("id", F.lit("x").alias("other"))
    plan = with_dense_id(rows, "key")._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
    ranged = rows.select(range_number(rows, [F.col("id")]).alias("range"))
    plan = ranged._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(" in plan and "transform(" not in plan and "arrays_zip(" not in plan
    assert ranged.distinct().count() > 8


def test_equal_rows_fill_several_ranges(spark, monkeypatch):
    written = []
    monkeypatch.setattr("molar.operators.keys.keep", lambda df, name: written.append(df.persist()) or written[-1])
    equal = spark.range(50_000, numPartitions=8).select(F.lit("same").alias("x"))
    assert with_dense_id(equal, "key").agg(F.countDistinct("key"), F.max("key")).first() == (50_000, 50_000)
    assert written[0].select("__range").distinct().count() > 1
    written[0].unpersist()


def test_appointments_shuffle_only_columns_they_keep(spark, monkeypatch):
    """Notes and phone numbers count for telling appointments apart, but only within their digest."""
    names = ["fecha_cita", "estado", "paciente", "profesional", "tratamiento", "telefono", "observacion"]
    visits = spark.range(3).select(*[F.lit("x").alias(c) for c in names[:-1]], F.col("id").cast("string").alias(names[-1]))
    assert merge_appointments(visits.union(visits)).select("huella").distinct().count() == 6
    monkeypatch.setattr("molar.operators.keys.keep", lambda df, name: df)
    plan = merge_appointments(visits)._jdf.queryExecution().analyzed().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line and "__copies" in line]
    assert grouped and not any("observacion" in line for line in grouped)

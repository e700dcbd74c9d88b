import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from molar.functions import exprs as X


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_day_first_dates(spark):
    assert one(spark, X.day_first_date, "05/01/2026") == dt.date(2026, 1, 5)
    assert one(spark, X.day_first_date, "5/3/2026") == dt.date(2026, 3, 5)
    assert one(spark, X.day_first_date, "31/02/2026") is None
    assert one(spark, X.day_first_date, "2026-01-05") is None
    assert one(spark, X.day_first_date, "05/01/2026 10:00") is None
    assert one(spark, X.day_first_date, "5/1/26") is None
    assert one(spark, X.day_first_date, None) is None


def test_iso_or_day_first(spark):
    assert one(spark, X.iso_or_day_first_date, "2026-01-05") == dt.date(2026, 1, 5)
    assert one(spark, X.iso_or_day_first_date, "2027-03-19 00:00:00") == dt.date(2027, 3, 19)
    assert one(spark, X.iso_or_day_first_date, "19/3/2027") == dt.date(2027, 3, 19)
    assert one(spark, X.iso_or_day_first_date, "sin fecha") is None
    assert one(spark, X.iso_or_day_first_date, "2026-02-30") is None


def test_plain_amounts(spark):
    assert one(spark, X.plain_amount, "50.00") == Decimal("50.00")
    assert one(spark, X.plain_amount, "-20") == Decimal("-20.00")
    assert one(spark, X.plain_amount, "1.234,50") is None
    assert one(spark, X.plain_amount, "") is None
    assert one(spark, X.plain_amount, "12.345") is None


def test_spanish_amounts_follow_the_dot_deleting_rule(spark):
    assert one(spark, X.spanish_amount, "1.234,50") == Decimal("1234.50")
    assert one(spark, X.spanish_amount, "80") == Decimal("80.00")
    assert one(spark, X.spanish_amount, "247.00") == Decimal("24700.00")
    assert one(spark, X.spanish_amount, "-") is None
    assert one(spark, X.spanish_amount, "  ") is None


def test_pad_never_truncates(spark):
    assert one(spark, X.pad_id, "44") == "00044"
    assert one(spark, X.pad_id, "00044") == "00044"
    assert one(spark, X.pad_id, "123456") == "123456"
    assert one(spark, X.pad_id, 7, "bigint") == "00007"


def test_staff_key_and_clean_label(spark):
    assert one(spark, X.staff_key, "Dra. Ana Prueba ") == "ana prueba"
    assert one(spark, X.staff_key, "DR. LUIS EJEMPLO") == "luis ejemplo"
    assert one(spark, X.clean_label, "004 - Ortodoncia - fase 1") == "Ortodoncia"
    assert one(spark, X.clean_label, "Revision") == ""
    assert one(spark, X.clean_label, None) is None


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "v decimal(18,2)")
    assert df.agg(X.mean2("v")).first()[0] == Decimal("0.01")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "v decimal(18,2)")
    assert neg.agg(X.mean2("v")).first()[0] == Decimal("-0.01")
    empty = spark.createDataFrame([(None,)], "v decimal(18,2)")
    assert empty.agg(X.mean2("v")).first()[0] is None


def test_pct(spark):
    row = spark.range(1).select(X.pct(F.lit(1), F.lit(8)).alias("a"), X.pct(F.lit(1), F.lit(0)).alias("b"),
                                X.pct(F.lit(2), F.lit(3)).alias("c")).first()
    assert row["a"] == Decimal("12.50") and row["b"] is None and row["c"] == Decimal("66.67")


def test_spanish_names(spark):
    row = spark.range(1).select(X.month_name(F.lit(9)).alias("m"),
                                X.weekday_name(F.lit(dt.date(2026, 1, 1))).alias("d")).first()
    assert row["m"] == "Septiembre" and row["d"] == "Jueves"

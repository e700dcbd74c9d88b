"""Properties every result must keep: round trips, sums, key ranges, partition independence."""
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from molar.operators import dimensions as D
from molar.plans import jobs
from molar.plans.clinic import Clinic
from molar.sources.export import export_csv, read_exported
from molar.sources.silver import SILVER_TABLES, conform, read_export, read_silver


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def as_text(df):
    """Every value as text, with empty text as NULL (CSV cannot tell the two apart)."""
    def text(c):
        v = F.col(f"`{c}`").cast("string")
        return F.when(v != "", v).alias(c)
    return df.select(*[text(c) for c in df.columns])


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_round_trips_every_value(spark, small, tmp_path):
    out = str(tmp_path / "csv")
    tables = {t: read_export(spark, small, t) for t in SILVER_TABLES}
    counts = {r.tabla: r.filas for r in export_csv(tables, out).collect()}
    for t, df in tables.items():
        assert counts[t] == df.count()
        back = read_exported(spark, out, t)
        assert back.columns == df.columns
        assert same_rows(as_text(df), back), t
        assert same_rows(conform(as_text(df), t), read_silver(spark, out, t, fmt="csv")), t


def test_csv_export_refuses_an_existing_folder(spark, small, tmp_path):
    out = str(tmp_path / "csv")
    tables = {"profesionales_silver": read_export(spark, small, "profesionales_silver")}
    export_csv(tables, out)
    with pytest.raises(Exception):
        export_csv(tables, out)


def ints(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_facts_keep_their_rows_and_number_them_densely(spark, small):
    fi = jobs.fact_invoices(spark, small)
    assert fi.count() == jobs.gold_invoices(spark, small).count()
    assert ints(fi, "id_fact") == list(range(1, fi.count() + 1))
    fp = jobs.fact_payments(spark, small)
    positive = jobs.gold_payments(spark, small).where(F.col("total_cobro") > 0).count()
    assert ints(fp, "id_fact") == list(range(1, positive + 1))
    dp = jobs.dim_patient(spark, small)
    assert ints(dp, "id_paciente_sk") == list(range(1, dp.count() + 1))


def test_monthly_revenue_sums_to_the_calendar_total(spark, small):
    monthly = jobs.revenue_monthly(spark, small).agg(F.sum("facturacion")).first()[0]
    start, end = D.DEFAULT_CALENDAR
    total = (jobs.fact_invoices(spark, small).where(F.col("fecha").between(start, end))
             .agg(F.sum("ingreso")).first()[0])
    assert monthly == total


def test_new_patients_sum_to_distinct_patients(spark, small):
    new = jobs.new_patients_monthly(spark, small).agg(F.sum("nuevos_pacientes")).first()[0]
    assert new == Clinic(spark, small).appointments.select("paciente").distinct().count()


def test_cohorts_start_with_their_new_patients(spark, small):
    first = {(r.anio, r.mes): r.pacientes for r in jobs.cohort_retention(spark, small).collect()
             if r.meses_desde == 0}
    new = {(r.anio, r.mes): r.nuevos_pacientes for r in jobs.new_patients_monthly(spark, small).collect()
           if r.anio is not None}
    # New patients also count visits without a patient id as one patient; cohorts leave them out.
    identified = (Clinic(spark, small).appointments
                  .where(F.col("paciente").isNotNull() & F.col("fecha_cita").isNotNull())
                  .select("paciente").distinct().count())
    assert sum(first.values()) == identified
    assert set(first) <= set(new) and all(first[m] <= new[m] for m in first)


def amounts(spark, small):
    return np.array([float(r[0]) for r in Clinic(spark, small).lines.select("ingreso").collect()
                     if r[0] is not None])


def test_histogram_integrates_to_one(spark, small):
    h = jobs.density_histogram(spark, small).collect()
    assert len(h) == 50
    assert sum(r.densidad * (r.hasta - r.desde) for r in h) == pytest.approx(1.0, rel=1e-9)
    assert sum(r.cuenta for r in h) == len(amounts(spark, small))


def test_describe_matches_numpy(spark, small):
    x = amounts(spark, small)
    row = jobs.describe_numeric(spark, small).where(F.col("columna") == "ingreso").first()
    assert row.n == len(x)
    assert row.media == pytest.approx(x.mean(), rel=1e-9)
    assert row.desviacion == pytest.approx(x.std(ddof=1), rel=1e-9)
    assert row.varianza == pytest.approx(x.var(ddof=1), rel=1e-9)
    assert (row.minimo, row.maximo) == (x.min(), x.max())
    assert [row.p25, row.p50, row.p75] == pytest.approx(list(np.percentile(x, [25, 50, 75])), rel=1e-12)


def test_kernel_density_matches_a_direct_sum(spark, small):
    x = amounts(spark, small)
    n, h = len(x), x.std(ddof=1) * len(x) ** (-1 / 5)
    grid = np.linspace(x.min(), x.max(), 500)
    direct = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    got = jobs.kernel_density(spark, small).collect()
    assert [r.punto for r in got] == list(range(500))
    assert np.allclose([r.x for r in got], grid, rtol=1e-12)
    assert np.allclose([r.densidad for r in got], direct, rtol=1e-9, atol=0)


def test_linear_fit_matches_numpy(spark, small):
    train = (jobs.train_test_split(spark, small).where(F.col("conjunto") == "train")
             .select("edad", "ingreso").collect())
    x = np.array([r.edad for r in train])
    y = np.array([r.ingreso for r in train])
    slope, intercept = np.polyfit(x, y, 1)
    model = jobs.fit_linear(spark, small).first()
    assert model.pendiente == pytest.approx(slope, rel=1e-7)
    assert model.intercepto == pytest.approx(intercept, rel=1e-7)


@pytest.mark.parametrize("name", ["fact_invoices", "fact_payments", "dim_patient", "revenue_per_patient",
                                  "cohort_retention", "professional_attendance", "duplicate_patient_conflicts"])
def test_partition_count_changes_no_result(spark, small, name):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        three = getattr(jobs, name)(spark, small).collect()
        spark.conf.set(key, "11")
        eleven = getattr(jobs, name)(spark, small).collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(map(tuple, three), key=str) == sorted(map(tuple, eleven), key=str)


def test_merges_are_idempotent(spark, small):
    c = Clinic(spark, small)
    inv, quo = c.silver("facturas_silver"), c.silver("presupuestos_silver")
    tre, pro = c.silver("tratamientos_silver"), c.silver("profesionales_silver")
    sources = [tre, inv, c.silver("cobros_silver")]
    cases = [(D.merge_patients(inv, quo), lambda e: D.merge_patients(inv, quo, e)),
             (D.merge_treatments(tre, inv), lambda e: D.merge_treatments(tre, inv, e)),
             (D.merge_professionals(pro, sources), lambda e: D.merge_professionals(pro, sources, e)),
             (D.merge_appointments(c.appointments), lambda e: D.merge_appointments(c.appointments, e))]
    for first, again in cases:
        assert same_rows(first, again(first))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["gold_appointments", "fact_invoices", "fact_payments", "fact_ledger",
                                  "dim_patient", "dim_treatment_label", "new_vs_returning", "cohort_retention",
                                  "audit_foreign_keys", "kernel_density"])
def test_plans_stay_in_the_jvm_and_never_number_rows_in_one_task(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert ("MapInPandas" in plan) == (name == "kernel_density")
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("], [__range#" in line for line in windows if "row_number()" in line)

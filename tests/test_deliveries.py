"""Standing tables, quarantine, mixed CSV files and versions over made-up deliveries."""
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import HAND, inv, quote, visit, write_clinic
from molar.operators import stats
from molar.plans import jobs, legacy, warehouse
from molar.plans.clinic import Clinic
from molar.sources.layout import Layout, read_delivery
from molar.sources.publish import published_paths, read_published
from molar.sources.versions import VersionedTables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def clinic(spark, folder, **exports):
    write_clinic(str(folder), **exports)
    return Clinic(spark, str(folder))


def test_later_deliveries_only_add(spark, tmp_path):
    root = str(tmp_path / "standing")
    first = clinic(spark, tmp_path / "a", invoices=[inv("1", "05/01/2026", 1, "001 - Higiene", 0, "Ana", "5")],
                   appointments=[visit("1", "2026-02-01", "realizada"), visit("1", "2026-02-01", "realizada")])
    moved = list(inv("2", "06/01/2026", 1, "001 - Limpieza", 0, "Luis", "5"))
    moved[4] = "Aldea"  # the patient's town changes: the row already there stays
    second = clinic(spark, tmp_path / "b", invoices=[tuple(moved), inv("3", "05/01/2026", 2, "002 - Empaste", 0, "Ana", "5")],
                    quotes=[quote("1", "accepted", "1", "3")],
                    appointments=[visit("2", "2026-01-01", "realizada"), visit("1", "2026-02-01", "realizada"),
                                  visit("1", "2026-02-01", "realizada"), visit("1", "2026-02-01", None)])
    before = legacy.apply_delivery(spark, first, root)
    appointments = {r.id_cita: r for r in before["dim_citas"].collect()}
    after = legacy.apply_delivery(spark, second, root)
    assert rows(after["dim_paciente"].select("id_paciente", "localidad", "entrega")) == [
        ("00001", "Villa", 1), ("00002", "Villa", 2), ("00003", None, 2)]
    assert rows(after["dim_tratamiento"]) == [("001", "Higiene", 1), ("002", "Empaste", 2)]
    assert rows(after["dim_profesional"].select("id_profesional", "entrega")) == [("Ana", 1), ("Luis", 2)]
    later = {r.id_cita: r for r in after["dim_citas"].collect()}
    assert sorted(later, key=int) == ["1", "2", "3", "4"] and all(later[i] == r for i, r in appointments.items())
    paths = published_paths(spark, root)
    again = legacy.apply_delivery(spark, second, root)
    assert published_paths(spark, root) == paths
    assert all(rows(again[name]) == rows(after[name]) for name in after)
    assert len(rows(legacy.deliveries(after))) == sum(t.count() for t in after.values())


def test_merge_jobs_remember_their_last_result(spark, tmp_path):
    clinic(spark, tmp_path, invoices=[inv("1", "05/01/2026", 1, "001 - Higiene", 0, "Ana", "5")])
    assert rows(jobs.merge_treatments(spark, str(tmp_path))) == [("001", "Higiene")]
    clinic(spark, tmp_path, invoices=[inv("1", "05/01/2026", 1, "001 - Limpieza", 0, "Ana", "5"),
                                      inv("2", "05/01/2026", 1, "2 - Empaste", 0, "Ana", "5")])
    assert rows(jobs.merge_treatments(spark, str(tmp_path))) == [("001", "Higiene"), ("2", "Empaste")]


def test_ledger_references_are_audited(spark, tmp_path):
    clinic(spark, tmp_path, **HAND)
    got = {r.tabla: (r.filas, r.huerfanos) for r in jobs.legacy_warehouse_build(spark, str(tmp_path)).collect()}
    # One invoice label ("Revision") has no code.
    assert got == {"dim_paciente": (4, 0), "dim_tratamiento": (2, 1), "dim_profesional": (5, 0), "dim_tiempo": (6, 0),
                   "dim_citas": (4, None), "fact_dental_global": (13, None)}


def test_quarantine_splits_every_row_once(spark, tmp_path):
    long = list(visit("1", "2026-01-05", "x" * 51))
    spaced = list(visit("1", "05/01/2026", "x" * 50 + "   "))
    both = list(visit("1", "31/02/2026", "x" * 51))
    quotes = [quote("1", "accepted", "1.234,50"), quote("2", "accepted", "247.00"), quote("", "accepted", "-"),
              quote("x", "accepted", "80")]
    clinic(spark, tmp_path / "in", appointments=[tuple(long), tuple(spaced), tuple(both)], quotes=quotes)
    got = {r.tabla: tuple(r)[1:] for r in warehouse.quarantine(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert got["citas_silver"] == (3, 1, 2, 2, 1) and got["presupuestos_silver"] == (4, 2, 2, 0, 2)
    assert got["pacientes_silver"] == (0, 0, 0, 0, 0) and len(got) == 7
    bad = read_published(spark, str(tmp_path / "out"), "citas_silver_rechazadas")
    good = read_published(spark, str(tmp_path / "out"), "citas_silver_aceptadas")
    assert rows(good.unionByName(bad.drop("motivos"))) == rows(spark.read.parquet(str(tmp_path / "in" / "citas_silver.parquet")))
    reasons = {r.cita: [tuple(m) for m in r.motivos] for r in bad.collect()}
    assert reasons["31/02/2026"] == [("cita", "ilegible"), ("estado", "larga")]


CSV = {  # one file with commas, decimal dots and the month first; the others with semicolons
    "presupuestos_silver": 'id_presupuesto,id_paciente,estado_presupuesto,fecha_inicio,cobro_total\r\n7,1,accepted,12/31/2026,1234.50\r\n8,1,"a ""b"", c",31/12/2026,\r\n',
    "pacientes_silver": "id_paciente;calle\n00044;\"Calle; 1\nbajo\"\n",
    "citas_silver": "cita;estado\n2026-01-05;realizada\n", "cobros_silver": "id_cobro;total_cobro\n1;5.00\n",
    "facturas_silver": "id_factura;importe\n1;5.00\n", "profesionales_silver": "nombre_profesional;especialidad\nAna;\n",
    "tratamientos_silver": "id_tratamiento;fecha_inicio\n001;05/01/2026\n"}
QUOTES = Layout(",", ("cobro_total",), {"fecha_inicio": "MM/dd/yyyy"})


def test_csv_files_with_their_own_conventions(spark, tmp_path):
    for name, text in CSV.items():
        (tmp_path / f"{name}.csv").write_bytes(b"\xef\xbb\xbf" + text.encode())
    c = Clinic(spark, "", tables=read_delivery(spark, str(tmp_path), {"presupuestos_silver": QUOTES}))
    assert rows(c.quotes.select("id_presupuesto", "estado", F.col("fecha_presupuesto").cast("string"), "importe_presupuesto")) == [
        (7, "accepted", "2026-12-31", Decimal("1234.50")), (8, 'a "b", c', None, None)]
    assert rows(c.patients.select("id_paciente", "calle")) == [("00044", "Calle; 1\nbajo")]
    with pytest.raises(ValueError, match="separator"):
        read_delivery(spark, str(tmp_path), {})


def test_old_versions_go_and_kept_ones_stay(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    for n in range(1, 4):
        assert store.publish({"t": spark.range(n), "u": spark.range(10 * n)}) == n
    first = store.versions()[1]["t"][0]
    assert store.remove_old(keep=2) == [1] and not os.path.exists(first) and store.remove_old(keep=2) == []
    assert rows(store.report()) == [(2, "t", 2, False), (2, "u", 20, False), (3, "t", 3, True), (3, "u", 30, True)]
    assert store.read("t").count() == 3 and store.read("t", 2).count() == 2
    other = VersionedTables(spark, str(tmp_path))  # a later run leaves what it did not publish
    assert other.remove_old(keep=1) == [] and len(other.versions()) == 2
    with pytest.raises(ValueError):
        store.remove_old(keep=0)


def test_quartiles_by_rank_search(spark, monkeypatch):
    monkeypatch.setattr(stats, "RANGES", 4)
    random = np.random.default_rng(6)
    for values in (random.lognormal(3, 3, 1000).round(2), np.array([5.0]), np.array([-1e9, 0, 0, 0.01, 7]), random.integers(0, 3, 50) * 1.0):
        got = stats.describe_numeric(spark.createDataFrame([(float(v), None) for v in values], "x double, y double"), ["x", "y"]).collect()
        assert np.allclose([got[0].p25, got[0].p50, got[0].p75], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-12)
        assert np.isclose(got[0].media, values.mean()) and (got[0].minimo, got[0].maximo) == (values.min(), values.max())
        assert got[0].varianza is None if len(values) == 1 else np.isclose(got[0].varianza, values.var(ddof=1))
        assert tuple(got[1]) == ("y", 0, *[None] * 8)


def test_median_age_weighs_patients_by_lines(spark):
    lines = spark.createDataFrame([("1",)] * 3 + [("2",)] + [("3",)] * 2 + [("9",)], "paciente string")
    ages = spark.createDataFrame([("1", 20), ("2", 40), ("3", 50), ("4", 99), ("5", None)], "nombre_paciente string, edad int")
    assert stats.median_age(lines, ages) == 30.0 and stats.median_age(lines.limit(0), ages) is None

"""Dimensions and facts of the made-up clinic, row by row."""
import datetime as dt
from decimal import Decimal

import pytest

from fixtures import HAND, inv, patient, write_clinic
from molar.plans import jobs


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("star"))
    hand = dict(HAND, patients=[*HAND["patients"], patient("00001", "31", " aldea ")],
                invoices=[*HAND["invoices"], inv("2026-00006", "x", None, None, 0, None, None)],
                treatments=[*HAND["treatments"], ("001", "2", "7", "10", None, None, None, "NUEVO"), (None,) * 8])
    write_clinic(folder, **hand)
    return folder


def rows(df):
    return [tuple(r) for r in df.orderBy(df.columns[0]).collect()]


def test_patients_take_the_largest_of_conflicting_values(spark, clinic):
    got = rows(jobs.dim_patient(spark, clinic).select("id_paciente_sk", "nombre_paciente", "edad", "localidad"))
    assert got == [(1, "00001", 31, "VILLA"), (2, "00002", None, "VILLA"), (3, "00003", 60, "VILLA")]


def test_treatments_and_labels_are_numbered_with_missing_ones_last(spark, clinic):
    assert rows(jobs.dim_treatment(spark, clinic)) == [(1, "001", "7", "2", "nuevo"), (2, None, None, None, None)]
    assert rows(jobs.dim_treatment_label(spark, clinic)) == [
        (1, "001 - Higiene", "Higiene"), (2, "002 - Ortodoncia", "Ortodoncia"), (3, "002 - Ortodoncia - fase 1", "Ortodoncia"),
        (4, "Revision", ""), (5, None, None)]


def test_facts_resolve_known_keys_only(spark, clinic):
    day, money = (lambda d, m: dt.date(2026, m, d)), Decimal
    invoices = jobs.fact_invoices(spark, clinic).drop("importe_iva", "metodo_pago")
    assert rows(invoices) == [
        (1, 1, 1, 1, day(5, 1), money("50.00")), (2, 2, 1, 1, day(20, 1), money("50.00")),
        (3, 1, 2, 3, day(3, 2), money("300.00")), (4, None, None, 4, day(10, 2), money("25.00")),
        (5, 3, 1, 2, day(1, 4), money("75.01")), (6, None, None, None, None, None)]
    assert rows(jobs.fact_payments(spark, clinic)) == [
        (1, 1, 1, 1, day(10, 1), money("50.00"), "Tarjeta"), (2, 1, 1, 1, day(10, 1), money("40.00"), "Efectivo")]


def test_key_audit_counts_repeated_and_missing_ids(spark, clinic):
    got = {r.table_name: r.violations for r in jobs.audit_primary_keys(spark, clinic).collect()}
    assert got == {"dim_paciente": 0, "dim_profesional": 0, "dim_tratamiento": 0, "dim_tratamiento_fact": 0, "dim_fecha": 0,
                   "facturas_silver": 0, "cobros_silver": 0, "presupuestos_silver": 0}

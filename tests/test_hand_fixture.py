"""Hand-computed answers on a five-line invoice book."""
from decimal import Decimal as D

import pytest

from fixtures import HAND, patient, pay, quote, visit, write_clinic
from molar.plans import jobs


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    write_clinic(folder, **HAND)
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(spark, clinic):
    assert jobs.dim_patient(spark, clinic).count() == 3
    labels = jobs.dim_treatment_label(spark, clinic).collect()
    assert len(labels) == 4 and {r.tratamiento_limpio for r in labels} == {"Higiene", "Ortodoncia", ""}
    assert [r.id_tratamiento_fact_sk for r in labels] == [1, 2, 3, 4]


def test_payments(spark, clinic):
    assert jobs.gold_payments(spark, clinic).count() == 4
    assert jobs.fact_payments(spark, clinic).count() == 2
    assert dict(rows(jobs.collections_by_method(spark, clinic))) == {"Tarjeta": D("50.00"), "Efectivo": D("40.00")}


def test_invoice_fact_keys(spark, clinic):
    fact = {r.id_fact: r for r in jobs.fact_invoices(spark, clinic).collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5]
    i4 = fact[4]  # numbered by date: 10/02/2026 is the fourth line
    assert i4.id_paciente_sk is None and i4.id_profesional_sk is None and i4.ingreso == D("25.00")


def test_totals_and_tickets(spark, clinic):
    assert rows(jobs.revenue_total(spark, clinic)) == [(D("500.01"),)]
    assert rows(jobs.average_ticket(spark, clinic)) == [(D("100.00"),)]
    assert rows(jobs.revenue_monthly(spark, clinic)) == [
        (2026, 1, "Enero", D("100.00")), (2026, 2, "Febrero", D("325.00")), (2026, 4, "Abril", D("75.01"))]


def test_per_patient(spark, clinic):
    assert rows(jobs.revenue_per_patient(spark, clinic)) == [
        ("00001", D("350.00"), 2, D("175.00")), ("00003", D("75.01"), 1, D("75.01")),
        ("00002", D("50.00"), 1, D("50.00"))]


def test_treatment_sales(spark, clinic):
    assert rows(jobs.treatment_sales(spark, clinic)) == [
        ("Ortodoncia", 2, D("375.01"), D("75.00")), ("Higiene", 2, D("100.00"), D("20.00")),
        ("", 1, D("25.00"), D("5.00"))]


def test_quotes(spark, clinic):
    assert rows(jobs.quote_acceptance(spark, clinic)) == [(4, 2, 1, D("50.00"), D("667.25"), D("80.00"))]


def test_appointments(spark, clinic):
    status = {r.estado: r.porcentaje for r in jobs.appointment_status(spark, clinic).collect()}
    assert status == {"realizada": D("50.00"), "cancelada": D("25.00"), "no-show": D("25.00")}
    assert rows(jobs.new_patients_monthly(spark, clinic)) == [(2026, 1, 2), (2026, 3, 1)]


def test_billing_lag(spark, clinic):
    assert rows(jobs.billing_lag(spark, clinic)) == [(D("12.6"), 2.0, 2, D("40.00"), 1)]


def test_staff_revenue(spark, clinic):
    assert rows(jobs.professional_revenue(spark, clinic)) == [
        ("Luis Ejemplo", 1, D("300.00"), D("300.00")), ("Ana Prueba", 3, D("175.01"), D("58.34"))]


def test_active_patients_and_growth(spark, clinic):
    assert rows(jobs.active_patients_monthly(spark, clinic)) == [(2026, 1, 2), (2026, 2, 1), (2026, 4, 1)]
    growth = [(r.mes, r.pct_cambio) for r in jobs.revenue_growth(spark, clinic).collect()]
    assert growth == [(1, None), (2, D("225.00")), (3, D("-100.00")), (4, None)]


def test_median_age_fills_missing(spark, clinic):
    feats = {r.id_fact: r.edad for r in jobs.age_revenue_features(spark, clinic).collect()}
    assert feats == {1: 25.0, 2: 25.0, 3: 25.0, 4: 25.0, 5: 60.0}


def test_type_audit_counts_unparseable_text(spark, tmp_path):
    # Made-up dirty cells: an impossible date, a thousands separator in a plain
    # amount, a decimal age, unreadable text; '-' and blanks mean "no value".
    folder = str(tmp_path / "dirty")
    write_clinic(folder, **{**HAND,
        "payments": [pay(1, "1.234,50", "Tarjeta"), pay(2, "-", "Tarjeta"), pay(3, "50", "Tarjeta", fecha="31/02/2026")],
        "patients": [patient("1", "25.0"), patient("2", " "), patient("3", "40")],
        "quotes": [quote("1", "accepted", "abc"), quote("2", "accepted", "-"), quote("x", "pending", "10")],
        "appointments": [visit("1", "2026-13-01", "realizada"), visit("2", "ayer", "realizada"),
                         visit("3", "5/1/2026", "realizada")]})
    got = {(r.table_name, r.rule): r.violations for r in jobs.audit_types(spark, folder).collect()}
    bad = {k: v for k, v in got.items() if v}
    assert bad == {
        ("cobros_silver", "parse:total_cobro"): 1,
        ("cobros_silver", "parse:fecha_cobro"): 1,
        ("cobros_silver", "parse:fecha_tratamiento"): 1,
        ("pacientes_silver", "parse:edad"): 1,
        ("presupuestos_silver", "parse:cobro_total"): 1,
        ("presupuestos_silver", "parse:cobro_total_iva"): 1,
        ("presupuestos_silver", "parse:id_presupuesto"): 1,
        ("citas_silver", "parse:cita"): 2,
    }
    assert got[("facturas_silver", "type:importe")] == 0


def _visit(paciente, fecha, estado, staff):
    return visit(paciente, fecha, estado)[:7] + (staff,) + visit(paciente, fecha, estado)[8:]


def test_appointment_outcomes_by_weekday_staff_and_cohort(spark, tmp_path):
    # Made-up appointments: status spellings vary, one name is not on the staff
    # list, one has no name, one has no usable date.  2026-01-05 is a Monday.
    folder = str(tmp_path / "visits")
    write_clinic(folder, **{**HAND, "appointments": [
        _visit("1", "2026-01-05", "Realizada", "Dra. Ana Prueba"),
        _visit("2", "2026-01-05", " cancelada", "ANA PRUEBA "),
        _visit("3", "2026-01-06", "no show", "Dr. Luis Ejemplo"),
        _visit("1", "2026-03-11", "anulada", "Nadie Conocido"),
        _visit("2", "2026-01-11", "programada", None),
        _visit("4", "ayer", "realizada", "Ana Prueba"),
        _visit("1", "2026-04-01", "rara", "ana prueba")]})
    days = {r.dia: r for r in jobs.weekday_activity(spark, folder).collect()}
    assert sorted(days) == list(range(1, 8)) and days[1].nombre_dia == "Lunes"
    assert (days[1].citas, days[1].realizadas, days[1].canceladas) == (2, 1, 1)
    assert (days[2].citas, days[2].no_shows, days[7].programadas, days[4].citas) == (1, 1, 1, 0)
    assert (days[3].citas, days[3].canceladas) == (2, 1) and days[3].pct_citas == D("33.33")
    assert sum(d.citas for d in days.values()) == 6 and days[1].pct_perdidas == D("50.00")

    staff = {r.profesional: r for r in jobs.professional_attendance(spark, folder).collect()}
    ana = staff["Ana Prueba"]
    assert ana.en_plantilla and (ana.citas, ana.realizadas, ana.canceladas) == (4, 2, 1)
    assert staff["Luis Ejemplo"].no_shows == 1 and staff["Luis Ejemplo"].pct_no_shows == D("100.00")
    assert not staff["nadie conocido"].en_plantilla and staff["nadie conocido"].canceladas == 1
    assert staff[None].programadas == 1 and not staff[None].en_plantilla

    cohorts = rows(jobs.cohort_retention(spark, folder))
    assert [r[:5] for r in cohorts] == [(2026, 1, 0, 3, 3), (2026, 1, 2, 1, 3), (2026, 1, 3, 1, 3)]
    assert cohorts[1][5] == D("33.33")


def test_patient_balance(spark, clinic):
    # Patient 1 was invoiced 50 + 300 and paid 50 + 0 - 20 + 40 (the NULL total is dropped).
    got = rows(jobs.patient_balance(spark, clinic))
    assert got == [("00001", True, D("350.00"), D("70.00"), D("280.00")),
                   ("00003", True, D("75.01"), D("0.00"), D("75.01")),
                   ("00002", True, D("50.00"), D("0.00"), D("50.00")),
                   ("00009", False, D("25.00"), D("0.00"), D("25.00"))]


def _quote(qid, status, amount, reason):
    q = quote(qid, status, amount)
    return q[:3] + (reason,) + q[4:]


def test_quote_rejection_reasons(spark, tmp_path):
    # Made-up quotes: status spellings vary, '-' and blanks mean no reason, a blank id is dropped.
    folder = str(tmp_path / "quotes")
    write_clinic(folder, **{**HAND, "quotes": [
        _quote("1", "rejected", "100", "Precio"), _quote("2", "Rejected ", "50,50", " Precio"),
        _quote("3", "REJECTED", "80", "-"), _quote("4", "rejected", "20", None),
        _quote("5", "accepted", "999", "Precio"), _quote("", "rejected", "1", "Precio")]})
    got = rows(jobs.quote_rejection_reasons(spark, folder))
    assert got == [("Precio", 2, D("50.00"), D("75.25"), D("150.50")),
                   (None, 2, D("50.00"), D("50.00"), D("100.00"))]

"""Recall list, status history, segments, ageing and pseudonymous exports, with hand-made answers; all rows are made up."""
import datetime as dt
import random
from decimal import Decimal

import pytest

from fixtures import HAND, inv, patient, pay, visit, write_clinic
from molar.operators.followup import appointment_states
from molar.operators.segments import patient_segments
from molar.plans import jobs
from molar.plans.history import apply_export
from molar.sources.pseudonyms import write_pseudonymous


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [str(v) for v in row])


def phone(row, number):
    return (*row[:6], number, *row[7:])


def test_patients_due_for_a_check_up(spark, tmp_path):
    own = list(patient("1", "30"))
    own[7] = None
    write_clinic(str(tmp_path), patients=[patient("00002", "30"), tuple(own), patient("2", "30")], appointments=[
        visit("1", "2027-06-01", "Realizada "), phone(visit("00001", "2027-05-01", "cancelada"), "7"),   # due that very day
        visit("2", "01/02/2027", "realizada"), visit("2", "2027-12-01", "no-show"),                      # the missed one isn't coming
        visit("3", "2027-06-02", "realizada"), visit("4", "2027-01-01", "realizada"), visit("4", "2027-12-01", "programada"),
        visit("5", "2027-01-01", "cancelada"), visit(" ", "2027-01-01", "realizada"), visit("6", "?", "realizada"),
        phone(visit("123456", "2027-01-01", "realizada"), None)])
    assert rows(jobs.recall_list(spark, str(tmp_path))) == [
        ("00001", dt.date(2027, 6, 1), 183, "7"),
        ("00002", dt.date(2027, 2, 1), 303, "600000000"), ("123456", dt.date(2027, 1, 1), 334, None)]


def test_status_history_over_three_exports(spark, tmp_path):
    def export(*appointments):
        folder = str(tmp_path / str(random.random()))
        write_clinic(folder, appointments=list(appointments))
        return jobs.Clinic(spark, folder).silver("citas_silver")

    a, b, c = ((p, f"2027-01-0{p}") for p in "123")
    first = export(visit(*a, "programada"), visit(*a, "cancelada"), visit(*b, None), visit(None, None, "x"))
    second = export(visit(*c, "programada"), visit(*a, "realizada"), visit(*b, None), visit(None, None, None))
    root = str(tmp_path / "history")
    apply_export(spark, first, root, 1)
    want = rows(apply_export(spark, second, root, 2))
    assert [row[1:] for row in sorted(want, key=lambda r: [str(v) for v in r[1:]])] == [
        ("1", dt.date(2027, 1, 1), "programada", 1, 2), ("1", dt.date(2027, 1, 1), "realizada", 2, None),
        ("2", dt.date(2027, 1, 2), None, 1, None), ("3", dt.date(2027, 1, 3), "programada", 2, None),
        (None, None, None, 2, None), (None, None, "x", 1, 2)]
    assert rows(apply_export(spark, second, root, 2)) == want
    assert rows(apply_export(spark, first, root, 1)) == want
    assert len({row[0] for row in want}) == 4 == appointment_states(second).count()


def test_segment_points_equal_counting_who_does_worse(spark):
    random.seed(2)
    bills = [(random.randint(1, 60) ** 2, dt.date(2027, random.randint(1, 12), random.randint(1, 28)),
              random.choice([None, Decimal("-5.10"), Decimal(random.randint(0, 9))])) for _ in range(400)]
    bills += [(None, dt.date(2027, 1, 1), Decimal(1)), (7, dt.date(2028, 1, 1), Decimal(1)), (7, None, Decimal(1))]
    table = spark.createDataFrame(bills, "id_paciente long, fecha_factura date, importe decimal(18,2)")
    own = {}
    for who, day, amount in bills[:400]:
        own.setdefault(str(who).zfill(5), []).append((day, amount or 0))
    values = {who: ((dt.date(2027, 12, 31) - max(d for d, _ in b)).days, len({d for d, _ in b}), sum(a for _, a in b))
              for who, b in own.items()}

    def points(i, value, sign):
        return 1 + 5 * sum(sign * v[i] < sign * value for v in values.values()) // len(values)

    want = [(who, *v, points(0, v[0], -1), points(1, v[1], 1), points(2, v[2], 1)) for who, v in values.items()]
    assert sorted(map(tuple, patient_segments(table).collect())) == sorted(want)
    assert patient_segments(table.limit(0)).collect() == []


def test_payments_settle_the_oldest_invoices_first(spark, tmp_path):
    def bill(day, who, amount):
        return inv("a", day, who, None, 0, None, amount)

    write_clinic(str(tmp_path), invoices=[
        bill("31/12/2027", 1, "10"), bill("01/12/2027", 1, "20"), bill("30/11/2027", 1, "40"), bill("01/11/2027", 1, "80"),
        bill("31/10/2027", 1, "160"), bill("02/10/2027", 1, "320"), bill("01/10/2027", 1, "640"), bill("01/10/2027", 1, "640"),
        bill("01/05/2027", 1, "-0.50"), bill("01/01/2028", 1, "9"), bill("?", 1, "9"), bill("01/01/2027", 1, None),
        bill("01/01/2027", 2, "5"), bill("01/01/2027", 3, "5"), bill("01/01/2027", None, "5")],
        payments=[pay(1, "700", "x", "01/01/2027", 1), pay(1, "700", "x", "01/01/2027", 1), pay(2, "-50", "x", "01/02/2027", 1),
                  pay(3, "5.00", "x", "01/01/2027", 2), pay(4, "-5.00", "x", "01/01/2027", 3), pay(5, "5", "x", "01/01/2028", 3)])
    assert rows(jobs.receivables_ageing(spark, str(tmp_path))) == [
        ("00001", *map(Decimal, ("619.50", "30.00", "120.00", "469.50", "0.00"))),
        ("00003", *map(Decimal, ("5.00", "0.00", "0.00", "0.00", "5.00")))]


def test_pseudonymous_exports_link_patients_and_hide_them(spark, tmp_path):
    write_clinic(str(tmp_path / "in"), **HAND)
    tables = {t: jobs.read_export(spark, str(tmp_path / "in"), t) for t in jobs.SILVER_TABLES}
    got = {r.tabla: r for r in write_pseudonymous(tables, str(tmp_path / "a"), b"made up").collect()}
    write_pseudonymous(tables, str(tmp_path / "b"), b"made up")
    write_pseudonymous(tables, str(tmp_path / "c"), b"another")
    assert {t: tuple(r)[2:] for t, r in got.items()} == {
        "citas_silver": (4, 3, 3), "cobros_silver": (5, 1, 1), "facturas_silver": (5, 4, 3), "pacientes_silver": (4, 3, 3),
        "presupuestos_silver": (5, 1, 1), "profesionales_silver": (2, None, None), "tratamientos_silver": (1, 1, 1)}
    assert got["pacientes_silver"].columnas == ["id_paciente", "edad", "localidad", "cp", "pais", "sexo", "fecha_alta"]
    a, b, c = ({r.id_paciente for r in spark.read.parquet(str(tmp_path / x / "pacientes_silver")).collect()} for x in "abc")
    assert a == b and a & c == {None}
    with pytest.raises(ValueError):
        write_pseudonymous(tables, str(tmp_path / "d"), b"")


def test_empty_exports(spark, tmp_path):
    write_clinic(str(tmp_path))
    for job in (jobs.recall_list, jobs.receivables_ageing, jobs.patient_segments):
        assert job(spark, str(tmp_path)).collect() == []
    assert {tuple(r)[2:] for r in jobs.anonymize_delivery(spark, str(tmp_path)).collect()} == {(0, 0, 0), (0, None, None)}

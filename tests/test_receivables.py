"""Open payments, unbilled treatments, quote conversion and double bookings, with hand-made answers; all rows are made up."""
import datetime as dt
import random
from decimal import Decimal

from fixtures import inv, quote, write_clinic
from molar.plans import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [str(v) for v in row])


def day(d, month=1, year=2026):
    return dt.date(year, month, d)


def test_open_payments_per_patient(spark, tmp_path):
    def pay(i, patient, pending, paid, total="10"):
        return (i, "01/01/2026", patient, "10", "Tarjeta", None, None, "Sí", paid, pending, "Ana", total)

    payments = [
        pay(1, 7, "20.50", "No"), pay(1, 7, "20.50", "No"),     # a copy counts once
        pay(2, 7, "-5", None), pay(3, 7, "1.234,50", "No"),     # a credit, and an amount that can't be read
        pay(4, 7, "0.00", "No"), pay(5, 7, "9", " SÍ "),        # nothing pending; paid
        pay(6, 7, "9", "sí"), pay(7, 7, "9", "si"),       # paid: the accent as a mark of its own, and none
        pay(8, None, "3", "No", total=None), pay(9, None, "4", "n"),
        pay(10, 123456, None, "No"), pay(11, 8, "0", None)]
    write_clinic(str(tmp_path), payments=payments)
    assert rows(jobs.outstanding_balance(spark, str(tmp_path))) == rows(spark.createDataFrame(
        [("00007", 3, 1, Decimal("15.50")), ("123456", 1, 1, None), (None, 2, 0, Decimal("7.00"))],
        "a string, b long, c long, d decimal(28,2)"))


def test_finished_treatments_without_a_later_invoice(spark, tmp_path):
    def plan(code, patient, start, status="Finalizado "):
        return (code, patient, "11", "1", start, None, "Ana", status)

    treatments = [
        plan("1", "7", "05/01/2026"), plan("1", "7", "05/01/2026"), plan("001", "00007", "10/01/2026"),
        plan("001", "7", "20/01/2026"),                                 # the only one after the last invoice
        plan("002", "7", "03/01/2026"), plan("002", "7", "02/01/2026"), # invoiced under a label without a code
        plan("003", "7", "01/01/2026", "En curso"), plan("004", "", "01/01/2026"), plan(" ", "7", "01/01/2026"),
        plan("005", "7", "31/02/2026"), plan("0006", "8", "01/01/2026")]
    invoices = [inv("a", "10/01/2026", 7, "1 - Higiene", 0, "Ana", "5"), inv("a", "10/01/2026", 7, "1 - Higiene", 0, "Ana", "5"),
                inv("b", "05/01/2026", 7, "001 - Higiene", 0, "Ana", "-5"), inv("c", "09/01/2026", 7, "Revision", 0, "Ana", "5"),
                inv("d", "31/12/2025", 8, "0006 - Otro", 0, "Ana", "5")]
    write_clinic(str(tmp_path), treatments=treatments, invoices=invoices)
    assert rows(jobs.unbilled_treatments(spark, str(tmp_path))) == [
        ("00007", "001", 1, day(20)), ("00007", "002", 2, day(2)), ("00008", "0006", 1, day(1))]


def test_invoices_follow_the_latest_accepted_quote(spark, tmp_path):
    def accepted(date, amount, patient="7", status="Accepted"):
        q = list(quote("1", status, amount, patient))
        q[4] = date
        return tuple(q)

    quotes = [accepted("05/01/2026", "100"), accepted("05/01/2026", "1.000,50"), accepted("10/01/2026", ""),
              accepted("20/01/2026", "7", status="pending"), accepted("", "7"), accepted("06/01/2026", "7", " "),
              accepted("06/01/2026", "3", "00008")]
    invoices = [inv("a", "04/01/2026", 7, None, 0, None, "1"),                                   # before any quote
                inv("b", "05/01/2026", 7, None, 0, None, "2"), inv("b", "09/01/2026", 7, None, 0, None, "4"),
                inv("c", "25/01/2026", 7, None, 0, None, "8"), inv("c", "25/01/2026", 7, None, 0, None, "8"),
                inv("d", "31/02/2026", 7, None, 0, None, "16"), inv("e", "25/01/2026", None, None, 0, None, "32")]
    write_clinic(str(tmp_path), quotes=quotes, invoices=invoices)
    assert rows(jobs.quote_conversion(spark, str(tmp_path))) == [
        ("00007", day(5), 2, Decimal("1100.50"), Decimal("6.00"), 0), ("00007", day(10), 1, None, Decimal("16.00"), 15),
        ("00008", day(6), 1, Decimal("3.00"), Decimal("0.00"), None)]


def booking(start, end, staff="Dra. Ana ", date="2026-01-05", status="realizada", patient="1"):
    return (date, start, end, "30", status, patient, None, staff, "1", None, None, None)


def test_double_bookings_by_hand(spark, tmp_path):
    write_clinic(str(tmp_path), appointments=[
        booking("9:00", "10:00"), booking("9:00", "10:00"), booking("10:00", "11:00"),   # a copy; touching
        booking("09:30", "09:45", staff="ana", status="Cancelada "), booking("9:61", "10:00"), booking("12:00", "11:00"),
        booking("09:00", "10:00", date="05/01/2026", staff="DR. LUIS"), booking("09:59", "10:30", staff="luis", status=None),
        booking("10:15", "10:20", staff="luis"), booking("9:00", "10:00", staff=" "), booking("9:00", "10:00", date="?")])
    assert rows(jobs.staff_double_bookings(spark, str(tmp_path))) == [("ana", day(5), 2, 0, 1), ("luis", day(5), 3, 3, 2)]


def test_double_bookings_equal_comparing_all_pairs(spark, tmp_path):
    random.seed(4)
    clock = lambda m: f"{m // 60}:{m % 60:02d}"
    spans = {(staff, a, a + random.randint(1, 9), i) for i in range(300) for staff in ["ana", "luis"][:1 + (i < 12)]
             for a in [random.randint(0, 1400 if i % 2 else 60)]}
    write_clinic(str(tmp_path), appointments=[booking(clock(a), clock(b), staff, patient=str(i)) for staff, a, b, i in spans])
    want = []
    for staff in ("ana", "luis"):
        own = [(a, b) for s, a, b, _ in spans if s == staff]
        hit = sum(any(i != j and a < d and c < b for j, (c, d) in enumerate(own)) for i, (a, b) in enumerate(own))
        want.append((staff, day(5), len(own), hit, max(sum(a <= t < b for a, b in own) for t, _ in own)))
    assert rows(jobs.staff_double_bookings(spark, str(tmp_path))) == want


def test_empty_exports_give_no_rows(spark, tmp_path):
    write_clinic(str(tmp_path))
    for job in (jobs.outstanding_balance, jobs.unbilled_treatments, jobs.quote_conversion, jobs.staff_double_bookings):
        assert job(spark, str(tmp_path)).collect() == []

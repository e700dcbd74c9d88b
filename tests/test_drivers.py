"""Explained variation of invoice amounts, compared with least squares over all rows; the invoices are made up."""
import random
from decimal import Decimal

import numpy as np

from fixtures import inv, patient, write_clinic
from molar.plans import jobs


def test_models_equal_least_squares_over_all_rows(spark, tmp_path):
    random.seed(5)
    ages = {1: "20", 2: "35", 3: "", 4: "70"}
    labels, staff, methods = ["001 - Higiene", "002 - Ortodoncia", "Revision", None], ["Dra. Ana ", "luis", "Otra", None], ["Tarjeta", " tarjeta", "Efectivo", None]
    rows = []
    for i in range(300):
        who, label, person, method = (random.choice(x) for x in ([1, 1, 2, 3, 4, 9], labels, staff, methods))
        amount = Decimal(50 * labels.index(label) + 9 * who + random.randint(0, 40) + (30 if person == "luis" else 0))
        row = list(inv(str(i), "05/01/2026", who, label, 0, person, str(amount)))
        row[11] = method
        rows.append(tuple(row))
    rare = list(inv("x", "?", 2, "003 - Raro", 0, "Ana", "999.99"))
    write_clinic(str(tmp_path), invoices=[*rows, tuple(rare), inv("y", "?", 1, "003 - Raro", 0, "Ana", None)],
                 patients=[patient(str(p), age) for p, age in ages.items()], staff=[("Ana", "x"), ("Luis ", "x")])

    known = sorted(int(ages[r[2]]) for r in [*rows, rare, (0, 0, 1)] if ages.get(r[2]))
    middle = (known[len(known) // 2] + known[(len(known) - 1) // 2]) / 2
    values = [(float(ages.get(r[2]) or middle), (r[7] or "").partition(" - ")[2] if r[7] else None,
               r[11] and r[11].strip().lower(), {"Dra. Ana ": "ana", "Ana": "ana", "luis": "luis"}.get(r[10])) for r in [*rows, rare]]
    y = np.array([float(r[12]) for r in [*rows, rare]])
    columns, want = [np.ones(len(y)), np.array([v[0] for v in values])], []
    for k in range(4):
        if k:
            columns += [np.array([float(v[k] == level) for v in values]) for level in {v[k] for v in values}]
        x = np.stack(columns, axis=1)
        error = ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()
        want.append((1 - error / ((y - y.mean()) ** 2).sum(), np.sqrt(error / len(y))))
    got = jobs.revenue_drivers(spark, str(tmp_path)).orderBy("modelo").collect()
    assert [tuple(r)[:3] for r in got] == [(1, "edad", 301), (2, "tratamiento", 301), (3, "metodo_pago", 301), (4, "profesional", 301)]
    np.testing.assert_allclose([(r.r2, r.rmse) for r in got], want, rtol=1e-8)


def test_no_invoices_and_equal_amounts(spark, tmp_path):
    write_clinic(str(tmp_path / "none"))
    assert {tuple(r)[2:] for r in jobs.revenue_drivers(spark, str(tmp_path / "none")).collect()} == {(0, None, None)}
    write_clinic(str(tmp_path / "same"), invoices=[inv("a", "?", p, None, 0, None, "0.10") for p in (1, 2, 2)],
                 patients=[patient("1", "30"), patient("2", "40")])
    assert {tuple(r)[2:] for r in jobs.revenue_drivers(spark, str(tmp_path / "same")).collect()} == {(3, None, 0.0)}

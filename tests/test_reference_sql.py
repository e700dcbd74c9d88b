"""Every job with reference SQL returns exactly the SQL's rows (DuckDB on the same exports)."""
import os

import pytest

from molar.plans import jobs
from molar.plans.reference_sql import SQL
from oracle_compare import compare

SAMPLES = ["sf0.001", "odd"]
# Appointments are numbered 1 to n in any order.
NUMBERED = ("gold_appointments", "merge_appointments")


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, sample, name):
    source = os.path.join(data_dir, sample)
    result, sql = getattr(jobs, name)(spark, source), SQL[name]
    if name in NUMBERED:
        assert sorted(int(r.id_cita) for r in result.select("id_cita").collect()) == list(range(1, result.count() + 1))
        result, sql = result.drop("id_cita"), f"SELECT * EXCLUDE (id_cita) FROM ({sql})"
    problems = compare(result, sql, source)
    assert not problems, "\n".join(problems)

"""Streams over exports that arrive file by file: late rows, restarts, exactly-once counts."""
import os

import pyarrow as pa
import pyarrow.parquet as pq

from fixtures import visit
from molar.operators import clean, kpis
from molar.sources.silver import conform
from molar.streaming import running as S

SCHEMA = pa.schema([(c, pa.string()) for c in (
    "cita", "hora_inicio", "hora_fin", "duracion_cita", "estado", "paciente", "telefono", "profesional",
    "gabinete", "tratamiento", "tipo_de_cita", "observaciones")])


def drop_file(folder, name, rows):
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(SCHEMA)}
    pq.write_table(pa.table(cols, schema=SCHEMA), os.path.join(folder, name))


def batch_result(spark, folder, fn):
    return sorted((tuple(r) for r in fn(clean.clean_appointments(
        conform(spark.read.parquet(folder), "citas_silver"), with_id=False)).collect()), key=str)


def test_status_counts_survive_restart(spark, tmp_path):
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    os.makedirs(src)
    drop_file(src, "a.parquet", [visit("1", "2026-01-05", "realizada"), visit("2", "2026-01-06", "cancelada")])
    first = S.appointment_status_stream(spark, src, state, max_files=1)
    assert {r.estado: r.total for r in first.collect()} == {"realizada": 1, "cancelada": 1}
    # A repeated row and a NULL status arrive later; the restart resumes from saved progress.
    drop_file(src, "b.parquet", [visit("1", "2026-01-05", "realizada"), visit("3", "2026-01-07", None)])
    again = S.appointment_status_stream(spark, src, state, max_files=1)
    got = sorted((tuple(r) for r in again.collect()), key=str)
    assert got == batch_result(spark, src, kpis.appointment_status)
    # Nothing new: a third run changes nothing and counts nothing twice.
    assert sorted((tuple(r) for r in S.appointment_status_stream(spark, src, state).collect()), key=str) == got


def test_late_first_visit_moves_patient(spark, tmp_path):
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    os.makedirs(src)
    drop_file(src, "a.parquet", [visit("7", "2026-03-10", "realizada"), visit("8", "2026-03-11", "realizada")])
    assert [tuple(r) for r in S.new_patients_stream(spark, src, state).collect()] == [(2026, 3, 2)]
    drop_file(src, "b.parquet", [visit("7", "2026-01-02", "cancelada"), visit("9", None, "realizada")])
    got = [tuple(r) for r in S.new_patients_stream(spark, src, state).collect()]
    assert sorted(got, key=str) == sorted(batch_result(spark, src, kpis.new_patients_monthly), key=str)
    assert (2026, 1, 1) in got and (2026, 3, 1) in got and (None, None, 1) in got

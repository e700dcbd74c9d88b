"""Whole refreshes: published counts, strict audits, and a restart after a stop."""
import pytest

from fixtures import HAND, write_clinic
from molar.plans import warehouse as W
from molar.sources import publish
from molar.sources.publish import latest_commit, read_published


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("wh-in"))
    write_clinic(folder, **HAND)
    return folder


def counts(df):
    return {r.tabla: r.filas for r in df.collect()}


def test_build_publishes_fourteen_tables(spark, clinic, tmp_path):
    tables, audit = W.build_warehouse(spark, clinic, str(tmp_path / "wh"))
    got = counts(tables)
    assert len(got) == 14 and got["fact_facturacion"] == 5 and got["fact_cobros"] == 2
    assert got["dim_fecha"] == 730 and got["dim_paciente"] == 3
    assert read_published(spark, str(tmp_path / "wh"), "fact_facturacion").count() == 5
    assert len(audit) == 13


def test_strict_build_publishes_nothing_on_violations(spark, tmp_path):
    folder = str(tmp_path / "in")
    bad = dict(HAND)
    # An invoice dated outside the calendar breaks the date reference.
    bad["invoices"] = HAND["invoices"] + [(*HAND["invoices"][0][:1], "05/01/2030", *HAND["invoices"][0][2:])]
    write_clinic(folder, **bad)
    with pytest.raises(W.AuditFailed):
        W.build_warehouse(spark, folder, str(tmp_path / "wh"), strict=True)
    assert latest_commit(spark, str(tmp_path / "wh")) is None


def test_strict_build_refuses_unparseable_values(spark, tmp_path):
    folder = str(tmp_path / "in")
    bad = dict(HAND)
    # A made-up impossible invoice date: parsed to NULL and counted, so a strict build stops.
    bad["invoices"] = HAND["invoices"] + [(*HAND["invoices"][0][:1], "31/02/2026", *HAND["invoices"][0][2:])]
    write_clinic(folder, **bad)
    with pytest.raises(W.AuditFailed, match="parse:fecha_factura=1"):
        W.build_warehouse(spark, folder, str(tmp_path / "wh"), strict=True)
    assert latest_commit(spark, str(tmp_path / "wh")) is None
    tables, _ = W.build_warehouse(spark, folder, str(tmp_path / "lenient"))
    assert counts(tables)["fact_facturacion"] == 6


def test_restart_after_stop_equals_one_run(spark, clinic, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    real_write = publish.Refresh.write

    def stop_at_facts(self, name, df, partition_by=None):
        if name.startswith("fact_"):
            raise KeyboardInterrupt("stopped")
        return real_write(self, name, df, partition_by)

    monkeypatch.setattr(publish.Refresh, "write", stop_at_facts)
    with pytest.raises(KeyboardInterrupt):
        W.build_warehouse(spark, clinic, root, run_id="fixed")
    assert latest_commit(spark, root) is None  # readers never saw the half refresh
    monkeypatch.setattr(publish.Refresh, "write", real_write)
    resumed, _ = W.build_warehouse(spark, clinic, root, run_id="fixed")
    fresh, _ = W.build_warehouse(spark, clinic, str(tmp_path / "fresh"))
    assert counts(resumed) == counts(fresh)
    for name in W.GOLD + W.DIMENSIONS + W.FACTS:
        a = sorted(tuple(r) for r in read_published(spark, root, name).collect())
        b = sorted(tuple(r) for r in read_published(spark, str(tmp_path / "fresh"), name).collect())
        assert a == b, name

"""The legacy model as standing tables: each delivery of exports only adds what they do not hold yet.

A published table is a list of folders, one per delivery.  A delivery is merged against the tables as last published,
only its new rows are written, and one commit adds their folders.  Earlier rows are never rewritten, readers see a
delivery whole or not at all, and applying it again adds nothing.  ``entrega`` tells which delivery brought a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.operators import dimensions as D, facts as FA, quality as Q
from molar.plans.clinic import Clinic
from molar.sources.publish import Refresh, latest_commit, published_paths

# Merge of each dimension: from a clinic's exports and the rows already there (None at first).
MERGES: dict[str, Callable[[Clinic, DataFrame | None], DataFrame]] = {
    "dim_paciente": lambda c, old: D.merge_patients(c.silver("facturas_silver"), c.silver("presupuestos_silver"), old),
    "dim_tratamiento": lambda c, old: D.merge_treatments(c.silver("tratamientos_silver"), c.silver("facturas_silver"), old),
    "dim_profesional": lambda c, old: D.merge_professionals(
        c.silver("profesionales_silver"),
        [c.silver(t) for t in ("tratamientos_silver", "facturas_silver", "cobros_silver")], old),
    "dim_tiempo": lambda c, old: D.dim_observed_dates(c.treatments, c.invoices, c.payments, c.quotes, old),
    "dim_citas": lambda c, old: D.merge_appointments(c.appointments, old),
}
KEYS = {"dim_paciente": "id_paciente", "dim_tratamiento": "id_tratamiento", "dim_profesional": "id_profesional",
        "dim_tiempo": "fecha", "dim_citas": "id_cita"}


def apply_delivery(spark: SparkSession, clinic: Clinic, root: str,
                   names: tuple[str, ...] = tuple(MERGES)) -> dict[str, DataFrame]:
    """Merge a delivery into the standing tables ``names`` under ``root``, publish them and return them whole.

    Deliveries are numbered from 1.
    """
    paths = published_paths(spark, root)
    delivery = (latest_commit(spark, root) or {"delivery": 0})["delivery"] + 1
    refresh = Refresh(spark, root)
    added = {}
    for name in names:
        old = spark.read.parquet(*paths[name]) if name in paths else None
        merged = MERGES[name](clinic, old)
        added[name] = (merged if old is None else merged.where("entrega is null")).withColumn(
            "entrega", F.lit(delivery))
    for name, rows in refresh.write_many(added).items():
        if name in paths and rows.isEmpty():
            del refresh.tables[name]
    if refresh.tables:
        refresh.extend(paths)
        refresh.commit(delivery=delivery)
    else:  # nothing new: the tables stay as published
        refresh.tables = paths
    return {name: spark.read.parquet(*refresh.paths(name)) for name in names}


def deliveries(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and delivery of every row of the standing tables."""
    out = None
    for name, table in tables.items():
        part = table.select(F.lit(name).alias("tabla"), F.col(KEYS[name]).cast("string").alias("clave"), "entrega")
        out = part if out is None else out.unionByName(part)
    return out


def build(spark: SparkSession, clinic: Clinic, root: str) -> DataFrame:
    """Merge the exports into the standing tables, write the ledger and audit its four references.

    One row per table: its row count and, for a dimension that the ledger refers to, the ledger rows whose reference is
    missing there.  A staff name matches whatever its case; a treatment matches by the code in front of its label.
    """
    dims = apply_delivery(spark, clinic, root)
    refresh = Refresh(spark, f"{root}/ledger")
    ledger = refresh.write("fact_dental_global", FA.fact_ledger(clinic.invoices, clinic.payments, clinic.quotes_with_flags))
    refresh.commit()
    # A label without a code refers to no treatment, which counts as missing: codes are trimmed, so none is a space.
    code = F.coalesce(D.label_code("id_tratamiento"), F.lit(" "))
    references = {
        "dim_paciente": (F.col("id_paciente"), F.col("id_paciente")),
        "dim_tiempo": (F.col("fecha_evento"), F.col("fecha")),
        "dim_profesional": (F.col("id_profesional"), F.lower("id_profesional")),
        "dim_tratamiento": (F.when(F.col("id_tratamiento").isNotNull(), code), F.col("id_tratamiento")),
    }
    out = None
    for name, table in {**dims, "fact_dental_global": ledger}.items():
        part = table.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
        if name in references:
            child, parent = references[name]
            missing = Q.foreign_key_violations(ledger.select(child.alias("k")), "k", table.select(parent.alias("k")), "k", name)
            part = part.join(missing.select(F.col("table_name").alias("tabla"), F.col("violations").alias("huerfanos")), "tabla")
        else:
            part = part.withColumn("huerfanos", F.lit(None).cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out

"""Whole refreshes of the star-schema warehouse, and the quarantine of rows that do not fit it.

The refresh materialises each layer once and builds the next layer from the
written files: seven gold tables, then five dimensions, then two facts
partitioned by month.  Writing the layers cuts the lineage (a lost executor
recomputes from the last written layer, not from the raw exports) and stops
the facts from re-running the cleaning.  Everything lands in version folders
and becomes visible through one commit at the end (see
:mod:`molar.sources.publish`), so a stopped refresh leaves the previous one
in place and a rerun with the same ``run_id`` resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.operators import clean, dimensions as D, facts as FA, kpis as K, quality as Q
from molar.operators.quarantine import TOO_LONG, UNREADABLE, split
from molar.plans.clinic import Clinic
from molar.sources.publish import Refresh, read_published
from molar.sources.silver import SILVER_SCHEMAS, SILVER_TABLES, bind_columns, named_export, read_raw, read_silver

GOLD = ["citas_gold", "cobros_gold", "facturas_gold", "presupuestos_gold", "profesionales_gold",
        "tratamientos_gold", "pacientes_gold"]
DIMENSIONS = ["dim_paciente", "dim_profesional", "dim_tratamiento", "dim_tratamiento_fact", "dim_fecha"]
FACTS = ["fact_cobros", "fact_facturacion"]


class AuditFailed(RuntimeError):
    def __init__(self, audit_rows):
        self.audit_rows = audit_rows
        super().__init__("audit violations: " + ", ".join(
            f"{r['table_name']} {r['rule']}={r['violations']}" for r in audit_rows if r["violations"]))


def with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("anio", F.year("fecha")).withColumn("mes", F.month("fecha"))


def key_audits(dims: dict[str, DataFrame], facts: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Primary keys of the five dimensions and the eight fact-to-dimension references."""
    pk = Q.audit_primary_keys([
        ("dim_paciente", "id_paciente_sk", dims["dim_paciente"]),
        ("dim_profesional", "id_profesional_sk", dims["dim_profesional"]),
        ("dim_tratamiento", "id_tratamiento_sk", dims["dim_tratamiento"]),
        ("dim_tratamiento_fact", "id_tratamiento_fact_sk", dims["dim_tratamiento_fact"]),
        ("dim_fecha", "fecha", dims["dim_fecha"])])
    refs = []
    for fname in FACTS:
        fact = facts[fname]
        refs += [(fname, "id_paciente_sk", fact, dims["dim_paciente"], "id_paciente_sk"),
                 (fname, "id_profesional_sk", fact, dims["dim_profesional"], "id_profesional_sk"),
                 (fname, "id_tratamiento_fact_sk", fact, dims["dim_tratamiento_fact"], "id_tratamiento_fact_sk"),
                 (fname, "fecha", fact, dims["dim_fecha"], "fecha")]
    return pk, Q.audit_foreign_keys(refs)


def type_audit(spark: SparkSession, source: str, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    """Per export and typed or parsed column: values that do not fit (one scan per export)."""
    parts = [Q.audit_types(named_export(read_raw(spark, source, t, fmt, sep), t), t, SILVER_SCHEMAS[t],
                           parsers=clean.PARSED_TEXT.get(t))
             for t in SILVER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, source: str, root: str, strict: bool = False,
                    run_id: str | None = None, fmt: str = "parquet",
                    calendar: tuple[dt.date, dt.date] = D.DEFAULT_CALENDAR,
                    sep: str = ",", tables: Mapping[str, DataFrame] | None = None) -> tuple[DataFrame, list]:
    """Refresh the 14 warehouse tables from the exports under ``source``, or from ``tables`` read some other way.

    Returns ``(tables, audit_rows)``: one row per published table with its row
    count, and the key-audit rows, which are also published as the table
    ``auditoria_claves``.  With ``strict`` a value that fails its type
    or parser raises :class:`AuditFailed` before anything is written, and a key
    violation raises it before the commit, so nothing becomes visible.
    """
    if strict:
        type_rows = type_audit(spark, source, fmt, sep).collect()
        if any(r["violations"] for r in type_rows):
            raise AuditFailed(type_rows)
    refresh = Refresh(spark, root, run_id)
    silver = tables or {t: read_silver(spark, source, t, fmt, sep) for t in SILVER_TABLES}
    gold = {
        "citas_gold": clean.clean_appointments(silver["citas_silver"]),
        "cobros_gold": clean.clean_payments(silver["cobros_silver"]),
        "facturas_gold": clean.clean_invoices(silver["facturas_silver"]),
        "presupuestos_gold": clean.clean_quotes(silver["presupuestos_silver"]),
        "profesionales_gold": clean.clean_professionals(silver["profesionales_silver"]),
        "tratamientos_gold": clean.clean_treatments(silver["tratamientos_silver"]),
        "pacientes_gold": clean.clean_patients(silver["pacientes_silver"]),
    }
    written = refresh.write_many(gold)
    dims = {
        "dim_paciente": D.dim_patient(written["pacientes_gold"]),
        "dim_profesional": D.dim_professional(written["profesionales_gold"]),
        "dim_tratamiento": D.dim_treatment(written["tratamientos_gold"]),
        "dim_tratamiento_fact": D.dim_treatment_label(written["facturas_gold"]),
        "dim_fecha": D.dim_calendar(spark, *calendar),
    }
    written.update(refresh.write_many(dims))
    wd = {n: written[n] for n in DIMENSIONS}
    facts = {
        "fact_cobros": FA.fact_payments(written["cobros_gold"], wd["dim_paciente"],
                                        wd["dim_profesional"], wd["dim_tratamiento_fact"]),
        "fact_facturacion": FA.fact_invoices(written["facturas_gold"], wd["dim_paciente"],
                                             wd["dim_profesional"], wd["dim_tratamiento_fact"]),
    }
    by_month = {name: ["anio", "mes"] for name in facts}
    back = refresh.write_many({name: with_month(df) for name, df in facts.items()}, by_month)
    written.update({name: df.drop("anio", "mes") for name, df in back.items()})
    pk, fk = key_audits(wd, {n: written[n] for n in FACTS})
    audit_rows = refresh.write("auditoria_claves", pk.unionByName(fk)).collect()
    if strict and any(r["violations"] for r in audit_rows):
        raise AuditFailed(audit_rows)
    refresh.commit()
    counts = None
    for name in GOLD + DIMENSIONS + FACTS:
        part = written[name].agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), F.col("filas").cast("bigint"))
        counts = part if counts is None else counts.unionByName(part)
    return counts, audit_rows


def filled_values(spark: SparkSession, root: str) -> DataFrame:
    """Per table published from the exports: its rows and its non-NULL values over all columns."""
    out = None
    for name in GOLD + [d for d in DIMENSIONS if d != "dim_fecha"] + FACTS:
        table = read_published(spark, root, name)
        table = table.drop("anio", "mes") if name in FACTS else table
        filled = sum((F.count(c) for c in table.columns), F.lit(0))
        part = table.agg(F.count(F.lit(1)).alias("filas"), filled.alias("valores")).select(F.lit(name).alias("tabla"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def publish_facts_by_month(spark: SparkSession, clinic: Clinic, root: str,
                           run_id: str | None = None) -> DataFrame:
    """Write both facts partitioned by year and month; one row per partition written."""
    refresh = Refresh(spark, root, run_id)
    out = None
    facts = {"fact_cobros": with_month(clinic.fact_payments), "fact_facturacion": with_month(clinic.fact_invoices)}
    written = refresh.write_many(facts, {name: ["anio", "mes"] for name in facts})
    for name, back in written.items():
        part = (back.groupBy("anio", "mes").agg(F.count(F.lit(1)).alias("filas"))
                .select(F.lit(name).alias("tabla"), F.col("anio").cast("int"), F.col("mes").cast("int"),
                        F.col("filas").cast("bigint")))
        out = part if out is None else out.unionByName(part)
    refresh.commit()
    return out


VIEWS = [
    ("vw_facturacion_total", "revenue_total"),
    ("vw_facturacion_mensual", "revenue_monthly"),
    ("vw_ingreso_medio_paciente", "revenue_per_patient"),
    ("vw_ingreso_medio_cita", "average_ticket"),
    ("vw_ventas_tratamiento", "treatment_sales"),
    ("vw_tasa_aceptacion", "quote_acceptance"),
    ("vw_estado_citas", "appointment_status"),
    ("vw_pacientes_nuevos", "new_patients_monthly"),
    ("vw_dias_facturacion", "billing_lag"),
    ("vw_ticket_medio_profesional", "professional_ticket"),
    ("vw_facturacion_profesional", "professional_revenue"),
]


def kpi_frames(clinic: Clinic) -> dict[str, DataFrame]:
    c = clinic
    return {
        "revenue_total": K.revenue_total(c.lines),
        "revenue_monthly": K.revenue_monthly(c.lines, c.start, c.end),
        "revenue_per_patient": K.revenue_per_patient(c.lines, c.patient_keys),
        "average_ticket": K.average_ticket(c.lines),
        "treatment_sales": K.treatment_sales(c.lines),
        "quote_acceptance": K.quote_acceptance(c.quotes),
        "appointment_status": K.appointment_status(c.appointments),
        "new_patients_monthly": K.new_patients_monthly(c.appointments),
        "billing_lag": K.billing_lag(c.invoices),
        "professional_ticket": K.professional_ticket(c.lines, c.staff),
        "professional_revenue": K.professional_revenue(c.lines, c.staff),
    }


def register_kpi_views(clinic: Clinic) -> DataFrame:
    """Register the eleven KPI views as temporary views; one row per view with its row count."""
    frames = kpi_frames(clinic)
    out = None
    for view, query in VIEWS:
        frames[query].createOrReplaceTempView(view)
        part = clinic.spark.table(view).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(view).alias("vista"), F.lit(query).alias("consulta"), F.col("filas").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Write every export as its accepted and its rejected rows; one row per export with their numbers.

    ``<table>_aceptadas`` and ``<table>_rechazadas`` are published together under ``root``.  Values are unchanged;
    rejected rows also carry the columns at fault and why (see :mod:`molar.operators.quarantine`).
    """
    frames = {}
    for t in SILVER_TABLES:
        raw = read_raw(spark, source, t)
        texts = {name for name, kind in raw.dtypes if kind == "string"}
        columns = {name: own for name, own in bind_columns(t, raw.columns).items() if own in texts}
        frames[f"{t}_aceptadas"], frames[f"{t}_rechazadas"] = split(raw, t, columns)
    refresh = Refresh(spark, root)
    written = refresh.write_many(frames)
    refresh.commit()
    out = None
    for t in SILVER_TABLES:
        faults = [F.array_contains("motivos.motivo", why).alias(why) for why in (TOO_LONG, UNREADABLE)]
        rows = written[f"{t}_aceptadas"].select(F.lit(True).alias("aceptada"), *[F.lit(False).alias(w) for w in (TOO_LONG, UNREADABLE)])
        rows = rows.unionByName(written[f"{t}_rechazadas"].select(F.lit(False).alias("aceptada"), *faults))
        part = rows.agg(F.count(F.lit(1)).alias("filas"), F.count_if("aceptada").alias("aceptadas"),
                        F.count_if(~F.col("aceptada")).alias("rechazadas"), F.count_if(TOO_LONG).alias("largas"),
                        F.count_if(UNREADABLE).alias("ilegibles")).select(F.lit(t).alias("tabla"), "*")
        out = part if out is None else out.unionByName(part)
    return out

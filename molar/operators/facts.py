"""Fact tables: payments, invoice lines and the legacy combined ledger.

Key resolution is three left equi-joins on computed keys (padded patient id,
normalised staff name, exact treatment label).  The joins are plain
``join(..., "left")``: adaptive execution turns them into broadcast joins when
a dimension is small at run time and splits a hot patient's partition when a
sort-merge join is kept, so no size is assumed here.

Indicators that only need natural keys use :func:`invoice_lines` and
:func:`payment_lines`, which resolve the same keys without numbering rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.functions.exprs import clean_label, pad_id, plain_amount, staff_key
from molar.operators.dimensions import professional_winners
from molar.operators.keys import with_dense_id

INVOICE_COLUMNS = ["id_factura", "fecha_factura", "fecha_tratamiento", "id_paciente", "nif",
                   "localidad", "cp", "tratamiento", "dias_hasta_facturacion", "profesional",
                   "metodo_pago", "importe", "importe_iva"]
PAYMENT_COLUMNS = ["id_cobro", "fecha_cobro", "fecha_tratamiento", "id_paciente", "tratamiento",
                   "metodo_de_pago", "facturado", "pago_completo", "pago_pendiente",
                   "profesional", "total_cobro"]
#: Natural keys of both facts.
KEYS = ["id_paciente", "profesional", "tratamiento"]


def _fact_order(date_col: str, columns: list[str]) -> list:
    return [F.col(date_col)] + [F.col(c) for c in columns if c != date_col]


def _resolve(lines: DataFrame, dim_patient: DataFrame, dim_professional: DataFrame,
             dim_label: DataFrame) -> DataFrame:
    patients = dim_patient.select(F.col("nombre_paciente").alias("__pid"), "id_paciente_sk")
    if "staff_key" in dim_professional.columns:
        staff = dim_professional.select(F.col("staff_key").alias("__staff"), "id_profesional_sk")
    else:
        staff = dim_professional.select(F.lower("nombre_completo").alias("__staff"), "id_profesional_sk")
    labels = dim_label.where(F.col("tratamiento_raw").isNotNull()).select(
        F.col("tratamiento_raw").alias("__label"), "id_tratamiento_fact_sk")
    return (lines
            .withColumn("__pid", pad_id("id_paciente"))
            .withColumn("__staff", staff_key("profesional"))
            .join(patients, "__pid", "left")
            .join(staff, "__staff", "left")
            .join(labels, F.col("tratamiento") == F.col("__label"), "left"))


def fact_payments(payments: DataFrame, dim_patient: DataFrame, dim_professional: DataFrame,
                  dim_label: DataFrame) -> DataFrame:
    """Positive payments with resolved keys, numbered by date then every gold column.

    ``dim_professional`` is the staff dimension, or any table of
    ``(staff_key, id_profesional_sk)`` such as :func:`staff_surrogates`.
    """
    positive = payments.where(F.col("total_cobro") > 0)
    numbered = with_dense_id(positive, "id_fact", _fact_order("fecha_cobro", PAYMENT_COLUMNS),
                             [*KEYS, "fecha_cobro", "total_cobro", "metodo_de_pago"])
    resolved = _resolve(numbered, dim_patient, dim_professional, dim_label)
    return resolved.select("id_fact", "id_paciente_sk", "id_profesional_sk", "id_tratamiento_fact_sk",
                           F.col("fecha_cobro").alias("fecha"), F.col("total_cobro").alias("ingreso"),
                           "metodo_de_pago")


def fact_invoices(invoices: DataFrame, dim_patient: DataFrame, dim_professional: DataFrame,
                  dim_label: DataFrame) -> DataFrame:
    """Every invoice line with resolved keys, numbered by date then every gold column."""
    numbered = with_dense_id(invoices, "id_fact", _fact_order("fecha_factura", INVOICE_COLUMNS),
                             [*KEYS, "fecha_factura", "importe", "importe_iva", "metodo_pago"])
    resolved = _resolve(numbered, dim_patient, dim_professional, dim_label)
    return resolved.select("id_fact", "id_paciente_sk", "id_profesional_sk", "id_tratamiento_fact_sk",
                           F.col("fecha_factura").alias("fecha"), F.col("importe").alias("ingreso"),
                           "importe_iva", "metodo_pago")


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """Invoice lines with natural keys for indicators: no row numbers, no joins.

    ``paciente`` is the padded patient id (existence in the patient dimension
    is checked after aggregating), ``staff_key`` the normalised staff name and
    ``tratamiento_limpio`` the clean name (NULL for a NULL label, which matches
    no label row).
    """
    return invoices.select(
        F.col("fecha_factura").alias("fecha"), F.col("importe").alias("ingreso"), "importe_iva",
        "metodo_pago", pad_id("id_paciente").alias("paciente"),
        staff_key("profesional").alias("staff_key"), "tratamiento",
        clean_label("tratamiento").alias("tratamiento_limpio"))


def payment_lines(payments: DataFrame) -> DataFrame:
    """Positive payments with natural keys (see :func:`invoice_lines`)."""
    return payments.where(F.col("total_cobro") > 0).select(
        F.col("fecha_cobro").alias("fecha"), F.col("total_cobro").alias("ingreso"),
        "metodo_de_pago", pad_id("id_paciente").alias("paciente"),
        staff_key("profesional").alias("staff_key"), "tratamiento")


def staff_lookup(professionals_gold: DataFrame) -> DataFrame:
    """Staff join key -> ``nombre_completo`` (one row per key)."""
    return professional_winners(professionals_gold).select(
        F.lower("nombre_completo").alias("staff_key"), "nombre_completo")


def fact_ledger(invoices: DataFrame, payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Invoices, payments and quotes in one ledger tagged by ``tipo_registro``.

    Each kind keeps its own measures; the other kinds' measures are 0 and
    their references NULL.  Rows without an event date are left out.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")
    inv = invoices.where(F.col("fecha_factura").isNotNull()).select(
        F.col("fecha_factura").alias("fecha_evento"), pad_id("id_paciente").alias("id_paciente"),
        F.col("tratamiento").alias("id_tratamiento"), F.col("profesional").alias("id_profesional"),
        F.col("id_factura").alias("id_factura_ref"), F.col("importe").alias("importe_facturado"),
        F.col("importe_iva").alias("iva_facturado"), null_l.alias("id_cobro_ref"),
        zero.alias("importe_cobrado"), zero.alias("pago_pendiente_actual"), "metodo_pago",
        null_l.alias("id_presupuesto_ref"), zero.alias("monto_presupuestado"),
        null_s.alias("estado_presupuesto"), null_s.alias("es_enviado"),
        F.lit("Factura").alias("tipo_registro"))
    pay = payments.where(F.col("fecha_cobro").isNotNull()).select(
        F.col("fecha_cobro").alias("fecha_evento"), pad_id("id_paciente").alias("id_paciente"),
        F.col("tratamiento").alias("id_tratamiento"), F.col("profesional").alias("id_profesional"),
        null_s.alias("id_factura_ref"), zero.alias("importe_facturado"), zero.alias("iva_facturado"),
        F.col("id_cobro").alias("id_cobro_ref"), F.col("total_cobro").alias("importe_cobrado"),
        plain_amount("pago_pendiente").alias("pago_pendiente_actual"),
        F.col("metodo_de_pago").alias("metodo_pago"),
        null_l.alias("id_presupuesto_ref"), zero.alias("monto_presupuestado"),
        null_s.alias("estado_presupuesto"), null_s.alias("es_enviado"),
        F.lit("Cobro").alias("tipo_registro"))
    quo = quotes.where(F.col("fecha_presupuesto").isNotNull()).select(
        F.col("fecha_presupuesto").alias("fecha_evento"), pad_id("id_paciente").alias("id_paciente"),
        null_s.alias("id_tratamiento"), null_s.alias("id_profesional"),
        null_s.alias("id_factura_ref"), zero.alias("importe_facturado"), zero.alias("iva_facturado"),
        null_l.alias("id_cobro_ref"), zero.alias("importe_cobrado"), zero.alias("pago_pendiente_actual"),
        null_s.alias("metodo_pago"), F.col("id_presupuesto").alias("id_presupuesto_ref"),
        F.col("importe_presupuesto").alias("monto_presupuestado"),
        F.col("estado").alias("estado_presupuesto"), F.col("enviado").alias("es_enviado"),
        F.lit("Presupuesto").alias("tipo_registro"))
    ledger = inv.unionByName(pay).unionByName(quo)
    return with_dense_id(ledger, "id_hecho")


def key_misses(payments: DataFrame, invoices: DataFrame, patient_keys: DataFrame,
               staff: DataFrame) -> DataFrame:
    """Per fact and key column: fact rows and rows whose key does not resolve.

    Resolution is checked on natural keys (padded id, staff key, exact label),
    which is exactly when the surrogate key of the fact is NULL.  Each fact is
    aggregated by its three keys first, so the joins see distinct key triples.
    """
    labels = (invoices.where(F.col("tratamiento").isNotNull()).select("tratamiento").distinct()
              .withColumn("__lab", F.lit(1)))
    known = patient_keys.select(F.col("nombre_paciente").alias("__pid"), F.lit(1).alias("__pat"))
    staff_k = staff.select(F.col("staff_key").alias("__staff"), F.lit(1).alias("__stf"))
    keys = ["id_paciente_sk", "id_profesional_sk", "id_tratamiento_fact_sk"]
    parts = []
    for name, rows in (("fact_cobros", payments.where(F.col("total_cobro") > 0)), ("fact_facturacion", invoices)):
        triples = (rows.groupBy(pad_id("id_paciente").alias("__pid"), staff_key("profesional").alias("__staff"),
                                "tratamiento").agg(F.count(F.lit(1)).alias("__n")))
        resolved = (triples.join(known, "__pid", "left").join(staff_k, "__staff", "left")
                    .join(labels, "tratamiento", "left"))
        agg = resolved.agg(F.sum("__n").alias("rows"),
                           F.sum(F.when(F.col("__pat").isNull(), F.col("__n"))).alias(keys[0]),
                           F.sum(F.when(F.col("__stf").isNull(), F.col("__n"))).alias(keys[1]),
                           F.sum(F.when(F.col("__lab").isNull(), F.col("__n"))).alias(keys[2]))
        stack = ", ".join(f"'{k}', `{k}`" for k in keys)
        parts.append(agg.selectExpr(f"'{name}' as table_name", "rows",
                                    f"stack({len(keys)}, {stack}) as (key_column, misses)"))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "key_column", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("misses", F.lit(0)).cast("bigint").alias("misses"))

"""Silver -> gold: typed, normalised rows, one cleaning function per export.

Each function is a single projection (plus a filter where the rule drops
rows), so Spark fuses it into the scan's code-generated stage.  Row ids are
only added when asked for, since most indicators never read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.functions.exprs import (MONEY, col, day_first_date, is_blank, iso_or_day_first_date,
                                   pad_id, plain_amount, spanish_amount)
from molar.operators.keys import with_dense_id


def _age(c) -> F.Column:
    return F.trim(c).try_cast("int")


def _quote_id(c) -> F.Column:
    return col(c).try_cast("bigint")


# The text columns each export's cleaning parses, with the parser it applies.
# The type audit counts the values these parsers turn into NULL.
PARSED_TEXT = {
    "citas_silver": {"cita": iso_or_day_first_date},
    "cobros_silver": {"fecha_cobro": day_first_date, "fecha_tratamiento": day_first_date,
                      "pago_pendiente": plain_amount, "total_cobro": plain_amount},
    "facturas_silver": {"fecha_factura": day_first_date, "fecha_tratamiento": day_first_date},
    "pacientes_silver": {"fecha_nacimiento": day_first_date, "edad": _age, "fecha_alta": day_first_date},
    "presupuestos_silver": {"id_presupuesto": _quote_id, "fecha_inicio": day_first_date,
                            "vencimiento": day_first_date, "cobro_total": spanish_amount,
                            "cobro_total_iva": spanish_amount},
    "tratamientos_silver": {"fecha_inicio": day_first_date, "fecha_fin": day_first_date},
}


def clean_appointments(citas: DataFrame, with_id: bool = True) -> DataFrame:
    """Appointments: ISO-or-day-first date, lowercased staff, notes renamed.

    Status and patient stay exactly as exported.  ``id_cita`` numbers the rows
    1..n in the order of their columns.
    """
    gold = citas.select(
        iso_or_day_first_date("cita").alias("fecha_cita"),
        "hora_inicio", "hora_fin", "duracion_cita", "estado", "paciente", "telefono",
        F.lower("profesional").alias("profesional"), "gabinete", "tratamiento", "tipo_de_cita",
        F.col("observaciones").alias("observacion"))
    if not with_id:
        return gold
    return with_dense_id(gold, "id_cita")


def clean_payments(cobros: DataFrame) -> DataFrame:
    """Payments with a total: day-first dates, plain-number amount, lowercased staff."""
    return cobros.where(F.col("total_cobro").isNotNull()).select(
        F.col("id_cobro").cast("bigint").alias("id_cobro"),
        day_first_date("fecha_cobro").alias("fecha_cobro"),
        day_first_date("fecha_tratamiento").alias("fecha_tratamiento"),
        F.col("id_paciente").cast("bigint").alias("id_paciente"),
        "tratamiento", "metodo_de_pago", "facturado", "pago_completo", "pago_pendiente",
        F.lower("profesional").alias("profesional"),
        plain_amount("total_cobro").alias("total_cobro"))


def clean_invoices(facturas: DataFrame) -> DataFrame:
    """Invoice lines: day-first dates, renamed method, lowercased staff; lag kept as exported."""
    return facturas.select(
        "id_factura",
        day_first_date("fecha_factura").alias("fecha_factura"),
        day_first_date("fecha_tratamiento").alias("fecha_tratamiento"),
        F.col("id_paciente").cast("bigint").alias("id_paciente"),
        "nif", "localidad", F.col("cp").cast("int").alias("cp"), "tratamiento",
        F.col("dias_hasta_facturacion").cast("int").alias("dias_hasta_facturacion"),
        F.lower("profesional").alias("profesional"),
        F.col("metodo_de_pago").alias("metodo_pago"),
        F.col("importe").cast(MONEY).alias("importe"),
        F.col("importe_iva").cast(MONEY).alias("importe_iva"))


def clean_quotes(presupuestos: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quotes with an id: integer id, lowercased English status, Spanish-format amounts.

    ``keep`` names raw columns to carry along unchanged (the ledger keeps ``enviado``).
    """
    q = presupuestos
    return q.where(F.col("id_presupuesto").isNotNull() & (F.col("id_presupuesto") != "")).select(
        _quote_id("id_presupuesto").alias("id_presupuesto"),
        F.col("nombre_presupuesto").cast("string").alias("nombre_presupuesto"),
        "id_paciente",
        F.lower("estado_presupuesto").alias("estado"),
        F.col("motivo_del_rechazo").alias("motivo"),
        day_first_date("fecha_inicio").alias("fecha_presupuesto"),
        day_first_date("vencimiento").alias("fecha_vencimiento"),
        spanish_amount("cobro_total").alias("importe_presupuesto"),
        spanish_amount("cobro_total_iva").alias("importe_presupuesto_iva"), *keep)


def clean_professionals(profesionales: DataFrame) -> DataFrame:
    """Staff rows numbered 1..n by untrimmed name (byte order), names and specialities trimmed."""
    # Rows with the same untrimmed name may take either number; the speciality
    # breaks the tie so that reruns number them the same way.
    order = [F.col("nombre_profesional"), F.col("especialidad")]
    numbered = with_dense_id(profesionales.select("nombre_profesional", "especialidad"),
                             "id_profesional", order=order)
    return numbered.select(
        "id_profesional",
        F.trim("nombre_profesional").alias("nombre_profesional"),
        F.trim("especialidad").alias("especialidad"))


def clean_treatments(tratamientos: DataFrame) -> DataFrame:
    """Treatment plans: day-first start and end, lowercased staff and status."""
    return tratamientos.select(
        "id_tratamiento", "id_paciente", "dientes", "nro_dientes",
        day_first_date("fecha_inicio").alias("fecha_inicio"),
        day_first_date("fecha_fin").alias("fecha_fin"),
        F.lower("profesional").alias("profesional"),
        F.lower("estado_tratamiento").alias("estado_tratamiento"))


def clean_patients(pacientes: DataFrame) -> DataFrame:
    """Patients with an id: padded id, integer age, trimmed and case-normalised text."""
    return pacientes.where(~is_blank("id_paciente")).select(
        pad_id("id_paciente").alias("id_paciente"),
        day_first_date("fecha_nacimiento").alias("fecha_nacimiento"),
        _age("edad").alias("edad"),
        F.trim("calle").alias("calle"),
        F.upper(F.trim("localidad")).alias("localidad"),
        "cp", "pais", "movil",
        F.lower(F.trim("sexo")).alias("sexo"),
        day_first_date("fecha_alta").alias("fecha_alta"))


def anonymize(df: DataFrame, columns=("nif", "calle", "movil", "fecha_nacimiento",
                                      "telefono", "nombre")) -> DataFrame:
    """Drop identifying columns (tax id, street, phone, birth date, names) that are present."""
    return df.drop(*[c for c in columns if c in df.columns])

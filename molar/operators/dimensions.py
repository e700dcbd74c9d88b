"""Dimensions of the star schema and the insert-if-absent merges of the legacy model.

Grouped dimensions use plain ``groupBy`` aggregates (partial aggregation runs
before the shuffle, so a patient id repeated many times costs one row per
task).  Surrogate keys come from :func:`molar.operators.keys.with_dense_id`.
Merges never rewrite existing rows: new keys are found with a ``left_anti``
join and appended, which makes a rerun with the same input a no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.functions.exprs import is_blank, month_name, pad_id, weekday_name
from molar.operators.keys import with_dense_id

DEFAULT_CALENDAR = (dt.date(2026, 1, 1), dt.date(2027, 12, 31))


def dim_patient(patients: DataFrame) -> DataFrame:
    """One row per padded id; each attribute is its own maximum over the id's rows."""
    grouped = patients.groupBy(F.col("id_paciente").alias("nombre_paciente")).agg(
        F.max("movil").alias("telefono"), F.max("edad").alias("edad"),
        F.max("sexo").alias("sexo"), F.max("localidad").alias("localidad"),
        F.max("fecha_nacimiento").alias("fecha_nacimiento"),
        F.max("fecha_alta").alias("fecha_alta"))
    return with_dense_id(grouped, "id_paciente_sk", order=[F.col("nombre_paciente")])


def patient_keys(patients: DataFrame) -> DataFrame:
    """Distinct padded patient ids known to the patient dimension (no surrogate key)."""
    return patients.select(F.col("id_paciente").alias("nombre_paciente")).distinct()


def professional_winners(professionals: DataFrame) -> DataFrame:
    """One staff row per lowercased trimmed name: the lowest ``id_profesional`` wins."""
    winner = F.min(F.struct("id_profesional", "nombre_profesional", "especialidad"))
    return (professionals.groupBy(F.lower(F.trim("nombre_profesional")).alias("staff_key"))
            .agg(winner.alias("w"))
            .select("staff_key", F.col("w.id_profesional").alias("id_profesional"),
                    F.trim("w.nombre_profesional").alias("nombre_completo"),
                    F.trim("w.especialidad").alias("tipo_profesional")))


def staff_surrogates(professionals_silver: DataFrame) -> DataFrame:
    """Staff join key -> ``id_profesional_sk`` straight from the export.

    Staff rows are numbered by (untrimmed name, speciality) and the lowest
    number of each group wins, so the winners in that same order are the
    dimension's key order: one numbering instead of two.
    """
    winners = (professionals_silver
               .groupBy(F.lower(F.trim("nombre_profesional")).alias("staff_key"))
               .agg(F.min(F.struct("nombre_profesional", "especialidad")).alias("w"))
               .select("staff_key", F.col("w.nombre_profesional").alias("n"), F.col("w.especialidad").alias("e")))
    numbered = with_dense_id(winners, "id_profesional_sk",
                             order=[F.col("n"), F.col("e")])
    return numbered.select("staff_key", "id_profesional_sk")


def dim_professional(professionals: DataFrame) -> DataFrame:
    """Distinct staff (by lowercased trimmed name) with a dense key in ``id_profesional`` order."""
    winners = professional_winners(professionals).drop("staff_key")
    return with_dense_id(winners, "id_profesional_sk", order=[F.col("id_profesional")])


def dim_treatment(treatments: DataFrame) -> DataFrame:
    """One row per treatment code (text, NULL a group) with text maxima of its attributes."""
    grouped = treatments.groupBy("id_tratamiento").agg(
        F.max("dientes").alias("tipo_dientes"), F.max("nro_dientes").alias("numero_dientes"),
        F.max(F.lower("estado_tratamiento")).alias("estado_tratamiento"))
    return with_dense_id(grouped, "id_tratamiento_sk",
                         order=[F.col("id_tratamiento")])


def treatment_labels(invoices: DataFrame) -> DataFrame:
    """Distinct invoiced labels (NULL included) with their clean names, no key."""
    from molar.functions.exprs import clean_label
    return (invoices.select(F.col("tratamiento").alias("tratamiento_raw")).distinct()
            .select("tratamiento_raw", clean_label("tratamiento_raw").alias("tratamiento_limpio")))


def dim_treatment_label(invoices: DataFrame) -> DataFrame:
    """Distinct invoiced labels with clean name and a dense key in byte order, NULL last."""
    return with_dense_id(treatment_labels(invoices), "id_tratamiento_fact_sk",
                         order=[F.col("tratamiento_raw")])


def _calendar_columns(fecha) -> list:
    return [F.year(fecha).alias("anio"), F.quarter(fecha).alias("trimestre"),
            F.month(fecha).alias("mes"), F.dayofmonth(fecha).alias("dia"),
            month_name(F.month(fecha)).alias("nombre_mes"),
            weekday_name(fecha).alias("nombre_dia"), F.weekofyear(fecha).alias("semana")]


def dim_calendar(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0],
                 end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive with Spanish month and weekday names.

    Generated with ``spark.range`` so the days are spread over tasks; the size
    is fixed by the bounds, not by the data.
    """
    days = (end - start).days + 1
    fecha = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(max(days, 0)).select(fecha.alias("fecha"))
            .select("fecha", *_calendar_columns(F.col("fecha"))))


def observed_dates(treatments: DataFrame, invoices: DataFrame, payments: DataFrame,
                   quotes: DataFrame) -> DataFrame:
    """Distinct non-NULL event dates of the four sources."""
    dates = (treatments.select(F.col("fecha_inicio").alias("fecha"))
             .unionByName(invoices.select(F.col("fecha_factura").alias("fecha")))
             .unionByName(payments.select(F.col("fecha_cobro").alias("fecha")))
             .unionByName(quotes.select(F.col("fecha_presupuesto").alias("fecha"))))
    return dates.where(F.col("fecha").isNotNull()).distinct()


def dim_observed_dates(treatments: DataFrame, invoices: DataFrame, payments: DataFrame,
                       quotes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows for the dates that occur, inserting only dates not yet present."""
    fecha = F.col("fecha")
    new = observed_dates(treatments, invoices, payments, quotes)
    if existing is not None:
        new = new.join(existing.select("fecha"), "fecha", "left_anti")
    rows = new.select(
        "fecha", F.dayofmonth(fecha).alias("dia"), F.weekofyear(fecha).alias("semana"),
        F.month(fecha).alias("mes"), F.year(fecha).alias("anio"),
        F.quarter(fecha).alias("trimestre"), F.ceil(F.month(fecha) / 4).cast("int").alias("cuatrimestre"),
        weekday_name(fecha).alias("dia_semana_texto"), month_name(F.month(fecha)).alias("mes_texto"))
    return rows if existing is None else existing.unionByName(rows, allowMissingColumns=True)


def _insert_absent(existing: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """``existing`` and the rows of ``new`` whose key it lacks; columns that only ``existing`` has are NULL in them."""
    if existing is None:
        return new
    return existing.unionByName(new.join(existing.select(key), key, "left_anti"), allowMissingColumns=True)


def merge_patients(invoices_silver: DataFrame, quotes_silver: DataFrame,
                   existing: DataFrame | None = None) -> DataFrame:
    """Legacy patient dimension: invoice patients (with tax id and address), then quote-only ids."""
    inv_id = pad_id("id_paciente")
    from_invoices = (invoices_silver.where(~is_blank(F.col("id_paciente").cast("string")))
                     .groupBy(inv_id.alias("id_paciente"))
                     .agg(F.min(F.struct(F.col("nif").cast("string").alias("nif"),
                                         F.col("localidad").cast("string").alias("localidad"),
                                         F.col("cp").cast("string").alias("cp"),
                                         F.col("pais").cast("string").alias("pais"))).alias("r"))
                     .select("id_paciente", "r.nif", "r.localidad", "r.cp", "r.pais"))
    target = _insert_absent(existing, from_invoices, "id_paciente")
    from_quotes = (quotes_silver.where(~is_blank("id_paciente"))
                   .select(pad_id("id_paciente").alias("id_paciente")).distinct()
                   .select("id_paciente", *[F.lit(None).cast("string").alias(c)
                                            for c in ("nif", "localidad", "cp", "pais")]))
    return _insert_absent(target, from_quotes, "id_paciente")


def label_code(label: str) -> Column:
    """The trimmed code in front of a treatment label's first ' - ', NULL without one."""
    pos = F.locate(" - ", F.col(label))
    return F.when(pos > 0, F.trim(F.substring(label, F.lit(1), pos - 1)))


def label_codes(invoices: DataFrame) -> DataFrame:
    """Invoice labels split at their first ' - ' into trimmed (code, name) pairs."""
    return (invoices.where(F.locate(" - ", F.col("tratamiento")) > 0)
            .select(label_code("tratamiento").alias("id_tratamiento"),
                    F.trim(F.expr("substring(tratamiento, locate(' - ', tratamiento) + 3)"))
                    .alias("nombre_tratamiento")))


def merge_treatments(treatments_silver: DataFrame, invoices_silver: DataFrame,
                     existing: DataFrame | None = None) -> DataFrame:
    """Legacy treatment dimension: codes of treatment plans named by invoice labels, then other invoice codes."""
    names = (label_codes(invoices_silver).groupBy("id_tratamiento")
             .agg(F.min("nombre_tratamiento").alias("nombre_tratamiento")))
    plan_codes = (treatments_silver.where(F.col("id_tratamiento").isNotNull())
                  .select("id_tratamiento").distinct().join(names, "id_tratamiento", "inner"))
    target = _insert_absent(existing, plan_codes, "id_tratamiento")
    return _insert_absent(target, names, "id_tratamiento")


def merge_professionals(professionals_silver: DataFrame, sources: list[DataFrame],
                        existing: DataFrame | None = None) -> DataFrame:
    """Legacy staff dimension: listed staff, then every raw staff text seen in the sources."""
    listed = (professionals_silver
              .groupBy(F.trim("nombre_profesional").alias("id_profesional"))
              .agg(F.min(F.trim("especialidad")).alias("especialidad"))
              .select("id_profesional", F.col("id_profesional").alias("nombre_profesional"),
                      "especialidad"))
    target = _insert_absent(existing, listed, "id_profesional")
    seen = None
    for src in sources:
        names = src.select(F.col("profesional").alias("id_profesional"))
        seen = names if seen is None else seen.unionByName(names)
    seen = (seen.where(F.col("id_profesional").isNotNull()).distinct()
            .select("id_profesional", F.lit(None).cast("string").alias("nombre_profesional"),
                    F.lit(None).cast("string").alias("especialidad")))
    return _insert_absent(target, seen, "id_profesional")


def merge_appointments(appointments: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Legacy appointment dimension: appointments not there yet get the next unused ids.

    ``appointments`` are cleaned rows without ids.  ``huella``, a digest of all their columns and a copy number for
    repeated rows, tells which ones are there already.  So ids never change, whatever rows a later export adds and in
    whatever order.
    """
    digest = F.sha2(F.to_json(F.struct(*appointments.columns), {"ignoreNullFields": "false"}), 256)
    named = {"id_paciente": "paciente", "id_profesional": "profesional", "id_tratamiento": "tratamiento",
             "fecha_cita": "fecha_cita", "estado_cita": "estado"}
    # Equal digests mean equal rows, so the columns that only the digest holds are not shuffled.
    # Counting repeated rows needs no window, so a row repeated very often stays one row per task.
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies")))
    new = (appointments.select(*[F.col(c).alias(n) for n, c in named.items()], digest.alias("__digest"))
           .groupBy(*named, "__digest").agg(F.count(F.lit(1)).alias("__copies")).withColumn("__copy", copy)
           .select(*named, F.concat_ws("-", "__digest", "__copy").alias("huella")))
    last = 0
    if existing is not None:
        new = new.join(existing.select("huella"), "huella", "left_anti")
        last = existing.agg(F.max(F.col("id_cita").cast("bigint"))).first()[0] or 0
    new = with_dense_id(new, "id_cita", order=[F.col("huella")])
    new = new.withColumn("id_cita", (F.col("id_cita") + last).cast("string"))
    return new if existing is None else existing.unionByName(new, allowMissingColumns=True)

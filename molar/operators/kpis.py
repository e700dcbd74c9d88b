"""Business indicators over invoice lines, payments, quotes and appointments.

Plans follow one shape: project the few columns an indicator reads, filter,
aggregate (Spark runs a partial aggregate before the shuffle, so a hot
patient or a busy day costs one row per task), and only then join the small
aggregated result to a dimension.  Calendar joins with fixed bounds are
written as range filters, and clean treatment names are computed from the
label itself, so most indicators need no join at all.  Windows without a
partition run only over aggregated rows (months, statuses, treatment names,
age bands), never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molar.functions.exprs import (TOTAL, WEEKDAY_NAMES, appointment_outcome, exact_mean, mean2,
                                   month_name, pad_id, pct, staff_key)
from molar.operators.dimensions import DEFAULT_CALENDAR



def _all() -> Window:
    """The single window over all rows of an aggregated table."""
    return Window.partitionBy()


def _in_calendar(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return lines.where(F.col("fecha").between(F.lit(start), F.lit(end)))


def _month_cols(date_col: str = "fecha") -> list:
    return [F.year(date_col).alias("anio"), F.month(date_col).alias("mes")]


def _sum_money(c: str = "ingreso") -> F.Column:
    return F.sum(c).cast(TOTAL)


def with_scalars(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row ``scalars`` table to every row of a small ``rows`` table.

    Written as a union plus an unpartitioned window instead of a cross join;
    ``rows`` must be an aggregated table (months, bands), not fact rows.
    """
    marker = "__scalar_row"
    names = scalars.columns
    both = (rows.withColumn(marker, F.lit(False))
            .unionByName(scalars.withColumn(marker, F.lit(True)), allowMissingColumns=True))
    filled = both.select(*[F.col(c) for c in rows.columns],
                         *[F.max(c).over(_all()).alias(c) for c in names], marker)
    return filled.where(~F.col(marker)).drop(marker)


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into a single row (no cross join)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols += p.columns
    return union.agg(*[F.max(c).alias(c) for c in cols])


# ---------------------------------------------------------------- revenue over time

def revenue_total(lines: DataFrame) -> DataFrame:
    """Exact sum of every invoice line's amount (NULL when no line has one)."""
    return lines.agg(_sum_money().alias("facturacion_total"))


def revenue_monthly(lines: DataFrame, start: dt.date = DEFAULT_CALENDAR[0],
                    end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Revenue per calendar month inside the calendar bounds, with the Spanish month name."""
    monthly = (_in_calendar(lines, start, end).groupBy(*_month_cols())
               .agg(_sum_money().alias("facturacion")))
    return (monthly.select("anio", "mes", month_name(F.col("mes")).alias("nombre_mes"), "facturacion")
            .orderBy("anio", "mes"))


def revenue_by_month(lines: DataFrame, start: dt.date = DEFAULT_CALENDAR[0],
                     end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    return revenue_monthly(lines, start, end).drop("nombre_mes").orderBy("anio", "mes")


def best_months(lines: DataFrame, start: dt.date = DEFAULT_CALENDAR[0],
                end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Months by revenue, highest first (NULL revenue first), numbered from 1."""
    order = [F.col("facturacion").desc_nulls_first(), F.col("anio"), F.col("mes")]
    months = revenue_by_month(lines, start, end)
    return (months.withColumn("posicion", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .orderBy("posicion"))


def _month_spine(first: F.Column, last: F.Column) -> F.Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def revenue_growth(lines: DataFrame, start: dt.date = DEFAULT_CALENDAR[0],
                   end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Month-on-month change over a gap-free month spine (gaps count as 0) and a peak flag."""
    monthly = (_in_calendar(lines, start, end)
               .groupBy(F.trunc("fecha", "month").alias("m"))
               .agg(_sum_money().alias("facturacion")))
    spine = (monthly.agg(F.min("m").alias("a"), F.max("m").alias("b"))
             .where(F.col("a").isNotNull()).select(_month_spine(F.col("a"), F.col("b")).alias("m")))
    filled = (spine.join(monthly, "m", "left")
              .select("m", F.coalesce("facturacion", F.lit(0).cast(TOTAL)).alias("facturacion")))
    w = Window.orderBy("m")
    prev = F.lag("facturacion").over(w)
    out = filled.select(
        F.year("m").alias("anio"), F.month("m").alias("mes"), "facturacion",
        (F.col("facturacion") - prev).cast(TOTAL).alias("cambio"),
        F.when(prev != 0, pct(F.col("facturacion") - prev, prev)).alias("pct_cambio"),
        (F.col("facturacion") == F.max("facturacion").over(_all())).alias("es_pico"))
    return out.orderBy("anio", "mes")


def revenue_by_term(lines: DataFrame) -> DataFrame:
    """Revenue per year and four-month period, any date, no calendar limit."""
    return (lines.where(F.col("fecha").isNotNull())
            .groupBy(F.year("fecha").alias("anio"),
                     F.ceil(F.month("fecha") / 4).cast("int").alias("cuatrimestre"))
            .agg(_sum_money().alias("facturacion")).orderBy("anio", "cuatrimestre"))


# ---------------------------------------------------------------- patients

def _patient_totals(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Per known patient: exact total, line count and non-NULL amount count (aggregate first)."""
    per_patient = lines.groupBy("paciente").agg(
        _sum_money().alias("total"), F.count(F.lit(1)).alias("lineas"),
        F.count("ingreso").alias("con_importe"))
    return per_patient.join(patients.select(F.col("nombre_paciente").alias("paciente")),
                            "paciente", "inner")


def revenue_per_patient(lines: DataFrame, patients: DataFrame) -> DataFrame:
    t = _patient_totals(lines, patients)
    return (t.select(F.col("paciente").alias("nombre_paciente"), F.col("total").alias("total_ingresos"),
                     F.col("lineas").alias("num_cobros"),
                     exact_mean(F.col("total"), F.col("con_importe")).alias("ingreso_medio"))
            .orderBy(F.col("total_ingresos").desc_nulls_first(), "nombre_paciente"))


def top_patients(lines: DataFrame, patients: DataFrame, n: int = 5) -> DataFrame:
    t = _patient_totals(lines, patients)
    return (t.select(F.col("paciente").alias("nombre_paciente"), F.col("total").alias("total_gastado"),
                     F.col("lineas").alias("num_cobros"))
            .orderBy(F.col("total_gastado").desc_nulls_first(), "nombre_paciente").limit(n))


def recurring_patients(lines: DataFrame, patients: DataFrame, n: int = 5) -> DataFrame:
    """Patients with the most invoice lines (every line is its own fact id)."""
    t = _patient_totals(lines, patients)
    return (t.select(F.col("paciente").alias("nombre_paciente"), F.col("lineas").alias("num_cobros"),
                     F.col("total").alias("total_cobrado"))
            .orderBy(F.col("num_cobros").desc(), "nombre_paciente").limit(n))


def patient_value_ranking(lines: DataFrame, patients: DataFrame) -> DataFrame:
    t = _patient_totals(lines, patients)
    return (t.select(F.col("paciente").alias("nombre_paciente"), F.col("lineas").alias("num_cobros"),
                     F.col("total").alias("total_gastado"),
                     exact_mean(F.col("total"), F.col("con_importe")).alias("ingreso_medio"))
            .orderBy(F.col("total_gastado").desc_nulls_first(), "nombre_paciente"))


def patient_balance(lines: DataFrame, payments: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient id: money invoiced, money collected (net of refunds) and what remains.

    ``lines`` are invoice lines and ``payments`` gold payments, both keyed by
    the padded patient id.  Every id seen in either appears once (lines
    without an id form one NULL row); ``registrado`` tells whether the id is in
    the patient dimension.  Each side is aggregated per patient before the
    join, so the collective account is a single row on each side.
    """
    invoiced = lines.groupBy("paciente").agg(_sum_money().alias("facturado"))
    collected = (payments.groupBy(pad_id("id_paciente").alias("paciente"))
                 .agg(F.sum("total_cobro").cast(TOTAL).alias("cobrado")))
    known = patients.select(F.col("nombre_paciente").alias("paciente"), F.lit(True).alias("__known"))
    both = invoiced.join(collected, invoiced["paciente"].eqNullSafe(collected["paciente"]), "full_outer").select(
        F.coalesce(invoiced["paciente"], collected["paciente"]).alias("paciente"),
        F.coalesce("facturado", F.lit(0).cast(TOTAL)).alias("facturado"),
        F.coalesce("cobrado", F.lit(0).cast(TOTAL)).alias("cobrado"))
    return (both.join(known, "paciente", "left")
            .select("paciente", F.col("__known").isNotNull().alias("registrado"), "facturado", "cobrado",
                    (F.col("facturado") - F.col("cobrado")).cast(TOTAL).alias("pendiente"))
            .orderBy(F.col("pendiente").desc(), F.col("paciente").asc_nulls_last()))


def active_patients_monthly(lines: DataFrame, patients: DataFrame,
                            start: dt.date = DEFAULT_CALENDAR[0],
                            end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Distinct known patients invoiced per calendar month (0 when no line has a known patient)."""
    pm = _in_calendar(lines, start, end).select(*_month_cols(), "paciente").distinct()
    known = patients.select(F.col("nombre_paciente").alias("paciente"), F.lit(1).alias("__known"))
    return (pm.join(known, "paciente", "left").groupBy("anio", "mes")
            .agg(F.count("__known").alias("nuevos_pacientes")).orderBy("anio", "mes"))


def patient_age_bands(lines: DataFrame, dim: DataFrame, edges=(30, 35)) -> DataFrame:
    """Patients, share, revenue and mean ticket per age band (plus ``unknown``)."""
    edges = sorted(edges)
    edad = F.col("edad")
    band = F.when(edad.isNull(), F.lit("unknown"))
    band = band.when(edad < edges[0], F.lit(f"<{edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        band = band.when(edad < hi, F.lit(f"{lo}-{hi - 1}"))
    band = band.otherwise(F.lit(f">={edges[-1]}"))
    per_patient = lines.groupBy("paciente").agg(_sum_money().alias("total"),
                                                 F.count("ingreso").alias("con_importe"))
    people = dim.select(F.col("nombre_paciente").alias("paciente"), band.alias("banda"))
    bands = (people.join(per_patient, "paciente", "left").groupBy("banda")
             .agg(F.count(F.lit(1)).alias("pacientes"), F.sum("total").cast(TOTAL).alias("ingresos"),
                  F.sum("con_importe").alias("con_importe")))
    return (bands.select("banda", "pacientes",
                         pct(F.col("pacientes"), F.sum("pacientes").over(_all())).alias("pct_pacientes"),
                         "ingresos", exact_mean(F.col("ingresos"), F.col("con_importe")).alias("ticket_medio"))
            .orderBy("banda"))


# ---------------------------------------------------------------- tickets

def average_ticket(lines: DataFrame) -> DataFrame:
    return lines.agg(mean2("ingreso").alias("ingreso_medio_por_cita"))


# ---------------------------------------------------------------- treatments

def _treatment_groups(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("tratamiento").isNotNull()).groupBy("tratamiento_limpio")
            .agg(F.count(F.lit(1)).alias("num_ventas"), _sum_money().alias("ingresos"),
                 F.count("ingreso").alias("con_importe")))


def treatment_sales(lines: DataFrame) -> DataFrame:
    g = _treatment_groups(lines)
    return (g.select("tratamiento_limpio", "num_ventas", "ingresos",
                     pct(F.col("ingresos"), F.sum("ingresos").over(_all())).alias("pct_ingresos"))
            .orderBy(F.col("ingresos").desc_nulls_first(), "tratamiento_limpio"))


def best_selling_treatments(lines: DataFrame) -> DataFrame:
    return (_treatment_groups(lines).select("tratamiento_limpio", "num_ventas", "ingresos")
            .orderBy(F.col("ingresos").desc_nulls_first(), "tratamiento_limpio"))


def treatment_ticket(lines: DataFrame) -> DataFrame:
    g = _treatment_groups(lines)
    return (g.select("tratamiento_limpio", "num_ventas",
                     exact_mean(F.col("ingresos"), F.col("con_importe")).alias("ticket_medio"))
            .orderBy(F.col("ticket_medio").desc_nulls_first(), "tratamiento_limpio"))


def treatment_ranking(lines: DataFrame) -> DataFrame:
    """Most- and least-sold rank by line count; ties share a rank and leave a gap."""
    g = _treatment_groups(lines)
    return (g.select("tratamiento_limpio", "num_ventas",
                     F.rank().over(Window.orderBy(F.col("num_ventas").desc())).cast("int").alias("rank_mas_vendido"),
                     F.rank().over(Window.orderBy(F.col("num_ventas").asc())).cast("int").alias("rank_menos_vendido"))
            .orderBy("rank_mas_vendido", "tratamiento_limpio"))


def treatment_concentration(lines: DataFrame) -> DataFrame:
    """Cumulative revenue share of clean names, largest first; NULL revenue last and adds nothing."""
    g = _treatment_groups(lines)
    order = Window.orderBy(F.col("ingresos").desc_nulls_last(), F.col("tratamiento_limpio"))
    running = F.sum("ingresos").over(order.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("ingresos").over(_all())
    return (g.select(F.row_number().over(order).cast("int").alias("posicion"), "tratamiento_limpio",
                     "ingresos", F.when(total != 0, pct(running, total)).alias("pct_acumulado"))
            .orderBy("posicion"))


# ---------------------------------------------------------------- staff

def _staff_totals(lines: DataFrame, staff: DataFrame) -> DataFrame:
    per_key = lines.groupBy("staff_key").agg(
        F.count(F.lit(1)).alias("lineas"), _sum_money().alias("total"),
        F.count("ingreso").alias("con_importe"))
    return per_key.join(staff, "staff_key", "inner")


def professional_ticket(lines: DataFrame, staff: DataFrame) -> DataFrame:
    t = _staff_totals(lines, staff)
    return t.select("nombre_completo", exact_mean(F.col("total"), F.col("con_importe")).alias("ticket_medio"))


def professional_revenue(lines: DataFrame, staff: DataFrame) -> DataFrame:
    t = _staff_totals(lines, staff)
    return (t.select(F.col("nombre_completo").alias("profesional"), F.col("lineas").alias("num_cobros"),
                     F.col("total").alias("facturacion"),
                     exact_mean(F.col("total"), F.col("con_importe")).alias("ticket_medio"))
            .orderBy(F.col("facturacion").desc_nulls_first(), "profesional"))


def professional_collections(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Money received (positive payments) per staff member, highest first."""
    t = _staff_totals(payments, staff)
    return (t.select(F.col("nombre_completo").alias("profesional"), F.col("total").alias("facturacion"))
            .orderBy(F.col("facturacion").desc_nulls_first(), "profesional"))


# ---------------------------------------------------------------- payments

def collections_by_method(payments: DataFrame) -> DataFrame:
    return (payments.groupBy("metodo_de_pago").agg(_sum_money().alias("total"))
            .orderBy(F.col("total").desc_nulls_first(), "metodo_de_pago"))


def invoiced_vs_collected_monthly(lines: DataFrame, payments: DataFrame,
                                  start: dt.date = DEFAULT_CALENDAR[0],
                                  end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    inv = (_in_calendar(lines, start, end).groupBy(*_month_cols())
           .agg(_sum_money().alias("facturado")))
    col = (_in_calendar(payments, start, end).groupBy(*_month_cols())
           .agg(_sum_money().alias("cobrado")))
    both = inv.join(col, ["anio", "mes"], "full")
    return (both.select("anio", "mes", "facturado", "cobrado",
                        (F.col("facturado") - F.col("cobrado")).cast(TOTAL).alias("diferencia"))
            .orderBy("anio", "mes"))


# ---------------------------------------------------------------- quotes

def quote_acceptance(quotes: DataFrame) -> DataFrame:
    estado = F.col("estado")
    accepted = estado == "accepted"
    rejected = estado == "rejected"
    amount = F.col("importe_presupuesto")
    total = F.count(F.lit(1))
    return quotes.agg(
        total.alias("total_presupuestos"), F.count_if(accepted).alias("aceptados"),
        F.count_if(rejected).alias("rechazados"),
        pct(F.count_if(accepted), total).alias("tasa_aceptacion"),
        mean2(F.when(accepted, amount)).alias("precio_medio_aceptados"),
        mean2(F.when(rejected, amount)).alias("precio_medio_rechazados"))


def quote_rejection_reasons(quotes: DataFrame) -> DataFrame:
    """Rejected quotes per stated reason: count, share of all rejections, mean and total amount.

    A quote is rejected when its English status, trimmed and lowercased, is
    ``rejected``.  The reason is trimmed; ``-`` or a blank means none was given
    and forms one row with a NULL reason.
    """
    rejected = quotes.where(F.trim("estado") == "rejected")
    reason = F.trim("motivo")
    g = rejected.groupBy(F.when((reason != "") & (reason != "-"), reason).alias("motivo")).agg(
        F.count(F.lit(1)).alias("rechazados"), mean2("importe_presupuesto").alias("importe_medio"),
        _sum_money("importe_presupuesto").alias("importe_total"))
    return (g.select("motivo", "rechazados",
                     pct(F.col("rechazados"), F.sum("rechazados").over(_all())).alias("pct_rechazados"),
                     "importe_medio", "importe_total")
            .orderBy(F.col("rechazados").desc(), F.col("motivo").asc_nulls_last()))


# ---------------------------------------------------------------- appointments

def _status_key() -> F.Column:
    return F.lower(F.trim("estado"))


def appointment_status(appointments: DataFrame) -> DataFrame:
    g = appointments.groupBy("estado").agg(F.count(F.lit(1)).alias("total"))
    return (g.select("estado", "total", pct(F.col("total"), F.sum("total").over(_all())).alias("porcentaje"))
            .orderBy(F.col("total").desc(), "estado"))


def appointment_funnel(appointments: DataFrame, completed=("realizada",), cancelled=("cancelada",),
                       no_show=("no-show",)) -> DataFrame:
    s = _status_key()
    total = F.count(F.lit(1))
    done, canc, nos = (F.count_if(s.isin(*completed)), F.count_if(s.isin(*cancelled)),
                       F.count_if(s.isin(*no_show)))
    return appointments.agg(
        total.alias("programadas"), done.alias("realizadas"), canc.alias("canceladas"),
        nos.alias("no_shows"), pct(done, total).alias("pct_realizadas"),
        pct(canc, total).alias("pct_canceladas"), pct(nos, total).alias("pct_no_shows"),
        pct(canc + nos, total).alias("pct_perdidas"))


def _outcome_counts(outcome: F.Column) -> list:
    """Appointments, completed, cancelled, no-show and still scheduled, over grouped rows."""
    return [F.count(F.lit(1)).alias("citas"),
            F.count_if(outcome == "realizada").alias("realizadas"),
            F.count_if(outcome == "cancelada").alias("canceladas"),
            F.count_if(outcome == "no-show").alias("no_shows"),
            F.count_if(outcome == "programada").alias("programadas")]


def weekday_activity(appointments: DataFrame) -> DataFrame:
    """Dated appointments per weekday (1 = Monday) with outcomes, share of the week and lost share.

    All seven days are listed, with zeros for a day without appointments.
    """
    dated = appointments.where(F.col("fecha_cita").isNotNull())
    day = (F.weekday("fecha_cita") + 1).cast("int")
    g = dated.groupBy(day.alias("dia")).agg(*_outcome_counts(appointment_outcome("estado")))
    spine = appointments.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("dia"))
    zero = F.lit(0).cast("bigint")
    counts = ["citas", "realizadas", "canceladas", "no_shows", "programadas"]
    filled = spine.join(g, "dia", "left").select(
        "dia", F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("dia")).alias("nombre_dia"),
        *[F.coalesce(c, zero).alias(c) for c in counts])
    return (filled.select("*", pct(F.col("citas"), F.sum("citas").over(_all())).alias("pct_citas"),
                          pct(F.col("canceladas") + F.col("no_shows"), F.col("citas")).alias("pct_perdidas"))
            .orderBy("dia"))


def professional_attendance(appointments: DataFrame, staff: DataFrame) -> DataFrame:
    """Appointment outcomes per staff member, with the no-show and lost shares.

    Names are matched to the staff list by the staff key (case, spacing and
    ``Dr.``/``Dra.`` ignored).  A name on the list is reported by its full
    name; any other name by its key, with ``en_plantilla`` false; appointments
    without a name form one row with a NULL name.  Appointments are counted
    per key first, so the join only sees one row per distinct name.
    """
    per_key = (appointments.groupBy(staff_key("profesional").alias("staff_key"))
               .agg(*_outcome_counts(appointment_outcome("estado"))))
    named = per_key.join(staff.select("staff_key", "nombre_completo"), "staff_key", "left")
    return (named.select(F.coalesce("nombre_completo", "staff_key").alias("profesional"),
                         (F.col("nombre_completo").isNotNull()).alias("en_plantilla"),
                         "citas", "realizadas", "canceladas", "no_shows", "programadas",
                         pct(F.col("no_shows"), F.col("citas")).alias("pct_no_shows"),
                         pct(F.col("canceladas") + F.col("no_shows"), F.col("citas")).alias("pct_perdidas"))
            .orderBy(F.col("citas").desc(), F.col("profesional").asc_nulls_last()))


def cohort_retention(appointments: DataFrame) -> DataFrame:
    """Patients by month of first appointment, and how many return in each later month.

    A cohort is the month of a patient's first dated appointment, whatever its
    status; ``meses_desde`` 0 is the cohort itself.  Offsets at which no
    patient of the cohort had an appointment are absent (their count is 0).
    Patients are grouped once (see :func:`patient_months`); no window runs per patient.
    """
    seen = patient_months(appointments).select(F.col("meses")[0].alias("cohorte"), F.explode("meses").alias("m"))
    offsets = seen.select("cohorte", F.months_between("m", "cohorte").cast("int").alias("meses_desde"))
    g = offsets.groupBy("cohorte", "meses_desde").agg(F.count(F.lit(1)).alias("pacientes"))
    size = F.max(F.when(F.col("meses_desde") == 0, F.col("pacientes"))).over(Window.partitionBy("cohorte"))
    return (g.select(F.year("cohorte").alias("anio"), F.month("cohorte").alias("mes"), "meses_desde",
                     "pacientes", size.alias("tamano_cohorte"))
            .select("*", pct(F.col("pacientes"), F.col("tamano_cohorte")).alias("pct_cohorte"))
            .orderBy("anio", "mes", "meses_desde"))


def first_visits(appointments: DataFrame) -> DataFrame:
    """Per raw patient value (NULL one patient): the earliest appointment date, any status."""
    return appointments.groupBy("paciente").agg(F.min("fecha_cita").alias("primera"))


def new_patients_monthly(appointments: DataFrame) -> DataFrame:
    firsts = first_visits(appointments)
    return (firsts.groupBy(F.year("primera").alias("anio"), F.month("primera").alias("mes"))
            .agg(F.count(F.lit(1)).alias("nuevos_pacientes")).orderBy("anio", "mes"))


def patient_months(appointments: DataFrame) -> DataFrame:
    """Per identified patient: the sorted distinct months in which it had a dated appointment.

    One aggregate keyed by patient.  Each task first collects its own months
    per patient, so the shuffle carries at most one small set per patient and
    task, and a set is bounded by the calendar whatever the patient's row count
    (the collective account included).
    """
    return (appointments.where(F.col("paciente").isNotNull() & F.col("fecha_cita").isNotNull())
            .groupBy("paciente")
            .agg(F.array_sort(F.collect_set(F.trunc("fecha_cita", "month"))).alias("meses")))


def new_vs_returning(appointments: DataFrame) -> DataFrame:
    """Distinct patients per month split into first-month and returning."""
    seen = patient_months(appointments).select(F.explode("meses").alias("m"), F.col("meses")[0].alias("primero"))
    flagged = seen.select("m", (F.col("m") == F.col("primero")).alias("nuevo"))
    g = flagged.groupBy("m").agg(F.count(F.lit(1)).alias("pacientes"), F.count_if("nuevo").alias("nuevos"))
    return (g.select(F.year("m").alias("anio"), F.month("m").alias("mes"), "pacientes", "nuevos",
                     (F.col("pacientes") - F.col("nuevos")).alias("recurrentes"),
                     pct(F.col("nuevos"), F.col("pacientes")).alias("pct_nuevos"))
            .orderBy("anio", "mes"))


def attended_patients(appointments: DataFrame) -> DataFrame:
    """One row: distinct raw patients (NULL excluded) with a completed appointment."""
    return (appointments.where((_status_key() == "realizada") & F.col("paciente").isNotNull())
            .agg(F.count_distinct("paciente").alias("atendidos")))


def acquisition_trend(appointments: DataFrame) -> DataFrame:
    """New patients per month over a gap-free spine, with change, running total and mean."""
    firsts = (first_visits(appointments).where(F.col("primera").isNotNull())
              .groupBy(F.trunc("primera", "month").alias("m"))
              .agg(F.count(F.lit(1)).alias("nuevos_pacientes")))
    spine = (firsts.agg(F.min("m").alias("a"), F.max("m").alias("b")).where(F.col("a").isNotNull())
             .select(_month_spine(F.col("a"), F.col("b")).alias("m")))
    filled = (spine.join(firsts, "m", "left")
              .select("m", F.coalesce("nuevos_pacientes", F.lit(0)).cast("bigint").alias("nuevos_pacientes")))
    w = Window.orderBy("m")
    rows = filled.select(
        F.year("m").alias("anio"), F.month("m").alias("mes"), "nuevos_pacientes",
        (F.col("nuevos_pacientes") - F.lag("nuevos_pacientes").over(w)).alias("cambio"),
        F.sum("nuevos_pacientes").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("acumulado"),
        exact_mean(F.sum("nuevos_pacientes").over(_all()), F.count(F.lit(1)).over(_all())).alias("media_mensual"))
    return with_scalars(rows, attended_patients(appointments)).orderBy("anio", "mes")


# ---------------------------------------------------------------- billing lag

def billing_lag(invoices: DataFrame) -> DataFrame:
    lag = F.col("dias_hasta_facturacion")
    mean1 = F.round(F.try_divide(F.sum(lag).cast("decimal(22,1)"), F.count(lag).cast("decimal(18,0)")), 1)
    return invoices.agg(
        mean1.cast("decimal(18,1)").alias("media_dias"),
        F.percentile(lag, F.lit(0.5)).cast("double").alias("mediana_dias"),
        F.count_if(lag == 0).alias("facturados_mismo_dia"),
        pct(F.count_if(lag == 0), F.count(F.lit(1))).alias("pct_mismo_dia"),
        F.count_if(lag > 30).alias("facturados_con_retraso"))


def billing_lag_range(invoices: DataFrame) -> DataFrame:
    lag = F.col("dias_hasta_facturacion")
    return invoices.agg(F.avg(lag).cast("double").alias("media_dias"),
                        F.min(lag).alias("min_dias"), F.max(lag).alias("max_dias"))


def billing_lag_quartiles_approx(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate lag quartiles (values present in the data, rank error about n / accuracy)."""
    lag = F.col("dias_hasta_facturacion")
    q = F.percentile_approx(lag, [0.25, 0.5, 0.75], accuracy)
    return (invoices.where(lag.isNotNull()).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("n", F.col("q")[0].cast("int").alias("p25"), F.col("q")[1].cast("int").alias("p50"),
                    F.col("q")[2].cast("int").alias("p75")))


def active_patients_monthly_approx(lines: DataFrame, patients: DataFrame,
                                   start: dt.date = DEFAULT_CALENDAR[0],
                                   end: dt.date = DEFAULT_CALENDAR[1], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct known patients per month (relative error ``rsd``).

    Existence in the patient dimension is checked with a semi-join on the
    distinct (month, patient) pairs' patient values.
    """
    inside = _in_calendar(lines, start, end).select(*_month_cols(), "paciente")
    known = patients.select(F.col("nombre_paciente").alias("paciente"), F.lit(1).alias("__known"))
    tagged = inside.join(known, "paciente", "left")
    return (tagged.groupBy("anio", "mes")
            .agg(F.approx_count_distinct(F.when(F.col("__known").isNotNull(), F.col("paciente")), rsd)
                 .alias("nuevos_pacientes"))
            .orderBy("anio", "mes"))


# ---------------------------------------------------------------- ratios and scorecard

def revenue_ratios(lines: DataFrame, patients: DataFrame, appointments: DataFrame) -> DataFrame:
    total = revenue_total(lines)
    known = patients.select(F.col("nombre_paciente").alias("paciente"))
    distinct_patients = (lines.select("paciente").distinct().join(known, "paciente", "inner")
                         .agg(F.count(F.lit(1)).alias("pacientes")))
    done = appointments.agg(F.count_if(_status_key() == "realizada").alias("citas_realizadas"))
    row = one_row(total, distinct_patients, done)
    t = F.col("facturacion_total")
    return row.select("facturacion_total", "pacientes", "citas_realizadas",
                      exact_mean(t, F.col("pacientes")).alias("por_paciente"),
                      exact_mean(t, F.col("citas_realizadas")).alias("por_cita"))


def monthly_scorecard(lines: DataFrame, patients: DataFrame, appointments: DataFrame,
                      calendar_months: DataFrame, start: dt.date = DEFAULT_CALENDAR[0],
                      end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per calendar month: revenue, active and new patients, appointments and completions."""
    revenue = revenue_by_month(lines, start, end)
    active = active_patients_monthly(lines, patients, start, end).withColumnRenamed(
        "nuevos_pacientes", "pacientes_activos")
    new = new_patients_monthly(appointments).where(F.col("anio").isNotNull())
    visits = (appointments.where(F.col("fecha_cita").isNotNull())
              .groupBy(*_month_cols("fecha_cita"))
              .agg(F.count(F.lit(1)).alias("citas"),
                   F.count_if(_status_key() == "realizada").alias("citas_realizadas")))
    out = (calendar_months.join(revenue, ["anio", "mes"], "left")
           .join(active, ["anio", "mes"], "left").join(new, ["anio", "mes"], "left")
           .join(visits, ["anio", "mes"], "left"))
    zero = F.lit(0).cast("bigint")
    return (out.select("anio", "mes", "facturacion",
                       F.coalesce("pacientes_activos", zero).alias("pacientes_activos"),
                       F.coalesce("nuevos_pacientes", zero).alias("nuevos_pacientes"),
                       F.coalesce("citas", zero).alias("citas"),
                       F.coalesce("citas_realizadas", zero).alias("citas_realizadas"))
            .orderBy("anio", "mes"))


"""Lists for following patients up: who is due for a check-up, and how each appointment's status changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.functions.exprs import appointment_outcome, filled, iso_or_day_first_date, pad_id


def recall_list(appointments: DataFrame, patients: DataFrame, cutoff: dt.date = dt.date(2027, 12, 1),
                months: int = 6) -> DataFrame:
    """Patients whose latest visit is at least ``months`` before the cut-off and who have none coming.

    A visit is a completed appointment before the cut-off; a completed or planned one from then on counts as coming.
    The phone number is the patient's own or, without one, the text maximum over the patient's appointments.
    Appointments without a date or patient are left out, and repeated rows change nothing.
    """
    day = F.lit(cutoff)
    outcome = appointment_outcome("estado")
    seen = (appointments.where("fecha_cita is not null")
            .groupBy(pad_id(filled("paciente")).alias("id_paciente"))
            .agg(F.max(F.when((outcome == "realizada") & (F.col("fecha_cita") < day), F.col("fecha_cita"))).alias("ultima_visita"),
                 F.count_if(outcome.isin("realizada", "programada") & (F.col("fecha_cita") >= day)).alias("proximas"),
                 F.max(filled("telefono")).alias("de_citas"))
            .where(F.col("id_paciente").isNotNull() & (F.col("proximas") == 0)
                   & (F.col("ultima_visita") <= F.add_months(day, -months))))
    phones = patients.groupBy("id_paciente").agg(F.max(filled("movil")).alias("movil"))
    return seen.join(phones, "id_paciente", "left").select(
        "id_paciente", "ultima_visita", F.datediff(day, "ultima_visita").alias("dias_sin_visita"),
        F.coalesce("movil", "de_citas").alias("telefono"))


def appointment_states(export: DataFrame) -> DataFrame:
    """One row per appointment of an export, with an id that follows from everything but its status.

    Rows that differ in nothing but their status are one appointment, whose status is their text maximum.
    """
    same = [c for c in export.columns if c != "estado"]
    content = F.to_json(F.struct(*same), {"ignoreNullFields": "false"})
    return (export.groupBy(F.sha2(content, 256).alias("id_cita"), "paciente", iso_or_day_first_date("cita").alias("fecha_cita"))
            .agg(F.max("estado").alias("estado")))


def follow_states(history: DataFrame | None, export: DataFrame, number: int) -> DataFrame:
    """The status history after export ``number``: ``id_cita, paciente, fecha_cita, estado, desde, hasta``.

    ``desde`` is the export that brought a status and ``hasta`` the one that replaced it, NULL while it holds.  An
    appointment that is missing from the export keeps its status.  Applying an export again changes nothing, also
    after later ones.
    """
    now = appointment_states(export)
    until = F.lit(None).cast("int")
    if history is None:
        return now.select("*", F.lit(number).alias("desde"), until.alias("hasta"))
    fields = ["id_cita", "paciente", "fecha_cita", "estado"]
    last, new = history.where("hasta is null").alias("last"), now.alias("new")
    known, seen = F.col("last.id_cita").isNotNull(), F.col("new.id_cita").isNotNull()
    changed = known & seen & (F.col("last.desde") < number) & ~F.col("last.estado").eqNullSafe(F.col("new.estado"))

    def period(side, since, end):
        return F.struct(*[F.col(f"{side}.{f}").alias(f) for f in fields], since.alias("desde"), end.alias("hasta"))

    before = F.when(known, period("last", F.col("last.desde"), F.when(changed, F.lit(number))))
    after = F.when(~known | changed, period("new", F.lit(number), until))
    current = (last.join(new, F.col("last.id_cita") == F.col("new.id_cita"), "full")
               .select(F.inline(F.array_compact(F.array(before, after)))))
    return history.where("hasta is not null").unionByName(current)

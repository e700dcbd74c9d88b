"""Checks of the appointment book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molar.functions.exprs import clock_minutes, iso_or_day_first_date, staff_key

DAY = ["profesional", "fecha"]


def double_bookings(appointments_silver: DataFrame) -> DataFrame:
    """Per staff member and day: appointments, those that overlap another one, and the most running at once.

    Cancelled appointments do not count, repeated rows count once, and rows without a staff name, a date or two
    readable times in order are left out.  An appointment that starts when another ends does not overlap it.

    Appointments are reduced to how many start and end at each minute, so even a name that holds a third of all
    rows has at most one row a minute, and one sweep over a day's minutes answers everything without comparing pairs.
    """
    visits = (appointments_silver.distinct()
              .where(~F.lower(F.trim("estado")).eqNullSafe("cancelada"))
              .select(staff_key("profesional").alias("profesional"), iso_or_day_first_date("cita").alias("fecha"),
                      clock_minutes("hora_inicio").alias("desde"), clock_minutes("hora_fin").alias("hasta"))
              .where("profesional <> '' and fecha is not null and desde < hasta"))
    ends = F.explode(F.array(F.struct(F.col("desde").alias("minuto"), F.lit(1).alias("empieza"), F.lit(0).alias("acaba")),
                             F.struct(F.col("hasta").alias("minuto"), F.lit(0).alias("empieza"), F.lit(1).alias("acaba"))))
    minutes = (visits.select(*DAY, ends.alias("e")).groupBy(*DAY, "e.minuto")
               .agg(F.sum("e.empieza").alias("empiezan"), F.sum("e.acaba").alias("acaban")))
    day = Window.partitionBy(*DAY).orderBy("minuto")
    running = F.sum(F.col("empiezan") - F.col("acaban")).over(day)
    swept = minutes.select(*DAY, "empiezan", running.alias("a_la_vez"), F.lead("acaban").over(day).alias("acaban_luego"))
    # Alone from start to end: one starts, nothing else is running, and the next thing to happen is its end.
    alone = (F.col("empiezan") == 1) & (F.col("a_la_vez") == 1) & (F.col("acaban_luego") == 1)
    return swept.groupBy(*DAY).agg(
        F.sum("empiezan").alias("citas"), (F.sum("empiezan") - F.count_if(alone)).alias("solapadas"),
        F.max("a_la_vez").alias("max_simultaneas"))

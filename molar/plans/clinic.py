"""One clinic data set: its exports and every derived layer, built lazily once.

``Clinic(spark, source)`` reads the seven exports under ``source`` and exposes
the gold tables, dimensions, facts and indicator inputs as cached properties,
so a job that needs several layers plans each of them only once.  Nothing is
computed until an action runs.  ``tables`` gives exports that were read some
other way; only the others are read from ``source``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.operators import clean, dimensions as D, facts as FA
from molar.sources.silver import read_silver

CALENDAR = D.DEFAULT_CALENDAR


class Clinic:
    def __init__(self, spark: SparkSession, source: str, fmt: str = "parquet",
                 calendar: tuple[dt.date, dt.date] = CALENDAR, sep: str = ",",
                 tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self.fmt, self.sep = fmt, sep
        self.start, self.end = calendar
        self._silver: dict[str, DataFrame] = dict(tables or {})

    def silver(self, table: str) -> DataFrame:
        if table not in self._silver:
            self._silver[table] = read_silver(self.spark, self.source, table, self.fmt, self.sep)
        return self._silver[table]

    # ------------------------------------------------------------ gold
    @cached_property
    def appointments(self) -> DataFrame:
        """Gold appointments without row ids (indicators never read them)."""
        return clean.clean_appointments(self.silver("citas_silver"), with_id=False)

    @cached_property
    def appointments_gold(self) -> DataFrame:
        return clean.clean_appointments(self.silver("citas_silver"), with_id=True)

    @cached_property
    def payments(self) -> DataFrame:
        return clean.clean_payments(self.silver("cobros_silver"))

    @cached_property
    def invoices(self) -> DataFrame:
        return clean.clean_invoices(self.silver("facturas_silver"))

    @cached_property
    def quotes(self) -> DataFrame:
        return clean.clean_quotes(self.silver("presupuestos_silver"))

    @cached_property
    def quotes_with_flags(self) -> DataFrame:
        """Gold quotes plus the raw sent flag (for the ledger)."""
        return clean.clean_quotes(self.silver("presupuestos_silver"), keep=("enviado",))

    @cached_property
    def professionals(self) -> DataFrame:
        return clean.clean_professionals(self.silver("profesionales_silver"))

    @cached_property
    def treatments(self) -> DataFrame:
        return clean.clean_treatments(self.silver("tratamientos_silver"))

    @cached_property
    def patients(self) -> DataFrame:
        return clean.clean_patients(self.silver("pacientes_silver"))

    # ------------------------------------------------------------ dimensions
    @cached_property
    def dim_patient(self) -> DataFrame:
        return D.dim_patient(self.patients)

    @cached_property
    def dim_professional(self) -> DataFrame:
        return D.dim_professional(self.professionals)

    @cached_property
    def staff_surrogates(self) -> DataFrame:
        """Staff join key -> dimension key, numbered once from the export."""
        return D.staff_surrogates(self.silver("profesionales_silver"))

    @cached_property
    def dim_treatment(self) -> DataFrame:
        return D.dim_treatment(self.treatments)

    @cached_property
    def dim_label(self) -> DataFrame:
        return D.dim_treatment_label(self.invoices)

    @cached_property
    def calendar(self) -> DataFrame:
        return D.dim_calendar(self.spark, self.start, self.end)

    @cached_property
    def calendar_months(self) -> DataFrame:
        return self.calendar.select("anio", "mes").distinct()

    # ------------------------------------------------------------ facts
    @cached_property
    def fact_invoices(self) -> DataFrame:
        return FA.fact_invoices(self.invoices, self.dim_patient, self.staff_surrogates, self.dim_label)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return FA.fact_payments(self.payments, self.dim_patient, self.staff_surrogates, self.dim_label)

    # ------------------------------------------------------------ indicator inputs
    @cached_property
    def lines(self) -> DataFrame:
        """Invoice lines with natural keys (no row numbering, no joins)."""
        return FA.invoice_lines(self.invoices)

    @cached_property
    def payment_lines(self) -> DataFrame:
        return FA.payment_lines(self.payments)

    @cached_property
    def patient_keys(self) -> DataFrame:
        """Padded ids of the patient dimension (rows without a key of their own)."""
        return D.patient_keys(self.patients)

    @cached_property
    def patient_attributes(self) -> DataFrame:
        """Patient dimension rows without surrogate keys (ids and attribute maxima)."""
        return (self.patients.groupBy(F.col("id_paciente").alias("nombre_paciente"))
                .agg(F.max("edad").alias("edad")))

    @cached_property
    def staff(self) -> DataFrame:
        """Staff join key -> ``nombre_completo``, the lowest-numbered row's trimmed name.

        Rows are numbered by untrimmed name in byte order, so the winner of a
        group is the row with the smallest untrimmed name; no numbering is needed.
        """
        prof = self.silver("profesionales_silver")
        return (prof.groupBy(F.lower(F.trim("nombre_profesional")).alias("key"))
                .agg(F.trim(F.min("nombre_profesional")).alias("nombre_completo"))
                .select(F.lower("nombre_completo").alias("staff_key"), "nombre_completo"))

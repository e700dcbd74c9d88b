"""Exports for use outside the clinic: nothing that identifies a patient, yet every patient linked across tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.functions.exprs import filled, pad_id

#: Columns left out because they identify a patient, and the columns that hold patient ids.
IDENTIFYING = {"pacientes_silver": ("calle", "movil", "fecha_nacimiento"), "facturas_silver": ("nif",),
               "citas_silver": ("telefono", "observaciones")}
PATIENT_ID = ("id_paciente", "paciente")


def patient_code(c: Column | str, secret: bytes) -> Column:
    """Keyed hash (HMAC-SHA256) of a padded patient id as text; NULL for a blank one.

    There are few patient ids, so a plain hash could be undone by trying them all; without the secret this one can't.
    """
    key = hashlib.sha256(secret).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    within = F.unhex(F.sha2(F.concat(inner, pad_id(filled(c)).cast("binary")), 256))
    return F.sha2(F.concat(outer, within), 256)


def write_pseudonymous(tables: dict[str, DataFrame], folder: str, secret: bytes) -> DataFrame:
    """Write every table as Parquet under ``folder`` without identifying columns and with codes for patient ids.

    Equal secrets give equal codes, so deliveries can be linked by those who know that they belong together.  Returns
    per table its written columns and rows, its distinct patients, and how many of these are in the written patient table.
    """
    if not secret:
        raise ValueError("patient codes need a secret")
    spark, codes, facts = SparkSession.active(), None, []
    for name, table in tables.items():
        kept = table.drop(*IDENTIFYING.get(name, ()))
        ids = [c for c in kept.columns if c in PATIENT_ID]
        kept.withColumns({c: patient_code(c, secret) for c in ids}).write.mode("errorifexists").parquet(f"{folder}/{name}")
        written = spark.read.parquet(f"{folder}/{name}")
        facts.append((name, written.columns, bool(ids)))
        part = (written.select(F.lit(name).alias("tabla"), (F.col(ids[0]) if ids else F.lit(None).cast("string")).alias("codigo"))
                .groupBy("tabla", "codigo").agg(F.count(F.lit(1)).alias("n")))
        codes = part if codes is None else codes.unionByName(part)
    registered = (spark.read.parquet(f"{folder}/pacientes_silver").select(F.col("id_paciente").alias("codigo"))
                  .dropna().distinct().withColumn("registrado", F.lit(True)))
    counts = codes.join(registered, "codigo", "left").groupBy("tabla").agg(
        F.sum("n").alias("filas"), F.count("codigo").alias("pacientes"), F.count("registrado").alias("registrados"))
    listed = spark.createDataFrame(facts, "tabla string, columnas array<string>, con_pacientes boolean")
    return listed.join(counts, "tabla", "left").select(
        "tabla", "columnas", F.coalesce("filas", F.lit(0)).alias("filas"),
        *[F.when(F.col("con_pacientes"), F.coalesce(c, F.lit(0))).alias(c) for c in ("pacientes", "registrados")])

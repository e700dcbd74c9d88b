"""Running indicators over exports that arrive as a stream of files.

Each job is a Structured Streaming aggregation without a watermark, so no
row is ever dropped for lateness: a late appointment or invoice line simply
updates the key it belongs to.  State lives in Spark's state store under the
query's checkpoint folder, which makes counting exactly-once across restarts;
sessions made by :func:`molar.session.build_session` keep it in RocksDB, so the
per-patient state of new patients is not bounded by executor memory.

Every micro-batch appends its updated rows, tagged with the batch id, to a
Parquet sink (``foreachBatch`` in update mode).  The current result is the
last value written per key.  A replayed batch writes the same values again,
so replays and partially written attempts never change what readers see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molar.functions.exprs import TOTAL, month_name, pct
from molar.operators import clean, dimensions as D
from molar.sources.silver import conform


def _append_batches(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)
    return write


def export_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """Read an export folder (or file) as a stream of files, conformed to its silver schema."""
    from molar.sources.publish import is_file
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        # A one-file table: a glob matching just that file lets the file source
        # treat it as a stream of one file (a plain file path is not a folder).
        path = path[:-1] + f"[{path[-1]}]"
    return conform(reader.parquet(path), table)


def run_update_query(agg: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Run a streaming aggregation until every available file is processed."""
    writer = (agg.writeStream.outputMode("update").foreachBatch(_append_batches(sink))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest(spark: SparkSession, sink: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The last value written per key (all keys are NULL-safe group keys)."""
    from molar.sources.publish import path_exists
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(sink)
    return rows.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def appointment_status_stream(spark: SparkSession, path: str, state_dir: str,
                              max_files: int | None = None) -> DataFrame:
    """Running count per raw appointment status; returns the current counts with their shares."""
    sink, ck = f"{state_dir}/sink", f"{state_dir}/checkpoint"
    citas = clean.clean_appointments(export_stream(spark, path, "citas_silver", max_files), with_id=False)
    run_update_query(citas.groupBy("estado").agg(F.count(F.lit(1)).alias("total")), sink, ck)
    counts = latest(spark, sink, ["estado"], ["total"], "estado string, total bigint")
    return counts.select("estado", F.col("total").cast("bigint"),
                         pct(F.col("total"), F.sum("total").over(Window.partitionBy())).alias("porcentaje"))


def revenue_monthly_stream(spark: SparkSession, path: str, state_dir: str,
                           start=D.DEFAULT_CALENDAR[0], end=D.DEFAULT_CALENDAR[1],
                           max_files: int | None = None) -> DataFrame:
    """Running invoiced revenue per calendar month; late lines update their own month."""
    sink, ck = f"{state_dir}/sink", f"{state_dir}/checkpoint"
    lines = clean.clean_invoices(export_stream(spark, path, "facturas_silver", max_files))
    inside = lines.where(F.col("fecha_factura").between(F.lit(start), F.lit(end)))
    agg = (inside.groupBy(F.year("fecha_factura").alias("anio"), F.month("fecha_factura").alias("mes"))
           .agg(F.sum("importe").cast(TOTAL).alias("facturacion")))
    run_update_query(agg, sink, ck)
    monthly = latest(spark, sink, ["anio", "mes"], ["facturacion"],
                     "anio int, mes int, facturacion decimal(28,2)")
    return (monthly.select("anio", "mes", month_name(F.col("mes")).alias("nombre_mes"),
                           F.col("facturacion").cast(TOTAL).alias("facturacion"))
            .orderBy("anio", "mes"))


def new_patients_stream(spark: SparkSession, path: str, state_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Running first-appointment date per raw patient; returns new patients per month.

    The per-patient minimum is the streaming state; an earlier late
    appointment lowers it and so moves the patient to the earlier month.
    """
    sink, ck = f"{state_dir}/sink", f"{state_dir}/checkpoint"
    citas = clean.clean_appointments(export_stream(spark, path, "citas_silver", max_files), with_id=False)
    run_update_query(citas.groupBy("paciente").agg(F.min("fecha_cita").alias("primera")), sink, ck)
    firsts = latest(spark, sink, ["paciente"], ["primera"], "paciente string, primera date")
    return (firsts.groupBy(F.year("primera").alias("anio"), F.month("primera").alias("mes"))
            .agg(F.count(F.lit(1)).alias("nuevos_pacientes")).orderBy("anio", "mes"))

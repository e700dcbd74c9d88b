"""Reading the seven practice-software exports into their declared silver schemas.

Exports drift: headers carry stray spaces, capitals, ``¿``/``?`` marks or an
older name (``motivo_rechazo``).  Columns are therefore bound by normalised
header name, never by position, and read with explicit types, never inferred
(inference would turn the id ``00044`` into the number 44).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.sources.publish import path_exists

# Declared silver columns per export, in order, with their Spark types.
SILVER_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "citas_silver": [
        ("cita", "string"), ("hora_inicio", "string"), ("hora_fin", "string"),
        ("duracion_cita", "string"), ("estado", "string"), ("paciente", "string"),
        ("telefono", "string"), ("profesional", "string"), ("gabinete", "string"),
        ("tratamiento", "string"), ("tipo_de_cita", "string"), ("observaciones", "string"),
    ],
    "cobros_silver": [
        ("id_cobro", "bigint"), ("fecha_cobro", "string"), ("id_paciente", "bigint"),
        ("cobro_tratamiento", "string"), ("metodo_de_pago", "string"), ("tratamiento", "string"),
        ("fecha_tratamiento", "string"), ("facturado", "string"), ("pago_completo", "string"),
        ("pago_pendiente", "string"), ("profesional", "string"), ("total_cobro", "string"),
    ],
    "facturas_silver": [
        ("id_factura", "string"), ("fecha_factura", "string"), ("id_paciente", "bigint"),
        ("nif", "string"), ("localidad", "string"), ("cp", "int"), ("pais", "string"),
        ("tratamiento", "string"), ("fecha_tratamiento", "string"),
        ("dias_hasta_facturacion", "int"), ("profesional", "string"),
        ("metodo_de_pago", "string"), ("importe", "decimal(18,2)"),
        ("importe_iva", "decimal(18,2)"),
    ],
    "pacientes_silver": [
        ("id_paciente", "string"), ("fecha_nacimiento", "string"), ("edad", "string"),
        ("calle", "string"), ("localidad", "string"), ("cp", "string"), ("pais", "string"),
        ("movil", "string"), ("sexo", "string"), ("fecha_alta", "string"),
    ],
    "presupuestos_silver": [
        ("id_presupuesto", "string"), ("nombre_presupuesto", "string"),
        ("id_paciente", "string"), ("estado_presupuesto", "string"),
        ("motivo_del_rechazo", "string"), ("fecha_inicio", "string"), ("estado", "string"),
        ("tarifa", "string"), ("vencimiento", "string"), ("enviado", "string"),
        ("cobro_total", "string"), ("cobro_total_iva", "string"),
    ],
    "profesionales_silver": [
        ("nombre_profesional", "string"), ("especialidad", "string"),
    ],
    "tratamientos_silver": [
        ("id_tratamiento", "string"), ("id_paciente", "string"), ("dientes", "string"),
        ("nro_dientes", "string"), ("fecha_inicio", "string"), ("fecha_fin", "string"),
        ("profesional", "string"), ("estado_tratamiento", "string"),
    ],
}

# Older export layouts name some columns differently: declared name -> accepted aliases.
HEADER_ALIASES = {"motivo_del_rechazo": ("motivo_rechazo",)}

SILVER_TABLES = tuple(SILVER_SCHEMAS)


def normalise_header(name: str) -> str:
    """Trim, lowercase and strip the Spanish question marks; also drop a byte-order mark."""
    return name.replace("﻿", "").replace("¿", "").replace("?", "").strip().lower()


def bind_columns(table: str, columns: Iterable[str]) -> dict[str, str | None]:
    """Declared column -> export column bound to it (None when the export lacks it).

    An export without any declared column is an error: most often a CSV file read with the wrong separator.
    """
    columns = list(columns)
    by_norm: dict[str, str] = {}
    for c in columns:
        by_norm.setdefault(normalise_header(c), c)
    bound = {}
    for name, _ in SILVER_SCHEMAS[table]:
        candidates = (name,) + HEADER_ALIASES.get(name, ())
        bound[name] = next((by_norm[c] for c in candidates if c in by_norm), None)
    if not any(bound.values()):
        raise ValueError(f"{table}: no declared column among {columns}; is the separator right?")
    return bound


def named_export(df: DataFrame, table: str) -> DataFrame:
    """The export's bound columns under their declared names, uncast (for the type audit)."""
    bound = bind_columns(table, df.columns)
    return df.select(*[F.col(f"`{src}`").alias(name) for name, src in bound.items() if src is not None])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project an export onto its declared silver schema.

    Text converts with ``try_cast`` so a bad cell becomes NULL (counted by the
    type audit) instead of failing the load; absent columns are all NULL.
    """
    bound = bind_columns(table, df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for name, dtype in SILVER_SCHEMAS[table]:
        src = bound[name]
        if src is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        c = F.col(f"`{src}`")
        if types[src] == dtype:
            cols.append(c.alias(name))
        elif dtype == "string":
            cols.append(c.cast("string").alias(name))
        elif types[src] == "string":
            cols.append(F.trim(c).try_cast(dtype).alias(name))
        else:
            cols.append(c.try_cast(dtype).alias(name))
    return df.select(*cols)


def table_path(source: str, table: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{table}.{fmt}"


def read_export(spark: SparkSession, source: str, table: str) -> DataFrame:
    """One Parquet export (``<source>/<table>.parquet``) as its raw columns."""
    return spark.read.parquet(table_path(source, table))


def read_raw(spark: SparkSession, source: str, table: str, fmt: str = "parquet", sep: str = ",",
             multiline: bool = True) -> DataFrame:
    """One export as its raw columns, before binding or casting.

    ``fmt="csv"`` reads ``<table>.csv``, or else the folder ``<table>``, as UTF-8
    CSV with a header (``sep`` is ``;`` or ``,``; a quote inside quotes is
    doubled).  Every CSV cell is read as text; empty fields become NULL.  Without
    ``multiline``, for files without line breaks in fields, Spark splits large files.
    """
    if fmt == "parquet":
        return read_export(spark, source, table)
    if fmt == "csv":
        path = table_path(source, table, "csv")
        if not path_exists(spark, path):
            path = path.removesuffix(".csv")
        return (spark.read.option("header", True).option("sep", sep).option("escape", '"')
                .option("encoding", "UTF-8").option("multiLine", multiline)
                .option("inferSchema", False).csv(path))
    raise ValueError(f"unsupported export format {fmt!r}")


def read_silver(spark: SparkSession, source: str, table: str, fmt: str = "parquet",
                sep: str = ",") -> DataFrame:
    """Read one export into its declared silver schema (see :func:`read_raw` for formats).

    The byte-order mark is removed from the first header.
    """
    return conform(read_raw(spark, source, table, fmt, sep), table)


def load_report(spark: SparkSession, source: str, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    """Per declared column: the export column bound to it and its non-NULL count.

    One aggregate per export, all unioned into one job.
    """
    parts = []
    for table, schema in SILVER_SCHEMAS.items():
        raw = read_raw(spark, source, table, fmt, sep)
        bound = bind_columns(table, raw.columns)
        silver = conform(raw, table)
        counts = silver.agg(*[F.count(name).alias(name) for name, _ in schema])
        stack = ", ".join(
            f"'{name}', {('NULL' if bound[name] is None else repr(bound[name]))}, `{name}`"
            for name, _ in schema)
        parts.append(counts.selectExpr(
            f"stack({len(schema)}, {stack}) as (columna, origen, no_nulos)")
            .select(F.lit(table).alias("tabla"), "columna",
                    F.col("origen").cast("string").alias("origen"),
                    F.col("no_nulos").cast("bigint").alias("no_nulos")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_database(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  column: str | None = None, lower: int | None = None, upper: int | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Read a whole table or a ``(query) alias`` from a database over JDBC.

    With ``column``, ``lower``, ``upper`` and ``partitions`` the read is split
    into parallel range queries, one per partition, instead of one connection.
    """
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)

"""All-text CSV export of the practice-software tables, one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_csv(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV with a header, every value as text; NULL is written empty.

    Header names are trimmed and inner spaces become ``_``.  A table's folder
    must not exist yet: nothing already under ``out_dir`` is replaced.  Returns
    one row per table with its header names and the number of data rows written.
    """
    rows = []
    spark: SparkSession | None = None
    for name, df in tables.items():
        spark = df.sparkSession
        headers = [c.strip().replace(" ", "_") for c in df.columns]
        text = df.select(*[F.col(f"`{c}`").cast("string").alias(h) for c, h in zip(df.columns, headers)])
        # Spark's CSV writer trims values by default; exported text must stay exact.
        (text.write.mode("errorifexists").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{out_dir.rstrip('/')}/{name}"))
        rows.append((name, headers))
    counts = None
    for name, headers in rows:
        back = read_exported(spark, out_dir, name).agg(F.count(F.lit(1)).alias("filas"))
        part = back.select(F.lit(name).alias("tabla"),
                           F.array(*[F.lit(h) for h in headers]).alias("columnas"),
                           F.col("filas").cast("bigint"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def read_exported(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read an exported folder back as text columns (values spanning lines included)."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .csv(f"{out_dir.rstrip('/')}/{name}"))

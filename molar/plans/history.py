"""The standing history of appointment statuses, brought up to date by each export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molar.operators.followup import follow_states
from molar.sources.publish import Refresh, published_paths

TABLE = "historial_citas"


def apply_export(spark: SparkSession, appointments: DataFrame, root: str, number: int) -> DataFrame:
    """Merge export ``number`` of the appointments into the history published under ``root``; return it as published."""
    paths = published_paths(spark, root).get(TABLE)
    history = spark.read.parquet(*paths) if paths else None
    refresh = Refresh(spark, root)
    written = refresh.write(TABLE, follow_states(history, appointments, number))
    refresh.commit()
    return written

"""Reading CSV deliveries whose files differ in separator, number format and date patterns.

Clinics save some tables from the practice software and others from a spreadsheet, so one delivery mixes conventions.  A
:class:`Layout` states those of one file.  Reading turns its dates and amounts into the text that the exports
themselves hold (day first, decimal comma), so everything after the reading is the same for all deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.sources.silver import SILVER_SCHEMAS, conform, read_raw


@dataclass(frozen=True)
class Layout:
    """How one CSV file is written.

    ``dot_amounts`` names the columns whose amounts have a decimal dot (``1234.50``), ``dates`` maps date columns to
    their pattern where it is not day first.  ``multiline`` allows line breaks inside quoted fields; without it Spark
    can split a large file among tasks.
    """

    separator: str = ";"
    dot_amounts: tuple[str, ...] = ()
    dates: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = True


def read_delivery(spark: SparkSession, folder: str, layouts: Mapping[str, Layout],
                  default: Layout = Layout()) -> dict[str, DataFrame]:
    """Every export of a folder of CSV files, in its declared silver schema.

    Empty fields are NULL.  A date that does not follow its column's pattern is NULL too, since cleaning might
    read it as another day.  A file read with the wrong separator has no declared column and raises ``ValueError``.
    """
    tables = {}
    for table in SILVER_SCHEMAS:
        how = layouts.get(table, default)
        silver = conform(read_raw(spark, folder, table, "csv", how.separator, how.multiline), table)
        changed = {c: F.translate(c, ".", ",") for c in how.dot_amounts}
        changed |= {c: F.date_format(F.try_to_date(c, pattern), "dd/MM/yyyy") for c, pattern in how.dates.items()}
        tables[table] = silver.withColumns(changed) if changed else silver
    return tables

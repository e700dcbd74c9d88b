"""Splitting exports into rows that fit the declared schema and rejected rows with their reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molar.operators.clean import PARSED_TEXT
from molar.operators.quality import is_missing_text

# Declared text lengths, in characters: 50 unless listed.
TEXT_LENGTH = 50
TEXT_LENGTHS = {
    "citas_silver": {"tratamiento": 200, "observaciones": 500},
    "pacientes_silver": {"id_paciente": 10, "edad": 10, "cp": 10, "movil": 20, "sexo": 20, "calle": 100},
    "profesionales_silver": {"nombre_profesional": 100},
}
# Parsed only where a job needs them: the cleaned tables keep their text.
KEPT_AS_TEXT = {"cobros_silver": ("pago_pendiente",)}
QUOTE_AMOUNTS = ("cobro_total", "cobro_total_iva")

TOO_LONG, UNREADABLE = "larga", "ilegible"


def reasons(table: str, columns: dict[str, str]) -> Column:
    """Why a row is rejected: an array of ``(columna, motivo)``, empty for an accepted row.

    ``columns`` maps the declared text columns to the export's own.  Trailing spaces do not count as length.  Missing
    values (NULL, blank, ``-``) are readable.  A quote amount whose dot is no thousands separator (``247.00``) is
    unreadable, since cleaning would drop the dot.
    """
    checks = []
    for name, own in columns.items():
        c = F.col(f"`{own}`")
        longest = TEXT_LENGTHS.get(table, {}).get(name, TEXT_LENGTH)
        checks.append((name, TOO_LONG, F.length(F.rtrim(c)) > longest))
        parser = PARSED_TEXT.get(table, {}).get(name)
        if parser and name not in KEPT_AS_TEXT.get(table, ()):
            bad = parser(c).isNull()
            if table == "presupuestos_silver" and name in QUOTE_AMOUNTS:
                bad = bad | c.rlike(r"\.(?![0-9]{3}(?![0-9]))")
            checks.append((name, UNREADABLE, ~is_missing_text(c) & bad))
    return F.array_compact(F.array(*[
        F.when(failed, F.struct(F.lit(name).alias("columna"), F.lit(why).alias("motivo"))) for name, why, failed in checks]))


def split(export: DataFrame, table: str, columns: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: every row in one of them, values unchanged; rejected rows also carry ``motivos``."""
    marked = export.withColumn("motivos", reasons(table, columns))
    return marked.where(F.size("motivos") == 0).drop("motivos"), marked.where(F.size("motivos") > 0)

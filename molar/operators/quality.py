"""Integrity audits: key, reference, required-value, domain and type checks.

Files carry no constraints, so each rule is an ordinary aggregate returning
``(table_name, rule, violations)``.  Reference checks aggregate the child's
keys before the anti-join, so a hot key costs one row per task and the join
only sees distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molar.functions.exprs import day_first_date, is_blank

TREATMENT_STATUSES = ("en curso", "finalizado", "nuevo", "previsto", "cancelado", "previo", "pendiente")
QUOTE_STATUSES = ("aceptado", "pendiente", "rechazado", "enviado")


def _rule(table: str, rule: str, count: F.Column) -> list:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.coalesce(count, F.lit(0)).cast("bigint").alias("violations")]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """Rows with a NULL key plus every row whose key value occurs on two or more rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") >= 2), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(*_rule(table, f"primary_key:{key}", F.sum(bad)))


def audit_primary_keys(checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``checks`` holds ``(table, key, frame)``; one row per checked key."""
    return _union([primary_key_violations(df, key, table) for table, key, df in checks])


def foreign_key_violations(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
                           table: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (child keys counted before the anti-join)."""
    keys = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    orphans = keys.join(parents, key, "left_anti")
    return orphans.agg(*_rule(table, f"foreign_key:{key}", F.sum("n")))


def audit_foreign_keys(checks: list[tuple[str, str, DataFrame, DataFrame, str]]) -> DataFrame:
    """``checks`` holds ``(table, key, child, parent, parent_key)``."""
    return _union([foreign_key_violations(child, key, parent, pkey, table)
                   for table, key, child, parent, pkey in checks])


def audit_not_null(invoices_silver: DataFrame, treatments_silver: DataFrame,
                   quotes_silver: DataFrame) -> DataFrame:
    """Missing required values: NULL, spaces only, or (for dates) not a day-first date."""
    def missing_date(c):
        return is_blank(c) | day_first_date(c).isNull()

    inv = invoices_silver.agg(F.count_if(missing_date("fecha_factura")).alias("a"),
                              F.count_if(F.col("id_paciente").isNull()).alias("b"))
    inv = inv.selectExpr("stack(2, 'not_null:fecha_factura', a, 'not_null:id_paciente', b) as (rule, violations)") \
             .select(F.lit("facturas_silver").alias("table_name"), "rule", F.col("violations").cast("bigint"))
    tre = treatments_silver.agg(*_rule("tratamientos_silver", "not_null:fecha_inicio",
                                       F.count_if(missing_date("fecha_inicio"))))
    quo = quotes_silver.agg(*_rule("presupuestos_silver", "not_null:id_paciente",
                                   F.count_if(is_blank("id_paciente"))))
    return _union([inv, tre, quo])


def audit_domains(treatments_silver: DataFrame, quotes_silver: DataFrame,
                  treatment_statuses=TREATMENT_STATUSES, quote_statuses=QUOTE_STATUSES) -> DataFrame:
    """Status values outside the allowed lists, compared lowercased but untrimmed; NULL passes."""
    def outside(c, allowed):
        v = F.lower(F.col(c))
        return v.isNotNull() & ~v.isin(*allowed)

    tre = treatments_silver.agg(*_rule("tratamientos_silver", "domain:estado_tratamiento",
                                       F.count_if(outside("estado_tratamiento", treatment_statuses))))
    quo = quotes_silver.agg(*_rule("presupuestos_silver", "domain:estado",
                                   F.count_if(outside("estado", quote_statuses))))
    return _union([tre, quo])


def is_missing_text(c) -> F.Column:
    """NULL, spaces only, or the export's ``-`` placeholder for "no value"."""
    return is_blank(c) | (F.trim(c) == "-")


def audit_types(raw: DataFrame, table: str, declared: list[tuple[str, str]],
                parsers: dict | None = None, max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Values that do not fit their column: one row per check, zero counts included.

    ``raw`` holds the export's columns under their declared names, before any
    cast.  ``type:`` counts text that does not convert to the declared type,
    ``parse:`` text that the cleaning's parser (``parsers``, column -> function
    of a column) turns into NULL, and ``length:`` text longer than allowed.
    Missing values (see :func:`is_missing_text`) pass every check.  All checks
    of one export are a single aggregate, so each export is scanned once.
    """
    checks = []
    for name, dtype in declared:
        if name not in raw.columns:
            continue
        c = F.col(f"`{name}`").cast("string")
        if dtype != "string":
            checks.append((f"type:{name}", F.count_if(~is_missing_text(c) & F.trim(c).try_cast(dtype).isNull())))
        if parsers and name in parsers:
            checks.append((f"parse:{name}", F.count_if(~is_missing_text(c) & parsers[name](c).isNull())))
        if max_lengths and name in max_lengths:
            checks.append((f"length:{name}", F.count_if(F.length(c) > max_lengths[name])))
    if not checks:
        return raw.sparkSession.createDataFrame([], "table_name string, rule string, violations bigint")
    agg = raw.agg(*[expr.alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    stack = ", ".join(f"'{rule}', c{i}" for i, (rule, _) in enumerate(checks))
    return agg.selectExpr(f"'{table}' as table_name", f"stack({len(checks)}, {stack}) as (rule, violations)") \
              .select("table_name", "rule", F.col("violations").cast("bigint"))


CONFLICT_COLUMNS = sorted(["fecha_nacimiento", "edad", "calle", "localidad", "cp", "pais", "movil",
                           "sexo", "fecha_alta"])


def duplicate_patient_conflicts(patients: DataFrame) -> DataFrame:
    """Padded ids on two or more rows, with the attributes holding two or more distinct values."""
    # Two or more distinct non-NULL values is exactly min <> max, which Spark
    # aggregates partially before the shuffle (distinct counts would not).
    g = patients.groupBy("id_paciente").agg(
        F.count(F.lit(1)).alias("filas"),
        *[(F.min(c) != F.max(c)).alias(c) for c in CONFLICT_COLUMNS])
    names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CONFLICT_COLUMNS]))
    return (g.where(F.col("filas") >= 2)
            .select("id_paciente", F.col("filas").cast("bigint"), names.alias("columnas")))

"""Reference SQL (DuckDB dialect) stating what each job returns.

The exports are registered as views under their table names.  Every constant
is one self-contained statement written from the same rules as the jobs, but
with plain SQL and exact integer arithmetic for money and percentages, so a
disagreement with the Spark job points at a bug on one side.  Jobs whose
result depends on a run (written paths, stream progress) are stated by the
rows they must produce.
"""

from __future__ import annotations


def _day_first(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


def _iso_or_day_first(c: str) -> str:
    iso = r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    return (f"CASE WHEN regexp_full_match({c}, '{iso}') "
            f"THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) ELSE {_day_first(c)} END")


def _plain_amount(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({c} AS DECIMAL(18,2)) END")


def _spanish_amount(c: str) -> str:
    return (f"CASE WHEN trim({c}) <> '' "
            f"THEN TRY_CAST(replace(replace({c}, '.', ''), ',', '.') AS DECIMAL(18,2)) END")


def _integer(c: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {typ}) END"


def _pad(c: str) -> str:
    return f"CASE WHEN length(CAST({c} AS VARCHAR)) >= 5 THEN CAST({c} AS VARCHAR) ELSE lpad(CAST({c} AS VARCHAR), 5, '0') END"


def _staff_key(c: str) -> str:
    return f"trim(replace(replace(lower({c}), 'dra. ', ''), 'dr. ', ''))"


def _label(c: str) -> str:
    return f"trim(split_part({c}, ' - ', 2))"


def _rdiv(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (HUGEINT); NULL when ``den`` is 0."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def _scaled(units: str, scale: int) -> str:
    """An integer count of ``10**-scale`` units as an exact decimal."""
    return f"(CAST({units} AS DECIMAL(38,0)) / {10 ** scale}::DECIMAL(38,0))"


def _round_div(num: str, den: str, scale: int) -> str:
    """Integer ``num / den`` rounded half away from zero to ``scale`` decimals."""
    return _scaled(_rdiv(f"CAST({num} AS HUGEINT) * {10 ** scale}", den), scale)


def _cents(c: str) -> str:
    return f"CAST(({c}) * 100 AS HUGEINT)"


def _mean2(c: str) -> str:
    """Exact mean of a money column, rounded half away from zero to cents."""
    return f"CAST({_scaled(_rdiv(f'sum({_cents(c)})', f'count({c})'), 2)} AS DECIMAL(18,2))"


def _money_div(total: str, count: str) -> str:
    return f"CAST({_scaled(_rdiv(_cents(total), count), 2)} AS DECIMAL(18,2))"


def _pct_counts(part: str, whole: str) -> str:
    return f"CAST({_round_div(f'({part}) * 100', whole, 2)} AS DECIMAL(10,2))"


def _pct_money(part: str, whole: str) -> str:
    return f"CAST({_scaled(_rdiv(f'{_cents(part)} * 10000', _cents(whole)), 2)} AS DECIMAL(10,2))"


MONTHS = ("['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre',"
          "'Octubre','Noviembre','Diciembre']")
WEEKDAYS = "['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo']"
CAL_START, CAL_END = "DATE '2026-01-01'", "DATE '2027-12-31'"

GOLD_INVOICES = f"""gi AS (
  SELECT id_factura, {_day_first('fecha_factura')} AS fecha_factura,
         {_day_first('fecha_tratamiento')} AS fecha_tratamiento, CAST(id_paciente AS BIGINT) AS id_paciente,
         nif, localidad, CAST(cp AS INTEGER) AS cp, tratamiento,
         CAST(dias_hasta_facturacion AS INTEGER) AS dias_hasta_facturacion, lower(profesional) AS profesional,
         metodo_de_pago AS metodo_pago, CAST(importe AS DECIMAL(18,2)) AS importe,
         CAST(importe_iva AS DECIMAL(18,2)) AS importe_iva
  FROM facturas_silver)"""

GOLD_PAYMENTS = f"""gp AS (
  SELECT CAST(id_cobro AS BIGINT) AS id_cobro, {_day_first('fecha_cobro')} AS fecha_cobro,
         {_day_first('fecha_tratamiento')} AS fecha_tratamiento, CAST(id_paciente AS BIGINT) AS id_paciente,
         tratamiento, metodo_de_pago, facturado, pago_completo, pago_pendiente,
         lower(profesional) AS profesional, {_plain_amount('total_cobro')} AS total_cobro
  FROM cobros_silver WHERE total_cobro IS NOT NULL)"""

GOLD_PATIENTS = f"""gpa AS (
  SELECT {_pad('id_paciente')} AS id_paciente, {_day_first('fecha_nacimiento')} AS fecha_nacimiento,
         {_integer('edad', 'INTEGER')} AS edad, trim(calle) AS calle, upper(trim(localidad)) AS localidad,
         cp, pais, movil, lower(trim(sexo)) AS sexo, {_day_first('fecha_alta')} AS fecha_alta
  FROM pacientes_silver WHERE id_paciente IS NOT NULL AND trim(id_paciente) <> '')"""

GOLD_QUOTES = f"""gq AS (
  SELECT {_integer('id_presupuesto', 'BIGINT')} AS id_presupuesto, CAST(NULL AS VARCHAR) AS nombre_presupuesto,
         id_paciente, lower(estado_presupuesto) AS estado, motivo_rechazo AS motivo,
         {_day_first('fecha_inicio')} AS fecha_presupuesto, {_day_first('vencimiento')} AS fecha_vencimiento,
         {_spanish_amount('cobro_total')} AS importe_presupuesto,
         {_spanish_amount('cobro_total_iva')} AS importe_presupuesto_iva, enviado
  FROM presupuestos_silver WHERE id_presupuesto IS NOT NULL AND id_presupuesto <> '')"""

GOLD_PROFESSIONALS = """gpr AS (
  SELECT CAST(row_number() OVER (ORDER BY nombre_profesional NULLS LAST, especialidad NULLS LAST) AS BIGINT)
           AS id_profesional,
         trim(nombre_profesional) AS nombre_profesional, trim(especialidad) AS especialidad
  FROM profesionales_silver)"""

GOLD_TREATMENTS = f"""gt AS (
  SELECT id_tratamiento, id_paciente, dientes, nro_dientes, {_day_first('fecha_inicio')} AS fecha_inicio,
         {_day_first('fecha_fin')} AS fecha_fin, lower(profesional) AS profesional,
         lower(estado_tratamiento) AS estado_tratamiento
  FROM tratamientos_silver)"""

GOLD_APPOINTMENTS_NO_ID = f"""ga AS (
  SELECT {_iso_or_day_first('cita')} AS fecha_cita, hora_inicio, hora_fin, duracion_cita, estado, paciente,
         telefono, lower(profesional) AS profesional, gabinete, tratamiento, tipo_de_cita,
         observaciones AS observacion
  FROM citas_silver)"""

DIM_PROFESSIONAL = """dpr AS (
  SELECT CAST(row_number() OVER (ORDER BY id_profesional) AS BIGINT) AS id_profesional_sk, id_profesional,
         nombre_profesional AS nombre_completo, especialidad AS tipo_profesional
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(trim(nombre_profesional)) ORDER BY id_profesional) AS r
        FROM gpr) WHERE r = 1)"""

CALENDAR = f"""cal AS (
  SELECT CAST(d AS DATE) AS fecha, CAST(year(d) AS INTEGER) AS anio, CAST(quarter(d) AS INTEGER) AS trimestre,
         CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia,
         {MONTHS}[month(d)] AS nombre_mes, {WEEKDAYS}[isodow(d)] AS nombre_dia,
         CAST(week(d) AS INTEGER) AS semana
  FROM range({CAL_START}, {CAL_END} + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))"""

_INV_ORDER = 'gi.fecha_factura NULLS LAST, gi.id_factura NULLS LAST, gi.fecha_factura NULLS LAST, gi.fecha_tratamiento NULLS LAST, gi.id_paciente NULLS LAST, gi.nif NULLS LAST, gi.localidad NULLS LAST, gi.cp NULLS LAST, gi.tratamiento NULLS LAST, gi.dias_hasta_facturacion NULLS LAST, gi.profesional NULLS LAST, gi.metodo_pago NULLS LAST, gi.importe NULLS LAST, gi.importe_iva NULLS LAST'

# Keys that facts can refer to, by what identifies them in the exports; a fact row keeps a reference only if it is known.
PATIENTS = "dp AS (SELECT id_paciente AS id_paciente_sk, id_paciente AS nombre_paciente, max(edad) AS edad FROM gpa GROUP BY ALL)"
STAFF = """dpr AS (
  SELECT lower(nombre_profesional) AS id_profesional_sk, arg_min(nombre_profesional, id_profesional) AS nombre_completo
  FROM gpr GROUP BY 1)"""
LABELS = f"""dl AS (
  SELECT tratamiento AS id_tratamiento_fact_sk, {_label('tratamiento')} AS tratamiento_limpio
  FROM gi WHERE tratamiento IS NOT NULL GROUP BY tratamiento)"""


def _references(t: str) -> str:
    known = [(_pad(f"{t}.id_paciente"), "id_paciente_sk", "dp"), (_staff_key(f"{t}.profesional"), "id_profesional_sk", "dpr"),
             (f"{t}.tratamiento", "id_tratamiento_fact_sk", "dl")]
    return ", ".join(f"CASE WHEN {value} IN (SELECT {key} FROM {table}) THEN {value} END AS {key}" for value, key, table in known)


FACT_INVOICES = f"""fi AS (
  SELECT row_number() OVER (ORDER BY {_INV_ORDER}) AS id_fact, {_references('gi')}, fecha_factura AS fecha,
         importe AS ingreso, importe_iva, metodo_pago
  FROM gi)"""
FACT_PAYMENTS = f"""fp AS (
  SELECT {_references('gp')}, fecha_cobro AS fecha, total_cobro AS ingreso, metodo_de_pago FROM gp WHERE total_cobro > 0)"""

# Chains of CTEs each statement may need.
STAR = ",\n".join([GOLD_INVOICES, GOLD_PATIENTS, GOLD_PROFESSIONALS, PATIENTS, STAFF, LABELS])
STAR_FI = STAR + ",\n" + FACT_INVOICES
STAR_FP = ",\n".join([STAR, GOLD_PAYMENTS, FACT_PAYMENTS])
STAR_BOTH = ",\n".join([STAR, FACT_INVOICES, GOLD_PAYMENTS, FACT_PAYMENTS])


def _with(ctes: str, body: str) -> str:
    """``WITH ctes body``; a body starting with a comma adds more CTEs first."""
    return f"WITH {ctes}{body}" if body.startswith(",") else f"WITH {ctes}\n{body}"


REVENUE_MONTHLY_ROWS = f"""rm AS (
  SELECT c.anio, c.mes, c.nombre_mes, CAST(sum(fi.ingreso) AS DECIMAL(28,2)) AS facturacion
  FROM fi JOIN cal c ON c.fecha = fi.fecha GROUP BY c.anio, c.mes, c.nombre_mes)"""

SQL: dict[str, str] = {}

# ---------------------------------------------------------------- gold
SQL["gold_appointments"] = _with(GOLD_APPOINTMENTS_NO_ID,
                                 "SELECT CAST(row_number() OVER () AS BIGINT) AS id_cita, * FROM ga")
SQL["gold_invoices"] = _with(GOLD_INVOICES, "SELECT * FROM gi")
SQL["gold_payments"] = _with(GOLD_PAYMENTS, "SELECT * FROM gp")
SQL["gold_patients"] = _with(GOLD_PATIENTS, "SELECT * FROM gpa")
SQL["gold_quotes"] = _with(GOLD_QUOTES, "SELECT * EXCLUDE (enviado) FROM gq")
SQL["gold_professionals"] = _with(GOLD_PROFESSIONALS, "SELECT * FROM gpr")
SQL["gold_treatments"] = _with(GOLD_TREATMENTS, "SELECT * FROM gt")
SQL["anonymize_patients"] = _with(GOLD_PATIENTS, "SELECT * EXCLUDE (calle, movil, fecha_nacimiento) FROM gpa")
SQL["anonymize_invoices"] = _with(GOLD_INVOICES, "SELECT * EXCLUDE (nif) FROM gi")

# ---------------------------------------------------------------- dimensions
SQL["dim_professional"] = _with(",\n".join([GOLD_PROFESSIONALS, DIM_PROFESSIONAL]), "SELECT * FROM dpr")
SQL["dim_calendar"] = _with(CALENDAR, "SELECT * FROM cal")
SQL["dim_observed_dates"] = _with(",\n".join([GOLD_TREATMENTS, GOLD_INVOICES, GOLD_PAYMENTS, GOLD_QUOTES]), f"""
SELECT fecha, CAST(day(fecha) AS INTEGER) AS dia, CAST(week(fecha) AS INTEGER) AS semana,
       CAST(month(fecha) AS INTEGER) AS mes, CAST(year(fecha) AS INTEGER) AS anio,
       CAST(quarter(fecha) AS INTEGER) AS trimestre, CAST(ceil(month(fecha) / 4) AS INTEGER) AS cuatrimestre,
       {WEEKDAYS}[isodow(fecha)] AS dia_semana_texto, {MONTHS}[month(fecha)] AS mes_texto
FROM (SELECT fecha_inicio AS fecha FROM gt UNION SELECT fecha_factura FROM gi
      UNION SELECT fecha_cobro FROM gp UNION SELECT fecha_presupuesto FROM gq) WHERE fecha IS NOT NULL""")

SQL["merge_patients"] = f"""
WITH inv AS (
  SELECT {_pad('id_paciente')} AS id_paciente, CAST(nif AS VARCHAR) AS nif, CAST(localidad AS VARCHAR) AS localidad,
         CAST(cp AS VARCHAR) AS cp, CAST(pais AS VARCHAR) AS pais,
         row_number() OVER (PARTITION BY {_pad('id_paciente')}
                            ORDER BY nif NULLS FIRST, localidad NULLS FIRST, CAST(cp AS VARCHAR) NULLS FIRST,
                                     pais NULLS FIRST) AS r
  FROM facturas_silver WHERE id_paciente IS NOT NULL),
first AS (SELECT id_paciente, nif, localidad, cp, pais FROM inv WHERE r = 1),
quo AS (SELECT DISTINCT {_pad('id_paciente')} AS id_paciente FROM presupuestos_silver
        WHERE id_paciente IS NOT NULL AND trim(id_paciente) <> '')
SELECT * FROM first
UNION ALL
SELECT id_paciente, NULL, NULL, NULL, NULL FROM quo WHERE id_paciente NOT IN (SELECT id_paciente FROM first)"""

SQL["merge_treatments"] = """
WITH codes AS (
  SELECT trim(substr(tratamiento, 1, strpos(tratamiento, ' - ') - 1)) AS id_tratamiento,
         trim(substr(tratamiento, strpos(tratamiento, ' - ') + 3)) AS nombre_tratamiento
  FROM facturas_silver WHERE strpos(tratamiento, ' - ') > 0)
SELECT id_tratamiento, min(nombre_tratamiento) AS nombre_tratamiento FROM codes GROUP BY id_tratamiento"""

SQL["merge_professionals"] = """
WITH listed AS (
  SELECT trim(nombre_profesional) AS id_profesional, trim(nombre_profesional) AS nombre_profesional,
         min(trim(especialidad)) AS especialidad
  FROM profesionales_silver GROUP BY trim(nombre_profesional)),
seen AS (SELECT profesional AS id_profesional FROM tratamientos_silver UNION SELECT profesional FROM facturas_silver
         UNION SELECT profesional FROM cobros_silver)
SELECT * FROM listed
UNION ALL
SELECT id_profesional, NULL, NULL FROM seen
WHERE id_profesional IS NOT NULL AND id_profesional NOT IN (SELECT id_profesional FROM listed)"""

SQL["merge_appointments"] = _with(GOLD_APPOINTMENTS_NO_ID, """
SELECT CAST(row_number() OVER () AS VARCHAR) AS id_cita, paciente AS id_paciente, profesional AS id_profesional,
       tratamiento AS id_tratamiento, fecha_cita, estado AS estado_cita FROM ga""")

# ---------------------------------------------------------------- facts
SQL["fact_key_misses"] = _with(STAR_BOTH, """
SELECT 'fact_cobros' AS table_name, k AS key_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS misses
FROM (SELECT 'id_paciente_sk' AS k, id_paciente_sk AS v FROM fp UNION ALL
      SELECT 'id_profesional_sk', id_profesional_sk FROM fp UNION ALL
      SELECT 'id_tratamiento_fact_sk', id_tratamiento_fact_sk FROM fp) GROUP BY k
UNION ALL
SELECT 'fact_facturacion', k, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT)
FROM (SELECT 'id_paciente_sk' AS k, id_paciente_sk AS v FROM fi UNION ALL
      SELECT 'id_profesional_sk', id_profesional_sk FROM fi UNION ALL
      SELECT 'id_tratamiento_fact_sk', id_tratamiento_fact_sk FROM fi) GROUP BY k""")

SQL["fact_ledger"] = _with(",\n".join([GOLD_INVOICES, GOLD_PAYMENTS, GOLD_QUOTES]), f"""
SELECT CAST(row_number() OVER (ORDER BY fecha_evento NULLS LAST, id_paciente NULLS LAST, id_tratamiento NULLS LAST, id_profesional NULLS LAST, id_factura_ref NULLS LAST, importe_facturado NULLS LAST, iva_facturado NULLS LAST, id_cobro_ref NULLS LAST, importe_cobrado NULLS LAST, pago_pendiente_actual NULLS LAST, metodo_pago NULLS LAST, id_presupuesto_ref NULLS LAST, monto_presupuestado NULLS LAST, estado_presupuesto NULLS LAST, es_enviado NULLS LAST, tipo_registro NULLS LAST) AS BIGINT) AS id_hecho, * FROM (
  SELECT fecha_factura AS fecha_evento, {_pad('id_paciente')} AS id_paciente, tratamiento AS id_tratamiento,
         profesional AS id_profesional, id_factura AS id_factura_ref, importe AS importe_facturado,
         importe_iva AS iva_facturado, CAST(NULL AS BIGINT) AS id_cobro_ref, 0.00::DECIMAL(18,2) AS importe_cobrado,
         0.00::DECIMAL(18,2) AS pago_pendiente_actual, metodo_pago, CAST(NULL AS BIGINT) AS id_presupuesto_ref,
         0.00::DECIMAL(18,2) AS monto_presupuestado, CAST(NULL AS VARCHAR) AS estado_presupuesto,
         CAST(NULL AS VARCHAR) AS es_enviado, 'Factura' AS tipo_registro
  FROM gi WHERE fecha_factura IS NOT NULL
  UNION ALL
  SELECT fecha_cobro, {_pad('id_paciente')}, tratamiento, profesional, NULL, 0.00, 0.00, id_cobro, total_cobro,
         {_plain_amount('pago_pendiente')}, metodo_de_pago, NULL, 0.00, NULL, NULL, 'Cobro'
  FROM gp WHERE fecha_cobro IS NOT NULL
  UNION ALL
  SELECT fecha_presupuesto, {_pad('id_paciente')}, NULL, NULL, NULL, 0.00, 0.00, NULL, 0.00, 0.00, NULL,
         id_presupuesto, importe_presupuesto, estado, enviado, 'Presupuesto'
  FROM gq WHERE fecha_presupuesto IS NOT NULL)""")

# ---------------------------------------------------------------- audits
SQL["audit_foreign_keys"] = _with(",\n".join([STAR_BOTH, CALENDAR]), """
SELECT 'fact_cobros' AS table_name, 'foreign_key:id_paciente_sk' AS rule,
       CAST(count(*) FILTER (WHERE id_paciente_sk IS NOT NULL AND id_paciente_sk NOT IN (SELECT id_paciente_sk FROM dp)) AS BIGINT) AS violations FROM fp
UNION ALL SELECT 'fact_cobros', 'foreign_key:id_profesional_sk',
       CAST(count(*) FILTER (WHERE id_profesional_sk IS NOT NULL AND id_profesional_sk NOT IN (SELECT id_profesional_sk FROM dpr)) AS BIGINT) FROM fp
UNION ALL SELECT 'fact_cobros', 'foreign_key:id_tratamiento_fact_sk',
       CAST(count(*) FILTER (WHERE id_tratamiento_fact_sk IS NOT NULL AND id_tratamiento_fact_sk NOT IN (SELECT id_tratamiento_fact_sk FROM dl)) AS BIGINT) FROM fp
UNION ALL SELECT 'fact_cobros', 'foreign_key:fecha',
       CAST(count(*) FILTER (WHERE fecha IS NOT NULL AND fecha NOT IN (SELECT fecha FROM cal)) AS BIGINT) FROM fp
UNION ALL SELECT 'fact_facturacion', 'foreign_key:id_paciente_sk',
       CAST(count(*) FILTER (WHERE id_paciente_sk IS NOT NULL AND id_paciente_sk NOT IN (SELECT id_paciente_sk FROM dp)) AS BIGINT) FROM fi
UNION ALL SELECT 'fact_facturacion', 'foreign_key:id_profesional_sk',
       CAST(count(*) FILTER (WHERE id_profesional_sk IS NOT NULL AND id_profesional_sk NOT IN (SELECT id_profesional_sk FROM dpr)) AS BIGINT) FROM fi
UNION ALL SELECT 'fact_facturacion', 'foreign_key:id_tratamiento_fact_sk',
       CAST(count(*) FILTER (WHERE id_tratamiento_fact_sk IS NOT NULL AND id_tratamiento_fact_sk NOT IN (SELECT id_tratamiento_fact_sk FROM dl)) AS BIGINT) FROM fi
UNION ALL SELECT 'fact_facturacion', 'foreign_key:fecha',
       CAST(count(*) FILTER (WHERE fecha IS NOT NULL AND fecha NOT IN (SELECT fecha FROM cal)) AS BIGINT) FROM fi""")


def _missing_date(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '' OR ({_day_first(c)}) IS NULL)"


SQL["audit_not_null"] = f"""
SELECT 'facturas_silver' AS table_name, 'not_null:fecha_factura' AS rule,
       CAST(count(*) FILTER (WHERE {_missing_date('fecha_factura')}) AS BIGINT) AS violations FROM facturas_silver
UNION ALL SELECT 'facturas_silver', 'not_null:id_paciente', CAST(count(*) FILTER (WHERE id_paciente IS NULL) AS BIGINT)
FROM facturas_silver
UNION ALL SELECT 'tratamientos_silver', 'not_null:fecha_inicio',
       CAST(count(*) FILTER (WHERE {_missing_date('fecha_inicio')}) AS BIGINT) FROM tratamientos_silver
UNION ALL SELECT 'presupuestos_silver', 'not_null:id_paciente',
       CAST(count(*) FILTER (WHERE id_paciente IS NULL OR trim(id_paciente) = '') AS BIGINT) FROM presupuestos_silver"""

SQL["audit_domains"] = """
SELECT 'tratamientos_silver' AS table_name, 'domain:estado_tratamiento' AS rule,
       CAST(count(*) FILTER (WHERE estado_tratamiento IS NOT NULL AND lower(estado_tratamiento) NOT IN
         ('en curso', 'finalizado', 'nuevo', 'previsto', 'cancelado', 'previo', 'pendiente')) AS BIGINT) AS violations
FROM tratamientos_silver
UNION ALL
SELECT 'presupuestos_silver', 'domain:estado',
       CAST(count(*) FILTER (WHERE estado IS NOT NULL AND lower(estado) NOT IN
         ('aceptado', 'pendiente', 'rechazado', 'enviado')) AS BIGINT)
FROM presupuestos_silver"""

def _missing_text(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '' OR trim({c}) = '-')"


def _type_check(table: str, c: str, typ: str) -> str:
    text = f"CAST({c} AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, 'type:{c}' AS rule, CAST(count(*) FILTER (WHERE NOT "
            f"{_missing_text(text)} AND TRY_CAST(trim({text}) AS {typ}) IS NULL) AS BIGINT) AS violations FROM {table}")


def _parse_check(table: str, c: str, parsed: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'parse:{c}' AS rule, CAST(count(*) FILTER (WHERE NOT "
            f"{_missing_text(c)} AND ({parsed}) IS NULL) AS BIGINT) AS violations FROM {table}")


SQL["audit_types"] = "\nUNION ALL\n".join([
    _parse_check("citas_silver", "cita", _iso_or_day_first("cita")),
    _type_check("cobros_silver", "id_cobro", "BIGINT"),
    _parse_check("cobros_silver", "fecha_cobro", _day_first("fecha_cobro")),
    _type_check("cobros_silver", "id_paciente", "BIGINT"),
    _parse_check("cobros_silver", "fecha_tratamiento", _day_first("fecha_tratamiento")),
    _parse_check("cobros_silver", "pago_pendiente", _plain_amount("pago_pendiente")),
    _parse_check("cobros_silver", "total_cobro", _plain_amount("total_cobro")),
    _parse_check("facturas_silver", "fecha_factura", _day_first("fecha_factura")),
    _type_check("facturas_silver", "id_paciente", "BIGINT"),
    _type_check("facturas_silver", "cp", "INTEGER"),
    _parse_check("facturas_silver", "fecha_tratamiento", _day_first("fecha_tratamiento")),
    _type_check("facturas_silver", "dias_hasta_facturacion", "INTEGER"),
    _type_check("facturas_silver", "importe", "DECIMAL(18,2)"),
    _type_check("facturas_silver", "importe_iva", "DECIMAL(18,2)"),
    _parse_check("pacientes_silver", "fecha_nacimiento", _day_first("fecha_nacimiento")),
    _parse_check("pacientes_silver", "edad", _integer("edad", "INTEGER")),
    _parse_check("pacientes_silver", "fecha_alta", _day_first("fecha_alta")),
    _parse_check("presupuestos_silver", "id_presupuesto", _integer("id_presupuesto", "BIGINT")),
    _parse_check("presupuestos_silver", "fecha_inicio", _day_first("fecha_inicio")),
    _parse_check("presupuestos_silver", "vencimiento", _day_first("vencimiento")),
    _parse_check("presupuestos_silver", "cobro_total", _spanish_amount("cobro_total")),
    _parse_check("presupuestos_silver", "cobro_total_iva", _spanish_amount("cobro_total_iva")),
    _parse_check("tratamientos_silver", "fecha_inicio", _day_first("fecha_inicio")),
    _parse_check("tratamientos_silver", "fecha_fin", _day_first("fecha_fin")),
])

_CONFLICT = ["calle", "cp", "edad", "fecha_alta", "fecha_nacimiento", "localidad", "movil", "pais", "sexo"]
SQL["duplicate_patient_conflicts"] = _with(GOLD_PATIENTS, f"""
SELECT id_paciente, CAST(count(*) AS BIGINT) AS filas,
       list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) >= 2 THEN '{c}' END" for c in _CONFLICT)}],
                   lambda x: x IS NOT NULL) AS columnas
FROM gpa GROUP BY id_paciente HAVING count(*) >= 2""")

# ---------------------------------------------------------------- revenue
SQL["revenue_total"] = _with(STAR_FI, "SELECT CAST(sum(ingreso) AS DECIMAL(28,2)) AS facturacion_total FROM fi")
SQL["revenue_monthly"] = _with(",\n".join([STAR_FI, CALENDAR, REVENUE_MONTHLY_ROWS]),
                               "SELECT anio, mes, nombre_mes, facturacion FROM rm ORDER BY anio, mes")
SQL["revenue_by_month"] = _with(",\n".join([STAR_FI, CALENDAR, REVENUE_MONTHLY_ROWS]),
                                "SELECT anio, mes, facturacion FROM rm ORDER BY anio, mes")
SQL["best_months"] = _with(",\n".join([STAR_FI, CALENDAR, REVENUE_MONTHLY_ROWS]), """
SELECT anio, mes, facturacion,
       CAST(row_number() OVER (ORDER BY facturacion DESC NULLS FIRST, anio, mes) AS INTEGER) AS posicion
FROM rm""")
SQL["revenue_by_term"] = _with(STAR_FI, """
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(ceil(month(fecha) / 4) AS INTEGER) AS cuatrimestre,
       CAST(sum(ingreso) AS DECIMAL(28,2)) AS facturacion
FROM fi WHERE fecha IS NOT NULL GROUP BY 1, 2""")
SQL["revenue_growth"] = _with(",\n".join([STAR_FI, CALENDAR, REVENUE_MONTHLY_ROWS]), f""",
months AS (SELECT CAST(m AS DATE) AS m FROM range(
  (SELECT make_date(min(anio * 100 + mes) // 100, min(anio * 100 + mes) % 100, 1) FROM rm),
  (SELECT make_date(max(anio * 100 + mes) // 100, max(anio * 100 + mes) % 100, 1) FROM rm) + INTERVAL 1 MONTH,
  INTERVAL 1 MONTH) t(m)),
filled AS (
  SELECT CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes,
         CAST(coalesce(rm.facturacion, 0) AS DECIMAL(28,2)) AS facturacion
  FROM months LEFT JOIN rm ON rm.anio = year(m) AND rm.mes = month(m)),
lagged AS (SELECT *, lag(facturacion) OVER (ORDER BY anio, mes) AS prev FROM filled)
SELECT anio, mes, facturacion, CAST(facturacion - prev AS DECIMAL(28,2)) AS cambio,
       CASE WHEN prev <> 0 THEN {_pct_money('facturacion - prev', 'prev')} END AS pct_cambio,
       facturacion = max(facturacion) OVER () AS es_pico
FROM lagged""")

SQL["revenue_ratios"] = _with(",\n".join([STAR_FI, GOLD_APPOINTMENTS_NO_ID]), f""",
t AS (SELECT CAST(sum(ingreso) AS DECIMAL(28,2)) AS facturacion_total,
             CAST(count(DISTINCT id_paciente_sk) AS BIGINT) AS pacientes FROM fi),
c AS (SELECT CAST(count(*) FILTER (WHERE lower(trim(estado)) = 'realizada') AS BIGINT) AS citas_realizadas FROM ga)
SELECT facturacion_total, pacientes, citas_realizadas,
       {_money_div('facturacion_total', 'pacientes')} AS por_paciente,
       {_money_div('facturacion_total', 'citas_realizadas')} AS por_cita
FROM t, c""")

# ---------------------------------------------------------------- patients
PER_PATIENT = f"""pp AS (
  SELECT dp.nombre_paciente, CAST(sum(fi.ingreso) AS DECIMAL(28,2)) AS total, CAST(count(*) AS BIGINT) AS lineas,
         {_mean2('fi.ingreso')} AS media
  FROM fi JOIN dp ON dp.id_paciente_sk = fi.id_paciente_sk GROUP BY dp.nombre_paciente)"""
SQL["revenue_per_patient"] = _with(",\n".join([STAR_FI, PER_PATIENT]), """
SELECT nombre_paciente, total AS total_ingresos, lineas AS num_cobros, media AS ingreso_medio FROM pp""")
SQL["patient_value_ranking"] = _with(",\n".join([STAR_FI, PER_PATIENT]), """
SELECT nombre_paciente, lineas AS num_cobros, total AS total_gastado, media AS ingreso_medio FROM pp""")
SQL["top_patients"] = _with(",\n".join([STAR_FI, PER_PATIENT]), """
SELECT nombre_paciente, total AS total_gastado, lineas AS num_cobros FROM pp
ORDER BY total DESC NULLS FIRST, nombre_paciente LIMIT 5""")
SQL["recurring_patients"] = _with(",\n".join([STAR_FI, PER_PATIENT]), """
SELECT nombre_paciente, lineas AS num_cobros, total AS total_cobrado FROM pp
ORDER BY lineas DESC, nombre_paciente LIMIT 5""")
SQL["active_patients_monthly"] = _with(",\n".join([STAR_FI, CALENDAR]), """
SELECT c.anio, c.mes, CAST(count(DISTINCT fi.id_paciente_sk) AS BIGINT) AS nuevos_pacientes
FROM fi JOIN cal c ON c.fecha = fi.fecha GROUP BY c.anio, c.mes""")
SQL["patient_age_bands"] = _with(",\n".join([STAR_FI]), f""",
band AS (SELECT id_paciente_sk, CASE WHEN edad IS NULL THEN 'unknown' WHEN edad < 30 THEN '<30'
                                     WHEN edad < 35 THEN '30-34' ELSE '>=35' END AS banda FROM dp),
per AS (SELECT id_paciente_sk, sum(CAST(ingreso * 100 AS HUGEINT)) AS cents, count(ingreso) AS n
        FROM fi GROUP BY id_paciente_sk),
g AS (SELECT banda, count(*) AS pacientes, sum(cents) AS cents, sum(n) AS n
      FROM band LEFT JOIN per USING (id_paciente_sk) GROUP BY banda)
SELECT banda, CAST(pacientes AS BIGINT) AS pacientes,
       {_pct_counts('pacientes', '(SELECT count(*) FROM dp)')} AS pct_pacientes,
       CAST(CAST(cents AS DECIMAL(38,0)) / 100 AS DECIMAL(28,2)) AS ingresos,
       CAST({_scaled(_rdiv('cents', 'coalesce(n, 0)'), 2)} AS DECIMAL(18,2)) AS ticket_medio
FROM g""")
SQL["average_ticket"] = _with(STAR_FI, f"SELECT {_mean2('ingreso')} AS ingreso_medio_por_cita FROM fi")

# ---------------------------------------------------------------- treatments
TREATMENT_GROUPS = f"""tg AS (
  SELECT dl.tratamiento_limpio, CAST(count(*) AS BIGINT) AS num_ventas,
         CAST(sum(fi.ingreso) AS DECIMAL(28,2)) AS ingresos, {_mean2('fi.ingreso')} AS ticket_medio
  FROM fi JOIN dl ON dl.id_tratamiento_fact_sk = fi.id_tratamiento_fact_sk GROUP BY dl.tratamiento_limpio)"""
SQL["treatment_sales"] = _with(",\n".join([STAR_FI, TREATMENT_GROUPS]), f"""
SELECT tratamiento_limpio, num_ventas, ingresos,
       CASE WHEN sum(ingresos) OVER () <> 0 THEN {_pct_money('ingresos', 'sum(ingresos) OVER ()')} END AS pct_ingresos
FROM tg""")
SQL["best_selling_treatments"] = _with(",\n".join([STAR_FI, TREATMENT_GROUPS]),
                                       "SELECT tratamiento_limpio, num_ventas, ingresos FROM tg")
SQL["treatment_ticket"] = _with(",\n".join([STAR_FI, TREATMENT_GROUPS]),
                                "SELECT tratamiento_limpio, num_ventas, ticket_medio FROM tg")
SQL["treatment_ranking"] = _with(",\n".join([STAR_FI, TREATMENT_GROUPS]), """
SELECT tratamiento_limpio, num_ventas,
       CAST(rank() OVER (ORDER BY num_ventas DESC) AS INTEGER) AS rank_mas_vendido,
       CAST(rank() OVER (ORDER BY num_ventas ASC) AS INTEGER) AS rank_menos_vendido
FROM tg""")
SQL["treatment_concentration"] = _with(",\n".join([STAR_FI, TREATMENT_GROUPS]), f""",
o AS (SELECT tratamiento_limpio, ingresos,
             row_number() OVER (ORDER BY ingresos DESC NULLS LAST, tratamiento_limpio) AS posicion,
             sum(ingresos) OVER (ORDER BY ingresos DESC NULLS LAST, tratamiento_limpio
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acumulado,
             sum(ingresos) OVER () AS total FROM tg)
SELECT CAST(posicion AS INTEGER) AS posicion, tratamiento_limpio, ingresos,
       CASE WHEN total <> 0 THEN {_pct_money('acumulado', 'total')} END AS pct_acumulado
FROM o""")

# ---------------------------------------------------------------- staff and payments
STAFF_GROUPS = f"""sg AS (
  SELECT dpr.nombre_completo, CAST(count(*) AS BIGINT) AS num_cobros,
         CAST(sum(fi.ingreso) AS DECIMAL(28,2)) AS facturacion, {_mean2('fi.ingreso')} AS ticket_medio
  FROM fi JOIN dpr ON dpr.id_profesional_sk = fi.id_profesional_sk GROUP BY dpr.nombre_completo)"""
SQL["professional_ticket"] = _with(",\n".join([STAR_FI, STAFF_GROUPS]), "SELECT nombre_completo, ticket_medio FROM sg")
SQL["professional_revenue"] = _with(",\n".join([STAR_FI, STAFF_GROUPS]), """
SELECT nombre_completo AS profesional, num_cobros, facturacion, ticket_medio FROM sg""")
SQL["professional_collections"] = _with(STAR_FP, """
SELECT dpr.nombre_completo AS profesional, CAST(sum(fp.ingreso) AS DECIMAL(28,2)) AS facturacion
FROM fp JOIN dpr ON dpr.id_profesional_sk = fp.id_profesional_sk GROUP BY dpr.nombre_completo""")
SQL["collections_by_method"] = _with(STAR_FP, """
SELECT metodo_de_pago, CAST(sum(ingreso) AS DECIMAL(28,2)) AS total FROM fp GROUP BY metodo_de_pago""")
SQL["invoiced_vs_collected_monthly"] = _with(",\n".join([STAR_BOTH, CALENDAR, REVENUE_MONTHLY_ROWS]), """,
col AS (SELECT c.anio, c.mes, CAST(sum(fp.ingreso) AS DECIMAL(28,2)) AS cobrado
        FROM fp JOIN cal c ON c.fecha = fp.fecha GROUP BY c.anio, c.mes)
SELECT coalesce(rm.anio, col.anio) AS anio, coalesce(rm.mes, col.mes) AS mes, rm.facturacion AS facturado,
       col.cobrado, CAST(rm.facturacion - col.cobrado AS DECIMAL(28,2)) AS diferencia
FROM rm FULL JOIN col ON rm.anio = col.anio AND rm.mes = col.mes""")

# ---------------------------------------------------------------- quotes and appointments
SQL["quote_acceptance"] = _with(GOLD_QUOTES, f"""
SELECT CAST(count(*) AS BIGINT) AS total_presupuestos,
       CAST(count(*) FILTER (WHERE estado = 'accepted') AS BIGINT) AS aceptados,
       CAST(count(*) FILTER (WHERE estado = 'rejected') AS BIGINT) AS rechazados,
       {_pct_counts("count(*) FILTER (WHERE estado = 'accepted')", 'count(*)')} AS tasa_aceptacion,
       {_mean2("CASE WHEN estado = 'accepted' THEN importe_presupuesto END")} AS precio_medio_aceptados,
       {_mean2("CASE WHEN estado = 'rejected' THEN importe_presupuesto END")} AS precio_medio_rechazados
FROM gq""")
SQL["appointment_status"] = _with(GOLD_APPOINTMENTS_NO_ID, f"""
SELECT estado, CAST(count(*) AS BIGINT) AS total, {_pct_counts('count(*)', 'sum(count(*)) OVER ()')} AS porcentaje
FROM ga GROUP BY estado""")
_S = "lower(trim(estado))"
SQL["appointment_funnel"] = _with(GOLD_APPOINTMENTS_NO_ID, f"""
SELECT CAST(count(*) AS BIGINT) AS programadas,
       CAST(count(*) FILTER (WHERE {_S} = 'realizada') AS BIGINT) AS realizadas,
       CAST(count(*) FILTER (WHERE {_S} = 'cancelada') AS BIGINT) AS canceladas,
       CAST(count(*) FILTER (WHERE {_S} = 'no-show') AS BIGINT) AS no_shows,
       {_pct_counts(f"count(*) FILTER (WHERE {_S} = 'realizada')", 'count(*)')} AS pct_realizadas,
       {_pct_counts(f"count(*) FILTER (WHERE {_S} = 'cancelada')", 'count(*)')} AS pct_canceladas,
       {_pct_counts(f"count(*) FILTER (WHERE {_S} = 'no-show')", 'count(*)')} AS pct_no_shows,
       {_pct_counts(f"count(*) FILTER (WHERE {_S} IN ('cancelada', 'no-show'))", 'count(*)')} AS pct_perdidas
FROM ga""")
FIRSTS = """fv AS (SELECT paciente, min(fecha_cita) AS primera FROM ga GROUP BY paciente)"""
SQL["new_patients_monthly"] = _with(",\n".join([GOLD_APPOINTMENTS_NO_ID, FIRSTS]), """
SELECT CAST(year(primera) AS INTEGER) AS anio, CAST(month(primera) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS nuevos_pacientes FROM fv GROUP BY 1, 2""")
_OUTCOME = """CASE WHEN lower(trim(estado)) IN ('realizada') THEN 'realizada'
            WHEN lower(trim(estado)) IN ('cancelada', 'anulada') THEN 'cancelada'
            WHEN lower(trim(estado)) IN ('no-show', 'no show') THEN 'no-show'
            WHEN lower(trim(estado)) IN ('programada') THEN 'programada' END"""
_OUTCOME_COUNTS = """count(*) AS citas, count(*) FILTER (WHERE resultado = 'realizada') AS realizadas,
       count(*) FILTER (WHERE resultado = 'cancelada') AS canceladas,
       count(*) FILTER (WHERE resultado = 'no-show') AS no_shows,
       count(*) FILTER (WHERE resultado = 'programada') AS programadas"""
_COUNT_COLUMNS = ["citas", "realizadas", "canceladas", "no_shows", "programadas"]

SQL["weekday_activity"] = _with(GOLD_APPOINTMENTS_NO_ID, f""",
g AS (SELECT CAST(isodow(fecha_cita) AS INTEGER) AS dia, {_OUTCOME_COUNTS}
      FROM (SELECT fecha_cita, {_OUTCOME} AS resultado FROM ga WHERE fecha_cita IS NOT NULL) GROUP BY 1),
f AS (SELECT CAST(d.range AS INTEGER) AS dia, {', '.join(f'CAST(coalesce(g.{c}, 0) AS BIGINT) AS {c}' for c in _COUNT_COLUMNS)}
      FROM range(1, 8) d LEFT JOIN g ON g.dia = d.range)
SELECT dia, {WEEKDAYS}[dia] AS nombre_dia, {', '.join(_COUNT_COLUMNS)},
       {_pct_counts('citas', '(SELECT sum(citas) FROM f)')} AS pct_citas,
       {_pct_counts('canceladas + no_shows', 'citas')} AS pct_perdidas
FROM f ORDER BY dia""")

SQL["professional_attendance"] = _with(GOLD_APPOINTMENTS_NO_ID, f""",
staff AS (SELECT lower(trim(min(nombre_profesional))) AS staff_key, trim(min(nombre_profesional)) AS nombre_completo
          FROM profesionales_silver GROUP BY lower(trim(nombre_profesional))),
g AS (SELECT staff_key, {_OUTCOME_COUNTS}
      FROM (SELECT {_staff_key('profesional')} AS staff_key, {_OUTCOME} AS resultado FROM ga) GROUP BY staff_key)
SELECT coalesce(s.nombre_completo, g.staff_key) AS profesional, s.nombre_completo IS NOT NULL AS en_plantilla,
       {', '.join(f'CAST({c} AS BIGINT) AS {c}' for c in _COUNT_COLUMNS)},
       {_pct_counts('no_shows', 'citas')} AS pct_no_shows,
       {_pct_counts('canceladas + no_shows', 'citas')} AS pct_perdidas
FROM g LEFT JOIN staff s ON s.staff_key = g.staff_key""")

SQL["cohort_retention"] = _with(GOLD_APPOINTMENTS_NO_ID, f""",
pm AS (SELECT DISTINCT paciente, date_trunc('month', fecha_cita) AS m FROM ga
       WHERE paciente IS NOT NULL AND fecha_cita IS NOT NULL),
f AS (SELECT paciente, min(m) AS c FROM pm GROUP BY paciente),
g AS (SELECT f.c, CAST(date_diff('month', f.c, pm.m) AS INTEGER) AS k, count(*) AS n
      FROM pm JOIN f USING (paciente) GROUP BY 1, 2)
SELECT CAST(year(g.c) AS INTEGER) AS anio, CAST(month(g.c) AS INTEGER) AS mes, g.k AS meses_desde,
       CAST(g.n AS BIGINT) AS pacientes, CAST(z.n AS BIGINT) AS tamano_cohorte,
       {_pct_counts('g.n', 'z.n')} AS pct_cohorte
FROM g JOIN g z ON z.c = g.c AND z.k = 0""")

SQL["patient_balance"] = _with(",\n".join([GOLD_INVOICES, GOLD_PAYMENTS, GOLD_PATIENTS]), f""",
inv AS (SELECT {_pad('id_paciente')} AS paciente, sum(importe) AS facturado FROM gi GROUP BY 1),
col AS (SELECT {_pad('id_paciente')} AS paciente, sum(total_cobro) AS cobrado FROM gp GROUP BY 1),
ids AS (SELECT paciente FROM inv UNION SELECT paciente FROM col)
SELECT ids.paciente, ids.paciente IN (SELECT id_paciente FROM gpa) AND ids.paciente IS NOT NULL AS registrado,
       CAST(coalesce(inv.facturado, 0) AS DECIMAL(28,2)) AS facturado,
       CAST(coalesce(col.cobrado, 0) AS DECIMAL(28,2)) AS cobrado,
       CAST(coalesce(inv.facturado, 0) - coalesce(col.cobrado, 0) AS DECIMAL(28,2)) AS pendiente
FROM ids LEFT JOIN inv ON inv.paciente IS NOT DISTINCT FROM ids.paciente
LEFT JOIN col ON col.paciente IS NOT DISTINCT FROM ids.paciente""")

SQL["quote_rejection_reasons"] = _with(GOLD_QUOTES, f""",
r AS (SELECT CASE WHEN trim(motivo) NOT IN ('', '-') THEN trim(motivo) END AS motivo, importe_presupuesto
      FROM gq WHERE trim(estado) = 'rejected'),
g AS (SELECT motivo, count(*) AS rechazados, {_mean2('importe_presupuesto')} AS importe_medio,
             CAST(sum(importe_presupuesto) AS DECIMAL(28,2)) AS importe_total FROM r GROUP BY motivo)
SELECT motivo, CAST(rechazados AS BIGINT) AS rechazados,
       {_pct_counts('rechazados', '(SELECT sum(rechazados) FROM g)')} AS pct_rechazados, importe_medio, importe_total
FROM g""")

SQL["new_vs_returning"] = _with(GOLD_APPOINTMENTS_NO_ID, f""",
pm AS (SELECT DISTINCT paciente, date_trunc('month', fecha_cita) AS m FROM ga
       WHERE paciente IS NOT NULL AND fecha_cita IS NOT NULL),
f AS (SELECT paciente, min(m) AS first_m FROM pm GROUP BY paciente),
g AS (SELECT m, count(*) AS pacientes, count(*) FILTER (WHERE m = first_m) AS nuevos FROM pm JOIN f USING (paciente)
      GROUP BY m)
SELECT CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes, CAST(pacientes AS BIGINT) AS pacientes,
       CAST(nuevos AS BIGINT) AS nuevos, CAST(pacientes - nuevos AS BIGINT) AS recurrentes,
       {_pct_counts('nuevos', 'pacientes')} AS pct_nuevos
FROM g""")
SQL["acquisition_trend"] = _with(",\n".join([GOLD_APPOINTMENTS_NO_ID, FIRSTS]), f""",
nm AS (SELECT date_trunc('month', primera) AS m, count(*) AS n FROM fv WHERE primera IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(m AS DATE) AS m FROM range((SELECT min(m) FROM nm), (SELECT max(m) FROM nm) + INTERVAL 1 MONTH,
                                            INTERVAL 1 MONTH) t(m)),
filled AS (SELECT months.m, CAST(coalesce(nm.n, 0) AS BIGINT) AS n FROM months LEFT JOIN nm ON nm.m = months.m),
att AS (SELECT CAST(count(DISTINCT paciente) AS BIGINT) AS atendidos FROM ga
        WHERE lower(trim(estado)) = 'realizada' AND paciente IS NOT NULL)
SELECT CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes, n AS nuevos_pacientes,
       CAST(n - lag(n) OVER (ORDER BY m) AS BIGINT) AS cambio,
       CAST(sum(n) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS acumulado,
       CAST({_round_div('sum(n) OVER ()', 'count(*) OVER ()', 2)} AS DECIMAL(18,2)) AS media_mensual,
       (SELECT atendidos FROM att) AS atendidos
FROM filled""")

# ---------------------------------------------------------------- billing lag
_LAG = "dias_hasta_facturacion"
SQL["billing_lag"] = _with(GOLD_INVOICES, f"""
SELECT CAST({_round_div(f'sum({_LAG})', f'count({_LAG})', 1)} AS DECIMAL(18,1)) AS media_dias,
       CAST(quantile_cont({_LAG}, 0.5) AS DOUBLE) AS mediana_dias,
       CAST(count(*) FILTER (WHERE {_LAG} = 0) AS BIGINT) AS facturados_mismo_dia,
       {_pct_counts(f'count(*) FILTER (WHERE {_LAG} = 0)', 'count(*)')} AS pct_mismo_dia,
       CAST(count(*) FILTER (WHERE {_LAG} > 30) AS BIGINT) AS facturados_con_retraso
FROM gi""")
SQL["billing_lag_range"] = _with(GOLD_INVOICES, f"""
SELECT CAST(avg({_LAG}) AS DOUBLE) AS media_dias, min({_LAG}) AS min_dias, max({_LAG}) AS max_dias FROM gi""")

# ---------------------------------------------------------------- statistics
SQL["profile_columns"] = _with(STAR_FI, """
SELECT columna, tipo, no_nulos, filas FROM (
  SELECT 1 AS p, 'id_fact' AS columna, 'bigint' AS tipo, count(id_fact) AS no_nulos, count(*) AS filas FROM fi UNION ALL
  SELECT 2, 'id_paciente_sk', 'bigint', count(id_paciente_sk), count(*) FROM fi UNION ALL
  SELECT 3, 'id_profesional_sk', 'bigint', count(id_profesional_sk), count(*) FROM fi UNION ALL
  SELECT 4, 'id_tratamiento_fact_sk', 'bigint', count(id_tratamiento_fact_sk), count(*) FROM fi UNION ALL
  SELECT 5, 'fecha', 'date', count(fecha), count(*) FROM fi UNION ALL
  SELECT 6, 'ingreso', 'decimal(18,2)', count(ingreso), count(*) FROM fi UNION ALL
  SELECT 7, 'importe_iva', 'decimal(18,2)', count(importe_iva), count(*) FROM fi UNION ALL
  SELECT 8, 'metodo_pago', 'string', count(metodo_pago), count(*) FROM fi) ORDER BY p""")


def _describe(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS columna, CAST(count({v}) AS BIGINT) AS n, avg({v}) AS media, stddev_samp({v}) AS desviacion, "
            f"var_samp({v}) AS varianza, min({v}) AS minimo, quantile_cont({v}, 0.25) AS p25, "
            f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS maximo FROM fi")


SQL["describe_numeric"] = _with(STAR_FI, _describe("ingreso") + "\nUNION ALL\n" + _describe("importe_iva"))
SQL["density_histogram"] = _with(STAR_FI, """,
v AS (SELECT CAST(ingreso AS DOUBLE) AS x FROM fi WHERE ingreso IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS a, max(x) AS b, (max(x) - min(x)) / 50 AS w, count(DISTINCT x) AS d FROM v),
k AS (SELECT CAST(least(floor((x - a) / w) + 1, 50) AS INTEGER) AS bin FROM v, s WHERE d >= 2),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i))
SELECT bins.bin, a + (bins.bin - 1) * w AS desde, a + bins.bin * w AS hasta,
       CAST(count(k.bin) AS BIGINT) AS cuenta, count(k.bin) / (n * w) AS densidad
FROM bins CROSS JOIN s LEFT JOIN k ON k.bin = bins.bin WHERE d >= 2
GROUP BY bins.bin, a, w, n""")


def _kde(value: str) -> str:
    return _with(STAR_FI, f""",
v AS (SELECT CAST(ingreso AS DOUBLE) AS x FROM fi WHERE ingreso IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS a, max(x) AS b, stddev_samp(x) * pow(count(*), -0.2) AS h,
             count(DISTINCT x) AS d FROM v),
g AS (SELECT CAST(i AS INTEGER) AS punto, a + i * (b - a) / 499 AS x FROM range(0, 500) t(i), s WHERE d >= 2),
vc AS (SELECT {value} AS y, count(*) AS c FROM v GROUP BY 1)
SELECT g.punto, g.x, sum(vc.c * exp(-0.5 * pow((g.x - vc.y) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS densidad
FROM g CROSS JOIN vc CROSS JOIN s GROUP BY g.punto, g.x, s.n, s.h""")


SQL["kernel_density"] = _kde("x")
SQL["kernel_density_binned"] = _kde("round(x)")

FEATURES = """feat AS (
  SELECT fi.id_fact, CAST(coalesce(dp.edad, (SELECT quantile_cont(d2.edad, 0.5) FROM fi f2
                                            LEFT JOIN dp d2 ON d2.id_paciente_sk = f2.id_paciente_sk)) AS DOUBLE) AS edad,
         CAST(fi.ingreso AS DOUBLE) AS ingreso
  FROM fi LEFT JOIN dp ON dp.id_paciente_sk = fi.id_paciente_sk),
feat2 AS (SELECT * FROM feat WHERE ingreso IS NOT NULL AND edad IS NOT NULL),
split AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(id_fact AS VARCHAR)), 1, 8)) AS UBIGINT)
                          < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS conjunto FROM feat2),
model AS (SELECT regr_slope(ingreso, edad) AS pendiente, regr_intercept(ingreso, edad) AS intercepto,
                 CAST(count(*) AS BIGINT) AS filas FROM split WHERE conjunto = 'train'),
pred AS (SELECT id_fact, edad, ingreso AS real, intercepto + pendiente * edad AS prediccion
         FROM split, model WHERE conjunto = 'test'),
metrics AS (SELECT CAST(count(*) AS BIGINT) AS n,
                   CASE WHEN var_pop(real) * count(real) <> 0
                        THEN 1 - sum(pow(real - prediccion, 2)) / (var_pop(real) * count(real)) END AS r2,
                   avg(abs(real - prediccion)) AS mae, avg(pow(real - prediccion, 2)) AS mse,
                   sqrt(avg(pow(real - prediccion, 2))) AS rmse FROM pred)"""
_REG = ",\n".join([STAR_FI, FEATURES])
SQL["age_revenue_features"] = _with(_REG, "SELECT * FROM feat2")
SQL["train_test_split"] = _with(_REG, "SELECT * FROM split")
SQL["fit_linear"] = _with(_REG, "SELECT * FROM model")
SQL["predict_linear"] = _with(_REG, "SELECT * FROM pred")
SQL["regression_metrics"] = _with(_REG, "SELECT * FROM metrics")
SQL["age_revenue_regression"] = _with(_REG, """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM split WHERE conjunto = 'train') AS n_train,
       (SELECT CAST(count(*) AS BIGINT) FROM split WHERE conjunto = 'test') AS n_test,
       pendiente, intercepto, r2, mae, mse, rmse FROM model, metrics""")

# ---------------------------------------------------------------- streams: their final state
SQL["appointment_status_stream"] = SQL["appointment_status"]
SQL["revenue_monthly_stream"] = SQL["revenue_monthly"]
SQL["new_patients_stream"] = SQL["new_patients_monthly"]

# ---------------------------------------------------------------- views and loads
SQL["monthly_scorecard"] = _with(",\n".join([STAR_FI, CALENDAR, REVENUE_MONTHLY_ROWS, GOLD_APPOINTMENTS_NO_ID, FIRSTS]), """,
act AS (SELECT c.anio, c.mes, count(DISTINCT fi.id_paciente_sk) AS n FROM fi JOIN cal c ON c.fecha = fi.fecha
        GROUP BY c.anio, c.mes),
nw AS (SELECT year(primera) AS anio, month(primera) AS mes, count(*) AS n FROM fv WHERE primera IS NOT NULL GROUP BY 1, 2),
vis AS (SELECT year(fecha_cita) AS anio, month(fecha_cita) AS mes, count(*) AS citas,
               count(*) FILTER (WHERE lower(trim(estado)) = 'realizada') AS hechas
        FROM ga WHERE fecha_cita IS NOT NULL GROUP BY 1, 2),
m AS (SELECT DISTINCT anio, mes FROM cal)
SELECT m.anio, m.mes, rm.facturacion, CAST(coalesce(act.n, 0) AS BIGINT) AS pacientes_activos,
       CAST(coalesce(nw.n, 0) AS BIGINT) AS nuevos_pacientes, CAST(coalesce(vis.citas, 0) AS BIGINT) AS citas,
       CAST(coalesce(vis.hechas, 0) AS BIGINT) AS citas_realizadas
FROM m LEFT JOIN rm USING (anio, mes) LEFT JOIN act USING (anio, mes) LEFT JOIN nw USING (anio, mes)
LEFT JOIN vis USING (anio, mes)""")

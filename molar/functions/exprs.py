"""Column expressions shared by the cleaning, fact and KPI operators.

All helpers return JVM-side ``Column`` expressions (no Python UDFs), so they
stay inside whole-stage code generation.  The ``try_`` forms keep results
independent of the session's ANSI setting: bad text yields NULL instead of
failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
PERCENT = "decimal(10,2)"

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
_PLAIN_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# Spanish month names, January to December, and weekday names, Monday to Sunday,
# as the clinic's calendar spells them.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(c) -> Column:
    """Text ``d/M/yyyy`` naming a real date, else NULL (ISO text and times give NULL)."""
    c = col(c)
    return F.when(c.rlike(_DAY_FIRST), F.try_to_date(c, "d/M/yyyy"))


def iso_or_day_first_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` optionally followed by a time, else a day-first date."""
    c = col(c)
    iso = F.try_to_date(F.regexp_extract(c, _ISO_DATE, 1), "yyyy-MM-dd")
    return F.when(c.rlike(_ISO_DATE), iso).otherwise(day_first_date(c))


def plain_amount(c) -> Column:
    """Amount text ``-20``, ``50.00``: optional minus, digits, up to two decimals."""
    c = col(c)
    return F.when(c.rlike(_PLAIN_AMOUNT), c.try_cast(MONEY))


def spanish_amount(c) -> Column:
    """Amount in the quote export's rule: drop every dot, comma is the decimal point.

    ``1.234,50`` is 1234.50 and ``80`` is 80.00; ``247.00`` reads as 24700.00,
    the way the clinic's own loader reads it.  Blank or unreadable text is NULL.
    """
    c = col(c)
    text = F.regexp_replace(F.regexp_replace(c, r"\.", ""), ",", ".")
    return F.when(F.trim(c) != "", text.try_cast(MONEY))


def pad_id(c) -> Column:
    """Left-pad a patient id with zeros to five characters; longer ids stay whole."""
    c = col(c).cast("string")
    return F.when(F.length(c) >= 5, c).otherwise(F.lpad(c, 5, "0"))


def pad_code(c) -> Column:
    """Left-pad a treatment code with zeros to three characters; longer codes stay whole."""
    c = col(c)
    return F.when(F.length(c) >= 3, c).otherwise(F.lpad(c, 3, "0"))


def filled(c) -> Column:
    """The text unless it is blank, else NULL."""
    c = col(c).cast("string")
    return F.when(F.trim(c) != "", c)


def clock_minutes(c) -> Column:
    """Minutes since midnight of a clock time ``H:mm`` or ``HH:mm`` up to 23:59, else NULL."""
    c = col(c)
    hours, minutes = (F.split_part(c, F.lit(":"), F.lit(i)).try_cast("int") for i in (1, 2))
    return F.when(c.rlike("^([01]?[0-9]|2[0-3]):[0-5][0-9]$"), hours * 60 + minutes)


def staff_key(c) -> Column:
    """Join key for staff names: lowercase, drop every 'dra. ' then 'dr. ', trim spaces."""
    lowered = F.lower(col(c))
    return F.trim(F.replace(F.replace(lowered, F.lit("dra. "), F.lit("")), F.lit("dr. "), F.lit("")))


def clean_label(c) -> Column:
    """Clean treatment name: the trimmed second piece of ``code - name``, '' without it."""
    return F.trim(F.split_part(col(c), F.lit(" - "), F.lit(2)))


def is_blank(c) -> Column:
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def exact_mean(total: Column, count: Column) -> Column:
    """``sum / count`` of money, rounded half away from zero to cents, NULL when count is 0.

    The sum is narrowed to decimal(22,2) before dividing so the quotient keeps
    18 decimal places and the final rounding is exact.
    """
    q = F.try_divide(total.cast("decimal(22,2)"), count.cast("decimal(18,0)"))
    return F.round(q, 2).cast(MONEY)


def mean2(c) -> Column:
    """Aggregate: exact mean of a money column in cents (see :func:`exact_mean`)."""
    c = col(c)
    return exact_mean(F.sum(c), F.count(c))


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part * 100 / whole`` in decimal arithmetic, rounded half away from zero."""
    num = part.cast("decimal(22,2)") * F.lit(100)
    q = F.try_divide(num, whole.cast("decimal(22,2)"))
    return F.round(q, digits).cast(PERCENT)


# Appointment statuses as exported (lowercased, trimmed), grouped into outcomes.
OUTCOMES = {
    "realizada": ("realizada",),
    "cancelada": ("cancelada", "anulada"),
    "no-show": ("no-show", "no show"),
    "programada": ("programada",),
}


def appointment_outcome(c) -> Column:
    """The outcome of an appointment status (see ``OUTCOMES``); NULL when unknown or missing."""
    s = F.lower(F.trim(col(c)))
    out = None
    for outcome, spellings in OUTCOMES.items():
        out = (F.when(s.isin(*spellings), F.lit(outcome)) if out is None
               else out.when(s.isin(*spellings), F.lit(outcome)))
    return out


def month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def weekday_name(day: Column) -> Column:
    """Spanish weekday of a date (Monday first)."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.weekday(day) + 1)

"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian day names, Monday first, as the calendar dimension publishes them.
DAY_NAMES = ["Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu"]
# Indonesian month names, January first.
MONTH_NAMES = [
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
]
# Public holidays of the default calendar (all in 2025), as yyyymmdd date ids.
HOLIDAYS = [20250101, 20250129, 20250331, 20250401, 20250501, 20250529, 20250601]

# Payment method -> payment type category; any other method has no category.
PAYMENT_CATEGORIES = [
    ("credit_card", "card"),
    ("bank_transfer", "transfer"),
    ("virtual_account", "transfer"),
    ("e_wallet", "digital"),
    ("cod", "cash"),
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: str | Column) -> Column:
    """Timestamp or date -> ``yyyymmdd`` integer; NULL stays NULL."""
    t = col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def day_of_week(d: str | Column) -> Column:
    """ISO day of week, Monday = 1 .. Sunday = 7."""
    return (F.weekday(col(d)) + 1).cast("int")


def is_weekend(d: str | Column) -> Column:
    return F.weekday(col(d)) >= 5


def is_holiday(d: str | Column, holidays: list[int] | None = None) -> Column:
    return date_key(d).isin(HOLIDAYS if holidays is None else holidays)


def day_name(d: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(col(d)) + 1)


def month_name(d: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(col(d)))


def ip_prefix(ip: str | Column) -> Column:
    """The address up to, not including, its third dot; the whole text with fewer dots."""
    return F.substring_index(col(ip), ".", 3)


def payment_type_category(method: str | Column) -> Column:
    m = col(method)
    expr = None
    for value, category in PAYMENT_CATEGORIES:
        expr = (F.when(m == value, category) if expr is None
                else expr.when(m == value, category))
    return expr


def is_true(flag: str | Column) -> Column:
    """A Boolean flag where NULL counts as false; never NULL."""
    return F.coalesce(col(flag), F.lit(False))


def count_true(flag: str | Column) -> Column:
    """Aggregate: rows whose flag is true (NULL counts as not true)."""
    return F.count_if(is_true(flag)).cast("long")


def sum_or_zero(value: str | Column, where: Column | None = None,
                dtype: str = "decimal(25,2)") -> Column:
    """Aggregate: sum of ``value`` (optionally only where ``where``), 0 when nothing is summed."""
    v = col(value)
    if where is not None:
        v = F.when(where, v)
    return F.coalesce(F.sum(v), F.lit(0)).cast(dtype)


def int_div(x: str | Column, y: str | Column) -> Column:
    """Exact integer quotient of two non-negative whole numbers, as decimal(38,0).

    Spark's ``/`` returns a double for integers, which loses digits past 2**53;
    subtracting the remainder first makes the decimal division exact.
    """
    a, b = col(x).cast("decimal(38,0)"), col(y).cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def flag_rate(flagged: str | Column, total: str | Column) -> Column:
    """``flagged / total`` rounded half up to 4 places as decimal(5,4); 0 when total is 0.

    Integer arithmetic keeps it exact: ``(20000*f + t) div (2*t)`` ten-thousandths.
    """
    f, t = col(flagged).cast("decimal(38,0)"), col(total).cast("decimal(38,0)")
    units = int_div(f * 20000 + t, t * 2)
    value = units * F.lit(Decimal("0.0001"))
    return F.when(t == 0, F.lit(Decimal("0"))).otherwise(value).cast("decimal(5,4)")


def round_ratio(num: str | Column, den: str | Column, scale: int, dtype: str) -> Column:
    """``num / den`` for money values, rounded half away from zero to ``scale`` places.

    Both operands are scaled to whole hundredths and divided as integers, so no
    intermediate rounding can move a result across a half.  NULL when ``den``
    is 0 or either side is NULL.
    """
    n = (col(num) * 100).cast("decimal(38,0)")
    d = (col(den) * 100).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    units = int_div(an * (2 * 10 ** scale) + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d == 0, F.lit(None)).otherwise(value).cast(dtype)

"""Strict parsing of date text.

Spark's ``try_to_date`` alone is lenient in ways a data audit must not be: it
accepts ``001/1/2019`` for ``M/d/yyyy`` and the year ``0000``. A text is a valid
date here only when it has its format's exact shape *and* names a real day of
the proleptic Gregorian calendar (leap years respected). Everything stays a
JVM-side column expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.sources.schemas import ORDER_DATE_FORMAT, SALE_DATE_FORMAT

# Exact shape of each supported format, as a full-match regular expression.
_SHAPES = {
    ORDER_DATE_FORMAT: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    SALE_DATE_FORMAT: r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(text, fmt: str) -> Column:
    """The date named by ``text`` in format ``fmt``; NULL when NULL or invalid."""
    t = _col(text)
    parsed = F.try_to_date(t, fmt)
    ok = t.rlike(_SHAPES[fmt]) & (F.year(parsed) >= 1)
    return F.when(ok, parsed)


def is_invalid_date(text, fmt: str) -> Column:
    """True for non-NULL text that is not a real date in ``fmt``; NULL text is never invalid."""
    t = _col(text)
    return t.isNotNull() & parse_date_strict(t, fmt).isNull()


def order_date(text="order_date") -> Column:
    """``place.order_date`` (``yyyy-MM-dd`` text) as a date."""
    return parse_date_strict(text, ORDER_DATE_FORMAT)


def sale_date(text="date_sold") -> Column:
    """``serves.date_sold`` (``M/d/yyyy`` text) as a date."""
    return parse_date_strict(text, SALE_DATE_FORMAT)

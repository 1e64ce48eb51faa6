"""Scalar column functions: claim keys, month arithmetic, ratios and rounding."""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_claim_number(
    number: ColumnOrName,
    source: ColumnOrName,
    padded_sources: Iterable[str],
    strip: str = "leading",
) -> Column:
    """Key by which a claim is matched to its catastrophe override.

    Claim numbers of the ``padded_sources`` systems carry zero padding. For
    those rows only the character ``'0'`` is removed, from the start
    (``strip='leading'``) or from both ends (``strip='both'``); other rows keep
    their number unchanged. Stripping both ends can turn ``'00120'`` into
    ``'12'`` and so match another claim's override; ``'leading'`` gives ``'120'``.
    """
    number, source = _col(number), _col(source)
    padded = list(padded_sources)
    if not padded:
        return number
    if strip == "both":
        stripped = F.btrim(number, F.lit("0"))
    elif strip == "leading":
        stripped = F.ltrim(number, F.lit("0"))
    else:
        raise ValueError("strip must be 'both' or 'leading'")
    return F.when(source.isin(padded), stripped).otherwise(number)


def month_start(date: ColumnOrName) -> Column:
    """First day of the date's month, as a ``DATE`` (ISO strings are parsed)."""
    return F.trunc(F.to_date(_col(date)), "month")


def prior_month_end(date: ColumnOrName) -> Column:
    """Last day of the month before the date's month."""
    return F.date_sub(F.trunc(F.to_date(_col(date)), "month"), 1)


def month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed number of calendar-month boundaries between two dates.

    31 January to 1 February is 1; 1 January to 31 January is 0. NULL if
    either date is NULL.
    """
    end, start = _col(end), _col(start)
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def shift_months(date: ColumnOrName, months: ColumnOrName | int) -> Column:
    """The date plus a (per-row) number of months."""
    months_col = F.lit(months) if isinstance(months, int) else _col(months)
    return F.add_months(_col(date), months_col.cast("int"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Floating-point division that gives NULL, never an error or NaN, for a
    NULL or zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_even(x: ColumnOrName) -> Column:
    """Round to a whole number with ties to even (2.5 → 2, 3.5 → 4)."""
    return F.rint(_col(x))


def biased_round(x: ColumnOrName, offset: float = 0.6) -> Column:
    """``floor(x + offset)`` as a double: with 0.6, 0.39 → 0 and 0.41 → 1."""
    return F.floor(_col(x) + F.lit(offset)).cast("double")


def emergence_horizon(
    peril_group: ColumnOrName, horizons: Mapping[str, int], default: int
) -> Column:
    """Emergence horizon in months of a peril group (exact, case-sensitive)."""
    group = _col(peril_group)
    expr: Column | None = None
    for name, months in horizons.items():
        expr = (F.when if expr is None else expr.when)(group == F.lit(name), F.lit(int(months)))
    if expr is None:
        return F.lit(int(default))
    return expr.otherwise(F.lit(int(default)))


def date_lit(value: dt.date | str) -> Column:
    """A ``DATE`` literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value).cast("date")

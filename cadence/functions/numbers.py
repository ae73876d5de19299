"""Exact rounding helpers.

Report figures are ratios of whole numbers (seconds, lines, counts).  Doing the
division in binary floating point and then rounding can land on the wrong side
of a half (``1.005`` is stored as ``1.00499...``).  These helpers divide as
decimals and round once, so results do not depend on float artefacts:

* ``ratio_round``       -- round half away from zero (SQL ``ROUND``)
* ``ratio_half_up``     -- ``floor(x + 0.5)`` at a given number of places
  (JavaScript ``Math.round`` style, which rounds -2.5 to -2)
* ``ratio_floor_half``  -- ``floor(scale * num / den + 0.5)`` as a whole number
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(20,0)"


def _dec(col: Column) -> Column:
    return col.cast(_EXACT)


def exact_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a decimal with 18 fractional digits; null when den is 0 or null."""
    return F.try_divide(_dec(num), _dec(F.nullif(den, F.lit(0))))


def ratio_round(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, places)``, half away from zero, as double."""
    return F.round(exact_ratio(num * F.lit(scale), den), places).cast("double")


def ratio_half_up(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """``floor(scale * num / den * 10^places + 0.5) / 10^places`` as double."""
    p = 10 ** places
    q = exact_ratio(num * F.lit(scale * p), den)
    return (F.floor(q + F.lit(0.5).cast("decimal(2,1)")).cast("double") / F.lit(float(p)))


def ratio_floor_half(num: Column, den: Column, scale: int = 1) -> Column:
    """``floor(scale * num / den + 0.5)`` as a whole number; null when den is 0."""
    q = exact_ratio(num * F.lit(scale), den)
    return F.floor(q + F.lit(0.5).cast("decimal(2,1)")).cast("long")


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(x.cast("double"), places)


def round_half_up(x: Column, places: int = 2) -> Column:
    """``floor(x * 10^places + 0.5) / 10^places`` on a decimal view of ``x``."""
    p = 10 ** places
    d = x.cast("decimal(38,12)") * F.lit(p)
    return F.floor(d + F.lit(0.5).cast("decimal(2,1)")).cast("double") / F.lit(float(p))


def pct_change(current: Column, previous: Column, places: int = 2) -> Column:
    """``round(100 * (current - previous) / previous, places)``; null when previous is 0."""
    return ratio_round(current - previous, previous, places, scale=100)

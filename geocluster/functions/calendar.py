"""Time of year: folding capture times onto one calendar and printing it back.

The season axis runs from 0 (1 January 00:00:00) to 100, where 100 is one
366-day year less one second. Labels print a season value as a year-less date
in the 1970 calendar, so from 1 March on a leap-year date prints one day late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds from 2016-01-01 00:00:00 to 2016-12-31 23:59:59: 366 days less one second.
YEAR_MS = 31_622_399_000


def year_ms(taken_at: Column) -> Column:
    """Whole milliseconds from 1 January 00:00:00 of the value's own year to the value."""
    seconds = (F.dayofyear(taken_at) - 1) * 86_400 + F.hour(taken_at) * 3_600 + F.minute(taken_at) * 60
    return seconds.cast("bigint") * 1000 + F.floor(F.date_part(F.lit("SECOND"), taken_at) * 1000)


def season_scale(ms: Column) -> Column:
    """Time of year on the 0-100 scale: ``year_ms / YEAR_MS * 100``."""
    return ms / F.lit(float(YEAR_MS)) * 100.0


def season_label(season_s: Column, semantics: str = "intended") -> Column:
    """A season value as ``d MMMM HH:mm:ss`` in the 1970 calendar, for example ``25 August 18:20:21``.

    ``intended`` rounds the instant to the nearest second, halves up.
    ``as_written`` truncates the milliseconds toward zero, then to the second.
    """
    ms = season_s / 100.0 * F.lit(float(YEAR_MS))
    if semantics == "intended":
        seconds = F.floor(ms / 1000.0 + 0.5)
    elif semantics == "as_written":
        seconds = F.floor(ms.try_cast("bigint") / 1000.0)
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    clock = [F.lpad(F.pmod(F.floor(seconds / unit), F.lit(size)).cast("string"), 2, "0") for unit, size in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(F.date_format(day, "d MMMM "), F.concat_ws(":", *clock))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a ``timestamp`` instant, whatever the session zone."""
    days = F.floor(F.unix_micros(instant) / F.lit(86_400_000_000.0)).cast("int")
    return F.date_from_unix_date(days)

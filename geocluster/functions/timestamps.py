"""Reading capture times out of text fields.

Capture times are wall-clock values written ``yyyy:MM:dd HH:mm:ss`` with no
zone, so they become ``timestamp_ntz`` and no session zone or daylight-saving
rule can shift them.

* ``strict_capture_time``: exactly that layout, a real calendar date and a
  time of day from 00:00:00 to 23:59:59; anything else is null.
* ``lenient_capture_time``: the original reader's rolling behaviour. One to
  four year digits and one or two digits for every other part, anything may
  follow; out-of-range parts roll over (30 February becomes March, month 13
  the next year) and hour 24 means hour 0 of the same day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geocluster.functions.numbers import trim_field

STRICT_TIME_PATTERN = r"^[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

LENIENT_TIME_PATTERN = r"^[ \t]*[0-9]{1,4}:[0-9]{1,2}:[0-9]{1,2} +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def strict_capture_time(field: Column) -> Column:
    """``yyyy:MM:dd HH:mm:ss`` (spaces and tabs around it ignored) as ``timestamp_ntz``, else null."""
    text = trim_field(field)
    # Once the layout is checked, the value is rewritten as ISO 'yyyy-MM-dd HH:mm:ss';
    # the cast to timestamp_ntz rejects impossible dates, hour 24 and second 60.
    iso = F.concat(
        F.substring(text, 1, 4),
        F.lit("-"),
        F.substring(text, 6, 2),
        F.lit("-"),
        F.substring(text, 9, 2),
        F.lit(" "),
        F.substring(text, 12, 8),
    )
    return F.when(text.rlike(STRICT_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def lenient_capture_time(field: Column) -> Column:
    """The original reader's rolling interpretation of a capture time, else null.

    The result is 1 January of the year plus (month - 1) months, (day - 1)
    days, the hours (24 counted as 0), minutes and seconds, in the proleptic
    Gregorian calendar.
    """
    matched = F.regexp_extract(field, LENIENT_TIME_PATTERN, 0)
    parts = F.split(trim_field(matched), "[: ]+")

    def part(index: int) -> Column:
        return F.get(parts, index).try_cast("int")

    year, month, day = part(0), part(1), part(2)
    hour = F.when(part(3) == 24, F.lit(0)).otherwise(part(3))
    start_of_year = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    offset = F.make_interval(
        F.lit(0), month - 1, F.lit(0), day - 1, hour, part(4), part(5).cast("decimal(18,6)")
    )
    return F.when(matched != "", start_of_year + offset)

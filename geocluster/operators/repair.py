"""Recovering photos from rejected lines whose faults can be undone without guessing.

These faults are undone, alone or together: no-break spaces for spaces, double
quotes around a coordinate, a decimal comma, a date with dashes, and anything
that follows the capture time after a comma or a space. The result must then
pass the rules of 3-D cleaning.

A decimal comma also separates fields, so a line can have several readings:
``7,60,25,12,...`` may mean 60.25 and 12, or 60 and 25.12. Only a line with
exactly one valid reading is repaired.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.numbers import LATITUDE_RANGE, LONGITUDE_RANGE, parse_decimal, valid_coordinate
from geocluster.functions.timestamps import strict_capture_time
from geocluster.operators.cleaning import PHOTO_COLUMNS, materialise

NO_BREAK_SPACE = "\u00a0"

# Field 1, then everything up to the capture time (coordinates hold no colon), then the time.
LINE_PATTERN = (
    r"(?s)^([^,]*),([^:]*),[ \t]*"
    r"([0-9]{4}(?::[0-9]{2}:|-[0-9]{2}-)[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\t*(?:\z|[ ,].*)"
)

WITH_POINT = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
WITH_COMMA = r"[+-]?[0-9]+,[0-9]+"


def _reading(coordinates: Column, latitude: str, longitude: str) -> Column:
    """Both coordinates if the text is two numbers of the given forms, each perhaps in quotes, and they are valid."""
    pattern = rf'^[ \t]*("?)[ \t]*({latitude})[ \t]*\1[ \t]*,[ \t]*("?)[ \t]*({longitude})[ \t]*\3[ \t]*\z'
    lat, lon = (parse_decimal(F.translate(F.regexp_extract(coordinates, pattern, group), ",", ".")) for group in (2, 4))
    valid = valid_coordinate(lat, LATITUDE_RANGE) & valid_coordinate(lon, LONGITUDE_RANGE)
    return F.when(valid, F.struct(lat.alias("latitude"), lon.alias("longitude")))


def read_faulty_lines(rejected: DataFrame) -> DataFrame:
    """``rejected`` lines with ``photo_id``, ``latitude``, ``longitude`` and ``taken_at``, and whether each is ``repaired``.

    The four are null where a line has no valid reading, or several. ``photo_id``
    is field 1 as written.
    """
    text = F.translate("value", NO_BREAK_SPACE, " ")
    parts = materialise(
        rejected,
        _coordinates=F.regexp_extract(text, LINE_PATTERN, 2),
        _time=strict_capture_time(F.translate(F.regexp_extract(text, LINE_PATTERN, 3), "-", ":")),
    )
    readings = [_reading(F.col("_coordinates"), *forms) for forms in product((WITH_POINT, WITH_COMMA), repeat=2)]
    parts = materialise(parts, _readings=F.array_compact(F.array(*readings)))
    repaired = F.col("_time").isNotNull() & (F.size("_readings") == 1)
    only = F.when(repaired, F.get("_readings", F.lit(0)))
    return parts.select(
        *rejected.columns,
        F.when(repaired, F.substring_index("value", ",", 1)).alias("photo_id"),
        only["latitude"].alias("latitude"),
        only["longitude"].alias("longitude"),
        F.when(repaired, F.col("_time")).alias("taken_at"),
        F.coalesce(repaired, F.lit(False)).alias("repaired"),
    )


def repaired_photos(read: DataFrame) -> DataFrame:
    """The photos that ``read_faulty_lines`` could recover."""
    return read.where("repaired").select(*PHOTO_COLUMNS)

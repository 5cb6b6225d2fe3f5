"""Cleaning delivered photo lines and typed photo records.

A delivered line reads ``PHOTOID, LATITUDE, LONGITUDE, TIMESTAMP``. Trailing
commas are removed before the line is split on ``,`` (so ``a,b,c,,`` has three
fields), fields 2 and 3 are read as coordinates and field 4 as a capture time.

* 2-D cleaning keeps lines with 3 or 4 fields and two valid coordinates; it
  ignores the time field and stamps every row 2000-01-01 00:00:00.
* 3-D cleaning needs exactly 4 fields and a valid capture time as well.
* The quarantine lists each line 3-D cleaning drops, with the first rule it
  fails, so kept and quarantined lines together are all lines after headers.

All checks are computed once, by ``check_lines``, so the cleaners, the
quarantine and the per-file summary cannot disagree. ``semantics="as_written"``
selects the original, literal rules (zero means unparseable; NaN, Infinity
and out-of-range values pass; capture times roll over leniently).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.numbers import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    parse_decimal,
    parse_jvm_double,
    valid_coordinate,
)
from geocluster.functions.timestamps import lenient_capture_time, strict_capture_time
from geocluster.sources.photo_lines import HEADER_LINE_NO

# Capture time given to every 2-D row: the time field is not read in 2-D.
PLACEHOLDER_TAKEN_AT = "2000-01-01 00:00:00"

BLANK_PATTERN = r"^[ \t]*\z"

PHOTO_COLUMNS = ["source_file", "line_no", "photo_id", "latitude", "longitude", "taken_at"]

# Reasons a line fails 3-D cleaning, in the order they are tested.
REJECTION_REASONS = ("empty", "field_count", "latitude", "longitude", "timestamp")


def split_fields(value: Column) -> Column:
    """The line's fields after removing all trailing commas."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",")


def materialise(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` computed once per row behind a one-element generator.

    Filters cannot be pushed below a generator, so a column that later
    predicates read several times is evaluated once instead of being inlined
    into every predicate that mentions it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def check_lines(lines: DataFrame, semantics: str = "intended", with_time: bool = True) -> DataFrame:
    """Every line with its parsed fields and the outcome of each check.

    Adds ``photo_id`` (field 1 exactly as written), ``latitude`` and
    ``longitude`` (null when the field fails the number rule), ``n_fields``,
    ``taken_at`` (null when field 4 fails the time rule), ``kept_2d``,
    ``kept_3d`` and ``reason`` (the first failed 3-D check, null if kept).
    With ``with_time=False`` the time field is not read (2-D cleaning needs
    only ``kept_2d``); ``taken_at``, ``kept_3d`` and ``reason`` are then null.
    """
    if semantics == "intended":
        number, time = parse_decimal, strict_capture_time
    elif semantics == "as_written":
        number, time = parse_jvm_double, lenient_capture_time
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    split = materialise(lines, _fields=split_fields(F.col("value")))
    fields = F.col("_fields")
    parsed_time = time(F.get(fields, 3)) if with_time else F.lit(None).cast("timestamp_ntz")
    raw = materialise(
        split,
        photo_id=F.get(fields, 0),
        _lat=number(F.get(fields, 1)),
        _lon=number(F.get(fields, 2)),
        n_fields=F.size(fields),
        taken_at=parsed_time,
    ).drop("_fields")
    if semantics == "intended":
        lat_ok = valid_coordinate(F.col("_lat"), LATITUDE_RANGE)
        lon_ok = valid_coordinate(F.col("_lon"), LONGITUDE_RANGE)
    else:
        lat_ok = F.col("_lat") != 0.0
        lon_ok = F.col("_lon") != 0.0
    parsed = raw.select(
        *[c for c in raw.columns if c not in ("_lat", "_lon")],
        F.when(lat_ok, F.col("_lat")).alias("latitude"),
        F.when(lon_ok, F.col("_lon")).alias("longitude"),
    )
    coords_ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    kept_2d = F.col("n_fields").isin(3, 4) & coords_ok
    reason = (
        F.when(F.col("value").rlike(BLANK_PATTERN), F.lit("empty"))
        .when(F.col("n_fields") != 4, F.lit("field_count"))
        .when(F.col("latitude").isNull(), F.lit("latitude"))
        .when(F.col("longitude").isNull(), F.lit("longitude"))
        .when(F.col("taken_at").isNull(), F.lit("timestamp"))
    )
    if not with_time:
        reason = F.lit(None).cast("string")
    kept_3d = F.col("reason").isNull() if with_time else F.lit(None).cast("boolean")
    return parsed.select("*", kept_2d.alias("kept_2d"), reason.alias("reason")).withColumn("kept_3d", kept_3d)


def clean_photos_2d(lines: DataFrame, semantics: str = "intended", keep: Sequence[str] = ()) -> DataFrame:
    """Valid photo locations for geographic clustering; one row per kept line.

    ``lines`` holds ``source_file, line_no, value`` with headers already
    skipped; columns named in ``keep`` are carried through unchanged.
    """
    checked = check_lines(lines, semantics, with_time=False).filter(F.col("kept_2d"))
    return checked.select(
        "source_file",
        "line_no",
        "photo_id",
        "latitude",
        "longitude",
        F.lit(PLACEHOLDER_TAKEN_AT).cast("timestamp_ntz").alias("taken_at"),
        *keep,
    )


def clean_photos_3d(lines: DataFrame, semantics: str = "intended", keep: Sequence[str] = ()) -> DataFrame:
    """Valid photos with location and capture time for space-and-season clustering."""
    return check_lines(lines, semantics).filter(F.col("kept_3d")).select(*PHOTO_COLUMNS, *keep)


def quarantine_photo_lines(lines: DataFrame) -> DataFrame:
    """Every line 3-D cleaning drops, unchanged, with the first rule it fails."""
    return (
        check_lines(lines)
        .filter(~F.col("kept_3d"))
        .select("source_file", "line_no", "value", "reason")
    )


def cleaning_summary_by_file(all_lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, lines kept by 2-D and 3-D cleaning, rejects, delivery span.

    ``all_lines`` includes each file's line 1, which is counted in ``n_lines``
    but never kept.
    """
    checked = check_lines(all_lines)
    body = F.col("line_no") != HEADER_LINE_NO
    summary = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(body & F.col("kept_2d")).alias("n_kept_2d"),
        F.count_if(body & F.col("kept_3d")).alias("n_kept_3d"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return summary.select(
        "source_file",
        "n_lines",
        "n_kept_2d",
        "n_kept_3d",
        (F.col("n_lines") - 1 - F.col("n_kept_3d")).alias("n_rejected_3d"),
        "first_ingested_at",
        "last_ingested_at",
    )


def clean_photo_points(points: DataFrame) -> DataFrame:
    """Typed photo records with a usable location and capture time, unchanged.

    Coordinates must be non-null, finite, non-zero and in range, and the
    capture time non-null. Exact repeats and reused photo ids stay.
    """
    ok = (
        valid_coordinate(F.col("latitude"), LATITUDE_RANGE)
        & valid_coordinate(F.col("longitude"), LONGITUDE_RANGE)
        & F.col("taken_at").isNotNull()
    )
    return points.filter(ok).select("photo_id", "latitude", "longitude", "taken_at")

"""Reading coordinates out of text fields.

Two rules exist. The intended rule accepts plain decimal numbers (an exponent
is allowed) and rejects zero, non-finite and out-of-range values. The rule as
originally written treats "unparseable" and "zero" alike but keeps ``NaN``,
``Infinity`` and any finite value, however far out of range.

Each rule returns a double, or null when the field fails it. Casts are
``try_cast`` behind a pattern test, so nothing throws under ANSI mode even if
Catalyst reorders predicates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around a field: spaces and tabs only. A no-break space
# (U+00A0) is not among them, so a field carrying one is unparseable.
FIELD_PADDING = " \t"

# A decimal number with an optional sign and exponent: 60, 60.5, .5, 6.05e1.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The characters a decimal number may contain. A string made only of these
# that a double cast accepts is exactly a DECIMAL_PATTERN match (the cast's
# other forms need letters: NaN, Infinity, hex digits or a type suffix), so
# the hot path tests the character set instead of running the pattern.
DECIMAL_CHARACTERS = "0123456789.eE+-"

# What a JVM double parser accepts: a decimal number with an optional type
# suffix, or NaN / Infinity spelled exactly so, each with an optional sign.
JVM_DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"

LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)


def trim_field(field: Column) -> Column:
    """The field without surrounding spaces and tabs."""
    return F.trim(field, F.lit(FIELD_PADDING))


def parse_decimal(field: Column) -> Column:
    """The field's value as a double if it is a plain decimal number, else null."""
    text = trim_field(field)
    return F.when(F.translate(text, DECIMAL_CHARACTERS, "") == "", text.try_cast("double"))


def parse_jvm_double(field: Column) -> Column:
    """The field's value as a JVM double parser reads it, else null."""
    text = trim_field(field)
    number = F.regexp_replace(text, r"[fFdD]\z", "")
    return F.when(text.rlike(JVM_DOUBLE_PATTERN), number.try_cast("double"))


def valid_coordinate(value: Column, bounds: tuple[float, float]) -> Column:
    """True for a non-null, non-zero value inside the closed range.

    NaN fails the range test (it sorts above every number) and so do infinities.
    """
    low, high = bounds
    return (value >= low) & (value <= high) & (value != 0.0)


def coordinate(field: Column, bounds: tuple[float, float], semantics: str = "intended") -> Column:
    """The coordinate in a text field, or null if the line must be dropped for it.

    ``intended``: a decimal number, non-zero and within ``bounds``.
    ``as_written``: anything a JVM double parser reads except zero.
    """
    if semantics == "intended":
        value = parse_decimal(field)
        return F.when(valid_coordinate(value, bounds), value)
    if semantics == "as_written":
        value = parse_jvm_double(field)
        return F.when(value != 0.0, value)
    raise ValueError(f"unknown semantics {semantics!r}")

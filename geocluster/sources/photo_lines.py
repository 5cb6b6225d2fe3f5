"""Delivered photo lines: the header rule.

Line 1 of every delivered file is skipped whatever it holds (a header in any
spelling, data in a header-less file, or a blank line). Mid-file header
repeats are kept here; they fail validation later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_LINE_NO = 1


def skip_header_lines(lines: DataFrame) -> DataFrame:
    """All lines except line 1 of each file."""
    return lines.filter(F.col("line_no") != HEADER_LINE_NO)


def read_photo_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, value)`` of every line after its file's first, unchanged."""
    return skip_header_lines(lines).select("source_file", "line_no", "value")

"""Choosing rows by a hash of their id: the same rows on every run, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, folds: int = 5) -> Column:
    """True for the rows kept out of training: one in ``folds``, by the CRC-32 of the id written as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0


def bounded_sample(rows: DataFrame, id_column: str, limit: int) -> DataFrame:
    """All of ``rows`` if they number ``limit`` or fewer, else about ``limit`` of them, chosen by a hash of the id."""
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * limit / count))

"""A table of photo labels that deliveries only add to, merged when it is read.

``<path>/changes/delivery=<n>/bucket=<b>``: the labels of one delivery, sorted by
photo id. A delivery writes its own rows and nothing else.

``<path>/merged/bucket=<b>/upto=<n>``: one bucket as it stands after delivery n.
Compaction writes one bucket at a time, so its cost is spread over many runs.

A reader takes each bucket's latest merged rows and the deliveries after them,
and keeps the latest line of each photo (see ``operators.upsert``). Only finished
writes count, so a failed delivery or compaction changes nothing. Files that a
later compaction replaced are left for readers that started before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.operators.upsert import LABEL_TABLE, latest_per_photo
from geocluster.sinks.tables import list_children, numbered_children

STORED = T.StructType([*LABEL_TABLE.fields, T.StructField("delivery", T.IntegerType()), T.StructField("bucket", T.IntegerType())])


@dataclass(frozen=True)
class LabelStore:
    """The label table at ``path``. The number of buckets must stay the same for the life of a table."""

    spark: SparkSession
    path: str
    buckets: int = 16

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("photo_id"), F.lit(self.buckets)).cast("int")

    def deliveries(self) -> list[int]:
        """Numbers of the finished deliveries."""
        return numbered_children(self.spark, f"{self.path}/changes", "delivery=")

    def merged_upto(self) -> dict[int, int]:
        """For each compacted bucket the last delivery that its merged rows hold."""
        names = [n for n in list_children(self.spark, f"{self.path}/merged") if n.startswith("bucket=")]
        found = {int(n.removeprefix("bucket=")): numbered_children(self.spark, f"{self.path}/merged/{n}", "upto=") for n in names}
        return {bucket: versions[-1] for bucket, versions in found.items() if versions}

    def append(self, labels: DataFrame) -> int:
        """Add a delivery of labelled lines and return its number. One writer at a time."""
        number = max(self.deliveries(), default=0) + 1
        rows = latest_per_photo(labels.select(*LABEL_TABLE.fieldNames())).withColumn("bucket", self._bucket())
        rows = rows.repartitionByRange("bucket", "photo_id").sortWithinPartitions("bucket", "photo_id")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/changes/delivery={number}")
        return number

    def _rows(self, bucket: int | None = None) -> DataFrame:
        """All lines that count, of one bucket or of all; a photo may have several."""
        merged, numbers = self.merged_upto(), self.deliveries()
        if bucket is not None:
            merged = {b: n for b, n in merged.items() if b == bucket}
        parts = [self.spark.createDataFrame([], LABEL_TABLE)]
        if merged:
            paths = [f"{self.path}/merged/bucket={b}/upto={n}" for b, n in merged.items()]
            parts.append(self.spark.read.schema(LABEL_TABLE).parquet(*paths))
        since = [n for n in numbers if len(merged) < self.buckets or n > min(merged.values())]
        if since:
            paths = [f"{self.path}/changes/delivery={n}" for n in since]
            changes = self.spark.read.schema(STORED).option("basePath", f"{self.path}/changes").parquet(*paths)
            if bucket is not None:
                changes = changes.where(F.col("bucket") == bucket)
            for upto in set(merged.values()):
                changes = changes.where(~F.col("bucket").isin([b for b, n in merged.items() if n == upto]) | (F.col("delivery") > upto))
            parts.append(changes.select(*LABEL_TABLE.fieldNames()))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def read(self) -> DataFrame:
        """One row per photo: its latest delivered line."""
        return latest_per_photo(self._rows())

    def compact(self, bucket: int) -> None:
        """Merge one bucket, so that readers need no longer look at its deliveries so far."""
        last = max(self.deliveries(), default=0)
        if last > self.merged_upto().get(bucket, 0):
            rows = latest_per_photo(self._rows(bucket)).sort("photo_id")
            rows.write.mode("overwrite").parquet(f"{self.path}/merged/bucket={bucket}/upto={last}")

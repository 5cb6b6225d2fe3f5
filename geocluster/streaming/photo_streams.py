"""Structured Streaming over delivered photo lines.

Deliveries land as Parquet files of ``photo_lines`` rows in a folder; the
file source picks new files up in arrival order, a few per micro-batch.
Nothing is dropped for lateness: a line counts whenever it arrives, so every
job's final result equals its batch counterpart over the same lines.

Restarts neither lose nor repeat lines. Progress (which files were read) is
kept in the query's checkpoint folder. Outputs are written per micro-batch
under ``batch_id=<n>`` by ``foreachBatch``, replacing that folder, so a batch
that is run again after a failure overwrites its own output instead of adding
to it; appends to a plain table use the file sink, whose log commits each
batch exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geocluster.functions.calendar import utc_date
from geocluster.operators.assignment import GEOGRAPHIC, Centre, assign_nearest
from geocluster.operators.cleaning import PHOTO_COLUMNS, check_lines, clean_photos_2d
from geocluster.schemas import PHOTO_LINES, PHOTOS
from geocluster.sinks.tables import numbered_children
from geocluster.sources.photo_lines import skip_header_lines

BATCH_DIR = "batch_id"


def photo_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered ``photo_lines`` files in ``landing`` as a stream, with the table's schema."""
    return spark.readStream.schema(PHOTO_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_DIR}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything written per micro-batch under ``root`` (committed batches only)."""
    batches = numbered_children(spark, root, f"{BATCH_DIR}=")
    if not batches:
        return spark.createDataFrame([], schema)
    paths = [f"{root.rstrip('/')}/{BATCH_DIR}={b}" for b in batches]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())


QUARANTINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def ingest(lines: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Validate lines as they arrive: valid photos to one table, rejected lines with
    their reason to a quarantine table. Each line after its file's header lands
    in exactly one of the two."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(skip_header_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(checked.filter(F.col("kept_3d")).select(*PHOTO_COLUMNS), valid_path, batch_id)
            rejected = checked.filter(~F.col("kept_3d")).select("source_file", "line_no", "value", "reason")
            _write_batch(rejected, quarantine_path, batch_id)
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    return _run(query) if once else query


def read_ingested(spark: SparkSession, valid_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    return read_batches(spark, valid_path, PHOTOS), read_batches(spark, quarantine_path, QUARANTINE)


LABELLED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("photo_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("distance_m", T.DoubleType()),
    ]
)


def _labelled(lines: DataFrame, centres: Sequence[Centre], keep: Sequence[str] = ()) -> DataFrame:
    photos = clean_photos_2d(skip_header_lines(lines), keep=keep)
    return assign_nearest(photos, centres, GEOGRAPHIC)


def assign(lines: DataFrame, centres: Sequence[Centre], output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Label each arriving clean line with its nearest known centre and append it to ``output``."""
    labelled = _labelled(lines, centres).select(*LABELLED.fieldNames())
    writer = labelled.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    return _run(query) if once else query


def read_assigned(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(LABELLED).parquet(output)


COUNTS = T.StructType(
    [
        T.StructField("delivery_date", T.DateType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("n_photos", T.LongType()),
    ]
)


def hotspot_counts(lines: DataFrame, centres: Sequence[Centre], output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running counts of clean lines per (UTC delivery date, nearest centre).

    A stateful streaming aggregation keeps one count per key (days x k keys,
    no watermark, so late lines still reach their own date). Each micro-batch
    writes the keys it changed under ``batch_id=<n>``; the current table is
    the latest row per key (``current_counts``).
    """
    labelled = _labelled(lines, centres, keep=["ingested_at"])
    counts = labelled.groupBy(utc_date(F.col("ingested_at")).alias("delivery_date"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n_photos")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*COUNTS.fieldNames()), output, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    return _run(query) if once else query


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts table: for each key, its row from the latest micro-batch that changed it."""
    with_batch = T.StructType(COUNTS.fields + [T.StructField(BATCH_DIR, T.LongType())])
    changes = read_batches(spark, output, with_batch)
    latest = changes.groupBy("delivery_date", "cluster_id").agg(F.max_by("n_photos", BATCH_DIR).alias("n_photos"))
    return latest.select(*COUNTS.fieldNames())


CENTRE_STATE = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("n_photos", T.LongType()),
    ]
)


def _save_centres(spark: SparkSession, state_dir: str, version: int, rows: list[tuple]) -> None:
    frame = spark.createDataFrame(rows, CENTRE_STATE).coalesce(1)
    frame.write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/version={version}")


def _load_centres(spark: SparkSession, state_dir: str, before: int) -> list[tuple]:
    versions = [v for v in numbered_children(spark, state_dir, "version=") if v < before]
    if not versions:
        raise RuntimeError(f"no centre state saved in {state_dir}")
    frame = spark.read.schema(CENTRE_STATE).parquet(f"{state_dir.rstrip('/')}/version={versions[-1]}")
    return sorted(tuple(r) for r in frame.collect())


def update_centres(
    lines: DataFrame,
    start: Sequence[Centre],
    state_dir: str,
    checkpoint: str,
    decay: float = 1.0,
    once: bool = True,
) -> StreamingQuery:
    """Mini-batch k-means: move 2-D centres as clean lines arrive.

    Each micro-batch labels its photos with the current centres (one array
    value of k centres) and aggregates per centre partially in every task. A centre
    with weight w and batch sum s over n photos moves to
    ``(decay * w * c + s) / (decay * w + n)``; ``decay`` 1 weighs every photo
    ever seen equally, smaller values forget old photos. Centres are saved
    after every batch as ``version=<batch + 1>`` (version 0 is the start set),
    and a batch always starts from the last version before it, so a batch run
    again after a failure recomputes the same centres.
    """
    spark = lines.sparkSession
    if not numbered_children(spark, state_dir, "version="):
        _save_centres(spark, state_dir, 0, [(c.cluster_id, *c.coords, 0.0, 0) for c in start])

    def write(batch: DataFrame, batch_id: int) -> None:
        current = _load_centres(spark, state_dir, batch_id + 1)
        centres = [Centre(r[0], (r[1], r[2])) for r in current]
        photos = clean_photos_2d(skip_header_lines(batch)).select("latitude", "longitude")
        labelled = assign_nearest(photos, centres, GEOGRAPHIC)
        sums = labelled.groupBy("cluster_id").agg(
            F.sum("latitude").alias("s_lat"), F.sum("longitude").alias("s_lon"), F.count(F.lit(1)).alias("n")
        )
        batch_sums = {r["cluster_id"]: r for r in sums.collect()}
        rows = []
        for cluster_id, lat, lon, weight, n_photos in current:
            got = batch_sums.get(cluster_id)
            kept = decay * weight
            if got is None or got["n"] == 0:
                rows.append((cluster_id, lat, lon, kept, n_photos))
                continue
            total = kept + got["n"]
            rows.append(
                (
                    cluster_id,
                    (kept * lat + got["s_lat"]) / total,
                    (kept * lon + got["s_lon"]) / total,
                    total,
                    n_photos + got["n"],
                )
            )
        _save_centres(spark, state_dir, batch_id + 1, rows)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    return _run(query) if once else query


def read_centres_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest saved centres with their weight and photo count."""
    versions = numbered_children(spark, state_dir, "version=")
    return spark.read.schema(CENTRE_STATE).parquet(f"{state_dir.rstrip('/')}/version={versions[-1]}").withColumn(
        "batches", F.lit(versions[-1]).cast("int")
    )

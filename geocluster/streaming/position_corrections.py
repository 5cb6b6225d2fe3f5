"""Corrections to photo positions, as a stream of deliveries brings them.

A photo that is delivered again at another place leaves maps built earlier wrong.
Each batch adds a table with the latest place of every photo it brought, kept with
the stream's progress. The next batches look up there where their photos were
before, however long ago. All photos of a batch are compared in one sorted pass, as
most of them come once and a call for each would cost far more than the comparison.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geocluster.functions.distance import geo_distance_m
from geocluster.operators.cleaning import clean_photos_2d
from geocluster.sinks.tables import numbered_children
from geocluster.sources.photo_lines import skip_header_lines
from geocluster.streaming.photo_streams import BATCH_DIR, read_batches

PLACE = ["latitude", "longitude"]
ORDER = ["ingested_at", "source_file", "line_no"]
PLACES = "photo_id string, ingested_at timestamp, source_file string, line_no long, latitude double, longitude double"
CORRECTIONS = (
    "source_file string, line_no long, photo_id string, ingested_at timestamp, "
    "old_latitude double, old_longitude double, latitude double, longitude double, moved_m double"
)

# Every so many batches the latest places of all photos are written together, so that
# a batch never reads more than this number of tables.
BATCHES_PER_WHOLE = 20

# A batch of at most so many lines is sent to the known places instead of sorting them all.
SMALL_BATCH = 200_000


def _known_places(spark: SparkSession, places: str, batch_id: int) -> DataFrame:
    """The places written before a batch, with the number of the batch that brought them."""
    before = [b for b in numbered_children(spark, places, f"{BATCH_DIR}=") if b < batch_id]
    whole = max((b for b in before if b % BATCHES_PER_WHOLE == 0), default=0)
    schema = T.StructType.fromDDL(f"{PLACES}, {BATCH_DIR} long")
    paths = [f"{places}/{BATCH_DIR}={b}" for b in before if b >= whole]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", places).parquet(*paths)


def _latest(photos: DataFrame) -> DataFrame:
    """Each photo's last row, by batch and then by order of delivery."""
    last = F.max(F.struct(BATCH_DIR, *ORDER, *PLACE)).alias("last")
    return photos.groupBy("photo_id").agg(last).select("photo_id", *[f"last.{c}" for c in ORDER + PLACE])


def _moves(photos: DataFrame, known: DataFrame, batch_id: int) -> DataFrame:
    """The photos of a batch that differ in place from the line delivered before them."""
    before = Window.partitionBy("photo_id").orderBy(BATCH_DIR, *ORDER)
    rows = photos.unionByName(known).withColumn("old", F.lag(F.struct(*PLACE)).over(before))
    moved = (F.col("old.latitude") != F.col("latitude")) | (F.col("old.longitude") != F.col("longitude"))
    rows = rows.where((F.col(BATCH_DIR) == batch_id) & moved)
    rows = rows.withColumns({f"old_{c}": F.col(f"old.{c}") for c in PLACE})
    distance = geo_distance_m(*[F.col(c) for c in ("old_latitude", "old_longitude", *PLACE)])
    return rows.withColumn("moved_m", distance).select(*T.StructType.fromDDL(CORRECTIONS).fieldNames())


def report_moves(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append a row to ``output`` for each clean line whose place differs from its photo's line before.

    ``lines`` must arrive in the order of ``ingested_at``, then file, then line;
    how they are cut into batches does not matter. Handles what is there and
    ends; started again with the same ``checkpoint``, it goes on with new files.
    """
    spark = lines.sparkSession
    output, places = output.rstrip("/"), f"{checkpoint.rstrip('/')}/places"

    def write(batch: DataFrame, batch_id: int) -> None:
        photos = clean_photos_2d(skip_header_lines(batch), keep=["ingested_at"]).select("photo_id", *ORDER, *PLACE)
        photos = photos.withColumn(BATCH_DIR, F.lit(batch_id).cast("long")).persist(StorageLevel.MEMORY_AND_DISK)
        known = _known_places(spark, places, batch_id)
        try:
            asked = known
            if photos.count() <= SMALL_BATCH:
                asked = known.join(F.broadcast(photos.select("photo_id").distinct()), "photo_id", "left_semi")
            _moves(photos, asked, batch_id).write.mode("overwrite").parquet(f"{output}/{BATCH_DIR}={batch_id}")
            whole = batch_id % BATCHES_PER_WHOLE == 0
            latest = _latest(photos.unionByName(known) if whole else photos)
            latest.write.mode("overwrite").parquet(f"{places}/{BATCH_DIR}={batch_id}")
        finally:
            photos.unpersist()

    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_corrections(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, T.StructType.fromDDL(CORRECTIONS))

"""Water-sensor jobs: batch views of the exported readings and the streaming
flow from the raw topic to the clean topic, time-series points, key-value
items and the Avro archive.  Streaming jobs drain their input and stop; their
outputs live under the shared folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timeutil import utc_date
from quarry.operators.ordering import with_position
from quarry.session import cut_lineage, path_exists, scratch_path
from quarry.sources.tables import SENSOR_FIELDS, read_table, table_path
from quarry.sources.topics import as_records, publish_batch, read_topic
from quarry.streaming import sensor as sn
from quarry.streaming import sinks

RAW_TOPIC, MIRROR_TOPIC = "water-raw", "water-mirror"


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "water_topic")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "water_readings")


def sensor_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records decoded into the ten sensor fields; malformed ones left out."""
    return sn.decode(_topic(spark, data_dir))


def sensor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot be decoded, with a reason."""
    return sn.quarantine(_topic(spark, data_dir))


def sensor_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-topic records with blank fields filled by reproducible draws."""
    decoded = sn.decode(_topic(spark, data_dir).where(F.col("topic") == RAW_TOPIC))
    return sn.impute(decoded, sn.topic_key()).select("partition", "offset", *SENSOR_FIELDS)


def acidic_sample_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose pH text is a number strictly below 7."""
    r = _readings(spark, data_dir)
    return r.where(sn.is_acidic(F.col("ph"))).select("reading_id", "ph")


def sensor_batch_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream cleaner applied in batch to the exported readings."""
    r = _readings(spark, data_dir)
    filled = sn.impute(r, F.col("reading_id"))
    return filled.where(sn.is_acidic(F.col("ph"))).select("reading_id", *SENSOR_FIELDS)


def water_readings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading field as a double, non-numbers as null."""
    return sn.typed_readings(_readings(spark, data_dir)).select("reading_id", *SENSOR_FIELDS)


def sensor_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense string ids '0'..'n-1' in reading_id order."""
    r = _readings(spark, data_dir).select("reading_id")
    pos = with_position(r, [F.col("reading_id").asc()], "position")
    return pos.select("reading_id", F.col("position").cast("string").alias("water_dataID"))


def feed_records(readings: DataFrame, topics=(RAW_TOPIC, MIRROR_TOPIC), published: DataFrame | None = None) -> DataFrame:
    """One JSON message per reading and topic in partition 0, with the reading's id as key.

    Readings that the topics in ``published`` hold keep their offset.  The others get the
    next free ones in reading_id order, so a late reading moves no earlier message."""
    next_offset = F.lit(0)
    placed = None
    if published is not None:
        known = published.groupBy(F.col("key").cast("string").cast("long").alias("reading_id")).agg(F.min("offset").alias("position"))
        known = cut_lineage(known)
        placed = readings.join(known, "reading_id")
        readings = readings.join(known, "reading_id", "left_anti")
        next_offset = F.lit((known.agg(F.max("position")).first()[0] or 0) + 1 if not known.isEmpty() else 0)
    found = with_position(readings, [F.col("reading_id").asc()], "position").withColumn("position", F.col("position") + next_offset)
    found = found if placed is None else found.unionByName(placed)
    fanned = found.withColumn("_json", sn.encode(found, blank_nulls=True)).withColumn(
        "_topic", F.explode(F.array(*[F.lit(t) for t in topics])))
    return as_records(fanned, F.col("_topic"), F.col("_json"), F.lit(0), F.col("position"),
                      F.current_timestamp(), key=F.col("reading_id").cast("string"))


def publish_readings(readings: DataFrame, target: str) -> None:
    """Publish the readings that the two raw topics at ``target`` do not hold yet."""
    spark = readings.sparkSession
    published = read_topic(spark, target) if path_exists(spark, target) else None
    publish_batch(feed_records(readings, published=published), target)


def sensor_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings to both raw topics and read the topics back."""
    target = scratch_path(spark, "feed")
    publish_readings(_readings(spark, data_dir), target)
    return read_topic(spark, target).select("topic", "offset", F.col("value").cast("string").alias("value"))


def run_cleaner(spark: SparkSession, source: str, work: str) -> tuple[str, str]:
    """Drain the raw topic at ``source`` through the cleaner; returns the clean
    topic and quarantine paths."""
    clean, bad = f"{work}/clean", f"{work}/quarantine"
    sinks.drain(*sinks.start_cleaner(spark, source, clean, bad, f"{work}/checkpoints", interval=None))
    return clean, bad


def sensor_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming cleaner over the raw topic; the clean topic as (partition, offset, value)."""
    work = scratch_path(spark, "stream-clean")
    clean, _ = run_cleaner(spark, table_path(data_dir, "water_topic"), work)
    return sinks.clean_topic_rows(spark, clean)


def sensor_timeseries_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned samples stored as water_samples points by a consumer of the clean topic."""
    work = scratch_path(spark, "points")
    clean, _ = run_cleaner(spark, table_path(data_dir, "water_topic"), work)
    sinks.drain(sinks.start_points_sink(spark, clean, f"{work}/points", f"{work}/checkpoints/points",
                                        lines=f"{work}/lines"))
    return sinks.read_points(spark, f"{work}/points")


def write_line_protocol(pts: DataFrame, target: str) -> None:
    """Bulk-load files: line-protocol text partitioned by date."""
    pts.select(sn.line_text().alias("line"), utc_date(F.col("time")).alias("date")).write.mode("overwrite").partitionBy("date").text(target)


def sensor_points_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean of every sensor field over the stored points."""
    values = sensor_timeseries_points(spark, data_dir).select(
        utc_date(F.col("time")).alias("day"), F.explode("fields").alias("field", "value"))
    return values.where(F.col("value").isNotNull()).groupBy("day", "field").agg(
        F.count("value").alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def sensor_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-protocol records of every stored point."""
    return sn.line_protocol(sensor_timeseries_points(spark, data_dir))


def sensor_keyvalue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned samples upserted into a key-value table keyed by partition-offset."""
    work = scratch_path(spark, "items")
    clean, _ = run_cleaner(spark, table_path(data_dir, "water_topic"), work)
    sinks.drain(sinks.start_items_sink(spark, clean, f"{work}/items", f"{work}/checkpoints/items"))
    return sinks.read_items(spark, f"{work}/items").select("water_dataID", *SENSOR_FIELDS)


def sensor_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mirror-topic messages archived as Avro records, read back."""
    work = scratch_path(spark, "archive")
    sinks.drain(sinks.start_archive(spark, table_path(data_dir, "water_topic"), f"{work}/archive",
                                    f"{work}/checkpoints/archive"))
    return sinks.read_archive(spark, f"{work}/archive")


def run_system(readings: DataFrame, work: str) -> DataFrame:
    """Publish, clean, store points and items, archive; records held by each stage.  A run
    over the ``work`` folder of an earlier one adds what is new, late readings included."""
    spark = readings.sparkSession
    topics = f"{work}/topics"
    publish_readings(readings, topics)
    clean, bad = run_cleaner(spark, topics, work)
    q_points = sinks.start_points_sink(spark, clean, f"{work}/points", f"{work}/checkpoints/points")
    q_items = sinks.start_items_sink(spark, clean, f"{work}/items", f"{work}/checkpoints/items")
    q_archive = sinks.start_archive(spark, topics, f"{work}/archive", f"{work}/checkpoints/archive")
    sinks.drain(q_points, q_items, q_archive)
    counts = [
        ("published", read_topic(spark, topics).count()),
        ("quarantined", spark.read.parquet(bad).count()),
        ("clean", read_topic(spark, clean).count()),
        ("points", sinks.read_points(spark, f"{work}/points").count()),
        ("items", sinks.read_items(spark, f"{work}/items").count()),
        ("archived", sinks.read_archive(spark, f"{work}/archive").count()),
    ]
    # Six stage totals, each already reduced by Spark to one number.
    return spark.createDataFrame(counts, "stage string, n_records bigint")


def sensor_system_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from exported readings; records held by each stage."""
    return run_system(_readings(spark, data_dir), scratch_path(spark, "system"))


def restore_items(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Rebuild the key-value table of cleaned samples at ``target`` from the raw message
    archive alone.

    Archived records are imputed and filtered as the cleaner does it, so every item gets
    the value it had.  Items that the table still holds are replaced by equal ones."""
    records = sinks.read_archive(spark, archive)
    clean = sn.impute(records, sn.topic_key()).where(sn.is_acidic(F.col("ph")))
    sinks.store_items(clean, target, run=sinks.run_number(spark, target, f"{target}/restored"))
    return sinks.read_items(spark, target).select("water_dataID", *SENSOR_FIELDS)


def sensor_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported readings, archive the mirror topic, and rebuild the key-value
    table from the archive files."""
    work = scratch_path(spark, "restore")
    publish_readings(_readings(spark, data_dir), f"{work}/topics")
    sinks.drain(sinks.start_archive(spark, f"{work}/topics", f"{work}/archive", f"{work}/checkpoints/archive"))
    return restore_items(spark, f"{work}/archive", f"{work}/items")

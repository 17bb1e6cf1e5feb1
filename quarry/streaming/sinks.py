"""Streaming queries for the sensor flow: the cleaner and its three consumers.

Each consumer is its own query with its own checkpoint, reading its topic from
the earliest offset.  Sinks are idempotent per micro-batch, so a batch replayed
after a failure replaces its own output instead of adding to it:

* the clean topic and the quarantine use Spark's file sink, whose commit log
  skips batches that already committed;
* time-series points are written to ``date=/run=/batch_id=`` partitions with dynamic
  overwrite;
* the key-value table appends each batch's items in a folder of its own, replaced on
  replay; readers take the latest version of each key, and ``compact_items`` rewrites
  the table without the others;
* the Avro archive appends one folder per batch, replaced on replay.

Batch numbers start again with a new checkpoint.  Every folder therefore also names the
run, and a message that a later run stores again counts once: readers take its latest
version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import path_exists
from quarry.sources.tables import SENSOR_FIELDS
from quarry.sources.topics import RECORD_COLUMNS, as_records, last_offsets, read_topic, stream_topic
from quarry.functions.timeutil import utc_date
from quarry.streaming import sensor as sn

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# Archive record: the ten sensor fields as non-null strings, plus the source
# coordinates so that every archived record can be traced to its message.
ARCHIVE_SCHEMA = """{"type": "record", "name": "water_sample", "namespace": "data.avro", "fields": [
 {"name": "ph", "type": "string"}, {"name": "Hardness", "type": "string"},
 {"name": "Solids", "type": "string"}, {"name": "Chloramines", "type": "string"},
 {"name": "Sulfate", "type": "string"}, {"name": "Conductivity", "type": "string"},
 {"name": "Organic_carbon", "type": "string"}, {"name": "Trihalomethanes", "type": "string"},
 {"name": "Turbidity", "type": "string"}, {"name": "Potability", "type": "string"},
 {"name": "partition", "type": "int"}, {"name": "offset", "type": "long"}]}"""
CLEAN_TOPIC = "water-clean"


def _trigger(writer, interval: str | None):
    """``interval=None`` drains what is available and stops; otherwise micro-batches
    run every ``interval`` until the query is stopped."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def _dynamic_overwrite(spark: SparkSession):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def _follow(spark: SparkSession, path: str, topic: str, kafka: dict[str, str] | None, **file_options) -> DataFrame:
    """A topic of the broker that ``kafka`` names, or of the file topic at ``path``."""
    if kafka:
        return stream_topic(spark, path, fmt="kafka", options={"subscribe": topic, **kafka})
    return stream_topic(spark, path, topic, **file_options)


def start_cleaner(spark: SparkSession, source: str, clean_path: str, quarantine_path: str,
                  checkpoint: str, topic: str = "water-raw", interval: str | None = "5 seconds",
                  seed: str = sn.IMPUTE_SEED, max_files_per_trigger: int | None = None,
                  kafka: dict[str, str] | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the cleaner: raw topic -> clean topic, and raw topic -> quarantine.
    Returns both queries; each has its own checkpoint under ``checkpoint``.

    With ``kafka`` (``kafka.bootstrap.servers`` and further options) both topics are that
    broker's, and only the quarantine is a folder.  A broker can get a record twice when
    a batch is repeated after a failure; the record's key names its place in the raw topic."""
    raw = _follow(spark, source, topic, kafka, max_files_per_trigger=max_files_per_trigger)
    clean = sn.clean_records(raw, seed)
    out = as_records(clean, CLEAN_TOPIC, F.col("json"), F.col("partition"), F.col("offset"),
                     F.col("timestamp"), key=sn.water_data_id())
    if kafka:
        writer = out.select("key", "value", "topic").writeStream.format("kafka").options(**kafka)
    else:
        writer = out.writeStream.format("parquet").option("path", clean_path)
    q_clean = _trigger(writer.option("checkpointLocation", f"{checkpoint}/clean"), interval).start()
    bad = sn.quarantine(raw)
    q_bad = _trigger(bad.writeStream.format("parquet").option("path", quarantine_path)
                     .option("checkpointLocation", f"{checkpoint}/quarantine"), interval).start()
    return q_clean, q_bad


def clean_topic_rows(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean topic as (partition, offset, value) rows."""
    return read_topic(spark, clean_path).select("partition", "offset", F.col("value").cast("string").alias("value"))


def _clean_fields(records: DataFrame) -> DataFrame:
    """Clean-topic records back to coordinates, timestamp and ten fields."""
    decoded = sn.decode(records)
    return decoded.select("partition", "offset", "timestamp", *SENSOR_FIELDS)


def write_points_batch(batch: DataFrame, batch_id: int, target: str, lines: str | None = None, run: int = 0) -> None:
    """Points of one micro-batch into ``date=/run=/batch_id=`` partitions, replacing
    that batch's earlier output on replay.  With ``lines`` the same points are
    also written there as line-protocol text files for bulk loading, under the
    same partitioning and with the same replay rule."""
    _dynamic_overwrite(batch.sparkSession)
    pts = (sn.points(_clean_fields(batch))
             .withColumns({"date": utc_date(F.col("time")), "run": F.lit(run), "batch_id": F.lit(batch_id)}))
    pts.write.mode("overwrite").partitionBy("date", "run", "batch_id").parquet(f"{target}/points")
    if lines:
        (pts.select(sn.line_text().alias("line"), "date", "run", "batch_id")
            .write.mode("overwrite").partitionBy("date", "run", "batch_id").text(lines))


def start_points_sink(spark: SparkSession, clean_path: str, target: str, checkpoint: str,
                      interval: str | None = None, lines: str | None = None,
                      kafka: dict[str, str] | None = None) -> StreamingQuery:
    """Consume the clean topic into time-series points (and line files).  A line file can
    repeat points of an earlier run; the time-series store keeps one by measurement and time."""
    src = _follow(spark, clean_path, CLEAN_TOPIC, kafka)
    run = run_number(spark, target, checkpoint)
    return _trigger(src.writeStream.foreachBatch(lambda b, i: write_points_batch(b, i, target, lines, run))
                    .option("checkpointLocation", checkpoint), interval).start()


POINT_SCHEMA = "partition int, offset long, measurement string, time timestamp, fields map<string,double>"
ITEM_SCHEMA = ", ".join(f"{f} string" for f in ["water_dataID", *SENSOR_FIELDS])


def _latest_run(rows: DataFrame) -> DataFrame:
    """Of the rows of each message, those of the last run that stored it.  A message is
    stored once per run, so a table with one run is read as it is."""
    runs = rows.agg(F.min("run").alias("low"), F.max("run").alias("high")).first()
    if runs["low"] == runs["high"]:
        return rows.drop("run")
    last = rows.groupBy("partition", "offset").agg(F.max("run").alias("run"))
    return rows.join(last, ["partition", "offset", "run"]).drop("run")


def read_points(spark: SparkSession, target: str) -> DataFrame:
    """Stored points, the latest version of each; none when nothing was stored yet."""
    if not path_exists(spark, f"{target}/points"):
        return spark.createDataFrame([], POINT_SCHEMA)
    return _latest_run(spark.read.schema(f"{POINT_SCHEMA}, run long").parquet(f"{target}/points"))


def read_items(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every item; none when nothing was stored yet."""
    if not path_exists(spark, f"{target}/items"):
        return spark.createDataFrame([], ITEM_SCHEMA)
    rows = spark.read.schema(f"{ITEM_SCHEMA}, run long, batch long").parquet(f"{target}/items")
    latest = rows.groupBy("water_dataID").agg(F.max_by(F.struct(*SENSOR_FIELDS), F.struct("run", "batch")).alias("v"))
    return latest.select("water_dataID", "v.*")


def upsert_items_batch(batch: DataFrame, batch_id: int, target: str, run: int = 0) -> None:
    """Upsert one micro-batch of clean records keyed by water_dataID.

    Invalid items (no key, or a null field) are written to ``failed/`` and the rest go
    on.  The batch writes its own items only.  A later ``run`` wins over an earlier one,
    and a later batch within a run."""
    store_items(_clean_fields(batch), target, batch_id, run)


def store_items(clean: DataFrame, target: str, batch_id: int = 0, run: int = 0) -> None:
    """Upsert cleaned samples (partition, offset and the ten fields) as one batch."""
    _dynamic_overwrite(clean.sparkSession)
    items = clean.select(sn.water_data_id().alias("water_dataID"), *SENSOR_FIELDS,
                         F.lit(run).alias("run"), F.lit(batch_id).alias("batch"))
    valid = F.forall(F.array("water_dataID", *SENSOR_FIELDS), lambda v: v.isNotNull())
    for rows, name in ((items.where(~valid), "failed"), (items.where(valid).dropDuplicates(["water_dataID"]), "items")):
        rows.write.mode("overwrite").partitionBy("run", "batch").parquet(f"{target}/{name}")


def compact_items(spark: SparkSession, source: str, target: str) -> None:
    """Copy a table's current items to a new table, without older versions.  Any run
    that writes to the new table wins over what was copied."""
    read_items(spark, source).withColumns({"run": F.lit(-1), "batch": F.lit(0)}).write.partitionBy("run", "batch").parquet(f"{target}/items")


def run_number(spark: SparkSession, target: str, checkpoint: str) -> int:
    """The number of a checkpoint among those that wrote to ``target``.  Batch numbers
    start again with a new checkpoint, so a checkpoint that does not exist yet gets a
    number above all others."""
    path, schema = f"{target}/runs", "checkpoint string, run long"
    known = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    if path_exists(spark, checkpoint):
        own = known.where(F.col("checkpoint") == checkpoint).agg(F.max("run")).first()[0]
        if own is not None:
            return own
    last = known.agg(F.max("run")).first()[0]
    number = 0 if last is None else last + 1
    spark.createDataFrame([(checkpoint, number)], schema).write.mode("append").parquet(path)
    return number


def start_items_sink(spark: SparkSession, clean_path: str, target: str, checkpoint: str,
                     interval: str | None = None, kafka: dict[str, str] | None = None) -> StreamingQuery:
    src = _follow(spark, clean_path, CLEAN_TOPIC, kafka)
    run = run_number(spark, target, checkpoint)
    return _trigger(src.writeStream.foreachBatch(lambda b, i: upsert_items_batch(b, i, target, run))
                    .option("checkpointLocation", checkpoint), interval).start()


def _from_latest(spark: SparkSession, clean_path: str, checkpoint: str) -> DataFrame:
    """The clean topic from its latest record on.  The place is stored beside the checkpoint
    on the first start, so later starts go on where the checkpoint stands."""
    joined = f"{checkpoint}-joined"
    if not path_exists(spark, f"{joined}/_SUCCESS"):
        last_offsets(spark, clean_path).write.mode("overwrite").parquet(joined)
    return stream_topic(spark, clean_path, after=spark.read.parquet(joined))


def start_delivery(spark: SparkSession, clean_path: str, deliver: Callable[[Iterator[Row]], None], checkpoint: str,
                   interval: str | None = None) -> StreamingQuery:
    """Hand the points of the clean topic to a caller's writer, one call per partition of
    each micro-batch, from the latest record at the first start.  A replayed batch is
    delivered again, so the writer must overwrite by measurement and time, as time-series
    stores do."""
    src = _from_latest(spark, clean_path, checkpoint)
    return _trigger(src.writeStream.foreachBatch(lambda b, i: sn.points(_clean_fields(b)).foreachPartition(deliver))
                    .option("checkpointLocation", checkpoint), interval).start()


DELIVERY_SCHEMA = "water_dataID string, status string, error string"


def deliver_batch(batch: DataFrame, batch_id: int, store: Callable[[dict[str, str]], None], log: str, run: int = 0) -> None:
    """Hand every item of one micro-batch to ``store`` and record what became of it.  An
    item that ``store`` refuses with an exception is recorded as failed with the error,
    and the next one follows."""
    def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            told = []
            for item in part.to_pylist():
                try:
                    store(item)
                    told.append((item["water_dataID"], "stored", None))
                except Exception as error:
                    told.append((item["water_dataID"], "failed", f"{type(error).__name__}: {error}"))
            columns = zip(*told) if told else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["water_dataID", "status", "error"])

    _dynamic_overwrite(batch.sparkSession)
    items = _clean_fields(batch).select(sn.water_data_id().alias("water_dataID"), *SENSOR_FIELDS)
    told = items.mapInArrow(hand_over, DELIVERY_SCHEMA).withColumns({"run": F.lit(run), "batch": F.lit(batch_id)})
    told.write.mode("overwrite").partitionBy("run", "batch").parquet(f"{log}/deliveries")


def start_item_delivery(spark: SparkSession, clean_path: str, store: Callable[[dict[str, str]], None], log: str, checkpoint: str,
                        interval: str | None = None) -> StreamingQuery:
    """Deliver the items of the clean topic, from the latest record at the first start, to an
    outside store through the caller's ``store``, with a record of every item at ``log``.

    ``store`` gets one item at a time and can be called again for an item when a task or
    batch is repeated, so it must overwrite by water_dataID."""
    src = _from_latest(spark, clean_path, checkpoint)
    run = run_number(spark, log, checkpoint)
    return _trigger(src.writeStream.foreachBatch(lambda b, i: deliver_batch(b, i, store, log, run))
                    .option("checkpointLocation", checkpoint), interval).start()


def read_deliveries(spark: SparkSession, log: str) -> DataFrame:
    """The last known outcome of every item: water_dataID, status and error."""
    if not path_exists(spark, f"{log}/deliveries"):
        return spark.createDataFrame([], DELIVERY_SCHEMA)
    rows = spark.read.schema(f"{DELIVERY_SCHEMA}, run long, batch long").parquet(f"{log}/deliveries")
    last = rows.groupBy("water_dataID").agg(F.max_by(F.struct("status", "error"), F.struct("run", "batch")).alias("v"))
    return last.select("water_dataID", "v.*")


def archive_batch(batch: DataFrame, batch_id: int, target: str, run: int = 0) -> None:
    """Archive raw messages as Avro ``water_sample`` records.  Records that do not
    decode, or miss a field, go to ``rejected/`` since the record holds ten
    non-null strings.  Each batch appends its own folder, replaced on replay."""
    _dynamic_overwrite(batch.sparkSession)
    decoded = sn.with_decoded(batch)
    complete = F.col("_bad").isNull()
    for f in SENSOR_FIELDS:
        complete = complete & F.col(f).isNotNull()
    place = [F.lit(run).alias("run"), F.lit(batch_id).alias("batch")]
    ok = decoded.where(complete).select(*SENSOR_FIELDS, "partition", "offset", *place)
    (ok.write.format(AVRO_FORMAT).option("avroSchema", ARCHIVE_SCHEMA)
       .mode("overwrite").partitionBy("run", "batch").save(f"{target}/records"))
    rejected = decoded.where(~complete).select(
        "topic", "partition", "offset", F.coalesce("_bad", F.lit("missing_field")).alias("reason"), *place)
    rejected.write.mode("overwrite").partitionBy("run", "batch").parquet(f"{target}/rejected")


def start_archive(spark: SparkSession, source: str, target: str, checkpoint: str,
                  topic: str = "water-mirror", interval: str | None = None,
                  kafka: dict[str, str] | None = None) -> StreamingQuery:
    src = _follow(spark, source, topic, kafka)
    run = run_number(spark, target, checkpoint)
    return _trigger(src.writeStream.foreachBatch(lambda b, i: archive_batch(b, i, target, run))
                    .option("checkpointLocation", checkpoint), interval).start()


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Archived records, each once."""
    df = spark.read.format(AVRO_FORMAT).load(f"{target}/records")
    return _latest_run(df.select("partition", "offset", *SENSOR_FIELDS, "run"))


def drain(*queries: StreamingQuery) -> None:
    """Wait for drain-mode queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = ["RECORD_COLUMNS", "start_cleaner", "start_points_sink", "start_items_sink",
           "start_archive", "start_delivery", "start_item_delivery", "read_deliveries", "read_points", "read_items", "compact_items", "read_archive", "drain"]

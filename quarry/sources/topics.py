"""Message topics kept as Parquet folders with Kafka's record columns.

A *file topic* is a folder of Parquet files holding ``key, value, topic,
partition, offset, timestamp, timestampType`` rows, the same columns Spark's
Kafka source produces.  Jobs that read a topic accept either; a Kafka broker is
used by passing ``fmt="kafka"`` and the usual ``kafka.*`` options."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import path_exists
from quarry.sources.tables import SCHEMAS

RECORD_SCHEMA: T.StructType = SCHEMAS["water_topic"]
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def _file_source(path: str) -> tuple[str, dict[str, str]]:
    """A single Parquet file is read through a glob on its folder, because the
    streaming file source only accepts folders."""
    if path.endswith(".parquet") and not path.endswith("/"):
        folder, name = os.path.split(path)
        return f"{folder}/{name}*", {"basePath": folder}
    return path, {}


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a file topic, optionally one topic only."""
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def stream_topic(spark: SparkSession, path: str, topic: str | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None, after: DataFrame | None = None) -> DataFrame:
    """Streaming read of a topic from its earliest offset.  For Kafka, pass
    ``fmt="kafka"`` with ``kafka.bootstrap.servers`` and ``subscribe`` options, and
    ``startingOffsets`` to begin elsewhere.  A file topic can begin ``after`` the offsets
    that ``last_offsets`` gave."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    source, extra = _file_source(path)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    for k, v in {**extra, **(options or {})}.items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(source)
    df = df.where(F.col("topic") == topic) if topic else df
    if after is not None:  # one row per topic partition
        df = df.join(F.broadcast(after), ["topic", "partition"], "left").where(
            F.col("last").isNull() | (F.col("offset") > F.col("last"))).select(*RECORD_COLUMNS)
    return df


def last_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The last offset of every topic partition that a file topic holds now."""
    return read_topic(spark, path).groupBy("topic", "partition").agg(F.max("offset").alias("last"))


def as_records(df: DataFrame, topic: str | Column, value: Column, partition: Column,
               offset: Column, timestamp: Column, key: Column | None = None) -> DataFrame:
    """Shape rows as topic records."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        value.cast("binary").alias("value"), topic_col.alias("topic"),
        partition.cast("int").alias("partition"), offset.cast("long").alias("offset"),
        timestamp.cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))


def publish_batch(records: DataFrame, path: str, kafka: dict[str, str] | None = None) -> None:
    """Append the records that a file topic does not hold yet, by topic, partition and
    offset.  A rerun adds no file, so streams that follow the topic see nothing twice.

    With ``kafka`` (``kafka.bootstrap.servers`` and further options) the records go to
    that broker instead.  It numbers them itself, so there a rerun sends them again."""
    if kafka:
        records.select("key", "value", "topic").write.format("kafka").options(**kafka).save()
        return
    spark = records.sparkSession
    place = ["topic", "partition", "offset"]
    records = records.select(*RECORD_COLUMNS)
    if path_exists(spark, path):
        records = records.join(read_topic(spark, path).select(*place), place, "left_anti").select(*RECORD_COLUMNS)
        if records.isEmpty():
            return
    records.write.mode("append").partitionBy("topic").parquet(path)

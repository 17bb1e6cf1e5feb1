"""Explicit schemas for the input tables and a typed Parquet reader.

Reading with a declared schema skips inference, fixes the types the jobs rely on
and lets Parquet prune columns and push filters down to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_FIELDS = ["ph", "Hardness", "Solids", "Chloramines", "Sulfate", "Conductivity",
                 "Organic_carbon", "Trihalomethanes", "Turbidity", "Potability"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "logon_events": _schema(
        ("event_id", L), ("TimeGenerated", TS), ("ingested_at", TS), ("EventID", I),
        ("TargetDomainName", S), ("TargetUserName", S), ("Computer", S), ("IpAddress", S),
        ("WorkstationName", S), ("LogonType", I), ("Status", S)),
    "logon_daily": _schema(
        ("row_id", L), ("DstDomain", S), ("DstUser", S), ("Date", T.DateType()),
        ("FailedLogons", L), ("SuccessfulLogons", L), ("ComputersSuccessfulAccess", L),
        ("ComputerDomainsSuccessfulAccess", L), ("SrcIpSuccessfulAccess", L),
        ("SrcHostNameSuccessfulAccess", L), ("Location", S)),
    "sms_messages": _schema(("msg_id", L), ("v1", S), ("v2", S), ("v3", S), ("v4", S), ("v5", S)),
    "message_files": _schema(("file_id", L), ("file_name", S), ("received_at", TS),
                             ("content", T.BinaryType())),
    "kb_incidents": _schema(("doc_id", L), ("incident", S), ("incident_response_steps", S),
                            ("embedded_response_description", T.ArrayType(T.FloatType())),
                            ("created_at", TS)),
    "kb_questions": _schema(("question_id", L), ("prompt", S),
                            ("prompt_embedding", T.ArrayType(T.FloatType())), ("asked_at", TS)),
    "water_readings": _schema(("reading_id", L), *[(f, S) for f in SENSOR_FIELDS]),
    "water_topic": _schema(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
                           ("partition", I), ("offset", L), ("timestamp", TS),
                           ("timestampType", I)),
    "word_list": _schema(("word", S), ("freq", L), ("lemma", S), ("stop", T.BooleanType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

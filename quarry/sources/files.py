"""CSV files on storage: typed scans, sinks that keep arrays as arrays, and
files of unknown encoding read through the binary-file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.csv_files import decode_files, parse_records


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
             multiline: bool = False) -> DataFrame:
    """CSV with a header and a declared schema.  ``multiline`` allows quoted
    line breaks but makes each file a single split, so it is off by default.
    Columns that were written as JSON arrays come back as arrays."""
    json_cols = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))}
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in json_cols else f.dataType, True)
                                for f in schema.fields])
    df = (spark.read.schema(text_schema).option("header", True).option("escape", '"')
               .option("multiLine", multiline).option("encoding", encoding).csv(path))
    return df.withColumns({c: F.from_json(F.col(c), t) for c, t in json_cols.items()}) if json_cols else df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; array, map and struct columns are written as JSON so
    that ``read_csv`` gives them back unchanged."""
    nested = {f.name: F.to_json(F.col(f.name)) for f in df.schema.fields
              if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))}
    out = df.withColumns(nested) if nested else df
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def read_csv_any_encoding(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """CSV files of unknown encoding under ``path`` (a folder or glob), one file
    per task: (data rows with file path, row number, encoding, v1, v2 and field
    count; quarantine of unfinished final rows)."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")
    return parse_records(decode_files(files), key="file")

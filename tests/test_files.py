"""CSV scans and sinks on storage, and embedding with a caller's encoder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import retrieval as rt
from quarry.sources.files import read_csv, read_csv_any_encoding, write_csv


def test_csv_round_trip_keeps_arrays(spark, scratch):
    schema = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("labels", T.IntegerType()),
                           T.StructField("tokens", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame([(1, 0, ["a", "b,c"]), (2, 1, []), (3, 1, None)], schema)
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_files_of_unknown_encoding_on_disk(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    # Made-up files in three encodings; the last one is cut off mid-row.
    texts = {"a.csv": ("v1,v2,,,\r\nham,café £5,,,\r\n", "utf-8"),
             "b.csv": ("v1,v2,,,\r\nspam,win £100,,,\r\n", "latin-1"),
             "c.csv": ("v1,v2,,,\r\nham,\"x, y\",,,\r\nspam,cut", "utf-16")}
    for name, (text, enc) in texts.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(text.encode(enc))
    rows, quarantine = read_csv_any_encoding(spark, folder)
    got = {(os.path.basename(r["file"]), r["encoding"], r["v2"]) for r in rows.collect()}
    assert got == {("a.csv", "UTF-8", "café £5"), ("b.csv", "ISO-8859-1", "win £100"),
                   ("c.csv", "UTF-16", "x, y")}
    assert [os.path.basename(r["file"]) for r in quarantine.collect()] == ["c.csv"]


def test_embed_text_with_a_caller_encoder(spark):
    df = spark.createDataFrame([(1, "abc"), (2, None), (3, "hello world")], "id long, text string")

    def length_encoder(texts):   # a made-up encoder for the test
        return [[float(len(t)), 1.0] for t in texts]

    out = {r["id"]: r["vector"] for r in rt.embed_text(df, ["id"], "text", length_encoder).collect()}
    assert out == {1: [3.0, 1.0], 2: [0.0, 1.0], 3: [11.0, 1.0]}
    default = rt.embed_text(df, ["id"], "text").where(F.col("id") == 2).first()["vector"]
    assert default == [0.0] * 64

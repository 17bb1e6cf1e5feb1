"""Sensor jobs: batch views against reference SQL; decoding, imputation and the
streaming flow on made-up records and on the test topic."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import reference_sql
from quarry.plans import sensors as plans
from quarry.sources.tables import SENSOR_FIELDS, SCHEMAS, read_table
from quarry.sources.topics import publish_batch
from quarry.streaming import sensor as sn
from quarry.streaming import sinks

from .conftest import SF_MID, SF_SMALL, assert_frames_match, duck_over


@pytest.mark.parametrize("name,key", [
    ("acidic_sample_filter", ["reading_id"]),
    ("water_readings_typed", ["reading_id"]),
    ("sensor_sequence_ids", ["reading_id"]),
    ("sensor_feed_publish", ["topic", "offset"]),
])
def test_matches_reference_sql(spark, name, key):
    got = getattr(plans, name)(spark, SF_MID)
    rows = duck_over(SF_MID).execute(reference_sql(name)).fetchall()
    assert_frames_match(got, rows, got.columns, key)


def test_batch_clean_matches_reference_numbers(spark):
    got = {r["reading_id"]: r for r in plans.sensor_batch_clean(spark, SF_MID).collect()}
    rows = duck_over(SF_MID).execute(reference_sql("sensor_batch_clean")).fetchall()
    assert set(got) == {r[0] for r in rows}
    for r in rows:
        g = got[r[0]]
        for f, v in zip(SENSOR_FIELDS, r[1:]):
            if g[f] != v:
                assert math.isclose(float(g[f]), float(v), rel_tol=1e-12), (r[0], f, g[f], v)


def _records(spark, values):
    rows = [(None, v, "water-raw", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["water_topic"]).withColumn(
        "timestamp", F.to_timestamp(F.lit("2026-03-10 00:00:00")))


def test_decode_quarantine_impute_filter(spark):
    fields = {f: "1.0" for f in SENSOR_FIELDS}
    values = [
        json.dumps({**fields, "ph": "6.50"}).encode(),
        json.dumps({**fields, "ph": "7.0"}).encode(),
        json.dumps({**fields, "ph": " \t"}).encode(),
        json.dumps({k: v for k, v in fields.items() if k != "ph"}).encode(),
        json.dumps({**fields, "ph": "abc", "extra": 1}).encode(),
        b'{"ph": 6.25, "Hardness": "2"}',
        b'{"ph": "6.5", "Hard',          # made-up truncated message
        b"[1, 2]", b"null", b"", None, b"\xff\xfe{}",
    ]
    recs = _records(spark, values)
    decoded = {r["offset"]: r for r in sn.decode(recs).collect()}
    assert sorted(decoded) == [0, 1, 2, 3, 4, 5]
    assert decoded[0]["ph"] == "6.50" and decoded[2]["ph"] == " \t" and decoded[3]["ph"] is None
    assert float(decoded[5]["ph"]) == 6.25
    bad = {r["offset"]: r["reason"] for r in sn.quarantine(recs).collect()}
    assert bad == {6: "malformed", 7: "malformed", 8: "malformed", 9: "empty", 10: "empty", 11: "malformed"}
    clean = sn.clean_records(recs)
    again = sn.clean_records(recs.repartition(3))
    kept = {r["offset"]: r for r in clean.collect()}
    assert 0 in kept and 1 not in kept and 4 not in kept and 5 in kept
    assert kept[0]["ph"] == "6.50"
    # Imputed pH values are the same on every evaluation and below 7 when kept.
    assert {k: v["json"] for k, v in kept.items()} == {r["offset"]: r["json"] for r in again.collect()}
    for k in (2, 3):
        if k in kept:
            assert 0 <= float(kept[k]["ph"]) < 7


def test_stream_clean_equals_batch_and_sinks_agree(spark):
    out = plans.sensor_stream_clean(spark, SF_SMALL)
    topic = spark.read.schema(SCHEMAS["water_topic"]).parquet(f"{SF_SMALL}/water_topic.parquet")
    batch = sn.clean_records(topic.where(F.col("topic") == "water-raw"))
    assert out.count() == batch.count()
    assert out.select("partition", "offset", "value").exceptAll(
        batch.select("partition", "offset", F.col("json").alias("value"))).count() == 0


def test_system_run_counts(spark):
    counts = {r["stage"]: r["n_records"] for r in plans.sensor_system_run(spark, SF_SMALL).collect()}
    n = spark.read.parquet(f"{SF_SMALL}/water_readings.parquet").count()
    assert counts["published"] == 2 * n and counts["archived"] == n
    assert counts["points"] == counts["items"] == counts["clean"] > 0


def test_items_upsert_replay_is_idempotent(spark, scratch):
    topic = spark.read.schema(SCHEMAS["water_topic"]).parquet(f"{SF_SMALL}/water_topic.parquet")
    clean = sn.clean_records(topic.where(F.col("topic") == "water-raw"))
    from quarry.sources.topics import as_records
    recs = as_records(clean, "water-clean", F.col("json"), F.col("partition"), F.col("offset"), F.col("timestamp"))
    first, second = recs.where(F.col("offset") % 2 == 0), recs.where(F.col("offset") % 2 == 1)
    target = f"{scratch}/items"
    sinks.upsert_items_batch(first, 0, target)
    sinks.upsert_items_batch(second, 1, target)
    n = sinks.read_items(spark, target).count()
    sinks.upsert_items_batch(second, 1, target)   # a replayed batch
    sinks.upsert_items_batch(first, 2, target)    # a re-sent batch under a new id
    assert sinks.read_items(spark, target).count() == n == clean.count()
    # A new checkpoint counts its batches from 0 again, and its writes win.
    changed = recs.withColumn("value", F.encode(F.regexp_replace(F.col("value").cast("string"), '"Potability":"[^"]*"', '"Potability":"9"'), "UTF-8"))
    sinks.upsert_items_batch(changed.where("offset % 4 = 0"), 0, target, run=1)
    items = sinks.read_items(spark, target)
    nines = changed.where("offset % 4 = 0").count()
    assert items.where("Potability = '9'").count() == nines > 0 and items.count() == n
    sinks.compact_items(spark, target, f"{scratch}/compact")
    assert sinks.read_items(spark, f"{scratch}/compact").exceptAll(items).count() == 0
    assert sinks.read_items(spark, f"{scratch}/compact").count() == n


def test_checkpoints_are_numbered_and_empty_stores_read_empty(spark, scratch):
    target, old = f"{scratch}/t", f"{scratch}/checkpoint"
    assert sinks.run_number(spark, target, old) == 0
    spark.range(1).write.parquet(old)
    assert sinks.run_number(spark, target, old) == 0
    assert sinks.run_number(spark, target, f"{scratch}/other") == 1
    assert sinks.read_items(spark, f"{scratch}/none").count() == sinks.read_points(spark, f"{scratch}/none").count() == 0


def test_one_json_object_and_exact_numbers(spark):
    values = [b'{"ph":"1"} xyz', b'{"ph":"1"}{"ph":"2"}', b'{"ph":"1"},"end":"1"}', b'{"ph":"1"}', b'\n\t {"ph":"2"} \r\n',
              b'{"ph":12345678901234567890.123}', b'{"ph":-0.5,"Solids":7}', b'{"ph":null,"Solids":" x "}']
    decoded = {r["offset"]: (r["ph"], r["Solids"]) for r in sn.decode(_records(spark, values)).collect()}
    assert decoded == {3: ("1", None), 4: ("2", None), 5: ("12345678901234567890.123", None), 6: ("-0.5", "7"), 7: (None, " x ")}
    assert {r["offset"] for r in sn.quarantine(_records(spark, values)).collect()} == {0, 1, 2}


def test_nothing_but_one_object_and_all_digits(spark):
    long = "1234567890" * 5
    values = [b'{"ph":"6"},"x":{"ph":"7"}', b'{"ph":"6"},{"ph":"7"}', b'{"ph":"6"}]', b"{'ph':'6'}", b'{"ph":NaN}', b'{"ph":007}',
              b'{"ph":%s.25}' % long.encode(), b'{"ph": 1e400 , "Solids":":5,"}', b'{"x":"\\"ph\\":5,","ph":"\\u0036"}', b"{}"]
    decoded = {r["offset"]: (r["ph"], r["Solids"]) for r in sn.decode(_records(spark, values)).collect()}
    assert decoded == {6: (f"{long}.25", None), 7: ("1e400", ":5,"), 8: ("6", None), 9: (None, None)}
    assert {r["offset"] for r in sn.quarantine(_records(spark, values)).collect()} == set(range(6))


def test_each_message_is_parsed_once(spark):
    plan = sn.clean_records(_records(spark, [b"{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_second_system_run_adds_nothing(spark, scratch):
    readings = read_table(spark, SF_SMALL, "water_readings")
    first, second = ({r["stage"]: r["n_records"] for r in plans.run_system(readings, scratch).collect()} for _ in range(2))
    assert first == second and first["clean"] > 0


def test_late_readings_are_published_once(spark, scratch):
    # Made-up acidic readings; the second arrives after the third.
    rows = [(i, *[f"{i}.5"] * len(SENSOR_FIELDS)) for i in (1, 2, 3)]
    readings = spark.createDataFrame(rows, SCHEMAS["water_readings"])
    plans.run_system(readings.where("reading_id != 2"), scratch)
    counts = {r["stage"]: r["n_records"] for r in plans.run_system(readings, scratch).collect()}
    assert counts == {"published": 6, "quarantined": 0, "clean": 3, "points": 3, "items": 3, "archived": 3}
    items = {r["water_dataID"]: r["ph"] for r in sinks.read_items(spark, f"{scratch}/items").collect()}
    assert items == {"0-0": "1.5", "0-1": "3.5", "0-2": "2.5"}


def test_a_new_checkpoint_neither_replaces_nor_doubles_points_and_archive(spark, scratch):
    fields = {f: "1.5" for f in SENSOR_FIELDS}
    records = _records(spark, [json.dumps(fields).encode()] * 6)
    for run, part in enumerate([records.where("offset < 4"), records.where("offset > 2")]):
        sinks.write_points_batch(part, 0, f"{scratch}/points", run=run)
        sinks.archive_batch(part, 0, f"{scratch}/archive", run=run)
    for rows in (sinks.read_points(spark, f"{scratch}/points"), sinks.read_archive(spark, f"{scratch}/archive")):
        assert sorted(r["offset"] for r in rows.collect()) == list(range(6))


def test_restored_items_equal_those_of_the_system(spark, scratch):
    plans.run_system(read_table(spark, SF_SMALL, "water_readings"), scratch)
    stored = sinks.read_items(spark, f"{scratch}/items")
    want = stored.collect()
    for target in (f"{scratch}/new", f"{scratch}/new", f"{scratch}/items"):
        assert sorted(plans.restore_items(spark, f"{scratch}/archive", target).collect()) == sorted(want)


def test_a_refused_item_stops_no_other(spark, scratch):
    records = _records(spark, [json.dumps({f: str(i) for f in SENSOR_FIELDS}).encode() for i in range(5)])

    def store(item):
        if item["ph"] == "3":
            raise ValueError("no threes")

    for _ in range(2):  # the same batch replayed
        sinks.deliver_batch(records, 0, store, scratch)
    told = {r["water_dataID"]: (r["status"], r["error"]) for r in sinks.read_deliveries(spark, scratch).collect()}
    assert told == {f"0-{i}": ("failed", "ValueError: no threes") if i == 3 else ("stored", None) for i in range(5)}


def test_delivery_starts_at_the_latest_record(spark, scratch):
    fields = {f: "1.5" for f in SENSOR_FIELDS}
    records = _records(spark, [json.dumps(fields).encode()] * 6)
    publish_batch(records.where("offset < 4"), f"{scratch}/topic")

    def deliver(points):
        for p in points:
            with open(f"{scratch}/sent-{p['offset']}", "w") as out:
                out.write(str(p["fields"]["ph"]))

    def run():
        sinks.drain(sinks.start_delivery(spark, f"{scratch}/topic", deliver, f"{scratch}/checkpoint"))
        return sorted(f for f in os.listdir(scratch) if f.startswith("sent-"))

    assert run() == []
    publish_batch(records, f"{scratch}/topic")
    publish_batch(records, f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic").count() == 6
    assert run() == ["sent-4", "sent-5"]


def test_window_stats_match_the_points(spark):
    stats = plans.sensor_points_window_stats(spark, SF_SMALL).toPandas().sort_values(["day", "field"])
    rows = [(p["time"].date(), f, v) for p in plans.sensor_timeseries_points(spark, SF_SMALL).collect() for f, v in p["fields"].items()]
    want = pd.DataFrame(rows, columns=["day", "field", "v"]).groupby(["day", "field"]).v.agg(["count", "min", "max", "mean"])
    assert np.allclose(stats[["n_values", "min_value", "max_value", "mean_value"]].to_numpy(float), want.to_numpy(float))


def test_line_protocol_format(spark):
    pts = spark.createDataFrame([(0, 5, "water_samples", None, {"ph": 6.5, "Solids": 20000.25})],
                                "partition int, offset long, measurement string, time timestamp, fields map<string,double>")
    pts = pts.withColumn("time", F.to_timestamp(F.lit("1970-01-01 00:00:01")))
    line = sn.line_protocol(pts).first()["line"]
    assert line == "water_samples ph=6.5,Solids=20000.25 1000000000"


def test_points_replay_and_line_files(spark, scratch):
    topic = spark.read.schema(SCHEMAS["water_topic"]).parquet(f"{SF_SMALL}/water_topic.parquet")
    clean = sn.clean_records(topic.where(F.col("topic") == "water-raw"))
    from quarry.sources.topics import as_records
    recs = as_records(clean, "water-clean", F.col("json"), F.col("partition"), F.col("offset"), F.col("timestamp"))
    target = f"{scratch}/points"
    sinks.write_points_batch(recs, 0, target, lines=f"{scratch}/batch_lines")
    sinks.write_points_batch(recs, 0, target, lines=f"{scratch}/batch_lines")   # the same batch replayed
    assert spark.read.text(f"{scratch}/batch_lines").count() == clean.count()
    pts = sinks.read_points(spark, target)
    assert pts.count() == clean.count()
    assert pts.groupBy("partition", "offset").count().where("count > 1").count() == 0
    row = pts.orderBy("offset").first()
    assert set(row["fields"]) <= set(SENSOR_FIELDS) and row["measurement"] == "water_samples"
    plans.write_line_protocol(pts, f"{scratch}/lines")
    lines = spark.read.text(f"{scratch}/lines")
    assert lines.count() == clean.count()
    assert lines.where(~F.col("value").rlike(r"^water_samples [A-Za-z_]+=[-0-9.E]+(,[A-Za-z_]+=[-0-9.E]+)* [0-9]+$")).count() == 0

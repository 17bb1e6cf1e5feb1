"""Character-model jobs against reference SQL, worked examples and generation laws."""

from __future__ import annotations

import pytest

from quarry.operators import charmodel as cm
from quarry.plans import charmodel as plans

from .conftest import SF_SMALL

CASES = [
    ("spam_char_vocabulary", ["char"]),
    ("spam_char_windows", ["msg_id", "pos"]),
    ("char_window_encoding", ["msg_id", "pos"]),
    ("char_ngram_model", ["context", "next_char"]),
]


def test_window_example_and_short_texts(spark):
    df = spark.createDataFrame([(1, "free entry now"), (2, "12345678"), (3, "")], "msg_id long, message string")
    rows = cm.char_windows(df).orderBy("pos").collect()
    assert len(rows) == 6 and rows[0]["window"] == "free ent" and rows[0]["next_char"] == "r"
    assert {r["msg_id"] for r in rows} == {1}


def test_encoding_by_hand(spark):
    texts = spark.createDataFrame([(1, "abca"), (1, "cab"), (2, "ab"), (3, ""), (4, None)], "msg_id long, message string")
    rows = cm.encode_windows(texts, cm.char_vocabulary(texts), width=2).collect()
    assert sorted((r["msg_id"], r["pos"], r["x_idx"], r["y_idx"]) for r in rows) == [
        (1, 0, [0, 4], 2), (1, 0, [2, 3], 1), (1, 1, [1, 5], 0)]


def test_oversample_rows_follow_the_vocabulary(spark):
    texts = plans.spam_training_messages(spark, SF_SMALL)
    vocab = {r["char"] for r in cm.char_vocabulary(texts).collect()}
    words = cm.generate_words(cm.char_windows(texts), cm.ngram_counts(texts), 40, seed=7)
    rows = cm.oversample_rows(words, 5, 8).orderBy("synthetic_id").collect()
    assert [r["synthetic_id"] for r in rows] == [0, 1, 2, 3, 4]
    for r in rows:
        parts = r["message"].split(" ")
        assert len(parts) == 8 and all(parts) and r["labels"] == 1
        assert set("".join(parts)) <= vocab
    again = cm.generate_words(cm.char_windows(texts.repartition(3)), cm.ngram_counts(texts), 40, seed=7)
    assert sorted(words.collect()) == sorted(again.collect())
    whole = {r["message"] for r in texts.collect()}
    assert not any(w["word"] in whole for w in words.collect())

"""Message jobs against their reference SQL, plus worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators import messages as msg
from quarry.operators import vocabulary as voc
from quarry.plans import messages as plans

from .conftest import SF_MID, duck_over

CASES = [
    ("message_clean_load", ["msg_id"]),
    ("message_describe", ["column_name"]),
    ("message_null_counts", ["column_name"]),
    ("message_class_balance", ["labels"]),
    ("message_text_profile", ["msg_id"]),
    ("feature_histograms_by_class", ["feature", "labels", "bin"]),
    ("feature_pair_density", ["feature_x", "feature_y", "labels", "bin_x", "bin_y"]),
    ("feature_correlations", ["col_a", "col_b"]),
    ("message_tokenize", ["msg_id"]),
    ("stopword_removal", ["msg_id"]),
    ("token_lemmatize", ["msg_id"]),
    ("token_spell_correct", ["msg_id"]),
    ("message_preprocess", ["msg_id"]),
    ("class_corpus_sizes", ["labels"]),
    ("top_terms_per_class", ["labels", "rank"]),
    ("majority_token_frequency", ["token"]),
    ("majority_rows_in_minority_vocab", ["msg_id"]),
    ("rare_token_rows", ["msg_id"]),
    ("message_split", ["msg_id"]),
    ("message_shuffle", ["msg_id"]),
    ("token_style_ratios", ["msg_id"]),
    ("majority_downsample", ["msg_id"]),
    ("binary_evaluation", ["n"]),
    ("classification_report", ["row_label"]),
]


@pytest.fixture(scope="module")
def duck():
    return duck_over(SF_MID)


def test_profile_examples(spark):
    texts = ["WIN £50 NOW!!! call 0800", "Ok, see you.", "Été", ""]
    df = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "msg_id long, labels int, message string")
    rows = msg.text_profile(df).orderBy("msg_id").collect()
    assert [r["char_count"] for r in rows] == [24, 12, 3, 0]
    assert [round(r["capital_ratio"], 6) for r in rows] == [0.6, 0.125, 0.333333, 0.0]
    assert [r["symbol_repetition"] for r in rows] == [3.0, 1.0, 0.0, 0.0]
    assert [r["digit_ratio"] for r in rows] == [0.375, 0.0, 0.0, 0.0]
    assert rows[3]["words_count"] == 0 and rows[3]["sentence_count"] == 0


def test_report_example(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.1)], "y int, p double")
    df = df.withColumn("pred", (F.col("p") > 0.5).cast("int"))
    rep = {r["row_label"]: r for r in msg.classification_report(df, "y", "pred").collect()}
    for label in ("0", "1", "accuracy", "macro avg", "weighted avg"):
        assert rep[label]["precision"] == rep[label]["recall"] == rep[label]["f1"] == 0.5
    ev = msg.binary_evaluation(df, "y", "p").collect()[0]
    assert ev["accuracy"] == 0.5 and ev["n"] == 4


def test_spelling_and_token_map_on_made_up_rows(spark):
    words = spark.createDataFrame(
        [("hello", 100, None, False), ("help", 300, None, False), ("the", 900, None, True),
         ("cats", 50, "cat", False), ("world", 80, None, False)],
        "word string, freq long, lemma string, stop boolean")
    # Made-up messages: misspellings, a stop word, a plural, a token with digits.
    df = spark.createDataFrame([(1, 0, "Helo the wrld cats"), (2, 1, "the"), (3, 0, "abc123 xyzzyq")],
                               "msg_id long, labels int, message string")
    out = {r["msg_id"]: r["tokens"] for r in voc.preprocess(df, words).collect()}
    assert out[1] == ["help", "world", "cat"]   # 'helo' is 1 edit from both; help is more frequent
    assert out[2] == []
    assert out[3] == ["abc123", "xyzzyq"]


def test_tokenizer_keeps_order_and_strips_non_ascii(spark):
    df = spark.createDataFrame([("Café au lait, x_y 42!",)], "t string")
    assert df.select(tx.ascii_alnum_tokens(F.col("t")).alias("k")).first()["k"] == ["caf", "au", "lait", "42"]


def test_token_table_round_trip_keeps_arrays(spark, scratch):
    toks = plans.message_preprocess(spark, SF_MID)
    back = voc.save_tokens(toks, f"{scratch}/tokens")
    assert dict(back.dtypes)["tokens"] == "array<string>"
    assert back.exceptAll(toks).count() == 0 and back.count() == toks.count()

"""Character-level model of the minority class: vocabulary, windows, one-hot
encoding, a back-off n-gram model and word generation from it.

All per-message work is array expressions over code points; windows and
contexts never cross a message.  Each is built inside its message's array and only
then becomes a row, so no row carries the whole text and work follows its length.

Generation extends all words by one character at a time.  A step joins the words'
last characters with the known contexts, takes the longest, and picks the character
whose cumulative-count interval holds the draw.  The text travels with the step, so
every step reads the words once; the finished words are checkpointed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import scalar_row
from quarry.functions.hashing import fast_uniform
from quarry.functions.numeric import WHITE_SPACE
from quarry.functions.text import code_points
from quarry.operators.ordering import with_position
from quarry.session import cut_lineage

WINDOW = 8
ORDER = 4


def char_vocabulary(texts: DataFrame, text: str = "message") -> DataFrame:
    """Distinct code points with their 0-based index in code point order."""
    chars = texts.select(F.explode(code_points(F.col(text))).alias("char")).distinct()
    return with_position(chars, [F.col("char").asc()], "idx").select(
        "char", F.col("idx").cast("int").alias("idx"))


def char_windows(texts: DataFrame, width: int = WINDOW, key: str = "msg_id", text: str = "message") -> DataFrame:
    """Every ``width``-character window of each text with the character after it."""
    cps = texts.select(key, code_points(F.col(text)).alias("_c")).where(F.size("_c") > width)
    windows = F.transform(F.sequence(F.lit(0), F.size("_c") - width - 1), lambda p: F.struct(
        p.cast("int").alias("pos"), F.array_join(F.slice("_c", p + 1, width), "").alias("window"),
        F.element_at("_c", p + width + 1).alias("next_char")))
    return cps.select(key, F.explode(windows).alias("_w")).select(key, "_w.*")


def encode_windows(texts: DataFrame, vocab: DataFrame, width: int = WINDOW, key: str = "msg_id",
                   text: str = "message") -> DataFrame:
    """One-hot cell indices of every window of ``char_windows``:
    x_idx[i] = i V + idx(window[i]), y_idx = idx(next_char).

    Each text is encoded once and then cut into windows.  ``vocab`` is broadcast: it
    can't outgrow the 1.1 million code points of Unicode."""
    size = F.lit(vocab.count())
    # Rows that repeat a key stay apart by their text's hash.
    chars = texts.select(key, F.xxhash64(text).alias("_h"), F.posexplode(code_points(F.col(text))).alias("_i", "char"))
    codes = (chars.join(F.broadcast(vocab), "char").groupBy(key, "_h")
                  .agg(F.sort_array(F.collect_list(F.struct("_i", "idx")))["idx"].alias("_x"))
                  .where(F.size("_x") > width))
    windows = F.transform(F.sequence(F.lit(0), F.size("_x") - width - 1), lambda p: F.struct(
        p.cast("int").alias("pos"),
        F.transform(F.slice("_x", p + 1, width), lambda x, i: (i * size + x).cast("int")).alias("x_idx"),
        F.element_at("_x", p + width + 1).alias("y_idx")))
    return codes.select(key, F.explode(windows).alias("_w")).select(key, "_w.*")


def ngram_counts(texts: DataFrame, order: int = ORDER, text: str = "message") -> DataFrame:
    """(context, next_char, n): for every position and every context length
    0..min(order, position), how often the character follows the context."""
    cps = texts.select(code_points(F.col(text)).alias("_c"))
    by_length = cps.select("_c", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("k")).where(F.size("_c") > F.col("k"))
    pairs = F.transform(F.sequence(F.col("k"), F.size("_c") - 1), lambda j: F.struct(
        F.array_join(F.slice("_c", j - F.col("k") + 1, F.col("k")), "").alias("context"),
        F.element_at("_c", j + 1).alias("next_char")))
    return (by_length.select(F.explode(pairs).alias("_p")).groupBy("_p.context", "_p.next_char")
                     .agg(F.count(F.lit(1)).cast("long").alias("n")))


def _followers(model: DataFrame) -> DataFrame:
    """One row per context: its total count and its next characters in order, each
    with the cumulative count up to and including it."""
    w = Window.partitionBy("context").orderBy("next_char")
    up_to = model.select("context", "n", F.struct(F.sum("n").over(w).alias("hi"), "next_char").alias("_f"))
    return up_to.groupBy("context").agg(F.sum("n").alias("total"), F.sort_array(F.collect_list("_f")).alias("followers"))


def generate_words(windows: DataFrame, model: DataFrame, n_words: int, length: int = 10,
                   seed: int = 0, order: int = ORDER) -> DataFrame:
    """(word_id, word): a random corpus window plus ``length`` sampled characters,
    white space removed.  Each character is drawn from the counts after the
    longest context (up to ``order`` characters) the model knows."""
    spark = windows.sparkSession
    usable = windows.where(F.col("window").rlike(f"[^{WHITE_SPACE}]")).select("msg_id", "pos", "window")
    positioned = with_position(usable, [F.col("msg_id"), F.col("pos")], "_i")
    total = scalar_row(positioned.agg(F.count(F.lit(1)).alias("w")))["w"]
    words = (spark.range(n_words).withColumnRenamed("id", "word_id")
                  .withColumn("_i", F.floor(fast_uniform(F.col("word_id"), F.lit(seed), F.lit(-1)) * total))
                  .join(positioned.select("_i", F.col("window").alias("text")), "_i")
                  .select("word_id", "text"))
    known = cut_lineage(_followers(model))
    # Every word could fall back on the empty context, so that one isn't joined.
    fallback = scalar_row(known.where("context = ''").select("total", "followers"))
    known = known.where("context != ''")
    for step in range(length):
        ends = words.select("word_id", "text", F.explode(F.sequence(F.lit(1), F.lit(order))).alias("k")).where(
            F.char_length("text") >= F.col("k"))
        ends = ends.withColumn("context", F.substring("text", -F.col("k"), F.col("k")))
        best = (ends.join(known, "context", "left").groupBy("word_id")
                    .agg(F.first("text").alias("text"),
                         F.max_by(F.struct("total", "followers"), F.when(F.col("total").isNotNull(), F.col("k"))).alias("b")))
        best = best.select("word_id", "text", F.coalesce("b", fallback).alias("b"))
        draw = F.floor(fast_uniform(F.col("word_id"), F.lit(step), F.lit(seed)) * F.col("b.total"))
        words = best.withColumn("_t", draw).select("word_id", F.concat(
            "text", F.filter("b.followers", lambda f: f["hi"] > F.col("_t"))[0]["next_char"]).alias("text"))
    return cut_lineage(words.select("word_id", F.regexp_replace("text", f"[{WHITE_SPACE}]", "").alias("word")))


def oversample_rows(words: DataFrame, rows: int, per_row: int, label: int = 1) -> DataFrame:
    """Synthetic rows of ``per_row`` generated words joined by single spaces."""
    grouped = (words.withColumn("synthetic_id", (F.col("word_id") / per_row).cast("int"))
                    .groupBy("synthetic_id")
                    .agg(F.sort_array(F.collect_list(F.struct("word_id", "word"))).alias("_w")))
    return grouped.where(F.col("synthetic_id") < rows).select(
        "synthetic_id", F.lit(label).alias("labels"),
        F.array_join(F.transform("_w", lambda s: s["word"]), " ").alias("message"))

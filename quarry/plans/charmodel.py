"""Character-model jobs over the spam training messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import charmodel as cm
from quarry.plans.messages import split_messages
from quarry.session import cut_lineage

GENERATION_SEED = 42
OVERSAMPLE_ROWS, WORDS_PER_ROW = 500, 8


def spam_training_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_messages(spark, data_dir)
    # Read by several stages of each job (vocabulary, windows, counts).
    return cut_lineage(split.where((F.col("labels") == 1) & (F.col("split") == "train")).select("msg_id", "message"))


def spam_char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct characters of the spam training messages, indexed."""
    return cm.char_vocabulary(spam_training_messages(spark, data_dir))


def spam_char_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-character windows of spam training messages and the next character."""
    return cm.char_windows(spam_training_messages(spark, data_dir))


def char_window_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot cell indices of every window and its next character."""
    texts = spam_training_messages(spark, data_dir)
    return cm.encode_windows(texts, cm.char_vocabulary(texts))


def char_ngram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-character counts after every context of up to four characters."""
    return cm.ngram_counts(spam_training_messages(spark, data_dir))


def generated_words(spark: SparkSession, data_dir: str, n_words: int) -> DataFrame:
    texts = spam_training_messages(spark, data_dir)
    return cm.generate_words(cm.char_windows(texts), cm.ngram_counts(texts), n_words, seed=GENERATION_SEED)


def spam_word_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam-like words from the character model, one per word id."""
    return generated_words(spark, data_dir, OVERSAMPLE_ROWS * WORDS_PER_ROW)


def spam_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 synthetic spam rows of eight generated words each."""
    words = generated_words(spark, data_dir, OVERSAMPLE_ROWS * WORDS_PER_ROW)
    return cm.oversample_rows(words, OVERSAMPLE_ROWS, WORDS_PER_ROW)

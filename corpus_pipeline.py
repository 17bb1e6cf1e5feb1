"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept and returns documents
again, with the same columns; the last returns sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.line_runs import drop_repeated_lines
from quarry.llm.packing import pack_documents
from quarry.llm.quality import drop_low_quality
from quarry.llm.repeated_bytes import drop_repeated_bytes
from quarry.llm.simhash import drop_near_duplicates
from quarry.session import scratch_path
from quarry.sources.tables import table_path


def _left_over(cut: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents after a cut, without those that lost all their words to it."""
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of good quality is at least 0.3."""
    return drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Runs of at least three lines or 50 words stay only where they occur first."""
    return _left_over(drop_repeated_lines(docs), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs, words=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 100 bytes or more stay only where they occur first."""
    return _left_over(drop_repeated_bytes(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 2,048 ids; their lengths are powers of two."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents.  Each result is written to the shared folder
    and read again, so a lost executor costs at most one stage's work.

    Documents with a null or empty text count as copies of each other, so one of them
    stays, and gives a sequence with the end mark alone.  No documents give no sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

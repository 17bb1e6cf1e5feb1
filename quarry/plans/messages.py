"""Labelled-message jobs: loading, profiling, normalisation and corpus statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_draw
from quarry.functions.text import token_style_ratios as style_ratios
from quarry.operators import messages as msg
from quarry.operators import vocabulary as voc
from quarry.sources.csv_files import decode_files, parse_records
from quarry.sources.tables import read_table

SPLIT_SEED = "42"
SHUFFLE_SEED = "0"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_list")


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.clean_load(_raw(spark, data_dir))


def message_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages with ham 0 / spam 1, unusable and repeated rows dropped."""
    return clean_messages(spark, data_dir)


def message_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct, most frequent value and its frequency for v1 and v2."""
    return msg.describe_columns(_raw(spark, data_dir), ["v1", "v2"])


def message_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw message table."""
    return msg.null_counts(_raw(spark, data_dir))


def message_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per class with percentages, after cleaning."""
    return msg.class_balance(clean_messages(spark, data_dir))


def profiled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.text_profile(clean_messages(spark, data_dir))


def message_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, word and sentence counts and three character ratios per message."""
    return profiled_messages(spark, data_dir)


def feature_histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class bin counts of the six profile features on shared bins."""
    return msg.histograms_by_class(profiled_messages(spark, data_dir), msg.PROFILE_FEATURES)


def feature_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D bin counts for every pair of profile features, per class."""
    return msg.pair_density(profiled_messages(spark, data_dir), msg.PROFILE_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the label and the six features, long form."""
    return msg.correlation_matrix(profiled_messages(spark, data_dir), ["labels", *msg.PROFILE_FEATURES])


def tokenized(spark: SparkSession, data_dir: str, lowercase: bool = True) -> DataFrame:
    return voc.tokenize(clean_messages(spark, data_dir), "message", lowercase)


def message_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII alphanumeric tokens of each lower-cased message."""
    return tokenized(spark, data_dir).select("msg_id", "tokens")


def token_spell_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown tokens replaced by the most frequent dictionary word 1, else 2, edits away."""
    toks = tokenized(spark, data_dir).select("msg_id", "tokens")
    mapping = voc.spelling_map(voc.distinct_tokens(toks), _words(spark, data_dir))
    return voc.apply_token_map(toks, mapping)


def stopword_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without English stop words, order and repeats kept."""
    toks = tokenized(spark, data_dir).select("msg_id", "tokens")
    return voc.apply_token_map(toks, voc.stopword_map(toks, _words(spark, data_dir)))


def token_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token replaced by its base form from the word table (one pass)."""
    toks = tokenized(spark, data_dir).select("msg_id", "tokens")
    return voc.apply_token_map(toks, voc.lemma_map(_words(spark, data_dir)))


def preprocessed(spark: SparkSession, data_dir: str, lowercase: bool = True) -> DataFrame:
    return voc.preprocess(clean_messages(spark, data_dir), _words(spark, data_dir), lowercase)


def message_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full normalisation (lower-casing on): tokens per message with its label."""
    return preprocessed(spark, data_dir).select("msg_id", "labels", "tokens")


def token_style_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital, symbol and digit ratios over whole tokens (lower-casing off)."""
    toks = preprocessed(spark, data_dir, lowercase=False)
    return toks.select("msg_id", *style_ratios(F.col("tokens")))


def class_corpus_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, tokens and distinct tokens per class."""
    return voc.corpus_sizes(preprocessed(spark, data_dir))


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most common tokens of each class."""
    return voc.top_terms(preprocessed(spark, data_dir), 30)


def majority_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequency of each token within the majority class."""
    return voc.token_frequency(preprocessed(spark, data_dir))


def majority_rows_in_minority_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every token of a majority-class message occurs in the minority corpus."""
    return voc.majority_token_checks(preprocessed(spark, data_dir)).select("msg_id", "all_in")


def rare_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every token of a majority-class message is rare (freq <= 0.3)."""
    return voc.majority_token_checks(preprocessed(spark, data_dir), 0.3).select("msg_id", "all_rare")


def split_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.split_sets(clean_messages(spark, data_dir), "msg_id", SPLIT_SEED)


def message_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """64/16/20 train/validation/test split by message id."""
    return split_messages(spark, data_dir).select("msg_id", "labels", "u", "split")


def message_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible random order of the cleaned messages."""
    return msg.shuffle_positions(clean_messages(spark, data_dir), "msg_id", SHUFFLE_SEED)


def downsample_majority(train: DataFrame, max_drop: int = 1500, max_freq: float = 0.3,
                        seed: str = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Drop up to ``max_drop`` majority-class rows whose tokens are all minority
    words or all rare, first by u(msg_id, seed).  Returns (kept rows, dropped ids).
    Only the ``max_drop`` dropped ids are ever sorted (a bounded top-k)."""
    checks = voc.majority_token_checks(train, max_freq)
    candidates = (checks.where(F.col("all_in") | F.col("all_rare"))
                        .select("msg_id", uniform_draw(F.col("msg_id"), seed).alias("_u")))
    dropped = candidates.orderBy("_u", "msg_id").limit(max_drop).select("msg_id")
    return train.join(dropped, "msg_id", "left_anti"), dropped


def majority_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows left after dropping up to 1,500 majority rows (lower-casing off)."""
    toks = preprocessed(spark, data_dir, lowercase=False)
    split = msg.split_sets(toks, "msg_id", SPLIT_SEED)
    train = split.where(F.col("split") == "train").select("msg_id", "labels", "tokens")
    kept, _ = downsample_majority(train)
    return kept.select("msg_id", "labels")


def binary_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and accuracy of a stand-in probability (the capital ratio)."""
    prof = profiled_messages(spark, data_dir)
    return msg.binary_evaluation(prof, "labels", "capital_ratio")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report for a stand-in prediction (capital ratio above 0.5)."""
    prof = profiled_messages(spark, data_dir).withColumn(
        "pred", F.when(F.col("capital_ratio") > 0.5, F.lit(1)).otherwise(F.lit(0)))
    return msg.classification_report(prof, "labels", "pred")


def decoded_message_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(data rows, quarantined unfinished tails) of the raw message files."""
    return parse_records(decode_files(read_table(spark, data_dir, "message_files")))


def message_csv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw CSV files, each file decoded in its detected encoding."""
    return decoded_message_files(spark, data_dir)[0]


def message_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished tails of the raw message files (no line break, or an open quote)."""
    return decoded_message_files(spark, data_dir)[1]


def ingest_all(export: DataFrame, file_rows: DataFrame, output: str | None = None) -> DataFrame:
    """Export rows and file rows as one labelled table without repeats: of rows
    with equal label and text, the first by (export before file, source id,
    row number) stays.  With ``output`` the table is written there."""
    a = export.select(F.lit("export").alias("source"), F.col("msg_id").alias("source_id"),
                      F.lit(0).alias("row_no"), "v1", "v2")
    b = file_rows.select(F.lit("file").alias("source"), F.col("file_id").alias("source_id"),
                         F.col("row_no").cast("int"), "v1", "v2")
    rows = (a.unionByName(b)
             .select("source", "source_id", "row_no", msg.encode_label(F.col("v1")).alias("labels"),
                     F.col("v2").alias("message"))
             .where(F.col("labels").isNotNull() & F.col("message").isNotNull()))
    rank = F.when(F.col("source") == "export", F.lit(0)).otherwise(F.lit(1))
    first = (rows.groupBy("labels", "message")
                 .agg(F.min(F.struct(rank.alias("r"), "source_id", "row_no", "source")).alias("k")))
    merged = first.select(F.col("k.source").alias("source"), F.col("k.source_id").alias("source_id"),
                          F.col("k.row_no").alias("row_no"), F.col("labels").cast("int"), "message")
    if output:
        merged.write.mode("overwrite").parquet(output)
        merged = merged.sparkSession.read.parquet(output)
    return merged


def message_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed export and the raw files merged into one clean labelled table."""
    rows, _ = decoded_message_files(spark, data_dir)
    return ingest_all(_raw(spark, data_dir), rows)

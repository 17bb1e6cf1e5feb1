"""Token-level text normalisation and corpus statistics.

Per-token look-ups (spelling, stop words, lemmas) are computed once per distinct
token and applied with an equi-join: tokens are exploded with their positions,
joined to the small mapping table, and rebuilt in order per message.  Spelling
candidates come from a join on shared deletion variants, never from a cross
join of tokens with the dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import scalar_row
from quarry.functions.text import ascii_alnum_tokens


def tokenize(df: DataFrame, text: str = "message", lowercase: bool = True,
             out: str = "tokens") -> DataFrame:
    """ASCII alphanumeric tokens of each text, in order, repeats kept."""
    return df.withColumn(out, ascii_alnum_tokens(F.col(text), lowercase)).drop(text)


def deletion_variants(word: str, max_edits: int = 2) -> F.Column:
    """The word and every string reachable by deleting up to two characters."""
    expr_one = (f"transform(sequence(1, length({word})), "
                f"i -> concat(substr({word}, 1, i - 1), substr({word}, i + 1)))")
    if max_edits < 2:
        return F.expr(f"array_distinct(concat(array({word}), {expr_one}))")
    expr_two = (f"flatten(transform(sequence(1, length({word})), i -> "
                f"transform(filter(sequence(1, length({word})), j -> j > i), "
                f"j -> concat(substr({word}, 1, i - 1), substr({word}, i + 1, j - i - 1), substr({word}, j + 1)))))")
    return F.expr(f"array_distinct(concat(array({word}), {expr_one}, {expr_two}))")


def spelling_map(tokens: DataFrame, dictionary: DataFrame, max_edits: int = 2) -> DataFrame:
    """(token, out) for distinct tokens that spelling correction changes.

    A token is left alone when it is a dictionary word or holds a character other
    than a-z.  Otherwise candidates are dictionary words at Levenshtein distance 1
    (insert, delete, substitute), else 2; the most frequent wins, ties to the
    smallest word.  Candidate pairs are found by equi-joining on shared deletion
    variants (a pair within distance 2 always shares one) and confirmed with
    ``levenshtein``.  Tokens longer than the longest word plus ``max_edits``
    cannot have a candidate and are skipped exactly."""
    words = dictionary.select("word", "freq").where(F.col("word").isNotNull())
    longest = scalar_row(words.agg(F.max(F.length("word")).alias("n")))["n"]
    unknown = (tokens.select(F.col("token")).distinct()
                     .where(F.col("token").rlike("^[a-z]+$"))
                     .join(words, F.col("token") == F.col("word"), "left_anti")
                     .where(F.length("token") <= longest + max_edits))
    token_vars = unknown.select("token", F.explode(deletion_variants("token", max_edits)).alias("variant"))
    word_vars = words.select("word", "freq", F.explode(deletion_variants("word", max_edits)).alias("variant"))
    pairs = (token_vars.join(word_vars, "variant")
                       .select("token", "word", "freq").distinct()
                       .withColumn("dist", F.levenshtein("token", "word", max_edits))
                       .where((F.col("dist") >= 1) & (F.col("dist") <= max_edits)))
    best = pairs.groupBy("token").agg(
        F.min(F.struct("dist", (-F.col("freq")).alias("nf"), "word")).alias("b"))
    return best.select("token", F.col("b.word").alias("out"))


def stopword_map(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(token, out=null) for tokens that are stop words (case-sensitive)."""
    stops = dictionary.where(F.col("stop")).select(F.col("word").alias("token")).distinct()
    return stops.withColumn("out", F.lit(None).cast("string"))


def lemma_map(dictionary: DataFrame) -> DataFrame:
    """(token, out) for words whose lemma is given."""
    return (dictionary.where(F.col("lemma").isNotNull())
                      .select(F.col("word").alias("token"), F.col("lemma").alias("out")))


def apply_token_map(df: DataFrame, mapping: DataFrame, tokens: str = "tokens",
                    key: str = "msg_id") -> DataFrame:
    """Rewrite every token list through ``mapping`` (token -> out): mapped tokens
    become ``out``, or are removed when ``out`` is null; empty strings are
    removed; other tokens stay.  Order and repeats are kept and every input row
    comes back, empty lists included."""
    others = [c for c in df.columns if c not in (tokens,)]
    flat = df.select(*others, F.posexplode_outer(tokens).alias("_pos", "token"))
    m = mapping.select("token", "out", F.lit(True).alias("_hit"))
    joined = flat.join(m, "token", "left")
    final = F.when(F.col("_hit"), F.col("out")).otherwise(F.col("token"))
    kept = joined.withColumn("_final", F.when(final != "", final))
    rebuilt = kept.groupBy(*others).agg(
        F.sort_array(F.collect_list(F.when(F.col("_final").isNotNull(),
                                           F.struct("_pos", "_final")))).alias("_pairs"))
    return rebuilt.select(*others, F.transform("_pairs", lambda p: p["_final"]).alias(tokens))


def distinct_tokens(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    return df.select(F.explode(tokens).alias("token")).distinct()


def preprocess_map(df: DataFrame, dictionary: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One mapping for the whole chain spelling -> stop words -> lemma, computed
    on distinct tokens so each is corrected once."""
    vocab = distinct_tokens(df, tokens)
    spelled = spelling_map(vocab, dictionary)
    corrected = (vocab.join(spelled, "token", "left")
                      .select("token", F.coalesce("out", "token").alias("corrected")))
    stops = dictionary.where(F.col("stop")).select(F.col("word").alias("corrected"),
                                                     F.lit(True).alias("_stop"))
    lemmas = dictionary.where(F.col("lemma").isNotNull()).select(
        F.col("word").alias("corrected"), F.col("lemma").alias("_lemma"))
    full = (corrected.join(stops.distinct(), "corrected", "left")
                     .join(lemmas, "corrected", "left"))
    out = F.when(F.col("_stop"), F.lit(None).cast("string")).otherwise(F.coalesce("_lemma", "corrected"))
    return full.select("token", out.alias("out"))


def preprocess(messages: DataFrame, dictionary: DataFrame, lowercase: bool = True,
               key: str = "msg_id") -> DataFrame:
    """Lower-case (optional), tokenise, correct spelling, drop stop words, lemmatise."""
    toks = tokenize(messages, "message", lowercase)
    return apply_token_map(toks, preprocess_map(toks, dictionary), "tokens", key)


def save_tokens(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a token table as Parquet (token lists stay arrays) and return it
    read back, so later jobs start from the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def corpus_sizes(df: DataFrame, label: str = "labels", tokens: str = "tokens") -> DataFrame:
    """Messages, tokens (with repeats) and distinct tokens per class."""
    msgs = df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n_messages"),
                                 F.sum(F.size(tokens)).cast("long").alias("n_tokens"))
    distinct = (df.select(label, F.explode(tokens).alias("t")).groupBy(label)
                  .agg(F.count_distinct("t").cast("long").alias("n_distinct")))
    return (msgs.join(distinct, label, "left")
                .select(label, "n_messages", "n_tokens",
                        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def top_terms(df: DataFrame, k: int = 30, label: str = "labels", tokens: str = "tokens") -> DataFrame:
    """The k most frequent tokens per class (count desc, token asc).  The rank
    filter lets Spark cut each partition to k rows per class before shuffling."""
    from pyspark.sql import Window
    counts = (df.select(label, F.explode(tokens).alias("token"))
                .groupBy(label, "token").agg(F.count(F.lit(1)).cast("long").alias("n")))
    w = Window.partitionBy(label).orderBy(F.col("n").desc(), F.col("token").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k).select(label, "rank", "token", "n"))


def majority_label(df: DataFrame, label: str = "labels") -> Column:
    """The class with more rows (the smaller label on a tie), as a scalar."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col(label).alias("l")))
                      .getField("l").alias("major"))
    return scalar_row(best)["major"]


def token_frequency(df: DataFrame, label: str = "labels", tokens: str = "tokens") -> DataFrame:
    """Occurrences and relative frequency of each token in the majority class."""
    major = majority_label(df, label)
    rows = df.where(F.col(label) == major)
    counts = rows.select(F.explode(tokens).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).cast("long").alias("n"))
    total = scalar_row(counts.agg(F.sum("n").alias("total")))["total"]
    return counts.select("token", "n", (F.col("n") / total).alias("freq"))


def majority_token_checks(df: DataFrame, max_freq: float = 0.3, label: str = "labels",
                          tokens: str = "tokens", key: str = "msg_id") -> DataFrame:
    """For each majority-class row: ``all_in`` (every token occurs in the minority
    corpus) and ``all_rare`` (every token's majority frequency <= max_freq; an
    unseen token counts as 0).  Both are true for an empty list."""
    major = majority_label(df, label)
    tagged = df.withColumn("_is_major", F.col(label) == major)
    # One row per token, so that occurrences are joined once and a very common token
    # can be split by adaptive skew handling.
    tokens_of = tagged.select("_is_major", F.explode(tokens).alias("token")).groupBy("token").agg(
        F.count_if(F.col("_is_major")).alias("_n"), F.bool_or(~F.col("_is_major")).alias("_in"))
    total = scalar_row(tokens_of.agg(F.sum("_n").alias("total")))["total"]
    rows = tagged.where(F.col("_is_major")).select(key, F.explode_outer(tokens).alias("token"))
    checked = rows.join(tokens_of.select("token", "_in", (F.col("_n") / total).alias("freq")), "token", "left")
    return checked.groupBy(key).agg(
        F.bool_and(F.col("token").isNull() | F.col("_in")).alias("all_in"),
        F.bool_and(F.col("token").isNull() | (F.coalesce("freq", F.lit(0.0)) <= max_freq)).alias("all_rare"))

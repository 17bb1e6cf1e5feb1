"""Labelled messages: cleaning, profiling, class statistics and reproducible
splits.  All statistics are single aggregate passes (partial aggregation
map-side); nothing is gathered on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import scalar_row
from quarry.functions import text as tx
from quarry.functions.hashing import uniform_draw
from quarry.functions.numeric import strip_space
from quarry.operators.ordering import with_position

PROFILE_FEATURES = ["char_count", "words_count", "sentence_count", "capital_ratio",
                    "symbol_repetition", "digit_ratio"]
LABEL_CODES = {"ham": 0, "spam": 1}


def encode_label(raw: Column) -> Column:
    """ham -> 0, spam -> 1 after trimming and lower-casing; anything else null."""
    label = F.lower(strip_space(raw))
    return F.when(label == "ham", F.lit(0)).when(label == "spam", F.lit(1))


def clean_load(raw: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Keep label and text, encode the label, drop rows without a usable label or
    text, and keep the smallest id of each repeated (label, text) pair.

    The repeat check groups on the full text (byte equality) with a partial
    ``min`` map-side, so a text repeated many times is combined before the
    shuffle."""
    rows = (raw.select(F.col(id_col), encode_label(F.col("v1")).alias("labels"),
                       F.col("v2").alias("message"))
               .where(F.col("labels").isNotNull() & F.col("message").isNotNull()))
    return (rows.groupBy("labels", "message").agg(F.min(id_col).alias(id_col))
                .select(id_col, F.col("labels").cast("int"), "message"))


def describe_columns(raw: DataFrame, columns: list[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest value) and its
    frequency for each column; columns with no value report 0 and nulls."""
    spark = raw.sparkSession
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("n_unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("best"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    out = names.join(stats, "column_name", "left")
    return (out
               .select("column_name",
                       F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                       F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
                       F.col("best.value").alias("top"),
                       (-F.col("best.neg")).cast("long").alias("freq")))


def null_counts(raw: DataFrame) -> DataFrame:
    """Nulls per column in one aggregate pass, as (column_name, n_null, n_rows)."""
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(raw.columns)])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"_n{i}").cast("long").alias("n_null"))
                                for i, c in enumerate(raw.columns)]))
    return (agg.select(pairs.alias("p"), F.col("_rows").cast("long").alias("n_rows"))
               .select("p.column_name", "p.n_null", "n_rows"))


def class_balance(df: DataFrame, label: str = "labels") -> DataFrame:
    """Rows per class and their share in percent, rounded to two places."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n"))
    total = scalar_row(counts.agg(F.sum("n").alias("total")))["total"]
    return counts.select(label, "n", F.round(F.lit(100.0) * F.col("n") / total, 2).alias("pct"))


def text_profile(df: DataFrame, text: str = "message") -> DataFrame:
    """Length, word and sentence counts and the three character ratios."""
    t = F.col(text)
    return df.select(
        *[c for c in df.columns if c != text],
        tx.char_count(t).alias("char_count"), tx.word_count(t).alias("words_count"),
        tx.sentence_count(t).alias("sentence_count"), tx.capital_ratio(t).alias("capital_ratio"),
        tx.symbol_repetition(t).alias("symbol_repetition"), tx.digit_ratio(t).alias("digit_ratio"))


def _bin_edges(df: DataFrame, features: list[str]) -> Column:
    """Shared bin edges: each feature's minimum and maximum over all rows."""
    return scalar_row(df.agg(*[F.min(F.col(f).cast("double")).alias(f"_lo_{i}") for i, f in enumerate(features)],
                             *[F.max(F.col(f).cast("double")).alias(f"_hi_{i}") for i, f in enumerate(features)]))


def _bin(edges: Column, i: int, feature: str, bins: int) -> Column:
    lo, hi = edges[f"_lo_{i}"], edges[f"_hi_{i}"]
    x = F.col(feature).cast("double")
    raw = F.floor(F.lit(bins) * (x - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def histograms_by_class(df: DataFrame, features: list[str], label: str = "labels",
                        bins: int = 10) -> DataFrame:
    """Bin counts per feature and class on equal-width bins shared by all classes."""
    edges = _bin_edges(df, features)
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), _bin(edges, i, f, bins).alias("bin"),
                 edges[f"_lo_{i}"].alias("lo"), edges[f"_hi_{i}"].alias("hi"))
        for i, f in enumerate(features)]))
    long = df.select(F.col(label), cells.alias("c")).select(label, "c.*")
    counts = long.groupBy("feature", label, "bin", "lo", "hi").agg(F.count(F.lit(1)).cast("long").alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return counts.select("feature", label, "bin",
                         (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                         (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"), "n")


def pair_density(df: DataFrame, features: list[str], label: str = "labels", bins: int = 10) -> DataFrame:
    """2-D bin counts for every unordered feature pair and class; each row is
    binned once and then fanned out to its 15 pairs."""
    edges = _bin_edges(df, features)
    binned = df.select(F.col(label), *[_bin(edges, i, f, bins).alias(f"_b{i}") for i, f in enumerate(features)])
    pairs = []
    for i in range(len(features)):
        for j in range(i + 1, len(features)):
            pairs.append(F.struct(F.lit(features[i]).alias("feature_x"), F.lit(features[j]).alias("feature_y"),
                                  F.col(f"_b{i}").alias("bin_x"), F.col(f"_b{j}").alias("bin_y")))
    long = binned.select(F.col(label), F.explode(F.array(*pairs)).alias("p")).select(label, "p.*")
    return (long.groupBy("feature_x", "feature_y", label, "bin_x", "bin_y")
                .agg(F.count(F.lit(1)).cast("long").alias("n"))
                .select("feature_x", "feature_y", label, "bin_x", "bin_y", "n"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair in long form, from one
    aggregate pass; null where a column has no variance or fewer than two rows."""
    aggs = []
    k = len(columns)
    for i in range(k):
        aggs.append(F.stddev_samp(F.col(columns[i]).cast("double")).alias(f"_s{i}"))
        for j in range(i + 1, k):
            aggs.append(F.covar_samp(F.col(columns[i]).cast("double"),
                                     F.col(columns[j]).cast("double")).alias(f"_c{i}_{j}"))
    stats = df.agg(*aggs)
    cells = []
    for i in range(k):
        for j in range(k):
            si, sj = F.col(f"_s{i}"), F.col(f"_s{j}")
            defined = si.isNotNull() & sj.isNotNull() & (si > 0) & (sj > 0)
            if i == j:
                value = F.when(defined, F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                value = F.when(defined, F.col(f"_c{a}_{b}") / (si * sj))
            cells.append(F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"),
                                  value.alias("corr")))
    return stats.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def split_sets(df: DataFrame, key: str = "msg_id", seed: str = "42",
               test: float = 0.2, validation: float = 0.16) -> DataFrame:
    """Reproducible unstratified split by key: test when u < test, validation
    when u < test + validation, else train.  A row's set depends on its key only."""
    u = uniform_draw(F.col(key), seed)
    split = (F.when(F.col("u") < test, F.lit("test"))
              .when(F.col("u") < test + validation, F.lit("validation"))
              .otherwise(F.lit("train")))
    return df.withColumn("u", u).withColumn("split", split)


def shuffle_positions(df: DataFrame, key: str = "msg_id", seed: str = "0") -> DataFrame:
    """0-based position of each row in the order of u(key, seed), then key."""
    drawn = df.select(F.col(key), uniform_draw(F.col(key), seed).alias("_u"))
    return with_position(drawn, [F.col("_u").asc(), F.col(key).asc()], "position").select(key, "position")


def binary_evaluation(df: DataFrame, label: str, prob: str, eps: float = 1e-7) -> DataFrame:
    """Mean clipped cross-entropy and accuracy at the 0.5 threshold."""
    q = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    pred = F.when(F.col(prob) > 0.5, F.lit(1)).otherwise(F.lit(0))
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(loss).alias("log_loss"),
                  F.avg((pred == F.col(label)).cast("double")).alias("accuracy"))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, then accuracy and
    macro and weighted averages.  Zero denominators give 0."""
    y, p = F.col(label), F.col(pred)
    counts = df.agg(*[F.count_if((y == a) & (p == b)).cast("double").alias(f"c{a}{b}")
                      for a in (0, 1) for b in (0, 1)])

    def div(n, d):
        return F.when(d == 0, F.lit(0.0)).otherwise(n / d)

    cols = []
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        prec, rec = div(tp, tp + fp), div(tp, tp + fn)
        cols += [prec.alias(f"p{c}"), rec.alias(f"r{c}"),
                 div(2 * prec * rec, prec + rec).alias(f"f{c}"), (tp + fn).alias(f"s{c}")]
    per = counts.select(*cols, div(F.col("c00") + F.col("c11"),
                                   F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")).alias("acc"))
    total = F.col("s0") + F.col("s1")

    def row(name, pr, rc, f1, sup):
        return F.struct(F.lit(name).alias("row_label"), pr.alias("precision"), rc.alias("recall"),
                        f1.alias("f1"), sup.cast("long").alias("support"))

    def wavg(m):
        return div(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), total)

    rows = [row(str(c), F.col(f"p{c}"), F.col(f"r{c}"), F.col(f"f{c}"), F.col(f"s{c}")) for c in (0, 1)]
    rows.append(row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), total))
    rows.append(row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                    (F.col("f0") + F.col("f1")) / 2, total))
    rows.append(row("weighted avg", wavg("p"), wavg("r"), wavg("f"), total))
    return per.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def label_report(df: DataFrame, labels: DataFrame, label: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support of every code in ``labels`` (label, code), also of
    those without a row.  Zero denominators give 0."""
    sides = df.select(F.inline(F.array(
        F.struct(F.col(label).alias("code"), F.lit(1).alias("own"), F.lit(0).alias("told"), (F.col(label) == F.col(pred)).cast("int").alias("hit")),
        F.struct(F.col(pred).alias("code"), F.lit(0).alias("own"), F.lit(1).alias("told"), F.lit(0).alias("hit")))))
    counts = sides.groupBy("code").agg(*[F.sum(c).alias(c) for c in ("own", "told", "hit")])
    own, told, hit = (F.coalesce(c, F.lit(0)) for c in ("own", "told", "hit"))
    return labels.join(counts, "code", "left").select(
        "label", "code", F.coalesce(F.try_divide(hit, told), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(hit, own), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(2 * hit, own + told), F.lit(0.0)).alias("f1"), own.cast("long").alias("support"))

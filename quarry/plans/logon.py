"""Logon anomaly jobs over the raw event log and the daily activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logon as lg
from quarry.operators.forest import fit_isolation_forest, score_isolation_forest
from quarry.operators.projection import principal_components, project
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import read_table


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logon_daily")


def logon_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logon events rolled up per account and UTC day (exact distinct counts)."""
    return lg.daily_rollup(read_table(spark, data_dir, "logon_events"))


def logon_distinct_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rollup with sketch-based distinct counts for very large volumes."""
    return lg.daily_rollup(read_table(spark, data_dir, "logon_events"), approximate=True)


def logon_user_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account mean and sample deviation of four daily measures."""
    return lg.user_baselines(_daily(spark, data_dir))


def logon_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column anomaly feature table, one row per account-day row."""
    return lg.zscores(_daily(spark, data_dir))


def failed_logon_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with unusually many failed logons for their account, ranked."""
    return lg.failed_logon_spikes(_daily(spark, data_dir))


def _stand_in_scored(daily: DataFrame) -> DataFrame:
    feats = lg.zscores(daily)
    return feats.select("row_id", lg.stand_in_raw_score(feats).alias("raw_score"))


def logon_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1% flag by shifting a transparent stand-in score by its 99th percentile."""
    scored = _stand_in_scored(_daily(spark, data_dir))
    return lg.flag_outliers(scored).select("row_id", "raw_score", "score", "anomaly")


def logon_outlier_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 99th-percentile threshold with exact flagged and total counts."""
    scored = _stand_in_scored(_daily(spark, data_dir))
    return lg.approx_outlier_threshold(scored).select("threshold", "n_flagged", "n_rows")


def top_anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring flagged account-days that had a successful logon."""
    daily = _daily(spark, data_dir)
    originals = [c for c in daily.columns if c != "Location"]
    flagged = lg.flag_outliers(_stand_in_scored(daily))
    joined = flagged.join(daily.select(*originals), "row_id")
    return lg.top_flagged(joined).select("rank", *originals, "score")


def logon_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features standardised over days with a successful logon."""
    feats = lg.zscores(_daily(spark, data_dir), keep=["SuccessfulLogons"])
    kept = feats.where(F.col("SuccessfulLogons") > 0)
    scaled = lg.standard_scale(kept, lg.FEATURES)
    return scaled.select("row_id", *[f"{c}_scaled" for c in lg.FEATURES])


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.zscores(_daily(spark, data_dir), keep=["SuccessfulLogons"])


def logon_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score of every account-day (six features, seed 42)."""
    feats = anomaly_features(spark, data_dir)
    forest = fit_isolation_forest(feats, lg.FEATURES)
    return score_isolation_forest(feats, forest, lg.FEATURES).select("row_id", "raw_score")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = anomaly_features(spark, data_dir).where(F.col("SuccessfulLogons") > 0)
    return lg.standard_scale(feats, lg.FEATURES)


def logon_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three principal components of the scaled features."""
    scaled = scaled_features(spark, data_dir)
    cols = [f"{c}_scaled" for c in lg.FEATURES]
    _, comps = principal_components(scaled, cols, 3)
    return project(scaled, cols, comps).select("row_id", "pc1", "pc2", "pc3")


class HuntResult:
    """Outputs of an anomaly hunt: scored rows, the forest and the summary."""

    def __init__(self, scored: DataFrame, forest: DataFrame, components, n_outliers: int,
                 top: DataFrame):
        self.scored, self.forest, self.components = scored, forest, components
        self.n_outliers, self.top = n_outliers, top


def score_days(daily: DataFrame, contamination: float = 0.01, n_trees: int | None = None, sample_size: int = 256,
               seed: int = 42, keep: tuple[str, ...] = ("SuccessfulLogons",)) -> tuple[DataFrame, DataFrame]:
    """(every account-day with features, raw_score, score and anomaly; the forest fitted on
    all of them)."""
    feats = lg.zscores(daily, keep=list(keep))
    forest = fit_isolation_forest(feats, lg.FEATURES, n_trees=n_trees, sample_size=sample_size, seed=seed)
    # Scores feed the quantile, the flags, the scaling and the projection; keep
    # them rather than walking the forest once per use.
    scored = cut_lineage(score_isolation_forest(feats, forest, lg.FEATURES))
    return lg.flag_outliers(scored, contamination=contamination), forest


def hunt(daily: DataFrame, output: str | None = None, contamination: float = 0.01,
         n_trees: int | None = None, sample_size: int = 256, seed: int = 42, top_k: int = 5) -> HuntResult:
    """Baselines, z-scores, isolation forest fitted on every row, percentile flag,
    then the days with a successful logon get labels and a 3-D projection.

    With ``output`` the scored rows are written there as Parquet and the forest
    beside them (``<output>_forest``) for scoring new days later."""
    flagged, forest = score_days(daily, contamination, n_trees, sample_size, seed)
    kept = flagged.where(F.col("SuccessfulLogons") > 0)
    cols = [f"{c}_scaled" for c in lg.FEATURES]
    scaled = lg.standard_scale(kept, lg.FEATURES)
    _, comps = principal_components(scaled, cols, 3)
    projected = project(scaled, cols, comps).withColumn(
        "labels", lg.anomaly_label(F.col("anomaly"), F.col("DstDomain"), F.col("DstUser")))
    result = projected.select("row_id", *lg.ACCOUNT, "Date", *lg.FEATURES, "raw_score", "score",
                              F.col("anomaly").cast("int").alias("anomaly"), "labels", "pc1", "pc2", "pc3")
    if output:
        forest.write.mode("overwrite").parquet(f"{output}_forest")
        result.write.mode("overwrite").parquet(output)
        result = result.sparkSession.read.parquet(output)
    outliers = result.where(F.col("anomaly") == -1)
    top = outliers.orderBy(F.col("score").desc(), "row_id").limit(top_k)
    return HuntResult(result, forest, comps, outliers.count(), top)


def logon_anomaly_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored, flagged, labelled and projected account-days with a successful logon."""
    return hunt(_daily(spark, data_dir)).scored


def hunt_events(events: DataFrame, output: str, contamination: float = 0.01) -> DataFrame:
    """From the raw security log to findings: anomalous account-days that had a successful
    logon, with the hosts, source addresses and times behind each, written to ``output``.

    The forest is fitted on all account-days before any is dropped."""
    key = F.xxhash64("DstDomain", F.lit("\\"), "DstUser", "Date")
    daily = cut_lineage(lg.daily_rollup(events).withColumn("row_id", key))
    flagged, _ = score_days(daily, contamination, keep=("FailedLogons", "SuccessfulLogons"))
    found = cut_lineage(flagged.where("anomaly = -1 and SuccessfulLogons > 0").select(
        *lg.ACCOUNT, "Date", "FailedLogons", "SuccessfulLogons", "score"))
    evidence = lg.day_evidence(events, found.select(*lg.ACCOUNT, "Date"))
    same = [found[k].eqNullSafe(evidence[k]) for k in (*lg.ACCOUNT, "Date")]
    told = found.join(evidence, same[0] & same[1] & same[2]).select(
        *[found[c] for c in found.columns], "first_event", "last_event", "computers", "sources")
    told.write.parquet(output)
    return events.sparkSession.read.parquet(output)


def logon_event_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous account-days found in the raw security log, with their evidence."""
    return hunt_events(read_table(spark, data_dir, "logon_events"), scratch_path(spark, "findings"))


def fit_scorer(history: DataFrame, output: str, contamination: float = 0.01) -> None:
    """Fit a forest on past account-days and save it at ``output`` with the quantile of
    their scores that new days are held against."""
    feats = lg.zscores(history)
    forest = fit_isolation_forest(feats, lg.FEATURES)
    threshold = lg.exact_quantile(score_isolation_forest(feats, forest, lg.FEATURES), "raw_score", 1.0 - contamination)
    forest.write.parquet(f"{output}/forest")
    history.sparkSession.createDataFrame([(threshold,)], "threshold double").write.parquet(f"{output}/threshold")


def score_new_days(features: DataFrame, model: str) -> DataFrame:
    """Features of new account-days with raw_score, threshold, score and anomaly from the
    forest and threshold saved at ``model``.  Nothing is fitted."""
    spark = features.sparkSession
    threshold = F.lit(spark.read.parquet(f"{model}/threshold").first()["threshold"])
    scored = score_isolation_forest(features, spark.read.parquet(f"{model}/forest"), lg.FEATURES)
    return lg.flag_above(scored.withColumn("threshold", threshold), F.col("threshold"))


def logon_forest_rescore(spark: SparkSession, data_dir: str, cut: str = "2026-03-15") -> DataFrame:
    """Account-days from ``cut`` on, scored with a forest and threshold that were fitted on
    the days before and saved.  Their features use the history of all days."""
    daily, model = _daily(spark, data_dir), scratch_path(spark, "scorer")
    fit_scorer(daily.where(F.col("Date") < cut), model)
    return score_new_days(lg.zscores(daily).where(F.col("Date") >= cut), model)


def logon_weekly_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly logon counts and distinct sources per account (weeks start on Monday), merged
    from a stored table of daily summaries."""
    path = scratch_path(spark, "daily-sketches")
    lg.daily_sketches(read_table(spark, data_dir, "logon_events")).write.partitionBy("Date").parquet(path)
    return lg.merge_sketches(spark.read.parquet(path), F.date_trunc("week", "Date").cast("date"), "week_start")

"""Logon activity: daily rollups, per-account baselines, dampened z-scores,
percentile outlier flags and ranked reports.

Per-account statistics are grouped aggregates joined back to the rows rather
than whole-partition windows: a hot account (a service account can hold a large
share of all rows) is then combined map-side instead of landing in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import scalar_row
from quarry.functions.numeric import dampened_zscore, strip_space
from quarry.functions.timeutil import utc_date
from quarry.operators.ordering import with_position
from quarry.session import cut_lineage

ACCOUNT = ["DstDomain", "DstUser"]
DAY = [*ACCOUNT, "Date"]
BASELINE_MEASURES = ["FailedLogons", "SuccessfulLogons", "ComputersSuccessfulAccess",
                     "SrcIpSuccessfulAccess"]
RAW_FEATURES = ["ComputerDomainsSuccessfulAccess", "SrcHostNameSuccessfulAccess"]
# The six anomaly features, in model order.
FEATURES = ["FailedLogons_zscore", "SuccessfulLogons_zscore",
            "ComputersSuccessfulAccess_zscore", "ComputerDomainsSuccessfulAccess",
            "SrcIpSuccessfulAccess_zscore", "SrcHostNameSuccessfulAccess"]
DAILY_COUNTS = ["FailedLogons", "SuccessfulLogons", "ComputersSuccessfulAccess",
                "ComputerDomainsSuccessfulAccess", "SrcIpSuccessfulAccess",
                "SrcHostNameSuccessfulAccess"]
SUCCESS, FAILURE = 4624, 4625
# Scores equal to this many decimal places rank as ties, so that floating-point
# noise never reorders mathematically equal scores ahead of the tie-breakers.
TIE_DIGITS = 12
#: Values that one task may put in order to read a quantile.
ORDERED_AT_ONCE = 100_000
#: Events that one task of a rollup holds, about.
EVENTS_PER_TASK = 250_000


def _daily_keys(events: DataFrame, *more: str) -> DataFrame:
    """Normalise account and day, keep successes and failures of named users."""
    user = F.lower(strip_space(F.col("TargetUserName")))
    return (events
            .where(F.col("EventID").isin(SUCCESS, FAILURE))
            .select(
                "event_id",
                F.upper(strip_space(F.col("TargetDomainName"))).alias("DstDomain"),
                user.alias("DstUser"),
                utc_date(F.col("TimeGenerated")).alias("Date"),
                (F.col("EventID") == SUCCESS).alias("ok"),
                "Computer", "IpAddress", "WorkstationName", *more)
            .where(F.col("DstUser").isNotNull() & (F.col("DstUser") != "") & (F.col("DstUser") != "-")))


def _events_once(events: DataFrame) -> tuple[DataFrame, int]:
    """(the rows of ``_daily_keys`` without re-delivered copies, their number of tasks).

    Copies of an event are equal in all columns, so a plain distinct removes them.  The
    events are dealt into as many tasks as they need, so that none holds more of a longer log."""
    tasks = max(1, math.ceil(events.count() / EVENTS_PER_TASK))
    return _daily_keys(events).repartition(tasks, "event_id").distinct(), tasks


def _source_columns() -> dict[str, Column]:
    computer = F.lower(F.col("Computer"))
    dot = F.instr(computer, ".")
    return {
        "ComputersSuccessfulAccess": computer,
        "ComputerDomainsSuccessfulAccess":
            F.when(dot > 0, computer.substr(dot + 1, F.length(computer))).otherwise(computer),
        "SrcIpSuccessfulAccess": F.when(F.col("IpAddress") != "-", F.col("IpAddress")),
        "SrcHostNameSuccessfulAccess": F.col("WorkstationName"),
    }


def daily_rollup(events: DataFrame, approximate: bool = False, lg_config_k: int = 14) -> DataFrame:
    """One row per (DstDomain, DstUser, Date) with failure and success counts and
    distinct source counts over successes.

    Re-delivered copies of an event are removed first (copies share event_id).
    Distinct counts are exact by default.  ``approximate=True`` uses mergeable
    HyperLogLog sketches (``hll_sketch_agg``): partial sketches are combined
    map-side, so a hot account-day never ships its raw values to one task, and
    a sketch stays a compact exact list while its group has few values, so the
    many small groups cost little memory.  At ``lg_config_k`` = 14 the relative
    error of large counts is about 0.8%.  Sketches leave out empty strings, so every
    value is counted with a character in front."""
    rows, tasks = _events_once(events)
    sources = _source_columns()
    if approximate:
        estimates = [F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("ok"), F.concat(F.lit("="), value)), lg_config_k))
                     for value in sources.values()]
        return rows.groupBy(*DAY).agg(
            F.count_if(~F.col("ok")).cast("long").alias("FailedLogons"), F.count_if(F.col("ok")).cast("long").alias("SuccessfulLogons"),
            *[F.coalesce(e, F.lit(0)).cast("long").alias(name) for name, e in zip(sources, estimates)])
    # An event's first value carries its counts; only successes have the others.
    values = [F.struct(F.lit(i).alias("kind"), F.when(F.col("ok"), value).alias("value"),
                       (F.col("ok") & F.lit(i == 0)).cast("long").alias("won"), (~F.col("ok") & F.lit(i == 0)).cast("long").alias("lost"))
              for i, value in enumerate(sources.values())]
    told = rows.select(*DAY, F.inline(F.when(F.col("ok"), F.array(*values)).otherwise(F.array(values[0]))))
    distinct = told.repartition(tasks, *DAY, "kind", "value").groupBy(*DAY, "kind", "value").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))
    return distinct.groupBy(*DAY).agg(
        F.sum("lost").alias("FailedLogons"), F.sum("won").alias("SuccessfulLogons"),
        *[F.count_if((F.col("kind") == i) & F.col("value").isNotNull()).alias(name) for i, name in enumerate(sources)])


def daily_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One small summary per account and UTC day: exact failure and success counts, and a
    mergeable HyperLogLog sketch of each of the four kinds of sources (null without a
    success).  Weeks, months or any other span follow from these rows alone."""
    rows, _ = _events_once(events)
    sketches = [F.hll_sketch_agg(F.when(F.col("ok"), F.concat(F.lit("="), value)), lg_config_k).alias(name)
                for name, value in _source_columns().items()]
    return rows.groupBy("DstDomain", "DstUser", "Date").agg(
        F.count_if(~F.col("ok")).alias("FailedLogons"), F.count_if(F.col("ok")).alias("SuccessfulLogons"), *sketches)


def merge_sketches(daily: DataFrame, span: Column, name: str) -> DataFrame:
    """Daily summaries merged per account and ``span`` (a column over Date); a value seen on
    several days counts once."""
    measures = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("long").alias(c) for c in _source_columns()]
    return daily.groupBy("DstDomain", "DstUser", span.alias(name)).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("FailedLogons", "SuccessfulLogons")], *measures)


def day_evidence(events: DataFrame, days: DataFrame) -> DataFrame:
    """For the account-days in ``days``, what their successes and failures tell: first and
    last event, and the sorted distinct computers and source addresses.

    Only events of these days are gathered, so ``days`` should be few.  A task keeps its share
    of ``days`` in memory while events stream past, so a longer log takes no more of it."""
    keys = ["DstDomain", "DstUser", "Date"]
    rows = _daily_keys(events, "TimeGenerated")
    same = [rows[k].eqNullSafe(days[k]) for k in keys]
    found = rows.join(days.hint("shuffle_hash"), same[0] & same[1] & same[2], "left_semi")
    source = F.when(F.col("IpAddress") != "-", F.col("IpAddress"))
    return found.groupBy(*keys).agg(
        F.min("TimeGenerated").alias("first_event"), F.max("TimeGenerated").alias("last_event"),
        F.sort_array(F.collect_set(F.lower("Computer"))).alias("computers"), F.sort_array(F.collect_set(source)).alias("sources"))


def touched_dates(events: DataFrame, ingested_since) -> DataFrame:
    """Days that received an event (possibly a late one) at or after ``ingested_since``."""
    return (events.where(F.col("ingested_at") >= F.lit(ingested_since))
                  .select(utc_date(F.col("TimeGenerated")).alias("Date")).distinct())


def refresh_daily_rollup(events: DataFrame, target: str, ingested_since=None) -> DataFrame:
    """Recompute the days touched by events ingested since ``ingested_since`` (all
    days when it is None) from every event of those days, and overwrite exactly
    those ``Date`` partitions of the Parquet table at ``target``.

    Late events change old days; recomputing whole days from the full event set
    keeps a rerun over the same input idempotent."""
    spark = events.sparkSession
    scope = events
    if ingested_since is not None:
        days = touched_dates(events, ingested_since)
        scope = (events.withColumn("Date", utc_date(F.col("TimeGenerated")))
                       .join(days, "Date", "left_semi").drop("Date"))
    rollup = daily_rollup(scope)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rollup.write.mode("overwrite").partitionBy("Date").parquet(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(target)


def user_baselines(daily: DataFrame) -> DataFrame:
    """Per-account row count, mean and sample deviation of the four measures,
    nulls read as 0; accounts with a null part are left out.

    The measures are whole numbers, so their sums and sums of squares are exact
    decimals.  Every evaluation then gives the same digits, however the rows are
    spread, and scores that tie do so each time."""
    n = F.count(F.lit(1))
    aggs = [n.alias("n_rows")]
    for m in BASELINE_MEASURES:
        v = F.coalesce(F.col(m), F.lit(0)).cast("decimal(19,0)")
        total, squares = F.sum(v), F.sum(v * v)
        apart = (squares * n - total * total).cast("double")  # n (n - 1) times the variance
        aggs += [(total.cast("double") / n).alias(f"{m}_mean"),
                 F.when(n > 1, F.sqrt(apart / (n.cast("double") * (n - 1)))).alias(f"{m}_std")]
    return (daily.where(F.col("DstDomain").isNotNull() & F.col("DstUser").isNotNull())
                 .groupBy(*ACCOUNT).agg(*aggs))


def zscores(daily: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The anomaly feature table: one row per input row with the four dampened
    z-scores against the account's own history and the two raw features.

    ``keep`` names further input columns to carry along."""
    base = user_baselines(daily).drop("n_rows")
    # Null keys never match an equi-join, so such rows get null statistics.
    joined = daily.join(base, ACCOUNT, "left")
    cols = [F.col(c) for c in ["row_id", *ACCOUNT, "Date"]]
    for m in BASELINE_MEASURES:
        cols.append(dampened_zscore(F.col(m), F.col(f"{m}_mean"), F.col(f"{m}_std"))
                    .alias(f"{m}_zscore"))
    for r in RAW_FEATURES:
        cols.append(F.coalesce(F.col(r).cast("double"), F.lit(0.0)).alias(r))
    cols += [F.col(k) for k in (keep or [])]
    out = joined.select(*cols)
    order = ["row_id", *ACCOUNT, "Date", *FEATURES, *(keep or [])]
    return out.select(*order)


def failed_logon_spikes(daily: DataFrame) -> DataFrame:
    """Days with a successful logon, ranked by FailedLogons z-score (descending),
    then account, day and row id (nulls first)."""
    z = zscores(daily, keep=["FailedLogons", "SuccessfulLogons"])
    kept = z.where(F.col("SuccessfulLogons") > 0).select(
        "row_id", *ACCOUNT, "Date", "FailedLogons", "FailedLogons_zscore")
    order = [F.round("FailedLogons_zscore", TIE_DIGITS).desc_nulls_first(),
             F.col("DstDomain").asc_nulls_first(),
             F.col("DstUser").asc_nulls_first(), F.col("Date").asc_nulls_first(),
             F.col("row_id").asc_nulls_first()]
    ranked = with_position(kept, order, "rank")
    return ranked.select("row_id", *ACCOUNT, "Date", "FailedLogons", "FailedLogons_zscore",
                         (F.col("rank") + 1).cast("long").alias("rank"))


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """The q-quantile of ``col`` by linear interpolation between closest ranks (position
    q (n - 1), 0-based); null values do not count.

    Exact at any size and without a sort of all values: a sketch brackets the two
    positions, a count settles how many values lie below, and the bracket shrinks until
    few values are left to put in order."""
    values = cut_lineage(df.select(F.col(col).cast("double").alias("v")).where("v is not null"))
    n, low, high = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not n:
        return None
    position = q * (n - 1)
    first, last, below, inside = math.floor(position), math.ceil(position), 0, n
    while inside > ORDERED_AT_ONCE and low < high:
        shares = [max(0.0, (first - below) / inside - 0.01), min(1.0, (last - below + 1) / inside + 0.01)]
        near = values.where(F.col("v").between(low, high))
        low, high = near.agg(F.percentile_approx("v", shares, 10000)).first()[0]
        below, before = values.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v") <= high)).first()
        if before - below > inside / 2:  # hardly anything but ties
            break
        inside = before - below
    near = values.where(F.col("v").between(low, high)).groupBy("v").count()
    ranked = near.select("v", (F.sum("count").over(Window.orderBy("v")) + below).alias("upto"))
    a, b = ranked.agg(*[F.min(F.when(F.col("upto") > at, F.col("v"))) for at in (first, last)]).first()
    return a + (b - a) * (position - first)


def flag_above(scored: DataFrame, threshold: Column, raw_col: str = "raw_score") -> DataFrame:
    """score = raw - threshold, anomaly = -1 when score > 0 else 1."""
    return (scored.withColumn("score", F.col(raw_col) - threshold)
                  .withColumn("anomaly", F.when(F.col("score") > 0, F.lit(-1)).otherwise(F.lit(1))))


def flag_outliers(scored: DataFrame, raw_col: str = "raw_score", contamination: float = 0.01) -> DataFrame:
    """Shift scores by their (1 - contamination) quantile and flag those above it.  Ties at
    the threshold are not flagged."""
    return flag_above(scored, F.lit(exact_quantile(scored, raw_col, 1.0 - contamination)), raw_col)


def approx_outlier_threshold(scored: DataFrame, raw_col: str = "raw_score",
                             contamination: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Approximate (1 - contamination) quantile from a mergeable sketch
    (``percentile_approx``; rank error at most n / accuracy), with the exact
    number of rows strictly above it and the exact row count."""
    threshold = scalar_row(scored.agg(F.percentile_approx(raw_col, 1.0 - contamination, accuracy)
                                      .alias("threshold")))["threshold"]
    return scored.agg(threshold.alias("threshold"),
                      F.count_if(F.col(raw_col) > threshold).cast("long").alias("n_flagged"),
                      F.count(F.lit(1)).cast("long").alias("n_rows"))


def top_flagged(flagged: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-scoring flagged rows with a successful logon, ranked 1..k."""
    order = [F.round("score", TIE_DIGITS).desc(), F.col("DstDomain").asc_nulls_first(),
             F.col("DstUser").asc_nulls_first(), F.col("Date").asc_nulls_first(),
             F.col("row_id").asc_nulls_first()]
    top = (flagged.where((F.col("SuccessfulLogons") > 0) & (F.col("anomaly") == -1))
                  .orderBy(*order).limit(k))
    # At most k rows remain, so a single-partition window is harmless here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def stand_in_raw_score(features: DataFrame) -> Column:
    """Sum of the six anomaly features: a transparent score used to exercise the
    flagging logic independently of the forest."""
    total = F.lit(0.0)
    for f in FEATURES:
        total = total + F.col(f)
    return total


def standard_scale(df: DataFrame, cols: list[str], suffix: str = "_scaled") -> DataFrame:
    """(x - mean) / population deviation per column, 0 for a constant column.
    One aggregate pass; the one-row statistics are broadcast back."""
    stats = scalar_row(df.agg(*[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(cols)],
                              *[F.stddev_pop(c).alias(f"_s_{i}") for i, c in enumerate(cols)]))
    scaled = {}
    for i, c in enumerate(cols):
        s = stats[f"_s_{i}"]
        scaled[f"{c}{suffix}"] = (F.when(s.isNull() | (s == 0), F.lit(0.0))
                                   .otherwise((F.col(c) - stats[f"_m_{i}"]) / s))
    return df.withColumns(scaled)


def anomaly_label(flag: Column, domain: Column, user: Column) -> Column:
    """'DOMAIN user' for flagged rows (nulls as empty), else 'non-anomalous'."""
    return (F.when(flag == -1, F.concat(F.coalesce(domain, F.lit("")), F.lit(" "),
                                        F.coalesce(user, F.lit(""))))
             .otherwise(F.lit("non-anomalous")))

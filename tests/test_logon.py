"""Logon jobs against their reference SQL, plus the worked z-score examples."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators import logon as lg
from quarry.plans import logon as plans
from quarry.sources.tables import SCHEMAS

from .conftest import SF_MID

CASES = [
    ("logon_user_baselines", ["DstDomain", "DstUser"]),
    ("logon_zscores", ["row_id"]),
    ("failed_logon_spikes", ["row_id"]),
    ("logon_outlier_flags", ["row_id"]),
    ("top_anomalous_days", ["rank"]),
    ("logon_feature_scaling", ["row_id"]),
    ("logon_daily_rollup", ["DstDomain", "DstUser", "Date"]),
]


def _daily(spark, rows):
    full = []
    for i, (dom, user, failed) in enumerate(rows):
        full.append((i, dom, user, dt.date(2026, 3, 1) + dt.timedelta(days=i), failed, 1, 1, None, 1, 2, None))
    return spark.createDataFrame(full, SCHEMAS["logon_daily"])


def test_worked_zscore_examples(spark):
    rows = ([("D", "a", v) for v in (0, 0, 0, 4)] + [("D", "b", 9)] + [("D", "c", 3)] * 2
            + [("D", "d", 0)] * 2 + [("D", "e", None), ("D", "e", 2), ("D", "e", 4)]
            + [(None, "f", 5)])
    z = lg.zscores(_daily(spark, rows)).orderBy("row_id").collect()
    got = [round(r["FailedLogons_zscore"], 6) for r in z]
    assert got == [0, 0, 0, 0.39794, 1.0, 0.60206, 0.60206, 0, 0, 0, 0, 0.30103, 0.778151]
    # Null raw features become 0.0
    assert all(r["ComputerDomainsSuccessfulAccess"] == 0.0 for r in z)


def test_spike_ranks_are_dense_and_ordered(spark):
    ranked = plans.failed_logon_spikes(spark, SF_MID)
    ranks = sorted(r["rank"] for r in ranked.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))
    # Positions do not depend on how many partitions the sort uses.
    again = lg.failed_logon_spikes(spark.read.schema(SCHEMAS["logon_daily"])
                                   .parquet(f"{SF_MID}/logon_daily.parquet").repartition(3))
    assert sorted(again.select("row_id", "rank").collect()) == sorted(ranked.select("row_id", "rank").collect())


def test_approx_threshold_within_rank_tolerance(spark):
    out = plans.logon_outlier_threshold_approx(spark, SF_MID).collect()[0]
    exact = plans.logon_outlier_flags(spark, SF_MID)
    n = exact.count()
    below = exact.where(F.col("raw_score") < out["threshold"]).count()
    at_or_below = exact.where(F.col("raw_score") <= out["threshold"]).count()
    assert out["n_rows"] == n
    # Some 1-based position of the threshold value lies within 0.001 n of 0.99 n.
    assert below + 1 - 0.001 * n <= 0.99 * n <= at_or_below + 0.001 * n
    assert out["n_flagged"] == exact.where(F.col("raw_score") > out["threshold"]).count()


def test_approx_rollup_close_to_exact(spark):
    exact = plans.logon_daily_rollup(spark, SF_MID)
    approx = plans.logon_distinct_sources_approx(spark, SF_MID)
    keys = ["DstDomain", "DstUser", "Date"]
    j = exact.alias("e").join(approx.alias("a"), [F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys])
    assert j.count() == exact.count() == approx.count()
    for c in lg.DAILY_COUNTS[2:]:
        bad = j.where((F.abs(F.col(f"e.{c}") - F.col(f"a.{c}")) > F.greatest(F.lit(1), F.col(f"e.{c}") * 0.05))
                      | ((F.col(f"e.{c}") == 0) != (F.col(f"a.{c}") == 0))).count()
        assert bad == 0, c
    for c in lg.DAILY_COUNTS[:2]:
        assert j.where(F.col(f"e.{c}") != F.col(f"a.{c}")).count() == 0


def test_longer_log_is_rolled_up_in_more_tasks(spark, capsys, monkeypatch):
    monkeypatch.setattr(lg, "EVENTS_PER_TASK", 100)
    tasks = []
    for n in (200, 800):
        events = spark.range(n).selectExpr(
            "id as event_id", "timestamp'2026-01-05 12:00:00' as TimeGenerated", "if(id % 4 = 0, 4625, 4624) as EventID",
            "'corp' as TargetDomainName", "'ann' as TargetUserName", "concat('pc', id % 10, '.example.org') as Computer",
            "if(id % 2 = 0, '-', concat('10.0.0.', id % 20)) as IpAddress", "cast(null as string) as WorkstationName")
        found = lg.daily_rollup(events)
        found.explain()
        tasks.append({int(x) for x in re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)})
        assert [tuple(r)[3:] for r in found.collect()] == [(n // 4, n - n // 4, 10, 1, 10, 0)]
    assert tasks == [{2}, {8}]


def test_rollup_refresh_is_idempotent(spark, scratch):
    events = spark.read.schema(SCHEMAS["logon_events"]).parquet(f"{SF_MID}/logon_events.parquet")
    target = f"{scratch}/daily"
    first = lg.refresh_daily_rollup(events, target)
    n = first.count()
    since = events.agg(F.max("ingested_at")).collect()[0][0] - dt.timedelta(hours=30)
    again = lg.refresh_daily_rollup(events, target, ingested_since=since)
    assert again.count() == n
    exact = lg.daily_rollup(events)
    assert again.select(exact.columns).exceptAll(exact).count() == 0


def test_positions_are_dense_when_branches_prune_differently(spark):
    from quarry.operators.ordering import with_position
    df = spark.range(5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit("x").alias("pad"))
    pos = with_position(df, [F.col("k")], "p").select("p").collect()
    assert sorted(r["p"] for r in pos) == list(range(5000))


def test_hot_account_matches_pandas(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(3)
    n = 3000
    # Made-up daily rows: account ("CORP", "svc") holds a third of them.
    users = np.where(np.arange(n) % 3 == 0, "svc", np.char.add("u", (np.arange(n) % 97).astype(str)))
    fails = rng.poisson(2, n).astype(float)
    fails[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"row_id": np.arange(n), "DstDomain": "CORP", "DstUser": users,
                        "FailedLogons": fails})
    rows = [(int(r.row_id), r.DstDomain, r.DstUser, dt.date(2026, 3, 1), None if np.isnan(r.FailedLogons) else int(r.FailedLogons),
             1, 1, 1, 1, 1, None) for r in pdf.itertuples()]
    daily = spark.createDataFrame(rows, SCHEMAS["logon_daily"]).repartition(7)
    got = {r["row_id"]: r["FailedLogons_zscore"] for r in lg.zscores(daily).collect()}
    filled = pdf.FailedLogons.fillna(0)
    mean = filled.groupby(pdf.DstUser).transform("mean")
    std = filled.groupby(pdf.DstUser).transform("std")
    for i in range(n):
        v, m, s = pdf.FailedLogons[i], mean[i], std[i]
        if np.isnan(v):
            want = 0.0
        elif np.isnan(s) or s == 0:
            want = 0.0 if v == 0 else np.log10(v + 1)
        else:
            want = np.log10(1 + max(0.0, (v - m) / s))
        assert abs(got[i] - want) < 1e-9, (i, got[i], want)


def test_rollup_dates_are_utc_in_any_session_zone(spark):
    before = plans.logon_daily_rollup(spark, SF_MID).select("Date").distinct().collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = plans.logon_daily_rollup(spark, SF_MID).select("Date").distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(before) == sorted(after)


def test_flags_do_not_depend_on_partitions(spark):
    # Made-up history: every account repeats the same 20 days, so scores tie in groups of 60.
    rows = [("D", f"u{a}", d * 7 % 11) for a in range(60) for d in range(20)]
    daily = _daily(spark, rows)
    runs = []
    for parts in (1, 7, 50):
        scored = plans._stand_in_scored(daily.repartition(parts))
        runs.append(sorted(lg.flag_outliers(scored, contamination=0.2).select("row_id", "raw_score", "anomaly").collect()))
    assert runs[0] == runs[1] == runs[2]
    assert 0 < sum(r["anomaly"] == -1 for r in runs[0]) <= 0.2 * len(rows)


@pytest.mark.parametrize("values", [list(range(999)), [5] * 600 + [7] * 400, [0.5], [1, 2], [3] * 900 + list(range(100))])
@pytest.mark.parametrize("at_once", [10, 100_000])
def test_quantiles_equal_those_of_sorted_values(spark, monkeypatch, values, at_once):
    import numpy as np
    monkeypatch.setattr(lg, "ORDERED_AT_ONCE", at_once)
    df = spark.createDataFrame([(float(v) * 1.25,) for v in values] + [(None,)], "v double").repartition(3)
    for q in (0.0, 0.6, 0.99, 1.0):
        assert lg.exact_quantile(df, "v", q) == pytest.approx(np.quantile(np.array(values) * 1.25, q), abs=1e-12)
    assert lg.exact_quantile(df.limit(0), "v", 0.5) is None


def _events_of_days(spark):
    """Successes and failures of named accounts, each event once, in pandas."""
    import pandas as pd
    e = pd.read_parquet(f"{SF_MID}/logon_events.parquet").drop_duplicates("event_id").query("EventID in (4624, 4625)")
    e = e.assign(DstDomain=e.TargetDomainName.str.strip().str.upper().fillna("none"), DstUser=e.TargetUserName.str.strip().str.lower(),
                 Date=e.TimeGenerated.dt.date, ok=e.EventID == 4624)
    return e[e.DstUser.notna() & ~e.DstUser.isin(["", "-"])]


def test_weeks_from_daily_sketches_are_close_to_exact(spark):
    import pandas as pd
    e = _events_of_days(spark)
    e["week_start"] = (pd.to_datetime(e.Date) - pd.to_timedelta(pd.to_datetime(e.Date).dt.weekday, unit="D")).dt.date
    good = e[e.ok].assign(Computer=e.Computer.str.lower(), IpAddress=e.IpAddress.where(e.IpAddress != "-"))
    keys = ["DstDomain", "DstUser", "week_start"]
    want = e.groupby(keys).ok.agg(["sum", "count"]).join(good.groupby(keys)[["Computer", "IpAddress", "WorkstationName"]].nunique()).fillna(0)
    got = plans.logon_weekly_sketch_rollup(spark, SF_MID).toPandas().fillna({"DstDomain": "none"}).set_index(keys)
    assert len(got) == len(want) and set(got.index) == set(want.index)
    want = want.loc[got.index]
    assert (got.SuccessfulLogons == want["sum"]).all() and (got.FailedLogons == want["count"] - want["sum"]).all()
    for ours, exact in (("ComputersSuccessfulAccess", "Computer"), ("SrcIpSuccessfulAccess", "IpAddress"),
                        ("SrcHostNameSuccessfulAccess", "WorkstationName")):
        assert ((got[ours] - want[exact]).abs() <= (want[exact] * 0.05).clip(lower=1)).all()
        assert ((got[ours] == 0) == (want[exact] == 0)).all()


def test_findings_from_raw_events_carry_their_evidence(spark):
    found = plans.logon_event_hunt(spark, SF_MID).toPandas()
    assert len(found) and (found.score > 0).all() and (found.SuccessfulLogons > 0).all()
    days = {k: g for k, g in _events_of_days(spark).groupby(["DstDomain", "DstUser", "Date"])}
    for row in found.itertuples():
        own = days[row.DstDomain or "none", row.DstUser, row.Date]
        assert (row.first_event, row.last_event) == (own.TimeGenerated.min().tz_localize(None), own.TimeGenerated.max().tz_localize(None))
        assert list(row.computers) == sorted(set(own.Computer.str.lower()))
        assert list(row.sources) == sorted(set(own.IpAddress.dropna()) - {"-"})
        assert row.FailedLogons + row.SuccessfulLogons == len(own)


def test_evidence_is_gathered_without_sorting_the_log(spark, capsys):
    events = spark.read.schema(SCHEMAS["logon_events"]).parquet(f"{SF_MID}/logon_events.parquet")
    days = lg.daily_rollup(events).where("FailedLogons > 20").select(*lg.DAY)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        evidence = lg.day_evidence(events, days)
        evidence.explain()
        plan = capsys.readouterr().out
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert evidence.count() == days.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_saved_forest_scores_old_and_new_days(spark, scratch):
    from quarry.operators.forest import fit_isolation_forest, score_isolation_forest
    daily = spark.read.schema(SCHEMAS["logon_daily"]).parquet(f"{SF_MID}/logon_daily.parquet")
    history = lg.zscores(daily.where("Date < '2026-03-15'"))
    plans.fit_scorer(daily.where("Date < '2026-03-15'"), scratch)
    first = score_isolation_forest(history, fit_isolation_forest(history, lg.FEATURES), lg.FEATURES)
    again = plans.score_new_days(history, scratch)
    assert sorted(again.select("row_id", "raw_score").collect()) == sorted(first.select("row_id", "raw_score").collect())
    share = again.where("anomaly = -1").count() / again.count()
    assert 0 < share <= 0.011
    new = plans.logon_forest_rescore(spark, SF_MID).toPandas()
    assert len(new) == daily.where("Date >= '2026-03-15'").count() and new.threshold.nunique() == 1
    assert (new.anomaly == -1).mean() < 0.05 and ((new.score > 0) == (new.anomaly == -1)).all()

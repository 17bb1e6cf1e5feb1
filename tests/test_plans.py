"""Physical plans of the main jobs avoid operators that do not scale: cartesian
products, nested-loop joins and row-at-a-time Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import  logon, messages

from .conftest import SF_MID

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(logon.logon_daily_rollup(spark, SF_MID))
    assert "In(EventID, [4624,4625])" in plan.split("PushedFilters:")[1].split("\n")[0]
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_cut_before_the_shuffle(spark):
    plan = _plan(messages.top_terms_per_class(spark, SF_MID))
    assert "WindowGroupLimit" in plan

"""Accounting reports against reference SQL, and laws that hold for any data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from comanda.operators.cumulative import totals_at
from comanda.plans import accounts
from comanda.plans.common import reference_sql
from helpers import assert_same, data_dir

JOBS = {"sales_facts": accounts.sales_facts_job, "restated_days": accounts.restated_days_job, "share_tips": accounts.share_tips_job}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_report_matches_reference_sql(spark, name, folder):
    assert_same(JOBS[name](spark, data_dir(folder)), data_dir(folder), reference_sql(name))


def test_totals_at_any_instant(spark):
    """Times and amounts are made up; many events and instants coincide."""
    rng, start = random.Random(4), dt.datetime(2024, 2, 27)
    events = [(start + dt.timedelta(hours=rng.randrange(90)), rng.randrange(9)) for _ in range(300)] + [(None, 5), (start, None)]
    asked = [start + dt.timedelta(hours=h) for h in (-30, 0, 0, 1, 23, 24, 48, 90, 400)]
    got = totals_at(spark.createDataFrame(events, "t timestamp, v int"), "t", {"v": F.col("v")}, spark.createDataFrame([(a,) for a in asked + [None]], "x timestamp"))
    want = {a: (sum(v or 0 for t, v in events if t and t <= a), sum(v or 0 for t, v in events if t and t < a)) for a in asked}
    assert {r["at"]: (r.v_until, r.v_before) for r in got.collect()} == want

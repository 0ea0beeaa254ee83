"""Order and payment flows equal applying the requests one by one (brute-force model)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import sequential as seq
from comanda.plans import payments
from comanda.plans.common import Tables
from helpers import data_dir

FOLDERS = ["sf0.01", "odd"]


def _dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _max_and_count(df):
    row = df.agg(F.max("id"), F.count_distinct("id")).first()
    return row[0] or 0, row[1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_settle_and_refund(spark, folder):
    t = Tables(spark, data_dir(folder))
    result = payments.settle_payments(t.payment_requests, t.orders, t.payments)
    got = {r["seq"]: (r["outcome"], r["payment_id"], r["payment_number"], r["change_given"]) for r in _dicts(result)}
    max_id, n = _max_and_count(t.payments)
    want = seq.settle(_dicts(t.orders), _dicts(t.payment_requests.where(F.col("kind") == "pay")), max_id, n)
    assert got == want

    result = payments.refund_payments(t.payment_requests, t.payments, t.orders)
    got = {r["seq"]: (r["outcome"], r["refund_order_id"] if r["outcome"] != "not_found" else None, r["order_status_after"])
           for r in _dicts(result)}
    want = seq.refund(_dicts(t.payments), _dicts(t.orders), _dicts(t.payment_requests.where(F.col("kind") == "refund")))
    assert got == want

"""Blocked scans equal a plain sequential loop, with a hot key and small blocks."""

from __future__ import annotations

import random

import pytest

from comanda.operators import scan


def _frame(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(1, 5 * n), n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        value = None if rnd.random() < 0.3 else rnd.randint(-5, 9)
        rows.append((key, seq, value))
    return rows, spark.createDataFrame(rows, "k long, seq long, v long")


@pytest.mark.parametrize("size", [97, 10**6])
def test_running_sums_and_last_match_a_loop(spark, size):
    rows, df = _frame(spark)
    blocks = scan.plan_blocks(df, "seq", rows_per_block=size)
    assert blocks.single == (size > 97) and (blocks.single or len(blocks.splits) > 10)
    got = scan.running_sums(df, ["k"], "seq", {"s": df["v"]}, blocks)
    got = scan.running_sums(got, ["k"], "seq", {"m": got["v"]}, blocks, how="min")
    got = scan.running_last(got, ["k"], "seq", "v", "last_in", True, blocks)
    got = scan.running_last(got, ["k"], "seq", "v", "last_before", False, blocks)
    got = {(r.k, r.seq): (r.s, r.m, r.last_in, r.last_before) for r in got.collect()}
    sums, last, mins = {}, {}, {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        before = last.get(k)
        sums[k] = sums.get(k, 0) + (v or 0)
        if v is not None:
            last[k] = v
            mins[k] = v if mins.get(k) is None else min(mins[k], v)
        assert got[(k, seq)] == (sums[k], mins.get(k), last.get(k), before)


@pytest.mark.parametrize("size", [50, 10**6])
def test_gapless_rank(spark, size):
    rows, df = _frame(spark, 2000, 3)
    blocks = scan.plan_blocks(df, "seq", rows_per_block=size)
    got = scan.gapless_rank(df, "seq", "r", blocks).collect()
    assert sorted((r.seq, r.r) for r in got) == [(s, i + 1) for i, s in enumerate(sorted(r[1] for r in rows))]


def test_blocks_stay_balanced_when_order_values_cluster(spark):
    # Made-up sequence numbers: two dense runs very far apart.
    seqs = list(range(1, 1501)) + list(range(10**12, 10**12 + 1500))
    df = spark.createDataFrame([(s % 3, s, 1) for s in seqs], "k long, seq long, v long")
    blocks = scan.plan_blocks(df, "seq", rows_per_block=100)
    sizes = [r["count"] for r in scan.with_block(df, "seq", blocks).groupBy(scan.BLOCK).count().collect()]
    assert max(sizes) <= 3 * 100
    got = {r.seq: r.r for r in scan.gapless_rank(df, "seq", "r", blocks).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}

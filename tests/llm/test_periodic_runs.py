"""Periodic runs of words against a search of all periods.  The texts are made up for the tests."""

import hashlib
import random

import pytest

from comanda.llm.periodic_runs import periodic_runs, run_summary


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Hold the words against themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_text(rng: random.Random) -> str:
    words, kinds = [], rng.choice([1, 2, 3, 5, 50])
    for _ in range(rng.randint(0, 6)):
        part = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, rng.choice([3, 10, 40, 90])))]
        if rng.random() < 0.6:
            part = (part * rng.randint(2, 9))[: rng.randint(1, 9 * len(part))]
        if rng.random() < 0.3:
            part = part * rng.randint(1, 6)
        words += part
    return rng.choice([" ", "\n", " \t "]).join(words[:1500])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", " \n ", "a a a a a", "a a a a a a", "A a A a A a A a", "a\x1ca a\x1ca a\x1ca a\x1ca a\x1ca a\x1ca", "é é é é é é"]
    return [*odd, *(made_text(rng) for _ in range(400)), " ".join(f"w{i % 9000}" for i in range(40_000))]


def test_runs_match_search_of_all_periods(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_summary(docs).collect()}
    assert len(got) == len(digests) == len(texts)
    large = 0
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        want = all_runs(words) if len(words) < 2000 else [(0, 40_000, 9000)]
        assert [tuple(r) for r in got[i].runs] == want
        large += sum(q >= 8 for _, _, q in want)
        dropped = {k for start, length, q in want for k in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(got[i].collapsed.encode()).hexdigest()
    assert large > 50


def test_no_texts(spark):
    assert run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0

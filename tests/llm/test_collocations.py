"""Collocations against plain counting.  The odd texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from comanda.llm.collocations import collocations, collocations_job, locally_frequent
from helpers import data_dir


def counted(rows: list[tuple], support: int = 10, listed: int = 2000) -> list[tuple]:
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            w = [x for x in re.split("[ \t]+", piece) if x]
            words[lang] += len(w)
            found[lang].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        longer = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        own = []
        for p, a in frequent.items():
            if len(p) == 3 or 2 * longer[p] < a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:listed], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, collocations_job(spark, data_dir(folder)).collect())) == counted([tuple(r) for r in docs])


def test_odd_texts(spark):
    texts = [
        (None, "en"), ("", None), ("New York, new  york\tNEW YORK. York new", "en"), ("new york; city hall", ""), ("a a a a a a", None),
        ("É é É é", "fr"), ("x " * 50_000 + "y z. y z! y z", "en"), (". , ;", "en"),
    ]
    rows = [(*r, 1, "x") for r in texts for _ in range(2)]
    docs = spark.createDataFrame(rows, "text string, lang string, n int, phrase string").repartition(7)
    for support, listed in ((2, 2000), (3, 2), (4, 1)):
        assert sorted(map(tuple, collocations(docs, support, listed).collect())) == counted([r[:2] for r in rows], support, listed)
    assert collocations(docs.where("false")).count() == 0


def test_only_phrases_frequent_in_all_are_marked(spark):
    """Made-up words: those that one shard holds often enough, but the corpus does not, need no further counting."""
    rows = [(f"w{i}." * 6 if i else "often." * 10, "en") for i in range(200)]
    table = locally_frequent(spark.createDataFrame(rows, "text string, lang string").coalesce(1), (1, 2), 10)
    assert np.bitwise_count(table).sum() == 2

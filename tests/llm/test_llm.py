"""Corpus operators against plain versions, on small rows that the tests build.

The texts are made up for the tests, odd ones included: null, empty, repeated, very long, and with
control characters.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from comanda.llm import ann_forest, exact_dedup, license_scan, line_crf, ngram_join, packing, piece_transducer, token_table, warc
from comanda.llm.corpus import tokenizer_file
from comanda.session import job_folder
from helpers import data_dir

WORDS = "the of and river stone cloud amber willow quiet lantern harbor meadow copper violet thunder maple".split()


def made_texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " ", "one", "two words", "Mixed\tSpace \n\n here", "Mixed Space here", "漢字 é́ \x1c x", "a  b\r\nc"]
    base = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 60)) for _ in range(80)) for _ in range(6)]
    for text in base:
        texts += [text, text, text.upper()]
        for edits in (1, 2, 3, 6):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"edit{rng.randint(0, 999)}"
            texts.append(" ".join(words))
    return [*texts, " ".join(rng.choice(WORDS) for _ in range(20_000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, count int").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_exact_duplicates(docs, none, texts):
    same = defaultdict(list)
    for i, t in texts.items():
        same[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = [(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids]
    assert rows(exact_dedup.exact_duplicates(docs)) == sorted(want, key=repr)
    # With a hash that makes nearly everything collide, the comparison of texts decides.
    assert rows(exact_dedup.exact_duplicates(docs, hash_of=lambda t: F.length(t) % 2)) == sorted(want, key=repr)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_exact_duplicates_match_sql(spark):
    folder = data_dir("odd")
    sql = open(os.path.join(os.path.dirname(exact_dedup.__file__), "exact_duplicates.sql")).read()
    with duckdb.connect() as con:
        con.execute(f"create view documents as select * from read_parquet('{folder}/documents.parquet')")
        want = sorted(con.execute(sql).fetchall(), key=repr)
    assert rows(exact_dedup.exact_duplicates_job(spark, folder)) == want


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_jaccard_components(docs, none, texts, size, percent):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    lead = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and (common := len(sets[a] & sets[b])) and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(lead[a], lead[b]), min(lead[a], lead[b])
                lead = {i: new if x == old else x for i, x in lead.items()}
    assert len(set(lead.values())) < len(lead)
    assert rows(ngram_join.jaccard_components(docs, size, percent)) == sorted(((i, len(s), lead[i]) for i, s in sets.items()), key=repr)
    assert ngram_join.jaccard_components(none, size, percent).count() == 0


def test_documents_that_share_a_passage_do_not_meet(spark, monkeypatch):
    """Made-up texts: half of each is one common passage, the rest its own words, so no two need comparing."""
    rng, compared = random.Random(5), []
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=100))
    own = [" ".join(rng.choices(words, k=100)) for _ in range(300)]
    docs = spark.createDataFrame([(i, f"{passage} {o}") for i, o in enumerate(own)], "doc_id long, text string")
    check = ngram_join.verified
    monkeypatch.setattr(ngram_join, "verified", lambda pairs, *rest: compared.append(pairs.count()) or check(pairs, *rest))
    assert ngram_join.jaccard_components(docs, 3, 90).where("doc_id = component_id").count() == 300
    assert sum(compared) < 300


def test_archives(spark):
    long, other = "x" * 1000, "é" * 500
    html = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: other, 7: long, 8: other + "!"}
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\n" if i % 2 else None, h, "x") for i, h in html.items()], "page_id long, url string, html string, sha1 string")
    archives = warc.write_archives(warc.with_revisits(pages.repartition(3)), job_folder(spark, "warc-test"))
    want = []
    for i, h in html.items():
        body = (h or "").encode()
        refers = 7 if h == long and i != 7 else None
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if refers else "response", refers))
    got = warc.read_archives(archives)
    assert rows(got.drop("url", "payload")) == sorted(want, key=repr)
    assert {r.page_id: r.payload.decode() for r in got.where("payload is not null").collect()} == {i: h or "" for i, h in html.items() if i not in (1, 2)}
    assert warc.write_archives(warc.with_revisits(pages.where("false")), job_folder(spark, "warc-test")).count() == 0


def test_archives_carry_their_dictionary(spark, tmp_path):
    rng = random.Random(2)
    pages = spark.createDataFrame([(i, None, "<p>" + " ".join(rng.choices(WORDS, k=200))) for i in range(2000)], "page_id long, url string, html string").coalesce(1)
    path = warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/a").first().path
    assert open(path.removeprefix("file://"), "rb").read(4) == warc.DICTIONARY_MAGIC.to_bytes(4, "little")
    assert warc.read_archives(spark.createDataFrame([(path,)], "path string")).count() == 2000


def test_token_table(spark, docs, none, texts):
    file = tokenizer_file("byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(file), 0
    path = job_folder(spark, "tokens-test")
    token_table.write_token_table(docs, path, file, end_id=2)
    for row in token_table.read_token_table(spark, path).orderBy("doc_id").collect():
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    token_table.write_token_table(none, path + "-none", file, end_id=2)
    assert token_table.read_token_table(spark, path + "-none").count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(tokens=64, segments=3, loss_tokens=40)])
def test_packing(docs, none, texts, limits):
    file = tokenizer_file("word_bpe_49k.json")
    plain, pieces, sequences = Tokenizer.from_file(file), defaultdict(list), defaultdict(list)
    for p in packing.pack(docs, file, 1, limits, loss_from=F.lit(5)).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, t in texts.items():
        ids, at = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            assert p.loss_tokens == len(range(max(5, at), at + p.length))
            at += p.length
        assert at == len(ids)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert sum(p.length for p in own) <= limits.tokens and len(own) <= limits.segments
        assert sum(p.loss_tokens for p in own) <= limits.loss_tokens
    assert packing.pack(none, file, 1, limits).count() == 0


def test_pieces(docs, none, texts):
    file = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    coded = piece_transducer.encode_documents(docs, file)
    assert {r.doc_id: r.ids for r in coded.collect()} == {i: model.encode(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.text for r in piece_transducer.decode_documents(coded, file).collect()} == {i: t or "" for i, t in texts.items()}
    assert piece_transducer.encode_and_check(docs, file).where("not round_trip").count() == 0
    assert piece_transducer.encode_documents(none, file).count() == 0


def test_encoded_documents_have_their_ids(spark):
    folder = data_dir("sf0.001")
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = piece_transducer.encoded_documents_job(spark, folder).collect()
    assert {r.doc_id: r.ids for r in got} == {i: model.encode(t) for i, t in texts.items()}
    assert all((r.n_tokens, r.ids_crc32) == (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got)


def test_licenses(spark):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "bsd")
    changed = "Preface. " + notice.replace("source and binary", "source or in binary") + " Thanks."
    texts = {1: "The MIT License, (c) x. mit-license", 2: changed, 3: None, 4: "GNU General Public; License", 5: "permitted provided", 6: ""}
    docs = spark.createDataFrame([*texts.items(), (None, "cc by"), (1, texts[1])], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(docs).collect()}
    assert got[1] == (7, 2, 1, 5, "mit", "mit", 1.0)
    assert got[2][1:6] == (0, None, None, "", "bsd") and 0.75 < got[2][6] < 1
    assert got[3] == got[6] == (0, 0, None, None, "", "", 0.0)
    assert got[4][:6] == (4, 1, 0, 0, "gpl", "gpl")
    assert got[5][1:] == (0, None, None, "", "", 0.0) and got[None][0] == 2
    assert license_scan.scan_licenses(docs.where("false")).count() == 0


def test_licences_of_one_family_are_told_apart(spark):
    """The notices stand in made-up texts, one of them with a slip."""
    gpl, lgpl, agpl = (next(n for n, label in license_scan.NOTICES.items() if label == x) for x in ("gpl", "lgpl", "agpl"))
    texts = [f"see here: {gpl}.", f"see here: {lgpl}.", f"see here: {agpl}.", f"{agpl} and also {lgpl}".replace("redistribute", "distribute"), f"{gpl} {'filler ' * 30} {lgpl}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()] == ["gpl", "lgpl", "agpl", "agpl,lgpl", "gpl,lgpl"]


def test_archives_are_read_in_parallel(spark):
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", f"<p>{i}</p>") for i in range(60)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages).repartition(12), job_folder(spark, "warc-test"))
    read = warc.read_archives(archives, payloads=False)
    assert archives.count() > 4 and read.count() == 60
    assert read.select(F.spark_partition_id().alias("task")).distinct().count() > 1


def edit_distance(x: str, y: str) -> int:
    row = list(range(len(y) + 1))
    for i, c in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def test_nearest_vectors(spark):
    rng = np.random.RandomState(4)
    vectors = {i: rng.standard_normal(16).tolist() for i in range(400)}
    vectors |= {400: vectors[3], 401: vectors[3], 402: None, 403: [0.0] * 16, 404: [float("nan")] * 16, 405: [None, *vectors[1][1:]]}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, score int")
    good = [i for i in vectors if i < 402]
    units = np.array([vectors[i] for i in good])
    units /= np.linalg.norm(units, axis=1)[:, None]
    scores = (units @ units.T).round(12)
    exact = {(i, j) for i in good for j in sorted((x for x in good if x != i), key=lambda x: (-scores[i, x], x))[:5]}
    whole = ann_forest.nearest(table, F.lit(True), share=1.0).collect()
    assert {(r.query_id, r.vec_id) for r in whole} == exact
    some = {(r.query_id, r.vec_id) for r in ann_forest.nearest(table, F.lit(True)).collect()}
    assert len(some) == len(exact) and len(some & exact) >= 0.9 * len(exact)
    assert ann_forest.nearest(table.where("vec_id in (1, 2, 402)"), F.lit(True)).count() == 2
    assert ann_forest.nearest(table.where("false"), F.lit(True)).count() == 0


def test_line_quality_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scores = line_crf.document_quality_job(spark, folder)
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    judged = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null"), "doc_id").toPandas()
    assert (judged.predicted == judged.quality).mean() > 0.97


def test_line_marginals_match_enumeration():
    emit, moves = np.array([0.3, -1.0, 2.0]), np.array([[0.5, -0.2], [0.1, 0.7]])
    weight = {}
    for states in np.ndindex(2, 2, 2):
        weight[states] = np.exp(sum(e * s for e, s in zip(emit, states)) + sum(moves[a, b] for a, b in zip(states, states[1:])))
    want = [sum(w for s, w in weight.items() if s[i]) / sum(weight.values()) for i in range(3)]
    assert np.allclose(line_crf.forward_backward(emit, np.array([0, 3]), moves)[0], want)


def test_quality_without_labels(docs, none):
    model = line_crf.train(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert {r.score for r in line_crf.score_documents(docs, model).collect()} == {0.5}
    assert line_crf.score_documents(none, model).count() == 0

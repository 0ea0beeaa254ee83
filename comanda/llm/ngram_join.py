"""Exact Jaccard self-join of documents on word shingles, by token-combination prefixes.

Two documents link when their sets of word shingles have a Jaccard similarity of at
least ``percent`` / 100.  The result is each document's connected component.

*Prefixes.*  Shingles have one global order, the rarest in the corpus first.  How often they
occur is counted by hash in a table of fixed size, which decides the order and nothing else.
A document of ``n`` shingles can miss at most ``t = n - ceil(n * percent / 100)`` of them in a
partner, so any ``t + 1`` leading shingles include a common one.  Rare shingles are indexed one
by one.  Where a document has too few of them, its prefix is extended into the frequent
ones, which are dealt into parts by their hash and indexed as pairs within a part; a
part with ``k`` shingles of the prefix counts for ``k - 1``, since one common shingle
alone makes no common pair.  No link is lost, and text that many documents
share brings together only documents that share much of it.

*Large groups.*  Documents with equal sets are joined as one.  Each index entry has a pivot, the
document with the fewest rare shingles, which is the most typical.  A document is compared with
the most typical of its pivots, then with those still in another component, and only where that
leaves it apart with the rest.  So a group of copies costs about one comparison a member.

*Verification.*  Counts of shingles by hash class bound the difference of two sets from
below; only pairs within the bound have their full sets compared.

Null text counts as empty.  A text without words has no shingles and links with nothing; one
with fewer words than a shingle has its whole sequence as its only shingle.
Ids must be unique.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.components import connected_components
from comanda.llm.corpus import read_corpus, small_side
from comanda.llm.shingles import BASE, mix, word_hashes
from comanda.session import materialize

#: Cells of the table that counts shingles by hash, and the share of them, the fullest, whose shingles are frequent.
CELLS, FREQUENT_SHARE = 1 << 18, 1 / 50
#: Hash classes whose counts bound the difference of two sets.
CLASSES = 64


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words that starts at each word."""
    count = max(0, len(words) - size + 1)
    runs = np.full(count, size, np.uint64)
    for i in range(size):
        runs = runs * BASE + words[i : count + i]
    return mix(runs)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles."""
    n = min(size, len(words))
    return np.unique(word_runs(words, n)) if n else np.zeros(0, np.uint64)


def cell_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(40)).astype(np.int64) % CELLS


def cell_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of the corpus fall into each cell; each task adds up its own before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            # The few runs that cross from one text into the next do no harm to an order.
            total += np.bincount(cell_of(word_runs(word_hashes(batch.column(0))[0], size)), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(used), "n": pa.array(total[used])})

    counts = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CELLS, np.int64)
    total[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    return total


def index_entries(grams: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What a document is indexed by: single rare shingles, and pairs of frequent ones; ``grams`` are in the global order."""
    n = len(grams)
    need = n + (-percent * n // 100) + 1
    rare, frequent = grams[~common], grams[common]
    if len(rare) >= need:
        return rare[:need], np.zeros(0, np.uint64)
    pairs = []
    # A partner may be larger by 100 / percent: parts are sized for the larger of the two.
    for level in {n.bit_length(), (100 * n // percent).bit_length()}:
        parts = max(1, (100 - percent) * (1 << level) // 300)
        part = (frequent >> np.uint64(20)) % np.uint64(parts)
        repeats = np.ones(len(frequent), np.int64)
        repeats[np.unique(part, return_index=True)[1]] = 0
        last = int(np.searchsorted(np.cumsum(repeats), need - len(rare))) + 1
        order = np.argsort(part[:last], kind="stable")
        token, part = frequent[:last][order], part[:last][order]
        for step in range(1, last):
            same = part[step:] == part[:-step]
            if not same.any():
                break
            pairs.append(mix(token[:-step][same] * BASE + token[step:][same] + np.uint64(level)))
    return rare, np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)


def shingle_table(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """One row per document: number of shingles, a 128-bit key of the set, class counts and index entries."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    full = np.quantile(counts[counts > 0], 1 - FREQUENT_SHARE) if counts.any() else 0
    schema = "doc_id long, n_shingles long, key binary, rare int, classes array<int>, singles array<long>, pairs array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            for low in range(0, len(batch), 1000):
                rows = []
                for a, b in zip(bounds[low : low + 1000], bounds[low + 1 : low + 1001]):
                    grams = shingle_set(words[a:b], size)
                    often = shared.value[cell_of(grams)]
                    order = np.argsort(often, kind="stable")
                    common = often[order] > full
                    singles, pairs = index_entries(grams[order], common, percent) if len(grams) else (grams, grams)
                    classes = np.bincount((grams % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
                    key = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                    rows.append((len(grams), key, int((~common).sum()), classes.astype(np.int32), singles.view(np.int64), pairs.view(np.int64)))
                n, key, rare, classes, singles, pairs = zip(*rows)
                types = (pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
                columns = [pa.array(c, t) for c, t in zip((n, key, rare, classes, singles, pairs), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, 1000), *columns], names=[f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_arrays(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, grams``: the sets of shingles themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            for low in range(0, len(batch), 1000):
                sets = [shingle_set(words[a:b], size).view(np.int64) for a, b in zip(bounds[low : low + 1000], bounds[low + 1 : low + 1001])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, 1000), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, grams array<long>")


def least_overlap(n: Column, m: Column, percent: int) -> Column:
    """The smallest intersection with which sets of these sizes link."""
    return F.ceil((n + m) * percent / (100 + percent))


def may_link(percent: int) -> Column:
    """Whether two entries (a: ``n, rare``; b: ``n2, rare2``) of one key can belong to a link.

    If a link has no common rare shingle, all rare ones of both documents are among
    those that the other misses.  Links with one are found under that shingle.
    """
    overlap = least_overlap(F.col("n"), F.col("n2"), percent)
    missing = F.when(F.col("paired"), F.greatest(F.col("rare") - F.col("n"), F.col("rare2") - F.col("n2")) + overlap <= 0).otherwise(True)
    return (F.least("n", "n2") >= overlap) & missing


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that link."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    counts = sets.select("doc_id", "n_shingles", "classes")
    both = pairs.join(counts.toDF("a", "n", "c"), "a").join(counts.toDF("b", "m", "d"), "b")
    apart = F.aggregate(F.zip_with("c", "d", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    # n + m = difference + 2 * intersection
    near = materialize(both.where(apart <= F.col("n") + F.col("m") - 2 * least_overlap(F.col("n"), F.col("m"), percent)).select("a", "b", "n", "m"))
    wanted = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    grams = materialize(shingle_arrays(docs.join(small_side(materialize(wanted)), "doc_id", "left_semi"), size))
    both = near.join(grams.toDF("a", "x"), "a").join(grams.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return materialize(both.where(common * 100 >= percent * (F.col("n") + F.col("m") - common)).select("a", "b"))


def in_components(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with ``c`` and ``p``, the components that the links give to each."""
    component = connected_components(links)
    of = lambda name, out: component.select(F.col("node").alias(name), F.col("component").alias(out))
    placed = pairs.join(of("a", "_c"), "a", "left").join(of("b", "_p"), "b", "left")
    return placed.withColumns({"c": F.coalesce("_c", "a"), "p": F.coalesce("_p", "b")}).drop("_c", "_p")


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest id that links lead to."""
    docs = docs.select("doc_id", "text")
    sets = materialize(shingle_table(docs, size, percent, cell_counts(docs, size)))
    classes = sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    firsts = sets.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    entries = firsts.select(
        F.col("doc_id").alias("a"), F.col("n_shingles").cast("int").alias("n"), "rare",
        F.explode(F.concat(F.transform("singles", lambda s: F.struct(s.alias("entry"), F.lit(False).alias("paired"))),
                           F.transform("pairs", lambda s: F.struct(s.alias("entry"), F.lit(True).alias("paired"))))).alias("e"),
    ).select("a", "n", "rare", "e.entry", "e.paired")
    entry = Window.partitionBy("entry", "paired")
    shared = entries.withColumns({"p": F.min(F.struct("rare", "a", "n")).over(entry), "_high": F.max("a").over(entry), "_low": F.min("a").over(entry)})
    shared = materialize(shared.where("_low <> _high").select("entry", "paired", "a", "n", "rare", F.col("p.a").alias("b"), F.col("p.n").alias("n2"), F.col("p.rare").alias("rare2")))

    with_pivot = shared.where("a <> b").where(may_link(percent))
    typical = with_pivot.groupBy("a").agg(F.min(F.struct("rare2", "b")).alias("p")).select("a", "p.b")
    links = verified(typical, sets, docs, size, percent)
    others = in_components(with_pivot.select("a", "b").distinct(), links).where("c <> p").select("a", "b")
    links = links.unionByName(verified(others, sets, docs, size, percent))

    placed = materialize(in_components(shared, links))
    apart = placed.where("c <> p").drop("b", "p", "n2", "rare2")
    rest = placed.where("a <> b").select("entry", "paired", F.col("a").alias("b"), F.col("n").alias("n2"), F.col("rare").alias("rare2"), F.col("c").alias("c2"))
    # Of two documents apart from the pivot's component, one order is enough.
    more = apart.join(rest, ["entry", "paired"]).where("c <> c2").where(may_link(percent)).select("a", "b").distinct()
    links = links.unionByName(verified(materialize(more), sets, docs, size, percent))

    component = connected_components(links).toDF("first", "_c")
    lead = classes.join(component, "first", "left").select("key", F.coalesce("_c", "first").alias("lead"))
    return sets.where("n_shingles > 0").join(lead, "key").select("doc_id", "n_shingles", F.col("lead").alias("component_id")).unionByName(
        sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def linked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_components(read_corpus(spark, data_dir), size=3, percent=90)

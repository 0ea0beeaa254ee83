"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

Every vector gets a long string of bits per tree, one for each random hyperplane's side
it lies on.  A tree is the sorted array of these strings, in which the vectors that
share a prefix stand next to each other.  A query descends in every tree to its longest
matching prefix; then all trees ascend together, one bit at a time, until the
vectors below the matched prefixes are enough candidates.  Those are compared exactly.

The indexed vectors are dealt into blocks of bounded size by a hash of their values.  Every
block holds a forest of its own and answers all queries, so no task holds more than one
block and no hot direction fills a task.  Equal vectors are indexed once, with as many
of their smallest ids as an answer can hold.

``share`` is the part of a block that a query looks at.  Vectors with near neighbours need
little; for directions spread evenly over 64 dimensions, where the nearest are hardly nearer
than the rest, a recall of 0.9 takes about half.

Vectors that are null, zero, empty or hold null or non-finite components take no part, neither
as queries nor as answers.  Fewer candidates than asked for give all of them.  Equal scores go to
the smaller id.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus
from comanda.session import materialize

TREES, BITS = 16, 32
#: Most vectors of a block, and most queries that meet it in one task, on average.
BLOCK_ROWS, QUERY_ROWS = 8192, 8192


class Forest:
    """Sorted arrays of hash strings over one block of vectors of unit length."""

    def __init__(self, units: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 7):
        self.units, self.trees, self.bits = units, trees, bits
        self.planes = np.random.RandomState(seed).standard_normal((units.shape[1], trees * bits))
        strings = self.strings(units)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, units: np.ndarray) -> np.ndarray:
        """One integer per vector and tree, whose leading bits are the prefix."""
        sides = (units @ self.planes > 0).reshape(len(units), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the positions found once at least ``wanted`` (or all) vectors are."""
        strings = self.strings(queries)
        spans = np.empty((self.bits + 1, 2, len(queries), self.trees), np.int64)
        for length in range(self.bits + 1):
            below = self.bits - length
            low = (strings >> below) << below
            for tree in range(self.trees):
                spans[length, 0, :, tree] = np.searchsorted(self.sorted[:, tree], low[:, tree])
                spans[length, 1, :, tree] = np.searchsorted(self.sorted[:, tree], low[:, tree] + (1 << below))
        wanted = min(wanted, len(self.units))
        # Shorter prefixes cannot have found enough before their spans add up to it.
        enough = (spans[:, 1] - spans[:, 0]).sum(axis=2) >= wanted
        for q in range(len(queries)):
            length = int(np.flatnonzero(enough[:, q])[-1])
            while True:
                found = np.zeros(len(self.units), bool)
                for tree, (a, b) in enumerate(zip(*spans[length, :, q])):
                    found[self.order[a:b, tree]] = True
                if found.sum() >= wanted:
                    break
                length -= 1
            yield np.flatnonzero(found)


def usable(vector: str) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.75) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of all other vectors for each query row."""
    vectors = vectors.select("vec_id", "embedding").where(usable("embedding"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = materialize(
        vectors.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    queries = materialize(vectors.where(is_query))
    blocks, groups = -(-distinct.count() // BLOCK_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("embedding"), F.lit(n)).cast("int")
    index = distinct.select(dealt(blocks).alias("block"), every(groups).alias("group"), "embedding", "ids")
    asked = queries.select(every(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), "vec_id", "embedding")

    def answer(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(own) and len(asking):
            points, ids = np.array(own["embedding"].tolist(), float), own["ids"].tolist()
            lengths, wanted = np.linalg.norm(points, axis=1), int(np.ceil(share * len(own))) + k
            targets = np.array(asking["embedding"].tolist(), float)
            sizes = np.linalg.norm(targets, axis=1)
            found = Forest(points / lengths[:, None]).candidates(targets / sizes[:, None], wanted)
            for query, target, size, at in zip(asking["vec_id"], targets, sizes, found):
                scores = points[at] @ target / (lengths[at] * size)
                # k + 1 vectors, as the query may be one itself, and all that tie with the last.
                least = np.partition(scores, -k - 1)[-k - 1] if len(at) > k + 1 else -np.inf
                near = [(-s, i) for a, s in zip(at[scores >= least], scores[scores >= least]) for i in ids[a] if i != query]
                rows += [(query, i, -s) for s, i in sorted(near)[:k]]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = index.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return nearest(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)

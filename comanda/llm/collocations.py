"""Collocations of two and three words in each language, mined shard by shard.

Texts are lower-cased (A-Z), split into pieces at points and line breaks, and pieces into words at spaces and tabs.
A phrase never crosses pieces.  It is frequent if it occurs ``SUPPORT`` times in a language.

1. *Local mining.*  The input's partitions are dealt into ``SHARDS`` shards.  Each shard is mined completely, for phrases that occur
   ``SUPPORT / SHARDS`` times in it, rounded up: a frequent phrase reaches that in one shard at least.  One and two words come first;
   three words count only where both pairs in them were found.  Here phrases are told apart by ``KEY_BITS`` bits of their hash.
2. *Union.*  What any shard finds, and all shards together hold ``SUPPORT`` times, is marked in a bit table of fixed size.
3. *Global counts.*  Only occurrences that the table lets pass are counted, by language and words, over all shards.  These counts
   are exact; a phrase that passes by chance is dropped here if it is rare.

Phrases combine in each task before the shuffle, so very frequent ones cost no more than others.  The bit table bounds what
tasks share.  In a corpus whose phrases fill it, more rare phrases are counted, with equal results.

A frequent phrase with ``a`` occurrences that falls into parts with ``l`` and ``r`` occurrences scores ``a * a / (l * r)`` in millionths,
rounded down, at its weakest cut.  Two words are left out if a frequent phrase of three holds them and occurs half as often.

Null text counts as empty, a null language as ``und``.  Rows that repeat an id all count.  An empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus
from comanda.llm.shingles import BASE, mix, span_hashes, text_buffer, text_slices, word_spans
from comanda.session import materialize

SUPPORT, SHARDS = 10, 2
#: The table that phrases found in any shard are marked in has 2 to the power of this many bits, 16 MB; each phrase sets two.
TABLE_POWER = 27
#: Bits of a phrase's hash that are shuffled, and where in them its two bits of the table are read.  Phrases that fall
#: together count as one here, which marks some in vain but misses none.
KEY_BITS, SHIFTS = 40, (0, 13)
#: Bytes of text searched together.
TEXT_AT_ONCE = 2 << 20
#: Phrases listed for each language.
LISTED = 2000

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[ord(" "), ord("\t")]] = True
_LOWER = bytes(range(256)).lower()


class Phrases:
    """The words of some texts and the phrases that start at each, as hashes that include the language."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        self.data, bounds = text_buffer(texts)
        self.starts, self.ends = word_spans(self.data, bounds, _BETWEEN)
        self.words = span_hashes(self.data, self.starts, self.ends)
        coded = pc.fill_null(languages, "und").dictionary_encode()
        self.names = coded.dictionary.to_pylist()
        salts = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in self.names], np.uint64)
        text_of = np.searchsorted(bounds, self.starts, "right") - 1
        self.language = coded.indices.to_numpy(zero_copy_only=False)[text_of]
        self.salt = salts[self.language]
        # Equal for words of one piece.
        breaks = np.cumsum(_BREAK[self.data])
        self.piece = (breaks[self.starts] if len(self.starts) else self.starts) + text_of

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase with so many words."""
        count = max(0, len(self.words) - size + 1)
        runs = self.salt[:count] + np.uint64(size)
        for i in range(size):
            runs = runs * BASE + self.words[i : count + i]
        at = np.flatnonzero(self.piece[:count] == self.piece[size - 1 : count + size - 1])
        return at, mix(runs[at])

    def possible(self, size: int, table: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of whose parts with one word less both are marked."""
        at, key = self.of_size(size)
        if table is None or size == 1:
            return at, key
        part_at, part = self.of_size(size - 1)
        good = np.zeros(len(self.words) + 1, bool)
        good[part_at] = marked(table, part)
        both = good[at] & good[at + 1]
        return at[both], key[both]

    def text(self, first: int, size: int) -> bytes:
        return b" ".join(self.data[self.starts[first] : self.ends[first + size - 1]].tobytes().translate(_LOWER).split())


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set."""
    found = np.ones(len(keys), bool)
    for shift in SHIFTS:
        bit = (keys >> np.uint64(shift)) & np.uint64((1 << TABLE_POWER) - 1)
        found &= (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return found


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table in which the hashes ``key`` are marked; its rows combine on the executors."""
    bits = F.array(*[F.shiftright("key", shift).bitwiseAND((1 << TABLE_POWER) - 1) for shift in SHIFTS])
    cells = keys.select(F.explode(bits).alias("bit")).select(F.shiftright("bit", 6).alias("cell"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bits"))
    found = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros((1 << TABLE_POWER) // 64, np.uint64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def locally_frequent(docs: DataFrame, sizes: tuple[int, ...], support: int, table: np.ndarray | None = None) -> np.ndarray:
    """The table, with the phrases of these sizes that any shard, and all together, hold often enough."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    least = -(-support // SHARDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for batch in batches:
            for part in text_slices(batch, 0, TEXT_AT_ONCE):
                phrases = Phrases(part.column(0), part.column(1))
                for size in sizes:
                    keys = phrases.possible(size, shared.value)[1] & np.uint64((1 << KEY_BITS) - 1)
                    keys, n = np.unique(keys, return_counts=True)
                    columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(n), shard, np.int32)), pa.array(n.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "shard", "n"])

    found = docs.select("text", "lang").mapInArrow(run, "key long, shard int, n long")
    by_shard = [F.coalesce(F.sum(F.when(F.col("shard") == i, F.col("n"))), F.lit(0)) for i in range(SHARDS)]
    counts = found.groupBy("key").agg(F.array(*by_shard).alias("n"))
    found = bit_table(counts.where(F.array_max("n") >= least).where(F.aggregate("n", F.lit(0).cast("long"), lambda total, n: total + n) >= support))
    shared.unpersist()
    return found if table is None else table | found


def global_counts(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``lang, size, phrase, f``: occurrences of every marked phrase, and of all words together as the phrase of size 0."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0, TEXT_AT_ONCE):
                phrases = Phrases(part.column(0), part.column(1))
                names = pa.array(phrases.names, pa.string())
                totals = np.bincount(phrases.language, minlength=len(names))
                yield _counted(names, 0, pa.array([""] * len(names)), totals)
                for size in (1, 2, 3):
                    at, key = phrases.possible(size, shared.value)
                    good = marked(shared.value, key)
                    at, (_, first, n) = at[good], np.unique(key[good], return_index=True, return_counts=True)
                    texts = pa.array([phrases.text(i, size) for i in at[first].tolist()], pa.binary()).cast(pa.string())
                    yield _counted(names.take(pa.array(phrases.language[at[first]])), size, texts, n)

    counts = docs.select("text", "lang").mapInArrow(run, "lang string, size int, phrase string, f long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f"))


def _counted(languages: pa.Array, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    sizes = pa.array(np.full(len(n), size, np.int32))
    return pa.RecordBatch.from_arrays([languages, sizes, phrases, pa.array(n.astype(np.int64))], names=["lang", "size", "phrase", "f"])


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """``lang, size, phrase, f`` for every phrase of one to three words with ``f >= support``, and the words of each language as size 0."""
    table = locally_frequent(docs, (1, 2), support)
    table = locally_frequent(docs, (3,), support, table)
    return global_counts(docs, table).where((F.col("size") == 0) | (F.col("f") >= support))


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, score`` for every phrase of two or three words, cut where it scores lowest, then first."""
    parts = phrases.where("size > 0").select("lang", "phrase", "f")
    cuts = phrases.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    wide = lambda name: F.col(name).cast("decimal(16,0)")
    cuts = cuts.withColumns({"squared": wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), "product": wide("l") * wide("r")})
    scored = cuts.withColumn("score", F.expr("squared div product"))
    lowest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, support: int = SUPPORT, listed: int = LISTED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``listed`` strongest collocations of each language; ``n`` counts its words."""
    phrases = materialize(frequent_phrases(docs, support))
    pairs = F.expr("array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))")
    around = phrases.where("size = 3").select("lang", F.explode(pairs).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = weakest_cuts(phrases).join(around, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(strongest).cast("long")).where(F.col("rank") <= listed)
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of two and three words in each language of the corpus."""
    return collocations(read_corpus(spark, data_dir))

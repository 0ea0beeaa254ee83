"""Every run of periodically repeated words in whole texts, by string synchronising sets.

Words are stretches of characters other than ASCII white space.  A run has a smallest period
``q`` (words ``q`` apart are identical), spans at least ``max(LEAST, REPEATS * q)`` words, and no neighbouring
word extends it.  All texts of a slice are searched together, with a word of its own kind between them.

*Small periods*, below ``FIRST_SCALE``, are found by holding the words against themselves, shifted by the period.

*Larger periods* are found scale by scale, ``t = 8, 16, 32, ...`` words, for periods from ``t`` to ``2 t - 1``:

1. A place is in the synchronising set if, of the hashes of the ``t`` words from each of the next ``t + 1`` places,
   the smallest stands first or last.  That depends on the next ``2 t`` words only, so equal contexts are
   selected alike, and every ``t`` places in a row hold a selected one.
2. In highly periodic regions most places would tie.  So places whose ``t`` words have a period of at most ``t / 4`` are
   left out; those regions lie in runs that the smaller scales have found already.
3. Neighbouring places of the set with equal contexts propose their distance as a period.  Proposals that overlap
   are joined, and extended word by word at both ends.

Nothing is missed: a run with period ``q >= t`` and four periods or more has in each ``t`` places one of the set, the
next place with an equal context is ``q`` further, and both contexts lie within the run.  Work grows with the length times
its logarithm, and texts too short for a scale drop out.

Words are compared by 64-bit hashes.  Null text counts as empty and has no runs.  Rows that repeat an id each get their own
answer.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.shingles import BASE, EXACT_CODE, mix, span_hashes, text_buffer, text_slices, word_spans

REPEATS, LEAST = 4, 6
FIRST_SCALE = 8
_LEFT_OUT = np.uint64(2**64 - 1)


def _stretches(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of every stretch of consecutive numbers in ascending ones."""
    breaks = np.flatnonzero(np.diff(at) != 1)
    return at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)] + 1


class Runs:
    """Runs found so far, in words of the whole slice; of equal stretches the smallest period stands."""

    def __init__(self):
        self.period: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST, REPEATS * period):
            self.period.setdefault((start, end), period)


def find_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, ascending; ``first`` says where each text's words start, with the end last."""
    sizes = np.diff(first)
    # Between texts stands a word that equals no other.
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    at = np.arange(len(text))
    line = mix(at.astype(np.uint64) + np.uint64(1 << 63))
    inner = np.ones(len(line), bool)
    inner[first[1:] + np.arange(len(sizes))] = False
    line[inner] = words
    found = Runs()
    for q in range(1, FIRST_SCALE):
        same = np.flatnonzero(line[q:] == line[:-q])
        if len(same):
            for start, end in zip(*_stretches(same)):
                found.add(int(start), int(end) + q, q)

    # ``hashes`` cover ``scale`` words from each place of the texts that are long enough.
    scale, hashes = 1, line
    while len(hashes) > scale:
        if scale >= FIRST_SCALE:
            long_enough = sizes[text] >= REPEATS * scale
            if not long_enough.all():
                hashes, line, at, text = (x[long_enough[: len(x)]] for x in (hashes, line, at, text))
            if len(hashes) <= scale:
                break
        double = mix(hashes[:-scale] * BASE + hashes[scale:])
        if scale >= FIRST_SCALE:
            _search(found, line, at, hashes, double, scale)
        scale, hashes = 2 * scale, double
    # A separator stands before the words of each text but the first.
    rows = sorted((start, end - start, q) for (start, end), q in found.period.items())
    shift = np.searchsorted(first[1:] + np.arange(len(sizes)), [r[0] for r in rows]) if rows else []
    return [(start - int(s), length, q) for (start, length, q), s in zip(rows, shift)]


def synchronising_set(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Places where the smallest hash of the next ``scale + 1`` ones stands first or last."""
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((least == hashes[: len(least)]) | (least == hashes[scale:])) & (least != _LEFT_OUT))


def _search(found: Runs, line: np.ndarray, at: np.ndarray, hashes: np.ndarray, contexts: np.ndarray, scale: int) -> None:
    """Add the runs with periods from ``scale`` to twice that, exclusive."""
    hashes = hashes.copy()
    for (start, end), q in found.period.items():
        if REPEATS * q <= scale <= end - start:
            low = int(np.searchsorted(at, start))
            if low < len(at) and at[low] == start:
                hashes[low : low + end - start - scale + 1] = _LEFT_OUT
    chosen = synchronising_set(hashes, scale)
    chosen = chosen[chosen < len(contexts)]
    order = chosen[np.argsort(contexts[chosen], kind="stable")]
    here, there = order[:-1], order[1:]
    period = there - here
    paired = (contexts[here] == contexts[there]) & (period >= scale) & (period < 2 * scale)
    here, period = here[paired], period[paired]
    if not len(here):
        return
    order = np.lexsort((here, period))
    here, period = here[order], period[order]
    joined = (np.diff(period) == 0) & (np.diff(here) <= 2 * scale)
    starts = np.flatnonzero(np.append(True, ~joined))
    low, high, period = here[starts], here[np.append(starts[1:] - 1, len(here) - 1)] + 2 * scale, period[starts]
    # Each end of a run lies less than ``scale`` words beyond the outermost contexts.
    hopeful = high - low + 2 * scale >= (REPEATS - 1) * period
    for a, b, q in zip(low[hopeful].tolist(), high[hopeful].tolist(), period[hopeful].tolist()):
        a, b = _extended(line, a, b, q)
        if b - a >= (REPEATS - 1) * q and (line[a:b] == line[a + q : b + q]).all():
            found.add(int(at[a]), int(at[a]) + b - a + q, q)


def _extended(line: np.ndarray, a: int, b: int, q: int) -> tuple[int, int]:
    """The widest stretch around ``a`` to ``b`` whose words equal those ``q`` further."""
    step = 64
    while a > 0:
        low = max(0, a - step)
        differs = np.flatnonzero(line[low:a] != line[low + q : a + q])
        if len(differs):
            a = low + int(differs[-1]) + 1
            break
        a, step = low, 2 * step
    step = 64
    while b < len(line) - q:
        high = min(len(line) - q, b + step)
        differs = np.flatnonzero(line[b:high] != line[b + q : high + q])
        if len(differs):
            b += int(differs[0])
            break
        b, step = high, 2 * step
    return a, b


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, q in runs:
        kept[start + q : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` by start and period, and the ``collapsed`` text that keeps one period of each."""
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    of_run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                data, bounds = text_buffer(part.column(1))
                starts, ends = word_spans(data, bounds)
                first = np.searchsorted(starts, bounds)
                found = find_runs(span_hashes(data, starts, ends, EXACT_CODE), first)
                limits = np.searchsorted([r[0] for r in found], first) if found else np.zeros(len(first), np.int64)
                raw, rest = data.tobytes(), []
                for i in range(len(part)):
                    # Python splits bytes at ASCII white space.
                    words = raw[bounds[i] : bounds[i + 1]].split()
                    own = [(start - first[i], length, q) for start, length, q in found[limits[i] : limits[i + 1]]]
                    rest.append(collapsed(words, own) if own else b" ".join(words))
                columns = np.array(found, np.int64).reshape(-1, 3).T
                columns = [columns[0] - np.repeat(first[:-1], np.diff(limits)), *columns[1:]]
                runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(of_run))
                runs = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), runs)
                yield pa.RecordBatch.from_arrays([part.column(0), runs, pa.array(rest, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (then the first, then the shortest period), and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.s").alias("start"),
        (-F.col("best.l")).alias("length"),
        F.col("best.p").alias("period"),
        F.floor(F.expr("-1000 * best.l div best.p")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

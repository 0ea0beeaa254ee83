"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is the make-up of its characters and words and that
of the lines before and after it; transition weights tie neighbouring lines together.  The
forward-backward algorithm gives each line's probability of being good, and their mean,
weighted by length, is the document's quality, which a logistic curve turns into the
probability of a good label.

Only documents carry labels, so all lines of a training document take its label.  The model is
fitted on at most ``TRAIN_DOCS`` labelled documents (those with the smallest hashes of their
ids), of which only line features leave the executors.  Everything else covers all rows.

Null text counts as empty; an empty text is one empty line and gets a score like any other.
Labels that are null, or whose document is missing, are not used.  Labels of one kind only, or
none, give every document that kind's share (0.5 for none).  Copies get equal scores.  An empty
table gives an empty result; columns other than the id and the text are never inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus
from comanda.llm.shingles import located_words, text_buffer

TRAIN_DOCS = 8000
#: Documents whose lines are scored together.
DOCS_AT_ONCE = 500

_KINDS = ("upper", "digit", "point", "symbol", "space")
_KIND = np.full(256, -1, np.int8)
_KIND[ord("A") : ord("Z") + 1] = 0
_KIND[ord("0") : ord("9") + 1] = 1
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 3
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 4


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths in bytes, and where each text's lines start."""
    data, bounds = text_buffer(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    ends = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    length, kind = ends - starts, _KIND[data]

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return sums[ends] - sums[starts]

    space = kind == 4
    after = np.concatenate([space[1:], [True]])[: len(data)]
    before = np.concatenate([[True], space[:-1]])[: len(data)]
    words = np.maximum(1, count(~space & before))
    own = [count(kind == k) / np.maximum(1, length) for k in range(len(_KINDS))]
    own += [count(~space & before & after) / words, count((kind == 3) & after) / words, np.log1p(length / words), np.log1p(words)]
    hashes, at = located_words(data, bounds)
    again = np.zeros(len(data), bool)
    again[at[1:]] = hashes[1:] == hashes[:-1]
    own = np.stack([*own, count(again) / words], axis=1)
    last = np.zeros(len(length), bool)
    last[first[1:] - 1] = True
    opening = np.zeros(len(length), bool)
    opening[first[:-1]] = True
    previous, following = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    previous[opening], following[last] = own[opening], own[last]
    return np.column_stack([own, previous, following, opening, last]).astype(np.float32), length, first


def forward_backward(emit: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Each line's probability of being good, expected moves between states, and the log of the partition sums.

    ``emit`` is a line's weight for good against bad; ``moves[i, j]`` the weight of
    state ``j`` after ``i``.  Chains advance together, the longest first.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, live = first[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    node = np.stack([np.zeros(len(emit)), emit], axis=1)
    ahead, behind = node.copy(), np.zeros((len(emit), 2))
    for t in range(1, len(live)):
        at = start[: live[t]] + t
        step = ahead[at - 1][:, :, None] + moves
        ahead[at] += np.logaddexp(step[:, 0], step[:, 1])
    for t in range(len(live) - 1, 0, -1):
        at = start[: live[t]] + t
        step = moves + (node[at] + behind[at])[:, None, :]
        behind[at - 1] = np.logaddexp(step[:, :, 0], step[:, :, 1])
    total = np.logaddexp(*ahead[first[1:] - 1].T)
    both = ahead + behind
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(emit), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + moves + (node[at] + behind[at])[:, None, :] - np.repeat(total, sizes - 1)[:, None, None]
    return good, np.exp(pairs).sum(axis=0), float(total.sum())


@dataclass
class LineModel:
    """Weights of the field, and the logistic curve from mean line quality to a document's score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float]

    def quality(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean probability of good lines for each text, weighted by length."""
        emit = np.column_stack([(features - self.centre) / self.scale, np.ones(len(features))]) @ self.weights
        good, weight = forward_backward(emit, first, self.moves)[0], length + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        slope, shift = self.curve
        return 1 / (1 + np.exp(-slope * self.quality(*line_features(texts)) - shift))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Maximise a concave function by Adam steps."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-9)
    return x


def fit(features: np.ndarray, length: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 150) -> LineModel:
    """Fit the field on whole texts with one label each, both kinds weighted alike, then the curve."""
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        width = features.shape[1] if features.ndim == 2 else 1
        odds = np.log((share + 1e-3) / (1 - share + 1e-3))
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)), (0.0, float(odds)))
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x, sizes = np.column_stack([(features - centre) / scale, np.ones(len(features))]), np.diff(first)
    of_line, n = np.repeat(labels, sizes), x.shape[1]
    seen = np.diag([(sizes - 1)[labels == 0].sum(), (sizes - 1)[labels == 1].sum()])

    def gradient(w: np.ndarray) -> np.ndarray:
        good, moves, _ = forward_backward(x @ w[:n], first, w[n:].reshape(2, 2))
        return np.concatenate([x.T @ (of_line - good), (seen - moves).ravel()]) / len(x) - 1e-3 * w

    w = _ascend(gradient, np.zeros(n + 4), steps, 0.1)
    model = LineModel(centre, scale, w[:n], w[n:].reshape(2, 2), (1.0, 0.0))
    quality = np.column_stack([model.quality(features, length, first), np.ones(len(labels))])
    slope = lambda c: quality.T @ (labels - 1 / (1 + np.exp(-quality @ c))) / len(labels) - 1e-4 * c
    model.curve = tuple(float(c) for c in _ascend(slope, np.zeros(2), 1000, 0.1))
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> LineModel:
    """Fit on at most ``limit`` labelled documents; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad)."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(low, DOCS_AT_ONCE)
                features, length, first = line_features(part.column(2))
                rows = [(features[a:b].ravel(), length[a:b]) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([r[0] for r in rows], pa.list_(pa.float32())), pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
                    names=["doc_id", "quality", "features", "length"],
                )

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    got = rows.mapInArrow(run, "doc_id long, quality int, features array<float>, length array<long>").toPandas().sort_values("doc_id")
    if got.empty:
        return fit(np.zeros((0, line_features(pa.array([""]))[0].shape[1])), np.zeros(0), np.zeros(1, int), np.zeros(0))
    length = np.concatenate(got["length"].tolist())
    first = np.concatenate([[0], np.cumsum(got["length"].map(len))])
    return fit(np.concatenate(got["features"].tolist()).reshape(len(length), -1), length, first, got["quality"].to_numpy())


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(low, DOCS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineModel, at_least: float) -> DataFrame:
    """The documents with a score of ``at_least``, with all their columns."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(low, DOCS_AT_ONCE)
                yield part.filter(pa.array(model.score(part.column(text)) >= at_least))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """A quarter of all documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    scores = score_documents(docs, train(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

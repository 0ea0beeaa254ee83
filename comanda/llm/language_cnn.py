"""Language of whole texts from a convolutional network over their bytes.

A text, in lower case and as UTF-8, is cut into windows of ``WINDOW`` bytes.  Each byte becomes a
short vector; filters over two to four neighbouring bytes run along the window, each keeps its
greatest response, and a softmax layer turns these into one value per language.  The values
of a text are the means over its windows, weighted by the bytes they hold, so the whole text counts.
Windows overlap by one byte less than the widest filter: no run of bytes is cut.

The network is trained here, in numpy, on at most about ``TRAIN_DOCS`` documents of each of the
``LANGUAGES`` most frequent languages, drawn by the hash of their ids, and ``TRAIN_WINDOWS`` windows of
each.  Only these windows leave the executors.  Rows that repeat an id are drawn together.

A text that is null or has no letter is ``und`` with score 0.  So is every text when there is nothing to learn
from.  Copies get equal answers.  An empty table gives an empty result; columns other than the id, the
text and, for training, the language are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus
from comanda.llm.shingles import text_buffer, text_slices

WINDOW = 256
WIDTHS, FILTERS, BYTE_SIZE = (2, 3, 4), 16, 8
TRAIN_DOCS, TRAIN_WINDOWS, LANGUAGES = 600, 2, 200
#: Windows that pass through the network together.
WINDOWS_AT_ONCE = 128
UNKNOWN = "und"


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of all texts, the text of each, and the bytes it holds; beyond a text's end stand zeros."""
    data, bounds = text_buffer(pc.utf8_lower(texts))
    step, sizes = WINDOW - max(WIDTHS) + 1, np.diff(bounds)
    counts = np.maximum(1, -(-sizes // step))
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    held = np.minimum(sizes[owner] - offset, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[bounds[:-1][owner] + offset]
    short = np.flatnonzero(held < WINDOW)
    windows[short] *= np.arange(WINDOW) < held[short, None]
    return windows, owner, held


@dataclass
class ByteNetwork:
    languages: list[str]
    #: A vector for each byte value, the filters side by side, and the softmax layer with its constant last.
    vectors: np.ndarray
    filters: np.ndarray
    layer: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.RandomState) -> ByteNetwork:
        reach, n = max(WIDTHS), FILTERS * len(WIDTHS)
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        return cls(languages, draw(256, BYTE_SIZE) * 0.5, draw(reach * BYTE_SIZE, n) * 0.3 * cls.open_weights(), draw(n + 1, len(languages)) * 0.1)

    @staticmethod
    def open_weights() -> np.ndarray:
        """One where a filter sees a byte, zero beyond its width."""
        place = np.repeat(np.arange(max(WIDTHS)), BYTE_SIZE)
        return (place[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)

    def surroundings(self, windows: np.ndarray) -> np.ndarray:
        """For each place of each window the vectors of the bytes that the widest filter sees there."""
        flat = self.vectors[windows].reshape(len(windows), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, max(WIDTHS) * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter's greatest response in each window, and a constant one."""
        seen = self.surroundings(windows)
        found = (seen.reshape(-1, seen.shape[2]) @ self.filters).reshape(len(windows), seen.shape[1], -1)
        return np.column_stack([np.tanh(found.max(axis=1)), np.ones(len(windows), np.float32)])

    def values(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.responses(windows[i : i + WINDOWS_AT_ONCE]) @ self.layer for i in range(0, len(windows), WINDOWS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text, by number, and its probability."""
        windows, owner, held = byte_windows(texts)
        weight, total = held + 1.0, np.zeros((len(texts), len(self.languages)))
        np.add.at(total, owner, self.values(windows) * weight[:, None])
        chance = softmax(total / np.bincount(owner, weight, len(texts))[:, None])
        return chance.argmax(axis=1), chance.max(axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log loss for the byte vectors, the filters and the softmax layer."""
    seen = net.surroundings(windows)
    found = seen.reshape(-1, seen.shape[2]) @ net.filters
    found = found.reshape(len(windows), seen.shape[1], -1)
    best = found.argmax(axis=1)
    top = np.tanh(np.take_along_axis(found, best[:, None], axis=1)[:, 0])
    out = np.column_stack([top, np.ones(len(windows), np.float32)])
    error = softmax(out @ net.layer)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ net.layer[:-1].T) * (1 - top * top)
    # Only the place of the greatest response passes a slope on.
    winner = seen[np.arange(len(windows))[:, None], best]
    filters = np.einsum("bf,bfk->kf", back, winner) * net.open_weights()
    places = best[:, :, None] + np.arange(max(WIDTHS))
    which = windows[np.arange(len(windows))[:, None, None], places].ravel()
    pull = (back[:, :, None] * net.filters.T).reshape(-1, BYTE_SIZE)
    vectors = np.stack([np.bincount(which, pull[:, i], 256) for i in range(BYTE_SIZE)], axis=1)
    return [vectors, filters, out.T @ error]


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, size: int = 32) -> ByteNetwork:
    """Train by Adam; half of the windows are cut short at random, so that short texts are learnt as well."""
    rng = np.random.RandomState(7)
    net = ByteNetwork.fresh(languages, rng)
    weights = [net.vectors, net.filters, net.layer]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for low in range(0, len(order), size):
            some = order[low : low + size]
            cut = np.where(rng.rand(len(some)) < 0.5, WINDOW, rng.randint(12, WINDOW, len(some)))
            step += 1
            rate = 0.01 * (1 - 0.9 * epoch / epochs)
            for w, g, m, v in zip(weights, gradients(net, windows[some] * (np.arange(WINDOW) < cut[:, None]), labels[some]), mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def train(docs: DataFrame) -> ByteNetwork | None:
    """A network from documents with ``doc_id, text, lang``; none if no document has a language and a text."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    found = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    shares = F.broadcast(found.select("lang", (F.lit(TRAIN_DOCS) / F.col("count")).alias("share")))
    drawn = known.join(shares, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                windows, owner, _ = byte_windows(part.column(1))
                first = np.searchsorted(owner, np.arange(len(part)))
                counts = np.bincount(owner, minlength=len(part))
                # Evenly over the text.
                at = np.unique(np.concatenate([first + counts * i // TRAIN_WINDOWS for i in range(TRAIN_WINDOWS)]))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner[at])), pa.array([w.tobytes() for w in windows[at]], pa.binary())], names=["lang", "bytes"])

    rows = drawn.select("lang", "text").mapInArrow(run, "lang string, bytes binary").toArrow()
    if not len(rows):
        return None
    windows = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    languages, labels = np.unique(np.array(rows["lang"].to_pylist(), object), return_inverse=True)
    return fit(windows, labels, languages.tolist())


def predict(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = part.column(1)
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
                if net:
                    best, score = net.classify(texts)
                    names = pa.array(net.languages, pa.string()).take(pa.array(best))
                    names, score = pc.if_else(lettered, names, UNKNOWN), pc.if_else(lettered, pa.array(score.astype(float)), 0.0)
                else:
                    names, score = pa.array([UNKNOWN] * len(part)), pa.array(np.zeros(len(part)))
                yield pa.RecordBatch.from_arrays([part.column(0), names, score], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A third of all documents, by their id, that no network learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those that name theirs."""
    docs = read_corpus(spark, data_dir)
    return predict(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

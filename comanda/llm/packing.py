"""Packing tokenized examples into training sequences under several limits at once.

A sequence may hold so many tokens, segments and tokens that bear loss.  Each
piece of an example has a demand for all three, and goes to the open sequence
with the largest dot product of its demand and the room left (both as shares of
the limits, and the room brought to unit length, so that full sequences are not
passed over), as vector bin packing does.  When a piece fits nowhere and no more
sequences may be opened, the fullest one is topped up with the start of the
piece and closed, so closed sequences carry almost no padding.

Every task packs the documents that it reads: nothing is shuffled, a fixed number
of sequences is open at a time, and a lost task repeats with the same result.  The
sequences still open at a task's end are joined, cut into full ones, and the rest
is cut into lengths that are powers of two, which need no padding.

A null text is an empty example (only its end id); an empty table gives no
sequences.  Repeated ids are packed as separate examples.  Other columns of the
input are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus, text_or_empty, tokenizer_file
from comanda.llm.encoding import unit_encoder

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Ids ``start`` to ``start + length`` of an example; those from ``loss_from`` on bear loss."""

    doc_id: int
    ids: memoryview
    start: int
    length: int
    loss_from: int
    doc_tokens: int

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.loss_from))

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids, and the rest."""
        head = Piece(self.doc_id, self.ids[: 4 * n], self.start, n, self.loss_from, self.doc_tokens)
        return head, Piece(self.doc_id, self.ids[4 * n :], self.start + n, self.length - n, self.loss_from, self.doc_tokens)

    def within_loss(self, room: int) -> int:
        """How many ids from the start bear at most ``room`` loss."""
        return min(self.length, max(0, self.loss_from - self.start) + room)


class Packer:
    """Places pieces in open sequences; ``take`` and ``finish`` give the sequences that are done."""

    def __init__(self, limits: Limits, max_open: int = 64):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.room = np.zeros((max_open, 3))
        self.open: list[list[Piece]] = []

    def take(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length:
            whole = min(int(self.limits[0]), piece.within_loss(int(self.limits[2])))
            if piece.length >= whole == self.limits[0]:
                full, piece = piece.cut(whole)
                yield [full]
                continue
            if piece.length > whole:
                part, piece = piece.cut(whole)
                yield from self._place(part)
                continue
            yield from self._place(piece)
            return

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length:
            n, demand = len(self.open), np.array([piece.length, 1, piece.loss], dtype=float)
            room = self.room[:n]
            fits = (room >= demand).all(axis=1)
            if fits.any():
                score = (room / self.limits) @ (demand / self.limits)
                best = int(np.argmax(np.where(fits, score / np.linalg.norm(room / self.limits + 1e-9, axis=1), -1)))
                self.open[best].append(piece)
                self.room[best] -= demand
                if (self.room[best] <= 0).any():
                    yield self._close(best)
                return
            if n < len(self.room):
                self.open.append([piece])
                self.room[n] = self.limits - demand
                return
            best = int(np.argmin(room[:, 0]))
            fill = min(int(room[best, 0]), piece.within_loss(int(room[best, 2])))
            if fill:
                head, piece = piece.cut(fill)
                self.open[best].append(head)
            yield self._close(best)

    def _close(self, at: int) -> list[Piece]:
        last = len(self.open) - 1
        done, self.open[at] = self.open[at], self.open[last]
        self.room[at] = self.room[last]
        self.open.pop()
        return done

    def finish(self) -> Iterator[list[Piece]]:
        """What is still open, as full sequences and then ones whose length is a power of two."""
        pieces = [p for sequence in self.open for p in sequence][::-1]
        self.open, left = [], sum(p.length for p in pieces)
        while pieces:
            size = int(self.limits[0]) if left >= self.limits[0] else 1 << (left.bit_length() - 1)
            sequence, loss = [], int(self.limits[2])
            while size and pieces and len(sequence) < self.limits[1]:
                piece = pieces.pop()
                n = min(size, piece.within_loss(loss))
                head, rest = piece.cut(n)
                if rest.length:
                    pieces.append(rest)
                if not n:
                    break
                sequence.append(head)
                size, loss, left = size - n, loss - head.loss, left - n
            yield sequence


def pack(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), loss_from: Column | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack the ids.

    Gives one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, loss_tokens``.  ``loss_from`` is the number of leading ids
    that bear no loss, such as an instruction before its answer; by default
    every id bears loss.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = unit_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        packer, number, rows = Packer(limits), TaskContext.get().partitionId() << 40, []

        def note(sequence: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, number, offset, p.loss))
                offset += p.length
            number += 1

        for batch in batches:
            for doc_id, text, free in zip(*(batch.column(i) for i in range(3))):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                for sequence in packer.take(Piece(doc_id.as_py(), memoryview(ids), 0, n, free.as_py(), n)):
                    note(sequence)
                if len(rows) >= 50_000:
                    yield _rows(rows)
                    rows.clear()
        for sequence in packer.finish():
            note(sequence)
        if rows:
            yield _rows(rows)

    free = F.coalesce(loss_from, F.lit(0)) if loss_from is not None else F.lit(0)
    return docs.select("doc_id", text_or_empty().alias("text"), free.cast("long").alias("loss_from")).mapInArrow(run, SCHEMA)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack(read_corpus(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)

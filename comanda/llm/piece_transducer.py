"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The model file is compiled into one transducer: the normaliser (spaces become the word
mark, one more mark opens the text), an arc for every piece, and arcs that spell a character
without a piece in bytes.  A state is the last piece written.  An arc from piece to piece
weighs nothing if both would stand side by side when their text is encoded alone, and
infinitely much if the model's merges would have joined them differently.  Merges never look
beyond the pieces that they join, so a text's encoding is exactly the path of weight
zero: the shortest path in the tropical semiring (minimum, sum).  Every prefix of a text has
one such path, so the search, which tries long pieces first, looks at each position once.

Texts are composed with the transducer word by word, since no piece reaches across the start of
a word or a line; each Python worker keeps the paths of words that it has met.

Null text counts as empty and has no ids.  Decoding gives the text back exactly, but for
the word mark itself (U+2581), which is read as a space.  Models other than BPE with an identity
normaliser and byte fallback are refused.  Repeated ids and other columns don't matter.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from comanda.llm.corpus import read_corpus, text_or_empty, tokenizer_file

MARK = chr(0x2581)
#: A word with the marks before it, a line break, or marks that end a line.
_UNITS = re.compile(f"{MARK}*[^{MARK}\n]+|\n|{MARK}+")
#: Paths and weights kept per Python worker before each store starts anew.
MAX_UNITS, MAX_WEIGHTS = 2_000_000, 1_000_000


class PieceTransducer:
    """The compiled model; ``encode`` and ``decode`` handle whole texts."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.pieces = {model.id_to_piece(i): i for i in every if i not in special}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        probe = f"{chr(0xFB01)}  {chr(0x2163)} "
        if model.normalize(probe).replace(MARK, " ").removeprefix(" ") != probe or not all(map(model.is_byte, self.bytes)):
            raise ValueError("the model needs an identity normaliser and byte fallback")
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.pieces):
            raise ValueError("the model has pieces that reach across words or lines")
        self.prefixes = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        self.written = {i: p.replace(MARK, " ").encode() for p, i in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.weights: dict[tuple[str, str], bool] = {}
        self.paths: dict[str, bytes] = {}

    def joined(self, text: str) -> list[str]:
        """What the model's merges make of a short text: the best pair first, of equal ones the leftmost."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def free(self, left: str, right: str) -> bool:
        """Whether the arc from ``left`` to ``right`` weighs nothing; ``left`` is empty at a word's start."""
        known = self.weights.get((left, right))
        if known is None:
            if len(self.weights) > MAX_WEIGHTS:
                self.weights.clear()
            known = self.weights[left, right] = self.joined(left + right) == ([left, right] if left else [right])
        return known

    def arcs(self, word: str, start: int) -> list[str]:
        """Pieces that stand at a position, the shortest first; a character without one stands for its bytes."""
        pieces, prefixes, end = self.pieces, self.prefixes, start + 1
        part, found = word[start:end], [word[start:end]]
        while part in prefixes and end < len(word):
            end += 1
            part = word[start:end]
            if part in pieces:
                found.append(part)
        return found

    def shortest_path(self, word: str) -> bytes:
        """Ids of the path of weight zero through one word, trying long pieces first."""
        path, ends, options, dead, size, free = [""], [0], [self.arcs(word, 0)], set(), len(word), self.free
        while ends[-1] < size:
            at, left, arcs = ends[-1], path[-1], options[-1]
            while arcs:
                part = arcs.pop()
                end = at + len(part)
                if end not in dead and free(left, part):
                    path.append(part)
                    ends.append(end)
                    options.append(self.arcs(word, end) if end < size else [])
                    break
            else:
                # Only one path of weight zero leads here, and it goes no further.
                dead.add(at)
                path.pop(), ends.pop(), options.pop()
        pieces, ids = self.pieces, []
        for part in path[1:]:
            if part in pieces:
                ids.append(pieces[part])
            else:
                ids += [self.bytes[b] for b in part.encode()]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        units, paths = _UNITS.findall(MARK + text.replace(" ", MARK)), self.paths
        if len(paths) > MAX_UNITS:
            paths.clear()
        for unit in set(units).difference(paths):
            paths[unit] = self.shortest_path(unit)
        return b"".join(map(paths.__getitem__, units))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()[1:]


@lru_cache(maxsize=1)
def transducer(path: str) -> PieceTransducer:
    """The compiled model of a file, shared by all tasks of a Python worker."""
    return PieceTransducer(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` for every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(model).encode
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids = [np.frombuffer(encode(t.as_py()), "<i4") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(model).decode
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = [decode(np.array(ids.as_py() or [], "<u4").tobytes()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encode_and_check(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, ids, n_tokens, ids_crc32, round_trip``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part, coded, same = batch.slice(low, 500), [], []
                for text in (t.as_py() for t in part.column(1)):
                    coded.append(machine.encode(text))
                    same.append(machine.decode(coded[-1]) == text.replace(MARK, " "))
                columns = {
                    "ids": pa.array([np.frombuffer(ids, "<i4") for ids in coded], pa.list_(pa.int32())),
                    "n_tokens": pa.array([len(ids) // 4 for ids in coded], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids) for ids in coded], pa.int64()),
                    "round_trip": pa.array(same, pa.bool_()),
                }
                yield pa.RecordBatch.from_arrays([part.column(0), *columns.values()], names=["doc_id", *columns])

    schema = "doc_id long, ids array<int>, n_tokens long, ids_crc32 long, round_trip boolean"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, schema)


def encoded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of all documents, with their number, a checksum and whether they decode to the text."""
    return encode_and_check(read_corpus(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))

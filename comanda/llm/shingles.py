"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A
word's hash is a polynomial over its bytes, taken from running sums over the
buffer, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.RandomState(20240229)
_CODE = _RANDOM.randint(1, 1 << 62, 256, dtype=np.uint64)
#: As ``_CODE``, but with A-Z apart from a-z.
EXACT_CODE = _CODE.copy()
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Bytes hashed at a time; a longer word gets running powers of its own.
CHUNK = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(BASE, CHUNK), _powers(_INVERSE, CHUNK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the end as last entry)."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words start (with the end as last entry)."""
    data, bounds = text_buffer(texts)
    hashes, starts = located_words(data, bounds)
    return hashes, np.searchsorted(starts, bounds)


def located_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in a buffer of texts, and the byte at which each starts."""
    starts, ends = word_spans(data, bounds, _SPACE)
    return span_hashes(data, starts, ends), starts


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``between`` says of each byte value whether it separates words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])))
    return starts, np.flatnonzero(word & (edge[1:] | ~np.concatenate([word[1:], [False]]))) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = _CODE) -> np.ndarray:
    """Hashes of byte spans in ascending order; ``code`` has a number for each byte value, ``_CODE`` one for A-Z and a-z."""
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, "right")))
        low, n = starts[i], int(ends[j - 1] - starts[i])
        up, down = (_UP, _DOWN) if n <= CHUNK else (_powers(BASE, n), _powers(_INVERSE, n))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code[data[low : low + n]] * up[:n], dtype=np.uint64)])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(hashes)


def text_slices(batch: pa.RecordBatch, column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts take about ``size`` bytes; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(batch):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(low, high - low)
        low = high

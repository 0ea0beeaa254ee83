"""Encoding whole texts with the ``tokenizers`` library, one distinct unit at a time.

Both supported tokenizers split a text before they merge symbols, and never
merge across those splits.  A text is therefore cut at places where the
tokenizer splits anyway; each distinct unit is encoded once per Python worker,
and the ids of a text are its units' ids in a row.  Natural text repeats its
words so often that this saves most of the encoding time.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space.  Python's own ``\s`` also takes the separators U+001C to U+001F, which tokenizers keep.
_SPACE = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(f"[^{_SPACE}]+")
#: A word with the one space before it; all but the last of a run of white space; any single white space.
_SPACED_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")

#: Distinct units kept per Python worker, about 180 bytes each; beyond that the store starts anew.
MAX_UNITS = 1_000_000
#: New units encoded in one call.
UNITS_AT_ONCE = 500


class UnitEncoder:
    """Gives the ids of a text as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = len(self._ids("a  b")) > len(self._ids("a b"))
        # What stands between units that are encoded together, and its single id.
        self.bar = "\n" if self.keeps_space else "\0"
        self.bar_id = self._ids(self.bar)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def units(self, text: str) -> list[str]:
        if self.keeps_space:
            return _SPACED_WORDS.findall(text)
        return _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()

    def encode(self, text: str) -> bytes:
        units, known = self.units(text), self.known
        if len(known) > MAX_UNITS:
            known.clear()
        new = set(units).difference(known)
        if new:
            self._learn(new)
        return b"".join(map(known.__getitem__, units))

    def _learn(self, new: set[str]) -> None:
        """Encode new units; points after a letter are always tokens of their own, and so are learnt once."""
        cut = {}
        for unit in new:
            word = unit.rstrip(".,;:!?")
            if len(word) < len(unit) and word.lower()[-1:].isalpha():
                cut[unit] = word, unit[len(word) :]
        whole = new.difference(cut).union(*cut.values()) if cut else new
        alone, plain = [], []
        for unit in whole.difference(self.known):
            (alone if self.bar in unit or unit.isspace() or len(self.bar_id) != 1 else plain).append(unit)
        for low in range(0, len(plain), UNITS_AT_ONCE):
            some = plain[low : low + UNITS_AT_ONCE]
            text = self.bar.join(some) if self.keeps_space else f" {self.bar} ".join(some)
            coded = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(coded.ids, dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self.bar_id[0]), len(ids)) * 4
            raw, start = ids.tobytes(), 0
            if len(ends) != len(some):
                alone += some
                continue
            for unit, end in zip(some, ends.tolist()):
                self.known[unit] = raw[start:end]
                start = end + 4
        for unit in alone:
            self.known[unit] = np.array(self._ids(unit), dtype="<u4").tobytes()
        for unit, (word, points) in cut.items():
            self.known[unit] = self.known[word] + self.known[points]


@lru_cache(maxsize=2)
def unit_encoder(path: str) -> UnitEncoder:
    """The encoder of a tokenizer file, shared by all tasks of a Python worker."""
    return UnitEncoder(path)

"""Text folding for matching and uniqueness, as JVM-side column expressions.

``fold_key`` lower-cases and removes accents, precomposed and decomposed
alike, so ``Café``, ``CAFE`` and ``Cafe`` plus a combining acute accent share
one key.  The precomposed letters are mapped to their base letter with a
``translate`` table derived at import time from Unicode decomposition (every
Latin letter in U+00C0..U+024F and U+1E00..U+1EFF whose canonical decomposition is an ASCII
letter followed by combining marks); the combining marks left over are then
removed with a regular expression.  Everything runs inside whole-stage
codegen, with no Python UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = decomposed[0]
        if len(decomposed) > 1 and base.isalpha():
            if all(unicodedata.combining(m) for m in decomposed[1:]):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()

# The Spanish letters folded by menu search, and what they fold to.
SEARCH_ACCENTED = "áéíóúüñ"
SEARCH_PLAIN = "aeiouun"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: str | Column) -> Column:
    """Lower-case and strip accents (precomposed and combining); other characters kept."""
    lowered = F.translate(F.lower(_col(c)), _ACCENTED, _PLAIN)
    return F.regexp_replace(lowered, r"\p{M}+", "")


def fold_search(c: str | Column) -> Column:
    """Lower-case and fold only the Spanish accented letters used by menu search."""
    return F.translate(F.lower(_col(c)), SEARCH_ACCENTED, SEARCH_PLAIN)


def is_blank(c: str | Column) -> Column:
    """True for an empty or all-white-space string (null stays null)."""
    return F.length(F.regexp_replace(_col(c), r"^\s+|\s+$", "")) == 0


def char_length(c: str | Column) -> Column:
    """Length in characters (code points), as the length limits count it."""
    return F.char_length(_col(c))


def lenient_int(c: str | Column) -> Column:
    """The leading optional minus and digits of a text, as an int.

    ``'12.9abc'`` gives 12 and ``' 7'`` gives 7; null, empty text or text
    without leading digits gives null.
    """
    digits = F.regexp_extract(_col(c), r"^\s*(-?[0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("int")


def nullif_empty(c: str | Column) -> Column:
    """Null for an empty string, otherwise the value."""
    col = _col(c)
    return F.when(col != "", col)

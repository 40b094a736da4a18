"""Comparing names that people typed differently."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.courts import strip_blanks


@cache
def _accented() -> tuple[str, str]:
    """Characters that stand for a letter with marks, and those letters."""
    pairs = []
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        letters = [d for d in unicodedata.normalize("NFD", c) if unicodedata.category(d)[0] != "M"]
        if len(letters) == 1 and letters[0] != c:
            pairs.append((c, letters[0]))
    return "".join(c for c, _ in pairs), "".join(d for _, d in pairs)


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents, with single blanks between words and none around them."""
    accented, letters = _accented()
    bare = F.regexp_replace(F.translate(F.lower(name), accented, letters), r"\p{M}+", "")
    return F.regexp_replace(strip_blanks(bare), r"\s+", " ")

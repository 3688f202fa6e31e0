"""String expressions, all JVM-side so they stay inside whole-stage codegen.

Spark's ``trim`` removes only the space character and its ``\\w`` is ASCII,
so Unicode-aware variants are spelled out with Java regular expressions.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators that Python's str.isspace
# also treats as white space.
_WS = r"(?U)[\s\x1C-\x1F]"

# Case- and accent-insensitive collation, used for search, ordering and
# grouping of free text.
FOLD = "UNICODE_CI_AI"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (NULL stays NULL)."""
    return F.regexp_replace(col(c), rf"^{_WS}+|{_WS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Collapse every run of white space to one space and strip the ends."""
    return ustrip(F.regexp_replace(col(c), rf"{_WS}+", " "))


def blank_to_null(c: Column | str) -> Column:
    """NULL when the value is NULL or only white space, else the value unchanged."""
    c = col(c)
    return F.when(ustrip(c) != "", c)


def empty_to_null(c: Column | str) -> Column:
    """NULL when the value is NULL or exactly ''."""
    c = col(c)
    return F.when(c != "", c)


def folded(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(col(c), FOLD)


def contains_folded(c: Column | str, q: str) -> Column:
    """``c`` contains ``q`` ignoring case and accents; NULL never matches."""
    return F.coalesce(F.contains(folded(c), F.lit(q)), F.lit(False))


def equals_folded(c: Column | str, value: str) -> Column:
    return F.coalesce(folded(c) == F.lit(value), F.lit(False))


def _accented() -> dict[str, str]:
    """Every single letter with accents below U+2000, and the letter without them."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x2000)}
    return {c: p[0] for c, p in parts.items() if len(p) > 1 and p[0].isalpha() and all(map(unicodedata.combining, p[1:]))}


_PLAIN = _accented()


def unaccent(c: Column | str) -> Column:
    """Letters without their accents: ``ñ`` becomes ``n``. Case stays."""
    return F.regexp_replace(F.translate(col(c), "".join(_PLAIN), "".join(_PLAIN.values())), r"\p{M}+", "")


def digits_only(c: Column | str) -> Column:
    """Keep only the (Unicode) decimal digits of a value."""
    return F.regexp_replace(col(c), r"(?U)\D", "")


def trim_to(c: Column | str, n: int) -> Column:
    """Collapse white space; if longer than n, cut at n, back up to the last space, add an ellipsis."""
    s = collapse_ws(c)
    cut = F.substring(s, 1, n)
    backed = F.when(F.instr(cut, " ") > 0, F.regexp_replace(cut, " [^ ]*$", "")).otherwise(cut)
    return F.when(F.length(s) <= n, s).otherwise(F.concat(backed, F.lit("…")))


def words(c: Column | str) -> Column:
    """Lower-case words: runs of characters other than letters, digits, '_' and space become a
    space, then the text splits on spaces with empty pieces dropped."""
    cleaned = F.regexp_replace(F.lower(F.coalesce(col(c), F.lit(""))), r"[^\p{L}\p{N}_ ]+", " ")
    return F.filter(F.split(cleaned, " +"), lambda w: w != "")


def slug(c: Column | str) -> Column:
    """File-name slug: runs outside A-Za-z0-9 become '-', ends stripped of '-', lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(col(c), "[^A-Za-z0-9]+", "-"), "^-+|-+$", ""))


def split_list(c: Column | str) -> Column:
    """';'-separated text to an array of stripped, non-blank items; NULL or '' gives []."""
    parts = F.transform(F.split(F.coalesce(col(c), F.lit("")), ";"), lambda s: ustrip(s))
    return F.filter(parts, lambda s: s != "")


def join_list(c: Column | str) -> Column:
    """Inverse of ``split_list``: items joined by '; ', NULL when the list is empty or NULL."""
    c = col(c)
    return F.when(F.size(c) > 0, F.array_join(c, "; "))

"""Text normalisation and tokenisation as column expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware classes: (?U) makes \w, \s and \d follow Unicode, as in Python.
WS_RUN = r"(?U)\s+"
EDGE_WS = r"(?U)^\s+|\s+$"
NON_WORD = r"(?U)[^\w]"
# A word token keeps inner hyphens; any other non-space character is its own token.
WORD_OR_PUNCT = r"(?U)\w+(?:-\w+)*|[^\w\s]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim every kind of white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), EDGE_WS, "")


def collapse_ws(c) -> Column:
    """Turn every white-space run (no-break spaces included) into one space, then trim."""
    return strip_ws(F.regexp_replace(col_of(c), WS_RUN, " "))


def normalize_address(c) -> Column:
    """An e-mail address as compared across messages: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def squeeze_text(c) -> Column:
    """Runs of two or more dots become one dot; then runs of two or more white-space
    characters become one space.  A lone tab and letter case are kept."""
    dots = F.regexp_replace(col_of(c), r"\.{2,}", ".")
    return F.regexp_replace(dots, r"(?U)\s{2,}", " ")


def normalize_lower(c) -> Column:
    """Lower-case, white-space runs to one space, dot runs to one dot; no trimming."""
    t = F.regexp_replace(F.lower(col_of(c)), WS_RUN, " ")
    return F.regexp_replace(t, r"\.{2,}", ".")


def normalize_strip(c) -> Column:
    """White-space runs to one space, trim, delete non-word non-space characters,
    lower-case, in that order; a space left by deleted punctuation stays."""
    t = collapse_ws(c)
    t = F.regexp_replace(t, r"(?U)[^\w\s]", "")
    return F.lower(t)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed characters and their base letters, built from Unicode's canonical
    decompositions: every BMP character whose NFD form is one base character followed
    by combining marks maps to that base character."""
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(x for x in nfd if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c) -> Column:
    """Decompose letters (Unicode NFD) and drop the combining marks: 'revisión' to
    'revision'.  Precomposed letters map through a table built from the Unicode
    database; free-standing combining marks are removed."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col_of(c), src, dst), r"\p{Mn}", "")


def word_or_punct_tokens(c) -> Column:
    """Word tokens (inner hyphens kept) and single punctuation characters."""
    return F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(WORD_OR_PUNCT), 0)


def topic_tokens(c, min_len: int = 2, max_len: int = 15) -> Column:
    """Lower-case, accent-free runs of letters and underscores of ``min_len`` to
    ``max_len`` characters, in text order."""
    t = strip_accents(F.lower(F.coalesce(col_of(c), F.lit(""))))
    runs = F.regexp_extract_all(t, F.lit(r"[\p{L}_]+"), 0)
    return F.filter(runs, lambda x: (F.length(x) >= min_len) & (F.length(x) <= max_len))


def sentences(c) -> Column:
    """Collapse white space, trim, split after '.', '!' or '?', drop empty pieces."""
    t = collapse_ws(F.coalesce(col_of(c), F.lit("")))
    parts = F.split(t, r"(?<=[.!?]) ")
    return F.filter(parts, lambda x: x != "")


def sentence_terms(c) -> Column:
    """Lower-cased runs of two or more word characters (Unicode letters, digits and
    the underscore)."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def plain_words(c) -> Column:
    """Letter-or-digit runs, lower-cased."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_of(c), F.lit(""))),
                                F.lit(r"[\p{L}\p{N}]+"), 0)


def whitespace_words(c) -> Column:
    """Pieces of a white-space split, lower-cased, with non-word characters deleted;
    empty pieces dropped."""
    pieces = F.split(collapse_ws(F.coalesce(col_of(c), F.lit(""))), " ")
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(F.lower(p), NON_WORD, ""))
    return F.filter(cleaned, lambda p: p != "")

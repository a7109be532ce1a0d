"""Entity patterns over free text, and the column expressions that find them.

Word characters are Unicode letters, digits and underscore, written
``[\\p{L}\\p{N}_]`` so the same class works in Spark and in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

W = r"[\p{L}\p{N}_]"

HASHTAG = "#" + W + "+"
MENTION = "@" + W + "+"
EMAIL = W + "+@" + W + r"+\." + W + "+"
URL = r"https?://\S+"
SLASH_DATE = r"\d{2}/\d{2}/\d{4}"
CLOCK_TIME = r"\d{2}:\d{2}"
IPV4 = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
PHONE = r"\+\d{2} \d{3} \d{3} \d{3}"
SERIAL = r"[A-Z]{3}-[0-9]{4}-[A-Z]{3}"
ERROR_CODE = r"(?<![\p{L}\p{N}_])ERR-\d{4}(?![\p{L}\p{N}_])"
NUMBER = r"(?<![\p{L}\p{N}_])\d+(?:[.,]\d+)?(?![\p{L}\p{N}_])"
# Emoticons recognised by the entity summary.
EMOTICON = r":\)|:\(|;\)|:D"
# A currency sign on either side of a number, with an optional space.
MONEY = r"[$€£] ?\d+(?:[.,]\d+)*|\d+(?:[.,]\d+)* ?[$€£]"
CYRILLIC_RUN = r"\p{IsCyrillic}+"

# Code points with the Unicode Extended_Pictographic property (emoji-data.txt), as
# ranges; Java 17's regex has no name for the property.
EXTENDED_PICTOGRAPHIC_RANGES = [
    (0x00A9, 0x00A9), (0x00AE, 0x00AE), (0x203C, 0x203C), (0x2049, 0x2049),
    (0x2122, 0x2122), (0x2139, 0x2139), (0x2194, 0x2199), (0x21A9, 0x21AA),
    (0x231A, 0x231B), (0x2328, 0x2328), (0x2388, 0x2388), (0x23CF, 0x23CF),
    (0x23E9, 0x23F3), (0x23F8, 0x23FA), (0x24C2, 0x24C2), (0x25AA, 0x25AB),
    (0x25B6, 0x25B6), (0x25C0, 0x25C0), (0x25FB, 0x25FE), (0x2600, 0x2605),
    (0x2607, 0x2612), (0x2614, 0x2685), (0x2690, 0x2705), (0x2708, 0x2712),
    (0x2714, 0x2714), (0x2716, 0x2716), (0x271D, 0x271D), (0x2721, 0x2721),
    (0x2728, 0x2728), (0x2733, 0x2734), (0x2744, 0x2744), (0x2747, 0x2747),
    (0x274C, 0x274C), (0x274E, 0x274E), (0x2753, 0x2755), (0x2757, 0x2757),
    (0x2763, 0x2767), (0x2795, 0x2797), (0x27A1, 0x27A1), (0x27B0, 0x27B0),
    (0x27BF, 0x27BF), (0x2934, 0x2935), (0x2B05, 0x2B07), (0x2B1B, 0x2B1C),
    (0x2B50, 0x2B50), (0x2B55, 0x2B55), (0x3030, 0x3030), (0x303D, 0x303D),
    (0x3297, 0x3297), (0x3299, 0x3299), (0x1F000, 0x1F0FF), (0x1F10D, 0x1F10F),
    (0x1F12F, 0x1F12F), (0x1F16C, 0x1F171), (0x1F17E, 0x1F17F), (0x1F18E, 0x1F18E),
    (0x1F191, 0x1F19A), (0x1F1AD, 0x1F1E5), (0x1F201, 0x1F20F), (0x1F21A, 0x1F21A),
    (0x1F22F, 0x1F22F), (0x1F232, 0x1F23A), (0x1F23C, 0x1F23F), (0x1F249, 0x1F3FA),
    (0x1F400, 0x1F53D), (0x1F546, 0x1F64F), (0x1F680, 0x1F6FF), (0x1F774, 0x1F77F),
    (0x1F7D5, 0x1F7FF), (0x1F80C, 0x1F80F), (0x1F848, 0x1F84F), (0x1F85A, 0x1F85F),
    (0x1F888, 0x1F88F), (0x1F8AE, 0x1F8FF), (0x1F90C, 0x1F93A), (0x1F93C, 0x1F945),
    (0x1F947, 0x1FAFF), (0x1FC00, 0x1FFFD),
]


def _java_class(ranges, extra=()) -> str:
    parts = []
    for lo, hi in list(ranges) + [(c, c) for c in extra]:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


# A run starts at a pictograph; the emoji variation selector and the zero-width
# joiner belong to a run once it has started.
EMOJI_RUN = (_java_class(EXTENDED_PICTOGRAPHIC_RANGES)
             + _java_class(EXTENDED_PICTOGRAPHIC_RANGES, extra=(0xFE0F, 0x200D)) + "*")


def find_all(c, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, in text order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(pattern), group)


def extract_numbers(c) -> Column:
    """Numbers with an optional dot or comma fraction that touch no word character."""
    return find_all(c, NUMBER)


# A whole run of digits with single dots or commas inside, and no word character on either side.
_AMOUNT = r"(?<![\p{L}\p{N}_])(?<![0-9][.,])[0-9]++(?:[.,][0-9]++)*+(?![\p{L}\p{N}_])"
MONEY = rf"[$€£] ?{_AMOUNT}|{_AMOUNT} ?[$€£]"


def extract_after_prefix(c, term: str) -> Column:
    """Occurrences of ``term`` (a regex) only where a digit comes right before it."""
    return find_all(c, r"(?<=\d)(?:" + term + ")")


WORD = W + "+"


def word_shapes(c) -> Column:
    """Words of a text grouped by shape: a struct of arrays ``alphanumeric`` (letters
    and digits only), ``special`` (holding a character that is not a letter, digit
    or underscore), each over white-space separated pieces in text order."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.filter(F.split(F.coalesce(col, F.lit("")), r"(?U)\s+"), lambda p: p != "")
    return F.struct(F.filter(pieces, lambda p: p.rlike(r"^[\p{L}\p{N}]+$")).alias("alphanumeric"),
                    F.filter(pieces, lambda p: p.rlike(r"[^\p{L}\p{N}_]")).alias("special"))


def words_starting_with(c, letter: str) -> Column:
    """Words that start with ``letter`` (case-insensitive), in text order."""
    return F.filter(find_all(c, WORD), lambda w: F.lower(F.substring(w, 1, 1)) == letter.lower())


def words_of_length(c, n: int) -> Column:
    """Words of exactly ``n`` characters, in text order."""
    return F.filter(find_all(c, WORD), lambda w: F.length(w) == n)


def line_records(c, fields: dict[str, str]) -> Column:
    """Each non-empty line of a text as a record: for every field, the first match
    of its pattern in the line (group 1 when the pattern has a group), else null.
    Returns an array of structs ``(line_no, <field>...)``."""
    col = F.col(c) if isinstance(c, str) else c
    lines = F.split(F.coalesce(col, F.lit("")), r"\r?\n")
    numbered = F.filter(F.transform(lines, lambda l, i: F.struct(i.alias("line_no"), l.alias("line"))),
                        lambda s: F.trim(s["line"]) != "")

    def record(s):
        values = []
        for name, pattern in fields.items():
            group = 1 if "(" in pattern.replace("(?", "") else 0
            hit = F.regexp_extract(s["line"], pattern, group)
            values.append(F.when(hit != "", hit).alias(name))
        return F.struct(s["line_no"].alias("line_no"), *values)
    return F.transform(numbered, record)

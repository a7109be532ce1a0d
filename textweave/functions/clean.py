"""Cleaners that turn formatted text (Spanish numbers, long dates, coordinates, fares,
mixed date formats) into typed values.  Bad input gives NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textweave.functions.text import col_of

# Spanish month names, January to December, with the variant spelling of September.
SPANISH_MONTHS = {
    "enero": 1, "febrero": 2, "marzo": 3, "abril": 4, "mayo": 5, "junio": 6,
    "julio": 7, "agosto": 8, "septiembre": 9, "setiembre": 9, "octubre": 10,
    "noviembre": 11, "diciembre": 12,
}

# Spanish long-scale words and their factors, tested in this order.
LONG_SCALE = [("trillones", 1e18), ("billones", 1e12), ("mill", 1e6)]

# The spaces that group thousands: space, no-break space, narrow no-break space and
# zero-width space.
_SPACE_CHARS = r"\x{0020}\x{00A0}\x{202F}\x{200B}"
_NUMBER_RUN = "[0-9.," + _SPACE_CHARS + "]+"
_SPACES = "[" + _SPACE_CHARS + "]"

# A long-form Spanish date: day, month word, year.
LONG_DATE = r"(?U)(\d{1,2})\s+de\s+(\p{L}+)\s+de\s+(\d{4})"

# Degrees, minutes, seconds and hemisphere, e.g. 41°28′26″N.
DMS = r"(\d+)\s*[°º]\s*(\d+)\s*['′]\s*(\d+)\s*[\"″]\s*([NSEWO])"


def parse_timestamp(c, formats=("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")) -> Column:
    """The first format that parses, as a timestamp without zone; NULL otherwise."""
    col = col_of(c)
    parsed = [F.try_to_timestamp(col, F.lit(f)) for f in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def _first_number_run(c) -> Column:
    # regexp_extract gives '' when nothing matches.
    return F.regexp_extract(col_of(c), _NUMBER_RUN, 0)


def clean_number(c) -> Column:
    """A number written with Spanish or English separators.

    NULL if the text holds '-'.  Takes the first run of digits, dots, commas and
    spaces, whatever it starts with, and removes the spaces.  With both '.' and ','
    the later one is the decimal mark and the other is dropped; otherwise a single
    ',' or a single '.' is the decimal mark, and more than one gives NULL.
    """
    col = col_of(c)
    run = F.regexp_replace(_first_number_run(col), _SPACES, "")
    last_dot = F.length(run) - F.locate(".", F.reverse(run)) + 1
    last_comma = F.length(run) - F.locate(",", F.reverse(run)) + 1
    has_dot = F.instr(run, ".") > 0
    has_comma = F.instr(run, ",") > 0
    both = (F.when(last_comma > last_dot,
                   F.regexp_replace(F.regexp_replace(run, r"\.", ""), ",", "."))
            .otherwise(F.regexp_replace(run, ",", "")))
    single = F.regexp_replace(run, ",", ".")
    text = F.when(has_dot & has_comma, both).otherwise(single)
    return (F.when(col.isNull() | col.contains("-"), F.lit(None).cast("double"))
            .when(~run.rlike("[0-9]"), F.lit(None).cast("double"))
            .otherwise(text.try_cast("double")))


def clean_amount(c) -> Column:
    """A money amount with a Spanish long-scale word.

    Takes the first run of digits, dots, commas and spaces, drops spaces and dots,
    reads ',' as the decimal mark, and scales by 1e18 for 'trillones', else 1e12 for
    'billones', else 1e6 for 'mill'.  A run without digits gives NULL.
    """
    col = col_of(c)
    run = _first_number_run(col)
    digits = F.regexp_replace(F.regexp_replace(run, "[." + _SPACE_CHARS + "]", ""), ",", ".")
    base = digits.try_cast("double")
    low = F.lower(col)
    factor = F.lit(1.0)
    for word, mult in reversed(LONG_SCALE):
        factor = F.when(low.contains(word), F.lit(mult)).otherwise(factor)
    return (F.when(col.isNull() | ~run.rlike("[0-9]"), F.lit(None).cast("double"))
            .otherwise(base * factor))


def _blank_notes(c) -> Column:
    return F.regexp_replace(F.lower(col_of(c)), r"\[[^\]]*\]", " ")


def has_long_date(c) -> Column:
    """Whether the text, with '[...]' notes blanked, holds a long-form Spanish date."""
    return _blank_notes(c).rlike(LONG_DATE)


def clean_long_date(c) -> Column:
    """The last 'D de <mes> de YYYY' in the text as a date.

    The text is lower-cased and '[...]' notes are blanked first.  NULL when there is
    no such date, or when the last one names an unknown month or an impossible day.
    """
    low = _blank_notes(c)
    last = F.try_element_at(F.regexp_extract_all(low, F.lit(LONG_DATE), 0), F.lit(-1))
    day = F.regexp_extract(last, LONG_DATE, 1).cast("int")
    month_word = F.regexp_extract(last, LONG_DATE, 2)
    year = F.regexp_extract(last, LONG_DATE, 3).cast("int")
    months = F.create_map(*[x for k, v in SPANISH_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    month = F.try_element_at(months, month_word)
    made = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(last.isNotNull(), made.cast("date"))


def dms_pair(c) -> Column:
    """Latitude and longitude from the first two 'D°M′S″H' groups; NULLs unless both
    exist.  S, W and O (oeste) are negative; values are rounded half away from zero to
    3 places (Spark's ``round``)."""
    groups = F.regexp_extract_all(F.upper(col_of(c)), F.lit(DMS), 0)

    def value(i):
        g = F.try_element_at(groups, F.lit(i))
        d = F.regexp_extract(g, DMS, 1).cast("double")
        m = F.regexp_extract(g, DMS, 2).cast("double")
        s = F.regexp_extract(g, DMS, 3).cast("double")
        h = F.regexp_extract(g, DMS, 4)
        v = (d + m / 60.0 + s / 3600.0).cast("decimal(20,10)")
        v = F.when(h.isin("S", "W", "O"), -v).otherwise(v)
        return F.when(F.size(groups) >= 2, F.round(v, 3).cast("double"))
    return F.struct(value(1).alias("latitude"), value(2).alias("longitude"))


def clean_price(c) -> Column:
    """A fare from text such as '€89.00', '1.234,50 €', 'EUR 120.00' or '95 €'.

    The currency mark and spaces are removed; with both '.' and ',' the dot groups and
    the comma is decimal; a lone ',' is decimal; text with no number gives NULL.
    """
    t = F.regexp_replace(col_of(c), r"(?U)€|EUR|\s", "")
    both = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    lone = F.regexp_replace(t, ",", ".")
    text = F.when(t.contains(".") & t.contains(","), both).otherwise(lone)
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))


def duration_minutes(c) -> Column:
    """Minutes from text such as '2h 35m', '2 h 05 min', '155m' or '3h'; NULL when
    neither an hour nor a minute part is present."""
    col = F.lower(col_of(c))
    hours = F.regexp_extract(col, r"(\d+)\s*h", 1)
    mins = F.regexp_extract(col, r"(\d+)\s*m(?:in)?\b", 1)
    h = F.when(hours != "", hours.cast("int"))
    m = F.when(mins != "", mins.cast("int"))
    return (F.when(h.isNull() & m.isNull(), F.lit(None).cast("int"))
            .otherwise(F.coalesce(h, F.lit(0)) * 60 + F.coalesce(m, F.lit(0))))


def email_domain(c) -> Column:
    """The part after the first '@' of a trimmed, lower-cased address, up to any
    second '@'; NULL without an '@'."""
    a = F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))
    return F.when(a.contains("@"), F.get(F.split(a, "@"), 1))


def age_years(birth, as_of) -> Column:
    """Whole years between two dates, by days over 365.25, truncated."""
    return (F.datediff(col_of(as_of), col_of(birth)) / 365.25).cast("int")

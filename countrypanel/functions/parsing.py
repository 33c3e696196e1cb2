"""Lenient parsing of numbers, dates and months as native column expressions.

Raw public data spells the same value many ways.  These expressions turn text into
numbers, UTC instants and month numbers without failing a whole job on one bad
value: anything that does not match a known form becomes null.  All of them are
built-in Spark SQL (regular expressions, ``try_`` casts and parsers), so they stay
inside whole-stage code generation.

Each expression is written once as SQL text over its input (``*_sql`` functions) and
turned into a column with a single ``F.expr`` call: building plans stays fast, and each
parser references its input once, so nested parsers stay small after Catalyst inlines
them into one projection.  Column arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Three-letter month abbreviations, January first.  A month text is matched on its
# first three letters, so "Sept", "SEPTEMBER" and "sep" all map to 9.
MONTH_ABBREVIATIONS = [name[:3].lower() for name in MONTH_NAMES]

# Text that counts as a number: optional sign, digits with an optional fraction,
# optional exponent, surrounding white space.  Thousands separators do not.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Instant forms accepted by :func:`parse_instant`: (regular expression, datetime pattern).
# Offsets are converted to UTC; forms without a zone are taken as UTC.
INSTANT_FORMS = {
    "date": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
    "datetime": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "yyyy-MM-dd'T'HH:mm:ss"),
    "datetime_offset": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})",
                        "yyyy-MM-dd'T'HH:mm:ssXXX"),
    "month_day_year": (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "M/d/yyyy"),
    "year_month_day": (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "yyyy/M/d"),
}
# RFC 822 with weekday and zone name; the weekday is dropped before parsing.
RFC822_FORM = (r"(?U)^\s*[A-Za-z]{3}, ([0-9]{1,2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+)\s*$",
               "d MMM yyyy HH:mm:ss z")

# Leading date of a date-like text, read in its own calendar (no zone shift).
LOCAL_DATE_FORMS = [
    (r"(?U)^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?$", "yyyy-M-d"),
    (r"(?U)^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([T ].*)?$", "M/d/yyyy"),
    (r"(?U)^\s*([0-9]{4}/[0-9]{1,2}/[0-9]{1,2})([T ].*)?$", "yyyy/M/d"),
]


def name_sql(name: str) -> str:
    """A column name as a SQL identifier."""
    if not isinstance(name, str):
        raise TypeError("pass a column name")
    return "`" + name.replace("`", "``") + "`"


def lit_sql(text: str) -> str:
    """A SQL string literal (raw, so regular expressions keep their backslashes)."""
    if "'" in text:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return "r'" + text + "'"


def _text(x: str) -> str:
    return f"cast({x} as string)"


def _whole_match_sql(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, {lit_sql(rf'(?U)^\s*({pattern})\s*$')}, 1), '')"


def utrim_sql(x: str) -> str:
    return f"regexp_replace({x}, {lit_sql(r'(?U)^\s+|\s+$')}, '')"


def is_blank_sql(x: str) -> str:
    return f"coalesce(NOT rlike({_text(x)}, {lit_sql(r'(?U)\S')}), true)"


def to_number_sql(x: str) -> str:
    return f"try_cast({_whole_match_sql(_text(x), NUMBER_PATTERN)} as double)"


def to_whole_number_sql(x: str) -> str:
    pattern = lit_sql(r"(?U)^\s*([+-]?[0-9]+)(\.0*)?\s*$")
    return f"try_cast(nullif(regexp_extract({_text(x)}, {pattern}, 1), '') as bigint)"


ALL_INSTANT_FORMS = (*INSTANT_FORMS, "rfc822")


def parse_instant_sql(x: str, forms: tuple[str, ...] = ALL_INSTANT_FORMS) -> str:
    text = _text(x)
    tries = [f"try_to_timestamp({_whole_match_sql(text, INSTANT_FORMS[f][0])}, {lit_sql(INSTANT_FORMS[f][1])})"
             for f in forms if f in INSTANT_FORMS]
    if "rfc822" in forms:
        rfc = f"nullif(regexp_extract({text}, {lit_sql(RFC822_FORM[0])}, 1), '')"
        tries.append(f"try_to_timestamp({rfc}, {lit_sql(RFC822_FORM[1])})")
    return f"coalesce({', '.join(tries)})"


def local_date_sql(x: str) -> str:
    text = _text(x)
    # nullif: the date parser only sees text that matched its form (a failed parse is costly).
    tries = [f"try_to_date(nullif(regexp_extract({text}, {lit_sql(p)}, 1), ''), {lit_sql(fmt)})"
             for p, fmt in LOCAL_DATE_FORMS]
    return f"coalesce({', '.join(tries)})"


def month_number_sql(x: str) -> str:
    text = _text(x)
    numeric = f"try_cast(nullif(regexp_extract({text}, {lit_sql(r'(?U)^\s*[+]?0*([1-9]|1[0-2])(\.0*)?\s*$')}, 1), '') as int)"
    lookup = "map(" + ", ".join(f"'{a}', {i}" for i, a in enumerate(MONTH_ABBREVIATIONS, 1)) + ")"
    named = f"try_element_at({lookup}, substr(lower({utrim_sql(text)}), 1, 3))"
    # Most values are spelled exactly like a month name, its abbreviation or its number;
    # a hash lookup answers those (with the same result as the rules below) before any regex.
    exact = "map(" + ", ".join(f"'{k}', {i}" for i, n in enumerate(MONTH_NAMES, 1)
                               for k in dict.fromkeys((n, n[:3], str(i)))) + ")"
    return f"cast(coalesce(try_element_at({exact}, {text}), {numeric}, month({local_date_sql(x)}), {named}) as int)"


def month_name_sql(m: str) -> str:
    names = "map(" + ", ".join(f"{i}, '{n}'" for i, n in enumerate(MONTH_NAMES, 1)) + ")"
    return f"try_element_at({names}, cast({m} as int))"


def month_start_sql(y: str, m: str, integers: bool = False) -> str:
    if integers:
        return f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 THEN make_date({y}, {m}, 1) END"
    text = f"concat_ws('-', cast({to_whole_number_sql(y)} as string), cast({to_whole_number_sql(m)} as string), '1')"
    return f"try_to_date({_whole_match_sql(text, '[0-9]{4}-[0-9]{1,2}-1')}, 'yyyy-M-d')"


# ---------------------------------------------------------------- column forms

def utrim(col: str) -> Column:
    """Strip white space at both ends, Unicode spaces and tabs included (``trim`` only strips blanks)."""
    return F.expr(utrim_sql(name_sql(col)))


def is_blank(col: str) -> Column:
    """True when the value is null or only white space (any Unicode space, tab included); never null."""
    return F.expr(is_blank_sql(name_sql(col)))


def to_number(col: str) -> Column:
    """Lenient numeric parse to double; text that is not a plain number becomes null."""
    return F.expr(to_number_sql(name_sql(col)))


def to_whole_number(col: str) -> Column:
    """Parse a whole number ('2019', '2019.0', ' 7 '); fractions and other text become null."""
    return F.expr(to_whole_number_sql(name_sql(col)))


def to_int(col: str) -> Column:
    """Whole number as int, null when out of int range."""
    return F.expr(f"try_cast({to_whole_number_sql(name_sql(col))} as int)")


def parse_instant(col: str, forms: tuple[str, ...] = ALL_INSTANT_FORMS) -> Column:
    """Read text as a UTC instant from a fixed list of forms, independent of row order.

    Forms (names of ``INSTANT_FORMS`` plus ``rfc822``): ``yyyy-MM-dd``; ISO date-time
    without a zone (taken as UTC) or with an offset (converted); ``M/d/yyyy``;
    ``yyyy/M/d``; RFC 822 with weekday and zone name (``Tue, 19 Nov 2024 17:43:00 GMT``).
    Impossible dates, bare times, forms not listed and other text give null.  The session
    time zone must be UTC (see :func:`countrypanel.session.configure`).
    """
    return F.expr(parse_instant_sql(name_sql(col), tuple(forms)))


def local_date(col: str) -> Column:
    """Calendar date written at the start of a text, ignoring any time or offset after it."""
    return F.expr(local_date_sql(name_sql(col)))


def month_number(col: str) -> Column:
    """Month 1-12 from a messy month value; null when no rule applies.

    First match of: a whole number from 1 to 12 ('3', '3.0', ' 3 '); for text with '-'
    or '/', the month of the date it starts with, without a time-zone shift; an English
    month name or any text whose first three letters are a month abbreviation, trimmed
    and in any case ('Sept' is 9, and 'junk' is 6).
    """
    return F.expr(month_number_sql(name_sql(col)))


def month_name(col: str) -> Column:
    """Full English month name of a month number, null outside 1-12."""
    return F.expr(month_name_sql(name_sql(col)))


def month_start(year: str, month: str, integers: bool = False) -> Column:
    """First day of the month when year and month are valid whole numbers, else null.

    With ``integers`` (both columns already integer typed) no text is parsed.
    """
    return F.expr(month_start_sql(name_sql(year), name_sql(month), integers))


def month_index(year: str, month: str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; consecutive months differ by one."""
    return F.expr(f"cast({name_sql(year)} * 12 + {name_sql(month)} - 1 as int)")

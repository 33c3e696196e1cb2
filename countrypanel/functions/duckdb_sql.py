"""Reference SQL fragments for DuckDB, used to state what the parsers compute in another engine.

Queries keep a DuckDB statement of their result beside their code (constants named
``*_SQL``); the test suite runs those statements over the same input tables and
compares.  These fragments spell the shared parsing rules in DuckDB's dialect
(RE2 regular expressions, ``strptime`` formats) with ``{c}`` standing for the column.
"""

# White space as Unicode understands it (tabs and no-break spaces included).
SPACE = r"[\s\pZ]"

# True when the value is null or only white space.
BLANK = "({c} IS NULL OR regexp_matches({c}, '^" + SPACE + "*$'))"

# Lenient number: optional sign, digits, fraction and exponent, surrounding white space.
NUMBER = ("TRY_CAST(NULLIF(regexp_extract({c}, '^" + SPACE + r"*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
          + SPACE + "*$', 1), '') AS DOUBLE)")

# Whole number such as '2019' or '2019.0'.
WHOLE = "TRY_CAST(NULLIF(regexp_extract({c}, '^" + SPACE + r"*([+-]?[0-9]+)(\.0*)?" + SPACE + "*$', 1), '') AS BIGINT)"

# Calendar date at the start of a text, without a time-zone shift.
LOCAL_DATE = ("COALESCE("
              "try_strptime(NULLIF(regexp_extract({c}, '^" + SPACE + "*([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})([T ].*)?$', 1), ''), '%Y-%m-%d'), "
              "try_strptime(NULLIF(regexp_extract({c}, '^" + SPACE + "*([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})([T ].*)?$', 1), ''), '%m/%d/%Y'), "
              "try_strptime(NULLIF(regexp_extract({c}, '^" + SPACE + "*([0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}})([T ].*)?$', 1), ''), '%Y/%m/%d'))")

# Month number from a messy month text.
MONTH = ("CAST(COALESCE("
         "TRY_CAST(NULLIF(regexp_extract(CAST({c} AS VARCHAR), '^" + SPACE + r"*\+?0*([1-9]|1[0-2])(\.0*)?" + SPACE + "*$', 1), '') AS INTEGER), "
         "month(" + LOCAL_DATE.replace("{c}", "CAST({c} AS VARCHAR)") + "), "
         "CASE substr(lower(regexp_replace(CAST({c} AS VARCHAR), '^" + SPACE + "+|" + SPACE + "+$', '', 'g')), 1, 3) "
         "WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 "
         "WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 "
         "WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END) AS INTEGER)")

# Instant in UTC from accepted date forms (the connection's time zone is UTC), by form name.
_TRIMMED = "regexp_replace({c}, '^" + SPACE + "+|" + SPACE + "+$', '', 'g')"
_INSTANT_TRIES = {
    "date": "try_strptime(CASE WHEN regexp_matches(" + _TRIMMED + ", '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN " + _TRIMMED + " END, '%Y-%m-%d')",
    "datetime": "try_strptime(CASE WHEN regexp_matches(" + _TRIMMED + ", '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN " + _TRIMMED + " END, '%Y-%m-%dT%H:%M:%S')",
    "datetime_offset": "timezone('UTC', try_strptime(CASE WHEN regexp_matches(" + _TRIMMED + ", '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([+-][0-9]{{2}}:[0-9]{{2}}|Z)$') THEN " + _TRIMMED + " END, '%Y-%m-%dT%H:%M:%S%z'))",
    "month_day_year": "try_strptime(CASE WHEN regexp_matches(" + _TRIMMED + ", '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN " + _TRIMMED + " END, '%m/%d/%Y')",
    "year_month_day": "try_strptime(CASE WHEN regexp_matches(" + _TRIMMED + ", '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') THEN " + _TRIMMED + " END, '%Y/%m/%d')",
    "rfc822": "try_strptime(NULLIF(regexp_extract({c}, '^" + SPACE + "*[A-Za-z]{{3}}, ([0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) (GMT|UTC)" + SPACE + "*$', 1), ''), '%d %b %Y %H:%M:%S')",
}


def instant(forms: tuple[str, ...] = tuple(_INSTANT_TRIES)) -> str:
    """Fragment reading a UTC instant from the named forms only."""
    return "COALESCE(" + ", ".join(_INSTANT_TRIES[f] for f in forms) + ")"


INSTANT = instant()


def fill(fragment: str, column: str) -> str:
    """A fragment applied to a column expression."""
    return fragment.replace("{{", "\x00").replace("}}", "\x01").replace("{c}", column) \
        .replace("\x00", "{").replace("\x01", "}")

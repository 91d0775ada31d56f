"""Column expressions that parse and format log and report text.

Everything here is a built-in Spark expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Unicode White_Space characters trimmed from keywords before they are
# normalised (the Java regex class \p{IsWhite_Space}, which includes U+2028).
_WHITE_SPACE_EDGES = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# An integer field: optional minus sign then ASCII digits, spaces around it.
_INT_PATTERN = r"\A-?[0-9]+\z"

# A saved report value: optional sign, digits, optional fraction and exponent.
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A click time in the yyyyMMddHHmmss form.
_CLICK_TIME_PATTERN = r"\A[0-9]{14}\z"


def as_col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_fields(col: str | Column) -> Column:
    """Split a line at every tab, keeping empty pieces (also trailing ones)."""
    return F.split(as_col(col), TAB, -1)


def field(parts: Column, index: int) -> Column:
    """Piece ``index`` of a split line, NULL when the line is shorter."""
    return F.get(parts, index)


def parse_int(col: str | Column) -> Column:
    """Strict 32-bit integer parse: NULL unless the trimmed text is -?digits in range.

    Full-width digits, '3.0', '+3' and the empty string are rejected; values
    out of the int range become NULL rather than failing the job.
    """
    trimmed = F.trim(as_col(col))
    return F.when(trimmed.rlike(_INT_PATTERN), trimmed.try_cast("int"))


def parse_decimal(col: str | Column) -> Column:
    """Parse a saved report value such as ' 78991 ' or '5.0E-4' as a double."""
    trimmed = F.trim(as_col(col))
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))


def first_field(col: str | Column) -> Column:
    """Text before the first tab; the whole text when it has no tab."""
    return F.substring_index(as_col(col), TAB, 1)


def after_first_tab(col: str | Column) -> Column:
    """Text after the first tab; NULL when there is no tab."""
    c = as_col(col)
    pos = F.instr(c, TAB)
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def is_click_time(col: str | Column) -> Column:
    """True when the value is exactly 14 ASCII digits."""
    return F.coalesce(as_col(col).rlike(_CLICK_TIME_PATTERN), F.lit(False))


def access_day(col: str | Column = "access_time") -> Column:
    """The yyyyMMdd day of a well-formed click time, NULL otherwise."""
    c = as_col(col)
    return F.when(is_click_time(c), F.substring(c, 1, 8))


def access_hour(col: str | Column = "access_time") -> Column:
    """The yyyyMMddHH hour of a well-formed click time, NULL otherwise."""
    c = as_col(col)
    return F.when(is_click_time(c), F.substring(c, 1, 10))


def click_timestamp(col: str | Column = "access_time", truncate_to_hour: bool = False) -> Column:
    """The click time read as yyyyMMddHHmmss in UTC, whatever the session zone.

    NULL for values that are not 14 digits or are not a real calendar time.
    """
    c = as_col(col)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    minute = F.lit(0) if truncate_to_hour else part(11, 2)
    second = F.lit(0) if truncate_to_hour else part(13, 2)
    ts = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                              minute, second, F.lit("UTC"))
    return F.when(is_click_time(c), ts)


def utc_day(seconds: str | Column) -> Column:
    """The yyyyMMdd day in UTC of seconds since 1970, whatever the session zone."""
    days = F.floor(as_col(seconds) / F.lit(86_400)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def url_host(col: str | Column = "url") -> Column:
    """Host of a url: text after the first '://' up to '/', '?', '#' or the end.

    ASCII letters are lower-cased; NULL when the url is empty or has no '://'.
    """
    c = as_col(col)
    pos = F.instr(c, "://")
    rest = c.substr(pos + 3, F.length(c))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.coalesce(pos > 0, F.lit(False)), ascii_lower)


def normalize_keyword(col: str | Column = "keyword") -> Column:
    """Trim Unicode white space at both ends, then lower-case by simple case mapping.

    Spark's ``lower`` follows full case mapping, which turns U+0130 into two
    characters and a word-final capital sigma into a final sigma.  Mapping those
    two letters first gives the one-to-one (simple) result.
    """
    trimmed = F.regexp_replace(as_col(col), _WHITE_SPACE_EDGES, "")
    return F.lower(F.translate(trimmed, "İΣ", "iσ"))


def null_as_empty(col: str | Column) -> Column:
    return F.coalesce(as_col(col), F.lit(""))

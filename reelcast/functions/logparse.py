"""Column expressions that parse raw stream lines ``TIME,USER,REST``.

Everything here is a native Spark expression (regular expressions, splits,
casts), so parsing runs inside whole-stage code generation on every executor
with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three line kinds, searched unanchored in the REST part.
WATCH_PATTERN = r"GET /data/m/([^/]+)/(\d+)\.mpg"
RATING_PATTERN = r"GET /rate/([^=]+)=([1-5])"
STATUS_PATTERN = r"status\s+(\d+)"
LATENCY_PATTERN = r"(\d+)\s+ms"
RESULT_TAIL_PATTERN = r",\s+\d+\s+ms\s*$"
# Accepted time text: ISO-8601 date and time with 'T' or a space, optional
# fraction and optional 'Z' or +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?\d*"
    r"(Z|[+-]\d{2}:\d{2})?$"
)

# White space characters removed from both ends of each field (the Unicode
# white space set: ASCII controls TAB..CR, FS..US, space, NEL, NBSP, and the
# Unicode space separators, line and paragraph separators).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(col, F.lit(WHITESPACE))


_EPOCH = "1970-01-01 00:00:00"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text -> wall-clock UTC ``TIMESTAMP_NTZ``; null when not valid.

    The text is validated against the accepted shapes, read as an instant
    (zone-less text is marked UTC explicitly, so the session zone never
    matters) and turned into UTC wall-clock time. Offsets are applied, so
    ``10:00+02:00`` becomes ``08:00``; impossible dates give null.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    instant_text = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    micros = F.unix_micros(instant_text.try_cast("timestamp"))
    wall = F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.when(text.rlike(ISO_TIME_PATTERN), wall)


def after_first(text: Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker`` (null when absent)."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, F.substr(text, pos + F.lit(len(marker))))


def split_result_list(result_raw: Column) -> Column:
    """Comma-separated id list -> array of stripped, non-empty ids (order kept)."""
    parts = F.transform(F.split(result_raw, ","), strip)
    return F.filter(parts, lambda x: x != F.lit(""))

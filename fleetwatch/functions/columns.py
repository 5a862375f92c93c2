"""Time, text and id expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
# Leading or trailing white space, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# Any Unicode dash or hyphen (general category Pd).
_DASH = r"\p{Pd}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c) -> Column:
    """Binary to text; byte sequences that are not valid UTF-8 become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def floor_time(c, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` that holds the timestamp."""
    step = int(seconds) * _MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(step)).cast("long") * F.lit(step))


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400 * _MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / F.lit(1e6)


def match_device_id(c) -> Column:
    """Join form of a typed-in device id: white space trimmed, lower case."""
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def canonical_device_id(c) -> Column:
    """Canonical device id: trimmed, lower case, every Unicode dash turned into '-'."""
    return F.regexp_replace(match_device_id(c), _DASH, "-")


def finite(c) -> Column:
    """The value, or NULL for NaN and infinities."""
    return F.when(F.abs(_col(c)) < float("inf"), _col(c))

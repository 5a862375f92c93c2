"""Parsing of the JSON reading payload.

The payload is parsed once with a fixed schema (``PAYLOAD_SCHEMA``).  JSON
options pin the behaviour the cleaning rules rely on: single-quoted strings are
accepted, field names match exactly, a timestamp without an offset is read as
UTC whatever the session time zone, and a JSON integer is epoch seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.schemas import PAYLOAD_SCHEMA, PAYLOAD_TEXT_SCHEMA

# The wire's own time format is tried first; other ISO-8601 forms and epoch seconds go
# through Spark's fallback parser.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "enableDateTimeParsingFallback": "true",
}

# A measure's text is valid when, trimmed, it is a decimal number (optionally
# with an exponent) or one of the three IEEE special values as JSON writes them.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_NUMBERS = ("NaN", "Infinity", "-Infinity")
_SPACE = " \t\n\r\f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload_column(c, schema=PAYLOAD_SCHEMA) -> Column:
    """Permissive parse into ``schema``; text that is not a JSON object gives all-NULL fields."""
    return F.from_json(_col(c), schema, JSON_OPTIONS)


def parse_payload_text(c) -> Column:
    """The six payload fields as raw text: strings unquoted, other values as JSON text."""
    return F.from_json(_col(c), PAYLOAD_TEXT_SCHEMA, JSON_OPTIONS)


def _closes_once(text: Column) -> Column:
    return text.rlike(r"\}\s*$") & ~text.rlike(r"\}\s*[^,}\]\s]")


def ends_with_object(c) -> Column:
    """False when text follows the JSON object.

    In valid JSON a closing brace outside a string is followed by the end, a
    comma or another closing bracket.  Strings are blanked only in the rare
    texts that break this pattern as they stand.
    """
    blanked = F.regexp_replace(_col(c), r"""\"(?:[^"\\]++|\\.)*+\"|'(?:[^'\\]++|\\.)*+'""", "0")
    return _closes_once(_col(c)) | _closes_once(blanked)


def is_json_object(c) -> Column:
    """True when the text is a complete JSON object (its top-level keys can be listed) and nothing else."""
    return F.json_object_keys(_col(c)).isNotNull() & ends_with_object(c)


def _top_level_text(raw, field: str) -> Column:
    """The payload's own ``field`` if it is a JSON string; NULL for other types and for text only Spark's lenient reader takes."""
    value = F.try_variant_get(F.try_parse_json(_col(raw)), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _strict_json(raw) -> Column:
    return F.try_parse_json(_col(raw)).isNotNull()


def device_id_value(raw, device_id) -> Column:
    """The parsed device id if the payload gives it as a string or a number; NULL for true, false, objects and lists.

    Only ids that look like another type are read again to learn their type.
    """
    doubtful = _col(device_id).rlike(r"^(true|false|\{[\s\S]*|\[[\s\S]*)$")
    quoted = F.when(_strict_json(raw), _top_level_text(raw, "device_id").isNotNull()).otherwise(
        _col(raw).rlike(r"""["']device_id["']\s*:\s*["']"""))
    return F.when(F.when(doubtful, quoted).otherwise(F.lit(True)), _col(device_id))


def event_time_value(raw, event_time) -> Column:
    """The parsed event time unless its text lacks a date, such as a bare clock time or year.

    A search of the text finds the few payloads with an undated field of that
    name at any depth; only those are read again, to judge their own field.
    """
    suspect = _col(raw).rlike(r"""["']event_time["']\s*:\s*["'](?!\s*\d{4}-\d{2}-\d{2})""")
    text = _top_level_text(raw, "event_time")
    dated = F.when(_strict_json(raw), text.isNull() | text.rlike(r"^\s*\d{4}-\d{2}-\d{2}")).otherwise(F.lit(False))
    return F.when(F.when(suspect, dated).otherwise(F.lit(True)), _col(event_time))


def measure_value(c) -> Column:
    """Text of a JSON number, or text holding a number, to double; anything else NULL."""
    t = F.trim(_col(c), F.lit(_SPACE))
    ok = t.rlike(NUMBER_TEXT) | t.isin(*SPECIAL_NUMBERS)
    return F.when(ok, t.try_cast("double"))

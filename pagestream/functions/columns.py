"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagestream.schemas import STRICT_JSON

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# ISO-8601 date-time as the feed writes it: date 'T' time, optional fraction,
# optional zone ('Z' or +HH:MM / -HH:MM). No zone means UTC.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

# Hour label used by every report document, e.g. 2024-01-15T05:00.
HOUR_LABEL_FORMAT = "yyyy-MM-dd'T'HH:00"


def utf8_text(value: Column | str) -> Column:
    """Decode message bytes as UTF-8, replacing invalid sequences with U+FFFD.

    ``decode`` raises on malformed input under ANSI mode, and a plain cast keeps
    the invalid bytes, so the cast is followed by ``make_valid_utf8``.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def iso_instant(text: Column | str, whole_seconds: bool = True) -> Column:
    """Parse ISO-8601 text to a UTC timestamp, by default cut to the whole second.

    Text that is not an ISO-8601 date-time (empty, words, impossible dates such
    as February 30th) gives null. An offset is converted to UTC; text without a
    zone is read as UTC whatever the session time zone is.
    """
    col = F.col(text) if isinstance(text, str) else text
    zoned = F.when(col.rlike(_ZONE_SUFFIX), col).otherwise(F.concat(col, F.lit("Z")))
    parsed = zoned.try_cast("timestamp")
    return F.when(col.rlike(ISO_INSTANT_PATTERN), F.date_trunc("second", parsed) if whole_seconds else parsed)


def fits_int32(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(INT32_MIN, INT32_MAX)


def as_int32(col: Column | str) -> Column:
    """Cast a 64-bit id to INT, null when it is beyond the signed 32-bit range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(fits_int32(c), c.cast("int"))


def hour_label(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, HOUR_LABEL_FORMAT)


def is_json_scalar_text(v: Column) -> Column:
    """Whether a VARIANT holds a JSON string or number, the token kinds a text field accepts."""
    kind = F.schema_of_variant(v)
    return kind.isin("STRING", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def json_text_field(text: Column, payload: Column, path: str, variant_ddl: str) -> Column:
    """A text field as read with a STRING schema, nulled when its JSON token was not a string or number.

    A STRING schema returns the raw JSON of any token, so a boolean, object or
    array shows up as text too. Only such ambiguous text ('true', 'false', or
    starting with '{' or '[') is re-read, as VARIANT, to learn the token's
    kind; other rows never pay for the second parse.
    """
    ambiguous = text.isin("true", "false") | text.startswith("{") | text.startswith("[")
    token = F.from_json(payload, variant_ddl, STRICT_JSON)
    for part in path.split("."):
        token = token.getField(part)
    return F.when(ambiguous, F.when(is_json_scalar_text(token), text)).otherwise(text)


def ts_literal(value: _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant given as a naive or aware datetime."""
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def parse_utc(value: str | _dt.datetime) -> _dt.datetime:
    """Read a bound given by a caller: ISO-8601 text or a datetime, as naive UTC.

    An offset converts to UTC, a fraction of a second is cut, no offset means UTC.
    """
    if isinstance(value, _dt.datetime):
        d = value
    else:
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        d = _dt.datetime.fromisoformat(text)
    if d.tzinfo is not None:
        d = d.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return d.replace(microsecond=0)


def dt_text_prefilter(dt_text: Column | str, lo: _dt.datetime, hi: _dt.datetime) -> Column:
    """A conservative text-range test on raw ISO event times, pushable to Parquet.

    Any ISO text whose UTC instant lies in [lo, hi) has a local date within one
    day of it (offsets stay within +-14h), so comparing the raw text with
    date prefixes keeps every candidate while letting the scan skip row groups
    by their min/max statistics. The exact test is applied after parsing.
    """
    c = F.col(dt_text) if isinstance(dt_text, str) else dt_text
    low = (lo - _dt.timedelta(days=1)).strftime("%Y-%m-%d")
    high = (hi + _dt.timedelta(days=2)).strftime("%Y-%m-%d")
    return (c >= F.lit(low)) & (c < F.lit(high))

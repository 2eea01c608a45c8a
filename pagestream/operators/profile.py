"""Which fields and types the feed's payloads really have, beside those that the fixed schema expects."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestream.operators import parse

#: The type that cleaning expects of each field it reads.
EXPECTED = {
    "meta.domain": "string", "meta.request_id": "string", "performer.user_text": "string", "dt": "string", "page_title": "string",
    "performer.user_id": "integer", "page_id": "integer", "performer.user_is_bot": "boolean",
}


class _Object(list):
    """A JSON object as its (key, value) pairs, repeated keys included."""


def _not_json(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


# Numbers are read as the name of their type; their value doesn't matter and may be of any length.
_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_int=lambda _: int, parse_float=lambda _: float, parse_constant=_not_json)
_TYPES = {_Object: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def field_types(payload: str) -> set[tuple[str, str]]:
    """Every (path, type) in a payload; none if it is broken, nested too deeply to read, or no JSON object."""
    text = payload.lstrip(" \t\r\n")
    if not text.startswith("{"):
        return set()
    try:
        top, _ = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), list(top)
    while left:
        path, value = left.pop()
        if value is int or value is float:
            found.add((path, "integer" if value is int else "decimal"))
            continue
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, _Object):
            left += [(f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    return found


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fields of each payload, counted within the batch."""
    for batch in batches:
        seen: dict[tuple[str, str], list] = {}
        for payload, at in zip(batch.column("payload").to_pylist(), batch.column("at").to_pylist()):
            for field in field_types(payload):
                n, first, last = seen.get(field, (0, at, at))
                seen[field] = [n + 1, min(first, at), max(last, at)]
        # A key may hold half of a surrogate pair, which is no text; it is shown as a question mark.
        columns = [[path.encode("utf-8", "replace").decode() for path, _ in seen], [kind for _, kind in seen], *([row[k] for row in seen.values()] for k in range(3))]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "json_type", "n", "first", "last"])


def payload_fields(messages: DataFrame) -> DataFrame:
    """``path, json_type, expected_type, payloads, first_seen, last_seen`` for every field and type in the feed.

    Keys are joined by dots, elements of an array have its path and ``[]``. The fields of
    a payload are not known beforehand, so payloads are read in Arrow batches, which
    return counts only.
    """
    payloads = parse.data_payloads(parse.decode_lines(parse.distinct_messages(messages), keep=["timestamp"]))
    fields = payloads.select("payload", F.unix_micros("timestamp").alias("at")).mapInArrow(_profile, "path string, json_type string, n long, first long, last long")
    expected = F.create_map(*[F.lit(x) for pair in EXPECTED.items() for x in pair])
    return fields.groupBy("path", "json_type").agg(F.sum("n").alias("payloads"), F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen")).select(
        "path", "json_type", F.try_element_at(expected, "path").alias("expected_type"), "payloads", "first_seen", "last_seen")

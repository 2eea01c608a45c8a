"""A plain-Python statement of the feed rules, used to check the Spark jobs line by line.

It reads the captured messages with pyarrow and applies the rules one message
at a time, which is fine for the small test tables and independent of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?")
INT32 = (-(2**31), 2**31 - 1)


class _Int(int):
    """An int that remembers its JSON text."""

    def __new__(cls, text: str):
        obj = super().__new__(cls, int(text))
        obj.text = text
        return obj


class _Float(float):
    """A float that remembers its JSON text."""

    def __new__(cls, text: str):
        obj = super().__new__(cls, float(text))
        obj.text = text
        return obj


_DECODER = json.JSONDecoder(parse_int=_Int, parse_float=_Float)


def messages(folder: str) -> list[dict]:
    """Distinct messages by (topic, partition, offset)."""
    rows = pq.read_table(f"{folder}/feed_messages.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def line_of(value: bytes) -> str:
    return value.decode("utf-8", errors="replace")


def json_object(text: str):
    """The leading JSON value of ``text`` if it is an object (trailing text ignored), else None."""
    start = len(text) - len(text.lstrip(" \t\n\r"))
    try:
        value, _ = _DECODER.raw_decode(text, start)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (_Int, _Float)):
        return v.text
    return None


def _int(v):
    if isinstance(v, _Int) and INT32[0] <= v <= INT32[1]:
        return int(v)
    return None


def _bool(v):
    return v if isinstance(v, bool) else None


def flat_fields(obj: dict | None) -> dict:
    """The eight flat fields of a payload object, nulls kept; created_at is raw text."""
    obj = obj or {}
    meta = obj.get("meta") if isinstance(obj.get("meta"), dict) else {}
    perf = obj.get("performer") if isinstance(obj.get("performer"), dict) else {}
    return {
        "domain": _text(meta.get("domain")),
        "request_id": _text(meta.get("request_id")),
        "user_id": _int(perf.get("user_id")),
        "user_text": _text(perf.get("user_text")),
        "user_is_bot": _bool(perf.get("user_is_bot")),
        "created_at": _text(obj.get("dt")),
        "page_title": _text(obj.get("page_title")),
        "page_id": _int(obj.get("page_id")),
    }


def iso_instant(text: str | None):
    if text is None or not ISO.fullmatch(text):
        return None
    t = text[:-1] + "+00:00" if text.endswith("Z") else text
    main, _, _ = t.partition(".")
    zone = ""
    m = re.search(r"[+-]\d{2}:\d{2}$", t)
    if m:
        zone = m.group(0)
    try:
        value = dt.datetime.fromisoformat(main[:19] + zone)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def clean_event(fields: dict):
    ts = iso_instant(fields["created_at"])
    if ts is None or any(v is None for v in fields.values()):
        return None
    return {**fields, "created_at": ts}


def reject_reason(line: str):
    if line[:5].lower() != "data:":
        return None
    if not line.startswith("data: "):
        return "prefix"
    obj = json_object(line[6:])
    if obj is None:
        return "json"
    fields = flat_fields(obj)
    if any(v is None for v in fields.values()):
        return "field"
    if iso_instant(fields["created_at"]) is None:
        return "time"
    return None

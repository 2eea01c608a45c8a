"""From raw feed lines and archived payloads to clean page events.

The feed is a server-sent-events stream: one message per line, and only lines
starting exactly with ``data: `` carry an event. The rest of such a line is a
JSON payload read against a fixed two-level schema; a clean page event is one
whose eight fields are all present, typed and whose event time is ISO-8601.

Every step is a column expression, so the same functions serve batch jobs and
micro-batches of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestream.functions.columns import (
    as_int32,
    iso_instant,
    json_text_field,
    utf8_text,
)
from pagestream.schemas import PAGE_EVENT_COLUMNS, PAYLOAD_READ_DDL, PAYLOAD_TEXT_FIELDS, STRICT_JSON

DATA_PREFIX = "data: "
MESSAGE_ID = ["topic", "partition", "offset"]

def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a repeated delivery is a copy."""
    return messages.dropDuplicates(MESSAGE_ID)


def decode_lines(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message bytes to text (invalid UTF-8 becomes U+FFFD) in a ``line`` column."""
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    return messages.select(*keep, utf8_text("value").alias("line"))


def is_data_line(line: Column) -> Column:
    """Lines carrying an event start exactly with 'data: ' (case and space matter)."""
    return line.startswith(DATA_PREFIX)


def data_payloads(lines: DataFrame) -> DataFrame:
    """Keep event-carrying lines and strip the six-character prefix into ``payload``.

    The payload is not trimmed and multi-line payloads are not joined.
    """
    return (lines.where(is_data_line(F.col("line")))
            .withColumn("payload", F.substring("line", len(DATA_PREFIX) + 1, 1 << 30)))


def parse_payloads(df: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Parse ``payload`` against the fixed schema into meta, performer, dt, page_id, page_title.

    Keys match case-sensitively and other keys are ignored; text after the
    closing brace is ignored. A field of the wrong type, an integer beyond
    signed 32 bits or a missing key gives null for that field alone. A payload
    that is not a JSON object gives nulls everywhere. Numbers are accepted in
    text fields and kept as their text.

    The parsed struct is produced by a generator so that filters applied later
    do not copy the JSON parse once per referenced field.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != payload]
    parsed = F.from_json(F.col(payload), PAYLOAD_READ_DDL, STRICT_JSON)
    raw = df.select(*keep, F.col(payload).alias("_payload"), F.inline_outer(F.array(parsed)))

    def text(path: str) -> Column:
        return json_text_field(F.col(path), F.col("_payload"), path, PAYLOAD_TEXT_FIELDS[path])

    typed = F.struct(
        F.struct(text("meta.domain").alias("domain"), text("meta.request_id").alias("request_id")).alias("meta"),
        F.struct(text("performer.user_text").alias("user_text"),
                 F.col("performer.user_is_bot").alias("user_is_bot"),
                 F.col("performer.user_id").alias("user_id")).alias("performer"),
        text("dt").alias("dt"),
        F.col("page_id"),
        text("page_title").alias("page_title"),
    )
    return _computed_once(raw, keep, typed)


def _computed_once(df: DataFrame, keep: list[str], fields: Column) -> DataFrame:
    """Select ``keep`` plus the fields of the struct ``fields``, each evaluated once per row.

    The struct is emitted through a generator: filters on its fields then
    stay above it instead of being pushed below with the expressions inlined,
    which would repeat them once per reference.
    """
    return df.select(*keep, F.inline_outer(F.array(fields)))


def flatten_payloads(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested payload to the eight flat columns; ``created_at`` is still the raw ``dt`` text."""
    keep = keep if keep is not None else [
        c for c in parsed.columns if c not in ("meta", "performer", "dt", "page_id", "page_title")]
    return parsed.select(
        *keep,
        F.col("meta.domain").alias("domain"),
        F.col("meta.request_id").alias("request_id"),
        F.col("performer.user_id").alias("user_id"),
        F.col("performer.user_text").alias("user_text"),
        F.col("performer.user_is_bot").alias("user_is_bot"),
        F.col("dt").alias("created_at"),
        F.col("page_title"),
        F.col("page_id"),
    )


def all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_flat_events(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed page events: ``created_at`` parsed to UTC whole seconds, incomplete rows dropped."""
    keep = keep or []
    fields = F.struct(*[iso_instant("created_at").alias("created_at") if c == "created_at" else F.col(c)
                        for c in PAGE_EVENT_COLUMNS])
    typed = _computed_once(flat, keep, fields)
    return typed.where(all_present(PAGE_EVENT_COLUMNS))


def feed_clean_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw topic messages to clean page events, one row per distinct message id.

    Lines are filtered and parsed before the message-id deduplication, so the
    shuffle carries only the eight narrow event columns of event lines.
    """
    keep = keep or []
    carried = MESSAGE_ID + [c for c in keep if c not in MESSAGE_ID]
    payloads = data_payloads(decode_lines(messages, keep=carried)).drop("line")
    events = clean_flat_events(flatten_payloads(parse_payloads(payloads, keep=carried), keep=carried), keep=carried)
    return events.dropDuplicates(MESSAGE_ID).select(*keep, *PAGE_EVENT_COLUMNS)


def line_clean_events(lines: DataFrame) -> DataFrame:
    """Text feed lines (column ``line``) to clean page events, one per event line."""
    payloads = data_payloads(lines.select("line"))
    return clean_flat_events(flatten_payloads(parse_payloads(payloads, keep=[]), keep=[]))


def reject_reason(line: Column, parsed_ok: Column, fields_ok: Column, time_ok: Column) -> Column:
    """First failing check of a candidate event line, null when it passes all."""
    return (F.when(~is_data_line(line), F.lit("prefix"))
            .when(~parsed_ok, F.lit("json"))
            .when(~fields_ok, F.lit("field"))
            .when(~time_ok, F.lit("time")))


def quarantine_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Candidate event lines (start 'data:' in any case) that fail, with the first reason.

    'prefix': not exactly 'data: '; 'json': the rest is not a JSON object;
    'field': one of the eight fields is missing, null, wrongly typed or out of
    range; 'time': dt is not an ISO-8601 time.
    """
    keep = keep if keep is not None else [c for c in lines.columns]
    candidates = lines.where(F.lower(F.substring("line", 1, 5)) == F.lit("data:"))
    rest = F.when(is_data_line(F.col("line")), F.substring("line", len(DATA_PREFIX) + 1, 1 << 30))
    with_payload = candidates.withColumn("payload", rest)
    parsed = parse_payloads(with_payload.withColumn("_is_object", F.from_json("payload", "map<string,string>", STRICT_JSON).isNotNull()),
                            keep=keep + ["_is_object"])
    flat = flatten_payloads(parsed, keep=keep + ["_is_object"])
    fields_ok = all_present(PAGE_EVENT_COLUMNS)
    reason = reject_reason(F.col("line"), F.col("_is_object"), fields_ok,
                           iso_instant("created_at").isNotNull())
    return (flat.select(*keep, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------------------
# Archived payloads (already typed by the archive's own schema)
# ---------------------------------------------------------------------------

def archive_flat_events(archive: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Archived payloads to the eight flat columns; ids beyond 32 bits become null."""
    keep = keep or []
    return archive.select(
        *keep,
        F.col("meta.domain").alias("domain"),
        F.col("meta.request_id").alias("request_id"),
        as_int32(F.col("performer.user_id")).alias("user_id"),
        F.col("performer.user_text").alias("user_text"),
        F.col("performer.user_is_bot").alias("user_is_bot"),
        F.col("dt").alias("created_at"),
        F.col("page_title"),
        as_int32(F.col("page_id")).alias("page_id"),
    )


def archive_clean_events(archive: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Complete, typed page events from the archive; repeated rows stay repeated."""
    flat = archive_flat_events(archive, keep=keep)
    extra = [c for c in flat.columns if c not in PAGE_EVENT_COLUMNS]
    return clean_flat_events(flat, keep=extra)


def archive_drop_status(archive: DataFrame) -> Column:
    """Why the cleaning step keeps or drops an archived row, first that applies."""
    present = all_present([])
    for c in ["meta.domain", "meta.request_id", "performer.user_id", "performer.user_text",
              "performer.user_is_bot", "dt", "page_id", "page_title"]:
        present = present & F.col(c).isNotNull()
    ids_ok = as_int32("page_id").isNotNull() & as_int32("performer.user_id").isNotNull()
    return (F.when(~present, F.lit("missing"))
            .when(~ids_ok, F.lit("bad_id"))
            .when(iso_instant("dt").isNull(), F.lit("bad_time"))
            .otherwise(F.lit("kept")))


def event_messages(events: DataFrame) -> DataFrame:
    """Clean events as keyless topic messages: a UTF-8 JSON object per event.

    ``created_at`` is written as 'yyyy-MM-ddTHH:mm:ssZ'; ids and the bot flag
    as JSON numbers and booleans; text as it is.
    """
    body = F.struct(
        "domain", "request_id", "user_id", "user_text", "user_is_bot",
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("created_at"),
        "page_title", "page_id")
    return events.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(F.to_json(body), "UTF-8").alias("value"))

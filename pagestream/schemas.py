"""Every schema the jobs read or write, declared once and never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# A message as a topic source delivers it (also the layout of captured feeds).
FEED_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The archive of received page-creation payloads, with the payload's nesting.
ARCHIVED_EVENT = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("uri", T.StringType()),
    ])),
    T.StructField("wiki", T.StringType()),
    T.StructField("performer", T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("user_text", T.StringType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("user_edit_count", T.LongType()),
    ])),
    T.StructField("dt", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_namespace", T.IntegerType()),
    T.StructField("rev_id", T.LongType()),
    T.StructField("comment", T.StringType()),
])

# The fixed two-level payload schema of a feed line, as parsed.
PAYLOAD_READ_DDL = (
    "meta STRUCT<domain: STRING, request_id: STRING>, "
    "performer STRUCT<user_text: STRING, user_is_bot: BOOLEAN, user_id: INT>, "
    "dt STRING, page_id INT, page_title STRING"
)
# Paths of the text fields, and for each a schema reading only that field as VARIANT.
PAYLOAD_TEXT_FIELDS = {
    "meta.domain": "meta STRUCT<domain: VARIANT>",
    "meta.request_id": "meta STRUCT<request_id: VARIANT>",
    "performer.user_text": "performer STRUCT<user_text: VARIANT>",
    "dt": "dt VARIANT",
    "page_title": "page_title VARIANT",
}

# The clean, flat page event: no nulls once cleaned.
# Single quotes and bare NaN are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAGE_EVENT_COLUMNS = [
    "domain", "request_id", "user_id", "user_text", "user_is_bot",
    "created_at", "page_title", "page_id",
]
PAGE_EVENT = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("user_text", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_id", T.IntegerType()),
])

# Report documents.
HOURLY_DOC = T.StructType([
    T.StructField("time_start", T.StringType()),
    T.StructField("time_end", T.StringType()),
    T.StructField("statistics", T.ArrayType(T.StructType([
        T.StructField("domain", T.StringType()),
        T.StructField("created_pages", T.LongType()),
    ]))),
])
BOT_DOC = T.StructType([
    T.StructField("time_start", T.StringType()),
    T.StructField("time_end", T.StringType()),
    T.StructField("statistics", T.ArrayType(T.StructType([
        T.StructField("domain", T.StringType()),
        T.StructField("created_by_bots", T.LongType()),
    ]))),
])
TOP_USERS_DOC = T.StructType([
    T.StructField("time_start", T.StringType()),
    T.StructField("time_end", T.StringType()),
    T.StructField("users", T.ArrayType(T.StructType([
        T.StructField("user_id", T.IntegerType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("page_titles", T.ArrayType(T.StringType())),
        T.StructField("total_pages", T.LongType()),
    ]))),
])

# A key of the creation log with the hour in which it first arrived, and the pages per
# hour of creation, domain, bot flag and hour of arrival.
ARRIVED_KEY = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("page_id", T.IntegerType()),
    T.StructField("arrived", T.TimestampType()),
])
HOURLY_CELL = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("pages", T.LongType()),
])

# A report document as a refresh stored it.
REFRESH_DOC = T.StructType([
    T.StructField("refresh_at", T.TimestampType()),
    T.StructField("report", T.StringType()),
    T.StructField("time_start", T.StringType()),
    T.StructField("time_end", T.StringType()),
    T.StructField("statistics", T.ArrayType(T.StructType([
        T.StructField("domain", T.StringType()),
        T.StructField("pages", T.LongType()),
    ]))),
    T.StructField("users", TOP_USERS_DOC["users"].dataType),
])

# The page store: the latest title of each page, with 64-bit ids.
STORED_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

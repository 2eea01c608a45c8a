"""Chat formatting with any template, located from outside by rendering one turn more at a time.

A template is a function from a list of (role, text) to a string. Nothing else is
known about it: the outputs for successive prefixes of a conversation are compared.
What is new in an output is the span of its last turn; an output that does not
begin with the one before shows a template that rewrites history. Two probes that
differ in the last text only show where in its span that text lies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
SPANS = "array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>"
RESULT = f"conv_id long, n_turns long, formatted string, rewrites_history boolean, spans {SPANS}"
_SPANS = pa.list_(pa.struct([("role", pa.string()), *((name, pa.int32()) for name in ("start", "end", "text_start", "text_end"))]))


@lru_cache(4096)
def escaped(text: str) -> str:
    """Text in which no control string can occur: ``\\``, ``<`` and ``[`` get a backslash before them."""
    return re.sub(r"([\\<\[])", r"\\\1", text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def marked_turns(turns: Turns) -> str:
    """The default template: ``<s>[role]text</s>`` for each turn, with roles and texts escaped."""
    return "".join([f"<s>[{escaped(role)}]{escaped(text)}</s>" for role, text in turns])


def locate(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, bool, list[dict]]:
    """The formatted conversation, whether its template rewrites history, and the span of each turn and its text.

    When history is rewritten, a turn's span is what differs from the output
    before, and later outputs may have moved it.
    """
    before, rewritten, spans = template([]), False, []
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        start = len(before)
        if not now.startswith(before):
            rewritten, start = True, len(commonprefix([before, now]))
        one, other, none = (template([*turns[:k], (role, probe)]) for probe in ("x", "y", ""))
        text_start = len(commonprefix([one[start:], other[start:]])) + start
        spans.append({"role": role, "start": start, "end": len(now), "text_start": text_start, "text_end": text_start + len(now) - len(none)})
        before = now
    return before, rewritten, spans


def format_conversations(conversations: DataFrame, template: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """One row for each conversation: its text, and the spans of its turns in code points, ends exclusive.

    Turns are ordered by turn, then role and text; repeated rows are turns of their
    own, null roles and texts are empty. The text spans of the assistant's turns are
    the loss mask. Rows without a conv_id form a conversation without one; other
    columns are ignored. A conversation must fit in memory, as must its output.
    """
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [locate([(t["role"], t["text"]) for t in turns.as_py()], template) for turns in batch.column("turns")]
            texts, rewritten, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(map(len, spans), pa.int64()), pa.array(texts, pa.string()), pa.array(rewritten, pa.bool_()), pa.array(spans, _SPANS)],
                ["conv_id", "n_turns", "formatted", "rewrites_history", "spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).mapInArrow(rendered, RESULT)


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the text under the loss mask, read from the output of the default template alone.

    Adds ``turns`` (role and text) and ``loss_text`` to each row.
    """
    turn = re.compile(r"<s>\[((?:\\.|[^\\\]])*)\]((?:\\.|[^\\<])*)</s>", re.S)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": unescaped(m[1]), "text": unescaped(m[2])} for m in turn.finditer(t)] for t in texts]
            loss = ["".join(unescaped(t[s["text_start"]:s["text_end"]]) for s in spans.as_py() if s["role"] == "assistant") for t, spans in zip(texts, batch.column("spans"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(loss, pa.string())],
                [*batch.schema.names, "turns", "loss_text"])

    return formatted.mapInArrow(read, f"{RESULT}, turns array<struct<role:string,text:string>>, loss_text string")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """For every conversation, digests of its turns and of the text a model learns from, read back from the output."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_back(format_conversations(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "rewrites_history")

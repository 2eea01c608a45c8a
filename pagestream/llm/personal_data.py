"""Finding personal data: anchors found by Aho-Corasick, spans grown around them by local parsers.

An automaton scans each text once for anchors: at-signs, plus signs, digits,
schemes such as ``https://`` and identifier cues such as ``IBAN``. Around each
anchor a small parser takes the run of characters its kind allows, and matches and
validates within that run only. Because a match never leaves its run, this finds
exactly what a scan of the whole text by the kind's pattern would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.sources.files import table_path

#: Kinds in the order results list them; the first four are counted on their own.
KINDS = ("email", "ip", "card", "phone", "url", "account")
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What follows the at-sign of an e-mail address, and the characters that may precede it.
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset(DIGITS + LETTERS + "._%+-")
#: None of these tries again within a run of characters that has failed, so long runs take linear time.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Characters that a match of each kind can hold, and its least length.
RUNS = {
    "email": (MAIL_NAME | {"@"}, 5),
    "ip": (frozenset(DIGITS + "."), 7),
    "card": (frozenset(DIGITS + " -"), 13),
    "phone": (frozenset(DIGITS + " ().+-"), 9),
}
SCHEMES = ("http://", "https://", "ftp://")
URL = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
CUES = ("iban", "account", "acct", "konto", "passport")
NUMBER = re.compile(r"(?: (?:no|number|nr)\.?)?[ :#=]{0,3}([A-Za-z]{0,4}[0-9](?:[ -]?[A-Za-z0-9]){4,33})")
#: Characters in an IBAN by country code.
IBAN_LENGTHS = {code: int(size) for size, codes in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA",
    "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM",
    "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for code in codes.split()}
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kinds in [("@", ("email",)), ("+", ("phone",)), *((d, ("ip", "card")) for d in DIGITS)]:
        found.add_word(anchor, (kinds, 1))
    for scheme in SCHEMES:
        found.add_word(scheme, (("url",), len(scheme)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (("account",), len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = [c for c in found if c in DIGITS]
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn("".join(digits))
    return kind != "phone" or 9 <= len(digits) <= 15


def valid_iban(number: str) -> bool:
    packed = re.sub("[ -]", "", number).upper()
    turned = "".join(str(int(c, 36)) for c in packed[4:] + packed[:4])
    return 15 <= len(packed) <= 34 and packed[:2].isalpha() and int(turned) % 97 == 1


def iban_end(number: str) -> int:
    """Where the IBAN that ``number`` begins with ends, or 0; for unlisted countries, the last end of a group with a right checksum."""
    at = [m.end() for m in re.finditer("[A-Za-z0-9]", number)]
    groups = [m.end() for m in re.finditer("[A-Za-z0-9]+", number)]
    size = IBAN_LENGTHS.get(number[:2].upper())
    ends = groups[::-1] if size is None else [at[size - 1]] if size <= len(at) and at[size - 1] in groups else []
    return next((end for end in ends if valid_iban(number[:end])), 0)


def number_end(number: str) -> int:
    """The end of the last group with a digit; a group of letters that are not all capitals belongs to the text after the number."""
    end = 0
    for group in re.finditer("[A-Za-z0-9]+", number):
        if any(c in DIGITS for c in group[0]):
            end = group.end()
        elif not group[0].isupper():
            break
    return end


def addresses(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """E-mail addresses in a run of their characters: the host after each at-sign first, then the name before it."""
    found, at = [], text.find("@", start, end)
    while at >= 0:
        host, name = MAIL_HOST.match(text, at + 1, end), at
        while host and name > start and text[name - 1] in MAIL_NAME:
            name -= 1
        if name < at:
            found.append((name, host.end()))
            start = host.end()
        at = text.find("@", at + 1, end)
    return found


def expand(text: str, at: int, kind: str, done: int) -> tuple[list[tuple[int, int]], int]:
    """Spans of ``kind`` in the run of allowed characters around ``at``, and where that run ends."""
    allowed, least = RUNS[kind]
    start, end = at, at + 1
    while start > done and text[start - 1] in allowed:
        start -= 1
    while end < len(text) and text[end] in allowed:
        end += 1
    if end - start < least:
        return [], end
    if kind == "email":
        return addresses(text, start, end), end
    return [m.span() for m in PATTERNS[kind].finditer(text, start, end) if valid(kind, m.group())], end


def follow(text: str, at: int, kind: str, size: int) -> tuple[list[tuple[int, int]], int]:
    """The web address or account number that a scheme or cue ending at ``at`` opens."""
    if kind == "url":
        m = URL.match(text, at)
        if not m:
            return [], at
        return [(at - size, at + len(m.group().rstrip(".,;:!?)")))], m.end()
    m = NUMBER.match(text, at)
    if not m:
        return [], at
    size = iban_end(m[1]) or (0 if text[at - size:at].lower() == "iban" else number_end(m[1]))
    if sum(c in DIGITS for c in m[1][:size]) < 5:
        return [], at
    return [(m.start(1), m.start(1) + size)], m.start(1) + size


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind as listed and start; ends are exclusive."""
    done, found = dict.fromkeys(KINDS, 0), {kind: [] for kind in KINDS}
    for last, (kinds, size) in anchors().iter(text):
        for kind in kinds:
            if last >= done[kind]:
                grown = expand(text, last, kind, done[kind]) if kind in RUNS else follow(text, last + 1, kind, size)
                found[kind] += grown[0]
                done[kind] = max(grown[1], last + 1)
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in spans_of(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every document: kind, start and end (code points, end exclusive).

    Spans of one kind never overlap; those of different kinds may. A null or
    empty text has no spans. Repeated rows give repeated results; columns other
    than doc_id and text are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, spans {SPANS}")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the counted spans, and all spans.

    Spans read ``kind:start:end``, joined by commas.
    """
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counted = F.filter("spans", lambda s: s.kind.isin(*KINDS[:4]))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(counted), 256).alias("base_sha256"), listed("spans").alias("spans"))

"""Byte-level BPE through a trie of distinct words, so that shared prefixes are encoded once.

BPE has a useful property: the encoding of a prefix that ends where a token ends is a
prefix of the encoding. So a word's encoding is known from the last token of each of
its prefixes, and for every prefix exactly one token fits: it ends there, and merging
would join nothing across its border with the token before. The distinct words of a
text are inserted in sorted order, which walks the trie depth first; only nodes that
no earlier word had get a last token of their own. Reading the last tokens from the
end of a word back to its start gives its ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagestream.llm.byte_bpe import PATTERN
from pagestream.sources.files import table_path

MODEL = "byte_bpe_50k.json"
#: A task forgets its words and starts a new trie beyond so many of either.
KNOWN_WORDS, NODES = 150_000, 400_000
#: Longer words share nothing worth keeping and leave the trie again.
LONG_WORD = 200
#: Documents encoded or decoded between two outputs.
ROWS = 500
#: Characters outside the long settled ranges may be letters in one Unicode version only; texts with them are split by the tokenizer itself.
UNSETTLED = re.compile(r"[^\x00-\u0557\u2010-\u2070\u3000-\u303F\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FEF\uAC00-\uD7A3]")
IDS = "doc_id long, n_tokens long, ids binary"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_model(path: str) -> tuple[dict, dict[str, int]]:
    """The BPE model of a tokenizer file, and the ids of its added tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    return content["model"], {t["content"]: t["id"] for t in content["added_tokens"]}


@lru_cache(2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id; ids without a token have none."""
    model, added = read_model(path)
    code = byte_characters()
    table = [b""] * (max([*model["vocab"].values(), *added.values()]) + 1)
    for token, i in model["vocab"].items():
        table[i] = bytes(map(code.__getitem__, token))
    for text, i in added.items():
        table[i] = text.encode()
    return table


class Vocabulary:
    """Tokens and merges of a byte-level BPE model file, and an automaton that finds the tokens ending at a byte."""

    def __init__(self, path: str) -> None:
        model, added = read_model(path)
        ids = model["vocab"]
        self.path, self.added = path, {text: array("I", [i]).tobytes() for text, i in added.items()}
        self.token_bytes = token_bytes(path)
        self.id_of = {self.token_bytes[i]: i for i in ids.values()}
        self.rank: dict[int, int] = {}
        self.made = [(-1, 0, 0)] * len(self.token_bytes)  # rank and parts of the merge that makes a token; bytes have none
        for rank, (left, right) in enumerate(model["merges"]):
            self.rank[ids[left] << 32 | ids[right]] = rank
            self.made[ids[left + right]] = (rank, ids[left], ids[right])
        self.beginnings = {t[:n] for t in self.id_of for n in range(len(t) + 1)}
        self.states, self.ends, self.numbers = [b""], [()], {b"": 0}
        self.steps: dict[int, int] = {}
        self.borders: dict[int, bool] = {}

    @cached_property
    def split(self) -> Callable:
        """The library's own pre-tokenizer, which only unusual texts need."""
        return Tokenizer.from_file(self.path).pre_tokenizer.pre_tokenize_str

    def step(self, state: int, byte: int) -> int:
        """The longest beginning of a token that the text so far ends with, after one more byte."""
        tail = self.states[state] + bytes([byte])
        while tail not in self.beginnings:
            tail = tail[1:]
        number = self.numbers.setdefault(tail, len(self.states))
        if number == len(self.states):
            self.states.append(tail)
            self.ends.append(tuple((len(tail) - k, self.id_of[tail[k:]]) for k in range(len(tail)) if tail[k:] in self.id_of))
        self.steps[state << 8 | byte] = number
        return number

    def border_holds(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens by rank joins nothing across their border.

        The merges that made the tokens are undone from the last to the first. At each
        point the two parts at the border would have been joined if their merge comes
        before the ones that absorb them; of equal merges, the one further left comes first.
        """
        border = left << 32 | right
        left_until = right_until = len(self.rank)
        while True:
            joins = self.rank.get(left << 32 | right)
            if joins is not None and joins < left_until and joins <= right_until:
                return self.borders.setdefault(border, False)
            (left_made, _, left_end), (right_made, right_start, _) = self.made[left], self.made[right]
            if left_made > right_made:
                left_until, left = left_made, left_end
            elif right_made >= 0:
                right_until, right = right_made, right_start
            else:
                return self.borders.setdefault(border, True)


class WordTrie:
    """Words as paths of bytes; each node has the last token of the text up to it, and the node before that token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.edges: dict[int, int] = {}
        self.state, self.last, self.before = array("I", [0]), array("I", [0]), array("I", [0])

    def insert(self, word: bytes) -> bytes:
        """The ids of ``word``; its new nodes stay for later words, unless it is a long one."""
        known, edges, steps, borders = self.vocabulary, self.edges, self.vocabulary.steps, self.vocabulary.borders
        state, last, before = self.state, self.last, self.before
        node, path, size = 0, [0], len(last)
        keep = len(word) <= LONG_WORD
        if keep:
            for byte in word:
                child = edges.get(node << 8 | byte)
                if child is None:
                    break
                node = child
                path.append(node)
        at, new = state[node], size
        for byte in word[len(path) - 1:]:
            step = at << 8 | byte
            at = steps[step] if step in steps else known.step(at, byte)
            for length, token in known.ends[at]:
                start = path[-length]
                if not start:
                    break
                border = last[start] << 32 | token
                if borders[border] if border in borders else known.border_holds(last[start], token):
                    break
            if keep:
                edges[node << 8 | byte] = new
            state.append(at)
            last.append(token)
            before.append(start)
            path.append(new)
            node, new = new, new + 1
        ids = array("I")
        while node:
            ids.append(last[node])
            node = before[node]
        if not keep:
            del state[size:], last[size:], before[size:]
        ids.reverse()
        return ids.tobytes()


class TrieEncoder:
    """Encodes texts as the model's own library does, without adding special tokens; their strings in a text stay special."""

    def __init__(self, path: str) -> None:
        self.vocabulary = Vocabulary(path)
        self.special = re.compile("(" + "|".join(map(re.escape, self.vocabulary.added)) + ")" if self.vocabulary.added else "(?!)")
        self.find = regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.trie, self.ids_of = WordTrie(self.vocabulary), dict(self.vocabulary.added)

    def words(self, text: str) -> list[str]:
        """The pre-tokens of ``text``, and the special strings in it."""
        parts = self.special.split(text) if self.vocabulary.added else [text]
        found: list[str] = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append(part)
            elif UNSETTLED.search(part):
                found += [part[a:b] for _, (a, b) in self.vocabulary.split(part)]
            else:
                found += self.find(part)
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, end to end."""
        words = self.words(text)
        if len(self.ids_of) > KNOWN_WORDS or len(self.trie.last) > NODES:
            self.forget()
        for word in sorted(w for w in set(words) if w not in self.ids_of):
            self.ids_of[word] = self.trie.insert(word.encode())
        return b"".join(map(self.ids_of.__getitem__, words))


@lru_cache(2)
def encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


def model_file(folder: str | None = None, name: str = MODEL) -> str:
    """Path of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that what a task makes of a part leaves memory before the next."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def encode(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every document; ids are little-endian unsigned 32-bit integers, end to end.

    Null and empty texts have no tokens. A special token's string inside a text becomes
    that token. Repeated ids and rows are encoded one by one, an empty table gives no
    rows, and other columns are ignored. Memory grows with the longest text only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(model).encode
        for batch in _sliced(batches):
            ids = [ids_of(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])
    return documents.select("doc_id", "text").mapInArrow(run, IDS)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, n_tokens, ids) with the text of the ids, special tokens included, as ``decoded``.

    Bytes that are not UTF-8, as where a character's tokens are incomplete, become U+FFFD.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = token_bytes(model).__getitem__
        for batch in _sliced(batches):
            texts = [b"".join(map(of, array("I", ids.as_py()))).decode("utf-8", "replace") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, f"{IDS}, decoded string")


def trie_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    path = model_file()
    decoded = decode(encode(spark.read.parquet(table_path(folder, "documents")), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

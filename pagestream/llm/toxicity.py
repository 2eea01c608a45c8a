"""Toxic spans by a linear-chain conditional random field; documents scored by its marginals.

Only documents carry labels, so tokens get theirs first: in a toxic document, a
word is toxic if it or its opening letters belong to the few that, between them,
tell the toxic documents from the clean ones. The field has two states and is trained on these tokens. Its
forward-backward marginals say how likely each word is toxic; their summed
squares, in log form and calibrated on the training documents, is the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.sources.files import table_path

#: The most labelled documents of each class that training reads.
TRAINING_DOCUMENTS = 1_000
WORD = re.compile(r"\w+")
FEATURES = 1 << 18
STEPS, RATE, DECAY = 15, 0.5, 1e-4
BLOCK = 256
SLICE_WORDS = 400_000


def features(word: str) -> list[int]:
    """The word, and its first three, four and five letters, as numbers."""
    w = word.lower()
    return [crc32(w.encode()) % FEATURES, crc32(w[:3].encode(), 3) % FEATURES, crc32(w[:4].encode(), 4) % FEATURES, crc32(w[:5].encode(), 5) % FEATURES]


def marginals(emission: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The chance of state 1 at each word of many texts laid end to end.

    emission: log odds of state 1 by word; first: whether a word opens a text;
    transition: 2 x 2 log weights, used within a text only. Each word is a 2 x 2
    matrix; one that opens a text forgets what came before. Products are taken in
    blocks of equal length side by side, which is exact.
    """
    n = len(emission)
    blocks = -(-n // BLOCK)
    steps = np.ones((blocks * BLOCK, 2, 2))
    weight = np.exp(np.clip(emission, -30, 30))
    steps[:n] = np.where(first[:, None, None], 1.0, np.exp(transition))
    steps[:n, :, 1] *= weight[:, None]
    steps = steps.reshape(blocks, BLOCK, 2, 2).transpose(1, 2, 3, 0)

    def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.empty(np.broadcast_shapes(a.shape, b.shape))
        for i in range(2):
            for j in range(2):
                out[i, j] = a[i, 0] * b[0, j] + a[i, 1] * b[1, j]
        return out / out.sum((0, 1))

    whole = steps[0]
    for k in range(1, BLOCK):
        whole = times(whole, steps[k])
    forward, backward = np.ones((2, blocks)), np.ones((2, blocks))
    for b in range(1, blocks):
        v = forward[:, b - 1] @ whole[:, :, b - 1]
        forward[:, b] = v / v.sum()
        u = whole[:, :, blocks - b] @ backward[:, blocks - b]
        backward[:, blocks - b - 1] = u / u.sum()
    ahead = np.empty((BLOCK, 2, blocks))
    for k in range(BLOCK):
        forward = np.stack([forward[0] * steps[k, 0, j] + forward[1] * steps[k, 1, j] for j in range(2)])
        forward /= forward.sum(0)
        ahead[k] = forward
    chance = np.empty((BLOCK, blocks))
    for k in reversed(range(BLOCK)):
        both = ahead[k] * backward
        chance[k] = both[1] / both.sum(0)
        backward = np.stack([steps[k, i, 0] * backward[0] + steps[k, i, 1] * backward[1] for i in range(2)])
        backward /= backward.sum(0)
    return chance.T.reshape(-1)[:n]


class ToxicityModel:
    """Weights of the field and of the final calibration."""

    def __init__(self, texts: list[str], toxic: list[int]) -> None:
        words = [WORD.findall(t) for t in texts]
        known: dict[str, int] = {}
        flat = np.array([known.setdefault(w.lower(), len(known)) for doc in words for w in doc], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        table = np.array([features(w) for w in known], np.int64).reshape(-1, 4)
        label = np.asarray(toxic, bool)
        self.weights, self.transition = np.zeros(FEATURES), np.zeros((2, 2))
        self.scale, self.offset = 1.0, 0.0
        if not len(flat) or label.all() or not label.any():
            self.offset = float(np.log((label.sum() + 0.5) / ((~label).sum() + 0.5)))
            self.scale = 0.0
            return
        tokens = self.token_labels(flat, owner, table, label)
        first = np.append(True, owner[1:] != owner[:-1])
        size, bias = np.zeros(FEATURES), np.log((tokens.mean() + 1e-6) / (1 - tokens.mean() + 1e-6)) / 4
        self.weights[:] = bias
        inner = ~first[1:]
        seen = np.array([[np.sum(inner & (tokens[:-1] == i) & (tokens[1:] == j)) for j in range(2)] for i in range(2)]) + 1.0
        self.transition = np.log(seen / seen.sum(1, keepdims=True)) - np.log([1 - tokens.mean(), tokens.mean() + 1e-9])
        for _ in range(STEPS):
            chance = marginals(self.weights[table].sum(1)[flat], first, self.transition)
            slope = np.bincount(flat, tokens - chance, len(known))
            slope = np.bincount(table.ravel(), np.repeat(slope, 4), FEATURES) - DECAY * (self.weights - bias)
            size += slope ** 2
            self.weights += RATE * slope / np.sqrt(size + 1e-8)
        sums = self.evidence(np.bincount(owner, chance ** 2, len(words)))
        self.calibrate(sums, label)

    @staticmethod
    def token_labels(flat: np.ndarray, owner: np.ndarray, table: np.ndarray, label: np.ndarray) -> np.ndarray:
        """1 for words of toxic documents that explain the label.

        Of the features hardly seen in clean documents, the one found in most toxic
        documents is chosen, then the one found in most of the rest, and so on.
        """
        pairs = np.unique(owner[:, None] * FEATURES + table[flat])
        doc, feature = pairs // FEATURES, pairs % FEATURES
        bad = np.bincount(feature[label[doc]], minlength=FEATURES)
        good = np.bincount(feature[~label[doc]], minlength=FEATURES)
        typical = (bad * (~label).sum() >= 20 * (good + 0.5) * label.sum()) & (good * 20 <= bad)
        left = label[doc] & typical[feature]
        doc, feature = doc[left], feature[left]
        chosen, least = np.zeros(FEATURES, bool), max(3, label.sum() // 200)
        while len(feature):
            count = np.bincount(feature, minlength=FEATURES)
            best = int(count.argmax())
            if count[best] < least:
                break
            chosen[best] = True
            open_docs = ~np.isin(doc, doc[feature == best])
            doc, feature = doc[open_docs], feature[open_docs]
        return (chosen[table].any(1)[flat] & label[owner]).astype(float)

    @staticmethod
    def evidence(strength: np.ndarray) -> np.ndarray:
        """Log of the summed squares of a text's marginals: many faint doubts do not add up to a toxic word."""
        return np.log(strength + 1e-3)

    def calibrate(self, evidence: np.ndarray, label: np.ndarray) -> None:
        """Fit score = sigmoid(scale * evidence + offset) by Newton steps, slightly held back."""
        x = np.stack([evidence, np.ones(len(evidence))], 1)
        w = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
            w += np.linalg.solve(curve, x.T @ (label - p) - 0.1 * w)
        self.scale, self.offset = float(max(w[0], 0)), float(w[1])

    def emissions(self) -> dict[str, float]:
        """Log odds by word, filled as words are asked for."""
        weights = self.weights.tolist()

        class Known(dict):
            def __missing__(self, word: str) -> float:
                if len(self) > 400_000:
                    self.clear()
                a, b, c, d = features(word)
                self[word] = found = weights[a] + weights[b] + weights[c] + weights[d]
                return found

        return Known()


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model learnt from at most ``limit`` labelled documents of each class, picked by a hash of their ids.

    Rows with a null label count as unlabelled. Without labels of both classes,
    every document gets the share of toxic labels as its score.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for c in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: r.doc_id)
    return ToxicityModel([r.text or "" for r in rows], [r.toxic for r in rows])


def _scorer(held, below: float | None = None):
    """Scores and spans of each text or, with ``below``, the whole rows whose score is less."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = held.value
        known = model.emissions()
        for batch in batches:
            texts, ids, row = batch.column("text"), batch.column("doc_id"), 0
            while row < len(texts):
                words, sizes, begin = [], [], row
                while row < len(texts) and len(words) < SLICE_WORDS:
                    found = WORD.findall(texts[row].as_py() or "")
                    words += found
                    sizes.append(len(found))
                    row += 1
                owner = np.repeat(np.arange(len(sizes)), sizes)
                chance = np.zeros(0)
                if words:
                    odds = np.fromiter(map(known.__getitem__, words), float, len(words))
                    chance = marginals(odds, np.append(True, owner[1:] != owner[:-1]), model.transition)
                total = np.bincount(owner, chance ** 2, len(sizes))
                scores = 1 / (1 + np.exp(-(model.scale * model.evidence(total) + model.offset)))
                if below is not None:
                    yield batch.slice(begin, len(sizes)).filter(pa.array(scores < below))
                    continue
                spans: list[list[dict]] = [[] for _ in sizes]
                hot = chance >= 0.5
                for k in np.unique(owner[hot]).tolist():
                    mine = np.flatnonzero(hot[owner == k])
                    places = [m.span() for m in WORD.finditer(texts[begin + k].as_py())]
                    spans[k] = [{"start": places[i][0], "end": places[i][1]} for i in mine.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(begin, len(sizes)), pa.array(scores), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["doc_id", "score", "spans"])
    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for every document: a score from 0 to 1 and the places of likely toxic words.

    Null, empty and wordless texts get the score of a text without toxic words
    and no spans. Repeated rows are scored alike; other columns are ignored.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(_scorer(held), "doc_id long, score double, spans array<struct<start:int,end:int>>")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with a score below one half, with all their columns; those without an id are judged like all others."""
    held = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(_scorer(held, 0.5), documents.schema)


def held_out():
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels of four in five documents."""
    documents, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))

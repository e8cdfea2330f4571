"""Language identification with sparse multinomial logistic regression.

Features are hashed character pairs and triples with sublinear TF-IDF weights.
Document frequencies come from every learning document; the weights are fitted
on a bounded sample of them with follow-the-regularised-leader and elastic-net
penalties, which keeps most weights at zero. A temperature, fitted on rows
kept out of the training, turns scores into honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.texts import Batches, record_batch, utf8

FEATURES = 1 << 15
UNDETERMINED = "und"
#: Whether each character is a letter, by code point.
LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashed character pairs and triples of a whole text and their counts; None without a letter.

    Everything but letters becomes a break, so digits and punctuation carry nothing.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letters = LETTER[codes]
    if not letters.any():
        return None
    codes = np.concatenate(([0], np.where(letters, codes, 0), [0])).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
    counts = np.bincount(np.concatenate((pairs >> np.uint32(17), triples >> np.uint32(17))), minlength=FEATURES)
    held = np.flatnonzero(counts)
    return held, counts[held]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray  # by feature
    weights: np.ndarray  # by feature and language
    bias: np.ndarray
    temperature: float

    def vector(self, held: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[held]
        return values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter or a learned language."""
        found = ngram_counts(text)
        if found is None or not self.languages:
            return UNDETERMINED, 0.0
        p = softmax((self.vector(*found) @ self.weights[found[0]] + self.bias) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
                      rate: float = 0.5, l1: float = 1e-2, l2: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after FTRL-proximal steps over sparse rows ``(features, values)``.

    A weight is zero while the sum of its gradients stays within the L1 penalty.
    """
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def solved(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            at, values = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            weights = solved(at)
            error = softmax(values @ weights)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * weights
            n[at] += gradient**2
    every = solved(np.arange(FEATURES + 1))
    return every[:-1], every[-1]


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature from 1/20 to 20 with the least log loss."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def is_held_out(id_col: str) -> Column:
    """Every fifth document by the checksum of its id: never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, rows_per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "lang") -> LanguageModel:
    """Learns from rows with text and label that are not held out.

    At most about ``rows_per_language`` rows of each label, spread evenly over the
    table, reach the driver as feature counts. Document frequencies cover all
    learning rows.
    """
    text, label = F.col(text_col).cast("string"), F.col(label_col).cast("string")
    learning = docs.where(~is_held_out(id_col) & text.isNotNull() & label.isNotNull())
    sizes = {r[0]: r[1] for r in learning.groupBy(label.alias("label")).agg(F.count(F.lit(1))).collect()}
    languages = tuple(sorted(sizes))

    def frequencies(batches: Batches) -> Batches:
        total, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for t in batch.column(0).to_pylist():
                found = ngram_counts(t)
                if found is not None:
                    total[found[0]] += 1
                    n += 1
        held = np.flatnonzero(total)
        yield record_batch(pa.schema([("feature", pa.int32()), ("n", pa.int64())]), np.append(held, -1).astype(np.int32),
                           np.append(total[held], n))

    found = (learning.select(text).mapInArrow(frequencies, "feature int, n bigint")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature")["n"])
    documents = int(found.get(-1, 0))
    seen = found.drop(-1, errors="ignore")
    idf = np.zeros(FEATURES, np.float64)
    idf[seen.index.to_numpy(np.int64)] = np.log((1 + documents) / (1 + seen.to_numpy(np.float64))) + 1

    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(label == name, F.lit(min(1.0, rows_per_language / size))).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col(id_col), text), F.lit(1 << 20)) < share * (1 << 20)

    def features(batches: Batches) -> Batches:
        for batch in batches:
            rows = [(k, *c) for k, c in zip(batch.column(0).to_pylist(), map(ngram_counts, batch.column(1).to_pylist())) if c]
            yield record_batch(pa.schema([("label", pa.string()), ("held", pa.binary()), ("counts", pa.binary())]),
                               [r[0] for r in rows], [r[1].astype("<u2").tobytes() for r in rows],
                               [r[2].astype("<u4").tobytes() for r in rows])

    sample = learning.where(drawn).select(label.alias("label"), text.alias("text")).mapInArrow(
        features, "label string, held binary, counts binary").toPandas().sort_values(["label", "held", "counts"])
    empty = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))), np.zeros(len(languages)), 1.0)
    if sample.empty:
        return LanguageModel((), idf, empty.weights, empty.bias, 1.0)
    rows = []
    for held, counts in zip(sample["held"], sample["counts"], strict=True):
        at = np.frombuffer(held, "<u2").astype(np.int64)
        rows.append((at, empty.vector(at, np.frombuffer(counts, "<u4"))))
    labels = np.array([languages.index(x) for x in sample["label"]])
    checks = np.arange(len(rows)) % 5 == 4
    weights, bias = follow_the_leader([r for r, c in zip(rows, checks, strict=True) if not c], labels[~checks], len(languages))
    scores = np.array([v @ weights[at] + bias for (at, v), c in zip(rows, checks, strict=True) if c]).reshape(-1, len(languages))
    return LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), bias, fitted_temperature(scores, labels[checks]))


def identified(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, held_out, lang_pred, score`` for every row; copies get equal rows.

    ``lang_pred`` is ``und`` and ``score`` 0 for null texts, texts without a letter, and
    when nothing could be learned. Only the text is used to predict.
    """
    source = docs.select(F.col(id_col), is_held_out(id_col).alias("held_out"), F.col(text_col).cast("string"))

    def predicted(batches: Batches) -> Batches:
        for batch in batches:
            found = [model.predict(t.decode()) for t in utf8(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             names=[id_col, "held_out", "lang_pred", "score"])

    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(predicted, f"`{id_col}` {id_type}, held_out boolean, lang_pred string, score double")

"""Language identification by sparse logistic regression on character n-grams.

Features are hashed runs of two and three characters, weighted by TF-IDF and
scaled to unit length.  Document frequencies come from all training documents.
The weights are learned from a bounded sample by follow-the-regularised-leader
with elastic-net penalties, which leaves most of them zero; a temperature fitted
on held-back documents then turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed 2- and 3-grams of the whole text in lower case, with
    everything but letters as one kind of gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    codes = np.where((codes >= 97) & (codes <= 122) | (codes >= 0xAA), codes, np.uint32(32))
    first = codes * np.uint32(0x9E3779B1)
    second = codes * np.uint32(0x85EBCA77)
    third = codes * np.uint32(0xC2B2AE3D)
    shift = np.uint32(32 - 13)
    pairs = first[:-1] ^ (second[1:] + np.uint32(0x27D4EB2F))
    triples = (first[:-2] ^ (second[1:-1] >> np.uint32(3))) + third[2:]
    counts = np.bincount(pairs >> shift, minlength=FEATURES)
    return counts + np.bincount(triples >> shift, minlength=FEATURES)


@dataclass
class Model:
    """A fitted classifier; small enough to travel with every task."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        x = (1 + np.log(counts[at])) * self.idf[at]
        return at, x / (np.linalg.norm(x) or 1.0)

    def probabilities(self, at: np.ndarray, x: np.ndarray) -> np.ndarray:
        return softmax(x @ self.weights[at] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = self.probabilities(*self.features(text))
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(model: Model, examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4,
                alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> None:
    """Follow the regularised leader, example by example, with a learning rate
    of its own for each weight."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x, label = examples[i]
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            miss = softmax(x @ w)
            miss[label] -= 1
            g = x[:, None] * miss
            squared = ni + g * g
            z[at] = zi + g - (np.sqrt(squared) - np.sqrt(ni)) / alpha * w
            n[at] = squared
    model.weights = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def fit_temperature(model: Model, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """The temperature with the least log loss on documents not trained on."""
    if not examples:
        return
    scores = np.array([x @ model.weights[at] for at, x, _ in examples])
    labels = np.array([label for *_, label in examples])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.05, 10, 200), key=loss))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts.  Each
    task sends one row per feature, however many texts it reads."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, "i8")
        for batch in batches:
            for text in batch["text"]:
                found[:-1] += ngram_counts(text.as_py()) > 0
                found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["feature", "n"])

    sums = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    out = np.zeros(FEATURES + 1, "i8")
    for feature, n in sums.collect():  # at most FEATURES + 1 rows
        out[feature] = n
    return out[:-1], int(out[-1])


def fit(labelled: DataFrame, per_language: int = 1000) -> Model:
    """Learn from ``text`` and ``lang`` of ``labelled``; null ones are passed over.

    Weights are fitted on about ``per_language`` different texts of each language,
    chosen by a hash of the text; every fifth of them sets the temperature.
    Without any labelled text the model knows no language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    different = rows.select("lang", F.xxhash64("text").alias("key")).distinct()
    per_lang = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(per_lang)
    frequencies, total = document_frequencies(rows)
    model = Model(languages, np.log((1 + total) / (1 + frequencies)) + 1, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for k, n in per_lang.items() for x in (k, per_language / n)])
    drawn = F.shiftrightunsigned(F.xxhash64("text", F.lit(5)), 11) / F.lit(float(1 << 53))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32())),
                 batch["lang"]], ["at", "x", "lang"])

    sample = (rows.where(drawn < share[F.col("lang")]).groupBy("lang", F.xxhash64("text")).agg(F.min("text").alias("text"))
              .mapInArrow(featurize, "at array<int>, x array<float>, lang string").toArrow())
    examples = sorted(((at.values.to_numpy(), x.values.to_numpy().astype("f8"), languages.index(lang.as_py()))
                       for at, x, lang in zip(*(sample[c] for c in ("at", "x", "lang")))), key=lambda e: (e[2], e[1].tobytes()))
    held_back = examples[::5] if len(examples) >= 50 else []
    fit_weights(model, [e for i, e in enumerate(examples) if i % 5 or not held_back])
    fit_temperature(model, held_back)
    return model


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by its id.  A
    null id is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``text_key``, ``lang_pred`` and ``score`` of every row.  Only
    the text is looked at; one without letters, or null, is ``und`` with score 0."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([a for a, _ in found], pa.string()),
                 pa.array([b for _, b in found], pa.float64())], ["doc_id", "text_key", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(predict, "doc_id long, text_key long, lang_pred string, score double"))


def keep_identified(docs: DataFrame, model: Model, least_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` in a language the model knows, with at least this score.  A
    model that knows no language has nothing against any text with letters."""
    def good(text: str | None) -> bool:
        if not model.languages:
            return bool(LETTER.search(text or ""))
        lang, score = model.predict(text)
        return lang != UNKNOWN and score >= least_score

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([good(t.as_py()) for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

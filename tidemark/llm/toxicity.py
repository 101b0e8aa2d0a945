"""Toxicity of documents, learned from document labels down to sentences.

A document is a bag of sentences and is toxic when at least one of them is.
Each sentence has a logistic score over its words and word beginnings, and the
document's probability is their noisy-or, plus a small leak for labels that no
sentence explains.  Document labels alone train the sentence scores, which then
name the offending sentences.

The model is fitted on at most ``max_docs`` labelled documents, chosen by a
hash of the id, and on the ``FEATURES`` words and beginnings that differ most
between toxic and clean ones.  Scoring covers every document and whole texts.
Null and empty texts have the score of the leak alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import slices

MAX_DOCS = 16_000
FEATURES = 4_096
#: Toxic documents that a word must occur in to become a feature.
LEAST_DOCS = 3
BEGINNING = 4
THRESHOLD = 0.3
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")


def features(sentence: str) -> set[str]:
    """The words of a lower-cased sentence, and the beginnings of longer ones (marked ``*``)."""
    words = set(_WORD.findall(sentence))
    return words | {word[:BEGINNING] + "*" for word in words if len(word) > BEGINNING}


@dataclass
class ToxicityModel:
    """Sentence weights; ``leak`` and the sentences' terms add up to minus the log of being clean."""

    weights: dict[str, float]
    bias: float
    leak: float

    def _matters(self, word: str) -> bool:
        return word in self.weights or (len(word) > BEGINNING and word[:BEGINNING] + "*" in self.weights)

    def score(self, found: list[tuple[int, int, float]]) -> float:
        """Probability that a document with these sentences is toxic."""
        return float(-np.expm1(-self.leak - sum(term for _, _, term in found)))

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and term of every sentence that has a known feature."""
        lower = text.lower()
        if not any(map(self._matters, set(_WORD.findall(lower)))):
            return []
        found = []
        for match in _SENTENCE.finditer(lower):
            known = [self.weights[f] for f in features(match[0]) if f in self.weights]
            if known:
                found.append((match.start(), match.end(), float(np.logaddexp(0, self.bias + sum(known)))))
        return found


def _sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Whole texts of at most ``max_docs`` labelled documents: text, toxic."""
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled").limit(max_docs))
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select(F.coalesce("text", F.lit("")).alias("text"), "toxic")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of a task hold each feature."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic == 0].update(features(text.lower()))
    names = list(counts[0])
    yield pa.record_batch(
        [pa.array(names, pa.string()), pa.array([counts[0][n] for n in names], pa.int64()), pa.array([counts[1][n] for n in names], pa.int64())],
        ["feature", "toxic", "clean"],
    )
    yield pa.record_batch([pa.array([None], pa.string()), pa.array([0]), pa.array([0])], ["feature", "toxic", "clean"])


def _bags(names: dict[str, int]):
    """Each document's sentences as lists of known features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[[names[f] for f in features(s) if f in names] for s in _SENTENCE.findall(t.lower())] for t in batch["text"].to_pylist()]
            bags = [[sentence for sentence in bag if sentence] for bag in bags]
            yield pa.record_batch([batch["toxic"], pa.array(bags, pa.list_(pa.list_(pa.int32())))], ["toxic", "sentences"])

    return run


def _learn(toxic: np.ndarray, bags: list[list[list[int]]], n_features: int, rounds: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Weights, bias and leak (as logarithm) by gradient descent with momentum on the log loss."""
    sentences = [sentence for bag in bags for sentence in bag]
    of_doc = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    of_sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    feature = np.array([f for s in sentences for f in s], np.int64)
    values = np.concatenate([np.zeros(n_features), [-2.0, np.log(0.05)]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        score = values[-2] + np.bincount(of_sentence, values[feature], len(sentences))
        leak = np.exp(values[-1])
        total = np.maximum(leak + np.bincount(of_doc, np.logaddexp(0, score), len(bags)), 1e-9)
        slope = np.where(toxic == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0) / len(bags)
        by_sentence = slope[of_doc] / (1 + np.exp(-np.clip(score, -50, 50)))
        gradient = np.concatenate([np.bincount(feature, by_sentence[of_sentence], n_features), [by_sentence.sum(), slope.sum() * leak]])
        gradient[:-2] += ridge * values[:-2]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); without labels nothing is toxic."""
    sample = _sample(docs, labels, max_docs)
    counts = sample.mapInArrow(_count, "feature string, toxic bigint, clean bigint").where("feature is not null")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_DOCS)
    n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n:
        return ToxicityModel({}, 0.0, 1e-6)
    gap = F.col("toxic") / n_toxic - F.col("clean") / (n - n_toxic)
    names = [r["feature"] for r in counts.orderBy(F.desc(gap / F.sqrt(F.col("toxic") + F.col("clean"))), "feature").limit(FEATURES).collect()]
    rows = sample.mapInArrow(_bags({name: k for k, name in enumerate(names)}), "toxic int, sentences array<array<int>>").toArrow()
    values = _learn(rows["toxic"].to_numpy(), rows["sentences"].to_pylist(), len(names))
    return ToxicityModel(dict(zip(names, values.tolist(), strict=False)), float(values[-2]), float(np.exp(values[-1])))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and the offending sentences (start, end, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = [], []
            for text in batch["text"].to_pylist():
                found = model.sentences(text)
                scores.append(model.score(found))
                marked = [(start, end, -np.expm1(-term)) for start, end, term in found]
                offending.append([{"start": a, "end": b, "score": p} for a, b, p in marked if p >= threshold])
            spans = pa.array(offending, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64()), spans], ["doc_id", "score", "sentences"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, score double, sentences array<struct<start:int,end:int,score:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score stays below ``threshold``, each judged by its own text; columns are unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part[text_col].to_pylist()
                yield part.filter(pa.array([model.score(model.sentences(text or "")) < threshold for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

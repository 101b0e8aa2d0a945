"""Language of documents: first the language family, then the language within it.

Texts become hashed counts of byte sequences over their letters.  Linear
support vector machines, one for each two families, choose the family; those for
each two of its languages choose among languages that are close to each other.
The choice that wins most of its duels is taken, then the one with the larger
margins.

The machines are fitted on at most ``per_language`` documents of each language,
chosen by a hash of the id, which take 16 KB each on the driver.  Whole texts are read in fitting and predicting.
Null texts and texts without a letter get ``und`` and score 0, as do all texts
if no language could be learned.  Rows without a language teach nothing, one of the
rows with the same id is learned from, all are predicted, and other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.joins import broadcast_if_small
from tidemark.llm.text import slices

PER_LANGUAGE = 250
UNKNOWN = "und"
#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_BUCKETS = 1 << 13
_LONGEST = 4
_CHUNK = 256
_NO_LETTERS = re.compile(r"[\W\d_]+")


def family(lang: str) -> str:
    code = re.split("[-_]", lang.lower())[0]
    return _FAMILY.get(code, code)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def features(text: str) -> np.ndarray:
    """Root shares of the text's byte sequences of one to four letters and word ends; length 1."""
    data = np.frombuffer(f" {_NO_LETTERS.sub(' ', text.lower())} ".encode(), np.uint8).astype(np.uint32)
    counts, codes = np.zeros(_BUCKETS), np.zeros(len(data), np.uint32)
    for width in range(1, _LONGEST + 1):
        codes = (codes[: len(data) - width + 1] * np.uint32(257)) + data[width - 1 :] + np.uint32(1)
        counts += np.bincount((codes * np.uint32(2_654_435_761)) >> np.uint32(19), minlength=_BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _separate(rows: np.ndarray, sides: np.ndarray, ridge: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss; ``sides`` are 1 and -1.

    Both sides weigh the same.  Plain accelerated gradient descent; the rows have length 1, which bounds the step.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    share = np.where(sides > 0, 0.5 / (sides > 0).sum(), 0.5 / (sides < 0).sum()).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        missing = np.maximum(0, 1 - sides * (rows @ ahead))
        slope = ridge * ahead - 2 * (share * sides * missing) @ rows
        before, weights = weights, ahead - slope / (4 + ridge)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


@dataclass
class Choice:
    """Duels between every two of ``names``; column k of ``weights`` is above 0 for the first of the k-th pair."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, rows: np.ndarray, names: np.ndarray) -> Choice:
        found = sorted(set(names.tolist()))
        duels = []
        for one, other in combinations(found, 2):
            used = (names == one) | (names == other)
            duels.append(_separate(rows[used], np.where(names[used] == one, 1, -1).astype(np.float32)))
        return cls(found, np.array(duels, np.float32).reshape(len(duels), rows.shape[1] + 1).T)

    def best(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winner for each row, and how sure its closest duel is (0 to 1)."""
        margins = rows @ self.weights[:-1] + self.weights[-1]
        wins, surest = np.zeros((len(rows), len(self.names))), np.ones((len(rows), len(self.names)))
        for k, (one, other) in enumerate(combinations(range(len(self.names)), 2)):
            sure = 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -10, 10)))
            wins[:, one] += (sure >= 0.5) + 1e-3 * sure
            wins[:, other] += (sure < 0.5) + 1e-3 * (1 - sure)
            surest[:, one] = np.minimum(surest[:, one], sure)
            surest[:, other] = np.minimum(surest[:, other], 1 - sure)
        winner = wins.argmax(axis=1)
        return winner, surest[np.arange(len(rows)), winner]


@dataclass
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = np.array([k for k, text in enumerate(texts) if has_letter(text)] if self.languages else [], np.int64)
        for start in range(0, len(known), _CHUNK):
            places = known[start : start + _CHUNK]
            rows = np.stack([features(texts[k]) for k in places])
            chosen, sure = self.families.best(rows)
            for number in np.unique(chosen):
                within, choice = chosen == number, self.languages[self.families.names[number]]
                winner, closer = choice.best(rows[within])
                langs[places[within]] = np.array(choice.names, object)[winner]
                scores[places[within]] = sure[within] * closer
        return langs.tolist(), scores


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                if has_letter(text):
                    yield pa.record_batch([pa.array([lang]), pa.array([features(text).astype(np.float16).tobytes()])], ["lang", "features"])


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """A model from ``docs`` (doc_id, text, lang)."""
    docs = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = broadcast_if_small(chosen.select(F.col("doc_id").alias("chosen")).distinct())
    sample = docs.join(chosen, F.col("doc_id") == F.col("chosen")).dropDuplicates(["doc_id"])
    table = sample.select("lang", "text").mapInArrow(_vectors, "lang string, features binary").toArrow()
    langs = np.array(table["lang"].to_pylist(), object)
    rows = np.frombuffer(b"".join(table["features"].to_pylist()), np.float16).astype(np.float32).reshape(len(langs), _BUCKETS)
    of_family = np.array([family(lang) for lang in langs], object)
    languages = {name: Choice.learn(rows[of_family == name], langs[of_family == name]) for name in sorted(set(of_family.tolist()))}
    return LanguageModel(Choice.learn(rows, of_family), languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                langs, scores = model.predict(part["text"].to_pylist())
                yield pa.record_batch([part["doc_id"], pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")

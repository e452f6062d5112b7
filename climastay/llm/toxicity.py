"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

One score, the sum of the weights of a text's different words, is compared with ordered
thresholds: the probability of at least grade k is ``sigmoid(score - threshold[k])``.  All grades
share the weights.  The expected severity is the sum of these probabilities.

Features are the words of a text, the stems that its words begin with, and the stems that it
uses densely.  Only features that tell toxic texts from others beyond chance get a weight, so
long texts do not gather severity from many harmless words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm.common import small_batches, text_or_empty

FEATURES = 1 << 20
# Labelled documents that the model is fitted on, at most; taken in order of a hash of their ids.
TRAINING_ROWS = 4_000
# A text is toxic from this expected severity on.
TOXIC_FROM = 0.5
# Sizes in bytes of the stems that words are known by, and how many words there are to each dense stem.
STEMS = range(4, 8)
DENSE = 200

# Lower-cases A-Z and turns everything but letters, digits and non-ASCII bytes into blanks.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def word_counts(text: bytes) -> Counter[bytes]:
    return Counter(text.translate(_WORDS_ONLY).split())


def _number(feature: bytes) -> int:
    return crc32(feature) & (FEATURES - 1)


def _of_word(word: bytes) -> set[int]:
    stems = [word[:size] for size in STEMS if len(word) >= size]
    return {_number(b"word " + word), *(_number(kind + stem) for stem in stems for kind in (b"stem ", b"dense "))}


def features(counts: dict[bytes, int], total: int) -> np.ndarray:
    """The hashed features of a text of ``total`` words; a stem is dense if it is repeated and not rare."""
    stems: Counter[bytes] = Counter()
    for word, n in counts.items():
        for size in STEMS:
            if len(word) >= size:
                stems[word[:size]] += n
    found = {_number(b"word " + word) for word in counts}
    found |= {_number(b"stem " + stem) for stem in stems}
    found |= {_number(b"dense " + stem) for stem, n in stems.items() if n >= 2 and n * DENSE >= total}
    return np.fromiter(found, dtype=np.int32, count=len(found))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray
    weighty: dict[bytes, bool] = field(default_factory=dict)

    def _matters(self, word: bytes) -> bool:
        """Whether any feature of a word has a weight; remembered for words seen before."""
        if (known := self.weighty.get(word)) is None:
            if len(self.weighty) > 1_000_000:
                self.weighty.clear()
            known = self.weighty[word] = bool(self.weights[list(_of_word(word))].any())
        return known

    def severity(self, text: bytes) -> float:
        """The expected severity of a UTF-8 text."""
        counts = word_counts(text)
        score = self.weights[features({w: n for w, n in counts.items() if self._matters(w)}, counts.total())].sum()
        return float((1 / (1 + np.exp(np.minimum(self.thresholds - score, 500)))).sum())


def _texts_with(texts: list[np.ndarray]) -> np.ndarray:
    """For each feature the number of texts that have it."""
    return np.bincount(np.concatenate([np.empty(0, np.int32), *texts]), minlength=FEATURES)


def without_copies(texts: list[np.ndarray]) -> list[int]:
    """The places of texts that are no copies of an earlier one.

    A wrong label on a text with many copies would otherwise make its rare words look telling.
    Copies, near ones too, share some of the smallest hashes among their rare features.
    """
    rare = _texts_with(texts) < max(2, len(texts) // 50)
    first: dict[tuple[int, int], int] = {}
    for place, text in enumerate(texts):
        low = np.sort(text[rare[text]])[:4].tolist()
        marks = set(zip(low, low[1:], strict=False)) or {(-1, place)}
        if not marks & first.keys():
            first |= dict.fromkeys(marks, place)
    return sorted(set(first.values()))


def telling_features(texts: list[np.ndarray], toxic: np.ndarray, least: float = 6.0) -> np.ndarray:
    """Features that toxic texts have more often than chance allows, by ``least`` standard deviations."""
    held = _texts_with(texts)
    among_toxic = _texts_with([t for t, x in zip(texts, toxic, strict=True) if x])
    rate = toxic.mean() if len(toxic) else 0.0
    spread = np.sqrt(np.maximum(held * rate * (1 - rate), 1e-9))
    return np.flatnonzero((held >= max(3, len(texts) // 500)) & ((among_toxic - held * rate) / spread >= least))


def fit_severity(texts: list[np.ndarray], grades: np.ndarray, penalty: float = 0.02, rounds: int = 300) -> SeverityModel:
    """Fit weights and thresholds by gradient steps to texts (as hashed features) with grades 0, 1, ..."""
    words = telling_features(texts, grades > 0)
    column = np.full(FEATURES, -1)
    column[words] = np.arange(len(words))
    held = np.zeros((len(texts), len(words)))
    for row, text in enumerate(texts):
        held[row, column[text][column[text] >= 0]] = 1
    top = int(grades.max(initial=0))
    at_least = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    thresholds, weights, each = np.log(1 / at_least - 1), np.zeros(len(words)), np.arange(len(texts))
    squares, threshold_squares = np.full(len(words), 1e-8), np.full(top, 1e-8)
    for _ in range(rounds if top else 0):
        reached = 1 / (1 + np.exp(np.clip(thresholds[None, :] - (held @ weights)[:, None], -50, 50)))
        chances = np.hstack([np.ones((len(texts), 1)), reached, np.zeros((len(texts), 1))])
        low, high = chances[each, grades], chances[each, grades + 1]
        slope = held.T @ (1 - low - high) - penalty * weights
        squares += slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        chance = np.maximum(low - high, 1e-9)
        push = (np.bincount(grades + 1, high * (1 - high) / chance, top + 2)
                - np.bincount(grades, low * (1 - low) / chance, top + 2))[1:-1]
        threshold_squares += push ** 2
        thresholds = np.maximum.accumulate(thresholds + 0.5 * push / np.sqrt(threshold_squares))
    full = np.zeros(FEATURES, dtype=np.float32)
    full[words] = weights
    return SeverityModel(full, thresholds)


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 for texts that are only known to be toxic or not.

    A toxic text has grade 1, 2 from three telling features on and 3 from nine on; the others
    have grade 0.
    """
    telling = np.zeros(FEATURES, dtype=np.int64)
    telling[telling_features(texts, toxic)] = 1
    found = np.array([telling[t].sum() for t in texts], dtype=np.int64)
    return np.where(toxic == 1, 1 + (found >= 3) + (found >= 9), 0).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        counts = map(word_counts, batch.column(1).to_pylist())
        found = pa.array([features(c, c.total()) for c in counts], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["toxic", "features"])


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit the model on labelled documents (``labels``: ``doc_id, toxic`` 0 or 1), ``training_rows`` at most."""
    sample = (
        labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("id"), "toxic")
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(training_rows))
    # The sample has a fixed bound, so it can go to every task and no text is shuffled.
    chosen = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        F.broadcast(sample), F.col("doc_id") == F.col("id")).select(F.col("toxic").cast("int"), "text")
    rows = chosen.mapInArrow(_features, "toxic int, features array<int>").toArrow()
    every = [np.asarray(found.values) for found in rows["features"]]
    single = without_copies(every)
    texts = [every[i] for i in single]
    toxic = rows["toxic"].to_numpy()[single].astype(np.int64)
    return fit_severity(texts, severity_grades(texts, toxic))


def grade_documents(spark: SparkSession, docs: DataFrame, model: SeverityModel,
                    toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``doc_id, severity, toxic`` for every row of ``docs``.

    A null or empty text gets the severity of a text without words.  Repeated rows are graded
    each, and an empty table gives no rows; other columns play no part.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            grades = [shared.value.severity(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grades, pa.float64())], ["doc_id", "severity"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, severity double").withColumn("toxic", F.col("severity") >= toxic_from)


def drop_toxic(spark: SparkSession, docs: DataFrame, model: SeverityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without toxic texts, all columns and other rows as they were."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(texts):
        return texts.map(lambda text: shared.value.severity(text))

    rows = docs.select(F.struct("*").alias("row"))
    return rows.where(severity(text_or_empty(F.col("row.text")).cast("binary")) < toxic_from).select("row.*")

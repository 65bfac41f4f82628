"""A quality classifier for graded documents: ordinal regression on hashed text.

One weight per hashed feature gives a document a single score, and ordered thresholds
cut the score into grades: ``P(grade <= k) = sigmoid(threshold[k] - score)``.  Selection
uses the expected grade or the probability of reaching a grade.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import read, with_python_column

#: Hashed weights, a power of two.
SLOTS = 1 << 18
#: Graded documents that a model is fitted on at most.
MAX_EXAMPLES = 8000
#: Weight of a feature that is a share of all words, against one that a word has or lacks.
SHARE = 10.0
#: Grades given to labelled documents: toxic, poor, good.
TOXIC, POOR, GOOD = 0, 1, 2

_RUNS = ((re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0"))
_REPEATS = zlib.crc32(b"repeats") % SLOTS


def _word_slots(word: bytes) -> tuple[int, int]:
    """Slots of a lower-case word and of its beginning."""
    return zlib.crc32(word) % SLOTS, zlib.crc32(b"^" + word[:5]) % SLOTS


def _shape_slot(word: bytes) -> int:
    """Slot of a word's shape: runs of capitals, other letters and digits become one sign each."""
    for pattern, sign in _RUNS:
        word = pattern.sub(sign, word)
    return zlib.crc32(b"=" + word[:8]) % SLOTS


class _Sums(dict):
    """Remembers what ``function`` gives for each word, up to a bound."""

    def __init__(self, function) -> None:
        self.function = function

    def __missing__(self, word: bytes):
        if len(self) > 400_000:
            self.clear()
        self[word] = value = self.function(word)
        return value


_shape_slots = _Sums(_shape_slot)


def features(text: str | None) -> dict[int, float]:
    """Hashed features of a text: each distinct word and word beginning, and the share of each word shape.

    A further feature is the share of words that repeat the word before them.
    """
    words = (text or "").encode("utf-8", "replace").split()
    found: dict[int, float] = {}
    for word in set((text or "").encode("utf-8", "replace").lower().split()):
        for slot in _word_slots(word):
            found[slot] = found.get(slot, 0) + 1.0
    for word in words:
        slot = _shape_slots[word]
        found[slot] = found.get(slot, 0) + SHARE / len(words)
    if words:
        found[_REPEATS] = found.get(_REPEATS, 0) + SHARE * sum(map(eq, words, words[1:])) / len(words)
    return found


@dataclass
class OrdinalModel:
    """Weights shared by all grades, and one threshold between each grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray
    _words: _Sums = field(init=False, repr=False)
    _shapes: _Sums = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._words = _Sums(lambda word: float(sum(self.weights[slot] for slot in _word_slots(word))))
        self._shapes = _Sums(lambda word: float(self.weights[_shape_slot(word)]))

    def __reduce__(self):
        return OrdinalModel, (self.weights, self.thresholds)

    def score(self, text: str | None) -> float:
        """The weighted sum of ``features(text)``."""
        raw = (text or "").encode("utf-8", "replace")
        words = raw.split()
        if not words:
            return 0.0
        shares = sum(map(self._shapes.__getitem__, words)) + float(self.weights[_REPEATS]) * sum(map(eq, words, words[1:]))
        return sum(map(self._words.__getitem__, set(raw.lower().split()))) + SHARE * shares / len(words)

    def tail(self, text: str | None) -> list[float]:
        """The probability of each grade above the lowest or a higher one."""
        with np.errstate(over="ignore"):
            return (1 / (1 + np.exp(self.thresholds - self.score(text)))).tolist()


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], grades: int, passes: int = 12, seed: int = 1) -> OrdinalModel:
    """Fit by AdaGrad on ``(slots, values, grade)`` rows; without rows every grade is equally likely."""
    weights, thresholds = np.zeros(SLOTS), np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1))
    squares, order = np.full(SLOTS, 1e-3), np.random.default_rng(seed)
    cut_squares = np.full(grades - 1, 1.0)
    for _ in range(passes):
        shuffled = order.permutation(len(rows))
        for start in range(0, len(rows), 32):
            part = [rows[i] for i in shuffled[start : start + 32]]
            slots, values = np.concatenate([r[0] for r in part]).astype(int), np.concatenate([r[1] for r in part])
            owner, grade = np.repeat(np.arange(len(part)), [len(r[0]) for r in part]), np.array([r[2] for r in part])
            score = np.bincount(owner, weights[slots] * values, len(part))
            below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -30, 30)))
            edges = np.hstack([np.zeros((len(part), 1)), below, np.ones((len(part), 1))])
            slope, at = edges * (1 - edges), np.arange(len(part))
            chance = np.maximum(edges[at, grade + 1] - edges[at, grade], 1e-9)
            # Gradients of the negative log-likelihood.
            by_score = (slope[at, grade + 1] - slope[at, grade]) / chance
            by_edge = np.zeros_like(edges)
            by_edge[at, grade + 1] -= slope[at, grade + 1] / chance
            by_edge[at, grade] += slope[at, grade] / chance
            used, place = np.unique(slots, return_inverse=True)
            step = np.bincount(place, by_score[owner] * values) / len(part) + 1e-5 * weights[used]
            squares[used] += step**2
            weights[used] -= 0.1 * step / np.sqrt(squares[used])
            step = by_edge[:, 1:-1].mean(axis=0)
            cut_squares += step**2
            thresholds = np.maximum.accumulate(thresholds - 0.1 * step / np.sqrt(cut_squares))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def fit_quality_model(graded: DataFrame, grades: int = 3, max_examples: int = MAX_EXAMPLES) -> OrdinalModel:
    """A model of ``grade`` (0 and up) from ``graded(text, grade)``.

    At most ``max_examples`` rows are used, spread over all rows by a hash of their text; rows
    without a grade are ignored.  Features are made where the rows lie, and only they are collected.
    """
    some = graded.where(f"grade between 0 and {grades - 1}").select("text", F.col("grade").cast("int"))
    spread = some.withColumn("place", F.xxhash64("text")).orderBy("place", "grade").limit(max_examples).drop("place")
    kind = "struct<slots:array<int>,values:array<float>>"

    def rows(texts: Iterable[str | None]) -> list[dict]:
        return [{"slots": list(found), "values": list(found.values())} for found in map(features, texts)]

    made = with_python_column(spread, "features", kind, "text", rows).select("features.slots", "features.values", "grade")
    return fit([(np.array(slots), np.array(values), grade) for slots, values, grade in made.toLocalIterator()], grades)


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``grade_tails``: the probability that a text has at least grade 1, 2 and so on.

    The tails sum to the expected grade.  Null and empty texts have no features and get the score zero.
    All other columns pass through; one already named ``grade_tails`` is replaced.
    """
    return with_python_column(docs, "grade_tails", "array<double>", "text", lambda texts: [model.tail(x) for x in texts])


def graded_examples(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> DataFrame:
    """``(text, grade)`` of up to ``most`` of the documents that ``labels(doc_id, quality, toxic)`` covers.

    They are chosen by a hash of their id before any text is read, and are few enough to broadcast.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    graded = labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")
    some = graded.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "grade")


def keep_good(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has the highest grade with a probability of ``least`` or more."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return grade_documents(whole, model).where(F.element_at("grade_tails", -1) >= least).select("doc.*")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of being good, and verdict for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(graded_examples(docs, read(spark, data_dir, "labels")))
    tails = grade_documents(docs, model).select("doc_id", "grade_tails")
    return tails.select(
        "doc_id",
        F.aggregate("grade_tails", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"),
        F.element_at("grade_tails", -1).alias("good_probability"),
        (F.element_at("grade_tails", -1) >= 0.5).alias("kept"),
    )

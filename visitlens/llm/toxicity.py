"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Severity is an ordered grade, from 0 (acceptable) upwards. One weight vector
serves all grades; only the thresholds differ: P(grade > k) is the logistic of
score minus threshold k. The expected severity is the sum of these chances.

Features are the shares of a text's words and of their openings, hashed into a
fixed number of columns, so inflected and compound forms of a stem count
together. Columns are scaled by how much more often they occur in toxic texts
than in others, which lets the fit settle on telling words early. The model is
linear, hence a text's score is a mean over its words, and a task looks up each
distinct word only once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

WORDS = re.compile(r"\w+")
COLUMNS = 1 << 18
OPENINGS = (4, 5, 6)
#: Shares of words are small numbers; this brings them to the size of the thresholds.
SCALE = 50.0
REMEMBERED_WORDS = 500_000
#: Standard errors by which a column's log ratio must differ from zero to count.
LEAST_ERRORS = 2.5


def word_columns(word: str) -> list[int]:
    """The columns of a word: itself and its openings."""
    found = [zlib.crc32(b"=" + word.encode("utf-8", "surrogatepass")) % COLUMNS]
    return found + [zlib.crc32(word[:n].encode("utf-8", "surrogatepass")) % COLUMNS for n in OPENINGS if len(word) > n]


def sparse_features(text: str) -> tuple[list[int], list[float]]:
    """Columns and values of a text; both empty if it has no words."""
    words = Counter(WORDS.findall(text.lower()))
    total, values = sum(words.values()), Counter()
    for word, count in words.items():
        for column in word_columns(word):
            values[column] += count
    return list(values), [SCALE * v / total for v in values.values()]


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


class _WordScores(dict):
    """Remembers the summed weights of each word's columns."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = float(self.weights[word_columns(word)].sum())
        return value


def informative_columns(counts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns that tell toxic texts from others, and the log ratio of their frequencies in both.

    ``counts`` has the texts that hold each column, and ``texts`` all texts,
    other ones first and toxic ones second.
    """
    other, toxic = (counts + 0.5) / (texts[:, None] + 1)
    ratio = np.log(toxic / other)
    error = np.sqrt((1 / (counts + 0.5)).sum(axis=0))
    kept = np.flatnonzero(np.abs(ratio) > LEAST_ERRORS * error)
    return kept, ratio[kept]


def train(read: Callable[[], Iterator], steps: int = 400, decay: float = 1e-4) -> SeverityModel:
    """Fit by adaptive gradient steps on the likelihood of the grades.

    ``read`` gives the sample anew on each call, as (toxic, columns, values) per
    text, so that only informative columns are ever held together. Labels only
    say toxic or not: toxic texts whose share of telling words is above the
    toxic median get grade 2, the others grade 1.
    """
    weights = np.zeros(COLUMNS, np.float32)
    counts, texts = np.zeros((2, COLUMNS), np.int32), np.zeros(2, np.int64)
    for label, held, _ in read():
        texts[label] += 1
        counts[label, held] += 1
    if not texts.all():
        return SeverityModel(weights, np.array([-50.0 if texts[1] else 50.0]))
    used, ratio = informative_columns(counts, texts)
    place = np.full(COLUMNS, -1)
    place[used] = np.arange(len(used))
    labels, columns, values = [], [], []
    for label, held, shares in read():
        at = place[np.array(held, np.int64)]
        labels.append(label)
        columns.append(at[at >= 0])
        values.append(np.array(shares)[at >= 0])
    toxic = np.array(labels)
    rows = np.repeat(np.arange(len(toxic)), [len(c) for c in columns])
    columns, values = np.concatenate(columns), np.concatenate(values)
    values = values * ratio[columns]
    telling = np.bincount(rows, values * (ratio[columns] > 0), len(toxic))
    grades = toxic + (toxic & (telling > np.median(telling[toxic == 1])))

    at, top = np.arange(len(grades)), int(grades.max())
    share = (grades[:, None] > np.arange(top)).mean(axis=0)
    thresholds, moved = np.log((1 - share) / share), np.full(top, 1e-8)
    slope, seen = np.zeros(len(used)), np.full(len(used), 1e-8)
    for _ in range(steps):
        scores = np.bincount(rows, values * slope[columns], len(grades))
        # P(grade = g) is the difference of two neighbouring chances.
        higher = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50)))
        edges = np.column_stack([np.ones(len(grades)), higher, np.zeros(len(grades))])
        bends = edges * (1 - edges)
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        upper, lower = bends[at, grades] / chance, bends[at, grades + 1] / chance
        step = decay * slope - np.bincount(columns, values * (upper - lower)[rows], len(used)) / len(grades)
        seen += step**2
        slope -= 0.2 * step / np.sqrt(seen)
        shift = np.array([upper[grades == k + 1].sum() - lower[grades == k].sum() for k in range(top)]) / len(grades)
        moved += shift**2
        thresholds = np.maximum.accumulate(thresholds - 0.2 * shift / np.sqrt(moved))
    weights[used] = slope * ratio
    return SeverityModel(weights, thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = 5000, key: str = "doc_id", text: str = "text") -> SeverityModel:
    """Fit on about ``rows`` labelled documents, chosen by a hash of their key.

    ``labels`` has ``key`` and ``toxic`` (0 or 1); null labels are left out, and
    equal texts count once. Without both labels, all texts get the one there is.
    """
    labelled = labels.filter("toxic IS NOT NULL").select(key, F.col("toxic").cast("int").alias("toxic"))
    every = max(1, labelled.count() // rows)
    chosen = labelled.filter(F.pmod(F.xxhash64(F.lit(1), key), F.lit(every)) == 0)

    @F.pandas_udf("columns array<int>, values array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sparse_features(t or "") for t in texts], columns=["columns", "values"])

    texts = docs.select(key, text).join(chosen, key).groupBy(F.xxhash64(text).alias("_text")).agg(F.min(text).alias(text), F.max("toxic").alias("toxic"))
    sample = texts.select("_text", "toxic", features(F.col(text)).alias("f")).select("_text", "toxic", "f.*").orderBy("_text")
    return train(stored(sample.drop("_text"), "toxicity-sample").toLocalIterator)


def grade_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_severity`` and ``toxic_chance``, P(grade > 0).

    Texts without words get severity and chance 0. Repeated rows stay, an empty
    table stays empty, and input columns of these names are replaced.
    """

    @F.pandas_udf("expected_severity double, toxic_chance double")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _WordScores(model.weights)
        for texts in batches:
            words = (WORDS.findall(t.lower()) if t else [] for t in texts)
            scores = np.array([SCALE * sum(map(known.__getitem__, w)) / len(w) if w else -np.inf for w in words])
            chances = np.where(np.isneginf(scores)[:, None], 0.0, model.chances(np.where(np.isneginf(scores), 0.0, scores)))
            first = chances[:, 0] if chances.shape[1] else np.zeros(len(scores))
            yield pd.DataFrame({"expected_severity": chances.sum(axis=1), "toxic_chance": first})

    found = docs.drop("expected_severity", "toxic_chance").withColumn("_grade", graded(F.col(text)))
    return found.select("*", "_grade.expected_severity", "_grade.toxic_chance").drop("_grade")


def document_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and grade all: doc_id, severity, chance and whether to reject."""
    docs = docs.select("doc_id", "text")
    graded = grade_severity(docs, fit_severity(docs, labels))
    return graded.select("doc_id", "expected_severity", "toxic_chance", (F.col("toxic_chance") >= 0.5).alias("rejected"))

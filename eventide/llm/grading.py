"""Ordinal quality grades from text: a cumulative-link regression.

Features are the distinct words and punctuation runs of a text, hashed. They
share one weight vector; ordered thresholds turn the score into grades:
P(grade <= k) = sigmoid(threshold_k - score). An L1 penalty leaves weights only
on features that tell grades apart, so long texts gather no noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 20
# Rated texts that a model is fitted on, at most: those whose id hashes lowest.
TRAINING_ROWS = 6000
# Training texts that must hold a feature before it can get a weight.
LEAST_TEXTS = 4
REMEMBERED_WORDS = 400_000

# First step of every weight; with much less, 200 steps end before the fit is good.
RATE = 1.0
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def _tokens(text: str | None) -> set[str]:
    """Distinct lower-case words and punctuation runs, and a mark for a word that follows itself."""
    words = _TOKEN.findall((text or "").lower())
    found = set(words)
    if any(a == b for a, b in pairwise(words)):
        found.add("\n")
    return found


def _slot(token: str) -> int:
    return crc32(token.encode("utf-8", "replace")) >> (32 - FEATURE_BITS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    """Sparse weights by feature slot, and the thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def scores(self, texts: Iterable[str | None], known: dict[str, float]) -> np.ndarray:
        """Summed weights of each text's features; ``known`` keeps the weights of words met so far."""
        found = []
        for text in texts:
            total = 0.0
            for token in _tokens(text):
                weight = known.get(token)
                if weight is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    weight = known[token] = self.weights.get(_slot(token), 0.0)
                total += weight
            found.append(total)
        return np.array(found, dtype=float)

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int = 200, penalty: float = 1.0) -> GradeModel:
    """Fit weights and thresholds to feature slots and grades 0, 1, 2..."""
    levels = max(int(grades.max(initial=0)), 1)
    flat = np.concatenate([*features, np.empty(0, np.int64)]).astype(np.int64)
    slots, column, texts = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    held = texts[column] >= LEAST_TEXTS
    row, column = row[held], column[held]
    weights, spread = np.zeros(len(slots)), np.full(len(slots), 1e-6)
    share = np.array([(grades <= k).mean() if len(grades) else 0.5 for k in range(levels)])
    cuts = np.log((share + 1e-3) / (1 - share + 1e-3))
    cut_spread = np.full(levels, 1e-6)
    for _ in range(steps if len(row) else 0):
        score = np.bincount(row, weights[column], minlength=len(features))
        edges = np.concatenate(([-np.inf], cuts, [np.inf]))
        upper = _sigmoid(edges[grades + 1] - score)
        lower = _sigmoid(edges[grades] - score)
        slope = 1 - upper - lower
        step = np.bincount(column, slope[row], minlength=len(slots))
        spread += step**2
        rate = RATE / np.sqrt(spread)
        moved = weights - rate * step
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        within = np.maximum(upper - lower, 1e-9)
        pull = np.bincount(grades, -upper * (1 - upper) / within, minlength=levels + 1)[:levels]
        pull += np.bincount(grades, lower * (1 - lower) / within, minlength=levels + 1)[1 : levels + 1]
        cut_spread += pull**2
        cuts = np.maximum.accumulate(cuts - RATE * pull / np.sqrt(cut_spread))
    kept = np.flatnonzero(weights)
    return GradeModel(dict(zip(slots[kept].tolist(), weights[kept].tolist())), cuts)


def train_grade_model(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit a model to the rated texts of ``docs``, ``TRAINING_ROWS`` at most.

    Ratings without an id or a grade are left out; of several ratings of one id
    the lowest counts. Without any rating every text gets an even chance.
    """
    rated = ratings.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(grade_col).cast("int").alias("_grade"))
    rated = rated.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({_slot(t) for t in _tokens(text)}) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["grade", "slots"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(rated), "_id")
    rows = texts.select("_grade", "_text").mapInArrow(describe, "grade int, slots array<int>").toArrow()
    features = [np.asarray(x.values.to_numpy(zero_copy_only=False)) for x in rows["slots"]]
    return fit_grades(features, rows["grade"].to_numpy().astype(np.int64))


def grade_texts(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, expected_grade, top_probability)`` for each row.

    ``top_probability`` is the chance of the highest grade. A null text counts
    as empty and gets the grade that the thresholds alone give.
    """
    told = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            tails = told.value.tails(told.value.scores(batch.column(1).to_pylist(), known))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tails.sum(1)), pa.array(tails[:, -1])], names=["id", "expected_grade", "top_probability"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    graded = rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, expected_grade double, top_probability double")
    return graded.withColumnRenamed("id", id_col)


def keep_top_grade(docs: DataFrame, model: GradeModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose chance of the highest grade is at least ``least``, with all their columns."""
    told = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def top(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(told.value.tails(told.value.scores(texts, known))[:, -1], dtype=float)

    return docs.where(top(F.col(text_col)) >= least)

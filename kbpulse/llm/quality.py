"""Text quality by naive Bayes support vectors.

N-gram indicators are scaled by the log ratio of their counts in good and bad
texts, and a linear hinge-loss model is fitted to the scaled indicators by dual
coordinate descent. N-grams run over words as written and over word shapes
(case, signs at the ends, repetition), which carry over between languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kbpulse.llm.features import (
    BITS,
    Indicators,
    accepted_texts,
    indicators,
    is_held_out,
    labelled_sample,
    sample_texts,
    score_texts,
    style_indicators,
)
from kbpulse.llm.store import table

SAMPLE_PER_CLASS = 2500
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Feature weights, and the line that turns a margin into log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, found: Indicators) -> np.ndarray:
        return found.sums(self.weights) / np.sqrt(np.maximum(found.sizes(), 1)) + self.weights[-1]

    def score(self, found: Indicators) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(found) + self.offset, -30, 30)))


def count_ratios(found: Indicators, good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each feature's share of all features in good and in bad texts."""
    owner_good = np.repeat(good, found.sizes())
    counts = [smoothing + np.bincount(found.ids[owner_good == k], minlength=1 << BITS) for k in (1, 0)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def hinge_weights(found: Indicators, ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent; the last one is the constant's."""
    signs = 2 * labels - 1
    scale = 1 / np.sqrt(np.maximum(found.sizes(), 1))
    rows = [(found.ids[a:b], ratios[found.ids[a:b]] * s) for a, b, s in zip(found.starts[:-1], found.starts[1:], scale, strict=True)]
    norms = np.array([x @ x + 1 for _, x in rows])
    weights, alpha, draw = np.zeros(len(ratios) + 1), np.zeros(len(rows)), np.random.default_rng(1)
    for _ in range(rounds):
        for k in draw.permutation(len(rows)):
            ids, values = rows[k]
            gradient = signs[k] * (weights[ids] @ values + weights[-1]) - 1
            new = min(max(alpha[k] - gradient / norms[k], 0.0), cost)
            if new != alpha[k]:
                step = (new - alpha[k]) * signs[k]
                weights[ids] += step * values
                weights[-1] += step
                alpha[k] = new
    return weights


def log_odds_line(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, with softened targets."""
    counts = np.bincount(labels.astype(int), minlength=2)
    targets = np.where(labels == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2))
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - targets) + 1e-3 * (line - [1.0, 0.0]))
        line = line - np.clip(step, -2, 2)
    return float(line[0]), float(line[1])


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class (``quality`` 1 and 0).

    Texts that are null take no part. Without both classes every text gets the
    score 0.5.
    """
    texts, good = sample_texts(documents, labelled_sample(labels, "quality", per_class))
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros((1 << BITS) + 1), 1.0, 0.0)
    found = indicators(texts, style_indicators)
    ratios = count_ratios(found, good)
    hinge = hinge_weights(found, ratios, good)
    model = QualityModel(np.append(hinge[:-1] * ratios, hinge[-1]).astype(np.float32), 1.0, 0.0)
    model.slope, model.offset = log_odds_line(model.margins(found), good)
    return model


def quality_scores(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and ``predicted``; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return score_texts(documents, style_indicators, lambda found: shared.value.score(found), threshold)


def without_rejected(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents``, with the same columns, without those that score below ``threshold``; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return accepted_texts(documents, style_indicators, lambda found: shared.value.score(found), threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out(5, 0)
    model = fit_quality(documents, table(spark, folder, "labels").where(~held_out))
    return quality_scores(documents.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")

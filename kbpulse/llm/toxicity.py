"""Toxicity by a logistic word model with counterfactual regularisation.

Sentences that mention a group are copied with the group's name swapped for
another one. The fit penalises every change of the score between a sentence and
its copies, so a group's name alone can't carry a verdict and neutral mentions
aren't flagged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kbpulse.llm.features import BITS, Indicators, indicators, is_held_out, labelled_sample, sample_texts, score_texts, word_indicators
from kbpulse.llm.store import table

SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.5
#: Group names that can replace one another in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrant", "refugee", "native", "foreigner"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"),
    # French
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("homosexuel", "hétérosexuel", "bisexuel", "transgenre"),
    ("africain", "européen", "asiatique", "arabe"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("immigré", "réfugié", "étranger"),
    ("immigrés", "réfugiés", "étrangers"),
    # German
    ("muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch", "atheistisch"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("schwul", "lesbisch", "heterosexuell", "bisexuell"),
    ("afrikaner", "europäer", "asiaten", "araber"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    # Spanish
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("homosexual", "heterosexual", "transgénero"),
    ("africano", "europeo", "asiático", "árabe"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("inmigrante", "refugiado", "extranjero"),
    ("inmigrantes", "refugiados", "extranjeros"),
)


@dataclass
class ToxicityModel:
    """Feature weights; the last one is the constant."""

    weights: np.ndarray

    def score(self, found: Indicators) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found.sums(self.weights) + self.weights[-1], -30, 30)))


def swapped(sentence: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The sentence with every group name replaced by the next of its kind; None if it names no group."""
    following = {a.lower(): b for group in groups for a, b in zip(group, (*group[1:], group[0]), strict=True)}
    changed, count = re.subn(r"[^\W\d_]+", lambda m: following.get(m[0].lower(), m[0]), sentence)
    return changed if count and changed != sentence else None


def fit_words(
    found: Indicators,
    labels: np.ndarray,
    pairs: tuple[Indicators, Indicators] | None,
    fairness: float = 1.0,
    shrink: float = 1e-4,
    least_deviations: float = 4.0,
    rounds: int = 400,
) -> np.ndarray:
    """Logistic weights that also keep the scores of each counterfactual pair equal.

    Minimises the mean log loss, with both classes weighing the same, plus
    ``fairness`` times the mean squared change of the log odds over the pairs, plus
    ``shrink`` times the squared weights. Only words whose share of toxic and of
    other texts differs by ``least_deviations`` standard deviations of chance take
    part. Adam steps over all rows.
    """
    owner = np.repeat(labels, found.sizes())
    counts = [np.bincount(found.ids[owner == k], minlength=1 << BITS) for k in (0, 1)]
    texts = [max(1, (labels == k).sum()) for k in (0, 1)]
    share = (counts[0] + counts[1] + 1) / (sum(texts) + 2)
    used = np.abs(counts[1] / texts[1] - counts[0] / texts[0]) >= least_deviations * np.sqrt(share * (1 - share) * (1 / texts[0] + 1 / texts[1]))
    found, pairs = found.only(used), pairs and tuple(side.only(used) for side in pairs)
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))

    def gathered(of: Indicators, values: np.ndarray) -> np.ndarray:
        return np.bincount(of.ids, np.repeat(values, of.sizes()), minlength=1 << BITS)

    weights, first, second = (np.zeros((1 << BITS) + 1) for _ in range(3))
    active = np.append(np.flatnonzero(used), 1 << BITS)
    for k in range(1, rounds + 1):
        odds = found.sums(weights) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) * share
        gradient = np.append(gathered(found, error), error.sum())
        if pairs:
            change = 2 * fairness * (pairs[0].sums(weights) - pairs[1].sums(weights)) / len(pairs[0].sizes())
            gradient[:-1] += gathered(pairs[0], change) - gathered(pairs[1], change)
        gradient = gradient[active] + shrink * weights[active] * (active < 1 << BITS)
        first[active] = 0.9 * first[active] + 0.1 * gradient
        second[active] = 0.99 * second[active] + 0.01 * gradient**2
        weights[active] -= 0.05 * (first[active] / (1 - 0.9**k)) / (np.sqrt(second[active] / (1 - 0.99**k)) + 1e-6)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, groups: tuple = IDENTITY_TERMS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of each class (``toxic`` 1 and 0).

    Texts that are null take no part. Without both classes every text scores 0.5.
    """
    texts, toxic = sample_texts(documents, labelled_sample(labels, "toxic", per_class))
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros((1 << BITS) + 1))
    sentences = [s for text in texts.to_pylist() for s in re.split(r"(?<=[.!?])\s+|\n", text)]
    pairs = [(s, other) for s in sentences if (other := swapped(s, groups))]
    both = tuple(indicators(pa.array(side, pa.string()), word_indicators) for side in zip(*pairs, strict=True)) if pairs else None
    return ToxicityModel(fit_words(indicators(texts, word_indicators), toxic, both).astype(np.float32))


def toxicity_scores(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is more toxic) and ``predicted``; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return score_texts(documents, word_indicators, lambda found: shared.value.score(found), threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out(5, 0)
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    return toxicity_scores(documents.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")

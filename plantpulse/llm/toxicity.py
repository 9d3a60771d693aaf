"""Toxicity by weak supervision: many word lists vote, a generative model weighs them, a linear classifier learns the result.

Each voter holds words and word beginnings of one stem that labelled toxic texts
use and others hardly do. It votes where a text has one of them. A two-class
generative model over the votes of all documents estimates without labels how
often each voter fires on toxic and on other texts, and which voters fire
together beyond that; such voters share their say. Its posterior is the label
that a linear classifier over the single words is trained on.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import read
from plantpulse.llm.labels import TRAINING_ROWS, fit_logistic, held_out, sigmoid, training_sample

#: A fifth of the labelled documents is held out to measure the classifier.
FOLDS, HELD_OUT = 5, 0
LETTERS = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths count as terms of their own, marked by a star; they catch inflections.
BEGINNINGS = (4, 5)
#: Voters; one bit each in the vote pattern, so at most 65,536 patterns exist.
VOTERS = 16
#: Terms that voters hold in all, and the share of toxic among a term's texts, the classes weighed alike.
LEXICON, MIN_PURITY = 400, 0.99
#: How many terms may enter the lexicon by chance: the rarer toxic texts are, the fewer of them a term needs.
BY_CHANCE = 0.5
#: A voter fires at least this many times as often on toxic texts, by the purity of its terms. Unbound, the classes could part by language.
MIN_ODDS = MIN_PURITY / (1 - MIN_PURITY)


def forms(word: str) -> list[str]:
    """The terms that a word counts for: itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def terms(text: str) -> set[str]:
    """The distinct words of a text and their beginnings."""
    words = set(LETTERS.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in BEGINNINGS))


def build_voters(sample: pd.DataFrame) -> dict[str, int]:
    """The voter of each lexicon term, from labelled texts. Stems with the most toxic texts come first.

    A term must also be followed by enough different words: one that only copies
    of a single toxic text share says nothing.
    """
    toxic_texts, other_texts = (sample.text[sample.label == label] for label in (1, 0))
    toxic, other = max(len(toxic_texts), 1), max(len(other_texts), 1)
    uses = Counter(t for text in toxic_texts for t in terms(text))
    fewest = np.log(BY_CHANCE / max(len(uses), 1)) / np.log(toxic / (toxic + other))
    uses = {t: n for t, n in uses.items() if n >= fewest}
    followers: dict[str, set[str]] = defaultdict(set)
    for text in toxic_texts:
        words = LETTERS.findall(text.lower())
        for word, after in zip(words, words[1:]):
            for term in uses.keys() & forms(word):
                followers[term].add(after)
    elsewhere = Counter(t for text in other_texts for t in terms(text) & uses.keys())
    purity = {t: (n / toxic) / (n / toxic + (elsewhere[t] + 0.5) / other) for t, n in uses.items()}
    lexicon = [t for t, p in purity.items() if p >= MIN_PURITY and len(followers[t]) >= fewest]
    lexicon = sorted(lexicon, key=lambda t: (-uses[t], t))[:LEXICON]
    stems: dict[str, int] = {}
    return {t: stems.setdefault(t[:BEGINNINGS[0]], len(stems)) % VOTERS for t in lexicon}


def vote_pattern(found: set[str], voters: dict[str, int]) -> int:
    """The voters that fire on a text, as bits."""
    pattern = 0
    for term in found & voters.keys():
        pattern |= 1 << voters[term]
    return pattern


def unpack(patterns: np.ndarray) -> np.ndarray:
    """One column per voter, 1 where it fires, and a last one for texts on which none does."""
    votes = (patterns[:, None] >> np.arange(VOTERS) & 1).astype(float)
    return np.column_stack([votes, votes.sum(axis=1) == 0])


@dataclass
class LabelModel:
    """How often each column of the votes is set on other and on toxic texts, and its say in the posterior.

    A voter that does not fire abstains: a text in one language says nothing
    about words of another. Only the silence of all voters speaks for a text.
    """

    prior: float
    fires: np.ndarray
    say: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        other, toxic = self.fires
        return sigmoid(np.log(self.prior / (1 - self.prior)) + votes @ (self.say * np.log(toxic / other)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 30) -> LabelModel:
    """Expectation maximisation over vote patterns and their numbers of documents.

    It starts from the assumption that voters fire on a third of toxic texts and
    on few others. Voters correlated within a class divide their evidence.
    """
    votes = unpack(patterns)
    rate = np.average(votes[:, :-1], axis=0, weights=counts)
    start = np.array([[*np.clip(rate / 10, 1e-5, 0.05), 0.95], [*np.full(VOTERS, 0.3), 0.05]])
    model = LabelModel(0.1, start, np.ones(VOTERS + 1))
    for _ in range(rounds):
        toxic = model.posterior(votes)
        parts = np.array([(1 - toxic) * counts, toxic * counts])
        sums = parts.sum(axis=1)
        fires = np.clip((parts @ votes + 0.01) / (sums[:, None] + 1), 1e-6, 0.999)
        fires[0, :-1] = np.minimum(fires[0, :-1], fires[1, :-1] / MIN_ODDS)
        excess = np.zeros((VOTERS, VOTERS))
        for part, total, mean in zip(parts, sums, fires):
            spread = (votes - mean)[:, :-1] * np.sqrt(part)[:, None]
            covariance = spread.T @ spread / (total + 1)
            scale = np.sqrt(np.diag(covariance)) + 1e-6
            excess = np.maximum(excess, covariance / np.outer(scale, scale))
        np.fill_diagonal(excess, 0)
        together = np.where(excess > 0.5, excess, 0).sum(axis=1)
        prior = float(np.clip(sums[1] / sums.sum(), 1e-4, 0.5))
        model = LabelModel(prior, fires, np.append(1 / (1 + together), 1.0))
    return model


@dataclass
class ToxicityModel:
    """A linear classifier over the presence of lexicon terms."""

    bias: float
    weights: dict[str, float]

    def score(self, texts: pd.Series) -> np.ndarray:
        known = self.weights.keys()
        return sigmoid(np.array([self.bias + sum(self.weights[t] for t in terms(text) & known) for text in texts]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Builds the voters on at most ``rows`` labelled texts outside the held-out fold, and the label model on all of ``docs``.

    Without labelled toxic texts there are no voters and every score is low.
    """
    sample = training_sample(docs, labels, "toxic", FOLDS, HELD_OUT, rows)
    voters = build_voters(sample)
    if not voters:
        return ToxicityModel(-5.0, {})

    @F.pandas_udf("int")
    def votes(texts: pd.Series) -> pd.Series:
        return pd.Series([vote_pattern(terms(t), voters) for t in texts], dtype="int32")

    patterns = docs.filter(F.col("text").isNotNull()).groupBy(votes("text").alias("pattern")).count().toPandas()
    model = fit_label_model(patterns["pattern"].to_numpy(), patterns["count"].to_numpy(float))
    found = [terms(t) & voters.keys() for t in sample.text]
    bits = np.array([vote_pattern(f, voters) for f in found])
    posterior = model.posterior(unpack(bits))
    lexicon = list(voters)
    present = np.array([[1.0, *(t in f for t in lexicon)] for f in found], dtype=float)
    bias, *weights = fit_logistic(present, posterior, penalty=0.05)
    return ToxicityModel(float(bias), dict(zip(lexicon, map(float, weights))))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that its text is toxic. A null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose label took no part in the fit."""
    docs = read(spark, folder, "documents")
    scored = with_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(FOLDS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

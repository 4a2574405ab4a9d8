"""Toxicity scores learned from many noisy voters.

Voters are words and word beginnings that labelled documents show to lean
towards toxic texts, besides a short list of common insults.  A generative
label model estimates how often each voter fires in toxic and in clean texts
and how far voters repeat each other, and turns their votes into posterior
labels.  A logistic regression trained on those posteriors scores documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.tables import DOC_ID, TEXT, hashed_sample, id_remainder, landed, written

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that may vote.
BEGINNINGS = (4, 5, 6)
#: Common English insults; they vote even where no document is labelled.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")


def terms(word: str) -> list[str]:
    """What a word can trigger: itself and its beginnings, which end in a dash."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


@dataclass
class LabelModel:
    """Votes explained by a hidden label: a known share of toxic texts, firing rates by class, a weight against repetition."""

    prior: float
    toxic_rate: np.ndarray
    clean_rate: np.ndarray
    weight: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, toxic_rate: np.ndarray, clean_rate: np.ndarray, prior: float,
            rounds: int = 15, correlated: float = 0.5) -> LabelModel:
        """Expectation maximisation from the given rates.

        ``weight`` is the share of a voter's evidence that is its own: voters
        whose firing stays correlated by more than ``correlated`` once the
        label is known share theirs.
        """
        model = cls(prior, toxic_rate, clean_rate, np.ones(votes.shape[1]))
        for _ in range(rounds):
            p = model.posterior(votes)
            t = p.sum()
            model.toxic_rate = (p @ votes + toxic_rate) / (t + 1)
            model.clean_rate = ((1 - p) @ votes + clean_rate) / (len(p) - t + 1)
            rest = votes - np.outer(p, model.toxic_rate) - np.outer(1 - p, model.clean_rate)
            rest /= np.sqrt((rest**2).sum(0)) + 1e-9
            shared = rest.T @ rest
            np.fill_diagonal(shared, 1.0)
            model.weight = 1 / np.where(shared > correlated, shared, 0).sum(1)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance that each row of votes is toxic; a voter that stays silent abstains and is no evidence."""
        gain = np.log(np.clip(self.toxic_rate, 1e-6, 1)) - np.log(np.clip(self.clean_rate, 1e-6, 1))
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (self.weight * gain)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_logistic(x: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights, the intercept last, of a logistic regression on soft labels, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    w, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class TriggeredVoters(dict):
    """Word to the voters it triggers, filled on first use and emptied at a bound."""

    def __init__(self, voters: list[str], bound: int = 500_000):
        super().__init__()
        self.number, self.bound = {t: i for i, t in enumerate(voters)}, bound

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.bound:
            self.clear()
        found = tuple(self.number[t] for t in terms(word) if t in self.number)
        self[word] = found
        return found

    def of(self, text: str | None) -> list[int]:
        hits = filter(None, map(self.__getitem__, WORD.findall((text or "").lower())))
        return sorted({v for found in hits for v in found})


@dataclass
class ToxicityModel:
    """Voters with their weights; ``score`` is a column expression over a text column."""

    voters: list[str]
    weights: list[float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that the text is toxic; null and empty texts get the score of a text without hits."""
        voters, weights, intercept = self.voters, self.weights, self.intercept

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            triggered = TriggeredVoters(voters)
            for texts in batches:
                odds = np.array([intercept + sum(weights[v] for v in triggered.of(t)) for t in texts], float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return run(text.cast("string"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int, id_col: str, text_col: str) -> DataFrame:
    """(body, y) of at most ``max_docs`` labelled documents, picked by a hash of their ids and written once."""
    picked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max(label).alias("y"))
    picked = hashed_sample(picked, max_docs, "_id")
    joined = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("body")).join(F.broadcast(picked), "_id")
    return written(joined.select("body", F.col("y").cast("int").alias("y")), "labelled")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_voters: int = 400,
                 min_evidence: float = 10.0, id_col: str = DOC_ID, text_col: str = TEXT) -> ToxicityModel:
    """Choose voters on labelled documents, fit the label model and train the classifier on its posteriors.

    ``labels`` holds (id, toxic 0 or 1); other values are ignored.  At most
    ``max_docs`` labelled documents are used, and their votes, a few numbers
    each, are what reaches the driver.  Without labels the listed insults vote
    at assumed rates.
    """
    sample = labelled_sample(docs, labels, "toxic", max_docs, id_col, text_col)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                counts[y].update({t for w in set(WORD.findall((text or "").lower())) for t in terms(w)})
            for y, seen in counts.items():
                columns = [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()), pa.array([y] * len(seen), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["term", "n", "y"])

    n_toxic, n_clean = (sample.agg(F.sum("y"), F.sum(1 - F.col("y"))).first() or (0, 0))
    n_toxic, n_clean = n_toxic or 0, n_clean or 0
    seen = sample.mapInArrow(count_terms, "term string, n long, y int").groupBy("term").agg(
        F.sum(F.expr("n * y")).cast("double").alias("toxic"), F.sum(F.expr("n * (1 - y)")).cast("double").alias("clean")
    )
    share = (F.col("toxic") + 1e-9) / (F.col("toxic") + F.col("clean") + 2e-9)
    prior = (n_toxic + 1) / (n_toxic + n_clean + 10)
    # Log likelihood ratio of the term's own toxic share against the common one; chance alone rarely reaches the bound.
    evidence = F.col("toxic") * F.log(share / prior) + F.col("clean") * F.log((1 - share) / (1 - prior))
    # Rates within each class, unlike the term's toxic share, do not depend on how many labelled documents are toxic.
    leans = F.col("toxic") * float(n_clean) > 4 * F.col("clean") * float(n_toxic)
    leaning = seen.withColumn("evidence", evidence).where(leans & (F.col("evidence") > min_evidence)).orderBy(
        F.desc("evidence"), "term"
    ).limit(max_voters).collect()
    rates = {w: (0.05, 0.0005) for w in INSULTS}
    rates |= {r["term"]: ((r["toxic"] + 0.5) / (n_toxic + 1), (r["clean"] + 0.5) / (n_clean + 1)) for r in leaning}
    voters = list(rates)

    @F.pandas_udf("array<int>")
    def votes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        triggered = TriggeredVoters(voters)
        for texts in batches:
            yield pd.Series([triggered.of(t) for t in texts])

    fired = [r[0] for r in sample.select(votes_of("body")).collect()]
    votes = np.zeros((len(fired) + len(voters) + 20, len(voters)))
    for row, hits in enumerate(fired):
        votes[row, hits] = 1
    # One made-up document for each voter and some silent ones keep the fit defined when few are labelled.
    votes[len(fired) + np.arange(len(voters)), np.arange(len(voters))] = 1
    # The last voter fires when all others are silent, and so votes for clean.
    rates["silence"] = (0.1, 0.95)
    votes = np.c_[votes, votes.sum(1) == 0]
    toxic_rate, clean_rate = np.array(list(rates.values())).T
    model = LabelModel.fit(votes, toxic_rate, clean_rate, min(prior, 0.5))
    weights = fit_logistic(votes[:, :-1], model.posterior(votes))
    return ToxicityModel(voters, weights[:-1].tolist(), float(weights[-1]))


def scored_documents(docs: DataFrame, model: ToxicityModel, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, score, predicted) of every row, whatever its id; repeated rows score alike."""
    return docs.select(id_col, model.score(F.col(text_col)).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def clean_documents(docs: DataFrame, labels: DataFrame, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """The input rows that score below 0.5, unchanged."""
    model = fit_toxicity(docs, labels, id_col=id_col, text_col=text_col)
    return docs.where(model.score(F.col(text_col)) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of the ids is held out and its labels are never read."""
    docs = landed(spark, folder, "documents")
    held_out = id_remainder(DOC_ID, 5) == 0
    model = fit_toxicity(docs, landed(spark, folder, "labels").where(~held_out))
    return scored_documents(docs, model).select(DOC_ID, held_out.alias("held_out"), "score", "predicted")

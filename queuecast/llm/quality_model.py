"""Document quality by attention over passages.

Every passage of a text is encoded, and gated attention weighs the codes into
one document code, from which the score follows.  Only documents carry labels;
the attention learns which passages decide them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.tables import DOC_ID, TEXT, id_remainder, landed
from queuecast.llm.toxicity import labelled_sample

PASSAGE = 1024
#: Kinds of bytes whose order describes a passage: their members, lower-case letters being kind 0.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n", ".,;:'\"()-", "!?", "#*$%&|<>", "@/\\_=+~^`[]{}")
BYTE_KIND = np.zeros(256, np.int64)
for _number, _members in enumerate(KINDS, 1):
    BYTE_KIND[list(_members.encode())] = _number
BYTE_KIND[128:] = len(KINDS) + 1
N_KINDS = len(KINDS) + 2
WIDTH = N_KINDS * N_KINDS + 2
MIX = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def passages(text: bytes) -> np.ndarray:
    """One row for each passage of 1024 bytes.

    A row holds the shares of neighbouring byte kinds, the share of the
    passage's words that begin a stretch of 32 bytes found again in the text,
    and the passage's fill.  An empty text is one row of zeros.
    """
    data = np.frombuffer(text, np.uint8)
    n = max(1, -(-len(data) // PASSAGE))
    rows = np.zeros((n, WIDTH), np.float32)
    if len(data) < 2:
        return rows
    kinds = BYTE_KIND[data]
    pairs = kinds[:-1] * N_KINDS + kinds[1:]
    place = np.arange(len(pairs)) // PASSAGE
    fill = np.maximum(np.bincount(place, minlength=n), 1)
    rows[:, :-2] = np.bincount(place * N_KINDS**2 + pairs, minlength=n * N_KINDS**2).reshape(n, -1) / fill[:, None]
    rows[:, -1] = fill / PASSAGE
    if len(data) > 64:
        h = MIX[data]
        for width in (1, 2, 4, 8, 16):
            h[:-width] += h[width:] * np.uint64(2 * width + 1) ** np.uint64(5)
        blank = (kinds == 3) | (kinds == 4)
        starts = np.flatnonzero(blank[:-32]) + 1
        if len(starts):
            _, which, times = np.unique(h[starts], return_inverse=True, return_counts=True)
            where = starts // PASSAGE
            words = np.bincount(where, minlength=n)
            rows[:, -2] = np.bincount(where, weights=times[which] > 1, minlength=n) / np.maximum(words, 1)
    return rows


class AttentionModel:
    """Encoder, gated attention and classifier over bags of passages."""

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)
        self.w = {
            "encode": draw(WIDTH, hidden), "shift": np.zeros(hidden), "look": draw(hidden, gates), "gate": draw(hidden, gates),
            "attend": draw(gates), "judge": draw(hidden), "level": np.zeros(1),
        }

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.w, np.diff(np.r_[starts, len(x)])
        bag = np.repeat(np.arange(len(starts)), sizes)
        x = (x - self.mean) / self.scale
        code = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-code @ w["gate"]))
        pull = (look * gate) @ w["attend"]
        pull = np.exp(pull - np.maximum.reduceat(pull, starts)[bag])
        share = pull / np.add.reduceat(pull, starts)[bag]
        whole = np.add.reduceat(code * share[:, None], starts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["judge"] + w["level"], -30, 30)))
        return {"x": x, "bag": bag, "code": code, "look": look, "gate": gate, "share": share, "whole": whole, "score": score}

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.w, self.forward(x, starts)
        error = (f["score"] - y) / len(y)
        back = np.outer(error, w["judge"])[f["bag"]]
        d_share = (back * f["code"]).sum(1)
        d_pull = f["share"] * (d_share - np.add.reduceat(f["share"] * d_share, starts)[f["bag"]])
        d_look = np.outer(d_pull, w["attend"]) * f["gate"] * (1 - f["look"] ** 2)
        d_gate = np.outer(d_pull, w["attend"]) * f["look"] * f["gate"] * (1 - f["gate"])
        d_code = (back * f["share"][:, None] + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {
            "encode": f["x"].T @ d_code, "shift": d_code.sum(0), "look": f["code"].T @ d_look, "gate": f["code"].T @ d_gate,
            "attend": (f["look"] * f["gate"]).T @ d_pull, "judge": f["whole"].T @ error, "level": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Adam over shuffled batches of documents."""
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        rng, step = np.random.default_rng(5), 0
        m, v = ({k: np.zeros_like(p) for k, p in self.w.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(bags), batch):
                some, step = order[at : at + batch], step + 1
                sizes = [len(bags[i]) for i in some]
                grads = self.gradients(np.concatenate([bags[i] for i in some]), np.r_[0, np.cumsum(sizes)[:-1]], y[some])
                for k, g in grads.items():
                    g = g + decay * self.w[k]
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.001 * (g * g - v[k])
                    self.w[k] = self.w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that the text is of good quality; null counts as empty."""

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                scores = []
                for at in range(0, len(texts), 200):
                    bags = [passages((t or "").encode()) for t in texts[at : at + 200]]
                    scores.append(self.forward(np.concatenate(bags), np.r_[0, np.cumsum([len(b) for b in bags])[:-1]])["score"])
                yield pd.Series(np.concatenate(scores) if scores else np.empty(0))

        return run(text.cast("string"))


def spread_passages(text: bytes, most: int) -> np.ndarray:
    """The passages of a text, or ``most`` of them at even distances if it has more."""
    rows = passages(text)
    return rows if len(rows) <= most else rows[np.linspace(0, len(rows) - 1, most).astype(int)]


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 8_000, max_passages: int = 32,
                id_col: str = DOC_ID, text_col: str = TEXT) -> AttentionModel:
    """Train on at most ``max_docs`` labelled documents and ``max_passages`` passages of each.

    Passage rows are what reaches the driver, so both bounds together limit
    its memory however long the texts are.  Scoring reads every passage.
    ``labels`` holds (id, quality 0 or 1); other values are ignored.  Without
    labels the model stays as initialised.
    """

    @F.pandas_udf("binary")
    def rows_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([spread_passages((t or "").encode(), max_passages).astype(np.float16).tobytes() for t in texts])

    found = labelled_sample(docs, labels, "quality", max_docs, id_col, text_col).select("y", rows_of("body").alias("rows")).collect()
    if not found:
        return AttentionModel()
    bags = [np.frombuffer(r["rows"], np.float16).reshape(-1, WIDTH).astype(np.float32) for r in found]
    return AttentionModel().fit(bags, np.array([r["y"] for r in found], float))


def scored_quality(docs: DataFrame, model: AttentionModel, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, score, predicted) of every row, whatever its id; repeated rows score alike and an empty table gives no row."""
    return docs.select(id_col, model.score(F.col(text_col)).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; the labels of a held-out third of the ids are never read."""
    docs = landed(spark, folder, "documents")
    held_out = id_remainder(DOC_ID, 3) == 1
    model = fit_quality(docs, landed(spark, folder, "labels").where(~held_out))
    return scored_quality(docs, model).select(DOC_ID, held_out.alias("held_out"), "score", "predicted")

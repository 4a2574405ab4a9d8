"""Likelihood of texts under a hidden Markov model trained on the corpus.

The states emit symbols: each of the most frequent words is one, and all other
words share classes by their last two bytes.  A word outside the symbols has
the chance of its class, given the state, times its own add-one share of the
class.  Baum-Welch counts are summed over the partitions of the whole training
corpus in every pass; the scaled forward recursion scores whole texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.tables import DOC_ID, TEXT, hashed_sample, id_remainder, landed, text_bytes, written

#: Closes every text; no word holds white space.
END = b"\n"
CLASSES = 256
SEGMENT = 128


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def word_class(token: bytes) -> int:
    return zlib.crc32(token[-2:]) % CLASSES


def vocabulary(texts: DataFrame) -> DataFrame:
    """(token, c) over all rows of ``body``; tasks sum their own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen: Counter[bytes] = Counter()
            for text in b.column(0):
                seen.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["token", "c"])

    return texts.mapInArrow(count, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))


@dataclass
class Lexicon:
    """Counts of the most frequent tokens, at most ``size``, and what is needed to weigh all others.

    The first ``symbols`` tokens are symbols of their own.  ``class_total``
    holds, for each class, the count and number of its other tokens plus one.
    """

    number: dict[bytes, int]
    counts: np.ndarray
    symbols: int
    total: int
    distinct: int
    class_total: np.ndarray

    @classmethod
    def build(cls, counted: DataFrame, size: int, symbols: int) -> Lexicon:
        # Tokens per step of frequency, a sixteenth of a doubling each, tell how rare a listed token may be.
        step = F.floor(16 * F.log2("c")).alias("step")
        room, least = size, 1 << 20
        for r in sorted(counted.groupBy(step).count().collect(), reverse=True):
            room -= r["count"]
            if room < 0:
                break
            least = r["step"]
        top = counted.where(step >= least).collect()
        top.sort(key=lambda r: (-r["c"], r["token"]))
        names, counts = [bytes(r["token"]) for r in top], np.array([r["c"] for r in top], np.int64)
        kind = (F.crc32(F.expr("substring(token, -2, 2)")) % CLASSES).cast("int").alias("kind")
        class_total, total, distinct = np.ones(CLASSES), 0, 0
        for r in counted.groupBy(kind).agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect():
            class_total[r["kind"]] += r["c"] + r["v"]
            total, distinct = total + r["c"], distinct + r["v"]
        for name, c in zip(names[:symbols], counts.tolist()):
            class_total[word_class(name)] -= c + 1
        return cls({t: i for i, t in enumerate(names)}, counts, min(symbols, len(names)), total, distinct, class_total)

    @property
    def n_symbols(self) -> int:
        return self.symbols + CLASSES

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbol, base log share and log share within the class of every listed token."""
        kinds = np.fromiter(map(word_class, self.number), np.int64, len(self.number))
        own = np.arange(len(kinds)) < self.symbols
        symbol = np.where(own, np.arange(len(kinds)), self.symbols + kinds)
        base = np.log10((self.counts + 1) / (self.total + self.distinct + 1))
        return symbol, base, np.where(own, 0.0, np.log10((self.counts + 1) / self.class_total[kinds]))


def encoded(docs: DataFrame, trains: Column, lexicon: Lexicon, id_col: str, text_col: str) -> DataFrame:
    """One written row for each document: its symbols, the sums over listed tokens and its other tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex, row = shared.value, TaskContext.get().partitionId() << 33
        symbol, base, within = lex.table()
        find = lex.number.get
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                some, out = b.slice(at, 1000), []
                for text in some.column(2):
                    words = tokens(text.as_py())
                    ids = np.fromiter((find(w, -1) for w in words), np.int64, len(words))
                    listed, missing = ids[ids >= 0], np.flatnonzero(ids < 0)
                    others = [words[i] for i in missing.tolist()]
                    codes = symbol[ids] if len(symbol) else np.empty(len(ids), np.int64)
                    codes[missing] = [lex.symbols + word_class(w) for w in others]
                    out.append((len(words), len(listed), base[listed].sum(), within[listed].sum(), codes.astype(np.int32).tobytes(), others))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
                keys = pa.array(row + np.arange(len(out)))
                row += len(out)
                yield pa.RecordBatch.from_arrays(
                    [keys, some.column(0), some.column(1), *columns],
                    names=["row", "id", "trains", "n_tokens", "n_listed", "base", "within", "symbols", "others"],
                )

    rows = docs.select(F.col(id_col).alias("id"), trains.alias("trains"), text_bytes(text_col).alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, trains boolean, n_tokens long, n_listed long, base double, within double, symbols binary, others array<binary>"
    return written(rows.mapInArrow(run, schema), "symbols")


def segments(sequences: list[np.ndarray], pad: int) -> np.ndarray:
    """Sequences cut into rows of 128 symbols, the last of each padded."""
    rows = [np.full((-(-len(s) // SEGMENT), SEGMENT), pad, np.int32) for s in sequences]
    for row, s in zip(rows, sequences):
        row.ravel()[: len(s)] = s
    return np.concatenate(rows) if rows else np.empty((0, SEGMENT), np.int32)


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission chances; emissions are stored by symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, common: np.ndarray, weight: float = 50.0) -> HiddenMarkovModel:
        """Chances from expected counts; every state leans towards the common symbol shares with ``weight`` counts."""
        emit = emit + weight * common[:, None]
        move = move + np.eye(len(start)) + 0.1
        return cls((start + 1) / (start + 1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def counts(self, rows: np.ndarray, block: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected start, transition and emission counts of padded rows, by scaled forward and backward recursions."""
        k, m = len(self.start), len(self.emit)
        start, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros((m, k))
        chances = np.vstack([self.emit, np.ones(k)]).astype(np.float32)
        step = self.move.astype(np.float32)
        for at in range(0, len(rows), block):
            codes = rows[at : at + block].T
            seen = chances[codes]
            ahead = np.empty_like(seen)
            now = self.start.astype(np.float32) * seen[0]
            for t in range(len(codes)):
                if t:
                    now = (ahead[t - 1] @ step) * seen[t]
                scale = now.sum(1, keepdims=True)
                ahead[t] = now / scale
                seen[t] /= scale
            back = np.ones_like(now)
            state = np.empty_like(seen)
            state[-1] = ahead[-1]
            for t in range(len(codes) - 1, 0, -1):
                reach = seen[t] * back
                inside = codes[t] < m
                move += step * (ahead[t - 1][inside].T @ reach[inside])
                back = reach @ step.T
                state[t - 1] = ahead[t - 1] * back
            start += state[0].sum(0)
            flat = codes.ravel()
            for s in range(k):
                emit[:, s] += np.bincount(flat, weights=state[:, :, s].ravel(), minlength=m + 1)[:m]
        return start, move, emit

    def log10_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 chance of each sequence by the scaled forward recursion, all sequences in step."""
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        lengths = np.array([len(sequences[i]) for i in order])
        flat = np.concatenate([sequences[i] for i in order])
        first = np.cumsum(lengths) - lengths
        out, now = np.zeros(len(order)), None
        live = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        for t, n in enumerate(live.tolist()):
            seen = self.emit[flat[first[:n] + t]]
            now = (self.start if t == 0 else now[:n] @ self.move) * seen
            scale = now.sum(1)
            out[:n] += np.log10(scale)
            now = now / scale[:, None]
        result = np.empty(len(order))
        result[order] = out
        return result


def _first_guess(rows: np.ndarray, common: np.ndarray, states: int, rounds: int = 12) -> HiddenMarkovModel:
    """A model fitted to a few rows, started from one random group of rows for each state."""
    rng, m = np.random.default_rng(9), len(common)
    group = rng.integers(0, states, len(rows))
    emit = np.zeros((m, states))
    for s in range(states):
        emit[:, s] = np.bincount(rows[group == s].ravel(), minlength=m + 1)[:m]
    model = HiddenMarkovModel.from_counts(np.ones(states), 500 * np.eye(states), emit, common, 1.0)
    for _ in range(rounds):
        model = HiddenMarkovModel.from_counts(*model.counts(rows), common, 1.0)
    return model


def spread_stretches(symbols: str, most: int) -> Column:
    """Stretches of 128 symbols of a text, or ``most`` of them at even distances if it has more."""
    size = 4 * SEGMENT
    whole = f"ceil(length({symbols}) / {size})"
    return F.expr(f"transform(sequence(0L, least({whole}, {most}) - 1), i -> substring({symbols}, "
                  f"cast(1 + {size} * (i * {whole} div least({whole}, {most})) as int), {size}))")


def train(rows: DataFrame, lexicon: Lexicon, states: int = 8, passes: int = 3, first_docs: int = 1500,
          first_stretches: int = 16) -> HiddenMarkovModel:
    """Baum-Welch over all training rows, started from a fit to a few stretches of at most ``first_docs`` of them.

    Texts are cut into stretches of 128 symbols for training only.  The first
    fit runs on the driver and takes at most ``first_stretches`` of each text;
    every pass after it counts all of them.
    """
    m = lexicon.n_symbols
    common = np.r_[lexicon.counts[: lexicon.symbols] + 1.0, lexicon.class_total]
    common /= common.sum()
    learned = rows.where("trains")
    sample = hashed_sample(learned.select(spread_stretches("symbols", first_stretches).alias("some")), first_docs, "some").collect()
    model = _first_guess(segments([np.frombuffer(s, np.int32) for r in sample for s in r["some"]], m), common, states)

    for _ in range(passes):
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((m + states + 1, states))
            for b in batches:
                for at in range(0, b.num_rows, 2000):
                    some = [np.frombuffer(x.as_buffer(), np.int32) for x in b.column(0).slice(at, 2000)]
                    start, move, emit = shared.value.counts(segments(some, m))
                    total += np.vstack([emit, move, start])
            used = np.flatnonzero(total.any(1))
            columns = [pa.array(used), *(pa.array(total[used, s]) for s in range(states))]
            yield pa.RecordBatch.from_arrays(columns, names=["symbol", *(f"s{s}" for s in range(states))])

        fields = [f"s{s}" for s in range(states)]
        sums = learned.select("symbols").mapInArrow(expect, "symbol long, " + ", ".join(f"{f} double" for f in fields))
        total = np.zeros((m + states + 1, states))
        for r in sums.groupBy("symbol").agg(*[F.sum(f).alias(f) for f in fields]).collect():
            total[r["symbol"]] = [r[f] for f in fields]
        model = HiddenMarkovModel.from_counts(total[-1], total[m:-1], total[:m], common)
    return model


def text_likelihoods(docs: DataFrame, trains: Column, listed: int = 200_000, symbols: int = 20_000, states: int = 8,
                     passes: int = 3, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """Token counts, unigram score and model score (log10) of every row.

    Rows where ``trains`` is true are what both models learn from.  Counts of
    the ``listed`` most frequent tokens travel to the tasks; all others meet
    their documents in a join, so every count is exact.  Null and empty texts
    are one end token.  Repeated rows count each time, rows with a null id are
    scored like any other, an empty table gives an empty result, and other
    columns are ignored.
    """
    learned = docs.where(trains).select(text_bytes(text_col).alias("body"))
    counted = written(vocabulary(learned), "vocabulary")
    lexicon = Lexicon.build(counted, listed, symbols)
    rows = encoded(docs, trains, lexicon, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(train(rows, lexicon, states, passes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                chances = shared.value.log10_likelihood([np.frombuffer(x.as_buffer(), np.int32) for x in b.column(1)])
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(chances), *b.columns[2:]], names=["row", "model", *b.schema.names[2:]])

    plain = ["id", "trains", "n_tokens", "n_listed", "base", "within"]
    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in plain)
    scored = rows.select("row", "symbols", *plain).mapInArrow(score, f"row long, model double, {fields}")

    c = F.coalesce(F.col("c"), F.lit(0)) + 1
    class_total = F.array(*[F.lit(float(x)) for x in lexicon.class_total])
    kind = (F.crc32(F.expr("substring(token, -2, 2)")) % CLASSES).cast("int")
    others = rows.select("row", F.explode("others").alias("token")).join(counted, "token", "left").groupBy("row").agg(
        F.count("c").alias("n_more"),
        F.sum(F.log10(c / (lexicon.total + lexicon.distinct + 1.0))).alias("base_more"),
        F.sum(F.log10(c / F.get(class_total, kind))).alias("within_more"),
    )
    also = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_col), "trains", "n_tokens", (F.col("n_listed") + also("n_more")).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"), (F.col("base") + also("base_more")).alias("base_score"),
        (F.col("model") + F.col("within") + also("within_more")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with models that never saw the held-out seventh of the ids."""
    held_out = id_remainder(DOC_ID, 7) == 2
    scored = text_likelihoods(landed(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", ~F.col("trains")).select(
        DOC_ID, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

"""Token counts of documents without tokenising them.

A byte-level tokenizer first splits a text into pre-tokens and then encodes
each on its own.  So the pieces of every distinct pre-token are counted once,
and a document's tokens are the sum over its pre-tokens, weighted by how often
they occur in it.  No token ids are made for the documents.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuecast.llm.packing import SPLIT, WIDE_SPACE, default_tokenizer_file
from queuecast.llm.tables import DOC_ID, TEXT, landed, written

#: Frequent pre-tokens whose counts are broadcast: at most this many, none longer than this.
COMMON_WORDS, COMMON_LENGTH = 200_000, 40


class PreTokens(dict):
    """Splits texts exactly as the byte-level tokenizer file at ``path`` does.

    As a dictionary it maps a word, with the space before it, to its
    pre-tokens; words are filled in on first use and dropped at a bound.
    """

    def __init__(self, path: str, bound: int = 400_000):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = spec["added_tokens"]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path}: only byte-level files without a normaliser can be counted by pre-token")
        self.library = Tokenizer.from_file(path)
        self.pattern = regex.compile(SPLIT)
        strings = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, strings)) + ")") if strings else None
        self.alike: set[str] = set()
        self.bound = bound

    def _own(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _known(self, letters: set[str]) -> bool:
        """Whether the pattern takes these characters as the library does.

        The two may follow different editions of Unicode, so each character is
        tried once beside a letter, a digit, a sign and a space.
        """
        for c in letters - self.alike:
            trial = f"a{c}1{c}.{c} b"
            if self.pattern.findall(trial) != self._own(trial):
                return False
            self.alike.add(c)
        return True

    def __missing__(self, word: str) -> list[str]:
        found = self.pattern.findall(word)
        if len(word) <= COMMON_LENGTH:
            if len(self) >= self.bound:
                self.clear()
            self[word] = found
        return found

    def frequencies(self, text: str) -> Counter[str]:
        """Every pre-token of the text, special tokens included, and how often it occurs."""
        counts: Counter[str] = Counter()
        for i, stretch in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                counts[stretch] += 1
            elif not self._known(set(stretch)):
                counts.update(self._own(stretch))
            elif WIDE_SPACE.search(stretch):
                counts.update(self.pattern.findall(stretch))
            elif stretch:
                first, *rest = stretch.split(" ")
                counts.update(chain(self[first], chain.from_iterable(map(self.__getitem__, map(" ".__add__, rest)))))
        return counts


_loaded: dict[str, PreTokens] = {}


def pre_tokens(path: str) -> PreTokens:
    """The splitter of this worker process, kept between tasks."""
    if path not in _loaded:
        _loaded[path] = PreTokens(path)
    return _loaded[path]


def word_frequencies(docs: DataFrame, tokenizer_file: str, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(row, id, n_bytes, words, times): the pre-tokens of every row, written once so that row numbers stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokens(tokenizer_file)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                some = b.slice(at, 500)
                counts = [split.frequencies(t) for t in some.column(3).to_pylist()]
                columns = [*some.columns[:3], pa.array([list(c) for c in counts], pa.list_(pa.string())),
                           pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "n_bytes", "words", "times"])

    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.octet_length(body).cast("long").alias("n_bytes"), body.alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return written(rows.mapInArrow(run, f"row long, id {kind}, n_bytes long, words array<string>, times array<long>"), "word-frequencies")


def piece_counts(words: DataFrame, tokenizer_file: str) -> DataFrame:
    """(word, uses, pieces): how many tokens each distinct pre-token gives; written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = pre_tokens(tokenizer_file).library
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                some = b.slice(at, 1000)
                found = library.encode_batch_fast(some.column(0).to_pylist(), add_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array([len(e) for e in found], pa.int64())], names=["word", "uses", "pieces"])

    distinct = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    return written(distinct.mapInArrow(run, "word string, uses long, pieces long"), "piece-counts")


def counted_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, ``over_limit`` where it has more than ``limit`` tokens.

    Counts equal those of the ``tokenizers`` library with its default settings
    and no added special tokens.  Null and empty texts have none.  Repeated
    rows and rows with a null id are counted like any other, an empty table
    gives an empty result and other columns are ignored.
    """
    texts = word_frequencies(docs, tokenizer_file, id_col, text_col)
    uses = texts.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("n"))))
    pieces = piece_counts(uses, tokenizer_file)
    # The most frequent words, of bounded number and length, are looked up in place; only rare ones are shuffled.
    common = F.broadcast(pieces.where(F.length("word") <= COMMON_LENGTH).orderBy(F.desc("uses"), "word").limit(COMMON_WORDS).select("word", "pieces"))
    rare = uses.join(common.select("word"), "word", "left_anti").join(pieces.select("word", "pieces"), "word")
    nothing = F.lit(None).cast(texts.schema["id"].dataType)
    parts = texts.select("row", "id", "n_bytes", F.lit(0).cast("long").alias("n"))
    for found in (uses.join(common, "word"), rare):
        parts = parts.unionByName(found.select("row", nothing.alias("id"), F.lit(0).cast("long").alias("n_bytes"), F.expr("n * pieces").alias("n")))
    sums = parts.groupBy("row").agg(F.max("id").alias("id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
    return sums.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents and mark those of more than 512."""
    return counted_tokens(landed(spark, folder, "documents"), default_tokenizer_file())

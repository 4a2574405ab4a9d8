"""Token sequences of fixed length, by concatenating all documents and cutting.

The first pass tokenises every document once, writes the ids and numbers them
within their partition.  Prefix sums over the partitions' totals then give
each document its place in one long stream of ids, and the second pass cuts
the stream at every multiple of the sequence length.  Every piece carries the
sequence and offset it belongs to, so a document that crosses a boundary, or a
partition, needs no exchange of ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuecast.llm.tables import DOC_ID, TEXT, landed, written

#: How byte-level BPE files of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space beside other white space, where words cannot be tokenised one by one.
WIDE_SPACE = re.compile(r" (?:\s|\Z)")
#: White space in a row that the fast encoder cannot split; it fails somewhat below a million characters.
LONG_SPACE = re.compile(r"\s{100000}")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds(dict):
    """Word, with the space before it, to its ids as little-endian 32-bit numbers.

    Ids are those of the ``tokenizers`` file at ``path``.  Words are filled in
    on first use; the table is emptied at a bound.  Texts with special tokens,
    with very long white space or with characters that the fast encoder splits
    differently go through the ``tokenizers`` library itself.
    """

    def __init__(self, path: str, bound: int = 400_000):
        super().__init__()
        letters = byte_letters()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, self.special = spec["model"]["vocab"], [t["content"] for t in spec["added_tokens"]]
        self.library = Tokenizer.from_file(path)
        self.alike: set[str] = set()
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if all(c in letters for c in t) and t not in self.special}
        self.bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bound = bound

    def encode(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def _known(self, letters: set[str]) -> bool:
        """Whether both encoders take these characters alike; each is tried once beside a letter, a digit, a sign and a space."""
        for c in letters - self.alike:
            trial = f"a{c}1{c}.{c} b"
            if self.bpe.encode_ordinary(trial) != self.library.encode(trial, add_special_tokens=False).ids:
                return False
            self.alike.add(c)
        return True

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 40:
            if len(self) >= self.bound:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        long = len(text) > 100_000 and LONG_SPACE.search(text)
        if long or any(t in text for t in self.special) or not self._known(set(text)):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if not text or WIDE_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join(map(self.__getitem__, map(" ".__add__, rest)))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The table of this worker process, kept between tasks."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int = 0, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, part, before, n, ids): each document's ids and ``end_id``, placed within its partition; written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = word_ids(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for b in batches:
            for at in range(0, b.num_rows, 500):
                some = b.slice(at, 500)
                ids = [table.of(t) + end for t in some.column(1).to_pylist()]
                n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                places = before + np.cumsum(n) - n
                before += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(places), pa.array(n), pa.array(ids, pa.binary())],
                    names=["id", "part", "before", "n", "ids"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return written(rows.mapInArrow(run, f"id {kind}, part int, before long, n long, ids binary"), "token-ids")


def packed_pieces(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
                  id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """The pieces of all documents: (id, start, length, doc_tokens, sequence_id, offset, ids).

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence, and ``ids`` holds little-endian 32-bit numbers.
    Every sequence but the last is full.  A null or empty text is one
    ``end_id``.  Repeated rows and rows with a null id are packed like any
    other, an empty table gives no piece, and other columns are ignored.
    """
    placed = tokenised(docs, tokenizer_file, end_id, id_col, text_col)
    totals = placed.groupBy("part").agg(F.max(F.expr("before + n")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, at = b.column(1).to_numpy(), b.column(2).to_numpy()
            pieces = (at + n - 1) // length - at // length + 1
            doc = np.repeat(np.arange(b.num_rows), pieces)
            turn = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[doc] // length + turn
            start = np.maximum(sequence * length - at[doc], 0)
            end = np.minimum((sequence + 1) * length - at[doc], n[doc])
            views = [memoryview(x.as_buffer()) for x in b.column(3)]
            ids = [bytes(views[d][4 * s : 4 * e]) for d, s, e in zip(doc.tolist(), start.tolist(), end.tolist())]
            numbers = [pa.array(x) for x in (start, end - start, n[doc], sequence, at[doc] + start - sequence * length)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(doc)), *numbers, pa.array(ids, pa.binary())],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    # One row for each partition of the input, so this side stays small at any size.
    rows = placed.join(F.broadcast(offsets), "part").select("id", "n", F.expr("part_start + before").alias("at"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    cut_rows = rows.mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return cut_rows.withColumnRenamed("id", id_col)


def piece_digests(pieces: DataFrame, id_col: str = DOC_ID) -> DataFrame:
    """The pieces with a crc32 in place of their ids."""
    return pieces.select(id_col, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids, each document followed by id 0."""
    return piece_digests(packed_pieces(landed(spark, folder, "documents"), default_tokenizer_file()))

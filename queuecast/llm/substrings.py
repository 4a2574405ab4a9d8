"""Removal of passages that several documents share, by content-defined chunks.

A gear rolling hash reads each text and cuts it where the hash of the last 16
bytes has a set pattern, so the same passage is cut alike wherever it stands
and an insertion moves only the chunks it touches.  Single chunks are short and
recur by chance, so texts are compared by passages: as many chunks in a row as
hold a set number of words.  Of each shared passage one document keeps its
copy; the others lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.llm.tables import DOC_ID, TEXT, free_name, landed

#: One random 16-bit number for each byte value, from a fixed seed.
GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, dtype=np.uint16)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that begin a character outside ASCII.
LEAD = np.arange(256) >= 0xC0


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """State of the rolling hash ``h = 2 h + GEAR[byte]`` (16 bits) after every byte.

    Shifted sums double the window each time, which gives the same states as
    the byte-by-byte recurrence.
    """
    h = GEAR[data]
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width] << np.uint16(width)
    return h


def unspaced_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a letter of a script without spaces: Chinese or Japanese; Thai, Lao, Burmese or Khmer."""
    after = np.r_[data[1:], np.uint8(0)]
    between = lambda x, low, high: (x >= low) & (x <= high)
    east = between(data, 0xE3, 0xE9) | (data == 0xF0) & between(after, 0xA0, 0xB3)
    south = (data == 0xE0) & between(after, 0xB8, 0xBB) | (data == 0xE1) & (between(after, 0x80, 0x82) | between(after, 0x9E, 0x9F))
    return east, south


def chunk_ends(data: np.ndarray, word_share: int = 4, unspaced_share: int = 8, letter_share: int = 64,
               longest: int = 4096) -> np.ndarray:
    """End offsets of the chunks of a text.

    One in ``word_share`` white-space bytes ends a chunk, chosen by the hash.
    One in ``unspaced_share`` letters of scripts without spaces begins one, and
    one in ``letter_share`` of the others outside ASCII.  Longer stretches are
    cut about every ``longest`` bytes, between characters.
    """
    if not len(data):
        return np.empty(0, np.int64)
    h = gear_hashes(data)
    after_space = np.flatnonzero(SPACE[data] & (h < 65536 // word_share)) + 1
    east, south = unspaced_letters(data)
    bound = np.where(east | south, 65536 // unspaced_share, 65536 // letter_share)[1:]
    before_letter = np.flatnonzero(LEAD[data[1:]] & (h[:-1] < bound)) + 1
    ends = np.union1d(np.union1d(after_space, before_letter), [len(data)])
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > longest:
        starts = ends - gaps
        inner = [np.arange(s + longest, e, longest) for s, e in zip(starts[gaps > longest], ends[gaps > longest])]
        inner = np.concatenate(inner)
        for _ in range(3):
            inner = inner - ((data[inner] & 0xC0) == 0x80)
        ends = np.union1d(ends, inner)
    return ends


def passages(data: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the shortest runs of chunks that hold ``min_words`` words, one from each chunk on.

    In scripts without spaces, two Chinese or Japanese letters or four of the
    others count as a further word.
    """
    ends = chunk_ends(data)
    starts = np.r_[0, ends][:-1]
    begins = ~SPACE[data]
    begins[1:] &= SPACE[data[:-1]]
    east, south = unspaced_letters(data)
    quarters = np.r_[0, np.cumsum(4 * begins + 2 * east + south)]
    last = np.searchsorted(quarters[ends], quarters[starts] + 4 * min_words)
    whole = last < len(ends)
    return starts[whole], ends[last[whole]]


def passage_digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = map(xxhash.xxh64_intdigest, map(text.__getitem__, map(slice, starts.tolist(), ends.tolist())))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def kept_text(text: bytes, shared: np.ndarray, min_words: int) -> tuple[bytes, int]:
    """The text without its repeated passages, and how many words went.

    A passage counts as repeated if its digest is in ``shared`` or stood
    earlier in the same text.
    """
    starts, ends = passages(np.frombuffer(text, np.uint8), min_words)
    digests = passage_digests(text, starts, ends)
    first = np.unique(digests, return_index=True)[1]
    repeated = np.ones(len(digests), bool)
    repeated[first] = np.isin(digests[first], shared)
    if not repeated.any():
        return text, 0
    starts, ends = starts[repeated], ends[repeated]
    # Both offsets rise, so passages that overlap or touch are neighbours and go as one piece.
    apart = starts[1:] > ends[:-1]
    pieces, at, removed = [], 0, 0
    for a, b in zip(starts[np.r_[True, apart]].tolist(), ends[np.r_[apart, True]].tolist()):
        pieces.append(text[at:a])
        at, removed = b, removed + len(text[a:b].split())
    return b"".join([*pieces, text[at:]]), removed


def without_shared_passages(docs: DataFrame, min_words: int = 20, text_col: str = TEXT, id_col: str = DOC_ID,
                            removed_col: str = "n_removed_words") -> DataFrame:
    """All input rows, with repeated passages cut from the text and a count of the words removed.

    A passage is a run of chunks that together hold at least ``min_words``
    words and stand in the same order elsewhere; chunk ends seldom fall on the
    passage's own ends, so a few words at either end stay.  One document keeps
    each passage.  Rows are told apart by id and text together: repeated rows are one
    document and lose nothing to each other, and rows with a null id are
    treated like any other.  Null texts stay null, empty texts empty.  A column
    that is already named like ``removed_col`` is replaced.  An empty table
    gives an empty result.
    """
    key = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))
    docs = docs.drop(removed_col)
    own_key = free_name(docs, "_key")
    keyed = docs.withColumn(own_key, key)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, keys = [], []
            for k, text in zip(b.column(0).to_pylist(), b.column(1)):
                text = text.as_py()
                own = np.unique(passage_digests(text, *passages(np.frombuffer(text, np.uint8), min_words)))
                found.append(own)
                keys.append(np.full(len(own), k, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(found))], names=["_key", "digest"])

    texts = keyed.where(F.col(text_col).isNotNull()).select(F.col(own_key).alias("_key"), F.col(text_col).cast("binary").alias("body"))
    held = texts.mapInArrow(digests, "_key long, digest long")
    holders = held.groupBy("digest").agg(F.min("_key").alias("keeper"), F.max("_key").alias("other")).where("keeper < other")
    shared = held.join(holders, "digest").where("_key <> keeper").groupBy(F.col("_key").alias(own_key)).agg(
        F.collect_set("digest").alias(free_name(keyed, "_shared")))

    schema = T.StructType([*docs.schema.fields, T.StructField(removed_col, T.LongType())])
    text_at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, counts = [], []
            for text, own in zip(b.column(text_at), b.column(b.num_columns - 1)):
                text = text.as_py()
                known = np.asarray(own.values, np.int64) if own.is_valid else np.empty(0, np.int64)
                kept, n = (None, 0) if text is None else kept_text(text.encode(), known, min_words)
                texts.append(None if kept is None else kept.decode())
                counts.append(n)
            columns = b.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=schema.names)

    return keyed.join(shared, own_key, "left").drop(own_key).mapInArrow(cut, schema)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that several documents share from all documents; every id comes back with its remaining text."""
    docs = landed(spark, folder, "documents").select(DOC_ID, TEXT)
    return without_shared_passages(docs)

"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints are made per document, reduced to distinct values, and dealt to
shards so that any two within the radius meet in at least one.  Each shard
grows a BK-tree, in which a child hangs on its parent by their Hamming
distance, and a search follows only edges within the radius of its own
distance.  A shard reports a spanning forest of what it linked, never all
pairs, and the forests are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components
from queuecast.llm.tables import DOC_ID, TEXT, landed, text_bytes, written

SEED = 42
BITS = 64
#: Set bits of every byte value, lowest bit first.
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half the shingle hashes set it.

    A-Z are lower-cased and words end at ASCII white space.  Repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n = len(words) - shingle + 1
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(n, 8)
    per_byte = np.bincount((lanes + LANES).ravel(), minlength=2048).reshape(8, 256)
    set_bits = per_byte @ BYTE_BITS
    return int.from_bytes(np.packbits(set_bits.ravel() > n / 2, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, text_key, fp) of every row: a hash of the text, and the 64 bits of its fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column(2)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(fps.view(np.int64))], names=["id", "text_key", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), text_bytes(text_col).alias("body"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text_key long, fp long")


class BKTree:
    """Distinct integers arranged by Hamming distance to their parent."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def near(self, value: int) -> list[int]:
        """Stored values within the radius of ``value``."""
        found, stack = [], [] if self.root is None else [self.root]
        while stack:
            node = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= self.radius:
                found.append(node)
            edges = self.children.get(node)
            if edges:
                for edge in range(distance - self.radius, distance + self.radius + 1):
                    if edge in edges:
                        stack.append(edges[edge])
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value
            return
        node = self.root
        while node != value:
            edges = self.children.setdefault(node, {})
            distance = (node ^ value).bit_count()
            if distance not in edges:
                edges[distance] = value
                return
            node = edges[distance]


def linked_forest(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the graph that links values within ``radius`` bits."""
    tree, parent, edges = BKTree(radius), {v: v for v in values}, []

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for value in values:
        for other in tree.near(value):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                edges.append((value, other))
        tree.add(value)
    return edges


def shard_keys(fp: Column, blocks: int, same: int) -> Column:
    """One key for each way of choosing ``same`` of ``blocks`` bit ranges of a fingerprint.

    Two fingerprints that differ in at most ``blocks - same`` bits agree on at
    least one whole choice, so they share a key.
    """
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), same)):
        mask = sum(((1 << (cuts[b + 1] - cuts[b])) - 1) << cuts[b] for b in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(n), fp.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def range_starts(fp: Column, ranges: int, bits: int) -> Column:
    """One key for each of ``ranges`` bit ranges of a fingerprint: the range's first ``bits`` bits.

    Two fingerprints that differ in fewer bits than there are ranges agree on
    a whole range, so they share a key.
    """
    if not bits:
        return F.array(F.lit(0).cast("long"))
    starts = [round(i * BITS / ranges) for i in range(ranges)]
    return F.array(*[F.xxhash64(F.lit(n), F.shiftrightunsigned(fp, at).bitwiseAND(F.lit((1 << bits) - 1))) for n, at in enumerate(starts)])


def _search_shards(sharded: DataFrame, radius: int) -> DataFrame:
    """Forest edges (a, b) found in each shard; shards arrive sorted and are searched one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def search(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            edges = []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                edges += linked_forest([v & 0xFFFFFFFFFFFFFFFF for v in fps[s:e].tolist()], radius)
            pairs = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for b in batches:
            held_keys = np.r_[held_keys, b.column(0).to_numpy()]
            held = np.r_[held, b.column(1).to_numpy()]
            if len(held_keys):
                whole = int(np.searchsorted(held_keys, held_keys[-1]))
                if whole:
                    yield search(held_keys[:whole], held[:whole])
                    held_keys, held = held_keys[whole:], held[whole:]
        if len(held_keys):
            yield search(held_keys, held)

    return sharded.repartition("shard").sortWithinPartitions("shard").select("shard", "fp").mapInArrow(run, "a long, b long")


def near_fingerprints(distinct_fps: DataFrame, radius: int = 2, shard_rows: int = 20_000, tree_rows: int = 500) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Fingerprints are dealt by the first bits of each of ``radius + 1`` ranges,
    by so many that a shard's tree holds about ``tree_rows`` of them.  The
    members of any shard above ``shard_rows`` are dealt anew by most of their
    bits, which bounds a shard by the number of values its free bits can take.
    """
    bits = min(BITS // (radius + 1), max(0, math.ceil(math.log2(max(distinct_fps.count(), 1) / tree_rows))))
    keyed = distinct_fps.select("fp", F.explode(range_starts(F.col("fp"), radius + 1, bits)).alias("shard"))
    large = keyed.groupBy("shard").count().where(F.col("count") > shard_rows).select("shard")
    fine = 4 * (radius + 2) // 2
    dense = keyed.join(large, "shard", "left_semi").select("fp").distinct()
    redealt = dense.select("fp", F.explode(shard_keys(F.col("fp"), fine, fine - radius)).alias("shard"))
    return _search_shards(keyed.join(large, "shard", "left_anti").select("fp", "shard").unionByName(redealt), radius)


def _grouped_rows(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, fp, component_id) of every row; see ``near_duplicate_groups``."""
    marked = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    values = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_fingerprints(values.select("fp"), radius))
    placed = values.join(roots, values["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_value = placed.join(names, "root").select("fp", "component_id")
    return marked.join(by_value, "fp")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2,
                          id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, fingerprint, component_id): every row with the smallest id of its near-duplicate group.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits, and groups are the connected components of those links.  Texts
    without words (null, empty or blank) share fingerprint 0 and are linked
    like any other.  Repeated rows keep one result row each.  Rows with a null
    id belong to their group but never name it, unless no member has an id.
    An empty table gives an empty result; other columns are ignored.
    """
    return _grouped_rows(docs, shingle, radius, id_col, text_col).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2,
                      id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """The input rows without near-duplicates: of each group, the document with the smallest id stays.

    Rows that repeat both id and text are one document and stay once.  A row
    without an id cannot be named by a group, so it goes only as such a copy.
    """
    dropped = _grouped_rows(docs, shingle, radius, id_col, text_col).where("id <> component_id").select("id", "text_key")
    same_row = (docs[id_col] == dropped["id"]) & (F.xxhash64(docs[text_col]) == dropped["text_key"])
    return docs.join(dropped, same_row, "left_anti").dropDuplicates([id_col, text_col]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose 3-word SimHash fingerprints differ in at most 2 bits."""
    return near_duplicate_groups(landed(spark, folder, "documents"), shingle=3, radius=2)

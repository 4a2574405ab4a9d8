"""Approximate nearest neighbours by a robust-pruned directed graph in each shard.

Greedy searches over the graph so far propose neighbours for every vector.
Pruning keeps the nearest proposal and drops those that lie closer to it, by a
relaxed margin, than to the vector itself, so the edges left point in
different directions.  Queries walk each shard's graph with a beam, and exact
cosines rank what they find.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.tables import landed, written

BLOCK = 512


class ProximityGraph:
    """Directed graph over the rows of a matrix of unit vectors; -1 marks a free edge slot."""

    def __init__(self, vectors: np.ndarray, degree: int = 24, beam: int = 64, margin: float = 1.2, seed: int = 1):
        self.x, self.beam, self.margin = vectors.astype(np.float32), beam, margin**2
        n, rng = len(vectors), np.random.default_rng(seed)
        self.edges = rng.integers(0, n, (n, degree)).astype(np.int32)
        near_mean = int(np.argmax(self.x @ self.x.mean(0)))
        self.entries = np.unique(np.r_[near_mean, rng.integers(0, n, 7)]).astype(np.int32)
        for _ in range(2):
            order = rng.permutation(n).astype(np.int32)
            for at in range(0, n, BLOCK):
                self._connect(order[at : at + BLOCK])

    def search(self, queries: np.ndarray, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """(rows, squared distances) of the beam of each query, nearest first; -1 fills short beams."""
        b, rows = len(queries), np.arange(len(queries))[:, None]
        ids = np.broadcast_to(self.entries, (b, len(self.entries)))
        gaps = 2 - 2 * queries @ self.x[self.entries].T
        ids, gaps, done = self._best(ids, gaps, np.zeros(ids.shape, bool))
        while True:
            open_gaps = np.where(done | (ids < 0), np.inf, gaps)
            if not np.isfinite(open_gaps).any():
                return ids, gaps
            chosen = np.argsort(open_gaps, 1)[:, :at_once]
            live = np.isfinite(np.take_along_axis(open_gaps, chosen, 1))
            done = done.copy()
            done[rows, chosen] |= live
            new = np.where(live[..., None], self.edges[ids[rows, chosen]], -1).reshape(b, -1)
            new_gaps = 2 - 2 * np.matmul(self.x[new], queries[:, :, None])[..., 0]
            new_gaps[new < 0] = np.inf
            ids, gaps, done = self._best(np.c_[ids, new], np.c_[gaps, new_gaps], np.c_[done, np.zeros(new.shape, bool)])

    def _best(self, ids: np.ndarray, gaps: np.ndarray, done: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The beam's nearest distinct rows; of repeated ones the copy already visited stays."""
        order = np.lexsort((~done, ids, gaps), axis=1)
        ids, gaps, done = (np.take_along_axis(v, order, 1) for v in (ids, gaps, done))
        again = np.zeros(ids.shape, bool)
        again[:, 1:] = ids[:, 1:] == ids[:, :-1]
        gaps = np.where(again, np.inf, gaps)
        order = np.argsort(gaps, 1, kind="stable")[:, : self.beam]
        ids, gaps, done = (np.take_along_axis(v, order, 1) for v in (ids, gaps, done))
        return np.where(np.isfinite(gaps), ids, -1), gaps, done

    def _prune(self, nodes: np.ndarray, proposals: np.ndarray) -> np.ndarray:
        """Up to ``degree`` diverse neighbours of each node, chosen from its proposals."""
        proposals = np.where(proposals == nodes[:, None], -1, np.sort(proposals, 1))
        proposals[:, 1:][proposals[:, 1:] == proposals[:, :-1]] = -1
        points = self.x[proposals]
        gaps = 2 - 2 * np.matmul(points, self.x[nodes][:, :, None])[..., 0]
        gaps[proposals < 0] = np.inf
        between = 2 - 2 * np.matmul(points, points.transpose(0, 2, 1))
        rows, kept = np.arange(len(nodes)), np.full((len(nodes), self.edges.shape[1]), -1, np.int32)
        left = gaps.copy()
        for slot in range(kept.shape[1]):
            nearest = left.argmin(1)
            live = np.isfinite(left[rows, nearest])
            if not live.any():
                break
            kept[live, slot] = proposals[rows, nearest][live]
            left[self.margin * between[rows, nearest] <= gaps] = np.inf
            left[rows, nearest] = np.inf
        return kept

    def _connect(self, nodes: np.ndarray) -> None:
        found, _ = self.search(self.x[nodes])
        self.edges[nodes] = self._prune(nodes, np.c_[found, self.edges[nodes]])
        # Every new edge is offered back to its target, which prunes again.
        source = np.repeat(nodes, self.edges.shape[1])
        target = self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        heads, first, size = np.unique(target, return_index=True, return_counts=True)
        slot = np.arange(len(target)) - np.repeat(first, size)
        for turn in range(0, int(size.max(initial=0)), 64):
            now = (slot >= turn) & (slot < turn + 64)
            some, place = np.unique(target[now], return_inverse=True)
            offers = np.full((len(some), 64), -1, np.int32)
            offers[place, slot[now] - turn] = source[now]
            for at in range(0, len(some), BLOCK):
                part = some[at : at + BLOCK]
                self.edges[part] = self._prune(part, np.c_[self.edges[part], offers[at : at + BLOCK]])


class Shard:
    """Distinct vectors with their smallest ids, searchable once all have arrived."""

    def __init__(self, k: int):
        self.k, self.vectors, self.ids, self.graph = k, [], [], None

    def answer(self, query_ids: np.ndarray, queries: np.ndarray) -> list[tuple[int, int, float]]:
        """The ``k`` nearest (query, id, cosine) of every query in this shard."""
        if not self.vectors:
            return []
        if self.graph is None:
            self.matrix = np.array(self.vectors, np.float64)
            self.norms = np.sqrt((self.matrix**2).sum(1))
            self.graph = ProximityGraph(self.matrix / self.norms[:, None])
        out = []
        for at in range(0, len(queries), BLOCK):
            q = queries[at : at + BLOCK]
            lengths = np.sqrt((q**2).sum(1))
            beams, _ = self.graph.search((q / lengths[:, None]).astype(np.float32))
            for own, vector, length, beam in zip(query_ids[at : at + BLOCK].tolist(), q, lengths, beams):
                rows = beam[beam >= 0][: 3 * self.k + 1]
                cosines = (self.matrix[rows] * vector).sum(1) / (self.norms[rows] * length)
                near = {}
                for gap, i in sorted((-c, i) for r, c in zip(rows.tolist(), cosines.tolist()) for i in self.ids[r] if i != own):
                    near.setdefault(i, -gap)
                out += [(own, i, c) for i, c in islice(near.items(), self.k)]
        return out


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 5, shard_mb: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows by cosine of each row that meets ``is_query``.

    Every usable vector is indexed.  Equal vectors are indexed once with their
    ``k + 1`` smallest ids, which are all that can rank, since ties go to the
    smaller id.  All queries visit each shard, so the number of shards grows
    only with the square root of the number of distinct vectors, as long as a
    shard's vectors fit in ``shard_mb``.  A row with a null id, and a vector that
    is null, empty, zero or holds a null or non-finite number, takes no part;
    vectors of different length are never compared.  Repeated rows count once,
    and an id with several vectors counts by its nearest one.
    An empty table gives an empty result and other columns are ignored.
    """
    whole = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    usable = vectors.where(F.expr(f"{id_col} is not null").__and__(F.col(vector_col).isNotNull())).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("v"), F.expr(is_query).alias("asks")
    ).where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    usable = written(usable.dropDuplicates(["id", "v"]), "vectors")
    smallest = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = usable.select("id", "v").withColumn("n", smallest).where(F.col("n") <= k + 1).groupBy("v").agg(F.collect_list("id").alias("ids"))
    points = written(points.withColumn("size", F.size("v")), "points")
    shards = points.groupBy("size").agg(
        F.ceil(F.greatest(F.sqrt(F.count("*")) / 16, F.count("*") * F.col("size") * 8 / (shard_mb << 20))).cast("int").alias("shards"))
    dealt = points.join(F.broadcast(shards), "size").select(
        F.struct("size", F.pmod(F.xxhash64("v"), "shards").cast("int").alias("part")).alias("shard"),
        F.lit(False).alias("asks"), F.lit(None).cast("long").alias("id"), "ids", "v",
    )
    asked = usable.where("asks").withColumn("size", F.size("v")).join(F.broadcast(shards), "size").select(
        "size", F.explode(F.expr("sequence(0, shards - 1)")).alias("part"), "id", "v"
    ).select(F.struct("size", "part").alias("shard"), F.lit(True).alias("asks"), "id", F.lit(None).cast("array<long>").alias("ids"), "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = None, Shard(k)
        for b in batches:
            names, asks = b.column(0).to_pylist(), b.column(1).to_pylist()
            edges = [i for i in range(b.num_rows) if i == 0 or (names[i], asks[i]) != (names[i - 1], asks[i - 1])]
            for s, e in zip(edges, [*edges[1:], b.num_rows]):
                if names[s] != current:
                    current, shard = names[s], Shard(k)
                rows = b.slice(s, e - s)
                values = rows.column(4).flatten().to_numpy().reshape(e - s, -1)
                if asks[s]:
                    found = shard.answer(rows.column(2).to_numpy(), values)
                    columns = list(zip(*found)) or [(), (), ()]
                    kinds = (pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "id", "score"])
                else:
                    shard.vectors.extend(values)
                    shard.ids.extend(rows.column(3).to_pylist())

    # Shards are small in bytes but long to search, so they are dealt to the tasks in turn, neither hashed nor merged.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turn = F.expr(f"(shard.part + shard.size) % {tasks}").cast("int")
    together = dealt.unionByName(asked).repartitionById(tasks, turn).sortWithinPartitions("shard", "asks")
    found = together.mapInArrow(run, "query_id long, id long, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return nearest_neighbours(landed(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)

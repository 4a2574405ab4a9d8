"""A Merkle manifest of a dataset, and the check of every row against it.

Each row is hashed to a leaf.  The leaves of a language, ordered by id, are
hashed in runs of eight until one hash is left, and the languages' hashes are
joined in the same way into a single root.  Whoever keeps the root can later
tell for each row whether it is still the one that was published.

Built levels are stored as node rows that name their parent and hold the hashes
beside them.  A recursive query climbs them from the leaves: at every step it
appends the neighbours' hashes to the proof and folds the hash of the row as it
was found.  The leaves of a run share everything above it, so a run climbs as
one row in which each leaf keeps a hash of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.tables import DOC_ID, landed, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8
_ROW_BITS = 33  # monotonically_increasing_id keeps the place in a partition in its low 33 bits

CLIMB = """
WITH RECURSIVE climb(node, tree, leaves, above) AS (
  SELECT node, tree, leaves, '' FROM {runs}
  UNION ALL
  SELECT n.parent, c.tree,
         transform(c.leaves, x -> named_struct(
           'id', x.id, 'leaf', x.leaf, 'folded', sha2(concat(n.before, x.folded, n.after), 256))),
         concat(c.above, n.before, n.after)
  FROM climb c JOIN {links} n ON c.node = n.node
)
SELECT node, tree, leaves, above FROM climb
"""


def row_hash(values: list[Column]) -> Column:
    """Hash of a row: every value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def numbered(rows: DataFrame, tree: str, *order: Column) -> DataFrame:
    """``rows`` with their ``position`` in their tree, counted from 0, and the tree's ``size``.

    The rows are sorted across all tasks; each task's share of a tree then
    starts where the shares before it end, so no tree passes through one task.
    """
    placed = written(rows.orderBy(F.col(tree).asc_nulls_first(), *order).withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("at", _ROW_BITS))
    shares = placed.groupBy("part", F.col(tree).alias("_tree")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("_tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = shares.select(
        F.col("part").alias("_part"), "_tree", F.sum("n").over(whole).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    joined = placed.join(shifts, (F.col("part") == F.col("_part")) & F.col(tree).eqNullSafe(F.col("_tree")))
    return joined.select(*rows.columns, (F.col("at") + F.col("shift")).alias("position"), "size")


def _name(level: str) -> Column:
    """Name of the node that a run hashes into; languages without a name differ from an empty one."""
    return F.concat_ws("/", F.lit(level), F.col("run").cast("string"), F.col("tree"))


def _grown(nodes: DataFrame, prefix: str) -> tuple[list[DataFrame], DataFrame]:
    """(links from each node to its parent, the one node left of each tree) above ``nodes``.

    ``nodes`` holds (tree, position, size, digest, node), ``size`` being the
    number of nodes in the tree at this level.
    """
    links, tops, level = [], nodes.where("size = 1"), 0
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        level += 1
        members = F.sort_array(F.collect_list(F.struct("position", "digest", "node")))
        runs = nodes.where("size > 1").withColumn("run", F.expr(f"position div {RUN}")).groupBy("tree", "size", "run").agg(members.alias("members"))
        runs = written(runs.withColumn("parent", _name(f"{prefix}{level}")), "manifest-level")
        links.append(runs.select("parent", "members", F.posexplode("members").alias("slot", "member")).select(
            "member.node", "parent",
            F.expr("array_join(slice(members.digest, 1, slot), '')").alias("before"),
            F.expr(f"array_join(slice(members.digest, slot + 2, {RUN}), '')").alias("after"),
        ))
        nodes = runs.select(
            "tree", F.col("run").alias("position"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
            F.expr("sha2(array_join(members.digest, ''), 256)").alias("digest"), F.col("parent").alias("node"),
        )
        tops = tops.unionByName(nodes.where("size = 1"))
        largest = -(-largest // RUN)
    return links, tops


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Spark ends recursive queries at a million rows unless told otherwise."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def verified_rows(docs: DataFrame, found: dict[str, Column], fields: tuple[str, ...] = FIELDS,
                  id_col: str = DOC_ID, tree_col: str = "lang") -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    The manifest is built from ``fields`` as they are.  ``found`` gives, for
    some of them, the value that a later reader met instead; each row is then
    verified from these values and the manifest alone.  ``proof_sha256`` is the
    hash of all neighbouring hashes on the way to the root.

    Null values have a hash of their own, rows without a ``tree_col`` form the
    first tree, and repeated rows are leaves beside each other.  Rows with a
    null id come first in their tree.  Other columns are ignored, and an empty
    table gives no row.
    """
    spark = docs.sparkSession
    hashed = written(docs.select(
        F.col(id_col).alias("id"), F.col(tree_col).cast("string").alias("tree"),
        row_hash([F.col(c) for c in fields]).alias("leaf"), row_hash([found.get(c, F.col(c)) for c in fields]).alias("found"),
    ), "manifest-leaves")
    leaves = numbered(hashed, "tree", F.col("id").asc_nulls_first(), F.col("leaf"), F.col("found"))

    members = F.sort_array(F.collect_list(F.struct("position", "id", "leaf", "found")))
    runs = leaves.withColumn("run", F.expr(f"position div {RUN}")).groupBy("tree", "size", "run").agg(members.alias("members"))
    # A language with a single row keeps its leaf as it is; all others are hashed with their run.
    runs = written(runs.select(
        "tree", F.col("run").alias("position"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), _name("0").alias("node"),
        F.expr("if(size = 1, members[0].leaf, sha2(array_join(members.leaf, ''), 256))").alias("digest"),
        F.expr("""transform(members, (x, i) -> named_struct('id', x.id, 'leaf', x.leaf, 'folded', if(size = 1, x.found, sha2(
                    concat(array_join(slice(members.leaf, 1, i), ''), x.found, array_join(slice(members.leaf, i + 2, 8), '')), 256))))""").alias("leaves"),
    ), "manifest-runs")

    links, subroots = _grown(runs.drop("leaves"), "tree")
    subroots = written(subroots.select("tree", "digest", "node"), "manifest-subroots")
    crown = numbered(subroots.withColumn("crown", F.lit("")), "crown", F.col("tree").asc_nulls_first())
    upper, top = _grown(crown.select(F.lit("").alias("tree"), "position", "size", "digest", "node"), "crown")
    root = top.first() or {"digest": None, "node": None}

    none = spark.createDataFrame([], "node string, parent string, before string, after string")
    for level in (*links, *upper):
        none = none.unionByName(level)
    with _unlimited_recursion(spark):
        climbed = spark.sql(CLIMB, runs=runs, links=written(none, "manifest-links"))
        arrived = written(climbed.where(F.col("node") == F.lit(root["node"])), "manifest-proofs")
    named = arrived.join(subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot")), F.col("tree").eqNullSafe(F.col("_tree")))
    each = named.select("leaves", "above", "subroot", F.posexplode("leaves").alias("slot", "x"))
    return each.select(
        F.col("x.id").alias(id_col), "x.leaf", "subroot", F.lit(root["digest"]).cast("string").alias("root"),
        F.expr("""sha2(concat(array_join(slice(leaves.leaf, 1, slot), ''), array_join(slice(leaves.leaf, slot + 2, 8), ''), above), 256)""").alias("proof_sha256"),
        F.col("x.folded").alias("folded_root"), (F.col("x.folded") == F.lit(root["digest"])).alias("verified"),
    )


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Verify all documents after a third of them lost their capitals."""
    changed = F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    return verified_rows(landed(spark, folder, "documents"), {"text": text})

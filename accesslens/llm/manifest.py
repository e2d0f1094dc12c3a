"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs there.

Leaves are digests of rows. Within a group they stand in order, and every eight neighbours (the last run may
be shorter) are hashed into one node of the next level until one is left, the group's ``subroot``; the
subroots of all groups are hashed in the same way into the ``root``. On each level, lag and lead columns of
fixed offsets hold a node's neighbours, and its slot in the run and the run's length mask those of other runs.
The first node of each run, which thus sees the whole run, hashes the parent.

Positions come from one range partitioning, and a run never crosses a window's partition, so no task
sees a whole group however large it is. A row's proof is passed down from the levels above by equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import stored

#: Neighbours that make one parent.
RUN = 8
#: Nodes whose windows run together in one partition; a multiple of ``RUN``.
BLOCK = RUN * 1024


def record_digest(*columns: str | Column) -> Column:
    """The hex SHA-256 of a row's values, each written as its length in UTF-8 bytes, ``:`` and itself; ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame, order: str) -> DataFrame:
    """``leaves`` (``tree, hash``, ...) with their position ``node`` in ``order`` within the tree and the tree's ``size``."""
    inside = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_rows = leaves.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "hash")
    placed = stored(sorted_rows.select("*", F.spark_partition_id().alias("part"), inside.alias("at")), "leaves")
    # One row for each tree and partition that holds some of it.
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("from"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    parts = parts.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), (before - F.col("from")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    found = placed.join(parts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
    return found.withColumn("node", F.col("at") + F.col("shift")).drop("_tree", "_part", "part", "at", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the joined hashes of the others of its run that stand ``before`` and ``after`` it."""
    slot = F.col("node") % RUN
    run_length = F.least(F.lit(RUN), F.col("size") - (F.col("node") - slot))
    near = Window.partitionBy("tree", F.floor(F.col("node") / BLOCK)).orderBy("node")
    before = [F.when(slot >= k, F.lag("hash", k).over(near)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < run_length, F.lead("hash", k).over(near)) for k in range(1, RUN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: the first node of each run hashes the run; a tree of one node stays as it is."""
    hashed = F.when(F.col("size") > 1, F.sha2(F.concat("hash", "after"), 256)).otherwise(F.col("hash"))
    return nodes.where(F.col("node") % RUN == 0).select(
        "tree", hashed.alias("hash"), F.ceil(F.col("size") / RUN).alias("size"), F.floor(F.col("node") / RUN).alias("node")
    )


def hash_trees(leaves: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
    """The trees over ``leaves`` (``tree, hash`` and others) in the order of their column ``order``.

    Returns the leaves with their ``path`` (for each level with several nodes, the hashes ``before`` and
    ``after`` the node on the way up), and ``(tree, root)``.
    """
    nodes = _numbered(leaves, order)
    levels = [stored(_with_siblings(nodes), "level")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(stored(_with_siblings(_parents(levels[-1])), "level"))
        size = -(-size // RUN)
    roots = levels[-1].select("tree", F.col("hash").alias("root"))
    step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
    paths = None
    for level in reversed(levels):
        own = level.withColumn("path", step)
        if paths is not None:
            above = F.col("tree").eqNullSafe(F.col("_tree")) & (F.floor(F.col("node") / RUN) == F.col("_node"))
            own = own.join(paths, above).withColumn("path", F.concat("path", "_path")).drop("_tree", "_node", "_path")
        paths = own.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), F.col("path").alias("_path"))
    return own.drop("before", "after", "node", "size"), roots


def merkle_manifest(rows: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``order, leaf, subroot, root, path`` and the columns ``keep`` for every row.

    ``leaf`` is the row's digest (see ``record_digest``). Rows stand in the order of ``order`` within a ``group``,
    null first, and equal ones in that of their digests. Groups are ordered by their UTF-8 bytes, null first. ``path`` is the row's proof: ``fold_proof`` leads from the leaf
    along it to the root. An empty table gives no rows, and a table of one row has its leaf as root.
    """
    leaves = rows.select(F.col(order).alias("id"), F.col(group).alias("tree"), leaf.alias("hash"), F.struct(F.lit(0), *keep).alias("kept"))
    leaves, subroots = hash_trees(leaves, "id")
    # One row for each group, all in one tree.
    tops, roots = hash_trees(subroots.select(F.lit(0).alias("tree"), F.col("root").alias("hash"), F.col("tree").alias("group")), "group")
    tops = tops.join(roots, "tree").select("group", F.col("hash").alias("subroot"), "root", F.col("path").alias("upper"))
    found = leaves.join(tops, F.col("tree").eqNullSafe(F.col("group")))
    return found.select(F.col("id").alias(order), F.col("hash").alias("leaf"), "subroot", "root", F.concat("path", "upper").alias("path"), *(f"kept.{c}" for c in keep))


def proof_digest(path: str = "path") -> Column:
    """The hex SHA-256 of all hashes of a proof in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold_proof(leaf: str = "leaf", path: str = "path") -> Column:
    """The root that a row's digest and a proof lead to; it equals the manifest's if the row is unchanged."""
    return F.aggregate(path, F.col(leaf), lambda found, step: F.sha2(F.concat(step["before"], found, step["after"]), 256))

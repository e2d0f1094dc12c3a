"""Near-duplicate documents, by bottom-k sketches of their word shingles.

A document is the set of its distinct shingles. One hash function orders all shingles, and a
document's sketch retains its smallest hashes. Inverted lists of retained values find documents
whose sketches overlap, an estimate from the union of two sketches filters them, and the full sets
confirm each link.

Large groups and frequent shingles don't lead to all pairs:

- Documents with equal sets become one node before anything is compared.
- Two similar sets share most retained values, so each node is listed only under its rarest ones,
  as many as are needed to meet every similar node at least once. Passages that many documents
  share stay out of the lists unless they make up most of a document.
- Each list compares its members with one leader, the member with the most common values. Members
  near the same leader that it did not connect are compared through their differences from it,
  a few elements each; the others by their sketches, and where many of them are alike, through a
  second leader from their midst. All this happens in blocks of bounded size, which return only the
  pairs worth a look at the full sets, and of links those that connect something new.

Tables that grow with the documents are never broadcast, so the plan is the same at every size. A filter
of bounded size drops most rows that a join would drop before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.membership import membership
from accesslens.session import stored
from accesslens.llm.words import find_words, mix, shingles, sorted_sets, text_blocks

RETAINED = 64
#: Least number of values that the sketches of two similar large sets share; fewer has odds of 1e-8.
SHARED = 32
#: A similar pair's estimate is this far below the threshold with odds of 1e-6.
SLACK = 0.25
#: Members that share this much of their union with a leader are compared by their differences from it.
NEAR = 0.5
BLOCK_MEMBERS = 2000
#: A member that resembles more others of its block than this leads them.
ALIKE = 16
#: Texts hashed at once; their shingles take about forty times as much memory.
BLOCK_BYTES = 1 << 20
_SETS = "set_id binary, n_shingles long, sketch array<long>"
#: Flipped in hashes stored as longs, which then sort like the hashes.
_TOP_BIT = np.uint64(1 << 63)


def shingle_sets(docs: DataFrame, text: str, width: int, wanted: Broadcast | None = None) -> DataFrame:
    """``docs`` with each set's identity, size and sketch in place of the text.

    Given the filter of ``wanted`` sets, only rows that it has, with all hashes as their sketch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            words = find_words(block.data, block.offsets)
            values, first = sorted_sets(*shingles(words, width), len(block.offsets) - 1)
            n = np.diff(first)
            ids = np.stack([_sums(mix(values + np.uint64(k)), first) for k in (1, 2)], axis=1)
            signed = (values ^ _TOP_BIT).view(np.int64)
            rows = block.rows.drop_columns([text])
            if wanted is None:
                kept = np.arange(len(values)) - np.repeat(first[:-1], n) < RETAINED
                signed, first = signed[kept], np.concatenate([[0], np.cumsum(np.minimum(n, RETAINED))])
            sketch = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(signed))
            found = [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(n, pa.int64()), sketch]
            rows = pa.RecordBatch.from_arrays([*rows.columns, *found], [*rows.schema.names, "set_id", "n_shingles", "sketch"])
            yield rows if wanted is None else rows.filter(pa.array(wanted.value.has(mix(ids[:, 0]))))

    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]
    return docs.mapInArrow(run, ", ".join([*rest, _SETS]))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[first[1:]] - sums[first[:-1]]


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near-duplicates of each row of ``docs``.

    Words are runs of non-space characters with A-Z in lower case; a shingle is ``width`` words, or the
    whole text if it has fewer. Two documents are linked if their sets share ``percent`` of their union.

    Returns one row for each input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links reach, its own included), ``kept`` (whether that is its own) and ``set_id`` (equal for
    equal sets). A null or blank text has no shingles and no links. Repeated rows are linked with each
    other, and a null doc_id is no group's smallest unless all are null. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(shingle_sets(docs, "text", width), "sketches")
    groups = _groups(docs, rows, width, percent).select("set_id", "component_id")
    full = rows.where("n_shingles > 0").drop("sketch").join(groups, "set_id")
    blank = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "set_id")
    return full.select("doc_id", "n_shingles", "component_id", "set_id").union(blank).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "set_id"
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` finds, the one with the smallest doc_id.

    Of repeated rows one stays; texts without words all stay.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    groups = _groups(plain, stored(shingle_sets(plain, "text", width), "sketches"), width, percent)
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "set_id")).alias("x")).select("x.*")
    first = first.select(F.col("set_id").alias("_set"), F.col("doc_id").alias("_id"))
    rows = shingle_sets(docs.withColumn("_text", F.col(text)), "_text", width).drop("sketch")
    chosen = rows.where("n_shingles > 0").join(first, (F.col("set_id") == F.col("_set")) & F.col(doc_id).eqNullSafe(F.col("_id")))
    return chosen.dropDuplicates(["set_id"]).select(docs.columns).union(rows.where("n_shingles = 0").select(docs.columns))


def _groups(docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """For each distinct set: its smallest ``doc_id``, its ``group`` and the group's ``component_id``."""
    nodes = rows.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    linked = connected_components(_links(docs, nodes, width, percent))
    reached = nodes.select("node", "set_id", "doc_id").join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = reached.where("component is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    found = reached.join(least, "group", "left")
    return found.select("set_id", "doc_id", "group", F.coalesce("least", "doc_id").alias("component_id"))


def _links(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between nodes; they connect all nodes that similar pairs connect."""
    lists = stored(_with_leaders(_inverted_lists(nodes, percent)), "led-lists")
    similar = 100 * F.least("n", "n_leader") >= percent * F.greatest("n", "n_leader")
    led = lists.where(similar).select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    led = stored(_compared(docs, led, nodes, width, percent, NEAR - SLACK), "led")
    groups = stored(connected_components(led.where("linked")), "groups")
    near = _near_the_same_leader(led, groups, percent)
    # Members of a second leader meet only through it, so none of them is dropped for being far from it.
    far = stored(_compared(docs, _across_components(lists, led, groups, nodes, percent), nodes, width, percent, NEAR - SLACK, 0.0), "far")
    linked = led.where("linked").select("a", "b").union(far.where("linked").select("a", "b"))
    return linked.union(near).union(_near_the_same_leader(far, groups, percent))


def _with_leaders(lists: DataFrame) -> DataFrame:
    """``lists`` with the ``leader`` of each value and its size ``n_leader``, the leader's own rows left out.

    Similar nodes share many values, whose lists often have the same members and thus lead to the same pairs. One of them stays.
    """
    members = [F.bit_xor(F.xxhash64(F.lit(k), "node")).alias(f"members_{k}") for k in (1, 2)]
    leaders = lists.groupBy("value").agg(F.max(F.struct("common", "node", "n")).alias("x"), F.count("*").alias("members"), *members)
    leaders = leaders.where("members > 1").select("value", F.col("x.node").alias("leader"), F.col("x.n").alias("n_leader"), "members_1", "members_2")
    leaders = leaders.groupBy("leader", "n_leader", "members_1", "members_2").agg(F.min("value").alias("value"))
    return lists.join(leaders.select("value", "leader", "n_leader").hint("merge"), "value").where("node != leader")


def _inverted_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """``value``, ``node``, its size ``n`` and how ``common`` its values are, for lists of two or more."""
    counts = nodes.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count("*").alias("nodes"))
    counts = stored(counts.where("nodes > 1"), "value_counts")
    known = nodes.sparkSession.sparkContext.broadcast(membership(counts.select("value")))

    def shared_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = batch.column("sketch")
            value = sketches.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(sketches.offsets.to_numpy()))
            found = np.flatnonzero(known.value.has(value.to_numpy().view(np.uint64)))
            rows = batch.select(["node", "n"]).take(pa.array(row[found]))
            yield pa.RecordBatch.from_arrays([*rows.columns, value.take(pa.array(found))], ["node", "n", "value"])

    values = nodes.select("node", F.col("n_shingles").alias("n"), "sketch").mapInArrow(shared_values, "node long, n long, value long")
    ranked = values.join(counts.hint("merge"), "value").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("nodes", "value"))).alias("ranked"), F.sum("nodes").alias("common")
    )
    small = F.col("n") * 100 <= RETAINED * percent
    needed = F.when(small, F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).otherwise(RETAINED - SHARED + 1)
    # The rarest values are those of one node; they need no list, but count among the needed.
    needed = needed - (F.least("n", F.lit(RETAINED)) - F.size("ranked"))
    common = F.col("common") / F.least("n", F.lit(RETAINED))
    listed = ranked.where(needed > 0).select("node", "n", common.alias("common"), F.explode(F.slice("ranked", 1, needed.cast("int"))).alias("x"))
    return stored(listed.select("x.value", "node", "n", "common"), "lists")


def _compared(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, width: int, percent: int, least: float, near: float = NEAR) -> DataFrame:
    """Those ``pairs`` whose sketches share ``least`` of their union, with ``linked`` by their full sets.

    For pairs that share ``near`` of their union, ``apart`` has the elements of just one of both.
    """
    side = lambda k, df: df.select(*(F.col(c).alias(k if c == "node" else f"{c}_{k}") for c in df.columns))
    ends = lambda df: df.select(F.col("a").alias("node")).union(df.select("b")).distinct()
    pairs = stored(pairs, "pairs")
    brief = stored(_likely(nodes.select("node", F.col("n_shingles").alias("n"), "sketch", "set_id"), ends(pairs)), "compared")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, RETAINED)
    shared = F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))
    slim = brief.drop("set_id").hint("merge")
    pairs = pairs.join(side("a", slim), "a").join(side("b", slim), "b").where(F.size(shared) >= least * F.size(union))
    pairs = stored(pairs.select("a", "b", "n_a", "n_b"), "pairs")
    wanted = stored(brief.join(ends(pairs), "node").select("node", "set_id", "n"), "wanted")
    sets = _full_sets(docs, wanted, width).hint("merge")
    pairs = pairs.join(side("a", sets), "a").join(side("b", sets), "b")
    pairs = pairs.withColumn("common", F.size(F.array_intersect("hashes_a", "hashes_b")).cast("long"))
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    apart = F.concat(F.array_except("hashes_a", "hashes_b"), F.array_except("hashes_b", "hashes_a"))
    linked = (100 * F.col("common") >= percent * union).alias("linked")
    return pairs.select("a", "b", "n_a", "n_b", linked, F.when(F.col("common") >= near * union, apart).alias("apart"))


def _likely(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``nodes`` whose ``node`` is among the ``wanted``, and some others, which a later join by ``node`` drops."""
    key = F.xxhash64("node").alias("key")
    known = nodes.sparkSession.sparkContext.broadcast(membership(wanted.select(key)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known.value.has(batch.column("key").to_numpy().view(np.uint64)))).drop_columns(["key"])

    return nodes.select("*", key).mapInArrow(run, nodes.schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and all ``hashes`` of its set, for the ``wanted`` nodes only."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("set_id").to_pylist()), np.uint64)[::2]
            yield pa.RecordBatch.from_arrays([pa.array(mix(ids).view(np.int64))], ["key"])

    known = docs.sparkSession.sparkContext.broadcast(membership(wanted.select("set_id").mapInArrow(keys, "key long")))
    sets = shingle_sets(docs.select("text"), "text", width, known).dropDuplicates(["set_id"])
    return stored(sets.join(wanted.select("set_id", "node"), "set_id").select("node", F.col("sketch").alias("hashes")), "sets")


def _across_components(lists: DataFrame, led: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list in different components whose sketches overlap enough, but for those that are both near its leader.

    Where a node ``b`` has many such pairs, it leads: all nodes ``a`` that resemble it are paired with it, and not with each other.
    """
    near = led.where("apart is not null").select(F.col("a").alias("node"), F.col("b").alias("leader"), F.lit(True).alias("near"))
    members = lists.where("node != leader").join(groups.hint("merge"), "node", "left").join(near.hint("merge"), ["node", "leader"], "left")
    members = members.select("value", "node", "n", F.coalesce("component", "node").alias("component"), F.coalesce("near", F.lit(False)).alias("near"))
    members = stored(members, "placed-members")
    mixed = members.groupBy("value").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members"), F.count_if(~F.col("near")).alias("strays")
    )
    members = stored(members.join(mixed.where("x != y and strays > 0").select("value", "members", "strays").hint("merge"), "value"), "members")
    # The upper half of each value keeps their order and is enough for an estimate.
    brief = nodes.select("node", F.transform("sketch", lambda x: F.shiftright(x, 32).cast("int")).alias("sketch"))
    members = members.join(_likely(brief, members.select("node").distinct()).hint("merge"), "node")
    columns = ["value", "i", "j", "stray", "node", "n", "component", "near", "sketch"]
    least = percent / 100 - SLACK

    def run(table: pa.Table) -> pa.Table:
        stray = table["stray"].to_numpy()
        node, n, component, near = (table[c].to_numpy() for c in ("node", "n", "component", "near"))
        sizes = np.minimum(n, RETAINED)
        sketches = np.zeros((len(n), RETAINED), np.int32)
        sketches[np.arange(RETAINED) < sizes[:, None]] = np.concatenate([x for x in table["sketch"].to_numpy()])
        found: list[np.ndarray] = []
        at = np.flatnonzero(~stray)
        leader = np.full(len(n), -1)
        strays = np.flatnonzero(stray)
        for i in strays[np.argsort(node[strays])]:  # so that lists with the same members choose the same leaders
            alike = lambda rows: rows[_overlap(sketches[i, : sizes[i]], sketches[rows], sizes[rows]) >= least]
            similar = 100 * np.minimum(n[at], n[i]) >= percent * np.maximum(n[at], n[i])
            apart = (component[at] != component[i]) & ((leader[at] != leader[i]) | (leader[i] < 0))
            other = at[similar & apart & (near[at] | (node[at] > node[i]))]
            if len(other):
                other = alike(other)
                if len(other) > ALIKE:
                    led_now = alike(np.flatnonzero((leader < 0) & (node != node[i])))
                    leader[led_now] = node[i]
                    other = np.concatenate([other, led_now])
                others = np.unique(node[other])
                found.append(np.stack([others, np.full(len(others), node[i])]))
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return _in_blocks(members, ~F.col("near"), "node").select(columns).groupBy("value", "i", "j").applyInArrow(run, "a long, b long").distinct()


def _overlap(one: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For a sketch and each row of ``others``, the shared part of the smallest values of their union."""
    place = np.arange(others.shape[1])
    below = np.searchsorted(one, others)
    shared = (one[np.minimum(below, len(one) - 1)] == others) & (place < sizes[:, None])
    union = np.minimum(len(one) + sizes - shared.sum(axis=1), RETAINED)
    rank = place + below - (np.cumsum(shared, axis=1) - shared)
    return (shared & (rank < union[:, None])).sum(axis=1) / union


def _in_blocks(rows: DataFrame, stray: Column, member: str) -> DataFrame:
    """Each group's strays and all its ``members`` in blocks ``i``, ``j`` of bounded size, so that every stray meets every member."""
    blocks = lambda c: F.ceil(F.col(c) / BLOCK_MEMBERS).cast("int")
    spread = lambda c: F.explode(F.sequence(F.lit(0), blocks(c) - 1))
    own = lambda c: F.pmod(F.hash(member), blocks(c))
    strays = rows.where(stray).withColumn("i", own("strays")).withColumn("j", spread("members")).withColumn("stray", F.lit(True))
    return strays.union(rows.withColumn("i", spread("strays")).withColumn("j", own("members")).withColumn("stray", F.lit(False)))


def _near_the_same_leader(led: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between components among nodes near one leader, from their differences to it."""
    of = lambda k: groups.select(F.col("node").alias(k), F.col("component").alias(f"of_{k}"))
    near = led.where("apart is not null").join(of("a"), "a", "left").join(of("b"), "b", "left")
    near = near.select("a", "b", F.col("n_a").alias("n"), "apart", F.coalesce("of_a", "a").alias("component"), (~F.coalesce("of_a", "a").eqNullSafe(F.coalesce("of_b", "b"))).alias("loose"))
    counts = near.groupBy("b").agg(F.count("*").alias("members"), F.count_if("loose").alias("strays"))
    near = near.join(counts.where("strays > 0 and members > 1"), "b")
    columns = ["b", "i", "j", "stray", "a", "n", "component", "apart"]

    def run(table: pa.Table) -> pa.Table:
        stray = table["stray"].to_numpy()
        node, n, component = (table[c].to_numpy().copy() for c in ("node", "n", "component"))
        apart = [np.asarray(x, np.int64) for x in table["apart"].to_numpy()]
        sizes = np.array([len(x) for x in apart])
        at = np.flatnonzero(~stray)
        elements = np.concatenate([apart[i] for i in at] or [np.zeros(0, np.int64)])
        owner = np.repeat(np.arange(len(at)), sizes[at])
        order = np.argsort(elements)
        elements, owner = elements[order], owner[order]
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(stray):
            lo, hi = np.searchsorted(elements, apart[i]), np.searchsorted(elements, apart[i], "right")
            hits = np.concatenate([owner[a:b] for a, b in zip(lo, hi)] or [np.zeros(0, np.int64)])
            differ = sizes[i] + sizes[at] - 2 * np.bincount(hits, minlength=len(at))
            union = (n[i] + n[at] + differ) // 2
            links = (100 * (union - differ) >= percent * union) & (component[at] != component[i])
            joined, one_each = np.unique(component[at[links]], return_index=True)
            found += [(node[i], node[at[links][k]]) for k in one_each]
            component[np.isin(component, joined)] = component[i]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    both = _in_blocks(near, F.col("loose"), "a").select(columns).withColumnRenamed("a", "node")
    return both.groupBy("b", "i", "j").applyInArrow(run, "a long, b long")

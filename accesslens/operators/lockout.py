"""Failed-login lockouts and the requests they block.

The rule, per host in ``(sec, order)`` order, with block start ``b``, anchor ``a`` and count
``c``: a blocked host (``t - b <= block_s``) has every event blocked and nothing changes; past
the block the event is handled as unblocked. A failure re-anchors (``a = t, c = 1``) when
``c = 0`` or ``t - a > within_s``, else increments ``c``; reaching ``failures`` starts a block
at ``t`` and clears ``c``. A success clears ``c``. Other statuses change nothing.

Each decision depends on the one before, so the rule is a fold. No host's attempts ever meet in
one task for it:

1. Only failures and successes matter, and a success only when a failure of the same host
   lies in the ``within_s`` seconds before it (else the count it would clear is already moot).
   A range-frame window per (host, hour) keeps just those successes.
2. The same tasks fold each hour of a host for every state that the host can enter it in: clear,
   blocked for some seconds already, or with a count anchored in the last seconds. States that
   lead to the same lockout share one transition, and those that lead back to clear need none.
3. Per host, a second pass follows the transitions from hour to hour and returns the lockouts on
   the way. It sees a bounded number of rows for an hour, however many attempts that had.
4. Blocked requests come from an equi-join on ``(host, time bucket)`` plus a range filter.
   Blocks of one host never overlap and a block touches two buckets of ``block_s`` seconds,
   so each event meets at most two candidate blocks: no all-pairs join per host. The lockouts are
   written first, so Spark knows their size and shuffles the events only if it can't broadcast them.

Several policies can run in one pass (``lockouts_for_policies``), sharing the scan, the
shuffle and the folds.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.logline import render_line
from accesslens.session import stored


@dataclass(frozen=True)
class LockoutPolicy:
    """When failed logins lock a host out, and for how long."""

    failures: int = 3
    within_s: int = 20
    block_s: int = 300
    failure_status: int = 401
    success_status: int = 200
    login_resource: str | None = None


DEFAULT_POLICY = LockoutPolicy()


def _attempt_kind(policies: Sequence[LockoutPolicy]):
    p0 = policies[0]
    for p in policies[1:]:
        if (p.failure_status, p.success_status, p.login_resource) != (p0.failure_status, p0.success_status, p0.login_resource):
            raise ValueError("policies run together must agree on statuses and login resource")
    status = F.col("status")
    kind = F.when(status == p0.failure_status, F.lit(1)).when(status == p0.success_status, F.lit(0))
    if p0.login_resource is not None:
        kind = F.when(F.col("resource") == p0.login_resource, kind)
    return kind


def _bucket_width(policies: Sequence[LockoutPolicy], bucket_s: int) -> int:
    return max(bucket_s, *(p.within_s for p in policies))


def login_attempts(
    events: DataFrame,
    policies: Sequence[LockoutPolicy] = (DEFAULT_POLICY,),
    key: str = "host",
    order: Sequence[str] = ("line_id",),
    bucket_s: int = 3600,
) -> DataFrame:
    """``(key, bucket, sec, *order, failed)``: the failures and the successes that can matter.

    A success matters only if a failure of the same host lies in the ``within_s`` seconds up
    to it. That test is a range-frame window per (host, time bucket); a failure within
    ``within_s`` of its bucket's end is also placed in the next bucket, so every look-back
    finds its failures inside one partition. The events are referenced once, and a busy host
    spreads over its buckets. Rows of the same host and ``bucket`` (``sec`` divided by the width)
    are in the same partition.
    """
    order = list(order)
    within = max(p.within_s for p in policies)
    width = _bucket_width(policies, bucket_s)
    base = events.select(key, "sec", *order, _attempt_kind(policies).alias("failed")).where(F.col("failed").isNotNull())
    own = F.floor(F.col("sec") / width)
    spills = (F.col("failed") == 1) & (F.col("sec") >= (own + 1) * width - within)
    placed = base.withColumn("bucket", F.explode(F.when(spills, F.array(own, own + 1)).otherwise(F.array(own))))
    look_back = Window.partitionBy(key, "bucket").orderBy("sec").rangeBetween(-within, 0)
    marked = placed.withColumn("_live", F.max("failed").over(look_back))
    kept = marked.where((F.col("bucket") == own) & ((F.col("failed") == 1) | (F.col("_live") == 1)))
    return kept.select(key, "bucket", "sec", *order, "failed")


class State(NamedTuple):
    """A host's state: ``count`` failures since the anchor ``sec``, or blocked since ``sec``."""

    count: int
    sec: int


CLEAR, BLOCKED = State(0, 0), -1


class Transition(NamedTuple):
    """From any state with this ``count`` and a second in ``low..high`` to ``after``, by the attempt ``trigger``."""

    at: int
    count: int
    low: int
    high: int
    after: State
    trigger: int


def bucket_transitions(secs: Sequence[int], failed: Sequence[int], start: int, end: int, policy: LockoutPolicy) -> list[Transition]:
    """What a host's attempts in ``start <= sec < end``, in order, do to every state it can enter with.

    Without a transition a state stays as it is; by the next bucket's first attempt it has lapsed if an
    attempt of this one came after its end. ``at`` orders the transitions that follow each other.
    """
    n, need, within, block = len(secs), policy.failures, policy.within_s, policy.block_s
    # The state that the next change leads to, and the attempt behind it, when clear before attempt i.
    following: list[tuple[State, int]] = [(CLEAR, 0)] * (n + 1)

    def count_on(count: int, anchor: int, i: int) -> tuple[State, int]:
        while count < need:
            if i == n:
                return (State(count, anchor) if end - anchor <= within else CLEAR), 0
            if not failed[i] or secs[i] - anchor > within:
                return following[i]
            count, i = count + 1, i + 1
        return State(BLOCKED, secs[i - 1]), i - 1

    for i in range(n - 1, -1, -1):
        following[i] = count_on(1, secs[i], i + 1) if failed[i] else following[i + 1]

    found: list[Transition] = []

    def add(at: int, count: int, low: int, high: int, change: tuple[State, int]) -> None:
        if change[0] != CLEAR:
            found.append(Transition(at, count, low, high, *change))

    add(start - 1, *CLEAR, CLEAR.sec, following[0])
    for count in range(1, need):
        for anchor in range(secs[0] - within, start):
            add(start - 1, count, anchor, anchor, count_on(count, anchor, 0))
    low = secs[0] - block
    while low < start and (i := bisect_right(secs, low + block)) < n:
        high = min(secs[i] - block, start) - 1
        add(start - 1, BLOCKED, low, high, following[i])
        low = high + 1
    ends = {t.after.sec for t in found if t.after.count == BLOCKED}
    open_ = list(ends)
    while open_:
        sec = open_.pop()
        if (i := bisect_right(secs, sec + block)) < n:
            add(sec, BLOCKED, sec, sec, following[i])
            after = following[i][0]
            if after.count == BLOCKED and after.sec not in ends:
                ends.add(after.sec)
                open_.append(after.sec)
    return found


def _in_batches(found: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str | pa.DataType]):
    """``found`` as a function of Arrow batches. ``columns`` has the type of each column that it returns, or names the input column with the same type."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([(name, first.schema.field(kind).type if isinstance(kind, str) else kind) for name, kind in columns.items()])
            rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
            for some in batched(found(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), schema.types)], schema=schema)

    return run


def _fold_buckets(policies: Sequence[LockoutPolicy], width: int):
    """Rows ``_key, bucket, sec, failed, *order``, sorted, to the transitions of each bucket."""

    def transitions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, bucket), attempts in groupby(rows, itemgetter(0, 1)):
            _, _, secs, failed, *order = zip(*attempts)
            if not any(failed):
                continue
            for j, policy in enumerate(policies):
                for t in bucket_transitions(secs, failed, bucket * width, (bucket + 1) * width, policy):
                    yield (j, key, bucket, secs[0], t.at, t.count, t.low, t.high, *t.after, *(column[t.trigger] for column in order))

    return transitions


def _changes(rows: Iterable[tuple], policy: LockoutPolicy) -> Iterator[tuple[State, list]]:
    """Each state that a host enters, following its sorted transitions from clear, and the attempt behind it."""
    state = CLEAR
    for _, _, _, first_sec, _, count, low, high, after, sec, *trigger in rows:
        if first_sec - state.sec > (policy.block_s if state.count == BLOCKED else policy.within_s):
            state = CLEAR
        if state.count == count and low <= state.sec <= high:
            state = State(after, sec)
            yield state, trigger


def _follow(policies: Sequence[LockoutPolicy]):
    """The sorted transitions of each host to the lockouts that happen, starting clear."""

    def lockouts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (j, key), own in groupby(rows, itemgetter(0, 1)):
            for state, trigger in _changes(own, policies[j]):
                if state.count == BLOCKED:
                    yield (j, key, *trigger, state.sec, state.sec + policies[j].block_s)

    return lockouts


def _follow_until(policy: LockoutPolicy, until: int):
    """Like ``_follow``, with each host's state at the second ``until`` after its lockouts, unless it is clear."""

    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, key), own in groupby(rows, itemgetter(0, 1)):
            state, trigger = CLEAR, []
            for state, trigger in _changes(own, policy):
                if state.count == BLOCKED:
                    yield (key, *trigger, state.sec, state.sec + policy.block_s, None)
            if state != CLEAR and until - state.sec <= (policy.block_s if state.count == BLOCKED else policy.within_s):
                yield (key, *trigger, state.sec, None, state.count)

    return found


def lockouts_for_policies(
    events: DataFrame,
    policies: Sequence[LockoutPolicy],
    key: str = "host",
    order: Sequence[str] = ("line_id",),
    bucket_s: int = 3600,
) -> DataFrame:
    """``(policy, key, trigger_<order>..., start_sec, end_sec)``: every lockout under each
    policy (``policy`` is its index in ``policies``)."""
    order, policies = list(order), list(policies)
    moves = _transitions(login_attempts(events, policies, key, order, bucket_s), policies, key, order, bucket_s)
    triggers = [moves.schema[f"trigger_{c}"] for c in order]
    found = T.StructType([*moves.schema.fields[:2], *triggers, T.StructField("start_sec", T.LongType()), T.StructField("end_sec", T.LongType())])
    columns = {"policy": "policy", "_key": "_key", **{f.name: f.name for f in triggers}, "start_sec": pa.int64(), "end_sec": pa.int64()}
    return _by_host(moves).mapInArrow(_in_batches(_follow(policies), columns), found).withColumnRenamed("_key", key)


def _transitions(attempts: DataFrame, policies: Sequence[LockoutPolicy], key: str, order: list[str], bucket_s: int) -> DataFrame:
    """The transitions of every host and bucket, with the columns of the attempt behind each."""
    types = {f.name: f.dataType for f in attempts.schema.fields}
    steps = [(c, T.LongType()) for c in ("bucket", "first_sec", "at", "count", "low", "high", "after", "after_sec")]
    fields = [("policy", T.IntegerType()), ("_key", types[key]), *steps, *((f"trigger_{c}", types[c]) for c in order)]
    changes = T.StructType([T.StructField(name, kind) for name, kind in fields])
    # The attempts of a host and bucket are in one partition already.
    by_bucket = attempts.select(F.col(key).alias("_key"), "bucket", "sec", "failed", *order).sortWithinPartitions("_key", "bucket", "sec", *order)
    columns = {"policy": pa.int32(), "_key": "_key", **{c: pa.int64() for c, _ in steps}, **{f"trigger_{c}": c for c in order}}
    return by_bucket.mapInArrow(_in_batches(_fold_buckets(policies, _bucket_width(policies, bucket_s)), columns), changes)


def _by_host(moves: DataFrame) -> DataFrame:
    return moves.repartition("policy", "_key").sortWithinPartitions("policy", "_key", "bucket", "at")


def resume_lockouts(
    events: DataFrame, states: DataFrame, start: int, until: int, policy: LockoutPolicy = DEFAULT_POLICY, bucket_s: int = 3600
) -> DataFrame:
    """Apply the rule to the seconds ``start <= sec < until`` alone, going on from the hosts' ``states`` at ``start``.

    One row ``(host, trigger_line_id, start_sec, end_sec, count)`` for each lockout in these seconds or still open
    at ``start``, with a null ``count``; and, with a null ``end_sec``, one for each host whose state at ``until``
    matters later. The latter are the ``states`` of the next call. ``events`` must hold all events from
    ``policy.within_s`` seconds before ``start``; both limits are multiples of ``bucket_s`` (or of ``within_s``
    if that is longer).
    """
    width = _bucket_width([policy], bucket_s)
    if start % width or until % width:
        raise ValueError(f"the limits must be multiples of {width} seconds")
    near = events.where((F.col("sec") >= start - policy.within_s) & (F.col("sec") < until))
    moves = _transitions(login_attempts(near, [policy], bucket_s=bucket_s), [policy], "host", ["line_id"], bucket_s).where(F.col("bucket") >= start // width)
    clear = {"count": CLEAR.count, "low": CLEAR.sec, "high": CLEAR.sec, "bucket": start // width - 1, "policy": 0}
    since = {name: F.col("start_sec") for name in ("first_sec", "at", "after_sec")}
    carried = states.withColumns(since | {"_key": F.col("host"), "after": F.col("count")}).withColumns({name: F.lit(value) for name, value in clear.items()})
    moves = moves.unionByName(carried.select(*(F.col(f.name).cast(f.dataType) for f in moves.schema.fields)))
    found = "host string, trigger_line_id bigint, start_sec bigint, end_sec bigint, count int"
    columns = {"host": "_key", "trigger_line_id": "trigger_line_id", "start_sec": pa.int64(), "end_sec": pa.int64(), "count": pa.int32()}
    return _by_host(moves).mapInArrow(_in_batches(_follow_until(policy, until), columns), found)


def login_lockouts(
    events: DataFrame,
    policy: LockoutPolicy = DEFAULT_POLICY,
    key: str = "host",
    order: Sequence[str] = ("line_id",),
    **overrides,
) -> DataFrame:
    """``(host, trigger_line_id, start_sec, end_sec)``: each lockout; the trigger is the failure
    that reached the limit, and the block covers ``start_sec < t <= end_sec`` after it.

    ``overrides`` replace fields of ``policy`` (``failures=5, block_s=900`` ...)."""
    policy = replace(policy, **overrides) if overrides else policy
    order = list(order)
    found = lockouts_for_policies(events, [policy], key, order)
    return found.select(key, *[f"trigger_{c}" for c in order], "start_sec", "end_sec")


def _near_blocks(events: DataFrame, lockouts: DataFrame, block_s: int, key: str, order: Sequence[str], extra: Sequence[str], how: str) -> DataFrame:
    """``events`` joined with the lockout whose trigger or blocked time they are, by host and time bucket."""
    trig = [f"trigger_{c}" for c in order]
    blocks = lockouts.select(
        F.col(key).alias("_bkey"),
        *trig,
        "start_sec",
        "end_sec",
        *extra,
        F.explode(F.sequence(F.floor(F.col("start_sec") / block_s), F.floor(F.col("end_sec") / block_s))).alias("_bucket"),
    )
    ev = events.withColumn("_bucket", F.floor(F.col("sec") / block_s))
    since_trigger = F.struct(F.col("sec"), *[F.col(c) for c in order]) >= F.struct(F.col("start_sec"), *[F.col(t) for t in trig])
    cond = (ev[key] == blocks["_bkey"]) & (ev["_bucket"] == blocks["_bucket"]) & since_trigger & (F.col("sec") <= F.col("end_sec"))
    return ev.join(blocks, cond, how).drop("_bkey", ev["_bucket"], blocks["_bucket"])


def _is_trigger(order: Sequence[str]):
    return F.struct(*[F.col(c) for c in order]) == F.struct(*[F.col(f"trigger_{c}") for c in order])


def blocked_events(
    events: DataFrame,
    lockouts: DataFrame,
    block_s: int,
    key: str = "host",
    order: Sequence[str] = ("line_id",),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Events inside a block, each with the columns of the lockout that blocks it.

    ``lockouts`` holds ``key, trigger_<order>..., start_sec, end_sec`` and any ``extra``
    columns (such as ``policy``). An event is blocked when it comes after the trigger in
    ``(sec, order)`` order and ``sec <= end_sec``. Lockouts that were written first (``stored``) are
    computed once, and Spark knows whether they are small enough to be sent to the events.
    """
    return _near_blocks(events, lockouts, block_s, key, order, extra, "inner").where(~_is_trigger(order))


def unblocked_events(events: DataFrame, lockouts: DataFrame, block_s: int = DEFAULT_POLICY.block_s) -> DataFrame:
    """The events that no lockout blocks, with a boolean ``trigger`` for those that start one."""
    near = _near_blocks(events, lockouts, block_s, "host", ["line_id"], (), "left")
    trigger = F.coalesce(_is_trigger(["line_id"]), F.lit(False))
    return near.where(F.col("start_sec").isNull() | trigger).withColumn("trigger", trigger).drop("trigger_line_id", "start_sec", "end_sec")


def blocked_requests(
    events: DataFrame,
    policy: LockoutPolicy = DEFAULT_POLICY,
    key: str = "host",
    order: Sequence[str] = ("line_id",),
    lockouts: DataFrame | None = None,
    **overrides,
) -> DataFrame:
    """The events a lockout blocks, every column kept, plus ``line`` as a normalised log line
    when the events carry the raw fields. ``overrides`` replace fields of ``policy``."""
    policy = replace(policy, **overrides) if overrides else policy
    order = list(order)
    if lockouts is None:
        lockouts = stored(login_lockouts(events, policy, key, order), "lockouts")
    hit = blocked_events(events, lockouts, policy.block_s, key, order)
    out = hit.drop(*[f"trigger_{c}" for c in order], "start_sec", "end_sec")
    if {"host", "ts_raw", "request", "status", "bytes"} <= set(out.columns):
        out = out.withColumn(
            "line", render_line(F.col("host"), F.col("ts_raw"), F.col("request"), F.col("status"), F.col("bytes"))
        )
    return out


def policy_table(spark, policies: Sequence[LockoutPolicy]) -> DataFrame:
    """The policies as a small table indexed like ``lockouts_for_policies``'s ``policy``."""
    rows = [(i, p.failures, p.within_s, p.block_s) for i, p in enumerate(policies)]
    return spark.createDataFrame(rows, "policy int, failures int, within_s int, block_s int")

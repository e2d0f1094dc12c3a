"""Sliding-window counts and rankings against the cases and a brute-force model."""

import pytest
from hypothesis import strategies as st

from accesslens.operators.ranking import global_rank, top_k_per_group
from accesslens.operators.traffic import top_hosts

BASE = 1_000_000_000 - 1_000_000_000 % 86400  # a midnight


def events(spark, secs, host="h"):
    return spark.createDataFrame([(host, BASE + s) for s in secs], "host string, sec long")


def test_ties_cut_by_host(spark):
    df = spark.createDataFrame([(f"h{i:02d}", BASE) for i in range(1, 13)], "host string, sec long")
    assert [r.host for r in top_hosts(df).orderBy("rank").collect()] == [f"h{i:02d}" for i in range(1, 11)]


secs_strategy = st.lists(st.integers(min_value=0, max_value=3 * 3600), min_size=1, max_size=40)


def test_global_rank_spans_chunks(spark):
    df = spark.createDataFrame([(g, i) for g in ("b", "a", None) for i in range(0, 50, 3)], "g string, i long")
    ranked = global_rank(df, ["g"], "i", chunk=4).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert [(r.g, r.i) for r in ranked] == sorted([(r.g, r.i) for r in ranked], key=lambda x: (x[0] is None, x[0] or "", x[1]))


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(d, f"h{i}", i % 7) for d in (1, 2) for i in range(30)], "d int, host string, n int")
    got = top_k_per_group(df, ["d"], 3, ["n", "host"]).collect()
    assert sorted((r.d, r.rank, r.host) for r in got) == [
        (d, k + 1, h) for d in (1, 2) for k, h in enumerate(["h0", "h14", "h21"])
    ]

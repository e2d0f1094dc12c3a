"""Results do not depend on the number of shuffle partitions or on the session time zone."""

import pytest

from accesslens.plans import tables

NAMES = ("top_hosts", "busiest_windows", "sliding_request_counts", "login_lockouts", "blocked_requests", "read_ordered_lines")


@pytest.fixture(scope="module")
def baseline(spark, small_dir):
    return {n: sorted(map(tuple, getattr(tables, n)(spark, small_dir).collect())) for n in NAMES}


@pytest.mark.parametrize("partitions, zone", [("3", "America/New_York"), ("17", "Pacific/Chatham")])
def test_same_results(spark, small_dir, baseline, partitions, zone):
    old = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for n in NAMES:
            assert sorted(map(tuple, getattr(tables, n)(spark, small_dir).collect())) == baseline[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])

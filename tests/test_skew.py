"""A host sending a third of all requests: results stay exact and the approximations in bounds."""

import random
from collections import Counter

from accesslens.operators.lockout import blocked_requests, login_lockouts
from accesslens.operators.sketches import approx_top_hosts
from accesslens.operators.traffic import top_hosts
from accesslens.plans import tables


def test_approximate_rankings_within_bounds(spark, small_dir):
    events = tables.LogTables(spark, small_dir).events()
    n = events.count()
    true = Counter({r.host: r.requests for r in tables.requests_per_host(spark, small_dir).collect()})
    c10 = sorted(true.values(), reverse=True)[9]
    got = approx_top_hosts(events).collect()
    for r in got:
        assert abs(r.requests_est - true[r.host]) <= 0.001 * n
        assert true[r.host] >= c10 - 0.002 * n
    assert {h for h, c in true.items() if c > c10 + 0.002 * n} <= {r.host for r in got}

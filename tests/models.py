"""Brute-force reference models used by the property tests."""

from collections import Counter


def window_counts(secs, width):
    """count(s) for every second from the first to the last event second."""
    if not secs:
        return {}
    n = Counter(secs)
    lo, hi = min(secs), max(secs)
    return {s: sum(n[t] for t in range(s, s + width)) for s in range(lo, hi + 1)}


def runs(counts):
    """Maximal runs (start, end, count) of equal nonzero counts."""
    out = []
    for s in sorted(counts):
        c = counts[s]
        if c == 0:
            continue
        if out and out[-1][1] == s and out[-1][2] == c:
            out[-1] = (out[-1][0], s + 1, c)
        else:
            out.append((s, s + 1, c))
    return out


def top_windows(counts, k=10):
    ranked = sorted(((c, s) for s, c in counts.items() if c > 0), key=lambda x: (-x[0], x[1]))
    return [(s, c) for c, s in ranked[:k]]


def lockout_fold(events, failures=3, within=20, block=300, fail=401, ok=200):
    """Apply the lockout rule to ``(host, sec, line_id, status)`` rows.

    Returns (lockouts as (host, trigger_line_id, start, end), blocked line ids).
    """
    lockouts, blocked = [], []
    state = {}
    for host, t, lid, status in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        b, a, c = state.get(host, (None, 0, 0))
        if b is not None and t - b <= block:
            blocked.append(lid)
            continue
        b = None
        if status == fail:
            if c == 0 or t - a > within:
                a, c = t, 1
            else:
                c += 1
            if c >= failures:
                b, c = t, 0
                lockouts.append((host, lid, t, t + block))
        elif status == ok:
            c = 0
        state[host] = (b, a, c)
    return lockouts, blocked

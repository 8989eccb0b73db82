"""Slow, obviously-correct Python versions of the history rules for tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

LOW = date.min


def _order(row):
    _, a, d = row
    return (a is not None, a or LOW, d is None, d or LOW)


def by_number(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    return {k: sorted(v, key=_order) for k, v in groups.items()}


def flags(rows):
    """(number, start, end, previous end, is start, has previous) per row."""
    out = []
    for k, hist in by_number(rows).items():
        prev = None
        for i, (_, a, d) in enumerate(hist):
            prev_end = hist[i - 1][2] if i else None
            is_start = i == 0 or a is None or prev_end is None or a != prev_end
            out.append((k, a, d, prev_end, is_start, i > 0))
    return out


def activation(rows, distinct=True):
    starts = defaultdict(list)
    for k, a, d, _, s, _ in flags(rows):
        if s:
            starts[k].append(a)
    out = []
    for k, values in starts.items():
        dated = [a for a in values if a is not None]
        best = max(dated) if dated else None
        winners = [a for a in values if a == best] if dated else values
        out.extend([(k, best)] * (1 if distinct else len(winners)))
    return out


def runs(rows):
    out = []
    for k, hist in by_number(rows).items():
        fl = [f for f in flags(hist)]
        cur = None
        number = 0
        for (_, a, d, _, s, _) in fl:
            if s:
                if cur:
                    out.append(cur)
                number += 1
                cur = [k, number, a, d, 0]
            cur[3] = d
            cur[4] += 1
        out.append(cur)
        out[-number:] = [tuple(r) + (r[1] == number,) for r in out[-number:]]
    return [tuple(r) for r in out]


def ranks(rows):
    fl = [f for f in flags(rows) if f[4]]
    out = []
    for k, a, d, _, _, _ in fl:
        same = [f for f in fl if f[0] == k]
        if a is None:
            later = sum(1 for f in same if f[1] is not None)
        else:
            later = sum(1 for f in same if f[1] is not None and f[1] > a)
        out.append((k, a, d, 1 + later))
    return out


def anomalies(rows):
    out = []
    for k, hist in by_number(rows).items():
        for i, (_, a, d) in enumerate(hist):
            prev = hist[i - 1] if i else None
            pe = prev[2] if prev else None
            f = (
                a is None,
                a is not None and d is not None and d < a,
                a is not None and d is not None and d == a,
                a is not None and pe is not None and a < pe,
                prev is not None and pe is None,
                prev is not None and prev == (k, a, d),
            )
            if any(f):
                out.append((k, a, d) + f)
    return out

"""Moves between cells, against a plain version that sorts each caller's calls."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from dialstat.operators.mobility import cell_to_cell_moves

CALLS = "from_phone_number string, start_time timestamp_ntz, location string"


def plain(rows):
    seen = defaultdict(set)
    for caller, at, cell in rows:
        if None not in (caller, at, cell):
            seen[caller.strip()].add((at, cell.strip().upper()))
    moves, callers = defaultdict(int), defaultdict(set)
    for caller, calls in seen.items():
        cells = [cell for _, cell in sorted(calls)]
        for pair in zip(cells, cells[1:], strict=False):
            if pair[0] != pair[1]:
                moves[pair] += 1
                callers[pair].add(caller)
    return {(*pair, n, len(callers[pair])) for pair, n in moves.items()}


def test_moves_equal_those_of_sorted_calls(spark):
    draw = random.Random(5)
    start = dt.datetime(2024, 3, 1, 22)
    # One caller has a third of the calls; many fall into the same second.
    rows = [
        (draw.choice(["hot", "hot", "a", "b ", "b", "c"]), start + dt.timedelta(seconds=60 * draw.randrange(400)), draw.choice(["x", "X ", "y", "z"]))
        for _ in range(600)
    ]
    rows += [*rows[:50], (None, start, "x"), ("a", None, "x"), ("a", start, None)]
    assert set(map(tuple, cell_to_cell_moves(spark.createDataFrame(rows, CALLS)).collect())) == plain(rows)
    assert cell_to_cell_moves(spark.createDataFrame([], CALLS)).count() == 0

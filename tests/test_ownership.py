"""Ownership operators against hand-checked cases and a brute-force model."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest

import brute
from dialstat.operators import ownership as own
from dialstat.sources.schemas import HISTORY


def D(s):
    return None if s is None else date.fromisoformat(s)


def hist(spark, rows):
    return spark.createDataFrame([(k, D(a), D(b)) for k, a, b in rows], HISTORY)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


# Made-up numbers, with answers worked out by hand.
GOLDEN = [
    (  # a plan switch, a rest, and another switch by the next owner; one owner only; one period only
        [
            ("0911222333", "2020-02-20", None),
            ("0911222333", "2019-02-10", "2019-04-02"),
            ("0911222333", "2020-01-05", "2020-02-20"),
            ("0911222333", "2019-04-02", "2019-07-15"),
            ("0911222334", "2021-06-30", "2021-09-09"),
            ("0911222334", "2021-06-01", "2021-06-30"),
            ("0911222335", "2022-11-11", None),
        ],
        {("0911222333", "2020-01-05"), ("0911222334", "2021-06-01"), ("0911222335", "2022-11-11")},
    ),
    (  # a period after an open one that came twice; an overlap
        [
            ("0911222336", "2017-05-05", None),
            ("0911222336", "2017-08-01", "2017-09-01"),
            ("0911222336", "2017-05-05", None),
            ("0911222337", "2015-03-01", "2015-08-01"),
            ("0911222337", "2015-01-01", "2015-06-01"),
        ],
        {("0911222336", "2017-08-01"), ("0911222337", "2015-03-01")},
    ),
    (  # an end before its start
        [("0911222338", "2014-04-01", "2014-03-01"), ("0911222338", "2014-01-01", "2014-02-01")],
        {("0911222338", "2014-04-01")},
    ),
]


@pytest.mark.parametrize("rows,expected", GOLDEN)
def test_golden_histories(spark, rows, expected):
    got = own.real_activation_date(hist(spark, rows)).collect()
    assert {(r[0], r[1].isoformat()) for r in got} == expected
    assert len(got) == len(expected)


def day(i):
    return None if i is None else (date(2020, 1, 1) + timedelta(days=i)).isoformat()


# Single-number cases, days of one month: (periods, expected answer, expected tie rows)
CASES = [
    ([(1, 2), (3, 4)], 3, 1),  # a one-day gap starts a new owner
    ([(1, 3), (2, 4)], 2, 1),  # so does an overlap
    ([(1, None), (2, None)], 2, 1),  # a period after an open one
    ([(None, 2), (2, 3)], None, 1),  # a chain from an undated start
    ([(1, 2), (2, 2), (2, 3)], 1, 1),  # zero-length period inside a chain
    ([(1, None), (1, None)], 1, 2),  # repeated winner
    ([(1, 2), (2, 3), (2, 3)], 2, 1),  # repeated continuation looks like a new owner
    ([(5, 1)], 5, 1),  # inverted period
    ([(None, None), (None, 4)], None, 2),  # nothing dated
]


@pytest.mark.parametrize("periods,answer,ties", CASES)
def test_decision_cases(spark, periods, answer, ties):
    df = hist(spark, [("0900000001", day(a), day(b)) for a, b in periods])
    got = own.real_activation_date(df).collect()
    assert [(r[1].isoformat() if r[1] else None) for r in got] == [day(answer)]
    tied = own.real_activation_date(df, distinct=False).collect()
    assert len(tied) == ties and {r[1] for r in tied} == {got[0][1]}


def random_history(seed, numbers=12, rows=160):
    rnd = random.Random(seed)
    out = []
    for _ in range(rows):
        k = f"09{rnd.randrange(numbers):08d}"
        a = rnd.choice([None] + list(range(12)) * 3)
        b = rnd.choice([None, None] + list(range(14)) + ([a] * 3 if a is not None else []))
        out.append((k, day(a), day(b)))
    out += rnd.sample(out, 30)  # exact repeats
    out += [("0888000000", day(i % 9), day(i % 9 + rnd.choice([0, 1, 2]))) for i in range(60)]  # one heavy number
    rnd.shuffle(out)
    return out


def typed(rows):
    return [(k, D(a), D(b)) for k, a, b in rows]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rows = random_history(seed)
    df = hist(spark, rows).repartition(5)
    t = typed(rows)
    assert bag(own.real_activation_date(df)) == Counter(brute.activation(t))
    assert bag(own.real_activation_date(df, distinct=False)) == Counter(brute.activation(t, distinct=False))
    assert bag(own.ownership_start_flags(df)) == Counter(f[:5] for f in brute.flags(t))
    assert bag(own.ownership_start_ranks(df)) == Counter(brute.ranks(t))
    assert bag(own.history_anomalies(df)) == Counter(brute.anomalies(t))
    assert bag(own.ownership_runs(df)) == Counter(brute.runs(t))


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = random_history(7)
    a = bag(own.ownership_runs(hist(spark, rows).repartition(1)))
    b = bag(own.ownership_runs(hist(spark, list(reversed(rows))).repartition(7)))
    assert a == b


def test_expansion_spreads_large_counts(spark):
    from dialstat.operators.expand import expand_counts

    df = spark.createDataFrame([("x", 7), ("y", 0), ("z", 1)], "k string, n long")
    got = expand_counts(df, "n", index_col="i", chunk=3).collect()
    assert sorted((r.k, r.i) for r in got) == [("x", i) for i in range(1, 8)] + [("z", 1)]


def test_starts_by_month_and_coverage(spark):
    rows = [
        ("0900000001", "2020-01-05", "2020-02-01"),
        ("0900000001", "2020-02-01", None),
        ("0900000002", "2020-01-20", "2020-01-25"),
        ("0900000002", "2020-02-10", "2020-03-01"),
        ("0900000003", None, "2020-02-10"),
        ("0900000003", "2020-02-11", "2020-01-01"),
    ]
    df = hist(spark, rows)
    months = {(r.month.isoformat(), r.new_owners, r.recycled) for r in own.ownership_starts_by_month(df).collect()}
    assert months == {("2020-01-01", 2, 0), ("2020-02-01", 2, 2)}
    cov = {(r.phone_number, r.covering_periods) for r in own.covering_periods(df, "2020-02-15").collect()}
    assert cov == {("0900000001", 1), ("0900000002", 1)}

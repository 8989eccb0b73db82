"""The standing of numbers in the call network, against a dense solution."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from dialstat.operators import contacts
from dialstat.operators.contacts import circle_closeness, contact_circle_closeness, contact_network_rank, network_rank


def dense(pairs, follow=0.85):
    names = sorted({n for pair in pairs for n in pair})
    place = {name: k for k, name in enumerate(names)}
    step = np.zeros((len(names), len(names)))
    for a, b in pairs:
        step[place[b], place[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(names))
    ranks = np.linalg.solve(np.eye(len(names)) - follow * step, np.full(len(names), (1 - follow) / len(names)))
    return dict(zip(names, ranks, strict=True))


def check(rows, pairs):
    expected = dense(pairs)
    assert {r.phone_number for r in rows} == expected.keys()
    assert sum(r.rank for r in rows) == pytest.approx(1, rel=1e-3)
    for r in rows:
        assert r.rank == pytest.approx(expected[r.phone_number], rel=1e-3)
        assert (r.links_in, r.links_out) == (sum(b == r.phone_number for _, b in pairs), sum(a == r.phone_number for a, _ in pairs))


def graphs():
    draw = np.random.default_rng(2)
    yield "random", {(f"n{a}", f"n{b}") for a, b in draw.integers(0, 40, (120, 2)) if a != b}
    # Made up: one number calls a third of all others, and one is called by a third.
    yield "hubs", {("hub", f"n{k}") for k in range(60)} | {(f"n{k}", "hotline") for k in range(40, 100)} | {(f"n{k}", f"n{k + 1}") for k in range(99)}
    yield "ring without dead ends", {(f"n{k}", f"n{(k + 1) % 9}") for k in range(9)}
    # Shares swing between the centre and the points of this star and never settle into one pattern.
    yield "star both ways", {p for k in range(8) for p in (("centre", f"n{k}"), (f"n{k}", "centre"))}
    yield "chain", {(f"n{k}", f"n{k + 1}") for k in range(20)}


@pytest.mark.parametrize("name,pairs", list(graphs()), ids=lambda v: v if isinstance(v, str) else "")
def test_ranks_equal_a_dense_solution(spark, name, pairs):
    links = spark.createDataFrame(sorted(pairs), "caller string, callee string")
    check(network_rank(links, block=7).collect(), pairs)


def test_calls_to_oneself_without_an_end_or_repeated_do_not_count(spark):
    rows = [("a", "b"), ("a", "b"), ("b", "c"), ("a", "a"), (None, "a"), ("d", None), ("a ", "b")]
    calls = spark.createDataFrame(rows, "from_phone_number string, to_phone_number string")
    check(contact_network_rank(calls).collect(), {("a", "b"), ("b", "c"), ("a ", "b")})
    assert contact_network_rank(calls.where("false")).count() == 0


@pytest.mark.parametrize("block", [4, 100_000])
@pytest.mark.parametrize("name,pairs", list(graphs()), ids=lambda v: v if isinstance(v, str) else "")
def test_closeness_equals_looking_up_every_pair(spark, name, pairs, block):
    links = {tuple(sorted(pair)) for pair in pairs}
    circles = {n: {a if b == n else b for a, b in links if n in (a, b)} for pair in links for n in pair}
    expected = {n: (len(c), sum(pair in links for pair in combinations(sorted(c), 2))) for n, c in circles.items() if len(c) > 1}
    rows = circle_closeness(spark.createDataFrame(sorted(links), "one string, other string"), block).collect()
    assert {r.phone_number: (r.contacts, r.linked_pairs) for r in rows} == expected
    assert all(r.closeness == pytest.approx(2 * r.linked_pairs / (r.contacts * (r.contacts - 1))) for r in rows)


def test_spellings_and_directions_are_one_contact(spark):
    rows = [("+841", "02"), ("02 ", "01"), ("01", "03"), ("03", "02"), ("03", "+843"), (None, "01"), ("04", "01")]
    calls = spark.createDataFrame(rows, "from_phone_number string, to_phone_number string")
    assert {tuple(r) for r in contact_circle_closeness(calls).collect()} == {("01", 3, 1, 1 / 3), ("02", 2, 1, 1.0), ("03", 2, 1, 1.0)}
    assert contact_circle_closeness(calls.where("false")).count() == 0


def test_rounds_only_carry_numbers_that_call_others(spark, monkeypatch):
    stored, carried = contacts._stored, []

    def noted(df, name):
        out = stored(df, name)
        carried.extend([out.count()] if name == "ranks" else [])
        return out

    monkeypatch.setattr(contacts, "_stored", noted)
    pairs = {("a", f"n{k}") for k in range(20)} | {("a", "b"), ("b", "a")}
    check(network_rank(spark.createDataFrame(sorted(pairs), "caller string, callee string")).collect(), pairs)
    assert set(carried) == {2}


def test_contact_lists_hold_ids_not_numbers(spark, monkeypatch):
    stored, types = contacts._stored, {}

    def noted(df, name):
        types[name] = dict(df.dtypes)
        return stored(df, name)

    monkeypatch.setattr(contacts, "_stored", noted)
    links = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "one string, other string")
    assert {tuple(r) for r in circle_closeness(links).collect()} == {(n, 2, 1, 1.0) for n in "abc"}
    assert types["later-contacts"] == {"node": "bigint", "later": "array<bigint>"}

"""Account histories against reference SQL, and traced money against a plain search."""

from __future__ import annotations

import collections
import math

import pytest
from conftest import assert_same, duck

from txnrisk.plans import accounts
from txnrisk.sources.tables import payments


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_reference_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(accounts.account_history(spark, path), duck(path), accounts.ACCOUNT_HISTORY_SQL, digits=4)


def chains(rows):
    """All (step, hops) at which chains end, per account, by extending every chain."""
    moves = collections.defaultdict(set)
    ends, stolen = collections.defaultdict(set), collections.Counter()
    for r in {r.txn_id: r for r in rows}.values():
        if r.nameDest is None:
            continue
        a, b = r.nameOrig, r.nameDest
        if (r.type or "").strip().upper() == "CASH_IN":
            a, b = b, a
        moves[a].add((r.step, b))
        if r.isFraud == 1:
            ends[b].add((r.step, 1))
            stolen[b] += 0 if r.amount is None or math.isnan(r.amount) else r.amount
    todo = [(b, *end) for b, own in ends.items() for end in own]
    while todo:
        account, step, hops = todo.pop()
        for later, other in moves[account]:
            if later > step and (later, hops + 1) not in ends[other]:
                ends[other].add((later, hops + 1))
                todo.append((other, later, hops + 1))
    return {(a, min(s for s, _ in own), min(h for _, h in own), round(stolen[a], 4))
            for a, own in ends.items() if own}


def traced(df):
    return {(r.account, r.first_step, r.hops, round(r.stolen_amount, 4)) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_traced_money_of_a_table(spark, folder, request):
    path = request.getfixturevalue(folder)
    found = traced(accounts.trace_stolen_money(spark, path))
    assert found and found == chains(payments(spark, path).collect())


def test_early_and_short_chains_may_differ(spark, sf001, tmp_path):
    """Made-up payments: the earliest way to E has four hops, the shortest two."""
    moves = [("A", "B", 1, 1, "TRANSFER"), ("B", "C", 2, 0, "TRANSFER"), ("C", "D", 3, 0, " cash_out"),
             ("D", "E", 4, 0, "TRANSFER"), ("B", "E", 9, 0, "TRANSFER"), ("F", "E", 10, 0, "Cash_In "),
             ("C", "G", 2, 0, "TRANSFER"), ("G", None, 5, 0, "TRANSFER")]
    raw = spark.createDataFrame(
        [(k, s, t, 5.0, a, 0.0, 0.0, b, 0.0, 0.0, f, 0, None) for k, (a, b, s, f, t) in enumerate(moves)] * 2,
        payments(spark, sf001).schema)
    assert traced(accounts.trace(raw, str(tmp_path / "run"))) == {
        ("B", 1, 1, 5.0), ("C", 2, 2, 0.0), ("D", 3, 3, 0.0), ("E", 4, 2, 0.0), ("F", 10, 3, 0.0)}


def test_only_hours_with_payments_are_joined(spark):
    """An account's other hours, when a sender only ceases to be recent, stay behind."""
    log = spark.createDataFrame([(1, "C1", "M1", 5.0), (300, "C1", "M1", 7.0)],
                                "step int, nameOrig string, nameDest string, money double")
    received, changes = accounts._received(log), accounts._sender_changes(log, 168)
    found = accounts._summed(received, changes)
    assert found.columns == ["account", "step", "received", "received_amount", "sender_change"]
    assert {(r.step, r.received, r.sender_change) for r in found.collect()} == {
        (1, 1, 0), (2, 0, 1), (170, 0, -1), (300, 1, 0), (301, 0, 1), (469, 0, -1)}

"""Approximate and open-ended reports against brute-force versions computed in Python."""

import math
import os
from collections import defaultdict

import pytest

from lendlake import jobs, reports

LENDING = {"supply", "redeem", "borrow", "repay"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root, tmp_path_factory):
    data_dir = os.path.join(data_root, request.param)
    warehouse = str(tmp_path_factory.mktemp("approx"))
    ctx = jobs.Context.open(spark, data_dir, warehouse=warehouse)
    jobs.full_rebuild(spark, data_dir, warehouse=warehouse)
    return data_dir, warehouse, ctx


def test_active_accounts_within_five_percent(spark, data):
    data_dir, warehouse, ctx = data
    exact = defaultdict(set)
    for r in ctx.stored("all_user_transactions").select("chain", "evt_block_date", "user", "action").collect():
        if r.action in LENDING:
            exact[(r.chain, r.evt_block_date)].add(r.user)
    got = {(r.chain, r.day): r.active_accounts for r in reports.approx_active_accounts(spark, data_dir, warehouse=warehouse).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        n = len({u for u in users if u is not None})
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_balance_quantiles_are_balances_at_nearly_exact_ranks(spark, data):
    data_dir, warehouse, ctx = data
    balances = defaultdict(list)
    rows = ctx.stored("daily_user_stats").where(f"day = DATE '{ctx.run_date}' AND supply_balance_usd > 0")
    for r in rows.select("blockchain", "vtoken_address", "supply_balance_usd").collect():
        balances[(r.blockchain, r.vtoken_address)].append(r.supply_balance_usd)
    got = {(r.blockchain, r.vtoken_address): r for r in reports.approx_balance_quantiles(spark, data_dir, warehouse=warehouse).collect()}
    assert set(got) == set(balances)
    for key, values in balances.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.positions == n
        assert r.p50 <= r.p90 <= r.p99
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(rank - target) for rank in ranks) <= slack, (key, q, v)


def test_fees_equal_plain_version(spark, data):
    """Interest is the debt at the start of a day times the share by which the market's borrows grow on it."""
    data_dir, warehouse, ctx = data
    decimals = {(r.blockchain, r.vtoken_address): r.underlying_token_decimals for r in ctx.dim.collect()}
    accrued, closing, opening = defaultdict(list), defaultdict(dict), {}
    names = "event_name IN ('Borrow', 'RepayBorrow', 'AccrueInterest')"
    for r in ctx.src.protocol_events.where(names).collect():
        market = (r.chain, r.contract_address)
        if market not in decimals:
            continue
        if r.event_name == "AccrueInterest":
            accrued[market, r.evt_block_date].append((r.amount, r.total_borrows))
        elif r.account is not None:
            debt = (r.evt_block_time, r.evt_index, -1 if r.account_borrows is None else r.account_borrows)
            days = closing[(*market, r.account)]
            days[r.evt_block_date] = max(days.get(r.evt_block_date, debt), debt)
    for r in ctx.src.table("opening_debts").collect():
        if (r.chain, r.contract_address) in decimals:
            key = (r.chain, r.contract_address, r.borrower)
            opening[key] = max(opening.get(key, (r.day, r.account_borrows)), (r.day, r.account_borrows))
    rates = defaultdict(list)
    for (market, day), found in accrued.items():
        interest, borrows = (sum(float(f[i]) for f in found if f[i] is not None) for i in (0, 1))
        count = sum(f[1] is not None for f in found)
        if day <= ctx.run_date and borrows > 0:
            rates[market].append((day, interest / (borrows / count)))
    expected = {}
    for key in set(closing) | set(opening):
        for day, rate in rates[key[:2]]:
            before = max((d for d in closing.get(key, ()) if d < day), default=None)
            if before is not None:
                debt = max(closing[key][before][2], 0)
            else:
                debt = opening[key][1] if key in opening and opening[key][0] < day else 0
            if interest := float(debt) / 10 ** decimals[key[:2]] * rate:
                expected[(*key, day)] = interest
    got = reports.borrower_fee_accrual(spark, data_dir, warehouse=warehouse).collect()
    rows = {(r.chain, r.contract_address, r.borrower, r.day): r for r in got}
    assert len(rows) == len(got)
    running = defaultdict(float)
    for key in sorted(rows):
        running[key[:3]] += rows[key].interest_paid
        assert rows[key].cum_interest_paid == pytest.approx(running[key[:3]])
    assert expected and set(expected) == {key for key, r in rows.items() if r.interest_paid}
    for key, interest in expected.items():
        assert rows[key].interest_paid == pytest.approx(interest, rel=1e-6, abs=1e-6)

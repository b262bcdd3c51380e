"""A hand-computed case: one market, one account, four days.

All rows below are made up for the test. Day 1: price 2, exchange rate call
2e26, reserve factor 0.1, a mint of 100 tokens for 5000 vTokens and its
transfer from the market to the account. Day 2: a borrow of 40 and an accrual
of 0 interest with 40 borrowed. Day 3: price 3, rate calls 2.4e26 and 2.6e26
plus a failed call, an accrual of 1 interest with 41 borrowed, and a repay of
10 leaving 31 owed. Day 4: nothing. The build runs on day 4.
"""

import datetime as dt
import os

import pytest

from lendlake import jobs
from lendlake.schemas import INPUTS

UTC = dt.timezone.utc
D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (1, 2, 3, 4))
MARKET = "0x" + "11" * 20
TOKEN = "0x" + "22" * 20
USER = "0x" + "33" * 20
COMPTROLLER = "0x" + "44" * 20
E18 = 10**18


def ts(day, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def tx(n):
    return "0x" + f"{n:064x}"


def event(n, day, name, amount, vtokens=None, account=USER, account_borrows=None, total_borrows=None):
    return (
        "bnb", "core", MARKET, ts(day, 10 + n % 10), day, 1000 + n, n, tx(n), name, account, None,
        amount, vtokens, account_borrows, total_borrows, ts(day, 20),
    )


def inputs():
    from decimal import Decimal as Dec

    return {
        "markets": [("bnb", "Core", "vTST", MARKET, 8, "TST", TOKEN, 18, dt.datetime(2024, 1, 1, tzinfo=UTC))],
        "price_feeds": [
            ("day", "bnb", TOKEN, "TST", dt.datetime(d.year, d.month, d.day, tzinfo=UTC), p)
            for d, p in ((D1, 2.0), (D2, 2.0), (D3, 3.0), (D4, 3.0))
        ],
        "rate_calls": [
            ("bnb", "core", MARKET, ts(D1), D1, 1, tx(900), True, Dec(2 * 10**26)),
            ("bnb", "core", MARKET, ts(D3), D3, 2, tx(901), True, Dec(24 * 10**25)),
            ("bnb", "core", MARKET, ts(D3), D3, 3, tx(902), True, Dec(26 * 10**25)),
            ("bnb", "core", MARKET, ts(D3), D3, 4, tx(903), False, Dec(9 * 10**26)),
        ],
        "param_events": [
            ("bnb", "core", MARKET, ts(D1), D1, 5, 0, tx(904), "NewReserveFactor", Dec(E18 // 10), None, None, None),
            ("bnb", "core", MARKET, ts(D1), D1, 6, 0, tx(905), "NewComptroller", None, COMPTROLLER, None, None),
        ],
        "protocol_events": [
            event(1, D1, "Mint", Dec(100 * E18), vtokens=Dec(5000 * 10**8)),
            event(2, D2, "Borrow", Dec(40 * E18), account_borrows=Dec(40 * E18), total_borrows=Dec(40 * E18)),
            event(3, D2, "AccrueInterest", Dec(0), account=None, total_borrows=Dec(40 * E18)),
            event(4, D3, "AccrueInterest", Dec(E18), account=None, total_borrows=Dec(41 * E18)),
            event(5, D3, "RepayBorrow", Dec(10 * E18), account_borrows=Dec(31 * E18), total_borrows=Dec(31 * E18)),
        ],
        "token_transfers": [
            ("bnb", ts(D1, 10), D1, 1001, tx(1), 7, MARKET, MARKET, USER, Dec(5000 * 10**8), 5000.0, ts(D1, 20)),
        ],
    }


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    given = inputs()
    for name, schema in INPUTS.items():
        spark.createDataFrame(given.get(name, []), schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    warehouse = str(tmp_path_factory.mktemp("golden-wh"))
    jobs.full_rebuild(spark, root, run_date=D4, warehouse=warehouse)
    return root, warehouse, jobs.Context.open(spark, root, run_date=D4, warehouse=warehouse)


def approx(v):
    return None if v is None else pytest.approx(v, rel=1e-9, abs=1e-12)


def test_market_stats(golden):
    _, _, ctx = golden
    rows = {r.day: r for r in ctx.stored("daily_market_stats").collect()}
    expected = {
        # day: (token_supply, usd_supply, token_borrows, token_liquidity, reserve_revenue, reserve_revenue_acum)
        D1: (100, 200, None, None, 0, 0),
        D2: (100, 200, 40, 60, 0, 0),
        D3: (125, 375, 41, 84, 0.3, 0.3),
        D4: (125, 375, 41, 84, 0, 0.3),
    }
    assert set(rows) == set(expected)
    for day, (supply, usd, borrows, liquidity, rev, acum) in expected.items():
        r = rows[day]
        assert (r.token_supply, r.usd_supply) == (approx(supply), approx(usd))
        assert r.token_borrows == approx(borrows) and r.token_liquidity == approx(liquidity)
        assert r.reserve_revenue == approx(rev) and r.reserve_revenue_acum == approx(acum)


def test_ledger(golden):
    _, _, ctx = golden
    rows = sorted((r.action, r.amount_usd) for r in ctx.stored("all_user_transactions").collect())
    assert rows == [("borrow", approx(80)), ("repay", approx(30)), ("supply", approx(200)), ("transfer in", None)]


def test_user_stats(golden):
    _, _, ctx = golden
    rows = {r.day: r for r in ctx.stored("daily_user_stats").collect()}
    expected = {
        # day: (num_txs, supply_balance, supply_usd, borrow_balance, borrow_usd, total_borrow, active)
        D1: (1, 100, 200, None, None, 0, 1),
        D2: (1, 100, 200, 40, 80, 40, 1),  # a borrow-only day is active
        D3: (1, 125, 375, 31, 93, 40, 1),
        D4: (None, 125, 375, 31, 93, 40, 0),
    }
    assert set(rows) == set(expected)
    for day, (n, sb, sbu, bb, bbu, tb, active) in expected.items():
        r = rows[day]
        assert r.num_txs == n and r.active == active
        assert (r.supply_balance, r.supply_balance_usd) == (approx(sb), approx(sbu))
        assert (r.borrow_balance, r.borrow_balance_usd) == (approx(bb), approx(bbu))
        assert r.total_borrow == approx(tb)


def test_refresh_keeps_cumulative_revenue(golden, spark):
    root, warehouse, _ = golden
    later = dt.date(2024, 1, 6)
    batch = jobs.daily_market_stats_refresh(spark, root, run_date=later, warehouse=warehouse)
    # The market has no price after day 4, so only day 4 is rewritten in the window.
    rows = {r.day: r for r in batch.collect()}
    assert set(rows) == {D4}
    assert rows[D4].reserve_revenue_acum == approx(0.3)


def test_optional_older_rules(golden):
    from pyspark.sql import functions as F

    from lendlake.plans import positions as P
    from lendlake.plans import supply as S

    _, _, ctx = golden
    info = ctx.stored("daily_market_info")
    # Totals restarting on day 4 count only day 4's revenue.
    windowed = S.market_stats_frame(info, ctx.src, ctx.dim, totals_from=D4).collect()
    assert [(r.day, r.reserve_revenue_acum) for r in windowed] == [(D4, approx(0))]
    # Without counting borrows as activity, the borrow-only day is inactive.
    src = ctx.src
    rows = P.build_daily_user_stats(
        ctx.stored("all_user_transactions"), info, ctx.dim, src.protocol_events,
        src.borrower_fees, src.membership_events, src.account_states, src.multisig_wallets,
        ctx.run_date, borrow_is_active=False,
    ).where(F.col("day") == F.lit(D2)).collect()
    assert [r.active for r in rows] == [0]

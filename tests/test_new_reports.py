"""Reports against expected rows and plain Python versions."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest

from lendlake import jobs, reports
from lendlake.schemas import INPUTS
from small_case import OTHER, write
from test_golden import D1, D2, D3, D4, USER, ts


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    root, warehouse = (str(tmp_path_factory.mktemp(n)) for n in ("reports", "reports-wh"))
    write(spark, root)
    return lambda query: [r.asDict() for r in query(spark, root, run_date=D4, warehouse=warehouse).collect()]


def near(v):
    return pytest.approx(v, rel=1e-9)


def test_fees_from_events(small):
    rows = {(r["borrower"], r["day"]): r for r in small(reports.borrower_fee_accrual)}
    assert set(rows) == {(USER, D3), (OTHER, D3)}
    third = rows[USER, D3]  # 40 owed at a rate of 1 in 41, valued at 3 USD, a tenth of it for the reserve
    assert (third["interest_paid"], third["interest_paid_usd"], third["reserve_fee_usd"]) == (near(40 / 41), near(120 / 41), near(12 / 41))
    assert third["cum_liquidation_fee_usd"] == 1 and rows[OTHER, D3]["liquidation_fee_usd"] == 2


def test_liquidators_and_rates(small):
    (row,) = small(reports.liquidator_activity_daily)
    assert (row["liquidator"], row["day"], row["liquidations"], row["borrowers"], row["repay_amount_usd"]) == (OTHER, D3, 3, 2, 22)
    rates = {r["day"]: r for r in small(reports.market_rates_daily)}
    assert rates[D3]["borrow_rate"] == near(1 / 41) and rates[D2]["borrow_rate"] == 0
    assert rates[D3]["supply_rate"] == near(1.25 ** 0.5 - 1) and rates[D1]["supply_rate"] is None


def test_reserve_factor_changes(small):
    changes = small(reports.reserve_factor_changes)
    assert [(r["previous_reserve_factor"], r["reserve_factor"]) for r in changes] == [(None, near(0.1))]


def test_interest_earned(small):
    rows = {(r["user"], r["day"]): r for r in small(reports.user_interest_earned)}
    # From day 3 on a vToken is worth a quarter more: 0.02 to 0.025 tokens; 1,000 of 5,000 were passed on before.
    assert rows[USER, D3]["daily_interest_earned"] == near(4000 * 0.005) and rows[USER, D2]["daily_interest_earned"] == 0
    assert rows[OTHER, D3]["daily_interest_earned_usd"] == near(1000 * 0.005 * 3)
    assert rows[USER, D4]["cum_interest_earned_usd"] == near(60)


def test_reward_shares(small):
    rows = {r["user"]: r for r in small(reports.supplier_reward_shares)}
    end = ts(D4 + dt.timedelta(days=1), 0)
    whole = (end - ts(D1, 0)).total_seconds()
    first, moved = ts(D1, 10), ts(D2, 12)
    user = (5000 * (moved - first).total_seconds() + 4000 * (end - moved).total_seconds()) / whole
    other = 1000 * (end - moved).total_seconds() / whole
    assert rows[USER]["time_weighted_vtokens"] == near(user) and rows[OTHER]["time_weighted_vtokens"] == near(other)
    assert rows[USER]["reward_share"] == near(user / (user + other))


def test_stress_and_output_checks(small):
    rows = {r["price_drop_pct"]: r for r in small(reports.price_drop_stress)}
    assert set(rows) == {0, 25, 50, 75} and all(r["shortfall_usd"] == 0 and r["accounts"] == 0 for r in rows.values())
    checks = small(reports.validate_outputs)
    assert len(checks) == 14 and all(r["failed_rows"] == 0 for r in checks)


def test_price_anomalies_equal_plain_version(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    prices = [("day", "bnb", None, s, dt.datetime.combine(day + dt.timedelta(days=d), dt.time(h)), p)
              for s in "AB" for d in range(45) for h in (0, 6)
              for p in [(1.0 + d / 100) * (50 if (d * 7 + h) % 23 == 0 else 1) * (0.01 if (d + h) % 31 == 5 else 1)]]
    spark.createDataFrame(prices, INPUTS["price_feeds"]).write.parquet(f"{tmp_path}/price_feeds.parquet")
    series = defaultdict(list)
    for _, _, _, s, at, p in prices:
        series[s].append((at.date(), p))
    expected = set()
    for _, _, _, s, at, p in prices:
        before = [q for d, q in series[s] if 1 <= (at.date() - d).days <= 30]
        if before and median(before) > 0 and (p > 10 * median(before) or p < median(before) / 10):
            expected.add((s, at, round(p / median(before), 9)))
    got = {(r["symbol"], r["timestamp"], round(r["ratio"], 9)) for r in reports.price_anomalies(spark, str(tmp_path)).collect()}
    assert got == expected and expected


def test_market_stats_are_written_in_order(spark, small, tmp_path):
    ctx = jobs.Context.open(spark, str(tmp_path), warehouse=str(tmp_path / "wh"))
    rows = [("bnb" if i % 2 else "eth", D1 if i % 3 else D2, str(i), str(i), "", "", "p", 1.0, float(i * 37 % 11)) for i in range(40)]
    columns = "blockchain string, day date, vtoken string, vtoken_address string, underlying_token string, " \
              "underlying_token_address string, pool string, token_supply double, usd_supply double"
    stats = spark.createDataFrame(rows, columns).selectExpr("*", *[f"0D AS {c}" for c in (
        "token_borrows", "usd_borrows", "reserve_revenue", "liquidation_revenue", "token_liquidity", "usd_liquidity",
        "reserve_revenue_acum", "liquidation_revenue_acum")])
    ctx.store.write_full(stats.repartition(5), "daily_market_stats")
    for day in (D1, D2):
        files = spark.read.parquet(f"{ctx.store.path('daily_market_stats')}/day={day}")
        assert len(files.inputFiles()) == 1
        found = [(r.blockchain, -r.usd_supply) for r in files.collect()]
        assert found == sorted(found)
    ctx.store.write_full(stats.limit(0), "daily_market_stats")
    assert ctx.stored("daily_market_stats").count() == 0

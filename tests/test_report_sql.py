"""Reports against the SQL that stands beside them, run over the same inputs in another engine."""

import datetime as dt
import os
import pathlib
from collections import defaultdict

import duckdb
import pytest

import lendlake
from compare import compare
from lendlake import jobs, reports, stages

RUN_DATE = dt.date(2024, 2, 29)
SQL = pathlib.Path(lendlake.__file__).parent / "sql"
READS = {
    "borrower_fees": ("market_dimension", "market_rates_daily", "user_borrow_balances", "daily_prices", "reserve_factor_history"),
    "fee_reconciliation": ("borrower_fee_accrual",),
    "collateral_at_risk": ("daily_market_info", "daily_user_stats"),
    "supply_change_drivers": ("daily_market_info", "market_valuation", "market_supply"),
}


@pytest.fixture(scope="module")
def database(spark, data_root, tmp_path_factory):
    source, folder = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("report-sql")
    con, warehouse = duckdb.connect(), str(folder / "tables")
    for table in ("opening_debts", "liquidations", "borrower_fees"):
        con.execute(f"create view {table} as from '{source}/{table}.parquet'")
    for name in sorted({n for names in READS.values() for n in names}):
        query = next(getattr(m, name) for m in (jobs, stages, reports) if hasattr(m, name))
        query(spark, source, warehouse=warehouse).coalesce(1).write.parquet(f"{folder}/{name}")
        con.execute(f"create view {name} as from '{folder}/{name}/*.parquet'")
    return source, warehouse, con


@pytest.mark.parametrize("name", READS)
def test_report_equals_its_sql(spark, database, name):
    source, warehouse, con = database
    sql = (SQL / f"{name}.sql").read_text()
    plain = con.execute(sql, {"run_date": RUN_DATE} if "$run_date" in sql else None)
    columns = [c[0] for c in plain.description]
    query = getattr(reports, "borrower_fee_accrual" if name == "borrower_fees" else name)
    found = query(spark, source, warehouse=warehouse).select(*columns).collect()
    ok, message = compare([tuple(r) for r in found], plain.fetchall())
    assert ok and found, message


def test_loans_equal_a_walk_through_all_events(spark, database):
    source, _, con = database
    con.execute(f"create view events as from '{source}/protocol_events.parquet'")
    decimals = dict(((c, a), d) for c, a, d in con.execute("select blockchain, vtoken_address, underlying_token_decimals from market_dimension").fetchall())
    debts = {(c, a, b): float(x) for c, a, b, x in con.execute("select chain, contract_address, borrower, account_borrows from opening_debts").fetchall()}
    walks = defaultdict(dict)
    for *key, tx, index, src, time, name, amount, debt in con.execute(
        "select chain, contract_address, account, evt_tx_hash, evt_index, source, evt_block_time, event_name, amount, account_borrows from events "
        "where event_name in ('Borrow', 'RepayBorrow') and account is not null and account_borrows is not null order by source desc"
    ).fetchall():
        walks[tuple(key)][tx, index] = (time.replace(tzinfo=None), index, tx, name, float(amount), float(debt))
    liquidated = defaultdict(list)
    for *key, time in con.execute("select chain, vtoken_address, borrower, evt_block_time from liquidations").fetchall():
        liquidated[tuple(key)].append(time.replace(tzinfo=None))
    expected = set()
    for key in (set(walks) | set(debts)):
        if key[:2] not in decimals:
            continue
        unit, debt, found = 10 ** decimals[key[:2]], debts.get(key, 0), []
        if debt > 0:
            found.append([None, None, 0, 0, debt])
        for time, _, _, name, amount, after in sorted(walks[key].values()):
            if debt <= 0 < after:
                found.append([time, None, 0, 0, 0])
            if debt > 0 or after > 0:
                found[-1][2 if name == "Borrow" else 3] += amount
                found[-1][4] = max(found[-1][4], after)
            if debt > 0 >= after:
                found[-1][1] = time
            debt = after
        for i, (opened, closed, *sums) in enumerate(found):
            inside = sum((opened is None or t > opened) and (closed is None or t <= closed) for t in liquidated[key])
            expected.add((*key, i + 1, opened, closed, *(float(f"{x / unit:.6g}") for x in sums), inside))
    rows = {(*r[:6], *(float(f"{x:.6g}") for x in r[6:9]), r[9]) for r in reports.loan_history(spark, source).collect()}
    assert rows == expected and len(rows) > 100

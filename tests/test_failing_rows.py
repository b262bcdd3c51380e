"""Checks, clean runs and the stress test on made-up rows that do not all pass."""

import datetime as dt
from decimal import Decimal as Dec

import pytest

from lendlake import config as C
from lendlake import jobs, reports, stages
from lendlake.schemas import INPUTS, output_schema
from small_case import OTHER, rows
from test_golden import D3, D4, MARKET, TOKEN, USER, UTC, event, tx


def store(spark, ctx, name, given):
    """Store a table of the given rows; columns that they lack are null."""
    schema = spark.createDataFrame([], output_schema(name)).schema
    ctx.store.write_full(spark.createDataFrame([[r.get(f.name) for f in schema] for r in given], schema), name)


def test_price_drop_leaves_debt_without_collateral(spark, tmp_path):
    ctx = jobs.Context.open(spark, str(tmp_path), run_date=D4, warehouse=str(tmp_path / "wh"))
    row = {"blockchain": "bnb", "chain": "bnb", "day": D4, "pool": "core", "vtoken_address": MARKET}
    store(spark, ctx, "daily_user_stats", [
        row | {"user": USER, "underlying_token_address": TOKEN, "supply_balance_usd": 100.0},
        row | {"user": USER, "underlying_token_address": OTHER, "borrow_balance_usd": 80.0},
        row | {"user": OTHER, "underlying_token_address": OTHER, "borrow_balance_usd": 10.0},
        row | {"user": USER, "underlying_token_address": TOKEN, "borrow_balance_usd": 1e6, "day": D3},
    ])
    got = {(r["underlying_token_address"], r["price_drop_pct"]): (r["accounts"], r["shortfall_usd"])
           for r in reports.price_drop_stress(spark, str(tmp_path), run_date=D4, warehouse=ctx.store.root).collect()}
    collateral = {0: (1, 10), 25: (2, 15), 50: (2, 40), 75: (2, 65)}
    debt = {0: (1, 10), 25: (1, 7.5), 50: (1, 5), 75: (1, 2.5)}
    assert got == {(t, p): (n, pytest.approx(usd)) for t, found in ((TOKEN, collateral), (OTHER, debt)) for p, (n, usd) in found.items()}


def test_output_checks_count_failing_rows(spark, tmp_path):
    ctx = jobs.Context.open(spark, str(tmp_path), run_date=D4, warehouse=str(tmp_path / "wh"))
    row = {"blockchain": "bnb", "chain": "bnb", "day": D4, "evt_block_date": D4, "vtoken_address": MARKET, "user": USER}
    store(spark, ctx, "daily_market_info", [row | {"exchange_rate": 0.02}, row])
    store(spark, ctx, "daily_market_stats", [row | {"usd_supply": 1.0}, row | {"usd_supply": -5.0, "day": D3}])
    store(spark, ctx, "all_user_transactions", [row, row, row | {"user": None}])
    store(spark, ctx, "daily_user_stats", [row, row, row, row | {"supply_balance_usd": -1.0, "user": OTHER}])
    found = reports.validate_outputs(spark, str(tmp_path), run_date=D4, warehouse=ctx.store.root).collect()
    assert {(r["table_name"], r["check_name"]): r["failed_rows"] for r in found if r["failed_rows"]} == {
        ("daily_market_info", "no_value"): 1, ("daily_market_info", "repeated_key"): 1,
        ("daily_market_stats", "negative_supply"): 1, ("daily_market_stats", "no_market_day"): 1,
        ("all_user_transactions", "null_key"): 1,
        ("daily_user_stats", "repeated_key"): 2, ("daily_user_stats", "negative_supply"): 1,
    }


def test_clean_runs_leave_out_rows_that_fail_source_checks(spark, tmp_path):
    bad = list(event(8, D3, "Mint", Dec(0), vtokens=Dec(5000 * 10**8)))
    bad[7] = "0xshort"
    given = rows()
    given["protocol_events"] = [*given["protocol_events"], tuple(bad)]
    source = str(tmp_path / "source")
    for name, schema in INPUTS.items():
        spark.createDataFrame(given.get(name, []), schema).write.parquet(f"{source}/{name}.parquet")
    where = {"run_date": D4, "warehouse": str(tmp_path / "wh")}
    failed = [tuple(r) for r in stages.validate_sources(spark, source, **where).where("failed_rows > 0").collect()]
    assert [r for r in failed if r[0] == "protocol_events"] == [("protocol_events", "bad_hash", 1)]
    assert spark.read.parquet(f"{where['warehouse']}/quarantine/protocol_events").count() == 1
    for clean, supply in ((True, 125), (False, 250)):
        report = jobs.manual_run(spark, source, "daily_market_stats", full=True, clean=clean, **where)
        assert {(r["table_name"], r["row_count"]) for r in report.collect()} == {("daily_market_stats", 1)}
        stats = jobs.Context.open(spark, source, **where).stored("daily_market_stats")
        assert [r["token_supply"] for r in stats.where(stats["day"] == D4).collect()] == [pytest.approx(supply)]


def test_early_logs_are_decoded_and_short_ones_set_aside(spark, tmp_path):
    at = dt.datetime(2023, 10, 1, 12, tzinfo=UTC)
    words = b"".join(n.to_bytes(32, "big") for n in (int(USER, 16), 7, 2**256 - 1))
    logs = [(at.date(), at, 5, tx(i), i, address, topic, bytearray(data), at) for i, (address, topic, data) in enumerate([
        (MARKET, C.MINT_TOPIC, words), (MARKET, C.REDEEM_TOPIC, words + b"more"), (MARKET, C.MINT_TOPIC, words[:95]),
        (OTHER, C.MINT_TOPIC, words), (MARKET, tx(1), words)])]
    markets = [("bnb", "Core", "vTST", MARKET, 8, "TST", TOKEN, 18, dt.datetime(2023, 1, 1, tzinfo=UTC))]
    for name, given in (("chain_logs", logs), ("markets", markets)):
        spark.createDataFrame(given, INPUTS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = stages.decode_legacy_logs(spark, str(tmp_path), warehouse=str(tmp_path / "wh")).collect()
    assert sorted((r["action"], r["user"], r["amount"], r["amount_vtoken_double"]) for r in got) == [
        (action, USER, 7, 2.0**256) for action in ("redeem", "supply")]
    assert [r["reason"] for r in spark.read.parquet(f"{tmp_path}/wh/quarantine/legacy_logs").collect()] == ["short_payload"]

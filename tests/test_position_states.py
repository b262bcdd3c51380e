"""Refreshes from stored position states: they read new days only, and still equal a full build."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import compare
from lendlake import jobs

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def _context(spark, source, warehouse, run_date):
    return jobs.Context.open(spark, source, run_date, str(warehouse))


def _window_rows(ctx, stats):
    first, last = ctx.refresh_window
    return [tuple(r) for r in stats.where(F.col("day").between(F.lit(first), F.lit(last))).collect()]


def test_nights_in_a_row_equal_a_full_build(spark, source, tmp_path):
    run_date = dt.date(2024, 2, 20)
    ctx = _context(spark, source, tmp_path, run_date)
    jobs.build_full(ctx, "daily_user_stats")
    for night in range(2):
        ctx = _context(spark, source, tmp_path, run_date + night * DAY)
        jobs.refresh(ctx, "daily_user_stats")
        expected = _window_rows(ctx, jobs.compute(ctx, "daily_user_stats"))
        ok, message = compare(_window_rows(ctx, ctx.stored("daily_user_stats")), expected)
        assert ok and expected, message
    assert ctx.store.state_days() == [run_date + (night - 3) * DAY for night in range(2)]

    # The ledger is read from the day after the last state on.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = jobs.compute(ctx, "daily_user_stats", ctx.refresh_window)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "all_user_transactions" in line]
    assert scans and all(re.search(r"PartitionFilters: .*evt_block_date#\d+ >=? ", s) for s in scans), scans


def test_late_rows_roll_forward_from_their_own_day(spark, source, tmp_path):
    ctx = _context(spark, source, tmp_path, dt.date(2024, 2, 20))
    jobs.build_full(ctx, "daily_user_stats")
    jobs.refresh(ctx, "daily_user_stats")
    assert ctx.store.state_days() == [dt.date(2024, 2, 17)]

    # A borrow of 16 February, made up here, arrives after the refresh, and a ledger day of 12 February changes.
    borrow = ctx.src.protocol_events.where("event_name = 'Borrow' and evt_block_date = date '2024-02-10'").orderBy("evt_block_time", "evt_index").limit(1)
    late = borrow.withColumns({
        "evt_block_time": F.lit("2024-02-16 23:59:59").cast("timestamp"), "evt_block_date": F.lit("2024-02-16").cast("date"),
        "account_borrows": F.lit("1" + "0" * 27).cast("decimal(38,0)"), "ingested_at": F.lit("2024-03-05").cast("timestamp")}).cache()
    ctx.src = ctx.src.override(protocol_events=ctx.src.protocol_events.union(late))
    day = ctx.stored("all_user_transactions").where("evt_block_date = date '2024-02-12'")
    twice = spark.createDataFrame(day.union(day).collect(), day.schema)
    ctx.store.forget_states(dt.date(2024, 2, 12))
    assert ctx.store.state_days() == []
    ctx.store.replace_days(twice, "all_user_transactions")
    for _ in range(2):  # the second time from a stored state
        jobs.refresh(ctx, "daily_user_stats")
        expected = _window_rows(ctx, jobs.compute(ctx, "daily_user_stats"))
        ok, message = compare(_window_rows(ctx, ctx.stored("daily_user_stats")), expected)
        assert ok and expected, message


def test_audit_finds_altered_states(spark, source, tmp_path):
    run_date = dt.date(2024, 2, 20)

    def audit():
        return jobs.position_state_audit(spark, source, run_date, str(tmp_path)).collect()

    counts = ("missing", "surplus", "wrong_first_day", "wrong_totals", "wrong_balance", "wrong_debt")
    sound = audit()
    assert sum(r["positions"] for r in sound) > 100 and not any(r[c] for r in sound for c in counts)
    assert {r["as_of"] for r in sound} == {dt.date(2024, 2, 17)}

    # One position each is lost, invented, and given another day, total, balance and debt.
    store = _context(spark, source, tmp_path, run_date).store
    state = store.read_state(dt.date(2024, 2, 17))
    rows = [r.asDict() for r in state.orderBy(F.col("debt").isNull(), "user", "vtoken_address").collect()]
    lost, day, total, balance, debt = rows[:5]
    rows.append(lost | {"user": "0xnobody"})
    rows.remove(lost)
    day["spine_start"] = dt.date(2001, 1, 1)
    total["total_borrow"] += 1
    balance["supply_balance_vtoken"] -= 1000
    debt["debt"] = None
    store.write_state(spark.createDataFrame(rows, state.schema), dt.date(2024, 2, 17))
    assert [sum(r[c] for r in audit()) for c in counts] == [1] * 6


def test_emptied_days_have_no_rows(spark, source, tmp_path):
    ctx = _context(spark, source, tmp_path, dt.date(2024, 2, 20))
    jobs.build_full(ctx, "daily_market_info")
    days = [r[0] for r in ctx.store.day_counts("daily_market_info").orderBy("day").select("day").collect()]
    tables = len(spark.catalog.listTables())
    ctx.store.clear_days("daily_market_info", days[:3])
    assert [r[0] for r in ctx.store.day_counts("daily_market_info").orderBy("day").select("day").collect()] == days[3:]
    assert len(spark.catalog.listTables()) == tables

"""Physical plans of the four tables stay JVM-side and free of quadratic joins."""

import os

import pytest
from pyspark.sql import functions as F

from lendlake import jobs, reports
from lendlake.plans import ledger as L
from lendlake.plans import positions as P
from lendlake.plans import supply as S
from lendlake.schemas import OUTPUTS, output_schema
from lendlake.sources.store import TableStore

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def ctx(spark, data_root, tmp_path_factory):
    data_dir = os.path.join(data_root, "sf0.001")
    c = jobs.Context.open(spark, data_dir, warehouse=str(tmp_path_factory.mktemp("plans")))
    jobs.build_full(c, "daily_market_info")
    jobs.build_full(c, "all_user_transactions")
    return c


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(OUTPUTS))
def test_full_build_plans(ctx, name):
    plan = _plan(jobs.compute(ctx, name))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_ledger_refresh_pushes_the_window_into_the_scans(ctx, spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.compute(ctx, "all_user_transactions", ctx.refresh_window))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "protocol_events" in line]
    assert scans
    for line in scans:
        assert "GreaterThanOrEqual(evt_block_time" in line and "LessThan(evt_block_time" in line


def test_snapshot_is_written_without_shuffling_or_sorting_its_rows(ctx, spark, monkeypatch):
    """The rows of all positions and days far outnumber the changes, so only the changes may be dealt or sorted."""
    setting, written, writer = "spark.sql.maxConcurrentOutputFileWriters", [], TableStore._writer

    def recorded(store, df, *args, **kwargs):
        written.append(_plan(df).split("\n"))
        return writer(store, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "_writer", recorded)
    before = spark.conf.get(setting)
    stored = jobs.build_full(ctx, "daily_user_stats")
    assert spark.conf.get(setting) == before
    assert stored.count() == jobs.compute(ctx, "daily_user_stats").count() > 0
    steps = written[-1]
    expanded = min(i for i, s in enumerate(steps) if "Generate explode(sequence(" in s)
    assert expanded < min(i for i, s in enumerate(steps) if "Sort [" in s or "Exchange hash" in s)


def test_days_of_debt_are_neither_shuffled_nor_counted_by_kind_of_fee(ctx, spark):
    """Debts are dealt by borrower before they are listed for every day, and stay there."""
    for report, shuffles in ((reports.borrower_fee_accrual, 0), (reports.fee_reconciliation, 2)):
        steps = _plan(report(spark, ctx.src.root)).split("\n")
        expanded = next(i for i, s in enumerate(steps) if "Generate explode(sequence(" in s and "borrower" in s)
        assert sum("Exchange hash" in s for s in steps[:expanded]) == shuffles
        assert not any("Exchange hash" in s and "day#" in s for s in steps[:expanded])


def test_ledger_is_shuffled_with_hashes_as_bytes(ctx):
    """A hash as text takes twice the room, and hashes are most of a ledger row."""
    ledger = ctx.stored("all_user_transactions")
    for df in (jobs.compute(ctx, "all_user_transactions"), ctx.store._layout(ledger, "all_user_transactions")):
        steps = _plan(df).split("\n")
        shuffled = next(i for i, s in enumerate(steps) if "Exchange" in s and "Broadcast" not in s)
        assert "unhex(" in "".join(steps[shuffled:]) and "unhex(" not in "".join(steps[:shuffled])


def test_accounts_of_segments_are_shuffled_once_a_day(ctx, spark):
    """However many segments an account is in, it takes one short row to count it."""
    steps = _plan(reports.segment_supply_daily(spark, ctx.src.root, warehouse=ctx.store.root)).split("\n")
    assert not any("Exchange hash" in s and "segment#" in s and "user#" in s for s in steps)


def test_price_drops_shuffle_positions_once(ctx, spark):
    report = reports.price_drop_stress(spark, ctx.src.root, warehouse=ctx.store.root)
    assert _plan(report).count("Exchange hashpartitioning(") <= 3


def test_a_task_may_write_the_days_of_years_without_sorting_its_rows(spark, tmp_path, monkeypatch):
    """Small blocks of days are merged into one task, whose rows Spark sorts, and spills, beyond the allowed files."""
    setting, allowed, writer = "spark.sql.maxConcurrentOutputFileWriters", [], TableStore._writer

    def recorded(store, *args, **kwargs):
        allowed.append(int(spark.conf.get(setting)))
        return writer(store, *args, **kwargs)

    monkeypatch.setattr(TableStore, "_writer", recorded)
    name = "daily_user_stats"
    TableStore(spark, str(tmp_path)).write_full(spark.createDataFrame([], output_schema(name)), name, in_place=True)
    assert allowed[0] >= 5 * 366


def test_active_days_need_no_merge_of_events_seen_twice(ctx):
    legacy, _ = S.decode_legacy_logs(ctx.src.chain_logs, ctx.dim)
    merged, all_rows = (L.lending_actions(ctx.src.protocol_events, legacy, ctx.dim, merge=m) for m in (True, False))
    assert _plan(all_rows).count("Exchange hashpartitioning(") < _plan(merged).count("Exchange hashpartitioning(")
    assert sorted(map(tuple, L.active_days(all_rows).collect()), key=str) == sorted(map(tuple, L.active_days(merged).collect()), key=str)


def test_ledger_rows_are_not_shuffled_to_find_their_emode(ctx):
    """Statuses are few, so they go to the ledger rows; only events seen twice are shuffled before the rows are laid out."""
    steps = _plan(jobs.compute(ctx, "all_user_transactions")).split("\n")
    assert any("BroadcastHashJoin" in s and "e_user#" in s for s in steps)
    assert not any("Exchange hashpartitioning(user#" in s for s in steps)


def test_daily_flows_shuffle_the_ledger_once(ctx):
    """Telling transaction hashes apart takes no shuffle of its own."""
    assert _plan(P.user_daily_flows(ctx.stored("all_user_transactions"))).count("Exchange hashpartitioning(") == 1


def test_position_starts_need_no_daily_flows(ctx):
    ledger = ctx.stored("all_user_transactions")
    for start, column in (("any", "day"), ("priced", "CASE WHEN priced THEN day END")):
        starts = P.position_starts(ledger, start)
        assert _plan(starts).count("Exchange hashpartitioning(") == 1
        flows = P.user_daily_flows(ledger).groupBy(*P.POSITION).agg(F.min(F.expr(column)).alias("spine_start"))
        assert sorted(map(tuple, starts.collect()), key=str) == sorted(map(tuple, flows.collect()), key=str)

"""Refresh and backfill jobs: batch rows equal the full build's rows, reruns change nothing."""

import os

import small_case
from compare import compare
from lendlake import jobs
from lendlake.schemas import OUTPUTS
from lendlake.sources.store import TableStore


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_equals_full_build_and_is_idempotent(spark, data_root, warehouse):
    data_dir = os.path.join(data_root, "sf0.001")
    jobs.full_rebuild(spark, data_dir, warehouse=warehouse)
    ctx = jobs.Context.open(spark, data_dir, warehouse=warehouse)
    full = {name: _rows(ctx.stored(name)) for name in OUTPUTS}
    report = jobs.nightly_refresh(spark, data_dir, warehouse=warehouse)
    assert report.count() > 0
    for name in OUTPUTS:
        ok, msg = compare(_rows(ctx.stored(name)), full[name])
        assert ok, (name, msg)
    jobs.nightly_refresh(spark, data_dir, warehouse=warehouse)
    for name in OUTPUTS:
        ok, msg = compare(_rows(ctx.stored(name)), full[name])
        assert ok, (name, "second run", msg)


def test_backfill_leaves_tables_equal_to_full_build(spark, data_root, warehouse):
    data_dir = os.path.join(data_root, "sf0.001")
    jobs.full_rebuild(spark, data_dir, warehouse=warehouse)
    ctx = jobs.Context.open(spark, data_dir, warehouse=warehouse)
    full = {name: _rows(ctx.stored(name)) for name in OUTPUTS}
    report = jobs.backfill_days(spark, data_dir, "2024-02-10", "2024-02-20", warehouse=warehouse)
    assert {r.table_name for r in report.collect()} <= set(OUTPUTS)
    for name in OUTPUTS:
        ok, msg = compare(_rows(ctx.stored(name)), full[name])
        assert ok, (name, msg)


def test_refresh_builds_in_full_when_table_is_absent(spark, data_root, warehouse):
    data_dir = os.path.join(data_root, "sf0.001")
    batch = jobs.daily_market_stats_refresh(spark, data_dir, warehouse=warehouse)
    ctx = jobs.Context.open(spark, data_dir, warehouse=warehouse)
    assert ctx.store.exists("daily_market_info") and ctx.store.exists("daily_market_stats")
    days = {r.day for r in batch.select("day").distinct().collect()}
    assert days <= {ctx.run_date - __import__("datetime").timedelta(days=i) for i in range(3)}


def test_backfill_empties_days_the_rebuild_no_longer_produces(spark, data_root, warehouse):
    import datetime as dt

    from pyspark.sql import functions as F

    data_dir = os.path.join(data_root, "sf0.001")
    jobs.full_rebuild(spark, data_dir, warehouse=warehouse)
    ctx = jobs.Context.open(spark, data_dir, warehouse=warehouse)
    # A stored row for a day before any data exists; no rebuild produces that day.
    stray_day = dt.date(2020, 1, 1)
    stray = ctx.stored("daily_market_info").limit(1).withColumn("day", F.lit(stray_day))
    ctx.store.replace_days(stray, "daily_market_info")
    assert ctx.stored("daily_market_info").where(F.col("day") == F.lit(stray_day)).count() == 1
    jobs.backfill_days(spark, data_dir, "2020-01-01", "2020-01-02", warehouse=warehouse)
    assert ctx.stored("daily_market_info").where(F.col("day") == F.lit(stray_day)).count() == 0
    assert ctx.stored("daily_market_info").count() > 0


def test_only_refreshed_days_are_compacted_from_files_of_a_fair_size(spark, tmp_path, monkeypatch):
    """A first run builds every day; writing them all again would take several times the room of the tables."""
    small_case.write(spark, str(tmp_path / "src"))
    replaced, replace = [], TableStore.replace_days
    monkeypatch.setattr(TableStore, "_data_files", lambda *_: [8 << 20, 8 << 20])
    monkeypatch.setattr(TableStore, "replace_days", lambda store, df, name: (replaced.append(name), replace(store, df, name)))
    first = jobs.nightly_refresh(spark, str(tmp_path / "src"), warehouse=str(tmp_path / "wh")).collect()
    assert first and not replaced
    counts = {(r.table_name, r.day): r.row_count for r in first}
    for r in jobs.nightly_refresh(spark, str(tmp_path / "src"), warehouse=str(tmp_path / "wh")).collect():
        assert counts[r.table_name, r.day] == r.row_count
        assert replaced.count(r.table_name) == 2  # once by the refresh, once by the compaction

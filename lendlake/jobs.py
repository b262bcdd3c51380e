"""Building, refreshing and backfilling the four output tables.

``daily_market_info`` feeds the other three tables; ``all_user_transactions``
feeds ``daily_user_stats``. Downstream builds read the *stored* upstream table,
so every job is a function of the sources and of what is stored, and can be
rerun after a stop with the same result.

* full build: compute every row and replace the whole table;
* refresh: compute the rows of the last three days and replace only those day
  partitions. Totals and balances of positions come from their stored state
  before these days, which is rolled forward by the days since;
* backfill: the same for a chosen range of days.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import packed
from lendlake.plans import ledger as L
from lendlake.plans import markets as M
from lendlake.plans import positions as P
from lendlake.plans import supply as S
from lendlake.schemas import MARKET_STATS_COLUMNS, OUTPUTS, POSITION_STATE, output_schema
from lendlake.session import checkpoint_dir, lasting_dir, prepare
from lendlake.sources.checks import clean_sources
from lendlake.sources.store import BUILT_FILE_BYTES, REFRESHED_FILE_BYTES, TableStore
from lendlake.sources.tables import Sources

DEPENDANTS = {
    "daily_market_info": ("daily_market_stats", "all_user_transactions", "daily_user_stats"),
    "daily_market_stats": (),
    "all_user_transactions": ("daily_user_stats",),
    "daily_user_stats": (),
}

_WAREHOUSE_KEY = "spark.lendlake.warehouse"


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Where the output tables of a data set are stored when no folder is given.

    ``spark.lendlake.warehouse`` if set, else a folder under the shared folder
    that ``spark.checkpoint.dir`` names, where the next night's session finds
    the tables again. Both hold a folder for each source folder.
    """
    root = spark.conf.get(_WAREHOUSE_KEY, None) or f"{lasting_dir(spark)}/lendlake-tables"
    slug = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.rstrip("/")).strip("_")
    return f"{root.rstrip('/')}/{slug}"


@dataclass
class Context:
    """Everything one run needs: the session, the sources, the store and the run date."""

    spark: SparkSession
    src: Sources
    store: TableStore
    run_date: dt.date
    scratch: list[str] = field(default_factory=list)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        run_date: dt.date | str | None = None,
        warehouse: str | None = None,
        clean: bool = False,
    ) -> "Context":
        prepare(spark)
        if run_date is None:
            run_date = C.DEFAULT_RUN_DATE
        if isinstance(run_date, str):
            run_date = dt.date.fromisoformat(run_date)
        store = TableStore(spark, warehouse or default_warehouse(spark, source_dir))
        src = Sources(spark, source_dir)
        return cls(spark, clean_sources(src) if clean else src, store, run_date)

    @cached_property
    def dim(self) -> DataFrame:
        return M.dimension(self.src)

    @property
    def refresh_window(self) -> tuple[dt.date, dt.date]:
        return self.run_date - dt.timedelta(days=C.REFRESH_LOOKBACK_DAYS), self.run_date

    def staging(self, name: str) -> str:
        return f"{checkpoint_dir(self.spark)}/lendlake-staging/{name}-{uuid.uuid4().hex}"

    def kept(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` read back from files, until the table that needs it is written.

        Spark then knows its size, and hands it to every task while it is small, instead of shuffling what it is joined to.
        """
        self.scratch.append(self.staging(name))
        df.write.parquet(self.scratch[-1])
        return self.spark.read.schema(df.schema).parquet(self.scratch[-1])

    def discard_kept(self) -> None:
        while self.scratch:
            self.store.discard(self.scratch.pop())

    def stored(self, name: str) -> DataFrame:
        cols, _ = OUTPUTS[name]
        return self.store.read(name).select(*cols)


def _in_window(col, window):
    if window is None:
        return F.lit(True)
    return col.between(F.lit(window[0]), F.lit(window[1]))


def _time_window(col: str, window):
    """Times whose UTC date lies in ``window``, as a range on the timestamp itself."""
    if window is None:
        return F.lit(True)
    start = dt.datetime.combine(window[0], dt.time())
    end = dt.datetime.combine(window[1] + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= F.lit(start).cast("timestamp")) & (F.col(col) < F.lit(end).cast("timestamp"))


def compute(ctx: Context, name: str, window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Rows of one output table, all days or the days in ``window``, from the stored upstream."""
    src, dim = ctx.src, ctx.dim
    if name == "daily_market_info":
        # Only the window's prices make rows; the states valid then come from all history.
        prices = src.price_feeds.where(_time_window("timestamp", window))
        return M.build_daily_market_info(src.override(price_feeds=prices), ctx.run_date)
    if name == "daily_market_stats":
        info = ctx.stored("daily_market_info")
        stats = S.market_stats_frame(info, src, dim).select(*MARKET_STATS_COLUMNS)
        return stats.where(_in_window(F.col("day"), window))
    if name == "all_user_transactions":
        info = ctx.stored("daily_market_info")
        # The window is a range on the raw event times, which reaches the
        # Parquet scans as a pushed filter (row groups outside it are skipped).
        events = src.protocol_events.where(_time_window("evt_block_time", window))
        logs = src.chain_logs.where(_time_window("block_time", window))
        transfers = src.token_transfers.where(_time_window("block_time", window))
        # Accounts and hashes are bytes from the start, so that every shuffle has them so.
        events = events.withColumns({c: packed(c) for c in ("account", "evt_tx_hash")})
        legacy = L.packed_texts(S.decode_legacy_logs(logs, dim)[0])
        actions = L.lending_actions(events, legacy, dim)
        legs = L.packed_texts(L.transfer_legs(transfers, dim))
        prices = src.price_feeds.where(_time_window("timestamp", window))
        states = src.account_states.withColumn("user", packed("user"))
        statuses = L.emode_on_days(states, L.active_days(L.lending_actions(events, legacy, dim, merge=False), legs))
        lookups = L.LedgerLookups(L.minute_prices(prices), ctx.kept(statuses, "emode-statuses"))
        info = info.where(_in_window(F.col("day"), window))
        return L.build_ledger(actions, legs, info, lookups, ctx.run_date)
    if name == "daily_user_stats":
        ledger, events, fees, opening = ctx.stored("all_user_transactions"), src.protocol_events, src.borrower_fees, None
        if window:
            opening = _opening_state(ctx, window[0])
            ledger = ledger.where(F.col("evt_block_date").between(F.lit(window[0]), F.lit(window[1])))
            events = events.where(_time_window("evt_block_time", window))
            fees = fees.where((F.col("day") <= F.lit(window[1])) & (F.col("next_update_day").isNull() | (F.col("next_update_day") > F.lit(window[0]))))
        return P.build_daily_user_stats(
            ledger,
            ctx.stored("daily_market_info"),
            dim,
            events,
            fees,
            src.membership_events,
            src.account_states,
            src.multisig_wallets,
            ctx.run_date,
            window_start=window[0] if window else None,
            window_end=window[1] if window else None,
            opening=opening,
        ).where(_in_window(F.col("day"), window))
    raise ValueError(f"unknown table {name}")


def _opening_state(ctx: Context, first: dt.date) -> DataFrame:
    """The state of all positions before ``first``: the latest one stored, with the days since.

    Borrows and repays that arrived late count from their own day on, however old. The result is
    stored for the next refresh, unless a later state is there.
    """
    known = ctx.store.state_days()
    as_of = max((d for d in known if d < first), default=None)
    day, ledger = F.col("evt_block_date"), ctx.stored("all_user_transactions").where("user is not null")
    events = ctx.src.protocol_events.where((day < F.lit(first)) & F.col("event_name").isin("Borrow", "RepayBorrow"))
    state = arrived = None
    if as_of:
        stored = ctx.store.read_state(as_of)
        arrived = stored.agg(F.max("arrived")).first()[0]
        state, ledger = stored.drop("arrived"), ledger.where(day > F.lit(as_of))
        since = F.col("evt_block_time") >= F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())).cast("timestamp")
        events = events.where(since | (F.col("ingested_at") >= F.lit(arrived)) if arrived else F.lit(True))
    latest = events.agg(F.max("ingested_at")).first()[0]
    arrived = max(filter(None, (arrived, latest)), default=None)
    rolled = P.rolled_state(state, P.user_daily_flows(ledger.where(day < F.lit(first))), events, ctx.dim)
    before = first - dt.timedelta(days=1)
    if any(d >= before for d in known):
        return rolled
    ctx.store.write_state(rolled.withColumn("arrived", F.lit(arrived).cast("timestamp")), before)
    return ctx.store.read_state(before) if before in ctx.store.state_days() else rolled


def _ensure_upstream(ctx: Context, name: str) -> None:
    needs = {
        "daily_market_stats": ("daily_market_info",),
        "all_user_transactions": ("daily_market_info",),
        "daily_user_stats": ("daily_market_info", "all_user_transactions"),
    }.get(name, ())
    for up in needs:
        if not ctx.store.exists(up):
            build_full(ctx, up)


def build_full(ctx: Context, name: str) -> DataFrame:
    """Full build of one table, replacing any stored copy; returns the stored table."""
    _ensure_upstream(ctx, name)
    if name == "all_user_transactions":
        ctx.store.forget_states(dt.date.min)
    # The user snapshot comes by day, as it is far too large to be shuffled.
    ctx.store.write_full(compute(ctx, name), name, in_place=name == "daily_user_stats")
    ctx.discard_kept()
    return ctx.stored(name)


def replace_window(ctx: Context, name: str, window: tuple[dt.date, dt.date]) -> list[dt.date]:
    """Recompute the days in ``window`` and replace those stored partitions; returns the days.

    The batch is staged in the shared checkpoint folder first, so it is
    computed once and the partition swap reads a materialized table.
    """
    _ensure_upstream(ctx, name)
    staging = ctx.staging(name)
    compute(ctx, name, window).write.parquet(staging)
    ctx.discard_kept()
    staged = ctx.spark.read.schema(output_schema(name)).parquet(staging)
    days = _days(name, staged)
    if name == "all_user_transactions":
        ctx.store.forget_states(window[0])
    ctx.store.replace_days(staged, name)
    ctx.store.discard(staging)
    return days


def _days(name: str, rows: DataFrame) -> list[dt.date]:
    """The days of some rows, at most one per calendar day."""
    _, day = OUTPUTS[name]
    return sorted(r[0] for r in rows.select(day).distinct().collect() if r[0] is not None)


def _stored_days(ctx: Context, name: str, days: list[dt.date]) -> DataFrame:
    """Stored rows of the given days; the filter is on the partition column."""
    _, day = OUTPUTS[name]
    return ctx.stored(name).where(F.col(day).isin(days) if days else F.lit(False))


def update(ctx: Context, name: str, window: tuple[dt.date, dt.date], full: bool = False) -> list[dt.date]:
    """Replace the window's days of a table, or build it in full when absent or asked to; returns the days."""
    if full or not ctx.store.exists(name):
        return _days(name, build_full(ctx, name))
    return replace_window(ctx, name, window)


def refresh(ctx: Context, name: str) -> DataFrame:
    """Daily refresh of one table: the last three days, or a full build when absent; returns the batch."""
    first, last = ctx.refresh_window
    return _stored_days(ctx, name, [d for d in update(ctx, name, (first, last)) if first <= d <= last])


def _report(ctx: Context, written: dict[str, list[dt.date]]) -> DataFrame:
    """Rows now stored for each table and day a job wrote."""
    rows = [
        (name, r["day"], r["n"])
        for name, days in written.items()
        for r in _stored_days(ctx, name, days).groupBy(F.col(OUTPUTS[name][1]).alias("day")).agg(F.count("*").alias("n")).collect()
    ]
    return ctx.spark.createDataFrame(sorted(rows), "table_name string, day date, row_count bigint")


def full_rebuild(
    spark: SparkSession, source_dir: str, run_date=None, warehouse: str | None = None, clean: bool = False
) -> DataFrame:
    """Build all four tables from scratch in dependency order; one report row per table.

    With ``clean``, this and the other jobs leave out raw rows that fail the source checks.
    """
    ctx = Context.open(spark, source_dir, run_date, warehouse, clean)
    rows = []
    for name in C.OUTPUT_TABLES:
        _, day = OUTPUTS[name]
        found = build_full(ctx, name).agg(F.count("*"), F.min(day), F.max(day)).first()
        rows.append((name, *found))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, first_day date, last_day date")


def nightly_refresh(
    spark: SparkSession, source_dir: str, run_date=None, warehouse: str | None = None, clean: bool = False
) -> DataFrame:
    """Refresh the last three days of all four tables in dependency order.

    A table that is not stored yet is built in full. Rewritten partitions are
    compacted; after a full build, which writes each day in few files, only
    those in very small pieces. Returns one row per table and day written, with the rows stored
    for that day afterwards.
    """
    ctx = Context.open(spark, source_dir, run_date, warehouse, clean)
    written = {}
    for name in C.OUTPUT_TABLES:
        small = REFRESHED_FILE_BYTES if ctx.store.exists(name) else BUILT_FILE_BYTES
        written[name] = update(ctx, name, ctx.refresh_window)
        ctx.store.compact(name, written[name], f"{checkpoint_dir(spark)}/lendlake-staging", small)
    return _report(ctx, written)


def backfill_days(
    spark: SparkSession,
    source_dir: str,
    first_day=None,
    last_day=None,
    run_date=None,
    warehouse: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Rebuild days ``first_day``..``last_day`` of all four tables from all history.

    For events that arrived after their refresh window. Defaults to the week
    before the refresh window of the run date. Days in the range that the
    rebuild no longer produces are emptied.
    """
    ctx = Context.open(spark, source_dir, run_date, warehouse, clean)
    last = dt.date.fromisoformat(last_day) if isinstance(last_day, str) else last_day
    first = dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day
    last = last or ctx.run_date - dt.timedelta(days=C.REFRESH_LOOKBACK_DAYS + 1)
    first = first or last - dt.timedelta(days=6)
    if not (first <= last <= ctx.run_date):
        raise ValueError("backfill needs first_day <= last_day <= run_date")
    written = {}
    for name in C.OUTPUT_TABLES:
        written[name] = [d for d in update(ctx, name, (first, last)) if first <= d <= last]
        stored = {r[0] for r in ctx.store.day_counts(name, first, last).select("day").collect()}
        ctx.store.clear_days(name, sorted(stored.difference(written[name])))
    return _report(ctx, written)


def manual_run(
    spark: SparkSession,
    source_dir: str,
    table: str = "daily_market_info",
    with_dependants: bool = False,
    full: bool = False,
    run_date=None,
    warehouse: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Build one table, or it and its dependants, fully or for the refresh window."""
    if table not in DEPENDANTS:
        raise ValueError(f"unknown table {table}")
    ctx = Context.open(spark, source_dir, run_date, warehouse, clean)
    chosen = {table, *(DEPENDANTS[table] if with_dependants else ())}
    return _report(
        ctx, {name: update(ctx, name, ctx.refresh_window, full) for name in C.OUTPUT_TABLES if name in chosen}
    )


def position_state_audit(spark: SparkSession, source_dir: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Compare the latest stored position state with one summed anew from the whole ledger.

    Refreshes roll the state forward night by night, so a mistake in it would stay. One row per
    market; any count but ``positions`` above 0 calls for a full build of the ledger, which drops
    the stored states. Borrows and repays that arrived after the state was stored are left out.
    Without a stored state, the one that the next refresh needs is stored first.
    """
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    _ensure_upstream(ctx, "daily_user_stats")
    if not ctx.store.state_days():
        _opening_state(ctx, ctx.refresh_window[0])
    as_of = max(ctx.store.state_days(), default=None)
    stored = ctx.store.read_state(as_of) if as_of else spark.createDataFrame([], POSITION_STATE)
    past = F.col("evt_block_date") <= F.lit(as_of or ctx.run_date)
    arrived = stored.agg(F.max("arrived")).first()[0]
    events = ctx.src.protocol_events.where(past & (F.col("ingested_at") <= F.lit(arrived) if arrived else F.lit(True)))
    flows = P.user_daily_flows(ctx.stored("all_user_transactions").where(past & F.col("user").isNotNull()))
    return P.state_differences(stored, P.rolled_state(None, flows, events, ctx.dim)).withColumn("as_of", F.lit(as_of).cast("date"))


# Entry points taking (spark, source folder) that build or refresh one table.

def daily_market_info(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Full build of daily_market_info; returns the stored table."""
    return build_full(Context.open(spark, source_dir, run_date, warehouse), "daily_market_info")


def daily_market_stats(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Full build of daily_market_stats from the stored daily_market_info."""
    return build_full(Context.open(spark, source_dir, run_date, warehouse), "daily_market_stats")


def all_user_transactions(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Full build of the priced ledger from the stored daily_market_info."""
    return build_full(Context.open(spark, source_dir, run_date, warehouse), "all_user_transactions")


def daily_user_stats(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Full build of daily_user_stats from the stored ledger and daily_market_info."""
    return build_full(Context.open(spark, source_dir, run_date, warehouse), "daily_user_stats")


def daily_market_info_refresh(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Refresh of the last three days of daily_market_info; returns the batch."""
    return refresh(Context.open(spark, source_dir, run_date, warehouse), "daily_market_info")


def daily_market_stats_refresh(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Refresh of the last three days of daily_market_stats; returns the batch."""
    return refresh(Context.open(spark, source_dir, run_date, warehouse), "daily_market_stats")


def all_user_transactions_refresh(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Refresh of the last three days of the ledger; returns the batch."""
    return refresh(Context.open(spark, source_dir, run_date, warehouse), "all_user_transactions")


def daily_user_stats_refresh(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Refresh of the last three days of daily_user_stats; returns the batch."""
    return refresh(Context.open(spark, source_dir, run_date, warehouse), "daily_user_stats")

"""Entry points for the intermediate stages, each taking (spark, source folder).

Each stage is also a building block of the output tables; running it alone
shows its result for inspection, reconciliation or a downstream consumer.
Stages that read the ledger use the stored all_user_transactions table (built
when absent), as the daily snapshot does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import packed, unpacked
from lendlake.jobs import Context, build_full
from lendlake.plans import ledger as L
from lendlake.plans import markets as M
from lendlake.plans import positions as P
from lendlake.plans import supply as S
from lendlake.plans.restatements import arrivals, restatements
from lendlake.session import checkpoint_dir
from lendlake.sources.checks import CHECKED, row_checks


def _ctx(spark, source_dir, run_date=None, warehouse=None) -> Context:
    return Context.open(spark, source_dir, run_date, warehouse)


def stored_or_built(ctx: Context, name: str) -> DataFrame:
    """A stored output table, built in full first when it is not stored yet."""
    return ctx.stored(name) if ctx.store.exists(name) else build_full(ctx, name)


def market_dimension(spark: SparkSession, source_dir: str, run_date=None, warehouse=None) -> DataFrame:
    """Listed lending markets with normalized pool names."""
    return M.market_dimension(_ctx(spark, source_dir, run_date, warehouse).src.markets)


def exchange_rate_history(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily mean exchange rate per market, valid until the next day with calls."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return M.exchange_rate_history(ctx.src.rate_calls, ctx.dim)


def reserve_factor_history(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily reserve factor per market, valid until the next change day."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return M.reserve_factor_history(ctx.src.param_events, ctx.dim)


def comptroller_history(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Comptroller of each market over time, latest assignment per decoded source."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return M.comptroller_history(ctx.src.param_events, ctx.dim)


def liquidation_incentive_history(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Liquidation incentive per comptroller, per market or pool-wide, over time."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return M.liquidation_incentive_history(ctx.src.param_events)


def seize_share_history(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Protocol seize share per market over time (the day's highest value)."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return M.seize_share_history(ctx.src.param_events, ctx.dim)


def daily_prices(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """One USD price per market and day from the feeds by priority."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return M.daily_prices(ctx.dim, ctx.src.price_feeds, ctx.run_date)


def price_coverage(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Which price source priced each market on each day, exposing unpriced days."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return M.price_coverage(ctx.dim, ctx.src.price_feeds, ctx.run_date)


def decode_legacy_logs(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Early bnb Core mints and redeems recovered from raw logs.

    Logs with payloads too short to decode are written to the quarantine
    folder of the store instead.
    """
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    decoded, quarantine = S.decode_legacy_logs(ctx.src.chain_logs, ctx.dim)
    quarantine.write.mode("overwrite").parquet(f"{ctx.store.root}/quarantine/legacy_logs")
    return decoded


def _legacy(ctx: Context) -> DataFrame:
    return S.decode_legacy_logs(ctx.src.chain_logs, ctx.dim)[0]


def market_supply(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Outstanding vTokens of each market after every day with movements."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return S.market_supply(S.supply_movements(ctx.src.protocol_events, _legacy(ctx), ctx.dim))


def market_borrows(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Mean total borrows per market and accrual day, carried to the next one."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return S.market_borrows(ctx.src.protocol_events, ctx.dim)


def market_interest(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Interest accrued per market and day, in underlying tokens."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return S.market_interest(ctx.src.protocol_events, ctx.dim)


def market_liquidations(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily liquidation volume, protocol fee and count per market."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return S.market_liquidations(ctx.src.liquidations)


def _stats(ctx: Context) -> DataFrame:
    info = M.build_daily_market_info(ctx.src, ctx.run_date)
    return S.market_stats_frame(info, ctx.src, ctx.dim)


def market_valuation(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Supply, borrows and liquidity per market and priced day, in tokens and USD."""
    return S.market_valuation(_stats(_ctx(spark, source_dir, run_date, warehouse)))


def protocol_revenue(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily and cumulative reserve and liquidation revenue per market."""
    return S.protocol_revenue(_stats(_ctx(spark, source_dir, run_date, warehouse)))


def supply_reconciliation(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Market vToken supply from events against holder balances from transfers."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    legs = L.transfer_legs(ctx.src.token_transfers, ctx.dim)
    return S.supply_reconciliation(ctx.src.protocol_events, _legacy(ctx), ctx.dim, legs)


def lending_actions(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Supply, redeem, borrow and repay actions from decoded events and raw logs."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return L.lending_actions(ctx.src.protocol_events, _legacy(ctx), ctx.dim).select(*L.ACTION_COLUMNS)


def transfer_legs(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Incoming and outgoing vToken transfer legs per account."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return L.transfer_legs(ctx.src.token_transfers, ctx.dim).select(*L.LEG_COLUMNS)


def market_token_transfers(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Transfers of listed vTokens, written partitioned by block_date; returns the stored rows."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    rows = L.market_token_transfers(ctx.src.token_transfers, ctx.dim)
    path = f"{ctx.store.root}/market_token_transfers"
    rows.hint("rebalance", "block_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("block_date").parquet(path)
    cols = ctx.src.token_transfers.columns
    return spark.read.parquet(path).select(*cols)


def _ledger(ctx: Context) -> DataFrame:
    return stored_or_built(ctx, "all_user_transactions")


def position_spine(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Every position and day from its first ledger day to the run date."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return P.position_spine(_ledger(ctx), ctx.run_date)


def user_daily_flows(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Per position and day: amounts by action, net flows and lending transactions."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    flows = P.user_daily_flows(_ledger(ctx).withColumn("user", packed("user"))).drop("priced")
    return flows.withColumn("user", unpacked("user"))


def user_supply_balances(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Running lifetime totals and vToken balance per position, with intervals."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return P.user_supply_balances(P.user_daily_flows(_ledger(ctx)))


def user_borrow_balances(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Closing reported debt per position on each borrow or repay day."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return P.user_borrow_balances(ctx.src.protocol_events, ctx.dim)


def membership_status(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Premium membership per account and day from grant and revoke events."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return P.membership_status(ctx.src.membership_events)


def _any_day_states(ctx: Context, **inputs) -> DataFrame:
    ledger = _ledger(ctx)
    return P.position_states(
        P.user_daily_flows(ledger), run_date=ctx.run_date, start="any", positions=P.position_starts(ledger, "any"), **inputs)


def user_fees(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily and cumulative borrower fees for every position day."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return P.user_fees(_any_day_states(ctx, fees=ctx.src.borrower_fees))


def user_segments(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Staker and multisig-wallet flags for every position day."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return P.user_segments(
        _any_day_states(
            ctx,
            stakers=P.staker_changes(ctx.src.account_states),
            wallets=ctx.src.multisig_wallets,
        )
    )


def emode_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """E-mode flag and group for every position day."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    return P.emode_daily(_any_day_states(ctx, emode=P.emode_changes(ctx.src.account_states)))


# Source checks -----------------------------------------------------------------

def validate_sources(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Count rows of the raw event tables failing basic checks; quarantine the bad ones.

    Checks: malformed addresses, malformed transaction hashes, a date column
    that is not the UTC date of its time column, exact repeats (every copy after
    the first) and, for market-level tables, events of contracts that are not
    listed markets. Rows failing the first three checks are written to the
    store's quarantine folder with table and check; the jobs leave them out when
    run with ``clean=True``.

    Repeats are found by a 128-bit digest of the whole row, so rows are never
    shuffled in full.
    """
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    markets = ctx.src.markets.select(
        F.col("blockchain").alias("__chain"), F.col("vtoken_contract_address").alias("__addr")
    ).distinct()
    counts = []
    for table, (_, _, _, market_check) in CHECKED.items():
        df = ctx.src.table(table)
        checks = row_checks(table)
        bad = df.select("*", F.explode(F.array_compact(F.array(
            *[F.when(condition, F.lit(name)) for name, condition in checks.items()]
        ))).alias("check_name")).withColumn("table_name", F.lit(table))
        bad.write.mode("overwrite").parquet(f"{ctx.store.root}/quarantine/{table}")
        columns = [F.col(f"`{c}`") for c in df.columns]
        digest = F.struct(F.xxhash64(*columns), F.hash(*columns), F.hash(*reversed(columns)))
        rows = df.select(digest.alias("row"), *[F.coalesce(v, F.lit(False)).cast("long").alias(k) for k, v in checks.items()],
                         *([F.col("chain"), F.col("contract_address")] if market_check else []),
                         (F.col("event_name") != "NewLiquidationIncentive" if table == "param_events" else F.lit(True)).alias("listed"))
        names = [*checks, "repeat"]
        if market_check:
            known = (F.col("chain") == F.col("__chain")) & (F.col("contract_address") == F.col("__addr"))
            rows = rows.join(markets, known, "left").withColumn(
                "unknown_market", (F.coalesce("listed", F.lit(False)) & F.col("__addr").isNull()).cast("long"))
            names.append("unknown_market")
        sums = [F.sum(c).alias(c) for c in names if c != "repeat"]
        once = rows.groupBy("row").agg((F.count("*") - 1).alias("repeat"), *sums)
        total = once.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
        counts.append(total.select(F.lit(table).alias("table_name"), F.explode(F.create_map(
            *[x for c in names for x in (F.lit(c), F.col(c))])).alias("check_name", "failed_rows")))
    return reduce(DataFrame.unionByName, counts)


def late_arrivals_audit(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Event days with rows that arrived after the last daily run covering the day.

    The last run covering day d starts at d + 2 days, 03:00 UTC; a row
    ingested at or after that instant was missed and its day needs a backfill.
    """
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    parts = []
    for table, day in (("protocol_events", "evt_block_date"), ("token_transfers", "block_date"), ("chain_logs", "block_date")):
        df = ctx.src.table(table)
        cutoff = F.to_timestamp(F.date_add(F.col(day), C.LAST_RUN_OFFSET_DAYS)) + F.expr(
            f"INTERVAL {C.LAST_RUN_HOUR_UTC} HOURS"
        )
        late = F.col("ingested_at") >= cutoff
        parts.append(
            df.groupBy(F.col(day).alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(late.cast("long")).alias("late_rows"))
            .select(
                F.lit(table).alias("table_name"),
                "day",
                "row_count",
                F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
                (F.coalesce("late_rows", F.lit(0)) > 0).alias("needs_backfill"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def market_restatements(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Supply, borrows and interest as first published and as known now, where late events changed a market's day."""
    ctx = _ctx(spark, source_dir, run_date, warehouse)
    checkpoint_dir(spark)
    legacy, _ = S.decode_legacy_logs(ctx.src.chain_logs, ctx.dim, keep=("ingested_at",))
    # Saved once, as five lookups read it.
    return restatements(arrivals(ctx.src.protocol_events, legacy, ctx.dim).checkpoint(), ctx.run_date)

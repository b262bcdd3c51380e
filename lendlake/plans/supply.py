"""Market supply, borrows, interest, liquidations, valuation, revenue and daily_market_stats.

Raw events are reduced to one row per market and day with aggregates that Spark
combines map-side (one market holds a large share of all events, so no step
sorts raw events by market). Running totals then run over market-days only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import in_pairs, scale_units, utc_day
from lendlake.functions.words import word, word_to_address, word_to_decimal, word_to_double
from lendlake.operators.temporal import Lookup, asof_lookup, validity_intervals
from lendlake.plans.markets import MARKET_KEYS, of_markets
from lendlake.sources.tables import Sources

LEGACY_COLUMNS = (
    "action", "chain", "evt_block_time", "evt_block_number", "tx_hash", "evt_index",
    "vtoken_address", "user", "amount", "amount_vtoken", "amount_double", "amount_vtoken_double",
)

# Raw amounts below this are summed as exact integers of 38 digits, with room for many of them.
EXACT_BELOW = 1e28


def _legacy_candidates(chain_logs: DataFrame, dim: DataFrame) -> DataFrame:
    legacy = dim.where(
        (F.col("blockchain") == C.LEGACY_CHAIN)
        & (F.col("pool") == F.lower(F.lit(C.LEGACY_POOL)))
        & ~F.col("vtoken").isin(*C.LEGACY_EXCLUDED_VTOKENS)
    ).select(
        F.col("vtoken_address").alias("__addr"), utc_day("deployment_date").alias("__deploy_day")
    )
    logs = chain_logs.where(
        F.col("topic0").isin(C.MINT_TOPIC, C.REDEEM_TOPIC)
        & (F.col("block_date") < F.lit(C.LEGACY_CUTOVER_DATE))
    )
    return logs.join(legacy, F.col("contract_address") == F.col("__addr")).where(
        F.col("block_date") >= F.col("__deploy_day")
    )


def decode_legacy_logs(chain_logs: DataFrame, dim: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Mints and redeems of early bnb Core markets recovered from raw logs.

    Returns (decoded rows, quarantined logs). A payload holds three big-endian
    32-byte words: the user (low 20 bytes), the underlying amount and the vToken
    amount; bytes after the third word are ignored. Payloads shorter than three
    words, or missing, cannot be decoded and are quarantined with a reason. Decoded
    rows also have the log's columns named in ``keep``.
    """
    cand = _legacy_candidates(chain_logs, dim)
    short = F.coalesce(F.length("data") < C.LOG_MIN_PAYLOAD_BYTES, F.lit(True))
    quarantine = cand.where(short).select(
        *[c for c in chain_logs.columns], F.lit("short_payload").alias("reason")
    )
    ok = cand.where(~short)
    amount_w = word(F.col("data"), 1)
    vtokens_w = word(F.col("data"), 2)
    decoded = ok.select(
        F.when(F.col("topic0") == C.MINT_TOPIC, F.lit("supply")).otherwise(F.lit("redeem")).alias("action"),
        F.lit(C.LEGACY_CHAIN).alias("chain"),
        F.col("block_time").alias("evt_block_time"),
        F.col("block_number").alias("evt_block_number"),
        "tx_hash",
        "evt_index",
        F.col("contract_address").alias("vtoken_address"),
        word_to_address(word(F.col("data"), 0)).alias("user"),
        word_to_decimal(amount_w).alias("amount"),
        word_to_decimal(vtokens_w).alias("amount_vtoken"),
        word_to_double(amount_w).alias("amount_double"),
        word_to_double(vtokens_w).alias("amount_vtoken_double"),
        *keep,
    )
    return decoded, quarantine


def _log_movements(legacy: DataFrame) -> DataFrame:
    """Net vToken movement per market and day from recovered logs, in raw units."""
    amount = F.col("amount_vtoken_double")
    return legacy.groupBy(
        F.col("chain").alias("blockchain"), "vtoken_address", utc_day("evt_block_time").alias("day")
    ).agg(F.sum(F.when(F.col("action") == "redeem", -amount).otherwise(amount)).alias("net"))


def supply_movements(protocol_events: DataFrame, legacy: DataFrame, dim: DataFrame) -> DataFrame:
    """Net vToken movement per market and day: mints add, redeems subtract.

    Every decoded row counts (repeats and zero amounts included), plus every
    recovered log. Decoded amounts are summed exactly as decimals before the
    conversion to double.
    """
    ev = of_markets(
        protocol_events.where(F.col("event_name").isin("Mint", "MintBehalf", "Redeem")), dim
    )
    signed = F.when(F.col("event_name") == "Redeem", -F.col("vtokens")).otherwise(F.col("vtokens"))
    decoded = ev.groupBy(
        F.col("chain").alias("blockchain"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("evt_block_date").alias("day"),
    ).agg(F.sum(signed.cast("decimal(38,0)")).cast("double").alias("net"))
    return decoded.unionByName(_log_movements(legacy)).groupBy(*MARKET_KEYS, "day").agg(F.sum("net").alias("net"))


def market_supply(movements: DataFrame, intervals: bool = True) -> DataFrame:
    """Outstanding vTokens of each market after every day with movements."""
    w = Window.partitionBy(*MARKET_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = movements.select(
        *MARKET_KEYS,
        "day",
        F.sum(F.col("net") / F.lit(float(10**C.VTOKEN_DECIMALS))).over(w).alias("vtoken_supply"),
    )
    return validity_intervals(running, MARKET_KEYS) if intervals else running


def daily_accruals(protocol_events: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean total borrows and interest of each market per day with accruals, in underlying tokens."""
    ev = of_markets(
        protocol_events.where(F.col("event_name") == "AccrueInterest"), dim, cols=["underlying_token_decimals"]
    )
    daily = ev.groupBy(
        F.col("chain").alias("blockchain"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("evt_block_date").alias("day"),
        "underlying_token_decimals",
    ).agg(
        F.avg(F.col("total_borrows").cast("double")).alias("borrows"),
        F.sum(F.col("amount").cast("double")).alias("interest"),
    )
    return daily.select(
        *MARKET_KEYS, "day", scale_units("borrows", "underlying_token_decimals").alias("token_borrows"),
        scale_units("interest", "underlying_token_decimals").alias("interest_tokens"))


def market_borrows(protocol_events: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean total borrows of each market per accrual day, with intervals."""
    return validity_intervals(daily_accruals(protocol_events, dim).drop("interest_tokens"), MARKET_KEYS)


def market_interest(protocol_events: DataFrame, dim: DataFrame) -> DataFrame:
    """Interest accrued by each market per day, in underlying tokens."""
    return daily_accruals(protocol_events, dim).drop("token_borrows")


def market_states(protocol_events: DataFrame, legacy: DataFrame, dim: DataFrame) -> DataFrame:
    """Supply, borrows and interest of each market after every day with events.

    Mints, redeems and accruals are summed together, in one pass over the
    events. ``interest_tokens`` is the day's own; the rest holds until the next row.
    """
    name = F.col("event_name")
    ev = of_markets(
        protocol_events.where(name.isin("Mint", "MintBehalf", "Redeem", "AccrueInterest")), dim, cols=["underlying_token_decimals"])
    accrues = name == "AccrueInterest"
    signed = F.when(name == "Redeem", -F.col("vtokens")).when(~accrues, F.col("vtokens")).cast("decimal(38,0)")
    decoded = ev.groupBy(
        F.col("chain").alias("blockchain"), F.col("contract_address").alias("vtoken_address"), F.col("evt_block_date").alias("day"),
        "underlying_token_decimals",
    ).agg(
        F.sum(signed).cast("double").alias("net"), F.max(~accrues).alias("moved"), F.max(accrues).alias("accrued"),
        F.avg(F.when(accrues, F.col("total_borrows").cast("double"))).alias("borrows"),
        F.sum(F.when(accrues, F.col("amount").cast("double"))).alias("interest"),
    )
    accrual = F.struct(*[scale_units(c, "underlying_token_decimals").alias(c) for c in ("borrows", "interest")])
    logs = _log_movements(legacy).withColumn("moved", F.lit(True))
    daily = decoded.select(*MARKET_KEYS, "day", "net", "moved", F.when(F.col("accrued"), accrual).alias("accrual")).unionByName(
        logs, allowMissingColumns=True
    ).groupBy(*MARKET_KEYS, "day").agg(
        F.sum("net").alias("net"), F.max("moved").alias("moved"), F.first("accrual", ignorenulls=True).alias("accrual"))
    w = Window.partitionBy(*MARKET_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *MARKET_KEYS, "day", F.max("moved").over(w).alias("has_supply"),
        F.sum(F.col("net") / F.lit(float(10**C.VTOKEN_DECIMALS))).over(w).alias("vtoken_supply"),
        F.last("accrual", ignorenulls=True).over(w)["borrows"].alias("token_borrows"), F.col("accrual.interest").alias("interest_tokens"))


def market_liquidations(liquidations: DataFrame) -> DataFrame:
    """Daily liquidation volume, protocol fee and count per market."""
    return liquidations.groupBy(
        "chain", "vtoken_address", F.col("evt_block_date").alias("day")
    ).agg(
        F.sum("repay_amount_usd").alias("repay_amount_usd"),
        F.sum("liquidation_protocol_fee_usd").alias("liquidation_protocol_fee"),
        F.count(F.lit(1)).alias("liquidations"),
    )


def market_day_states(info: DataFrame, src: Sources, dim: DataFrame) -> DataFrame:
    """Market-day rows of daily_market_info from the first supply movement on, with supply, borrows and interest."""
    legacy, _ = decode_legacy_logs(src.chain_logs, dim)
    states = market_states(src.protocol_events, legacy, dim).withColumn("state_day", F.col("day"))
    found = ["has_supply", "vtoken_supply", "token_borrows", "interest_tokens", "state_day"]
    rows = asof_lookup(info, list(MARKET_KEYS), "day", [Lookup(states, "day", found)]).where("has_supply")
    return rows.withColumn("interest_tokens", F.when(F.col("state_day") == F.col("day"), F.col("interest_tokens"))).drop("has_supply", "state_day")


def market_stats_frame(
    info: DataFrame, src: Sources, dim: DataFrame, totals_from: dt.date | None = None
) -> DataFrame:
    """The rows of :func:`market_day_states`, valued.

    Adds the day's liquidation fee, and running revenue totals from the market's
    first row. With ``totals_from`` the running totals instead restart on that
    day and count only days from then on, which reproduces tables built by jobs
    that summed within their refresh window.
    """
    fees = market_liquidations(src.liquidations).select(
        F.col("chain").alias("blockchain"), "vtoken_address", "day", "liquidation_protocol_fee")
    rows = market_day_states(info, src, dim).join(fees, [*MARKET_KEYS, "day"], "left")
    token_supply = F.col("vtoken_supply") * F.col("exchange_rate")
    excluded = in_pairs(F.col("blockchain"), F.col("vtoken_address"), C.ZERO_REVENUE_MARKETS)
    reserve = F.when(
        excluded, F.lit(0.0)
    ).otherwise(F.coalesce(F.col("interest_tokens") * F.col("price") * F.col("reserve_factor"), F.lit(0.0)))
    w = Window.partitionBy(*MARKET_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.select(
        "blockchain", "day", "vtoken", "vtoken_address", "underlying_token", "underlying_token_address", "pool",
        token_supply.alias("token_supply"),
        (token_supply * F.col("price")).alias("usd_supply"),
        F.col("token_borrows"),
        (F.col("token_borrows") * F.col("price")).alias("usd_borrows"),
        reserve.alias("reserve_revenue"),
        F.coalesce(F.col("liquidation_protocol_fee"), F.lit(0.0)).alias("liquidation_revenue"),
        (token_supply - F.col("token_borrows")).alias("token_liquidity"),
        (token_supply * F.col("price") - F.col("token_borrows") * F.col("price")).alias("usd_liquidity"),
    )
    if totals_from is not None:
        out = out.where(F.col("day") >= F.lit(totals_from))
    return out.withColumn("reserve_revenue_acum", F.sum("reserve_revenue").over(w)).withColumn(
        "liquidation_revenue_acum", F.sum("liquidation_revenue").over(w)
    )


def market_valuation(stats: DataFrame) -> DataFrame:
    """Supply, borrows and liquidity of each market per priced day, in tokens and USD."""
    return stats.select(
        *MARKET_KEYS, "day", "token_supply", "usd_supply", "token_borrows", "usd_borrows",
        "token_liquidity", "usd_liquidity",
    )


def protocol_revenue(stats: DataFrame) -> DataFrame:
    """Daily and cumulative reserve and liquidation revenue per market."""
    return stats.select(
        *MARKET_KEYS, "day", "reserve_revenue", "liquidation_revenue", "reserve_revenue_acum",
        "liquidation_revenue_acum",
    )


def supply_reconciliation(
    protocol_events: DataFrame, legacy: DataFrame, dim: DataFrame, legs: DataFrame
) -> DataFrame:
    """Market vToken supply from events against the sum of holder balances from transfers.

    Both sides are accumulated exactly in raw vToken units (integers, 8
    decimals), so books that agree give a difference of exactly zero rather
    than rounding noise; values are converted to vTokens once at the end. Log
    amounts too large for exact sums are added as doubles. Holder balances are
    running sums of each market's daily net transfer flow, looked up as of each
    supply day.
    """
    raw = "decimal(38,0)"
    scale = float(10**C.VTOKEN_DECIMALS)
    ev = of_markets(protocol_events.where(F.col("event_name").isin("Mint", "MintBehalf", "Redeem")), dim)
    signed = F.when(F.col("event_name") == "Redeem", -F.col("vtokens")).otherwise(F.col("vtokens"))
    decoded = ev.groupBy(
        F.col("chain").alias("blockchain"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("evt_block_date").alias("day"),
    ).agg(F.sum(signed.cast(raw)).alias("net"))
    amount = F.when(F.col("action") == "redeem", -F.col("amount_vtoken_double")).otherwise(F.col("amount_vtoken_double"))
    small = F.abs(amount) < EXACT_BELOW
    logs = legacy.groupBy(
        F.col("chain").alias("blockchain"), "vtoken_address", utc_day("evt_block_time").alias("day")
    ).agg(F.sum(F.when(small, amount).cast(raw)).alias("net"), F.sum(F.when(~small, amount)).alias("large"))
    w = Window.partitionBy(*MARKET_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    market = (
        decoded.unionByName(logs, allowMissingColumns=True)
        .groupBy(*MARKET_KEYS, "day")
        .agg(F.sum("net").alias("net"), F.sum("large").alias("large"))
        .select(*MARKET_KEYS, "day", F.coalesce(F.sum("net").over(w), F.lit(0).cast(raw)).alias("market_raw"),
                F.coalesce(F.sum("large").over(w), F.lit(0.0)).alias("large"))
    )
    units = F.round(F.col("amount_vtoken") * F.lit(scale)).cast(raw)
    flow = F.when(F.col("action") == "transfer in", units).otherwise(-units)
    daily = legs.groupBy(
        F.col("chain").alias("blockchain"), "vtoken_address", utc_day("evt_block_time").alias("day")
    ).agg(F.sum(flow).alias("net"))
    holders = daily.select(*MARKET_KEYS, "day", F.sum("net").over(w).alias("holder_raw"))
    rows = asof_lookup(market, list(MARKET_KEYS), "day", [Lookup(holders, "day", ["holder_raw"])])
    holder = F.coalesce("holder_raw", F.lit(0).cast(raw))

    def vtokens(c):
        return c.cast("double") / F.lit(scale)

    return rows.select(
        *MARKET_KEYS,
        "day",
        vtokens(F.col("market_raw").cast("double") + F.col("large")).alias("market_vtokens"),
        vtokens(holder).alias("holder_vtokens"),
        vtokens((F.col("market_raw") - holder).cast("double") + F.col("large")).alias("difference"),
    )

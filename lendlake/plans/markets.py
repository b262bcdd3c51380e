"""Market dimension, market parameter histories, daily prices and daily_market_info.

All inputs here are per market: rate calls, parameter changes and price rows.
Every history is first reduced to one row per market and day (an aggregate that
Spark combines map-side), so the window that turns days into intervals sorts at
most one row per market and calendar day, however many raw rows there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import scale_units, utc_day
from lendlake.operators.temporal import Lookup, asof_lookup, date_spine, validity_intervals
from lendlake.sources.tables import Sources

MARKET_KEYS = ("blockchain", "vtoken_address")


def market_dimension(markets: DataFrame) -> DataFrame:
    """Listed lending markets with normalized pool names.

    Drops rows without a vToken name and the stablecoin entry that is not a
    market. Pool names are lowercased; a market listed without a pool on a chain
    whose markets all belong to the core pool gets "core".
    """
    pool = F.when(
        F.col("pool").isNull() & F.col("blockchain").isin(*C.DEFAULT_POOL_CHAINS),
        F.lit(C.DEFAULT_POOL_NAME),
    ).otherwise(F.lower("pool"))
    return markets.where(
        F.col("vtoken").isNotNull() & ~F.col("vtoken").isin(*C.NON_MARKET_VTOKENS)
    ).select(
        "blockchain",
        pool.alias("pool"),
        "vtoken",
        F.col("vtoken_contract_address").alias("vtoken_address"),
        "vtoken_decimals",
        F.col("symbol").alias("underlying_token"),
        "underlying_token_address",
        F.col("decimals").alias("underlying_token_decimals"),
        "deployment_date",
    )


def dimension(src: Sources) -> DataFrame:
    """The market dimension; Spark knows the size of its file and broadcasts it while it is small."""
    return market_dimension(src.markets)


def of_markets(df: DataFrame, dim: DataFrame, chain: str = "chain", address: str = "contract_address", cols=()) -> DataFrame:
    """Keep rows of listed markets, adding dimension columns ``cols``.

    An inner equi-join on chain and market address against the (broadcast)
    dimension; with no extra columns it acts as a semi-join.
    """
    d = dim.select(
        F.col("blockchain").alias("__chain"), F.col("vtoken_address").alias("__addr"), *cols
    )
    joined = df.join(d, (F.col(chain) == F.col("__chain")) & (F.col(address) == F.col("__addr")))
    return joined.drop("__chain", "__addr")


def exchange_rate_history(rate_calls: DataFrame, dim: DataFrame, intervals: bool = True) -> DataFrame:
    """Daily mean exchange rate of each market from successful calls, with intervals.

    Without ``intervals`` the daily rows are returned alone: an as-of lookup
    of the latest day at or before a date needs no end column.
    """
    calls = rate_calls.where(F.col("call_success") & F.col("output_0").isNotNull())
    calls = of_markets(calls, dim, cols=["underlying_token_decimals"])
    daily = calls.groupBy(
        F.col("chain").alias("blockchain"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("call_block_date").alias("day"),
        "underlying_token_decimals",
    ).agg(F.avg(F.col("output_0").cast("double")).alias("raw_rate"))
    daily = daily.select(
        *MARKET_KEYS,
        "day",
        scale_units(
            "raw_rate", F.col("underlying_token_decimals") + F.lit(C.EXCHANGE_RATE_EXTRA_DECIMALS)
        ).alias("exchange_rate"),
    )
    return validity_intervals(daily, MARKET_KEYS) if intervals else daily


def _market_param_events(param_events: DataFrame, dim: DataFrame, event: str) -> DataFrame:
    rows = param_events.where(F.col("event_name") == event)
    return of_markets(rows, dim).withColumnRenamed("chain", "blockchain").withColumnRenamed(
        "contract_address", "vtoken_address"
    )


def reserve_factor_history(param_events: DataFrame, dim: DataFrame, intervals: bool = True) -> DataFrame:
    """Daily mean reserve factor per market (several changes in a day average)."""
    rows = _market_param_events(param_events, dim, "NewReserveFactor")
    daily = rows.groupBy(*MARKET_KEYS, F.col("evt_block_date").alias("day")).agg(
        F.avg(scale_units("new_mantissa", C.MANTISSA_DECIMALS)).alias("reserve_factor")
    )
    return validity_intervals(daily, MARKET_KEYS) if intervals else daily


def seize_share_history(param_events: DataFrame, dim: DataFrame, intervals: bool = True) -> DataFrame:
    """Daily highest protocol seize share per market.

    The highest value of the day skips a reset to zero made in the same
    transaction as the real setting.
    """
    rows = _market_param_events(param_events, dim, "NewProtocolSeizeShare")
    daily = rows.groupBy(*MARKET_KEYS, F.col("evt_block_date").alias("day")).agg(
        F.max(scale_units("new_mantissa", C.MANTISSA_DECIMALS)).alias("seize_share")
    )
    return validity_intervals(daily, MARKET_KEYS) if intervals else daily


def comptroller_history(param_events: DataFrame, dim: DataFrame, intervals: bool = True) -> DataFrame:
    """Comptroller of each market over time, from the latest assignment per source.

    Within each chain, market and decoded source only the newest assignment is
    kept. A kept row is valid until the next later day among the market's kept
    rows of all sources.
    """
    rows = _market_param_events(param_events, dim, "NewComptroller")
    kept = rows.groupBy(*MARKET_KEYS, "source").agg(
        F.max_by(
            F.struct(F.col("evt_block_date").alias("day"), F.col("new_address").alias("comptroller")),
            F.struct("evt_block_time", "evt_index"),
        ).alias("k")
    ).select(*MARKET_KEYS, "source", "k.day", "k.comptroller")
    if not intervals:
        return kept
    epoch_day = F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))
    later = (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy(epoch_day)
        .rangeBetween(1, Window.unboundedFollowing)
    )
    return kept.withColumn("next_update_day", F.min("day").over(later))


def liquidation_incentive_history(param_events: DataFrame) -> DataFrame:
    """Liquidation incentive per comptroller, set per market or pool-wide.

    The bnb Core comptroller sets it per market (the default group only; e-mode
    groups are dropped); the pool source and the multichain source outside bnb
    set it for the whole pool. A market row lasts until that market's next row;
    a pool-wide row lasts until the comptroller's next row of either scope, with
    pool-wide rows ordered first on the same day.
    """
    ev = param_events.where(F.col("event_name") == "NewLiquidationIncentive")
    src = F.col("source")
    market_scope = (src == C.INCENTIVE_MARKET_SOURCE) & (
        F.col("pool_id").isNull() | (F.col("pool_id") == C.INCENTIVE_DEFAULT_POOL_ID)
    )
    pool_scope = (src == C.INCENTIVE_POOL_SOURCE) | (
        (src == C.INCENTIVE_MULTICHAIN_SOURCE)
        & ~F.col("chain").isin(*C.INCENTIVE_MULTICHAIN_EXCLUDED_CHAINS)
    )
    kept = ev.where(market_scope | pool_scope).select(
        "chain",
        F.col("contract_address").alias("comptroller"),
        F.when(market_scope, F.col("vtoken")).alias("vtoken_address"),
        F.col("evt_block_date").alias("day"),
        scale_units("new_mantissa", C.MANTISSA_DECIMALS).alias("mantissa"),
    )
    daily = kept.groupBy("chain", "comptroller", "vtoken_address", "day").agg(
        F.avg("mantissa").alias("liquidation_mantissa")
    )
    is_market = F.col("vtoken_address").isNotNull()
    by_market = Window.partitionBy("chain", "comptroller", "vtoken_address").orderBy("day")
    by_comptroller = Window.partitionBy("chain", "comptroller").orderBy(
        "day", is_market.cast("int"), "vtoken_address"
    )
    return daily.withColumn(
        "next_update_day",
        F.when(is_market, F.lead("day").over(by_market)).otherwise(F.lead("day").over(by_comptroller)),
    )


def _feed_days(prices: DataFrame, feed: str) -> DataFrame:
    """Rows of one price feed stamped at midnight, with their day."""
    return prices.where(
        (F.col("feed") == feed) & (F.date_trunc("day", F.col("timestamp")) == F.col("timestamp"))
    ).withColumn("day", utc_day("timestamp"))


def price_candidates(dim: DataFrame, prices: DataFrame, run_date: dt.date) -> DataFrame:
    """Every price candidate of a market and day, with its priority and source.

    Candidates, in priority order: (1) the token's own daily listing; (2) a
    proxy asset's daily listing; (3) the supplemental feed (before the run date,
    never from a blocked address); (4) a bitcoin reference feed for tokens that
    track BTC. A spiking own listing is replaced by that day's bitcoin price, or
    NULL. Days run from the market's deployment day to the run date. Each
    candidate is an equi-join of the market list with one feed.
    """
    spark = prices.sparkSession
    deploy_day = utc_day("deployment_date")
    in_range = (F.col("day") >= deploy_day) & (F.col("day") <= F.lit(run_date))
    mk = dim.select(*MARKET_KEYS, "underlying_token", "underlying_token_address", "deployment_date")
    daily = _feed_days(prices, "day")

    own = mk.join(
        daily.select(
            F.col("blockchain").alias("p_chain"),
            F.col("contract_address").alias("p_addr"),
            "day",
            "price",
        ),
        (F.col("blockchain") == F.col("p_chain")) & (F.col("underlying_token_address") == F.col("p_addr")),
    ).where(in_range)
    reference = daily.where(
        (F.col("blockchain") == C.SPIKE_REFERENCE_CHAIN)
        & (F.col("contract_address") == C.SPIKE_REFERENCE_ADDRESS)
    ).groupBy("day").agg(F.max("price").alias("ref_price"))
    spiking = F.lit(False)
    for chain, symbol, limit in C.SPIKE_GUARDS:
        spiking = spiking | (
            (F.col("blockchain") == chain) & (F.col("underlying_token") == symbol) & (F.col("price") > limit)
        )
    own = own.join(reference, "day", "left").select(
        *MARKET_KEYS,
        "day",
        F.when(spiking, F.col("ref_price")).otherwise(F.col("price")).alias("price"),
        F.lit(1).alias("priority"),
        F.lit("own").alias("price_source"),
    )

    proxies = spark.createDataFrame(
        list(C.PRICE_PROXIES), "proxied_symbol string, proxy_chain string, proxy_symbol string"
    )
    proxy = (
        mk.join(F.broadcast(proxies), F.col("underlying_token") == F.col("proxied_symbol"))
        .join(
            daily.select(
                F.col("blockchain").alias("p_chain"), F.col("symbol").alias("p_symbol"), "day", "price"
            ),
            F.col("proxy_chain").eqNullSafe(F.col("p_chain")) & (F.col("proxy_symbol") == F.col("p_symbol")),
        )
        .where(in_range)
        .select(*MARKET_KEYS, "day", "price", F.lit(2).alias("priority"), F.lit("proxy").alias("price_source"))
    )

    supplemental = (
        mk.join(
            _feed_days(prices, "supplemental").select(
                F.col("contract_address").alias("p_addr"), "day", "price"
            ),
            F.col("underlying_token_address") == F.col("p_addr"),
        )
        .where(
            in_range
            & (F.col("day") < F.lit(run_date))
            & ~F.col("p_addr").isin(*C.BLOCKED_SUPPLEMENTAL_ADDRESSES)
        )
        .select(
            *MARKET_KEYS, "day", "price", F.lit(3).alias("priority"), F.lit("supplemental").alias("price_source")
        )
    )

    refs = spark.createDataFrame(
        list(C.REFERENCE_PRICES), "referenced_symbol string, ref_feed string, ref_symbol string"
    )
    ref_feed = prices.where(
        F.col("blockchain").isNull() & (F.date_trunc("day", F.col("timestamp")) == F.col("timestamp"))
    ).select(
        F.col("feed").alias("p_feed"), F.col("symbol").alias("p_symbol"), utc_day("timestamp").alias("day"), "price"
    )
    bitcoin = (
        mk.join(F.broadcast(refs), F.col("underlying_token") == F.col("referenced_symbol"))
        .join(ref_feed, (F.col("ref_feed") == F.col("p_feed")) & (F.col("ref_symbol") == F.col("p_symbol")))
        .where(in_range)
        .select(*MARKET_KEYS, "day", "price", F.lit(4).alias("priority"), F.lit("reference").alias("price_source"))
    )
    return own.unionByName(proxy).unionByName(supplemental).unionByName(bitcoin)


def _best_candidate(candidates: DataFrame) -> DataFrame:
    rank = F.when(F.col("price").isNotNull(), F.col("priority"))
    return candidates.groupBy(*MARKET_KEYS, "day").agg(
        F.min_by("price", rank).alias("price"),
        F.min_by("price_source", rank).alias("price_source"),
    )


def daily_prices(dim: DataFrame, prices: DataFrame, run_date: dt.date) -> DataFrame:
    """One USD price per market and day: the first non-NULL candidate by priority."""
    return _best_candidate(price_candidates(dim, prices, run_date)).select(*MARKET_KEYS, "day", "price")


def price_coverage(dim: DataFrame, prices: DataFrame, run_date: dt.date) -> DataFrame:
    """Which source priced each market on each day since deployment ('none' if unpriced)."""
    start = F.greatest(utc_day("deployment_date"), F.lit(C.PRICE_COVERAGE_START))
    spine = date_spine(dim.select(*MARKET_KEYS, "deployment_date"), start, F.lit(run_date)).select(
        *MARKET_KEYS, "day"
    )
    best = _best_candidate(price_candidates(dim, prices, run_date))
    return spine.join(best, [*MARKET_KEYS, "day"], "left").select(
        *MARKET_KEYS, "day", F.coalesce("price_source", F.lit("none")).alias("price_source")
    )


def build_daily_market_info(src: Sources, run_date: dt.date) -> DataFrame:
    """Price, exchange rate and risk parameters of every market on every priced day.

    Market-day rows come from the daily prices. Each parameter is the state
    valid on the day (NULL before its first change). The market-keyed states
    are looked up in a single sorted pass; the pool-wide liquidation incentive,
    keyed by the market's comptroller of the day, in a second one.
    """
    dim = dimension(src)
    prices = daily_prices(dim, src.price_feeds, run_date)
    rows = prices.join(dim, list(MARKET_KEYS))
    incentives = liquidation_incentive_history(src.param_events)
    market_incentive = incentives.where(F.col("vtoken_address").isNotNull())
    pool_incentive = incentives.where(F.col("vtoken_address").isNull())
    with_states = asof_lookup(
        rows,
        list(MARKET_KEYS),
        "day",
        [
            # The latest daily row at or before the day is always still valid,
            # so these lookups need no interval ends.
            Lookup(exchange_rate_history(src.rate_calls, dim, intervals=False), "day", ["exchange_rate"]),
            Lookup(reserve_factor_history(src.param_events, dim, intervals=False), "day", ["reserve_factor"]),
            Lookup(
                comptroller_history(src.param_events, dim, intervals=False),
                "day",
                ["comptroller"],
                tie_break=[F.col("source")],
            ),
            Lookup(seize_share_history(src.param_events, dim, intervals=False), "day", ["seize_share"]),
            Lookup(
                market_incentive,
                "day",
                ["liquidation_mantissa"],
                keys=["chain", "vtoken_address"],
                valid_until="next_update_day",
                tie_break=[F.col("comptroller")],
                prefix="market_",
            ),
        ],
    )
    with_pool = asof_lookup(
        with_states,
        ["blockchain", "comptroller"],
        "day",
        [
            Lookup(
                pool_incentive,
                "day",
                ["liquidation_mantissa"],
                keys=["chain", "comptroller"],
                valid_until="next_update_day",
                prefix="pool_",
            )
        ],
    )
    mantissa = F.coalesce("market_liquidation_mantissa", "pool_liquidation_mantissa")
    seize = F.coalesce(
        F.col("seize_share"), F.round((mantissa - F.lit(1.0)) / F.lit(2.0), 6), F.lit(0.0)
    )
    return with_pool.select(
        "blockchain",
        "pool",
        "vtoken",
        "vtoken_address",
        "vtoken_decimals",
        "underlying_token",
        "underlying_token_address",
        "underlying_token_decimals",
        "deployment_date",
        "day",
        "price",
        "exchange_rate",
        "reserve_factor",
        seize.alias("liquidation_seize_share"),
        "comptroller",
        mantissa.alias("liquidation_mantissa"),
    )


def latest_market_snapshot(info: DataFrame) -> DataFrame:
    """The most recent daily_market_info row of every market."""
    cols = info.columns
    return (
        info.groupBy(*MARKET_KEYS)
        .agg(F.max_by(F.struct(*cols), F.col("day")).alias("r"))
        .select(*[F.col("r")[c].alias(c) for c in cols])
    )


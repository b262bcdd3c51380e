"""Lending actions, vToken transfer legs and the priced ledger all_user_transactions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import minute_bucket, packed, scale_units, unpacked, utc_day
from lendlake.operators.temporal import latest_open
from lendlake.plans.markets import of_markets
from lendlake.schemas import LEDGER_COLUMNS

ACTION_COLUMNS = (
    "action", "chain", "evt_block_time", "evt_block_number", "user", "vtoken_address", "tx_hash",
    "amount", "amount_vtoken",
)
LEG_COLUMNS = (
    "action", "chain", "evt_block_time", "evt_block_number", "user", "vtoken_address", "tx_hash",
    "amount_vtoken",
)

_EVENT_ACTIONS = {
    "Mint": "supply",
    "MintBehalf": "supply",
    "Redeem": "redeem",
    "Borrow": "borrow",
    "RepayBorrow": "repay",
}


def lending_actions(protocol_events: DataFrame, legacy: DataFrame, dim: DataFrame, merge: bool = True) -> DataFrame:
    """Supply, redeem, borrow and repay rows per account, with amount above 0.

    Mint-on-behalf credits the receiver and a repay belongs to the borrower (the
    ``account`` column). Redeems, borrows and repays decoded by both the native
    and the core families are one event seen twice: those rows are merged when
    equal in every output column. All other rows stay, repeats included, and the
    recovered raw-log rows are appended. Without ``merge``, events seen twice stay twice, which
    spares a shuffle where repeats do not matter.
    """
    action = F.col("event_name")
    mapped = F.lit(None).cast("string")
    for name, act in _EVENT_ACTIONS.items():
        mapped = F.when(action == name, F.lit(act)).otherwise(mapped)
    ev = of_markets(protocol_events.where(action.isin(*_EVENT_ACTIONS)), dim)
    rows = ev.where(F.col("amount") > 0).select(
        mapped.alias("action"),
        "chain",
        "evt_block_time",
        "evt_block_number",
        F.col("account").alias("user"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("evt_tx_hash").alias("tx_hash"),
        F.col("amount").cast("double").alias("amount"),
        F.when(mapped.isin("supply", "redeem"), F.col("vtokens").cast("double")).alias("amount_vtoken"),
        "source",
    )
    twice = F.col("source").isin(*C.MERGED_SOURCES) & F.col("action").isin(*C.MERGED_ACTIONS)
    seen = rows.where(twice).drop("source").distinct().unionByName(rows.where(~twice).drop("source")) if merge else rows.drop("source")
    logs = legacy.where(F.col("amount_double") > 0).select(
        "action",
        "chain",
        "evt_block_time",
        "evt_block_number",
        "user",
        "vtoken_address",
        "tx_hash",
        F.col("amount_double").alias("amount"),
        F.col("amount_vtoken_double").alias("amount_vtoken"),
    )
    return seen.unionByName(logs)


def transfer_legs(token_transfers: DataFrame, dim: DataFrame) -> DataFrame:
    """Incoming and outgoing vToken legs per account.

    One scan of the transfers of listed vTokens yields up to two legs per row;
    a leg whose party is the market contract itself or the zero address is
    dropped. A self-transfer gives two legs that net to zero.
    """
    t = of_markets(token_transfers.where(F.col("amount") > 0), dim)
    contract = F.col("contract_address")

    def leg(name: str, party: str):
        p = F.col(party)
        keep = (p != contract) & (p != F.lit(C.ZERO_ADDRESS))
        return F.struct(F.lit(name).alias("action"), p.alias("user"), keep.alias("keep"))

    legs = t.select(
        "chain",
        "block_time",
        "block_number",
        "tx_hash",
        "contract_address",
        "amount",
        F.explode(F.array(leg("transfer in", "to"), leg("transfer out", "from"))).alias("leg"),
    ).where(F.col("leg.keep"))
    return legs.select(
        F.col("leg.action").alias("action"),
        "chain",
        F.col("block_time").alias("evt_block_time"),
        F.col("block_number").alias("evt_block_number"),
        F.col("leg.user").alias("user"),
        F.col("contract_address").alias("vtoken_address"),
        "tx_hash",
        F.col("amount").alias("amount_vtoken"),
    )


def market_token_transfers(token_transfers: DataFrame, dim: DataFrame) -> DataFrame:
    """Transfers of listed vTokens, unchanged, from the transfers of all tokens."""
    return of_markets(token_transfers, dim)


def packed_texts(rows: DataFrame) -> DataFrame:
    """Actions or transfer legs with accounts and hashes as bytes, as :func:`build_ledger` takes them."""
    return rows.withColumns({c: packed(c) for c in ("user", "tx_hash")})


def minute_prices(price_feeds: DataFrame) -> DataFrame:
    """Minute prices per chain and token; guarded listings above their limit are ignored."""
    spiking = F.lit(False)
    for chain, symbol, limit in C.SPIKE_GUARDS:
        spiking = spiking | (
            (F.col("blockchain") == chain) & (F.col("symbol") == symbol) & (F.col("price") > limit)
        )
    return (
        price_feeds.where((F.col("feed") == "minute") & ~spiking)
        .groupBy(
            F.col("blockchain").alias("p_chain"),
            F.col("contract_address").alias("p_addr"),
            minute_bucket("timestamp").alias("p_minute"),
        )
        .agg(F.max("price").alias("minute_price"))
    )


def emode_intervals(account_states: DataFrame) -> DataFrame:
    """E-mode status per user and range of blocks, where the ranges never overlap.

    Of several intervals ``[block_number, next_update_block)`` that hold a
    block, the one that started last applies. ``first_day`` and ``last_day``
    are days that the range cannot reach beyond (NULL = open), for pruning only.
    """
    em = account_states.where(F.col("kind") == "emode")
    state = F.struct("emode_flag", "pool_id", "pool_name")
    ranges = latest_open(em, ["user"], "block_number", "next_update_block", state, [F.col("day")])
    days = em.groupBy("user", F.col("block_number").alias("at")).agg(F.min("day").alias("day"))
    w = Window.partitionBy("user").orderBy("at")
    return (
        ranges.join(days, ["user", "at"], "left")
        .select(
            "user",
            F.col("at").alias("block_number"),
            F.lead("at").over(w).alias("end_block"),
            F.last("day", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("first_day"),
            F.first("day", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("last_day"),
            "state",
        )
        .where(F.col("state").isNotNull())
        .select("user", "block_number", "end_block", "first_day", "last_day", "state.*")
    )


def _emode_columns(rows: DataFrame, found: bool) -> list:
    is_emode_chain = F.col("chain").isin(*C.EMODE_CHAINS)
    flag = F.col("emode_flag") if found else F.lit(None).cast("int")
    pool = F.col("pool_id") if found else F.lit(None).cast("bigint")
    name = F.col("pool_name") if found else F.lit(None).cast("string")
    return [
        *[F.col(c) for c in rows.columns],
        F.when(is_emode_chain, F.coalesce(flag, F.lit(0))).otherwise(F.lit(0)).alias("emode_user"),
        F.when(is_emode_chain, F.coalesce(pool, F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("emode_id"),
        F.when(is_emode_chain, name).alias("emode_label"),
    ]


@dataclass(frozen=True)
class LedgerLookups:
    """Static lookup tables of the ledger: minute prices and e-mode statuses.

    Statuses are listed by user and day. ``emode_late`` has those still open after the last listed day.
    """

    minute: DataFrame
    emode_by_day: DataFrame
    emode_late: DataFrame | None = None


_STATUS = ("block_number AS e_start", "end_block AS e_end", "emode_flag", "pool_id", "pool_name")


def active_days(*rows: DataFrame) -> DataFrame:
    """The days with actions or transfers of each user on chains that have an e-mode."""
    found = [r.where(F.col("chain").isin(*C.EMODE_CHAINS)).select("user", utc_day("evt_block_time").alias("e_day")) for r in rows]
    return reduce(DataFrame.union, found).distinct()


def emode_on_days(account_states: DataFrame, days: DataFrame) -> DataFrame:
    """E-mode ranges that touch the given days of their user, listed by user and day.

    Only days that are asked for get rows, however long a status has been open. Days of users
    without any status are left out before ``days`` are told apart.
    """
    days = days.join(account_states.where(F.col("kind") == "emode").select("user").distinct(), "user", "left_semi")
    within = (F.col("first_day") <= F.col("e_day")) & (F.col("last_day").isNull() | (F.col("e_day") <= F.col("last_day")))
    return emode_intervals(account_states).join(days, "user").where(within).selectExpr("user AS e_user", "e_day", *_STATUS)


def emode_tables(account_states: DataFrame, horizon: dt.date, since: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """E-mode ranges listed for every day from ``since`` up to ``horizon``, and those still open after it.

    For streams, which can't know the days of their rows beforehand.
    """
    iv = emode_intervals(account_states)
    start = F.greatest("first_day", F.lit(since)) if since else F.col("first_day")
    until = F.least(F.coalesce("last_day", F.lit(horizon)), F.lit(horizon))
    by_day = iv.where(until >= start).withColumn("e_day", F.explode(F.sequence(start, until))).selectExpr("user AS e_user", "e_day", *_STATUS)
    late = iv.where(F.col("last_day").isNull() | (F.col("last_day") > F.lit(horizon))).selectExpr("user AS e_user", *_STATUS)
    return by_day, late


def ledger_lookups(price_feeds: DataFrame, account_states: DataFrame, horizon: dt.date) -> LedgerLookups:
    """The lookups of a stream, which builds them once per run."""
    return LedgerLookups(minute_prices(price_feeds), *emode_tables(account_states, horizon))


def tag_emode_by_block(rows: DataFrame, by_day: DataFrame, late: DataFrame | None, horizon: dt.date) -> DataFrame:
    """Attach the e-mode status in force at each row's block (bnb rows only).

    Statuses are listed by user and day, and rows join them on both with the
    block range as a residual; because ranges never overlap, a row matches at
    most once. Keying on the day as well as the user spreads a very active
    account over many tasks. With ``late``, the statuses still open after
    ``horizon`` are listed under the day after it, where all later rows look.
    """
    is_emode_chain = F.col("chain").isin(*C.EMODE_CHAINS)
    b = F.col("evt_block_number")
    same_user = is_emode_chain & (F.col("user") == F.col("e_user"))
    in_range = (F.col("e_start") <= b) & (F.col("e_end").isNull() | (b < F.col("e_end")))
    day = F.col("evt_block_date")
    if late is not None:
        beyond = F.lit(horizon + dt.timedelta(days=1))
        by_day, day = by_day.unionByName(late.withColumn("e_day", beyond)), F.least(day, beyond)
    found = rows.join(by_day, same_user & (day == F.col("e_day")) & in_range, "left")
    return found.select(*_emode_columns(rows, True))


def build_ledger(
    actions: DataFrame,
    legs: DataFrame,
    info: DataFrame,
    lookups: LedgerLookups,
    run_date: dt.date,
) -> DataFrame:
    """The priced ledger: lending actions and transfer legs with market, price and e-mode.

    Market attributes, the exchange rate and the day price come from the market
    day. The USD price is the minute price of the underlying token, else the
    day price. Accounts and hashes come as :func:`packed_texts`, and the users of statuses likewise.
    """
    rows = actions.unionByName(legs, allowMissingColumns=True).withColumn("evt_block_date", utc_day("evt_block_time"))
    # Statuses are joined first, as rows are short before they have their market and prices.
    rows = tag_emode_by_block(rows, lookups.emode_by_day, lookups.emode_late, run_date)
    day_info = info.select(
        F.col("blockchain").alias("i_chain"),
        F.col("vtoken_address").alias("i_addr"),
        F.col("day").alias("i_day"),
        "vtoken",
        "pool",
        "underlying_token",
        "underlying_token_address",
        "underlying_token_decimals",
        F.col("price").alias("day_price"),
        "exchange_rate",
    )
    rows = rows.join(
        F.broadcast(day_info),
        (F.col("chain") == F.col("i_chain"))
        & (F.col("vtoken_address") == F.col("i_addr"))
        & (F.col("evt_block_date") == F.col("i_day")),
        "left",
    )
    rows = rows.join(
        lookups.minute,
        (F.col("chain") == F.col("p_chain"))
        & (F.col("underlying_token_address") == F.col("p_addr"))
        & (minute_bucket("evt_block_time") == F.col("p_minute")),
        "left",
    )
    price = F.coalesce("minute_price", "day_price")
    amount_token = scale_units("amount", "underlying_token_decimals")
    return rows.select(
        "action",
        "chain",
        "evt_block_time",
        "evt_block_date",
        "evt_block_number",
        unpacked("user").alias("user"),
        unpacked("tx_hash").alias("tx_hash"),
        "vtoken_address",
        "vtoken",
        "pool",
        "underlying_token",
        "underlying_token_address",
        amount_token.alias("amount_token"),
        (amount_token * price).alias("amount_usd"),
        "amount_vtoken",
        price.alias("price"),
        "exchange_rate",
        "emode_user",
        "emode_id",
        "emode_label",
    ).select(*LEDGER_COLUMNS)


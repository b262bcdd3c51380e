"""Account positions: daily flows, balances, fees, statuses and daily_user_stats.

A *position* is one account in one market (chain, user, vToken). The daily
snapshot has one row per position and day, which is far larger than any of its
inputs, so it is never joined row by row. Instead every input is reduced to
*change rows*: one row per position and day on which something changed (a
ledger day, a closing debt, a fee row, a status change of the account). Change
rows are shuffled once by position, merged per day, and a single window carries
every state forward and finds the next change day. Each change row then expands
in place into the days until the next change, and only the market-day price and
exchange rate (markets x days, broadcast) are joined to the expanded rows. For
the full table, the change rows are first dealt to tasks by blocks of days, so
that the expanded rows are written as they come.

Account-level states (membership, staking, e-mode, multisig wallets) are fanned
out to the account's positions before the shuffle; an account has at most one
position per listed market, so the fan-out is bounded by the market list.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import packed, scale_units, unpacked
from lendlake.operators.temporal import date_spine, date_spine_in_blocks, latest_open, validity_intervals
from lendlake.plans.markets import of_markets
from lendlake.schemas import ROW_ORDER, USER_STATS_COLUMNS

POSITION = ("blockchain", "user", "vtoken_address")
ACCOUNT = ("blockchain", "user")

FLOW_FIELDS = (
    "daily_supply", "daily_redeem", "daily_borrow", "daily_repay", "net_daily_supply",
    "net_daily_borrow", "transfer_in", "transfer_out", "net_vtoken_flow", "num_txs",
)
FEE_FIELDS = (
    "interest_paid", "interest_paid_usd", "reserve_fee_usd", "liquidation_fee_usd",
    "cum_interest_paid", "cum_interest_paid_usd", "cum_reserve_fee_usd", "cum_liquidation_fee_usd",
)


def _priced() -> Column:
    """Whether the market of a ledger row is known on its day."""
    return F.col("vtoken").isNotNull() & F.col("pool").isNotNull()


def _action_sum(action: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("action") == action, F.col("amount"))), F.lit(0.0))


def user_daily_flows(ledger: DataFrame) -> DataFrame:
    """Per position and day: amounts by action, net flows and lending transactions.

    Repeated ledger rows count in every sum; ``num_txs`` counts distinct
    transaction hashes of lending actions (0 on transfer-only days).

    Nearly every position has few rows a day, so the rows are dealt out by position and day once.
    Distinct hashes would else be shuffled by hash first, and then again by position.
    """
    lends = F.col("action").isin(*C.LENDING_ACTIONS)
    rows = ledger.select(
        F.col("chain").alias("blockchain"), "user", "vtoken_address", F.col("evt_block_date").alias("day"), "action",
        F.when(lends, F.col("amount_token")).otherwise(F.col("amount_vtoken")).alias("amount"),
        F.when(lends, packed("tx_hash")).alias("tx"), _priced().alias("priced"),
    )
    g = rows.repartition(*POSITION, "day").groupBy(*POSITION, "day").agg(
        _action_sum("supply").alias("daily_supply"),
        _action_sum("redeem").alias("daily_redeem"),
        _action_sum("borrow").alias("daily_borrow"),
        _action_sum("repay").alias("daily_repay"),
        _action_sum("transfer in").alias("transfer_in"),
        _action_sum("transfer out").alias("transfer_out"),
        F.count_distinct("tx").alias("num_txs"),
        F.max("priced").alias("priced"),
    )
    return g.select(
        *POSITION,
        "day",
        "daily_supply",
        "daily_redeem",
        "daily_borrow",
        "daily_repay",
        (F.col("daily_supply") - F.col("daily_redeem")).alias("net_daily_supply"),
        (F.col("daily_borrow") - F.col("daily_repay")).alias("net_daily_borrow"),
        "transfer_in",
        "transfer_out",
        (F.col("transfer_in") - F.col("transfer_out")).alias("net_vtoken_flow"),
        "num_txs",
        "priced",
    )


def position_starts(ledger: DataFrame, start: str = "priced") -> DataFrame:
    """Each position's first ledger day (``start="any"``) or first priced one (NULL without any) as ``spine_start``."""
    counts = F.lit(True) if start == "any" else _priced()
    return ledger.groupBy(F.col("chain").alias("blockchain"), "user", "vtoken_address").agg(
        F.min(F.when(counts, F.col("evt_block_date"))).alias("spine_start"))


def user_supply_balances(flows: DataFrame) -> DataFrame:
    """Running lifetime supplied, borrowed and vToken balance per position day."""
    w = Window.partitionBy(*POSITION).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = flows.select(
        *POSITION,
        "day",
        F.sum("daily_supply").over(w).alias("total_supply"),
        F.sum("daily_borrow").over(w).alias("total_borrow"),
        F.sum("net_vtoken_flow").over(w).alias("supply_balance_vtoken"),
    )
    return validity_intervals(rows, POSITION)


def _daily_debts(protocol_events: DataFrame, dim: DataFrame) -> DataFrame:
    """The debt after each position's last borrow or repay of a day, with the event's place in time.

    It is an aggregate that Spark combines map-side for very active accounts.
    Of events at one place, the greatest debt counts.
    """
    ev = of_markets(
        protocol_events.where(F.col("event_name").isin("Borrow", "RepayBorrow")),
        dim,
        cols=["underlying_token_decimals"],
    )
    debt = F.struct("evt_block_time", "evt_index", scale_units("account_borrows", "underlying_token_decimals").alias("borrow_balance"))
    return ev.groupBy(
        F.col("chain").alias("blockchain"),
        F.col("account").alias("user"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("evt_block_date").alias("day"),
    ).agg(F.max(debt).alias("debt"))


def user_borrow_balances(protocol_events: DataFrame, dim: DataFrame) -> DataFrame:
    """Closing reported debt per position on each day with a borrow or repay."""
    return validity_intervals(_daily_debts(protocol_events, dim).select(*POSITION, "day", "debt.borrow_balance"), POSITION)


def membership_status(membership_events: DataFrame) -> DataFrame:
    """Premium membership per account and day from grants (1) and revokes (0).

    Both contract versions count together; the day's last event wins.
    """
    value = F.when(F.col("event_name") == "Mint", F.lit(1)).otherwise(F.lit(0))
    ev = membership_events.where(F.col("event_name").isin("Mint", "Burn"))
    daily = ev.groupBy("chain", "user", F.col("evt_block_date").alias("day")).agg(
        F.max_by(value, F.struct("evt_block_time", "evt_index")).alias("prime_user")
    )
    return validity_intervals(daily, ["chain", "user"])


def staker_changes(account_states: DataFrame) -> DataFrame:
    """Days on which an account's staker status may change, with the status from then on.

    An account is a staker on a day when some stake interval with a positive
    amount covers it. Intervals may overlap or leave gaps, so coverage is
    counted with a sweep: +1 where a positive interval starts, -1 where it ends.
    """
    st = account_states.where(
        (F.col("kind") == "stake")
        & (F.col("staked_amount") > 0)
        & (F.col("next_update_day").isNull() | (F.col("day") < F.col("next_update_day")))
    )
    edges = st.select("chain", "user", "day", F.lit(1).alias("delta")).unionByName(
        st.where(F.col("next_update_day").isNotNull()).select(
            "chain", "user", F.col("next_update_day").alias("day"), F.lit(-1).alias("delta")
        )
    )
    daily = edges.groupBy("chain", "user", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("chain", "user").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "chain", "user", "day", (F.sum("delta").over(w) > 0).cast("int").alias("staker")
    )


def emode_changes(account_states: DataFrame) -> DataFrame:
    """Days on which an account's e-mode status may change, with the status from then on.

    Of several intervals ``[day, next_update_day)`` that cover a day, the one
    that started last applies; several changes on one day leave empty intervals
    for all but the last. E-mode exists on bnb only.
    """
    em = account_states.where(F.col("kind") == "emode")
    state = F.struct("emode_flag", "pool_id")
    spans = latest_open(em, ["user"], "day", "next_update_day", state, [F.col("block_number")])
    return spans.select(
        F.lit(C.EMODE_CHAINS[0]).alias("chain"), "user", F.col("at").alias("day"), "state.emode_flag", "state.pool_id"
    )


def _fee_rows(borrower_fees: DataFrame) -> DataFrame:
    """The fee row in force of each position, by the day from which it applies.

    Rows may lie inside one another; when an inner one ends, the outer one applies again.
    """
    fee = F.struct(F.col("day").alias("fee_day"), *FEE_FIELDS)
    rows = latest_open(borrower_fees, ["chain", "borrower", "contract_address"], "day", "next_update_day", fee)
    return rows.select(
        F.col("chain").alias("blockchain"),
        F.col("borrower").alias("user"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("at").alias("day"),
        F.struct(F.col("state").alias("row")).alias("fee"),
    )


def rolled_state(
    state: DataFrame | None, flows: DataFrame, protocol_events: DataFrame, dim: DataFrame
) -> DataFrame:
    """What is known of each position after a day: ``state`` of an earlier day with what came since.

    ``flows`` are the ledger days in between. ``protocol_events`` may be any
    borrows and repays up to the day, as long as the new ones are among them:
    the latest one tells the debt, so late and repeated ones do no harm.
    """
    totals = {"total_supply": "daily_supply", "total_borrow": "daily_borrow", "supply_balance_vtoken": "net_vtoken_flow"}
    parts = [
        flows.select(*POSITION, F.when(F.col("priced"), F.col("day")).alias("spine_start"), *[F.col(f).alias(t) for t, f in totals.items()]),
        _daily_debts(protocol_events, dim).select(*POSITION, "debt"),
    ]
    if state is not None:
        parts.append(state)
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts).groupBy(*POSITION).agg(
        F.min("spine_start").alias("spine_start"), *[F.coalesce(F.sum(t), F.lit(0.0)).alias(t) for t in totals], F.max("debt").alias("debt"))


def state_differences(stored: DataFrame, anew: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """How many positions of each market have a stored state other than the one computed ``anew``.

    Totals and balances may be off by ``tolerance`` of their size, or of one token if smaller, as
    sums of many amounts depend on their order. Positions on one side only are counted apart.
    """
    state = F.struct("spine_start", "total_supply", "total_borrow", "supply_balance_vtoken", "debt.borrow_balance")
    sides = stored.select(*POSITION, state.alias("old")).unionByName(anew.select(*POSITION, state.alias("new")), allowMissingColumns=True)
    pairs = sides.groupBy(*POSITION).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")])

    def off(field: str) -> Column:
        old, new = F.col(f"old.{field}"), F.col(f"new.{field}")
        return F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new), F.lit(1.0))

    def changed(field: str) -> Column:
        return F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))

    return pairs.groupBy("blockchain", "vtoken_address").agg(
        F.count("*").alias("positions"),
        F.count_if(F.col("old").isNull()).alias("missing"),
        F.count_if(F.col("new").isNull()).alias("surplus"),
        F.count_if(changed("spine_start")).alias("wrong_first_day"),
        F.count_if(off("total_supply") | off("total_borrow")).alias("wrong_totals"),
        F.count_if(off("supply_balance_vtoken")).alias("wrong_balance"),
        F.count_if(changed("borrow_balance")).alias("wrong_debt"),
    )


def position_states(
    flows: DataFrame,
    *,
    run_date: dt.date,
    start: str = "priced",
    window_start: dt.date | None = None,
    window_end: dt.date | None = None,
    borrows: DataFrame | None = None,
    fees: DataFrame | None = None,
    membership: DataFrame | None = None,
    stakers: DataFrame | None = None,
    emode: DataFrame | None = None,
    wallets: DataFrame | None = None,
    opening: DataFrame | None = None,
    positions: DataFrame | None = None,
    in_blocks: bool = False,
) -> DataFrame:
    """One row per position and day with every state in force that day.

    Days run from the position's first ledger day (``start="any"``) or first
    priced ledger day (``start="priced"``), or from ``window_start`` if later,
    to the run date or ``window_end`` if earlier; only those days are
    expanded. Returned columns: the position keys, ``day``, the day's flow
    struct ``flow`` (NULL without ledger rows), running totals, and the carried
    structs ``borrow``, ``fee``, ``prime``, ``stake``, ``emode`` and the
    ``multisig`` flag, for the inputs given.

    The position's first day is a minimum over its own window partition, so
    the change rows are shuffled once, by position, and never joined back.

    With ``opening``, the :func:`rolled_state` of the day before
    ``window_start``, ``flows`` and ``borrows`` need only have the days since.

    ``positions`` may have the :func:`position_starts` of the ledger behind ``flows``,
    which take less to find there.

    With ``in_blocks``, each task makes the rows of a few days, as a table
    partitioned by day is written.
    """
    counts = F.lit(True) if start == "any" else F.col("priced")
    if positions is None:
        positions = flows.groupBy(*POSITION).agg(F.min(F.when(counts, F.col("day"))).alias("spine_start"))
    if opening is not None:
        positions = positions.union(opening.select(*POSITION, "spine_start")).groupBy(*POSITION).agg(F.min("spine_start").alias("spine_start"))
    positions = positions.where(F.col("spine_start").isNotNull())

    flow_struct = F.struct(*[F.col(c) for c in FLOW_FIELDS])
    changes = [
        flows.select(
            *POSITION, "day", flow_struct.alias("flow"), F.when(counts, F.col("day")).alias("start_day")
        )
    ]
    if opening is not None:
        changes.append(opening.select(
            *POSITION, F.lit(window_start - dt.timedelta(days=1)).alias("day"), F.col("spine_start").alias("start_day"),
            F.struct(F.col("total_supply").alias("daily_supply"), F.col("total_borrow").alias("daily_borrow"),
                     F.col("supply_balance_vtoken").alias("net_vtoken_flow")).alias("before"),
            F.when(F.col("debt").isNotNull(), F.struct("debt.borrow_balance")).alias("borrow")))
    if borrows is not None:
        changes.append(borrows.select(*POSITION, "day", F.struct("borrow_balance").alias("borrow")))
    if fees is not None:
        changes.append(_fee_rows(fees))

    account_parts = []
    if membership is not None:
        account_parts.append(
            membership.select(
                F.col("chain").alias("blockchain"), "user", "day", F.struct("prime_user").alias("prime")
            )
        )
    if stakers is not None:
        account_parts.append(
            stakers.select(F.col("chain").alias("blockchain"), "user", "day", F.struct("staker").alias("stake"))
        )
    if emode is not None:
        account_parts.append(
            emode.select(
                F.col("chain").alias("blockchain"), "user", "day", F.struct("emode_flag", "pool_id").alias("emode")
            )
        )
    if wallets is not None:
        account_parts.append(
            wallets.select(
                F.col("blockchain"),
                F.col("address").alias("user"),
                F.lit(None).cast("date").alias("day"),
                F.struct(F.lit(1).alias("flag")).alias("multisig"),
            ).distinct()
        )
    if account_parts:
        acct = account_parts[0]
        for p in account_parts[1:]:
            acct = acct.unionByName(p, allowMissingColumns=True)
        fanned = acct.join(positions, list(ACCOUNT))
        # A static account flag applies from the position's first day.
        fanned = fanned.withColumn("day", F.coalesce(F.col("day"), F.col("spine_start"))).drop("spine_start")
        changes.append(fanned)

    union = changes[0]
    for c in changes[1:]:
        union = union.unionByName(c, allowMissingColumns=True)
    carried_cols = [c for c in ("borrow", "fee", "prime", "stake", "emode", "multisig") if c in union.columns]

    merged = (
        union.repartition(*POSITION)
        .groupBy(*POSITION, "day")
        .agg(
            F.first("flow", ignorenulls=True).alias("flow"),
            F.min("start_day").alias("start_day"),
            *([F.first("before", ignorenulls=True).alias("before")] if opening is not None else []),
            *[F.first(c, ignorenulls=True).alias(c) for c in carried_cols],
        )
    )
    w = Window.partitionBy(*POSITION).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, 0)

    def total(field: str) -> Column:
        value = F.col(f"flow.{field}") if opening is None else F.coalesce(f"flow.{field}", f"before.{field}")
        return F.sum(value).over(running)

    states = merged.select(
        *POSITION,
        F.col("day").alias("change_day"),
        "flow",
        total("daily_supply").alias("total_supply"),
        total("daily_borrow").alias("total_borrow"),
        total("net_vtoken_flow").alias("supply_balance_vtoken"),
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in carried_cols],
        F.lead("day").over(w).alias("next_change"),
        F.min("start_day").over(Window.partitionBy(*POSITION)).alias("spine_start"),
    ).where(F.col("spine_start").isNotNull())
    lower = F.greatest(F.col("change_day"), F.col("spine_start"))
    if window_start is not None:
        lower = F.greatest(lower, F.lit(window_start))
    last = min(run_date, window_end) if window_end is not None else run_date
    upper = F.least(F.coalesce(F.date_sub(F.col("next_change"), 1), F.lit(last)), F.lit(last))
    if in_blocks:
        days = date_spine_in_blocks(states, lower, upper, "day", order=ROW_ORDER["daily_user_stats"])
    else:
        days = date_spine(states, lower, upper, "day")
    return days.withColumn("flow", F.when(F.col("day") == F.col("change_day"), F.col("flow")))


def _fee_columns(fee: Column, day: Column) -> list[Column]:
    fee = fee["row"]
    live = fee.isNotNull()
    today = live & (fee["fee_day"] == day)
    out = []
    for name, field in (
        ("daily_interest_paid", "interest_paid"),
        ("daily_interest_paid_usd", "interest_paid_usd"),
        ("cum_interest_paid", "cum_interest_paid"),
        ("cum_interest_paid_usd", "cum_interest_paid_usd"),
        ("daily_reserve_fee_usd", "reserve_fee_usd"),
        ("cum_reserve_fee_usd", "cum_reserve_fee_usd"),
        ("daily_liquidation_fee_usd", "liquidation_fee_usd"),
        ("cum_liquidation_fee_usd", "cum_liquidation_fee_usd"),
    ):
        cond = today if name.startswith("daily_") else live
        out.append(F.when(cond, F.coalesce(fee[field], F.lit(0.0))).otherwise(F.lit(0.0)).alias(name))
    return out


def user_fees(states: DataFrame) -> DataFrame:
    """Daily and cumulative fees per position day (daily values only on their own day)."""
    return states.select("user", "blockchain", "vtoken_address", "day", *_fee_columns(F.col("fee"), F.col("day")))


def user_segments(states: DataFrame) -> DataFrame:
    """Staker and multisig-wallet flags per position day."""
    return states.select(
        "user",
        "blockchain",
        "vtoken_address",
        "day",
        F.coalesce(F.col("stake.staker"), F.lit(0)).alias("staker"),
        F.coalesce(F.col("multisig.flag"), F.lit(0)).alias("safe_multisig"),
    )


def emode_daily(states: DataFrame) -> DataFrame:
    """E-mode flag and group per position day (0 off bnb or without a status)."""
    return states.select(
        "user",
        "blockchain",
        "vtoken_address",
        "day",
        F.coalesce(F.col("emode.emode_flag"), F.lit(0)).alias("emode_user"),
        F.coalesce(F.col("emode.pool_id"), F.lit(0).cast("bigint")).alias("emode_group"),
    )


def position_spine(ledger: DataFrame, run_date: dt.date, window_start: dt.date | None = None) -> DataFrame:
    """Every position, one row per day from its first ledger day to the run date.

    Positions are grouped with their market descriptions; ledger rows on an
    unpriced day (NULL descriptions) form their own group.
    """
    desc = ["user", "chain", "vtoken_address", "vtoken", "pool", "underlying_token", "underlying_token_address"]
    groups = ledger.groupBy(*desc).agg(F.min("evt_block_date").alias("start_date"))
    start = F.col("start_date")
    if window_start is not None:
        start = F.greatest(start, F.lit(window_start))
    spine = date_spine(groups, start, F.lit(run_date), "day")
    return spine.select(
        "user",
        F.col("chain").alias("blockchain"),
        "vtoken_address",
        "vtoken",
        "underlying_token",
        "underlying_token_address",
        "pool",
        "day",
    )


def build_daily_user_stats(
    ledger: DataFrame,
    info: DataFrame,
    dim: DataFrame,
    protocol_events: DataFrame,
    borrower_fees: DataFrame,
    membership_events: DataFrame,
    account_states: DataFrame,
    multisig_wallets: DataFrame,
    run_date: dt.date,
    window_start: dt.date | None = None,
    window_end: dt.date | None = None,
    borrow_is_active: bool = True,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Daily snapshot per position: flows, balances, fees, activity and segments.

    ``active`` is 1 on days with a supply, redeem, borrow or repay; with
    ``borrow_is_active=False`` a borrow alone does not make a day active, which
    reproduces tables built with that older rule (it also decides which quiet
    positions are kept).

    Rows run from the position's first priced ledger day (or ``window_start``)
    to the run date and are kept when the position holds a positive USD supply
    or borrow balance (after rounding to 3 places) or was active that day.
    Balances and totals always come from the whole history: from all of
    ``ledger`` and ``protocol_events``, or, if these only have the days of the
    window, from the ``opening`` state before it.
    """
    # Accounts are shuffled and sorted as bytes, and written out again with the rows.
    ledger, membership_events, account_states = (t.withColumn("user", packed("user")) for t in (ledger, membership_events, account_states))
    protocol_events = protocol_events.withColumn("account", packed("account"))
    borrower_fees = borrower_fees.withColumn("borrower", packed("borrower"))
    multisig_wallets = multisig_wallets.withColumn("address", packed("address"))
    opening = opening and opening.withColumn("user", packed("user"))
    # A ledger row without an account cannot be attributed to a position.
    ledger = ledger.where(F.col("user").isNotNull())
    states = position_states(
        user_daily_flows(ledger),
        run_date=run_date,
        start="priced",
        window_start=window_start,
        window_end=window_end,
        borrows=user_borrow_balances(protocol_events, dim),
        fees=borrower_fees,
        membership=membership_status(membership_events),
        stakers=staker_changes(account_states),
        emode=emode_changes(account_states),
        wallets=multisig_wallets,
        opening=opening,
        positions=position_starts(ledger),
        in_blocks=window_start is None,
    )
    market = dim.select(
        F.col("blockchain").alias("m_chain"),
        F.col("vtoken_address").alias("m_addr"),
        "vtoken",
        "underlying_token",
        "underlying_token_address",
        "pool",
    )
    day_info = info.select(
        F.col("blockchain").alias("i_chain"),
        F.col("vtoken_address").alias("i_addr"),
        F.col("day").alias("i_day"),
        "price",
        "exchange_rate",
    )
    rows = states.join(
        F.broadcast(market), (F.col("blockchain") == F.col("m_chain")) & (F.col("vtoken_address") == F.col("m_addr"))
    ).join(
        F.broadcast(day_info),
        (F.col("blockchain") == F.col("i_chain"))
        & (F.col("vtoken_address") == F.col("i_addr"))
        & (F.col("day") == F.col("i_day")),
        "left",
    )
    flow = F.col("flow")
    rate = F.col("exchange_rate")
    price = F.col("price")
    supply_balance = F.col("supply_balance_vtoken") * rate
    borrow_balance = F.col("borrow.borrow_balance")

    def active(field: str) -> Column:
        return F.when(F.coalesce(flow[field], F.lit(0.0)) > 0, F.lit(1)).otherwise(F.lit(0))

    out = rows.select(
        unpacked("user").alias("user"),
        "day",
        "blockchain",
        "vtoken_address",
        "vtoken",
        "underlying_token",
        "underlying_token_address",
        "pool",
        flow["num_txs"].alias("num_txs"),
        flow["daily_supply"].alias("daily_supply"),
        flow["daily_redeem"].alias("daily_redeem"),
        flow["daily_borrow"].alias("daily_borrow"),
        flow["daily_repay"].alias("daily_repay"),
        flow["net_daily_supply"].alias("net_daily_supply"),
        flow["net_daily_borrow"].alias("net_daily_borrow"),
        (flow["net_vtoken_flow"] * rate).alias("net_daily_flow"),
        "total_supply",
        "total_borrow",
        supply_balance.alias("supply_balance"),
        F.round(supply_balance * price, 3).alias("supply_balance_usd"),
        borrow_balance.alias("borrow_balance"),
        F.round(borrow_balance * price, 3).alias("borrow_balance_usd"),
        *_fee_columns(F.col("fee"), F.col("day")),
        F.greatest(
            active("daily_supply"),
            active("daily_redeem"),
            active("daily_borrow") if borrow_is_active else F.lit(0),
            active("daily_repay"),
        ).alias("active"),
        active("daily_supply").alias("active_supply"),
        active("daily_redeem").alias("active_redeem"),
        active("daily_borrow").alias("active_borrow"),
        active("daily_repay").alias("active_repay"),
        F.coalesce(F.col("prime.prime_user"), F.lit(0)).alias("prime_user"),
        F.coalesce(F.col("stake.staker"), F.lit(0)).alias("staker"),
        F.coalesce(F.col("multisig.flag"), F.lit(0)).alias("safe_multisig"),
        F.coalesce(F.col("emode.emode_flag"), F.lit(0)).alias("emode_user"),
        F.coalesce(F.col("emode.pool_id"), F.lit(0).cast("bigint")).alias("emode_group"),
    )
    keep = (
        F.col("pool").isNotNull()
        & F.col("vtoken").isNotNull()
        & (
            (F.coalesce("supply_balance_usd", F.lit(0.0)) > 0)
            | (F.coalesce("borrow_balance_usd", F.lit(0.0)) > 0)
            | (F.col("active") == 1)
        )
    )
    return out.where(keep).select(*USER_STATS_COLUMNS)

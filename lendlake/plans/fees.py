"""Borrower fees computed from events: interest, the protocol's share of it, and liquidation fees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.scalars import packed, scale_units, unpacked
from lendlake.operators.temporal import Lookup, asof_lookup, date_spine
from lendlake.plans import markets as M
from lendlake.plans import supply as S
from lendlake.plans.positions import user_borrow_balances
from lendlake.sources.tables import Sources

BORROWER = ("chain", "contract_address", "borrower")
MARKET = {"blockchain": "chain", "vtoken_address": "contract_address"}
FEES = ("interest_paid", "interest_paid_usd", "reserve_fee_usd", "liquidation_fee_usd")


def borrow_rates(protocol_events: DataFrame, dim: DataFrame) -> DataFrame:
    """Interest accrued by each market per day, as a share of its borrows (NULL without borrows)."""
    rate = F.when(F.col("token_borrows") > 0, F.col("interest_tokens") / F.col("token_borrows"))
    return S.daily_accruals(protocol_events, dim).select(*M.MARKET_KEYS, "day", rate.alias("borrow_rate"))


def debt_changes(src: Sources, dim: DataFrame) -> DataFrame:
    """Each borrower's debt, by the first day that starts with it.

    Debts are carried from the last day with a borrow or repay, and before the
    first such day from ``opening_debts``.
    """
    changes = user_borrow_balances(src.protocol_events.withColumn("account", packed("account")), dim).where("user is not null").select(
        F.col("blockchain").alias("chain"), F.col("vtoken_address").alias("contract_address"), F.col("user").alias("borrower"),
        "day", F.col("borrow_balance").alias("debt"), F.lit(False).alias("opening"))
    opening = M.of_markets(src.table("opening_debts").withColumn("borrower", packed("borrower")), dim, cols=["underlying_token_decimals"]).groupBy(
        *BORROWER).agg(F.max(F.struct("day", scale_units("account_borrows", "underlying_token_decimals").alias("debt"))).alias("last"))
    changes = changes.union(opening.select(*BORROWER, "last.day", "last.debt", F.lit(True)))
    first = F.min(F.when(~F.col("opening"), F.col("day"))).over(Window.partitionBy(*BORROWER))
    return changes.withColumn("first", first).where(~F.col("opening") | F.col("first").isNull() | (F.col("day") < F.col("first"))).select(
        *BORROWER, F.date_add("day", 1).alias("since"), F.struct("debt").alias("owed"))


def borrower_fees(src: Sources, run_date: dt.date) -> DataFrame:
    """Fees per borrower, market and day, and their running totals.

    A day's interest is the debt at its start times the market's borrow rate.
    It is valued at the day's price (NULL without one), and the reserve factor
    in force gives the protocol's share. Days without interest or liquidation
    fee have no row. ``next_update_day`` ends each row's validity.

    Debts and liquidations are dealt to tasks by borrower while they are still
    one row per change. The far more numerous days are then made, valued and
    summed where they are.
    """
    dim = M.dimension(src)
    keys = ["chain", "contract_address"]
    liquidations = src.liquidations.where((F.col("evt_block_date") <= F.lit(run_date)) & F.col("borrower").isNotNull())
    liquidated = M.of_markets(liquidations, dim, address="vtoken_address").groupBy(
        "chain", F.col("vtoken_address").alias("contract_address"), packed("borrower").alias("borrower"), F.col("evt_block_date").alias("since")
    ).agg(F.sum("liquidation_protocol_fee_usd").alias("fee"))
    changes = debt_changes(src, dim).where(F.col("since") <= F.lit(run_date)).unionByName(liquidated, allowMissingColumns=True)
    merged = changes.repartition(*BORROWER).groupBy(*BORROWER, "since").agg(
        F.first("owed", ignorenulls=True).alias("owed"), F.sum("fee").alias("fee"))
    w = Window.partitionBy(*BORROWER).orderBy("since")
    debts = merged.select(
        *BORROWER, "since", "fee", F.coalesce(F.last("owed", ignorenulls=True).over(w)["debt"], F.lit(0.0)).alias("debt"),
        F.coalesce(F.date_sub(F.lead("since").over(w), 1), F.lit(run_date)).alias("until"))
    until = F.when(F.col("debt") != 0, F.col("until")).otherwise(F.col("since"))
    days = date_spine(debts.where("debt != 0 or fee is not null"), F.col("since"), until)

    # Rates, prices and reserve factors are one small table of markets and days, which every task gets.
    factors = M.reserve_factor_history(src.param_events, dim, intervals=False)
    prices = M.daily_prices(dim, src.price_feeds, run_date).withColumnsRenamed(MARKET)
    values = asof_lookup(
        prices.select(*keys, "day", "price"), keys, "day", [Lookup(factors, "day", ["reserve_factor"], keys=["blockchain", "vtoken_address"])])
    market = borrow_rates(src.protocol_events, dim).withColumnsRenamed(MARKET).join(values, [*keys, "day"], "full")
    rows = days.join(F.broadcast(market), [*keys, "day"], "left").select(
        *BORROWER, "day", "price", "reserve_factor", F.coalesce(F.col("debt") * F.col("borrow_rate"), F.lit(0.0)).alias("interest_paid"),
        F.coalesce(F.when(F.col("day") == F.col("since"), F.col("fee")), F.lit(0.0)).alias("liquidation_fee_usd"),
    ).where("interest_paid != 0 or liquidation_fee_usd != 0")
    usd = F.col("interest_paid") * F.col("price")
    w = Window.partitionBy(*BORROWER).orderBy("day")
    return rows.select(
        *BORROWER, "day", "interest_paid", usd.alias("interest_paid_usd"), (usd * F.col("reserve_factor")).alias("reserve_fee_usd"),
        "liquidation_fee_usd",
    ).select(
        *BORROWER, "day", F.lead("day").over(w).alias("next_update_day"), *FEES,
        *[F.coalesce(F.sum(c).over(w), F.lit(0.0)).alias(f"cum_{c}") for c in FEES],
    ).withColumn("borrower", unpacked("borrower"))


def reconciled(computed: DataFrame, recorded: DataFrame) -> DataFrame:
    """Two tables of borrower fees side by side, per market, month and kind of fee.

    Borrowers count as only on one side if they paid a fee of the kind there in the month and none on the other.
    """
    sides = [
        rows.groupBy("chain", "contract_address", packed("borrower").alias("borrower"), F.trunc("day", "month").alias("month")).agg(*[
            F.struct(F.coalesce(F.sum(fee), F.lit(0.0)).alias("paid"), F.coalesce(F.max(F.col(fee) > 0), F.lit(False)).alias("any")).alias(f"{side}_{fee}")
            for fee in FEES])
        for side, rows in (("computed", computed), ("recorded", recorded))
    ]
    # The kinds of fee stay side by side until the borrowers are matched.
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*BORROWER, "month").agg(*[
        F.first(f"{side}_{fee}", ignorenulls=True).alias(f"{side}_{fee}") for side in ("computed", "recorded") for fee in FEES])
    fees = both.select(*BORROWER, "month", F.explode(F.array(*[
        F.struct(F.lit(fee).alias("fee"), *[F.coalesce(f"{side}_{fee}.{part}", F.lit(none)).alias(name)
                 for side in ("computed", "recorded") for part, none, name in (("paid", 0.0, side), ("any", False, f"{side}_any"))])
        for fee in FEES])).alias("x")).select(*BORROWER, "month", "x.*")
    return fees.groupBy("chain", "contract_address", "month", "fee").agg(
        F.sum("computed").alias("computed"), F.sum("recorded").alias("recorded"),
        (F.sum("computed") - F.sum("recorded")).alias("difference"),
        F.count_if(F.col("computed_any") & ~F.col("recorded_any") & F.col("borrower").isNotNull()).alias("only_computed"),
        F.count_if(F.col("recorded_any") & ~F.col("computed_any") & F.col("borrower").isNotNull()).alias("only_recorded"))

"""Loans: the times during which a borrower owes something in a market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.scalars import scale_units
from lendlake.operators.temporal import Lookup, asof_lookup
from lendlake.plans.markets import of_markets
from lendlake.sources.tables import Sources

BORROWER = ("chain", "contract_address", "borrower")
_LONG_AGO = dt.datetime(1970, 1, 1)


def loans(src: Sources, dim: DataFrame) -> DataFrame:
    """One row per loan: when it ran, amounts borrowed and repaid, peak debt and liquidations.

    A loan lasts while the debt is above 0. It has no ``opened_at`` if the debt is older than the
    events, and no ``closed_at`` if it isn't repaid. Rows that report one event count once.
    """
    events = of_markets(
        src.protocol_events.where(
            F.col("event_name").isin("Borrow", "RepayBorrow") & F.col("account").isNotNull() & F.col("account_borrows").isNotNull()),
        dim, cols=["underlying_token_decimals"])
    amount, debt = (scale_units(c, "underlying_token_decimals") for c in ("amount", "account_borrows"))
    once = events.groupBy("chain", "contract_address", F.col("account").alias("borrower"), "evt_tx_hash", "evt_index").agg(
        F.min(F.struct("source", "evt_block_time", "event_name", amount.alias("amount"), debt.alias("debt"))).alias("event"))
    opening = of_markets(src.table("opening_debts"), dim, cols=["underlying_token_decimals"]).groupBy(*BORROWER).agg(
        F.max(debt).alias("debt")).where("debt > 0")

    # The opening debt stands before all events, as one without a time.
    rows = once.select(*BORROWER, "event.evt_block_time", "evt_index", "evt_tx_hash", "event.event_name", "event.amount", "event.debt").unionByName(
        opening, allowMissingColumns=True)
    order = Window.partitionBy(*BORROWER).orderBy(F.asc_nulls_first("evt_block_time"), "evt_index", "evt_tx_hash")
    rows = rows.withColumn("before", F.coalesce(F.lag("debt").over(order), F.lit(0.0)))
    opens, closes = (F.col("before") <= 0) & (F.col("debt") > 0), (F.col("before") > 0) & (F.col("debt") <= 0)
    rows = rows.withColumn("loan_no", F.count_if(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))

    def flow(name: str):
        return F.coalesce(F.sum(F.when(F.col("event_name") == name, F.col("amount"))), F.lit(0.0))

    found = rows.where("before > 0 or debt > 0").groupBy(*BORROWER, "loan_no").agg(
        F.min(F.when(opens, F.col("evt_block_time"))).alias("opened_at"), F.max(F.when(closes, F.col("evt_block_time"))).alias("closed_at"),
        flow("Borrow").alias("borrowed"), flow("RepayBorrow").alias("repaid"), F.max("debt").alias("peak_debt"))

    # A liquidation belongs to the last loan opened before it, unless that was closed by then.
    began = found.select(*BORROWER, "loan_no", "closed_at", F.coalesce("opened_at", F.lit(_LONG_AGO).cast("timestamp")).alias("began"))
    liquidated = src.liquidations.select("chain", F.col("vtoken_address").alias("contract_address"), "borrower", "evt_block_time")
    counts = asof_lookup(
        liquidated, BORROWER, "evt_block_time", [Lookup(began, "began", ["loan_no", "closed_at"], tie_break=[F.col("loan_no")])], strict=True
    ).where("loan_no is not null and (closed_at is null or evt_block_time <= closed_at)").groupBy(*BORROWER, "loan_no").agg(
        F.count("*").alias("liquidations"))
    return found.join(counts, [*BORROWER, "loan_no"], "left").select(
        F.col("chain").alias("blockchain"), F.col("contract_address").alias("vtoken_address"), "borrower", "loan_no", "opened_at", "closed_at",
        "borrowed", "repaid", "peak_debt", F.coalesce("liquidations", F.lit(0)).alias("liquidations"))

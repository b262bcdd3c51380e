"""Reports over the four stored tables, each taking (spark, source folder).

Reports read the stored output tables (building them first when absent), so a
dashboard refresh costs one aggregation over a day-partitioned table. All
groupings are plain aggregates, which Spark combines map-side before the
shuffle; per-market top-k uses ``row_number`` with a rank filter, which Spark
turns into a per-partition top-k before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import month_start, packed, scale_units, unpacked, utc_day
from lendlake.jobs import Context
from lendlake.operators.temporal import date_spine
from lendlake.plans import ledger as L
from lendlake.plans import markets as M
from lendlake.plans import positions as P
from lendlake.plans import supply as S
from lendlake.plans.fees import borrow_rates, borrower_fees, reconciled
from lendlake.plans.loans import loans
from lendlake.schemas import OUTPUTS
from lendlake.stages import stored_or_built


def _table(spark, source_dir, name, run_date=None, warehouse=None) -> tuple[Context, DataFrame]:
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    return ctx, stored_or_built(ctx, name)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def protocol_daily_totals(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Protocol-wide daily totals per chain: supply, borrows and revenue in USD."""
    _, stats = _table(spark, source_dir, "daily_market_stats", run_date, warehouse)
    return stats.groupBy("blockchain", "day").agg(
        F.count(F.lit(1)).alias("markets"),
        *[
            F.sum(c).alias(c)
            for c in (
                "usd_supply", "usd_borrows", "reserve_revenue", "liquidation_revenue",
                "reserve_revenue_acum", "liquidation_revenue_acum",
            )
        ],
    )


def pool_daily_totals(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily totals per chain and pool: supply, borrows, liquidity and revenue in USD."""
    _, stats = _table(spark, source_dir, "daily_market_stats", run_date, warehouse)
    return stats.groupBy("blockchain", "pool", "day").agg(
        F.count(F.lit(1)).alias("markets"),
        *[
            F.sum(c).alias(c)
            for c in ("usd_supply", "usd_borrows", "usd_liquidity", "reserve_revenue", "liquidation_revenue")
        ],
    )


def market_utilization(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Share of each market's supplied tokens that is borrowed, per day."""
    _, stats = _table(spark, source_dir, "daily_market_stats", run_date, warehouse)
    return stats.select(
        "blockchain",
        "vtoken_address",
        "day",
        "token_supply",
        "token_borrows",
        F.when(F.col("token_supply") > 0, F.col("token_borrows") / F.col("token_supply")).alias("utilization"),
    )


def revenue_by_pool_monthly(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Monthly reserve and liquidation revenue per chain and pool in USD."""
    _, stats = _table(spark, source_dir, "daily_market_stats", run_date, warehouse)
    return stats.groupBy("blockchain", "pool", month_start("day").alias("month")).agg(
        F.sum("reserve_revenue").alias("reserve_revenue"),
        F.sum("liquidation_revenue").alias("liquidation_revenue"),
        F.count_distinct("vtoken_address").alias("markets"),
    )


def latest_market_snapshot(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """The most recent daily_market_info row of every market."""
    _, info = _table(spark, source_dir, "daily_market_info", run_date, warehouse)
    return M.latest_market_snapshot(info)


def liquidations_by_chain_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily liquidation count, distinct borrowers, repaid USD and protocol fee per chain."""
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    return ctx.src.liquidations.groupBy("chain", F.col("evt_block_date").alias("day")).agg(
        F.count(F.lit(1)).alias("liquidations"),
        F.count_distinct("borrower").alias("borrowers"),
        F.sum("repay_amount_usd").alias("repay_amount_usd"),
        F.sum("liquidation_protocol_fee_usd").alias("protocol_fee_usd"),
    )


# Ledger reports ------------------------------------------------------------------

def _lending() -> Column:
    return F.col("action").isin(*C.LENDING_ACTIONS)


def daily_active_accounts(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Accounts acting in each market per day: lending accounts and all ledger accounts."""
    _, ledger = _table(spark, source_dir, "all_user_transactions", run_date, warehouse)
    keys = ["chain", "vtoken_address", "day"]
    accounts = ledger.groupBy("chain", "vtoken_address", F.col("evt_block_date").alias("day"), "user").agg(
        F.max(_lending()).alias("lends"), F.count("*").alias("actions")
    )
    return accounts.groupBy(*keys).agg(
        F.count(F.when(F.col("lends"), F.col("user"))).alias("lending_accounts"),
        F.count("user").alias("all_accounts"),
        F.sum("actions").alias("actions"),
    )


def new_accounts_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Accounts seen for the first time per chain and day, with the running total."""
    _, ledger = _table(spark, source_dir, "all_user_transactions", run_date, warehouse)
    known = ledger.where(F.col("user").isNotNull())
    first = known.groupBy("chain", "user").agg(F.min("evt_block_date").alias("day"))
    daily = first.groupBy("chain", "day").agg(F.count(F.lit(1)).alias("new_accounts"))
    w = Window.partitionBy("chain").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_accounts", F.sum("new_accounts").over(w))


def cohort_retention_monthly(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Monthly retention of account cohorts by month of first lending action on a chain."""
    _, ledger = _table(spark, source_dir, "all_user_transactions", run_date, warehouse)
    active = (
        ledger.where(_lending() & F.col("user").isNotNull())
        .select("chain", "user", month_start("evt_block_date").alias("activity_month"))
        .distinct()
    )
    w = Window.partitionBy("chain", "user")
    with_cohort = active.withColumn("cohort_month", F.min("activity_month").over(w))
    sizes = with_cohort.where(F.col("activity_month") == F.col("cohort_month")).groupBy(
        "chain", "cohort_month"
    ).agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = with_cohort.groupBy("chain", "cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_accounts")
    )
    return retained.join(sizes, ["chain", "cohort_month"]).select(
        "chain",
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_accounts",
    )


def account_summary(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Lifetime activity per account and chain."""
    _, ledger = _table(spark, source_dir, "all_user_transactions", run_date, warehouse)
    ledger = ledger.withColumns({"user": packed("user"), "tx_hash": packed("tx_hash")})
    return ledger.groupBy("chain", "user").agg(
        F.min("evt_block_date").alias("first_day"),
        F.max("evt_block_date").alias("last_day"),
        F.count_distinct("vtoken_address").alias("markets"),
        F.count_distinct(F.when(_lending(), F.col("tx_hash"))).alias("lending_txs"),
        F.count(F.when(F.col("action").isin(*C.TRANSFER_ACTIONS), F.lit(1))).alias("transfer_rows"),
        F.coalesce(F.sum(F.when(F.col("action") == "supply", F.col("amount_usd"))), F.lit(0.0)).alias(
            "supplied_usd"
        ),
    ).withColumn("user", unpacked("user"))


def approx_active_accounts(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Estimated distinct lending accounts per chain and day, within 5% of the exact count.

    The sketch keeps small sets nearly exactly, and 2^14 registers otherwise,
    for a standard error under 1%.
    """
    _, ledger = _table(spark, source_dir, "all_user_transactions", run_date, warehouse)
    sketch = F.hll_sketch_agg("user", F.lit(14))
    return ledger.where(_lending()).groupBy("chain", F.col("evt_block_date").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("active_accounts")
    )


# Position reports -----------------------------------------------------------------


def _on_run_date(spark, source_dir, run_date=None, warehouse=None) -> tuple[Context, DataFrame]:
    ctx, stats = _table(spark, source_dir, "daily_user_stats", run_date, warehouse)
    return ctx, stats.where(F.col("day") == F.lit(ctx.run_date))


def top_suppliers(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """The ten largest supply positions of each market on the run date."""
    _, rows = _on_run_date(spark, source_dir, run_date, warehouse)
    w = Window.partitionBy("blockchain", "vtoken_address").orderBy(
        F.col("supply_balance_usd").desc(), F.col("user").asc()
    )
    return (
        rows.where(F.col("supply_balance_usd") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 10)
        .select("blockchain", "vtoken_address", "rank", "user", "supply_balance", "supply_balance_usd")
    )


def holder_concentration(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Share of each market's supplied USD held by its ten largest positions."""
    _, rows = _on_run_date(spark, source_dir, run_date, warehouse)
    rows = rows.where(F.col("supply_balance_usd") > 0)
    totals = rows.groupBy("blockchain", "vtoken_address").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("supply_balance_usd").alias("total_usd")
    )
    w = Window.partitionBy("blockchain", "vtoken_address").orderBy(
        F.col("supply_balance_usd").desc(), F.col("user").asc()
    )
    top = (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 10)
        .groupBy("blockchain", "vtoken_address")
        .agg(F.sum("supply_balance_usd").alias("top10_usd"))
    )
    return totals.join(top, ["blockchain", "vtoken_address"]).select(
        "blockchain",
        "vtoken_address",
        "positions",
        "total_usd",
        "top10_usd",
        (F.col("top10_usd") / F.col("total_usd")).alias("top10_share"),
    )


def open_positions(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Positions with a positive USD supply or borrow balance on the run date."""
    _, rows = _on_run_date(spark, source_dir, run_date, warehouse)
    return rows.where((_zero("supply_balance_usd") > 0) | (_zero("borrow_balance_usd") > 0)).select(
        "user", "blockchain", "vtoken_address", "vtoken", "pool", "supply_balance", "supply_balance_usd",
        "borrow_balance", "borrow_balance_usd", "prime_user", "emode_user",
    )


def approx_balance_quantiles(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD supply balances per market.

    ``percentile_approx`` keeps a bounded sketch per market and returns actual
    balances; with accuracy 10000 the rank error is at most 0.01% of positions.
    """
    _, rows = _on_run_date(spark, source_dir, run_date, warehouse)
    q = F.percentile_approx("supply_balance_usd", [0.5, 0.9, 0.99], 10000)
    return (
        rows.where(F.col("supply_balance_usd") > 0)
        .groupBy("blockchain", "vtoken_address")
        .agg(F.count(F.lit(1)).alias("positions"), q.alias("q"))
        .select(
            "blockchain",
            "vtoken_address",
            "positions",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def user_portfolio_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Each account's daily totals across its markets on a chain."""
    _, stats = _table(spark, source_dir, "daily_user_stats", run_date, warehouse)
    g = stats.groupBy("blockchain", "user", "day").agg(
        F.count(F.lit(1)).alias("markets"),
        F.sum(_zero("supply_balance_usd")).alias("supply_usd"),
        F.sum(_zero("borrow_balance_usd")).alias("borrow_usd"),
        F.max("prime_user").alias("prime_user"),
    )
    return g.select(
        "blockchain", "user", "day", "markets", "supply_usd", "borrow_usd",
        (F.col("supply_usd") - F.col("borrow_usd")).alias("net_usd"), "prime_user",
    )


def segment_supply_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily positions, accounts and USD balances per chain for account segments."""
    _, stats = _table(spark, source_dir, "daily_user_stats", run_date, warehouse)
    segments = F.array_compact(
        F.array(
            F.lit("all"),
            F.when(F.col("prime_user") == 1, F.lit("prime")),
            F.when(F.col("staker") == 1, F.lit("staker")),
            F.when(F.col("safe_multisig") == 1, F.lit("multisig")),
            F.when(F.col("emode_user") == 1, F.lit("emode")),
        )
    )
    keys = ["blockchain", "day", "segment"]
    totals = stats.select("*", F.explode(segments).alias("segment")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(_zero("supply_balance_usd")).alias("supply_usd"),
        F.sum(_zero("borrow_balance_usd")).alias("borrow_usd"),
    )
    # Only accounts have to meet to be counted once: one short row each per day, however many segments they are in.
    names = ("all", "prime", "staker", "multisig", "emode")
    member = F.bit_or(reduce(Column.__add__, [F.when(F.array_contains(segments, n), F.lit(1 << i)).otherwise(F.lit(0)) for i, n in enumerate(names)]))
    accounts = stats.where(F.col("user").isNotNull()).groupBy("blockchain", "day", packed("user").alias("user")).agg(member.alias("member"))
    counted = accounts.groupBy("blockchain", "day").agg(*[F.count_if(F.col("member").bitwiseAND(1 << i) != 0).alias(n) for i, n in enumerate(names)])
    per_segment = counted.select("blockchain", "day", F.explode(F.create_map(
        *[x for n in names for x in (F.lit(n), F.col(n))])).alias("segment", "accounts"))
    same = reduce(Column.__and__, [F.col(f"t.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys])
    return totals.alias("t").join(per_segment.alias("a"), same, "left").select(
        *[f"t.{k}" for k in keys], "positions", F.coalesce("accounts", F.lit(0)).alias("accounts"), "supply_usd", "borrow_usd")


def position_counts_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Daily supplying, borrowing and active positions per market, with USD balances."""
    _, stats = _table(spark, source_dir, "daily_user_stats", run_date, warehouse)
    return stats.groupBy("blockchain", "vtoken_address", "day").agg(
        F.count(F.when(F.col("supply_balance_usd") > 0, F.lit(1))).alias("suppliers"),
        F.count(F.when(F.col("borrow_balance_usd") > 0, F.lit(1))).alias("borrowers"),
        F.count(F.when(F.col("active") == 1, F.lit(1))).alias("active_positions"),
        F.sum(_zero("supply_balance_usd")).alias("supply_usd"),
        F.sum(_zero("borrow_balance_usd")).alias("borrow_usd"),
    )


def fees_paid_monthly(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Monthly interest, reserve and liquidation fees paid by borrowers per market."""
    _, stats = _table(spark, source_dir, "daily_user_stats", run_date, warehouse)
    return stats.groupBy("blockchain", "vtoken_address", month_start("day").alias("month")).agg(
        F.sum("daily_interest_paid_usd").alias("interest_paid_usd"),
        F.sum("daily_reserve_fee_usd").alias("reserve_fee_usd"),
        F.sum("daily_liquidation_fee_usd").alias("liquidation_fee_usd"),
        F.count_distinct(F.when(F.col("daily_interest_paid_usd") > 0, F.col("user"))).alias("borrowers"),
    )


def borrower_fee_accrual(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Interest, reserve fee and liquidation fee of every borrower per market and day.

    Computed from the borrowers' events; see :func:`lendlake.plans.fees.borrower_fees`.
    """
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    return borrower_fees(ctx.src, ctx.run_date)


def market_rates_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Supply and borrow rate of each market per day, as fractions per day.

    Supply grows with the exchange rate, spread over the days since the last
    known rate; borrows grow by the interest accrued on the day.
    """
    src = Context.open(spark, source_dir, run_date, warehouse).src
    dim = M.dimension(src)
    last = Window.partitionBy("blockchain", "vtoken_address").orderBy("day")
    before, days = F.lag("exchange_rate").over(last), F.date_diff("day", F.lag("day").over(last))
    growth = F.pow(F.col("exchange_rate") / before, 1 / days) - 1
    supply = M.exchange_rate_history(src.rate_calls, dim, intervals=False).select(
        "blockchain", "vtoken_address", "day",
        F.when((F.col("exchange_rate") > 0) & (before > 0), growth).alias("supply_rate"),
    )
    keys = ["blockchain", "vtoken_address", "day"]
    return supply.join(borrow_rates(src.protocol_events, dim), keys, "full")


def fee_reconciliation(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Borrower fees computed from events against the recorded ones, per market, month and kind of fee."""
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    recorded = ctx.src.borrower_fees.where(F.col("day") <= F.lit(ctx.run_date))
    return reconciled(borrower_fees(ctx.src, ctx.run_date), recorded)


def collateral_at_risk(spark, source_dir, run_date=None, warehouse=None, share: float = 0.8) -> DataFrame:
    """Accounts whose debt exceeds ``share`` of their collateral in a pool, with the USD that liquidators could repay.

    Liquidators get a bonus on what they repay, so collateral pays for less debt than it is worth.
    """
    ctx, rows = _on_run_date(spark, source_dir, run_date, warehouse)
    bonus = stored_or_built(ctx, "daily_market_info").where(F.col("day") == F.lit(ctx.run_date)).select(
        "blockchain", "vtoken_address", "liquidation_mantissa")
    supply, debt = (F.greatest(_zero(c), F.lit(0.0)) for c in ("supply_balance_usd", "borrow_balance_usd"))
    accounts = rows.join(bonus, ["blockchain", "vtoken_address"], "left").groupBy("blockchain", "pool", "user").agg(
        F.sum(supply).alias("collateral_usd"), F.sum(debt).alias("debt_usd"),
        F.sum(supply / F.greatest(_zero("liquidation_mantissa"), F.lit(1.0))).alias("covered"))
    return accounts.where(F.round(F.col("debt_usd") - share * F.col("collateral_usd"), 3) > 0).select(
        "blockchain", "pool", "user", "collateral_usd", "debt_usd",
        F.when(F.col("collateral_usd") > 0, F.col("debt_usd") / F.col("collateral_usd")).alias("debt_share"),
        F.least("covered", "debt_usd").alias("repayable_usd"))


def supply_change_drivers(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Why each market's USD supply changed since its previous priced day.

    The change is split into net deposits, interest earned on what was there, and the token's price.
    """
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    info = stored_or_built(ctx, "daily_market_info").where(F.col("day") <= F.lit(ctx.run_date))
    v, r, p = (F.col(c) for c in ("vtoken_supply", "exchange_rate", "price"))
    before = Window.partitionBy("blockchain", "vtoken_address").orderBy("day")
    v0, r0, p0 = (F.lag(c).over(before) for c in (v, r, p))
    return S.market_day_states(info, ctx.src, ctx.dim).select(
        "blockchain", "vtoken_address", "day", F.lag("day").over(before).alias("previous_day"),
        (v * r * p - v0 * r0 * p0).alias("change_usd"), ((v - v0) * r * p).alias("deposits_usd"),
        (v0 * (r - r0) * p).alias("interest_usd"), (v0 * r0 * (p - p0)).alias("price_usd"),
    ).where("previous_day is not null")


def loan_history(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Every loan from the first borrowing to full repayment; see :func:`lendlake.plans.loans.loans`."""
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    return loans(ctx.src, ctx.dim)


def liquidator_activity_daily(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Liquidations, distinct borrowers and repaid USD per liquidator, chain and day."""
    rows = Context.open(spark, source_dir, run_date, warehouse).src.liquidations
    return rows.groupBy("chain", "liquidator", F.col("evt_block_date").alias("day")).agg(
        F.count("*").alias("liquidations"),
        F.count_distinct("borrower").alias("borrowers"),
        F.sum("repay_amount_usd").alias("repay_amount_usd"),
    )


def reserve_factor_changes(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Every change of a market's reserve factor with the value before it.

    Setting the same value again is no change. Of events at one place in the
    chain, the largest value counts.
    """
    src = Context.open(spark, source_dir, run_date, warehouse).src
    set_events = M.of_markets(
        src.param_events.where((F.col("event_name") == "NewReserveFactor") & F.col("new_mantissa").isNotNull()),
        M.dimension(src),
    )
    market = ["chain", "contract_address"]
    one = set_events.groupBy(*market, "evt_block_time", "evt_index").agg(
        F.max(F.struct("new_mantissa", "evt_tx_hash")).alias("set")
    )
    before = F.lag("set.new_mantissa").over(Window.partitionBy(*market).orderBy("evt_block_time", "evt_index"))
    return one.withColumn("before", before).where(~F.col("set.new_mantissa").eqNullSafe(F.col("before"))).select(
        F.col("chain").alias("blockchain"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("evt_block_time").alias("changed_at"),
        "evt_index",
        "set.evt_tx_hash",
        scale_units("before", C.MANTISSA_DECIMALS).alias("previous_reserve_factor"),
        scale_units("set.new_mantissa", C.MANTISSA_DECIMALS).alias("reserve_factor"),
    )


def price_drop_stress(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Debt left without collateral on the run date if the price of one token fell.

    Supply covers debt only within one pool. Only accounts that hold the token
    are valued again for each drop; the others add the same shortfall to all.
    """
    _, rows = _on_run_date(spark, source_dir, run_date, warehouse)
    user, account, token = ["blockchain", "user"], ["blockchain", "user", "pool"], "underlying_token_address"
    # An account's few positions meet once; all that follows is worked out where they are.
    net = (_zero("borrow_balance_usd") - F.greatest(_zero("supply_balance_usd"), F.lit(0.0))).alias("net")
    rows = rows.select("blockchain", packed("user").alias("user"), "pool", token, net).repartition(*user)

    def short(net: Column) -> Column:
        return F.greatest(net, F.lit(0.0))

    # An account counts once on a chain, in however many pools it falls short.
    def is_short(net: Column) -> Column:
        return (F.round(net, 3) > 0).cast("int")

    in_pool, of_user = Window.partitionBy(*account), Window.partitionBy(*user)
    held = rows.groupBy(*account, token).agg(F.sum("net").alias("held")).select(
        "*", F.sum("held").over(in_pool).alias("net"), (F.row_number().over(in_pool.orderBy(token)) == 1).cast("int").alias("once"))
    held = held.select(
        "*", F.sum(short(F.col("net")) * F.col("once")).over(of_user).alias("usd"),
        F.sum(is_short(F.col("net")) * F.col("once")).over(of_user).alias("pools"),
        (F.row_number().over(of_user.orderBy("pool", token)) == 1).alias("first"))
    drop = F.explode(F.array(*[F.lit(p) for p in (0, 25, 50, 75)])).alias("price_drop_pct")
    after = F.col("net") - F.col("held") * F.col("price_drop_pct") / 100
    moved = held.select("*", drop).groupBy(*user, token, "price_drop_pct").agg(
        F.sum(short(after) - short(F.col("net"))).alias("usd_change"),
        F.sum(is_short(after) - is_short(F.col("net"))).alias("pool_change"),
        F.max("usd").alias("usd"), F.max("pools").alias("pools"), F.max("first").alias("first"))
    counted = F.col("first") & (F.col("price_drop_pct") == 0)
    tokens = moved.groupBy("blockchain", token, "price_drop_pct").agg(
        F.sum("usd_change").alias("usd_change"),
        F.sum((F.col("pools") + F.col("pool_change") > 0).cast("int") - (F.col("pools") > 0).cast("int")).alias("account_change"),
        F.coalesce(F.sum(F.when(counted, F.col("usd"))), F.lit(0.0)).alias("usd"),
        F.count_if(counted & (F.col("pools") > 0)).alias("accounts"))
    chain = Window.partitionBy("blockchain")
    return tokens.select(
        "blockchain", token, "price_drop_pct",
        (F.sum("accounts").over(chain) + F.col("account_change")).alias("accounts"),
        (F.sum("usd").over(chain) + F.col("usd_change")).alias("shortfall_usd"))


def _repeated_keys(table: DataFrame, keys: list[str], day: str) -> DataFrame:
    """How many rows of a table partitioned by ``day`` repeat the keys of another one.

    Hashes of the keys, far shorter than these, tell the days that may have
    repeats. Only those days are then grouped by the keys themselves.
    """
    hashes = table.groupBy(day, F.xxhash64(*keys).alias("hash")).count().where("count > 1")
    days = [r[0] for r in hashes.select(day).distinct().collect()]
    suspect = F.col(day).isin([d for d in days if d]) | (F.col(day).isNull() if None in days else F.lit(False))
    return table.where(suspect).groupBy(*keys).count().agg(F.sum(F.col("count") - 1).alias("repeated_key"))


def validate_outputs(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Count rows of the stored tables that lack a key, a value or their market day."""
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    tables = {name: stored_or_built(ctx, name) for name in C.OUTPUT_TABLES}
    info = tables["daily_market_info"].select(
        F.col("blockchain").alias("i_chain"), F.col("vtoken_address").alias("i_address"), F.col("day").alias("i_day")
    ).distinct()
    negative = {"daily_market_stats": "usd_supply", "daily_user_stats": "supply_balance_usd"}
    missing = {"daily_market_info": "exchange_rate", "daily_market_stats": "usd_supply"}
    found = []
    for name, table in tables.items():
        chain, day = "chain" if "chain" in table.columns else "blockchain", OUTPUTS[name][1]
        keys = [chain, "vtoken_address", day, *(["user"] if "user" in table.columns else [])]
        checks = {"null_key": reduce(Column.__or__, [F.col(k).isNull() for k in keys])}
        if name in missing:
            checks["no_value"] = F.col(missing[name]).isNull()
        if name in negative:
            checks["negative_supply"] = F.round(negative[name], 3) < 0
        if name != "daily_market_info":
            listed = (F.col(chain) == info["i_chain"]) & (F.col("vtoken_address") == info["i_address"]) & (F.col(day) == info["i_day"])
            table = table.join(info, listed, "left")
            checks["no_market_day"] = F.col("i_day").isNull()
        counts = [table.agg(*[F.sum(F.coalesce(c, F.lit(False)).cast("long")).alias(k) for k, c in checks.items()])]
        if name != "all_user_transactions":
            counts.append(_repeated_keys(tables[name], keys, day))
        found += [counted.select(F.lit(name).alias("table_name"), F.explode(F.create_map(
            *[x for k in counted.columns for x in (F.lit(k), F.coalesce(k, F.lit(0)))])).alias("check_name", "failed_rows"))
            for counted in counts]
    return reduce(DataFrame.unionByName, found)


def price_anomalies(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Feed prices more than ten times off the median of the 30 days before.

    Prices are first counted per series, day and value, so a feed of minutes is
    reduced before each day's counts go to the 30 days that they are level for.
    """
    prices = Context.open(spark, source_dir, run_date, warehouse).src.price_feeds.withColumn("day", utc_day("timestamp"))
    series = ["feed", "blockchain", "contract_address", "symbol"]
    counts = prices.groupBy(*series, "day", "price").agg(F.count("*").alias("n"))
    ahead = counts.select(*series, "price", "n", F.explode(
        F.sequence(F.date_add("day", 1), F.date_add("day", 30))).alias("day"))
    levels = ahead.groupBy(*series, "day").agg(F.percentile("price", 0.5, F.col("n")).alias("level"))
    same = reduce(Column.__and__, [F.col(f"p.{c}").eqNullSafe(F.col(f"l.{c}")) for c in [*series, "day"]])
    ratio = F.col("price") / F.col("level")
    return prices.alias("p").join(levels.where("level > 0").alias("l"), same).where(
        (F.col("price") > 10 * F.col("level")) | (F.col("price") < F.col("level") / 10)
    ).select(*[F.col(f"p.{c}") for c in series], "timestamp", "price", "level", ratio.alias("ratio"))


def user_interest_earned(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Interest earned by every supply position per day, with running totals.

    vTokens held before the day earn the growth of the market's exchange rate
    since the day before.
    """
    ctx, ledger = _table(spark, source_dir, "all_user_transactions", run_date, warehouse)
    src, dim = ctx.src, M.dimension(ctx.src)
    keys = ["blockchain", "vtoken_address"]
    rates = M.exchange_rate_history(src.rate_calls, dim)
    until = F.least(F.coalesce(F.date_sub("next_update_day", 1), F.lit(ctx.run_date)), F.lit(ctx.run_date))
    days = date_spine(rates, F.col("day"), until, "on")
    growth = days.select(*keys, F.col("on").alias("day"), (F.col("exchange_rate") - F.lag("exchange_rate").over(
        Window.partitionBy(*keys).orderBy("on"))).alias("growth"))
    priced = growth.join(M.daily_prices(dim, src.price_feeds, ctx.run_date), [*keys, "day"], "full")
    # What one vToken held since the first day has earned, in tokens and USD.
    so_far = Window.partitionBy(*keys).orderBy("day")
    market = priced.select(
        *keys, "day", "growth", "price", F.sum(_zero("growth")).over(so_far).alias("tokens"),
        F.sum(F.coalesce(F.col("growth") * F.col("price"), F.lit(0.0))).over(so_far).alias("usd"))
    return _interest_earned(P.user_daily_flows(ledger.where(F.col("user").isNotNull())), market, ctx.run_date)


def _interest_earned(flows: DataFrame, market: DataFrame, run_date) -> DataFrame:
    """Daily and total interest of positions, from what one vToken earned by each market day.

    Totals are summed over the days with movements only. In between, a total
    grows by the balance times what a vToken earned since, so the far more
    numerous rows of all days are neither sorted nor shuffled.
    """
    position, keys = [*P.POSITION], ["blockchain", "vtoken_address"]
    in_order = Window.partitionBy(*position).orderBy("since")
    spans = P.user_supply_balances(flows).where(F.col("day") <= F.lit(run_date)).select(
        *position, F.col("day").alias("since"), F.greatest(_zero("supply_balance_vtoken"), F.lit(0.0)).alias("held"),
        F.least(F.coalesce(F.date_sub("next_update_day", 1), F.lit(run_date)), F.lit(run_date)).alias("until"))
    start = market.select(*keys, F.col("day").alias("since"), F.col("tokens").alias("tokens0"), F.col("usd").alias("usd0"))
    known = spans.join(start, [*keys, "since"], "left").fillna(0.0, ["tokens0", "usd0"])
    before = F.coalesce(F.lag("held").over(in_order), F.lit(0.0))
    steps = known.select("*", before.alias("before"), *[
        (before * (F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0.0)))).alias(f"{c}_step") for c in ("tokens0", "usd0")])
    totals = steps.select("*", *[F.sum(f"{c}_step").over(in_order).alias(f"{c}_total") for c in ("tokens0", "usd0")])
    days = date_spine(totals, F.col("since"), F.col("until")).join(market, [*keys, "day"], "left")
    # vTokens earn from the day after they arrive.
    earned = F.when(F.col("day") == F.col("since"), F.col("before")).otherwise(F.col("held")) * _zero("growth")
    return days.select(
        *position, "day", earned.alias("daily_interest_earned"), (earned * F.col("price")).alias("daily_interest_earned_usd"),
        (F.col("tokens0_total") + F.col("held") * (F.coalesce("tokens", "tokens0") - F.col("tokens0"))).alias("cum_interest_earned"),
        (F.col("usd0_total") + F.col("held") * (F.coalesce("usd", "usd0") - F.col("usd0"))).alias("cum_interest_earned_usd"),
    )


def supplier_reward_shares(spark, source_dir, run_date=None, warehouse=None) -> DataFrame:
    """Each supplier's share of a market's monthly rewards, by balance weighted with time held.

    Months run to the end of the run date. A negative balance counts as 0 while
    it lasts.
    """
    ctx = Context.open(spark, source_dir, run_date, warehouse)
    end = F.to_timestamp(F.date_add(F.lit(ctx.run_date), 1))
    legs = L.transfer_legs(ctx.src.token_transfers, M.dimension(ctx.src)).where(F.col("evt_block_time") < end)
    position = ["chain", "vtoken_address", "user"]
    signed = F.when(F.col("action") == "transfer in", F.col("amount_vtoken")).otherwise(-F.col("amount_vtoken"))
    moves = legs.groupBy(*position, F.col("evt_block_time").alias("at")).agg(F.sum(signed).alias("moved"))
    w = Window.partitionBy(*position).orderBy("at")
    spans = moves.select(
        *position, "at", F.coalesce(F.lead("at").over(w), end).alias("until"),
        F.greatest(F.sum("moved").over(w), F.lit(0.0)).alias("balance"),
    )
    # Split each span at the starts of the months it reaches into.
    months = F.sequence(month_start("at"), month_start(F.col("until") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 MONTH"))
    parts = spans.withColumn("month", F.explode(months)).withColumn("next", F.to_timestamp(F.add_months("month", 1)))
    seconds = F.unix_micros(F.least("until", "next")) - F.unix_micros(F.greatest("at", F.to_timestamp("month")))
    whole = F.unix_micros(F.least(F.lit(end), F.col("next"))) - F.unix_micros(F.to_timestamp("month"))
    mean = parts.groupBy(*position, "month").agg(F.sum(F.col("balance") * seconds / whole).alias("time_weighted_vtokens"))
    total = mean.groupBy("chain", "vtoken_address", "month").agg(F.sum("time_weighted_vtokens").alias("total"))
    share = F.when(F.col("total") > 0, F.col("time_weighted_vtokens") / F.col("total"))
    return mean.join(total, ["chain", "vtoken_address", "month"]).select(
        "chain", "vtoken_address", "month", "user", "time_weighted_vtokens", share.alias("reward_share"))

"""How far the market figures first published for a day are off since late events arrived.

Events are reduced to one row per market, event day and day from which on they are part of the
published figures. Everything after that works on these few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake import config as C
from lendlake.functions.scalars import scale_units, utc_day
from lendlake.operators.temporal import Lookup, asof_lookup, date_spine
from lendlake.plans.markets import MARKET_KEYS, of_markets
from lendlake.plans.supply import EXACT_BELOW

_UNITS = "decimal(38,0)"


def published_from(day: Column, ingested_at: Column) -> Column:
    """The first day whose published figures hold a row of ``day`` that arrived at ``ingested_at``.

    Figures of a day are published by the last daily run that covers it, from the rows that had
    arrived before. A row without an arrival time counts as being in time.
    """
    hours = 24 * C.LAST_RUN_OFFSET_DAYS + C.LAST_RUN_HOUR_UTC
    return F.greatest(day, F.date_add(F.to_date(ingested_at - F.expr(f"INTERVAL {hours} HOURS")), 1))


def arrivals(protocol_events: DataFrame, legacy: DataFrame, dim: DataFrame) -> DataFrame:
    """Movements and accruals of each market by event day and first day of publication.

    ``legacy`` holds decoded logs with their ``ingested_at``. vTokens are summed as exact integers, so
    that the order of arrival makes no difference; only huge log amounts are summed as doubles.
    """
    name = F.col("event_name")
    accrues = name == "AccrueInterest"
    events = of_markets(
        protocol_events.where(name.isin("Mint", "MintBehalf", "Redeem", "AccrueInterest")), dim, cols=["underlying_token_decimals"])
    moved = F.when(name == "Redeem", -F.col("vtokens")).when(~accrues, F.col("vtokens"))
    rows = events.select(
        F.col("chain").alias("blockchain"), F.col("contract_address").alias("vtoken_address"), F.col("evt_block_date").alias("day"),
        "ingested_at", moved.cast(_UNITS).alias("units"), accrues.alias("accrues"),
        *[F.when(accrues, scale_units(c, "underlying_token_decimals")).alias(to) for c, to in (("total_borrows", "borrows"), ("amount", "interest"))])
    amount = F.col("amount_vtoken_double") * F.when(F.col("action") == "redeem", -1).otherwise(1)
    small = F.abs(amount) < EXACT_BELOW
    logs = legacy.select(
        F.col("chain").alias("blockchain"), "vtoken_address", utc_day("evt_block_time").alias("day"), "ingested_at",
        F.when(small, amount).cast(_UNITS).alias("units"), F.when(~small, amount).alias("large"), F.lit(False).alias("accrues"))
    return rows.unionByName(logs, allowMissingColumns=True).groupBy(
        *MARKET_KEYS, "day", published_from(F.col("day"), F.col("ingested_at")).alias("known")
    ).agg(
        F.count(F.lit(1)).alias("events"), F.sum("units").alias("units"), F.sum("large").alias("large"), F.max("accrues").alias("accrues"),
        F.sum("borrows").alias("borrows"), F.count("borrows").alias("readings"), F.sum("interest").alias("interest"))


def _up_to(*order: str, of: tuple[str, ...] = ()):
    return Window.partitionBy(*MARKET_KEYS, *of).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def _supply(cells: DataFrame, at: str, name: str) -> DataFrame:
    """Running vToken supply of each market by the day in column ``at``."""
    daily = cells.groupBy(*MARKET_KEYS, F.col(at).alias("at")).agg(F.sum("units").alias("units"), F.sum("large").alias("large"))
    units, large = (F.sum(c).over(_up_to("at")).cast("double") for c in ("units", "large"))
    total = F.coalesce(units + large, units, large)
    return daily.select(*MARKET_KEYS, "at", (total / F.lit(float(10**C.VTOKEN_DECIMALS))).alias(name))


def restatements(cells: DataFrame, run_date: dt.date) -> DataFrame:
    """Published and present figures of every market and day with late events, from :func:`arrivals`."""
    late = date_spine(
        cells.where(F.col("known") > F.col("day")).withColumnRenamed("day", "since"),
        F.col("since"), F.least(F.date_sub("known", 1), F.lit(run_date)),
    ).groupBy(*MARKET_KEYS, "day").agg(F.sum("events").alias("late_rows"))
    # A day's mean borrows and interest after each arrival.
    so_far = _up_to("known", of=("day",))
    accrued = cells.where("accrues").select(
        *MARKET_KEYS, "day", "known", F.sum("interest").over(so_far).alias("interest"),
        F.try_divide(F.sum("borrows").over(so_far), F.sum("readings").over(so_far)).alias("borrows"))
    present = accrued.groupBy(*MARKET_KEYS, F.col("day").alias("at")).agg(
        F.max_by("borrows", "known").alias("token_borrows"), F.max_by("interest", "known").alias("interest_tokens"),
        F.max(F.when(F.col("known") == F.col("day"), F.col("interest"))).alias("published_interest_tokens"),
    ).withColumn("until", F.date_add("at", 1))
    # Of the accruals that had arrived, the latest day counts, and of that day the latest arrival.
    newest = accrued.groupBy(*MARKET_KEYS, F.col("known").alias("at")).agg(F.max(F.struct("day", "known", "borrows")).alias("newest"))
    published = newest.select(*MARKET_KEYS, "at", F.max("newest").over(_up_to("at"))["borrows"].alias("published_token_borrows"))
    interest = ["published_interest_tokens", "interest_tokens"]
    found = asof_lookup(late, list(MARKET_KEYS), "day", [
        Lookup(_supply(cells, "known", "published_vtoken_supply"), "at", ["published_vtoken_supply"]),
        Lookup(_supply(cells, "day", "vtoken_supply"), "at", ["vtoken_supply"]),
        Lookup(published, "at", ["published_token_borrows"]),
        Lookup(present, "at", ["token_borrows"]),
        Lookup(present, "at", interest, valid_until="until"),
    ])
    return found.select(
        *MARKET_KEYS, "day", "late_rows", "published_vtoken_supply", "vtoken_supply", "published_token_borrows", "token_borrows",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in interest])

"""Running market vToken supply kept current from mint, redeem and recovered-log streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.scalars import utc_day
from lendlake.plans import markets as M
from lendlake.plans import supply as S
from lendlake.streaming.common import FILES_PER_BATCH, LatestValues, read_stream, run_to_completion

KEYS = ["blockchain", "vtoken_address", "day"]


def supply_movement_stream(events: DataFrame, logs: DataFrame, dim: DataFrame) -> DataFrame:
    """Streaming net vToken movement per market and day.

    Decoded events are summed exactly as decimals and recovered logs as
    doubles, as in the batch job; both are stream-static joins against the
    market list. The state is one row per market and day.
    """
    ev = M.of_markets(events.where(F.col("event_name").isin("Mint", "MintBehalf", "Redeem")), dim)
    signed = F.when(F.col("event_name") == "Redeem", -F.col("vtokens")).otherwise(F.col("vtokens"))
    decoded = ev.select(
        F.col("chain").alias("blockchain"),
        F.col("contract_address").alias("vtoken_address"),
        F.col("evt_block_date").alias("day"),
        signed.cast("decimal(38,0)").alias("dec"),
        F.lit(None).cast("double").alias("dbl"),
    )
    recovered, _ = S.decode_legacy_logs(logs, dim)
    logs_rows = recovered.select(
        F.col("chain").alias("blockchain"),
        "vtoken_address",
        utc_day("evt_block_time").alias("day"),
        F.lit(None).cast("decimal(38,0)").alias("dec"),
        F.when(F.col("action") == "redeem", -F.col("amount_vtoken_double"))
        .otherwise(F.col("amount_vtoken_double"))
        .alias("dbl"),
    )
    return decoded.unionByName(logs_rows).groupBy(*KEYS).agg(
        F.sum("dec").alias("net_decimal"), F.sum("dbl").alias("net_logs")
    )


def run_market_supply_stream(
    spark: SparkSession,
    events_folder: str,
    logs_folder: str,
    markets: DataFrame,
    state_root: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the streams over every file available now; return the running supply.

    A late movement updates its own market-day in the state; the running total
    is taken over the stored market-days when read, so every later day of that
    market reflects it.
    """
    dim = M.market_dimension(markets)
    moves = supply_movement_stream(
        read_stream(spark, "protocol_events", events_folder, files_per_batch),
        read_stream(spark, "chain_logs", logs_folder, files_per_batch),
        dim,
    )
    stored = LatestValues(spark, state_root, KEYS, ["net_decimal", "net_logs"])
    q = (
        moves.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(stored.add)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    daily = stored.read()
    net = F.coalesce(F.col("net_decimal").cast("double"), F.lit(0.0)) + F.coalesce("net_logs", F.lit(0.0))
    both = F.col("net_decimal").isNotNull() & F.col("net_logs").isNotNull()
    net = F.when(both, net).otherwise(F.coalesce(F.col("net_decimal").cast("double"), F.col("net_logs")))
    return S.market_supply(daily.select(*KEYS, net.alias("net")))

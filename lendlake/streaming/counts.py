"""Live per-day event counts and distinct accounts from the decoded event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.streaming.common import FILES_PER_BATCH, LatestValues, read_stream, run_to_completion

KEYS = ["chain", "day", "event_name", "account"]


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Streaming aggregate per chain, day, event name and account.

    Keeping the account in the key makes the distinct-account count exact: the
    state holds one small row per (day, event, account) and each micro-batch
    emits only the keys it changed. Late rows update their own day; there is no
    watermark, so nothing is dropped for lateness.
    """
    return events.groupBy(
        "chain", F.col("evt_block_date").alias("day"), "event_name", "account"
    ).agg(F.count(F.lit(1)).alias("events"), F.max("ingested_at").alias("last_ingested_at"))


def run_daily_event_counts_stream(
    spark: SparkSession, events_folder: str, state_root: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the stream over every file available now and return the final counts.

    Progress and aggregation state live in ``checkpoint``; each micro-batch's
    updated keys are stored idempotently under ``state_root``, so a stopped run
    resumes without double counting.
    """
    agg = daily_event_counts(read_stream(spark, "protocol_events", events_folder, files_per_batch))
    stored = LatestValues(spark, state_root, KEYS, ["events", "last_ingested_at"])
    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(stored.add)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    per_account = stored.read()
    return per_account.groupBy("chain", "day", "event_name").agg(
        F.sum("events").alias("events"),
        F.count("account").alias("accounts"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )

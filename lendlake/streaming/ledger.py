"""The priced ledger maintained continuously from event, log and transfer streams.

The stream applies the same per-row logic as the daily batch: lending actions
(with the merge of events decoded twice kept as streaming de-duplication
state), recovered raw logs and transfer legs, each joined to static tables
(market list, stored daily_market_info, minute prices, e-mode intervals). Rows
are appended to the ledger partitioned by evt_block_date through the Parquet
file sink, whose commit log makes the output exactly-once across restarts.
A late row lands in its own day whenever it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.scalars import packed
from lendlake.plans import ledger as L
from lendlake.plans import supply as S
from lendlake.streaming.common import FILES_PER_BATCH, materialize, read_stream, run_to_completion


def ledger_rows_stream(
    events: DataFrame,
    logs: DataFrame,
    transfers: DataFrame,
    dim: DataFrame,
    info: DataFrame,
    lookups: L.LedgerLookups,
    horizon: dt.date,
) -> DataFrame:
    """Streaming ledger rows from the three event streams and the static tables."""
    recovered, _ = S.decode_legacy_logs(logs, dim)
    actions = L.packed_texts(L.lending_actions(events, recovered, dim))
    legs = L.packed_texts(L.transfer_legs(transfers, dim))
    statuses = (t and t.withColumn("e_user", packed("e_user")) for t in (lookups.emode_by_day, lookups.emode_late))
    return L.build_ledger(actions, legs, info, L.LedgerLookups(lookups.minute, *statuses), horizon)


def run_ledger_stream(
    spark: SparkSession,
    events_folder: str,
    logs_folder: str,
    transfers_folder: str,
    dim: DataFrame,
    info: DataFrame,
    price_feeds: DataFrame,
    account_states: DataFrame,
    horizon: dt.date,
    ledger_path: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process every file available now, append to the ledger and return the stored ledger.

    The static lookups (minute prices, e-mode intervals per day) are built once
    per run and written under the checkpoint folder, so micro-batches read
    prepared tables instead of re-aggregating the price feed each time.
    """
    built = L.ledger_lookups(price_feeds, account_states, horizon)
    lookups = L.LedgerLookups(
        *(
            materialize(df, f"{checkpoint.rstrip('/')}/lookups/{name}")
            for name, df in (("minute", built.minute), ("emode_by_day", built.emode_by_day), ("emode_late", built.emode_late))
        )
    )
    rows = ledger_rows_stream(
        read_stream(spark, "protocol_events", events_folder, files_per_batch),
        read_stream(spark, "chain_logs", logs_folder, files_per_batch),
        read_stream(spark, "token_transfers", transfers_folder, files_per_batch),
        dim,
        info,
        lookups,
        horizon,
    )
    # Each day of a micro-batch is written by one task, as one file instead of one per task.
    q = (
        rows.repartition("evt_block_date").writeStream.format("parquet")
        .option("path", ledger_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("evt_block_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    return spark.read.parquet(ledger_path).select(*L.LEDGER_COLUMNS)

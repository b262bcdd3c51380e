"""Streams that are stopped and started again end with the rows of one pass over everything."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lendlake import jobs, stages
from lendlake.schemas import INPUTS
from lendlake.streaming.common import LatestValues
from lendlake.streaming.counts import run_daily_event_counts_stream
from lendlake.streaming.ledger import run_ledger_stream
from lendlake.streaming.supply import run_market_supply_stream


def test_streams_resume_from_their_checkpoints(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    tables = {t: spark.read.schema(INPUTS[t]).parquet(f"{source}/{t}.parquet") for t in ("protocol_events", "chain_logs", "markets")}
    events, logs = f"{tmp_path}/events", f"{tmp_path}/logs"
    for part in range(2):
        half = F.pmod(F.xxhash64("evt_index", "evt_block_time"), F.lit(2)) == part
        tables["protocol_events"].where(half).write.mode("append").parquet(events)
        if part == 0:
            tables["chain_logs"].write.parquet(logs)
        supply = run_market_supply_stream(
            spark, events, logs, tables["markets"], f"{tmp_path}/supply", f"{tmp_path}/supply-checkpoint", files_per_batch=1)
        counts = run_daily_event_counts_stream(spark, events, f"{tmp_path}/counts", f"{tmp_path}/counts-checkpoint", files_per_batch=1)
    keys = ["blockchain", "vtoken_address", "day"]
    got = {tuple(r[:3]): r[3] for r in supply.select(*keys, "vtoken_supply").collect()}
    expected = {tuple(r[:3]): r[3] for r in stages.market_supply(spark, source).select(*keys, "vtoken_supply").collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - v) <= 1e-6 * abs(v) + 1e-6 for k, v in expected.items())
    days = ["chain", "day", "event_name"]
    plain = tables["protocol_events"].groupBy("chain", F.col("evt_block_date").alias("day"), "event_name").agg(
        F.count("*").alias("events"), F.count_distinct("account").alias("accounts"))
    columns = [*days, "events", "accounts"]
    assert sorted(map(tuple, counts.select(*columns).collect())) == sorted(map(tuple, plain.select(*columns).collect()))


def test_newest_values_stay_in_few_folders(spark, tmp_path):
    stored, expected = LatestValues(spark, str(tmp_path), ["k"], ["v"], merge_every=4), {}
    for batch in [*range(10), 9, 10]:  # batch 9 is replayed
        rows = [(k, batch * 10 + k) for k in range(batch % 3, 8, 3)]
        expected |= dict(rows)
        stored.add(spark.createDataFrame(rows, "k int, v int").coalesce(1), batch)
        found = stored.read()
        assert dict(map(tuple, found.collect())) == expected
        assert len({os.path.dirname(f) for f in found.inputFiles()}) <= 4


def test_ledger_stream_equals_the_batch_in_one_file_a_day(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    ctx = jobs.Context.open(spark, source, warehouse=f"{tmp_path}/tables")
    batch = jobs.build_full(ctx, "all_user_transactions")
    for table in ("protocol_events", "chain_logs", "token_transfers"):
        ctx.src.table(table).write.parquet(f"{tmp_path}/in/{table}")
    # Half of the rows are dated after the last day whose statuses are listed.
    stream = run_ledger_stream(
        spark, *[f"{tmp_path}/in/{t}" for t in ("protocol_events", "chain_logs", "token_transfers")], ctx.dim, ctx.stored("daily_market_info"),
        ctx.src.price_feeds, ctx.src.account_states, dt.date(2023, 12, 1), f"{tmp_path}/ledger", f"{tmp_path}/checkpoint")
    assert stream.count() == batch.count() > 0
    assert stream.exceptAll(batch).isEmpty()
    assert len(stream.inputFiles()) == stream.select("evt_block_date").distinct().count()

"""Overlapping intervals against a comparison of all of them, on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lendlake.operators.temporal import latest_open

SCHEMA = "k string, start int, `end` int, turn int, v int"


def resolve(spark, rows):
    found = latest_open(spark.createDataFrame(rows, SCHEMA).repartition(3), ["k"], "start", "end", F.struct("v"), [F.col("turn")])
    edges = {}
    for r in found.collect():
        assert (r["k"], r["at"]) not in edges
        edges[r["k"], r["at"]] = r["state"] and r["state"]["v"]
    return edges


def test_the_interval_that_started_last_applies(spark):
    draw = random.Random(6)
    rows = []
    for i in range(900):
        start = draw.choice([None, *range(30)])
        rows.append((draw.choice(["a", "b", "c", None]) if i % 3 else f"k{i}", start, draw.choice([None, *range(40)]), i, i))
    rows += [("chain", i, i + 1, 0, i) for i in range(0, 20)] + [("gaps", 3 * i, 3 * i + 1, 0, i) for i in range(9)]
    edges = resolve(spark, rows)
    for key in {r[0] for r in rows}:
        for day in range(45):
            live = [r for r in rows if r[0] == key and r[1] is not None and r[1] <= day and (r[2] is None or day < r[2])]
            expected = max(live, key=lambda r: (r[1], r[3]))[4] if live else None
            last = max((at for k, at in edges if k == key and at <= day), default=None)
            assert (None if last is None else edges[key, last]) == expected, (key, day)


def test_very_many_intervals_of_one_key(spark):
    n = 100_000  # each starts inside the one before; all end in reverse order
    edges = resolve(spark, [("a", i, 2 * n - i, 0, i) for i in range(n)])
    assert len(edges) == 2 * n
    assert all(edges["a", i] == i for i in range(n)) and all(edges["a", n + 1 + i] == n - 2 - i for i in range(n - 1))
    assert edges["a", 2 * n] is None


def test_an_outer_fee_row_applies_again(spark):
    from lendlake.plans.positions import position_states, user_fees

    day = [dt.date(2024, 1, d) for d in range(1, 6)]
    flow = [("bnb", "u", "m", day[0], *[0.0] * 9, 1, True)]
    names = ("daily_supply daily_redeem daily_borrow daily_repay net_daily_supply net_daily_borrow transfer_in transfer_out "
             "net_vtoken_flow").split()
    flows = spark.createDataFrame(flow, "blockchain string, user string, vtoken_address string, day date, "
                                  + ", ".join(f"{n} double" for n in names) + ", num_txs long, priced boolean")
    fees = spark.createDataFrame(
        [("bnb", "m", "u", day[0], None, *[1.0] * 4, *[5.0] * 4), ("bnb", "m", "u", day[1], day[2], *[2.0] * 4, *[1.0] * 4)],
        "chain string, contract_address string, borrower string, day date, next_update_day date, interest_paid double, "
        "interest_paid_usd double, reserve_fee_usd double, liquidation_fee_usd double, cum_interest_paid double, "
        "cum_interest_paid_usd double, cum_reserve_fee_usd double, cum_liquidation_fee_usd double")
    rows = user_fees(position_states(flows, run_date=day[3], start="any", fees=fees)).orderBy("day").collect()
    assert [r["cum_interest_paid"] for r in rows] == [5, 1, 5, 5]
    assert [r["daily_interest_paid"] for r in rows] == [1, 2, 0, 0]

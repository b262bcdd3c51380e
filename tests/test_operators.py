"""Operators against brute-force versions on small rows built here, including odd rows.

All addresses, users and amounts in these rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from lendlake.functions.scalars import packed, unpacked
from lendlake.functions.words import word_to_address, word_to_decimal, word_to_double
from lendlake.operators.temporal import Lookup, asof_lookup, date_spine, date_spine_in_blocks
from lendlake.plans.ledger import transfer_legs
from lendlake.plans.positions import staker_changes
from lendlake.reports import _interest_earned, _repeated_keys

D = dt.date


def test_asof_lookup_matches_brute_force(spark):
    probes = [("a", D(2024, 1, d)) for d in range(1, 11)] + [("b", D(2024, 1, 5)), (None, D(2024, 1, 5)), ("a", None)]
    states = [
        ("a", D(2024, 1, 3), 1.0, D(2024, 1, 6)),
        ("a", D(2024, 1, 6), None, D(2024, 1, 8)),  # a real NULL value must not revive 1.0
        ("a", D(2024, 1, 8), 3.0, None),
        ("b", D(2024, 1, 6), 9.0, None),
        (None, D(2024, 1, 1), 7.0, None),
    ]
    left = spark.createDataFrame(probes, "k string, day date")
    right = spark.createDataFrame(states, "k string, day date, v double, next_update_day date")
    got = {
        (r.k, r.day): r.v
        for r in asof_lookup(left, ["k"], "day", [Lookup(right, "day", ["v"], valid_until="next_update_day")]).collect()
    }
    for k, day in probes:
        cands = [s for s in states if k is not None and day is not None and s[0] == k and s[1] <= day
                 and (s[3] is None or day < s[3])]
        expected = max(cands, key=lambda s: s[1])[2] if cands else None
        assert got[(k, day)] == expected, (k, day)


def test_strict_lookup_ignores_same_day_state(spark):
    left = spark.createDataFrame([("a", D(2024, 1, 5))], "k string, day date")
    right = spark.createDataFrame([("a", D(2024, 1, 5), 1.0), ("a", D(2024, 1, 4), 2.0)], "k string, day date, v double")
    row = asof_lookup(left, ["k"], "day", [Lookup(right, "day", ["v"])], strict=True).first()
    assert row.v == 2.0


def test_date_spine_includes_both_ends_and_skips_reversed(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 3)), (D(2024, 1, 5), D(2024, 1, 4))], "s date, e date")
    days = sorted(r.day for r in date_spine(df, F.col("s"), F.col("e")).collect())
    assert days == [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)]


def test_date_spine_in_blocks_gives_the_same_days(spark):
    ranges = [(k, D(2023, 12, 30), D(2023, 12, 30) + dt.timedelta(days=n)) for k, n in enumerate((0, 1, 12, 13, 14, 45, -1))]
    ranges += [(7, None, D(2024, 1, 1)), (8, D(2024, 1, 1), None), (None, D(1969, 12, 20), D(1970, 1, 20))]
    df = spark.createDataFrame(ranges, "k int, a date, b date")
    plain = date_spine(df, F.col("a"), F.col("b"))
    got = date_spine_in_blocks(df, F.col("a"), F.col("b"), block_days=14, order=["k"])
    assert got.columns == plain.columns
    assert sorted(got.collect(), key=str) == sorted(plain.collect(), key=str)


def _word(n: int) -> bytes:
    return n.to_bytes(32, "big")


def test_word_decoding_round_trip(spark):
    values = [0, 1, 2**64, 10**38 - 1, 10**38, 2**256 - 1, 123456789 * 10**18]
    user = bytes.fromhex("00" * 12 + "ab" * 20)
    rows = [(bytearray(user + _word(v) + _word(v // 2 + 1) + b"\x01\x02"),) for v in values]
    df = spark.createDataFrame(rows, "data binary")
    w1 = F.substring("data", 33, 32)
    out = df.select(
        word_to_decimal(w1).alias("exact"), word_to_double(w1).alias("dbl"),
        word_to_address(F.substring("data", 1, 32)).alias("user"),
    ).collect()
    for v, r in zip(values, out):
        assert r.user == "0x" + "ab" * 20
        if v < 10**38:
            assert int(r.exact) == v
        else:
            assert r.exact is None
        assert abs(r.dbl - float(v)) <= abs(float(v)) * 1e-15


def test_transfer_legs_drop_market_and_zero_address(spark):
    dim = spark.createDataFrame([("bnb", "0xm")], "blockchain string, vtoken_address string")
    t = spark.createDataFrame(
        [
            ("bnb", "0xm", "0xm", "0xu", 5.0),  # mint: market -> user, in leg only
            ("bnb", "0xm", "0xu", "0xu", 2.0),  # self transfer: both legs
            ("bnb", "0xm", "0xu", "0x0000000000000000000000000000000000000000", 1.0),  # burn: out leg only
            ("bnb", "0xm", "0xu", "0xv", 0.0),  # zero amount: dropped
            ("eth", "0xm", "0xu", "0xv", 3.0),  # same address on another chain: not a market
        ],
        "chain string, contract_address string, `from` string, `to` string, amount double",
    ).select(
        "chain", F.current_timestamp().alias("block_time"), F.lit(1).cast("bigint").alias("block_number"),
        F.lit("0xh").alias("tx_hash"), "contract_address", "from", "to", "amount",
    )
    legs = sorted((r.action, r.user, r.amount_vtoken) for r in transfer_legs(t, dim).collect())
    assert legs == [
        ("transfer in", "0xu", 2.0), ("transfer in", "0xu", 5.0),
        ("transfer out", "0xu", 1.0), ("transfer out", "0xu", 2.0),
    ]


def test_staker_sweep_handles_overlaps_gaps_and_zero_stakes(spark):
    rows = [
        ("stake", "bnb", "u", D(2024, 1, 1), D(2024, 1, 10), 5.0),
        ("stake", "bnb", "u", D(2024, 1, 5), D(2024, 1, 12), 3.0),  # overlaps the first
        ("stake", "bnb", "u", D(2024, 1, 12), None, 0.0),  # zero stake ends the status
        ("stake", "bnb", "u", D(2024, 1, 20), None, 1.0),  # after a gap
    ]
    st = spark.createDataFrame(rows, "kind string, chain string, user string, day date, next_update_day date, staked_amount double")
    changes = {r.day: r.staker for r in staker_changes(st).collect()}

    def staker_on(day):
        last = max((d for d in changes if d <= day), default=None)
        return changes[last] if last else 0

    for d in range(1, 25):
        day = D(2024, 1, d)
        brute = int(any(r[3] <= day and (r[4] is None or day < r[4]) and r[5] > 0 for r in rows))
        assert staker_on(day) == brute, day


def test_emode_tagging_matches_brute_force(spark):
    from lendlake.plans.ledger import active_days, emode_on_days, emode_tables, tag_emode_by_block

    # (user, day, next_update_day, block, next_update_block, flag, pool_id, pool_name)
    states = [
        ("u", D(2024, 1, 1), D(2024, 1, 3), 100, 300, 1, 1, "a"),
        ("u", D(2024, 1, 3), D(2024, 1, 3), 300, 300, 0, 0, None),  # empty: changed again in the block
        ("u", D(2024, 1, 3), None, 300, None, 1, 2, "b"),
        ("v", D(2024, 1, 1), None, 50, None, 1, 3, "c"),  # open by day and block ...
        ("v", D(2024, 1, 2), None, 200, None, 0, 0, None),  # ... then a later change: it wins
        ("w", D(2024, 1, 1), None, 100, None, 1, 1, "out"),  # still applies once the inner one ends
        ("w", D(2024, 1, 2), D(2024, 1, 3), 200, 300, 1, 2, "in"),
        ("x", D(2024, 1, 1), D(2024, 1, 2), 100, None, 1, 4, "d"),  # open by block though not by day
    ]
    st = spark.createDataFrame(
        [("emode", "bnb", u, d, nd, b, nb, f, p, n) for u, d, nd, b, nb, f, p, n in states],
        "kind string, chain string, user string, day date, next_update_day date, block_number bigint, "
        "next_update_block bigint, emode_flag int, pool_id bigint, pool_name string",
    )
    rows = [
        ("bnb", "u", D(2024, 1, 1), 99), ("bnb", "u", D(2024, 1, 1), 100), ("bnb", "u", D(2024, 1, 2), 250),
        ("bnb", "u", D(2024, 1, 3), 299), ("bnb", "u", D(2024, 1, 3), 300), ("bnb", "u", D(2024, 1, 9), 900),
        ("bnb", "v", D(2024, 1, 1), 60), ("bnb", "v", D(2024, 1, 2), 199), ("bnb", "v", D(2024, 1, 2), 200),
        ("bnb", "w", D(2024, 1, 2), 250), ("bnb", "w", D(2024, 1, 4), 400), ("bnb", "w", D(2024, 1, 9), 900),
        ("bnb", "x", D(2024, 1, 4), 400), ("bnb", "v", D(2024, 1, 8), 800), ("bnb", None, D(2024, 1, 2), 200), ("eth", "u", D(2024, 1, 2), 250),
    ]
    df = spark.createDataFrame(rows, "chain string, user string, d date, evt_block_number bigint").select(
        "chain", "user", F.col("d").alias("evt_block_date"), "evt_block_number",
        F.to_timestamp("d").alias("evt_block_time"),
    )
    horizon = D(2024, 1, 5)  # rows on Jan 8 and 9 come after it
    def brute(user, block):
        live = [s for s in states if s[0] == user and s[3] <= block and (s[4] is None or block < s[4])]
        if not live:
            return (0, 0)
        best = max(live, key=lambda s: s[3])
        return (best[5], best[6])

    on_days = emode_on_days(st, active_days(df))
    assert on_days.count() <= 2 * len(rows)
    for tables in (emode_tables(st, horizon), (on_days, None)):
        got = {
            (r.user, r.evt_block_number): (r.emode_user, r.emode_id)
            for r in tag_emode_by_block(df, *tables, horizon).where(F.col("chain") == "bnb").collect()
        }
        for chain, user, _, block in rows:
            if chain == "bnb":
                assert got[(user, block)] == brute(user, block), (user, block)


def test_reconciliation_adds_amounts_beyond_exact_integers(spark):
    from lendlake.plans.supply import supply_reconciliation

    at = dt.datetime(2024, 1, 1, 12)
    dim = spark.createDataFrame([("bnb", "0xm")], "blockchain string, vtoken_address string")
    events = spark.createDataFrame(
        [("bnb", "0xm", "Mint", D(2024, 1, 1), 5 * 10**8)],
        "chain string, contract_address string, event_name string, evt_block_date date, vtokens long",
    ).withColumn("vtokens", F.col("vtokens").cast("decimal(38,0)"))
    logs = spark.createDataFrame(
        [("supply", "bnb", "0xm", at, float(2**256 - 1)), ("redeem", "bnb", "0xm", at, 2e8)],
        "action string, chain string, vtoken_address string, evt_block_time timestamp, amount_vtoken_double double")
    legs = spark.createDataFrame(
        [("transfer in", "bnb", "0xm", at, 3.0)],
        "action string, chain string, vtoken_address string, evt_block_time timestamp, amount_vtoken double")
    row = supply_reconciliation(events, logs, dim, legs).first()
    assert abs(row["market_vtokens"] / (2**256 / 1e8) - 1) < 1e-12 and row["holder_vtokens"] == 3
    exact = supply_reconciliation(events, logs.where("action = 'redeem'"), dim, legs).first()
    assert (exact["market_vtokens"], exact["difference"]) == (3, 0)


def test_repeated_keys_group_only_days_that_may_have_them(spark):
    once, twice, undated = D(2024, 1, 1), D(2024, 1, 2), None
    rows = [("a", "u", once), ("a", "v", once), ("a", None, once), (None, "a", once), ("a", "u", twice), ("a", "u", twice), ("a", "u", twice),
            ("b", None, twice), ("b", None, twice), ("b", "u", undated), ("b", "u", undated)]
    found = _repeated_keys(spark.createDataFrame(rows, "chain string, user string, day date"), ["chain", "user", "day"], "day")
    assert found.first()["repeated_key"] == 4
    clean = _repeated_keys(spark.createDataFrame(rows[:2], "chain string, user string, day date"), ["chain", "user", "day"], "day")
    assert clean.first()["repeated_key"] is None  # no day is grouped at all


def test_interest_totals_need_no_sort_of_all_days(spark):
    market = spark.createDataFrame(
        [("bnb", "m", D(2024, 1, d), g, p, t, u) for d, g, p, t, u in (
            (2, 0.5, 2.0, 0.5, 1.0), (3, 0.25, None, 0.75, 1.0), (4, -0.5, 4.0, 0.25, -1.0), (5, 1.0, 1.0, 1.25, 0.0))],
        "blockchain string, vtoken_address string, day date, growth double, price double, tokens double, usd double")
    flows = spark.createDataFrame(
        [("bnb", "a", "m", D(2024, 1, 1), 0.0, 0.0, 10.0), ("bnb", "a", "m", D(2024, 1, 4), 0.0, 0.0, -30.0)],
        "blockchain string, user string, vtoken_address string, day date, daily_supply double, daily_borrow double, net_vtoken_flow double")
    found = _interest_earned(flows, market, D(2024, 1, 5))
    assert [tuple(r)[3:] for r in found.orderBy("day").collect()] == [
        (D(2024, 1, 1), 0.0, None, 0.0, 0.0), (D(2024, 1, 2), 5.0, 10.0, 5.0, 10.0), (D(2024, 1, 3), 2.5, None, 7.5, 10.0),
        (D(2024, 1, 4), -5.0, -20.0, 2.5, -10.0), (D(2024, 1, 5), 0.0, 0.0, 2.5, -10.0)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
    expanded = min(i for i, s in enumerate(plan) if "Generate explode(sequence(" in s)
    assert not any("Window" in s for s in plan[:expanded])


def test_packed_texts_come_back_and_stay_apart(spark):
    address = "0x" + "0a" * 20
    texts = [address, address.upper(), address[:-1], address + "\n", address[2:], "0x", "0x00", "", "\x00", "\x01\n", "Ünï", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("bytes", packed("text")).select("*", unpacked("bytes").alias("again"))
    found = rows.collect()
    assert [r.again for r in found] == texts and len({r.bytes for r in found}) == len(texts)
    assert len(found[0].bytes) == 21 and found[-1].bytes is None

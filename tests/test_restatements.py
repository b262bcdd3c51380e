"""Published against present market figures, compared with a plain version on random made-up events."""

import datetime as dt
import random
from decimal import Decimal as Dec

import pytest

from lendlake import config as C
from lendlake import stages
from lendlake.schemas import INPUTS
from test_golden import TOKEN, USER, UTC, tx

FIRST = dt.date(2023, 10, 1)
MARKETS = ["0x" + d * 40 for d in "12"]
NAMES = ["Mint", "MintBehalf", "Redeem", "AccrueInterest", "AccrueInterest", "Borrow", "log mint", "log redeem"]


def made_up(seed, days=14, count=90):
    """(event name, market, time, arrival, vTokens or interest, total borrows) of random events."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        at = dt.datetime.combine(FIRST + dt.timedelta(days=rng.randrange(days)), dt.time(rng.randrange(24)), UTC)
        late = rng.choice([0, 0, 0, 1, 2, 3, 6])
        # Some arrive exactly when the figures are published.
        arrival = dt.datetime.combine(at.date() + dt.timedelta(days=late), dt.time(3 if late > 1 else 23), UTC)
        rows.append((rng.choice(NAMES), rng.choice(MARKETS), at, arrival, rng.randrange(10**9), rng.randrange(10**19)))
    return rows


def write(spark, root, rows):
    def payload(amount):
        return bytearray(b"".join(n.to_bytes(32, "big") for n in (int(USER, 16), 1, amount)))

    events, logs = [], []
    for i, (name, market, at, arrival, n, borrows) in enumerate(rows):
        if name.startswith("log"):
            topic = C.MINT_TOPIC if name == "log mint" else C.REDEEM_TOPIC
            logs.append((at.date(), at, i, tx(i), 0, market, topic, payload(n), arrival))
        else:
            accrual = name == "AccrueInterest"
            events.append(("bnb", "core", market, at, at.date(), i, 0, tx(i), name, None, None, Dec(n), None if accrual else Dec(n), None,
                           Dec(borrows) if accrual else None, arrival))
    listed = [("bnb", "Core", f"v{m[2]}", m, 8, m[2], TOKEN, 18, dt.datetime(2023, 1, 1, tzinfo=UTC)) for m in MARKETS]
    for name, given in (("protocol_events", events), ("chain_logs", logs), ("markets", listed)):
        spark.createDataFrame(given, INPUTS[name]).write.parquet(f"{root}/{name}.parquet")


def figures(rows, day):
    """Supply, borrows and interest on ``day`` from the given rows of one market."""
    moves = [-n if "edeem" in name else n for name, _, at, _, n, _ in rows if at.date() <= day and name not in ("AccrueInterest", "Borrow")]
    accruals = [(at.date(), n, borrows) for name, _, at, _, n, borrows in rows if name == "AccrueInterest" and at.date() <= day]
    last = [b for d, _, b in accruals if d == max(a[0] for a in accruals)]
    return (sum(moves) / 1e8 if moves else None, sum(last) / len(last) / 1e18 if last else None, sum(n for d, n, _ in accruals if d == day) / 1e18)


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_plain_version(spark, tmp_path, seed):
    rows = made_up(seed)
    write(spark, str(tmp_path), rows)
    run_date = FIRST + dt.timedelta(days=15)
    expected = {}
    for market in MARKETS:
        own = [r for r in rows if r[1] == market]
        for day in (FIRST + dt.timedelta(days=i) for i in range(16)):
            published_at = dt.datetime.combine(day + dt.timedelta(days=2), dt.time(3), UTC)
            late = [r for r in own if r[2].date() <= day and r[3] >= published_at and r[0] != "Borrow"]
            if late:
                before, now = figures([r for r in own if r[3] < published_at], day), figures(own, day)
                expected[market, day] = (len(late), *(v for pair in zip(before, now, strict=True) for v in pair))
    got = {(r[1], r[2]): tuple(r[3:]) for r in stages.market_restatements(spark, str(tmp_path), run_date=run_date).collect()}
    assert set(got) == set(expected) and len(got) > 10
    for key, values in expected.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, rel=1e-12, abs=1e-20) for v in values), key


def test_without_late_rows(spark, tmp_path):
    write(spark, str(tmp_path), [r[:3] + (r[2], *r[4:]) for r in made_up(3, count=5)])
    assert stages.market_restatements(spark, str(tmp_path)).count() == 0

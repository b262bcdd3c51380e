"""A small made-up data set with two accounts, statuses, fees and liquidations, on top of the four-day case."""

import os
from decimal import Decimal as Dec

from lendlake.schemas import INPUTS
from test_golden import COMPTROLLER, D1, D2, D3, D4, MARKET, USER, inputs, ts, tx

OTHER = "0x" + "e" * 40


def rows():
    given = inputs()
    given["liquidations"] = [
        ("bnb", ts(D3), D3, tx(50 + i), MARKET, borrower, OTHER, usd, fee)
        for i, (borrower, usd, fee) in enumerate([(USER, 10.0, 1.0), (USER, 5.0, None), (OTHER, 7.0, 2.0)])
    ]
    # On day 2 at noon 1,000 vTokens go to the other account, which later sends some to itself.
    moves = [(D2, 12, USER, OTHER, 1000.0), (D3, 0, OTHER, OTHER, 9.0)]
    given["token_transfers"] = given["token_transfers"] + [
        ("bnb", ts(day, hour), day, 2000 + i, tx(70 + i), 1, MARKET, a, b, None, n, ts(day, 23))
        for i, (day, hour, a, b, n) in enumerate(moves)
    ]
    given["account_states"] = [
        ("emode", "bnb", USER, D1, None, 1000, None, 1, 1, "outer", None),
        ("emode", "bnb", USER, D2, D3, 1002, 1004, 1, 2, "inner", None),
        ("stake", "bnb", USER, D2, D4, None, None, None, None, None, 5.0),
    ]
    given["membership_events"] = [
        ("bnb", "v1", MARKET, ts(day), day, 1, 0, tx(80 + i), name, USER)
        for i, (day, name) in enumerate([(D2, "Mint"), (D4, "Burn")])
    ]
    given["multisig_wallets"] = [("bnb", OTHER, ts(D1)), ("bnb", OTHER, ts(D2))]
    given["borrower_fees"] = [
        ("bnb", MARKET, USER, D2, D3, 0.5, 1.0, 0.1, 0.0, 0.5, 1.0, 0.1, 0.0),
        ("bnb", MARKET, USER, D3, None, 1.0, 3.0, None, 2.0, 1.5, 4.0, 0.1, 2.0),
    ]
    given["param_events"] = given["param_events"] + [
        ("bnb", source, COMPTROLLER if vtoken else MARKET, ts(day), day, 9, i, tx(90 + i), name, Dec(value), None, vtoken, pool)
        for i, (source, day, name, value, vtoken, pool) in enumerate([
            ("bnb_core", D2, "NewLiquidationIncentive", 11 * 10**17, MARKET, 0),
            ("bnb_core", D3, "NewLiquidationIncentive", 12 * 10**17, MARKET, 1),  # an e-mode group's, not used
            ("core", D3, "NewProtocolSeizeShare", 0, None, None),
            ("core", D3, "NewProtocolSeizeShare", 3 * 10**16, None, None),
        ])
    ]
    return given


def write(spark, root):
    given = rows()
    for name, schema in INPUTS.items():
        spark.createDataFrame(given.get(name, []), schema).write.parquet(os.path.join(root, f"{name}.parquet"))

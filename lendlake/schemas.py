"""Declared schemas of the input tables and of the four output tables.

Inputs are read with these schemas rather than inferred ones, so a source that
drifts (a renamed or retyped column) fails at the scan instead of deep in a job.
Raw on-chain integers are DECIMAL(38,0); addresses and hashes are lowercase
``0x`` strings; every day column is a DATE and every time a UTC TIMESTAMP.
"""

from __future__ import annotations

_EVENT = (
    "chain string, source string, contract_address string, evt_block_time timestamp, "
    "evt_block_date date, evt_block_number bigint, evt_index int, evt_tx_hash string"
)

INPUTS: dict[str, str] = {
    "markets": (
        "blockchain string, pool string, vtoken string, vtoken_contract_address string, "
        "vtoken_decimals int, symbol string, underlying_token_address string, decimals int, "
        "deployment_date timestamp"
    ),
    "protocol_events": (
        f"{_EVENT}, event_name string, account string, payer string, amount decimal(38,0), "
        "vtokens decimal(38,0), account_borrows decimal(38,0), total_borrows decimal(38,0), "
        "ingested_at timestamp"
    ),
    "param_events": (
        f"{_EVENT}, event_name string, new_mantissa decimal(38,0), new_address string, "
        "vtoken string, pool_id bigint"
    ),
    "rate_calls": (
        "chain string, source string, contract_address string, call_block_time timestamp, "
        "call_block_date date, call_block_number bigint, call_tx_hash string, "
        "call_success boolean, output_0 decimal(38,0)"
    ),
    "token_transfers": (
        "chain string, block_time timestamp, block_date date, block_number bigint, "
        "tx_hash string, evt_index int, contract_address string, `from` string, `to` string, "
        "amount_raw decimal(38,0), amount double, ingested_at timestamp"
    ),
    "chain_logs": (
        "block_date date, block_time timestamp, block_number bigint, tx_hash string, "
        "evt_index int, contract_address string, topic0 string, data binary, "
        "ingested_at timestamp"
    ),
    "price_feeds": (
        "feed string, blockchain string, contract_address string, symbol string, "
        "timestamp timestamp, price double"
    ),
    "liquidations": (
        "chain string, evt_block_time timestamp, evt_block_date date, evt_tx_hash string, "
        "vtoken_address string, borrower string, liquidator string, "
        "repay_amount_usd double, liquidation_protocol_fee_usd double"
    ),
    "borrower_fees": (
        "chain string, contract_address string, borrower string, day date, "
        "next_update_day date, interest_paid double, interest_paid_usd double, "
        "reserve_fee_usd double, liquidation_fee_usd double, cum_interest_paid double, "
        "cum_interest_paid_usd double, cum_reserve_fee_usd double, "
        "cum_liquidation_fee_usd double"
    ),
    "account_states": (
        "kind string, chain string, user string, day date, next_update_day date, "
        "block_number bigint, next_update_block bigint, emode_flag int, pool_id bigint, "
        "pool_name string, staked_amount double"
    ),
    "membership_events": f"{_EVENT}, event_name string, user string",
    "multisig_wallets": "blockchain string, address string, created_at timestamp",
    "opening_debts": "chain string, contract_address string, borrower string, day date, account_borrows decimal(38,0)",
}

MARKET_INFO_COLUMNS = (
    "blockchain", "pool", "vtoken", "vtoken_address", "vtoken_decimals", "underlying_token",
    "underlying_token_address", "underlying_token_decimals", "deployment_date", "day", "price",
    "exchange_rate", "reserve_factor", "liquidation_seize_share", "comptroller",
    "liquidation_mantissa",
)

MARKET_STATS_COLUMNS = (
    "blockchain", "day", "vtoken", "vtoken_address", "underlying_token",
    "underlying_token_address", "pool", "token_supply", "usd_supply", "token_borrows",
    "usd_borrows", "reserve_revenue", "liquidation_revenue", "token_liquidity",
    "usd_liquidity", "reserve_revenue_acum", "liquidation_revenue_acum",
)

LEDGER_COLUMNS = (
    "action", "chain", "evt_block_time", "evt_block_date", "evt_block_number", "user",
    "tx_hash", "vtoken_address", "vtoken", "pool", "underlying_token",
    "underlying_token_address", "amount_token", "amount_usd", "amount_vtoken", "price",
    "exchange_rate", "emode_user", "emode_id", "emode_label",
)

USER_STATS_COLUMNS = (
    "user", "day", "blockchain", "vtoken_address", "vtoken", "underlying_token",
    "underlying_token_address", "pool", "num_txs", "daily_supply", "daily_redeem",
    "daily_borrow", "daily_repay", "net_daily_supply", "net_daily_borrow", "net_daily_flow",
    "total_supply", "total_borrow", "supply_balance", "supply_balance_usd", "borrow_balance",
    "borrow_balance_usd", "daily_interest_paid", "daily_interest_paid_usd",
    "cum_interest_paid", "cum_interest_paid_usd", "daily_reserve_fee_usd",
    "cum_reserve_fee_usd", "daily_liquidation_fee_usd", "cum_liquidation_fee_usd", "active",
    "active_supply", "active_redeem", "active_borrow", "active_repay", "prime_user", "staker",
    "safe_multisig", "emode_user", "emode_group",
)

# Types of the output columns, where they are not double.
_STRINGS = (
    "action", "blockchain", "chain", "comptroller", "emode_label", "pool", "tx_hash", "underlying_token",
    "underlying_token_address", "user", "vtoken", "vtoken_address",
)
_OUTPUT_TYPES = {
    **dict.fromkeys(_STRINGS, "string"),
    **dict.fromkeys(("day", "evt_block_date"), "date"),
    **dict.fromkeys(("deployment_date", "evt_block_time"), "timestamp"),
    **dict.fromkeys(("emode_group", "emode_id", "evt_block_number", "num_txs"), "bigint"),
    **dict.fromkeys(
        ("active", "active_supply", "active_redeem", "active_borrow", "active_repay", "emode_user", "prime_user",
         "safe_multisig", "staker", "underlying_token_decimals", "vtoken_decimals"), "int"),
}

# Output table name -> (column order, day partition column).
OUTPUTS: dict[str, tuple[tuple[str, ...], str]] = {
    "daily_market_info": (MARKET_INFO_COLUMNS, "day"),
    "daily_market_stats": (MARKET_STATS_COLUMNS, "day"),
    "all_user_transactions": (LEDGER_COLUMNS, "evt_block_date"),
    "daily_user_stats": (USER_STATS_COLUMNS, "day"),
}

# What refreshes keep of each position: totals and balances after a day, and the last reported debt.
# ``arrived`` is when the latest of the events behind the debts came in.
POSITION_STATE = (
    "blockchain string, user string, vtoken_address string, spine_start date, total_supply double, total_borrow double, "
    "supply_balance_vtoken double, debt struct<evt_block_time: timestamp, evt_index: int, borrow_balance: double>, "
    "arrived timestamp"
)

# How rows are ordered within a day partition; largest positions of a market overview come first.
ROW_ORDER: dict[str, tuple[str, ...]] = {
    "daily_market_info": ("blockchain", "vtoken_address"),
    "daily_market_stats": ("blockchain", "usd_supply DESC"),
    "all_user_transactions": ("chain", "vtoken_address", "user"),
    "daily_user_stats": ("blockchain", "vtoken_address", "user"),
}


def output_schema(name: str) -> str:
    """Declared schema of a stored table."""
    return ", ".join(f"{c} {_OUTPUT_TYPES.get(c, 'double')}" for c in OUTPUTS[name][0])

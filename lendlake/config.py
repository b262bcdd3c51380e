"""Protocol constants and job settings.

Values here are facts about the lending protocol and its data feeds (addresses,
event topics, proxy listings, cut-over dates). They are kept as plain data so that
the jobs contain no literals and a deployment can override them in one place.
"""

from __future__ import annotations

import datetime as dt

# Run date used when a job is not given one.
DEFAULT_RUN_DATE = dt.date(2024, 2, 29)

# A daily refresh recomputes the run date and the two days before it.
REFRESH_LOOKBACK_DAYS = 2

# The daily refresh for day d runs at d + 2 days, 03:00 UTC; rows ingested at or
# after that instant missed the last run that covered their day.
LAST_RUN_OFFSET_DAYS = 2
LAST_RUN_HOUR_UTC = 3

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# Scaling of vTokens (8 decimals) and of parameter mantissas (18 decimals).
VTOKEN_DECIMALS = 8
MANTISSA_DECIMALS = 18
# Exchange rates are reported scaled by 10^(10 + underlying decimals).
EXCHANGE_RATE_EXTRA_DECIMALS = 10

# The market-list entry that is a stablecoin, not a lending market.
NON_MARKET_VTOKENS = ("VAI",)

# Chain whose markets were listed without a pool name; those belong to "core".
DEFAULT_POOL_CHAINS = ("base",)
DEFAULT_POOL_NAME = "core"

# Raw-log recovery of early mints and redeems: the bnb Core markets (except the
# native-coin market) whose mints and redeems before this date were never decoded.
LEGACY_CHAIN = "bnb"
LEGACY_POOL = "Core"
LEGACY_EXCLUDED_VTOKENS = ("vBNB",)
LEGACY_CUTOVER_DATE = dt.date(2023, 11, 3)
# topic0 of the Mint and Redeem events of a vToken contract.
MINT_TOPIC = "0x5eec07f53c7796d1ef1638fa6ef22cad12886aca3bb752dc5c82de97b41088b1"
REDEEM_TOPIC = "0xf2bf6334b1a66a7a96d5a7eeb5e0b6a5a50956f9ea13324c8c496a3640ee9d47"
# Payload: three 32-byte words (user, underlying amount, vToken amount).
LOG_WORD_BYTES = 32
LOG_MIN_PAYLOAD_BYTES = 3 * LOG_WORD_BYTES

# Decoded families whose identical redeems, borrows and repays of one
# transaction are one event decoded twice, and are merged.
MERGED_SOURCES = ("native", "core")
MERGED_ACTIONS = ("redeem", "borrow", "repay")

# Price proxies: (market underlying symbol, proxy blockchain or None, proxy symbol),
# looked up in the daily feed when the token has no price of its own.
PRICE_PROXIES = (
    ("wUSDX", "arbitrum", "wUSDX"),
    ("xBTCX", None, "BTC"),
    ("BTCX", None, "BTC"),
    ("zETHX", None, "ETH"),
    ("sETHX", None, "ETH"),
)

# Bitcoin reference for tokens that track BTC: (underlying symbol, feed, symbol).
REFERENCE_PRICES = (("xBTCX", "usd_daily", "BTC"),)

# A listing whose own price spikes: (chain, symbol, limit). Prices above the limit
# are replaced by the bitcoin reference below (daily feed) or ignored (minute feed).
SPIKE_GUARDS = (("bnb", "xBTCX", 1e6),)
SPIKE_REFERENCE_CHAIN = "bitcoin"
SPIKE_REFERENCE_ADDRESS = ZERO_ADDRESS

# Supplemental price rows for this address are wrong and never used.
BLOCKED_SUPPLEMENTAL_ADDRESSES = ("0x9910760a516e9b6257b59538f45c545818969d86",)

# Markets whose reserve revenue is reported as 0: (chain, vToken address).
ZERO_REVENUE_MARKETS = (("zksync", "0x342064f6a4d21642c4afb2c727777a0c6d301ba7"),)

# Liquidation incentives: the bnb Core comptroller sets them per market (pool id 0
# or NULL is the default group; 1-3 are e-mode groups and are not used); the
# "pool" source and the multichain source outside bnb set them per pool.
INCENTIVE_MARKET_SOURCE = "bnb_core"
INCENTIVE_POOL_SOURCE = "pool"
INCENTIVE_MULTICHAIN_SOURCE = "multichain"
INCENTIVE_MULTICHAIN_EXCLUDED_CHAINS = ("bnb",)
INCENTIVE_DEFAULT_POOL_ID = 0

# E-mode statuses exist on bnb only.
EMODE_CHAINS = ("bnb",)

# First day of the price-coverage report.
PRICE_COVERAGE_START = dt.date(2023, 9, 1)

LENDING_ACTIONS = ("supply", "redeem", "borrow", "repay")
TRANSFER_ACTIONS = ("transfer in", "transfer out")

OUTPUT_TABLES = ("daily_market_info", "daily_market_stats", "all_user_transactions", "daily_user_stats")

"""Row checks of the raw event tables, and sources without the rows that fail them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.sources.tables import Sources

_ADDRESS = r"^0x[0-9a-f]{40}$"
_HASH = r"^0x[0-9a-f]{64}$"

# table -> (address columns, hash column, (date column, time column), checks unknown markets)
CHECKED = {
    "protocol_events": (("contract_address", "account", "payer"), "evt_tx_hash", ("evt_block_date", "evt_block_time"), True),
    "param_events": (("contract_address", "new_address", "vtoken"), "evt_tx_hash", ("evt_block_date", "evt_block_time"), True),
    "rate_calls": (("contract_address",), "call_tx_hash", ("call_block_date", "call_block_time"), True),
    "token_transfers": (("contract_address", "from", "to"), "tx_hash", ("block_date", "block_time"), False),
    "chain_logs": (("contract_address",), "tx_hash", ("block_date", "block_time"), False),
}


def row_checks(table: str) -> dict[str, Column]:
    """Conditions that a bad row of the table meets, by check."""
    addrs, hash_col, (day, ts), _ = CHECKED[table]
    bad_address = F.lit(False)
    for a in addrs:
        c = F.col(f"`{a}`")
        bad_address = bad_address | (c.isNotNull() & ~c.rlike(_ADDRESS))
    bad_hash = F.col(hash_col).isNull() | ~F.col(hash_col).rlike(_HASH)
    date_mismatch = F.col(day).isNull() | F.col(ts).isNull() | (F.col(day) != F.to_date(F.col(ts)))
    return {"bad_address": bad_address, "bad_hash": bad_hash, "date_mismatch": date_mismatch}


def clean_sources(src: Sources) -> Sources:
    """Sources whose raw event tables keep only rows that pass the row checks."""
    clean = {}
    for table in CHECKED:
        bad = F.lit(False)
        for condition in row_checks(table).values():
            bad = bad | condition
        clean[table] = src.table(table).where(~bad)
    return src.override(**clean)

"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_units(raw: Column | str, decimals: Column | str | int) -> Column:
    """An on-chain integer divided by 10^decimals, as a double."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    if isinstance(decimals, int):
        power = F.lit(float(10**decimals))
    else:
        dec = F.col(decimals) if isinstance(decimals, str) else decimals
        power = F.pow(F.lit(10.0), dec.cast("double"))
    return raw.cast("double") / power


def packed(text: Column | str) -> Column:
    """An address or hash in hexadecimal as bytes, which are half as long to shuffle and sort.

    Any text keeps its own value: the first byte tells whether the others are digits or the text itself.
    """
    text = F.col(text) if isinstance(text, str) else text
    digits = F.concat(F.lit(b"\x01"), F.unhex(F.substr(text, F.lit(3))))
    return F.when(text.rlike("^0x([0-9a-f]{2})+\\z"), digits).otherwise(F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpacked(value: Column | str) -> Column:
    """The text that :func:`packed` made the bytes from."""
    value = F.col(value) if isinstance(value, str) else value
    rest = F.substr(value, F.lit(2))
    return F.when(F.substr(value, F.lit(1), F.lit(1)) == F.lit(b"\x01"), F.concat(F.lit("0x"), F.lower(F.hex(rest)))).otherwise(rest.cast("string"))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp (the session time zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def minute_bucket(ts: Column | str) -> Column:
    """A timestamp truncated to the minute."""
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def in_pairs(a: Column, b: Column, pairs) -> Column:
    """True when (a, b) is one of the given pairs."""
    cond = F.lit(False)
    for x, y in pairs:
        cond = cond | ((a == F.lit(x)) & (b == F.lit(y)))
    return cond

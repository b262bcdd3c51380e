"""Decoding of big-endian 256-bit words in raw log payloads.

Spark has no 256-bit integer type: DECIMAL stops at 38 digits and ``conv``
at 64 bits. A word is therefore read in 64-bit pieces. The exact value is built
in DECIMAL(38,0) from the low 128 bits when the high 128 bits are zero; it is
NULL when the value needs more than 38 digits. The double value folds the four
pieces and covers the whole range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_64 = "18446744073709551616"


def word(data: Column, index: int, size: int = 32) -> Column:
    """The ``index``-th (0-based) word of a payload, as binary."""
    return F.substring(data, index * size + 1, size)


def _piece(w: Column, i: int) -> Column:
    """Unsigned 64-bit piece ``i`` (0 = most significant) of a 32-byte word, as a decimal string."""
    return F.conv(F.hex(F.substring(w, i * 8 + 1, 8)), 16, 10)


def word_to_decimal(w: Column) -> Column:
    """The word as DECIMAL(38,0); NULL when it is 10^38 or more."""
    high_zero = (_piece(w, 0) == F.lit("0")) & (_piece(w, 1) == F.lit("0"))
    hi = _piece(w, 2).cast("decimal(20,0)")
    lo = _piece(w, 3).cast("decimal(20,0)")
    value = F.try_add(F.try_multiply(hi, F.lit(_TWO_64).cast("decimal(20,0)")), lo).cast("decimal(38,0)")
    return F.when(high_zero, value)


def word_to_double(w: Column) -> Column:
    """The word as a double, over the full 256-bit range."""
    folded = F.lit(0.0)
    for i in range(4):
        folded = folded * F.lit(18446744073709551616.0) + _piece(w, i).cast("double")
    return F.coalesce(word_to_decimal(w).cast("double"), folded)


def word_to_address(w: Column) -> Column:
    """The low 20 bytes of a word as a lowercase 0x address."""
    return F.concat(F.lit("0x"), F.lower(F.hex(F.substring(w, 13, 20))))

"""Query results as plain text, for comparison with expected rows."""

import datetime as dt

from small_case import OTHER
from test_golden import COMPTROLLER, MARKET, TOKEN, USER

NAMES = {MARKET: "market", USER: "user", OTHER: "other", COMPTROLLER: "comptroller", TOKEN: "token"}


def text(value):
    if value is None:
        return "-"
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, dt.datetime):
        return value.strftime("%m-%d %H:%M")
    if isinstance(value, dt.date):
        return value.strftime("%m-%d")
    return NAMES.get(value, str(value))


def rendered(df):
    """A line of column names, then the rows in the order of their text."""
    return "\n".join([" | ".join(df.columns), *sorted(" | ".join(map(text, row)) for row in df.collect())])

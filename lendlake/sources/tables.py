"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.schemas import INPUTS
from lendlake.session import prepare


class Sources:
    """The input tables of one data set, each stored as ``<root>/<name>.parquet``.

    Every read uses the declared schema, so column pruning and filter pushdown
    reach the Parquet scan and a drifting source fails early. A source can be
    replaced by a prepared DataFrame (for example the clean rows that passed
    validation) through ``override``.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(INPUTS[name]).parquet(self.path(name))

    def override(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._overrides)
        merged.update(tables)
        return Sources(self.spark, self.root, merged)

    # Shorthands for the tables every job reads.
    @property
    def markets(self) -> DataFrame:
        return self.table("markets")

    @property
    def protocol_events(self) -> DataFrame:
        return self.table("protocol_events")

    @property
    def param_events(self) -> DataFrame:
        return self.table("param_events")

    @property
    def rate_calls(self) -> DataFrame:
        return self.table("rate_calls")

    @property
    def token_transfers(self) -> DataFrame:
        return self.table("token_transfers")

    @property
    def chain_logs(self) -> DataFrame:
        return self.table("chain_logs")

    @property
    def price_feeds(self) -> DataFrame:
        return self.table("price_feeds")

    @property
    def liquidations(self) -> DataFrame:
        return self.table("liquidations")

    @property
    def borrower_fees(self) -> DataFrame:
        return self.table("borrower_fees")

    @property
    def account_states(self) -> DataFrame:
        return self.table("account_states")

    @property
    def membership_events(self) -> DataFrame:
        return self.table("membership_events")

    @property
    def multisig_wallets(self) -> DataFrame:
        return self.table("multisig_wallets")

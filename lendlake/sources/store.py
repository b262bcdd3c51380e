"""Day-partitioned Parquet output tables: full builds, partition replacement, compaction.

A table lives at ``<root>/<name>`` and is partitioned by its day column. A full
build overwrites the whole table; a refresh or backfill replaces only the day
partitions present in its batch (dynamic partition overwrite) and leaves every
other day as stored, including a day the batch has no rows for. Both are
idempotent: rerunning a job after a stop recomputes the same batch from the
sources and writes the same partitions again.

Rows are rebalanced by day before writing, so each day is written by a few
tasks (adaptive execution splits a busy day across several and merges quiet
days), without the extra pass over the data that range partitioning needs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.scalars import packed, unpacked
from lendlake.schemas import OUTPUTS, POSITION_STATE, ROW_ORDER, output_schema

_SUCCESS = "_SUCCESS"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# A full build lays out all days at once; only files smaller than this are worth writing them again.
BUILT_FILE_BYTES = 4 << 20
REFRESHED_FILE_BYTES = 128 << 20
# Days that one task writes side by side. Spark would sort the full rows of any further ones by day, which
# spills most of the table; with few shuffle partitions, one task may get the days of many blocks.
MAX_OPEN_FILES = 4096
# Rows wait in memory until a file has this much of them, so this bounds what a task with many open files holds.
ROW_GROUP_BYTES = 8 << 20
# Columns of addresses and hashes with very many values, which are most of what a row takes to shuffle.
LONG_TEXTS = ("user", "tx_hash")


def _order(name: str) -> list[Column]:
    """Sort columns of a table; a trailing DESC turns one around."""
    return [F.desc(c.removesuffix(" DESC")) if c.endswith(" DESC") else F.asc(c) for c in ROW_ORDER[name]]


class TableStore:
    """The four output tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, max_records_per_file: int = 5_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_records_per_file = max_records_per_file

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, name: str) -> bool:
        """True when the table has been completely written at least once."""
        fs, p = self._fs(f"{self.path(name)}/{_SUCCESS}")
        return bool(fs.exists(p))

    def read(self, name: str) -> DataFrame:
        """The stored rows; the declared schema also holds for a table without any."""
        return self.spark.read.schema(output_schema(name)).parquet(self.path(name))

    def _layout(self, df: DataFrame, name: str) -> DataFrame:
        """Cluster rows by day for writing, without a sampling pass.

        The ``rebalance`` hint shuffles once by day; adaptive execution splits a
        day that is larger than the advisory partition size across several
        tasks and merges small days, so each day is written as a few
        similarly sized files.
        """
        cols, day = OUTPUTS[name]
        long = [c for c in LONG_TEXTS if c in cols]
        # The day leads the order, as the partitioned write asks for; else it would sort anew.
        laid_out = df.select(*cols).withColumns({c: packed(c) for c in long}).hint("rebalance", day).sortWithinPartitions(day, *_order(name))
        return laid_out.withColumns({c: unpacked(c) for c in long})

    def _writer(self, df: DataFrame, name: str, dynamic: bool):
        _, day = OUTPUTS[name]
        w = (
            df.write.mode("overwrite")
            .option("maxRecordsPerFile", self.max_records_per_file)
            .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
            .option("compression", "zstd")  # addresses and hashes take up to a third less room than with the default
            .partitionBy(day)
        )
        return w

    def write_full(self, df: DataFrame, name: str, in_place: bool = False) -> None:
        """Create or completely replace a table.

        With ``in_place``, every task of ``df`` already holds few days. It then
        writes their files side by side, so the rows are not shuffled or sorted.
        """
        if not in_place:
            self._writer(self._layout(df, name), name, dynamic=False).parquet(self.path(name))
            return
        before = self.spark.conf.get(_OPEN_FILES)
        self.spark.conf.set(_OPEN_FILES, str(MAX_OPEN_FILES))
        try:
            self._writer(df.select(*OUTPUTS[name][0]), name, dynamic=False).option(
                "parquet.block.size", ROW_GROUP_BYTES).parquet(self.path(name))
        finally:
            self.spark.conf.set(_OPEN_FILES, before)

    def replace_days(self, df: DataFrame, name: str) -> None:
        """Replace the day partitions present in ``df`` and keep all others."""
        self._writer(self._layout(df, name), name, dynamic=True).parquet(self.path(name))

    def discard(self, path: str) -> None:
        """Delete a staging folder that this run has written."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    def day_counts(self, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Rows stored per day partition, optionally within [first, last]."""
        _, day = OUTPUTS[name]
        t = self.read(name)
        if first is not None:
            t = t.where(F.col(day) >= F.lit(first))
        if last is not None:
            t = t.where(F.col(day) <= F.lit(last))
        return t.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))

    def clear_days(self, name: str, days: list[dt.date]) -> None:
        """Empty the given day partitions, keeping all others: each gets one file without rows."""
        cols, day = OUTPUTS[name]
        empty = self.spark.createDataFrame([], output_schema(name)).select(*[c for c in cols if c != day])
        for d in days:
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{day}={d.isoformat()}")

    # States of all positions after a day, kept for refreshes. There is a place for each day of the
    # month, so a state stays for a month and is then replaced by the next one.

    def _state_place(self, day: dt.date) -> str:
        return f"{self.root}/position_states/place={day.day:02d}"

    def state_days(self) -> list[dt.date]:
        """The days whose state is stored completely, in order."""
        fs, pattern = self._fs(f"{self.root}/position_states/place=*/as_of=*")
        found = [dt.date.fromisoformat(s.getPath().getName().removeprefix("as_of=")) for s in fs.globStatus(pattern) or ()]
        return sorted(d for d in found if fs.exists(self._fs(f"{self._state_place(d)}/{_SUCCESS}")[1]))

    def read_state(self, day: dt.date) -> DataFrame:
        return self.spark.read.schema(POSITION_STATE).parquet(f"{self._state_place(day)}/as_of={day.isoformat()}")

    def write_state(self, state: DataFrame, day: dt.date) -> None:
        """Store the state after ``day``."""
        state.withColumn("as_of", F.lit(day)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("as_of").parquet(self._state_place(day))

    def forget_states(self, since: dt.date) -> None:
        """Leave no state of ``since`` or later, as the ledger's days from then on are about to change."""
        for day in self.state_days():
            if day >= since:
                self.write_state(self.spark.createDataFrame([], POSITION_STATE), day)

    def _data_files(self, name: str, day: dt.date) -> list[int]:
        """Sizes of the data files of one day partition (empty if the day is absent)."""
        _, col = OUTPUTS[name]
        fs, p = self._fs(f"{self.path(name)}/{col}={day.isoformat()}")
        if not fs.exists(p):
            return []
        return [
            st.getLen()
            for st in fs.listStatus(p)
            if st.isFile() and not st.getPath().getName().startswith(("_", "."))
        ]

    def compact(self, name: str, days: list[dt.date], staging_root: str, target_bytes: int = REFRESHED_FILE_BYTES) -> list[dt.date]:
        """Rewrite day partitions made of several small files into fewer files.

        A day is rewritten when it holds more than one file and its files
        average less than ``target_bytes``; rows are unchanged. The days are
        copied to a staging table first, because Spark cannot overwrite
        partitions of the path it is reading. Returns the days rewritten.
        """
        todo = []
        for d in days:
            sizes = self._data_files(name, d)
            if len(sizes) > 1 and sum(sizes) / len(sizes) < target_bytes:
                todo.append(d)
        if not todo:
            return []
        _, day = OUTPUTS[name]
        staging = f"{staging_root.rstrip('/')}/compact-{name}-{uuid.uuid4().hex}"
        # The copy needs no order, as the rows are laid out when they are written back.
        self.read(name).where(F.col(day).isin([F.lit(d) for d in todo])).write.option("compression", "zstd").parquet(staging)
        self.replace_days(self.spark.read.schema(output_schema(name)).parquet(staging), name)
        self.discard(staging)
        return todo


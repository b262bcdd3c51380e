"""Shared pieces of the streaming jobs: stream sources and the newest values they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.schemas import INPUTS


# Files that one micro-batch takes, unless the caller sets another number.
FILES_PER_BATCH = 1000
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, table: str, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of one input table from the Parquet files arriving in ``folder``.

    Files are picked up oldest first, ``files_per_batch`` per micro-batch, with
    the table's declared schema. State, which no watermark bounds because late
    events always count, is kept on disk rather than in executor memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    return (
        spark.readStream.schema(INPUTS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


class LatestValues:
    """The newest values of every key that a stream updates, as files under one folder.

    Each micro-batch adds the rows it updated. Every ``merge_every`` batches, all newest values are
    written together, so that reading them takes the same few folders however long a stream has run.
    A batch that is replayed after a restart replaces its first attempt instead of adding to it.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], values: list[str], merge_every: int = 50):
        self.spark, self.root, self.keys, self.values, self.merge_every = spark, root.rstrip("/"), keys, values, merge_every

    def _batches(self, kind: str) -> list[int]:
        """The batches with a complete folder of the kind ``updates`` or ``merged``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}/batch_id=*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [int(s.getPath().getParent().getName().removeprefix("batch_id=")) for s in found or ()]

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store what a micro-batch updated."""
        batch.write.mode("overwrite").parquet(f"{self.root}/updates/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.read(batch_id).write.mode("overwrite").parquet(f"{self.root}/merged/batch_id={batch_id}")

    def read(self, until: int | None = None) -> DataFrame:
        """The newest values, up to a batch that is being merged if one is given."""
        merged = max((b for b in self._batches("merged") if until is None or b < until), default=-1)
        new = [b for b in self._batches("updates") if b > merged and (until is None or b <= until)]
        paths = [f"{self.root}/merged/batch_id={merged}"] * (merged >= 0) + [f"{self.root}/updates/batch_id={b}" for b in sorted(new)]
        rows = self.spark.read.parquet(*paths).withColumn(
            "batch_id", F.regexp_extract(F.col("_metadata.file_path"), "batch_id=([0-9]+)", 1).cast("long"))
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), "batch_id").alias("v"))
        return latest.select(*self.keys, "v.*")


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a static table once to ``path`` (shared storage) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

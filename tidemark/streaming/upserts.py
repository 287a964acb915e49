"""An upserted result table kept by a streaming query.

Each micro-batch carries values of the keys that it touches, and values only
ever grow, like flags and latest dates. ``ChangeLogTable`` stores every batch
under its own ``batch_id`` partition, written with dynamic partition
overwrite, so a batch replayed after a failure replaces its own files and
is never counted twice. Reading gives each key the largest of its values in
every column, which is the upserted state. Writes cost the size of the changes,
not of the table; ``compact`` folds the log into one snapshot when wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


class ChangeLogTable:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    @property
    def log_path(self) -> str:
        return f"{self.path}/changes"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: store the batch's changed rows under its id."""
        (
            batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.log_path)
        )

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """The current table: one row per key, with the largest value of each column."""
        log = spark.read.parquet(self.log_path)
        values = [c for c in columns if c not in self.keys]
        return log.groupBy(*self.keys).agg(*[F.max(c).alias(c) for c in values]).select(*columns)

    def compact(self, spark: SparkSession, columns: Sequence[str], target: str) -> None:
        """Write the resolved table as a plain snapshot at ``target``."""
        self.read(spark, columns).write.mode("overwrite").parquet(target)

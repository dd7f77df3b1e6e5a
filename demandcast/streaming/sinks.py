"""Idempotent micro-batch outputs and the tables they add up to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import path_exists


class BatchLog:
    """Append-only output of a streaming query, one committed write per batch id.

    A batch is written under a fresh folder and committed by a one-row manifest
    entry; a batch id already in the manifest is skipped, so a batch replayed
    after a restart is not written twice, and output of an interrupted write is
    never read.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.out}/_manifest"

    def committed(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.parquet(self.manifest_path)

    def _is_committed(self, batch_id: int) -> bool:
        m = self.committed()
        return m is not None and m.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self._is_committed(batch_id):
            return
        path = f"{self.out}/data/{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(int(batch_id), path)], "batch_id bigint, path string")
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.manifest_path}/entry={batch_id:010d}-{uuid.uuid4().hex[:8]}")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)

    def read(self, since: int = 0, up_to: int | None = None) -> DataFrame | None:
        """Rows of committed batches (one write per batch id, from ``since`` to ``up_to``), with ``batch_id``."""
        m = self.committed()
        if m is None:
            return None
        m = m.where(F.col("batch_id") >= since)
        if up_to is not None:
            m = m.where(F.col("batch_id") <= up_to)
        paths = [r["path"] for r in m.groupBy("batch_id").agg(F.min("path").alias("path")).collect()]
        return self.spark.read.parquet(*paths)


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values of each key from the latest batch that changed it."""
    pick = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

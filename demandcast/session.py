"""Session helpers: the shared work folder and fresh output locations."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from the session's checkpoint setting.

    Jobs write their tables and checkpoints below it, so a lost executor never
    takes results with it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<shared>/<job>/<time>-<random>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "demandcast", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive execution."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and return the stored table.

    This cuts lineage like a checkpoint, but computes the plan only once and
    stores columns, so later reads prune them. Each call uses a new folder.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, f"_stages/{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

"""Streaming jobs over event files landing in a folder.

Inputs are read with ``file_stream``: a folder (or glob) of Parquet files,
taken oldest first, in batches of bounded size. Each job starts its query
with the given checkpoint folder, runs until every available file is
processed, and returns the table its outputs add up to.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from demandcast.config import EVENT_TYPES, JOURNEY_KEYS, PANEL_KEYS
from demandcast.functions.dates import event_date
from demandcast.operators import features as feat
from demandcast.operators import funnel
from demandcast.sources import ingest
from demandcast.streaming.sinks import BatchLog, latest_per_key
from demandcast.session import materialize


#: Bytes of new files that a batch takes. Every batch costs some seconds whatever its size, so small files share one.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Files as a stream, in batches of at most ``batch_bytes`` (one file at least) or, if given, of ``files_per_batch`` files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


# State is kept on the executors' disks and in the checkpoint folder, so memory does not bound it.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a block; those of the session return after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    # a query takes its settings when it starts; a checkpoint made with another store keeps that one
    with _settings(spark, STATE_STORE):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(lines: DataFrame, out: str, checkpoint: str) -> tuple[str, str]:
    """Validate streaming event lines into typed rows and quarantine rows, as two file-sink outputs.

    File sinks commit each batch in their own log, so restarts neither lose nor
    repeat a line; readers of the output folders see only committed files.
    """
    validated = ingest.validate_lines(lines)
    typed_path, quarantine_path = f"{out}/typed", f"{out}/quarantine"
    _run(
        lines.sparkSession,
        ingest.typed_events(validated).writeStream.format("parquet").option("path", typed_path),
        f"{checkpoint}/typed",
    )
    _run(
        lines.sparkSession,
        ingest.quarantine(validated).writeStream.format("parquet").option("path", quarantine_path),
        f"{checkpoint}/quarantine",
    )
    return typed_path, quarantine_path


COUNTED_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "price")


def weekly_counts_stream(events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Weekly event counts per product, category and price, kept current as events arrive.

    Each batch stores the counts that it adds, and readers sum them by key, so late events
    raise the counts of their own weeks and a batch costs the same however many keys came before.
    """
    log = BatchLog(events.sparkSession, out)

    def add(batch: DataFrame, batch_id: int) -> None:
        log.write(feat.weekly_counts(batch), batch_id)

    _run(events.sparkSession, events.select(*COUNTED_COLUMNS).writeStream.foreachBatch(add), checkpoint)
    return log.read().groupBy(*PANEL_KEYS).agg(*[F.sum(t).alias(t) for t in EVENT_TYPES])


def daily_users_stream(events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Exact distinct users per date, kept current: (date, user) pairs are deduplicated in state."""
    spark = events.sparkSession
    pairs = events.where(F.col("user_id").isNotNull()).select(event_date("event_time").alias("date"), "user_id")
    counts = pairs.dropDuplicates(["date", "user_id"]).groupBy("date").agg(F.count(F.lit(1)).alias("distinct_users"))
    log = BatchLog(spark, out)
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(log), checkpoint)
    return latest_per_key(log.read(), ["date"], ["distinct_users"])


JOURNEY_COLUMNS = ("event_seq", "event_time", "event_type", "user_id", "product_id")


class JourneyRuns:
    """foreachBatch step: store the batch's events and, for each journey, the run of events that it adds.

    A run holds its first and last event and its transitions. Runs that follow each other in time add up to
    their journey's counts, with the transitions from one run to the next. A late event lies inside an earlier
    run and can change the labels around it, so journeys whose runs overlap are labelled anew from their stored
    events when the counts are read. A batch reads nothing of earlier batches.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.events = BatchLog(spark, f"{out}/events")
        self.runs = BatchLog(spark, f"{out}/runs")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.events.write(batch, batch_id)
        stored = self.events.read(since=batch_id, up_to=batch_id)
        self.runs.write(funnel.journey_runs(funnel.label_transitions(stored)), batch_id)

    def result(self) -> DataFrame:
        journeys = materialize(funnel.join_runs(self.runs.read()), "journeys")
        counts = funnel.run_counts(journeys.where(~F.col("overlap")))
        late = journeys.where("overlap").select(*[F.col(k).alias(f"_{k}") for k in JOURNEY_KEYS])
        if late.isEmpty():
            return counts
        events = self.events.read()
        same = [events[k].eqNullSafe(late[f"_{k}"]) for k in JOURNEY_KEYS]
        again = materialize(events.join(late, same, "left_semi"), "late_journeys")
        return counts.unionByName(funnel.transition_counts(funnel.label_transitions(again)))


def transition_counts_stream(events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per-user, per-product funnel transition counts, correct whatever the arrival order."""
    step = JourneyRuns(events.sparkSession, out)
    _run(events.sparkSession, events.select(*JOURNEY_COLUMNS).writeStream.foreachBatch(step), checkpoint)
    return step.result()

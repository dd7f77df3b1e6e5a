"""Loading the monthly event files: validation, quarantine, resumable loads and merged weekly counts.

The restartable jobs keep a manifest: a small table of (src_file, attempt)
rows, written only after a file's outputs are complete. Readers take only
attempts named in the manifest, so output left by a stopped run is never
read, and a file without a manifest row is simply loaded again under a new
attempt. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import PANEL_KEYS, TEST_FILES, TRAIN_FILES
from demandcast.operators.features import weekly_counts
from demandcast.session import materialize, new_output_dir, path_exists
from demandcast.sources import ingest
from demandcast.sources.tables import event_lines, shop_events


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line; write the typed events and the quarantine; return the typed events."""
    out = new_output_dir(spark, "ingest_event_files")
    validated = ingest.validate_lines(event_lines(spark, data_dir))
    write_validated(validated, out)
    return spark.read.parquet(f"{out}/typed")


def write_validated(validated: DataFrame, out: str) -> None:
    """Typed rows to ``<out>/typed`` and invalid lines to ``<out>/quarantine``, from one validation pass."""
    validated = materialize(validated)
    ingest.typed_events(validated).write.mode("errorifexists").parquet(f"{out}/typed")
    ingest.quarantine(validated).write.mode("errorifexists").parquet(f"{out}/quarantine")


def quarantine_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line, write typed rows and quarantine, return the quarantine."""
    out = new_output_dir(spark, "quarantine_event_lines")
    write_validated(ingest.validate_lines(event_lines(spark, data_dir)), out)
    return spark.read.parquet(f"{out}/quarantine")


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw line: its event_time text parsed strictly, null when it does not parse."""
    return ingest.parsed_event_times(event_lines(spark, data_dir))


def _trim(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g')"


_T = _trim("event_time")
EVENT_TIME_SQL = (
    f"CASE WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]( UTC)?') "
    f"THEN try_strptime(substr({_T}, 1, 19), '%Y-%m-%d %H:%M:%S') END"
)


def _int_sql(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


VALIDATED_SQL = f"""
SELECT src_file, line_no,
       {EVENT_TIME_SQL} AS event_time,
       CASE WHEN lower({_trim('event_type')}) IN ('view', 'cart', 'remove_from_cart', 'purchase')
            THEN lower({_trim('event_type')}) END AS event_type,
       {_int_sql('product_id')} AS product_id,
       {_int_sql('category_id')} AS category_id,
       nullif(category_code, '') AS category_code,
       nullif(brand, '') AS brand,
       CASE WHEN {_trim('price')} <> '' AND regexp_full_match({_trim('price')}, '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST({_trim('price')} AS DOUBLE) END AS price,
       {_int_sql('user_id')} AS user_id,
       nullif(user_session, '') AS user_session,
       regexp_full_match({_trim('price')}, '(-?[0-9]+(\\.[0-9]+)?)?') AS price_ok
FROM event_lines
"""

REASON_SQL = """CASE WHEN event_time IS NULL THEN 'event_time' WHEN event_type IS NULL THEN 'event_type'
     WHEN product_id IS NULL THEN 'product_id' WHEN category_id IS NULL THEN 'category_id'
     WHEN NOT price_ok THEN 'price' WHEN user_id IS NULL THEN 'user_id' END"""

INGEST_EVENT_FILES_SQL = f"""
SELECT src_file, line_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM ({VALIDATED_SQL}) v WHERE ({REASON_SQL}) IS NULL
"""

QUARANTINE_EVENT_LINES_SQL = f"""
SELECT src_file, line_no, {REASON_SQL} AS reason FROM ({VALIDATED_SQL}) v WHERE ({REASON_SQL}) IS NOT NULL
"""

PARSE_EVENT_TIMES_SQL = f"SELECT src_file, line_no, {EVENT_TIME_SQL} AS event_time FROM event_lines"


# ---------------------------------------------------------------- manifests


def _manifest(spark: SparkSession, store: str) -> DataFrame | None:
    path = f"{store}/_manifest"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _commit(spark: SparkSession, store: str, entries: list[dict]) -> None:
    """Append manifest rows as one small atomic write under a fresh name."""
    df = spark.createDataFrame(entries)
    df.coalesce(1).write.mode("errorifexists").parquet(f"{store}/_manifest/part={uuid.uuid4().hex}")


def _source_files(lines: DataFrame) -> list[str]:
    # One name per monthly file: the list is as long as the number of files, not rows.
    return sorted(r[0] for r in lines.select("src_file").distinct().collect())


def committed_attempts(spark: SparkSession, store: str) -> DataFrame | None:
    """One committed attempt per source file (the earliest, should a file ever be committed twice)."""
    m = _manifest(spark, store)
    if m is None:
        return None
    return m.groupBy("src_file").agg(F.min("attempt").alias("attempt"))


#: Files that one attempt writes together. Every write costs some seconds, however small its files are.
FILES_PER_ATTEMPT = 100


def incremental_ingest(
    spark: SparkSession, lines: DataFrame, store: str, max_files: int | None = None, before_commit=None
) -> int:
    """Load the files of ``lines`` not yet in the store's manifest, in ascending name order.

    The typed rows and quarantine rows of up to FILES_PER_ATTEMPT files are written
    under a new attempt id, then one manifest row for each file commits both.
    ``max_files`` bounds the files loaded by this call; calling again resumes.
    ``before_commit`` is called with each file's name between writing and committing
    it; if it fails, the files before that one are still committed. Returns the
    number of files loaded by this call.
    """
    done = committed_attempts(spark, store)
    loaded = set() if done is None else {r[0] for r in done.select("src_file").collect()}
    names = [name for name in _source_files(lines) if name not in loaded][:max_files]
    for start in range(0, len(names), FILES_PER_ATTEMPT):
        together = names[start : start + FILES_PER_ATTEMPT]
        attempt = uuid.uuid4().hex
        validated = materialize(ingest.validate_lines(lines.where(F.col("src_file").isin(together))))
        ingest.typed_events(validated).write.mode("errorifexists").parquet(f"{store}/typed/attempt={attempt}")
        ingest.quarantine(validated).write.mode("errorifexists").parquet(f"{store}/quarantine/attempt={attempt}")
        complete = []
        try:
            for name in together:
                if before_commit is not None:
                    before_commit(name)
                complete.append({"src_file": name, "attempt": attempt})
        finally:
            if complete:
                _commit(spark, store, complete)
    return len(names)


def read_committed(spark: SparkSession, store: str, part: str) -> DataFrame:
    """Rows of ``typed`` or ``quarantine`` from each file's committed attempt only."""
    rows = spark.read.parquet(f"{store}/{part}")
    keep = F.broadcast(committed_attempts(spark, store))
    return rows.join(keep, ["attempt", "src_file"], "left_semi").drop("attempt")


def ingest_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a third of the event files (two at least) at a time, resuming from the manifest, until all are loaded."""
    store = new_output_dir(spark, "ingest_incremental")
    lines = event_lines(spark, data_dir)
    third = max(2, -(-len(_source_files(lines)) // 3))
    while incremental_ingest(spark, lines, store, max_files=third):
        pass
    return read_committed(spark, store, "typed")


# ---------------------------------------------------------------- merged weekly counts

COUNT_COLUMNS = ("view", "cart", "remove_from_cart", "purchase")


def merge_counts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch's weekly counts to the stored table: existing keys update, new keys insert."""
    if stored is None:
        return batch
    both = stored.unionByName(batch)
    return both.groupBy(*PANEL_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def _week_versions(spark: SparkSession, store: str) -> tuple[set[str], int, dict[int, tuple[int, str]]]:
    """Merged files, the next version number and, per year_week, its latest (version, folder).

    The manifest is the store's metadata, one row per (version, week), so it is
    read into the driver once per merge.
    """
    m = _manifest(spark, store)
    rows = [] if m is None else m.select("src_file", "version", "year_week", "path").collect()
    files = {r["src_file"] for r in rows}
    next_version = 1 + max((r["version"] for r in rows), default=-1)
    weeks: dict[int, tuple[int, str]] = {}
    for r in rows:
        if r["year_week"] >= 0 and r["version"] >= weeks.get(r["year_week"], (-1, ""))[0]:
            weeks[r["year_week"]] = (r["version"], r["path"])
    return files, next_version, weeks


def _read_weeks(spark: SparkSession, weeks: dict[int, tuple[int, str]]) -> DataFrame | None:
    """Stored count rows of the given weeks, each week from its latest version."""
    if not weeks:
        return None
    data = spark.read.parquet(*sorted({path for _, path in weeks.values()}))
    pick = spark.createDataFrame([(w, v) for w, (v, _) in weeks.items()], "year_week int, version int")
    return data.join(F.broadcast(pick), ["year_week", "version"], "left_semi").drop("version")


def upsert_file(spark: SparkSession, events: DataFrame, store: str, name: str) -> bool:
    """Merge one monthly file into the store; a file already merged changes nothing.

    Only the weeks the file's events fall in are rewritten: their stored rows
    and the file's counts are summed into a new version folder, and one
    manifest row per rewritten week points readers at it. Other weeks keep
    their earlier versions, so a merge costs the weeks it touches, not the
    whole table.
    """
    files, version, weeks = _week_versions(spark, store)
    if name in files:
        return False
    batch = materialize(weekly_counts(events.where(F.col("src_file") == name)))
    # One row per week the file touches.
    touched = [int(r[0]) for r in batch.select("year_week").distinct().collect()]
    stored = _read_weeks(spark, {w: weeks[w] for w in touched if w in weeks})
    path = f"{store}/v{version:05d}-{uuid.uuid4().hex[:8]}"
    merge_counts(stored, batch).withColumn("version", F.lit(version)).write.mode("errorifexists").parquet(path)
    entries = [(name, version, w, path) for w in touched] or [(name, version, -1, path)]
    manifest = spark.createDataFrame(entries, "src_file string, version int, year_week int, path string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{store}/_manifest/part={uuid.uuid4().hex}")
    return True


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """The merged weekly count table: every week from the latest version that wrote it."""
    _, _, weeks = _week_versions(spark, store)
    return _read_weeks(spark, weeks).select(*PANEL_KEYS, *COUNT_COLUMNS)


def upsert_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly files in month order, then once more to show a repeated file is a no-op."""
    store = new_output_dir(spark, "weekly_counts")
    events = shop_events(spark, data_dir)
    for name in (*TRAIN_FILES, *TEST_FILES):
        upsert_file(spark, events, store, name)
    upsert_file(spark, events, store, TEST_FILES[-1])
    return current_counts(spark, store)


def _weekly_counts_sql() -> str:
    from demandcast.plans.panel import WEEKLY_COUNTS_SQL

    return WEEKLY_COUNTS_SQL


UPSERT_WEEKLY_COUNTS_SQL = _weekly_counts_sql()
INGEST_RESTART_RESUME_SQL = INGEST_EVENT_FILES_SQL

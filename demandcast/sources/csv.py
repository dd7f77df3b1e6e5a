"""Reading the shop's monthly event CSV files.

Files have a header line; fields are bound by each file's own header, so column order, missing columns and
extra columns in a file do not matter. All files are read by one pass of one job, which needs no list of headers:
a file with quoted line breaks can't be split, so the task that reads it meets its header first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import EVENT_COLUMNS, LINE_COLUMNS

TEXT_FIELDS = tuple(c for c in LINE_COLUMNS if c not in ("src_file", "line_no"))
#: Quotes inside quoted fields are doubled; white space and line breaks inside fields are kept.
FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Types of the event log's columns; all others are text.
TYPES = {
    "event_seq": "bigint", "event_time": "timestamp_ntz", "product_id": "bigint", "category_id": "bigint", "price": "double", "user_id": "bigint",
}


def read_raw(spark: SparkSession, paths: str | list[str], columns: tuple[str, ...] = TEXT_FIELDS, sep: str = ",", widest: int = 64) -> DataFrame:
    """``columns`` of CSV files as text, bound by header name, and the name of each row's file.

    A column that a file lacks is null there. Columns after the first ``widest`` of a file are not read.
    """
    schema = ", ".join(f"_{i} string" for i in range(widest))
    reader = spark.read.schema(schema).options(header=False, multiLine=True, sep=sep, recursiveFileLookup=True, **FORMAT)
    rows = reader.csv(paths).select(F.col("_metadata.file_path").alias("src_file"), "*")

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places = None, {}
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            starts = np.flatnonzero(np.diff(codes.indices.to_numpy(), prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                part = batch.slice(start, end - start)
                if (name := part.column(0)[0].as_py()) != file:
                    header = [part.column(i + 1)[0].as_py() for i in range(widest)]
                    file, places = name, {(h or "").lstrip("\ufeff").strip(): i for i, h in reversed(list(enumerate(header, 1)))}
                    part = part.slice(1)
                fields = [part.column(places[c]) if c in places else pa.nulls(len(part), pa.string()) for c in columns]
                yield pa.record_batch([part.column(0), *fields], ["src_file", *columns])

    bound = rows.mapInArrow(bind, ", ".join(f"{c} string" for c in ("src_file", *columns)))
    return bound.withColumn("src_file", F.url_decode(F.regexp_replace(F.regexp_extract("src_file", r"([^/]+)$", 1), r"\+", "%2B")))


def read_event_lines(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """The nine event fields as text, bound by header name; missing columns become null."""
    return read_raw(spark, paths, TEXT_FIELDS, sep)


def load_event_log(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """One typed event log from files that are known to be well-formed, such as the shop's own exports.

    Values come back as they were written; empty text is null, and so is a value that isn't of its column's type.
    Use ``read_events`` for files whose lines need validation.
    """
    columns = tuple(c for c in EVENT_COLUMNS if c != "src_file")
    filled = {c: F.when(F.col(c) != "", F.col(c)) for c in columns}
    return read_raw(spark, paths, columns, sep).select(*(filled[c].try_cast(TYPES.get(c, "string")).alias(c) for c in columns))


def write_event_csv(lines: DataFrame, path: str) -> None:
    """Write event lines as headed CSV files, one folder per source file name."""
    out = lines.select("src_file", *TEXT_FIELDS)
    out.write.options(header=True, **FORMAT).partitionBy("src_file").mode("errorifexists").csv(path)


def union_periods(*frames: DataFrame) -> DataFrame:
    """Append monthly frames by column name, keeping duplicates; missing columns become null."""
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f, allowMissingColumns=True)
    return result


def read_events(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """Typed events from monthly CSV files: lines that pass validation, fields bound by header name.

    Use ``demandcast.sources.ingest.quarantine`` on the validated lines to keep
    the failures.
    """
    from demandcast.sources import ingest

    lines = read_event_lines(spark, paths, sep).withColumn("line_no", F.lit(None).cast("bigint"))
    typed = ingest.typed_events(ingest.validate_lines(lines))
    return typed.drop("line_no")

"""WARC archives: write pages with an index of byte ranges, and read selected records back.

Every record is a gzip member of its own, so it can be read alone. The index has a row per
record with its file, offset and length, URL and payload digest; it says what exists. Files
of tasks that were lost or run twice are never named in it. Reading starts from index rows:
they are sorted by place, neighbours are fetched as one range, and nothing else is read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import materialize

#: Bytes after which a task starts another archive.
ARCHIVE_BYTES = 1 << 30
#: A gap up to GAP_BYTES is read along; a range ends once it holds RANGE_BYTES.
GAP_BYTES, RANGE_BYTES = 1 << 16, 1 << 22
DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id bigint, url string, file string, offset bigint, length bigint, payload_digest string, record_type string"
_READ = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """A response record or, with ``refers_to``, a revisit without payload; and the payload's digest."""
    digest = digest_of(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url}") if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of an uncompressed record; raises ValueError if it is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["WARC-Type"] == "response" and f"sha1:{digest_of(payload)}" != headers["WARC-Payload-Digest"]:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
    headers["payload-bytes"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
    return headers, payload


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str = DATE) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``; return the stored index.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest page_id is
    stored in full and the others refer to it. Smaller payloads are always stored in full, as are
    rows that repeat that page_id, and pages whose copies all lack an id. A null html is an
    empty payload; a null url leaves out the target header. Other columns are ignored.

    ``folder`` is a URI or path that executors can write to through Arrow's file systems.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("_sha", F.unhex(F.sha1("payload")))
    ids = rows.filter(F.octet_length("payload") >= least).select("page_id", "_sha")
    full = ids.groupBy("_sha").agg(F.max("page_id").alias("_full"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    # stored first, so that a payload with very many pages can be spread over tasks in the join
    joined = rows.join(materialize(full, "warc_full"), "_sha", "left")
    later = F.col("_full").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") < F.col("_full")))
    target = joined.select("page_id", "url", "payload", F.when(later, F.col("_full")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    record, digest = make_record(page_id, url, payload, refers_to, date)
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    index.append((page_id, url, name, at, len(member), digest, "response" if refers_to is None else "revisit"))
                    at += len(member)
                yield _batch(index, _INDEX)
        finally:
            if out is not None:
                out.close()

    return materialize(target.mapInArrow(write, _INDEX), "warc_index")


def read_records(index: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Read the records that ``index`` names and check their digests.

    Returns page_id, url (as a URI), payload_bytes and payload_digest of the full payload,
    record_type and refers_to; with ``payloads``, also the payload (null for revisits).
    """
    schema = _READ + ", payload binary" * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, members in _ranges(zip(*(c.to_pylist() for c in batch.columns))):
                end = members[-1][0] + members[-1][1]
                with store.open_input_file(f"{path}/{name}") as file:
                    data = file.read_at(end - start, start)
                found = []
                for offset, length in members:
                    headers, payload = parse_record(zlib.decompress(data[offset - start : offset - start + length], 31))
                    revisit = headers["WARC-Type"] == "revisit"
                    row = (_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), int(headers["payload-bytes"]))
                    row += (headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"], _id(headers.get("WARC-Refers-To", "")))
                    found.append(row + (None if revisit else payload,) * payloads)
                yield _batch(found, schema)

    places = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, schema)


def _ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Join sorted places into ranges: file, first byte, and the (offset, length) of each record."""
    name, start, members = "", 0, []
    for file, offset, length in places:
        if members:
            end = members[-1][0] + members[-1][1]
            if file == name and offset <= end + GAP_BYTES and end - start < RANGE_BYTES:
                members.append((offset, length))
                continue
            yield name, start, members
        name, start, members = file, offset, [(offset, length)]
    if members:
        yield name, start, members


def _id(uri: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri)
    return int(found[1]) if found else None


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])

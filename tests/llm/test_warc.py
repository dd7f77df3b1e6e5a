import gzip
import hashlib
from base64 import b32encode
from collections import Counter

from pyarrow import fs

from demandcast.llm import warc
from demandcast.session import new_output_dir

SCHEMA = "page_id long, url string, html string, refers_to string, payload int"


def test_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n\0</p>"
    pages = [(1, "http://a/1", page), (2, "http://a/2", page), (3, "http://a/ 3\r\nX: y", page), (4, None, None), (5, "http://a/5", "")]
    pages += [(6, "http://a/6", "x" * 3_000_000), (3, "http://a/3", page), (None, "http://a/n", page), (None, "http://b", "lone"), (None, "http://c", "lone")]
    folder = new_output_dir(spark, "warc_test")
    index = warc.write_archives(spark.createDataFrame([(*p, "clash", 1) for p in pages], SCHEMA), folder)
    got = warc.read_records(index, folder, payloads=True).collect()
    body = {p[0]: (p[2] or "").encode() for p in pages if p[0]}
    assert len(got) == len(pages)
    for r in got:
        whole = body.get(r.page_id, b"lone" if r.payload_bytes == 4 else page.encode())
        assert (r.payload_bytes, r.payload_digest) == (len(whole), b32encode(hashlib.sha1(whole).digest()).decode())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == whole
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in got)
    want = [(1, "revisit", 3), (2, "revisit", 3), (4, "revisit", 5), (None, "revisit", 3)]
    want += [(3, "response", None)] * 2 + [(5, "response", None), (6, "response", None)] + [(None, "response", None)] * 2
    assert kinds == Counter(want)
    store, path = fs.FileSystem.from_uri(folder)  # archives are plain gzip files as well
    files = [f.path for f in store.get_file_info(fs.FileSelector(path))]
    assert sum(gzip.decompress(store.open_input_file(f).read()).count(b"WARC-Record-ID") for f in files) == len(pages)
    one = warc.read_records(index.filter("url = 'http://a/2'"), folder).collect()
    assert [(r.page_id, r.url) for r in one] == [(2, "http://a/2")]


def test_small_payloads_stay_whole_and_no_rows(spark):
    folder = new_output_dir(spark, "warc_test")
    rows = [(1, "u", "ab", "", 0), (2, "u", "ab", "", 0), (3, "u", "abc", "", 0), (4, "u", "abc", "", 0)]
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder, least=3)
    assert {r.page_id: r.record_type for r in index.collect()} == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    empty = warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_records(empty, folder).count() == 0


def test_neighbours_are_read_as_one_range():
    gap = warc.GAP_BYTES
    places = [("a", 0, 10), ("a", 10, 10), ("a", 30 + gap, 5), ("b", 0, 5), ("b", 5, warc.RANGE_BYTES), ("b", 5 + warc.RANGE_BYTES, 1)]
    got = [(f, s, len(m)) for f, s, m in warc._ranges(iter(places))]
    assert got == [("a", 0, 2), ("a", 30 + gap, 1), ("b", 0, 2), ("b", 5 + warc.RANGE_BYTES, 1)]

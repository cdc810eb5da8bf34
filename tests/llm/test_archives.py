"""WARC archives: exact round trips, shared payloads, and payloads in many chunks."""

import gzip
import hashlib
import os

import pytest

from noiselab.llm import archives

LINE = "WARC/1.1\r\n"
# Made-up pages, some of which try to look like archive records.
PAGES = [
    (1, "http://a.example/", "<p>" + "é日" * 100), (2, "http://b.example/x y\r\nWARC-Type: evil", "<p>" + "é日" * 100),
    (3, None, None), (4, "", ""), (5, "http://c.example/WARC/1.1", "short"), (6, "http://d.example", "short"),
    (7, "http://e.example", f"a page about archives\r\n\r\n{LINE}WARC-Type: response\r\n\r\n{LINE}{LINE}" + "z" * 90),
    (8, "http://ü.example/ä", "\r\n\r\n" * 300), (9, "u", "long " * 5000), (10, "u", "long " * 5000), (0, "u", "q" * 99), (11, "u", "q" * 99),
    (12, "u", "r" * 100), (13, "u", "r" * 100), (9, "u", "long " * 5000), (14, "u", LINE), (15, "u", "WARC/1.1"), (15, "other", "long " * 4000),
]


def _expected():
    payloads = [(i, (html or "").encode()) for i, _, html in PAGES]
    for i, payload in payloads:
        first = min(j for j, p in payloads if p == payload)
        repeated = len(payload) >= 100 and i != first
        yield (None if i is None else str(i), len(payload), hashlib.sha256(payload).hexdigest(),
               "revisit" if repeated else "response", str(first) if repeated else None)


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, digest string, chunk int")


@pytest.mark.parametrize("size, compression", [(1 << 20, "gzip"), (1000, "none"), (7, "gzip")])
def test_pages_survive_a_round_trip(spark, pages, tmp_path, monkeypatch, size, compression):
    monkeypatch.setattr(archives, "CHUNK_BYTES", size)
    path = str(tmp_path / "archives")
    archives.write_pages(pages.repartition(3), path, compression)
    found = archives.read_records(spark, path).collect()
    rows = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(rows, key=repr) == sorted(_expected(), key=repr)
    assert {r.target_uri for r in found if r.record_id == "8"} == {"http://ü.example/ä"}
    chunks = archives.read_chunks(spark, path).where("record_id = '7'").orderBy("chunk").collect()
    assert b"".join(c.payload for c in chunks).decode() == PAGES[6][2]
    assert max(len(c.payload) for c in chunks) <= size


def test_archives_follow_the_format(pages, tmp_path):
    path = str(tmp_path / "archives")
    archives.write_pages(pages.where("page_id in (1, 2)").coalesce(1), path)
    raw = b"".join(gzip.open(os.path.join(path, n)).read() for n in sorted(os.listdir(path)) if n.startswith("part-"))
    seen = 0
    while raw:
        head, rest = raw.split(b"\r\n\r\n", 1)
        lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        assert lines[0] == "WARC/1.1" and {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= set(fields)
        length = int(fields["Content-Length"])
        assert rest[length:length + 4] == b"\r\n\r\n"
        raw, seen = rest[length + 4:], seen + 1
    assert seen == 2


def test_no_pages_and_damaged_archives(spark, pages, tmp_path):
    empty = str(tmp_path / "empty")
    archives.write_pages(pages.limit(0), empty)
    assert archives.read_records(spark, empty).count() == 0
    path = str(tmp_path / "damaged")
    archives.write_pages(pages.where("page_id = 12"), path, "none")
    for name in os.listdir(path):
        if name.startswith("part-") and os.path.getsize(os.path.join(path, name)):
            with open(os.path.join(path, name), "r+b") as file:
                content = file.read().replace(b"r" * 100, b"r" * 99 + b"s")
                file.seek(0)
                file.write(content)
            os.remove(os.path.join(path, f".{name}.crc"))
    with pytest.raises(Exception, match="differs from its digest"):
        archives.read_records(spark, path).collect()

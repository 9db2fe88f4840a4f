import gzip
import hashlib
import io
import json
import zipfile

import pytest

from marketbook.llm import warc as W
from marketbook.session import run_dir

SCHEMA = "page_id long, url string, html string, refers_to string, digest string"


def test_round_trip(spark, monkeypatch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20_000
    bodies = [None, "", "short", "short", "x" * 100, "x" * 100, "y" * 99, "y" * 99, long, "x" * 100]
    urls = [None, "http://a/ b\n", *(f"http://host/{i}" for i in range(2, 10))]
    pages = spark.createDataFrame([(i, u, b, "r", "d") for i, (u, b) in enumerate(zip(urls, bodies))], SCHEMA)
    archives = W.write_archives(pages.repartition(2), f"{run_dir(spark, 'test')}/a", captured_at="2024-01-01T00:00:00Z")
    assert archives.agg({"records": "sum"}).first()[0] == len(bodies)
    got = {r.page_id: r for r in W.read_archives(archives).collect()}
    assert sorted(got) == list(range(len(bodies)))
    for i, b in enumerate(bodies):
        data = (b or "").encode()
        first = bodies.index(b) if b and len(data) >= 100 else i
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (data if first == i else None)
        assert r.url == "".join((urls[i] or "").split())
    assert "payload" not in W.read_archives(archives, payload=False).columns


def test_many_archives_and_ranges(tmp_path, monkeypatch):
    monkeypatch.setattr(W, "_RANGE_BYTES", 600)
    rows = [(i, "http://h", b"z%d" % i, None) for i in range(20)]
    path, n = W._write_archive(iter(rows), str(tmp_path), "2024-01-01T00:00:00Z")
    ranges = list(W._ranges(path))
    assert n == 20 and len(ranges) > 3 and sum(len(lengths) for _, _, lengths in ranges) == 20


def test_repeated_and_missing_ids(spark):
    long, other = "x" * 200, "y" * 200
    rows = [(1, long), (1, long), (2, long), (5, long), (5, other), (6, other), (None, long), (None, long), (None, "z")]
    pages = spark.createDataFrame([(i, "http://h", b, "r", "d") for i, b in rows], SCHEMA)
    got = W.read_archives(W.write_archives(pages, f"{run_dir(spark, 'test')}/ids")).collect()
    digest = lambda b: hashlib.sha256(b.encode()).hexdigest()
    assert sorted((str(r.page_id), r.payload_digest, str(r.refers_to)) for r in got) == sorted(
        (str(i), digest(b), str(holder)) for (i, b), holder in zip(rows, [None, None, 1, 1, None, 5, None, None, None])
    )
    assert all((r.payload is None) == (r.refers_to is not None) for r in got)


@pytest.mark.parametrize("index", ["columns", "json", "none"])
def test_archives_of_other_tools(spark, tmp_path, monkeypatch, index):
    """Two WARC files, records of other kinds between the pages, and an index sorted by address."""
    monkeypatch.setattr(W, "_CHUNK_BYTES", 50)

    def record(kind, n):
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody %d" % n if kind == "response" else b"software: made up"
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{n}>\r\nWARC-Target-URI: http://h/{n}\r\n"
        return gzip.compress(head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")

    lines = []
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as z:
        for name, numbers in (("one.warc.gz", (3, 1)), ("two.warc.gz", (2, 4))):
            data = record("warcinfo", 0)
            for n in numbers:
                packed = record("response", n)
                place = {"offset": str(len(data)), "length": str(len(packed)), "filename": name}
                row = f"h)/{n} {len(packed)} {len(data)} {name}"
                lines.append(row if index == "columns" else f"h)/{n} 2024 {json.dumps(place)}")
                data += packed + record("request", n)
            z.writestr(f"archive/{name}", data)
        if index != "none":
            head = [" CDX N S V g"] if index == "columns" else []
            z.writestr("indexes/index.cdx", "\n".join(head + sorted(lines)) + "\n")
        z.writestr("pages/pages.jsonl", "{}")
    archives = spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "path string")
    got = sorted((r.record_id, r.url, r.page_id, r.payload) for r in W.read_archives(archives).collect())
    assert got == [(f"urn:uuid:{n}", f"http://h/{n}", None, b"body %d" % n) for n in (1, 2, 3, 4)]


class Far(io.RawIOBase):
    """A file of five billion zero bytes with a few written parts."""

    def __init__(self):
        self.parts, self.at, self.size = {}, 0, 0

    def seekable(self):
        return True

    def tell(self):
        return self.at

    def seek(self, n, whence=0):
        self.at = n + (0, self.at, self.size)[whence]
        return self.at

    def write(self, data):
        if bytes(data).strip(b"\0"):
            self.parts[self.at] = bytes(data)
        self.at += len(data)
        self.size = max(self.size, self.at)
        return len(data)

    def read(self, n=-1):
        n = self.size - self.at if n < 0 else min(n, self.size - self.at)
        out = bytearray(n)
        for start, data in self.parts.items():
            low, high = max(start, self.at), min(start + len(data), self.at + n)
            if low < high:
                out[low - self.at : high - self.at] = data[low - start : high - start]
        self.at += n
        return bytes(out)


def test_a_directory_beyond_four_gigabytes_is_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # writes the 64-bit forms for small files too
    file = Far()
    with zipfile.ZipFile(file, "w") as z:
        for name in ("a", "b"):
            with z.open(name, "w", force_zip64=True) as member:
                member.write(b"first" if name == "a" else b"second member")
        z.writestr("packed", b"0" * 500, zipfile.ZIP_DEFLATED)
    found = W.members(file, file.size)
    assert set(found) == {"a", "b"}
    for name, data in (("a", b"first"), ("b", b"second member")):
        file.seek(found[name][0])
        assert file.read(found[name][1]) == data
    with pytest.raises(ValueError, match="not a ZIP file"):
        W.members(io.BytesIO(b"plain"), 5)


def test_empty_table(spark):
    archives = W.write_archives(spark.createDataFrame([], SCHEMA), f"{run_dir(spark, 'test')}/none")
    assert archives.collect() == [] and W.read_archives(archives).collect() == []

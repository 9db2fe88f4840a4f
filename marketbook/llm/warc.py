"""Web pages as WARC records in ZIP archives, written and read in place.

An archive is a ZIP file with stored (not compressed) members: WARC files below
``archive/`` whose records are compressed one by one, and indexes below ``indexes/`` of
where each record lies.  Because nothing is compressed twice, a reader finds the members
through the ZIP directory and then fetches any record by its byte range, without
unpacking the archive.  Archives written by other tools are read as well.

Archives lie in a folder that all executors share and are reached through Arrow's
file systems, so local paths, HDFS and object stores work alike.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.session import materialize, run_dir

_DATA, _INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_RECORDS = 20_000  # per archive
_RANGE_BYTES = 4 << 20  # fetched at once
_CHUNK_BYTES = 1 << 16  # unpacked at once to find records
_FULL = 0xFFFFFFFF  # a 32-bit field whose value is in the ZIP64 extension


def _open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def revisits(digests: DataFrame) -> DataFrame:
    """Bodies that another page already holds: ``id``, ``digest`` and ``refers_to``.

    ``digests`` has the ``id`` and body ``digest`` of every page.  Of equal bodies the
    smallest id holds the body; rows without an id neither hold one for others nor refer.
    """
    run = run_dir(digests.sparkSession, "bodies")
    digests = materialize(digests.where("id IS NOT NULL").distinct(), f"{run}/digests")
    repeated = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    # Only repeated bodies stay, written once so that a join on a very common one can be split.
    repeated = materialize(repeated.where("n > 1").drop("n"), f"{run}/repeated")
    return digests.join(repeated, "digest").where("id != refers_to").select("id", "digest", "refers_to")


def _page_name(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _record(page_id: int | None, url: str | None, body: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the response's headers but not its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + body
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_page_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'\s', '', url or '')}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_page_name(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_archive(rows: Iterator[tuple], folder: str, date: str) -> tuple[str, int]:
    """Write rows (id, url, body, refers_to) as one archive; return its path and record count."""
    store, root = _open_fs(folder)
    name = f"{uuid.uuid4().hex}.wacz"  # a repeated task writes another file, and only one is reported
    index, at = [" CDX V S"], 0
    with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        with z.open(zipfile.ZipInfo(_DATA), "w", force_zip64=True) as member:
            for page_id, url, body, refers_to in rows:
                pack = zlib.compressobj(wbits=31)
                data = pack.compress(_record(page_id, url, body or b"", refers_to, date)) + pack.flush()
                member.write(data)
                index.append(f"{at} {len(data)}")
                at += len(data)
        with z.open(zipfile.ZipInfo(_INDEX), "w", force_zip64=True) as member:
            member.write("\n".join(index).encode())
    return f"{folder}/{name}", len(index) - 1


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: str | None = None,
    min_bytes: int = 100,
) -> DataFrame:
    """Write every page as a record into archives below ``folder``.

    Returns the written archives (``path``, ``records``), at least one per non-empty
    partition.  A null html is an empty body.  Pages that repeat a body of at least
    ``min_bytes`` become revisits of the smallest id that has it.  Every row is written:
    repeated rows each as the first of them, pages with one id and different bodies each
    with its own, and pages without an id always with their body.  An empty table writes
    nothing.  ``captured_at`` is the records' date, by default the time of the call.
    """
    date = captured_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    picked = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("body"),
    )
    digest = F.when(F.octet_length("body") >= min_bytes, F.unhex(F.sha2("body", 256)))
    digests = picked.select("id", digest.alias("digest")).where("digest IS NOT NULL")
    rows = (
        picked.withColumn("digest", digest)
        .join(revisits(digests), ["id", "digest"], "left")
        .select("id", "url", "body", "refers_to")
    )
    store, root = _open_fs(folder)
    store.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for batch in batches:
                yield from zip(*((v.as_py() for v in column) for column in batch.columns))

        def up_to_limit(first):
            yield first
            for _, row in zip(range(_MAX_RECORDS - 1), source):
                yield row

        source = each()
        for first in source:
            path, n = _write_archive(up_to_limit(first), folder, date)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})

    return materialize(
        rows.mapInArrow(run, "path string, records long"), f"{run_dir(pages.sparkSession, 'archives')}/written"
    )


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to (first byte, length).

    Reads the end record, its ZIP64 form when there is one, the central directory and
    the members' local headers, and nothing else.  Compressed members are left out,
    because their bytes cannot be addressed.
    """

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if _FULL in (length, start) or count == 0xFFFF:
        where = struct.unpack("<4sLQL", read(tail_at + end - 20, 20))[2]
        count, length, start = struct.unpack_from("<QQQ", read(where, 56), 32)
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        stored, plain, name_n, extra_n, note_n = struct.unpack_from("<LLHHH", directory, at + 20)
        offset = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra, k = directory[at + 46 + name_n : at + 46 + name_n + extra_n], 0
        while k + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, k)
            if tag == 1:  # full values of the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain = next(wide) if plain == _FULL else plain
                stored = next(wide) if stored == _FULL else stored
                offset = next(wide) if offset == _FULL else offset
            k += 4 + n
        at += 46 + name_n + extra_n + note_n
        if method == zipfile.ZIP_STORED:
            local = read(offset, 30)
            found[name] = (offset + 30 + sum(struct.unpack_from("<HH", local, 26)), stored)
    return found


def _indexed(lines: Iterator[str]) -> Iterator[tuple[str | None, int, int]]:
    """File name, offset and length of every record that an index lists.

    A header line such as `` CDX N b a S V g`` names the columns: V is the offset, S the
    length and g the file.  Without a header, lines end in a JSON object with these fields.
    """
    columns: list[str] = []
    for line in lines:
        if line.startswith(" CDX "):
            columns = line.split()[1:]
        elif columns and line.strip():
            row = dict(zip(columns, line.split()))
            yield row.get("g"), int(row["V"]), int(row["S"])
        elif "{" in line:
            row = json.loads(line[line.index("{") :])
            yield row.get("filename"), int(row["offset"]), int(row["length"])


def _scanned(file, start: int, size: int) -> Iterator[tuple[int, int]]:
    """Offset and length of the records in a WARC file without index, found by unpacking it."""
    begun, unpack, at = 0, zlib.decompressobj(wbits=31), 0
    while at < size:
        file.seek(start + at)
        data = file.read(min(_CHUNK_BYTES, size - at))
        at += len(data)
        while data:
            unpack.decompress(data)
            if not unpack.eof:
                break
            data = unpack.unused_data
            yield begun, at - len(data) - begun
            begun, unpack = at - len(data), zlib.decompressobj(wbits=31)


def _ranges(path: str) -> Iterator[tuple[str, list[int], list[int]]]:
    """Stretches of an archive to fetch at once: its path, and the records' first bytes and lengths."""
    store, name = _open_fs(path)
    places: dict[str, set[tuple[int, int]]] = {}
    with store.open_input_file(name) as file:
        found = members(file, file.size())
        data = {k: v for k, v in found.items() if k.startswith("archive/") and k.endswith(".warc.gz")}
        for index in (k for k in found if data and k.startswith("indexes/") and k.endswith((".cdx", ".cdxj"))):
            file.seek(found[index][0])
            for member, offset, length in _indexed(file.read(found[index][1]).decode().split("\n")):
                # An index that names no file belongs to the only one.
                member = f"archive/{member.rsplit('/', 1)[-1]}" if member else next(iter(data))
                places.setdefault(member, set()).add((offset, length))
        for member, (base, size) in data.items():
            starts, lengths = [], []
            for offset, length in sorted(places.get(member) or _scanned(file, base, size)):
                if starts and base + offset + length - starts[0] > _RANGE_BYTES:
                    yield path, starts, lengths
                    starts, lengths = [], []
                starts.append(base + offset)
                lengths.append(length)
            if starts:
                yield path, starts, lengths


def _page_id(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _parse(record: bytes) -> tuple | None:
    """The columns of ``read_archives`` for one record; None when it holds no page."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    kind, name = fields["warc-type"], fields["warc-record-id"]
    if kind not in ("response", "revisit"):
        return None
    http, _, body = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    known = (_page_id(name), name.strip("<>"), fields.get("warc-target-uri"), kind)
    if kind == "revisit":
        size = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        return *known, int(size[1]) if size else None, digest, _page_id(fields.get("warc-refers-to")), None
    return *known, len(body), hashlib.sha256(body).hexdigest(), None, body


_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """Every response and revisit in the archives named in column ``path``.

    Returns ``page_id``, ``record_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (SHA-256 of the body as read; a revisit's is the one on record),
    ``refers_to`` and, unless switched off, ``payload`` (null for a revisit).  Records
    that ``write_archives`` did not write have no ``page_id`` or ``refers_to``.  The
    indexes are read first, so large archives are shared out among tasks; a WARC file
    that no index covers is searched for its records.
    """
    fields = _RECORD if payload else _RECORD.remove(len(_RECORD) - 1)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = list(_ranges(path))
                if found:
                    paths, starts, lengths = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(paths), *(pa.array(x, pa.list_(pa.int64())) for x in (starts, lengths))],
                        names=["path", "starts", "lengths"],
                    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, starts, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _open_fs(path)
                with store.open_input_file(name) as file:
                    data = memoryview(file.read_at(starts[-1] + lengths[-1] - starts[0], starts[0]))
                spans = ((at - starts[0], n) for at, n in zip(starts, lengths))
                parsed = (_parse(zlib.decompress(data[at : at + n], wbits=31)) for at, n in spans)
                rows = [row for row in parsed if row]
                if not rows:
                    continue
                columns = list(zip(*rows))[: len(fields)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields
                )

    ranges = archives.select("path").mapInArrow(locate, "path string, starts array<long>, lengths array<long>")
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    # A range is a few bytes here but megabytes to fetch, so the number of tasks is fixed:
    # left to itself, Spark would join such small partitions into one.
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, 8 * archives.count())
    return ranges.repartition(tasks, "path", "starts").mapInArrow(
        fetch, ", ".join(f"{f.name} {kinds[f.type]}" for f in fields)
    )

"""Web pages in WARC archives, with a capture index in two levels.

Every page is a record that is compressed by itself, so it can be read without
the rest of its archive. The index is sorted by address, with host names
reversed so that the pages of a domain stand together, and cut into compressed
blocks. Each index file ends with a directory of its blocks. A search finds the
index files by the range of their keys, the blocks by binary search in the
directory, and reads those blocks only; records are then read in the order in
which they lie in the archives.

Tasks write files under names of their own and report them in their result, which is
stored. What a lost or repeated task has written is in no index.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import slices
from spendlens.operators.joins import checked_broadcast

#: Shortest payload of which copies are stored as references.
SHORTEST_COPY = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 2000
#: Neighbouring records are fetched together up to this size, and split over
#: tasks by pieces of an archive of the second size.
READ_BYTES = 8 << 20
PIECE_BYTES = 16 << 20

_CAPTURE = "page_id long, url_key string, archive string, offset long, length long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def url_key(url: Column) -> Column:
    """Sort key of an address: ``https://www.example.com/a?b#c`` gives
    ``com,example,www)/a?b``. A missing address gives an empty key."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^#]*)", 1)
    return F.when(url == "", url).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest))


def _record(page_id, url, payload: bytes, digest: str, refers_to, captured_at: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": None if url is None else _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record and its payload. A payload that does
    not have its recorded length or digest is an error."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(found) if (found := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest, "html": None if revisit else payload.decode(),
    }


def write_archives(pages: DataFrame, folder: str, captured_at: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records under
    ``folder`` and return where each one lies.

    Of equal payloads of 100 bytes or more, the page with the smallest id is
    stored and the others refer to it. A null ``html`` is an empty payload.
    Pages without an id are stored unless a page with an id has the same
    payload; rows that share the smallest id are all stored.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("url_key"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    copies = (
        rows.where(F.octet_length("html") >= SHORTEST_COPY).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(checked_broadcast(copies, store=True), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")

    def write(batches):
        store, root = FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives")
        out, at, name = None, 0, None
        for whole in batches:
            for batch in slices(whole, "html"):
                places = []
                for row in batch.drop_columns(["url_key"]).to_pylist():
                    if out is None or at >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    data = _record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], captured_at)
                    out.write(data)
                    places.append((name, at, len(data)))
                    at += len(data)
                columns = [pa.array(c, t) for c, t in zip(zip(*places, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url_key"), *columns], ["page_id", "url_key", "archive", "offset", "length"])
        if out:
            out.close()

    # Written as a table, not checkpointed: each record is then written once.
    rows.mapInArrow(write, _CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def _pack(value) -> bytes:
    return zlib.compress(json.dumps(value, separators=(",", ":")).encode())


def write_index(captures: DataFrame, folder: str) -> None:
    """Write the capture index of ``captures`` under ``folder``."""
    order = ["url_key", "page_id", "archive", "offset"]

    def write(batches):
        store, root = FileSystem.from_uri(folder)
        store.create_dir(f"{root}/index")
        lines, directory, at, out, name = [], [], 0, None, f"index/{uuid.uuid4().hex}"

        def block():
            nonlocal at, out, lines
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            data = _pack(lines)
            out.write(data)
            directory.append((lines[0][0], lines[-1][0], at, len(data)))
            at, lines = at + len(data), []

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.select(["url_key", "page_id", "archive", "offset", "length"]).columns), strict=True):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    block()
        if lines:
            block()
        if out:
            data = _pack(directory)
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_key": directory[0][0], "last_key": directory[-1][1], "offset": at, "length": len(data)}])

    rows = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(write, "file string, first_key string, last_key string, offset long, length long").write.parquet(f"{folder}/index_files")


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Captures of the addresses in column ``url`` of ``urls``, each once:
    ``page_id``, ``url_key`` and the place of the record."""
    spark = urls.sparkSession
    # One short row per index file, that is per partition of the sort that wrote them.
    files = sorted(spark.read.parquet(f"{folder}/index_files").collect(), key=lambda f: (f.first_key.encode(), f.last_key.encode()))
    firsts, lasts = [f.first_key.encode() for f in files], [f.last_key.encode() for f in files]

    def assign(batches):
        for batch in batches:
            found = [(k, key) for key in batch.column("url_key").to_pylist() for k in range(bisect_left(lasts, key.encode()), bisect_right(firsts, key.encode()))]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([key for _, key in found], pa.string())], ["file", "url_key"])

    def search(batches):
        store, root = FileSystem.from_uri(folder)
        fetch = lambda source, place: json.loads(zlib.decompress(source.read_at(place[1], place[0])))
        number = source = directory = held = lines = None
        for batch in batches:
            found = []
            for file, keys in groupby(zip(batch.column("file").to_pylist(), batch.column("url_key").to_pylist(), strict=True), key=lambda row: row[0]):
                if file != number:
                    number, held = file, None
                    source = store.open_input_file(f"{root}/{files[file].file}")
                    directory = fetch(source, (files[file].offset, files[file].length))
                    starts, ends = ([entry[k].encode() for entry in directory] for k in (0, 1))
                for _, key in keys:
                    wanted = key.encode()
                    for block in range(bisect_left(ends, wanted), bisect_right(starts, wanted)):
                        if block != held:
                            held, lines = block, fetch(source, directory[block][2:])
                        at = bisect_left(lines, wanted, key=lambda line: line[0].encode())
                        while at < len(lines) and lines[at][0] == key:
                            found.append(lines[at])
                            at += 1
                        if len(found) >= BLOCK_LINES:
                            yield captures(found)
                            found = []
            yield captures(found)

    def captures(found):
        columns = list(zip(*found, strict=True)) or [[]] * 5
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["url_key", "page_id", "archive", "offset", "length"]).select(["page_id", "url_key", "archive", "offset", "length"])

    keys = urls.select(url_key(F.col("url")).alias("url_key")).distinct()
    wanted = keys.mapInArrow(assign, "file int, url_key string").repartition("file").sortWithinPartitions("file", "url_key")
    return wanted.mapInArrow(search, _CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the places of ``captures``: ``page_id``, ``url`` (with
    unsafe characters escaped), ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``html``, which is null for a
    record that refers to another."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"

    def fetch(source, run):
        start = run[0][0]
        data = source.read_at(run[-1][0] + run[-1][1] - start, start)
        found = [parse_record(data[offset - start : offset - start + length]) for offset, length in run]
        kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "html": pa.string()}
        return pa.RecordBatch.from_pylist(found, pa.schema(kinds))

    def read(batches):
        store, root = FileSystem.from_uri(folder)
        name = source = None
        for batch in batches:
            run = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if run and (archive != name or offset != sum(run[-1]) or offset - run[0][0] >= READ_BYTES):
                    yield fetch(source, run)
                    run = []
                if archive != name:
                    name, source = archive, store.open_input_file(f"{root}/{archive}")
                run.append((offset, length))
            if run:
                yield fetch(source, run)

    # The places are small, the records are not: the number of tasks follows the size of the archives.
    size = captures.sparkSession.read.parquet(f"{folder}/captures").agg(F.sum("length")).first()[0] or 0
    piece = F.floor(F.col("offset") / PIECE_BYTES)
    places = captures.select("archive", "offset", "length").repartition(size // PIECE_BYTES + 1, "archive", piece)
    rows = places.sortWithinPartitions("archive", "offset")
    return rows.mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str, captured_at: str) -> None:
    """Write ``pages`` and their capture index under ``folder``."""
    write_index(write_archives(pages, folder, captured_at), folder)


def look_up(urls: DataFrame, folder: str) -> DataFrame:
    """The archived records of the addresses in column ``url`` of ``urls``."""
    return read_records(find_captures(urls, folder), folder)

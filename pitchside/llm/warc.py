"""WARC archives with a two-level capture index.

Pages become gzip members of WARC files, one file after another per task. The
captures are sorted by their URL with the host reversed and packed into compressed
blocks, which lie in index files. The block directory is a small table beside them: one row per
block with its first and last key and its place. A lookup binary-searches the directory,
reads only the blocks it names, binary-searches those, and then reads just the
byte ranges of the records it found.

Files are written under a folder that all executors share, through the file
system that its URI names. A task that runs twice leaves a file that no index entry mentions.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.tables import written
from pitchside.session import run_folder

BLOCK_ENTRIES = 3000
FILE_BYTES = 1 << 30
# Compressed records that one task reads back.
READ_BYTES = 64 << 20
# The index files lie in a folder beside the archives, whose name ends so.
_INDEX = "_index"
_DIRECTORY = "first_key string, last_key string, file string, start long, length long, record_bytes long"
_RECORD_ID = "urn:x-page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, without scheme, user, port and fragment; empty for null."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page ``refers_to``."""
    revisit = refers_to is not None
    body = b"" if revisit else _HTTP % len(payload) + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{_RECORD_ID}{refers_to}>"
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record and its payload, which is empty for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(headers["Content-Length"])]
    return headers, body.partition(b"\r\n\r\n")[2]


def _page(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix(_RECORD_ID)
    return int(number) if number else None


def _archive(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    files, root = fs.FileSystem.from_uri(folder)
    stream, name, at = None, "", 0
    for batch in batches:
        entries: list[tuple] = []
        for row in batch.to_pylist():
            if stream is None or at > FILE_BYTES:
                if stream is not None:
                    stream.close()
                name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                stream = files.open_output_stream(f"{root}/{name}", compression=None)
            payload = (row["html"] or "").encode()
            member = gzip.compress(record(row["page_id"], row["url"], payload, row["digest"], row["refers_to"], date),
                                   compresslevel=4, mtime=0)
            stream.write(member)
            entries.append((url_key(row["url"]), row["page_id"], name, at, len(member)))
            at += len(member)
        columns = list(zip(*entries)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            names=["key", "page_id", "file", "start", "length"])
    if stream is not None:
        stream.close()


def _index_blocks(batches: Iterable[pa.RecordBatch], folder: str, block_entries: int) -> Iterator[pa.RecordBatch]:
    """Write the sorted captures of a task as blocks of one index file; gives their directory rows."""
    files, root = fs.FileSystem.from_uri(folder)
    name, at, stream = f"{uuid.uuid4().hex}.blocks", 0, None
    waiting: list[list] = []
    directory: list[tuple] = []

    def pack() -> None:
        nonlocal at, stream
        stream = stream or files.open_output_stream(f"{root}{_INDEX}/{name}", compression=None)
        block = zlib.compress("\n".join(map(json.dumps, waiting)).encode())
        stream.write(block)
        directory.append((waiting[0][0], waiting[-1][0], name, at, len(block), sum(e[4] for e in waiting)))
        at += len(block)
        waiting.clear()

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            waiting.append(list(row))
            if len(waiting) == block_entries:
                pack()
    if waiting:
        pack()
    if stream is not None:
        stream.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*directory), [pa.string()] * 3 + [pa.int64()] * 3)],
            names=["first_key", "last_key", "file", "start", "length", "record_bytes"])


def write_archives(pages: DataFrame, min_revisit_bytes: int = 100,
                   date: str = "1970-01-01T00:00:00Z", block_entries: int = BLOCK_ENTRIES) -> tuple[str, DataFrame]:
    """Write one record per row and return the folder and its block directory.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload.
    Of equal payloads of at least ``min_revisit_bytes``, the smallest ``page_id``
    is stored as a response and the others as revisits of it. A repeated ``page_id``
    gets a record per row. An empty table gives an empty directory.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "warc")
    if "://" not in folder:
        folder = f"file://{folder}"
    files, root = fs.FileSystem.from_uri(folder)
    for place in (root, root + _INDEX):
        files.create_dir(place, recursive=True)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(html, 256).alias("digest"))
    repeated = written(
        rows.where(F.octet_length(html) >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_pages")
    rows = rows.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")
    entries = written(rows.mapInArrow(
        lambda batches: _archive(batches, folder, date),
        "key string, page_id long, file string, start long, length long"), "captures")
    directory = (entries.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                 .mapInArrow(lambda batches: _index_blocks(batches, folder, block_entries), _DIRECTORY))
    return folder, written(directory, "block_directory")


def _files_of(batches: Iterable[pa.RecordBatch], firsts: list[str], lasts: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The key of each URL with every index file whose keys span it."""
    for batch in batches:
        keys = [url_key(url) for url in batch.column("url").to_pylist()]
        spans = [range(bisect_left(lasts, key), bisect_right(firsts, key)) for key in keys]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for span in spans for i in span], pa.string()),
             pa.array([key for key, span in zip(keys, spans) for _ in span], pa.string())], names=["file", "first_key"])


def _search_directory(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks that can hold each wanted key; a file's directory rows come before its wanted keys, both sorted."""
    file, firsts, lasts, places, previous = None, [], [], [], None
    for batch in batches:
        found: list[tuple] = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("file", "first_key", "last_key", "start", "length", "record_bytes"))):
            name, key, last = row[:3]
            if name != file:
                file, firsts, lasts, places, previous = name, [], [], [], None
            if last is not None:
                firsts.append(key)
                lasts.append(last)
                places.append(row[3:])
            elif key != previous:
                previous = key
                found += [(name, *places[i], key) for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
        columns = list(zip(*found)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            names=["file", "start", "length", "record_bytes", "key"])


def find_blocks(directory: DataFrame, urls: DataFrame) -> DataFrame:
    """The index blocks that can hold each ``url``: one row per block and wanted ``key``.

    The driver holds the first and last key of each index file, of which there is one per
    task that sorted the index. A URL with very many captures names all of their blocks.
    """
    spans = directory.groupBy("file").agg(F.min("first_key"), F.max("last_key")).collect()
    names, firsts, lasts = (list(c) for c in zip(*sorted(spans, key=lambda s: (s[1], s[2])))) if spans else ([], [], [])
    wanted = (urls.select("url").distinct()
              .mapInArrow(lambda batches: _files_of(batches, firsts, lasts, names), "file string, first_key string"))
    return (directory.unionByName(wanted, allowMissingColumns=True).repartition("file")
            .sortWithinPartitions("file", F.col("last_key").isNull(), "first_key", "last_key")
            .mapInArrow(_search_directory, "file string, start long, length long, record_bytes long, key string"))


def _entries(block: bytes, keys: list[str | None]) -> list[list]:
    """The captures of ``keys`` in a block, or all for the key None, in the order of the archives."""
    entries = [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]
    if keys != [None]:
        sorted_keys = [e[0] for e in entries]
        entries = [e for k in keys for e in entries[bisect_left(sorted_keys, k):bisect_right(sorted_keys, k)]]
    return sorted(entries, key=lambda e: e[2:4])


def _captures(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = fs.FileSystem.from_uri(folder)
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    wanted = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "length", "key"))))
    for (index_file, at, size), rows in groupby(wanted, key=lambda row: row[:3]):
        with files.open_input_file(f"{root}{_INDEX}/{index_file}") as stream:
            block = stream.read_at(size, at)
        found, held, name, stream = [], 0, None, None
        for _, _, file, start, length in _entries(block, [row[3] for row in rows]):
            if file != name:
                name, stream = file, files.open_input_file(f"{root}/{file}")
            headers, payload = parse_record(gzip.decompress(stream.read_at(length, start)))
            revisit = headers["WARC-Type"] == "revisit"
            digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
            if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{file} is damaged at byte {start}")
            found.append((_page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                          None if revisit else len(payload), digest, headers["WARC-Type"],
                          _page(headers.get("WARC-Refers-To")), None if revisit else payload.decode()))
            held += len(payload)
            if held > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)


def read_captures(folder: str, directory: DataFrame, urls: DataFrame | list[str] | None = None) -> DataFrame:
    """The records of ``urls``, or all, as they are in the archives.

    ``urls`` is a list or a table of any size with a column ``url``; repeated URLs count once, and
    those without a capture give nothing. Each row has ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and ``html``; a revisit's size and html are
    null, see ``resolve_revisits``. A response whose digest is wrong stops the job.
    """
    spark = directory.sparkSession
    if isinstance(urls, list):
        urls = spark.createDataFrame([(u,) for u in urls], "url string")
    if urls is None:
        blocks = directory.withColumn("key", F.lit(None).cast("string"))
    else:
        blocks = written(find_blocks(directory, urls), "wanted_blocks")
    size = blocks.select("file", "start", "record_bytes").distinct().agg(F.sum("record_bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / READ_BYTES))
    return (blocks.select("file", "start", "length", "key").repartition(tasks, "file", "start")
            .sortWithinPartitions("file", "start", "key").mapInArrow(
                lambda batches: _captures(batches, folder),
                "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                "refers_to long, html string"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` without html, with the payload size of each revisit taken from its response."""
    rows = written(captures.drop("html"), "capture_records")
    sizes = (rows.join(rows.where("record_type = 'revisit'").select("payload_digest").distinct(),
                       "payload_digest", "left_semi")
             .where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size")))
    return (rows.join(sizes, "payload_digest", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "size")).drop("size"))

"""Web archives: write pages, normalise whole-file gzip streams, read by index.

Crawlers often compress an archive as one gzip stream, which can only be read
from the start.  The normaliser inflates such a file once, writes each record
as a gzip member of its own and an index of offsets beside it, after which any
record can be read by itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import read_table, saved, text_or_empty
from issuerscope.session import folder_uri, run_folder

CHUNK = 1 << 20
#: Payload bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 28
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{UUID(int=page_id % 2**64)}>"


def page_of(record: str) -> int:
    number = UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return number - 2**64 if number >= 2**63 else number


def as_record(page_id: int, url: str | None, payload: bytes, first: int, date: str) -> bytes:
    """A response record, or a revisit of the page that has the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first != page_id
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(first)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode(errors="replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut inflated archive data into records, holding one record at a time."""
    held, need = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def inflate(file) -> Iterator[bytes]:
    """Inflate a gzip file of one or more members piece by piece."""
    stream = None
    while data := file.read(CHUNK):
        while data:
            stream = stream or zlib.decompressobj(31)
            yield stream.decompress(data)
            data = stream.unused_data
            if stream.eof:
                stream = None
    if stream:
        raise ValueError("the gzip stream is cut off")


def normalise(store: fs.FileSystem, path: str, out: str) -> int:
    """Rewrite ``path`` as ``out`` with one member per record; the offsets go to ``out``.idx."""
    offset = count = 0
    with store.open_input_stream(path, compression=None) as source, store.open_output_stream(out, compression=None) as target, \
            store.open_output_stream(out + ".idx") as index:
        for record in split_records(inflate(source)):
            member = gzip.compress(record, 6, mtime=0)
            name = headers(record[:record.index(b"\r\n\r\n")])["warc-record-id"]
            target.write(member)
            index.write(json.dumps({"record": name, "offset": offset, "length": len(member)}).encode() + b"\n")
            offset, count = offset + len(member), count + 1
    return count


def read_record(member: bytes) -> tuple[int, int, str, str, int | None]:
    """The fields of ``RECORDS``; a response's are taken from its payload itself."""
    record = gzip.decompress(member)
    top, _, block = record.partition(b"\r\n\r\n")
    head = headers(top)
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    if head["warc-type"] == "revisit":
        return (page_of(head["warc-record-id"]), int(headers(http)["content-length"]),
                head["warc-payload-digest"].removeprefix("sha1:"), "revisit", page_of(head["warc-refers-to"]))
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page_of(head["warc-record-id"]), len(payload), digest, "response", None


def with_first_page(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with the smallest page id that has their payload (``first``)."""
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         text_or_empty("html").cast("binary").alias("payload"))
    keyed = keyed.withColumn("digest", F.sha1("payload"))
    firsts = keyed.groupBy("digest").agg(F.min("page_id").alias("first"))
    shared = F.octet_length("payload") >= least_bytes
    return keyed.join(firsts, "digest").select(
        "page_id", "url", "payload", F.when(shared, F.col("first")).otherwise(F.col("page_id")).alias("first"))


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write records to archives below ``folder``, each one gzip stream: ``(path)``.

    Every attempt of a task writes files with new names, and only those of
    finished tasks are returned, so a lost executor leaves no half archive
    among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, file, held = "", None, 0
        for batch in batches:
            for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    path, held = f"{root}/{uuid4().hex}.warc.gz", 0
                    file = gzip.GzipFile(fileobj=(sink := store.open_output_stream(path, compression=None)), mode="wb", compresslevel=3)
                file.write(as_record(page_id, url, payload, first, date))
                held += len(payload)
                if held >= ARCHIVE_BYTES:
                    file.close()
                    sink.close()
                    file = None
                    yield paths(path)
        if file is not None:
            file.close()
            sink.close()
            yield paths(path)

    make_folder(folder)
    return saved(records.select("page_id", "url", "payload", "first").mapInArrow(run, "path string"), "archives")


def paths(*found: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": list(found)})


def make_folder(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)


def per_archive(archives: DataFrame, folder: str, task: Callable, schema: str) -> DataFrame:
    """Apply ``task(store, path)``, which yields record batches, to each archive in a task of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield from task(store, path)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, schema)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a member per record and an offset index: ``(path)`` of the new files."""
    def task(store: fs.FileSystem, path: str) -> Iterator[pa.RecordBatch]:
        out = f"{path.removesuffix('.warc.gz')}-{uuid4().hex[:8]}.warc.gz"
        normalise(store, path, out)
        yield paths(out)

    return saved(per_archive(archives, folder, task, "path string"), "normalised")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read normalised archives record by record through their indexes."""
    def task(store: fs.FileSystem, path: str) -> Iterator[pa.RecordBatch]:
        rows = []
        with store.open_input_file(path) as file, store.open_input_stream(path + ".idx") as index:
            for entry in map(json.loads, index.read().splitlines()):
                rows.append(read_record(file.read_at(entry["length"], entry["offset"])))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         [c.split()[0] for c in RECORDS.split(", ")])

    return per_archive(archives, folder, task, RECORDS)


def archived_pages(spark: SparkSession, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive all pages, normalise the archives and read them back, one row per record.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it.  A null page has an
    empty payload.  Repeated rows are records of their own.  An empty table
    gives no archive and no rows.
    """
    root = folder_uri(run_folder(spark, "warc"))
    records = with_first_page(read_table(spark, folder, "pages"), least_bytes)
    return read_archives(normalise_archives(write_archives(records, root), root), root)

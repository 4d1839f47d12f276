"""Archive web pages as Zstandard-compressed WARC files with a shared dictionary.

Each record is a Zstandard frame of its own, so a reader can start at any record.  Pages have
much text in common, and one dictionary built from archived pages lets even short records
compress well.  The dictionary stands at the start of every file in a skippable frame, so a
file can be read without anything else.

A page whose content another page already has is stored as a revisit, which names that page
and holds no content of its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import work_folder

MIN_REVISIT_BYTES = 100
#: A file is closed once it holds this many compressed bytes.
FILE_BYTES = 64 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is built from at most this many pages, and this many bytes of each.
SAMPLE_PAGES = 400
SAMPLE_BYTES = 32 << 10
_MAGIC = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page:{page_id}')}>"


def record(page: dict, date: str) -> bytes:
    """One WARC record of a page with its ``payload``, ``payload_digest``, ``refers_to`` and ``url``."""
    revisit = page["refers_to"] is not None
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page["page_id"])),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{page['payload_digest']}"),
              ("Content-Type", "application/http;msgtype=response")]
    if page["url"]:
        fields.append(("WARC-Target-URI", quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~")))
    if page["page_id"] is not None:
        fields.append(("Page-Id", page["page_id"]))
    if revisit:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(page["refers_to"])),
                   ("Refers-To-Page-Id", page["refers_to"])]
    else:
        body += page["payload"]
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(body))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """A record's fields by lower-case name, and its ``payload`` bytes."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {name.lower(): value for name, value in re.findall(r"([^:\r\n]+): ([^\r\n]*)", head.decode())}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields | {"payload": payload, "payload-length": length}


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for the pages' records, from a bounded sample; empty if there are too few."""
    sample = (pages.select(F.encode(F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_BYTES), "UTF-8").alias("part"),
                           F.xxhash64("page_id").alias("order"))
              .orderBy("order").limit(SAMPLE_PAGES).collect())
    parts = [bytes(row.part) for row in sample if len(row.part) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes() if len(parts) >= 8 else b""
    except zstandard.ZstdError:  # the sample has too little in common
        return b""


def mark_revisits(pages: DataFrame) -> DataFrame:
    """The pages with their payload, its digest and, for repeated content, the page that has it first.

    Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` refer to the one with the
    smallest id.  Only content that occurs more than once takes part in the join, as one
    narrow row each.  Those rows are stored first: Spark then knows their size and sends them
    to the pages, or splits the copies of a very common page over several tasks.
    """
    spark, folder = pages.sparkSession, work_folder(pages.sparkSession, "repeated-pages")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("payload_digest", F.sha2("payload", 256))
    firsts = (pages.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    firsts.write.parquet(folder)
    firsts = spark.read.schema(firsts.schema).parquet(folder)
    return (pages.join(firsts, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
            .select("page_id", "url", "payload", "payload_digest", "refers_to"))


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write every page to ``.warc.zst`` files in ``folder``; return (path, records) of the files.

    A task that is run again writes files of new names, and the list names only those of the
    run that counted, so a lost executor leaves no page out or in twice.  The list is stored
    in the folder too.
    """
    spark = pages.sparkSession
    dictionary = train_dictionary(pages)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        out, path, records, size = None, "", 0, 0
        for batch in batches:
            for number in range(batch.num_rows):
                if out is None:
                    path, records = f"pages-{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{base}/{path}", compression=None)
                    size = out.write(struct.pack("<II", _MAGIC, len(dictionary)) + dictionary)
                page = {name: batch.column(name)[number].as_py() for name in batch.schema.names}
                size += out.write(compressor.compress(record(page, stamp)))
                records += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [records]})

    listed = "path string, records bigint"
    store, base = _open(folder)
    store.create_dir(base, recursive=True)
    mark_revisits(pages).mapInArrow(write, listed).write.parquet(f"{folder}/files")
    return spark.read.schema(listed).parquet(f"{folder}/files")


def read_file(path: str) -> Iterator[dict]:
    """The records of one archive, parsed one after another."""
    store, name = _open(path)
    with store.open_input_stream(name, compression=None) as file:
        magic, length = struct.unpack("<II", file.read(8))
        if magic != _MAGIC:
            raise ValueError(f"{path} has no dictionary frame")
        shared = zstandard.ZstdCompressionDict(file.read(length)) if length else None
        frames = zstandard.ZstdDecompressor(dict_data=shared)
        frame, parts, data = frames.decompressobj(), [], file.read(1 << 20)
        while data:
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield parse(b"".join(parts))
                data, frame, parts = frame.unused_data, frames.decompressobj(), []
            data = data or file.read(1 << 20)


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of every record in the files.

    Length and digest are those of the payload as read; a revisit, which has none, gives its headers'.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        whole = lambda value: None if value is None else int(value)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for found in read_file(path):
                    length, digest = found["payload-length"], found["warc-payload-digest"].removeprefix("sha256:")
                    if found["warc-type"] != "revisit":
                        length, digest = len(found["payload"]), hashlib.sha256(found["payload"]).hexdigest()
                    rows.append({
                        "page_id": whole(found.get("page-id")), "url": found.get("warc-target-uri"),
                        "payload_bytes": length, "payload_digest": digest,
                        "record_type": found["warc-type"], "refers_to": whole(found.get("refers-to-page-id"))})
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    count = max(1, min(files.count(), 10_000))
    return files.select("path").repartition(count).mapInArrow(read, _RECORDS)

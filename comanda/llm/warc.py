"""Web archives in WARC 1.1, compressed record by record with a Zstandard dictionary.

Each task writes its own archive.  It trains a dictionary on its first records,
puts it at the front of the file in a skippable frame, as the ``.warc.zst``
convention has it, and compresses every record into a frame of its own, so that
a reader can start at any record.

Records with equal payloads are stored once.  Of the pages that share a payload of
at least ``REVISIT_BYTES`` bytes, the one with the largest id becomes a response
and the others revisit it; smaller payloads are always stored.

Null html is an empty payload; a null address is left out; pages that repeat id and
payload are all responses.  Too few records to train a dictionary give an archive
without one.  An empty table gives no archives.  Other columns are ignored.

Archives are written through ``pyarrow.fs`` into the folder given, which all
executors share.  Their names hold a random part and only those of finished tasks
are listed, so a repeated task never spoils an archive.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.corpus import read_corpus, text_or_empty
from comanda.session import job_folder, materialize

REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
#: A dictionary is trained on the first records of an archive, up to this many bytes.
SAMPLE_BYTES = 4 << 20
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, sha1, refers_to``: which stored page each repeated payload refers to."""
    keyed = pages.select("page_id", "url", F.encode(text_or_empty("html"), "UTF-8").alias("payload")).withColumn("sha1", F.sha1("payload"))
    stored = (
        keyed.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("_stored"), F.count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    return keyed.join(stored, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("_stored") != F.col("page_id"), F.col("_stored")).alias("refers_to")
    )


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record of a page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like the samples, or none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the pages of :func:`with_revisits` as archives in ``folder``; give each one's ``path`` and number of ``records``."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (record(*(v.as_py() for v in row), date) for batch in batches for row in zip(*batch.columns))
        samples, size = [], 0
        for one in made:
            samples.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                break
        if not samples:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, n = f"{uuid.uuid4().hex}.warc.zst", 0
        dictionary = train(samples)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            if dictionary:
                data = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
            compressor = zstandard.ZstdCompressor(dict_data=dictionary) if dictionary else zstandard.ZstdCompressor()
            for part in (samples, made):
                for one in part:
                    out.write(compressor.compress(one))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    return materialize(records.select("page_id", "url", "payload", "sha1", "refers_to").mapInArrow(write, "path string, records long"))


def iter_records(stream) -> Iterator[bytes]:
    """The records of an open archive, one at a time."""
    head, options = stream.read(8), {}
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_MAGIC:
        options["dict_data"] = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", head)[1]))
        head = b""
    frames = zstandard.ZstdDecompressor(**options)
    data, frame, parts = head, frames.decompressobj(), []
    while data or (data := stream.read(1 << 20)):
        parts.append(frame.decompress(data))
        data = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(parts)
            frame, parts = frames.decompressobj(), []
    if any(parts):
        raise EOFError("the archive ends within a record")


def parse(data: bytes) -> dict:
    """Fields of one record: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
        "payload_digest": stated,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives listed by :func:`write_archives`, with the payload if asked for."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string" + ", payload binary" * payloads
    kept = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
        + [("payload", pa.binary())] * payloads
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, at = fs.FileSystem.from_uri(path)
            with store.open_input_stream(at, compression=None) as stream:
                for data in iter_records(stream):
                    rows.append(parse(data))
                    size += len(data) if payloads else 200
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kept)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kept)

    # Paths take few bytes: without a number Spark would merge the partitions, and one task would read all archives.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, schema)


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and list every record as read back from the archives."""
    folder = job_folder(spark, "warc")
    return read_archives(write_archives(with_revisits(read_corpus(spark, data_dir, "pages")), folder), payloads=False)

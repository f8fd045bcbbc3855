"""Web archives with dictionary-compressed records: one Zstandard frame per WARC record.

Each file begins with a skippable frame that holds the Zstandard dictionary,
so any reader of the file has what it needs.  Every record after it is a frame
of its own and can be read alone.  Payloads that were archived before become
``revisit`` records, which name the first record and hold no payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm.storage import attempt_file, create, open_file, stored
from pvflow.workspace import new_run_folder

SKIPPABLE_MAGIC = 0x184D2A5D
READ_BYTES = 65_536
FILES = "file string, records long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sample_pages(pages: DataFrame, rows: int = 1_000, characters: int = 20_000) -> DataFrame:
    """Up to ``rows`` pages, chosen by a hash of ``page_id``, with up to ``characters`` of their html each."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    return pages.join(F.broadcast(chosen), "page_id", "left_semi").withColumn("start", F.substring("html", 1, characters))


def train_dictionary(records: list[bytes], size: int = 65_536) -> bytes:
    """A Zstandard dictionary built from archived records, headers included.

    It affects the size of the files, never their content.  Too few records to
    train on give an empty dictionary.
    """
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except (zstandard.ZstdError, ValueError):  # raised when the samples are too few or too small
        return b""


def write_archive(
    spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 0, folder: str | None = None
) -> DataFrame:
    """Archive one record per row of ``pages`` (page_id, url, html) and return the files written.

    The payload is the html in UTF-8; null counts as empty.  Of the rows whose
    payloads are equal and have at least ``min_revisit_bytes`` bytes, the one
    with the smallest ``page_id`` is a response and the others revisit it;
    rows with smaller payloads are all responses, and so are rows that repeat
    the response's ``page_id``.  A null url is left out of the record.  Other
    columns are ignored, and no rows give no records.
    """
    folder = folder or new_run_folder(spark, "archive")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"))
    rows = rows.withColumn("same", F.when(F.octet_length("html") >= min_revisit_bytes, F.sha2("html", 256)))
    groups = rows.where("same is not null").groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = stored(spark, groups.where("copies > 1").select("same", "first"), "repeated-payloads")
    original = F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("original")
    sample = sample_pages(rows).join(repeated, "same", "left").select("page_id", "url", "start", original)
    dictionary = train_dictionary([_record(page_id, url, start.encode(), first) for page_id, url, start, first in sample.collect()])
    marked = rows.join(repeated, "same", "left").select("page_id", "url", "html", original)
    return stored(spark, marked.mapInArrow(partial(_write, folder, dictionary), FILES), "archive-files")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One WARC record; a revisit has an empty block but keeps the full payload's digest and length."""
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),  # the table has no time of capture
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Payload-Length", str(len(payload))),
        ("WARC-Refers-To", "" if original is None else f"<urn:page:{original}>"),
        ("WARC-Profile", "" if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", str(len(payload) if original is None else 0)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return head.encode() + b"\r\n" + (payload if original is None else b"") + b"\r\n\r\n"


def _write(folder: str, dictionary: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
    name, records = attempt_file(folder, TaskContext.get().partitionId(), ".warc.zst"), 0
    with create(name) as file:
        file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(dictionary)) + dictionary)
        for batch in batches:
            for row in zip(*(batch.column(x) for x in ("page_id", "url", "html", "original"))):
                page_id, url, html, original = (x.as_py() for x in row)
                file.write(compressor.compress(_record(page_id, url, html.encode(), original)))
                records += 1
    yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})


def read_archive(files: DataFrame) -> DataFrame:
    """Read every record of the archive: one row per page, from the files alone.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; a
    response's are computed from the payload read and must agree with its
    header.  ``refers_to`` is the page that a revisit names, else null.
    """
    tasks = max(1, files.count())  # without a number, adaptive execution would put these short rows in one task
    return files.select("file").repartition(tasks, "file").mapInArrow(_read, RECORDS)


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an open archive file."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != SKIPPABLE_MAGIC:
        raise ValueError("the file does not begin with a dictionary frame")
    dictionary = stream.read(size)
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    waiting = b""
    while waiting or (waiting := stream.read(READ_BYTES)):
        parts, frame = [], decompressor.decompressobj()
        while not frame.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise ValueError("the file ends inside a record")
            parts.append(frame.decompress(waiting))
            waiting = frame.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, block[: int(fields["Content-Length"])]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">")) if name else None
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows = []
            with open_file(name) as file:
                for fields, block in records(file):
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"])
                    if fields["WARC-Type"] == "response" and (payload_digest(block), len(block)) != (digest, size):
                        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
                    rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, types)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )

"""Web archives (WARC) compressed record by record with a Zstandard dictionary of their own.

Each archive starts with a skippable frame that holds the dictionary, followed
by one Zstandard frame per record, so a record can be read alone. The
dictionary is built from the first records of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrack.llm.common import utf8
from gridtrack.sources.store import ensure_checkpoint_root

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def arrow_uri(folder: str) -> str:
    """A folder's address for PyArrow, which knows Hadoop's ``s3a`` and ``s3n`` as ``s3`` and wants a scheme for local paths."""
    if folder.startswith("/"):
        return f"file://{folder}"
    scheme, colon, rest = folder.partition(":")
    return {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + colon + rest


def record_id(page: int | None) -> str:
    """A record's identifier; it holds the page's number."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if page is None else page % (1 << 64))}>"


def page_of(identifier: str) -> int | None:
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One WARC record: a response, or a revisit of ``original`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if original is None else http
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {record_id(page)}",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if original is not None:
        lines += [f"WARC-Refers-To: {record_id(original)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary of at most ``size`` bytes; too few records to train on serve as they are."""
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, records)) // 8)), records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(to: io.RawIOBase, records: Iterable[bytes], size: int = 1 << 16, sample_bytes: int = 1 << 22) -> int:
    """Write records as one archive and return their number; ``sample_bytes`` of them are held for the dictionary."""
    records, first, held = iter(records), [], 0
    for item in records:
        first.append(item)
        held += len(item)
        if held >= sample_bytes:
            break
    if not first:
        return 0
    shared = dictionary(first, size)
    to.write(struct.pack("<II", DICTIONARY_FRAME, len(shared.as_bytes())) + shared.as_bytes())
    compressor, n = zstandard.ZstdCompressor(level=3, dict_data=shared), 0
    for n, item in enumerate(chain(first, records), 1):
        to.write(compressor.compress(item))
    return n


def read_archive(source: io.RawIOBase) -> Iterator[tuple]:
    """The records of an archive in order, as rows of ``RECORDS``; revisits have no payload.

    Raises if a payload does not have the digest its record states.
    """
    magic, length = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    shared = zstandard.ZstdCompressionDict(source.read(length))
    lines = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(source, read_across_frames=True), 1 << 16)
    while lines.readline():
        fields = {}
        while (line := lines.readline().decode("utf-8").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name] = value.strip()
        body = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        http, _, payload = body.partition(b"\r\n\r\n")
        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
        if not revisit and sha1_base32(payload) != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield (
            page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), int(http.rpartition(b":")[2]), digest, fields["WARC-Type"],
            page_of(fields["WARC-Refers-To"]) if revisit else None, None if revisit else payload,
        )


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive every page and list the archives: rows (archive, records).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest key is stored in full and the others refer to it. Null html is an
    empty payload. Pages that share both key and payload are all stored in full.
    ``folder`` must be one that all executors reach; each task writes one archive
    under a new name. The returned list names only archives of tasks that
    finished, so those of lost or repeated tasks are never read.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("page"), F.col(url).cast("string").alias("url"), utf8(html).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (
        rows.filter(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    to, start = fs.FileSystem.from_uri(arrow_uri(folder))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for i in range(batch.num_rows):
                    page, link, payload, digest, original = (batch[x][i].as_py() for x in ("page", "url", "payload", "digest", "original"))
                    yield record(page, link, payload, base64.b32encode(bytes.fromhex(digest)).decode(), None if original == page else original)

        items = records()
        if (head := next(items, None)) is not None:
            path = f"{start}/{uuid.uuid4().hex}.warc.zst"
            with to.open_output_stream(path) as out:
                n = write_archive(out, chain([head], items))
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": pa.array([n], pa.int64())})

    to.create_dir(start, recursive=True)
    listed = f"{folder}/_archives"
    rows.join(copies, "digest", "left").mapInArrow(archive, "archive string, records bigint").write.parquet(listed)
    return pages.sparkSession.read.schema("archive string, records bigint").parquet(listed)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives, with their payloads: see ``RECORDS``."""
    source, _ = fs.FileSystem.from_uri(arrow_uri(folder))
    names = [x.split()[0] for x in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                with source.open_input_stream(path) as stream:
                    rows, held = [], 0
                    for row in read_archive(stream):
                        rows.append(row)
                        held += 200 + len(row[-1] or b"")
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(parts, "archive").mapInArrow(read, RECORDS)


def new_folder(pages: DataFrame) -> str:
    """A new folder's path for archives under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_root(pages.sparkSession).rstrip('/')}/archives-{uuid.uuid4().hex}"

"""Web archives with a shared compression dictionary per file.

Pages become WARC records, each compressed on its own with Zstandard so that
it can be read alone.  A dictionary built from the records of an archive lies
in a skippable frame at its start.  Pages with the payload of another page
become revisit records without a body.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import join_narrow, map_batches, stored
from claimlens.session import run_folder

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
#: Archives that one task reads back, one after the other, where there are more than task slots.
ARCHIVES_PER_TASK = 16
#: Magic number of the skippable frame that holds a WARC file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: First bytes of a trained dictionary; raw content has others.
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
DATE = "1970-01-01T00:00:00Z"
_RECORD = "urn:page:"
_ROWS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path of a folder named as in Spark, where S3 is also called s3a or s3n."""
    scheme, colon, rest = folder.partition("://")
    return fs.FileSystem.from_uri(f"s3{colon}{rest}" if scheme in ("s3a", "s3n") else folder)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    # A header value may not hold line breaks or other control characters.
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or f"{_RECORD}{page_id}")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_RECORD}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records spread evenly over the archive; raw content if they are too few to train on."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    sample = [r[:zstandard.BLOCKSIZE_MAX] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: list[bytes], sink) -> None:
    """Dictionary in a skippable frame, then one frame per record."""
    words = build_dictionary(records)
    raw = words.as_bytes()
    sink.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    squeeze = zstandard.ZstdCompressor(level=3, dict_data=words)
    for record in records:
        sink.write(squeeze.compress(record))


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    raw = source.read(size)
    trained = raw[:4] == DICTIONARY_MAGIC
    words = zstandard.ZstdCompressionDict(
        raw, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
    with zstandard.ZstdDecompressor(dict_data=words).stream_reader(source, read_across_frames=True) as plain:
        kept = b""

        def fill(size: int) -> bool:
            nonlocal kept
            parts, have = [kept], len(kept)
            while have < size and (more := plain.read(max(1 << 16, size - have))):
                parts.append(more)
                have += len(more)
            kept = b"".join(parts)
            return have >= size

        while fill(1):
            while (end := kept.find(b"\r\n\r\n")) < 0:
                if not fill(len(kept) + 1):
                    raise ValueError("the archive ends inside a record header")
            headers = dict(line.split(": ", 1) for line in kept[:end].decode().split("\r\n")[1:])
            past = end + 4 + int(headers["Content-Length"]) + 4
            if not fill(past):
                raise ValueError("the archive ends inside a record")
            yield headers, kept[end + 4:past - 4]
            kept = kept[past:]


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        records: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            # Every attempt of a task writes files of its own; only those in the returned list are ever read.
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{path}/{name}", compression=None) as sink:
                write_archive(records, sink)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(records)], pa.int64())],
                                              names=["archive", "records"])

        store.create_dir(path, recursive=True)
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                records.append(_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                                       refers_to.as_py(), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()
    return run


def _read(folder: str):
    def page(value: str) -> int:
        return int(value.strip("<>").removeprefix(_RECORD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_file(f"{path}/{name}") as source:
                    for headers, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        if kind == "response" and (len(payload) != length or _digest(payload) != digest):
                            raise ValueError(f"{headers['WARC-Record-ID']} in {name} does not match its digest")
                        first = headers.get("WARC-Refers-To")
                        rows.append((page(headers["WARC-Record-ID"]), length, digest, kind, page(first) if first else None))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[c.split()[0] for c in _ROWS.split(", ")])
    return run


def archive_pages(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = DATE) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; returns (archive, records) per file.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest page_id is the response and the others revisit it.  A null
    html counts as empty; a page without url is filed under its record id.
    ``folder`` must be storage that all executors reach through Arrow.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    keys = stored(rows.where(F.octet_length("html") >= revisit_from)
                  .select("page_id", F.sha1(F.col("html").cast("binary")).alias("key")), "payload-keys")
    groups = keys.groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = stored(keys.join(groups, "key").where("page_id != refers_to").select("page_id", "refers_to"), "revisits")
    return stored(map_batches(join_narrow(rows, revisits, "page_id", "left").select("page_id", "url", "html", "refers_to"),
                              _write(folder, date), "archive string, records long"), "archives")


def read_pages(archives: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record, payloads verified.

    The names are few and short, so Spark would merge them into one partition.
    Their number sets the partitions, and ranges of names share them out evenly.
    """
    count, slots = archives.count(), archives.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(count, slots), -(-count // ARCHIVES_PER_TASK))
    files = archives.select("archive").repartitionByRange(tasks, "archive")
    return map_batches(files, _read(folder), _ROWS)


def archived_pages(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """Write archives into the shared work folder and list what they hold."""
    folder = run_folder(pages.sparkSession, "warc")
    return read_pages(archive_pages(pages, folder, revisit_from), folder)

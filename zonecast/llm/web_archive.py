"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one file: independent Zstandard frames that hold some records each,
a skippable frame with the identifier and place of every record, and the seek
table of the seekable format at the end. A reader looks a record's identifier up,
finds the frame through the seek table, unpacks that frame alone and cuts the
record out of it.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table
from zonecast.session import run_id, work_path

FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 16 * 1024 * 1024
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: A record's frame, its offset in the unpacked frame, its length and that of its identifier, which follows.
ENTRY = struct.Struct("<IQQI")
NEVER_SHARED = 1000
#: Pages with one payload are dealt into so many groups when they look up which of them holds it.
DEALT = 32


def record_id(page: int | None) -> str:
    """The identifier of a page's record."""
    return f"urn:page:{'' if page is None else page}"


def warc_record(name: str, date: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record; a revisit names the record that holds its payload and has none itself."""
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{refers_to}>"]
    body = b"" if refers_to else payload
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


class Bundle:
    """Collects records and turns them into the bytes of a bundle."""

    def __init__(self):
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[int] = []
        self.entries: list[bytes] = []
        self.open: list[bytes] = []
        self.filled = self.packed = 0

    def add(self, name: str, record: bytes) -> None:
        key = name.encode()
        self.entries.append(ENTRY.pack(len(self.frames), self.filled, len(record), len(key)) + key)
        self.open.append(record)
        self.filled += len(record)
        if self.filled >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self.frames.append(self.packer.compress(b"".join(self.open)))
            self.sizes.append(self.filled)
            self.packed += len(self.frames[-1])
            self.open, self.filled = [], 0

    def finish(self) -> bytes:
        self._close_frame()
        places = b"".join(self.entries)
        index = struct.pack("<II", SKIPPABLE, len(places)) + places
        rows = [struct.pack("<II", len(f), n) for f, n in zip(self.frames, self.sizes)] + [struct.pack("<II", len(index), 0)]
        footer = struct.pack("<IBI", len(rows), 0, SEEKABLE)
        body = b"".join(rows) + footer
        return b"".join(self.frames) + index + struct.pack("<II", SEEK_TABLE, len(body)) + body


class BundleReader:
    """Random access to the records of a bundle."""

    def __init__(self, data: bytes):
        count, _, magic = struct.unpack("<IBI", data[-9:])
        if magic != SEEKABLE:
            raise ValueError("not a seekable bundle")
        sizes = [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - i)) for i in range(count)]
        self.data, self.starts = data, [0]
        for packed, _ in sizes:
            self.starts.append(self.starts[-1] + packed)
        #: The places of the records with each identifier; repeated rows share one.
        self.places: dict[str, list[tuple[int, int, int]]] = {}
        at, end = self.starts[-2] + 8, self.starts[-1]
        while at < end:
            *place, length = ENTRY.unpack_from(data, at)
            at += ENTRY.size + length
            self.places.setdefault(data[at - length : at].decode(), []).append(tuple(place))
        self.last: tuple[int, bytes] = (-1, b"")

    def records(self, name: str) -> Iterator[bytes]:
        """The records with an identifier; none if the bundle lacks it."""
        for frame, offset, length in self.places.get(name, ()):
            if self.last[0] != frame:
                self.last = frame, zstandard.ZstdDecompressor().decompress(self.data[self.starts[frame] : self.starts[frame + 1]])
            yield self.last[1][offset : offset + length]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each row to bundles in the new folder ``path``.

    Of the rows with equal payloads of at least 1,000 bytes, the one with the
    largest id keeps the payload and the others refer to it. A null text is an
    empty payload, a null address is left out, repeated rows are repeated records;
    an empty table gives no bundle. Records are dated by the start of this call.

    Files go through Spark's text writer, which puts a row's bytes out as they are:
    one row is one file, and the row separator is the last byte of the seek table.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha1("payload")).withColumn("dealt", F.pmod(F.xxhash64("page", "url"), F.lit(DEALT)).cast("int"))
    shared = F.octet_length("payload") >= NEVER_SHARED
    holders = rows.filter(shared).groupBy("digest").agg(F.max("page").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    holders = holders.select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("dealt"))
    marked = rows.join(holders, ["digest", "dealt"], "left").select("page", "url", "payload", "digest", F.when(shared & (F.col("holder") != F.col("page")), F.col("holder")).alias("holder"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Bundle()
        for batch in batches:
            for page, url, payload, digest, holder in zip(*(c.to_pylist() for c in batch.columns)):
                name = record_id(page)
                made.add(name, warc_record(name, date, url, payload, digest, None if holder is None else record_id(holder)))
                if made.packed >= BUNDLE_BYTES:
                    yield pa.record_batch([pa.array([made.finish()[:-1]], pa.binary())], names=["content"])
                    made = Bundle()
        if made.entries:
            yield pa.record_batch([pa.array([made.finish()[:-1]], pa.binary())], names=["content"])

    files = marked.mapInArrow(bundle, "content binary").select(F.col("content").cast("string"))
    files.write.options(lineSep=chr(SEEKABLE >> 24), encoding="ISO-8859-1", maxRecordsPerFile=1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the bundles in ``path``: ``page_id``, ``payload``, ``record_type``, ``refers_to``."""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.binary(), pa.string(), pa.int64())
        return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["page_id", "payload", "record_type", "refers_to"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                reader, rows, size = BundleReader(data.as_py()), [], 0
                for record in chain.from_iterable(map(reader.records, reader.places)):
                    fields, payload = read_record(record)
                    page, holder = (fields.get(k, "<urn:page:>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append((int(page) if page else None, payload, fields["WARC-Type"], int(holder) if holder else None))
                    size += len(payload)
                    if size > BUNDLE_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return files.mapInArrow(unpack, "page_id long, payload binary, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all of ``pages``, read the archives back and describe every page's full payload."""
    path = work_path(spark, "llm", f"archives-{run_id()}")
    write_archives(table(spark, data_dir, "pages"), path)
    read = read_archives(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "record_type", "refers_to"
    )
    held = read.filter(F.col("record_type") == "response").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max_by(F.struct("payload_bytes", "payload_digest"), "payload_bytes").alias("held")
    )
    revisits = read.filter(F.col("record_type") == "revisit").select("page_id", "record_type", "refers_to").join(held, "refers_to")
    return read.filter(F.col("record_type") == "response").unionByName(
        revisits.select("page_id", "held.*", "record_type", "refers_to")
    )

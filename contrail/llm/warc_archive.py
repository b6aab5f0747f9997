"""Write web pages as WARC records in seekable Zstandard bundles, and read them.

A bundle is a file of independently compressed frames, each holding some whole
records, and ends in the seek table of the Zstandard seekable format: any
decompressor reads the file as one WARC stream, and ``read_record`` fetches one
record by decompressing its frame alone.

Pages with the same payload of at least ``LEAST_SHARED`` bytes are stored once:
the page of the greatest id is the response, the others are revisit records that
refer to it. A null payload counts as empty. Pages without an id are always
responses. Repeated rows give repeated records; an empty table gives no bundle.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import load, stage
from contrail.session import work_dir

LEAST_SHARED = 1000
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 8 << 20
_SKIPPABLE, _FOOTER = 0x184D2A5E, struct.pack("<I", 0x8F92EAB1)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("bundle string, frame int, position bigint, record_id bigint, record_type string, "
          "refers_to bigint, url string, payload_bytes bigint, payload_digest string")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields[5:5] = [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing table of (compressed, plain) frame sizes, without its last four bytes."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IB", len(frames), 0)
    return struct.pack("<II", _SKIPPABLE, len(body) + len(_FOOTER)) + body


def bundles(records: Iterator[bytes]) -> Iterator[bytes]:
    """Whole bundles, each without the last four bytes, which all bundles share."""
    compressor, parts, sizes, open_frame, size = zstandard.ZstdCompressor(), [], [], [], 0

    def close() -> None:
        plain = b"".join(open_frame)
        parts.append(compressor.compress(plain))
        sizes.append((len(parts[-1]), len(plain)))
        open_frame.clear()

    for one in records:
        open_frame.append(one)
        size += len(one)
        if size >= FRAME_BYTES:
            close()
            size = 0
            if sum(map(len, parts)) >= BUNDLE_BYTES:
                yield b"".join(parts) + seek_table(sizes)
                parts, sizes = [], []
    if open_frame:
        close()
    if parts:
        yield b"".join(parts) + seek_table(sizes)


def frames(bundle: bytes) -> list[tuple[int, int]]:
    """Where each frame of a bundle begins and ends, from its seek table."""
    if bundle[-4:] != _FOOTER:
        raise ValueError("the file does not end in a seek table")
    count = struct.unpack("<I", bundle[-9:-5])[0]
    found, start = [], 0
    for k in range(count):
        size = struct.unpack_from("<I", bundle, len(bundle) - 9 - 8 * (count - k))[0]
        found.append((start, start + size))
        start += size
    return found


def parse(plain: bytes, position: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record at ``position`` of a frame."""
    stop = plain.index(b"\r\n\r\n", position)
    fields = dict(line.split(": ", 1) for line in plain[position:stop].decode().split("\r\n")[1:])
    start = stop + 4
    end = start + int(fields["Content-Length"])
    return fields, plain[start:end], end + 4


def read_record(bundle: bytes, frame: int, position: int) -> tuple[dict[str, str], bytes]:
    """One record of a bundle by its frame and its place in it."""
    start, end = frames(bundle)[frame]
    return parse(zstandard.ZstdDecompressor().decompress(bundle[start:end]), position)[:2]


def shared_digest() -> Column:
    """The digest of a payload that is long enough to be stored once for all its pages."""
    return F.when(F.octet_length("html") >= LEAST_SHARED, F.sha1(F.encode("html", "UTF-8")))


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` for the payloads that a page with a greater id holds.

    A page id may stand for several payloads; only those held elsewhere are listed.
    """
    own = pages.select("page_id", shared_digest().alias("digest")).where("digest IS NOT NULL AND page_id IS NOT NULL")
    holders = own.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    return (own.join(holders.where("pages > 1"), "digest").where("page_id != refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per page to bundles in the new folder ``path``.

    Spark's text writer commits the files, so lost executors leave no partial
    bundle. It puts each row's bytes into a file of its own and ends it with the
    line separator, which is set to the last four bytes of the seek table.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                    payload = (html.as_py() or "").encode()
                    yield record(page_id.as_py(), url.as_py(), payload, hashlib.sha1(payload).hexdigest(),
                                 refers_to.as_py(), date)

        for bundle in bundles(records()):
            yield pa.RecordBatch.from_arrays([pa.array([bundle], pa.binary())], ["value"])

    rows = (pages.select("page_id", "url", "html", shared_digest().alias("digest"))
            .join(revisits(pages), ["page_id", "digest"], "left")
            .select(F.col("page_id").cast("bigint"), "url", "html", F.col("refers_to").cast("bigint")))
    (rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", _FOOTER.decode("latin-1")).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A row per record: where it lies, and what it says about its payload.

    Digests of responses are computed from the payload read.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda text: int(text[10:-1]) if text and len(text) > 11 else None
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [{"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[field.split()[1]]
                 for field in RECORD.split(", ")]
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                bundle, rows = content.as_py(), []
                for k, (start, end) in enumerate(frames(bundle)):
                    plain, at = zstandard.ZstdDecompressor().decompress(bundle[start:end]), 0
                    while at < len(plain):
                        fields, block, after = parse(plain, at)
                        head, _, payload = block.partition(b"\r\n\r\n")
                        revisit = fields["WARC-Type"] == "revisit"
                        size = int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload)
                        digest = fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()
                        rows.append((name.as_py(), k, at, page(fields["WARC-Record-ID"]), fields["WARC-Type"],
                                     page(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"], size, digest))
                        at = after
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(unpack, RECORD))


def fetch_records(places: DataFrame) -> DataFrame:
    """The header and block of single records, from only the bundles and frames they lie in.

    ``places`` are some rows of the index that ``read_archive`` gives; their bundles are
    named to Spark one by one, so they should be few.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, name, wanted in zip(*batch.columns, strict=True):
                bundle = content.as_py()
                found = [read_record(bundle, place["frame"], place["position"]) for place in wanted.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place["record_id"] for place in wanted.as_py()], pa.int64()),
                     pa.array([name.as_py()] * len(found)), pa.array([list(fields.items()) for fields, _ in found],
                                                                     pa.map_(pa.string(), pa.string())),
                     pa.array([block for _, block in found], pa.binary())], ["record_id", "bundle", "header", "block"])

    spark = places.sparkSession
    wanted = places.groupBy("bundle").agg(F.collect_list(F.struct("record_id", "frame", "position")).alias("wanted"))
    paths = [row.bundle for row in wanted.select("bundle").collect()]
    schema = "record_id bigint, bundle string, header map<string,string>, block binary"
    if not paths:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").load(paths).withColumnRenamed("path", "bundle")
    return files.join(wanted, "bundle").select("content", "bundle", "wanted").mapInArrow(fetch, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list their records as read back from the bundles.

    The list is written next to the bundles, as their index.
    """
    path = f"{work_dir(spark, 'warc')}/bundles"
    write_archive(load(spark, folder, "pages"), path)
    return stage(read_archive(spark, path), "warc-index").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")

"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames of about `FRAME_BYTES`,
and each bundle ends with a seek table of its frames in a skippable frame, as
the seekable Zstandard format defines it, so any decompressor reads the whole
bundle and a reader that wants one record unpacks one frame. An index maps each
record to its bundle, frame and offset within the frame.

Every task writes bundles of its own under a fresh name, and only bundles that
the index names count: what a lost or repeated task left behind is never read.
Bundles are written and read by Arrow's file systems, which take local shared
folders, HDFS, S3 and GCS.

A payload of `REVISIT_BYTES` or more that several pages share is stored once, in
the record of the smallest page id; the others are revisits that refer to it.
A null payload is stored as an empty one, and a null URL is left out. Pages may
repeat an id (with another payload they are records of their own); a page
without an id is always stored in full.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludorank.llm.shingles import slices
from ludorank.llm.staging import small, stage
from ludorank.session import scratch_path
from ludorank.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
REVISIT_BYTES = 100
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2026-01-01T00:00:00Z"
INDEX = "page_id bigint, path string, frame int, start bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


class BundleWriter:
    """Appends records to a bundle and writes its seek table when closed."""

    def __init__(self, folder: str):
        self._fs, at = _open_folder(folder)
        self._fs.create_dir(at, recursive=True)
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self._out = self._fs.open_output_stream(f"{at}/{self.path.rpartition('/')[2]}", compression=None)
        self._frame, self._held, self._sizes = [], 0, []
        self._zstd = zstandard.ZstdCompressor(level=3)
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset of the record."""
        if self._held >= FRAME_BYTES:
            self._flush()
        place = len(self._sizes), self._held
        self._frame.append(record)
        self._held += len(record)
        return place

    def _flush(self) -> None:
        packed = self._zstd.compress(b"".join(self._frame))
        self._out.write(packed)
        self._sizes.append((len(packed), self._held))
        self.written += len(packed)
        self._frame, self._held = [], 0

    def close(self) -> None:
        if self._held:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self._sizes) + struct.pack("<IBI", len(self._sizes), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        files, at = _open_folder(path)
        self._file = files.open_input_file(at)
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = np.frombuffer(self._file.read_at(8 * frames, size - 9 - 8 * frames), "<u4").reshape(-1, 2)
        self._starts = np.concatenate([[0], np.cumsum(sizes[:, 0], dtype=np.int64)])

    def frame(self, number: int) -> bytes:
        start, end = map(int, self._starts[number:number + 2])
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(end - start, start))


def _header(fields: list[tuple[str, str | None]], first: str) -> bytes:
    lines = [first, *(f"{k}: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", v) for k, v in fields if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit of page ``refers_to`` without the payload."""
    http = _header([("Content-Type", "text/html;charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http + (payload if refers_to is None else b"")
    # The payload is part of the name, as pages may repeat an id with other content.
    name = lambda page: None if page is None else f"<urn:page:{page}:{digest}>"
    return _header([
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id) or f"<{uuid.uuid4().urn}>"),
        ("WARC-Target-URI", url), ("WARC-Date", CAPTURED), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", name(refers_to)),
        ("WARC-Profile", None if refers_to is None else IDENTICAL_PAYLOAD), ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block)))], "WARC/1.1") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """page_id, url, type, refers_to, digest and payload of a record; a revisit has no payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda k: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+):\w+>", fields.get(k, ""))) else None
    kind = fields["WARC-Type"]
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if kind == "response" else None
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write one record for each page into bundles under ``folder`` and return their index."""
    text = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), text.alias("payload"),
                        F.sha2(text.cast("binary"), 256).alias("digest"))
    digests = stage(rows.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
                    .select("page_id", F.unhex("digest").alias("of")), "digests")
    shared = digests.groupBy("of").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to != last")
    revisits = stage(digests.join(shared.drop("last"), "of").where("page_id != refers_to")
                     .select(F.col("page_id").alias("again"), F.lower(F.hex("of")).alias("of"), "refers_to").distinct(), "revisits")
    known = small(revisits, 100_000)
    joined = rows.join(known, (rows.page_id == known.again) & (rows.digest == known.of), "left").drop("again", "of")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for a, b in slices(batch.column("payload")):
                index = []
                for row in batch.slice(a, b - a).to_pylist():
                    if bundle is None or bundle.written >= BUNDLE_BYTES:
                        if bundle:
                            bundle.close()
                        bundle = BundleWriter(folder)
                    record = make_record(row["page_id"], row["url"], row["payload"].encode(), row["digest"], row["refers_to"])
                    index.append((row["page_id"], bundle.path, *bundle.add(record), len(record)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    ["page_id", "path", "frame", "start", "length"])
        if bundle:
            bundle.close()

    return stage(joined.mapInArrow(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records an index (or part of one) points to, one frame unpacked at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, number, bundle, frame, out, held = None, None, None, b"", [], 0
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary())])
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, number, bundle = row["path"], None, BundleReader(row["path"])
                if row["frame"] != number:
                    number, frame = row["frame"], bundle.frame(row["frame"])
                out.append(parse_record(frame[row["start"]:row["start"] + row["length"]]))
                held += row["length"]
                if held >= 4 * FRAME_BYTES:
                    yield pack(out)
                    out, held = [], 0
        if out:
            yield pack(out)

    return index.repartitionByRange("path", "frame").sortWithinPartitions("path", "frame", "start").mapInArrow(read, RECORD)


def archive_summary(records: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are taken from the payload; a revisit has those of the record it refers to.
    """
    read = stage(records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                F.sha2("payload", 256).alias("payload_digest"), F.col("payload_digest").alias("named"),
                                "record_type", "refers_to"), "records")
    full = read.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("named"),
                                                         F.col("payload_bytes").alias("of")).distinct()
    revisits = (read.where("record_type = 'revisit'").join(full, ["refers_to", "named"])
                .select("page_id", F.col("of").alias("payload_bytes"), F.col("named").alias("payload_digest"), "record_type", "refers_to"))
    return read.where("record_type = 'response'").drop("named").unionByName(revisits)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table under the checkpoint folder and read every record back."""
    index = write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    return archive_summary(read_archives(index))

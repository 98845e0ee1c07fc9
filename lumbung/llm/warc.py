"""WARC archives: written by Spark, indexed by record, and read back in merged byte ranges.

A WARC record ends with two line breaks, so an archive is a text file with that
line separator: Spark's own text writer commits it on any file system.  Readers
open archives with pyarrow, which knows local, HDFS, S3 and GCS addresses.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.staging import new_folder, written
from lumbung.sources.store import list_children

MIN_REVISIT_BYTES = 1000
# Ranges closer than the gap are read at once, up to the size of one read.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
_HEADER_READ = 4 << 10
_END = b"\r\n\r\n"
_ID = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: str | None, url: str | None, html: str | None, digest: str, size: int, refers_to: str | None, date: str) -> str:
    body = _HTTP + (html or "" if refers_to is None else "")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{page or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "X-Payload-Length": str(size),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body.encode())),
    }
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n" + body


def write_archives(pages: DataFrame, id_col: str, url_col: str, html_col: str, folder: str) -> None:
    """Write one record per row to new archives in ``folder``.

    Of equal payloads of at least 1,000 bytes, the one with the largest id is
    stored as a response and the others as revisits of it.  NULL payloads are
    empty.  A row that repeats the response's id is a response as well.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).alias("size"),
    )
    groups = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("same"))
    copies = written(groups.agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("same", "kept"), "payload-copies")
    refers = F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept")).cast("string").alias("refers")
    joined = rows.join(copies, F.col("digest") == F.col("same"), "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_record(*[v.as_py() for v in row], date) for row in zip(*batch.columns)], pa.string())], ["record"]
            )

    ready = joined.select(F.col("id").cast("string"), "url", "html", "digest", "size", refers)
    ready.mapInArrow(build, "record string").write.option("lineSep", _END.decode()).text(folder)


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    files, inner = pyarrow.fs.FileSystem.from_uri(path)
    return files.open_input_file(inner)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _page(field: str | None) -> str | None:
    return (field or "").strip("<>").removeprefix(_ID) or None


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``offset``, ``length``, ``url`` and ``digest`` of every record; only record headers are read."""
    paths = [(f"{folder}/{name}",) for name in list_children(spark, folder) if not name.startswith(("_", "."))]
    files = spark.createDataFrame(paths, "file string").repartition(max(1, len(paths)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                with _open(path) as archive:
                    at, end, rows = 0, archive.size(), []
                    while at < end:
                        archive.seek(at)
                        head = archive.read(_HEADER_READ)
                        while _END not in head and at + len(head) < end:
                            head += archive.read(_HEADER_READ)
                        size = head.index(_END) + len(_END)
                        fields = _fields(head[:size])
                        length = size + int(fields["Content-Length"])
                        rows.append((path, at, length, fields.get("WARC-Target-URI"), fields["WARC-Payload-Digest"]))
                        at += length + len(_END)
                        if len(rows) == 10_000 or at >= end:
                            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
                            yield pa.RecordBatch.from_arrays(columns, ["file", "offset", "length", "url", "digest"])
                            rows = []

    return files.mapInArrow(scan, "file string, offset bigint, length bigint, url string, digest string")


def _parse(record: bytes) -> dict:
    cut = record.index(_END) + len(_END)
    fields = _fields(record[:cut])
    payload = record[record.index(_END, cut) + len(_END) :]
    whole = fields["WARC-Type"] == "response"
    stored = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if whole and hashlib.sha1(payload).hexdigest() != stored:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_bytes": len(payload) if whole else int(fields["X-Payload-Length"]), "payload_digest": stored,
        "refers_to": _page(fields.get("WARC-Refers-To")), "payload": payload if whole else None,
    }


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index name, each with its payload (NULL for a revisit).

    The rows are sorted by file and offset, and neighbouring ranges become one
    read.  Every payload is checked against its digest.
    """
    form = (
        "id string, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"
    )
    schema = pa.schema(
        [("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "length")]))
            first = 0
            while first < len(rows):
                path, begin, length = rows[first]
                last, end = first + 1, begin + length
                while last < len(rows) and rows[last][0] == path and rows[last][1] - end <= MAX_GAP and rows[last][1] + rows[last][2] - begin <= MAX_READ:
                    end = rows[last][1] + rows[last][2]
                    last += 1
                with _open(path) as archive:
                    archive.seek(begin)
                    data = archive.read(end - begin)
                found = [_parse(data[at - begin : at - begin + size]) for _, at, size in rows[first:last]]
                yield pa.RecordBatch.from_pylist(found, schema)
                first = last

    sorted_rows = index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return sorted_rows.select("file", "offset", "length").mapInArrow(read, form)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read all archives back and report each record."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    folder = new_folder(spark, "archives")
    write_archives(pages, "page_id", "url", "html", folder)
    records = read_records(written(index_archives(spark, folder), "archive-index"))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )

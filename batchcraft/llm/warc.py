"""Web archives (WARC) with an index and ranged reads.

Every page becomes one record, compressed on its own, so that any record can be
read alone.  Writing yields the index: file, offset and length of each record,
with its URL and payload digest.  Reading takes any rows of the index, sorts
them by place and fetches neighbouring records with one read.

A page whose payload another page already has is written as a revisit, which
names that page's record instead of repeating the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.llm.components import saved
from batchcraft.session import new_work_path

MIN_REVISIT_BYTES = 1000
INDEX_SCHEMA = "page_id long, url string, payload_digest string, path string, offset long, length long"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string")
_READ_BYTES = 8 << 20
_GAP_BYTES = 64 << 10
_URL_SAFE = "".join(map(chr, range(33, 127)))


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload of at least ``min_bytes`` a larger page_id also has.

    Only ids and digests are shuffled.
    """
    sized = (pages.where(F.octet_length("html") >= min_bytes)
             .select("page_id", F.sha1("html").alias("digest")))
    kept = (sized.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    return sized.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to")


def _record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> tuple[str, bytes]:
    payload = (html or "").encode()
    digest = hashlib.sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return digest.hexdigest(), pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``folder``; return the index.

    NULL html is an empty payload.  Each task writes one file.  A task that is
    run again writes a new one, and the index names only the files that count.
    ``folder`` is any location that pyarrow's file systems open from every
    executor.
    """
    links = revisits(pages, min_bytes)
    rows = pages.select("page_id", "url", "html").join(links, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        name, out, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                digest, record = _record(page_id, url, html, refers_to, date)
                out.write(record)
                index.append((page_id, url, digest, f"{folder}/{name}", offset, len(record)))
                offset += len(record)
            if index:
                columns = zip(*index, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.string(),
                                                              pa.int64(), pa.int64()), strict=True)],
                    names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])
        if out is not None:
            out.close()

    return saved(rows.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def _parse(record: bytes) -> tuple[tuple, bytes]:
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], kind, number("WARC-Refers-To"), size, digest), payload


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point to, with their ``payload`` (binary) if wanted.

    Rows are dealt by file and by stretch of a file.  Each task reads records
    that lie close together in one go.  Payload sizes and digests of revisits
    are those of the full payload; their ``payload`` is empty.
    """
    stretch = F.floor(F.col("offset") / (4 * _READ_BYTES))
    # Index rows are small, so the number of tasks follows the bytes they point to.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // (2 * _READ_BYTES) + 1
    placed = (index.select("path", "offset", "length").repartition(tasks, "path", stretch)
              .sortWithinPartitions("path", "offset"))
    schema = RECORD_SCHEMA + ", payload binary" * with_payload
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:len(names)]

    def fetch(rows: list[tuple[str, int, int]]) -> pa.RecordBatch:
        path, start, _ = rows[0]
        system, local = FileSystem.from_uri(path)
        with system.open_input_file(local) as file:
            data = file.read_at(rows[-1][1] + rows[-1][2] - start, start)
        found = [_parse(data[at - start:at - start + n]) for _, at, n in rows]
        columns = zip(*(fields + (payload,) * with_payload for fields, payload in found), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if run and (path != run[0][0] or offset + length - run[0][1] > _READ_BYTES
                            or offset - run[-1][1] - run[-1][2] > _GAP_BYTES):
                    yield fetch(run)
                    run = []
                run.append((path, offset, length))
        if run:
            yield fetch(run)

    return placed.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read every record back: type, payload size, digest and what it refers to."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = write_archives(pages, new_work_path(spark, "warc"))
    return read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

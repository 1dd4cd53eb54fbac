"""Web archives: writing pages as WARC records, and reading them back.

A long record is written in segments: the first carries the record's id, each continuation
names it as its origin and has the next segment number, and the last gives the total length.
Reading groups segments by origin, orders them by number, checks the total length, and decodes
the chunked transfer framing of the HTTP response inside.

A page whose payload another page also has becomes a ``revisit`` that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_work_dir, read_table

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 2000
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"


def chunked(payload: bytes) -> bytes:
    """The payload in chunks, each after its length in hexadecimal, and a closing empty chunk."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0" + END


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ``ValueError`` where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = body[line + 2 : line + 2 + size]
        if len(part) != size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is not as long as it says")
        parts.append(part)
        at = line + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """A record without the blank lines that end it."""
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": len(block)}).items()]
    return "\r\n".join(["WARC/1.1", *lines]).encode("utf-8") + END + block


def page_records(key: str, url: str, digest: str, refers_to: str | None, payload: bytes) -> Iterator[bytes]:
    """The record of one page, in segments where it is long."""
    name = f"<urn:page:{key}:{digest}>"
    target = "".join(c if c.isprintable() and not c.isspace() else quote(c) for c in url)
    headers = {"WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": target}
    headers |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        refers = {"WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>", "WARC-Profile": profile}
        yield _record({"WARC-Type": "revisit"} | headers | refers, HTTP_HEAD + END)
        return
    block = HTTP_HEAD + END + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record({"WARC-Type": "response"} | headers, block)
        return
    for number, start in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        part = block[start : start + SEGMENT_BYTES]
        segment = {"WARC-Segment-Number": number}
        if start + SEGMENT_BYTES >= len(block):
            segment["WARC-Segment-Total-Length"] = len(block)
        if number == 1:
            yield _record({"WARC-Type": "response"} | headers | segment, part)
        else:
            own = {"WARC-Record-ID": f"<urn:page:{key}:{digest}:{number}>", "WARC-Segment-Origin-ID": name}
            yield _record({"WARC-Type": "continuation"} | headers | own | segment, part)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", least_bytes: int = 0) -> None:
    """Write every page as a record into gzip archives in the folder ``path``.

    ``pages`` has ``url`` and ``html`` (null: empty). Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the largest id is a response and the others revisit it.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("key"),
        F.col(id_col).alias("at"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    latest = rows.groupBy("digest").agg(F.max("at").alias("latest"))
    older = (F.octet_length("payload") >= least_bytes) & ~F.col("at").eqNullSafe(F.col("latest"))
    rows = rows.join(latest, "digest").withColumn("refers_to", F.when(older, F.col("latest").cast("string")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                key, url, digest, refers_to, payload = (column[row].as_py() for column in batch.columns)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                records = list(page_records(key or "", url, digest, refers_to, payload))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = rows.select("key", "url", "digest", "refers_to", "payload").mapInArrow(run, "record binary")
    writer = records.select(F.col("record").cast("string")).write
    # Spark's text writer ends every value with the two blank lines that end a record.
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip", lineSep=END.decode())


def _headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields of a header block; field names in lower case, folded lines joined."""
    first, *lines = block.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of every record of an archive."""
    at = 0
    while at < len(archive):
        stop = archive.index(END, at)
        version, headers = _headers(archive[at:stop])
        if not version.startswith("WARC/"):
            raise ValueError("a record does not begin with its version")
        begin = stop + len(END)
        at = begin + int(headers["content-length"])
        yield headers, archive[begin:at]
        at += len(END)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def payload_of(block: bytes, digest: str | None) -> bytes:
    """What a response block delivers, without HTTP headers and chunk framing.

    A SHA-1 digest has to be that of the payload or, as some writers have it, of the body as it was sent.
    """
    body = payload = block
    if block.startswith(b"HTTP/"):
        head, _, body = block.partition(END)
        coding = _headers(head)[1].get("transfer-encoding", "")
        payload = unchunked(body) if coding.lower().endswith("chunked") else body
    if digest is not None and digest not in (_digest(payload), _digest(body)):
        raise ValueError("a payload does not have the digest that its record gives")
    return payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records of the archives in ``path``, segments put together again.

    ``record_id``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload`` (null for
    a revisit). Records of other types are passed over. Digests are checked where a record has
    one by SHA-1; ``payload_digest`` is that of the payload, or what a revisit says. A record that
    was written several times is returned as often. Broken framing, missing segments and wrong
    digests end the job with an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    names = ["record_id", "record_type", "refers_to", "payload_digest", "payload", "number", "total", "segment"]
    schema = (
        "record_id string, record_type string, refers_to string, payload_digest string, payload binary, "
        "number int, total bigint, segment binary"
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(gzip.decompress(content.as_py())):
                    kind = headers["warc-type"]
                    if kind not in ("response", "revisit", "continuation"):
                        if "warc-segment-number" not in headers:
                            continue
                        block = b""  # kept to tell whose the continuations are
                    given = headers.get("warc-payload-digest", "")
                    digest = given[5:] if given.lower().startswith("sha1:") else None
                    number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
                    name = headers.get("warc-segment-origin-id", headers["warc-record-id"])
                    whole = kind == "response" and number is None
                    payload = payload_of(block, digest) if whole else None
                    row = [name, kind, headers.get("warc-refers-to"), _digest(payload) if whole else digest]
                    row += [payload, number and int(number), total and int(total), block if number else None]
                    rows.append(dict(zip(names, row, strict=True)))
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema(
        [(n, pa.string()) for n in names[:4]]
        + [("payload", pa.binary()), ("number", pa.int32()), ("total", pa.int64()), ("segment", pa.binary())]
    )
    records = files.mapInArrow(parse, schema)
    whole = records.filter("number is null").select(*names[:5])
    by_origin = (
        records.filter("number is not null")
        .groupBy("record_id", "number")
        .agg(
            F.max(F.when(F.col("number") == 1, F.col("record_type"))).alias("record_type"),
            F.max("total").alias("total"),
            F.max("payload_digest").alias("payload_digest"),
            F.any_value("segment").alias("segment"),
            F.count(F.lit(1)).alias("copies"),
        )
        .groupBy("record_id")
        .agg(
            F.max("record_type").alias("record_type"),
            F.max("total").alias("total"),
            F.max("payload_digest").alias("payload_digest"),
            F.array_sort(F.collect_list(F.struct("number", "segment"))).alias("segments"),
            F.min("copies").alias("copies"),
        )
        # Without a first segment the length won't be right, which is an error.
        .filter("record_type = 'response' or record_type is null")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = b"".join(segment["segment"] for segment in row["segments"])
                if len(block) != row["total"]:
                    raise ValueError("a record's segments are not as long as it says")
                payload = payload_of(block, row["payload_digest"])
                found = [row["record_id"], "response", None, _digest(payload), payload]
                columns = [pa.array([value] * row["copies"], kind) for value, kind in zip(found, arrow.types, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names=names[:5])

    return whole.union(by_origin.mapInArrow(join, ", ".join(schema.split(", ")[:5])))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back, and report on every page."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page = F.regexp_extract("record_id", r"^<urn:page:([^:]*):", 1)
    records = read_archives(spark, path).select(
        F.when(page != "", page).cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", r"^<urn:page:([^:]*):", 1).cast("bigint").alias("refers_to"),
    )
    sizes = records.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("full"))
    return records.join(sizes, "payload_digest").select(
        "page_id",
        F.coalesce("payload_bytes", "full").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )

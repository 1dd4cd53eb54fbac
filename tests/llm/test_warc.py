"""Archives: an exact round trip of odd pages, segments in any order, and broken records."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from tarmac.llm import warc
from tarmac.session import new_work_dir

LONG = "é漢 WARC/1.1\r\n\r\n0\r\n\r\n" * 9000

#: Invented pages: equal, empty and missing payloads, repeated rows, a long one with record marks inside.
PAGES = [(1, "https://a.example/1\r\n", "same"), (2, None, "same"), (3, "https://a.example/3", "same")]
PAGES += [(4, "u", None), (5, "u", ""), (6, "u", LONG), (6, "u", LONG), (7, "u", "other"), (None, "u", "same"), (None, "u", "lone")]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*page, "x") for page in PAGES], "page_id bigint, url string, html string, digest string")


def read_back(spark, pages, **options):
    path = new_work_dir(spark, "archives")
    warc.write_archives(pages, path, **options)
    return warc.read_archives(spark, path).collect()


def test_round_trip(spark, pages):
    rows = read_back(spark, pages)
    assert len(rows) == len(PAGES)
    kinds = {}
    for row in rows:
        kinds.setdefault(row["record_id"].split(":")[2], []).append((row["record_type"], row["payload"], row["refers_to"]))
        digest = row["payload_digest"]
        if row["record_type"] == "response":
            assert digest == base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
            assert row["refers_to"] is None
        else:
            assert row["refers_to"].endswith(f":{digest}>") and row["payload"] is None
    assert kinds["6"] == [("response", bytearray(LONG.encode()), None)] * 2
    assert [kinds[key][0][0] for key in "1234567"] == ["revisit", "revisit", "response", "revisit", "response", "response", "response"]
    assert kinds["1"][0][2].startswith("<urn:page:3:") and kinds["4"][0][2].startswith("<urn:page:5:")
    assert sorted(kind[0] for kind in kinds[""]) == ["response", "revisit"]


def test_short_payloads_stay_whole(spark, pages):
    assert {row["record_type"] for row in read_back(spark, pages.filter("page_id < 6"), least_bytes=5)} == {"response"}


def test_no_pages(spark, pages):
    assert read_back(spark, pages.limit(0)) == []


def record(kind, block, **headers):
    """A made-up record as other programs write them."""
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID:<urn:{len(block)}:{kind}>", f"content-length: {len(block)}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
    return "\r\n".join(["WARC/1.0", *lines]).encode() + warc.END + block + warc.END


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records: other types, a plain and a chunked response, digests of both kinds or none, and no HTTP."""
    html = "<p>é</p>".encode()
    sha = lambda body: "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    plain = b"HTTP/1.0 200 OK\r\nX-Long: a\r\n b" + warc.END + html
    framed = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked" + warc.END + warc.chunked(html)
    records = [
        record("warcinfo", b"software: x\r\n"),
        record("request", b"GET / HTTP/1.1" + warc.END),
        record("response", plain),
        record("response", framed, WARC_Payload_Digest=sha(warc.chunked(html))),
        record("response", b"20200101\r\nname. A 1.2.3.4", WARC_Payload_Digest="md5:abc"),
        record("revisit", b"", WARC_Refers_To="<urn:1>"),
        record("resource", b"part", WARC_Segment_Number=1),
        record("continuation", b"rest", WARC_Segment_Number=2, WARC_Segment_Origin_ID="<urn:4:resource>", WARC_Segment_Total_Length=8),
    ]
    # One gzip member for each record, as is usual.
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    found = sorted((r.record_type, bytes(r.payload or b""), r.payload_digest) for r in rows)
    dns = b"20200101\r\nname. A 1.2.3.4"
    assert found == sorted(
        [("response", html, sha(html)[5:])] * 2 + [("response", dns, sha(dns)[5:]), ("revisit", b"", None)], key=lambda r: (r[0], r[1])
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record("response", plain, WARC_Payload_Digest=sha(b"other"))))
    with pytest.raises(Exception, match="does not have the digest"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_broken_framing():
    assert warc.unchunked(warc.chunked(b"")) == b""
    assert warc.unchunked(b"3;name=x\r\nabc\r\n2\r\nde\r\n0\r\n\r\n") == b"abcde"
    for body in (b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        with pytest.raises(ValueError):
            warc.unchunked(body)


@pytest.mark.parametrize("lost", [0, 1])
def test_missing_segment_is_an_error(spark, lost):
    records = list(warc.page_records("1", "u", "D", None, LONG.encode()))
    assert len(records) > 3
    headers = [next(warc.parse_records(record + warc.END))[0] for record in records]
    assert [int(h["warc-segment-number"]) for h in headers] == list(range(1, len(records) + 1))
    path = new_work_dir(spark, "archives")
    kept = [(record.decode("latin-1").encode("latin-1"),) for record in records[:lost] + records[lost + 1 :]]
    lines = spark.createDataFrame(kept, "record binary").selectExpr("cast(record as string)")
    lines.write.text(path, compression="gzip", lineSep=warc.END.decode())
    with pytest.raises(Exception, match="segments are not as long"):
        warc.read_archives(spark, path).collect()

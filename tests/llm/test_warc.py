"""Archives: exact round trip, one response per payload, and records that other readers understand."""

import base64
import gzip
import hashlib
from pathlib import Path

from patrolstat.llm.warc import read_archives, records_of, write_archives

PAYLOADS = ["<p>a</p>", "<p>b</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>a</p>", None, "", "é" * 500, "<p>a</p>", "é" * 500]


def pages(spark):
    rows = [(i, f"http://x.test/{i}" if i % 3 else None, p, "other") for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def expected(least_bytes):
    out = {}
    for i, p in enumerate(PAYLOADS):
        body = (p or "").encode()
        twins = [j for j, q in enumerate(PAYLOADS) if (q or "") == (p or "")]
        revisit = len(body) >= least_bytes and i != max(twins)
        out[str(i)] = (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if revisit else "response",
                       str(max(twins)) if revisit else None, None if revisit else body)
    return out


def test_round_trip(spark, scratch_dir):
    for least in (0, 9):
        path = f"{scratch_dir}/{least}"
        write_archives(pages(spark), path, least_bytes=least, records_per_file=3)
        got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
               for r in read_archives(spark, path).collect()}
        assert got == expected(least)


def test_records_are_closed_and_carry_length(spark, scratch_dir):
    write_archives(pages(spark), f"{scratch_dir}/a")
    n = 0
    for file in Path(scratch_dir, "a").glob("*.gz"):
        with gzip.open(file) as archive:
            for headers, block in records_of(archive):
                n += 1
                assert archive.read(4) == b"\r\n\r\n" and len(block) == int(headers["content-length"])
                assert headers["warc-type"] == "response" or "warc-refers-to-target-uri" in headers
    assert n == len(PAYLOADS)


def test_no_pages_and_no_id(spark, scratch_dir):
    write_archives(pages(spark).limit(0), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0
    write_archives(spark.createDataFrame([(None, None, None)], "page_id long, url string, html string"), f"{scratch_dir}/null")
    assert [(r.page_id, r.record_type) for r in read_archives(spark, f"{scratch_dir}/null").collect()] == [(None, "response")]

"""The web archive gives back what went in.  All pages are made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from auditlake.llm.warc import header_field, named_page, read_archive, write_archive, write_warc_files

LONG = "<p>ünï 日本 😀\r\n\r\nWARC/1.1\r\n</p>" * 9
PAGES = [(5, "http://a/5", LONG, "x"), (3, "http://a/3", LONG, "x"), (9, "http://a/9\r\nX: 1", LONG, "x"), (1, None, "short", "x"),
         (2, "http://a/2", "short", "x"), (4, "http://a/4", None, "x"), (6, "http://a/6", "", "x"), (None, "http://a/n", LONG, "x"),
         (7, "http://a/7", "a" * 100, "x"), (8, "http://a/8", "a" * 100, "x"), (8, "http://a/8", "a" * 100, "x"),
         (10, "http://a/10", "b" * 99, "x"), (11, "http://a/11", "b" * 99, "x"), (12, "http://a/12", "w " * 10 ** 6, "x")]
PAGES += [(100 + i, f"http://b/{i}", "c" * 500, "x") for i in range(300)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "crawl")
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string").repartition(3), path)
    return path


def test_every_record_comes_back(spark, archive):
    ids = defaultdict(list)
    for i, _, html, _ in PAGES:
        if i is not None and len((html or "").encode()) >= 100:
            ids[html].append(i)
    want = Counter()
    for i, _, html, _ in PAGES:
        first = min(ids.get(html) or [None])
        revisit = first not in (None, i)
        want[str(i or ""), (html or "").encode(), "revisit" if revisit else "response", str(first) if revisit else None] += 1
    rows = read_archive(spark, archive).select(
        named_page("WARC-Record-ID"), "payload", header_field("WARC-Type"), named_page("WARC-Refers-To"), "digest").collect()
    assert Counter((r[0], bytes(r[1]), r[2], r[3]) for r in rows) == want
    assert all(hashlib.sha256(r[1]).hexdigest() == r[4] for r in rows)
    assert spark.read.parquet(f"{archive}/payloads").count() == len({html or "" for _, _, html, _ in PAGES})


def test_files_follow_the_format(spark, archive, tmp_path):
    write_warc_files(read_archive(spark, archive), str(tmp_path / "warc"))
    records = 0
    for file in Path(tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
            http, payload = data[:length].split(b"\r\n\r\n", 1)
            digest = re.search(rb"\r\nWARC-Payload-Digest: sha256:(\w+)", head)[1].decode()
            assert b"WARC-Type: revisit" in head and not payload or hashlib.sha256(payload).hexdigest() == digest
            assert data[length:length + 4] == b"\r\n\r\n"
            data = data[length + 4:]
            records += 1
    assert records == len(PAGES)


def test_damaged_payloads_are_noticed(spark, archive, tmp_path):
    damaged = str(tmp_path / "damaged")
    spark.read.parquet(f"{archive}/records").write.parquet(f"{damaged}/records")
    spark.read.parquet(f"{archive}/payloads").selectExpr(
        "digest", "CAST(replace(CAST(payload AS string), 'short', 'shirt') AS binary) AS payload").write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="no payload with the digest"):
        read_archive(spark, damaged).collect()


def test_an_empty_table_gives_an_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0

"""WARC archives: an exact round trip, and a plain reading of the files.  All pages are made up."""

import glob
import gzip
import hashlib
import re

import numpy as np
import pytest

from tillbook.llm import warc

LONG = "<p>é" + "x" * 200
PAGES = [(5, "http://a.example/5", LONG), (3, "http://a.example/3?q=ü \r\nX: 1", LONG),
         (9, None, LONG), (1, "http://b.example/", "short"), (2, "http://b.example/2", "short"),
         (7, "http://c.example/", None), (8, "http://c.example/8", ""), (None, "u", LONG),
         (10**17 + 1, "http://d.example/", "a\r\n\r\nWARC/1.1\r\n" * 5000),
         (4, "http://e.example/", "€" * 33), (6, "http://e.example/", "€" * 33),
         (11, "http://f.example/", "y" * 100), (12, "http://f.example/", "y" * 100)]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*page, "extra") for page in PAGES],
                                 "page_id long, url string, html string, payload string")


def test_pages_come_back(pages, tmp_path):
    index = warc.write_archives(pages.repartition(3), str(tmp_path), archive_bytes=300)
    rows = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert len(rows) == len(PAGES) == index.count()
    revisits = {5: 3, 9: 3, None: 3, 12: 11}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["refers_to"] == revisits.get(page_id)
        assert row["record_type"] == ("revisit" if page_id in revisits else "response")
        assert row["payload"] == (None if page_id in revisits else payload)
    assert rows[3]["url"] == "http://a.example/3?q=%C3%BC%20%0D%0AX:%201" and rows[9]["url"] is None
    some = warc.read_records(index.where("page_id in (1, 7)"), gap=0).collect()
    assert sorted(r["page_id"] for r in some) == [1, 7]


def test_archives_are_plain_warc(pages, tmp_path):
    index = warc.write_archives(pages, f"file://{tmp_path}")
    kinds = []
    for file in glob.glob(f"{tmp_path}/*.warc.gz"):
        with gzip.open(file) as archive:
            while line := archive.readline():
                assert line == b"WARC/1.1\r\n"
                fields = {}
                while (line := archive.readline()) != b"\r\n":
                    name, value = line.decode().rstrip("\r\n").split(": ", 1)
                    fields[name] = value
                kinds.append(fields["WARC-Type"])
                archive.read(int(fields["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                assert re.fullmatch("<[a-z]+:.+>", fields["WARC-Record-ID"])
    assert kinds.count("response") == 9 and kinds.count("revisit") == 4
    assert index.select("file").distinct().count() == kinds.count("warcinfo")


def test_no_pages_and_damage(pages, tmp_path):
    assert warc.read_records(warc.write_archives(pages.limit(0), str(tmp_path))).collect() == []
    member = warc.warc_record("response", "urn:x-page:1", "2024-01-01T00:00:00Z",
                              b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nab",
                              WARC_Payload_Digest="sha256:0")
    (tmp_path / "bad.warc.gz").write_bytes(member)
    index = pages.sparkSession.createDataFrame(
        [(1, f"{tmp_path}/bad.warc.gz", 0, len(member))],
        "page_id long, file string, offset long, length long")
    with pytest.raises(Exception, match="damaged record"):
        warc.read_records(index).collect()


def test_reads_join_close_records():
    offset, length = np.array([0, 10, 30, 100, 200]), np.array([10, 10, 10, 90, 5])
    assert list(warc.joined_ranges(offset, length, 10, 1000)) == [(0, 3), (3, 5)]
    assert list(warc.joined_ranges(offset, length, 0, 1000)) == [(0, 2), (2, 3), (3, 4), (4, 5)]
    assert list(warc.joined_ranges(offset, length, 1000, 50)) == [(0, 3), (3, 4), (4, 5)]
    assert list(warc.joined_ranges(offset[:0], length[:0], 1, 1)) == []

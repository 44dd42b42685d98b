"""Web pages in WARC archives: an index of every record, and reads of chosen records.

Each task writes archives of its own.  A record is a gzip member, so it can be read
alone; the index has its file, offset and length, its URL and the digest of its payload.
A page whose payload another page has already is a ``revisit`` record without payload.

Records are read through the index.  Its rows are sorted by place, and records that lie
close together come with one read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import materialized

_PAGE = "urn:x-page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = ("page_id string, url string, record_type string, payload_digest string, file string, "
          "offset long, length long")


def warc_record(kind: str, record_id: str, date: str, block: bytes, **fields: str | None) -> bytes:
    """A record as a gzip member.  Underscores in the names of ``fields`` stand for hyphens."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            **{name.replace("_", "-"): value for name, value in fields.items()},
            "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (lines.encode(), block), 6, mtime=0)


def parsed_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Fields of a record, of the HTTP response in it, and what follows the latter."""
    head, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
    fields = dict(re.findall(r"([^\r\n:]+): ([^\r\n]*)", head.decode()))
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, dict(re.findall(r"([^\r\n:]+): ([^\r\n]*)", http.decode())), payload


def _page_record(page, date: str) -> bytes:
    payload, digest = page.payload, page.payload_digest
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = page.refers_to is not None
    return warc_record(
        "revisit" if revisit else "response",
        f"{_PAGE}{page.page_id}" if page.page_id is not None else f"urn:uuid:{uuid.uuid4()}", date,
        http if revisit else http + payload,
        WARC_Target_URI=None if page.url is None else quote(page.url, "!#$%&'()*+,/:;=?@[]~"),
        WARC_Payload_Digest=f"sha256:{digest}", WARC_Profile=_SAME_PAYLOAD if revisit else None,
        WARC_Refers_To=f"<{_PAGE}{page.refers_to}>" if revisit else None,
        Content_Type="application/http;msgtype=response")


def _written(frames: Iterator[pd.DataFrame], folder: str, date: str,
             archive_bytes: int) -> Iterator[pd.DataFrame]:
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    file, out = "", None
    try:
        for frame in frames:
            rows = []
            for page in frame.itertuples(index=False):
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    # a task that runs again writes other files; the index names those that count
                    file = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                    out.write(warc_record(
                        "warcinfo", f"urn:uuid:{uuid.uuid4()}", date,
                        b"software: tillbook\r\nformat: WARC File Format 1.1\r\n",
                        WARC_Filename=file, Content_Type="application/warc-fields"))
                offset = out.tell()
                out.write(_page_record(page, date))
                rows.append((page.page_id, page.url,
                             "response" if page.refers_to is None else "revisit",
                             page.payload_digest, f"{folder}/{file}", offset, out.tell() - offset))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _INDEX.split(", ")])
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 100,
                   archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into archives and return their index.

    ``folder`` is a path or URI that every executor can write to and pyarrow knows.  An
    archive ends once it has ``archive_bytes``.  The index has one row per page:
    ``page_id``, ``url``, ``record_type``, ``payload_digest`` (SHA-256), ``file``,
    ``offset`` and ``length``.  Files that it doesn't name are left from tasks that failed.

    The payload is the page in UTF-8; a missing one is empty.  Of equal payloads of at
    least ``min_revisit`` bytes, the page with the smallest id is archived as ``response``,
    the others as ``revisit``.  If that id occurs several times, so does the response.
    A page without an id gets a record without one; without a URL, the record has none.
    """
    page_type = pages.schema["page_id"].dataType
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select("page_id", F.col("url").cast("string").alias("url"),
                           payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    first = (records.where(F.octet_length("payload") >= min_revisit).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    records = records.join(first.drop("n"), "payload_digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload", "payload_digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
        .alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = materialized(records.mapInPandas(
        lambda frames: _written(frames, folder.rstrip("/"), date, archive_bytes), _INDEX),
        "warc-index")
    return index.withColumn("page_id", F.col("page_id").cast(page_type))


def joined_ranges(offset: np.ndarray, length: np.ndarray, gap: int,
                  most: int) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) of the sorted records that one read fetches.

    Records at most ``gap`` bytes apart are read together, up to ``most`` bytes.
    """
    first = 0
    for i in range(1, len(offset) + 1):
        if (i == len(offset) or offset[i] - offset[i - 1] - length[i - 1] > gap
                or offset[i] + length[i] - offset[first] > most):
            yield first, i
            first = i


def _page_of(record_id: str | None) -> str | None:
    record_id = (record_id or "").strip("<>")
    return record_id[len(_PAGE):] if record_id.startswith(_PAGE) else None


def _read(frames: Iterator[pd.DataFrame], gap: int, most: int,
          payloads: bool) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for file, part in frame.groupby("file"):
            part = part.sort_values("offset")
            offset, length = part["offset"].to_numpy(), part["length"].to_numpy()
            store, path = FileSystem.from_uri(file)
            with store.open_input_file(path) as archive:
                for first, last in joined_ranges(offset, length, gap, most):
                    start = int(offset[first])
                    data = archive.read_at(int(offset[last - 1] + length[last - 1]) - start, start)
                    rows = []
                    for i in range(first, last):
                        at = int(offset[i]) - start
                        fields, http, payload = parsed_record(data[at:at + int(length[i])])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        whole = fields["WARC-Type"] == "response"
                        if whole and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record at {offset[i]} in {file}")
                        rows.append((_page_of(fields["WARC-Record-ID"]),
                                     fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                     _page_of(fields.get("WARC-Refers-To")),
                                     int(http["Content-Length"]), digest,
                                     payload if whole and payloads else None))
                    yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to",
                                                      "payload_bytes", "payload_digest", "payload"])


def read_records(index: DataFrame, payloads: bool = True, gap: int = 1 << 16,
                 most: int = 1 << 24) -> DataFrame:
    """The records that the rows of ``index`` (all or some of those written) name.

    Gives ``page_id``, ``url`` (percent-encoded as in the record), ``record_type``,
    ``refers_to`` (the page whose response a revisit repeats), ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``payload`` (null for a revisit, or if
    ``payloads`` is false).  A response whose payload doesn't have its digest is an error.
    """
    spark, page_type = index.sparkSession, index.schema["page_id"].dataType
    total = index.agg(F.sum("length")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, total // (1 << 27) + 1)
    found = (index.select("file", "offset", "length").repartitionByRange(parts, "file", "offset")
             .sortWithinPartitions("file", "offset")
             .mapInPandas(lambda frames: _read(frames, gap, most, payloads),
                          "page_id string, url string, record_type string, refers_to string, "
                          "payload_bytes long, payload_digest string, payload binary"))
    return found.withColumns({name: F.col(name).cast(page_type)
                              for name in ("page_id", "refers_to")})

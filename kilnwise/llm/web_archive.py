"""Web pages as WARC records in ZIP packages, and random reads from them.

A package holds the gzipped records (``archive/data.warc.gz``) and an index of their places
(``indexes/index.jsonl``), both stored without further compression. The reader therefore
needs no extraction: it finds the members through the ZIP directory at the end of the
package, ZIP64 fields included, and reads single records by their byte ranges.

Pages with equal payloads keep it once, in a ``response`` record. The others become
``revisit`` records that name it, with the HTTP header of the full payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwise.llm import remote
from kilnwise.sources.workspace import new_run_dir, ship_package

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: str | None, date: str = DATE) -> bytes:
    """One WARC record; ``original`` is the record id of the page that holds the payload, if not this one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<{PAGE}{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": original and f"<{original}>", "WARC-Profile": original and IDENTICAL,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class Package:
    """The stored members of a ZIP file, located through its directory."""

    def __init__(self, data: BinaryIO, size: int):
        self.data = data
        tail_at = max(0, size - 65_557)  # the longest comment and the fixed part of the end record
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        entries, length, start = struct.unpack("<10xHII", tail[end : end + 20])
        if tail[max(0, end - 20) : end].startswith(b"PK\x06\x07"):
            (end64,) = struct.unpack("<8xQ", tail[end - 20 : end - 4])
            entries, length, start = struct.unpack("<32xQQQ", self._read(end64, 56))
        self.members: dict[str, tuple[int, int, int]] = {}
        directory, at = self._read(start, length), 0
        for _ in range(entries):
            method, packed, plain, n_name, n_extra, n_comment, where = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
            name = directory[at + 46 : at + 46 + n_name].decode()
            extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
            # Of the ZIP64 field only those values are present that their short fields can't hold.
            wide = self._wide(extra)
            plain, packed, where = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, where))
            self.members[name] = (method, where, packed)
            at += 46 + n_name + n_extra + n_comment

    def _read(self, at: int, size: int) -> bytes:
        self.data.seek(at)
        return self.data.read(size)

    @staticmethod
    def _wide(extra: bytes) -> Iterator[int]:
        at = 0
        while at + 4 <= len(extra):
            kind, size = struct.unpack("<HH", extra[at : at + 4])
            if kind == 1:
                yield from (x for (x,) in struct.iter_unpack("<Q", extra[at + 4 : at + 4 + size // 8 * 8]))
            at += 4 + size

    def range_of(self, name: str) -> tuple[int, int]:
        """First byte and size of a stored member's data."""
        method, where, size = self.members[name]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed, so its records can't be read by range")
        n_name, n_extra = struct.unpack("<26xHH", self._read(where, 30))
        return where + 30 + n_name + n_extra, size

    def read(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        start, whole = self.range_of(name)
        return self._read(start + offset, whole - offset if size is None else size)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, url, html and the page that holds the payload: the largest page_id with equal html.

    ``original`` is null and ``repeats`` false for pages that hold it themselves. Payloads under
    ``least_bytes`` are always kept. A null html is empty; repeated rows of the holding page all hold it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("_sha"))
    shared = (
        rows.where(F.octet_length("html") >= least_bytes).groupBy(F.col("_sha").alias("_known"))
        .agg(F.max("page_id").alias("_largest"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    )
    repeats = F.col("_known").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_largest"))
    return rows.join(shared, F.col("_sha") == F.col("_known"), "left").select(
        "page_id", "url", "html", repeats.alias("repeats"), F.when(repeats, F.col("_largest")).alias("original")
    )


def write_packages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record, a package per partition; returns their stored list (path, n_records)."""
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or new_run_dir(spark, "web-archive")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package = None
        for batch in batches:
            if package is None:
                out, uri = remote.create(folder, ".wacz")
                package, index, at = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED), [], 0
                records = package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)
            for page_id, url, html, repeats, original in batch.itertuples(index=False):
                own = None if pd.isna(page_id) else int(page_id)
                data = gzip.compress(record(own, url, html.encode("utf-8", "replace"), f"{PAGE}{int(original)}" if repeats else None), 6, mtime=0)
                records.write(data)
                index.append(json.dumps({"page": own, "offset": at, "length": len(data)}))
                at += len(data)
        if package:
            records.close()
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            package.close()
            out.close()
            yield pd.DataFrame({"path": [uri], "n_records": [len(index)]})

    rows = with_originals(pages, least_bytes).select("page_id", "url", "html", "repeats", "original")
    rows.mapInPandas(write, "path string, n_records long").write.parquet(f"{folder}/packages")
    return spark.read.parquet(f"{folder}/packages")


def read_records(packages: DataFrame, page_ids: Sequence[int] | None = None, with_payload: bool = False) -> DataFrame:
    """One row per record, or per record of the requested pages.

    Columns page_id, payload_bytes, payload_digest, record_type, refers_to, url; the first two
    describe the full payload, also for revisits. ``with_payload`` adds what the record holds.
    A payload that does not match its digest is an error.
    """
    ship_package(packages.sparkSession)
    wanted = None if page_ids is None else frozenset(page_ids)

    def page_of(uri: str | None) -> int | None:
        name = (uri or "").strip("<>").removeprefix(PAGE)
        return int(name) if name.lstrip("-").isdigit() else None

    def row(data: bytes) -> tuple:
        fields, http, payload = parse_record(gzip.decompress(data))
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if kind == "response" and payload_digest(payload) != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
        out = (page_of(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, page_of(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"))
        return (*out, payload) if with_payload else out

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"] + ["payload"] * with_payload
        for path in (p for batch in batches for p in batch["path"]):
            with remote.open_for_ranges(path) as data:
                package = Package(data, data.size())
                index = [json.loads(x) for x in package.read(INDEX).splitlines()]
                chosen = [x for x in index if wanted is None or x["page"] in wanted]
                for at in range(0, len(chosen), 1_000):
                    rows = [row(package.read(RECORDS, x["offset"], x["length"])) for x in chosen[at : at + 1_000]]
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string" + ", payload binary" * with_payload
    return packages.select("path").repartition(max(1, packages.count())).mapInPandas(read, schema)

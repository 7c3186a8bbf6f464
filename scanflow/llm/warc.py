"""Web archives: write pages as WARC records, read them back, and index captures on two levels.

The index sorts captures by URL with the host reversed and packs them into compressed blocks. A sparse
directory holds each block's first key. A lookup searches the directory, then one block, then reads
only the bytes of the record it wants.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.session import checkpoint_dir, stored

ARCHIVE_BYTES = 16 << 20
BLOCK_CAPTURES = 3000
_END = "\r\n\r\n"
_URL = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?([^#]*)")
_CAPTURE = ("key string, url string, page_id long, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, archive string, offset long, length long")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in base 32: every five hex digits give four characters."""
    return F.transform(F.array(F.sha1(payload)), lambda h: F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: _letter(h, i)), ""))[0]


def _letter(digest: Column, place: Column) -> Column:
    group = F.conv(F.substring(digest, F.floor(place / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
    shifted = F.floor(group / F.pow(F.lit(2), 15 - 5 * (place % 4))).cast("int") % 32
    return F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), shifted + 1, F.lit(1))


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) into files under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is stored as a
    response and the others as revisits that name it. A null html counts as empty, a null url as
    ``urn:page:`` with the id. Files hold about ``ARCHIVE_BYTES``; page ids are unique.
    """
    measured = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"bytes": F.octet_length("html").cast("long"), "digest": payload_digest(F.col("html"))})
    sizes = stored(measured.drop("html"))
    first = sizes.groupBy("digest").agg(F.min("page_id").alias("first"))
    # Only pages that repeat others are stored and joined; unless they are many, no html is moved.
    repeats = stored(sizes.join(first, "digest").where((F.col("first") != F.col("page_id")) & (F.col("bytes") >= least_bytes)))
    records = (measured.join(repeats.select("page_id"), "page_id", "left_anti").withColumn("first", F.lit(None).cast("long"))
               .unionByName(repeats.withColumn("html", F.lit(""))))
    per_file = max(1, int(ARCHIVE_BYTES // (1 + (sizes.agg(F.avg("bytes")).first()[0] or 0))))

    repeated = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    block = F.when(repeated, F.lit("")).otherwise(F.concat(http, F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), F.col("page_id"))), r"[\r\n]", "")
    refers = F.concat(_header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))), F.lit(
        "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    record = F.concat(
        F.lit("WARC/1.1"), _header("WARC-Type", F.when(repeated, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z"), _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Payload-Length", F.col("bytes")), F.when(repeated, refers).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        _header("Content-Length", F.octet_length("block")), F.lit(_END), F.col("block"))
    (records.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", _END).option("maxRecordsPerFile", per_file).text(path))


def url_key(url: str) -> str:
    """The URL without scheme and fragment, its host reversed: ``org,example,www)/page?a=1``."""
    match = _URL.match(url)
    if not match:
        return url
    host, port, rest = match.groups()
    return ",".join(reversed(host.lower().split("."))) + (port or "") + ")" + (rest or "/")


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields (names in lower case), payload and end of the record that starts at ``at``."""
    head = data.index(b"\r\n\r\n", at)
    lines = data[at:head].decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no WARC record at byte {at}")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    end = head + 4 + int(fields["content-length"])
    block = data[head + 4:end]
    return fields, block[block.find(b"\r\n\r\n") + 4:] if block else b"", end + 4


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives: its URL key, fields and place. Payloads are measured anew."""
    number = lambda value: int(value.strip("<>").rpartition(":")[2])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, at = [], 0
                while at < len(content):
                    fields, payload, end = parse_record(content, at)
                    repeated = fields["warc-type"] == "revisit"
                    size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].partition(":")[2]
                    if not repeated:
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    url = fields["warc-target-uri"]
                    rows.append((url_key(url), url, number(fields["warc-record-id"]), fields["warc-type"],
                                 number(fields["warc-refers-to"]) if repeated else None, size, digest, archive, at, end - at))
                    at = end
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _CAPTURE.split(", ")])
                yield frame.assign(refers_to=pd.array(frame["refers_to"].tolist(), dtype="Int64"))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInPandas(run, _CAPTURE)


def write_index(captures: DataFrame, path: str) -> None:
    """Sort captures by key and store them as compressed ``blocks`` and a ``directory`` of first keys."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str] = []

        def block(lines: list[str]) -> pd.DataFrame:
            return pd.DataFrame({"first_key": [json.loads(lines[0])[0]], "last_key": [json.loads(lines[-1])[0]],
                                 "block": [zlib.compress("\n".join(lines).encode())]})

        for batch in batches:
            held.extend(map(json.dumps, batch.astype(object).where(batch.notna(), None).values.tolist()))
            while len(held) >= BLOCK_CAPTURES:
                yield block(held[:BLOCK_CAPTURES])
                del held[:BLOCK_CAPTURES]
        if held:
            yield block(held)

    ordered = captures.orderBy("key", "page_id")
    ordered.mapInPandas(pack, "first_key string, last_key string, block binary").write.parquet(f"{path}/blocks")
    blocks = captures.sparkSession.read.parquet(f"{path}/blocks")
    blocks.select("first_key", "last_key").orderBy("first_key", "last_key").write.parquet(f"{path}/directory")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index, unpacked from its blocks."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _CAPTURE.split(", ")]
        for batch in batches:
            for block in batch["block"]:
                frame = pd.DataFrame(map(json.loads, zlib.decompress(block).decode().split("\n")), columns=names)
                yield frame.assign(refers_to=frame["refers_to"].astype("Int64"))

    return spark.read.parquet(f"{path}/blocks").select("block").mapInPandas(unpack, _CAPTURE)


class CaptureIndex:
    """Finds single captures. Holds the directory, one entry per ``BLOCK_CAPTURES`` captures."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.blocks = spark, spark.read.parquet(f"{path}/blocks")
        rows = sorted((r.first_key, r.last_key) for r in spark.read.parquet(f"{path}/directory").collect())
        self.first_keys, self.last_keys = [r[0] for r in rows], [r[1] for r in rows]

    def find(self, url: str) -> list[dict]:
        """All captures of a URL, in order of page id."""
        key, found = url_key(url), []
        at = bisect_left(self.last_keys, key)
        if at == len(self.last_keys) or self.first_keys[at] > key:
            return []
        stored = self.blocks.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("block")
        names = [c.split()[0] for c in _CAPTURE.split(", ")]
        for row in stored.toLocalIterator():
            lines = zlib.decompress(row.block).decode().split("\n")
            place = bisect_left(lines, key, key=lambda line: json.loads(line)[0])
            while place < len(lines) and (values := json.loads(lines[place]))[0] == key:
                found.append(dict(zip(names, values)))
                place += 1
        return sorted(found, key=lambda c: c["page_id"])

    def read(self, capture: dict) -> tuple[dict[str, str], bytes]:
        """Fields and payload of a capture, read from its range of the archive."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(capture["archive"])
        stream = path.getFileSystem(context._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            fields, payload, _ = parse_record(bytes(stream.readNBytes(capture["length"])))
        finally:
            stream.close()
        return fields, payload


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives, index them, and return every capture as read back through the index.

    ``folder`` defaults to a new one in the shared checkpoint folder.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archives(pages, f"{folder}/warc")
    write_index(read_captures(spark, f"{folder}/warc"), f"{folder}/index")
    return read_index(spark, f"{folder}/index")

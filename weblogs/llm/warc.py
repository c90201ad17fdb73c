"""Web captures as WARC archives, written and read by Spark.

A capture is a transaction of three records: the request, the response and
metadata, tied together by `WARC-Concurrent-To`. A payload of 100 bytes or
more is stored once, with the smallest page id that has it; other captures of
it are `revisit` records that refer to that response.

Archives are gzip files of a bounded number of records, so that one task can
read a file whole. Records are found by their `Content-Length`, and payloads
may hold anything. A null payload counts as empty, a null address leaves its
header out, and a null page id sorts last. Of rows that repeat id and payload
one is the response.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.session import stored

LEAST_SHARED = 100
RECORDS_PER_FILE = 6000
END = "\r\n\r\n"

RECORD = {
    "type": "string",
    "record_id": "string",
    "concurrent_to": "string",
    "refers_to": "string",
    "uri": "string",
    "page_id": "bigint",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "payload": "binary",
}
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def _record_id(kind: str, capture: Column) -> Column:
    digest = F.md5(F.concat_ws(" ", F.lit(kind), capture.getField("page_id").cast("string"), capture.getField("row").cast("string")))
    parts = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: str, headers: dict[str, Column | str], block: Column) -> Column:
    """One record's text. A header whose value is null is left out."""
    named = {"WARC-Type": kind} | headers | {"Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in named.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the captures of `(page_id, url, html)` rows as `.gz` archives below `path`; `date` is stated as their time."""
    payload = F.coalesce("html", F.lit(""))
    # Rows are numbered once and written: if Spark read a shuffled table twice, it could number it differently each time.
    numbered = pages.select("page_id", "url", payload.alias("html"), F.monotonically_increasing_id().alias("row"))
    pages = stored(numbered, "numbered-pages", "zstd")
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    rank = F.struct(F.isnull("page_id").alias("last"), "page_id", "row")
    firsts = pages.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min(rank).alias("first"))
    found = pages.join(firsts.hint("merge"), "digest", "left")
    again = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    own = F.struct("page_id", "row")
    response_id = _record_id("response", own)
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    shared = {"WARC-Date": date, "WARC-Target-URI": uri}
    with_digest = shared | {"WARC-Record-ID": response_id, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    http = {"Content-Type": "application/http;msgtype=response"}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    revisit = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id("response", F.col("first")),
    }
    path_part = F.coalesce(F.nullif(F.regexp_extract(uri, r"^[^:/?#]+://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    records = F.array(
        _record(
            "request",
            shared | {"WARC-Record-ID": _record_id("request", own), "WARC-Concurrent-To": response_id, "Content-Type": "application/http;msgtype=request"},
            F.concat(F.lit("GET "), path_part, F.lit(" HTTP/1.1" + END)),
        ),
        F.when(again, _record("revisit", with_digest | revisit | http, head)).otherwise(_record("response", with_digest | http, F.concat(head, "html"))),
        _record(
            "metadata",
            shared | {"WARC-Record-ID": _record_id("metadata", own), "WARC-Concurrent-To": response_id, "Content-Type": "application/warc-fields"},
            F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
        ),
    )
    lines = found.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode("utf-8").split("\r\n"))
    return {name.lower(): value for name, _, value in pairs}


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = _fields(data[at:end])
        start, at = end + 4, end + 8 + int(head["content-length"])
        block = data[start : at - 4]
        row = {"type": head["warc-type"], "record_id": head["warc-record-id"], "uri": head.get("warc-target-uri")}
        row |= {"concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to")}
        if row["type"] == "metadata":
            number = _fields(block).get("page-id")
            row["page_id"] = int(number) if number else None
        elif row["type"] != "request":
            http, _, payload = block.partition(b"\r\n\r\n")
            row |= {"payload_bytes": int(_fields(http)["content-length"]), "payload_digest": head["warc-payload-digest"].partition(":")[2]}
            if row["type"] == "response":
                row["payload"] = payload
                if (len(payload), hashlib.sha256(payload).hexdigest()) != (row["payload_bytes"], row["payload_digest"]):
                    raise ValueError(f"the payload of {row['record_id']} does not match its digest and length")
        yield row


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = list(parse_archive(gzip.decompress(content.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], _ARROW[kind]) for c, kind in RECORD.items()], names=list(RECORD))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the `.gz` archives below `path`; payloads are checked against their digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_parse, ", ".join(f"{name} {kind}" for name, kind in RECORD.items()))


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: `response`, its `request` and `metadata`, and `original`, the page a revisit repeats."""

    def part(kinds: list[str], name: str, key: str) -> DataFrame:
        return records.filter(F.col("type").isin(kinds)).select(F.col(key).alias("id"), F.struct(*records.columns).alias(name))

    whole = part(["response", "revisit"], "response", "record_id")
    for name in ("request", "metadata"):
        whole = whole.join(part([name], name, "concurrent_to"), "id", "left")
    originals = records.filter("type = 'metadata'").select(F.col("concurrent_to").alias("first"), F.col("page_id").alias("original"))
    return whole.join(originals, F.col("response.refers_to") == F.col("first"), "left").drop("first")

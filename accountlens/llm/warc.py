"""WARC archives of web pages: written by Spark's text sink, read back as a table of payload chunks.

A record is one string that ends with the two line breaks that close a WARC
record, so the text sink writes archives to any file system Spark knows, one
gzip-compressed archive per task. Pages with the same payload are stored once;
the others become ``revisit`` records that refer to it.

Reading streams the archives line by line and gives a payload as rows of
(record, chunk number) with the digest and length so far. A chunk leaves as soon
as it is full, and a payload's last row carries the digest of the whole payload.

Memory has to hold the longest record when writing, as each is built as one
string, and the longest line when reading: a payload without line breaks, such
as minified HTML, is one value before it is cut into chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are always stored, never referred to.
MIN_REVISIT_BYTES = 1000
#: Bytes of payload in one row of the chunk table.
CHUNK_BYTES = 1 << 20

_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, chunk_no int, "
                "data binary, payload_bytes long, payload_digest string, is_last boolean")


def plan_records(pages: DataFrame, id_col: str, payload_col: str, min_revisit_bytes: int) -> DataFrame:
    """Pages with payload length, digest and, for a repeated payload, the page that stores it.

    The page with the largest id stores a payload; rows that repeat that id
    store it too. Only pages whose payload occurs under several ids are joined
    with a row for each such payload; the others pass by.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    sized = pages.withColumns({"_payload": payload, "_bytes": F.octet_length(payload).cast("long"),
                               "_digest": F.sha1(payload.cast("binary"))})
    shared = (sized.where(F.col("_bytes") >= min_revisit_bytes).groupBy(F.col("_digest").alias("_key"))
              .agg(F.max(id_col).alias("_keeper"), F.min(id_col).alias("_least"),
                   F.count_if(F.col(id_col).isNull()).alias("_nulls"))
              .where((F.col("_least") < F.col("_keeper")) | (F.col("_keeper").isNotNull() & (F.col("_nulls") > 0)))
              .select("_key", "_keeper"))
    refers = F.when(~F.col(id_col).eqNullSafe(F.col("_keeper")), F.col("_keeper"))
    return sized.join(shared, F.col("_digest") == F.col("_key"), "left").withColumn("_refers", refers)


def record_text(id_col: str, url_col: str, date: str):
    """Column with the whole WARC record of a planned page, without the closing line breaks."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    own_id = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    url = F.regexp_replace(F.regexp_replace(F.col(url_col), "\r", "%0D"), "\n", "%0A")
    revisit = F.col("_refers").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("_bytes").cast("string")), F.lit("\r\n"))
    stored = F.when(revisit, F.lit(0)).otherwise(F.col("_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_ID}"), own_id, F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.when(url.isNotNull(), line("WARC-Target-URI", url)).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD_ID}"), F.col("_refers").cast("string"), F.lit(">"))),
            line("WARC-Profile", F.lit(_PROFILE)))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", (F.octet_length(http) + stored).cast("string")),
        F.lit("\r\n"), http, F.when(revisit, F.lit("")).otherwise(F.col("_payload")))


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", date: str = "1970-01-01T00:00:00Z",
               min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record per page into gzip-compressed archives under a new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is a ``response``; the others are ``revisit``
    records without a payload. A null payload is an empty one, a null URL
    leaves out the target, a null id gives a record without a number. An empty
    table writes no record.
    """
    needed = pages.select(F.col(id_col), F.col(url_col), F.col(payload_col))
    planned = plan_records(needed, id_col, payload_col, min_revisit_bytes)
    (planned.select(record_text(id_col, url_col, date).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


class _Reader:
    """Parses the lines of an archive and collects chunk rows."""

    def __init__(self, chunk_bytes: int, keep_data: bool):
        self.chunk_bytes, self.keep_data, self.rows = chunk_bytes, keep_data, []
        self.state, self.left = "between", 0

    def line(self, raw: bytes) -> None:
        if self.state == "payload":
            self.payload(raw)
        elif self.state == "between":
            if raw.startswith(b"WARC/"):
                self.head, self.state = {}, "head"
        elif self.state == "head":
            text = raw.rstrip(b"\r")
            if text:
                name, _, value = text.partition(b":")
                self.head[name.strip().lower()] = value.strip()
            else:
                self.left, self.state, self.http = int(self.head.get(b"content-length", 0)), "http", {}
                if not self.left:
                    self.begin()
        else:
            self.left -= len(raw) + 1
            text = raw.rstrip(b"\r")
            if text:
                name, _, value = text.partition(b":")
                self.http[name.strip().lower()] = value.strip()
            else:
                self.begin()

    def begin(self) -> None:
        self.sha, self.chunk, self.filled, self.total, self.number = hashlib.sha1(), [], 0, 0, 0
        self.state = "payload"
        if self.left <= 0:
            self.finish()

    def payload(self, raw: bytes) -> None:
        part = raw[:self.left] if len(raw) >= self.left else raw + b"\n"
        self.left -= len(part)
        for at in range(0, len(part), self.chunk_bytes):
            self.add(part[at:at + self.chunk_bytes])
        if not self.left:
            self.finish()

    def add(self, part: bytes) -> None:
        room = self.chunk_bytes - self.filled
        while part:
            if not room:
                self.emit(False)
                room = self.chunk_bytes
            piece, part = part[:room], part[room:]
            self.sha.update(piece)
            self.total += len(piece)
            self.filled += len(piece)
            room -= len(piece)
            if self.keep_data:
                self.chunk.append(piece)

    def emit(self, last: bool) -> None:
        name = lambda key: self.head.get(key, b"").decode("utf-8", "replace") or None
        kind, total, digest = name(b"warc-type"), self.total, self.sha.hexdigest()
        if kind == "revisit":  # its payload lies in another record; the headers describe it
            total = int(self.http.get(b"content-length", 0))
            digest = (name(b"warc-payload-digest") or "").removeprefix("sha1:")
        self.rows.append((name(b"warc-record-id"), kind, name(b"warc-refers-to"), name(b"warc-target-uri"),
                          self.number, b"".join(self.chunk) if self.keep_data else None, total, digest, last))
        self.number, self.chunk, self.filled = self.number + 1, [], 0

    def finish(self) -> None:
        self.emit(True)
        self.state = "between"


def read_warc(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES,
              keep_data: bool = True) -> DataFrame:
    """The archives under ``folder`` as a chunk table, see :data:`CHUNK_SCHEMA`.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and
    including the chunk; a revisit has one row, which describes the payload it
    refers to. An empty payload has one empty chunk. Without ``keep_data`` the
    bytes themselves are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary").alias("value"))
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("chunk_no", pa.int32()), ("data", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A gzip file is never split and ends between records, so lines arrive in order.
        reader = _Reader(chunk_bytes, keep_data)
        most = max(1, 8 * CHUNK_BYTES // chunk_bytes) if keep_data else 4096
        for batch in batches:
            for value in batch.column(0):
                reader.line(value.as_py())
                if len(reader.rows) >= most:
                    yield batch_of(reader.rows)
                    reader.rows = []
        if reader.rows:
            yield batch_of(reader.rows)

    return lines.mapInArrow(run, CHUNK_SCHEMA)


def page_id(record_id):
    """The page's number in a record id column; null if it has none."""
    digits = F.regexp_extract(record_id, f"<{_RECORD_ID}(-?[0-9]+)>", 1)
    return F.when(digits != "", digits).cast("long")

"""Web archives (WARC 1.1): a writer and a PySpark data source.

``write_warc`` stores pages as archive files through Spark's text writer, so
they can go wherever Spark writes. A payload that occurs again is stored
once; the other records are revisits that refer to it. ``WarcSource`` reads
archives, one partition per file. Filters on the record's type, address or id
are pushed down: the reader looks at a record's headers first and neither
decodes nor keeps the payload of a record that they exclude.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

LEAST_SHARED_BYTES = 1000
BATCH_BYTES = 8 << 20
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to"}


def header(name: str, value: Column) -> Column:
    """A header line, or NULL for a NULL value; control characters and blanks
    would break the line and are replaced."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20"), F.lit("\r\n"))


def write_warc(pages: DataFrame, path: str, least: int = LEAST_SHARED_BYTES) -> None:
    """Store ``pages`` (page_id, url, html) as gzipped archive files in ``path``.

    The record of a page is named urn:page:<page_id>. Of equal payloads of at
    least ``least`` bytes, the one with the largest page_id is a response and
    the others revisit it. A NULL html is an empty payload; a NULL url leaves
    its header out.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"),
                         F.sha1(html.cast("binary")).alias("digest"))
    shared = (sized.filter(F.col("bytes") >= least).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select(F.col("digest").alias("__digest"), "first"))
    linked = sized.join(shared, F.col("digest") == F.col("__digest"), "left")
    again = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    name = F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"), F.lit("\r\n"),
        F.coalesce(header("WARC-Record-ID", name), F.lit("")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'\r\n"),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(again, F.concat(
            F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">\r\n"),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.length(http) + F.when(again, 0).otherwise(F.col("bytes"))).cast("string"), F.lit("\r\n\r\n"),
        http, F.when(again, "").otherwise(F.col("html")))
    linked.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    return found


class WarcFile(InputPartition):
    """One archive file."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.wanted = path, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes over equality tests on header columns; Spark does the rest."""
        for test in filters:
            if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 and test.attribute[0] in HEADERS:
                values = test.value if isinstance(test, In) else (test.value,)
                self.wanted.append((HEADERS[test.attribute[0]], {*values}))
            else:
                yield test

    def partitions(self) -> list[WarcFile]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [WarcFile(x.path) for x in found if x.is_file and x.base_name[0] not in "._"] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        if not partition.value:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.value) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.value.endswith(".gz") else raw
            for row in self.records(stream):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield self.batch(rows)
                    rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def records(self, stream) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            found = read_headers(stream)
            end = stream.tell() + int(found["content-length"])
            if all(found.get(name, "").strip("<>") in values for name, values in self.wanted):
                yield self.record(stream, found, end)
            stream.seek(end)

    def record(self, stream, found: dict[str, str], end: int) -> dict:
        row = {column: found[name].strip("<>") if name in found else None for column, name in HEADERS.items()}
        http = {}
        if found.get("content-type", "").startswith("application/http"):
            stream.readline()
            http = read_headers(stream)
        payload = None if row["record_type"] == "revisit" else stream.read(end - stream.tell())
        size = int(http.get("content-length", 0)) if payload is None else len(payload)
        digest = found.get("warc-payload-digest", "").removeprefix("sha1:") or None
        return row | {"payload_digest": digest, "payload_bytes": size, "payload": payload}

    def batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds.get(n, pa.string())) for n in names]))


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, in a store that pyarrow can
    open. Turns on filter pushdown for Python data sources in this session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)

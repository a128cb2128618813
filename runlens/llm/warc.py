"""Legacy ARC archives converted to WARC, and a reader for the result.

Archives are read as whole files, which by convention hold about 100 MB each, and
captures are handed on a few at a time. WARC files are written by Spark as text whose
rows are whole records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.session import stored

#: Fields of a capture's header line by the version of the archive.
ARC_FIELDS = {
    1: ("uri", "ip", "captured", "content_type", "length"),
    2: ("uri", "ip", "captured", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads from this size on are stored once; later captures refer to the first.
LEAST_SHARED_BYTES = 100
#: Bytes of captures handed on at a time.
BATCH_BYTES = 8 << 20
CAPTURE = "archive string, position bigint, uri string, ip string, captured string, content_type string, http_head string, payload binary"
RECORD = "headers map<string,string>, http_head string, payload binary"


def arc_captures(data: bytes) -> Iterator[dict]:
    """The captures of an ARC file, plain or gzipped.

    The second line of the file gives the version and so the fields of all header lines.
    A capture is as long as its header line declares. White space in an address is part
    of it, since the other fields have none. Raises ``ValueError`` where a header line
    doesn't fit or the file ends too early."""
    data = _plain(data)
    end = data.index(b"\n")
    length = int(data[:end].split()[-1])
    block = data[end + 1:end + 1 + length]
    fields = ARC_FIELDS.get(int(block.split(b" ", 1)[0] or 0))
    if fields is None:
        raise ValueError("Unknown version of an ARC file.")
    position = end + 1 + length
    while True:
        while data[position:position + 1] in (b"\n", b"\r"):
            position += 1
        if position >= len(data):
            return
        end = data.index(b"\n", position)
        values = data[position:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if len(values) < len(fields):
            raise ValueError(f"Header line at byte {position} lacks fields.")
        found = dict(zip(fields, values, strict=True))
        start, stop = end + 1, end + 1 + int(found["length"])
        if stop > len(data):
            raise ValueError(f"Capture at byte {position} is cut off.")
        head, payload = _split_http(data[start:stop])
        yield {"position": position, "http_head": head, "payload": payload,
               **{name: found[name] for name in ("uri", "ip", "captured", "content_type")}}
        position = stop


def warc_records(data: bytes) -> Iterator[dict]:
    """The records of a WARC file, plain or gzipped: named headers, HTTP head and payload."""
    data, position = _plain(data), 0
    while True:
        while data[position:position + 2] == b"\r\n":
            position += 2
        if position >= len(data):
            return
        end = data.index(b"\r\n\r\n", position)
        version, *lines = data[position:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"No WARC record at byte {position}.")
        headers = {name: value.strip() for name, value in (line.split(":", 1) for line in lines)}
        start, stop = end + 4, end + 4 + int(headers["Content-Length"])
        head, payload = _split_http(data[start:stop])
        yield {"headers": list(headers.items()), "http_head": head, "payload": payload}
        position = stop


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the ARC files in a folder."""
    return _parsed(spark, path, arc_captures, CAPTURE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, revisits with the payload they refer to left out."""
    return _parsed(spark, path, warc_records, RECORD)


def to_warc(captures: DataFrame, least_shared_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """WARC records (``record``, a string of bytes) equivalent to ARC captures.

    Identifiers derive from the archive and the place of the capture in it, so that a
    second conversion gives the same ones. HTTP captures become ``response``, others
    ``resource``. Of HTTP captures with equal payloads of at least
    ``least_shared_bytes``, the earliest keeps its payload (at equal times, the one with
    the smallest identifier); the rest become ``revisit`` and refer to it.

    Timestamps that aren't 14 digits keep the digits they have and end in the start of
    that period. Null payloads count as empty; an empty table gives no rows.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed = F.md5(F.concat_ws(" ", "archive", "position", "uri", "captured"))
    parts = [F.substring(hashed, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    digits = F.concat(F.substring("captured", 1, 14), F.expr("substring('00000101000000', length(captured) + 1)"))
    named = captures.select(
        "uri", "ip", "content_type", "http_head", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("size"), F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("id"),
        F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z").alias("date"))
    known = stored(named.where(F.col("http_head").isNotNull() & (F.col("size") >= least_shared_bytes)).select("id", "digest", "date", "uri"))
    first = known.groupBy("digest").agg(F.min(F.struct("date", "id", "uri")).alias("first"), F.count("*").alias("copies"))
    revisits = known.join(first.where("copies > 1"), "digest").where("id != first.id").select("id", "first")
    told = named.join(stored(revisits), "id", "left")

    again = F.col("first").isNotNull()
    block = F.concat(
        F.coalesce(F.concat("http_head", F.lit("\r\n\r\n")), F.lit("")).cast("binary"),
        F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(again, "revisit").when(F.col("http_head").isNotNull(), "response").otherwise("resource")
    lines = [
        F.lit("WARC/1.1"), _header("WARC-Type", kind), _header("WARC-Record-ID", F.col("id")),
        _header("WARC-Date", F.col("date")), _header("WARC-Target-URI", F.col("uri")), _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Refers-To", F.col("first.id")), _header("WARC-Refers-To-Target-URI", F.col("first.uri")),
        _header("WARC-Refers-To-Date", F.col("first.date")),
        _header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("Content-Type", F.when(F.col("http_head").isNotNull(), "application/http;msgtype=response").otherwise(F.col("content_type"))),
        _header("Content-Length", F.octet_length(block).cast("string")),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))
    return told.select(F.concat(head.cast("binary"), block).cast("string").alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files into a new folder, one file per partition."""
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def payload_index(records: DataFrame) -> DataFrame:
    """Per HTTP record its head, type, payload size and SHA-256 digest, both taken from the
    payload itself. Revisits get them from the response they refer to, whose head is
    ``response_head``; without that response their digest is null."""
    header = F.col("headers").getItem
    narrow = stored(records.where(F.col("http_head").isNotNull()).select(
        header("WARC-Record-ID").alias("id"), header("WARC-Type").alias("record_type"), "http_head",
        F.when(header("WARC-Type") != "revisit", F.sha2("payload", 256)).alias("own_digest"),
        header("WARC-Refers-To").alias("refers_to"), F.octet_length("payload").cast("bigint").alias("own_bytes")))
    responses = narrow.where("record_type = 'response'").select(
        F.col("id").alias("refers_to"), F.col("http_head").alias("response_head"), F.col("own_bytes").alias("response_bytes"),
        F.col("own_digest").alias("response_digest"))
    return narrow.join(responses, "refers_to", "left").select(
        "id", "record_type", "http_head", F.coalesce("response_digest", "own_digest").alias("payload_digest"), "refers_to", "response_head",
        F.coalesce("response_bytes", "own_bytes").alias("payload_bytes"))


def _header(name: str, value: Column) -> Column:
    """A header line, or null (and so no line) without a value."""
    return F.concat(F.lit(name + ": "), value)


def _plain(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _split_http(block: bytes) -> tuple[str | None, bytes]:
    """Head and payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), payload


def _parsed(spark: SparkSession, path: str, parse, columns: str) -> DataFrame:
    names = [f.name for f in StructType.fromDDL(columns).fields]
    kinds = {"position": pa.int64(), "payload": pa.binary(), "headers": pa.map_(pa.string(), pa.string())}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held, size = [], 0
                for found in parse(content.as_py()) if content.as_py() else ():
                    held.append(found | {"archive": archive.rsplit("/", 1)[-1]})
                    size += len(found["payload"])
                    if size >= BATCH_BYTES:
                        yield packed(held)
                        held, size = [], 0
                if held:
                    yield packed(held)

    def packed(held: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[n] for x in held], kinds.get(n, pa.string())) for n in names], names=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, columns)

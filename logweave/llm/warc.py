"""Web archives (WARC): pages to archive files and back.

Long records are split into segments, as archives do that cap their records,
and payloads are framed by HTTP's chunked transfer coding. Reading groups
continuation records by the record they continue, orders them by segment
number, checks the total length and undoes the framing. Equal payloads are
stored once; other records with that payload only refer to it.

Spark writes and reads the files, so they can lie in any store it reaches, and
a lost task leaves no half-written archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import BROADCAST_IDS

#: Bytes of a record's block; longer ones continue in further records.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4096
#: Payloads from this length on are stored once.
SHARED_BYTES = 1000
#: With segments of 16 KB, a file of 4,096 records stays below 64 MB.
FILE_RECORDS = 4096
_END = b"\r\n\r\n"
_RECORD = ("id string, type string, origin string, number int, total long, refers string, digest string, "
           "date string, url string, block binary")


def _header(kind: str, identity: str, length: int, **fields: str | int | None) -> bytes:
    names = {"url": "WARC-Target-URI", "date": "WARC-Date", "digest": "WARC-Payload-Digest", "refers": "WARC-Refers-To",
             "profile": "WARC-Profile", "number": "WARC-Segment-Number", "origin": "WARC-Segment-Origin-ID",
             "total": "WARC-Segment-Total-Length"}
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{identity}>"]
    lines += [f"{names[k]}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {length}"]).encode() + _END


def _chunked(payload: bytes) -> bytes:
    parts = [payload[a:a + CHUNK_BYTES] for a in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[bytes] = []
        for low in range(0, batch.num_rows, 256):
            for row in batch.slice(low, 256).to_pylist():
                url = " ".join((row["url"] or "").split()) or None
                named = {"url": url, "date": row["date"], "digest": f"sha1:{row['digest']}"}
                if row["refers"]:
                    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(row["payload"]) + _END
                    found.append(_header("revisit", row["id"], len(block), refers=f"<{row['refers']}>", **named,
                                         profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest") + block)
                    continue
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
                block += _END + _chunked(row["payload"])
                cuts = [block[a:a + SEGMENT_BYTES] for a in range(0, len(block), SEGMENT_BYTES)]
                found.append(_header("response", row["id"], len(cuts[0]), **named,
                                     number=1 if len(cuts) > 1 else None) + cuts[0])
                for number, cut in enumerate(cuts[1:], 2):
                    found.append(_header(
                        "continuation", f"{row['id']}:{number}", len(cut), date=row["date"], origin=f"<{row['id']}>",
                        number=number, total=len(block) if number == len(cuts) else None) + cut)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])
            found = []


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> None:
    """One record per row of ``pages`` in a new folder of WARC files.

    Of equal payloads of ``SHARED_BYTES`` or more, that with the largest id is
    stored as a response and the others revisit it. A null payload is an empty
    one, and a missing or blank address is left out. Rows that repeat an id, or
    have none, get records of their own. ``date`` is written as the capture time.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    first = (rows.filter(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest")
             .agg(F.max("page").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    again = rows.groupBy("page").count().filter("count > 1 or page is null").select(F.col("page").alias("_page"))
    first, again = (F.broadcast(t) if t.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else t for t in (first, again))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")))
    own = F.when(F.col("_page").isNotNull() | F.col("page").isNull(), F.concat(
        F.lit(":copy:"), F.monotonically_increasing_id().cast("string"))).otherwise(F.lit(""))
    refers = F.when((F.octet_length("payload") >= SHARED_BYTES) & (F.col("first") != F.coalesce("page", F.lit(-1))),
                    F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    (rows.join(first, "digest", "left").join(again, F.col("page") == F.col("_page"), "left")
     .select(F.concat(name, own).alias("id"), "url", "payload", "digest", refers.alias("refers"), F.lit(date).alias("date"))
     .mapInArrow(_records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", _END.decode()).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _parse(content: bytes) -> Iterator[dict]:
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(_END, at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        size = int(fields["content-length"])
        at = end + len(_END)
        bare = lambda name: fields[name].strip("<>") if name in fields else None
        yield {"id": bare("warc-record-id"), "type": fields["warc-type"], "origin": bare("warc-segment-origin-id"),
               "number": int(fields.get("warc-segment-number", 0)),
               "total": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
               "refers": bare("warc-refers-to"), "digest": fields.get("warc-payload-digest"),
               "date": fields.get("warc-date"), "url": fields.get("warc-target-uri"), "block": content[at:at + size]}
        at += size


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (field.split() for field in _RECORD.split(", "))])
    for batch in batches:
        for content in batch.column("content"):
            held = []
            for record in _parse(content.as_py()):
                held.append(record)
                if len(held) == 256:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
            yield pa.RecordBatch.from_pylist(held, schema)


def _payloads(keep: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.string()), ("url", pa.string()), ("type", pa.string()), ("refers", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("complete", pa.bool_()),
                            *[("payload", pa.binary())] * keep])
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(low, 256).to_pylist():
                    block = b"".join(s["block"] for s in row["segments"])
                    whole = row["total"] in (None, len(block)) and [s["number"] for s in row["segments"]] in (
                        [0], list(range(1, len(row["segments"]) + 1)))
                    head, _, body = block.partition(_END)
                    stated = (row["digest"] or "").removeprefix("sha1:")
                    if row["type"] == "revisit":
                        payload, size = None, int(head.lower().partition(b"content-length: ")[2].split(b"\r\n")[0])
                    else:
                        payload = body if not whole or b"transfer-encoding: chunked" not in head.lower() else _unchunked(body)
                        size, found = len(payload), hashlib.sha1(payload).hexdigest()
                        whole, stated = whole and stated in ("", found), found
                    rows.append({"id": row["id"], "url": row["url"], "type": row["type"], "refers": row["refers"],
                                 "payload_bytes": size, "payload_digest": stated, "complete": whole, "payload": payload})
                yield pa.RecordBatch.from_pylist(rows, schema)
    return decode


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The whole records in a folder of WARC files: one row per response or revisit.

    Returns ``id``, ``url``, ``type``, ``refers`` (the id of the record that a
    revisit repeats), ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``complete`` and, if asked for, ``payload`` (null for revisits). A record is
    incomplete if a segment is missing or its length or digest is not as stated.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read_files, _RECORD)
    plain = F.array(F.struct("number", "block"))
    split = (records.filter("number > 0").groupBy(F.coalesce("origin", "id").alias("id"))
             .agg(*(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("url", "type", "refers", "digest")),
                  F.coalesce(F.max("total"), F.lit(-1)).alias("total"),
                  F.sort_array(F.collect_list(F.struct("number", "block"))).alias("segments")))
    columns = ["id", "url", "type", "refers", "digest", "total", "segments"]
    whole = records.filter("number = 0").withColumn("segments", plain).select(*columns).unionByName(split.select(*columns))
    return whole.mapInArrow(
        _payloads(payloads), "id string, url string, type string, refers string, payload_bytes long, "
                             "payload_digest string, complete boolean" + ", payload binary" * payloads)

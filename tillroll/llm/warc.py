"""Web archives: writes pages as WARC records and reads archives back in parallel.

A record starts with a line that may also occur inside a page, so a task that begins reading
in the middle of an archive cannot know which of these lines start a record.  Tasks therefore
emit every candidate with the offset where its successor would start; pointer jumping from the
start of each file then finds the candidates that a reader from the front would reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize

MAGIC = b"WARC/1.1\r\n"
END = "\r\n\r\n"
RECORDS_PER_ARCHIVE = 10_000
#: Bytes of an archive that one task searches for records.
RANGE_BYTES = 8 << 20
#: Bytes of a record header that are read at once.
HEADER_BYTES = 16 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Base-32 SHA-1 of a text, made of four groups of 40 bits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), HEX_32, BASE_32)


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload a page with a smaller id has too."""
    digests = pages.select("page_id", payload_digest(F.coalesce("html", F.lit(""))).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    copied = digests.join(firsts.where("copies > 1"), "digest").where("page_id > refers_to")
    return copied.select("page_id", "digest", "refers_to").distinct()


def write_warc(pages: DataFrame, folder: str) -> None:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into archives in
    the new folder ``folder``.

    Of pages with equal payloads the one with the smallest id becomes a response and the others
    revisits without a payload that refer to it; rows that repeat the smallest id are responses
    too.  Rows that share an id but not a payload each keep their own.  A null payload is empty and a null url or id is left out of the header.
    """
    spark = pages.sparkSession
    links = f"{folder}/revisits"
    revisits(pages).write.parquet(links)  # its measured size lets Spark choose the join below
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = page.withColumn("digest", payload_digest(F.col("html"))).join(spark.read.parquet(links), ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))

    def named(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))

    url = F.regexp_replace("url", r"[\r\n]", "")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        named("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", url),
        F.when(revisit, named("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))),
        F.when(revisit, named("WARC-Profile", PROFILE)),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        named("Content-Type", "application/http; msgtype=response"),
        named("Content-Length", F.octet_length(block).cast("string")),
    )
    records = rows.select(F.concat(header, F.lit(END), block).alias("value"))
    writer = records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
    writer.text(f"{folder}/archives")


def _header(block: bytes) -> dict[str, str] | None:
    """Named fields of a header that ends within ``block``, names in lower case."""
    head, end, _ = block.partition(END.encode())
    if not end:
        return None
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields} | {"": str(len(head) + len(end))}


def _read_header(file: pa.NativeFile, start: int, end: int, head: bytes = b"") -> dict[str, str] | None:
    """Fields of the header at ``start``, of any length up to ``end``; ``head`` is what is known of it.

    Each piece is as long as all before it, so a long header is searched in linear time.
    """
    head = bytearray(head)
    searched = 0
    while head.find(END.encode(), searched) < 0:
        searched = max(0, len(head) - len(END) + 1)
        at = start + len(head)
        if at >= end:
            return None
        head += file.read_at(min(max(HEADER_BYTES, len(head)), end - at), at)
    return _header(bytes(head))


def _record(file: pa.NativeFile, offset: int, head: bytes, size: int) -> tuple | None:
    """What a candidate at ``offset`` says of itself, if it could be a record."""
    fields = _read_header(file, offset, size, head)
    length = (fields or {}).get("content-length", "")
    if not length.isdecimal() or "warc-type" not in fields:
        return None
    start = offset + int(fields[""])
    successor = start + int(length) + len(END)
    if successor > size:
        return None
    http = _read_header(file, start, start + int(length)) or {"": "0"}
    begin, end = start + int(http[""]), start + int(length)
    revisit = fields["warc-type"] == "revisit"
    digest = hashlib.sha1()
    for at in range(begin, end, 1 << 20):
        digest.update(file.read_at(min(1 << 20, end - at), at))
    found = fields.get("warc-payload-digest", "") if revisit else base64.b32encode(digest.digest()).decode()
    payload = int(http.get("content-length", 0)) if revisit else end - begin
    ids = [re.sub(r"^<urn:page:|>$", "", fields[n]) if n in fields else None for n in ("warc-record-id", "warc-refers-to")]
    return successor, fields["warc-type"], fields.get("warc-target-uri"), *ids, payload, found.removeprefix("sha1:")


COLUMNS = "successor bigint, record_type string, url string, record_id string, refers_to string, payload_bytes bigint, payload_digest string"


def archive_tasks(spark: SparkSession, folder: str) -> int:
    """Tasks to read the archives of ``folder`` with, each about ``RANGE_BYTES``."""
    size = spark.read.format("binaryFile").load(folder).agg(F.sum("length")).first()[0]
    return (size or 0) // RANGE_BYTES + 1


def candidate_records(spark: SparkSession, folder: str, tasks: int) -> DataFrame:
    """Every place in the archives of ``folder`` that looks like the start of a record.

    Each task searches one range of a file and reads on past its end only to finish the last
    candidate, in pieces, so archives and payloads may be of any size.  Files are opened through
    Arrow's file systems (local and shared folders, HDFS, S3, GCS, Azure).
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(RANGE_BYTES).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    ranges = ranges.repartition(tasks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("position", pa.int64()), ("successor", pa.int64())])
        for name in ("record_type", "url", "record_id", "refers_to"):
            schema = schema.append(pa.field(name, pa.string()))
        schema = schema.append(pa.field("payload_bytes", pa.int64())).append(pa.field("payload_digest", pa.string()))
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"].replace("s3a://", "s3://"))
                with store.open_input_file(path) as file:
                    content = file.read_at(RANGE_BYTES + HEADER_BYTES, row["start"])
                    found = []
                    for match in re.finditer(re.escape(MAGIC), content):
                        if match.start() < RANGE_BYTES:
                            offset = row["start"] + match.start()
                            head = content[match.start() : match.start() + HEADER_BYTES]
                            record = _record(file, offset, head, row["length"])
                            if record:
                                found.append((row["path"], offset, *record))
                columns = zip(*found, strict=True) if found else [[] for _ in schema]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return ranges.mapInArrow(search, f"path string, position bigint, {COLUMNS}")


def reachable(candidates: DataFrame, tasks: int) -> DataFrame:
    """``(path, position)`` of the candidates on the chain of successors from each file's start.

    Each round doubles the length of all jumps and adds what the known records reach with one
    jump, so the rounds grow with the logarithm of a file's records.  The tables of a round are
    small and kept in ``tasks`` parts.
    """
    jumps = candidates.select("path", "position", F.col("successor").alias("target"))
    known = materialize(jumps.where("position = 0").select("path", "position").coalesce(tasks))
    count = known.count()
    while True:
        reached = known.join(jumps, ["path", "position"]).select("path", F.col("target").alias("position"))
        reached = reached.join(candidates.select("path", "position"), ["path", "position"])
        known = materialize(known.union(reached).distinct().coalesce(tasks))
        if (total := known.count()) == count:
            return known
        count = total
        onward = jumps.select("path", F.col("position").alias("target"), F.col("target").alias("beyond"))
        jumps = materialize(jumps.join(onward, ["path", "target"]).select("path", "position", F.col("beyond").alias("target")).coalesce(tasks))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: ``record_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (of revisits: of the payload they refer
    to).  Text inside a payload that looks like a record is not one."""
    tasks = archive_tasks(spark, folder)
    candidates = materialize(candidate_records(spark, folder, tasks))
    return candidates.join(reachable(candidates, tasks), ["path", "position"]).drop("successor")

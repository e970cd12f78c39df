"""Web archives: writing, normalising and reading WARC files.

``write_archives`` lets Spark write records as text files, each compressed as one gzip stream.
Such a monolithic file can be read only from its start. ``normalise_archives`` inflates each
stream once and writes every record as a gzip member of its own, next to an index of the
members' offsets. ``read_archives`` goes by the index, so that a large archive is read by
several tasks.

Records whose payload another record holds already are written as revisits of it, without the
payload. A null payload counts as empty, a null address is left out. Repeated rows with the same
id are written each. An empty table gives archives without records.

A file is written under a temporary name and then renamed, so a task that runs again after the
loss of an executor replaces what it wrote. Files are streamed: a task holds one piece of a
record at a time while it normalises, and one record while it reads. Folders must be on a file
system that pyarrow can open from every executor.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
PIECE = 1 << 20
#: Offsets within so many compressed bytes of an archive are read by the same task.
SPAN = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def plan_revisits(records: DataFrame, key: str, payload: str, shortest: int = 1000) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` (SHA-1) and ``refers_to``.

    Of the records with the same payload of at least ``shortest`` bytes, ``refers_to`` names the one
    with the largest key in all others; else it is null. Digests are grouped, not payloads, and only
    those that occur more than once are joined back.
    """
    content = F.coalesce(F.col(payload), F.lit(""))
    digest, size = F.sha1(content), F.octet_length(content).cast("long")
    shared = (records.select(F.col(key).alias("key"), digest.alias("__shared"), size.alias("size"))
              .where(F.col("size") >= shortest)
              .groupBy("__shared").agg(F.max("key").alias("__last"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return (records.withColumns({"payload_bytes": size, "payload_digest": digest})
            .join(shared, F.col("payload_digest") == F.col("__shared"), "left")
            .withColumn("refers_to", F.when(F.col("__last") != F.col(key), F.col("__last")))
            .drop("__shared", "__last"))


def record_text(key: Column, url: Column, payload: Column, payload_bytes: Column, payload_digest: Column,
                refers_to: Column, date: str) -> Column:
    """A WARC record up to the blank lines that end it."""
    block = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), payload_bytes,
        F.lit(BREAK * 2), F.when(refers_to.isNull(), F.coalesce(payload, F.lit(""))).otherwise(F.lit("")))
    address = F.regexp_replace(url, r"[\x00-\x20]+", "%20")
    head = F.concat_ws(
        BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(refers_to.isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), key, F.lit(">")), F.concat(F.lit("WARC-Target-URI: "), address),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest),
        F.concat(F.lit("WARC-Refers-To: <urn:record:"), refers_to, F.lit(f">{BREAK}WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(head, F.lit(BREAK * 2), block)


def write_archives(records: DataFrame, folder: str, key: str, url: str, payload: str,
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Write planned records as WARC files, each one gzip stream."""
    text = record_text(*map(F.col, (key, url, payload, "payload_bytes", "payload_digest", "refers_to")), date)
    records.select(text.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next header block as it stands, and its fields by lower-case name; empty at the end."""
    lines = []
    while (line := stream.readline()) and (line.strip() or not lines):
        if line.strip():
            lines.append(line)
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def _members(stream: BinaryIO, out: BinaryIO, level: int) -> Iterator[tuple[int, int]]:
    """Copy each record of an inflated archive as one gzip member; offset and length of each."""
    offset = 0
    while (header := _header(stream))[0]:
        packer, length = zlib.compressobj(level, wbits=31), 0
        left = int(header[1]["content-length"])
        pieces = [header[0] + BREAK.encode()]
        while pieces:
            length += out.write(packer.compress(pieces.pop()))
            if left:
                piece = stream.read(min(left, PIECE))
                if not piece:
                    raise EOFError("an archive ends within a record")
                left -= len(piece)
                pieces.append(piece)
        length += out.write(packer.compress(BREAK.encode() * 2) + packer.flush())
        yield offset, length
        offset += length


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> int:
    """Rewrite every gzip file in ``source`` with one member for each record; the number of records.

    ``name.gz`` becomes ``name.warc.gz`` with the index ``name.idx``: a line for each record with the
    archive's path and the member's offset and length, parted by tabs.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            files, place = _open(path)
            folders, folder = _open(target)
            folders.create_dir(folder, recursive=True)
            name = f"{folder}/{place.rpartition('/')[2].removesuffix('.gz')}"
            count = 0
            with gzip.GzipFile(fileobj=files.open_input_stream(place, compression=None)) as stream, \
                    folders.open_output_stream(f"{name}.warc.part", compression=None) as out, \
                    folders.open_output_stream(f"{name}.idx.part") as index:
                for offset, length in _members(stream, out, level):
                    index.write(f"{name}.warc.gz\t{offset}\t{length}\n".encode())
                    count += 1
            folders.move(f"{name}.warc.part", f"{name}.warc.gz")
            folders.move(f"{name}.idx.part", f"{name}.idx")
            yield pd.DataFrame({"records": [count]})

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    # a stated number of partitions, as adaptive execution would put these short rows into one task
    return found.repartition(max(1, found.count()), "path").mapInPandas(rewrite, "records long").agg(F.sum("records")).first()[0] or 0


def parse_record(member: bytes) -> tuple[str, str, str | None, int, str]:
    """A record's id, type, the record it refers to, and size and digest of its full payload."""
    stream = io.BytesIO(gzip.decompress(member))
    fields = _header(stream)[1]
    http = _header(stream)[1]
    name = fields["warc-record-id"][len("<urn:record:"):-1]
    if fields["warc-type"] == "revisit":
        return (name, "revisit", fields["warc-refers-to"][len("<urn:record:"):-1], int(http["content-length"]),
                fields["warc-payload-digest"].removeprefix("sha1:"))
    payload = stream.read(int(http["content-length"]))
    return name, "response", None, len(payload), hashlib.sha1(payload).hexdigest()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of normalised archives, found by their indexes."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = _open(folder)
        path, archive = None, None
        for batch in batches:
            rows = []
            for name, offset, length in batch.itertuples(index=False):
                if name != path:
                    path, archive = name, files.open_input_file(name)
                rows.append(parse_record(archive.read_at(length, offset)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])

    entry = F.split("value", "\t")
    span = F.floor(F.col("offset") / SPAN)
    index = (spark.read.option("pathGlobFilter", "*.idx").text(folder)
             .select(entry[0].alias("archive"), entry[1].cast("long").alias("offset"), entry[2].cast("long").alias("length")))
    spans = index.select("archive", span).distinct().count()
    return (index.repartition(max(1, spans), "archive", span).sortWithinPartitions("archive", "offset")
            .mapInPandas(read, RECORDS))

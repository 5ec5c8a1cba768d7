"""Web pages as WARC archives, and back.

Pages are dealt out to shards by ranges of their ids and written in order.
The ranges follow from the ids alone, so the same pages give the same files on
any cluster.  A shard starts a new file when the current one has reached its
size on disk.  Files are written under temporary names and take their final
ones when they are complete; a table of all files, the manifest, comes last,
and only files named there are read.  A task that runs twice writes the same
files twice.

Pages with equal payloads are stored once: the others are ``revisit`` records
that refer to the first one and repeat its headers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.llm.batches import slices
from deskpulse.operators.reuse import materialize

SHARD_BYTES = 32 << 20  # of payload; beyond MOST_SHARDS of them, shards grow
MOST_SHARDS = 4096
SAMPLED = 100  # ids looked at for each shard border

MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str) -> int | None:
    number = record_id[len("<urn:x-page:") : -1]
    return int(number) if number else None


def _uri(url: str | None) -> str:
    """The address with the characters escaped that would end a header line or field."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")


def _member(fields: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member of its own, so that readers can start at any record."""
    fields = fields | {"WARC-Block-Digest": f"sha1:{sha1_digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """The compressed record of a page: its response, or a revisit if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(url),
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        return _member(fields | {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to)}, http)
    return _member(fields, http + payload)


class _Archive:
    """A file that is being written, under a temporary name until it is complete."""

    def __init__(self, folder: str, name: str, date: str):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.name, self.path, self.unfinished = name, f"{root}/{name}", f"{root}/_unfinished/{uuid.uuid4().hex}"
        self.store.create_dir(f"{root}/_unfinished", recursive=True)
        self.stream = self.store.open_output_stream(self.unfinished, compression=None)
        self.records = self.bytes = 0
        self.digest = hashlib.sha256()
        info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:x-file:{name}>", "WARC-Date": date, "WARC-Filename": name}
        self._write(_member(info | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))

    def _write(self, member: bytes) -> None:
        self.stream.write(member)
        self.digest.update(member)
        self.bytes += len(member)

    def add(self, member: bytes) -> None:
        self._write(member)
        self.records += 1

    def finish(self) -> pa.RecordBatch:
        """Gives the file its name and returns its line of the manifest."""
        self.stream.close()
        self.store.move(self.unfinished, self.path)
        line = {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}
        return pa.RecordBatch.from_pylist([line])


def _write_shards(folder: str, file_bytes: int, date: str):
    """Writes rows in the order of shard and page, each page after the notes on it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, shard, number = None, None, 0
        noted, notes = None, {}
        for part in (part for batch in batches for part in slices(batch, "html")):
            for row in part.to_pylist():
                page, payload = row["page_id"], row["html"]
                if payload is None:
                    notes = notes if noted == page else {}
                    noted, notes[row["payload"]] = page, row["refers_to"]
                    continue
                if archive and (row["shard"] != shard or archive.bytes >= file_bytes):
                    yield archive.finish()
                    archive = None
                if not archive:
                    number = number + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    archive = _Archive(folder, f"{shard:05d}-{number:05d}.warc.gz", date)
                known = notes if page is not None and noted == page else {}
                refers_to = known.get(hashlib.sha256(payload).hexdigest()) if known else None
                archive.add(page_record(page, row["url"], payload, date, refers_to))
        if archive:
            yield archive.finish()

    return write


def _borders(ids: DataFrame) -> list[int]:
    """Least ids of all shards but the first, so that shards hold about equally many pages."""
    size = ids.agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("pages")).first()
    shards = min(MOST_SHARDS, -(-(size.bytes or 0) // SHARD_BYTES))
    if shards < 2:
        return []
    every = max(1, size.pages // (shards * SAMPLED))
    sample = ids.where((F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0) & F.col("page_id").isNotNull())
    tiles = sample.select("page_id", F.ntile(shards).over(Window.orderBy("page_id")).alias("tile"))
    firsts = tiles.groupBy("tile").agg(F.min("page_id").alias("first")).where("tile > 1")
    return sorted({row.first for row in firsts.select(F.col("first")).collect()})


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = 1 << 30, least_payload: int = 0) -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as archives into the new folder ``folder``.

    ``folder`` is a path or address that all workers can write to, ``date``
    the time of capture that the records carry (``2024-05-01T00:00:00Z``).
    A file ends with the record that takes it to ``file_bytes``.  Of pages
    with equal payloads of at least ``least_payload`` bytes, the one of least
    ``page_id`` is stored and the others refer to it.  A null ``html`` is an
    empty payload, a null ``url`` an empty address.  Rows without ``page_id``
    are stored whole and never referred to; rows that repeat the least id are
    all stored.  Without pages the manifest is empty.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    ids = materialize(pages.select("page_id", F.sha2("html", 256).alias("payload"), F.octet_length("html").alias("size")))
    firsts = ids.where(F.col("size") >= least_payload).groupBy("payload")
    firsts = firsts.agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    notes = ids.join(firsts, "payload").where("page_id > refers_to").select("page_id", "payload", "refers_to").distinct()

    # Notes travel with the pages, which so are shuffled once.
    rows = pages.unionByName(notes, allowMissingColumns=True)
    borders = F.array(*map(F.lit, _borders(ids))).cast("array<long>")
    rows = rows.withColumn("shard", F.size(F.filter(borders, lambda least: least <= F.col("page_id"))))
    rows = rows.repartition("shard").sortWithinPartitions("shard", "page_id", F.col("html").isNotNull(), "html", "url")
    rows.mapInArrow(_write_shards(folder, file_bytes, date), MANIFEST).write.parquet(f"{folder}/manifest")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    fields = {}
    while (line := stream.readline().decode().rstrip("\r\n")) != "":
        name, _, value = line.partition(": ")
        fields[name.lower()] = value
    return fields


def _records(stream) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of each record of a decompressed archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("no record where one should start")
        fields = _fields(stream)
        block = stream.read(int(fields["content-length"]))
        if fields["warc-block-digest"] != f"sha1:{sha1_digest(block)}":
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        stream.readline(), stream.readline()
        yield fields, block


def _page_row(fields: dict, block: bytes, payloads: bool) -> dict:
    """The page that a response or revisit stands for."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)^content-length: (\d+)", http, re.M)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    refers_to = fields.get("warc-refers-to")
    if not refers_to and (len(payload) != length or sha1_digest(payload) != digest):
        raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    row = {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": _page_of(refers_to) if refers_to else None,
    }
    return row | ({"payload": None if refers_to else payload} if payloads else {})


def _read_files(folder: str, payloads: bool, schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as file, gzip.open(file) as stream:
                for fields, block in _records(stream):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    rows.append(_page_row(fields, block, payloads))
                    held += 1000 + len(block) * payloads
                    if held > SHARD_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The pages in the archives that ``write_archives`` wrote to ``folder``, a row each.

    Returns ``page_id``, ``url`` (escaped), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` (``response`` or
    ``revisit``), ``refers_to`` (the page that holds a revisit's payload) and,
    unless ``payloads`` is false, ``payload``, null for revisits.  Blocks and
    payloads are checked against their digests; a damaged one is an error.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = RECORDS + (", payload binary" if payloads else "")
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])
    # One file is one task's work.
    return files.repartition(max(1, files.count())).mapInArrow(_read_files(folder, payloads, schema), columns)

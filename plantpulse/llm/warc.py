"""WARC archives: writing them, normalising whole-file gzip streams, and reading records back by offset.

Archives often arrive as one gzip stream over the whole file, in which no record
can be reached without inflating all before it. The normaliser inflates such a
stream once, in chunks, writes every record as a gzip member of its own, and
leaves an index of member offsets beside the archive. Any gzip reader still reads
the file from end to end, and one record costs one seek.

Files are opened by URI, so archives can lie in any store that pyarrow knows.
A task writes under a name of its own; what counts is the list of archives that
the successful tasks return, so repeated or lost tasks leave no wrong records.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import read, shared_folder, stored

CHUNK = 1 << 20
#: Shorter payloads are always stored whole; a reference would save nothing.
MIN_SHARED_BYTES = 100
#: Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 256 << 20
GZIP = 16 + zlib.MAX_WBITS
LEVEL = 5
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _open(uri: str, mode: str) -> BinaryIO:
    store, path = fs.FileSystem.from_uri(uri)
    if mode == "wb":
        store.create_dir(path.rpartition("/")[0], recursive=True)
        return store.open_output_stream(path, compression=None)
    return store.open_input_file(path)


def record_bytes(row) -> bytes:
    """One WARC record. A revisit names the record that holds its payload and has none itself."""
    revisit = row.record_type == "revisit"
    block = b"" if revisit else HTTP + row.payload
    header = {
        "WARC-Type": row.record_type, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": "" if row.url is None else " ".join(str(row.url).split()), "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "Payload-Length": row.payload_bytes, "Page-ID": row.page_id or "",
        **({"Refers-To-Page": row.refers_to, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a record and its payload, checked against the digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    if fields["WARC-Type"] == "response" and f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"Payload of {fields['WARC-Record-ID']} does not match its digest")
    return fields, payload


def _inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, in chunks."""
    inflater = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield inflater.decompress(data)
            data = inflater.unused_data
            if data:
                inflater = zlib.decompressobj(GZIP)


def _records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The records of a WARC stream, each whole; holds one record and a chunk at a time."""
    held, need = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = next(int(x.split(b":")[1]) for x in held[:end].split(b"\r\n") if x.lower().startswith(b"content-length"))
                need = end + 4 + length + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("The archive ends within a record")


def normalise(source: str, target: str) -> int:
    """Rewrites an archive with one gzip member per record and writes ``target``.index beside it; returns the record count."""
    offset, count = 0, 0
    with _open(source, "rb") as stream, _open(target, "wb") as archive, _open(f"{target}.index", "wb") as index:
        for record in _records(_inflated(stream)):
            packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
            member = packer.compress(record) + packer.flush()
            archive.write(member)
            index.write(json.dumps({"offset": offset, "length": len(member)}).encode() + b"\n")
            offset += len(member)
            count += 1
    return count


def read_indexed(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a normalised archive, each fetched by its offset."""
    with _open(f"{archive}.index", "rb") as index, _open(archive, "rb") as stream:
        for entry in map(json.loads, index.read().splitlines()):
            stream.seek(entry["offset"])
            yield parse_record(zlib.decompress(stream.read(entry["length"]), GZIP))


def page_records(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id, url, html``) as records to write.

    Of equal payloads of at least ``MIN_SHARED_BYTES`` the one with the smallest
    page id is the response and the others revisit it. Rows that repeat that
    smallest id are responses too, and so are all where no row has an id. Null
    pages have an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = rows.filter(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", "payload_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.when(revisit, F.col("first_page")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes ``records`` as archives with one gzip stream each; returns their URIs as ``archive``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = packer = None
        size, done = 0, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if stream is None:
                    done.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    stream, packer, size = _open(done[-1], "wb"), zlib.compressobj(1, zlib.DEFLATED, GZIP), 0
                data = record_bytes(row)
                stream.write(packer.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    stream.write(packer.flush())
                    stream.close()
                    stream = None
        if stream is not None:
            stream.write(packer.flush())
            stream.close()
        yield pd.DataFrame({"archive": done}, dtype="string")

    # As text, ids beside nulls keep all their digits.
    texts = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    return records.withColumns(texts).mapInPandas(write, "archive string")


def _one_task_each(archives: DataFrame) -> DataFrame:
    """An explicit number of partitions, which adaptive execution leaves alone however short the list of names is."""
    return archives.repartition(max(1, archives.count()), "archive")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalises every archive named in ``archive`` into ``folder``; returns the new URIs as ``archive`` and ``records``."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            targets = [f"{folder}/{uuid.uuid4().hex}.warc.gz" for _ in batch.archive]
            yield pd.DataFrame({"archive": targets, "records": [normalise(s, t) for s, t in zip(batch.archive, targets)]})

    return _one_task_each(archives).mapInPandas(rewrite, "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives: page, type, payload digest and length, and the page that a revisit refers to."""
    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch.archive:
                rows = [(
                    f["Page-ID"] or None, int(f["Payload-Length"]), f["WARC-Payload-Digest"].removeprefix("sha256:"),
                    f["WARC-Type"], f.get("Refers-To-Page")) for f, _ in read_indexed(archive)]
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    numbers = {c: F.col(c).cast("long") for c in ("page_id", "refers_to")}
    return _one_task_each(archives).mapInPandas(load, schema).withColumns(numbers)


def page_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stores all pages in normalised archives and reads every record back."""
    target = shared_folder(spark)
    streams = stored(write_archives(page_records(read(spark, folder, "pages")), f"{target}/streams"))
    archives = stored(normalise_archives(streams, f"{target}/archives"))
    return read_archives(archives)

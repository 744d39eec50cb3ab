"""Web archives: write pages as WARC, make archives seekable, and read records by offset.

Crawlers often compress a whole archive as one gzip stream, which can only be read from its
start. The normalizer inflates such a stream once and writes every record again as a gzip
member of its own, with an index of their offsets beside the archive.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.shared_files import new_file, new_folder, read_file, write_file
from skillpulse.llm.storage import BROADCAST_KEYS, stored

#: An archive is closed once it holds this many bytes of records.
ARCHIVE_BYTES = 32 << 20
#: Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100
_CHUNK = 1 << 20
_GZIP = 31
_DATE = "2025-01-01T00:00:00Z"
_RECORD = "urn:x-page:"


def _record(row: dict) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    revisit = row["original"] is not None
    block = head if revisit else head + row["html"].encode()
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or f"{_RECORD}{row['page_id']}")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_RECORD}{row['page_id']}>", "WARC-Date": _DATE,
              "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha256:{row['digest']}"}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{_RECORD}{row['original']}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def inflated(file) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whether it has one member or many."""
    stream = zlib.decompressobj(_GZIP)
    while piece := file.read(_CHUNK):
        while piece:
            yield stream.decompress(piece)
            piece = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(_GZIP)


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Each whole record of an archive's content, holding no more than one record and one piece."""
    held = bytearray()
    need = None
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(_fields(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held.strip():
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write (page_id, url, html) as archives of one gzip stream each; returns their addresses.

    Of pages with an equal payload of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    smallest id is stored in full and the others refer to it. A null html is an empty payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.select("*", F.octet_length("html").alias("bytes"), F.sha2("html", 256).alias("digest"))
    groups = pages.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1").select("digest", "original"), "repeated-payloads")
    # A short list is copied to the tasks, so that pages need no shuffle; a long one is joined.
    few = repeated.limit(BROADCAST_KEYS // 10 + 1).count() <= BROADCAST_KEYS // 10
    pages = pages.join(F.broadcast(repeated) if few else repeated, "digest", "left")
    pages = pages.withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches):
        out = None
        for batch in batches:
            for row in (row for at in range(0, len(batch), 64) for row in batch.slice(at, 64).to_pylist()):
                if out is None:
                    address, size, packer = new_file(folder, ".warc.gz"), 0, zlib.compressobj(1, wbits=_GZIP)
                    out = write_file(address)
                record = _record(row)
                out.write(packer.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
                    yield pa.record_batch([[address]], names=["archive"])
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.record_batch([[address]], names=["archive"])

    return stored(pages.mapInArrow(write, "archive string"), "archive-list")


def _one_each(addresses: DataFrame) -> DataFrame:
    """The addresses dealt out so that tasks get about one file each."""
    return addresses.repartition(max(1, addresses.count()))


def normalize_archives(archives: DataFrame) -> DataFrame:
    """Rewrite archives with one gzip member per record; returns (archive, sidecar) addresses.

    A sidecar has one JSON line per record: its offset and length in the archive, its id and type.
    """
    folder = new_folder(archives.sparkSession, "seekable-archives")

    def rewrite(batches):
        for batch in batches:
            for source in batch.column(0).to_pylist():
                address = new_file(folder, ".warc.gz")
                with read_file(source) as file, write_file(address) as out, write_file(f"{address}.index") as index:
                    offset = 0
                    for record in records(inflated(file)):
                        packer = zlib.compressobj(1, wbits=_GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        fields = _fields(record[:record.index(b"\r\n\r\n")])
                        entry = {"offset": offset, "length": len(member), "id": fields["warc-record-id"], "type": fields["warc-type"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                yield pa.record_batch([[address], [f"{address}.index"]], names=["archive", "sidecar"])

    return stored(_one_each(archives).mapInArrow(rewrite, "archive string, sidecar string"), "seekable-archive-list")


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(_RECORD)
    return int(number) if re.fullmatch("-?[0-9]+", number) else None


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalized archives, found by its offset: ids, type, payload size and digest.

    The digest of a stored payload is computed anew and must equal the one in its header. A
    revisit gives the size and digest of the payload that it refers to.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches):
        for batch in batches:
            for archive, sidecar in zip(*(c.to_pylist() for c in batch.columns)):
                with read_file(sidecar) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                rows = []
                with read_file(archive) as file:
                    for entry in entries:
                        file.seek(entry["offset"])
                        head, _, rest = zlib.decompress(file.read(entry["length"]), _GZIP).partition(b"\r\n\r\n")
                        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                        fields, size = _fields(head), int(_fields(http)["content-length"])
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        if entry["type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                            raise ValueError(f"{archive}: the payload of {entry['id']} is damaged")
                        rows.append((_page_id(entry["id"]), size, digest, entry["type"], _page_id(fields.get("warc-refers-to"))))
                if not rows:
                    continue
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    return _one_each(archives).mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")

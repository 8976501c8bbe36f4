"""Web archives: writing pages as WARC records, giving each record its own gzip member, and reading them by index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.storage import stored
from millstream.session import job_folder

COPIED_BYTES = 1 << 20
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """A response, or, with ``refers_to``, a revisit record that leaves out the payload but keeps its length and digest."""
    name = lambda i: f"<{PAGE}{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {written}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: "%%%02X" % ord(m[0]), url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_fields(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header of the next record, as it is and by lower-case field name; empty at the end of the archive."""
    lines = []
    while (line := stream.readline()) and (line.strip() or not lines):
        if line.strip():
            lines.append(line)
    pairs = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return b"".join(lines) + b"\r\n" if lines else b"", {k.strip().lower(): v.strip() for k, _, v in pairs}


def split_members(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str, str]]:
    """Copy an archive so that each record is a gzip member; yields its offset, length, type and id.

    ``source`` may be one gzip stream over the whole file or several. It is
    inflated once, in pieces of bounded size, whatever a record's length.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            header, fields = read_fields(stream)
            if not header:
                return
            member, left = zlib.compressobj(6, zlib.DEFLATED, 31), int(fields["content-length"])
            length = target.write(member.compress(header))
            while left:
                piece = stream.read(min(left, COPIED_BYTES))
                if not piece:
                    raise EOFError(f"the archive ends within record {fields.get('warc-record-id')}")
                left -= len(piece)
                length += target.write(member.compress(piece))
            length += target.write(member.compress(b"\r\n\r\n") + member.flush())
            yield offset, length, fields.get("warc-type", ""), fields.get("warc-record-id", "")
            offset += length


def read_member(data: bytes) -> tuple:
    """A record of one gzip member, in the order of ``RECORD``."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, refers_to = fields["warc-type"], fields.get("warc-refers-to")
    if kind == "revisit":
        digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    else:
        digest, length = payload_digest(payload), len(payload)
    record_id, refers_to = fields["warc-record-id"].strip("<>"), refers_to and refers_to.strip("<>")
    return record_id, fields.get("warc-target-uri"), kind, refers_to, digest, length, payload


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload and refers_to: the largest page_id of the pages with an equal payload, on all others.

    A null html is an empty payload. Payloads of fewer than ``least_bytes`` and
    pages without an id refer to none. Repeated rows stay, each as the others.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    whole = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    small = whole.where(F.octet_length("payload") >= least_bytes).select("page_id", "content")
    kept = small.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    kept = kept.where("least < refers_to")
    revisits = small.join(kept, "content").where("page_id < refers_to").select("page_id", "content", "refers_to").distinct()
    return whole.join(revisits, ["page_id", "content"], "left").select("page_id", "url", "payload", "refers_to")


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, refers_to) as one gzip stream per partition; returns their paths.

    ``folder`` must be a place that all executors reach. A file gets its name
    only from the attempt that wrote it, so files of failed attempts are never
    listed. Partitions without rows write none.
    """
    folder = folder or job_folder(pages.sparkSession, "archives")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, stream = TaskContext.get(), None
        system, root = _at(folder)
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                if stream is None:
                    system.create_dir(root)
                    target = system.open_output_stream(f"{root}/{name}", compression=None)
                    stream = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=6, mtime=0)
                stream.write(page_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), written))
        if stream is not None:
            stream.close()
            target.close()
            yield pa.record_batch([[f"{folder}/{name}"]], names=["path"])

    return stored(pages.mapInArrow(write, "path string"), "archives")


def _one_each(archives: DataFrame) -> DataFrame:
    return archives.repartitionByRange(max(1, archives.count()), "path")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite gzipped WARC files (path) with a member per record, each beside a sidecar index; returns (path, index).

    New files lie next to the old ones, which stay. An index has a line for
    each record: offset, length, type and id.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = _at(path)
                new = f".{TaskContext.get().taskAttemptId()}.members.warc.gz"
                with (
                    system.open_input_stream(place, compression=None) as source,
                    system.open_output_stream(place + new, compression=None) as target,
                    system.open_output_stream(f"{place}{new}.index", compression=None) as index,
                ):
                    for entry in split_members(source, target):
                        index.write(("\t".join(map(str, entry)) + "\n").encode())
                yield pa.record_batch([[path + new], [f"{path}{new}.index"]], names=["path", "index"])

    return stored(_one_each(archives).mapInArrow(normalise, "path string, index string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of indexed archives (path, index): one seek and one gzip member each.

    Digest and length of a response are those of the payload read; a revisit
    has no payload and gives those in its header.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORD.split(", "))])

    def rows(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*records), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch["path"].to_pylist(), batch["index"].to_pylist()):
                (system, place), (_, listed) = _at(path), _at(index)
                records, size = [], 0
                with system.open_input_file(place) as archive, system.open_input_stream(listed, compression=None) as entries:
                    for line in entries.read().splitlines():
                        offset, length = map(int, line.split(b"\t")[:2])
                        archive.seek(offset)
                        records.append(read_member(archive.read(length)))
                        size += records[-1][5]
                        if size > 16 * COPIED_BYTES:
                            yield rows(records)
                            records, size = [], 0
                if records:
                    yield rows(records)

    return _one_each(archives).mapInArrow(read, RECORD)

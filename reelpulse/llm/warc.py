"""Web archives (WARC): written by tasks, and read in splits.

Every record is a gzip member of its own. A reading task scans its byte range
for the first bytes of a member, believes a candidate only when it decodes to a
WARC header, and owns the records that start inside its range, wherever they
end. One huge archive is therefore read by many tasks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER = b"\x1f\x8b\x08"
BLOCK = 1 << 16
MOST_TASKS = 20_000
ID = "urn:page:"
RECORDS = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _member(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{ID}{row['record_id'] or ''}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}",
    ]
    if row["url"]:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{ID}{row['refers_to']}>")
    packer = zlib.compressobj(5, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(df: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id``, ``url``, ``refers_to`` (strings) and ``payload`` (binary) as archives below ``folder``.

    A row with ``refers_to`` becomes a revisit record without its payload,
    any other a response. Each task writes a file under a new name, so what a
    failed task leaves behind is never read. Returns ``path`` and ``bytes`` of
    the archives, which are complete when this function returns.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name, date = f"{uuid.uuid4().hex}.warc.gz", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(_member(batch.slice(i, 1).to_pylist()[0], date))
            size = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["path", "bytes"])

    return df.select("record_id", "url", "refers_to", "payload").mapInArrow(write, "path string, bytes long").checkpoint()


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded members that start in a byte range and begin like a WARC record."""
    held, at = b"", start  # bytes of the file from ``at`` on

    def more() -> bool:
        nonlocal held
        file.seek(at + len(held))
        block = file.read(BLOCK)
        held += block
        return bool(block)

    while at < end:
        found = held.find(MEMBER)
        if found < 0:
            keep = len(held) - min(len(held), len(MEMBER) - 1)
            held, at = held[keep:], at + keep
            if not more():
                return
            continue
        held, at = held[found:], at + found
        if at >= end:
            return
        # Blocks after the first are read again if this turns out not to be a record, so none is held for long.
        unpack, parts, head, block, read = zlib.decompressobj(31), [], b"", held, at + len(held)
        try:
            while block and head == b"WARC/"[: len(head)]:
                parts.append(unpack.decompress(block))
                head = (head + parts[-1][:5])[:5]
                if unpack.eof:
                    break
                file.seek(read)
                block = file.read(BLOCK)
                read += len(block)
        except zlib.error:
            pass
        if unpack.eof and head == b"WARC/":
            yield b"".join(parts)
            held, at = unpack.unused_data, read - len(unpack.unused_data)
        else:
            held, at = held[1:], at + 1


def _record(member: bytes) -> tuple:
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    name = lambda key: fields[key][len(ID) + 1 : -1] or None if key in fields else None
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return name("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), name("WARC-Refers-To"), digest, size, None if revisit else payload


def read_warc(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Records of archives (``path``, ``bytes``) that :func:`write_warc` wrote.

    Length and digest of a response are those of its payload as read; a revisit
    has those that its headers give. Archives are cut into ranges of
    ``split_bytes`` that are dealt over the cluster, one to a task unless there
    are more than ``MOST_TASKS``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for split in batch.to_pylist():
                files, path = fs.FileSystem.from_uri(split["path"])
                with files.open_input_file(path) as file:
                    held, size = [], 0
                    for member in _members(file, split["start"], split["start"] + split_bytes):
                        held.append(_record(member))
                        size += len(member)
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    splits = archives.select("path", start.alias("start"))
    return splits.repartition(min(splits.count(), MOST_TASKS) or 1).mapInArrow(read, RECORDS)


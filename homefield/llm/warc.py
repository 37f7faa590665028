"""WARC archives: a writer for page tables and a reader that salvages damaged files.

``write_archives`` stores one record per page, each a gzip member of its own.
A page whose payload repeats that of another page becomes a revisit record.
``read_archives`` checks every record. After a failed check it searches for
the next valid gzip member or version line, goes on there, and reports the
skipped bytes as a row of their own, so nothing is lost silently. Within a gzip
member it searches the decompressed content, also that of a broken member as
far as it can be decompressed.

Defined cases: a null payload is empty, a null url is left out, a null id
stays null; repeated rows give a record each; an empty file gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
#: Payloads of fewer bytes are always stored.
REVISIT_BYTES = 1000
#: An archive is closed when it holds this many bytes.
ARCHIVE_BYTES = 8_000_000
_ID = "urn:page:"
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_GZIP = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()

RECORD_SCHEMA = ("path string, offset bigint, length bigint, record_type string, record_id string, target_uri string, "
                 "refers_to string, payload binary, payload_bytes bigint, payload_digest string, problem string")


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One record: WARC header, HTTP header and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response")]
    if page_id is not None:
        head.append(("WARC-Record-ID", f"<{_ID}{page_id}>"))
    if url:
        head.append(("WARC-Target-URI", " ".join(url.split())))
    head += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if revisit:
        head += [("WARC-Refers-To", f"<{_ID}{refers_to}>"), ("WARC-Profile", _PROFILE)]
    return VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    member = zlib.compressobj(4, zlib.DEFLATED, 31)
    return member.compress(data) + member.flush()


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id, url, html`` as WARC archives below ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one
    with the largest id keeps the payload and the others refer to it.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("n"))
    repeated = rows.where(F.col("n") >= REVISIT_BYTES).groupBy(F.col("digest").alias("of")).agg(
        F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = rows.join(repeated, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, held = [], 0
        archive = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])
        for batch in batches:
            for i in range(batch.num_rows):
                row = [batch.column(name)[i].as_py() for name in ("page_id", "url", "payload", "digest", "refers_to")]
                members.append(_gzip(_record(*row)))
                held += len(members[-1])
                if held >= ARCHIVE_BYTES:
                    yield archive()
                    members, held = [], 0
        if members:
            yield archive()

    # The text writer stores the bytes of its one column as they are. It ends each line, here each file, with
    # a separator that can't be empty; an empty gzip member is one that readers of archives pass over.
    marked.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string")).write.options(
        lineSep=_EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=1).text(path)


class _Damaged(ValueError):
    """A record that fails a check."""


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and where it ends."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/", at) or head_end < 0:
        raise _Damaged("no version line")
    if _VERSION_LINE.search(data, at + 1, head_end):  # the next record's: this one's header is cut off
        raise _Damaged("header without end")
    fields = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit():
        raise _Damaged("no content length")
    start = head_end + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise _Damaged("wrong content length")
    block, kind = data[start:end], fields.get("warc-type")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        for line in http.split(b"\r\n") if kind == "revisit" else ():  # whose payload is stored elsewhere
            if line.lower().startswith(b"content-length:") and line.partition(b":")[2].strip().isdigit():
                size = int(line.partition(b":")[2])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if digest and len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    actual = hashlib.sha1(payload).hexdigest()
    if kind != "revisit" and digest and len(digest) == 40 and digest.lower() != actual:
        raise _Damaged("wrong payload digest")
    name = lambda key: fields[key].strip("<>") if key in fields else None
    return {"record_type": kind, "record_id": name("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload": None if kind == "revisit" else payload, "payload_bytes": size,
            "payload_digest": digest.lower() or actual}, end + 4


def _member(data: memoryview, at: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``at``, where it ends, and what is wrong with it.

    Of a broken member this is what can be decompressed, and where that stops.
    """
    stream, out, pos = zlib.decompressobj(31), [], at
    try:
        while not stream.eof and pos < len(data):
            out.append(stream.decompress(data[pos:pos + 65_536]))
            pos += 65_536
    except zlib.error:
        stream = zlib.decompressobj(31)
        out = [stream.decompress(data[at:pos])]
        try:
            while pos < len(data):  # byte by byte, as a failed call returns nothing
                out.append(stream.decompress(data[pos:pos + 1]))
                pos += 1
        except zlib.error:
            pass
        return b"".join(out), pos, "broken gzip member"
    end = min(pos, len(data)) - len(stream.unused_data)
    return b"".join(out), end, "" if stream.eof else "gzip member without end"


def _contained(content: bytes) -> tuple[list[dict], int, str]:
    """Records in a member's content with the gaps before them, where the last record ends, and what is wrong after it."""
    found, at, end, why = [], 0, 0, ""
    while at < len(content):
        try:
            record, at = _parse(content, at)
        except _Damaged as problem:
            why = why or str(problem)
            line = content.find(b"WARC/1.", at + 1)
            at = line if line >= 0 else len(content)
            continue
        if why:
            found.append({"record_type": "gap", "problem": why})
        found.append(record)
        end, why = at, ""
    return found, end, why


def _compressed_end(data: memoryview, at: int, stop: int, size: int) -> int:
    """Where the first ``size`` bytes of the content of the member at ``at`` end in ``data``, before ``stop``."""
    stream = zlib.decompressobj(31)
    stream.decompress(data[at:stop], size)
    return stop - len(stream.unconsumed_tail)


def _next_start(data: bytes, at: int) -> int:
    """The next place from ``at`` on that looks like a gzip member or a version line."""
    member = data.find(_GZIP, at)
    line = data.find(b"WARC/1.", at)  # after a cut-off record it need not start a line
    return min((x for x in (member, line) if x >= 0), default=len(data))


def salvage(data: bytes) -> Iterator[dict]:
    """Every record of an archive that passes its checks, and a row for each gap between them.

    Records and gaps within a gzip member have the member's byte range. Records
    of a broken member name its problem, as its checksum can't vouch for them.
    """
    view, at, gap, why = memoryview(data), 0, None, ""
    while at < len(data):
        broken = damage = ""
        if data.startswith(_GZIP, at):
            content, end, broken = _member(view, at)
            found, size, damage = _contained(content)
            if broken and found:
                end = _compressed_end(view, at, end, size)
        else:
            try:
                record, end = _parse(data, at)
                found = [record]
            except _Damaged as problem:
                found, damage = [], str(problem)
        if not found and (broken or damage):
            if gap is None:
                gap, why = at, broken or damage
            at = _next_start(data, at + 1)
            continue
        if gap is not None and gap < at:
            yield {"record_type": "gap", "offset": gap, "length": at - gap, "problem": why}
        gap = None
        place = {"offset": at, "length": end - at}
        yield from (place | {"problem": broken or None} | record for record in found)
        at = end
        if broken:  # what follows the last record may be the next member, which the broken one ran into
            gap, why = end, broken
            at = _next_start(data, end)
        elif damage:
            yield place | {"record_type": "gap", "problem": damage}
    if gap is not None and gap < len(data):
        yield {"record_type": "gap", "offset": gap, "length": len(data) - gap, "problem": why}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``, gzipped or plain, and the gaps of damaged ones.

    A gap has the record type ``gap``, its byte range and the check that failed.
    """
    names = [field.split(" ")[0] for field in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for i in range(batch.num_rows):
                where, rows, held = batch.column("path")[i].as_py(), [], 0
                for record in salvage(batch.column("content")[i].as_py()):
                    rows.append({"path": where} | record)
                    held += len(record.get("payload") or b"")
                    if held > ARCHIVE_BYTES:
                        yield _table(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _table(rows, names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def _table(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names)


def page_records(records: DataFrame) -> DataFrame:
    """Salvaged records by page id: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    number = lambda name: F.substring(F.col(name), len(_ID) + 1, 20).cast("long")
    return records.where("record_type != 'gap'").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))

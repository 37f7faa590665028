"""WARC archives: a round trip, and recovery from bytes that the test damages on purpose."""

import hashlib
import zlib
from pathlib import Path

import pytest
from rows import prose

from homefield.llm import warc

LONG = prose(1, 400)


def test_round_trip_with_revisits(spark, tmp_path):
    pages = [(1, "http://a.example/", LONG), (2, None, LONG), (7, "http://b.example/\r\nx", LONG), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
             (None, "u", "no id"), (6, "u", "WARC/1.1\r\n\r\n" * 200)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    found = {r.page_id: r for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        keeper = 7 if html == LONG and page_id != 7 else None
        assert tuple(found[page_id])[1:] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if keeper else "response", keeper)


def records(n, packed):
    out = []
    for i in range(n):
        payload = f"page {i} ".encode() * 50
        record = warc._record(i, f"http://a.example/{i}", payload, hashlib.sha1(payload).hexdigest(), None)
        out.append(warc._gzip(record) if packed else record)
    return out


def test_salvage_skips_damage_and_reports_it(spark, tmp_path):
    for packed in (True, False):
        parts = records(6, packed)
        damaged = bytearray(parts[2])
        damaged[len(damaged) // 2] ^= 0xFF  # one wrong byte, as a bad disk leaves it
        data = b"junk" + b"".join(parts[:2]) + bytes(damaged) + parts[3] + parts[4][:40] + parts[5]
        found = list(warc.salvage(data))
        assert [r["record_id"] for r in found if r["record_type"] != "gap"] == [f"urn:page:{i}" for i in (0, 1, 3, 5)]
        gaps = [(r["offset"], r["length"]) for r in found if r["record_type"] == "gap"]
        at = 4 + len(parts[0]) + len(parts[1])
        assert gaps == [(0, 4), (at, len(damaged)), (at + len(damaged) + len(parts[3]), 40)]
        Path(tmp_path, f"{packed}.warc").write_bytes(data)
    Path(tmp_path, "empty.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert sum(r.record_type == "gap" for r in rows) == 6 and sum(r.record_type == "response" for r in rows) == 8


def test_salvage_within_members_of_several_records():
    """The damage is made by the test."""
    ids = lambda rows: [int(r["record_id"].split(":")[-1]) for r in rows if r["record_type"] != "gap"]
    parts = records(40, False)
    wrong = parts[:2] + [parts[2].replace(b"page 2 page", b"page 2 pagf")] + parts[3:]
    found = list(warc.salvage(warc._gzip(b"".join(wrong)) + warc._gzip(parts[0])))
    assert ids(found) == [0, 1, *range(3, 40), 0]
    assert [r["problem"] for r in found if r["record_type"] == "gap"] == ["wrong payload digest"]
    last = list(warc.salvage(warc._gzip(b"".join(parts[:3]) + wrong[2])))
    assert ids(last) == [0, 1, 2] and last[-1]["record_type"] == "gap"

    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    stored = stored.compress(b"".join(parts)) + stored.flush()
    for whole in (warc._gzip(b"".join(parts)), stored):
        cut = list(warc.salvage(whole[:len(whole) // 2] + warc._gzip(parts[39])))
        assert len(ids(cut)) > 10 and ids(cut) == [*range(len(ids(cut)) - 1), 39]
        assert all(r["problem"] for r in cut[:-1]) and cut[-1]["problem"] is None
        no_checksum = whole[:-8] + bytes(8)
        assert ids(warc.salvage(no_checksum)) == list(range(40))


@pytest.mark.parametrize("kind, size", [("response", 50), ("revisit", 9)])
def test_payload_size_of_foreign_archives(kind, size):
    """A record whose HTTP header, made up for the test, states another length than the stored payload has."""
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n" + b"x" * 50
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    assert [r["payload_bytes"] for r in warc.salvage(head + block + b"\r\n\r\n")] == [size]

"""Web archives: exact round trips, standard framing, and damaged files."""

import gzip
import hashlib
import io
from base64 import b32encode

from farebox.llm.web_archives import archived_pages, page_record, read_archives, records_of, write_archives

LONG = "<p>Ärger &amp; more</p>\r\n\r\n" * 60_000


def _pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, archive string")


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a/1", "same"), (7, "http://a/7", "same"), (3, None, "same"), (None, "http://a/n", "same"),
            (4, "http://a/x y\r\nWARC-Type: z", "own"), (5, "", None), (6, "http://a/6", ""), (8, "http://a/8", LONG),
            (9, "http://a/9", "twice"), (9, "http://a/9", "twice"), (-2, "http://ä/", "\r\n\r\n"), (None, None, "alone")]
    archives = write_archives(_pages(spark, rows), f"file:{tmp_path}/a", archive_bytes=300)
    assert archives.selectExpr("sum(records)").first()[0] == len(rows)
    found = [r for r in read_archives(archives).collect() if r.record_type != "warcinfo"]
    assert not [r for r in found if r.damage]
    newest = {"same": 7, "": 6, "twice": 9}
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        revisit = (html or "") in newest and newest[html or ""] != page_id
        expected.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if revisit else "response",
                         f"urn:page:{newest[html or '']}" if revisit else None, len(payload),
                         b32encode(hashlib.sha1(payload).digest()).decode(), None if revisit else payload))
    assert sorted(map(str, expected)) == sorted(
        str((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) or r.payload))
        for r in found)
    uris = {r.record_id: r.target_uri for r in found}
    assert uris["urn:page:4"] == "http://a/x%20y%0D%0AWARC-Type:%20z" and uris["urn:page:3"] is None
    assert write_archives(_pages(spark, []), f"{tmp_path}/none").count() == 0


def test_small_payloads_are_never_revisits(spark, tmp_path):
    archives = write_archives(_pages(spark, [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")]), str(tmp_path), min_bytes=3)
    found = read_archives(archives, payloads=False)
    assert found.where("record_type = 'revisit'").select("record_id", "refers_to").collect() == [("urn:page:3", "urn:page:4")]


def test_damage_is_reported_and_skipped():
    records = [page_record(i, f"http://a/{i}", f"page {i} ".encode() * 50, None, "2024-01-01T00:00:00Z") for i in range(5)]
    plain = gzip.decompress(records[1])
    assert plain.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and plain.endswith(b"page 1 \r\n\r\n")
    changed = gzip.compress(plain.replace(b"page 1 page", b"page 2 page", 1))
    shorter = gzip.compress(plain[:-30])
    torn = records[2][:40] + b"\0" * 20 + records[2][60:]
    file = io.BytesIO(records[0] + changed + shorter + torn + records[3] + records[4][:-60])
    found = list(records_of(file))
    assert [r.get("damage") for r in found[:3]] == [None, "block digest differs", "length differs"]
    assert found[3]["damage"] and found[4]["record_id"] == "urn:page:3" and not found[4].get("damage")
    assert found[5:] == [{"damage": "the file ends within a record"}]
    assert found[0]["payload"] == b"page 0 " * 50


def test_pages_of_a_table(spark, tmp_path):
    rows = [(i, f"http://a/{i}", f"text {i % 7}") for i in range(40)]
    _pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archived_pages(spark, str(tmp_path)).collect()}
    newest = {i % 7: i for i in range(40)}
    assert found == {i: ("response", None, 6) if newest[i % 7] == i else ("revisit", newest[i % 7], 6) for i in range(40)}

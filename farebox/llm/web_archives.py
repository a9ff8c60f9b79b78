"""Web archives (WARC files): pages written as compressed records, and records read back."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import saved, with_group_value
from farebox.session import work_dir

#: Compressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes read from an archive, and decompressed, at once.
READ_BYTES = 1 << 18
#: Longest record or HTTP header that is taken for one.
HEADER_BYTES = 1 << 20

_END = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"

ARCHIVES = "archive string, records bigint, bytes bigint"
RECORDS = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes bigint, payload_digest string, damage string")


def base32_sha1(data: bytes) -> str:
    """Digest as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, record_id: str, date: str, content_type: str, block: bytes, fields: dict[str, str | None]) -> bytes:
    """One record as a gzip member of its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             *[f"{name}: {value}" for name, value in fields.items() if value is not None],
             f"WARC-Block-Digest: sha1:{base32_sha1(block)}", f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + _END + block + _END) + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A page as a response record or, with the id of the ``response`` that holds the same payload, as a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    fields = {"WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}"}
    kind = "response"
    if response is not None:
        kind, payload = "revisit", b""
        fields["WARC-Refers-To"] = f"<urn:page:{response}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record(kind, f"urn:page:{'' if page_id is None else page_id}", date, "application/http; msgtype=response",
                   http + payload, fields)


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri) if uri.startswith("file:") else uri)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write each page (page_id, url, html) as a record; returns the archives with their records and bytes.

    Of pages with equal html of at least ``min_bytes`` bytes in UTF-8, the one with the largest
    page_id is a response and the others revisit it, without a payload; all others are responses.
    A null html is empty; a page without an id revisits an equal one that has an id; equal rows that
    share the largest id are responses each; characters that an address can't hold are
    percent-encoded; other columns are ignored; no pages give no archives.

    ``folder`` is shared by all tasks: a local path, or an address that Arrow can open, such as
    hdfs: or s3:.  A task writes under names of its own attempt, and only what the returned table
    lists counts, so nothing is there twice when a task has to run again.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = with_group_value(rows.withColumn("content", F.sha2("payload", 256)), "content", "page_id", F.max, "page_id", "newest")
    response = F.when((F.octet_length("payload") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _filesystem(folder)
        filesystem.create_dir(path)
        pages_left = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        page, number = next(pages_left, None), 0
        while page:
            name, number = f"pages-{TaskContext.get().taskAttemptId()}-{number}.warc.gz", number + 1
            written = records = 0
            with filesystem.open_output_stream(f"{path}/{name}", compression=None) as file:
                info = b"software: farebox\r\nformat: WARC File Format 1.1\r\n"
                file.write(_record("warcinfo", f"urn:archive:{name}", date, "application/warc-fields", info, {"WARC-Filename": name}))
                while page and written < archive_bytes:
                    record = page_record(*page, date)
                    file.write(record)
                    written, records, page = written + len(record), records + 1, next(pages_left, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records], "bytes": [written]})

    return saved(rows.select("page_id", "url", "payload", response).mapInArrow(write, ARCHIVES), "archives")


class Members:
    """The gzip members of a file one after another, decompressed piece by piece."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.waiting, self.member = file, b"", zlib.decompressobj(wbits=31)

    def next(self) -> bool:
        """Start the next member; false at the end of the file."""
        self.waiting = self.member.unused_data or self.waiting or self.file.read(READ_BYTES)
        self.member = zlib.decompressobj(wbits=31)
        return bool(self.waiting)

    def read(self) -> bytes:
        """Some more of this member; empty at its end."""
        while not self.member.eof:
            data = self.member.decompress(self.waiting, READ_BYTES)
            self.waiting = self.member.unconsumed_tail
            if data:
                return data
            if not self.member.eof and not self.waiting:
                self.waiting = self.file.read(READ_BYTES)
                if not self.waiting:
                    raise ValueError("the file ends within a record")
        return b""

    def skip(self) -> None:
        """After unreadable bytes, go to the next place that looks like a member's start."""
        self.member, rest = zlib.decompressobj(wbits=31), self.waiting[1:]
        while (found := rest.find(_GZIP_START)) < 0:
            more = self.file.read(READ_BYTES)
            if not more:
                self.waiting = b""
                return
            rest = rest[-2:] + more
        self.waiting = rest[found:]


def _header(members: Members, data: bytes, what: str) -> tuple[bytes, bytes]:
    """The bytes up to the first empty line, and those after it that are read already."""
    while _END not in data:
        more = members.read()
        if not more or len(data) > HEADER_BYTES:
            raise ValueError(f"no end of the {what} header")
        data += more
    head, _, rest = data.partition(_END)
    return head, rest


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_record(members: Members, keep_payload: bool) -> dict[str, Any]:
    """The record in the current member, checked against its length and digests."""
    head, data = _header(members, b"", "record")
    fields = _fields(head)
    uri = re.compile("^<(.*)>$")
    found = {"record_id": uri.sub(r"\1", fields.get("warc-record-id", "")), "record_type": fields.get("warc-type"),
             "target_uri": fields.get("warc-target-uri"), "refers_to": uri.sub(r"\1", fields.get("warc-refers-to", "")) or None}
    if not head.startswith(b"WARC/") or not fields.get("content-length", "").isdecimal():
        return found | {"damage": "no record header with a length"}
    length = int(fields["content-length"])
    http: dict[str, str] = {}
    block = hashlib.sha1()
    if fields.get("content-type", "").startswith("application/http"):
        http_head, data = _header(members, data, "HTTP")
        http = _fields(http_head)
        block.update(http_head + _END)
        length -= len(http_head + _END)
    payload, parts, size = hashlib.sha1(), [], 0
    while size < length and (data or (data := members.read())):
        part, data = data[:length - size], data[length - size:]
        block.update(part)
        payload.update(part)
        size += len(part)
        if keep_payload:
            parts.append(part)
    while more := members.read():
        data = (data + more)[:len(_END) + 1]
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = found["record_type"] == "revisit"
    found |= {"payload_digest": stated if revisit else base64.b32encode(payload.digest()).decode(),
              "payload_bytes": int(http["content-length"]) if revisit and http.get("content-length", "").isdecimal() else size}
    if keep_payload and not revisit:
        found["payload"] = b"".join(parts)
    if size != length or data != _END:
        found["damage"] = "length differs"
    elif fields.get("warc-block-digest", "").removeprefix("sha1:") not in ("", base64.b32encode(block.digest()).decode()):
        found["damage"] = "block digest differs"
    elif stated not in ("", found["payload_digest"]):
        found["damage"] = "payload digest differs"
    return found


def records_of(file: BinaryIO, keep_payload: bool = True) -> Iterator[dict[str, Any]]:
    """All records of an open archive; unreadable bytes give one record with ``damage`` alone."""
    members = Members(file)
    readable = True
    while members.next():
        try:
            yield read_record(members, keep_payload)
            readable = True
        except (zlib.error, ValueError) as error:
            if readable:
                yield {"damage": str(error)}
            readable = False
            members.skip()


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the files named in the column ``archive``, each file read once from front to back.

    Columns: ``archive``, ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``damage`` and, unless ``payloads`` is
    false, ``payload``.  A revisit has the size and digest of the payload that it refers to, and no
    payload.  ``damage`` is null where length and digests are as stated; after unreadable bytes,
    reading goes on at the next record.  Null names are skipped and repeated ones read again.

    A task holds one record's payload at most, or a piece of it without ``payloads``.
    """
    schema = RECORDS + (", payload binary" if payloads else "")
    names = [column.split()[0] for column in schema.split(", ")]
    types = [pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload" else pa.string() for name in names]

    def batch_of(rows: list[dict[str, Any]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row.get(n) for row in rows], t) for n, t in zip(names, types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (name for batch in batches for name in batch.column(0).to_pylist() if name is not None):
            filesystem, path = _filesystem(archive)
            rows, held = [], 0
            with filesystem.open_input_stream(path, compression=None) as file:
                for record in records_of(file, payloads):
                    rows.append({"archive": archive, **record})
                    held += len(record.get("payload", b"")) + 200
                    if held > READ_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back: size and digest of each payload, and whose it shares."""
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), work_dir(spark, "web-archives"))

    def page(uri: str) -> F.Column:
        return F.regexp_extract(uri, "^urn:page:([0-9-]+)$", 1).try_cast("bigint")

    return (read_archives(archives, payloads=False).where("record_type IS NULL OR record_type <> 'warcinfo'")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to"), "damage"))

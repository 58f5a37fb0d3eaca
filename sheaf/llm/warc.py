"""Web pages in WARC archives: one gzip member per record, written and read in sequence.

A page is an HTTP response record. Of pages with the same payload only the one with the
largest id is stored in full; the others are revisit records that name it and keep just
their HTTP header, as the WARC 1.1 standard has it for identical payloads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.files import create_file, open_file
from sheaf.session import broadcast_within, checkpoint_root, shared_dir

#: A task begins a new archive once the current one has this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
#: Compressed bytes read, and plain bytes held, at a time.
CHUNK = 1 << 18
#: Tables of repeated payloads up to this many rows are sent to every executor.
BROADCAST_DIGESTS = 1_000_000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "".join(map(chr, range(33, 127)))


class Record(NamedTuple):
    """A record as read: its header, the payload's own length, digest and, if kept, bytes."""

    header: dict[str, str]
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit if ``refers_to`` is given."""
    digest = payload_digest(payload)
    name = "" if page_id is None else page_id
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_CHARACTERS) if url else f"urn:page:{name}",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Member:
    """The plain bytes of one gzip member, decompressed as they are asked for."""

    def __init__(self, stream, data: bytes):
        self._stream, self._data, self._plain = stream, data, b""
        self._inflate = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        while not self._inflate.eof:
            self._data = self._data or self._stream.read(CHUNK)
            if not self._data:
                raise ValueError("the archive ends inside a record")
            plain = self._inflate.decompress(self._data, CHUNK)
            self._data = self._inflate.unconsumed_tail
            if plain:
                self._plain += plain
                return True
        return False

    def head(self) -> dict[str, str]:
        """The fields up to the next empty line; the line before them is left out."""
        while (end := self._plain.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a header has no end")
        lines = self._plain[:end].decode().split("\r\n")
        self._plain = self._plain[end + 4 :]
        fields = ((k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines[1:]))
        return {FIELDS.get(k.lower(), k): v for k, v in fields} | {"": lines[0]}

    def chunks(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in parts."""
        while size:
            if not self._plain and not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self._plain = self._plain[:size], self._plain[size:]
            size -= len(part)
            yield part

    def held(self) -> int:
        return len(self._plain)

    def finish(self) -> bytes:
        """Checks that only the closing empty lines are left; returns what follows the member."""
        while self._more():
            pass
        if self._plain != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        return self._inflate.unused_data


#: Header fields that are read, by their names in lower case: writers differ in that.
FIELDS = {name.lower(): name for name in (
    "WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Refers-To", "WARC-Block-Digest", "WARC-Payload-Digest", "Content-Length",
)}


def read_records(stream, keep_payload: bool = False) -> Iterator[Record]:
    """The responses and revisits of an archive in order; raises ValueError where a record is damaged.

    Records of other types, such as requests, are read past. Digests are verified where the header has them.
    """
    data = stream.read(CHUNK)
    while data:
        member = _Member(stream, data)
        header = member.head()
        if not header.pop("").startswith("WARC/1."):
            raise ValueError("a gzip member doesn't begin with a WARC record")
        left = int(header["Content-Length"])
        block, payload, size, kept = hashlib.sha1(), hashlib.sha1(), 0, []
        before, http = b"", None
        for part in member.chunks(left):
            block.update(part)
            if http is None:
                before += part
                if (end := before.find(b"\r\n\r\n")) < 0:
                    continue
                lines = before[:end].decode("latin-1").lower().split("\r\n")
                http = {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                part = before[end + 4 :]
            payload.update(part)
            size += len(part)
            if keep_payload:
                kept.append(part)
        kind = header["WARC-Type"]
        digests = {"WARC-Block-Digest": block} | ({"WARC-Payload-Digest": payload} if kind == "response" else {})
        if kind == "revisit":
            size = int((http or {}).get("content-length", 0))
        own = base64.b32encode(payload.digest()).decode() if kind == "response" else ""
        named = header.get("WARC-Payload-Digest", f"sha1:{own}").removeprefix("sha1:")
        for field, found in digests.items():
            expected = header.get(field, "")
            if expected.startswith("sha1:") and base64.b32encode(found.digest()).decode() != expected[5:]:
                raise ValueError(f"{header['WARC-Record-ID']} doesn't have the digest in its header")
        whole = b"".join(kept) if keep_payload and header["WARC-Type"] == "response" else None
        if kind in ("response", "revisit"):
            yield Record(header, size, named, whole)
        data = member.finish() or stream.read(CHUNK)


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns the finished archives as (``archive``, ``records``). ``folder`` must be shared
    by the cluster; without it, a new one in the checkpoint folder is used. A null html is
    an empty payload. Rows that repeat the largest id of their payload are all stored in
    full; a row without an id refers to one with an id where there is one.
    """
    spark = pages.sparkSession
    folder = folder or shared_dir(spark, "warc")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    repeated = rows.groupBy(F.sha1("payload").alias("_digest")).agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeated = broadcast_within(repeated.where("n > 1 and original is not null").select("_digest", "original"), BROADCAST_DIGESTS)
    typed = rows.join(repeated, F.sha1("payload") == F.col("_digest"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    typed = typed.select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, records, size = None, None, 0, 0
        for batch in batches:
            for page_id, url, payload, refers in zip(*(c for c in batch.columns), strict=True):
                if out is None:
                    name, out = create_file(folder, ".warc.gz")
                record = format_record(page_id.as_py(), url.as_py(), payload.as_py(), refers.as_py(), date)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})
                    out, records, size = None, 0, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    checkpoint_root(spark)
    return typed.mapInArrow(write, "archive string, records bigint").checkpoint()


def read_archives(archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The records of the files named in column ``archive``, each file read in sequence.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` and ``payload`` (null for revisits, and unless ``keep_payload``). Records whose
    id doesn't name a page, as other crawlers write them, have a null ``page_id``.
    """
    def page(uri: str | None) -> int | None:
        number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.isdecimal() or number[1:].isdecimal() and number[0] == "-" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with open_file(name) as stream:
                    rows, held = [], 0
                    for r in read_records(stream, keep_payload):
                        h = r.header
                        rows.append((page(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), h["WARC-Type"], r.payload_bytes,
                                     r.payload_digest, page(h.get("WARC-Refers-To")), r.payload))
                        held += len(r.payload or b"")
                        if len(rows) >= 4096 or held > 64 * CHUNK:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    schema = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
    return archives.select("archive").mapInArrow(read, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

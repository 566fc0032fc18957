"""Web archives: writing WARC files and giving every record its own gzip member.

Many archives arrive as one gzip stream per file, which can only be read from
the start. The normaliser inflates such a file once, writes every record as a
member of its own and lists the members' offsets in an index beside the file, so
that one page is read without the rest. Files are streamed: memory does not grow
with their size. They are written under a temporary name and moved into place,
so a repeated task leaves a whole file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

_CHUNK = 1 << 20
_URN = "urn:page:"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class _Written:
    """A file that appears under its name once it is complete."""

    def __init__(self, uri: str):
        self.files, self.path = _store(uri)
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.partial = f"{self.path}.{uuid.uuid4().hex}.part"

    def __enter__(self):
        self.stream = self.files.open_output_stream(self.partial, compression=None)
        return self.stream

    def __exit__(self, failed, *_):
        self.stream.close()
        if not failed:
            self.files.move(self.partial, self.path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(record: dict) -> tuple[bytes, bytes]:
    """WARC header and HTTP header of a page's record. A revisit keeps the HTTP
    header, whose length is that of the payload it leaves out."""
    payload, revisit = record["payload"], record["response_id"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    page = "" if record["page_id"] is None else record["page_id"]
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_URN}{page}>",
        f"WARC-Date: {record['date']}", f"WARC-Target-URI: {quote(record['url'] or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <{_URN}{record['response_id']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(http) + (0 if revisit else len(payload))}")
    return ("\r\n".join(lines) + "\r\n\r\n").encode(), http


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write every row of ``page_id, url, html`` as a record; return the files.

    Each task writes one file, compressed as a single stream. Of pages with
    equal payloads of at least ``least_bytes``, the one with the largest id is
    stored in full and the others refer to it. A null html is an empty payload;
    a row without an id is always stored in full.
    """
    checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    keyed = rows.withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    repeated = keyed.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")) \
        .where("n > 1").drop("n").checkpoint()
    other = F.when(F.col("page_id") != F.col("response_id"), F.col("response_id"))
    records = keyed.join(repeated, "digest", "left").select("page_id", "url", "payload", other.alias("response_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, packer, count = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", zlib.compressobj(6, wbits=31), 0
        with _Written(path) as out:
            for pdf in batches:
                for page_id, url, body, response_id in pdf.itertuples(index=False):
                    record = {
                        "page_id": None if pd.isna(page_id) else int(page_id), "url": url, "payload": body, "date": date,
                        "response_id": None if pd.isna(response_id) else int(response_id),
                    }
                    for part in (*_head(record), b"" if record["response_id"] is not None else body, b"\r\n\r\n"):
                        out.write(packer.compress(part))
                    count += 1
            out.write(packer.flush())
        yield pd.DataFrame({"path": [path], "records": [count]})

    return records.mapInPandas(write, "path string, records long").checkpoint()


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().split(":", 1) for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _header(stream) -> list[bytes]:
    """Lines up to the blank one; none at the end of the file."""
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    return lines


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member per record, and write ``target``'s
    index: a line ``offset length`` for each. Returns the number of records."""
    files, path = _store(source)
    count = offset = 0
    with files.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as records, \
            _Written(target) as out, _Written(f"{target}.idx") as index:
        while lines := _header(records):
            packer = zlib.compressobj(6, wbits=31)
            written = out.write(packer.compress(b"".join(lines) + b"\r\n")) or 0
            left = int(_fields(lines)["content-length"])
            while left:
                chunk = records.read(min(left, _CHUNK))
                if not chunk:
                    raise ValueError(f"{source} ends inside a record")
                written += out.write(packer.compress(chunk)) or 0
                left -= len(chunk)
            if records.read(4) != b"\r\n\r\n":
                raise ValueError(f"{source}: record {count} is longer than it says")
            written += out.write(packer.compress(b"\r\n\r\n") + packer.flush()) or 0
            index.write(f"{offset} {written}\n".encode())
            offset, count = offset + written, count + 1
    return count


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every file in ``path``, each in a task's own stream, into
    ``folder``; returns the new ``path`` and its number of ``records``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                target = f"{folder}/{path.rpartition('/')[2]}"
                yield pd.DataFrame({"path": [target], "records": [normalise_archive(path, target)]})
    return archives.select("path").mapInPandas(run, "path string, records long").checkpoint()


def read_record(archive, offset: int, length: int) -> dict:
    """One record's description, from its own member only. The payload of a full
    record is checked against its digest."""
    archive.seek(offset)
    data = zlib.decompress(archive.read(length), wbits=31)
    head, _, block = data.partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    fields, size = _fields(head.split(b"\r\n")), int(_fields(http.split(b"\r\n"))["content-length"])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(_URN)
        return int(number) if number else None
    return {"page_id": page("warc-record-id"), "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": page("warc-refers-to")}


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of normalised archives, read member by member through the index:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for uri in pdf["path"]:
                files, path = _store(uri)
                with files.open_input_stream(f"{path}.idx", compression=None) as f:
                    places = [tuple(map(int, line.split())) for line in f.read().splitlines()]
                with files.open_input_file(path) as archive:
                    for at in range(0, len(places), 1000):
                        found = pd.DataFrame([read_record(archive, *p) for p in places[at:at + 1000]])
                        yield found.astype({"page_id": "Int64", "refers_to": "Int64"})
    return archives.select("path").mapInPandas(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")

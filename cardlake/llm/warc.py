"""WARC files as a Spark data source: write records, and read back only what a query needs.

Records are gzip members of their own, as is usual for web archives. Each member
tells its length in an extra header field ("sl"), so a reader that has seen the
record's headers can jump over a payload that it does not want. Archives of other
tools, compressed or not, lack that field; there such payloads are inflated and dropped.

Filters on header columns are applied before a payload is read, and a payload is
only read if the schema asks for it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, IsNull, StringStartsWith, WriterCommitMessage)

from cardlake import storage
from cardlake.llm.batches import map_texts
from cardlake.operators.lookup import hot_keys, lookup

# Columns that a record's headers hold, and the names of these headers.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type"}
SCHEMA = (", ".join(f"{name} string" for name in HEADERS)
          + ", headers map<string, string>, payload_bytes bigint, payload binary")
INPUT = ("record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
CHUNK = 1 << 16
BATCH_BYTES = 4 << 20
MANIFEST = "_files.json"


class Inflated:
    """The plain bytes of a file, which may consist of gzip members."""

    def __init__(self, file):
        self.file, self.raw, self.plain = file, b"", b""
        self.inflate, self.member_end = None, None
        self._read()
        self.packed = self.raw[:2] == b"\x1f\x8b"

    def _read(self) -> bool:
        data = self.file.read(CHUNK)
        self.raw += data
        return bool(data)

    def _open_member(self) -> bool:
        """Begin the next member; note where it ends if it tells."""
        while len(self.raw) < 24 and self._read():
            pass
        if not self.raw:
            return False
        self.inflate, self.member_end = zlib.decompressobj(31), None
        if len(self.raw) >= 24 and self.raw[3] & 4 and self.raw[12:16] == b"sl\x08\x00":
            self.member_end = self.file.tell() - len(self.raw) + struct.unpack("<I", self.raw[16:20])[0]
        return True

    def _more(self) -> bool:
        """Add to ``plain``; False at the end of the file."""
        if not self.packed:
            if not self.raw and not self._read():
                return False
            self.plain, self.raw = self.plain + self.raw, b""
            return True
        while True:
            if (self.inflate is None or self.inflate.eof) and not self._open_member():
                return False
            if not self.raw and not self._read():
                raise EOFError("the file ends within a record")
            data = self.inflate.decompress(self.raw, CHUNK)
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if data:
                self.plain += data
                return True

    def until(self, mark: bytes, most: int | None = None) -> bytes | None:
        """Take the bytes up to and with ``mark``; None if it does not follow within ``most`` bytes or at all."""
        seen = 0
        while (at := self.plain.find(mark, max(0, seen - len(mark)), most)) < 0:
            seen = len(self.plain)
            if (most is not None and seen >= most) or not self._more():
                return None
        found, self.plain = self.plain[:at + len(mark)], self.plain[at + len(mark):]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, piece by piece."""
        while size:
            if not self.plain and not self._more():
                raise EOFError("the file ends within a record")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece

    def skip(self, size: int) -> None:
        """Leave out the rest of a record, by a jump if its member tells where it ends."""
        if self.member_end is not None:
            self.file.seek(self.member_end)
            self.raw, self.plain, self.inflate, self.member_end = b"", b"", None, None
        else:
            for _ in self.take(size):
                pass


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields; a line that begins with white space continues the one before."""
    fields, name = {}, None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if name and line[:1] in (" ", "\t"):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name] = value.strip()
    return fields


def read_records(file, wanted: Callable[[dict], bool] = lambda row: True, payloads: bool = True,
                 verify: bool = True) -> Iterator[dict]:
    """The wanted records of a file, as rows of :data:`SCHEMA`.

    The payload of an HTTP response is what follows its HTTP headers, as it was
    sent. ``verify`` compares it with its SHA-1 digest and fails if they differ.
    """
    data = Inflated(file)
    while (head := data.until(END)) is not None:
        if not head.strip():  # the empty lines that end a record
            continue
        headers = parse_headers(head.lstrip(b"\r\n"))
        named = {name.lower(): value for name, value in headers.items()}
        row = {column: named.get(header.lower()) for column, header in HEADERS.items()}
        size = int(named["content-length"])
        if not wanted(row):
            data.skip(size)
            continue
        http = b""
        if (row["content_type"] or "").lower().startswith("application/http"):
            http = data.until(END, size) or b""
        rest = size - len(http)
        row |= {"headers": headers, "payload_bytes": rest, "payload": None}
        if row["record_type"] == "revisit":
            sent = {name.lower(): value for name, value in parse_headers(http).items()}.get("content-length", "")
            row["payload_bytes"] = int(sent) if sent.isdigit() else None
            data.skip(rest)
        elif payloads or verify:
            digest, pieces = hashlib.sha1(), []
            for piece in data.take(rest):
                digest.update(piece)
                if payloads:
                    pieces.append(piece)
            told = row["payload_digest"] or ""
            if verify and told.startswith("sha1:") and told[5:] != base64.b32encode(digest.digest()).decode():
                raise ValueError(f"the payload of record {row['record_id']} does not fit its digest")
            if payloads:
                row["payload"] = b"".join(pieces)
        else:
            data.skip(rest)
        yield row


def _line(name: str, value: object) -> str:
    """A header line; characters that would end it are percent-encoded."""
    return f"{name}: " + "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in str(value)) + "\r\n"


def record(row: dict, date: str) -> bytes:
    """A row of :data:`INPUT` as a gzip member: a revisit if it refers to a record, else a response."""
    payload = b"" if row["refers_to"] else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    head = "WARC/1.1\r\n" + _line("WARC-Type", "revisit" if row["refers_to"] else "response")
    for column in ("record_id", "target_uri", "refers_to", "payload_digest"):
        if row[column] is not None:
            head += _line(HEADERS[column], row[column])
    if row["refers_to"]:
        head += _line("WARC-Profile", SAME_PAYLOAD)
    head += _line("WARC-Date", date) + _line("Content-Type", "application/http; msgtype=response")
    plain = b"".join([(head + _line("Content-Length", len(http) + len(payload)) + "\r\n").encode(), http, payload, END])
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(plain) + packer.flush()
    lengths = struct.pack("<II", len(packed) + 32, len(plain) & 0xFFFFFFFF)
    return b"".join([b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0", lengths, packed,
                     struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)])


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files of its own; a list of the files of all tasks that succeeded makes them count."""

    def __init__(self, options: dict[str, str]):
        self.path, self.date = options["path"], options["date"]
        self.most = int(options.get("maxFileBytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, root = fs.FileSystem.from_uri(self.path)
        names, file = [], None
        try:
            for batch in iterator:
                for at in range(batch.num_rows):
                    if file is None or file.tell() >= self.most:
                        if file is not None:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file = system.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    file.write(record(batch.slice(at, 1).to_pylist()[0], self.date))
        finally:
            if file is not None:
                file.close()
        message = WriterCommitMessage()
        message.names = names
        return message

    def commit(self, messages) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        with system.open_output_stream(f"{root}/{MANIFEST}") as out:
            out.write(json.dumps(sorted(name for m in messages if m for name in m.names)).encode())


class Files(InputPartition):
    """The files that one task reads."""

    def __init__(self, names: list[str]):
        super().__init__(tuple(names))
        self.names = names


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str]):
        self.path, self.columns = options["path"], columns
        self.verify = options.get("verify", "true") == "true"
        self.task_bytes = int(options.get("taskBytes", 128 << 20))
        self.tests: list[tuple] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over the filters that headers alone can answer."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, IsNull, IsNotNull, StringStartsWith)):
                self.tests.append((column, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def _wanted(self, row: dict) -> bool:
        for column, test, value in self.tests:
            own = row[column]
            if test == "IsNull":
                fits = own is None
            else:
                fits = own is not None and (test == "IsNotNull" or (test == "EqualTo" and own == value)
                                            or (test == "In" and own in value) or (test == "StringStartsWith" and own.startswith(value)))
            if not fits:
                return False
        return True

    def partitions(self) -> list[Files]:
        """One task per file, or per some small files; a record's file is never cut."""
        system, root = fs.FileSystem.from_uri(self.path)
        found = {f.base_name: f.size for f in system.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File}
        names = [name for name in sorted(found) if name.endswith((".warc", ".warc.gz"))]
        if MANIFEST in found:
            with system.open_input_stream(f"{root}/{MANIFEST}") as file:
                names = json.loads(file.read())
        groups: list[list[str]] = []
        room = 0
        for name in names:
            if found[name] > room or not groups:
                groups.append([])
                room = self.task_bytes
            groups[-1].append(name)
            room -= found[name]
        return [Files(group) for group in groups] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        types = {"headers": pa.map_(pa.string(), pa.string()), "payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in self.columns])
        system, root = fs.FileSystem.from_uri(self.path)

        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([list(r[f.name].items()) if f.name == "headers" else r[f.name] for r in rows], f.type) for f in schema], schema=schema)

        rows, size = [], 0
        for name in partition.names:
            with system.open_input_file(f"{root}/{name}") as file:
                for row in read_records(file, self._wanted, "payload" in self.columns, self.verify):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
        yield batch(rows)


class WarcSource(DataSource):
    """Options: path; for reading verify and taskBytes, for writing date and maxFileBytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options, schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def read_warc(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None, verify: bool = True) -> DataFrame:
    """The records of all WARC files in a folder, with ``columns`` of :data:`SCHEMA` (default: all).

    Leave out ``payload`` where it is not needed: it is then not sent to Spark, and
    without ``verify`` not even inflated.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    fields = {field.split(" ", 1)[0]: field for field in SCHEMA.replace("string, string", "string,string").split(", ")}
    return (spark.read.format("warc").schema(", ".join(fields[c] for c in columns or fields))
            .option("verify", str(verify).lower()).load(path))


def _described(pages: DataFrame, columns: list[str]) -> DataFrame:
    """The page columns with the payload's digest and size; a null payload counts as empty."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))

    def describe(block: pa.RecordBatch) -> pa.RecordBatch:
        payloads = block.column("payload").to_pylist()
        digests = ["sha1:" + base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
        full = {"page_id": block.column("page_id"), "url": block.column("url"), "payload": block.column("payload"),
                "payload_digest": pa.array(digests, pa.string()), "payload_bytes": pa.array(map(len, payloads), pa.int64())}
        return pa.RecordBatch.from_arrays([full[c] for c in columns], columns)

    types = {**dict(pages.dtypes), "payload_digest": "string", "payload_bytes": "bigint"}
    return map_texts(pages, describe, ", ".join(f"{c} {types[c]}" for c in columns), "payload")


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Write a record for every page (page_id, url, html) to WARC files in a new folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id becomes a response and the others revisit it, without a
    payload of their own. A record's id is ``<urn:page:PAGE_ID>``. Pages without a
    page_id are responses with an id that nothing refers to. If a page_id repeats,
    its rows are told apart by their payloads, and those that equal the response
    are responses as well. A null url leaves its header out. Other columns are not read.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    known = storage.materialize(_described(pages.where("page_id IS NOT NULL"), ["page_id", "url", "payload_digest", "payload_bytes"]),
                                "page-digests")
    first = (known.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last"))
    revisits = storage.materialize(lookup(known, first, "payload_digest", hot_keys(known, "payload_digest"))
                                   .where("page_id > first"), "page-revisits")
    full = ["page_id", "url", "payload_digest", "payload_bytes", "payload"]
    new = _described(pages.where("page_id IS NOT NULL"), full).join(revisits, ["page_id", "payload_digest"], "left_anti")
    nameless = _described(pages.where("page_id IS NULL"), full)
    rows = (new.unionByName(nameless).withColumn("first", F.lit(None).cast(pages.schema["page_id"].dataType))
            .unionByName(revisits.withColumn("payload", F.lit(None).cast("binary"))))

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))

    out = rows.select(F.coalesce(name("page_id"), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))).alias("record_id"),
                      F.col("url").alias("target_uri"), name("first").alias("refers_to"), "payload_digest", "payload_bytes", "payload")
    moment = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    fs.FileSystem.from_uri(path)[0].create_dir(fs.FileSystem.from_uri(path)[1], recursive=True)
    out.select(*INPUT).write.format("warc").mode("append").option("date", moment).save(path)

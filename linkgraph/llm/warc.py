"""Web archives: writing pages as WARC records, normalising archives, reading them back.

``write_archives`` lets Spark write each partition as one gzip stream, which is
compact to make but can only be read from its start. ``normalise_archives``
inflates such a stream once and writes every record again as a gzip member of
its own, with a sidecar index of offsets beside the archive, so that
``read_archives`` and any other reader can go to single records.

Pages with equal content are stored once. The page with the smallest id has the
``response`` record, and the others are ``revisit`` records that refer to it.

Defined results for unusual rows: a null page is an empty one; rows that repeat
the id of a response are responses too; a page without an id can have a response
record only if no page with equal content has an id; spaces and control
characters in addresses become ``%20``; a table without rows gives no archives.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.storage import file_system, stored
from linkgraph.session import work_path
from linkgraph.sources.tables import table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


# --- writing ----------------------------------------------------------------


def base32_sha1(content: Column) -> Column:
    """The SHA-1 of a column in the base 32 that archives use."""

    def letters(digits: Column) -> Column:
        fives = [F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
        letter = lambda value, shift: F.substr(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1))
        return F.concat(*[letter(value, shift) for value in fives for shift in (15, 10, 5, 0)])

    # As the element of an array the digest is worked out once, not once for each letter.
    return F.transform(F.array(F.sha1(content)), letters)[0]


def _record(date: str) -> Column:
    """The text of a page's record, up to the blank lines after it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page_uri = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    again = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(RECORD_END),
    )
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    revisit = F.concat(line("WARC-Profile", F.lit(REVISIT)), line("WARC-Refers-To", page_uri(F.col("first_id"))))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", page_uri(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, revisit).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``page_id, url, html`` rows as WARC files of one gzip stream each."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    records = pages.join(first, "digest").select(_record(date).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


# --- one archive ------------------------------------------------------------


class Inflated:
    """Reads the content of a gzip stream, of one member or many, piece by piece."""

    def __init__(self, source):
        self.source, self.inflate, self.ready, self.packed = source, zlib.decompressobj(31), bytearray(), b""

    def more(self) -> bool:
        """Inflates up to a chunk more; false at the end."""
        if self.inflate.eof:
            self.packed, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
            if not self.packed:
                self.packed = self.source.read(CHUNK)
                if not self.packed:
                    return False
        self.packed = self.packed or self.source.read(CHUNK)
        if not self.packed:
            raise ValueError("The archive ends inside a gzip member")
        self.ready += self.inflate.decompress(self.packed, CHUNK)
        self.packed = self.inflate.unconsumed_tail
        return True

    def take(self, n: int) -> bytes:
        piece = bytes(self.ready[:n])
        del self.ready[:n]
        return piece

    def head(self) -> bytes:
        """A record's header with the blank line after it; empty at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.ready.strip():
                    raise ValueError("The archive ends inside a record")
                return b""
        return self.take(end + 4)

    def pieces(self, n: int):
        """The next ``n`` bytes, in pieces of bounded size."""
        while n:
            if not self.ready and not self.more():
                raise ValueError("The archive ends inside a record")
            piece = self.take(min(n, CHUNK))
            n -= len(piece)
            yield piece


def fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's header or of an HTTP header."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines if x)}


def normalise(source, target) -> list[dict]:
    """Copies an archive record by record, each as its own member; returns where they lie."""
    content, index, at = Inflated(source), [], 0
    while head := content.head():
        named, member = fields(head), zlib.compressobj(6, zlib.DEFLATED, 31)
        size = target.write(member.compress(head))
        for piece in content.pieces(int(named["content-length"]) + len(RECORD_END)):
            size += target.write(member.compress(piece))
        size += target.write(member.flush())
        index.append({"offset": at, "length": size, "type": named["warc-type"], "id": named["warc-record-id"]})
        at += size
    return index


# --- archives in tasks ------------------------------------------------------


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Normalises every archive of a folder: ``archive, records``.

    An attempt at a task writes files of its own, and the result names those
    that were finished. The index of ``x.warc.gz`` is ``x.warc.gz.idx``, with a JSON
    object in each line.
    """

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, root = file_system(folder)
                system.create_dir(root, recursive=True)
                archive = f"{root}/{uuid.uuid4().hex}.warc.gz"
                into, at = file_system(path)
                with into.open_input_stream(at, compression=None) as old, system.open_output_stream(archive, compression=None) as new:
                    index = normalise(old, new)
                with system.open_output_stream(archive + ".idx", compression=None) as beside:
                    beside.write("".join(json.dumps(x) + "\n" for x in index).encode())
                name = f"{folder.rstrip('/')}/{archive.rpartition('/')[2]}"
                yield pa.RecordBatch.from_pylist([{"archive": name, "records": len(index)}])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return stored(files.mapInArrow(run, "archive string, records long"), "archives")


RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _page(uri: str | None) -> int | None:
    name = (uri or "").strip("<>").rpartition(":")[2]
    return int(name) if name not in ("", "none") else None


#: The types of record that hold a page; others, such as ``warcinfo``, are skipped.
PAGE_RECORDS = "response", "revisit"


def read_record(member: bytes) -> dict:
    """One page's record from its gzip member; checks the payload against its digest."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    named = fields(head)
    http, _, payload = block[: int(named["content-length"])].partition(b"\r\n\r\n")
    digest, revisit = named["warc-payload-digest"].removeprefix("sha1:"), named["warc-type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"The payload of {named['warc-record-id']} does not fit its digest")
    return {
        "page_id": _page(named["warc-record-id"]),
        "url": named["warc-target-uri"],
        "payload_bytes": int(fields(http)["content-length"]),
        "payload_digest": digest,
        "record_type": named["warc-type"],
        "refers_to": _page(named.get("warc-refers-to")),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of normalised archives, found through their indexes."""
    names = [x.split()[0] for x in RECORDS.split(", ")][: 7 if payloads else 6]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], types[x.split()[1]]) for x in RECORDS.split(", ")[: len(names)]])

    def run(batches):
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = file_system(archive)
                with system.open_input_stream(path + ".idx", compression=None) as f:
                    index = [json.loads(x) for x in f.read().splitlines()]
                rows, held = [], 0
                with system.open_input_file(path) as f:
                    for x in index:
                        if x["type"] not in PAGE_RECORDS:
                            continue
                        record = read_record(f.read_at(x["length"], x["offset"]))
                        held += len(record["payload"] or b"") if payloads else 0
                        rows.append({n: record[n] for n in names})
                        if len(rows) == 5_000 or held > 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(run, ", ".join(RECORDS.split(", ")[: len(names)]))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives, normalises these, and returns what they hold."""
    streams, archives = work_path(spark, "warc-streams"), work_path(spark, "warc")
    write_archives(table(spark, tables_dir, "pages").select("page_id", "url", "html"), streams)
    return read_archives(normalise_archives(spark, streams, archives), payloads=False).drop("url")

"""Conversion of legacy ARC web archives to WARC, and reading of both.

An ARC file begins with a version block that names the fields of every record's header line: five in version 1, ten in
version 2. A record is that line, then as many bytes as its last field declares. WARC records need more than ARC ones
hold, so identifiers, time stamps, record types and digests are made from what is there: the same archive always gives
the same WARC records.

Conversion takes two passes over the archives. The first lists every capture with its payload digest; joins then find the
first capture of each payload. The second copies the records, file by file, and writes repeated payloads as revisits
without a body. Payloads are never shuffled, and a task holds one record at a time.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.files import new_file, stored_file
from claimcast.session import materialize, new_workspace

ARC_FIELDS = {
    "1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    "2": (
        *("URL", "IP-address", "Archive-date", "Content-type", "Result-code"),
        *("Checksum", "Location", "Offset", "Filename", "Archive-length"),
    ),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
LINE_END = b"\r\n"
PROBLEM_HEADER = "Conversion-Problem"
EPOCH = "19700101000000"
#: A header line by its address and date. Old crawlers left spaces in URLs and content types, so counting fields is not enough.
HEADER_LINE = re.compile(r"([A-Za-z][\w+.-]*:.*?) ([0-9.]+|[0-9A-Fa-f:]+|-) ([0-9]{4,17}) (.+) ([0-9]+)")


@dataclass
class Capture:
    """One ARC record: its file and place there, header fields by name, content, and what was wrong with it."""

    file: str
    number: int
    fields: dict[str, str]
    content: bytes
    problem: str | None = None

    @property
    def head(self) -> bytes:
        """The HTTP status line and headers, with the empty line that ends them; empty for other protocols."""
        if not self.content.startswith(b"HTTP/"):
            return b""
        end, size = min(
            ((self.content.find(x), len(x)) for x in (b"\r\n\r\n", b"\n\n") if x in self.content), default=(len(self.content), 0)
        )
        return self.content[: end + size]

    @property
    def payload(self) -> bytes:
        return self.content[len(self.head) :]

    @property
    def record_id(self) -> str:
        """Made from the capture and its place, so a repeated conversion gives the same and equal captures differ."""
        told = "\n".join([self.file, str(self.number), self.fields["URL"], self.fields["Archive-date"], digest(self.content)])
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, told)}>"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_value(head: bytes, name: str) -> str | None:
    """The value of a header, whatever its case; None if missing."""
    for line in head.splitlines()[1:]:
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _header_fields(line: bytes, names: tuple[str, ...], wary: bool) -> dict[str, str] | None:
    """The fields of a header line; None if it is none. Unless ``wary``, a line with enough fields and a length will do."""
    text = line.decode("utf-8", "replace").rstrip("\r\n")
    if match := HEADER_LINE.fullmatch(text):
        *start, middle, length = match.groups()
        values = [*start, *middle.rsplit(" ", len(names) - 5), length]
    else:
        values = [] if wary else text.rsplit(" ", len(names) - 1)
    return dict(zip(names, values)) if len(values) == len(names) and re.fullmatch("[0-9]+", values[-1]) else None


def _content(stream: BinaryIO, length: int) -> bytes:
    """Read in steps, since a damaged length may be far more than there is memory."""
    parts = []
    while length and (part := stream.read(min(length, 1 << 24))):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def read_arc(found: BinaryIO, name: str = "") -> Iterator[Capture]:
    """All captures of an ARC file, compressed or not; one without a version block raises ValueError.

    Faulty records are captures with a ``problem``. One with an impossible date takes that of the file. From an unreadable
    header line to the next readable one, all bytes make one capture named after the file. A last record that is cut short
    is given as far as it goes.
    """
    packed = found.read(2) == b"\x1f\x8b"
    found.seek(0)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=found) if packed else found)
    # The first line has the fields of the version that only its content names, so its length is taken from the end.
    line = stream.readline()
    length = line.rstrip().rpartition(b" ")[2]
    version = _content(stream, int(length)).split(b" ", 1)[0].decode("ascii", "replace") if length.isdigit() else None
    if not line.startswith(b"filedesc:") or version not in ARC_FIELDS:
        raise ValueError(f"{name} does not begin with an ARC version block")
    names, number, skipped = ARC_FIELDS[version], 0, []
    file_date = (_header_fields(line, ARC_FIELDS["1"], False) or {}).get("Archive-date", "")
    file_date = file_date if warc_date(file_date) else EPOCH
    while (line := stream.readline()) or skipped:
        fields = _header_fields(line, names, wary=bool(skipped))
        if line and fields is None:
            skipped += [line] if skipped or line.strip() else []
            continue
        if skipped:
            number, content, skipped = number + 1, b"".join(skipped), []
            values = (f"filedesc://{name}#{number}", "-", file_date, "application/octet-stream", str(len(content)))
            yield Capture(name, number, dict(zip(ARC_FIELDS["1"], values)), content, "unreadable header line")
        if fields:
            number, problem = number + 1, None
            if not warc_date(fields["Archive-date"]):
                fields, problem = fields | {"Archive-date": file_date}, f"impossible date {fields['Archive-date']}"
            yield Capture(name, number, fields, _content(stream, int(fields["Archive-length"])), problem)


def warc_date(arc_date: str) -> str | None:
    """An ARC time stamp of 14 digits, or fewer with the rest taken as the earliest, in WARC's form; None if it is no time."""
    full = arc_date[:14] + "00000101000000"[len(arc_date[:14]) :]
    try:
        return dt.datetime(int(full[:4]), *(int(full[i : i + 2]) for i in range(4, 14, 2))).isoformat() + "Z"
    except ValueError:
        return None


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record as a gzip member of its own, so that readers can start at any record."""
    lines = [f"{k}: {v}".encode() for k, v in {**headers, "Content-Length": str(len(block))}.items() if v is not None]
    return gzip.compress(LINE_END.join([b"WARC/1.0", *lines, b"", block, b"", b""]), 1, mtime=0)


def converted(capture: Capture, first_id: str | None) -> bytes:
    """The WARC record of a capture: a revisit of ``first_id`` if given, else with its whole content."""
    fields, web = capture.fields, bool(capture.head)
    cut = len(capture.content) < int(fields["Archive-length"])
    block = capture.head if first_id else capture.content
    return warc_record(
        {
            "WARC-Type": "revisit" if first_id else "response" if web else "resource",
            "WARC-Record-ID": capture.record_id,
            "WARC-Date": warc_date(fields["Archive-date"]),
            "WARC-Target-URI": fields["URL"].replace(" ", "%20"),
            "WARC-IP-Address": fields["IP-address"] if fields["IP-address"] not in ("-", "0.0.0.0") else None,
            "WARC-Refers-To": first_id,
            "WARC-Profile": REVISIT_PROFILE if first_id else None,
            "WARC-Truncated": "unspecified" if cut else None,
            PROBLEM_HEADER: capture.problem,
            "WARC-Payload-Digest": f"sha1:{digest(capture.payload)}",
            "WARC-Block-Digest": f"sha1:{digest(block)}",
            "Content-Type": "application/http; msgtype=response" if web else fields["Content-type"],
        },
        block,
    )


def list_captures(files: DataFrame, folder: str, order_header: str | None = None) -> DataFrame:
    """Every capture of the ARC files (column ``file``) in ``folder``, without its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            with stored_file(folder, name) as found:
                for c in read_arc(found, name):
                    told = header_value(c.head, order_header) if order_header else None
                    rank = int(told) if told and told.lstrip("-").isdigit() else None
                    rows.append((name, c.number, rank, c.fields["Archive-date"], c.record_id, digest(c.payload), len(c.payload)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(c, t) for c, t in zip(
                            zip(*rows), (pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3, pa.int64())
                        )
                    ],
                    names=["file", "number", "rank", "date", "record_id", "digest", "payload_bytes"],
                )

    return files.mapInArrow(
        run, "file string, number long, rank long, date string, record_id string, digest string, payload_bytes long"
    )


def convert_archives(
    spark: SparkSession,
    files: list[str],
    folder: str,
    target: str,
    min_bytes: int = 0,
    order_header: str | None = None,
) -> list[str]:
    """Write a WARC file to ``target`` for each ARC file of ``folder`` and return the names.

    Of captures with equal payloads of ``min_bytes`` or more, the first keeps its body and the others become revisits of
    it. The first has the smallest integer in the HTTP header ``order_header``, where one is given, then the earliest date.
    Captures without that header come last. No files give no files; an ARC file without captures gives an empty WARC file.
    """
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(max(1, len(files)))
    captures = materialize(list_captures(listed, folder, order_header), f"{new_workspace(spark, 'arc')}/captures")
    order = F.struct(F.coalesce("rank", F.lit(2**63 - 1)).alias("rank"), "date", "file", "number", "record_id")
    same = ["digest", "payload_bytes"]
    firsts = captures.where(F.col("payload_bytes") >= min_bytes).groupBy(*same).agg(
        F.min(order).alias("first"), F.count("*").alias("n")
    )
    firsts = firsts.where("n > 1").select(
        *same, "first.record_id", F.col("first.file").alias("in"), F.col("first.number").alias("at")
    )
    repeats = captures.drop("record_id").join(firsts, same).where("file != `in` or number != at")
    by_file = repeats.groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("number", "record_id"))).alias("repeats"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, repeats in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first_ids, stem = dict(repeats or []), name.removesuffix(".gz").removesuffix(".arc")
                with stored_file(folder, name) as found, new_file(target, f"{stem}.warc.gz") as out:
                    for capture in read_arc(found, name):
                        out.write(converted(capture, first_ids.get(capture.number)))
                yield pa.RecordBatch.from_pydict({"name": [f"{stem}.warc.gz"]})

    work = listed.join(by_file, "file", "left").select("file", "repeats").repartition(max(1, len(files)), "file")
    return sorted(r.name for r in work.mapInArrow(run, "name string").collect())


def read_warc(found: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a WARC file whose records are gzip members."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=found))
    while line := stream.readline():
        if line.strip():
            headers = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name] = value.strip()
            yield headers, stream.read(int(headers["Content-Length"]))


def read_archives(spark: SparkSession, files: list[str], folder: str, http_header: str | None = None) -> DataFrame:
    """One row per WARC record: record_id, record_type, date, uri, refers_to (a record id), payload_digest as declared,
    problem (what was wrong with the ARC record), payload_bytes (of the stored payload, which a revisit lacks) and, if
    wanted, the value of one HTTP header. A payload that does not have its declared digest raises ValueError."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            with stored_file(folder, name) as found:
                for h, block in read_warc(found):
                    content, declared = Capture(name, 0, {}, block), h["WARC-Payload-Digest"].removeprefix("sha1:")
                    if h["WARC-Type"] != "revisit" and digest(content.payload) != declared:
                        raise ValueError(f"{name}: {h['WARC-Record-ID']} does not have its declared payload digest")
                    rows.append(
                        (
                            *(h["WARC-Record-ID"], h["WARC-Type"], h["WARC-Date"], h["WARC-Target-URI"], h.get("WARC-Refers-To")),
                            *(
                                declared,
                                h.get(PROBLEM_HEADER),
                                len(content.payload),
                                header_value(content.head, http_header) if http_header else None,
                            ),
                        )
                    )
            if rows:
                *texts, size, value = zip(*rows)
                columns = [*(pa.array(c, pa.string()) for c in texts), pa.array(size, pa.int64()), pa.array(value, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["record_id", "record_type", "date", "uri", "refers_to", "payload_digest", "problem", "payload_bytes", "http_value"]
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(max(1, len(files)))
    return listed.mapInArrow(run, ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The rows of ``read_archives`` with each revisit's ``payload_bytes`` taken from the record it refers to, and that record's
    HTTP header value as ``first_http_value``; both are null if it is not among them. Other records stay as they are.

    The archives are read once. Only revisits enter the join, and of the other records only those that are referred to.
    """
    folder = new_workspace(records.sparkSession, "revisits")
    records = materialize(records, f"{folder}/records")
    revisits, whole = records.where("record_type = 'revisit'"), records.where("record_type != 'revisit'")
    firsts = whole.select(F.col("record_id").alias("refers_to"), "payload_bytes", F.col("http_value").alias("first_http_value"))
    firsts = materialize(firsts.join(revisits.select("refers_to").distinct(), "refers_to"), f"{folder}/firsts")
    return whole.unionByName(revisits.drop("payload_bytes").join(firsts, "refers_to", "left"), allowMissingColumns=True)

"""WARC archives in seekable Zstandard files.

Records are written in frames that decompress on their own. A seek table at the
end of each file, in the seekable Zstandard format, tells where frames begin; an
index table maps each record to its file, frame and place in the frame. So any
record is read by decompressing one frame, and a whole archive in parallel.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

#: Bytes of records after which a frame ends.
FRAME_BYTES = 1 << 20
#: Bytes of records that a task reads back, about.
READ_BYTES = 32 << 20
#: Payloads from this size on are stored once; later copies refer to the first.
LEAST_SHARED_BYTES = 1000

# The seekable format's marks: a skippable frame that holds the table, and the footer's last four bytes.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:record:{row['record_id'] or ''}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}", "Content-Type": "application/http;msgtype=response",
    } | ({"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:record:{row['refers_to']}>"} if revisit else {})
    block = http if revisit else http + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    """The fields of one record, its payload checked against its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    name = lambda field: (fields.get(field) or "<urn:record:>").removeprefix("<urn:record:").removesuffix(">") or None
    return {"record_id": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": name("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def write_archives(records: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Writes `records` (record_id, url, payload, refers_to) to one file per partition in `folder`.

    A record with refers_to is written as a revisit without its payload. Null
    payloads are empty, null ids and URLs stay null. Each attempt at a task writes a file
    of its own, and the index names those of the attempts that succeeded.

    Returns the index: record_id, archive, frame, first_byte and n_bytes in the frame.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, packer, sizes, held, places = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=3), [], [], []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            def end_frame():
                whole = b"".join(held)
                packed = packer.compress(whole)
                out.write(packed)
                sizes.append((len(packed), len(whole)))
                n, done = len(places), pa.array(places, pa.struct([("record_id", pa.string()), ("first_byte", pa.int64()), ("n_bytes", pa.int64())]))
                held.clear()
                places.clear()
                return pa.RecordBatch.from_arrays(
                    [done.field(0), pa.array([f"{folder}/{name}"] * n), pa.array([len(sizes) - 1] * n, pa.int32()), done.field(1), done.field(2)],
                    ["record_id", "archive", "frame", "first_byte", "n_bytes"])

            filled = 0
            for batch in batches:
                for i in range(batch.num_rows):
                    record = _record({c: batch[c][i].as_py() for c in batch.schema.names}, date)
                    places.append({"record_id": batch["record_id"][i].as_py(), "first_byte": filled, "n_bytes": len(record)})
                    held.append(record)
                    filled += len(record)
                    if filled >= frame_bytes:
                        yield end_frame()
                        filled = 0
            if held:
                yield end_frame()
            table = b"".join(struct.pack("<II", *size) for size in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
            out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)

    wanted = records.select(F.col("record_id").cast("string"), "url", F.col("payload").cast("binary"), F.col("refers_to").cast("string"))
    return stored(wanted.mapInArrow(write, "record_id string, archive string, frame int, first_byte long, n_bytes long"), "warc-index")


def _frame_starts(file) -> list[tuple[int, int]]:
    """Where each frame of an archive begins, and its size."""
    file.seek(file.size() - 9)
    n, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != _SEEKABLE:
        raise ValueError("no seek table at the end of the archive")
    file.seek(file.size() - 9 - 8 * n)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * n))]
    return [(sum_before, size) for sum_before, size in zip(_running(sizes), sizes, strict=True)]


def _running(sizes: list[int]) -> list[int]:
    total, out = 0, []
    for size in sizes:
        out.append(total)
        total += size
    return out


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records that rows of an index name, decompressing only their frames.

    Returns record_id, url, record_type, refers_to, payload_bytes, payload_digest
    (SHA-1) and payload; a revisit has the size and digest of the payload it refers
    to, and a null payload.
    """
    kinds = {"record_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["archive"])
                with store.open_input_file(path) as file:
                    begin, size = _frame_starts(file)[row["frame"]]
                    file.seek(begin)
                    frame = zstandard.ZstdDecompressor().decompress(file.read(size))
                rows = [_parsed(frame[p["first_byte"] : p["first_byte"] + p["n_bytes"]]) for p in row["places"]]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))

    frames = index.groupBy("archive", "frame").agg(F.collect_list(F.struct("first_byte", "n_bytes")).alias("places"))
    # the index is small, what it names is not: as many tasks as the records ask for
    tasks = 1 + (index.agg(F.sum("n_bytes")).first()[0] or 0) // READ_BYTES
    frames = frames.repartition(int(tasks), "archive", "frame")
    return frames.mapInArrow(read, "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def share_payloads(records: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Adds refers_to: of records (record_id, payload) with equal payloads of `least_bytes`
    or more, all but the one with the largest id refer to that one. Null ids keep their payload."""
    records = records.withColumns({"_digest": F.sha1("payload"), "_size": F.octet_length("payload")})
    kept = (records.where(F.col("_size") >= least_bytes).groupBy("_digest", "_size")
            .agg(F.max("record_id").alias("_kept"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    return (records.join(kept, ["_digest", "_size"], "left")
            .withColumn("refers_to", F.when(F.col("_kept") != F.col("record_id"), F.col("_kept"))).drop("_digest", "_size", "_kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and reads every record back."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    index = write_archives(share_payloads(pages), run_dir(spark, "warc"))
    return read_records(index).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))

"""Web captures as WARC archives, and one index over all of them in global order.

Pages are written as gzip members, one per record. A payload is stored once; its other
captures are revisit records that refer to it. Reading the archives back gives sorted
runs of index entries. These are cut at common range boundaries, and each range merges
its pieces of all runs with a loser tree, so the captures of an address follow each
other by time across all archives.

Archives can be in any file system that pyarrow can open (a local or mounted folder,
HDFS, object stores).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.session import new_work_dir, shuffle_partitions

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
RANGE_ENTRIES = 250_000
BLOCK_ENTRIES = 2000
SAMPLED_PER_RANGE = 20
UNDATED = "1970-01-01T00:00:00Z"
RECORD_URN = "urn:capture:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRY = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("id", pa.int64()), ("url", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_ENTRY_SQL = ("url_key string, captured_at string, id long, url string, record_type string, refers_to long, "
              "payload_digest string, payload_bytes long, archive string, offset long, length long")


def url_key(url: str | None) -> str:
    """Sort key that keeps a site's addresses together: its host from the top-level
    domain down, then the path. Scheme, port, fragment and letter case of the host
    don't count. Null and text without '://' sort as they are."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return scheme
    rest = rest.partition("#")[0]
    end = next((i for i, c in enumerate(rest) if c in "/?"), len(rest))
    host = rest[:end].rpartition("@")[2].partition(":")[0].lower()
    return ",".join(reversed(host.split("."))) + ")" + (rest[end:] or "/")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(capture: dict) -> bytes:
    """One record: headers, then the HTTP response, whose payload a revisit leaves out."""
    payload = capture["payload"] or b""
    revisit = capture["refers_to"] is not None
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Date", capture["captured_at"]),
            ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)), ("Content-Type", "application/http;msgtype=response")]
    head.append(("WARC-Record-ID", f"<{RECORD_URN}{capture['id']}>" if capture["id"] is not None else f"<{uuid.uuid4().urn}>"))
    if capture["url"] is not None:
        head.append(("WARC-Target-URI", capture["url"].replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        head += [("WARC-Refers-To", f"<{RECORD_URN}{capture['refers_to']}>"), ("WARC-Profile", SAME_PAYLOAD)]
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    head.append(("Content-Length", str(len(block))))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in text.decode().split("\r\n")[1:])}


def _record_number(urn: str | None) -> int | None:
    return int(urn[1:-1].removeprefix(RECORD_URN)) if urn and urn.startswith(f"<{RECORD_URN}") else None


def index_entry(record: bytes) -> dict:
    """What the index holds of a record. A payload that doesn't have the digest that its
    record states is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if warc["warc-type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {warc['warc-record-id']}")
    url = warc.get("warc-target-uri")
    return {"url_key": url_key(url), "captured_at": warc["warc-date"], "id": _record_number(warc["warc-record-id"]), "url": url,
            "record_type": warc["warc-type"], "refers_to": _record_number(warc.get("warc-refers-to")),
            "payload_digest": digest, "payload_bytes": int(_headers(http)["content-length"])}


def gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each gzip member of an archive."""
    offset, data = 0, stream.read(READ_BYTES)
    while data:
        member, parts, length = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            length += len(data) - len(member.unused_data)
            data = member.unused_data
        yield offset, length, b"".join(parts)
        offset += length
        data = data or stream.read(READ_BYTES)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Archives of one task. Their names are new in every attempt, so a task that runs
    again leaves no half-written archive in the list."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    out, written, name = None, 0, None
    for batch in batches:
        for capture in batch.to_pylist():
            if out is None:
                name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            member = gzip.compress(warc_record(capture), 6, mtime=0)
            out.write(member)
            written += len(member)
            if written >= ARCHIVE_BYTES:
                out.close()
                out = None
                yield pa.record_batch({"archive": pa.array([name]), "bytes": pa.array([written])})
    if out is not None:
        out.close()
        yield pa.record_batch({"archive": pa.array([name]), "bytes": pa.array([written])})


def write_captures(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   time_col: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write a record per row under ``folder`` and return the list of archives (archive,
    bytes), which is kept in ``folder``/archives.

    Of the rows with equal payloads of ``least_bytes`` or more, the one with the largest
    id is stored whole, and the others revisit it. Null payloads are empty. Rows with a
    null id, and rows repeated under the largest id, are stored whole. Captures without a time get the date 1970-01-01.
    """
    time = F.date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(None).cast("string")
    captures = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(time, F.lit(UNDATED)).alias("captured_at"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    digests = captures.where(F.length("payload") >= least_bytes).select("id", F.unhex(F.sha1("payload")).alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    revisits = (digests.join(stored.select("digest", "refers_to"), "digest").where("id < refers_to")
                .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct())
    # Joined by id, so that a payload with very many captures doesn't meet in one task.
    linked = captures.join(revisits, (F.col("id") == F.col("_id")) & (F.unhex(F.sha1("payload")) == F.col("_digest")), "left")
    linked.select("id", "url", "captured_at", "payload", "refers_to").mapInArrow(
        lambda b: _write(b, f"{folder}/data"), "archive string, bytes long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_captures(archives: DataFrame, folder: str) -> DataFrame:
    """One index entry per record of the listed archives of ``folder``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(f"{folder}/data")
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                with system.open_input_stream(f"{path}/{archive}", compression=None) as stream:
                    entries = []
                    for offset, length, record in gzip_members(stream):
                        entries.append(index_entry(record) | {"archive": archive, "offset": offset, "length": length})
                        if len(entries) == BLOCK_ENTRIES:
                            yield pa.RecordBatch.from_pylist(entries, _ENTRY)
                            entries = []
                    if entries:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY)

    return archives.select("archive").repartition(shuffle_partitions(archives.sparkSession), "archive").mapInArrow(read, _ENTRY_SQL)


class LoserTree:
    """Merges sorted iterables. Each inner node keeps the loser of its match, so the
    next item takes one comparison per level."""

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [0] * len(self.runs)
        self.winner = self._play(1) if self.runs else 0

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's head comes before run b's. An exhausted run comes last."""
        return self.heads[b] is None or (self.heads[a] is not None and self.heads[a] <= self.heads[b])

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        a, b = (a, b) if self._before(a, b) else (b, a)
        self.losers[node] = b
        return a

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def _sort_key(entry: dict) -> tuple:
    return entry["url_key"], entry["captured_at"], -1 if entry["id"] is None else entry["id"]


def _cut_runs(batches: Iterator[pa.RecordBatch], bounds: list[tuple]) -> Iterator[pa.RecordBatch]:
    """A sorted run in blocks that each lie within one range."""
    run, part = uuid.uuid4().hex, 0
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ENTRIES):
            block = batch.slice(at, BLOCK_ENTRIES)
            places = [bisect_right(bounds, _sort_key(e)) for e in block.select(["url_key", "captured_at", "id"]).to_pylist()]
            start = 0
            while start < len(places):
                stop = bisect_right(places, places[start])
                piece = pa.Table.from_batches([block.slice(start, stop - start)]).combine_chunks()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_table(piece)
                yield pa.record_batch({"range": pa.array([places[start]]), "run": pa.array([run]), "part": pa.array([part]),
                                       "entries": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                start, part = stop, part + 1


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows come sorted by range, run and part. One range is held at a time, packed."""
    def entries(blocks: list[bytes]) -> Iterator[tuple]:
        for block in blocks:
            for entry in pa.ipc.open_stream(block).read_all().to_pylist():
                yield *_sort_key(entry), entry["archive"], entry["offset"], entry

    def merged(runs: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        out = []
        for item in LoserTree(entries(blocks) for blocks in runs.values()):
            out.append(item[-1])
            if len(out) == BLOCK_ENTRIES:
                yield pa.RecordBatch.from_pylist(out, _ENTRY)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, _ENTRY)

    current, runs = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["range"] != current:
                yield from merged(runs)
                current, runs = row["range"], {}
            runs.setdefault(row["run"], []).append(row["entries"])
    yield from merged(runs)


def merge_runs(entries: DataFrame) -> DataFrame:
    """All index entries ordered by url_key, captured_at and id, over the partitions too.

    The sorted runs are written once. A sample of at most about SAMPLED_PER_RANGE entries
    for each range of RANGE_ENTRIES sets the boundaries, which decide only how even the
    ranges are. An address with very many captures is cut by time and id like any other.
    """
    runs = entries.sortWithinPartitions("url_key", "captured_at", "id").checkpoint()
    total = runs.count()
    ranges = max(shuffle_partitions(entries.sparkSession), -(-total // RANGE_ENTRIES))
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(total, 1))
    keys = sorted(_sort_key(r.asDict()) for r in runs.select("url_key", "captured_at", "id").sample(share, seed=1).collect())
    bounds = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []
    packed = runs.mapInArrow(lambda b: _cut_runs(b, bounds), "range long, run string, part long, entries binary").checkpoint()
    return packed.repartitionByRange(ranges, "range").sortWithinPartitions("range", "run", "part").mapInArrow(_merge, _ENTRY_SQL)


def archive_captures(pages: DataFrame, folder: str | None = None, **columns) -> DataFrame:
    """Write pages as archives and return the merged index of what was written, one entry
    per page. ``columns`` are those of ``write_captures``; without a folder, a new one under
    the checkpoint folder is used."""
    folder = folder or new_work_dir(pages.sparkSession, "captures")
    return merge_runs(read_captures(write_captures(pages, folder, **columns), folder))

"""Web archives in WARC format with a sorted index of captures.

Every task writes its records to an archive file and returns a sorted run of
index entries. The runs are cut into key ranges, and each range is merged with
a loser tree, so the index as a whole lists the captures of each URL in order
of time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matspark.llm.storage import new_folder, written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: An index entry: where a record lies, and the order of its capture.
ENTRY = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured", pa.string()),
        ("page_id", pa.int64()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("line", pa.int64()),
    ]
)
ENTRY_DDL = "url_key string, captured string, page_id bigint, file string, offset bigint, length bigint, line bigint"
RECORD_DDL = (
    "page_id bigint, url string, captured string, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, payload binary, index_part int, index_line bigint"
)


class LoserTree:
    """Merges sorted lists by replaying one path of matches for each item taken."""

    def __init__(self, runs: list[list]):
        self.runs = [iter(r) for r in runs]
        self.size = max(1, len(runs))
        self.heads = [next(r, None) for r in self.runs]
        # losers[i] is the run that lost the match at inner node i; losers[0] won them all
        self.losers = [-1] * self.size
        for run in range(len(runs)):
            self._replay(run)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _replay(self, run: int) -> None:
        node = (run + self.size) // 2
        while node:
            if self.losers[node] < 0:  # first round: wait here for an opponent
                self.losers[node] = run
                return
            if self._beats(self.losers[node], run):
                run, self.losers[node] = self.losers[node], run
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[run := self.losers[0]] is not None:
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._replay(run)


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels from the top level down, then path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").strip().lower()
    labels = host.removeprefix("www.").split(".")
    where = ",".join(reversed(labels)) + (f":{port}" if port and port not in (80, 443) else "")
    return (f"{where}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")).lower()


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(head: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 5, mtime=0)


def page_record(page_id: int | None, url: str | None, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    head = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", captured),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if url is not None:
        head.insert(3, ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return _record(head, http.encode() + (payload if refers_to is None else b""))


def parse_record(data: bytes) -> dict:
    """What a record of ``page_record`` says; a response's digest is taken from its payload."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    named = dict(re.findall(r"^([\w-]+): (.*?)\r?$", head.decode(), re.M))
    http, _, payload = block[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := named.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    response = named["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": named.get("WARC-Target-URI"),
        "captured": named["WARC-Date"],
        "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest(payload) if response else named["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": named["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if response else None,
    }


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_archives(
    pages: DataFrame, folder: str, captured: str, min_revisit_bytes: int = 0, records_per_file: int = 50_000
) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) below ``folder``.

    Returns the index entries, in sorted runs, one for each archive file. The
    payload is the html in UTF-8, empty if missing. Of equal payloads with at
    least ``min_revisit_bytes`` bytes, the page with the smallest id is a
    response and the others revisit it; so are pages without an id. Repeated
    rows of that smallest id are responses too.
    """
    slim = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    firsts = slim.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (F.octet_length("html") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = slim.join(firsts, "sha", "left").select(
        "page_id", "url", "html", F.when(revisits, F.col("first_id")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, entries, path, system = None, [], "", None

        def close() -> pa.RecordBatch:
            out.close()
            entries.sort(key=lambda e: (e["url_key"], e["captured"], e["page_id"] is None, e["page_id"]))
            for line, e in enumerate(entries):
                e["line"] = line
            return pa.RecordBatch.from_pylist(entries, ENTRY)

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    # a repeated attempt writes a new file; only entries of the one that counted are returned
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, local = _open(path)
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    out, entries = system.open_output_stream(local, compression=None), []
                    out.write(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", captured), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
                data = page_record(row["page_id"], row["url"], captured, row["html"].encode(), row["refers_to"])
                entries.append({"url_key": url_key(row["url"]), "captured": captured, "page_id": row["page_id"], "file": path, "offset": out.tell(), "length": len(data)})
                out.write(data)
                if len(entries) >= records_per_file:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return written(rows.mapInArrow(write, ENTRY_DDL), "archive-runs")


def merge_index(runs: DataFrame, entries_per_part: int = 500_000) -> DataFrame:
    """All index entries in global order of URL key, time and page id.

    ``index_part`` and ``index_line`` give the place of each. Parts are key
    ranges, cut by the whole order, so that one URL with many captures can span
    several; each merges its slices of the runs.
    """
    parts = max(runs.count() // entries_per_part + 1, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        slices: dict[str, list] = {}
        for batch in batches:
            for e in batch.to_pylist():
                order = (e["url_key"], e["captured"], e["page_id"] is None, e["page_id"] or 0, e["file"], e["line"])
                slices.setdefault(e["file"], []).append((order, e))
        merged = [e for _, e in LoserTree(list(slices.values()))]
        if merged:
            batch = pa.RecordBatch.from_pylist(merged, ENTRY)
            part = pa.array([TaskContext.get().partitionId()] * len(merged), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, part, pa.array(range(len(merged)), pa.int64())], [*ENTRY.names, "index_part", "index_line"]
            )

    order = ["url_key", "captured", F.col("page_id").asc_nulls_last(), "file", "line"]
    ranges = runs.repartitionByRange(parts, *order).sortWithinPartitions("file", "line")
    return written(ranges.mapInArrow(merge, f"{ENTRY_DDL}, index_part int, index_line bigint"), "archive-index")


def read_archives(index: DataFrame, payloads: bool = True, task_bytes: int = 4 << 20) -> DataFrame:
    """Read the records that ``index`` lists, front to back within each archive.

    Every task reads about ``task_bytes`` of compressed records, so that a large
    archive is shared out and small ones are read together.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("captured", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("index_part", pa.int32()), ("index_line", pa.int64())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for start in range(0, len(rows), 500):
                found = []
                for e in rows[start : start + 500]:
                    if e["file"] != path:
                        path = e["file"]
                        system, local = _open(path)
                        file = system.open_input_file(local)
                    record = parse_record(file.read_at(e["length"], e["offset"]))
                    if not payloads:
                        record["payload"] = None
                    found.append(record | {"index_part": e["index_part"], "index_line": e["index_line"]})
                yield pa.RecordBatch.from_pylist(found, schema)

    total = index.agg(F.sum("length")).first()[0] or 0
    entries = index.select("file", "offset", "length", "index_part", "index_line")
    spans = entries.repartitionByRange(total // task_bytes + 1, "file", "offset")
    return spans.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_DDL)


def archived(pages: DataFrame, captured: str, folder: str | None = None, min_revisit_bytes: int = 0, payloads: bool = True) -> DataFrame:
    """Archive ``pages``, index the captures and read every record back.

    ``folder`` must be one that all executors share; by default a new one below
    the shared checkpoint folder. An empty table gives no rows.
    """
    spark: SparkSession = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    return read_archives(merge_index(write_archives(pages, folder, captured, min_revisit_bytes)), payloads)

"""Writing pages as web archives, reading them back, and merging their indexes.

Pages are written as WARC records, each compressed by itself, into archives of at most
``ARCHIVE_PAGES`` pages.  Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
one with the largest page_id holds the payload; the others are revisit records that name it.  Every
archive is one capture run: its records are indexed in order of URL key and time.

Reading back yields one index row per record.  The runs are then merged into capture histories that
are globally ordered by URL key and time: rows are dealt by key range, and within a range the runs
go through a loser tree, which takes one comparison per level for every row.

A null html is an empty payload, and a null url an empty one.  Times come from the page_id, one second apart,
where the table has none.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.tables import kept
from sedge.session import output_dir
from sedge.sinks.files import open_output
from sedge.sources.files import absolute_uri
from sedge.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
ARCHIVE_PAGES = 2000
ARCHIVES_PER_TASK = 4
_START = int(datetime(2025, 1, 1, tzinfo=UTC).timestamp())
_SPAN = 1 << 28  # made-up times cover some eight years, whatever the ids
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = pa.schema([("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()),
                     ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64())])
_HISTORY = ("url_key string, captured_at timestamp, page_id long, record_type string, payload_bytes long, "
            "payload_digest string, refers_to long")


def url_key(url: str) -> str:
    """Host labels from the top down, then the path: captures of a site sort together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.strip().lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def record(page_id: int, url: str, captured_at: datetime, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record.  A revisit carries no payload but names the record that does."""
    taken = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
               ("WARC-Target-URI", " ".join(url.split())), ("WARC-Date", taken), ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("X-Payload-Length", str(len(payload)))]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        body += payload
    else:
        headers += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + body + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of every record of an uncompressed archive."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            headers = {}
            while (line := stream.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            yield headers, stream.read(int(headers["Content-Length"]))


def _index_row(headers: dict[str, str], body: bytes) -> dict:
    payload = body.partition(b"\r\n\r\n")[2]
    whole = headers["WARC-Type"] == "response"
    refers = headers.get("WARC-Refers-To")
    number = lambda name: int(name.strip("<>").rpartition(":")[2])
    return {"url_key": url_key(headers["WARC-Target-URI"]), "captured_at": datetime.fromisoformat(headers["WARC-Date"]),
            "page_id": number(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"],
            "payload_bytes": len(payload) if whole else int(headers["X-Payload-Length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if whole else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": number(refers) if refers else None}


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["page_id"]


def merge_runs(runs: Iterable[Iterator[dict]]) -> Iterator[dict]:
    """One ordered run from many, with a loser tree.

    Inner nodes hold the run that lost there; the winner of all is replaced by its run's next row,
    which replays only its own path to the root.
    """
    runs = list(runs)
    heads = [next(run, None) for run in runs]
    keys = [(row is None, _order(row) if row else ()) for row in heads]
    n = len(runs)
    losers = [-1] * n

    def replay(run: int) -> int:
        node = (run + n) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for the other half
                losers[node] = run
                return -1
            if (keys[losers[node]], losers[node]) < (keys[run], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, replay(run))
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = row = next(runs[winner], None)
        keys[winner] = (row is None, _order(row) if row else ())
        winner = replay(winner)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` as archives under ``folder``; returns one row ``archive, records`` each.

    ``captured_at`` dates the records if ``pages`` has it.  Without one, times are made up from the page ids.
    """
    folder = absolute_uri(folder)
    taken = F.timestamp_seconds(F.lit(_START) + F.pmod(F.col("page_id"), F.lit(_SPAN)))
    if "captured_at" in pages.columns:
        taken = F.coalesce(F.col("captured_at").cast("timestamp"), taken)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    facts = kept(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "payloads")
    holders = (facts.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .where("n > 1").select("digest", "holder"))
    verdicts = (facts.join(holders, "digest", "left")
                .select("page_id", "digest", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An archive is named after its first page, so a repeated task writes the same files again.
        rows = (row for batch in batches for start in range(0, batch.num_rows, 64) for row in batch.slice(start, 64).to_pylist())
        while part := list(islice(rows, 1)):
            archive, records = f"{folder}/{part[0]['page_id']:020d}.warc.gz", 0
            with open_output(archive) as stream:
                for row in chain(part, islice(rows, ARCHIVE_PAGES - 1)):
                    stream.write(gzip.compress(record(row["page_id"], row["url"] or "", row["taken"], row["payload"], row["digest"], row["refers_to"]), 3, mtime=0))
                    records += 1
            yield pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([records])], ["archive", "records"])

    return kept(pages.select("page_id", "url", taken.alias("taken"), payload.alias("payload")).join(verdicts, "page_id")
                .sortWithinPartitions("page_id").mapInArrow(write, "archive string, records long"), "archives")


def read_runs(archives: DataFrame) -> DataFrame:
    """The index of every archive: one ordered run each, with ``place`` counting its rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = fs.FileSystem.from_uri(archive)
                with system.open_input_stream(path, compression=None) as file, gzip.open(file) as stream:
                    rows = sorted((_index_row(*x) for x in read_records(stream)), key=_order)
                index = pa.RecordBatch.from_pylist(rows, schema=_FIELDS)
                yield pa.RecordBatch.from_arrays([pa.array([archive] * len(rows), pa.string()), pa.array(range(len(rows)), pa.int64()), *index.columns],
                                                 ["archive", "place", *_FIELDS.names])

    # A named number of partitions, or a few short file names would be read by one task.
    tasks = -(-archives.count() // ARCHIVES_PER_TASK) or 1
    return archives.select("archive").repartition(tasks, "archive").mapInArrow(read, f"archive string, place long, {_HISTORY}")


def capture_histories(runs: DataFrame) -> DataFrame:
    """All runs merged: partitions follow one another in order of URL key and time, and so do their rows."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_archive: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:  # sorted by archive and place, so each run arrives in order
            start = 0
            for archive, same in groupby(batch.column("archive").to_pylist()):
                length = sum(1 for _ in same)
                by_archive.setdefault(archive, []).append(batch.slice(start, length).select(_FIELDS.names))
                start += length
        merged: list[dict] = []
        for row in merge_runs((row for part in parts for row in part.to_pylist()) for parts in by_archive.values()):
            merged.append(row)
            if len(merged) == 4096:
                yield pa.RecordBatch.from_pylist(merged, schema=_FIELDS)
                merged = []
        if merged:
            yield pa.RecordBatch.from_pylist(merged, schema=_FIELDS)

    return runs.repartitionByRange("url_key", "captured_at").sortWithinPartitions("archive", "place").mapInArrow(merge, _HISTORY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to an archive and read back, in order of URL key and time."""
    archives = write_archives(read_table(spark, folder, "pages"), f"{output_dir(spark, 'web_archives')}/files")
    return capture_histories(kept(read_runs(archives), "capture_runs"))

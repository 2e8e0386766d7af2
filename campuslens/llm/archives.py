"""Web captures as WARC archives, and their index in global order."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100  # shorter payloads are stored again rather than referred to
# Archives are read whole, so files hold at most this many records.
FILE_RECORDS = 4_000
CAPTURED = "2024-01-01T00:00:00Z"

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CAPTURE = "urn:capture:"
_INDEX = ("url_key string, captured string, capture_id bigint, url string, record_type string, refers_to bigint, "
          "payload_bytes bigint, payload_digest string, file string, offset bigint, length bigint")


def _record(kind: Column, block: Column) -> Column:
    """A WARC record without the two line ends that close it."""
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    revisit = kind == "revisit"
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit(f"WARC-Record-ID: <{_CAPTURE}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), clean), F.concat(F.lit("WARC-Date: "), F.col("captured")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("n_bytes").cast("string")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_CAPTURE}"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured: str | Column = CAPTURED) -> None:
    """Write a WARC record for each page into archive files under ``folder``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the
    one with the smallest id is stored as a response; the others become
    revisits that refer to it and carry no payload.  Digests are SHA-256.

    A NULL payload is empty, a NULL URL an empty one.  Rows without an id are
    always responses.  Of repeated rows with the smallest id each is a response.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    when = F.lit(captured) if isinstance(captured, str) else captured
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        when.alias("captured"), F.sha2(html.cast("binary"), 256).alias("digest"),
                        F.octet_length(html).alias("n_bytes"))
    # the first capture of each payload, from digests alone; a payload shared by many pages is counted before the shuffle
    firsts = (rows.filter(F.col("n_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("id").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(firsts, "digest", "left")
    kind = F.when(F.col("first") < F.col("id"), "revisit").otherwise("response")
    block = F.concat(F.lit(_HTTP), F.when(kind == "revisit", "").otherwise(F.col("html")))
    (rows.select(_record(kind, block).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(folder))


def url_key(url: str) -> str:
    """A URL's sort key: host labels from the top domain down, then path and query.

    Scheme, port, user, ``www.`` and fragment don't count, nor does upper case in the host.
    """
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.strip()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path


def _number(uri: str | None) -> int | None:
    text = (uri or "").strip("<>").removeprefix(_CAPTURE)
    return int(text) if text.lstrip("-").isdigit() else None


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of whole archive files, each file a run in the order of the index."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            data, at, found = content.as_buffer().to_pybytes(), 0, []
            if data.startswith(b"\x1f\x8b"):
                data = gzip.decompress(data)
            while at < len(data):
                head = data.index(b"\r\n\r\n", at)
                fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:] if ": " in line)
                size = int(fields["Content-Length"])
                url = fields.get("WARC-Target-URI", "")
                found.append({
                    "url_key": url_key(url), "captured": fields["WARC-Date"], "capture_id": _number(fields["WARC-Record-ID"]),
                    "url": url, "record_type": fields["WARC-Type"], "refers_to": _number(fields.get("WARC-Refers-To")),
                    "payload_bytes": int(fields["WARC-Payload-Length"]),
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                    "file": path, "offset": at, "length": head + 4 + size - at})
                at = head + 4 + size + 4
            found.sort(key=_order)
            yield pa.RecordBatch.from_pylist(found, _ARROW)


_ARROW = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string())
                    for name, kind in (field.split() for field in _INDEX.split(", "))])


def _order(entry: dict) -> tuple:
    """URL key, time, then id; entries without an id come last."""
    number = entry["capture_id"]
    return entry["url_key"], entry["captured"], number is None, number or 0, entry["file"], entry["offset"]


class LoserTree:
    """Merges sorted runs; each step replays only the path of the run that won last."""

    def __init__(self, runs: list[list[dict]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [self._next(k) for k in range(len(runs))]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for k in range(len(runs)):
            self._replay(k)

    def _next(self, run: int) -> tuple | None:
        entry = next(self.runs[run], None)
        return None if entry is None else (_order(entry), run, entry)

    def _wins(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        return a is not None and (b is None or a[:2] < b[:2])

    def _replay(self, run: int) -> None:
        """Carry ``run`` to the root; what it loses to goes on in its place.  Empty places are filled first."""
        node = (run + len(self.losers)) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self._wins(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[dict]:
        while self.winner >= 0 and (head := self.heads[self.winner]) is not None:
            yield head[2]
            self.heads[self.winner] = self._next(self.winner)
            self._replay(self.winner)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key range in order: its sorted pieces of all files are merged."""
    runs: list[list[dict]] = []
    for batch in batches:
        for entry in batch.to_pylist():
            if not runs or _order(entry) < _order(runs[-1][-1]):
                runs.append([])
            runs[-1].append(entry)
    held: list[dict] = []
    for entry in LoserTree(runs):
        held.append(entry)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, _ARROW)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, _ARROW)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back as an index of captures, ordered by URL key, time and id.

    Every archive file gives a sorted run.  Runs are dealt out by ranges of
    the whole sort key, so that even the captures of one URL spread over
    tasks, and each range merges its pieces; ranges follow one another, which
    puts every URL's history in order.  An entry has the record's type,
    target, payload size and digest, and its file, offset and length; places
    in a compressed file are those of its decompressed bytes.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    entries = files.mapInArrow(_entries, _INDEX)
    return entries.repartitionByRange("url_key", "captured", "capture_id", "offset").mapInArrow(_merged, _INDEX)

"""WARC archives: write captures as records, read them back and reassemble.

Archives are plain files written and read by Spark's text source, whose line
separator is the end of a record, so they live in any store that Spark reaches
and a reader never holds more than one record. Payloads travel in chunked
transfer framing; long ones are cut into a response and continuation records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.session import checkpointed

END, VERSION = "\r\n\r\n", b"WARC/1.1"
RECORD = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"
#: The fields of a continuation that reassembly needs.
SEGMENT = "origin string, number int, total long, head string, block binary"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer framing. A chunk also ends inside each
    ``WARC/1.1``, so no payload can look like the start of a record."""
    parts, out = payload.split(VERSION), []
    for i, part in enumerate(parts):
        whole = (VERSION[4:] if i else b"") + part + (VERSION[:4] if i < len(parts) - 1 else b"")
        out += [whole[k:k + size] for k in range(0, len(whole), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in out) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Undo chunked transfer framing; raises ValueError on broken framing."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
        if len(out[-1]) < size or body[at - 2:at] != b"\r\n":
            raise ValueError("broken chunk")


def _records(page, url, payload: bytes, digest: str, refers_to, run: str, segment: int, chunk: int) -> Iterator[bytes]:
    name = "" if page is None else str(page)
    target = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "").replace("WARC/", "WARC%2F")
    own = f"<urn:page:{name}#{run}>"
    head = [f"WARC-Record-ID: {own}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()
        lines = ["WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", *head]
        yield _record(lines, block)
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload, chunk)
    cuts = [block[k:k + segment] for k in range(0, len(block), segment)]
    yield _record(["WARC-Type: response", *head, *["WARC-Segment-Number: 1"] * (len(cuts) > 1)], cuts[0])
    for n, cut in enumerate(cuts[1:], 2):
        last = [f"WARC-Segment-Total-Length: {len(block)}"] * (n == len(cuts))
        yield _record(["WARC-Type: continuation", f"WARC-Record-ID: <urn:page:{name}#{run}.{n}>", f"WARC-Segment-Origin-ID: {own}", f"WARC-Segment-Number: {n}", *last], cut)


def _record(lines: list[str], block: bytes) -> bytes:
    return b"\r\n".join([VERSION, *(x.encode() for x in lines), b"Content-Length: %d" % len(block), b"", block])


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, segment_bytes: int = 1 << 16,
                   chunk_bytes: int = 1 << 14) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html, anything
    else) as WARC files under the new folder ``path``.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, that with
    the largest page_id is a response and the others are revisits of it;
    shorter payloads are all responses. Null html is an empty payload. Rows
    without a page_id revisit others but are never revisited. Blocks beyond
    ``segment_bytes`` are cut into continuation records.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    # Only payloads that occur more than once need a row here.
    repeated = checkpointed(rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
                            .agg(F.max("page_id").alias("keep"), F.count("*").alias("n"))
                            .where("n > 1 and keep is not null").drop("n"))
    refers = F.when(~F.col("keep").eqNullSafe(F.col("page_id")), F.col("keep"))
    found = rows.join(repeated, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in ("page_id", "url", "html", "refers_to")))
            for page, url, html, refers_to in rows:
                page, refers_to = (None if x is None else int(x) for x in (page, refers_to))
                payload, n = html.encode(), n + 1
                yield pd.DataFrame({"record": list(_records(page, url, payload, _digest(payload), refers_to, f"{task}.{n}", segment_bytes, chunk_bytes))})

    # The ids are kept as text: pandas would turn a column with nulls into floats.
    sent = found.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    (sent.mapInPandas(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _parsed(record: bytes) -> tuple[dict[str, str], bytes, bool]:
    """Header fields, block and whether the block has its stated length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")) if v}
    size = int(fields.get("content-length", "-1"))
    return fields, rest[:size], 0 <= size <= len(rest)


def _page(uri: str | None) -> int | None:
    found = re.match(r"<urn:page:(-?\d+)[#>]", uri or "")
    return int(found[1]) if found else None


def _capture(fields: dict[str, str], block: bytes, whole: bool) -> tuple:
    http, _, body = block.partition(b"\r\n\r\n")
    stated, kind = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-type")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    if kind == "revisit":
        return _page(fields.get("warc-record-id")), None, int(length[1]) if length else None, stated, kind, _page(fields.get("warc-refers-to")), whole
    try:
        body = dechunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", http) else body
    except ValueError:
        whole = False
    digest = _digest(body)
    return _page(fields.get("warc-record-id")), body, len(body), digest, kind, None, whole and digest == (stated or digest)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")])
    return out.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` into one row per capture.

    Returns page_id, payload (null for revisits), payload_bytes,
    payload_digest, record_type, refers_to and intact. Continuations are
    grouped by their origin, ordered by segment number and checked against the
    stated total length; intact is false where that, the framing or the digest
    does not hold, and the payload is then what could be read.
    """
    # Split at the version line: no block holds it, and unlike the empty lines
    # before it, it can't begin within itself.
    lines = spark.read.option("lineSep", "WARC/1.1\r\n").text(path).select(F.col("value").cast("binary").alias("record"))
    in_parts = F.coalesce(F.position(F.lit(b"WARC-Segment-Number:"), F.col("record")) > 0, F.lit(False))

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_capture(*_parsed(r)) for r in batch.record if r.strip()]
            yield _frame(rows)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for record in batch.record:
                fields, block, whole = _parsed(record)
                first = fields.get("warc-segment-origin-id") is None
                rows.append((fields.get("warc-segment-origin-id") or fields.get("warc-record-id"), int(fields.get("warc-segment-number", 1)),
                             int(fields.get("warc-segment-total-length", -1 if whole else -2)), record[:record.index(b"\r\n\r\n")].decode("utf-8", "replace") if first else None, block))
            yield pd.DataFrame(rows, columns=["origin", "number", "total", "head", "block"])

    def reassemble(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("number")
        block, total, head = b"".join(parts.block), int(parts.total.max()), parts["head"].dropna()
        fields = _parsed(head.iloc[0].encode() + b"\r\n\r\n")[0] if len(head) else {}
        whole = list(parts.number) == list(range(1, len(parts) + 1)) and total in (len(block), -1 if len(parts) == 1 else len(block)) and int(parts.total.min()) > -2
        return _frame([_capture(fields, block, whole)])

    return (lines.where(~in_parts).mapInPandas(single, RECORD)
            .unionByName(lines.where(in_parts).mapInPandas(segments, SEGMENT)
                         .groupBy("origin").applyInPandas(reassemble, RECORD)))

"""Web archives: writing WARC records with an index, and reading selected records back by byte ranges."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitlane.llm.storage import new_folder, written

#: Smaller payloads are stored again instead of being referred to.
MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 1 << 30
_READ_GAP, _READ_BYTES = 1 << 16, 1 << 23
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, url string, digest string, page_id long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:x-page:{page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,-./:;=?@[]_~")
    head["WARC-Payload-Digest"] = f"sha256:{digest}"
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": _PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


@F.pandas_udf(StringType())
def _sha256(pages: pd.Series) -> pd.Series:
    return pages.map(lambda p: hashlib.sha256(p.encode()).hexdigest())


def write_archives(pages: DataFrame, folder: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page and return the index: file, offset, length, url, digest, page_id.

    Of equal payloads of at least 100 bytes the page with the smallest id is
    stored as a response and the others as revisits of it.  Null pages have
    an empty payload; rows repeated with the same id are all responses.
    Every task writes files of its own, each record a gzip member, and only
    files of tasks that succeeded are in the index, so lost executors leave
    no half-written archive in it.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(pages[page_id].cast("long").alias("page_id"), pages[url].alias("url"), body.alias("html"), _sha256(body).alias("digest"))
    sizes = written(rows.select("page_id", "digest", F.octet_length("html").alias("size")), "payloads").where(F.col("size") >= MIN_REVISIT_BYTES)
    first = written(sizes.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-payloads")
    revisits = sizes.join(first, "digest").where("NOT page_id <=> refers_to").select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct()
    linked = rows.join(revisits.hint("shuffle_hash"), F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")

    def write(batches):
        store, root = _store(folder)
        entries, file, out, at = [], None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    file = f"{uuid.uuid4().hex}.warc.gz"
                    out, at = store.open_output_stream(f"{root}/{file}", compression=None), 0
                number = None if pd.isna(row.page_id) else int(row.page_id)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                record = _record(number, row.url, row.html.encode(), row.digest, None if pd.isna(row.refers_to) else int(row.refers_to), date)
                data = packer.compress(record) + packer.flush()
                out.write(data)
                entries.append((f"{folder}/{file}", at, len(data), row.url, row.digest, number))
                at += len(data)
                if at >= MAX_ARCHIVE_BYTES:
                    out.close()
                    out = None
            if len(entries) >= 10_000 and out is None:
                yield _frame(entries, INDEX)
                entries = []
        if out is not None:
            out.close()
        if entries:
            yield _frame(entries, INDEX)

    columns = [F.col(c).cast("string").alias(c) if c in ("page_id", "refers_to") else c for c in ("page_id", "url", "html", "digest", "refers_to")]
    return written(linked.select(columns).mapInPandas(write, INDEX), "archive-index")


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")], dtype=object)
    return frame


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")

    def number(name):
        found = re.search(r"<urn:x-page:(\d+|-\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), size, digest, None if fields["WARC-Type"] == "revisit" else payload


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (or any selection of its rows) names.

    Index rows are put in the order of file and offset, so each task reads
    neighbouring records in one go: ranges with small gaps are joined up to
    8 MB.  Only the index is shuffled.  The size and digest of a revisit are
    those of the full payload; its payload is null.
    """
    def read(batches):
        for batch in batches:
            rows, at = list(batch.itertuples(index=False)), 0
            found, held, current, source = [], 0, None, None
            while at < len(rows):
                start, end, stop = rows[at].offset, rows[at].offset + rows[at].length, at + 1
                while (stop < len(rows) and rows[stop].file == rows[at].file and 0 <= rows[stop].offset - end <= _READ_GAP
                       and rows[stop].offset + rows[stop].length - start <= _READ_BYTES):
                    end, stop = rows[stop].offset + rows[stop].length, stop + 1
                if rows[at].file != current:
                    store, path = _store(rows[at].file)
                    current, source = rows[at].file, store.open_input_file(path)
                data = source.read_at(int(end - start), int(start))
                for row in rows[at:stop]:
                    page, kind, refers_to, size, digest, payload = _parsed(zlib.decompress(data[row.offset - start:row.offset - start + row.length], 31))
                    found.append((page, row.url, kind, refers_to, size, digest, payload))
                    held += size
                    if held > _READ_BYTES:
                        yield _frame(found, RECORD)
                        found, held = [], 0
                at = stop
            if found:
                yield _frame(found, RECORD)

    return index.select("file", "offset", "length", "url").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)

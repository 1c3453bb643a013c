"""WARC archives with a two-level capture index.

Each task writes one archive file, a compressed member per record. Pages whose
payload another page has too are written as revisits of it. The index sorts
captures by reversed-host URL key into compressed blocks. A sparse directory
holds the first key of each block, so a lookup is a binary search in the
directory, one read of a block and one of the record.

Files are reached through their file system's address, so archives may lie on
any store that all executors share. A task that is run again writes new files;
only those named by the finished task are ever read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import materialise, shared_path

BLOCK_CAPTURES = 500
_EOL = "\r\n"
_CAPTURE = "key string, file string, offset long, length long"
_RECORD = "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"


def url_key(url: str | None, page_id: str | None) -> str:
    """Sort key of a capture: host parts reversed, then path and query, then the page's id."""
    try:
        parts = urlsplit((url or "").strip())
        host, rest = parts.hostname or "", parts.path + ("?" + parts.query if parts.query else "")
    except ValueError:  # not a URL: the text itself is the key
        host, rest = "", url or ""
    key = ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + (rest or "/")
    return "".join(key.split()) + " " + (page_id or "")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _read(path: str, offset: int, length: int) -> bytes:
    """A range of a file."""
    store, name = _store(path)
    with store.open_input_file(name) as f:
        return f.read_at(length, offset)


def write_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed WARC record holding an HTTP response; a revisit leaves its payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}Content-Length: {len(payload)}{_EOL}{_EOL}".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    head += [f"WARC-Target-URI: {' '.join(url.split())}"] if url is not None else []
    head += [f"WARC-Page-ID: {page_id}"] if page_id is not None else []
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To-Page-ID: {refers_to}"]
    return gzip.compress((_EOL.join(head) + _EOL * 2).encode() + block + (_EOL * 2).encode(), 6, mtime=0)


def read_record(data: bytes) -> dict:
    """The fields of one compressed record. A response's payload is checked against its digest."""
    head, _, rest = gzip.decompress(data).partition((_EOL * 2).encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split(_EOL)[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition((_EOL * 2).encode())
    size = int(dict(line.split(": ", 1) for line in http.decode().split(_EOL)[1:])["Content-Length"])
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record of {fields.get('WARC-Target-URI')}")
    return {"page_id": fields.get("WARC-Page-ID"), "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": fields.get("WARC-Refers-To-Page-ID")}


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_bytes: int = 0) -> DataFrame:
    """Write every page to an archive under ``path``; returns its captures (key, file, offset, length).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    greatest id is a response and the others revisit it. NULL payloads are empty.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    last = (read.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n"))
            .where("n > 1 AND last IS NOT NULL"))
    revisits = (read.select("id", "digest").join(last, "digest").where("NOT id <=> last")
                .select(F.concat_ws(" ", "digest", F.col("id").cast("string")).alias("entry"), F.col("last").cast("string").alias("refers_to")).distinct())
    rows = (read.withColumn("entry", F.concat_ws(" ", "digest", F.col("id").cast("string"))).join(revisits, "entry", "left")
            .select(F.col("id").cast("string").alias("page_id"), "url", "html", "refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            captures = []
            for page_id, url, text, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None:
                    store.create_dir(folder)
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                record = write_record(page_id, url, text.encode("utf-8"), refers_to)
                out.write(record)
                captures.append((url_key(url, page_id), f"{path}/{name}", offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(captures, columns=["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    return materialise(rows.mapInPandas(write, _CAPTURE), "captures")


def write_index(captures: DataFrame, path: str, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Sort captures into compressed blocks under ``path``.

    Each range of keys has a file of blocks and a file with its part of the
    directory. Returns one row per range: (first, last, file).
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(path)
        name, lines, blocks, offset, out = uuid.uuid4().hex, [], [], 0, None

        def close_block() -> int:
            data = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(data)
            blocks.append(f"{lines[0].split(chr(9))[0]}\t{offset}\t{len(data)}")
            lines.clear()
            return offset + len(data)

        end = ""
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(folder)
                    out = store.open_output_stream(f"{folder}/{name}.blocks", compression=None)
                lines.append("\t".join(map(str, row)))
                end = row[0]
                if len(lines) == block_captures:
                    offset = close_block()
        if out is not None:
            if lines:
                close_block()
            out.close()
            with store.open_output_stream(f"{folder}/{name}.directory", compression=None) as f:
                f.write("\n".join(blocks).encode())
            yield pd.DataFrame([(blocks[0].split("\t")[0], end, f"{path}/{name}")], columns=["first", "last", "file"])

    ranges = captures.repartitionByRange("key").sortWithinPartitions("key")
    return materialise(ranges.mapInPandas(write, "first string, last string, file string"), "capture-ranges")


@lru_cache(maxsize=4)
def _directory(file: str) -> tuple[list[str], list[tuple[int, int]]]:
    store, name = _store(f"{file}.directory")
    with store.open_input_stream(name, compression=None) as f:
        rows = [line.split("\t") for line in f.read().decode().split("\n")]
    return [r[0] for r in rows], [(int(r[1]), int(r[2])) for r in rows]


@lru_cache(maxsize=4)
def _block(file: str, offset: int, length: int) -> tuple[list[str], list[list[str]]]:
    rows = [line.split("\t") for line in gzip.decompress(_read(f"{file}.blocks", offset, length)).decode().split("\n")]
    return [r[0] for r in rows], rows


def find_capture(file: str, key: str) -> tuple[str, int, int] | None:
    """(archive, offset, length) of the first capture with this key in one range of the index."""
    firsts, places = _directory(file)
    # Equal keys may begin in the block before the first one that starts with them.
    for i in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
        keys, rows = _block(file, *places[i])
        at = bisect_left(keys, key)
        if at < len(keys) and keys[at] == key:
            return rows[at][1], int(rows[at][2]), int(rows[at][3])
    return None


def look_up(wanted: DataFrame, ranges: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The archived record of each wanted (page id, url); those never captured give no row.

    There is one range per partition of the index, which bounds what every task
    holds of the ranges.
    """
    known = sorted(map(tuple, ranges.collect()))
    firsts = [r[0] for r in known]

    @F.pandas_udf("string")
    def key(urls: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([url_key(u, i) for u, i in zip(urls.where(urls.notna(), None), ids.where(ids.notna(), None))], dtype=object)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k in batch["key"]:
                i = max(0, bisect_right(firsts, k) - 1)
                if known and (place := find_capture(known[i][2], k)):
                    out.append(read_record(_read(*place)))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in _RECORD.split(", ")])

    keys = wanted.select(key(F.col(url_col).cast("string"), F.col(id_col).cast("string")).alias("key"))
    # Keys are small but each costs reads, so their tasks are not merged by size.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInPandas(read, _RECORD)


def archive_and_read_back(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                          min_bytes: int = 0) -> DataFrame:
    """Archive all pages and return the record that the index finds for each.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to``. Rows that share id and url are each found, as the first such
    capture. NULL ids and urls stay NULL; an empty table gives no rows.
    """
    path = shared_path(pages.sparkSession, "archive")
    ranges = write_index(write_archives(pages, path, id_col, url_col, html_col, min_bytes), f"{path}/index")
    id_type = pages.schema[id_col].dataType
    return look_up(pages, ranges, id_col, url_col).select(
        F.col("page_id").cast(id_type).alias("page_id"), "url", "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))

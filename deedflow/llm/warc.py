"""Web archives: pages written as WARC records, and records read back through an index.

Every record is a gzip member of its own, so it can be read without the rest of its file.
Writing returns the index (file, offset, length, URL, digest). Reading starts from it: the
selected records are sorted by file and offset, neighbouring ones are read as one range, and
each range is parsed on its own.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.sources.workspace import store, work_path

REVISIT_BYTES = 1000
_INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string"
_RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    revisit_bytes: int = REVISIT_BYTES, file_bytes: int = 64 << 20,
) -> DataFrame:
    """Writes one record per row below ``folder`` (a path or URI all executors reach); returns the index.

    Of equal payloads of at least ``revisit_bytes``, the largest id becomes the response and the
    others revisit records that name it. NULL bodies are empty payloads, a NULL URL gives a
    record without one. Rows repeated with the response's id are responses too. A row without an id
    is never named by others and comes back without one. All records carry the time of this call.
    Other columns are not read. A task that is run again writes new files; the index names only those that count.
    """
    body = F.coalesce(F.col(body_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), body.alias("body"))
    digest = F.sha1(F.encode("body", "UTF-8"))
    groups = rows.filter(F.octet_length("body") >= revisit_bytes).groupBy(digest.alias("digest")).agg(
        F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1").select("digest", "response")
    marked = rows.withColumn("digest", digest).join(groups, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "body", "digest",
        F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")).cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        target.create_dir(base, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page, url, text, sha, refers in batch.itertuples(index=False, name=None):
                if out is None or offset >= file_bytes:
                    if out:
                        out.close()
                    name, offset = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                    out = target.open_output_stream(name, compression=None)
                member = gzip.compress(_record(page, url, date, text.encode(), sha, refers), 3, mtime=0)
                out.write(member)
                index.append((int(page) if isinstance(page, str) else None, url, name, offset, len(member), sha))
                offset += len(member)
            yield pd.DataFrame(index, columns=["page_id", "url", "file", "offset", "length", "payload_digest"]).astype({"page_id": "Int64"})
        if out:
            out.close()

    return store(marked.mapInPandas(write, _INDEX), "archive-index")


def _record(page, url, date: str, payload: bytes, sha: str, refers) -> bytes:
    revisit = isinstance(refers, str)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = f"urn:page:{page}" if isinstance(page, str) else f"urn:uuid:{uuid.uuid4()}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if isinstance(url, str):
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    head.append(f"WARC-Payload-Digest: sha1:{sha}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_archive(index: DataFrame, folder: str, gap: int = 64 << 10, range_bytes: int = 8 << 20, task_bytes: int = 16 << 20) -> DataFrame:
    """The records that ``index`` selects, in full; an empty index gives no records.

    Records less than ``gap`` bytes apart are fetched in one read of at most ``range_bytes``
    (or one record), and there is a task for about ``task_bytes`` of records. Payloads are checked against their digests; a damaged record raises.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for batch in batches:
            places = batch[["file", "offset", "length"]].sort_values(["file", "offset"]).to_numpy().tolist()
            at = 0
            while at < len(places):
                file, begin, length = places[at]
                end, to = begin + length, at + 1
                while to < len(places) and places[to][0] == file and places[to][1] - end <= gap and (
                        places[to][1] + places[to][2] - begin <= range_bytes):
                    end = max(end, places[to][1] + places[to][2])
                    to += 1
                with source.open_input_file(file) as stream:
                    data = stream.read_at(end - begin, begin)
                yield pd.DataFrame([_parse(gzip.decompress(data[o - begin:o - begin + n])) for _, o, n in places[at:to]],
                                   columns=[c.split()[0] for c in _RECORD.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})
                at = to

    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // task_bytes
    near = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return near.mapInPandas(read, _RECORD)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn.startswith("<urn:page:") else None
    refers = number(fields["WARC-Refers-To"]) if kind == "revisit" else None
    return (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, size, digest, refers,
            payload if kind == "response" else None)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to an archive in the shared folder and read back from it."""
    folder = work_path(spark, "archive-" + uuid.uuid4().hex)
    index = write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(index, folder).drop("payload", "url")

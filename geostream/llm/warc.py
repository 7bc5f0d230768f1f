"""WARC archives without repeated payloads.

Headers are shuffled by payload digest. Of the records with one payload, that of
the smallest page id stays a response; all others, and revisit records that came
in as such, become revisits that refer to it. The archives are then written with
fresh headers, and a payload is stored once.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.session import run_folder
from geostream.sources.tables import read_table

#: Records with smaller payloads are all kept as responses.
LEAST_BYTES = 0
#: A new archive file is begun after so many bytes.
FILE_BYTES = 1_000_000_000
RECORDS = "page_id bigint, url string, record_type string, digest string, payload_bytes bigint, refers_to bigint, payload binary, payload_digest string"
#: Record ids of responses are UUIDs of page id and payload digest under this name, so a revisit can name its response's record.
RECORD_NAMES = uuid.UUID("8d2f2a52-5a8e-4d0c-9f0e-3b1f6c7c2a11")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as response records. The payload is the page in UTF-8; a null page has an empty one."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    return rows.select("page_id", "url", F.lit("response").alias("record_type"), F.sha1("payload").alias("digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.lit(None).cast("bigint").alias("refers_to"), "payload")


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``records`` with one response for each payload; the rest are revisits of it, without payload but with its url.

    Records with payloads under ``least_bytes`` stay as they were, and so does a
    revisit whose response isn't among the records. A null page id comes after
    all others. Of equal records one is the response.
    """
    columns = ["page_id", "url", "record_type", "digest", "payload_bytes", "refers_to", "payload"]
    no_url = F.lit(None).cast("string").alias("refers_url")
    small = records.where(F.col("payload_bytes") < least_bytes).select(*columns, no_url)
    rows = records.where(F.col("payload_bytes") >= least_bytes).withColumn("who", F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url"))
    full = rows.where("record_type = 'response'")
    # Copies of a payload are dropped before the shuffle, so a page copied everywhere travels once from each task.
    first = full.groupBy("digest").agg(F.min("who").alias("who"), F.max("payload_bytes").alias("payload_bytes"), F.first("payload").alias("payload"))
    nobody = F.lit(None).cast("bigint")
    responses = first.select("who.page_id", "who.url", F.lit("response").alias("record_type"), "digest", "payload_bytes", nobody.alias("refers_to"), "payload", no_url)

    # The others need their headers only. Equal headers are counted, and written that often.
    headers = rows.groupBy("digest", "who", "payload_bytes", "record_type", "refers_to").agg(F.count(F.lit(1)).alias("n"))
    headers = headers.join(full.groupBy("digest").agg(F.min("who").alias("first")), "digest", "left")
    is_first = F.coalesce((F.col("record_type") == "response") & F.col("who").eqNullSafe(F.col("first")), F.lit(False))
    again = headers.withColumn("n", F.col("n") - is_first.cast("long")).where("n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    refers = F.when(F.col("first").isNotNull(), F.col("first.page_id")).otherwise(F.col("refers_to"))
    revisits = again.select("who.page_id", "who.url", F.lit("revisit").alias("record_type"), "digest", "payload_bytes", refers.alias("refers_to"), F.lit(None).cast("binary").alias("payload"), F.col("first.url").alias("refers_url"))
    return responses.unionByName(revisits).unionByName(small)


def response_id(page_id: int | None, digest: str) -> str:
    """The record id of the response with this page id and payload."""
    return f"<urn:uuid:{uuid.uuid5(RECORD_NAMES, f'{page_id} {digest}')}>"


def _uri(url: str | None) -> str | None:
    return None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC/1.1 record with headers of its own."""
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"")
    head = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": response_id(row["page_id"], digest) if row["record_type"] == "response" else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Page-ID": row["page_id"],
        "WARC-Target-URI": _uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": PROFILE if row["record_type"] == "revisit" else None,
        "WARC-Refers-To": None if row["refers_to"] is None else response_id(row["refers_to"], digest),
        "WARC-Refers-To-Target-URI": _uri(row["refers_url"]),
        "WARC-Refers-To-Date": None if row["refers_url"] is None else date,
        "WARC-Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write records as ``.warc.gz`` files below ``path``, each record compressed by itself.

    Returns the table of finished files (path, records), which is also kept as
    ``path/files``. Files that a lost or repeated task left behind aren't in it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for first in rows:
            name, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
                while first is not None:
                    packed = gzip.compress(record_bytes(first, date), 4)
                    out.write(packed)
                    size, n = size + len(packed), n + 1
                    first = next(rows, None) if size < file_bytes else None
            yield pa.RecordBatch.from_arrays([pa.array([f"{path}/{name}"]), pa.array([n], pa.int64())], ["path", "records"])

    if "refers_url" not in records.columns:
        records = records.withColumn("refers_url", F.lit(None).cast("string"))
    records.select("page_id", "url", "record_type", "digest", "payload_bytes", "refers_to", "payload", "refers_url").mapInArrow(write, "path string, records bigint").write.parquet(f"{path}/files")
    return records.sparkSession.read.parquet(f"{path}/files")


def parse_records(stream) -> Iterator[dict]:
    """The response and revisit records of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if head["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
        number = lambda k: int(head[k]) if k in head else None
        digest = head["warc-payload-digest"].partition(":")[2]
        yield {
            "page_id": number("warc-page-id"),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "digest": base64.b32decode(digest).hex(),
            "payload_bytes": length if revisit else len(payload),
            "refers_to": number("warc-refers-to-page-id"),
            "payload": None if revisit else payload,
            "payload_digest": digest,
        }


def read_archives(files: DataFrame, batch_rows: int = 64) -> DataFrame:
    """The records of the archives named in ``files.path``, each file read as a stream.

    Besides the columns of :func:`page_records` there is ``payload_digest``: the
    SHA-1 in base 32, as the archive has it.
    """
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    records = parse_records(stream)
                    while rows := list(islice(records, batch_rows)):
                        yield pa.RecordBatch.from_pylist(rows, kind)

    tasks = max(1, min(files.count(), 10_000))
    return files.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, read the archives back, and tell how each page is kept."""
    pages = page_records(read_table(spark, data_dir, "pages"))
    back = read_archives(write_archives(resolve_revisits(pages), f"{run_folder(spark, 'warc')}/archives"))
    return back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

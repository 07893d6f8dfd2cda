"""Web archives (WARC) with a two-level capture index.

Tasks write pages as gzip members to archives in the shared store. A capture's key is
its URL with the host reversed, then its id, so a site's pages stand together. Sorted
keys are cut into compressed blocks, and a sparse directory beside each index file
has every block's first key. A lookup searches the directory and the block by
bisection, then reads just the record's bytes.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm import store
from rollcall.session import new_work_folder

#: Payloads from this size on are stored once.
LEAST_SHARED = 100
BLOCK_LINES = 1000
#: Archive bytes that one task reads back, about, and the size of the stretches it gets.
READ_BYTES, STRETCH_BYTES = 128 << 20, 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/:?#]*)(?::[0-9]*)?([^#]*)"


def capture_key(url: Column, page: Column) -> Column:
    """Reversed host, path and query, then the id: ``com,example)/a?b 00000000000000000012``."""
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, URL, 1)), r"\.")), ",")
    place = F.regexp_replace(F.regexp_extract(url, URL, 2), r"\s", "%20")
    return F.concat(host, F.lit(")"), place, F.lit(" "), F.lpad(F.coalesce(page.cast("string"), F.lit("")), 20, "0"))


def _record(kind: str, date: str, url: str, page, payload: bytes, digest: str, refers_to, refers_to_url: str) -> bytes:
    """A record that holds the page as an HTTP response; a revisit holds only the response's head.

    Page and Refers-To-Page are this library's own fields.
    """
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date, "WARC-Target-URI": url or "about:blank",
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    if page is not None:
        fields["Page"] = page
    if kind == "revisit":
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": refers_to_url or "about:blank", "WARC-Refers-To-Date": date, "Refers-To-Page": refers_to}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write(pages: DataFrame, folder: str, id_col: str, url_col: str = "url", payload_col: str = "html") -> None:
    """Archive every row below ``folder``, a new folder of the shared store, and index it.

    Of equal payloads of LEAST_SHARED bytes or more, that with the smallest id is
    stored; the others are revisits of it. A null payload is empty. Ids must be whole
    numbers; rows that share the smallest id are all stored. All records carry the
    time of this call, and a missing URL is written as about:blank.
    """
    spark, date = pages.sparkSession, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\s\p{Cntrl}]", "%20").alias("url"),
                        capture_key(F.col(url_col), F.col(id_col)).alias("key"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min(F.struct("page", "url")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first.page", "first.url").toDF("digest", "first", "refers_to_url"))
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.expr("if(page <=> first, null, first)"))

    def archive(batches):
        name, out = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz", None
        at = 0
        for batch in batches:
            places = []
            for page, url, payload, digest, refers_to, refers_to_url in zip(
                    *(batch[c].to_pylist() for c in ("page", "url", "payload", "digest", "refers_to", "refers_to_url")), strict=True):
                if out is None:
                    system, path = store.opened(name)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                kind = "response" if refers_to is None else "revisit"
                record = gzip.compress(_record(kind, date, url, page, payload, digest, refers_to, refers_to_url), 1, mtime=0)
                out.write(record)
                places.append((at, len(record)))
                at += len(record)
            offsets, lengths = zip(*places, strict=True) if places else ((), ())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([name] * len(places), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                                             names=["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    rows.mapInArrow(archive, "key string, file string, offset long, length long").write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")

    def index(batches):
        name, blocks, directory, lines, at = f"{folder}/index/{uuid.uuid4().hex}", [], [], [], 0
        last = None

        def close_block():
            nonlocal at, lines
            block = zlib.compress("\n".join(lines).encode(), 6)
            directory.append([json.loads(lines[0])[0], at, len(block)])
            blocks.append(block)
            at, lines = at + len(block), []

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(json.dumps(line))
                last = line[0]
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if blocks:
            store.write(name, b"".join(blocks))
            store.write(f"{name}.directory", json.dumps(directory).encode())
            yield pa.RecordBatch.from_pydict({"file": [name], "first": [directory[0][0]], "last": [last]})

    (captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key")
     .mapInArrow(index, "file string, first string, last string").write.parquet(f"{folder}/files"))


@lru_cache(maxsize=2)
def _directory(name: str) -> tuple[list, list]:
    rows = json.loads(store.read(f"{name}.directory"))
    return [row[0] for row in rows], rows


@lru_cache(maxsize=4)
def _block(name: str, offset: int, length: int) -> tuple[list, list]:
    lines = [json.loads(x) for x in zlib.decompress(_range(name, offset, length)).decode().split("\n")]
    return [x[0] for x in lines], lines


@lru_cache(maxsize=32)
def _open(name: str):
    system, path = store.opened(name)
    return system.open_input_file(path)


def _range(name: str, offset: int, length: int) -> bytes:
    return _open(name).read_at(length, offset)


def _captures(name: str, key: str):
    """File, offset and length of each capture of a key in one index file: bisect the directory, then the blocks."""
    first, rows = _directory(name)
    for row in rows[max(0, bisect_left(first, key) - 1):]:
        if row[0] > key:
            return
        keys, lines = _block(name, *row[1:])
        for line in lines[bisect_left(keys, key):bisect_right(keys, key)]:
            yield line[1:]


def lookup(keys: DataFrame, folder: str) -> DataFrame:
    """Every capture of the keys (column key) that the archives hold, once, however often a key is asked for.

    Gives key, page, record_type, refers_to, digest (of the whole payload) and payload,
    which is empty for revisits. The list of index files, one row each, goes to every
    task. Keys are dealt out by index file, sorted, so each block is read once or a few
    times; records are then dealt out by their place in the archives, an even share of
    bytes to each task.
    """
    spark = keys.sparkSession
    files = sorted((row["first"], row["last"], row["file"]) for row in spark.read.parquet(f"{folder}/files").collect())
    firsts = [x[0] for x in files]

    def place(batches):
        for batch in batches:
            found = [(key, name) for key in batch["key"].to_pylist()
                     for _, last, name in files[max(0, bisect_left(firsts, key) - 1):bisect_right(firsts, key)] if last >= key]
            columns = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["key", "file"])

    def locate(batches):
        for batch in batches:
            found = [(key, *capture) for key, name in zip(*(c.to_pylist() for c in batch.columns), strict=True) for capture in _captures(name, key)]
            columns = zip(*found, strict=True) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                                             names=["key", "file", "offset", "length"])

    def read(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = []
                for key, *where in zip(*(batch[c].to_pylist()[start:start + 200] for c in ("key", "file", "offset", "length")), strict=True):
                    fields, payload = parse(gzip.decompress(_range(*where)))
                    page, refers_to = (int(fields[x]) if x in fields else None for x in ("Page", "Refers-To-Page"))
                    found.append((key, page, fields["WARC-Type"], refers_to, fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()), strict=True)],
                                                 names=["key", "page", "record_type", "refers_to", "digest", "payload"])

    located = new_work_folder(spark, "located")
    (keys.select("key").where("key is not null").distinct().mapInArrow(place, "key string, file string")
     .repartition("file").sortWithinPartitions("file", "key")
     .mapInArrow(locate, "key string, file string, offset long, length long").write.parquet(located))
    records = spark.read.parquet(located)
    size = records.agg(F.sum("length")).first()[0] or 0
    dealt = (records.repartition(size // READ_BYTES + spark.sparkContext.defaultParallelism, "file", F.floor(F.col("offset") / STRETCH_BYTES))
             .sortWithinPartitions("file", "offset"))
    return dealt.mapInArrow(read, "key string, page long, record_type string, refers_to long, digest string, payload binary")

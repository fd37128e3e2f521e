"""Writes pages to WARC archives in a fixed order, and reads archives back.

Pages are sorted by key and dealt into shards at exact byte positions, so the
same pages give the same files in every run. A file is closed once its
compressed size passes a limit. Tasks write under temporary names; the manifest
of those that succeeded then gives the files their final names, so a lost or
repeated task leaves no trace in the archive.

A payload that occurs again becomes a revisit record that refers to the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.llm.sharding import balanced_shards

FILE_BYTES = 64 << 20
SHARD_BYTES = 32 << 20
LEAST_REVISIT = 100
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, part int, name string, temporary string, records long, bytes long"
RECORDS = "payload_bytes long, payload_digest string, record_type string"


def record_id(key: int | None, digest: str, copy: int) -> str:
    return f"<urn:page:{'' if key is None else key}:{digest}:{copy}>"


def record(kind: str, key: int | None, url: str | None, payload: bytes, digest: str, copy: int, first: int | None, date: str) -> bytes:
    """One compressed record with its headers and digests made anew."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id(key, digest, copy), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""), "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": record_id(first, digest, 0), "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(len(block))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a compressed archive, one in memory at a time."""
    with gzip.GzipFile(fileobj=file) as lines:
        while version := lines.readline():
            if not version.strip():
                continue
            fields = {}
            while line := lines.readline().decode().rstrip("\r\n"):
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip()
            yield fields, lines.read(int(fields["content-length"]))


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder)


class _Archive:
    """The files of one shard, written one after the other."""

    def __init__(self, folder: str, shard: int, attempt: str, file_bytes: int):
        self.files, self.root = _open(folder)
        self.shard, self.attempt, self.most = shard, attempt, file_bytes
        self.done: list[tuple] = []
        self.out = None

    def add(self, raw: bytes) -> None:
        if self.out is None:
            self.part, self.size, self.records = len(self.done), 0, 0
            self.temporary = f"{self.attempt}-{self.shard:06d}-{self.part:04d}"
            self.out = self.files.open_output_stream(f"{self.root}/temporary/{self.temporary}")
        self.out.write(raw)
        self.size += len(raw)
        self.records += 1
        if self.size >= self.most:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.shard, self.part, f"pages-{self.shard:06d}-{self.part:04d}.warc.gz", self.temporary, self.records, self.size))
            self.out = None


def _writer(folder: str, file_bytes: int, date: str):
    """Write sorted rows; a row without payload only names the first page with the next rows' payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done, attempt = None, [], uuid.uuid4().hex
        same, copy, first, marked = None, 0, None, False
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None or archive.shard != row["shard"]:
                    if archive:
                        archive.close()
                        done += archive.done
                    archive = _Archive(folder, row["shard"], attempt, file_bytes)
                if (now := (row["key"], row["digest"])) != same:
                    same, copy, marked = now, 0, False
                if not row["is_page"]:
                    first, marked = row["first"], True
                    continue
                payload = (row["payload"] or "").encode()
                revisit = marked and (row["key"] != first or copy > 0)
                digest = hashlib.sha256(payload).hexdigest()
                archive.add(record("revisit" if revisit else "response", row["key"], row["url"], payload, digest, copy, first, date))
                copy += 1
        if archive:
            archive.close()
            done += archive.done
        yield pa.RecordBatch.from_pylist([dict(zip(("shard", "part", "name", "temporary", "records", "bytes"), x, strict=True)) for x in done], pa.schema(
            [("shard", pa.int32()), ("part", pa.int32()), ("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return run


def _commit(folder: str):
    """Give finished files their final names; a repeated task finds them renamed already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if files.get_file_info(f"{root}/{row['name']}").type.name == "NotFound":
                    files.move(f"{root}/temporary/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    return run


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, date: str = DATE) -> DataFrame:
    """Write ``pages`` (``key``, url, html) to a new ``folder``; returns its manifest, which lists the files.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes the one with
    the smallest key is written whole. Null payloads are empty, and pages whose
    key or url is null are written without it; they come first.
    """
    spark = pages.sparkSession
    text = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col(key).cast("long").alias("key"), "url", text.alias("payload"), F.sha2(text.cast("binary"), 256).alias("digest"))
    narrow = pages.select("key", "digest", F.octet_length("payload").cast("long").alias("size"))
    total = narrow.agg(F.sum("size")).first()[0] or 0
    n_shards = 1 + int(total) // shard_bytes
    starts = balanced_shards(narrow, n_shards).groupBy("shard").agg(F.min("key").alias("start")).where("shard > 0 AND start IS NOT NULL")
    edges = np.array(sorted(r.start for r in starts.collect()), np.int64)  # one for each shard

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.where(keys.isna(), 0, np.searchsorted(edges, keys.fillna(0).astype("int64"), "right")))

    repeated = narrow.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    marks = narrow.join(repeated, "digest").select("key", "digest", "first").distinct()
    rows = pages.select("key", "digest", "url", "payload", F.lit(None).cast("long").alias("first"), F.lit(True).alias("is_page")).union(
        marks.select("key", "digest", F.lit(None), F.lit(None), "first", F.lit(False)))
    order = ["shard", "key", "digest", "is_page"]
    rows = rows.withColumn("shard", shard_of("key")).repartitionByRange(n_shards, "shard").sortWithinPartitions(*order, "url")

    files, root = _open(folder)
    files.create_dir(f"{root}/temporary")
    rows.mapInArrow(_writer(folder, file_bytes, date), MANIFEST).write.parquet(f"{folder}/written")
    spark.read.parquet(f"{folder}/written").mapInArrow(_commit(folder), MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    files.delete_dir(f"{root}/temporary")  # what failed attempts of this run have left
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, key: str = "page_id", payloads: bool = False) -> DataFrame:
    """One row per record of the archives that the manifest of ``folder`` lists.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits, whose ``refers_to`` is the key of the record that holds it.
    ``payloads`` adds url and payload (null for revisits).
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("name")
    extra = [("url", pa.string()), ("payload", pa.binary())] if payloads else []
    names = [key, "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema([*zip(names, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True), *extra])

    def page(record: str) -> int | None:
        found = record.split(":")[2] if record else ""
        return int(found) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as file:
                for fields, block in read_records(file):
                    head, _, body = block.partition(b"\r\n\r\n")
                    whole = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
                    if kind == "response" and (len(body) != whole or hashlib.sha256(body).hexdigest() != digest):
                        raise ValueError(f"{name}: {fields['warc-record-id']} is damaged")
                    row = [page(fields["warc-record-id"]), whole, digest, kind, page(fields.get("warc-refers-to", ""))]
                    rows.append(dict(zip(schema.names, [*row, fields.get("warc-target-uri"), body if kind == "response" else None], strict=False)))
                    size += len(body) if payloads else 0
                    if len(rows) == 5000 or size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = f"`{key}` long, {RECORDS}, refers_to long" + (", url string, payload binary" if payloads else "")
    return manifest.repartition(max(1, manifest.count()), "name").mapInArrow(run, kinds)  # a stated number, as the list is small but the files aren't

"""WARC archives as a Spark data source: a deterministic sharded writer and its reader.

Records are range-sorted by id into shards whose borders depend on the table alone. Each shard is one task,
which writes its records in order and begins a new file where the compressed size asks for it. Headers and
digests are made anew from the payload, so the same table always gives the same files. Tasks write under
temporary names; the files get their names, and then the manifest, once all tasks are done. A reader
only sees what the manifest lists, so a lost executor or a broken job leaves no partial archive.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from tempora.session import cut_lineage, ship_package

#: Payload in one shard, about, and the most shards; their borders are drawn from so many ids each.
SHARD_BYTES = 64 << 20
MOST_SHARDS = 20_000
IDS_A_SHARD = 30
#: Compressed size at which a file is full.
FILE_BYTES = 1 << 30
MANIFEST = "manifest.jsonl"
#: What a reader hands on at once.
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long"


def _record_id(id_text: str | None, digest: str, copy: int = 0) -> str:
    return f"<urn:record:{quote(id_text or '', safe='')}:{digest[:32]}{f':{copy}' if copy else ''}>"


def _id_of(record_id: str | None) -> str | None:
    return unquote(record_id.split(":")[2]) or None if record_id else None


def record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own, without a time stamp."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    lines = {"WARC-Type": kind, **headers, "WARC-Block-Digest": digest, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join([packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n"), packer.compress(block), packer.compress(b"\r\n\r\n"), packer.flush()])


@dataclass
class Written(WriterCommitMessage):
    files: list[dict]


class _Shard:
    """The files of one shard, under temporary names until the job ends."""

    def __init__(self, storage: fs.FileSystem, folder: str, shard: int, date: str, file_bytes: int):
        self.storage, self.folder, self.shard, self.date, self.file_bytes = storage, folder, shard, date, file_bytes
        self.files, self.out = [], None

    def add(self, packed: bytes) -> None:
        if self.out is None:
            name = f"{self.shard:05d}-{len(self.files):05d}.warc.gz"
            self.files.append({"name": name, "temporary": f"{self.folder}/{uuid.uuid4().hex}", "records": 0, "bytes": 0})
            self.out, self.digest = self.storage.open_output_stream(self.files[-1]["temporary"]), hashlib.sha256()
            info = {"WARC-Record-ID": f"<urn:file:{name}>", "WARC-Date": self.date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
            self._write(record("warcinfo", info, b"format: WARC File Format 1.1\r\n"))
        self._write(packed)
        self.files[-1]["records"] += 1
        if self.files[-1]["bytes"] >= self.file_bytes:
            self.close()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.files[-1]["bytes"] += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.files[-1]["sha256"], self.out = self.digest.hexdigest(), None


class WarcWriter(DataSourceArrowWriter):
    """Writes rows ``shard, sort_key, id, url, digest, payload, original, least``, sorted in each partition.

    A row without payload names the ``original`` of the rows with the same key that follow it.
    """

    def __init__(self, options: dict[str, str]):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")
        self.file_bytes, self.least = int(options.get("file_bytes", FILE_BYTES)), int(options.get("revisit_bytes", 0))
        self.job = uuid.uuid4().hex

    def _place(self) -> tuple[fs.FileSystem, str]:
        storage, path = fs.FileSystem.from_uri(self.path)
        return storage, path.rstrip("/")

    def _pack(self, row: dict, original: str | None, copy: int) -> bytes:
        payload, digest = row["payload"], row["digest"]
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        url = None if row["url"] is None else quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")
        headers = {"WARC-Record-ID": _record_id(row["id"], digest, copy), "WARC-Date": self.date, "WARC-Target-URI": url, "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
        if original is None:
            return record("response", headers, http + payload)
        return record("revisit", headers | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": original}, http)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        storage, path = self._place()
        folder = f"{path}/_temporary/{self.job}"
        storage.create_dir(folder)
        shard, files, key, copies, original = None, [], None, 0, None
        for batch in iterator:
            for at in range(batch.num_rows):
                row = {name: batch[name][at].as_py() for name in batch.schema.names}
                if shard is None or shard.shard != row["shard"]:
                    if shard:
                        shard.close()
                        files += shard.files
                    shard = _Shard(storage, folder, row["shard"], self.date, self.file_bytes)
                if row["sort_key"] != key:
                    key, copies, original = row["sort_key"], 0, None
                if row["payload"] is None:
                    original = _record_id(row["original"], row["digest"])
                    continue
                shard.add(self._pack(row, original, copies))
                copies += 1
                if original is None and len(row["payload"]) >= self.least:
                    original = _record_id(row["id"], row["digest"])
        if shard:
            shard.close()
            files += shard.files
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        storage, path = self._place()
        files = sorted((f for m in messages if m for f in m.files), key=lambda f: f["name"])
        listed = []
        for file in files:
            storage.move(file.pop("temporary"), f"{path}/{file['name']}")
            listed.append(json.dumps(file))
        storage.create_dir(f"{path}/_temporary/{self.job}")
        with storage.open_output_stream(f"{path}/_temporary/{self.job}/{MANIFEST}") as out:
            out.write("".join(x + "\n" for x in listed).encode())
        storage.move(f"{path}/_temporary/{self.job}/{MANIFEST}", f"{path}/{MANIFEST}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what this job's tasks left under temporary names."""
        storage, path = self._place()
        if storage.get_file_info(f"{path}/_temporary/{self.job}").type == fs.FileType.Directory:
            storage.delete_dir(f"{path}/_temporary/{self.job}")


@dataclass
class WarcFile(InputPartition):
    name: str


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive whose records are gzip members."""
    data, unpacker, parts = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(1 << 20)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]
            unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise EOFError("the archive ends inside a record")


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.with_payload = options["path"], options.get("payload", "true") == "true"

    def partitions(self) -> list[WarcFile]:
        storage, path = fs.FileSystem.from_uri(self.path)
        with storage.open_input_stream(f"{path.rstrip('/')}/{MANIFEST}") as listed:
            return [WarcFile(json.loads(x)["name"]) for x in listed.read().splitlines()]

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        storage, path = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with storage.open_input_stream(f"{path.rstrip('/')}/{partition.name}", compression=None) as stream:
            for headers, block in read_records(stream):
                kind = headers["WARC-Type"]
                if kind == "warcinfo":
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{headers['WARC-Record-ID']} in {partition.name} does not match its digest")
                length = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
                row = {"id": _id_of(headers["WARC-Record-ID"]), "record_type": kind, "target_uri": headers.get("WARC-Target-URI"), "refers_to": _id_of(headers.get("WARC-Refers-To")), "payload_digest": digest, "payload_bytes": length}
                if self.with_payload:
                    row["payload"] = payload if kind == "response" else None
                rows.append(row)
                size += 500 + len(payload) * self.with_payload
                if size >= BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {name: pa.string() for name in ("id", "record_type", "target_uri", "refers_to", "payload_digest")} | {"payload_bytes": pa.int64()}
        return pa.RecordBatch.from_pylist(rows, pa.schema(kinds | ({"payload": pa.binary()} if self.with_payload else {})))


class WarcSource(DataSource):
    """``spark.read.format("warc")``. Option ``payload`` set to false leaves the payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA + (", payload binary" if self.options.get("payload", "true") == "true" else "")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def _sort_key(id_col: Column, kind: str, digest: Column) -> Column:
    """Text that sorts like the id, then like the digest. A null id comes first."""
    if kind in ("tinyint", "smallint", "int", "bigint"):
        flipped = F.hex(id_col.cast("long").bitwiseXOR(F.lit(-(1 << 63))))
        ordered = F.lpad(flipped, 16, "0")
    else:
        ordered = F.hex(id_col.cast("string"))
    return F.concat_ws(" ", F.coalesce(ordered, F.lit("")), digest)


def _borders(keys: DataFrame) -> list[str]:
    """Least key of each shard but the first. They depend on the keys and sizes alone."""
    seen = keys.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")).first()
    shards = min(MOST_SHARDS, (seen["bytes"] or 0) // SHARD_BYTES + 1, max(1, seen["n"]))
    step = max(1, seen["n"] // (shards * IDS_A_SHARD))
    if shards == 1:
        return []
    drawn = sorted(r["sort_key"] for r in keys.where(F.pmod(F.xxhash64("sort_key"), F.lit(step)) == 0).select("sort_key").distinct().collect())
    return sorted({drawn[len(drawn) * i // shards] for i in range(1, shards)}) if drawn else []


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_bytes: int = 100, file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each row to a new folder ``path``, a URI that all executors reach.

    Of rows whose payloads are equal and have ``revisit_bytes`` or more, the one with the smallest id is a
    response and the others are revisits of it. A null payload is empty, a null id is smaller than all others,
    a null url gives no target. Rows that repeat an id and its payload revisit the first of them. ``date``
    stands in all headers. An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    digested = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digested = digested.withColumn("sort_key", _sort_key(F.col("id"), pages.schema[id_col].dataType.simpleString(), F.col("digest"))).withColumn("id", F.col("id").cast("string"))

    keys = cut_lineage(digested.select("sort_key", "id", "digest", F.octet_length("payload").alias("bytes")), "warc_keys")
    large = keys.where(F.col("bytes") >= revisit_bytes)
    firsts = large.groupBy("digest").agg(F.min(F.struct("sort_key", "id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    notes = large.join(firsts, "digest").where("sort_key != first.sort_key").select("sort_key", "digest", F.col("first.id").alias("original"))

    borders = _borders(keys)

    @F.pandas_udf("int")
    def shard_of(sort_key: pd.Series) -> pd.Series:
        return sort_key.map(lambda k: bisect_right(borders, k)).astype("int32")

    rows = digested.withColumn("original", F.lit(None).cast("string")).unionByName(notes, allowMissingColumns=True)
    sharded = rows.withColumn("shard", shard_of("sort_key") if borders else F.lit(0))
    ordered = sharded.repartitionById(len(borders) + 1, F.col("shard")).sortWithinPartitions("sort_key", F.col("payload").isNotNull(), "url")
    ordered.write.format("warc").options(date=date, file_bytes=file_bytes, revisit_bytes=revisit_bytes).mode("append").save(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives below ``path``; each response is checked against its digest.

    ``id`` and ``refers_to`` are the ids that the rows were written with, as text.
    """
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(path)

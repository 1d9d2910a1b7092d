"""Write pages to WARC archives in page order, deterministically, and read them back.

Pages are cut into ranges of ``page_id`` of about equal size; a task sorts one range at a
time and writes its records, each a gzip member of its own, to files that it rolls by
compressed size. Headers and digests are made from the payload itself. Of pages with equal
payloads only the first is stored; the others become revisit records that refer to it.

Files are written under temporary names. A manifest lists those of the attempts that
succeeded; only these are then moved to their final names and listed in the archive's own
manifest, by which it is read. So neither a lost executor nor a repeated task leaves
records twice, and equal input gives equal files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes of a range, and compressed bytes at which a file is closed.
RANGE_BYTES = 32 << 20
FILE_BYTES = 256 << 20
#: Most ranges, and sampled ids for each from which the ranges are cut.
RANGES = 50_000
SAMPLES = 50
#: Most tasks that read an archive's files.
READERS = 100_000
#: Date of all records, so that equal pages give equal files.
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"

MANIFEST = "file string, temporary string, records bigint, bytes bigint"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit carries the digest but no payload."""
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{ID}{page}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", " ".join((url or ID + page).split())),
        ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
        ("Payload-Length", str(len(payload))),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", f"<{ID}{refers_to}>"), ("WARC-Profile", REVISIT)]
    fields.append(("Content-Length", str(len(block))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an open archive file."""
    unpacker, member, rest = zlib.decompressobj(31), [], b""
    while rest or (rest := stream.read(1 << 20)):
        member.append(unpacker.decompress(rest))
        rest = unpacker.unused_data
        if unpacker.eof:
            head, _, block = b"".join(member).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            block = block[: int(fields["Content-Length"])]
            yield fields, block.partition(b"\r\n\r\n")[2]
            unpacker, member = zlib.decompressobj(31), []
    if member and any(member):
        raise ValueError("the archive ends inside a record")


def with_ranges(pages: DataFrame) -> DataFrame:
    """Add ``range``: consecutive ids with about RANGE_BYTES of payload.

    The cuts come from a sample chosen by the hash of the id, so they are the same in each
    run; the sample's size is bounded by the number of ranges.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + 500
    count, total = pages.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    ranges = min(RANGES, total // RANGE_BYTES + 1)
    every = max(1, count // (ranges * SAMPLES))
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0
    sample = sorted(pages.where(drawn & F.col("page_id").isNotNull()).select(F.col("page_id").cast("double"), size).collect())
    share, passed, cuts = sum(row[1] for row in sample) / ranges, 0, []
    for page_id, length in sample:
        if passed >= share * (len(cuts) + 1) and (not cuts or page_id > cuts[-1]):
            cuts.append(page_id)
        passed += length
    if not cuts:
        return pages.withColumn("range", F.lit(0))
    cut = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_id", outputCol="_range", handleInvalid="keep")
    placed = cut.transform(pages.withColumn("_id", F.col("page_id").cast("double")))
    return placed.withColumn("range", F.col("_range").cast("int")).drop("_id", "_range")


def write_archive(pages: DataFrame, folder: str, least_revisit: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages to a new ``folder``; return its manifest.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one with the
    smallest page_id is a response and the rest are revisits of it; repeated rows of that
    page are revisits too. A null html is an empty payload; a null url is replaced by the
    page's own name. Pages without an id are kept and always are responses. Other columns
    are ignored. An empty table gives an archive without files.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    digests = pages.where("page_id IS NOT NULL").select(
        "page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("size")
    )
    equal = digests.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    notices = digests.join(equal.where("n > 1"), "digest").select("page_id", "digest", "first").distinct()
    # A page and the notice that it repeats another meet by sorting, so payloads move once.
    none = F.lit(None).cast("string")
    rows = with_ranges(
        pages.select("page_id", "url", "html", none.alias("digest"), F.lit(None).cast("long").alias("first"))
        .unionByName(notices.select("page_id", none.alias("url"), none.alias("html"), "digest", "first"))
    )
    order = ["range", "page_id", F.col("digest").desc_nulls_last(), "url", "html"]
    rows = rows.repartition("range").sortWithinPartitions(*order)
    attempt_folder = f"{folder}/_temporary"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(attempt_folder)
        store.create_dir(base, recursive=True)
        part, number, stream, written, count = None, 0, None, 0, 0
        name = temporary = ""
        page, copies, firsts, stored = None, 0, {}, set()

        def close() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pylist(
                [{"file": name, "temporary": temporary, "records": count, "bytes": written}],
                pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]),
            )

        for batch in batches:
            for page_id, url, html, digest, first, at in zip(*(column.to_pylist() for column in batch.columns)):
                if page_id != page or page_id is None:
                    page, copies, firsts, stored = page_id, 0, {}, set()
                if digest is not None:
                    firsts[digest] = first
                    continue
                if stream is not None and (at != part or written >= file_bytes):
                    yield close()
                    stream, number = None, number + 1 if at == part else 0
                if stream is None:
                    part, written, count = at, 0, 0
                    name, temporary = f"pages-{part:05d}-{number:04d}.warc.gz", uuid.uuid4().hex
                    stream = store.open_output_stream(f"{base}/{temporary}", compression=None)
                payload = (html or "").encode()
                known = hashlib.sha1(payload).hexdigest() if firsts else None
                refers_to = firsts.get(known)
                if refers_to == page_id and known not in stored:
                    refers_to = None
                stored.add(known)
                written += stream.write(record(f"{page_id}:{copies}", url, payload, refers_to))
                count += 1
                copies += 1
        if stream is not None:
            yield close()

    return commit(spark, rows.mapInArrow(write, MANIFEST), folder)


def commit(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Give the written files their final names and list them in the archive's manifest."""
    files.write.parquet(f"{folder}/_written")

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                source = f"{base}/_temporary/{temporary}"
                if store.get_file_info(source).type == fs.FileType.File:
                    store.move(source, f"{base}/{name}")
                elif store.get_file_info(f"{base}/{name}").type != fs.FileType.File:
                    raise FileNotFoundError(f"{name} was written but is gone")
            yield batch

    written = spark.read.schema(MANIFEST).parquet(f"{folder}/_written")
    written.mapInArrow(move, MANIFEST).select("file", "records", "bytes").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """File name, records and compressed bytes of each file of an archive."""
    return spark.read.schema("file string, records bigint, bytes bigint").parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read every record of an archive's files, checking each stored payload's digest.

    Returns page_id, url, payload (null for revisits or if not wanted), payload_bytes,
    payload_digest, record_type and refers_to.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def page_of(name: str | None) -> int | None:
        number = name.strip("<>").removeprefix(ID).split(":")[0] if name else "None"
        return None if number == "None" else int(number)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for fields, payload in records(stream):
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                        kept = payload if with_payload and kind == "response" else None
                        url = fields["WARC-Target-URI"]
                        rows.append((
                            page_of(fields["WARC-Record-ID"]), None if url.startswith(ID) else url, kept,
                            int(fields["Payload-Length"]), digest, kind, page_of(fields.get("WARC-Refers-To")),
                        ))
                        held += len(kept or b"")
                        if len(rows) >= 5000 or held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    files = read_manifest(spark, folder).select("file")
    schema = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    # A given number of tasks, as Spark would merge them by the size of the list of names.
    return files.repartition(max(min(files.count(), READERS), 1)).mapInArrow(read, schema)

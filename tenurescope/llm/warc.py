"""Read and write WARC 1.1 web archives, compressed per record with a shared dictionary.

A `.warc.zst` file begins with a skippable frame that holds its Zstandard dictionary. Each record
is a separate frame, which allows random access by offset.
"""

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator
from datetime import date
from itertools import chain, groupby, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.llm.frames import nested_literal, get_shuffle_partitions
from tenurescope.operators.joins import lookup_join
from tenurescope.settings import REPORT_DATE
from tenurescope.sources import files
from tenurescope.sources.scratch import materialize

# The dictionary frame magic number and revisit profile URI, as defined by the WARC standards.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DICTIONARY_BYTES, _LEAST_SAMPLES = 64 << 10, 64
# Training samples are truncated so that at least this many payloads fit in the byte budget.
_MIN_DICTIONARY_SAMPLES = 16
_RECORDS_PER_BATCH = 128
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = (
    "page_id long, record_type string, file string, offset long, length long"
)
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to string, "
    "payload_digest string, payload binary"
)
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    capture_date: date = REPORT_DATE,
    revisit_from_bytes: int = 0,
    file_bytes: int = 1 << 30,
    sample_records: int = 1000,
    compression_level: int = 3,
    sample_bytes: int = 16 << 20,
    filesystem: fs.FileSystem | None = None,
) -> DataFrame:
    """Archive each row's `html` as UTF-8 and return the index written to `<output_dir>/index`.

    The index holds each record's `page_id`, `record_type`, `file`, `offset` and `length`. Identical
    payloads of at least `revisit_from_bytes` are deduplicated: the smallest `page_id` is written as
    a response and the others as revisits of it. The dictionary is trained on a sample of records
    of any size, limited by `sample_records` and `sample_bytes`.

    Each task streams its pages to its own files. Only files listed in the index are valid, as a
    failed task may leave orphan files. Tasks access the directory through Arrow. If the URI alone
    is not sufficient, pass a `filesystem` rooted at the directory, such as a `SubTreeFileSystem`.
    If Arrow and Spark do not resolve to the same directory, the call fails before reading any page.

    Every row produces a record, regardless of size. A null `html` becomes an empty payload and a
    null `url` becomes `about:blank`; spaces and control characters in URLs are percent-encoded.
    Rows tied for the smallest id are all responses. A row with a null id is also a response and is
    never referenced. Other columns are ignored, and an empty input gives an empty index and no
    archive files.
    """
    spark = pages_df.sparkSession
    output_dir = _resolve_folder_uri(spark, output_dir, filesystem)
    captures_df = pages_df.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    timestamp = f"{capture_date:%Y-%m-%d}T00:00:00Z"
    dictionary = _train_dictionary(captures_df, sample_records, sample_bytes, timestamp)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = (
            pa.table(batch).to_batches(_RECORDS_PER_BATCH) for batch in batches
        )
        pending_pages = (
            page
            for batch in chain.from_iterable(split_batches)
            for page in batch.to_pylist()
        )
        for first_page in pending_pages:
            file = f"{output_dir}/{uuid.uuid4().hex}.warc.zst"
            pages = chain([first_page], pending_pages)
            index_entries = _write(
                file,
                filesystem,
                pages,
                dictionary,
                compression_level,
                timestamp,
                file_bytes,
            )
            yield from _to_record_batches(index_entries, _INDEX_SCHEMA)

    marked_df = _mark_duplicate_payloads(captures_df, revisit_from_bytes)
    marked_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{output_dir}/index"
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/index")


def read_archives(
    index_df: DataFrame, filesystem: fs.FileSystem | None = None
) -> DataFrame:
    """Stream all response and revisit records from every `file` listed in the index.

    A revisit has a null `payload`, and its `refers_to` is the `record_id` of its response. A
    truncated record or digest mismatch raises an error. See `write_archives` for `filesystem`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_pylist():
                yield from _to_record_batches(
                    _read(**archive, filesystem=filesystem), _RECORDS_SCHEMA
                )

    archives_df = index_df.groupBy("file").agg(
        F.max(F.col("offset") + F.col("length")).alias("end")
    )
    return archives_df.repartition(max(archives_df.count(), 1)).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def fetch_records(
    entries_df: DataFrame,
    range_bytes: int = 16 << 20,
    filesystem: fs.FileSystem | None = None,
) -> DataFrame:
    """Fetch the records for the given index entries by offset, in the `read_archives` schema.

    Only those records and each file's dictionary are read. Files are partitioned into ranges of
    `range_bytes`, so a large file is split across tasks. Duplicate entries give duplicate records,
    and entries with a null `file`, `offset` or `length` are dropped. Other columns are ignored.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file, file_entries in groupby(entries, lambda entry: entry["file"]):
            yield from _to_record_batches(
                _fetch_file_records(file, file_entries, filesystem), _RECORDS_SCHEMA
            )

    # Set the partition count explicitly: entries are much smaller than their records, so their
    # size must not determine the number of tasks.
    return (
        entries_df.select("file", "offset", "length")
        .dropna()
        .repartition(
            get_shuffle_partitions(entries_df),
            "file",
            F.floor(F.col("offset") / range_bytes),
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(fetch_partition, _RECORDS_SCHEMA)
    )


def _mark_duplicate_payloads(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`, which links each duplicate to the smallest-id capture of the same payload."""
    hashed_df = captures_df.withColumn("digest", F.sha2("payload", 256))
    originals_df = (
        hashed_df.filter(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    original = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first")).alias(
        "original"
    )
    joined_df = lookup_join(hashed_df, materialize(originals_df), "digest", "left")
    return joined_df.select(*captures_df.columns, original)


def _resolve_folder_uri(
    spark: SparkSession, directory: str, filesystem: fs.FileSystem | None
) -> str:
    """Resolve the directory's URI through any mounts, checking Arrow's access with a probe file."""
    probe_name = f"_probe-{uuid.uuid4().hex}"
    hadoop_fs, probe_path = files.get_fs_and_path(spark, f"{directory}/{probe_name}")
    hadoop_fs.create(probe_path, False).close()
    error_message = f"Arrow does not reach {directory}. Pass a filesystem whose root is that folder."
    try:
        resolved_uri = hadoop_fs.resolvePath(probe_path).getParent().toString()
        arrow_fs, path = _resolve_filesystem(f"{resolved_uri}/{probe_name}", filesystem)
        is_visible = arrow_fs.get_file_info(path).is_file
    except (pa.ArrowException, OSError) as error:
        raise ValueError(error_message) from error
    finally:
        hadoop_fs.delete(probe_path, False)
    if not is_visible:
        raise ValueError(error_message)
    return resolved_uri


def _train_dictionary(
    captures_df: DataFrame, max_records: int, max_bytes: int, timestamp: str
) -> bytes:
    """Train a Zstandard dictionary on distinct records, sampled in hash order up to either limit."""
    max_field_length = max_bytes // _MIN_DICTIONARY_SAMPLES
    candidates_df = captures_df.withColumn(
        "draw", F.xxhash64("page_id", "url", "payload")
    ).withColumns(
        {name: F.substring(name, 1, max_field_length) for name in ("url", "payload")}
    )
    size = (F.length("payload") + F.octet_length("url")).alias("size")
    sizes_df = materialize(candidates_df.select("draw", size).distinct())
    # Downsample first, so that no single task has to merge the top rows of every partition.
    downsampled_df = sizes_df.filter(
        F.pmod("draw", F.lit(sizes_df.count() + 1)) <= 2 * max_records + _LEAST_SAMPLES
    )
    top_rows = downsampled_df.orderBy("draw").limit(max_records).toArrow()
    sampled_hashes = (
        top_rows["draw"]
        .filter(top_rows["size"].to_numpy().cumsum() <= max_bytes)
        .to_pylist()
    )
    sample_df = candidates_df.filter(
        F.array_contains(nested_literal(sampled_hashes, "array<long>"), F.col("draw"))
    )
    empty_page = {"page_id": None, "url": "about:blank", "payload": b""}
    pages = sample_df.dropDuplicates(["draw"]).toArrow().to_pylist() or [empty_page]
    samples = sorted(_serialize_page(page, timestamp) for page in pages)
    # Training fails with too few samples, so repeat them when the input is small.
    samples *= math.ceil(_LEAST_SAMPLES / len(samples))
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _serialize_page(page: dict, timestamp: str) -> bytes:
    """Serialize a page as a response, or as a headers-only revisit if it has an `original`."""
    payload = page["payload"]
    original = page.get("original")
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _serialize_record(
        fields,
        http_header % len(payload) + _BLANK_LINE + (b"" if original else payload),
    )


def _resolve_filesystem(
    file: str, filesystem: fs.FileSystem | None
) -> tuple[fs.FileSystem, str]:
    if filesystem is not None:
        return filesystem, file.rpartition("/")[2]
    return fs.FileSystem.from_uri(quote(file, safe=":/@").replace("s3a://", "s3://", 1))


def _write(
    file: str,
    filesystem: fs.FileSystem | None,
    pages: Iterator[dict],
    dictionary: bytes,
    compression_level: int,
    timestamp: str,
    target_bytes: int,
) -> Iterator[dict]:
    """Write pages to one file until it reaches `target_bytes`, yielding their index entries."""
    compressor = zstandard.ZstdCompressor(
        compression_level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    arrow_fs, path = _resolve_filesystem(file, filesystem)
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file),
        "WARC-Date": timestamp,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    with arrow_fs.open_output_stream(path, compression=None) as out:
        out.write(
            struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
        )
        out.write(
            compressor.compress(
                _serialize_record(warcinfo_fields, b"format: WARC File Format 1.1\r\n")
            )
        )
        for page in pages:
            yield {
                "page_id": page["page_id"],
                "record_type": "revisit" if page["original"] else "response",
                "file": file,
                "offset": out.tell(),
                "length": out.write(
                    compressor.compress(_serialize_page(page, timestamp))
                ),
            }
            if out.tell() >= target_bytes:
                return


def _read(file: str, end: int, filesystem: fs.FileSystem | None) -> Iterator[dict]:
    arrow_fs, path = _resolve_filesystem(file, filesystem)
    if (arrow_fs.get_file_info(path).size or 0) < end:
        raise ValueError(f"{file} is missing or cut short.")
    with arrow_fs.open_input_stream(path, compression=None) as raw:
        decompressed = _create_decompressor(raw, file).stream_reader(
            raw, read_across_frames=True
        )
        yield from _iter_pages(io.BufferedReader(decompressed), file)


def _fetch_file_records(
    file: str, entries: Iterator[dict], filesystem: fs.FileSystem | None
) -> Iterator[dict]:
    arrow_fs, path = _resolve_filesystem(file, filesystem)
    with arrow_fs.open_input_file(path) as raw:
        decompressor = _create_decompressor(raw, file)
        for entry in entries:
            if raw.size() < entry["offset"] + entry["length"]:
                raise ValueError(f"{file} is cut short.")
            frame = raw.read_at(entry["length"], entry["offset"])
            yield from _iter_pages(io.BytesIO(decompressor.decompress(frame)), file)


def _create_decompressor(raw: BinaryIO, file: str) -> zstandard.ZstdDecompressor:
    """Consume the leading dictionary frame of a newly opened file and return a decompressor."""
    magic, size = struct.unpack("<II", raw.read(8))
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError(f"{file} does not begin with a dictionary frame.")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(raw.read(size)))


def _iter_pages(stream: BinaryIO, file: str) -> Iterator[dict]:
    for fields, block in _parse_records(stream, file):
        if (record_type := fields["WARC-Type"]) not in ("response", "revisit"):
            continue
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.partition(_BLANK_LINE)[2] if record_type == "response" else None
        if payload is not None and _payload_digest(payload) != digest:
            raise ValueError(f"A payload in {file} does not match its digest.")
        yield {
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": fields["WARC-Target-URI"],
            "record_type": record_type,
            "record_id": fields["WARC-Record-ID"],
            "refers_to": fields.get("WARC-Refers-To"),
            "payload_digest": digest,
            "payload": payload,
        }


def _parse_records(stream: BinaryIO, file: str) -> Iterator[tuple[dict, bytes]]:
    while version := stream.readline():
        lines = iter(lambda: stream.readline().decode().removesuffix("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError(f"A record in {file} is damaged or cut short.")
        yield fields, block


def _to_record_batches(
    rows: Iterator[dict], schema_ddl: str
) -> Iterator[pa.RecordBatch]:
    column_defs = map(str.split, schema_ddl.split(","))
    schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in column_defs]
    )
    while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)

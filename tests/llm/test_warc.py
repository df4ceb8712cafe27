"""Round-trip tests for WARC archives, read with this library and plain Zstandard. The pages are synthetic."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from tenurescope.llm.queries import web_archive_round_trip
from tenurescope.llm.warc import fetch_records, read_archives, write_archives
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, collect_tuples

PAGE_TEMPLATE = (
    "<html><head><title>Shop</title></head><nav>"
    + text_of(generate_words(0, 150))
    + "</nav>%s</html>"
)


def pages(spark, rows):
    return documents(spark, rows, CORPUS_SCHEMAS["pages"])


def local(file_uri):
    return Path(file_uri.removeprefix("file:"))


def test_each_record_is_a_zstd_frame_readable_with_the_leading_dictionary(
    spark, target
):
    rows = [
        (n, f"http://shop.invalid/{n}", PAGE_TEMPLATE % text_of(generate_words(n, 20)))
        for n in range(1, 301)
    ]
    index_rows = write_archives(pages(spark, rows), target, file_bytes=80_000).collect()
    assert len(index_rows) == 300 and len({entry.file for entry in index_rows}) > 3
    size_without_dictionary = 0
    for entry in index_rows:
        data = local(entry.file).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D and data[8:12] == b"\x37\xa4\x30\xec"
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dictionary_size])
        )
        record = decompressor.decompress(
            data[entry.offset :][: entry.length], allow_extra_data=False
        )
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(rows[entry.page_id - 1][2].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index_rows) < size_without_dictionary / 2


def test_edge_case_pages_round_trip_and_duplicates_refer_to_smallest_id(
    spark, tmp_path
):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🙂\0"
    long_text = "é" * 2_000_000
    rows = [
        (2, "b", warc_like_text),
        (1, "a\r\nPage-ID: 9", warc_like_text),
        (3, None, None),
        (4, "", ""),
    ]
    rows += [
        *[(5, "c", long_text)] * 2,
        *[(6, "c", long_text)] * 2,
        (None, "d", warc_like_text),
    ]
    index_df = write_archives(
        add_conflicting_columns(pages(spark, rows)), f"{tmp_path}/with space"
    )
    records = read_archives(index_df).collect()
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    resolved = [(r, responses[r.refers_to or r.record_id]) for r in records]
    assert sorted(
        (str(r.page_id), r.url, response.page_id, response.payload.decode())
        for r, response in resolved
    ) == [
        ("1", "a%0D%0APage-ID:%209", 1, warc_like_text),
        ("2", "b", 1, warc_like_text),
        ("3", "about:blank", 3, ""),
        ("4", "", 3, ""),
        *[("5", "c", 5, long_text)] * 2,
        *[("6", "c", 5, long_text)] * 2,
        ("None", "d", None, warc_like_text),
    ]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, target):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "c", "xy"), (4, "d", "xy")]
    index_df = write_archives(pages(spark, rows), target, revisit_from_bytes=2)
    assert collect_tuples(
        index_df.filter("record_type = 'revisit'").select("page_id")
    ) == [(4,)]


def test_read_ignores_orphan_files_and_fails_on_corrupt_files(spark, target):
    index_df = write_archives(pages(spark, [(1, "a", PAGE_TEMPLATE)]), target)
    archive_path = local(index_df.first().file)
    data = archive_path.read_bytes()
    archive_path.with_name("left-by-a-lost-task.warc.zst").write_bytes(data)
    assert collect_sorted_rows(read_archives(index_df).select("page_id")) == [(1,)]
    for corrupt_data in (data[:-20] + bytes(20), data[:-20]):
        archive_path.write_bytes(corrupt_data)
        with pytest.raises(Exception, match="zstd|cut short"):
            read_archives(index_df).collect()


def test_parallel_fetch_from_one_file_matches_sequential_read(spark, target):
    rows = [
        (
            n,
            f"http://shop.invalid/{n}",
            PAGE_TEMPLATE % text_of(generate_words(n % 90, 20)),
        )
        for n in range(99)
    ]
    index_df = write_archives(pages(spark, rows), target)
    single_file_index_df = index_df.filter(F.col("file") == index_df.first().file)
    fetched_df = fetch_records(single_file_index_df, range_bytes=500)
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(
        read_archives(single_file_index_df)
    )
    assert len(set(collect_tuples(fetched_df.select(F.spark_partition_id())))) > 3


def test_fetch_reads_only_requested_records(spark, target):
    index_df = write_archives(
        pages(spark, [(n, "a", PAGE_TEMPLATE % n) for n in range(30)]), target
    )
    last_entry = index_df.orderBy(F.desc("offset")).first()
    corrupt_entry = (
        index_df.filter(F.col("file") == last_entry.file).orderBy("offset").first()
    )
    # Deliberately corrupt the first record in the file.
    with local(last_entry.file).open("r+b") as archive:
        archive.seek(corrupt_entry.offset)
        archive.write(bytes(corrupt_entry.length))
    requested_df = spark.createDataFrame(
        [last_entry, last_entry, [None] * len(last_entry)], index_df.schema
    )
    expected = (last_entry.page_id, (PAGE_TEMPLATE % last_entry.page_id).encode())
    assert (
        collect_tuples(fetch_records(requested_df).select("page_id", "payload"))
        == [expected] * 2
    )
    with pytest.raises(Exception, match="ZstdError"):
        fetch_records(index_df).collect()


def test_empty_input_writes_no_archives(spark, target):
    index_df = write_archives(pages(spark, []), target)
    assert (
        collect_tuples(read_archives(index_df))
        == collect_tuples(fetch_records(index_df))
        == []
    )
    assert not list(Path(target).glob("*.zst"))


def test_large_pages_use_dictionary_built_from_their_records(spark, target):
    boilerplate = text_of(generate_words(0, 3000)) * 4
    rows = [
        (n, f"http://shop.invalid/{n}", boilerplate + text_of(generate_words(n, 20)))
        for n in range(1, 101)
    ]
    index_df = write_archives(pages(spark, rows), target, sample_bytes=2 << 20)
    assert len(boilerplate) > 70_000
    assert (
        index_df.agg(F.max("length")).first()[0]
        < len(zstandard.compress(boilerplate.encode())) / 5
    )


def test_uses_custom_filesystem_and_fails_fast_on_mismatch(spark, tmp_path):
    def create_subtree_fs(name):
        return fs.SubTreeFileSystem(f"{tmp_path}/{name}", fs.LocalFileSystem())

    pages_df = pages(spark, [(1, "a", "text")])
    index_df = write_archives(
        pages_df, f"{tmp_path}/here", filesystem=create_subtree_fs("here")
    )
    remote_index_df = index_df.withColumn(
        "file", F.regexp_replace("file", "^file:", "unknown://host")
    )
    assert (
        read_archives(remote_index_df, create_subtree_fs("here")).first().payload
        == b"text"
    )
    assert (
        fetch_records(remote_index_df, filesystem=create_subtree_fs("here"))
        .first()
        .payload
        == b"text"
    )
    with pytest.raises(ValueError, match="Arrow does not reach"):
        write_archives(
            pages_df, f"{tmp_path}/there", filesystem=create_subtree_fs("here")
        )
    assert not list((tmp_path / "there").iterdir())


def test_resolves_viewfs_mount_points(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./crawl", tmp_path.as_uri()
    )
    index_df = write_archives(
        pages(spark, [(1, "a", "text")]), "viewfs://test/crawl/archives"
    )
    assert read_archives(index_df).first().payload == b"text"


def test_web_archive_round_trip_matches_python_reference(spark, tmp_path):
    rows = [(n, None, [None, "", "é", f"page {n % 11}"][n % 4]) for n in range(60)]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest, *type_and_reference))
    corpus_dir = write_corpus(spark, tmp_path, pages=rows)
    assert collect_sorted_rows(web_archive_round_trip(spark, corpus_dir)) == expected

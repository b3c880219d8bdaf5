"""Test WARC round trips and record recovery from deliberately corrupted files."""

import gzip
import random
import tracemalloc
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tickwake.llm.warc import quarantine_log, read_archives, write_archives
from tickwake.llm.warc_records import (
    Gap,
    Record,
    compute_digest,
    format_record,
    recover_records,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
parametrize_compression = pytest.mark.parametrize(
    "pack", [bytes, gzip.compress], ids=["plain", "gzipped"]
)


def record(record_id: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01",
    }
    return format_record(
        fields, generate_prose(record_id, 30).encode() if block is None else block
    )


def numbers(entries) -> list[int]:
    return [
        int(entry.fields["warc-record-id"])
        for entry in entries
        if isinstance(entry, Record)
    ]


def round_trip(spark, output_dir, pages, **write_options):
    write_archives(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)),
        str(output_dir),
        **write_options,
    )
    return read_archives(spark, str(output_dir))


@parametrize_compression
@settings(max_examples=200, deadline=None)
@given(
    start=st.integers(0, 2500), length=st.integers(0, 700), noise=st.binary(max_size=30)
)
def test_recovers_all_intact_records_from_corrupted_file(pack, start, length, noise):
    records = [pack(record(n)) for n in range(8)]
    archive = b"".join(records)
    corrupted = archive[:start] + noise + archive[start + length :]
    entries = list(recover_records(corrupted))
    recovered = [
        corrupted[e.offset : e.offset + e.length]
        for e in entries
        if isinstance(e, Record)
    ]
    assert {data for data in records if data in corrupted} <= set(recovered)
    assert (
        b"".join(corrupted[e.offset : e.offset + e.length] for e in entries)
        == corrupted
    )


@pytest.mark.parametrize(
    "spoilt, reason",
    [
        (record(1, b"abc").replace(b"abc\r", b"abd\r"), "block has the wrong digest"),
        (
            record(1, b"abc").replace(b"Length: 3", b"Length: 99999"),
            "block has the wrong length",
        ),
        (record(1).replace(b"WARC-Type:", b"WARC-Type"), "header is malformed"),
        (gzip.compress(record(1))[:-8] + bytes(8), "gzip member is corrupt"),
        (gzip.compress(b"no record"), "no record starts here"),
        (b"noise WARC/1.0\r\n \x1f\x8b\x08 more", "no record starts here"),
    ],
    ids=range(6),
)
def test_gap_reports_byte_range_and_failure_reason(spoilt, reason):
    entries = list(recover_records(record(0) + spoilt + gzip.compress(record(2))))
    assert numbers(entries) == [0, 2]
    assert entries[1] == Gap(len(record(0)), len(spoilt), reason)


@parametrize_compression
def test_max_record_size_is_configurable(spark, tmp_path, pack):
    records = [pack(record(0)), pack(record(1, b"x" * 5000)), pack(record(2))]
    (tmp_path / "sizes.warc").write_bytes(b"".join(records))

    def read_with_limit(max_bytes):
        entries_df = read_archives(
            spark, str(tmp_path), largest_record=max_bytes
        ).orderBy("offset")
        return [
            (row.record_id or row.damage, row.length) for row in entries_df.collect()
        ]

    assert read_with_limit(5000) == list(zip("012", map(len, records)))
    assert read_with_limit(4999) == list(
        zip(["0", "block is too large", "2"], map(len, records))
    )


def test_reads_whole_file_gzip_nested_records_and_empty_input():
    assert numbers(recover_records(gzip.compress(record(0) + record(1)))) == [0, 1]
    assert numbers(
        recover_records(record(0, record(5) + gzip.compress(record(6))) + record(1))
    ) == [0, 1]
    assert list(recover_records(b"")) == []


@parametrize_compression
@settings(max_examples=100, deadline=None)
@given(start=st.integers(0, 2500), length=st.integers(0, 700), size=st.integers(1, 300))
def test_recovery_is_independent_of_chunk_size(pack, start, length, size):
    archive = b"".join(pack(record(n)) for n in range(8))
    corrupted = archive[:start] + archive[start + length :]
    chunks = (
        corrupted[offset : offset + size] for offset in range(0, len(corrupted), size)
    )
    assert list(recover_records(chunks)) == list(recover_records(corrupted))


def test_recovers_next_record_after_truncated_header_field():
    truncated = record(1).partition(b"sha1:")[0]
    gap, recovered = recover_records(truncated + record(2))
    assert gap == Gap(0, len(truncated), "header runs into another")
    assert numbers([recovered]) == [2] and recovered.offset == len(truncated)


def test_folded_header_lines_are_joined():
    folded = record(1).replace(b"WARC-Date", b"Note: one\r\n\t two\r\nWARC-Date")
    assert next(recover_records(folded)).fields["note"] == "one two"


def test_whole_file_gzip_recovers_records_before_truncation():
    records = [record(n) for n in range(400)]
    truncated = gzip.compress(b"".join(records))[:30_000]
    decompressed = zlib.decompressobj(wbits=31).decompress(truncated)
    *entries, gap = recover_records(truncated)
    assert numbers(entries) == [
        n for n, data in enumerate(records) if data in decompressed
    ]
    assert gap == Gap(0, len(truncated), "gzip member is cut short")
    *leading_ids, last_id = numbers(
        recover_records(truncated + gzip.compress(record(999)))
    )
    assert (
        len(leading_ids) > 150
        and leading_ids == list(range(len(leading_ids)))
        and last_id == 999
    )


@pytest.mark.parametrize("as_a_whole", [False, True])
def test_memory_usage_is_bounded_for_large_files(as_a_whole):
    def generate_chunks():
        compressor = zlib.compressobj(1, wbits=31)
        data = record(0, random.randbytes(100_000))
        for _ in range(200):
            yield compressor.compress(data) if as_a_whole else data + bytes(100_000)
        yield compressor.flush() if as_a_whole else b""

    tracemalloc.start()
    record_count = len(numbers(recover_records(generate_chunks())))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert record_count == 200 and peak_bytes < 3_000_000


def test_files_are_read_unsplit_and_unmodified(spark, tmp_path):
    multiline_record = record(1, b"a\r\n\n\r\xff" * 20_000)
    files = {
        "plain.warc": record(0) + multiline_record + record(2),
        "members.warc.gz": gzip.compress(multiline_record)
        + b"\n\n"
        + gzip.compress(record(3)),
        "unended.warc": record(4) + b"rest",
        "misnamed.warc.gz": b"\n" + record(5),
        "line.warc": b"\n",
        "empty.warc.gz": b"",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    rows = read_archives(session, str(tmp_path)).collect()
    for name, data in files.items():
        actual = [
            (r.offset, r.length, r.payload)
            for r in rows
            if r.archive.endswith(f"/{name}")
        ]
        assert actual == [
            (e.offset, e.length, getattr(e, "payload", None))
            for e in recover_records(data)
        ]


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    shared_html = "<p>é</p>\r\n\r\n"
    nested_warc = "WARC/1.1\r\n\r\n\x00"
    pages = [
        (1, "http://a/", shared_html),
        (9, "http://b/ é\r\n", shared_html),
        (None, "http://c/", shared_html),
    ]
    pages += [(2, None, None), (3, "", ""), (-(2**63), "http://d/", nested_warc)]
    pages += [(5, "u", "x")] * 2
    records_df = round_trip(spark, tmp_path / "out", pages)
    assert_same_rows(
        records_df[
            "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
        ].collect(),
        [
            (1, "http://a/", "revisit", 9, 13, None),
            (9, "http://b/%20%C3%A9%0D%0A", "response", None, 13, shared_html.encode()),
            (None, "http://c/", "revisit", 9, 13, None),
            (2, "about:blank", "revisit", 3, 0, None),
            (3, "about:blank", "response", None, 0, b""),
            (
                -(2**63),
                "http://d/",
                "response",
                None,
                len(nested_warc),
                nested_warc.encode(),
            ),
            *[(5, "u", "response", None, 1, b"x")] * 2,
        ],
    )
    assert records_df.filter("page_id = 1").first().payload_digest == compute_digest(
        shared_html.encode()
    )
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    original_id = records_df.filter("page_id = 9").first().record_id
    assert b"".join(archives).count(f"WARC-Refers-To: {original_id}".encode()) == 2


def test_round_trip_handles_revisit_threshold_large_payloads_and_empty_input(
    spark, tmp_path
):
    pages = [(n, "u", "ab" if n < 2 else "abc") for n in range(4)] + [
        (4, "u", "x" * 17_000_000)
    ]
    records_df = round_trip(spark, tmp_path / "out", pages, least_revisit_bytes=3)
    actual = sorted(
        records_df.selectExpr("page_id", "refers_to", "length(payload)").collect()
    )
    assert actual == [
        (0, None, 2),
        (1, None, 2),
        (2, 3, None),
        (3, None, 3),
        (4, None, 17_000_000),
    ]
    assert round_trip(spark, tmp_path / "none", []).collect() == []


def test_reader_quarantines_corrupted_record_and_recovers_the_rest(spark, tmp_path):
    pages = [(n, f"http://example.org/{n}", generate_prose(n, 200)) for n in range(60)]
    intact_rows = round_trip(
        spark, tmp_path / "out", pages, records_per_archive=8
    ).collect()
    target = random.Random(14).choice([row for row in intact_rows if row.offset])
    (tmp_path / "damaged").mkdir()
    for path in (tmp_path / "out").glob("*.warc.gz"):
        data = bytearray(path.read_bytes())
        if target.archive.endswith(path.name):
            data[target.offset + target.length // 2] ^= 0xFF
        (tmp_path / "damaged" / path.name).write_bytes(data)
    entries_df = read_archives(spark, str(tmp_path / "damaged"))
    assert {row.page_id for row in entries_df.collect()} == {*range(60), None} - {
        target.page_id
    }
    assert [gap[1:3] for gap in quarantine_log(entries_df).collect()] == [
        (target.offset, target.length)
    ]


def test_invalid_gzip_headers_are_not_scanned_to_eof():
    entries = list(
        recover_records(
            b"\x1f\x8b\x08\x08" * 50_000 + gzip.compress(record(1), mtime=0)
        )
    )
    assert entries[0] == Gap(0, 200_000, "gzip header has no end") and numbers(
        entries
    ) == [1]


def test_failed_or_repeated_write_publishes_nothing(spark, tmp_path):
    pages_df = table(spark, [(n, "u", "html") for n in range(3)], PAGE_SCHEMA)
    output_dir = tmp_path / "archives"
    failing_df = pages_df.withColumn(
        "url", F.when(F.col("page_id") == 2, F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        write_archives(failing_df, str(output_dir), least_revisit_bytes=99)
    assert not output_dir.exists()
    write_archives(pages_df, str(output_dir))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))
    assert read_archives(spark, str(output_dir)).count() == 3

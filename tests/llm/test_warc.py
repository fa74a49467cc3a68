"""Test WARC round trips and corruption recovery. The test pages and archive corruption are synthetic."""

import gzip
import random
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from revtide.llm import queries, warc
from revtide.llm.queries_sql import ARCHIVED_PAGES_SQL
from revtide.llm.warc_records import (
    ArchiveBuffer,
    serialize_record,
    gzip_member,
    salvage_records,
)
from tests.llm.samples import generate_text, read_sample_table, sql
from tests.support import assert_same_rows, collect_rows, settings

PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "digest": pa.string(),
    }
)


def make_pages_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return serialize_record(
        fields, generate_text(record_id, 40).encode() if block is None else block
    )


def get_record_ids(entries):
    return [
        int(entry["fields"]["warc-record-id"][10:-1])
        for entry in entries
        if "fields" in entry
    ]


def get_gaps(entries):
    return [
        (entry["offset"], entry["length"], entry["problem"])
        for entry in entries
        if "problem" in entry
    ]


def test_sample_pages_match_reference_sql(spark, data_dir):
    expected = sql(ARCHIVED_PAGES_SQL, pages=read_sample_table(data_dir, "pages"))
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    nested_record = record(0).decode()
    htmls = [
        None,
        "",
        at_limit,
        at_limit,
        below_limit,
        below_limit,
        nested_record,
        "\r\n\r\n\0",
        "y" * (17 << 20),
        *["z" * 2000] * 40,
    ]
    rows = [
        (n, f"https://example.org/{n}/WARC/1.1", html, "theirs")
        for n, html in enumerate(htmls)
    ]
    pages = make_pages_table(
        [*rows, rows[2], rows[3], (-5, "https://example.org/é", at_limit)]
    )
    warc.write_warc(
        spark.createDataFrame(pages).repartition(2),
        str(tmp_path / "a"),
        records_per_archive=10,
    )
    entries = warc.read_warc(spark, str(tmp_path / "a"))
    assert not entries.dropna(subset="problem").count()
    assert_same_rows(
        warc.extract_page_records(entries).drop("payload"),
        sql(ARCHIVED_PAGES_SQL, pages=pages),
    )
    expected = sql(
        "SELECT page_id, url, coalesce(html, '') AS html FROM pages", pages=pages
    )
    assert_same_rows(warc.restore_pages(entries), expected)


def test_null_ids_and_unsafe_urls_produce_valid_gzip_files(spark, tmp_path):
    html = "x" * 1000
    pages = make_pages_table(
        [(None, None, html), (1, "a b\r\nWARC-Type: x", html), (2, "", html)]
    )
    warc.write_warc(
        spark.createDataFrame(pages).coalesce(1),
        str(tmp_path / "a"),
        datetime(2026, 1, 2, tzinfo=UTC),
    )
    records = warc.extract_page_records(warc.read_warc(spark, str(tmp_path / "a")))
    assert set(records.select("page_id", "url", "refers_to").collect()) == {
        (None, "about:invalid", None),
        (1, "a%20b%0D%0AWARC-Type:%20x", 2),
        (2, "about:invalid", None),
    }
    (archive,) = (tmp_path / "a").glob("*.warc.gz")
    assert (
        gzip.decompress(archive.read_bytes()).count(
            b"WARC-Date: 2026-01-02T00:00:00Z\r\n"
        )
        == 3
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_warc(spark.createDataFrame(make_pages_table([])), str(tmp_path / "a"))
    records, quarantined = warc.salvage_warc(
        spark, str(tmp_path / "a"), str(tmp_path / "out")
    )
    assert (
        not warc.extract_page_records(records).collect() and not quarantined.collect()
    )


@pytest.mark.parametrize("stored", [bytes, gzip_member], ids=["plain", "gzip"])
def test_salvage_isolates_corrupt_record_and_covers_all_bytes(stored):
    rng = random.Random(1)
    parts = [stored(record(n)) for n in range(4)]
    for _ in range(600):
        offset = rng.randrange(len(parts[1]))
        suffix = rng.choice(
            [b"", parts[1][offset:], parts[1][offset + rng.randint(1, 30) :]]
        )
        archive = b"".join(
            [
                parts[0],
                parts[1][:offset],
                rng.randbytes(rng.choice([0, 1, 9])),
                suffix,
                *parts[2:],
            ]
        )
        entries = list(salvage_records(archive))
        assert get_record_ids([entries[0], *entries[-2:]]) == [0, 2, 3]
        assert {entry["block"] for entry in entries if "block" in entry} <= {
            generate_text(n, 40).encode() for n in range(4)
        }
        end_offsets = [entry["offset"] + entry["length"] for entry in entries]
        assert [0, *end_offsets] == [
            *(entry["offset"] for entry in entries),
            len(archive),
        ]
        chunk_size = rng.choice([1, 7, 300])
        chunks = (
            archive[start : start + chunk_size]
            for start in range(0, len(archive), chunk_size)
        )
        assert (
            list(
                salvage_records(
                    ArchiveBuffer([*chunks, b"beyond the size"], len(archive))
                )
            )
            == entries
        )


def test_memory_is_bounded_for_large_archive_and_large_gap():
    valid_record = record(1, bytes(100_000))
    junk = bytes(100_000)
    chunks = [
        record(2, b"abc").replace(b"Length: 3", b"Length: 999999999999"),
        *[junk] * 200,
        *[valid_record] * 200,
    ]
    tracemalloc.start()
    problems = [
        entry.get("problem")
        for entry in salvage_records(ArchiveBuffer(chunks, sum(map(len, chunks))))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        problems == ["wrong content length", *[None] * 200] and peak_bytes < 2_000_000
    )


def test_archives_exceeding_split_and_batch_size_match_whole_file_read(spark, tmp_path):
    plain, gzip_members = (
        b"".join(encode(record(n)) for n in range(120))
        for encode in (bytes, gzip_member)
    )
    archives = {
        "sound.warc": plain,
        "damaged.warc": plain[:9000] + plain[9100:-2],
        "damaged.warc.gz": gzip_members[:9000] + gzip_members[9100:] + gzip_members[:3],
        "whole.warc.gz": gzip.compress(plain),
        "misnamed.warc": gzip_members,
        "other.open": gzip_members,
        "empty.warc.gz": b"",
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        rows = collect_rows(
            warc.read_warc(spark, str(tmp_path)).select(
                "archive", "offset", "length", "payload"
            )
        )
    for name, content in archives.items():
        actual = [
            (row["offset"], row["length"], row["payload"])
            for row in rows
            if row["archive"].endswith(f"/{name}")
        ]
        assert actual == [
            (entry["offset"], entry["length"], entry.get("block"))
            for entry in salvage_records(content)
        ], name


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk \x1f\x8b\x08 WARC/1.0\r\n junk", "no version line"),
        (record(9, b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(9, b"abc").replace(b"Length: 3", b"Length: 2"), "wrong content length"),
        (record(9).replace(b"WARC-Date", b"WARC-Fate"), "malformed header"),
        (gzip_member(record(9))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip_member(b"no record"), "gzip member without a record"),
    ],
)
def test_gap_reports_failed_validation_check(damaged, problem):
    entries = list(
        salvage_records(record(1) + damaged + gzip_member(record(2)) + record(3))
    )
    assert get_record_ids(entries) == [1, 2, 3]
    assert get_gaps(entries) == [(len(record(1)), len(damaged), problem)]


def test_single_member_gzip_recovers_records_before_truncation():
    archive = gzip.compress(b"".join(record(n) for n in range(200)))
    assert get_record_ids(salvage_records(archive)) == list(range(200))
    entries = list(salvage_records(archive[: len(archive) // 2]))
    assert len(get_record_ids(entries)) > 80 and get_record_ids(entries) == list(
        range(len(get_record_ids(entries)))
    )
    assert get_gaps(entries) == [(0, len(archive) // 2, "truncated gzip member")]


def test_salvage_warc_recovers_records_and_quarantines_gaps(spark, tmp_path):
    first_member = gzip_member(record(1))
    truncated_member = gzip_member(record(2))[:50]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        first_member + truncated_member + gzip_member(record(3))
    )
    (tmp_path / "in/b.warc").write_bytes(record(4))
    records, quarantined = warc.salvage_warc(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert {row["payload"] for row in collect_rows(records)} == {
        generate_text(n, 40).encode() for n in (1, 3, 4)
    }
    (gap,) = quarantined.collect()
    assert gap["archive"].endswith("a.warc.gz") and (gap["offset"], gap["length"]) == (
        len(first_member),
        50,
    )

import gzip
import io
import tracemalloc
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tenderlens.llm import queries, warc, warc_records
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, read_table_rows, table

COLUMNS = ("page_id", "url", "html")


def record(record_id, compress):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return warc_records.format_record(
        headers, generate_text(record_id, 20).encode(), compress
    )


def recover_payloads(content):
    segments = list(warc_records.salvage(io.BytesIO(content)))
    starts, ends = (
        [span[i] for span in dict.fromkeys(segment[:2] for segment in segments)]
        for i in (0, 1)
    )
    assert [0, *ends] == [*starts, len(content)]
    payloads = [
        segment.record.payload.decode() for segment in segments if segment.record
    ]
    return payloads, [
        (segment.start, segment.end, segment.damage)
        for segment in segments
        if segment.damage
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_bit_flips_and_truncation_do_not_affect_other_records(compress):
    # The archives are intentionally corrupted.
    first, second, third = (record(i, compress) for i in range(3))
    bit_flipped = [
        second[:offset] + bytes([second[offset] ^ 4]) + second[offset + 1 :]
        for offset in range(len(second))
    ]
    for corrupted in bit_flipped + [
        second[:length] for length in range(1, len(second))
    ]:
        payloads, gaps = recover_payloads(first + corrupted + third)
        assert payloads == [
            generate_text(i, 20) for i in ((0, 2) if gaps else (0, 1, 2))
        ]
        assert [gap[:2] for gap in gaps] in ([], [(len(first), len(first + corrupted))])


def test_garbage_with_false_record_markers_is_reported_as_one_gap():
    garbage = (
        Random(0).randbytes(40_000)
        + b"\x1f\x8b\x08 WARC/1.0\r\nno header\r\n\r\n"
        + bytes(9000)
    )
    parts = [garbage, record(0, True), garbage, record(1, False), record(2, True)[:-3]]
    ends = list(accumulate(map(len, parts)))
    gaps = [
        (0, ends[0], "no_version_line"),
        (*ends[1:3], "no_version_line"),
        (*ends[3:], "truncated_member"),
    ]
    assert recover_payloads(b"".join(parts)) == (
        [generate_text(0, 20), generate_text(1, 20)],
        gaps,
    )
    assert recover_payloads(b"") == ([], [])


@pytest.mark.parametrize("page", [7, 1000, 1 << 20])
@pytest.mark.parametrize("level", [0, 6])
def test_whole_file_gzip_recovers_records_before_truncation(monkeypatch, page, level):
    monkeypatch.setattr(warc_records, "_PAGE", page)
    archive = gzip.compress(b"".join(record(i, False) for i in range(40)), level)
    texts = [generate_text(i, 20) for i in range(40)]
    assert recover_payloads(archive + gzip.compress(b"") + archive) == (texts * 2, [])
    # The archive is intentionally truncated.
    for length in range(len(archive) // 4, len(archive), 997):
        payloads, gaps = recover_payloads(archive[:length])
        assert (
            payloads == texts[: len(payloads)]
            and len(payloads) >= 40 * length // len(archive) - 2
        )
        assert [reason for *_, reason in gaps] == ["truncated_member"]
        assert recover_payloads(archive[:length] + record(99, True))[0][
            -1
        ] == generate_text(99, 20)


def test_corrupt_gzip_trailer_recovers_only_records_with_digest(monkeypatch):
    monkeypatch.setattr(warc_records, "_CHUNK", 4)
    parts = [record(i, False) for i in range(3)]
    parts[1] = parts[1].replace(b"WARC-Block-Digest", b"X-Former-Digest")
    archive = gzip.compress(b"".join(parts))
    assert recover_payloads(archive) == ([generate_text(i, 20) for i in range(3)], [])
    # Zero the size field in the gzip trailer so the integrity check fails.
    payloads, gaps = recover_payloads(archive[:-4] + bytes(4))
    assert payloads == [generate_text(0, 20), generate_text(2, 20)]
    assert [reason for *_, reason in gaps] == ["no_block_digest", "corrupt_member"]


def test_large_gzip_member_is_streamed_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "_PAGE", 1 << 20)
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "1",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    archive = io.BytesIO(
        gzip.compress(
            warc_records.format_record(headers, bytes(100_000), False) * 500, 1
        )
    )
    tracemalloc.start()
    n_records = sum(
        segment.record is not None for segment in warc_records.salvage(archive)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_records == 500 and peak_bytes < 10_000_000


def test_gap_inside_gzip_member_does_not_affect_other_records(spark, tmp_path):
    first, second, third = (record(i, False) for i in range(3))
    # The second record is intentionally truncated.
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(first + second[:-30] + third)
    )
    records_df, gaps_df = warc.salvage_archives(
        spark, str(tmp_path / "whole.warc.gz"), str(tmp_path / "out")
    )
    assert_rows(records_df.select("record_id"), [("0",), ("2",)])
    assert_rows(
        gaps_df.select("inflated.*", "damage"),
        [(len(first), len(first + second) - 30, "wrong_length")],
    )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    long_page = generate_text(0, 200_000)
    nested_record = record(5, False).decode()
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "a b\r\né", "same é"),
        (None, "u", "same é"),
        (-4, "u", "same é"),
    ]
    rows += [(5, "u", long_page), *[(6, "u", nested_record)] * 2]
    archive_dir = str(tmp_path / "with space")
    manifest_df = warc.write_archives(
        table(spark, rows, COLUMNS), archive_dir, 1, compress, file_bytes=900
    )
    assert manifest_df.count() > 2 and manifest_df.agg(F.sum("records")).first()[
        0
    ] == len(rows)
    result_df = warc.read_archives(spark, archive_dir).select(
        warc.page_id(F.col("record_id")),
        "url",
        warc.page_id(F.col("refers_to")),
        "payload_bytes",
        "payload",
    )
    duplicate_payload = "same é".encode()
    expected = [
        (1, "about:blank", None, 0, b""),
        (2, "u", None, 0, b""),
        (3, "a%20b%0D%0A%C3%A9", None, 7, duplicate_payload),
    ]
    expected += [
        (None, "u", None, 7, duplicate_payload),
        (-4, "u", 3, 7, b""),
        (5, "u", None, len(long_page), long_page.encode()),
    ]
    assert_rows(
        result_df,
        expected + [(6, "u", None, len(nested_record), nested_record.encode())] * 2,
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, rows, COLUMNS), archive_dir)


def test_salvage_recovers_records_and_quarantines_gaps(spark, tmp_path):
    pages_df = table(
        spark, [(i, "u", generate_text(i, 50)) for i in range(3)], COLUMNS
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "sound"))
    content = b"".join(
        path.read_bytes() for path in (tmp_path / "sound").glob("*.warc.gz")
    )
    assert gzip.decompress(content).count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 3
    # Corrupt the first record by dropping its leading bytes.
    (tmp_path / "cut.warc.gz").write_bytes(content[20:])
    records_df, gaps_df = warc.salvage_archives(
        spark, str(tmp_path / "cut.warc.gz"), str(tmp_path / "out")
    )
    assert records_df.count() == 2
    assert_rows(
        gaps_df.drop("path"),
        [(0, records_df.agg(F.min("start")).first()[0], None, "no_version_line")],
    )


def test_query_matches_brute_force(spark, tables, tmp_path):
    rows = read_table_rows(tables, "pages", COLUMNS)
    rows += [(1000 + i, None, rows[i % 3][2]) for i in range(30)] + [
        (2000, None, None),
        (2001, None, ""),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(rows)}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_archives(table(spark, [], COLUMNS), str(tmp_path)).isEmpty()
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()

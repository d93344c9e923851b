"""Tests for WARC round trips and for reading deliberately corrupted archives."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from tapeline.llm import jobs
from tapeline.llm.warc import read_archives, read_pages, write_archives
from tapeline.llm.warc_records import encode_record, read_records
from tapeline.operators.joins import BROADCAST_LIMIT_SETTING
from tests.conftest import sample_dir
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages, including one whose payload mimics a WARC record boundary.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", LARGE)
        for page_id in (3, -1, 8, 8, 3, None)
    ),
    *(
        (page_id, "https://example.org/a b\r\nWARC-Type: revisit", SMALL)
        for page_id in (10, 11)
    ),
    (12, None, None),
    (13, "", ""),
    (14, "https://example.org/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (15, "https://example.org/long", random.Random(0).randbytes(1_500_000).hex()),
]


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages)


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id not in (None, response_id)
        type_and_ref = ("revisit", response_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path, kind):
    rows = EDGE_CASE_PAGES if kind == "odd" else []
    if kind == "sample":
        rows = spark.read.parquet(f"{sample_dir()}/pages.parquet").collect()
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    records = jobs.warc_round_trip(spark, str(tmp_path))
    assert [
        dtype for _, dtype in records.dtypes
    ] == "bigint bigint string string bigint".split()
    assert to_sorted_tuples(records) == to_sorted_tuples(expected_records(rows))


def test_offsets_point_to_gzip_members_and_revisits_reference_their_response(
    spark, tmp_path
):
    archive_dir = tmp_path / "the archives"
    captured_at = datetime(2025, 3, 3, tzinfo=UTC)
    write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES), str(archive_dir), captured_at=captured_at
    )
    records = read_archives(spark, str(archive_dir)).toArrow().to_pylist()
    payloads = {
        row["page_id"]: row["payload"] for row in records if row["refers_to"] is None
    }
    assert payloads == {
        page_id: (html or "").encode()
        for page_id, _, html in EDGE_CASE_PAGES
        if page_id not in (3, -1)
    }
    assert {row["captured_at"] for row in records} == {captured_at}

    headers = {}
    for row in records:
        tail = (archive_dir / row["file"].rsplit("/", 1)[1]).read_bytes()[
            row["offset"] :
        ]
        assert gzip.decompress(tail).startswith(b"WARC/1.1\r\n")
        headers[row["page_id"]] = next(read_records(io.BytesIO(tail))).fields
    assert headers[3]["warc-refers-to"] == headers[8]["warc-record-id"]
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(archive_dir))


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_read_pages_resolves_revisit_payloads(spark, tmp_path, rows):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    write_archives(make_pages_df(spark, rows), str(tmp_path / "archives"))
    orphan = {
        "WARC-Type": "revisit",
        "WARC-Payload-Digest": "sha1:" + "0" * 40,
        "Page-ID": 99,
    }
    (tmp_path / "archives" / "orphan.warc.gz").write_bytes(encode_record(orphan, b""))
    pages = read_pages(spark, str(tmp_path / "archives"))
    expected = [(99, None), *((page_id, html or "") for page_id, _, html in rows)]
    assert to_sorted_tuples(pages.select("page_id", "html")) == to_sorted_tuples(
        expected
    )


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"some content")


@pytest.mark.parametrize(
    "member, damage",
    [
        (
            replace_in_gzip_member(VALID_RECORD, b"some", b"same"),
            "warc-block-digest does not match",
        ),
        (
            replace_in_gzip_member(VALID_RECORD, b"Length: 12", b"Length: 11"),
            "does not end where",
        ),
        (
            replace_in_gzip_member(VALID_RECORD, b"Length: 12", b"Length: 99999999999"),
            "does not end where",
        ),
        (
            replace_in_gzip_member(VALID_RECORD, b"Length: 12", b"Length: -1"),
            "no WARC header",
        ),
        (replace_in_gzip_member(VALID_RECORD, b"sha1:", b"unknown:"), "unsupported"),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "does not end where"),
        (gzip.compress(b""), "no WARC header"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:" + "0" * 40}, b"x"),
            "warc-payload-digest",
        ),
    ],
    ids=range(8),
)
def test_reader_continues_after_corrupt_record(member, damage):
    first, second, third = read_records(
        io.BytesIO(VALID_RECORD + member + VALID_RECORD)
    )
    assert damage in second.damage and second.offset == len(VALID_RECORD)
    assert (first.damage, third.damage, third.payload) == (None, None, b"some content")


def test_reader_reports_truncation_at_any_offset():
    for length in range(1, len(VALID_RECORD)):
        intact, truncated = read_records(
            io.BytesIO(VALID_RECORD + VALID_RECORD[:length])
        )
        assert intact.damage is None and truncated.damage.startswith(
            "unreadable from here on"
        )


def test_truncated_or_corrupt_member_does_not_affect_other_records():
    truncated = [VALID_RECORD[:length] for length in range(1, len(VALID_RECORD))]
    # Skip the 10-byte gzip header, which no checksum covers.
    flip_offsets = range(10, len(VALID_RECORD))
    corrupted = [
        VALID_RECORD[:i] + bytes([VALID_RECORD[i] ^ 0xFF]) + VALID_RECORD[i + 1 :]
        for i in flip_offsets
    ]
    for bad_member in truncated + corrupted:
        first, unreadable, *remaining = read_records(
            io.BytesIO(VALID_RECORD + bad_member + VALID_RECORD * 2)
        )
        assert (
            first.damage is None
            and unreadable.damage
            and unreadable.offset == len(VALID_RECORD)
        )
        expected = [
            (n * len(VALID_RECORD) + len(bad_member), b"some content") for n in (1, 2)
        ]
        assert [(record.offset, record.payload) for record in remaining] == expected


def test_reader_resyncs_after_long_garbage_containing_gzip_magic_bytes():
    garbage = b"\x1f\x8b\x08".join(
        random.Random(seed).randbytes(997) for seed in range(70)
    )
    for length in [*range(49_000, 49_160), len(garbage)]:
        unreadable, recovered = read_records(
            io.BytesIO(garbage[:length] + VALID_RECORD)
        )
        assert unreadable.damage.startswith("unreadable up to the next record")
        assert (recovered.offset, recovered.payload) == (length, b"some content")


def test_reader_consumes_input_lazily():
    archive = io.BytesIO(VALID_RECORD * 10_000)
    next(read_records(archive))
    assert archive.tell() < len(archive.getvalue()) / 50


def test_reads_third_party_archive_and_fails_on_corruption_only_in_strict_mode(
    spark, tmp_path
):
    digest = f"SHA-256:{hashlib.sha256(b'body').hexdigest()}"
    headers = {"warc-type": "response", "content-type": "application/http"}
    member = encode_record(
        {**headers, "WARC-Payload-Digest": digest}, b"HTTP/1.0 200\r\n\r\nbody"
    )
    (tmp_path / "foreign.warc.gz").write_bytes(member + b"no gzip")
    records = read_archives(spark, str(tmp_path), strict=False)
    actual = to_sorted_tuples(
        records.select("offset", "page_id", "payload", records.damage.isNull())
    )
    assert actual == [(0, None, b"body", True), (len(member), None, None, False)]
    with pytest.raises(Exception, match=f"at byte {len(member)}"):
        read_archives(spark, str(tmp_path)).collect()

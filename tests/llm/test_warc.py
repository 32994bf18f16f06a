"""Tests for WARC reading and writing. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib

import pytest
from shoptally.llm.warc import read_archives, resolve_pages, write_archives
from tests.llm.corpora import sort_rows, generate_text
from tests.support.results import collect_rows, collect_values


def record(block: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%scontent-length: %d\r\n" % (
        extra_headers,
        len(block),
    )
    return header + b"\r\n" + block + b"\r\n\r\n"


def create_pages_df(spark, rows):
    schema = "page_id long, url string, html string, key string, original string"
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], schema)


def build_reference_report(rows, min_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sort_rows(payloads)
        if len(payload) >= min_bytes
    }

    def build_report_row(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = max_id_by_payload.get(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return page_id, len(payload), digest, *type_and_reference

    return sort_rows(build_report_row(*row) for row in payloads)


@pytest.mark.parametrize("zipped", [False, True])
@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, zipped, split_bytes
):
    def maybe_gzip(content: bytes) -> bytes:
        return gzip.compress(content, compresslevel=0) if zipped else content

    nested_archive = b"".join(maybe_gzip(record(b"inner %d" % i)) for i in range(30))
    # The outer record's terminator also ends the last nested record, so a real record follows it.
    blocks = [
        b"first",
        nested_archive,
        b"",
        nested_archive[:-4],
        b"WARC/1.0\r\n" * 9,
        b"x" * 2500,
        nested_archive,
        b"last",
    ]
    long_header = b"Note: " + b"y" * 3000 + b"\r\n folded\r\n"
    archive = b"".join(
        maybe_gzip(record(block, long_header * (not block))) for block in blocks
    )
    (tmp_path / "one file.warc").write_bytes(archive)
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_archives(spark, str(tmp_path), split_bytes)
    assert [
        payload for _, payload in collect_rows(records_df, "offset", "payload")
    ] == blocks


@pytest.mark.parametrize("intact", [0, 2])
def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path, intact):
    content = record(b"good") * intact + record(b"cut short")[:-9] + record(b"later")
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(
        Exception, match=f"damaged at offset {intact * len(record(b'good'))}"
    ):
        read_archives(spark, str(tmp_path), 100).collect()
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_values(permissive_df, "payload") == [b"good"] * intact


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, target, min_bytes):
    nested_archive = record(b"quoted").decode() * 50
    long_text = generate_text(0, 20_000)
    rows = [
        (1, "http://a.example/é x", None),
        (2, None, ""),
        (3, "x\r\nContent-Length: 0", "😀\0"),
    ]
    rows += [
        (None, "u", nested_archive),
        (5, "u", nested_archive),
        (4, "v", nested_archive),
        (None, "w", "alone"),
    ]
    rows += [
        (6, "u", long_text),
        (6, "u", long_text),
        (-7, "u", long_text),
        (8, "u", "tiny"),
        (9, "u", "tiny"),
    ]
    write_archives(create_pages_df(spark, rows), target, min_bytes)
    records_df = read_archives(spark, target, split_bytes=50_000)
    assert collect_rows(
        resolve_pages(records_df).drop("url")
    ) == build_reference_report(rows, min_bytes)
    payloads = set(
        collect_values(records_df.filter("record_type = 'response'"), "payload")
    )
    assert payloads == {(html or "").encode() for *_, html in rows}
    assert set(
        collect_values(records_df.filter("record_type = 'revisit'"), "payload")
    ) == {b""}


def test_empty_input(spark, target):
    write_archives(create_pages_df(spark, []), target)
    assert resolve_pages(read_archives(spark, target)).isEmpty()

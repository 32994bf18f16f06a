"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts in the middle of a file can't distinguish a record from a payload that embeds
one. Tasks therefore only report candidates, each with the offset of the next record. The real
records are those reachable from the start of the file. They are found by pointer jumping, first
within each split and then across splits, in a logarithmic number of joins.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha1, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from shoptally.llm.frames import (
    partition_count,
    materialise,
    sparse_lookup,
    to_utf8_bytes,
)
from shoptally.llm.texts import slice_bounds
from shoptally.llm.warc_format import BLANK_LINE, Archive, base32, format_record
from shoptally.operators.groups import lookup_join
from shoptally.settings import DEFAULT_AS_OF

SPLIT_BYTES = 16 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime = DEFAULT_AS_OF,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisit records. Ties go to the greatest URL, null
    ids sort first, and duplicate rows produce duplicate records. A null `html` is written as empty
    and a null `url` as `about:blank`. The id is stored in the `WARC-Page-ID` field.
    """
    pages = pages.select(
        col("page_id").cast("long"), to_utf8_bytes("url"), to_utf8_bytes("html")
    )
    pages = pages.withColumn("key", unhex(sha1("html")))
    originals = (
        pages.where(length("html") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    warc_date = f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["html"]):
                formatted = [
                    _format_page_record(page, warc_date)
                    for page in batch[start:end].to_pylist()
                ]
                yield pa.record_batch({"record": pa.array(formatted, pa.string())})

    formatted = sparse_lookup(pages, originals.drop("copies")).mapInArrow(
        format_batches, "record string"
    )
    formatted.write.text(output_dir, lineSep=BLANK_LINE.decode())


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from the WARC files under `path`, uncompressed or gzipped per record.

    Each row has `file`, `offset`, `record_type`, the header `fields` keyed by lowercase name, the
    `http_head` if present, the `payload`, and its `payload_digest` as base32 SHA-1. A corrupt file
    raises an error if `strict` is set, and is otherwise read up to the corruption. Tasks read byte
    ranges through `pyarrow.fs`, so it must support the filesystem.
    """
    files = spark.read.format("binaryFile").load(path)
    files = files.where("length > 0").selectExpr(
        "_metadata.file_path AS file", "length"
    )
    max_file_bytes, total_bytes = files.agg(F.max("length"), F.sum("length")).first()
    num_partitions = partition_count(total_bytes, split_bytes)
    splits = files.selectExpr(
        "file", f"explode(sequence(0L, length - 1, {split_bytes})) AS start"
    )
    candidate_ranges = splits.repartition(num_partitions).mapInArrow(
        partial(_find_candidate_ranges, split_bytes),
        "file string, start long, end long",
    )
    valid_ranges = _find_reachable_ranges(
        materialise(candidate_ranges), partition_count(max_file_bytes, split_bytes)
    )
    return valid_ranges.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_pages(records: DataFrame) -> DataFrame:
    """Return the pages in `records`, resolving each revisit to its original response.

    Each row has `page_id`, the full payload's `payload_bytes` and `payload_digest`, `record_type`,
    `refers_to` (the response's page id, for a revisit), and `url`. If a revisit's response is
    missing, the columns taken from the response are null.
    """
    pages = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "try_cast(fields['warc-page-id'] AS long) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "fields['warc-target-uri'] AS url",
        "fields[if(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response",
    )
    pages = materialise(pages)
    responses = pages.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).dropDuplicates(["response"])
    revisits = pages.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return (
        lookup_join(revisits, originals, ["response"])
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )


def _format_page_record(page: dict, warc_date: str) -> bytes:
    digest = f"sha1:{base32(page['key'])}"

    def build_id_and_uri(row: dict) -> tuple[str, str]:
        uri = quote(row["url"], safe=string.punctuation) or "about:blank"
        name = f"{row['page_id']} {digest} {uri}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri

    record_id, uri = build_id_and_uri(page)
    original_id, original_uri = (
        build_id_and_uri(page["original"]) if page["original"] else (record_id, uri)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["html"]) + BLANK_LINE
    if original_id == record_id:
        return format_record(fields, http_header + page["html"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": warc_date,
    }
    return format_record(fields, http_header)


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = FileSystem.from_uri(row["file"])
            with filesystem.open_input_file(path) as file:
                yield row, file


def _find_candidate_ranges(split_bytes: int, splits: Iterator[pa.RecordBatch]):
    """Yield the byte range from each candidate to where its record chain exits the split or breaks.

    Offset 0 is always included so that corruption at the start of a file is detected.
    """
    for split, file in _open_files(splits):
        links = {0: 0} if split["start"] == 0 else {}
        links.update(
            Archive(file, split["start"], split["start"] + split_bytes).candidates()
        )
        if not links:
            continue
        offsets = np.array(list(links))
        next_offsets = np.array(list(links.values()))
        next_indices = np.searchsorted(offsets, next_offsets).clip(max=len(links) - 1)
        pointers = np.where(
            offsets[next_indices] == next_offsets, next_indices, np.arange(len(links))
        )
        for _ in range(len(links).bit_length()):
            pointers = pointers[pointers]
        yield pa.record_batch(
            {
                "file": [split["file"]] * len(links),
                "start": offsets,
                "end": next_offsets[pointers],
            }
        )


def _find_reachable_ranges(stretches: DataFrame, max_splits: int) -> DataFrame:
    """Return the byte ranges reachable from offset 0, doubling the `jump` distance each pass."""
    if max_splits == 1:
        return stretches.where("start = 0")
    join_keys = ["file", "start"]
    jump_targets = stretches.selectExpr(
        "file", "explode(array(0L, end)) AS start"
    ).distinct()
    chain = stretches.join(jump_targets, join_keys).selectExpr(
        "*", "end AS jump", "start = 0 AS reached"
    )
    for _ in range((max_splits - 1).bit_length()):
        chain = materialise(chain)
        reachable = chain.where("reached").selectExpr(
            "file", "jump AS start", "true AS found"
        )
        next_jumps = chain.selectExpr("file", "start AS jump", "jump AS further")
        chain = (
            chain.join(reachable.distinct(), join_keys, "left")
            .join(next_jumps, ["file", "jump"], "left")
            .selectExpr(
                *join_keys,
                "end",
                "further AS jump",
                "reached OR found IS TRUE AS reached",
            )
        )
    return chain.where("reached").select(*join_keys, "end")


def _read_ranges(
    strict: bool, stretches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range, file in _open_files(stretches):
        offset, rows = byte_range["start"], []
        archive = Archive(file, offset, byte_range["end"])
        while offset < byte_range["end"]:
            fields, payload, next_offset = archive.record(offset)
            http_header = None
            if fields.get("content-type", "").startswith("application/http"):
                http_header, _, payload = payload.partition(BLANK_LINE)
            digest = base32(hashlib.sha1(payload).digest())
            record_type = fields.get("warc-type")
            rows.append(
                (
                    byte_range["file"],
                    offset,
                    record_type,
                    fields,
                    http_header,
                    payload,
                    digest,
                )
            )
            offset = next_offset
        if strict and offset < archive.size and not archive.successor(offset):
            raise ValueError(f"{byte_range['file']} is damaged at offset {offset}")
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_RECORD_SCHEMA))
        )

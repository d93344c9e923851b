"""Read and write web pages as directories of `.warc.gz` archives, one file per task."""

import hashlib
import itertools
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    length,
    lit,
    make_valid_utf8,
    sha1,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.llm.files import new_file, open_file, write_folder_atomically
from tapeline.llm.staging import Scratch, stage
from tapeline.llm.texts import BLOCK_BYTES, BLOCK_ROWS, iter_blocks
from tapeline.llm.warc_records import (
    BLANK_LINE,
    CorruptRecordError,
    Record,
    encode_record,
    format_sha1_digest,
    parse_digest,
    read_records,
)
from tapeline.operators.joins import join_lookup

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

# Numeric and date headers are emitted as raw strings, then parsed in Spark with `try_cast`.
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.string(),
        "payload_digest": pa.binary(),
        "captured_at": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Atomically write one record per row (`page_id`, `url`, `html`) to a new directory.

    Identical payloads of at least `min_dedup_bytes` are deduplicated: the page with the highest id
    becomes the response, and the others become revisits that refer to it and store no payload.
    Null html is written as empty and a null URL as `about:blank`. Pages without an id and
    duplicates of a response's row are always written as responses. Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    capture_id = uuid.uuid4()
    payloads = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank"))
        .cast("binary")
        .alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))
    duplicates = (
        payloads.where(length("payload") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"))
        .where("least < response")
        .drop("least")
    )

    def write_files(output_dir: str) -> None:
        def write_partition(batches):
            rows = (
                row
                for block in iter_blocks(batches, "payload")
                for row in block.to_pylist()
            )
            if first_row := next(rows, None):
                name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
                with new_file(output_dir, name) as archive:
                    for page in itertools.chain([first_row], rows):
                        archive.write(
                            _encode_page_record(capture_id, warc_date, **page)
                        )
                yield pa.record_batch({"file": [name]})

        with Scratch(pages.sparkSession) as scratch:
            records = join_lookup(
                payloads, scratch.stage(duplicates), ["digest"], "left", "page_id"
            )
            records.mapInArrow(write_partition, "file string").count()

    write_folder_atomically(pages.sparkSession, path, write_files)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.gz` files under `path` into one row per record, verifying digests.

    The columns are `page_id`, `url`, `record_type`, `refers_to` (a revisit's response), `payload`
    (null for a revisit), the `payload_bytes` and `payload_digest` of the full payload,
    `captured_at`, and the record's `file` and `offset`. Archives from other tools have no page ids.
    A corrupt record fails the job if `strict`; otherwise its row holds the error in `damage`.
    """
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    files = reader.load(path, pathGlobFilter="*.warc.gz").select("path")

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            with open_file(file) as archive:
                for record in read_records(archive):
                    if strict and record.damage:
                        raise CorruptRecordError(
                            f"{file} at byte {record.offset}: {record.damage}"
                        )
                    rows.append(_record_to_row(file, record))
                    buffered_bytes += len(record.payload)
                    if buffered_bytes >= BLOCK_BYTES or len(rows) >= BLOCK_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    types = dict.fromkeys(["page_id", "refers_to", "payload_bytes"], "long")
    types["captured_at"] = "timestamp"
    records = files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def read_pages(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Return a row (`page_id`, `url`, `html`) per response and revisit in the archives under `path`.

    A revisit takes the payload of a response with the same digest, or null if there is none.
    Invalid UTF-8 bytes become replacement characters. Other record types are skipped. Corrupt
    records fail the job if `strict` and are skipped otherwise.
    """
    columns = ["page_id", "url", "record_type", "payload_digest", "payload"]
    records = stage(read_archives(spark, path, strict).select(columns))
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    join_keys = ["payload_digest"]
    revisited = join_lookup(
        responses,
        stage(revisits.select(join_keys).distinct()),
        join_keys,
        "inner",
        "url",
    )
    payloads = stage(
        revisited.groupBy(join_keys).agg(first("payload").alias("payload"))
    )
    pages = responses.unionByName(
        join_lookup(revisits, payloads, join_keys, "left", "url")
    )
    return pages.select("page_id", "url", make_valid_utf8(col("payload")).alias("html"))


def _encode_page_record(
    capture_id, warc_date, page_id, url, payload, digest, response
) -> bytes:
    def make_record_id(page):
        record_uuid = (
            uuid.uuid4() if page is None else uuid.uuid5(capture_id, f"{page}/{digest}")
        )
        return f"<{record_uuid.urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = _HTTP_HEADER % len(payload) + BLANK_LINE
    if page_id is None or response in (None, page_id):
        return encode_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(response),
        "Refers-To-Page-ID": response,
    }
    return encode_record(fields, http_header)


def _record_to_row(file: str, record: Record) -> dict:
    metadata = {"file": file, "offset": record.offset, "damage": record.damage}
    if record.damage:
        return metadata
    get_field = record.fields.get
    is_revisit = get_field("warc-type") == "revisit"
    if declared_digest := get_field("warc-payload-digest"):
        digest = parse_digest(declared_digest)[1]
    else:
        digest = None if is_revisit else hashlib.sha1(record.payload).digest()
    size = (
        record.http_fields.get("content-length")
        if is_revisit
        else str(len(record.payload))
    )
    return {
        "page_id": get_field("page-id"),
        "url": get_field("warc-target-uri"),
        "record_type": get_field("warc-type"),
        "refers_to": get_field("refers-to-page-id"),
        "payload": None if is_revisit else record.payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "captured_at": get_field("warc-date"),
        **metadata,
    }

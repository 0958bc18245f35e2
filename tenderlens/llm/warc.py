"""Write pages to WARC archives and read archives back, tolerating corrupt data.

Tasks stream files through Arrow filesystems, so a folder can be on a mounted share, HDFS, S3 or GCS,
and memory use depends on the size of one record rather than the size of the file.
"""

import io
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens.llm.batches import slice_batches
from tenderlens.llm.rows import select_documents
from tenderlens.llm.warc_records import Record, format_record, salvage, sha1_label
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.sources import files
from tenderlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY_SCHEMA = (
    "path string, start long, end long, inflated struct<start: long, end: long>, damage string, "
    "record_type string, record_id string, url string, captured_at string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)
_BATCH_BYTES = 4 << 20
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\ncontent-length: *([0-9]{1,18})\b", re.IGNORECASE)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a folder with no existing archives; return each file's ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisit records. Rows tied for that id and rows with a null id
    are all responses. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and unsafe
    URL characters are percent-encoded.

    Each file is renamed to its final path only once complete, and a retried task writes to the same paths.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if any(files.glob_paths_descending(spark, f"{folder}/[!_.]*.warc*")):
        raise FileExistsError(f"{folder} already holds archives")
    files.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    documents = select_documents(pages, id_column, html_column, url=url_column).select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.col("text").cast("binary").alias("payload"),
    )
    documents = documents.withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    duplicates = materialize(
        documents.groupBy("content_key")
        .agg(F.count("*").alias("copies"), F.max("doc_id").alias("response_id"))
        .where("copies > 1")
    )
    is_revisit = (F.col("doc_id") < F.col("response_id")) & (
        F.length("payload") >= min_revisit_bytes
    )
    output_df = join_skewed_totals(documents, duplicates, ["content_key"], "copies")
    output_df = output_df.sortWithinPartitions("content_key", "doc_id", "url")
    output_df = output_df.select(
        "doc_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("response_id")).alias("response_id"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        records = (
            format_record(*_build_fields_and_block(date=date, **row), compress)
            for row in rows
        )
        for file_index, first_record in enumerate(records):
            path = f"{folder}/part-{TaskContext.get().partitionId():06}-{file_index:04}.warc{'.gz' if compress else ''}"
            record_count = _write_file(path, chain([first_record], records), file_bytes)
            yield pa.record_batch({"path": [path], "records": [record_count]})

    return materialize(
        output_df.mapInArrow(write_partition, "path string, records long")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid records and gaps of all ``*.warc`` and ``*.warc.gz`` files under a path as ``ENTRY_SCHEMA`` rows.

    A gap is a byte range that failed validation of the gzip member, version line, header, length or a digest.
    Each gap is logged and reports the failed check in ``damage``, which is null for valid records.
    Entries cover each file without overlap, except that entries from one gzip member share its byte range;
    ``inflated`` then holds their decompressed offsets. A truncated or corrupt multi-record member still yields
    the records that decompress and match their block digest. For revisit records, ``payload_bytes`` and
    ``payload_digest`` describe the full, omitted payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (
            entry
            for batch in batches
            for file_path in batch["path"].to_pylist()
            for entry in _entries(file_path)
        ):
            buffer.append(entry)
            buffered_bytes += 1024 + len(entry.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # Spark lists the files and assigns them to partitions by size without reading their content.
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(path).select("path").mapInArrow(read_partition, ENTRY_SCHEMA)


def salvage_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Load archives into a new Parquet folder in one pass, and return the valid records and quarantined gaps."""
    entries = read_archives(spark, path)
    partition_value = F.when(F.isnull("damage"), "records").otherwise("quarantine")
    entries.withColumn("part", partition_value).write.partitionBy("part").parquet(
        output_path
    )
    stored_entries = spark.read.schema(f"{ENTRY_SCHEMA}, part string").parquet(
        output_path
    )
    gaps = stored_entries.where("part = 'quarantine'").select(
        "path", "start", "end", "inflated", "damage"
    )
    return stored_entries.where("part = 'records'").drop("part", "damage"), gaps


def page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; return null for other ids."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _build_fields_and_block(
    doc_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    date: str,
) -> tuple[dict[str, str], bytes]:
    digest = sha1_label(payload)
    http_head = _HTTP_HEAD % len(payload)
    fields = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'unnamed' if doc_id is None else doc_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if response_id is None:
        return fields, http_head + payload
    return (
        fields
        | {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{response_id}:{digest}>",
        },
        http_head,
    )


def _write_file(path: str, records: Iterator[bytes], file_bytes: int) -> int:
    """Write records until they are exhausted or the file reaches ``file_bytes``, and return the record count."""
    filesystem, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record_count, record in enumerate(records, 1):
            file.write(record)
            if file.tell() >= file_bytes:
                break
    filesystem.move(temp_path, target_path)
    return record_count


def _entries(path: str) -> Iterator[dict]:
    filesystem, source_path = _resolve_filesystem(path)
    with io.BufferedReader(filesystem.open_input_file(source_path), 1 << 20) as file:
        for start, end, record, error, inflated in salvage(file):
            location = {"path": path, "start": start, "end": end, "inflated": inflated}
            if record:
                yield location | _record_to_dict(record)
            elif error:
                source_label = (
                    f"the content of the member at byte {start} of {path}"
                    if inflated
                    else path
                )
                log.warning(
                    "Quarantined bytes %d to %d of %s: %s",
                    *(inflated or (start, end)),
                    source_label,
                    error,
                )
                yield location | {"damage": error}


def _record_to_dict(record: Record) -> dict:
    fields = record.fields
    length = len(record.payload)
    digest = record.fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        length = (
            int(length_match[1])
            if (length_match := _HTTP_LENGTH.search(record.http_head))
            else None
        )
    else:
        digest = digest or sha1_label(record.payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": record.payload,
    }


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Spark path to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )

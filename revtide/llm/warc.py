"""Write web pages to WARC archives and read archives back, tolerating corruption."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha1,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtide.llm.batches import CHUNK_BYTES, flatten
from revtide.llm.frames import join_lookup, join_salted, text_or_empty
from revtide.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    ArchiveBuffer,
    serialize_record,
    gzip_member,
    digest_to_hex,
    format_labelled_digest,
    salvage_records,
)
from revtide.sources.files import Folder

# Smaller payloads are not worth deduplicating: the revisit record would take about as much space.
MIN_REVISIT_BYTES = 1000

# Each archive is read by a single task, so many small archives parallelize better than a few large ones.
RECORDS_PER_ARCHIVE = 5000

# Archives with these extensions are streamed in chunks, split on a byte sequence that occurs in every record.
_DELIMITERS_BY_EXTENSION = {".gz": GZIP_MAGIC, ".warc": BLANK_LINE}

ENTRY_SCHEMA = (
    "archive string, offset long, length long, problem string, record_type string, fields map<string, string>, "
    "http_headers string, payload binary, payload_digest string"
)

# Approximate size of an entry row, excluding its block.
_ENTRY_BYTES = 2000

_RECORD_ID = "<urn:revtide:page:{page_id}:{digest}>"
_PAGE_ID_IN_RECORD_ID = r"^<urn:revtide:page:(-?[0-9]+):"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    ``response`` and the others become ``revisit`` records that refer to it. A null html is written as an empty payload
    and a null url as ``about:invalid``. Spaces and control characters in a url are percent-encoded. A page with a null
    id is always a response, and duplicate rows produce duplicate records. ``captured_at`` defaults to the current time.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    originals = (
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where(col("first") < col("original"))
        .drop("first")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                lines = [
                    _compress_as_line(_build_page_record(date, **row))
                    for row in batch.slice(start, 256).to_pylist()
                ]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = join_lookup(rows, originals, "digest", "page_id").mapInArrow(
        encode_batches, "line binary"
    )
    writer = lines.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per valid record and one per corrupt byte range in the archives at ``path``.

    Archives may be uncompressed, compressed per record or compressed as a whole. A row with a non-null ``problem`` is
    a corrupt range, and only its ``archive``, ``offset`` and ``length`` are also set. A record has its ``fields`` keyed
    by lowercase name and its block in ``payload``. For HTTP messages, the headers are split off into ``http_headers``.
    ``payload_digest`` is the declared digest, in hex.

    Files named ``*.gz`` or ``*.warc`` are streamed, so memory use depends on the largest record or gzip member rather
    than the archive size. Other files are loaded fully into memory. Empty files produce no rows.
    """
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for (archive, size), chunks in groupby(
            _concat_archive_chunks(batches), itemgetter(0, 1)
        ):
            for entry in salvage_records(
                ArchiveBuffer(map(itemgetter(2), chunks), size)
            ):
                rows.append(_build_entry_row(archive, **entry))
                buffered_bytes += _ENTRY_BYTES + len(entry.get("block", b""))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _read_archive_chunks(spark, path).mapInArrow(parse_archives, schema)


def salvage_warc(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the archives once into the new directory ``output_path`` and return the records and the quarantine log.

    Valid records go to the Parquet partition ``quarantined=false`` and corrupt byte ranges to ``quarantined=true``.
    The source archives are not modified.
    """
    entries = read_warc(spark, path).withColumn(
        "quarantined", col("problem").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(output_path)
    stored = spark.read.schema(entries.schema).parquet(output_path)
    records = stored.where(~col("quarantined")).drop("problem", "quarantined")
    return records, stored.where("quarantined").select(
        "archive", "offset", "length", "problem"
    )


def extract_page_records(entries: DataFrame) -> DataFrame:
    """Return the response and revisit records from the output of ``read_warc`` as page rows.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed for a response and taken from
    the headers for a revisit, which has no payload. ``page_id`` and ``refers_to`` are null for archives written by
    other tools.
    """
    fields = col("fields")
    is_response = col("record_type") == "response"
    declared_bytes = regexp_extract(
        "http_headers", r"(?im)^content-length:\s*([0-9]+)", 1
    ).try_cast("long")
    return entries.where(col("record_type").isin("response", "revisit")).select(
        _parse_page_id(fields["warc-record-id"]).alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        _parse_page_id(fields["warc-refers-to"]).alias("refers_to"),
        when(is_response, col("payload")).alias("payload"),
    )


def restore_pages(entries: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per page. A revisit gets its response's html, or null if missing."""
    pages = extract_page_records(entries)
    responses = pages.where("record_type = 'response'")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits = pages.where("record_type = 'revisit'").drop("payload")
    resolved = responses.unionByName(
        join_salted(revisits, payloads, "payload_digest", "page_id", "left")
    )
    return resolved.select(
        "page_id", "url", make_valid_utf8(col("payload").cast("string")).alias("html")
    )


def _read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``archive`` as consecutive, ordered rows. The last ``piece`` may extend past ``size``.

    Streaming uses Spark's text source. Hadoop's pass-through codec stops it from decompressing or splitting a file.
    """

    def with_file_metadata(files: DataFrame, chunk: Column) -> DataFrame:
        return files.select("_metadata.file_path", "_metadata.file_size", chunk).toDF(
            "archive", "size", "piece"
        )

    other_files = spark.read.format("binaryFile").load(path)
    for suffix in _DELIMITERS_BY_EXTENSION:
        other_files = other_files.where(~col("_metadata.file_name").endswith(suffix))
    chunks = with_file_metadata(other_files, col("content"))
    for suffix, delimiter in _DELIMITERS_BY_EXTENSION.items():
        passthrough_options = {
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
            "io.compress.passthrough.extension": suffix,
            # The same setting, as named in the shaded Hadoop client bundled with Spark.
            "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
            "encoding": "ISO-8859-1",
        }
        lines = spark.read.options(**passthrough_options).text(
            path, lineSep=delimiter.decode("latin-1"), pathGlobFilter=f"*{suffix}"
        )
        chunks = chunks.union(
            with_file_metadata(
                lines, concat(col("value").cast("binary"), lit(delimiter))
            )
        )
    return chunks


def _concat_archive_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the name, file size and concatenated chunks of each archive in each batch."""
    for batch in batches:
        data, offsets = flatten(batch["piece"])
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["archive"]).run_ends.to_pylist()]
        ):
            chunk = data[offsets[start] : offsets[end]].tobytes()
            yield batch["archive"][start].as_py(), batch["size"][start].as_py(), chunk


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, _PAGE_ID_IN_RECORD_ID, 1).try_cast("long")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _RECORD_ID.format(page_id=page_id, digest=digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:invalid"
        ),
        "WARC-Payload-Digest": format_labelled_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    headers = _HTTP_HEADERS % len(payload)
    if page_id is None or original in (None, page_id):
        return serialize_record(fields, headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _RECORD_ID.format(page_id=original, digest=digest),
    }
    return serialize_record(fields | revisit_fields, headers)


def _compress_as_line(record: bytes) -> bytes:
    """Compress a record to a gzip member and drop the trailing zero byte, which the line separator restores.

    Spark has no binary sink, but its text sink writes bytes verbatim, works on every Hadoop file system and commits
    each task's files exactly once. A member ends with the most significant byte of the uncompressed size, which is
    nonzero for records of 16 MB or more, so an empty member is appended to those.
    """
    member = gzip_member(record)
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def _build_entry_row(
    archive: str, fields: dict | None = None, block: bytes = b"", **metadata
) -> dict:
    row = {"archive": archive, **metadata}
    if fields is None:
        return row
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, block = block.partition(BLANK_LINE)
        row["http_headers"] = headers.decode("latin-1")
    digest = digest_to_hex(fields.get("warc-payload-digest", ""))
    return row | {
        "record_type": fields["warc-type"],
        "fields": fields,
        "payload": block,
        "payload_digest": digest,
    }

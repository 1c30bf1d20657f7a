"""Write web pages to WARC archives and read them back, tolerating corrupt data."""

import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    unhex,
    when,
)

from scoreloom.llm.files import FileReader, open_atomic, create_output_folder
from scoreloom.llm.spread import skew_join
from scoreloom.llm.tasks import map_records
from scoreloom.llm.texts import ID, TEXT, as_bytes, select_id_and_text
from scoreloom.llm.warc_format import (
    GZIP_WINDOW,
    MAX_RECORD_BYTES,
    Record,
    format_record,
    salvage_records,
    sha1_base32,
)
from scoreloom.operators.sieve import Sieve
from scoreloom.runtime import keep_only_result, materialize, shuffle_partitions
from scoreloom.schema import quote_identifier

FILE_BYTES = 1 << 30
SPLIT_BYTES = 1 << 31
GZIP_LEVEL = 3
RECORD_ID_PREFIX = "urn:scoreloom:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = GZIP_LEVEL,
    file_bytes: int = FILE_BYTES,
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to a new or empty directory and return each file's ``path``, ``records`` and ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record
    and the others get revisit records. Each record is a separate gzip member, or uncompressed if ``gzip_level`` is None.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace, control and non-ASCII
    characters in URLs are percent-encoded. Duplicate rows each get a record. Empty input produces no files.
    """
    spark, folder = pages.sparkSession, create_output_folder(pages.sparkSession, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = coalesce(
        col(quote_identifier(url_col)).cast("string"), lit("about:blank")
    ).alias("url")
    payloads_df = as_bytes(select_id_and_text(pages, id_col, html_col, url))

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        path_prefix = f"{folder}/part-{TaskContext.get().partitionId():07d}"
        for file_index, first_page in zip(count(), rows):
            path = f"{path_prefix}-{file_index:04d}.warc{'' if gzip_level is None else '.gz'}"
            n_records = 0
            bytes_written = 0
            with open_atomic(path) as file:
                for page in chain([first_page], rows):
                    record = _format_page_record(*page, warc_date)
                    bytes_written += file.write(
                        record
                        if gzip_level is None
                        else zlib.compress(record, gzip_level, GZIP_WINDOW)
                    )
                    n_records += 1
                    if bytes_written >= file_bytes:
                        break
            yield path, n_records, bytes_written

    def deduplicate_and_write() -> DataFrame:
        revisits_df = materialize(_find_revisits(payloads_df, min_revisit_bytes))
        candidates_df, unmatched_df = Sieve.of(revisits_df, ID).split(payloads_df)
        annotated_df = unmatched_df.unionByName(
            candidates_df.join(revisits_df, ID, "left"), allowMissingColumns=True
        )
        # Sort the rows so that task retries write identical files.
        return map_records(
            annotated_df.sortWithinPartitions(ID),
            write_partition,
            "path string, records long, bytes long",
        )

    return keep_only_result(spark, deduplicate_and_write)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read archives from a directory, file or glob, assigning every byte to a record or a quarantined gap.

    Every row has a ``path`` and ``start`` and ``end`` byte offsets. A gap is a corrupt byte range: ``fault`` holds the
    error at its start and the remaining columns are null. A record has a null ``fault``, plus ``record_type``,
    ``record_id``, ``url``, ``date``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and, if requested,
    ``payload``. The payload columns are null for revisit records.

    Files are streamed in splits of ``split_bytes``. The default avoids splitting standard-size files, because scanning
    for a split's first record, like resynchronizing after corruption, may match a record nested in another's payload.
    """

    def read_splits(splits: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, split_start in splits:
            with FileReader(file_path) as file:
                for start, end, record, fault in salvage_records(
                    file, split_start, split_start + split_bytes, max_record_bytes
                ):
                    yield file_path, start, end, fault, *_record_to_row(
                        record, payloads
                    )

    files_df = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
    split_starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    splits_df = files_df.select(
        "path", explode(split_starts).alias("begin")
    ).repartition(shuffle_partitions(spark))
    header_schema = ", ".join(f"{name} string" for name in _HEADER_COLUMNS)
    payload_schema = "payload_bytes long, payload_digest string, payload binary"
    entries_df = map_records(
        splits_df,
        read_splits,
        f"path string, start long, end long, fault string, {header_schema}, {payload_schema}",
    )
    return entries_df if payloads else entries_df.drop("payload")


def quarantined_gaps(entries_df: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges that ``read_archives`` could not recover."""
    gaps_df = entries_df.filter(col("fault").isNotNull())
    return gaps_df.select(
        "path", "start", "end", (col("end") - col("start")).alias("bytes"), "fault"
    )


def resolve_revisits(entries_df: DataFrame) -> DataFrame:
    """Return the records from ``read_archives``, filling each revisit's payload columns from the referenced record.

    The columns stay null if that record is missing. ``entries_df`` is scanned several times, so materialize it first.
    """
    payload_cols = [name for name in entries_df.columns if name.startswith("payload")]
    is_revisit = col("record_type") == "revisit"
    revisits_df = entries_df.filter(is_revisit).drop(*payload_cols)
    originals_df = entries_df.filter(~is_revisit)
    lookup_df = originals_df.select(col("record_id").alias("refers_to"), *payload_cols)
    lookup_df = lookup_df.join(
        revisits_df.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    return originals_df.unionByName(
        skew_join(revisits_df, materialize(lookup_df), "refers_to", "record_id", "left")
    )


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``, or null for any other record id."""
    return regexp_extract(record_id_col, rf"^<{RECORD_ID_PREFIX}(-?\d+)>$", 1).try_cast(
        "long"
    )


def _find_revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``. Uses SHA-256 because SHA-1 has known collisions."""
    content_hash = when(length(TEXT) >= min_bytes, unhex(sha2(TEXT, 256))).alias(
        "content"
    )
    digests_df = materialize(payloads_df.select(ID, content_hash)).dropna()
    groups_df = digests_df.groupBy("content").agg(
        F.min(ID).alias("original"), F.max(ID).alias("last")
    )
    duplicates_df = materialize(
        groups_df.filter(col("original") < col("last")).drop("last")
    )
    return (
        skew_join(digests_df, duplicates_df, "content", ID)
        .filter(col(ID) > col("original"))
        .drop("content")
        .distinct()
    )


def _format_page_record(
    page_id: int, payload: bytes, url: str, original_id: int | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID_PREFIX}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return format_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{RECORD_ID_PREFIX}{original_id}>",
    }
    return format_record(fields | revisit_fields, http_headers)


def _record_to_row(record: Record | None, with_payload: bool) -> tuple:
    headers = [
        record.fields.get(name) if record else None for name in _HEADER_COLUMNS.values()
    ]
    if record is None or record.fields["warc-type"] == "revisit":
        return *headers, None, None, None
    payload = record.payload()
    return (
        *headers,
        len(payload),
        sha1_base32(payload),
        payload if with_payload else None,
    )

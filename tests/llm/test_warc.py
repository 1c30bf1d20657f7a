"""Tests for WARC round trips and isolation of corrupt records. All pages and corruption are synthetic."""

import gzip
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pytest

from scoreloom.llm import warc
from scoreloom.llm.files import FileReader
from scoreloom.llm.warc_format import FileSegment, format_record, salvage_records
from scoreloom.runtime import materialize
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import create_documents_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_id: int, payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return format_record(headers, payload)


def salvage_splits(
    directory: Path, content: bytes, split: int = 1 << 30, **limits
) -> list[FileSegment]:
    (directory / "archive").write_bytes(content)
    with FileReader(str(directory / "archive")) as reader:
        return [
            segment
            for start in range(0, len(content), split)
            for segment in salvage_records(reader, start, start + split, **limits)
        ]


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_salvage_recovers_intact_records_and_covers_all_bytes(tmp_path, pack):
    rng = random.Random(3)
    for _ in range(60):
        payloads = [
            generate_text(rng, rng.randrange(300)).encode()
            + b"WARC/1.0\r\n\x1f\x8b\x08"
            for _ in range(8)
        ]
        chunks = [pack(record(*item)) for item in enumerate(payloads)]
        corrupt_indices = rng.sample(range(8), 3)
        for index in corrupt_indices:
            chunk = chunks[index]
            offset = rng.randrange(len(chunks[index]) - 4)
            flipped = (
                chunk[:offset] + bytes([chunk[offset] ^ 0x55]) + chunk[offset + 1 :]
            )
            chunks[index] = rng.choice(
                [chunk[:offset], chunk[offset + 1 :], flipped, rng.randbytes(20_000)]
            )
        content = b"".join(chunks)

        segments = salvage_splits(tmp_path, content)
        records_by_offset = {segment.start: segment.record for segment in segments}
        for index, start in enumerate([0, *accumulate(map(len, chunks))][:-1]):
            assert (
                index in corrupt_indices
                or records_by_offset[start].payload() == payloads[index]
            )
        assert all(
            segment.record.payload() in payloads
            for segment in segments
            if segment.record
        )
        assert [0, *(segment.end for segment in segments)] == [
            *(segment.start for segment in segments),
            len(content),
        ]
        assert not any(
            first.fault and second.fault for first, second in pairwise(segments)
        )
        assert (
            salvage_splits(tmp_path, content, split=rng.randint(200, 3000)) == segments
        )


def test_salvage_reports_fault_codes(tmp_path):
    valid_record = record(1, b"payload")
    expected_faults = {
        b"junk": "no_record_start",
        valid_record.replace(b"payload", b"pAyload"): "bad_digest",
        valid_record.replace(b"Length: 7", b"Length: 5"): "bad_length",
        valid_record.replace(b"Length: 7", b"Length: 99999"): "truncated",
        valid_record.replace(b"WARC-Type:", b"WARC-Type"): "bad_header",
        gzip.compress(valid_record)[:-8] + bytes(8): "bad_gzip",
        gzip.compress(record(2, bytes(5000))): "too_large",
    }
    for invalid_record, fault in expected_faults.items():
        segments = salvage_splits(
            tmp_path, invalid_record + valid_record, max_record_bytes=1000
        )
        assert [(segment.start, segment.fault) for segment in segments] == [
            (0, fault),
            (len(invalid_record), None),
        ]


def test_reads_multiple_records_per_gzip_member(tmp_path):
    segments = salvage_splits(
        tmp_path, gzip.compress(record(1, b"a") + record(2, b"b")) + record(3, b"c")
    )
    assert [segment.record.payload() for segment in segments] == [b"a", b"b", b"c"]


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 2_000_000
    marker_html = "\r\n\r\nWARC/1.1\r\n\x00"
    output_dir = str(tmp_path / "odd pages")
    pages = [
        (-1, None, None),
        (2, "a\r\nb ü", ""),
        (3, "u", large_html),
        (4, "u", marker_html),
        *[(5, "u", large_html)] * 2,
    ]
    files_df = warc.write_archives(
        create_documents_df(spark, [*pages, (None, "u", "x")], PAGE_SCHEMA),
        output_dir,
        min_revisit_bytes=1,
    )
    assert sum(file.records for file in files_df.collect()) == len(pages)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in Path(output_dir).iterdir()
    )

    records_df = warc.resolve_revisits(
        materialize(warc.read_archives(spark, output_dir))
    )
    actual = collect_sorted_tuples(
        records_df.select(
            warc.parse_page_id("record_id").alias("id"), "url", "record_type", "payload"
        ),
        "id",
    )
    assert [(page_id, payload.decode()) for page_id, *_, payload in actual] == [
        (page_id, html or "") for page_id, _, html in pages
    ]
    assert [url for _, url, *_ in actual[:2]] == ["about:blank", "a%0D%0Ab%20%C3%BC"]
    assert [record_type for *_, record_type, _ in actual] == ["response"] * 4 + [
        "revisit"
    ] * 2
    with pytest.raises(FileExistsError):
        warc.write_archives(create_documents_df(spark, pages, PAGE_SCHEMA), output_dir)


def test_corrupt_response_is_quarantined_and_its_revisit_has_no_payload(
    spark, tmp_path
):
    pages_df = create_documents_df(
        spark, [(key, "u", f"page {key % 5}") for key in range(6)], PAGE_SCHEMA
    ).coalesce(1)
    assert (
        warc.write_archives(
            pages_df, str(tmp_path), gzip_level=None, file_bytes=1000
        ).count()
        == 2
    )
    first_archive = min(tmp_path.iterdir())
    first_archive.write_bytes(
        content := first_archive.read_bytes().replace(b"page 0", b"page ?")
    )

    entries_df = materialize(warc.read_archives(spark, str(tmp_path), split_bytes=300))
    expected_gap = (0, content.index(b"WARC/1.1", 1), "bad_digest")
    assert collect_sorted_tuples(
        warc.quarantined_gaps(entries_df).select("start", "end", "fault")
    ) == [expected_gap]
    records_df = warc.resolve_revisits(entries_df).select(
        warc.parse_page_id("record_id").alias("id"), "payload_bytes"
    )
    assert collect_sorted_tuples(records_df) == [
        (1, 6),
        (2, 6),
        (3, 6),
        (4, 6),
        (5, None),
    ]

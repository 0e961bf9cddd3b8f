import base64
import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from rentframe.llm import queries
from rentframe.llm.warc import read_warc, write_warc
from rentframe.operators import joins
from tests.llm.support import pages, prose, collect_rows, assert_rows_equal, sample


def expected_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_page_ids = {
        data: page_id
        for page_id, data in sorted(p for p in payloads if p[0] is not None)
    }
    for page_id, data in payloads:
        is_revisit = (
            len(data) >= min_revisit_bytes and max_page_ids.get(data) != page_id
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(data),
            "payload_digest": base64.b32encode(hashlib.sha1(data).digest()).decode(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": max_page_ids[data] if is_revisit else None,
        }


@pytest.mark.parametrize("min_revisit_bytes, broadcast_bytes", [(0, 0), (20, 1 << 20)])
def test_round_trip_preserves_edge_case_pages(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 5)
    # Synthetic injection cases: a payload that mimics a WARC record and a URL that mimics a header.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é"
    rows = [(n, f"http://a.example/{n}", prose(1, 50)) for n in range(30)]
    rows += [
        (40, None, None),
        (41, "", ""),
        (42, "http://é.example/ \r\nWARC-Type: x", fake_record),
    ]
    rows += [(43, "u", prose(2, 200_000)), (44, "u", "twice"), (44, "u", "twice")]
    rows += [(None, "u", prose(1, 50)), (None, "u", "alone")]
    output_dir = str(tmp_path / "archives")
    write_warc(
        pages(spark, rows),
        output_dir,
        min_revisit_bytes=min_revisit_bytes,
        archive_bytes=3000,
    )

    records = collect_rows(read_warc(spark, output_dir))
    expected = list(expected_records(rows, min_revisit_bytes))
    assert_rows_equal(
        [{name: record[name] for name in expected[0]} for record in records], expected
    )
    by_id = {record["page_id"]: record for record in records}
    assert by_id[42]["payload"] == fake_record.encode() and by_id[0]["payload"] is None
    assert by_id[42]["url"] == "http://%C3%A9.example/%20%0D%0AWARC-Type:%20x"
    assert by_id[40]["url"] is None
    assert len({record["archive"] for record in records}) > 2


def test_archive_contains_zstd_dictionary_and_one_frame_per_record(
    spark, tmp_path, data_dir
):
    rows = sample(data_dir, "pages", "page_id", "url", "html")
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    write_warc(pages(spark, rows).coalesce(1), str(tmp_path / "archives"), captured_at)
    [path] = tmp_path.glob("archives/*.warc.zst")
    data = path.read_bytes()
    magic, dict_size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + dict_size])
    )

    frames, records = data[8 + dict_size :], []
    while frames.startswith(zstandard.FRAME_HEADER):
        assert (
            zstandard.get_frame_parameters(frames).dict_id == dictionary.dict_id() != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(frames))
        frames = decompressor.unused_data
    assert frames == struct.pack("<II", 0x184D2A50, 0)
    assert len(records) == len(rows)
    for record in records:
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in record
    assert len(data) - dict_size < 0.8 * sum(
        len(zstandard.compress(record, 6)) for record in records
    )

    # A truncated archive must raise an error rather than silently return fewer records.
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / path.name).write_bytes(data[:-200])
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path / "cut")).count()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "archives"))
    assert read_warc(spark, str(tmp_path / "archives")).count() == 0


def test_round_trip_query_matches_reference_on_sample_data(run, data_dir):
    rows = sample(data_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(run(queries.archive_round_trip), list(expected_records(rows)))

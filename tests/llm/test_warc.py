import hashlib
import struct

import pytest
import zstandard

from tallypath.llm import queries, queries_sql
from tallypath.llm.warc import WarcArchive
from tests.llm.models import prose
from tests.support import assert_matches_sql, sort_rows, collect_sorted

PAGES_SCHEMA = queries.SCHEMAS["pages"]


def test_round_trip_with_revisits_and_edge_case_rows(
    spark, table, tmp_path, no_broadcast
):
    repeated = "é" * 50
    short = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\n\r\n"
    html_by_id = {
        1: None,
        2: "",
        3: short,
        4: short,
        5: warc_like,
        6: prose(6, 100_000),
        **dict.fromkeys(range(10, 40), repeated),
    }
    pages = [(n, f"http://made.up/{n}", html) for n, html in html_by_id.items()] + [
        (None, None, repeated),
        (10, "a b\r\n", repeated),
    ]
    archive = WarcArchive(spark, str(tmp_path / "an archive"))
    archive.write(
        table([(*page, 1) for page in pages], f"{PAGES_SCHEMA}, digest int"),
        frame_bytes=1500,
        bundle_bytes=1000,
    )
    records = archive.read()

    def expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == repeated and page_id != 10
        record_fields = (
            ("revisit", None, 10) if is_revisit else ("response", payload, None)
        )
        url = {None: "about:blank", "a b\r\n": "a%20b%0D%0A"}.get(url, url)
        return (
            page_id,
            url,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    ]
    assert collect_sorted(records.select(columns)) == sort_rows(
        expected_row(*page) for page in pages
    )
    referenced_ids = records.selectExpr("refers_to_record AS record_id")
    assert collect_sorted(
        archive.read(
            archive.index().join(referenced_ids, "record_id", "left_semi")
        ).select("payload")
    ) == [(repeated.encode(),)]
    with pytest.raises(FileExistsError):
        archive.write(table(pages, PAGES_SCHEMA))


def test_bundles_are_valid_zstandard_with_independent_frames(spark, table, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.write(
        table(
            [(n, "http://made.up/", prose(n, 80)) for n in range(20)], PAGES_SCHEMA
        ).coalesce(1),
        frame_bytes=2000,
    )
    (bundle,) = (tmp_path / "archive/bundles").iterdir()
    data = bundle.read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"\r\n\r\nWARC/1.1\r\n") == 19
    )
    num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
    assert num_frames > 3 and (descriptor, magic) == (0, 0x8F92EAB1)
    assert struct.unpack_from("<II", data, len(data) - 17 - 8 * num_frames) == (
        0x184D2A5E,
        9 + 8 * num_frames,
    )

    # Deliberately corrupt the first frame; later frames must still be readable.
    bundle.write_bytes(bytes(100) + data[100:])
    assert archive.read(
        archive.index().filter("page_id = 19")
    ).first().payload.decode() == prose(19, 80)


def test_empty_table(spark, table, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.write(table([], PAGES_SCHEMA))
    assert archive.read().collect() == []


def test_query_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.archived_pages(spark, data_dir),
        queries_sql.ARCHIVED_PAGES_SQL,
        data_dir,
    )


def test_duplicate_rows_produce_identical_records(spark, table, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "100% archive"))
    archive.write(
        table([(n, "http://made.up/", "x" * 100) for n in (1, 1, 2, 2)], PAGES_SCHEMA)
    )
    response, response_dup, revisit, revisit_dup = collect_sorted(
        archive.read().select("page_id", "record_type", "record_id")
    )
    assert (response, revisit) == (response_dup, revisit_dup) and (
        response[1],
        revisit[1],
    ) == ("response", "revisit")

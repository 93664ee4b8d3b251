"""WARC write/read round trips, including payloads that embed whole archives. All records are synthetic."""

import gzip
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, run_sql, write_tables
from tests.support import assert_same_rows
from textwarden.cluster import create_local_df
from textwarden.llm import jobs, jobs_sql
from textwarden.llm.warc_reader import read_warc
from textwarden.llm.warc_writer import write_warc


def record(payload: bytes, length: int | None = None) -> bytes:
    length = len(payload) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (length, payload)
    )


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


# Payloads that look like records: a sequence of complete records; a record that ends exactly where the enclosing one
# ends, so its offset chain merges with the real one; a record whose length points past EOF; and gzip members.
WARC_LIKE_PAYLOADS = [
    b"\r\n\r\n" + record(b"inner") * 12,
    record(b"joins")[:-4],
    record(b"", 10**9),
    gzip.compress(record(b"zipped")) * 3,
]


@pytest.mark.parametrize(
    "pack",
    [bytes, lambda data: gzip.compress(data, compresslevel=0)],
    ids=["plain", "gzip"],
)
@pytest.mark.parametrize("range_bytes", [61, 700, 2**22])
def test_reads_only_top_level_records_for_any_range_size(
    spark, tmp_path, pack, range_bytes
):
    payloads = [
        b"",
        *WARC_LIKE_PAYLOADS,
        bytes(range(256)),
        *WARC_LIKE_PAYLOADS,
        b"last",
    ]
    records = [pack(record(payload)) for payload in payloads]
    (tmp_path / "an archive%20#1.warc").write_bytes(b"".join(records))
    rows = read_warc(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    assert [(row.offset, row.payload) for row in rows] == list(
        zip(accumulate(map(len, records), initial=0), payloads)
    )


def test_reports_corruption_after_preceding_valid_records(spark, tmp_path):
    valid, junk = record(b"good"), b"junk\r\n\r\n"
    files = {
        "cut": valid + valid[:-9],
        "gap": valid + junk + valid,
        "alien": junk + valid,
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = sorted(
        (row.path.rpartition("/")[2], *row[1:3])
        for row in read_warc(spark, str(tmp_path), 50).collect()
    )
    intact = (0, "resource")
    damaged = (len(valid), "damaged")
    assert rows == [
        ("alien", 0, "damaged"),
        ("cut", *intact),
        ("cut", *damaged),
        ("gap", *intact),
        ("gap", *damaged),
    ]


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(payload.decode() for payload in WARC_LIKE_PAYLOADS[:3]),
    ]
    urls = [
        None,
        "http://a.test/\r\n\r\nWARC-Type: forged",
        "http://a.test/" + "é" * 50_000,
    ]
    df = pages(
        spark,
        ((page_id, urls[page_id % 3], text) for page_id, text in enumerate(texts)),
    )
    write_warc(
        df.withColumns({"payload": lit(1), "digest": lit(2)}), str(tmp_path / "out")
    )
    by_id = {
        int(row.headers["warc-page-id"]): row
        for row in read_warc(spark, str(tmp_path / "out"), 2**19).collect()
    }
    assert [by_id[page_id].payload.decode() for page_id in sorted(by_id)] == [
        text or "" for text in texts
    ]
    uris = [by_id[page_id].headers["warc-target-uri"] for page_id in range(3)]
    assert uris == [
        "about:blank",
        "http://a.test/%0D%0A%0D%0AWARC-Type: forged",
        urls[2],
    ]


def test_revisit_record_refers_to_response_and_has_no_payload(spark, tmp_path):
    df = pages(
        spark, [(page_id, "http://a.test/", "x" * 1000) for page_id in (1, 2, 2, None)]
    )
    write_warc(
        df.withColumn("fetched_at", lit(datetime(2024, 4, 6, 13, 30, tzinfo=UTC))),
        str(tmp_path / "out"),
    )
    rows = read_warc(spark, str(tmp_path / "out")).orderBy("record_type").collect()
    assert [(row.record_type, len(row.payload)) for row in rows] == [
        ("response", 1000)
    ] * 2 + [("revisit", 0)] * 2
    assert {row.headers["warc-refers-to"] for row in rows[2:]} == {
        rows[0].headers["warc-record-id"]
    }
    assert {row.headers["warc-date"] for row in rows} == {"2024-04-06T13:30:00Z"}


def test_archived_pages_matches_reference_sql(spark, data_dir, tmp_path):
    assert_same_rows(
        jobs.archived_pages(spark, data_dir), run_sql(data_dir, jobs_sql.ARCHIVED_PAGES)
    )
    texts = [None, "", "x" * 999, "x" * 1000, "é" * 500] * 3
    input_dir = write_tables(
        tmp_path, pages=pages(spark, ((i, None, text) for i, text in enumerate(texts)))
    )
    assert_same_rows(
        jobs.archived_pages(spark, input_dir),
        run_sql(input_dir, jobs_sql.ARCHIVED_PAGES),
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        jobs.archived_pages(
            spark, write_tables(tmp_path, pages=pages(spark, []))
        ).collect()
        == []
    )

"""Tests for CSV ingestion. All records, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, derive_data_dir, read_arrow_table
from textwarden.cluster import create_local_df
from textwarden.plans.email_corpus import email_metadata
from textwarden.plans.loading import email_csv_load
from textwarden.sources import corpus_files
from textwarden.sources.csv import NULL_TOKENS, parse_records, extract_raw_records
from textwarden.sources.store import read_published
from textwarden.sources.tables import read_table

FIELD_STRATEGY = st.text(' ,"\r\n\\#aé\0', max_size=6) | st.sampled_from(NULL_TOKENS)
FILE_STRATEGY = st.tuples(
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY)),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
    st.booleans(),
)


def parse_csv_contents(spark, contents):
    files_df = create_local_df(
        spark, enumerate(contents), "file_id int, content string"
    )
    records_df = parse_records(
        extract_raw_records(files_df),
        StructType.fromDDL("id bigint not null, title string, text string"),
    )
    return (
        records_df.orderBy("file_id", "record_no")
        .select("file_id", "id", "title", "text", "reason")
        .collect()
    )


def to_csv_string(rows, line_end="\r\n", quote_all=False):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    return buffer.getvalue()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(FILE_STRATEGY, min_size=10, max_size=20))
def test_csv_writer_output_round_trips_exactly(spark, files):
    contents, expected = [], []
    for file_id, (records, line_end, quote_all, omit_final_newline) in enumerate(files):
        rows = [(row_id, *fields) for row_id, fields in enumerate(records)]
        content = to_csv_string([("id", "title", "text"), *rows], line_end, quote_all)
        contents.append(
            content.removesuffix(line_end) if omit_final_newline else content
        )
        expected += [
            (file_id, *(None if field in NULL_TOKENS else field for field in row), None)
            for row in rows
        ]
    assert parse_csv_contents(spark, contents) == expected


def test_parses_million_character_field(spark):
    text = 'a "quote",\n' * 100_000
    assert parse_csv_contents(
        spark, [to_csv_string([("id", "title", "text"), (1, "t", text)])]
    ) == [(0, 1, "t", text, None)]


def test_blank_and_header_only_files_produce_no_records(spark):
    assert parse_csv_contents(spark, ["", "\n\r\n", "id,title,text\n"]) == []


def test_load_quarantines_rejected_records_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_df = email_csv_load(spark, awkward_dir, str(tmp_path))
    assert_same_rows(email_csv_load(spark, awkward_dir, str(tmp_path)), first_run_df)
    published_df = read_published(spark, f"{tmp_path}/emails")
    assert published_df.filter("status = 'accepted'").count() == first_run_df.count()
    rejected_df = published_df.filter("status = 'rejected'")
    assert sorted(
        rejected_df.select("file_name", "record_no", "record", "reason").collect()
    ) == [
        ("3.csv", 1, "4,a,b,c,d,1,", "surplus fields"),
        ("3.csv", 2, "x,a,b,c,d,0", "invalid id"),
        ("3.csv", 3, ",a,b,c,d,0", "missing id"),
        ("3.csv", 4, "5,a,b,c,d,1.0", "invalid label"),
        ("3.csv", 5, " ", "invalid id"),
    ]


def test_job_resolves_csv_columns_by_header_name(spark, tiny_dir, tmp_path):
    header = ["label", "body", "email_id", "subject"]
    rows = [
        (*row.values(), "ignored")
        for row in read_arrow_table(tiny_dir, "email_corpus").select(header).to_pylist()
    ]
    input_dir = derive_data_dir(tmp_path, tiny_dir, email_corpus=None)
    (tmp_path / "email_corpus.csv").mkdir()
    for part in range(2):
        (tmp_path / f"email_corpus.csv/{part}.csv").write_bytes(
            to_csv_string([(*header, "note"), *rows[part::2]]).encode()
        )
    assert_same_rows(email_metadata(spark, input_dir), email_metadata(spark, tiny_dir))


def test_generates_unique_deterministic_ids_when_id_column_is_missing(spark, tmp_path):
    (tmp_path / "fake_articles.csv").write_text(
        "title,text,date\n" + "same,same,1 May\n" * 3 + "a,b,c,surplus\n"
    )
    first_df, second_df = (
        read_table(spark, str(tmp_path), "fake_articles") for _ in range(2)
    )
    assert first_df.select("article_id").distinct().count() == first_df.count() == 3
    assert_same_rows(first_df, second_df)


def test_chunked_read_matches_whole_file_read(spark, data_dir, tmp_path, monkeypatch):
    for file in read_arrow_table(data_dir, "csv_files").to_pylist():
        (tmp_path / file["file_name"]).write_bytes(file["content"].encode())
    # Large enough for Spark to split the file, with fields that span several blocks and splits.
    long_fields = [
        (n, 'a "line", and so on\r\n' * (n * 977 % 40), "x" * 100_000 + "\n\nend")
        for n in range(100)
    ]
    (tmp_path / "long.csv").write_bytes(
        ("\n" * 9 + to_csv_string([("id", "title", "text"), *long_fields])).encode()
    )
    schema = StructType.fromDDL(
        "article_id bigint, id bigint, title string, text string, body string"
    )
    whole_file_df = corpus_files.read_corpus_files(spark, str(tmp_path), schema)
    monkeypatch.setattr(corpus_files, "MAX_WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(corpus_files, "BLOCK_LINES", 4)
    assert_same_rows(
        corpus_files.read_corpus_files(spark, str(tmp_path), schema), whole_file_df
    )


@pytest.fixture(params=["whole", "in pieces"])
def either_route(request, monkeypatch):
    if request.param == "in pieces":
        monkeypatch.setattr(corpus_files, "MAX_WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(corpus_files, "BLOCK_LINES", 2)


def test_handles_unbalanced_quotes_duplicate_file_names_and_generic_id_column(
    spark, tmp_path, either_route
):
    files = {
        "day=1/part.csv": "text\nsame\n",
        "day=2/part.csv": "text\nsame\n",
        "more/{odd} name.csv": 'id,text\n7,a 5" disk\n8,"two\nlines"\n,no id\n9,"never closed\n10,b\n11,c\n12,d\n',
    }
    for name, content in files.items():
        (tmp_path / "fake_articles.csv" / name).parent.mkdir(parents=True)
        (tmp_path / "fake_articles.csv" / name).write_text(content)
    rows = dict(
        read_table(spark, str(tmp_path), "fake_articles")
        .select("article_id", "text")
        .collect()
    )
    assert [rows.pop(key) for key in range(7, 13)] == [
        'a 5" disk',
        "two\nlines",
        '"never closed',
        "b",
        "c",
        "d",
    ]
    assert list(rows.values()) == ["same", "same"]


def test_raises_when_header_lacks_text_column(spark, tmp_path, either_route):
    (tmp_path / "email_corpus.csv").write_text("Subject,Body,label\nhello,text,0\n")
    with pytest.raises(
        PySparkException, match="no column 'body' in the header of email_corpus.csv"
    ):
        read_table(spark, str(tmp_path), "email_corpus")


@pytest.mark.parametrize("block_lines", [1, 3])
def test_chunked_read_matches_whole_file_read_with_random_quoting(
    spark, tmp_path, monkeypatch, block_lines
):
    rng = random.Random(block_lines)
    for file_id in range(150):
        tokens = rng.choices(['"', '"', ",", "a", "\n", "\r\n"], k=rng.randrange(60))
        (tmp_path / f"{file_id}.csv").write_bytes("".join(tokens).encode())
    whole_file_rows = sorted(
        corpus_files.read_raw_records(spark, str(tmp_path)).collect()
    )
    monkeypatch.setattr(corpus_files, "MAX_WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(corpus_files, "BLOCK_LINES", block_lines)
    assert (
        sorted(corpus_files.read_raw_records(spark, str(tmp_path)).collect())
        == whole_file_rows
    )

"""Tests that streaming results match an uninterrupted run, regardless of input order or point of failure."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, derive_data_dir, run_sql, read_arrow_table
from textwarden import filesystem
from textwarden.cluster import create_local_df
from textwarden.plans.serving_sql import CONFUSION_MATRIX
from textwarden.sources import corpus_files
from textwarden.streaming import jobs, jobs_sql
from textwarden.streaming.sinks import KeyedTable

# Maps each job to its streaming source table and the SQL query for its expected final result.
STREAM_CASES = {
    jobs.email_serve_stream: ("form_posts", jobs_sql.POST_RESPONSES),
    jobs.email_files_score_stream: ("csv_files", jobs_sql.RECORD_VERDICTS),
    jobs.email_verdict_upsert_stream: ("form_posts", jobs_sql.POST_VERDICTS),
    jobs.verdict_daily_counts_stream: ("form_posts", jobs_sql.DAILY_VERDICT_COUNTS),
    jobs.served_confusion_stream: ("email_corpus", CONFUSION_MATRIX),
}


class FileStreamSimulator:
    """Simulates a file stream by shuffling one table and writing it to a data directory one half at a time."""

    def __init__(self, target_dir, base_dir, table):
        self.data_dir = derive_data_dir(target_dir, base_dir, **{table: None})
        self._inbox = Path(self.data_dir, f"{table}.parquet")
        self._inbox.mkdir()
        rows = read_arrow_table(base_dir, table)
        self._halves = [
            rows.take(indices)
            for indices in np.array_split(
                np.random.default_rng(5).permutation(len(rows)), 2
            )
        ]

    def deliver(self, split_index):
        pq.write_table(
            self._halves[split_index],
            self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
        )


def run_and_crash_before_commit(monkeypatch, job, *job_args):
    run_stream = jobs.run_stream

    def run_failing_stream(stream_df, process_batch, *options):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        run_stream(stream_df, process_then_fail, *options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(jobs, "run_stream", run_failing_stream)
        job(*job_args)


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_replayed_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    table, expected_sql = STREAM_CASES[job]
    source = FileStreamSimulator(tmp_path / "data", awkward_dir, table)
    job_args = spark, source.data_dir, f"{tmp_path}/output"
    source.deliver(0)
    job(*job_args)
    source.deliver(1)
    run_and_crash_before_commit(monkeypatch, job, *job_args)
    assert_same_rows(job(*job_args), run_sql(awkward_dir, expected_sql))


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_stream_handles_empty_source(spark, tiny_dir, tmp_path, job):
    table, expected_sql = STREAM_CASES[job]
    expected = run_sql(
        derive_data_dir(tmp_path / "empty", tiny_dir, **{table: []}), expected_sql
    )
    assert_same_rows(
        job(spark, FileStreamSimulator(tmp_path / "data", tiny_dir, table).data_dir),
        expected,
    )


def test_upsert_recovers_from_partial_write_and_ignores_redelivered_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = FileStreamSimulator(tmp_path / "data", awkward_dir, "form_posts")
    job_args = spark, source.data_dir, f"{tmp_path}/output"
    rename = filesystem.rename

    def rename_then_fail(*paths):
        rename(*paths)
        raise RuntimeError("stopped by the test")

    source.deliver(0)
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(filesystem, "rename", rename_then_fail)
        jobs.email_verdict_upsert_stream(*job_args)
    expected = run_sql(awkward_dir, jobs_sql.POST_VERDICTS)
    assert 0 < spark.read.parquet(f"{tmp_path}/output/verdicts").count() < len(expected)
    source.deliver(0)
    assert_same_rows(jobs.email_verdict_upsert_stream(*job_args), expected)


def test_rows_read_per_batch_stay_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    schema = "post_id bigint, posted_at timestamp"
    start = datetime(2024, 3, 4, tzinfo=UTC)
    table = KeyedTable(spark, str(tmp_path), schema, "post_id", "posted_at")
    original_read = KeyedTable.read
    rows_read = []
    processed_ids = []

    def counting_read(self, writes):
        rows_read[-1] += sum(
            pq.read_table(tmp_path / write.path).num_rows for write in writes
        )
        return original_read(self, writes)

    def record_ids(df):
        processed_ids.extend(row.post_id for row in df.collect())
        return df

    monkeypatch.setattr(KeyedTable, "read", counting_read)
    delivered_ids = set()
    for batch_id in range(20):
        # In each block of 20 posts, the first arrives three batches late and another is redelivered later.
        ids = [
            *range(20 * batch_id + 1, 20 * batch_id + 20),
            20 * max(batch_id - 3, 0),
            20 * (batch_id // 2) + 5,
        ]
        rows_read.append(0)
        batch_df = create_local_df(
            spark, ((key, start + timedelta(minutes=10 * key)) for key in ids), schema
        )
        table.upsert(batch_df, record_ids, batch_id)
        delivered_ids.update(ids)
    assert (
        sorted(row.post_id for row in original_read(table).collect())
        == sorted(processed_ids)
        == sorted(delivered_ids)
    )
    assert max(rows_read[12:]) <= max(rows_read[:12]) < len(delivered_ids) / 2


class CompactingTable:
    """Wraps a keyed table that compacts every three writes. Post IDs from 100 fall on a second day."""

    def __init__(self, spark, table_dir):
        self.table = KeyedTable(
            spark,
            str(table_dir),
            "post_id bigint, posted_at timestamp",
            "post_id",
            "posted_at",
            3,
        )

    def upsert(self, ids, batch_id):
        rows = ((key, datetime(2024, 3, 4 + key // 100, tzinfo=UTC)) for key in ids)
        batch_df = create_local_df(self.table.spark, rows, self.table.schema)
        return collect_post_ids(
            self.table.read(self.table.upsert(batch_df, lambda df: df, batch_id))
        )


def collect_post_ids(df):
    return sorted(row.post_id for row in df.collect())


def test_compaction_replaces_small_files_and_preserves_deduplication(spark, tmp_path):
    posts = CompactingTable(spark, tmp_path)
    assert posts.upsert([0, 100], 0) == [0, 100]
    for batch_id in range(1, 7):
        assert posts.upsert([batch_id, batch_id // 2], batch_id) == [batch_id]
    assert (
        collect_post_ids(posts.table.read())
        == collect_post_ids(spark.read.parquet(str(tmp_path)))
        == [*range(7), 100]
    )
    scanned_partitions = sorted(
        Path(file).parent.name for file in posts.table.read().inputFiles()
    )
    assert scanned_partitions == [
        "write=0_100_100",
        "write=2_0_2",
        "write=5_3_5",
        "write=6_6_6",
    ]


def test_compaction_recovers_from_crash_and_replay_returns_same_rows(
    spark, tmp_path, monkeypatch
):
    def failing_rename(*paths):
        raise RuntimeError("stopped by the test")

    posts = CompactingTable(spark, tmp_path)
    for batch_id in (0, 1, 2, 2):
        assert posts.upsert([batch_id], batch_id) == [batch_id]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(filesystem, "rename", failing_rename)
        posts.upsert([1, 3], 3)
    assert collect_post_ids(posts.table.read()) == [0, 1, 2]
    assert posts.upsert([1, 3], 3) == posts.upsert([1, 3], 3) == [3]
    assert collect_post_ids(posts.table.read()) == [0, 1, 2, 3]


@pytest.mark.parametrize("max_bytes", [2**20, 0], ids=["small files", "large files"])
def test_watched_csv_files_are_scored_once_and_bad_records_quarantined(
    spark, awkward_dir, tmp_path, monkeypatch, max_bytes
):
    monkeypatch.setattr(corpus_files, "MAX_WHOLE_FILE_BYTES", max_bytes)
    watch_dir = tmp_path / "incoming"
    watch_dir.mkdir()
    (watch_dir / "empty.csv").touch()
    assert jobs.email_files_score_stream(
        spark, awkward_dir, f"{tmp_path}/output", watch_dir=str(watch_dir)
    ).isEmpty()
    (watch_dir / "only [a] {header} 100%.csv").write_text(
        "id,sender,receiver,subject,body,label\n"
    )
    files = (
        read_arrow_table(awkward_dir, "csv_files")
        .filter(pc.field("corpus") == "email")
        .to_pylist()
    )
    for file_batch in (files[:2], files[2:]):
        for file in file_batch:
            (watch_dir / file["file_name"]).write_bytes(file["content"].encode())
        verdicts_df = jobs.email_files_score_stream(
            spark, awkward_dir, f"{tmp_path}/output", watch_dir=str(watch_dir)
        )
    assert_same_rows(
        verdicts_df.drop("file_id"),
        run_sql(awkward_dir, jobs_sql.RECORD_VERDICTS).drop_columns("file_id"),
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/output/verdicts").filter(
        "status = 'rejected'"
    )
    assert (
        quarantined_df.select("file_name", "verdict").collect() == [("3.csv", None)] * 5
    )

"""Test the command-line interface for the corpus jobs."""

import os
import runpy
import sys

from textwarden.sources.store import read_published


def test_job_accepts_tokenizer_dir_and_publishes_result(
    spark, tiny_dir, tmp_path, monkeypatch
):
    options = [
        "--tokenizer-dir",
        os.environ["TOKENIZER_DIR"],
        "--result-dir",
        str(tmp_path),
    ]
    monkeypatch.setattr(
        sys, "argv", ["textwarden.llm", "document_token_counts", tiny_dir, *options]
    )
    monkeypatch.delenv("TOKENIZER_DIR")
    runpy.run_module("textwarden.llm", run_name="__main__")
    assert (
        read_published(spark, str(tmp_path)).count()
        == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    )

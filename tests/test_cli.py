"""Tests for the command-line interface."""

import inspect

import pytest

from textwarden.cli import get_all_jobs, main
from textwarden.sources.store import read_published


def test_every_job_requires_spark_and_data_dir_and_is_listed_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in get_all_jobs().items():
        required = [
            key
            for key, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        ]
        assert required == ["spark", "data_dir"]
        assert name in help_text


def test_job_writes_to_output_and_result_dirs(spark, tiny_dir, tmp_path, capsys):
    main(
        [
            "email_serve_batch",
            tiny_dir,
            "--output-dir",
            f"{tmp_path}/job",
            "--result-dir",
            f"{tmp_path}/result",
        ]
    )
    assert "PHISHING" in capsys.readouterr().out
    published_df = read_published(spark, f"{tmp_path}/job/post_verdicts")
    assert (
        read_published(spark, f"{tmp_path}/result").count() == published_df.count() > 0
    )

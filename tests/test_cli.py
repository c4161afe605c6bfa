"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from reelrank import cli
from reelrank.plans import reports_sql
from tests.comparing import run_query


def test_cli_saves_result_when_job_does_not_write_output(spark, odd_dir, tmp_path):
    cli.main(["dataset_summary", "--data", odd_dir, "--output", str(tmp_path)])
    assert run_query(str(tmp_path), "FROM dataset_summary") == run_query(
        odd_dir, reports_sql.DATASET_SUMMARY
    )


def test_job_writes_to_output_dir_and_shows_result(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "related_movies",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--set",
            "movie_ids=[7]",
            "--show",
            "3",
        ]
    )
    assert run_query(
        str(tmp_path), "SELECT DISTINCT seed_movie_id FROM related_movies"
    ) == [(7,)]
    assert "seed_movie_id" in capsys.readouterr().out


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert set(cli.jobs()) <= set(re.findall(r"`(\w+)`", readme))

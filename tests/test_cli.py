"""Test the command-line interface."""

from datetime import date

import pandas as pd
import pytest

from nightledger import cli
from nightledger.models.learners import BoostedTrees


def test_job_runs_with_options_and_writes_result(spark, sample, tmp_path):
    cli.main(
        [
            "top_peak_properties",
            sample,
            "--k",
            "2",
            "--peak.months",
            "7",
            "7",
            "--result",
            f"{tmp_path}/top",
        ]
    )
    top_pdf = pd.read_parquet(tmp_path / "top")
    assert (list(top_pdf.position), set(top_pdf.n_days)) == ([1, 2], {31})


def test_options_are_parsed_to_annotated_types(spark, monkeypatch):
    received = []

    def job(
        spark,
        data_dir: str,
        *,
        start: date | None = None,
        learner: BoostedTrees = BoostedTrees(max_depth=3),
    ):
        """Record the options."""
        received.append((data_dir, start, learner))
        return spark.range(1)

    monkeypatch.setattr(cli, "find_jobs", lambda: {"job": job})
    cli.main(["job", "tables", "--start", "2019-02-03", "--learner.n-trees", "7"])
    assert received == [
        ("tables", date(2019, 2, 3), BoostedTrees(n_trees=7, max_depth=3))
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in cli.find_jobs())

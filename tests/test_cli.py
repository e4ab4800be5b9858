"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tillroll.cli import main
from tillroll.plans import all_jobs


@pytest.mark.parametrize("job", [[], ["product_abc"], ["rename_label"]])
def test_help_prints_usage(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*job, "--help"])
    assert "usage: tillroll" in capsys.readouterr().out


def test_writes_result_to_output_directory(spark, messy_dir, tmp_path):
    main(
        [
            "preview_rows",
            messy_dir,
            "--n-rows",
            "3",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []

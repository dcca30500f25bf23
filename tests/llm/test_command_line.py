"""Tests for the corpus report CLI."""

import pytest

from gammatlas.llm.__main__ import REPORTS, main


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_writes_report_to_parquet(spark, small_corpus, tmp_path):
    main(["token_counts", small_corpus, str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 200

"""The command line runs a job and reports data-test failures through its exit status."""

from __future__ import annotations

import os

from rentscope.__main__ import main


def test_list_and_run(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "test-marts" in capsys.readouterr().out
    out = str(tmp_path / "demand")
    assert main(["rental-demand", "--data", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_failed_data_tests_end_as_failed(spark, data_root):
    assert main(["test-marts", "--data", os.path.join(data_root, "sf0.001"), "--show", "0"]) == 1

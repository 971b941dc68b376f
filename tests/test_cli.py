"""The command line runs a question into a new Parquet folder."""

from __future__ import annotations

import os

from farebox import cli


def test_run_writes_the_question(spark, small_dir, scratch):
    out = os.path.join(scratch, "qr")
    assert cli.main(["run", "trips_per_month", "--tables", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month", "records"]
    expected = cli.JOBS["trips_per_month"](spark, small_dir)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))

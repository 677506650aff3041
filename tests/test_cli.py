"""The command line runs a job over a data folder and validates its arguments."""

from __future__ import annotations

import pytest

from emberline import cli


def test_job_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "hist")
    assert cli.run(["rating_histogram", "--data", f"{data_root}/sf0.001", "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["rating", "n"]
    assert back.count() == spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet").select("rating").distinct().count()


def test_ingest_then_run(spark, tmp_path):
    source = tmp_path / "links"
    source.mkdir()
    (source / "part.txt").write_text("1 2 3\n2 3\n\n3\n")
    tables = str(tmp_path / "tables")
    assert cli.run(["ingest", "--table", "hero_links", "--text", str(source), "--data", tables]) == 0
    out = str(tmp_path / "deg")
    assert cli.run(["hero_degrees", "--data", tables, "--out", out]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, 2), (2, 1), (3, 0)]

"""Tests for running a report from the command line."""

from tests.llm.corpora import sorted_rows
from tests.support import write_tables
from tocsin.llm.__main__ import main


def test_prints_report_or_writes_parquet(spark, tmp_path, capsys):
    rows = [(1, "Released under the MIT License.", "en"), (2, None, None)]
    argv = ["licenses", "--data", write_tables(tmp_path, documents=rows)]
    main(argv)
    assert "permissive" in capsys.readouterr().out
    main([*argv, "--output", str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert sorted_rows(report_df.select("doc_id", "license")) == [(1, "MIT"), (2, None)]

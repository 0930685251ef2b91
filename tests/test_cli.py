"""The command line runs a job by name."""

from __future__ import annotations

from tests.conftest import tables_dir
from wordgap.__main__ import main
from wordgap.jobs import JOBS


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["corpus_line_counts", tables_dir("sf0.001"), "--out", out]) == 0
    rows = {r.lang: r.n_lines for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"en", "sv"} and sum(rows.values()) > 0


def test_every_job_takes_a_session_and_a_folder():
    import inspect
    for fn in JOBS.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]

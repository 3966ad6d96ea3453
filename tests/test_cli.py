"""The command-line runner lists the jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from martwright.__main__ import available_jobs, main
from martwright.plans import jobs


def test_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs())
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_writes_a_job_result(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "severity")
    assert main(["report_severity", small, "--out", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.report_severity(spark, small).collect())

"""The command-line runner lists every job and writes a job's result as Parquet."""

import os
import tempfile

from deedflow.__main__ import JOBS, main

from .conftest import sf_dir


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == list(JOBS)


def test_runs_a_job_into_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "procedure_groups")
    assert main(["procedure_groups", sf_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0

"""The command line runs a job end to end in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys
from monthwise.plans import membership
from tests.compare import diff

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_run_writes_the_job_result(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "foreign_share")
    env = {**os.environ, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-m", "monthwise", "--master", "local[2]", "run", "foreign_share",
         "--data", data, "--out", out, "--as-of", "2026-12-15"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    stored = spark.read.parquet(out).toPandas()
    assert diff(stored, membership.foreign_share(spark, data).toPandas()) is None

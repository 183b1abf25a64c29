"""What an application keeps in the shared folder, and what goes with it."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from fraudscope.session import build_session, fresh_shared_path, shared_path

spark = build_session("local[1]", **{"spark.checkpoint.dir": sys.argv[1]})
spark.range(3).write.parquet(shared_path(spark, "kept"))
for name in ("first", "second"):
    path = fresh_shared_path(spark, name)
    spark.range(3).write.parquet(path)
    assert spark.read.parquet(path).count() == 3
process = spark.sparkContext._gateway.proc
spark.stop()
process.stdin.close()
process.wait(60)
"""


def test_scratch_tables_go_when_the_application_ends(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], cwd=root, check=True, timeout=180)
    assert os.listdir(tmp_path / "fraudscope" / "runs") == []
    assert "_SUCCESS" in os.listdir(tmp_path / "fraudscope" / "kept")

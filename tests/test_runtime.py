"""Tests for scratch directory cleanup in a local Spark session."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from shelftrace.runtime import scratch_folder
from shelftrace.session import local_session

spark = local_session(1, "1g")
spark.range(3).write.parquet(scratch_folder(spark, "passing"))
spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
spark.conf.set("spark.checkpoint.dir", sys.argv[1])
spark.range(3).write.parquet(scratch_folder(spark, "lasting"))
"""


def test_only_auto_created_scratch_dir_is_removed_at_exit(tmp_path):
    temp_dir = tmp_path / "temporary"
    checkpoint_dir = tmp_path / "configured"
    temp_dir.mkdir()
    command = [sys.executable, "-c", SCRIPT, str(checkpoint_dir)]
    env = os.environ | {"TMPDIR": str(temp_dir)}
    subprocess.run(
        command, cwd=Path(__file__).parents[1], env=env, check=True, timeout=300
    )
    assert not list(temp_dir.glob("shelftrace-*"))
    assert len(list(checkpoint_dir.glob("*/lasting-*"))) == 1

"""Jobs with Python workers run when they are started from another folder."""

from __future__ import annotations

import os
import subprocess
import sys

_PROGRAM = """
import sys
sys.path.insert(0, sys.argv[1])
from quarry.llm.queries import document_copies
from quarry.session import local_session
spark = local_session(2)
spark.sparkContext.setCheckpointDir(sys.argv[3])
print("rows:", document_copies(spark, sys.argv[2]).count())
"""


def test_workers_find_the_package(small_tables, tmp_path):
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", _PROGRAM, home, os.path.abspath(small_tables), f"{tmp_path}/work"], cwd=tmp_path, env=plain, capture_output=True, text=True)
    assert "rows: 200" in run.stdout, run.stderr[-3000:]

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from orderlake.llm import (
    cuckoo,
    grammar,
    html_lines,
    line_dedup,
    secret_scan,
    simhash,
    tokenizing,
)


def test_task_dependencies_unpickle_without_package_installed():
    task_dependencies = [
        tokenizing.load_vocabulary(),
        tokenizing.Encoder,
        secret_scan.Scanner(secret_scan.BASE_RULES),
        line_dedup.LineRule(),
        cuckoo.CuckooFilter,
        grammar.compress,
        html_lines.page_lines,
        simhash.fingerprint,
    ]
    script = "import pickle, sys; sys.modules['orderlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_dependencies),
        check=True,
        timeout=120,
    )
